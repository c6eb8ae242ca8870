"""Determine which price corrections commit.

A request adds its amount to a track's price and to an invoice line's price, and commits only if neither
falls below zero. A failed request must not affect later ones, so plain running sums are not enough. Requests are
partitioned into independent groups, which the ``slices`` module evaluates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tablesmith.functions.money import from_cents, to_cents
from tablesmith.operators.components import label_components, build_star_edges
from tablesmith.operators.joins import flag_matching_keys, union_all
from tablesmith.plans.prices.slices import SLICE_SIZE, settle_groups
from tablesmith.sources.scratch import materialize

PRICE = "decimal(18,2)"
REQUEST_COLUMNS = (
    "request_id",
    "requested_at",
    "track_id",
    "invoice_line_id",
    "amount",
)

_MONEY_COLUMNS = ("amount", "track_price", "line_price")
_PRICE_COLUMN_BY_KEY = {"track_id": "track_price", "invoice_line_id": "line_price"}


def with_prices(
    requests: DataFrame,
    tracks: DataFrame,
    items: DataFrame,
    own_lines_only: bool = False,
) -> DataFrame:
    """Deduplicate requests, join both prices, and set ``reason`` on those that fail regardless of the price values."""
    tracks = tracks.selectExpr(
        "track_id", "unit_price AS track_price", "TRUE AS has_track"
    )
    items = items.selectExpr(
        "invoice_line_id",
        "unit_price AS line_price",
        "track_id AS sold",
        "TRUE AS has_line",
    )
    deduplicated = requests.select(*REQUEST_COLUMNS).distinct()
    priced = deduplicated.join(tracks, "track_id", "left").join(
        items, "invoice_line_id", "left"
    )
    reason_expr = f"""CASE
        WHEN amount IS NULL THEN 'no_amount'
        WHEN has_track IS NULL THEN 'no_track'
        WHEN has_line IS NULL THEN 'no_line'
        WHEN track_price IS NULL OR line_price IS NULL THEN 'no_price'
        WHEN {own_lines_only} AND NOT sold <=> track_id THEN 'other_track'
    END AS reason"""
    return priced.selectExpr(*REQUEST_COLUMNS, "track_price", "line_price", reason_expr)


def validate_independently(
    requests: DataFrame, tracks: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each request's ``verdict`` against the given prices, and flag those whose track and line are unshared."""
    priced = materialize(with_prices(requests, tracks, items))
    duplicates_by_key = {
        key: priced.dropna(subset=[key]).groupBy(key).count().filter("count > 1")
        for key in _PRICE_COLUMN_BY_KEY
    }
    for key, duplicates in duplicates_by_key.items():
        priced = flag_matching_keys(priced, duplicates, [key], f"shares_{key}")
    verdict_expr = "coalesce(reason, IF(least(track_price, line_price) + amount < 0, 'negative', 'ok'))"
    return priced.withColumn("verdict", expr(verdict_expr)).selectExpr(
        "request_id",
        "verdict",
        *(
            f"CAST(IF(verdict = 'ok', {column} + amount, NULL) AS {PRICE}) AS {column}"
            for column in _PRICE_COLUMN_BY_KEY.values()
        ),
        "NOT (shares_track_id OR shares_invoice_line_id) AS independent",
    )


def settle_requests(
    requests: DataFrame,
    tracks: DataFrame,
    items: DataFrame,
    own_lines_only: bool = False,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply requests in ``request_id`` order, returning both resulting prices on commit or a ``reason`` on failure.

    With ``own_lines_only``, an invoice line must belong to the request's track, so each track is its own group.
    Otherwise groups are the connected components of tracks whose requests share an invoice line.
    """
    priced = materialize(with_prices(requests, tracks, items, own_lines_only))
    valid = (
        priced.filter("reason IS NULL")
        .drop("reason")
        .withColumns({name: to_cents(name) for name in _MONEY_COLUMNS})
    )
    if own_lines_only:
        grouped = valid.withColumn("component", col("track_id"))
    else:
        grouped = label_components(
            valid, "track_id", build_star_edges(valid, ["invoice_line_id"], "track_id")
        )
    settled = settle_groups(grouped, slice_size).withColumns(
        {name: from_cents(name) for name in _MONEY_COLUMNS}
    )
    return union_all(
        [
            settled.selectExpr(
                *REQUEST_COLUMNS,
                *_MONEY_COLUMNS[1:],
                "IF(track_price IS NULL, 'negative', NULL) AS reason",
            ),
            priced.filter("reason IS NOT NULL").select(*REQUEST_COLUMNS, "reason"),
        ]
    )
