"""Sales reports that join invoice lines to the catalogue, and a referential integrity check of their join keys."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    explode,
    expr,
    month,
    to_date,
    zeroifnull,
)

from tablesmith.functions.money import TOTAL_TYPE, line_amount
from tablesmith.functions.periods import encode_period_bitmask, decode_period_bitmask
from tablesmith.operators.changes import with_unknown_member
from tablesmith.operators.joins import lookup, union_all
from tablesmith.operators.partitions import deal
from tablesmith.operators.selection import top_k_per_key
from tablesmith.sources.store import Table, TableStore

GENRES = Table(
    "genre_dimension", "genre_id bigint, genre_name string", key=("genre_id",)
)
REVENUE = Table(
    "genre_revenue",
    f"genre_id bigint, year int, period int, lines bigint, revenue {TOTAL_TYPE}, buyers bigint",
    key=("genre_id", "year", "period"),
)

# The media store's foreign keys as (child table, column, parent table). The column is the parent's primary key.
FOREIGN_KEYS = (
    ("tracks", "album_id", "albums"),
    ("tracks", "genre_id", "genres"),
    ("playlist_tracks", "track_id", "tracks"),
    ("invoices", "customer_id", "store_customers"),
    ("invoice_items", "invoice_id", "invoices"),
    ("invoice_items", "track_id", "tracks"),
)


def build_revenue_star(
    items: DataFrame,
    invoices: DataFrame,
    tracks: DataFrame,
    genres: DataFrame,
    store: TableStore,
) -> None:
    """Write a star schema of line counts, revenue and distinct buyers per genre by month, quarter and year.

    Lines with no matching genre map to the dimension's unknown member, and undated invoices to year 0, month 0.
    """
    track_genres = tracks.join(
        genres.hint("shuffle_hash"), "genre_id", "left_semi"
    ).select("track_id", "genre_id")
    invoice_periods = invoices.withColumns(
        {
            "year": zeroifnull(F.year("invoice_date")),
            "month": zeroifnull(month("invoice_date")),
        }
    ).withColumn("periods", encode_period_bitmask("month"))
    # Use hash joins with tracks and invoices as the build side, so lines are streamed. A sort-merge join
    # would make one task hold every line of a best-selling track.
    row_count = items.count() + invoices.count()
    lines = deal(
        items.join(track_genres.hint("shuffle_hash"), "track_id", "left"),
        row_count,
        "invoice_id",
    )
    sales = lines.join(
        deal(invoice_periods, row_count, "invoice_id").hint("shuffle_hash"),
        "invoice_id",
    )
    # Grouping sets cover all periods in one shuffle: a row per month holds the sums, and a row per buyer
    # and year holds a bitmask of the periods with a purchase.
    per_month = ["genre_id", "year", "month"]
    per_buyer = ["genre_id", "year", "customer_id"]
    grouped = sales.groupingSets([per_month, per_buyer], *per_month, "customer_id")
    aggregated = grouped.agg(
        count("*").alias("lines"),
        F.sum(line_amount()).alias("revenue"),
        bit_or("periods").alias("periods"),
    )
    facts = (
        aggregated.withColumn("period", explode(decode_period_bitmask("periods")))
        .groupBy(*REVENUE.key)
        .agg(
            expr("sum(IF(month IS NULL, 0, lines)) AS lines"),
            expr("coalesce(sum(IF(month IS NULL, NULL, revenue)), 0) AS revenue"),
            count("customer_id").alias("buyers"),
        )
    )
    genre_names = genres.selectExpr("genre_id", "name AS genre_name")
    dimension = with_unknown_member(
        genre_names, "genre_id", {"genre_id": None, "genre_name": "unknown"}
    )
    store.commit(replace={GENRES: dimension, REVENUE: facts})


def read_revenue_star(store: TableStore) -> DataFrame:
    """Read the revenue fact table joined to the genre dimension."""
    joined = lookup(store.read(REVENUE), store.read(GENRES), GENRES.key, "inner")
    return joined.select(*REVENUE.key, "genre_name", "lines", "revenue", "buyers")


def top_artists_per_country(
    items: DataFrame,
    invoices: DataFrame,
    customers: DataFrame,
    tracks: DataFrame,
    albums: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return the ``top_k`` artists by revenue per customer country, breaking ties by the lowest ``artist_id``."""
    track_artists = tracks.join(
        albums.filter("artist_id IS NOT NULL"), "album_id"
    ).select("track_id", "artist_id")
    invoice_countries = invoices.join(customers, "customer_id").select(
        "invoice_id", "country"
    )
    totals = (
        items.dropna(subset=["unit_price", "quantity"])
        .join(track_artists, "track_id")
        .join(invoice_countries, "invoice_id")
        .groupBy("country", "artist_id")
        .agg(
            F.sum(line_amount()).cast(TOTAL_TYPE).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    top_artists = top_k_per_key(
        totals, ["country"], [desc("revenue"), "artist_id"], top_k
    )
    return top_artists.select("country", "rank", "artist_id", "revenue", "units")


def unsold_tracks(
    tracks: DataFrame,
    items: DataFrame,
    invoices: DataFrame,
    playlist_tracks: DataFrame,
    year: int,
) -> DataFrame:
    """Return tracks with no sales in ``year``, with their latest prior sale date and an ``on_playlist`` flag."""
    sales = items.filter("quantity > 0").join(
        invoices.filter(col("invoice_date") < date(year + 1, 1, 1)), "invoice_id"
    )
    last_sales = sales.groupBy("track_id").agg(
        to_date(F.max("invoice_date")).alias("last_sold")
    )
    playlist_flags = playlist_tracks.selectExpr(
        "track_id", "TRUE AS on_playlist"
    ).distinct()
    return (
        tracks.join(last_sales, "track_id", "left")
        .filter(~F.year("last_sold").eqNullSafe(year))
        .join(playlist_flags, "track_id", "left")
        .selectExpr(
            "track_id", "name", "last_sold", "on_playlist IS NOT NULL AS on_playlist"
        )
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-null foreign key value missing from its parent table, with the count of referencing rows."""

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        key_counts = (
            tables[child].filter(f"{column} IS NOT NULL").groupBy(column).count()
        )
        orphans = key_counts.join(tables[parent], column, "left_anti")
        return orphans.selectExpr(
            f"'{child}.{column}' AS reference",
            f"{column} AS missing_id",
            "count AS row_count",
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
