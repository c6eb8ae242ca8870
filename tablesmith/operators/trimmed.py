"""Trimmed means, computed from full value counts or with a quantile sketch that limits the values to sort."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from tablesmith.operators.joins import lookup
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.sources.scratch import materialize

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _to_fraction(trim: float) -> Fraction:
    if not 0 <= trim < 0.5:
        raise ValueError("trim must be at least 0 and below 0.5")
    return Fraction(trim).limit_denominator(1_000_000)


def compute_trimmed_totals(
    df: DataFrame, column: str, trim: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Trim exactly floor(n * trim) values from each tail of every group and aggregate the rest.

    Returns the ``known`` (non-null) and ``missing`` (null) counts, plus ``kept``, ``kept_total``, ``lowest_kept``
    and ``highest_kept``. Equal values are counted first so that ties at a cutoff can be partially trimmed,
    which filtering on percentiles would get wrong.
    """
    fraction = _to_fraction(trim)
    counts = df.groupBy(*keys, column).agg(
        count(column).alias("_n"), count("*").alias("_rows")
    )
    cumulative_counts = running_aggregates(
        counts,
        keys,
        [column],
        _below=RunningAggregate("sum", "_n"),
        _above=RunningAggregate("sum", "_n", ahead=True),
    )
    trim_count = (
        f"(_below + _n + _above) * {fraction.numerator} div {fraction.denominator}"
    )
    retained_count = f"greatest(0, _n - greatest(0, {trim_count} - _below) - greatest(0, {trim_count} - _above))"
    return (
        cumulative_counts.selectExpr("*", f"{retained_count} AS _kept")
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(_n), 0) AS known"),
            expr("coalesce(sum(_rows - _n), 0) AS missing"),
            expr("sum(_kept) AS kept"),
            expr(f"sum({column} * _kept) AS kept_total"),
            expr(f"min(IF(_kept > 0, {column}, NULL)) AS lowest_kept"),
            expr(f"max(IF(_kept > 0, {column}, NULL)) AS highest_kept"),
        )
    )


def estimate_trimmed_mean(
    df: DataFrame, column: str, trim: float, keys: Sequence[str]
) -> DataFrame:
    """Estimate ``low_cut``, ``median`` and ``high_cut`` from one quantile sketch per group, and add ``trimmed_mean``.

    The sketch bounds each cutoff within an interval. Values between the two intervals are always retained and those
    beyond them always trimmed, so both are simply aggregated and only the few values inside the intervals are sorted.
    The mean is therefore exact at any data size. ``known`` is the non-null count.
    """
    fraction = float(_to_fraction(trim))
    margin = 2 / SKETCH_ACCURACY
    probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in (fraction, 1 - fraction)
        for offset in (-margin, 0, margin)
    ]
    non_null = materialize(df.select(*keys, column).filter(f"{column} IS NOT NULL"))
    quantile_expr = percentile_approx(
        column, [*probabilities, 0.5], SKETCH_ACCURACY
    ).alias("_at")
    quantiles = materialize(non_null.groupBy(*keys).agg(quantile_expr))

    is_interior = f"{column} > _at[2] AND {column} < _at[3]"
    clamped = lookup(non_null, quantiles, keys, "inner").selectExpr(
        *keys,
        f"IF({is_interior}, _at[2], least(greatest({column}, _at[0]), _at[5])) AS _stand_in",
        f"IF({is_interior}, {column} - _at[2], 0) AS _excess",
    )
    residuals = clamped.groupBy(*keys).agg(F.sum("_excess").alias("_excess"))
    return lookup(
        lookup(quantiles, residuals, keys),
        compute_trimmed_totals(clamped, "_stand_in", trim, keys),
        keys,
    ).selectExpr(
        *keys,
        "known",
        "_at[1] AS low_cut",
        "_at[6] AS median",
        "_at[4] AS high_cut",
        "double(kept_total + _excess) / kept AS trimmed_mean",
    )
