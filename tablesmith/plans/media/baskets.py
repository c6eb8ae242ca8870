"""Invoice line and basket statistics."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, year

from tablesmith.functions.money import TOTAL_TYPE, line_amount, rounded_ratio
from tablesmith.operators.trimmed import estimate_trimmed_mean, compute_trimmed_totals
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.sql import run_sql

TRIM_FRACTION = 0.1

# Basket size bands as (name, min units, max units); both bounds are inclusive.
BANDS = (
    ("single", 1, 1),
    ("small", 2, 10),
    ("volume", 11, 100),
    ("bulk", 101, 1_000_000),
)

# Using the digit count as a join key turns the range join into a hash join.
BASKET_BANDS_QUERY = """
WITH baskets AS (
    SELECT item_number, total_price, length(string(item_number)) AS digits
    FROM {baskets} JOIN {invoices} USING (invoice_id)
    WHERE invoice_date >= make_date(:first_year, 1, 1) AND invoice_date < make_date(:last_year + 1, 1, 1)
), ranges AS (
    SELECT *, explode(sequence(length(string(low)), length(string(high)))) AS digits FROM {bands}
), banded AS (
    SELECT band, 1 AS invoices, item_number, total_price
    FROM baskets JOIN ranges USING (digits) WHERE item_number BETWEEN low AND high
    UNION ALL
    SELECT band, 0, 0, 0 FROM {bands}
)
SELECT band, sum(invoices) AS invoices, sum(item_number) AS units, sum(total_price) AS revenue
FROM banded GROUP BY band
"""


def invoice_totals(items: DataFrame) -> DataFrame:
    """Return the total price and unit count of each invoice that has lines."""
    return items.groupBy("invoice_id").agg(
        F.sum(line_amount()).cast(TOTAL_TYPE).alias("total_price"),
        F.sum("quantity").alias("item_number"),
    )


def mean_total_by_basket_size(items: DataFrame) -> DataFrame:
    """Return the basket count and mean price for each basket size, measured in units."""
    mean = expr(
        "try_divide(double(sum(total_price)), count(total_price)) AS mean_total"
    )
    return (
        invoice_totals(items)
        .groupBy("item_number")
        .agg(count("*").alias("baskets"), mean)
    )


def fit_basket_price_regression(items: DataFrame) -> DataFrame:
    """Fit a least-squares regression of basket price on unit count. Undefined statistics are null."""
    baskets = (
        invoice_totals(items)
        .dropna()
        .selectExpr("double(total_price) AS y", "double(item_number) AS x")
    )
    return baskets.selectExpr(
        "count(*) AS baskets",
        "IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope",
        "IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept",
        "IF(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared",
    )


def aggregate_basket_bands(
    items: DataFrame,
    invoices: DataFrame,
    first_year: int,
    last_year: int,
    bands: Sequence[tuple] = BANDS,
) -> DataFrame:
    """Aggregate invoices, units and revenue by size band over a range of years. Band bounds must be non-negative."""
    spark = items.sparkSession
    inputs = {
        "baskets": invoice_totals(items),
        "invoices": invoices,
        "bands": create_literal_df(
            spark, bands, "band string, low bigint, high bigint"
        ),
    }
    return run_sql(
        spark,
        BASKET_BANDS_QUERY,
        inputs,
        {"first_year": first_year, "last_year": last_year},
    )


def typical_line_amount(
    items: DataFrame, trim_fraction: float = TRIM_FRACTION
) -> DataFrame:
    """Compute the exact trimmed mean of line amounts. ``strict_mean`` is null if any amount is null."""
    totals = compute_trimmed_totals(
        items.select(line_amount().alias("amount")), "amount", trim_fraction
    )
    return totals.withColumn(
        "trimmed_mean", rounded_ratio("kept_total", "kept", 2).cast("decimal(21,2)")
    ).selectExpr(
        "known",
        "missing",
        f"CAST(kept_total AS {TOTAL_TYPE})",
        "trimmed_mean",
        "IF(missing = 0, trimmed_mean, NULL) AS strict_mean",
    )


def trimmed_total_by_country(
    invoices: DataFrame, customers: DataFrame, trim_fraction: float = TRIM_FRACTION
) -> DataFrame:
    """Compute the exact trimmed mean of invoice totals per customer country, with the min and max after trimming."""
    customer_invoices = invoices.filter("total IS NOT NULL").join(
        customers, "customer_id"
    )
    mean = (
        rounded_ratio("kept_total", "kept", 2)
        .cast("decimal(10,2)")
        .alias("trimmed_mean")
    )
    totals = compute_trimmed_totals(
        customer_invoices, "total", trim_fraction, ["country"]
    )
    return totals.select(
        "country", col("known").alias("invoices"), "lowest_kept", "highest_kept", mean
    )


def estimate_typical_amounts(
    items: DataFrame, invoices: DataFrame, trim_fraction: float = TRIM_FRACTION
) -> DataFrame:
    """Estimate the trim cutoffs and median (within 0.01% rank error) and the trimmed mean of line amounts per year."""
    dated_items = items.join(invoices.filter("invoice_date IS NOT NULL"), "invoice_id")
    amounts = dated_items.select(
        year("invoice_date").alias("year"), line_amount().alias("amount")
    )
    return estimate_trimmed_mean(
        amounts, "amount", trim_fraction, ["year"]
    ).withColumnRenamed("known", "lines")


def estimate_best_sellers(items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return all tracks on at least ``min_support`` of lines and none below half of that, without shuffling lines.

    A frequent-items sketch with m counters overcounts by at most 3.5 n / m, here a quarter of the support threshold.
    Per-task sketches are merged in two stages so that no single task has to merge them all.
    """
    num_counters = ceil(14 / min_support)
    top_k = ceil(2 / min_support)
    lines = items.filter("track_id IS NOT NULL").selectExpr(
        "track_id", "spark_partition_id() div 256 AS bundle"
    )
    partial_sketches = lines.groupBy("bundle").agg(
        expr(f"approx_top_k_accumulate(track_id, {num_counters}) AS sketch"),
        count("*").alias("lines"),
    )
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    tracks = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (track_id, lines)",
        "total_lines",
    )
    return tracks.filter(col("lines") >= 0.75 * min_support * col("total_lines"))
