"""Top-k selection, deduplication and ranking without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, zeroifnull

from tablesmith.operators.joins import lookup

Order = Sequence[str | Column]


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in column ``name``.

    Spark applies limits of up to 1,000 before the shuffle, so a hot key shuffles only ``k`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number).filter(f"`{name}` <= {int(k)}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``; ``dropDuplicates`` would keep an arbitrary one."""
    return top_k_per_key(df, keys, order, 1, "_first").drop("_first")


def top_k_rows(df: DataFrame, order: Order, k: int, name: str = "rank") -> DataFrame:
    """Return the top ``k`` rows overall, with a 1-based row number in column ``name``."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(name, F.row_number().over(Window.orderBy(*order)))
    )


def max_with_ties(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column``."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())


def rank_by_count(
    df: DataFrame, count_column: str, keys: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Rank rows within each key by descending count; ties share a rank.

    Only distinct counts are sorted. Counts that sum to n have at most sqrt(2n) distinct values,
    so the sort stays small even for a hot key.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc(count_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tie_counts = df.groupBy(*keys, count_column).agg(count("*").alias("_tied"))
    rank = (zeroifnull(F.sum("_tied").over(window)) + 1).cast("int")
    return lookup(
        df,
        tie_counts.select(*keys, count_column, rank.alias(name)),
        [*keys, count_column],
        "inner",
    )
