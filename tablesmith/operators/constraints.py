"""Batch validation of not-null, primary key and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, explode, isnull, when

from tablesmith.operators.joins import lookup, union_all, without_keys
from tablesmith.operators.ordered import RunningAggregate, running_aggregates


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, with that column's name in ``column_name``."""
    null_columns = array(*(when(isnull(column), column) for column in required_columns))
    return df.withColumn("column_name", explode(array_compact(null_columns)))


def find_duplicate_keys(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return batch rows with a duplicate key, with ``problem`` set to ``already_stored`` or ``repeated_in_batch``.

    ``first`` is the ``order`` value of the key's first occurrence.
    """
    occurrences = union_all(
        [
            existing.selectExpr(*keys, f"{order} AS _stored"),
            batch.selectExpr(*keys, f"{order} AS _batch"),
        ]
    )
    key_stats = occurrences.groupBy(*keys).agg(
        F.min("_stored").alias("_stored"),
        F.min("_batch").alias("_batch"),
        count("*").alias("_claims"),
    )
    duplicates = lookup(batch, key_stats.filter("_claims > 1"), keys, "inner")
    return duplicates.filter(f"_stored IS NOT NULL OR _batch < {order}").selectExpr(
        *batch.columns,
        "IF(_stored IS NULL, 'repeated_in_batch', 'already_stored') AS problem",
        "coalesce(_stored, _batch) AS first",
    )


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return child rows whose foreign key has no match in ``parent``. Keys containing a null are ignored."""
    return without_keys(child.dropna(subset=list(keys)), parent, keys)


def with_position_in_key(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Add ``place``: the 1-based row number within each key, offset by the key's existing row count."""
    numbered = running_aggregates(
        batch, keys, [order], _earlier=RunningAggregate("sum", "1")
    )
    with_offsets = lookup(
        numbered, existing.groupBy(*keys).agg(count("*").alias("_stored")), keys
    )
    return with_offsets.selectExpr(
        *batch.columns, "coalesce(_stored, 0) + _earlier + 1 AS place"
    )
