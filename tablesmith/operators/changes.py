"""Table updates and deletes, expressed as transformations that return the resulting or deleted rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tablesmith.operators.joins import lookup, union_all, semi_join
from tablesmith.sources.inputs import create_literal_df


def ensure_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add a null column if it does not already exist."""
    if name.lower() in (column.lower() for column in df.columns):
        return df
    return df.withColumn(name, lit(None).cast(data_type))


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows matching ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(~condition.eqNullSafe(True))


def cascade_delete(
    tables: Mapping[str, DataFrame], *deleted_keys: DataFrame
) -> dict[str, DataFrame]:
    """Return the parent and child rows matching ``deleted_keys`` in every table that has the key columns.

    A row with two deleted parents is returned twice.
    """
    deleted_rows = defaultdict(list)
    for (name, df), keys in product(tables.items(), deleted_keys):
        if set(keys.columns) <= set(df.columns):
            deleted_rows[name].append(semi_join(df, keys.dropna(), keys.columns))
    return {name: union_all(dfs) for name, dfs in deleted_rows.items()}


def increment_by_key(
    df: DataFrame, increments: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Increment ``column`` by the total ``amount`` per key; ``matched`` counts the increments applied to each row."""
    totals = increments.dropna(subset=[*keys, "amount"]).groupBy(*keys)
    totals = totals.agg(F.sum("amount").alias("_amount"), count("*").alias("matched"))
    updates = {
        column: col(column) + zeroifnull("_amount"),
        "matched": zeroifnull("matched"),
    }
    return lookup(df, totals, keys).withColumns(updates).drop("_amount")


def with_unknown_member(
    dimension: DataFrame, key: str, member: Mapping[str, object]
) -> DataFrame:
    """Upsert a single unknown-member row into a dimension, for facts with no matching member."""
    values = [member[column] for column in dimension.columns]
    placeholder = create_literal_df(
        dimension.sparkSession, [values], dimension.schema.toNullable()
    )
    return delete_where(dimension, col(key).eqNullSafe(member[key])).unionByName(
        placeholder
    )
