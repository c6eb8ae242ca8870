"""Many-to-one joins that let adaptive query execution (AQE) split skewed partitions.

Spark splits a skewed partition only if both sides of the join come directly from a shuffle and nothing
downstream depends on that partitioning. A plain join to an aggregate on the same key meets neither condition.
These joins use null-safe equality (``<=>``), which partitions by derived expressions and so always meets both.
Prefer a plain join when the join key cannot be skewed, as it can reuse an earlier shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table``, which must have one row per key. Null keys match each other."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def lookup_salting_nulls(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Run ``lookup``, salting null keys by ``id_column`` to avoid skew. Rows with a null key never match."""
    has_null = " OR ".join(f"`{key}` IS NULL" for key in keys)
    salted = rows.withColumn(
        "_salt", expr(f"IF({has_null}, xxhash64(`{id_column}`) | 1, 0)")
    )
    return lookup(
        salted,
        table.withColumn("_salt", expr(f"IF({has_null}, 2L, 0)")),
        [*keys, "_salt"],
    ).drop("_salt")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, which may contain duplicate keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def without_keys(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other`` (anti join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible key matches with ``other`` and definite non-matches.

    Only a bounded-size bitmap is broadcast, with one bit set per key hash. There are no false negatives, so joining a
    large table to a batch only needs to shuffle the possible matches and remains exact.
    """
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def flag_matching_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's key exists in ``other``."""
    key_flags = other.select(*keys).distinct().withColumn(name, lit(True))
    return lookup(rows, key_flags, keys).withColumn(name, isnotnull(name))


def filter_new_rows(batch: DataFrame, history: DataFrame, id_column: str) -> DataFrame:
    """Return batch rows whose ID is not in ``history``, which may be much larger. Batch IDs must be unique.

    IDs mostly increase, so filtering on the batch's minimum ID lets the scan skip older history files. The
    remaining history is semi-joined to the batch's IDs, so Spark never shuffles it for a small batch.
    """
    ids = batch.select(id_column)
    recent_ids = history.select(id_column).filter(
        col(id_column) >= ids.agg(F.min(id_column)).scalar()
    )
    return batch.join(
        recent_ids.join(ids, id_column, "left_semi"), id_column, "left_anti"
    ).select(*batch.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
