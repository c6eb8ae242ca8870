"""Corpus table schemas, readers and input sanitization shared by all operators.

Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD. Operators select only the columns they
need, so extra input columns never cause name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
)

from tablesmith.operators.selection import first_per_key
from tablesmith.sources.inputs import repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MOST_BROADCAST_IDS = 4_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_text_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and ``extra_columns``, for operators that process rows independently."""
    return docs.select(col("doc_id").cast("bigint"), sanitized_text(), *extra_columns)


def deduplicate_by_id(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per ID, for operators that compare rows with each other.

    Rows with a null ID are dropped. Among duplicates, the greatest row is kept, ordered by ``text`` and then by the
    remaining columns. The IDs are checked for duplicates first, to avoid shuffling a table whose IDs are unique.
    """
    df = df.filter(isnotnull(id_column))
    if df.groupBy(id_column).count().agg(F.max("count")).first()[0] in (None, 1):
        return df
    # Temporarily rename columns by position to avoid collisions with the caller's column names.
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    columns = sorted(
        zip(df.dtypes, renamed_df.columns), key=lambda column: column[0][0] != "text"
    )
    order = [
        (col(name).cast("string") if "map<" in dtype else col(name)).desc()
        for (_, dtype), name in columns
    ]
    return first_per_key(
        renamed_df, [renamed_df.columns[df.columns.index(id_column)]], order
    ).toDF(*df.columns)


def is_broadcastable(ids: DataFrame) -> bool:
    """Return whether a materialized DataFrame of IDs is small enough to broadcast."""
    return ids.count() <= _MOST_BROADCAST_IDS


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized IDs if the row count allows, to avoid shuffling the texts they join to."""
    return broadcast(ids) if is_broadcastable(ids) else ids


def count_text_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes, used to choose the number of shards."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0
