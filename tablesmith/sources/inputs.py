"""Schemas and readers for the input tables, each stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "publication_xml": "record_no bigint, source_file string, received_at timestamp_ntz, record_xml string",
    "genres": "genre_id bigint, name string",
    "albums": "album_id bigint, title string, artist_id bigint, artist_name string",
    "tracks": (
        "track_id bigint, name string, album_id bigint, genre_id bigint, milliseconds bigint, "
        "unit_price decimal(10,2)"
    ),
    "playlist_tracks": "playlist_id bigint, playlist_name string, track_id bigint",
    "store_customers": "customer_id bigint, last_name string, city string, state string, country string",
    "employees": "employee_id bigint, last_name string, hire_date timestamp_ntz",
    "invoices": "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, total decimal(10,2)",
    "invoice_items": (
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity int"
    ),
    "price_requests": (
        "request_id bigint, requested_at timestamp_ntz, track_id bigint, invoice_line_id bigint, "
        "amount decimal(10,2)"
    ),
    "course_changes": (
        "change_id bigint, statement_id bigint, issued_at timestamp_ntz, action string, target string, "
        "aid bigint, author_name string, email string, affiliation string, "
        "module_number string, title string, length_min int"
    ),
    "tagged_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def read_input_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the schema of the input table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(input_dir)


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan with very few splits across all cores before expensive per-row processing.

    Larger scans are returned unchanged, so the shuffle stays small. ``partition_key`` should be unique.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a typed, possibly empty DataFrame from literal rows, with a size known to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
