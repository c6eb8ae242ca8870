"""Test helpers for building input tables and comparing results."""

import re
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablesmith.sources.inputs import SCHEMAS, create_literal_df
from tablesmith.sources.store import Table, TableStore

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def as_dicts(table: str, rows: Iterable[tuple]) -> list[dict]:
    column_names = [column.split()[0] for column in SCHEMAS[table].split(", ")]
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(as_dicts(table, rows), schema), path)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


@cache
def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_df(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, SCHEMAS[table])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    assert not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    assert_scalable_plan(df)
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_rows(result: DataFrame | list[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a relative tolerance of 1e-9."""
    actual_rows = collect_rows(result) if isinstance(result, DataFrame) else result
    expected_rows = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in _sort_rows(expected)
    ]
    mismatches = [
        pair
        for pair in zip(_sort_rows(actual_rows), expected_rows)
        if pair[0] != pair[1]
    ]
    assert len(actual_rows) == len(expected_rows) and not mismatches, (
        len(actual_rows),
        len(expected_rows),
        mismatches[:3],
    )


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    assert_scalable_plan(df)
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def only_files_with(store: TableStore, table: Table, keys: Iterable):
    """Temporarily corrupt files that have over 200 rows and none of ``keys``, and yield the file count.

    Only data pages are corrupted. Statistics stay intact so that data skipping still works.
    """
    paths = (Path(store.root, path) for path in store.files(table))
    keys_by_file = {
        path: pq.read_table(path)[table.key[0]].to_pylist() for path in paths
    }
    backups = {
        path: path.read_bytes()
        for path, file_keys in keys_by_file.items()
        if len(file_keys) > 200 and set(file_keys).isdisjoint(keys)
    }
    for path, content in backups.items():
        first_row_group = pq.read_metadata(path).row_group(0)
        offset = first_row_group.column(
            pq.read_schema(path).get_field_index(table.key[0])
        ).data_page_offset
        path.write_bytes(content[:offset] + bytes(16) + content[offset + 16 :])
        path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
    try:
        yield len(backups)
    finally:
        for path, content in backups.items():
            path.write_bytes(content)


def bytes_added(before: Mapping[str, int], after: Mapping[str, int]) -> int:
    return sum(size for path, size in after.items() if path not in before)
