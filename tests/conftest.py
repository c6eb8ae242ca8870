"""Shared fixtures for the Spark session and the input datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tablesmith.cli import discover_queries
from tablesmith.session import build_session
from tablesmith.sources.store import FILE_BYTES_SETTING, TableStore
from tests import samples
from tests.support import assert_scalable_plan, settings, write_tables

# "empty" and "tangled" (edge cases, optional seed suffix) are generated; other names are directories in TEST_DATA_DIR.
DATASETS = os.environ.get("TEST_TABLE_SETS", "tangled").split(",")
SQL_DATASETS = os.environ.get("TEST_TABLE_SETS", "tangled,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone with daylight saving time, to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            # The remaining settings reduce startup overhead for thousands of tiny jobs.
            "spark.default.parallelism": "3",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_dataset_dir(name: str, tmp_path_factory) -> str:
    if name.startswith("tangled"):
        seed = int(name.removeprefix("tangled") or 1)
        return write_tables(
            tmp_path_factory.mktemp(name), **samples.generate_edge_case_tables(seed)
        )
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"TEST_DATA_DIR, which holds the tables {name}, is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session", params=DATASETS)
def data_dir(request, tmp_path_factory) -> str:
    """Return the dataset directory for brute-force comparisons and streaming tests."""
    return get_dataset_dir(request.param, tmp_path_factory)


@pytest.fixture(scope="session", params=SQL_DATASETS)
def sql_dir(request, tmp_path_factory) -> str:
    """Return the dataset directory for comparing batch queries with their reference SQL."""
    return get_dataset_dir(request.param, tmp_path_factory)


@pytest.fixture(scope="session")
def run(spark, pytestconfig):
    """Provide ``run(query, dataset_dir)``, which returns a query's result.

    Small jobs leave most cores idle, so a module's queries run concurrently unless individual tests are selected.
    """

    @cache
    def run_module_queries(module: str, dataset_dir: str) -> dict:
        module_queries = [
            query for query in discover_queries().values() if query.__module__ == module
        ]
        with ThreadPoolExecutor(5) as pool:
            return {
                query: pool.submit(query, spark, dataset_dir)
                for query in module_queries
            }

    if pytestconfig.option.keyword or any("::" in path for path in pytestconfig.args):
        return lambda query, dataset_dir: query(spark, dataset_dir)
    return lambda query, dataset_dir: run_module_queries(query.__module__, dataset_dir)[
        query
    ].result()


@pytest.fixture(autouse=True)
def checked_plans(monkeypatch):
    """Assert that every Parquet write in a test has a scalable query plan, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def file_bytes(spark):
    """Lower the target file size so that a small table has as many files as a large one."""
    with settings(spark, {FILE_BYTES_SETTING: "65536"}):
        yield 65536


@pytest.fixture
def scattered(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate cluster execution on small data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
