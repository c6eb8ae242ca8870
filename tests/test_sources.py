import os
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tablesmith.session import run_concurrently
from tablesmith.sources import scratch
from tablesmith.sources.folders import read_folders, read_listed_files
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.jdbc import read_jdbc, write_jdbc
from tablesmith.sources.sql import query_stores, run_sql
from tablesmith.sources.store import Table, TableStore
from tests.support import assert_rows, collect_rows

ITEMS = Table("items", "id bigint, name string", key=("id",))
NOTES = Table("notes", "id bigint, name string")


def items(spark, **ids_by_name):
    return create_literal_df(
        spark, [(key, name) for name, key in ids_by_name.items()], ITEMS.schema
    )


def test_checkpoint_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_root(
            make_fake_session(**{"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_fake_session())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_files():
        return [
            Path(urlparse(uri).path)
            for uri in scratch.materialize(spark.range(3)).inputFiles()
        ]

    unscoped_paths = write_scratch_files()
    with scratch.scratch_scope(spark):
        scoped_paths = sum(
            run_concurrently(spark, write_scratch_files, write_scratch_files), []
        )
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in unscoped_paths) and not any(
        path.exists() for path in scoped_paths
    )


def test_keeps_only_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    @scratch.keeps_only_result
    def double_ids(df):
        intermediate_dfs.append(scratch.materialize(df.repartition("id")))
        return intermediate_dfs[0].selectExpr("2 * id")

    conf_before = spark.conf.getAll
    assert_rows(double_ids(spark.range(3)), [(0,), (2,), (4,)])
    assert not any(
        Path(urlparse(uri).path).exists() for uri in intermediate_dfs[0].inputFiles()
    )
    assert {
        value
        for name, value in spark.conf.getAll.items()
        if conf_before.get(name) != value
    } <= {"false"}


def test_read_folders_handles_special_characters_in_paths(spark, tmp_path):
    root = tmp_path / "up loads%"
    modified_at = datetime(2024, 3, 10, 2, 30)
    names = [
        " lead",
        "_under",
        "a:b[1]{2}*?.gz",
        "50%25 #x",
        "Zoë",
        "Zoe\u0308",
        "line\nbreak",
        "x._COPYING_",
    ]
    folders = ["", "_a #%41", ".b"]
    files = sorted(
        (folder, name, name.encode() * n)
        for folder in folders
        for n, name in enumerate(names)
    )
    for folder, name, content in [
        *files,
        (".b", ".hidden", b"x"),
        (".b/deeper", "below", b"x"),
    ]:
        (root / folder).mkdir(parents=True, exist_ok=True)
        (root / folder / name).write_bytes(content)
        os.utime(root / folder / name, (0, modified_at.replace(tzinfo=UTC).timestamp()))
    expected = [
        (file_id, folder, name, modified_at, content)
        for file_id, (folder, name, content) in enumerate(files, 1)
    ]
    assert_rows(read_folders(spark, str(root)), expected)


def test_read_listed_files_distributes_large_folder_across_partitions(spark, tmp_path):
    names = sorted(f"file {n}" for n in range(300))
    for name in [*names, "unlisted"]:
        (tmp_path / name).write_text(name)
    listing_df = create_literal_df(
        spark,
        [("", name) for name in [*names, *names[:9]]],
        "folder string, file_name string",
    )
    files_df = read_listed_files(listing_df, str(tmp_path))
    assert_rows(
        files_df.select("file_id", "content"), enumerate(map(str.encode, names), 1)
    )
    assert (
        max(
            size
            for _, size in collect_rows(
                files_df.selectExpr("spark_partition_id() p").groupBy("p").count()
            )
        )
        < 150
    )


def test_read_listed_files_reports_missing_and_invalid_paths(spark, tmp_path):
    (tmp_path / "root/a").mkdir(parents=True)
    (tmp_path / "outside").write_text("outside")
    paths = [
        ("a", "gone"),
        ("", "a"),
        ("..", "outside"),
        (str(tmp_path), "outside"),
        ("", "a/../../outside"),
    ]
    paths += [(None, "x"), ("a", None), ("a", "x" * 300), ("a", "x\0")]
    listing_df = create_literal_df(spark, paths, "folder string, file_name string")
    files_df = read_listed_files(listing_df, str(tmp_path / "root"), allow_missing=True)
    assert_rows(files_df.drop("file_id"), [(*path, None, None) for path in paths])
    with pytest.raises(PySparkException, match="no file"):
        read_listed_files(listing_df, str(tmp_path / "root")).collect()


def test_jdbc_round_trip_with_idempotent_overwrite(spark, tmp_path):
    # Derby ships with Spark and runs here as an embedded database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:round_trip;create=true"
    rows = [(n * n or None, f"Zoë {n}", Decimal(n) / 4) for n in range(50)]
    for batch, append in ((rows[:40], False), (rows[:40], False), (rows[40:], True)):
        prices_df = create_literal_df(
            spark, batch, "ID bigint, NAME string, PRICE decimal(10,2)"
        )
        write_jdbc(prices_df, url, "prices", tasks=2, append=append)
    result_df = read_jdbc(spark, url, "SELECT * FROM prices", split_by="ID", tasks=4)
    assert result_df.rdd.getNumPartitions() == 4
    assert_rows(result_df, rows)
    assert_rows(
        read_jdbc(
            spark, url, "SELECT * FROM prices WHERE ID < 0", split_by="ID", tasks=4
        ),
        [],
    )


def test_run_sql_parameters_prevent_sql_injection(spark):
    inputs = {"rows": items(spark, a=1, b=2)}
    query = "SELECT id FROM {rows} WHERE name = :name"
    assert_rows(run_sql(spark, query, inputs, {"name": "a"}), [(1,)])
    # Simulate a SQL injection attempt.
    assert_rows(run_sql(spark, query, inputs, {"name": "a' OR '1' = '1"}), [])
    assert spark.catalog.listTables() == []


def test_run_sql_preserves_non_placeholder_braces(spark):
    query = "SELECT id, '{other} {{' FROM {rows} WHERE name RLIKE '^a{2}$'"
    assert_rows(
        run_sql(spark, query, {"rows": items(spark, a=1, aa=2)}), [(2, "{other} {{")]
    )
    assert_rows(run_sql(spark, "SELECT '{rows}'", {}), [("{rows}",)])


def test_query_stores_resolves_table_names_to_latest_snapshot(spark, store, tmp_path):
    other_store = TableStore(spark, tmp_path / "other")
    store.commit(
        replace={ITEMS: items(spark, a=1, b=2, c=3), NOTES: items(spark, own=1)}
    )
    store.commit(upsert={ITEMS: items(spark, d=1)}, delete={ITEMS: items(spark, b=2)})
    other_store.commit(replace={NOTES: items(spark, far=3)})
    query = """WITH noted AS (SELECT * FROM notes_1 UNION SELECT * FROM notes_2) -- {both}
        SELECT items.name, noted.name FROM items LEFT JOIN noted USING (id) WHERE id < :below ORDER BY id DESC;"""
    result_df = query_stores(spark, [store.root, other_store.root], query, {"below": 9})
    assert collect_rows(result_df) == [("c", "far"), ("d", "own")]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "statement", ["DROP TABLE items", "INSERT INTO items VALUES (2, 'b')"]
)
def test_query_stores_is_read_only(spark, store, statement):
    with pytest.raises(LookupError, match="no store"):
        query_stores(spark, [store.root], "SELECT 1")
    store.commit(replace={ITEMS: items(spark, a=1)})
    with pytest.raises(PySparkException, match="PARSE_SYNTAX_ERROR"):
        query_stores(spark, [store.root], statement)
