from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tablesmith.operators.ranges import build_key_range_filter
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.store import MAX_SMALL_FILES, Table, TableStore
from tests.support import assert_rows, bytes_added, only_files_with

ITEMS = Table("items", "id bigint, name string", key=("id",))
CLUSTERED = Table("clustered", ITEMS.columns, key=("id",), clustered=True)
NUMBERED = Table("numbered", ITEMS.columns, key=("id",), serial="id")
NOTES = Table("notes", "id bigint, name string")


def items(spark, **ids_by_name):
    return create_literal_df(
        spark, [(key, name) for name, key in ids_by_name.items()], ITEMS.schema
    )


def generate_items_df(spark, prefix, *range_args):
    return (
        spark.range(*range_args)
        .selectExpr("id", f"'{prefix}' || md5(string(id)) AS name")
        .orderBy("name")
    )


def test_create_preserves_existing_rows_and_clear_truncates(spark, store):
    store.create(ITEMS)
    assert_rows(store.read(ITEMS), [])
    store.commit(append={ITEMS: items(spark, a=1)})
    store.create(ITEMS)
    assert_rows(TableStore(spark, store.root).read(ITEMS), [(1, "a")])
    with pytest.raises(LookupError, match="notes"):
        store.read(NOTES)
    store.commit(clear=[ITEMS, NOTES])
    assert_rows(store.read(ITEMS).union(store.read(NOTES)), [])


@pytest.mark.parametrize("table", [ITEMS, CLUSTERED])
def test_changes_apply_in_order_and_append_does_not_overwrite(spark, store, table):
    store.commit(replace={table: items(spark, a=1, b=2, c=None)})
    snapshot_df = store.read(table)
    store.commit(
        upsert={table: items(spark, d=None, e=5)},
        delete={table: items(spark, b=2, e=5)},
    )
    store.commit(append={table: items(spark, f=2, g=1)}, label="last")
    assert_rows(store.read(table), [(1, "a"), (1, "g"), (2, "f"), (None, "d")])
    store.compact(store.tables[table.name])
    reopened_store = TableStore(spark, store.root)
    assert_rows(reopened_store.read(table), [(1, "a"), (1, "g"), (2, "f"), (None, "d")])
    assert len(reopened_store.unused_paths()) == 3 and reopened_store.label == "last"
    assert_rows(snapshot_df, [(1, "a"), (2, "b"), (None, "c")])


@pytest.mark.parametrize("rows", [20_000, 200_000])
def test_contiguous_key_update_io_is_independent_of_table_size(
    spark, store, file_bytes, rows
):
    store.commit(replace={CLUSTERED: generate_items_df(spark, "old", rows)})
    files_before = store.files(CLUSTERED)
    assert max(files_before.values()) <= 2 * file_bytes
    with only_files_with(store, CLUSTERED, range(7_000, 8_010)) as num_skipped:
        store.commit(upsert={CLUSTERED: generate_items_df(spark, "new", 7_000, 8_000)})
        store.commit(delete={CLUSTERED: spark.range(8_000, 8_010)})
    files_after = store.files(CLUSTERED)
    assert (
        num_skipped >= len(files_before) - 2 > 5
        and bytes_added(files_before, files_after) <= 3 * file_bytes
    )
    assert {
        str(Path(store.root, path)) for path in files_before.keys() - files_after.keys()
    } <= set(store.unused_paths())
    counts_df = (
        store.read(CLUSTERED)
        .selectExpr("left(name, 3) AS kind")
        .groupBy("kind")
        .count()
    )
    assert_rows(counts_df, [("new", 1_000), ("old", rows - 1_010)])


def test_sparse_upsert_rewrites_only_files_with_matching_keys(spark, store, file_bytes):
    store.commit(replace={CLUSTERED: generate_items_df(spark, "old", 0, 100_000, 2)})
    files_before = store.files(CLUSTERED)
    batch_df = items(spark, a=10, b=50_000, c=99_000, d=25_001, e=-4, f=None)
    store.commit(upsert={CLUSTERED: batch_df})
    assert (
        len(files_before.keys() - store.files(CLUSTERED).keys()) == 3
        and store.read(CLUSTERED).count() == 50_003
    )
    assert_rows(store.read(CLUSTERED, near=batch_df), batch_df.collect())


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("bigint", [None, -(2**63), -1, 0, 5, 6, 2**63 - 1]),
        ("string", [None, "", " ", "it's \\", "Zoë", "Ａ", "\U0001f600"]),
        ("date", [None, *(date(2024, month, 10) for month in range(1, 7))]),
    ],
)
def test_key_range_filter_covers_all_batch_keys(spark, kind, values):
    table_df, batch_df = (
        create_literal_df(spark, zip(keys), f"key {kind}")
        for keys in (values, values[::2])
    )
    assert_rows(
        table_df.filter(build_key_range_filter(batch_df, "key")), zip(values[::2])
    )
    assert_rows(
        table_df.filter(build_key_range_filter(batch_df, "key", most_ranges=1)),
        zip([None, *values[2:]]),
    )
    assert_rows(table_df.filter(build_key_range_filter(batch_df.limit(0), "key")), [])


@pytest.mark.parametrize(
    "key", ["id", "id - 9223372036854775807", "'no. ' || lpad(id, 9, '0')", "id * 1.50"]
)
def test_key_range_filter_splits_at_largest_gaps(spark, key):
    table_df = spark.range(50_000).selectExpr("id", f"{key} AS key")
    expected_df = table_df.filter(
        "id IN (3, 20000, 49999) OR id BETWEEN 10000 AND 12000 OR id BETWEEN 30000 AND 32000"
    )
    batch_df = expected_df.filter("id % 2 = 0 OR id IN (3, 49999)")
    assert_rows(
        table_df.filter(
            build_key_range_filter(batch_df.union(batch_df), "key", most_ranges=5)
        ),
        expected_df.collect(),
    )


def test_upsert_skips_files_between_late_arriving_keys(spark, store, file_bytes):
    store.commit(replace={CLUSTERED: generate_items_df(spark, "old", 50_000)})
    files_before = store.files(CLUSTERED)
    batch_df = generate_items_df(spark, "new", 48_000, 51_000).union(
        items(spark, a=5, b=20_000)
    )
    with only_files_with(
        store, CLUSTERED, [5, 20_000, *range(48_000, 50_000)]
    ) as num_skipped:
        store.commit(upsert={CLUSTERED: batch_df})
    assert (
        num_skipped >= len(files_before) - 5 > 10
        and store.read(CLUSTERED).count() == 51_000
    )
    assert_rows(store.read(CLUSTERED, near=batch_df), batch_df.collect())


def test_repeated_appends_keep_small_file_count_bounded(spark, store):
    max_file_count = 0
    for batch_id in range(100):
        store.commit(
            append={table: items(spark, new=batch_id) for table in (ITEMS, NOTES)}
        )
        max_file_count = max(
            max_file_count, len(store.files(ITEMS)), len(store.files(NOTES))
        )
    assert max_file_count <= MAX_SMALL_FILES
    for table in (ITEMS, NOTES):
        assert_rows(store.read(table), [(batch_id, "new") for batch_id in range(100)])


def test_last_id_persists_after_row_is_deleted(spark, store):
    store.create(NUMBERED)
    assert store.last_id(NUMBERED) == 0
    store.commit(append={NUMBERED: items(spark, a=1, b=2)})
    store.commit(delete={NUMBERED: items(spark, b=2)})
    store.compact(NUMBERED)
    assert TableStore(spark, store.root).last_id(NUMBERED) == 2
    store.commit(append={NUMBERED: items(spark, c=3)})
    assert store.last_id(NUMBERED) == 3
    store.commit(replace={NUMBERED: items(spark, a=1)})
    assert store.last_id(NUMBERED) == 1


def test_read_since_includes_all_rows_added_after_version(spark, store):
    store.commit(append={ITEMS: items(spark, a=1)})
    first_version = store.version
    store.commit(append={ITEMS: items(spark, b=2), NOTES: items(spark, c=3)})
    assert_rows(store.read_since(ITEMS, first_version), [(2, "b")])
    assert_rows(store.read_since(NOTES, first_version), [(3, "c")])
    assert_rows(store.read_since(ITEMS, store.version), [])
    store.compact(ITEMS)
    for version in (0, first_version, store.version + 1):
        assert_rows(store.read_since(ITEMS, version), [(1, "a"), (2, "b")])


def test_failed_commit_leaves_tables_unchanged(spark, store):
    store.create(ITEMS, NOTES)
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('stopped')) AS name"
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.commit(append={ITEMS: items(spark, a=1), NOTES: failing_df})
    assert_rows(TableStore(spark, store.root).read(ITEMS), [])


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = TableStore(spark, store.root)
    store.commit(replace={ITEMS: items(spark, a=1)})
    with pytest.raises(FileExistsError):
        stale_store.commit(replace={ITEMS: items(spark, b=2)})
    assert_rows(TableStore(spark, store.root).read(ITEMS), [(1, "a")])


def test_key_range_filter_merges_scattered_keys_into_few_ranges(spark):
    keys_df = spark.range(0, 1_000_000, 50).union(spark.range(5_000_000, 5_000_001))
    condition = build_key_range_filter(keys_df, "id")
    assert str(condition).count(">=") == 3
    assert spark.range(6_000_000).filter(condition).count() == 999_951 + 1
