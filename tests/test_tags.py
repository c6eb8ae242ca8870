from pathlib import Path

import pytest

from tablesmith.plans.tags import index, queries, sql
from tablesmith.plans.tags.store import MANIFEST, QUARANTINE, TagStore
from tests.samples import START
from tests.support import assert_matches_sql, assert_rows, make_df

SQL_BY_QUERY = {
    queries.extract_tags: sql.EXTRACT_TAGS,
    queries.ingest_manifest: sql.INGEST_MANIFEST,
    queries.reject_bad_names: sql.REJECT_BAD_NAMES,
    queries.store_files_by_tag: sql.STORE_FILES_BY_TAG,
    queries.fetch_tag_objects: sql.FETCH_TAG_OBJECTS,
    queries.reset_tag_store: sql.RESET_TAG_STORE,
    queries.tag_index: sql.TAG_INDEX,
    queries.tag_usage: sql.TAG_USAGE,
    queries.suggest_tags: sql.SUGGEST_TAGS,
}

FILENAME_CASES = [
    ("Hut.jpg #lake #dusk", ["lake", "dusk"], "Hut.jpg", None),
    ("Hut ###lake #dusk.jpg", ["lake", "dusk"], "Hut.jpg", None),
    ("old hut #lake.tar.gz ", ["hut", "lake"], "oldhut.tar.gz", None),
    ("Hut #k++ #k++.png", ["k++", "k++"], "Hut.png", None),
    (" #lake #dusk.jpg", ["lake", "dusk"], ".jpg", "blank_name"),
    ("Hut#lake.png", [], "Hutlake.png", "no_tags"),
    ("old hut.png", [], "oldhut.png", "no_tags"),
]


def make_uploads_df(spark, *files):
    return make_df(
        spark,
        "tagged_files",
        [(n, "in", name, START, content) for n, (name, content) in enumerate(files)],
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(run, sql_dir, query):
    assert_matches_sql(run(query, sql_dir), sql_dir, SQL_BY_QUERY[query])


def test_parse_file_names(spark):
    parsed_df = index.parse_file_names(
        make_uploads_df(spark, *((row[0], b"") for row in FILENAME_CASES))
    )
    assert_rows(parsed_df.select("file_name", "tags", "name", "reason"), FILENAME_CASES)


def test_load_does_not_overwrite_existing_objects(spark, tmp_path):
    store = TagStore(spark, tmp_path)
    for content in (b"first", b"second"):
        store.load(
            make_uploads_df(spark, ("Hut.jpg #007", content), ("plain.png", b"")),
            with_manifest=True,
        )
    store.load(make_uploads_df(spark, ("Hut #007 #7.jpg", b"third")))
    objects_df = store.read().select("tag", "name", "content")
    assert_rows(objects_df, [("007", "Hut.jpg", b"first"), ("7", "Hut.jpg", b"third")])
    assert_rows(store.fetch("#007").select("content"), [(b"first",)])
    assert_rows(
        store.read(QUARANTINE).select("file_name", "reason"), [("plain.png", "no_tags")]
    )
    assert_rows(
        store.read(MANIFEST), [(0, "Hut.jpg", "007", "in", "Hut.jpg #007", START)]
    )
    assert sorted(path.name for path in tmp_path.glob("*/objects/*=*")) == [
        "tag_folder=007",
        "tag_folder=7",
    ]


def test_fetch_matches_tags_exactly_and_prunes_partitions(spark, tmp_path):
    TagStore(spark, tmp_path).load(
        make_uploads_df(spark, ("Hut.jpg #007 #k++", b"x"), ("Nil.txt #k++ #7", b""))
    )
    for pruned_file in tmp_path.glob("*/objects/*=7/*.parquet"):
        pruned_file.write_bytes(b"deliberately corrupted, made up for the test")
    store = TagStore(spark, tmp_path)
    expected = [
        ("007", "Hut.jpg", 1, b"x"),
        ("k++", "Hut.jpg", 1, b"x"),
        ("k++", "Nil.txt", 0, b""),
    ]
    assert_rows(store.fetch("#007", "k++", "#k++", "K++", "k.*").drop("path"), expected)
    assert_rows(store.fetch(), [])


def test_orphan_files_from_interrupted_load_are_not_committed(spark, tmp_path):
    store = TagStore(spark, tmp_path)
    store.load(make_uploads_df(spark, ("Hut.jpg #lake", b"")))
    [data_file] = tmp_path.glob("*/objects/*=lake/*.parquet")
    orphan_file = (
        data_file.parents[1]
        / "_temporary/0/task_1_0001_m_000000"
        / data_file.parent.name
        / "part-left.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(data_file.read_bytes())
    store.load(make_uploads_df(spark, ("Hut.jpg #lake #dusk", b"")))
    assert_rows(store.listing().select("path"), [("lake/Hut.jpg",), ("dusk/Hut.jpg",)])


def test_clear_deletes_only_files_written_by_same_run(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the store's")
    first_store = TagStore(spark, tmp_path)
    first_store.load(make_uploads_df(spark, ("Hut.jpg #lake", b"x")))
    assert first_store.clear() == [] and not list(tmp_path.rglob("*.parquet"))

    first_store.load(make_uploads_df(spark, ("Hut.jpg #lake", b"x")))
    [unused_path] = TagStore(spark, tmp_path).clear()
    assert (
        list(Path(unused_path).rglob("*.parquet")) and (tmp_path / "notes.txt").exists()
    )
    assert_rows(first_store.summary(), [(0, 0, 0, True)])
