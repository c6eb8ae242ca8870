"""Test file pruning for small incremental loads by corrupting all unrelated files while the batch is loaded."""

from contextlib import ExitStack, contextmanager

import pytest

from tablesmith.plans.bibliography.load import (
    append_authors,
    append_publications,
    load_publications,
)
from tablesmith.plans.bibliography.tables import (
    ARTICLES,
    AUTHORS,
    AUTHORS_BY_NAME,
    AUTHORSHIPS,
    JOURNALS,
)
from tablesmith.plans.warehouse import load
from tablesmith.sources.inputs import create_literal_df, read_input_stream
from tablesmith.sources.store import FILE_BYTES_SETTING, TableStore
from tablesmith.streaming import jobs
from tablesmith.streaming.backfill import run_available_now
from tests.samples import author_xml, to_publication_rows
from tests.support import (
    assert_rows,
    make_df,
    only_files_with,
    collect_rows,
    settings,
    write_rows,
)

STORED_ROW_COUNT = 24_000
ISSN = "1111-1111"


@pytest.fixture
def history(spark):
    """Yield synthetic articles for one journal, 2,000 per month. Each author has two, half the table apart."""
    with settings(spark, {FILE_BYTES_SETTING: "30000"}):
        yield spark.range(1, STORED_ROW_COUNT + 1, numPartitions=8).selectExpr(
            *(
                "id AS record_no",
                "id AS pmid",
                "id AS asid",
                f"'{ISSN}' AS issn",
                "1975 AS year",
                "1 AS day",
            ),
            *(
                "(id - 1) div 1000 % 12 + 1 AS month",
                "(id - 1) % 12000 + 1 AS aid",
                "md5(string(aid)) AS last_name",
            ),
            *(
                f"'A' AS {name}"
                for name in (
                    "fore_name",
                    "initials",
                    "suffix",
                    "volume",
                    "issue",
                    "article_title",
                )
            ),
        )


def get_last_name(history, author_id):
    return history.filter(f"aid = {author_id}").first().last_name


def record(pmid, month, *last_names):
    return (
        f'<Article PMID="{pmid}"><PubDetails><Journal><ISSN>{ISSN}</ISSN><JournalIssue><PubDate><Year>1975</Year>'
        f"<Month>{month}</Month></PubDate></JournalIssue></Journal>"
        f"<AuthorList>{''.join(author_xml(name, 'A') for name in last_names)}</AuthorList></PubDetails></Article>"
    )


def records(spark, first_record_no, *xml_records):
    return make_df(
        spark,
        "publication_xml",
        to_publication_rows(list(xml_records), first_record_no),
    )


@contextmanager
def only_files(*needed):
    with ExitStack() as stack:
        assert all([stack.enter_context(only_files_with(*args)) > 1 for args in needed])
        yield


def read_facts(warehouse):
    return (
        load.read_star(warehouse)
        .dated()
        .select("period", "num_articles", "num_authors")
    )


def test_append_and_refresh_prune_files_by_author(spark, store, tmp_path, history):
    journals = create_literal_df(spark, [(ISSN, "A", "A")], JOURNALS.schema)
    existing_name = get_last_name(history, 7)
    authors = history.filter("asid = aid")
    warehouse = TableStore(spark, tmp_path / "warehouse")
    store.commit(
        replace={
            JOURNALS: journals,
            AUTHORS: authors,
            ARTICLES: history,
            AUTHORSHIPS: history,
        }
    )
    load.build_warehouse(store, warehouse)
    append_publications(
        records(spark, STORED_ROW_COUNT + 1, record(30_000, "Mar", "first")), store
    )
    load.refresh_warehouse(store, warehouse)

    batch = records(
        spark,
        STORED_ROW_COUNT + 2,
        record(30_001, "Jan", existing_name, "second"),
        record(30_002, "Feb", existing_name),
    )
    with only_files(
        (store, AUTHORS, []),
        (store, AUTHORS_BY_NAME, [existing_name, "first"]),
        (store, ARTICLES, [7, 12_007]),
        (store, AUTHORSHIPS, [7, 12_007]),
        (warehouse, load.AUTHORSHIPS_BY_AUTHOR, [7]),
    ):
        append_publications(batch, store)
        load.refresh_warehouse(store, warehouse)
    assert_rows(
        read_facts(warehouse).filter("period <= 3"),
        [(1, 2_001, 1_001), (2, 2_001, 1_001), (3, 2_001, 1_001)],
    )
    new_authorships = (
        store.read(AUTHORSHIPS).filter("pmid > 30000").select("aid", "pmid")
    )
    assert_rows(new_authorships, [(7, 30_001), (12_002, 30_001), (7, 30_002)])


def test_append_prunes_files_by_journal(spark, store, history):
    journals = history.selectExpr(
        "format_string('%04d-%04d', pmid div 4, pmid % 4 * 1111) AS issn",
        "last_name AS title",
    )
    store.commit(replace={JOURNALS: journals.selectExpr("*", "'A' AS iso_abbr")})
    with only_files((store, JOURNALS, [ISSN])):
        append_publications(records(spark, 1, record(1, "Jan", "Ash")), store)
    assert_rows(
        store.read(JOURNALS).filter("iso_abbr IS DISTINCT FROM 'A'").select("issn"),
        [("0000-0000",)],
    )


def test_monthly_facts_micro_batch_prunes_files_by_author(
    spark, store, tmp_path, history
):
    facts = create_literal_df(
        spark,
        [(ISSN, 1975, month, 2_000, 1_000) for month in (1, 2)],
        jobs.MONTHLY_FACTS.schema,
    )
    state_tables = dict.fromkeys(
        (jobs.DATED_ARTICLES, jobs.CREDITS, jobs.CREDITS_BY_AUTHOR), history
    )
    store.commit(replace={jobs.MONTHLY_FACTS: facts, **state_tables})
    existing_name = get_last_name(history, 7)
    input_dir = tmp_path / "inbox"
    batch = to_publication_rows(
        [record(30_001, "Jan", existing_name), record(30_002, "Feb", existing_name)],
        STORED_ROW_COUNT + 1,
    )
    write_rows(input_dir / "batch.parquet", "publication_xml", batch)
    with only_files(
        (store, jobs.DATED_ARTICLES, [7, 12_007]),
        (store, jobs.CREDITS, [7, 12_007]),
        (store, jobs.CREDITS_BY_AUTHOR, [existing_name]),
    ):
        stream = jobs.monthly_facts(
            read_input_stream(spark, str(input_dir), "publication_xml"), store.root
        )
        run_available_now(stream, str(tmp_path / "checkpoint"))
    updated_facts = TableStore(spark, store.root).read(jobs.MONTHLY_FACTS)
    assert_rows(
        updated_facts, [(ISSN, 1975, 1, 2_001, 1_000), (ISSN, 1975, 2, 2_001, 1_001)]
    )


def test_sorted_copies_do_not_cause_stale_reads_after_retraction_or_reload(
    spark, store, tmp_path
):
    warehouse = TableStore(spark, tmp_path / "warehouse")
    append_publications(
        records(spark, 1, record(1, "Jan", "Ash"), record(2, "Jan", "Elm")), store
    )
    load.refresh_warehouse(store, warehouse)
    load.retract(create_literal_df(spark, [(1,)], "pmid bigint"), store, warehouse)
    append_publications(
        records(spark, 3, record(1, "Jan", "Oak"), record(3, "Feb", "Ash")), store
    )
    load.refresh_warehouse(store, warehouse)
    assert_rows(read_facts(warehouse).filter("period <= 2"), [(1, 2, 2), (2, 1, 1)])

    load_publications(records(spark, 1, record(1, "Jan", "Oak")), store)
    append_authors(records(spark, 2, record(2, "Jan", "Ash", "Oak")), store)
    assert sorted(collect_rows(store.read(AUTHORS).select("aid", "last_name"))) == [
        (1, "Oak"),
        (2, "Ash"),
    ]
