import pyarrow.parquet as pq
import pytest

from tablesmith import cli
from tablesmith.plans.tags.store import TagStore
from tablesmith.sources.store import Table, TableStore
from tests.samples import article_xml, generate_edge_case_tables
from tests.support import assert_rows, read_rows, write_rows, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("source"), **generate_edge_case_tables(seed=3)
    )


def run(*args):
    cli.main([str(arg) for arg in args])


def test_xml_to_reports_end_to_end(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.xml").write_text(
        f"<Publications>{article_xml(1)}{article_xml(2, issn=None)}</Publications>"
    )
    run(
        "journal-reports",
        tmp_path / "in",
        tmp_path / "out",
        "--xml",
        "--years",
        1975,
        1975,
    )
    run("export-table", tmp_path / "out/reports", "top_journals", tmp_path / "top")
    assert pq.read_table(tmp_path / "top").column("issn").to_pylist() == [
        "0000-0000",
        "1111-1111",
    ]
    run("show", tmp_path / "out/bibliography")
    assert "Alpha" in capsys.readouterr().out

    run(
        "retract",
        tmp_path / "out/bibliography",
        tmp_path / "out/warehouse",
        "--pmids",
        2,
        2,
        99,
    )
    run("preview", tmp_path / "out/bibliography", "--rows", 1)
    assert "[1, 1, 1111-1111" in capsys.readouterr().out
    run(
        "warehouse-reports",
        tmp_path / "out/warehouse",
        tmp_path / "later",
        "--years",
        1975,
        1975,
    )
    run("export-table", tmp_path / "later", "leader_shares", tmp_path / "chart")
    chart = pq.read_table(tmp_path / "chart", columns=["issn", "share"])
    assert chart.to_pylist() == [{"issn": "1111-1111", "share": 1}]
    query = "SELECT DISTINCT title FROM journals JOIN journal_facts USING (issn) WHERE num_articles >= :least"
    store_args = ["--stores", tmp_path / "out/bibliography", tmp_path / "out/warehouse"]
    run(
        "sql",
        query,
        *store_args,
        "--parameter",
        "least",
        1,
        "--out",
        tmp_path / "answer",
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"title": "Alpha"}]


def test_ingest_appends_new_documents_and_skips_duplicates(spark, tmp_path):
    # The first folder is ingested twice. Two other documents share its file name, and one also has identical records.
    documents = [
        ("first", "z.xml", 1),
        ("second", "z.xml", 1),
        ("second", "a.xml", 2),
        ("second/late", "z.xml", 3),
    ]
    for folder, name, pmid in documents:
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / name).write_text(
            f"<Publications>{article_xml(pmid)}</Publications>"
        )
    run("publications", "append", tmp_path / "first", tmp_path / "out", "--xml")
    run(
        "ingest",
        tmp_path / "out",
        "--deliveries",
        tmp_path / "first",
        tmp_path / "second",
    )
    run("compact", tmp_path / "out", "articles")
    articles_df = TableStore(spark, tmp_path / "out").read(Table("articles"))
    # The skipped duplicate leaves a gap in the record_no sequence.
    assert_rows(
        articles_df.select("record_no", "pmid"), [(1, 1), (3, 2), (4, 3), (5, 1)]
    )


def test_tag_commands_load_fetch_and_clear_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/Hut #lake #dusk.jpg").write_bytes(b"x")
    run("set-up-tags", tmp_path / "root")
    run("load-tags", tmp_path / "in", tmp_path / "root", "--folders", "--manifest")
    store = TagStore(spark, tmp_path / "root")
    assert_rows(store.listing().select("path"), [("lake/Hut.jpg",), ("dusk/Hut.jpg",)])
    run(
        "fetch-tags",
        tmp_path / "root",
        "--tags",
        "#lake",
        "--out",
        tmp_path / "fetched",
    )
    assert pq.read_table(tmp_path / "fetched")["content"].to_pylist() == [b"x"]
    run("clear-tags", tmp_path / "root")
    assert_rows(store.listing(), [])
    stdout = capsys.readouterr().out
    assert "no file was removed" in stdout and "generation-" in stdout


@pytest.mark.parametrize(
    ("command", "options", "table", "condition"),
    [
        (
            "publications validate",
            "--preview",
            "faulty_records",
            "faults = array('unreadable')",
        ),
        (
            "store-reports",
            "--countries brazil",
            "buyers_in_countries",
            "country = 'brazil'",
        ),
        ("genre-revenue", "", "genre_dimension", "genre_id IS NULL"),
        ("discount", "--factor 0.85", "invoices", "disc_price = 10.4975"),
        ("course-changes insert-by-keys", "", "link", "module_number = '0007'"),
        ("add-amounts", "", "unmatched_requests", "track_id = -5"),
        ("adjust-prices", "--own-lines", "failed_requests", "reason = 'other_track'"),
    ],
)
def test_job_writes_output_tables(
    spark, source, tmp_path, command, options, table, condition
):
    run(*command.split(), source, tmp_path, *options.split())
    assert (
        not TableStore(spark, tmp_path).read(Table(table)).filter(condition).isEmpty()
    )


def test_stream_once_processes_available_data(spark, tmp_path):
    requests = generate_edge_case_tables()["price_requests"]
    write_rows(tmp_path / "inbox/first.parquet", "price_requests", requests)
    run(
        "stream",
        "daily-requests",
        tmp_path / "inbox",
        tmp_path / "target",
        tmp_path / "checkpoint",
        "--once",
    )
    daily_df = TableStore(spark, tmp_path / "target").read(Table("daily_requests"))
    assert_rows(daily_df.selectExpr("sum(requests)"), [(len(set(requests)),)])


def test_sql_joins_stored_derived_and_inline_inputs(source, tmp_path):
    query = """SELECT label, invoice_id FROM {totals} JOIN {invoices} USING (invoice_id)
        JOIN {labels} USING (invoice_id) WHERE label <> :skipped"""
    input_args = [
        "--result",
        "totals",
        "invoice_totals",
        source,
        "--table",
        "invoices",
        f"{source}/invoices.parquet",
    ]
    input_args += [
        "--rows",
        "labels",
        "invoice_id bigint, label string",
        '[[1, "one"], [2, "two"]]',
    ]
    run(
        "sql",
        query,
        *input_args,
        "--parameter",
        "skipped",
        '"two"',
        "--out",
        tmp_path / "out",
    )
    assert pq.read_table(tmp_path / "out").to_pylist() == [
        {"label": "one", "invoice_id": 1}
    ]


def test_named_query_prints_result(source, capsys):
    run("query", "average_tenure", source)
    hired_count = sum(
        row["hire_date"] is not None for row in read_rows(source, "employees")
    )
    assert f" {hired_count}|" in capsys.readouterr().out
