from collections import defaultdict
from datetime import datetime

import pytest

from tablesmith.plans.bibliography import load, queries
from tablesmith.plans.bibliography.records import parse_readable_records
from tablesmith.plans.bibliography.tables import (
    ARTICLES,
    AUTHORS,
    AUTHORSHIPS,
    LAYOUT_ERRORS,
    JOURNALS,
    UNREADABLE,
)
from tablesmith.sources.xml_documents import read_xml_records
from tests.models import publications as model
from tests.samples import article_xml, author_xml, to_publication_rows
from tests.support import assert_rows, make_df, read_rows, collect_rows

CUTOFF = datetime(2024, 10, 1)
ITO = author_xml("Ito", "Ann", "<Initials>A</Initials>")
ROY = author_xml("Roy", "Ben")

# Synthetic records covering each journal, date and author format; the last is intentionally truncated.
SIX_RECORDS = [
    article_xml(
        101, date="<Year>1975</Year><Month>Jan</Month><Day>05</Day>", authors=ITO + ROY
    ),
    article_xml(
        102,
        date="<Year>1975</Year><Month>Feb</Month>",
        authors=ITO.replace(">A<", ">AX<") * 2,
        journal="New",
    ),
    article_xml(
        103,
        "2222-2222",
        "<MedlineDate>1976 Jul-Aug</MedlineDate>",
        author_xml(None, None),
        journal="Beta",
    ),
    article_xml(
        104,
        None,
        "<Year>1978</Year><Month>Dec</Month>",
        author_xml("Roy", None),
        title="<i>In</i> it",
    ),
    article_xml(105, "2222-2222", "<MedlineDate>1976-1977</MedlineDate>", ROY),
    article_xml(106, "2222-2222", "<Year>1976</Year><Season>Spring</Season>"),
    "<Article PMID=",
]


@pytest.fixture
def records(data_dir):
    return model.records_in(data_dir)


def contents(store):
    return {
        name: sorted(collect_rows(store.read(table)), key=repr)
        for name, table in store.tables.items()
    }


def test_load_publications(run, data_dir, records):
    journals = model.journals(records)
    authorships_by_pmid = defaultdict(list)
    for asid, aid, pmid, *name in model.authorships(records):
        authorships_by_pmid[pmid].append((asid, aid, *name))
    authorships_by_pmid[None] = [(None, None, None, None)]
    expected = [
        (
            r.record_no,
            asid,
            r.pmid,
            r.issn,
            journals[r.issn][0],
            r.year,
            r.month,
            r.day,
            r.title,
            *author,
        )
        for r in records
        for asid, *author in authorships_by_pmid[r.pmid]
    ]
    assert_rows(run(queries.load_publications, data_dir), expected)


def test_preview_stored_tables(run, data_dir, records):
    articles = [
        (
            r.record_no,
            r.pmid,
            r.issn,
            r.volume,
            r.issue,
            r.year,
            r.month,
            r.day,
            r.title,
        )
        for r in records
    ]
    rows_by_table = {
        "journals": sorted(
            (issn, *journal) for issn, journal in model.journals(records).items()
        ),
        "authors": list(model.authors(records).values()),
        "articles": articles,
        "authorships": [row[:3] for row in model.authorships(records)],
    }
    expected = [
        (
            name,
            position,
            len(rows),
            [None if value is None else str(value) for value in row],
        )
        for name, rows in rows_by_table.items()
        for position, row in enumerate(rows[:100], 1)
    ]
    assert_rows(run(queries.preview_stored_tables, data_dir), expected)


def test_loads_valid_records_and_quarantines_malformed_records(spark, store, tmp_path):
    # Synthetic records with two intentional errors: the second is truncated and the last is Latin-1 encoded.
    records = [article_xml(n).encode() for n in range(100)] + [
        article_xml(100, title="Café").encode("latin-1")
    ]
    records[1] = records[1][:150]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.xml").write_bytes(
        b"<Publications>%b</Publications>" % b"".join(records)
    )
    records_df = read_xml_records(spark, str(tmp_path / "in"), "Article")
    load.load_publications(records_df, store)
    load.append_documents(records_df, store)
    assert_rows(
        store.read(ARTICLES).select("pmid"), [(n,) for n in range(100) if n != 1]
    )
    quarantined_df = store.read(UNREADABLE).select(
        "source_file", "position", "record_xml"
    )
    assert_rows(
        quarantined_df, [("a.xml", 2, records[1]), ("a.xml", 101, records[100])]
    )
    preview_df = load.preview_tables(store, 2).filter("table_name = 'articles'")
    assert_rows(
        preview_df.selectExpr("position", "total_rows", "cells[1]"),
        [(1, 99, "0"), (2, 99, "2")],
    )


def test_validate_xml_records(run, data_dir):
    roots = {
        row["record_no"]: model.parse_article_root(row["record_xml"])
        for row in read_rows(data_dir, "publication_xml")
    }
    expected = [
        (n, error)
        for n, root in roots.items()
        for error in (model.faults(root) if root else ["unreadable"])
    ]
    assert_rows(run(queries.validate_xml_records, data_dir), expected)


def test_extract_journals(run, data_dir, records):
    expected = [(issn, *journal) for issn, journal in model.journals(records).items()]
    assert_rows(run(queries.extract_journals, data_dir), expected)


def test_extract_authors(run, data_dir, records):
    assert_rows(run(queries.extract_authors, data_dir), model.authors(records).values())


def test_extract_articles(run, data_dir, records):
    expected = [
        (
            r.record_no,
            r.pmid,
            r.issn,
            r.volume,
            r.issue,
            r.year,
            r.month,
            r.day,
            r.title,
        )
        for r in records
    ]
    assert_rows(run(queries.extract_articles, data_dir), expected)


def test_extract_authorships(run, data_dir, records):
    assert_rows(
        run(queries.extract_authorships, data_dir),
        [row[:3] for row in model.authorships(records)],
    )


def test_articles_carry_forward(run, data_dir, records):
    articles = model.forward_fill(records)
    expected = [
        (r.record_no, r.pmid, r.issn, r.volume, r.issue, r.year, r.month, r.day)
        for r in articles
    ]
    assert_rows(run(queries.articles_carry_forward, data_dir), expected)


def test_flatten_author_entries(run, data_dir, records):
    expected = [
        (r.record_no, position, r.pmid, r.list_complete, *entry)
        for r in records
        for position, entry in list(
            enumerate((entry.as_given for entry in r.authors), 1)
        )
        or [(0, [None] * 5)]
    ]
    assert_rows(run(queries.flatten_author_entries, data_dir), expected)


def test_check_article_keys(run, data_dir, records):
    first_by_pmid, expected = {}, []
    for r in records:
        version = (r.issn, r.year, r.month, r.day, r.volume, r.issue, r.title)
        first_record_no, first_version = first_by_pmid.setdefault(
            r.pmid, (r.record_no, version)
        )
        if r.pmid is None:
            expected.append((r.record_no, None, "missing_key", None))
        elif first_record_no != r.record_no:
            expected.append(
                (
                    r.record_no,
                    r.pmid,
                    "copy" if version == first_version else "conflict",
                    first_record_no,
                )
            )
    assert_rows(run(queries.check_article_keys, data_dir), expected)


def test_upsert_articles(run, data_dir, records):
    latest_by_pmid = {
        r.pmid: r
        for r in sorted(records, key=lambda r: r.received_at)
        if r.pmid is not None
    }
    existing_pmids, incoming_pmids = (
        {r.pmid for r in records if (r.received_at < CUTOFF) == before_cutoff}
        for before_cutoff in (True, False)
    )
    change_types = {
        pmid: "replaced" if pmid in existing_pmids else "inserted"
        for pmid in incoming_pmids
    }
    expected = [
        (
            pmid,
            r.record_no,
            r.issn,
            r.year,
            r.month,
            r.day,
            r.title,
            change_types.get(pmid, "kept"),
        )
        for pmid, r in latest_by_pmid.items()
    ]
    assert_rows(run(queries.upsert_articles, data_dir), expected)


def test_append_new_authors(run, data_dir, records):
    existing_count = len(model.authors([r for r in records if r.received_at < CUTOFF]))
    authors = model.authors(sorted(records, key=lambda r: r.received_at >= CUTOFF))
    assert_rows(
        run(queries.append_new_authors, data_dir),
        [(*row, row[0] > existing_count) for row in authors.values()],
    )


def test_sample_records_produce_expected_tables(spark, store):
    load.load_publications(
        make_df(spark, "publication_xml", to_publication_rows(SIX_RECORDS)), store
    )
    assert_rows(
        store.read(JOURNALS),
        [
            ("1111-1111", "Alpha", "Alp"),
            ("2222-2222", "Beta", "Bet"),
            ("0000-0000", "unknown", "unknown"),
        ],
    )
    assert_rows(
        store.read(AUTHORS).drop("suffix"),
        [
            (1, "Ito", "Ann", "A"),
            (2, "Roy", "Ben", "None"),
            (3, "None", "None", "None"),
            (4, "Roy", "None", "None"),
        ],
    )
    pairs = [(1, 101), (2, 101), (1, 102), (3, 103), (4, 104), (2, 105), (None, 106)]
    assert_rows(
        store.read(AUTHORSHIPS), [(asid, *pair) for asid, pair in enumerate(pairs, 1)]
    )
    dates = [
        (1975, 1, 5),
        (1975, 2, 0),
        (1976, 7, 0),
        (1978, 12, 0),
        (1976, None, 0),
        (1976, 0, 0),
    ]
    assert collect_rows(store.preview(ARTICLES).select("year", "month", "day")) == dates
    assert_rows(store.read(LAYOUT_ERRORS), [(4, "unexpected_element")])
    assert_rows(
        store.read(UNREADABLE),
        [(*to_publication_rows([SIX_RECORDS[-1].encode()], 7)[0], None, None)],
    )


@pytest.mark.parametrize(
    "job",
    [
        load.load_publications,
        load.append_publications,
        load.append_authors,
        load.merge_articles,
    ],
)
def test_load_is_idempotent(spark, store, job):
    records_df = make_df(spark, "publication_xml", to_publication_rows(SIX_RECORDS))
    job(records_df, store)
    after_first_run = contents(store)
    job(records_df, store)
    assert contents(store) == after_first_run


def test_late_arriving_record_does_not_overwrite_newer_article(spark, store):
    for record_no, day, title in [(1, 20, "newer"), (2, 10, "older")]:
        row = (
            record_no,
            "one.xml",
            datetime(2024, 5, day),
            article_xml(7, title=title),
        )
        load.merge_articles(make_df(spark, "publication_xml", [row]), store)
    assert_rows(store.read(load.CURRENT_ARTICLES).select("article_title"), [("newer",)])


def test_parser_accepts_namespace_prefixes_and_ignores_external_entities(
    spark, tmp_path
):
    (tmp_path / "outside.txt").write_text("outside")
    # A synthetic record that tries to read a local file through an XML external entity (XXE).
    prolog = f'<!DOCTYPE Article [<!ENTITY e SYSTEM "file://{tmp_path}/outside.txt">]>'
    rows = to_publication_rows(
        [
            article_xml(1, title="a <m:math>b</m:math>"),
            prolog + article_xml(2, title="[&e;]"),
        ]
    )
    assert_rows(
        parse_readable_records(
            make_df(spark, "publication_xml", rows), "article_title"
        ),
        [("a b",), ("[]",)],
    )
