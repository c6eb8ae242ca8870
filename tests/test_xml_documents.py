"""Tests for the XML document reader. All records are synthetic, and many are deliberately malformed."""

from hashlib import sha256
from random import Random

import pytest

from tablesmith.plans.bibliography.load import append_documents, read_ingested_records
from tablesmith.plans.bibliography.records import parse_records
from tablesmith.sources.xml_documents import read_xml_records
from tests.models.publications import parse_article_root
from tests.samples import article_xml, generate_publication_rows
from tests.support import assert_rows, settings

TITLES = [
    "Plain",
    "A --> B",
    "one -- two",
    "<![CDATA[a & b]]>",
    "x<!-- note -->y",
    "a ?> b",
    "Zoë\n<i>x</i>",
]
CORRUPTIONS = [
    lambda xml, rng: xml[: rng.randrange(len("<Article P"), len(xml))],
    lambda xml, rng: xml
    + rng.choice([" junk", "<!-- cut", "<![CDATA[", "<?note", "<Other/>", "&", "\0"]),
    lambda xml, rng: xml
    + rng.choice(
        ["</Article>", "\n</Article>", "</Publications>", "<!-- fine -->", " \n"]
    ),
    lambda xml, rng: xml.replace(
        "</Article>", rng.choice(["</Articel>", "", "</Article"])
    ),
    lambda xml, rng: xml.replace(
        "</AuthorList>", rng.choice(["R & D", "<", "<Article/>", "]]>"])
    ),
]


def read(spark, input_dir, split_bytes):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": f"{split_bytes}"}):
        return read_xml_records(spark, str(input_dir), "Article")


def write(path, records, before="<Publications>", after="</Publications>"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(f"{before}{'\n'.join(records)}{after}".encode())


@pytest.mark.parametrize("split_bytes", [1_500, 2**27])
def test_documents_round_trip_regardless_of_split_size(spark, tmp_path, split_bytes):
    records = [
        row[3]
        for row in generate_publication_rows(Random(4), 160)
        if parse_article_root(row[3])
    ]
    documents = {
        "a 1%+.xml": records[:90],
        "b.xml": [],
        "c.xml": [*records[90:], '<Article PMID="1"/>'],
    }
    prolog = '\ufeff<?xml version="1.0"?><!DOCTYPE Publications [<!ELEMENT Article ANY>]><!-- <Article></Article> -->'
    for name, articles in documents.items():
        (tmp_path / name).write_bytes(
            f"{prolog}<Publications>{'\n  '.join(articles)}</Publications>".encode()
        )
    rows = [
        (name, position, xml)
        for name, articles in documents.items()
        for position, xml in enumerate(articles, 1)
    ]
    expected = [(record_no, *row) for record_no, row in enumerate(rows, 1)]
    actual_df = read(spark, tmp_path, split_bytes)
    assert_rows(
        actual_df.select("record_no", "source_file", "position", "record_xml"), expected
    )


def test_malformed_records_are_flagged_unreadable(spark, tmp_path):
    # Synthetic document: the second record deliberately contains an invalid byte, and the fourth is truncated.
    records = [
        article_xml(n, title="BAD" if n == 2 else "Fine").encode() for n in range(1, 5)
    ]
    (tmp_path / "cut.xml").write_bytes(
        b"<Publications>" + b"".join(records).replace(b"BAD", b"\xff")[:-40]
    )
    parsed_df = parse_records(
        read_xml_records(spark, str(tmp_path), "Article"), "record_no", "pmid"
    )
    assert_rows(
        parsed_df, [(True, 1, 1), (False, 2, None), (True, 3, 3), (False, 4, None)]
    )


@pytest.mark.parametrize("split_bytes", [2_000, 2**27])
def test_truncated_record_does_not_affect_other_records(spark, tmp_path, split_bytes):
    # Synthetic records, deliberately truncated inside a tag, a text node, a CDATA section and a comment.
    records = [
        article_xml(n, title="<![CDATA[a & b]]><!-- note -->") for n in range(100)
    ]
    truncate_after = {
        1: "<Journal>",
        2: "PMI",
        30: "CDATA[a",
        50: "<!-- no",
        70: "</Journal><Article",
        99: "Alp",
    }
    for n, marker in truncate_after.items():
        records[n] = records[n][: records[n].index(marker) + len(marker)]
    commented_out = f"<!-- {''.join(article_xml(n) for n in range(200, 215))} -->"
    body = "\n".join([*records[:9], commented_out, *records[9:]])
    (tmp_path / "a.xml").write_text(f"<Publications>{body}</Publications>")
    assert_rows(
        read(spark, tmp_path, split_bytes).select("position", "record_xml"),
        enumerate(records, 1),
    )


@pytest.mark.parametrize("split_bytes", [900, 2**27])
def test_trailing_bytes_are_assigned_to_preceding_record(
    spark, store, tmp_path, split_bytes
):
    records = [
        article_xml(n, title="A --> B" if n == 10 else "Fine") for n in range(1, 12)
    ]
    suffixes = [
        "</Article><!-- cut",
        "</Article> junk",
        "</Article></Article>",
        "</Articel>",
    ]
    expected = []
    for file_no, (suffix, position) in enumerate(
        (suffix, position) for suffix in suffixes for position in (2, 11)
    ):
        malformed = records[position - 1].replace("</Article>", suffix)
        write(
            tmp_path / f"in/{file_no}.xml",
            [malformed if n == position else xml for n, xml in enumerate(records, 1)],
        )
        expected += [
            (file_no, n, "loaded", n, None) for n in range(1, 12) if n != position
        ]
        expected.append(
            (
                file_no,
                position,
                "quarantined",
                None,
                sha256(malformed.encode()).hexdigest(),
            )
        )
    append_documents(read(spark, tmp_path / "in", split_bytes), store)
    actual = read_ingested_records(store).selectExpr(
        "int(substr(path, -5, 1))", "position", "status", "pmid", "digest"
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("split_bytes", [5_000, 2**27])
def test_random_corruption_yields_one_row_per_input_record(
    spark, tmp_path, split_bytes
):
    rng, expected = Random(split_bytes), []
    for name in map("{}.xml".format, range(20)):
        records = [
            article_xml(n, title=rng.choice(TITLES)) for n in range(rng.randrange(80))
        ]
        corruption_rate = rng.choice([0.1, 0.5, 1])
        records = [
            rng.choice(CORRUPTIONS)(xml, rng) if rng.random() < corruption_rate else xml
            for xml in records
        ]
        write(tmp_path / name, records)
        expected += [
            (name, n, bool(parse_article_root(xml)), xml.rstrip(" \n"))
            for n, xml in enumerate(records, 1)
        ]
    parsed_df = parse_records(
        read(spark, tmp_path, split_bytes), "source_file", "position", "record_xml"
    )
    assert_rows(
        parsed_df.select("source_file", "position", "readable", "record_xml"), expected
    )


def test_strips_only_root_tags_and_complete_comments(spark, tmp_path):
    xml1 = article_xml(1)
    xml2 = article_xml(2)
    cdata_xml = article_xml(3, title=f"<![CDATA[\n{article_xml(4)}\n]]>")
    malformed = xml2.replace("</Article>", "</Articel>")
    write(
        tmp_path / "a", [xml1, xml2], "<ArticleSet>", "</ArticleSet >\n<!-- end -->\n"
    )
    write(tmp_path / "b", [xml1, xml2], after="\n</Publi")
    write(tmp_path / "c", [xml1, malformed], after="")
    write(
        tmp_path / "d",
        [xml1, f"<!-- one <Article> each --><!--\n{xml2}\n{xml2}\n-->", xml2],
    )
    write(
        tmp_path / "e",
        [xml1, cdata_xml],
        "<!DOCTYPE Publications [<!-- an <Article> -->]><Publications>",
    )
    second_records = {"a": xml2, "b": xml2, "c": malformed, "d": xml2, "e": cdata_xml}
    expected = [
        (name, *row)
        for name, second_xml in second_records.items()
        for row in enumerate([xml1, second_xml], 1)
    ]
    assert_rows(
        read(spark, tmp_path, 2**27).select("source_file", "position", "record_xml"),
        expected,
    )
