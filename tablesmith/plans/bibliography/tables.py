"""Bibliography table definitions and the transformations that derive them from parsed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from tablesmith.operators.changes import with_unknown_member
from tablesmith.operators.joins import lookup
from tablesmith.operators.ordered import carry_forward, build_new_members
from tablesmith.operators.selection import first_per_key
from tablesmith.plans.bibliography.records import (
    FIELDS,
    MISSING_NAME,
    UNKNOWN_ISSN,
    UNKNOWN_TITLE,
    parse_readable_records,
)
from tablesmith.sources.store import Table

JOURNALS = Table(
    "journals",
    "issn string, title string, iso_abbr string",
    key=("issn",),
    clustered=True,
)
AUTHORS = Table(
    "authors",
    "aid bigint, last_name string, fore_name string, initials string, suffix string",
    ("aid",),
    serial="aid",
)
AUTHORS_BY_NAME = Table(
    "authors_by_name",
    "aid bigint, last_name string, fore_name string",
    key=("last_name", "fore_name"),
    clustered=True,
    serial="aid",
)
ARTICLES = Table(
    "articles",
    "record_no bigint, pmid bigint, issn string, volume string, issue string, "
    "year int, month int, day int, article_title string",
    key=("record_no",),
)
AUTHORSHIPS = Table(
    "authorships", "asid bigint, aid bigint, pmid bigint", key=("asid",), serial="asid"
)
# Quarantined records are stored as raw bytes, which may not be valid text.
QUARANTINE_SCHEMA = (
    "record_no bigint, source_file string, received_at timestamp_ntz, record_xml binary"
)
UNREADABLE = Table(
    "unreadable_records",
    f"{QUARANTINE_SCHEMA}, path string, position bigint",
    key=("record_no",),
)
LAYOUT_ERRORS = Table(
    "layout_faults", "record_no bigint, fault string", key=("record_no", "fault")
)

# Parsed columns required by each transformation.
JOURNAL_COLUMNS = ("record_no", "issn", "journal_title", "iso_abbr")
ARTICLE_COLUMNS = (
    "record_no",
    "pmid",
    "issn",
    "volume",
    "issue",
    "year",
    "month",
    "day",
    "article_title",
)
AUTHOR_COLUMNS = ("record_no", "pmid", "authors")
FORWARD_FILL_COLUMNS = (*ARTICLE_COLUMNS[:-1], "issn_text", "year_text", "date_text")

# An author's natural key is the exact name pair; surrogate keys are assigned in order of appearance.
NAME = ("last_name", "fore_name")
APPEARANCE_ORDER = ("record_no", "position")


def journals(parsed: DataFrame) -> DataFrame:
    """Return the first journal entry for each ISSN, plus a placeholder for records without an ISSN."""
    deduplicated = first_per_key(
        parsed.select(*JOURNAL_COLUMNS), ["issn"], ["record_no"]
    )
    unknown_member = {
        "issn": UNKNOWN_ISSN,
        "title": UNKNOWN_TITLE,
        "iso_abbr": UNKNOWN_TITLE,
    }
    return with_unknown_member(
        deduplicated.selectExpr("issn", "journal_title AS title", "iso_abbr"),
        "issn",
        unknown_member,
    )


def explode_authors(parsed: DataFrame, *columns: str) -> DataFrame:
    """Explode ``authors`` into one row per entry, keeping ``columns`` and filling in missing name parts."""
    entries = parsed.selectExpr(*columns, "posexplode(authors) AS (position, author)")
    name_exprs = (
        f"coalesce(author.{part}, '{MISSING_NAME}') AS {part}"
        for part in (*NAME, "initials", "suffix")
    )
    return entries.selectExpr(*columns, "position + 1 AS position", *name_exprs)


def find_new_authors(
    parsed: DataFrame, existing: DataFrame, last_aid: int = 0
) -> DataFrame:
    """Return the first occurrence of each author not in ``existing``, with ids continuing after ``last_aid``."""
    authors = build_new_members(
        explode_authors(parsed, "record_no"),
        existing,
        NAME,
        APPEARANCE_ORDER,
        "aid",
        last_aid,
    )
    return authors.select(*AUTHORS.schema.names)


def find_new_authorships(
    parsed: DataFrame, authors: DataFrame, existing: DataFrame, last_asid: int = 0
) -> DataFrame:
    """Return the author-pmid pairs not in ``existing``. A record without authors gets a null ``aid``."""
    with_authors = explode_authors(parsed, "record_no", "pmid").join(
        authors.select("aid", *NAME), list(NAME)
    )
    without_authors = parsed.filter("size(authors) = 0").selectExpr(
        "bigint(NULL)", "pmid", "record_no", "0"
    )
    pairs = with_authors.select("aid", "pmid", *APPEARANCE_ORDER).union(without_authors)
    return build_new_members(
        pairs, existing, ["aid", "pmid"], APPEARANCE_ORDER, "asid", last_asid
    ).select(*AUTHORSHIPS.schema.names)


def author_entries(parsed: DataFrame) -> DataFrame:
    """Flatten the raw author lists into one row per entry. A record without authors gets one row at position 0."""
    entries = parsed.selectExpr(
        "*", "posexplode_outer(author_entries) AS (position, entry)"
    )
    return entries.selectExpr(
        "record_no",
        "coalesce(position + 1, 0) AS position",
        "pmid",
        "list_complete",
        "entry.valid",
        "entry.last_name",
        "entry.fore_name",
        "entry.collective_name",
        "array_compact(entry.affiliations) AS affiliations",
    )


def list_document_contents(records: DataFrame) -> DataFrame:
    """Summarize each readable XML record, identified by its document's ``path`` and its position."""
    return parse_readable_records(records, "path", "position", *FIELDS).selectExpr(
        "path",
        "position",
        "pmid_text",
        "issns",
        "article_title",
        "size(author_entries) AS author_count",
    )


def forward_fill_articles(parsed: DataFrame) -> DataFrame:
    """Forward-fill the fields that a record does not set from the previous record, matching the legacy load.

    Only a record with an ISSN sets its volume, issue and date, and it sets the year only if it provides one.
    """
    has_issn = "issn_text IS NOT NULL"
    update_conditions = dict.fromkeys(("volume", "issue", "month", "day"), has_issn)
    update_conditions["year"] = (
        f"{has_issn} AND coalesce(year_text, date_text) IS NOT NULL"
    )
    return carry_forward(parsed, "record_no", update_conditions).drop(
        "issn_text", "year_text", "date_text"
    )


def find_article_key_violations(articles: DataFrame) -> DataFrame:
    """Return pmid violations, each a ``copy`` of the pmid's first record, a ``conflict`` or a ``missing_key``."""
    versions = articles.select(
        "record_no", "pmid", struct(*ARTICLE_COLUMNS[2:]).alias("version")
    )
    keyed = versions.filter("pmid IS NOT NULL")
    first_versions = keyed.groupBy("pmid").agg(
        F.min("record_no").alias("first_record_no"),
        min_by("version", "record_no").alias("first_version"),
        count("*").alias("records"),
    )
    duplicates = lookup(
        keyed, first_versions.filter("records > 1"), ["pmid"], "inner"
    ).filter("record_no > first_record_no")
    return duplicates.selectExpr(
        "record_no",
        "pmid",
        "IF(version <=> first_version, 'copy', 'conflict') AS problem",
        "first_record_no",
    ).union(
        articles.filter("pmid IS NULL").selectExpr(
            "record_no", "pmid", "'missing_key'", "NULL"
        )
    )
