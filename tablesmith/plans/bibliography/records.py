"""Define the XML layout of citation records and parse their fields into columns."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tablesmith.functions.dates import parse_partial_date
from tablesmith.functions.text import parse_digits
from tablesmith.operators.xml import (
    attribute,
    each,
    extract_fields,
    layout_faults,
    struct,
    text,
)
from tablesmith.sources.inputs import read_table, repartition_small_scan

RECORD_TAG = "Article"

# Placeholders for the journal ISSN and title of records without an ISSN, and for missing name parts.
UNKNOWN_ISSN = "0000-0000"
UNKNOWN_TITLE = "unknown"
MISSING_NAME = "None"

# Expected record layout: each element's required @attributes, then its children in order (* means zero or more).
LAYOUT = {
    "Article": "@PMID PubDetails",
    "PubDetails": "Journal ArticleTitle AuthorList",
    "Journal": "ISSN* JournalIssue Title ISOAbbreviation",
    "ISSN": "@IssnType",
    "JournalIssue": "@CitedMedium Volume* Issue* PubDate",
    "PubDate": "Year* Month* Day* MedlineDate* Season*",
    "AuthorList": "@CompleteYN Author*",
    "Author": "@ValidYN LastName* ForeName* Initials* CollectiveName* Suffix* AffiliationInfo*",
    "AffiliationInfo": "Affiliation",
}

_JOURNAL_PATH = "PubDetails/Journal"
_ISSUE_PATH = f"{_JOURNAL_PATH}/JournalIssue"
_AUTHOR_LIST_PATH = "PubDetails/AuthorList"
_AUTHOR_PATH = f"{_AUTHOR_LIST_PATH}/Author"
_NAME_FIELDS = {"last_name": text("LastName"), "fore_name": text("ForeName")}
_AUTHOR_ENTRY_FIELDS = {
    "valid": attribute("ValidYN"),
    **_NAME_FIELDS,
    "initials": text("Initials"),
    "suffix": text("Suffix"),
    "collective_name": text("CollectiveName"),
    "affiliations": each("AffiliationInfo", text("Affiliation")),
}
_DATE_FIELDS = {
    "year_text": text(f"{_ISSUE_PATH}/PubDate/Year"),
    "month_text": text(f"{_ISSUE_PATH}/PubDate/Month"),
    "day_text": text(f"{_ISSUE_PATH}/PubDate/Day"),
    "date_text": text(f"{_ISSUE_PATH}/PubDate/MedlineDate"),
}

FIELDS = {
    "pmid_text": attribute("PMID"),
    "issn_text": text(f"{_JOURNAL_PATH}/ISSN"),
    "issns": each(f"{_JOURNAL_PATH}/ISSN", text()),
    "issn_types": each(f"{_JOURNAL_PATH}/ISSN", attribute("IssnType")),
    "cited_medium": attribute("CitedMedium", _ISSUE_PATH),
    "volume": text(f"{_ISSUE_PATH}/Volume"),
    "issue": text(f"{_ISSUE_PATH}/Issue"),
    **_DATE_FIELDS,
    "season": text(f"{_ISSUE_PATH}/PubDate/Season"),
    "journal_title": text(f"{_JOURNAL_PATH}/Title"),
    "iso_abbr": text(f"{_JOURNAL_PATH}/ISOAbbreviation"),
    "article_title": text("PubDetails/ArticleTitle"),
    "list_complete": attribute("CompleteYN", _AUTHOR_LIST_PATH),
    "author_entries": each(_AUTHOR_PATH, struct(_AUTHOR_ENTRY_FIELDS)),
}

_EXTRACTED_FIELDS = {
    **FIELDS,
    "authors": each(
        _AUTHOR_PATH,
        struct(
            {**_NAME_FIELDS, "initials": text("Initials"), "suffix": text("Suffix")}
        ),
    ),
    "faults": layout_faults(LAYOUT),
}
_CONVERSION_SOURCES = {
    "pmid": ["pmid_text"],
    "issn": ["issn_text"],
    "year": _DATE_FIELDS,
    "month": _DATE_FIELDS,
    "day": _DATE_FIELDS,
}


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, repartitioning small inputs so that parsing uses all cores."""
    return repartition_small_scan(
        read_table(spark, data_dir, "publication_xml"), "record_no"
    )


def deliveries(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split the records into those received before ``cutoff`` and those received on or after it."""
    records = read_records(spark, data_dir)
    is_before_cutoff = col("received_at") < cutoff
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def parse_records(records: DataFrame, *columns: str) -> DataFrame:
    """Parse each record into a ``readable`` flag and the requested columns, extracting only the fields needed.

    Each name is a column of ``records``, a key of ``FIELDS``, the converted ``pmid``, ``issn``, ``year``,
    ``month`` or ``day``, ``authors`` (author names only), or ``faults`` (layout errors).
    """
    input_columns = records.columns
    passthrough_columns = [
        column
        for column in input_columns
        if column in columns or column == "record_xml"
    ]
    source_fields = (
        _CONVERSION_SOURCES.get(column, [column])
        for column in columns
        if column not in input_columns
    )
    fields = {
        name: _EXTRACTED_FIELDS[name] for names in source_fields for name in names
    }
    parsed = extract_fields(
        records.select(*passthrough_columns),
        "record_xml",
        RECORD_TAG,
        fields,
        "record_xml" in columns,
    )
    return parsed.withColumns(_build_conversions(set(fields))).select(
        "readable", *columns
    )


def parse_readable_records(records: DataFrame, *columns: str) -> DataFrame:
    """Parse the requested columns with ``parse_records``, keeping only well-formed ``Article`` records."""
    return parse_records(records, *columns).filter("readable").drop("readable")


def read_parsed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read and parse the records in ``data_dir``, returning the requested columns of the readable ones."""
    return parse_readable_records(read_records(spark, data_dir), *columns)


def _build_conversions(extracted_fields: set[str]) -> dict[str, Column]:
    conversions = (
        parse_partial_date(*_DATE_FIELDS)
        if extracted_fields >= set(_DATE_FIELDS)
        else {}
    )
    if "pmid_text" in extracted_fields:
        conversions["pmid"] = parse_digits(col("pmid_text"), 18, "bigint")
    if "issn_text" in extracted_fields:
        conversions["issn"] = coalesce("issn_text", lit(UNKNOWN_ISSN))
    return conversions
