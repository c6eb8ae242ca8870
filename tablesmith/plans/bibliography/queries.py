"""Run the bibliography jobs on a directory of input tables. Output tables are written to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablesmith.operators.ordered import last_id
from tablesmith.plans.bibliography import load, tables
from tablesmith.plans.bibliography.records import deliveries, read_parsed, read_records
from tablesmith.plans.bibliography.tables import AUTHORS, AUTHORSHIPS
from tablesmith.sources.scratch import materialize
from tablesmith.sources.store import TableStore

LATER_DELIVERY = date(2024, 10, 1)


def load_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records into the four core tables and return the denormalized citations."""
    store = TableStore.temporary(spark, "bibliography")
    load.load_publications(read_records(spark, data_dir), store)
    return load.read_citations(store)


def preview_stored_tables(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Load all records and return the first rows of each core table with its row count."""
    store = TableStore.temporary(spark, "bibliography")
    load.load_publications(read_records(spark, data_dir), store)
    return load.preview_tables(store, rows)


def validate_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the XML layout and return one row per record and error type."""
    store = TableStore.temporary(spark, "validation")
    load.validate_records(read_records(spark, data_dir), store)
    return store.read(load.INVALID).selectExpr("record_no", "explode(faults) AS fault")


def extract_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first journal entry for each ISSN, plus the unknown-journal placeholder."""
    return tables.journals(read_parsed(spark, data_dir, *tables.JOURNAL_COLUMNS))


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct authors with consecutive ids in order of first appearance."""
    return tables.find_new_authors(
        read_parsed(spark, data_dir, "record_no", "authors"), AUTHORS.empty(spark)
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one article per readable record, with its publication date as year, month and day."""
    return read_parsed(spark, data_dir, *tables.ARTICLE_COLUMNS)


def extract_authorships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table between authors and pmids, including articles without an author."""
    parsed = materialize(read_parsed(spark, data_dir, *tables.AUTHOR_COLUMNS))
    authors = tables.find_new_authors(parsed, AUTHORS.empty(spark))
    return tables.find_new_authorships(parsed, authors, AUTHORSHIPS.empty(spark))


def articles_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with any unset volume, issue or date forward-filled, matching the legacy load."""
    parsed = materialize(read_parsed(spark, data_dir, *tables.FORWARD_FILL_COLUMNS))
    return tables.forward_fill_articles(parsed)


def flatten_author_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every author entry with the attributes, collective name and affiliations the author table omits."""
    columns = ("record_no", "pmid", "list_complete", "author_entries")
    return tables.author_entries(read_parsed(spark, data_dir, *columns))


def check_article_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles with a missing or duplicate pmid, distinguishing exact copies from conflicting versions."""
    return tables.find_article_key_violations(
        materialize(extract_articles(spark, data_dir))
    )


def upsert_articles(
    spark: SparkSession, data_dir: str, cut: date = LATER_DELIVERY
) -> DataFrame:
    """Load the articles received before ``cut``, upsert the rest, and return each article with its change type."""
    store = TableStore.temporary(spark, "articles")
    initial_batch, incremental_batch = deliveries(spark, data_dir, cut)
    load.merge_articles(initial_batch, store)
    changes = load.merge_articles(incremental_batch, store)
    articles = store.read(load.CURRENT_ARTICLES).drop("volume", "issue", "received_at")
    return articles.join(changes, "pmid", "left").fillna({"change": "kept"})


def append_new_authors(
    spark: SparkSession, data_dir: str, cut: date = LATER_DELIVERY
) -> DataFrame:
    """Load the authors received before ``cut``, then append and flag the new authors from the remaining records."""
    store = TableStore.temporary(spark, "authors")
    initial_batch, incremental_batch = deliveries(spark, data_dir, cut)
    load.append_authors(initial_batch, store)
    last_initial_aid = last_id(store.read(AUTHORS), "aid")
    load.append_authors(incremental_batch, store)
    return store.read(AUTHORS).withColumn("is_new", col("aid") > last_initial_aid)
