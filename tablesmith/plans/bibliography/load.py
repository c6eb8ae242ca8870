"""Bibliography load jobs. Each job writes a single commit and is safe to rerun after an interruption."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    xxhash64,
)

from tablesmith.operators.joins import (
    union_all,
    filter_new_rows,
    semi_join,
    without_keys,
)
from tablesmith.operators.ordered import last_id
from tablesmith.operators.selection import first_per_key, top_k_rows
from tablesmith.plans.bibliography import tables
from tablesmith.plans.bibliography.records import parse_records, parse_readable_records
from tablesmith.plans.bibliography.tables import (
    ARTICLES,
    AUTHORS,
    AUTHORSHIPS,
    LAYOUT_ERRORS,
    JOURNALS,
    UNREADABLE,
)
from tablesmith.sources.copies import SortedCopy
from tablesmith.sources.inputs import SCHEMAS
from tablesmith.sources.scratch import frees_scratch, materialize
from tablesmith.sources.store import Table, TableStore, TableWrites

DOCUMENTS = Table(
    "loaded_documents",
    "path string, source_file string, digest string, run int",
    serial="run",
)
ORIGINS = Table(
    "record_origins",
    "record_no bigint, path string, position bigint, run int",
    key=("record_no",),
)
RETRACTED = Table("retracted_articles", ARTICLES.columns, key=("record_no",))
VALID = Table("valid_records", SCHEMAS["publication_xml"], key=("record_no",))
INVALID = Table(
    "faulty_records",
    f"{tables.QUARANTINE_SCHEMA}, faults array<string>",
    key=("record_no",),
)
CURRENT_ARTICLES = Table(
    "current_articles",
    f"{ARTICLES.columns}, received_at timestamp_ntz",
    key=("pmid",),
    clustered=True,
)
UNMERGED = Table(
    "unmerged_records",
    f"{tables.QUARANTINE_SCHEMA}, reason string",
    key=("source_file", "record_no"),
)

_DELIVERY_COLUMNS = ("source_file", "received_at", "record_xml")
_ORIGIN_COLUMN_TYPES = {"path": "string", "position": "bigint"}
_HISTORY_TABLES = (DOCUMENTS, ORIGINS, RETRACTED, tables.AUTHORS_BY_NAME)


@frees_scratch
def load_publications(
    records: DataFrame, store: TableStore, label: str | None = None
) -> None:
    """Overwrite the four core tables from ``records``, report layout errors and quarantine unreadable records."""
    lineage_writes = (
        _build_lineage_writes(records, _compute_document_digests(records), run=1)
        if "path" in records.columns
        else {}
    )
    store.commit(
        clear=_HISTORY_TABLES,
        replace={**_build_record_writes(records), **lineage_writes},
        label=label,
    )


@frees_scratch
def append_publications(records: DataFrame, store: TableStore) -> None:
    """Append the records whose ``record_no`` is not loaded yet. Existing rows and ids never change."""
    store.commit(
        append=_build_record_writes(
            filter_new_rows(
                records, _read_loaded_record_numbers(store, near=records), "record_no"
            ),
            store,
        )
    )


@frees_scratch
def append_documents(records: DataFrame, store: TableStore) -> None:
    """Append records from documents, offsetting ``record_no`` (which restarts at 1 per read) by the last one stored.

    A document is skipped if it has been loaded from the same path with the same records.
    """
    last_record_no = last_id(_read_loaded_record_numbers(store), "record_no")
    new_documents = materialize(
        without_keys(
            _compute_document_digests(records),
            store.read(DOCUMENTS),
            ["path", "digest"],
        )
    )
    new_records = semi_join(records, new_documents, ["path"]).withColumn(
        "record_no", col("record_no") + last_record_no
    )
    store.commit(
        append={
            **_build_record_writes(new_records, store),
            **_build_lineage_writes(
                new_records, new_documents, store.last_id(DOCUMENTS) + 1
            ),
        }
    )


@frees_scratch
def retract_articles(pmids: DataFrame, store: TableStore) -> None:
    """Move the articles matching ``pmids`` to the retracted table and delete their authorships.

    Authors and journals are retained, and ids are never changed or reused. Only affected files are rewritten.
    """
    target_pmids = materialize(pmids.select("pmid").dropna())
    retracted = materialize(
        semi_join(store.read(ARTICLES, target_pmids, by="pmid"), target_pmids, ["pmid"])
    )
    if not retracted.isEmpty():
        authorships = semi_join(
            store.read(AUTHORSHIPS, retracted, by="pmid"), retracted, ["pmid"]
        )
        store.commit(
            append={RETRACTED: retracted},
            delete={ARTICLES: retracted, AUTHORSHIPS: authorships},
            label=store.label,
        )


def _read_loaded_record_numbers(
    store: TableStore, near: DataFrame | None = None
) -> DataFrame:
    store.create(
        JOURNALS,
        AUTHORS,
        ARTICLES,
        AUTHORSHIPS,
        UNREADABLE,
        LAYOUT_ERRORS,
        *_HISTORY_TABLES,
    )
    return union_all(
        store.read(table, near).select("record_no")
        for table in (ARTICLES, UNREADABLE, RETRACTED)
    )


def _compute_document_digests(records: DataFrame) -> DataFrame:
    """Compute an order-sensitive 128-bit digest of each document's records without sorting them."""
    hashes = (
        F.hex(bit_xor(xxhash64(lit(salt), "position", "record_xml"))) for salt in (0, 1)
    )
    return records.groupBy("path", "source_file").agg(
        concat_ws("-", *hashes).alias("digest")
    )


def _build_lineage_writes(
    records: DataFrame, documents: DataFrame, run: int
) -> TableWrites:
    return {
        DOCUMENTS: documents.withColumn("run", lit(run)),
        ORIGINS: records.withColumn("run", lit(run)),
    }


def _build_record_writes(
    records: DataFrame, store: TableStore | None = None
) -> TableWrites:
    """Build the rows to add to each table for ``records``. Without a ``store``, the tables are treated as empty."""
    last_asid = store.last_id(AUTHORSHIPS) if store else 0
    origin_columns = [name for name in _ORIGIN_COLUMN_TYPES if name in records.columns]
    columns = (
        *tables.ARTICLE_COLUMNS,
        "journal_title",
        "iso_abbr",
        "authors",
        "faults",
        *_DELIVERY_COLUMNS,
        *origin_columns,
    )
    parsed = _stage_parsed_records(
        parse_records(records, *columns), keep_xml="NOT readable"
    )
    null_origin_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in _ORIGIN_COLUMN_TYPES.items()
        if name not in origin_columns
    }
    readable = parsed.filter("readable")

    def read_existing(table: Table, near: DataFrame, by: str) -> DataFrame:
        return (
            store.read(table, near, by) if store else table.empty(records.sparkSession)
        )

    journals = tables.journals(readable)
    author_lookup, author_writes = _resolve_authors(readable, store)
    return {
        JOURNALS: without_keys(
            journals, read_existing(JOURNALS, journals, "issn"), ["issn"]
        ),
        **author_writes,
        ARTICLES: readable,
        AUTHORSHIPS: tables.find_new_authorships(
            readable,
            author_lookup,
            read_existing(AUTHORSHIPS, readable, "pmid"),
            last_asid,
        ),
        UNREADABLE: parsed.filter("NOT readable").withColumns(null_origin_columns),
        LAYOUT_ERRORS: readable.selectExpr("record_no", "explode(faults) AS fault"),
    }


def _resolve_authors(
    parsed: DataFrame, store: TableStore | None
) -> tuple[DataFrame, TableWrites]:
    """Return a name-to-id lookup covering at least the authors in ``parsed``, and the writes for new authors."""
    if store is None:
        new_authors = tables.find_new_authors(
            parsed, AUTHORS.empty(parsed.sparkSession)
        )
        return new_authors, {AUTHORS: new_authors}
    authors_by_name = SortedCopy(store, tables.AUTHORS_BY_NAME, store.read(AUTHORS))
    existing_authors = authors_by_name.near(tables.explode_authors(parsed))
    new_authors = tables.find_new_authors(
        parsed, existing_authors, store.last_id(AUTHORS)
    )
    return union_all([existing_authors, new_authors]), {
        AUTHORS: new_authors,
        **authors_by_name.catching_up(new_authors),
    }


def _stage_parsed_records(parsed: DataFrame, keep_xml: str) -> DataFrame:
    """Materialize the records so they are parsed only once, keeping the large XML only for quarantined rows."""
    return materialize(
        parsed.withColumn("record_xml", expr(f"IF({keep_xml}, record_xml, NULL)"))
    )


def append_authors(records: DataFrame, store: TableStore) -> None:
    """Append only the new authors in ``records`` to the author table, continuing its id sequence."""
    store.create(AUTHORS)
    parsed = materialize(parse_readable_records(records, "record_no", "authors"))
    store.commit(append=_resolve_authors(parsed, store)[1])


def merge_articles(records: DataFrame, store: TableStore) -> DataFrame:
    """Upsert the latest version of each pmid by ``received_at``, breaking ties by the highest ``record_no``.

    Returns the batch's pmids with a ``change`` column: ``inserted`` if the pmid is new, else ``replaced``.
    """
    store.create(CURRENT_ARTICLES, UNMERGED)
    parsed = _stage_parsed_records(
        parse_records(records, *tables.ARTICLE_COLUMNS, *_DELIVERY_COLUMNS),
        keep_xml="pmid IS NULL",
    )
    newest_first = [desc("received_at"), desc("record_no")]
    incoming = first_per_key(parsed.filter("pmid IS NOT NULL"), ["pmid"], newest_first)
    existing = semi_join(store.read(CURRENT_ARTICLES, near=parsed), parsed, ["pmid"])
    existing = existing.selectExpr("pmid", "struct(received_at, record_no) AS stored")
    joined = materialize(incoming.join(existing, "pmid", "left"))
    rejected = parsed.filter("pmid IS NULL").selectExpr(
        "*", "IF(readable, 'no_pmid', 'unreadable') AS reason"
    )
    store.commit(
        append={
            UNMERGED: without_keys(
                rejected, store.read(UNMERGED, rejected, by="record_no"), UNMERGED.key
            )
        },
        upsert={
            CURRENT_ARTICLES: joined.filter(
                "stored IS NULL OR struct(received_at, record_no) > stored"
            )
        },
    )
    return joined.selectExpr(
        "pmid", "IF(stored IS NULL, 'inserted', 'replaced') AS change"
    )


def validate_records(records: DataFrame, store: TableStore) -> None:
    """Validate the record layout and write valid and invalid records (with their errors) to separate tables."""
    validated = parse_records(records, "record_no", *_DELIVERY_COLUMNS, "faults")
    validated = materialize(
        validated.withColumn("faults", expr("coalesce(faults, array('unreadable'))"))
    )
    store.commit(
        replace={
            VALID: validated.filter("size(faults) = 0"),
            INVALID: validated.filter("size(faults) > 0"),
        }
    )


def read_citations(store: TableStore) -> DataFrame:
    """Return a denormalized view of each article and its journal, with one row per authorship of its pmid."""
    journal_titles = store.read(JOURNALS).selectExpr("issn", "title AS journal_title")
    article_authors = store.read(AUTHORSHIPS).join(store.read(AUTHORS), "aid", "left")
    return (
        store.read(ARTICLES)
        .join(journal_titles, "issn", "left")
        .join(article_authors, "pmid", "left")
        .select(
            *(
                "record_no",
                "asid",
                "pmid",
                "issn",
                "journal_title",
                "year",
                "month",
                "day",
                "article_title",
            ),
            *("aid", *tables.NAME),
        )
    )


def read_ingested_records(store: TableStore) -> DataFrame:
    """Return each document record's ingestion status, with a SHA-256 ``digest`` of its raw bytes if quarantined."""
    loaded = store.read(ARTICLES).selectExpr(
        "record_no", "'loaded' AS status", "pmid", "article_title"
    )
    retracted = store.read(RETRACTED).selectExpr(
        "record_no", "'retracted' AS status", "pmid", "article_title"
    )
    quarantined = store.read(UNREADABLE).selectExpr(
        "record_no", "'quarantined' status", "sha2(record_xml, 256) digest"
    )
    return (
        store.read(ORIGINS)
        .join(union_all([loaded, retracted, quarantined]), "record_no")
        .drop("record_no")
    )


def preview_tables(store: TableStore, limit: int = 100) -> DataFrame:
    """Return each core table's first ``limit`` rows in key order as string ``cells``, with its total row count."""

    def preview_table(table: Table) -> DataFrame:
        df = store.read(table)
        return top_k_rows(df, table.key, limit, "position").select(
            lit(table.name).alias("table_name"),
            "position",
            df.agg(count("*")).scalar().alias("total_rows"),
            array(*(col(name).cast("string") for name in df.columns)).alias("cells"),
        )

    return union_all(map(preview_table, (JOURNALS, AUTHORS, ARTICLES, AUTHORSHIPS)))
