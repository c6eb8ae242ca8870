"""Run tablesmith's jobs. SOURCE is a folder of input tables; TARGET is the folder of a table store."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from decimal import Decimal
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tablesmith.plans.bibliography import load as bibliography
from tablesmith.plans.bibliography.records import RECORD_TAG, read_records
from tablesmith.plans.courses import tables as courses
from tablesmith.plans.courses.rules import KEYS_ONLY
from tablesmith.plans.courses.updates import update_authors
from tablesmith.plans.media.discount import Discount, apply_volume_discount
from tablesmith.plans.media.publish import ReportParameters, publish_reports
from tablesmith.plans.media.sales import build_revenue_star
from tablesmith.plans.prices.book import add_to_track_prices, apply_requests
from tablesmith.plans.tags.store import TagStore
from tablesmith.plans.warehouse import load as warehouse
from tablesmith.session import build_session
from tablesmith.sources.folders import list_folders, read_listed_files
from tablesmith.sources.inputs import (
    create_literal_df,
    read_input_stream,
    read_table,
    read_tables,
)
from tablesmith.sources.jdbc import read_jdbc, write_jdbc
from tablesmith.sources.scratch import materialize
from tablesmith.sources.sql import query_stores, run_sql
from tablesmith.sources.store import Table, TableStore
from tablesmith.sources.xml_documents import read_xml_records
from tablesmith.streaming import jobs
from tablesmith.streaming.backfill import run_available_now

PREVIEW_ROW_LIMIT = 100

QUERY_PACKAGES = (
    "plans.bibliography",
    "plans.warehouse",
    "plans.network",
    "plans.media",
    "plans.courses",
    "plans.prices",
    "plans.tags",
    "streaming",
)
RECORD_JOBS = {
    "load": bibliography.load_publications,
    "append": bibliography.append_publications,
    "append-authors": bibliography.append_authors,
    "merge-articles": bibliography.merge_articles,
    "validate": bibliography.validate_records,
}
WAREHOUSE_JOBS = {
    "build": warehouse.build_warehouse,
    "refresh": warehouse.refresh_warehouse,
}
COURSE_JOBS = {
    "replay": courses.apply_changes,
    "insert": courses.insert_rows,
    "insert-by-keys": partial(courses.insert_rows, rules=KEYS_ONLY, audit=False),
    "insert-statements": courses.insert_statements,
    "update-authors": update_authors,
    "delete": courses.delete_batch,
}
# Each entry holds the job, its streaming input table and any static tables it needs.
STREAMS = {
    "publications": (jobs.publications, "publication_xml"),
    "monthly-facts": (jobs.monthly_facts, "publication_xml"),
    "guarded-ingest": (jobs.guarded_ingest, "course_changes"),
    "course-changes": (jobs.course_changes, "course_changes"),
    "author-updates": (jobs.author_updates, "course_changes"),
    "author-cap": (jobs.author_cap, "course_changes"),
    "price-adjustments": (
        jobs.price_adjustments,
        "price_requests",
        "tracks",
        "invoice_items",
    ),
    "daily-requests": (jobs.daily_requests, "price_requests"),
    "volume-discount": (jobs.volume_discount, "invoice_items", "invoices"),
    "tag-store": (jobs.tag_store, "tagged_files"),
}

Arguments = argparse.Namespace

_parser = argparse.ArgumentParser(prog="tablesmith", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")


def _command(*positional: str, job: dict | None = None, **options: dict) -> Callable:
    """Register a function as a subcommand of the same name, with its docstring as the help text.

    ``job`` provides the choices for the subcommand's ``job`` argument.
    """

    def register(handler: Callable[[SparkSession, Arguments], None]) -> Callable:
        subparser = _commands.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        if job:
            subparser.add_argument("job", choices=job)
        for name in positional:
            subparser.add_argument(name, metavar=name.upper())
        for name, settings in options.items():
            subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
        subparser.set_defaults(command=handler)
        return handler

    return register


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _repeatable_option(help_text: str, *metavars: str) -> dict:
    return {
        "action": "append",
        "nargs": len(metavars),
        "metavar": metavars,
        "default": [],
        "help": help_text,
    }


_XML_OPTION = _flag_option("SOURCE is a folder of XML documents")
_OUT_OPTION = {
    "help": "write the result as Parquet to this new folder instead of showing it"
}
_YEARS_OPTION = {
    "type": int,
    "nargs": 2,
    "required": True,
    "metavar": ("FIRST", "LAST"),
}
_TASKS_OPTION = {"type": int, "default": 8, "help": "connections to use at once"}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that run on a folder of input tables, keyed by name."""
    modules = (
        import_module(f"tablesmith.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _records(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_xml_records(spark, args.source, RECORD_TAG)
        if args.xml
        else read_records(spark, args.source)
    )


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROW_LIMIT, truncate=60)


def _preview_tables(store: TableStore) -> None:
    for name, table in store.tables.items():
        print(name)
        _write_or_show(store.preview(table, PREVIEW_ROW_LIMIT))


@_command(
    "source",
    "target",
    job=RECORD_JOBS,
    xml=_XML_OPTION,
    preview=_flag_option("show the first rows of each table"),
)
def publications(spark: SparkSession, args: Arguments) -> None:
    """Load, append, merge or validate citation records."""
    store = TableStore(spark, args.target)
    job = (
        bibliography.append_documents
        if args.xml and args.job == "append"
        else RECORD_JOBS[args.job]
    )
    job(_records(spark, args), store)
    if args.preview:
        _preview_tables(store)


@_command("target", deliveries={"nargs": "+", "required": True, "metavar": "FOLDER"})
def ingest(spark: SparkSession, args: Arguments) -> None:
    """Append XML documents from delivery folders to a stored bibliography, skipping those already loaded."""
    bibliography.append_documents(
        read_xml_records(spark, args.deliveries, RECORD_TAG),
        TableStore(spark, args.target),
    )


@_command(
    "bibliography",
    rows={"type": int, "default": PREVIEW_ROW_LIMIT, "help": "rows of each table"},
)
def preview(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows and the size of the four tables of a stored bibliography."""
    preview_df = bibliography.preview_tables(
        TableStore(spark, args.bibliography), args.rows
    )
    preview_df.orderBy("table_name", "position").show(4 * args.rows, truncate=False)


@_command("bibliography", "target", job=WAREHOUSE_JOBS)
def journal_facts(spark: SparkSession, args: Arguments) -> None:
    """Build or refresh the star schema from a stored bibliography."""
    WAREHOUSE_JOBS[args.job](
        TableStore(spark, args.bibliography), TableStore(spark, args.target)
    )


@_command(
    "source",
    "target",
    xml=_XML_OPTION,
    years=_YEARS_OPTION,
    run={"help": "a name under which a stopped run resumes"},
)
def journal_reports(spark: SparkSession, args: Arguments) -> None:
    """Build the bibliography, star schema and journal reports from citation records."""
    warehouse.publish_journal_reports(
        spark, partial(_records, spark, args), args.target, *args.years, run=args.run
    )


@_command("warehouse", "target", years=_YEARS_OPTION)
def warehouse_reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the journal reports and their chart data using only a stored star schema."""
    warehouse.report_on_warehouse(
        TableStore(spark, args.warehouse), TableStore(spark, args.target), *args.years
    )


@_command(
    "bibliography",
    "warehouse",
    pmids={"type": int, "nargs": "+", "default": []},
    listed_in={"help": "a Parquet table with more of them in its column pmid"},
)
def retract(spark: SparkSession, args: Arguments) -> None:
    """Retract articles from a stored bibliography and update its star schema."""
    pmids_df = create_literal_df(spark, zip(args.pmids), "pmid bigint")
    if args.listed_in:
        pmids_df = pmids_df.union(spark.read.parquet(args.listed_in).select("pmid"))
    warehouse.retract(
        pmids_df,
        TableStore(spark, args.bibliography),
        TableStore(spark, args.warehouse),
    )


@_command(
    "source",
    "target",
    countries={"nargs": "+", "help": "countries whose buyers are listed"},
    states_of={"help": "the country whose buyers are counted per state"},
    min_tracks={"type": int, "help": "tracks that make a genre popular"},
    more_genres_than={
        "type": int,
        "help": "genres that a versatile artist must exceed",
    },
    title_text={"help": "text to look for in album titles"},
    as_of={"type": date.fromisoformat, "help": "the day up to which tenure counts"},
)
def store_reports(spark: SparkSession, args: Arguments) -> None:
    """Publish the media store's ten standard reports."""
    options = {
        field.name: getattr(args, field.name) for field in fields(ReportParameters)
    }
    report_params = ReportParameters(
        **{name: value for name, value in options.items() if value is not None}
    )
    publish_reports(spark, args.source, TableStore(spark, args.target), report_params)


@_command("source", "target")
def genre_revenue(spark: SparkSession, args: Arguments) -> None:
    """Store revenue and buyers per genre by month, quarter and year."""
    tables = read_tables(
        spark, args.source, "invoice_items", "invoices", "tracks", "genres"
    )
    build_revenue_star(*tables, TableStore(spark, args.target))


@_command(
    "source",
    "target",
    more_than={
        "type": int,
        "default": Discount.more_than,
        "help": "units that an invoice must exceed",
    },
    factor={
        "type": Decimal,
        "default": Discount.factor,
        "help": "the share of its total that it then costs",
    },
)
def discount(spark: SparkSession, args: Arguments) -> None:
    """Set the discounted price of the stored invoices."""
    tables = read_tables(spark, args.source, "invoices", "invoice_items")
    apply_volume_discount(
        *tables, TableStore(spark, args.target), Discount(args.more_than, args.factor)
    )


@_command("source", "target", job=COURSE_JOBS)
def course_changes(spark: SparkSession, args: Arguments) -> None:
    """Apply changes to the course tables."""
    COURSE_JOBS[args.job](
        read_table(spark, args.source, "course_changes"), TableStore(spark, args.target)
    )


@_command(
    "source",
    "target",
    own_lines=_flag_option("refuse a request whose line is for another track"),
)
def adjust_prices(spark: SparkSession, args: Arguments) -> None:
    """Apply price corrections in order and record them in the audit log."""
    tables = read_tables(
        spark, args.source, "price_requests", "tracks", "invoice_items"
    )
    apply_requests(*tables, TableStore(spark, args.target), args.own_lines)


@_command("source", "target")
def add_amounts(spark: SparkSession, args: Arguments) -> None:
    """Add the requested amounts to the stored track prices by key, without a lower limit."""
    add_to_track_prices(
        *read_tables(spark, args.source, "price_requests", "tracks"),
        TableStore(spark, args.target),
    )


@_command("root")
def set_up_tags(spark: SparkSession, args: Arguments) -> None:
    """Create a tag store if it does not exist."""
    TagStore(spark, args.root).set_up()


@_command(
    "source",
    "root",
    folders=_flag_option("SOURCE holds the files themselves"),
    listed_in={
        "help": "as --folders, but read the files that this Parquet table names by folder and file_name"
    },
    manifest=_flag_option("list names and tags"),
)
def load_tags(spark: SparkSession, args: Arguments) -> None:
    """Load uploaded files into a tag store, indexed by the hashtags in their names."""
    if args.folders or args.listed_in:
        listing_df = (
            spark.read.parquet(args.listed_in)
            if args.listed_in
            else list_folders(spark, args.source)
        )
        # Materialise the input: opening many small files is slow, and the load reads it more than once.
        files_df = materialize(read_listed_files(listing_df, args.source))
    else:
        files_df = read_table(spark, args.source, "tagged_files")
    TagStore(spark, args.root).load(files_df, with_manifest=args.manifest)


@_command(
    "root", tags={"nargs": "+", "required": True, "metavar": "TAG"}, out=_OUT_OPTION
)
def fetch_tags(spark: SparkSession, args: Arguments) -> None:
    """Fetch the objects with the given tags from a tag store."""
    _write_or_show(TagStore(spark, args.root).fetch(*args.tags), args.out)


@_command("root")
def clear_tags(spark: SparkSession, args: Arguments) -> None:
    """Clear a tag store. Files from earlier runs are left in place and listed for manual deletion."""
    obsolete_paths = TagStore(spark, args.root).clear()
    print(
        "The store is empty now, but no file was removed. These folders may be deleted:",
        *obsolete_paths,
        sep="\n",
    )


@_command(
    "inbox",
    "target",
    "checkpoint",
    job=STREAMS,
    source={"help": "the folder of the fixed tables that some streams need"},
    once=_flag_option("stop when everything that has arrived is processed"),
)
def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job that updates TARGET from the Parquet files arriving in INBOX."""
    job, stream_table, *static_tables = STREAMS[args.job]
    if static_tables and not args.source:
        _parser.error(
            f"{args.job} needs --source, a folder with {' and '.join(static_tables)}"
        )
    writer = job(
        read_input_stream(spark, args.inbox, stream_table),
        args.target,
        *read_tables(spark, args.source, *static_tables),
    )
    if args.once:
        run_available_now(writer, args.checkpoint)
    else:
        writer.start(checkpointLocation=args.checkpoint).awaitTermination()


@_command("source", job=discover_queries(), out=_OUT_OPTION)
def query(spark: SparkSession, args: Arguments) -> None:
    """Run one of the named queries."""
    _write_or_show(discover_queries()[args.job](spark, args.source), args.out)


@_command(
    "text",
    stores={
        "nargs": "+",
        "metavar": "TARGET",
        "help": "stores whose tables the question calls by their plain names",
    },
    table=_repeatable_option("an input read from Parquet", "NAME", "PATH"),
    result=_repeatable_option(
        "an input computed by a named query", "NAME", "QUERY", "SOURCE"
    ),
    rows=_repeatable_option("an input of typed inline rows", "NAME", "SCHEMA", "JSON"),
    parameter=_repeatable_option("a value to bind", "NAME", "JSON"),
    out=_OUT_OPTION,
)
def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL query. Reference stored tables by unqualified name, other inputs as {name} and parameters as :name."""
    inputs = {
        **{name: spark.read.parquet(path) for name, path in args.table},
        **{
            name: discover_queries()[job](spark, source)
            for name, job, source in args.result
        },
        **{
            name: create_literal_df(spark, json.loads(rows), schema)
            for name, schema, rows in args.rows
        },
    }
    parameters = {name: json.loads(value) for name, value in args.parameter}
    run_query = partial(query_stores, roots=args.stores) if args.stores else run_sql
    _write_or_show(
        run_query(spark, text=args.text, inputs=inputs, parameters=parameters), args.out
    )


@_command(
    "target",
    unused=_flag_option(
        "list the folders and files that no table uses any more instead"
    ),
)
def show(spark: SparkSession, args: Arguments) -> None:
    """Show the first rows of each stored table."""
    store = TableStore(spark, args.target)
    if args.unused:
        print(*store.unused_paths(), sep="\n")
    else:
        _preview_tables(store)


@_command("target", "table")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite an entire stored table into evenly sized files, sorted by key."""
    store = TableStore(spark, args.target)
    store.compact(store.tables[args.table])


@_command(
    "target",
    "table",
    "destination",
    tasks=_TASKS_OPTION,
    append=_flag_option("add to the table at a jdbc: URL instead"),
)
def export_table(spark: SparkSession, args: Arguments) -> None:
    """Export a stored table to a new Parquet folder, or overwrite the table of the same name at a jdbc: URL."""
    df = TableStore(spark, args.target).read(Table(args.table))
    if args.destination.startswith("jdbc:"):
        write_jdbc(df, args.destination, args.table, args.tasks, append=args.append)
    else:
        _write_or_show(df, args.destination)


@_command("url", "text", "split_by", "out", tasks=_TASKS_OPTION)
def import_table(spark: SparkSession, args: Arguments) -> None:
    """Copy the result of a JDBC query to a new Parquet folder, reading ranges of SPLIT_BY in parallel."""
    _write_or_show(
        read_jdbc(spark, args.url, args.text, args.split_by, args.tasks), args.out
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = _parser.parse_args(argv)
    args.command(SparkSession.getActiveSession() or build_session(), args)
