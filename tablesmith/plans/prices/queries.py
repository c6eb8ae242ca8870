"""Price jobs that run on a directory of input tables and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tablesmith.plans.prices import book, settle
from tablesmith.sources.inputs import read_tables
from tablesmith.sources.store import TableStore

INPUTS = ("price_requests", "tracks", "invoice_items")


def _run_price_adjustments(
    spark: SparkSession, data_dir: str, own_lines_only: bool = False
) -> TableStore:
    store = TableStore.temporary(spark, "prices")
    book.apply_requests(*read_tables(spark, data_dir, *INPUTS), store, own_lines_only)
    return store


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections in order, each one atomically, and return every request's outcome."""
    return book.read_request_outcomes(_run_price_adjustments(spark, data_dir))


def adjust_own_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only corrections whose invoice line belongs to their track, and return the price changes."""
    return book.summarize_price_changes(
        _run_price_adjustments(spark, data_dir, own_lines_only=True).read(book.JOURNAL)
    )


def price_change_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections and return their journal, which has gapless sequential IDs."""
    return (
        _run_price_adjustments(spark, data_dir)
        .read(book.JOURNAL)
        .select("change_id", "track_id", "amount", "change_date")
    )


def reconcile_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections, then reconcile both stored tables against their initial prices and the journal."""
    return book.reconcile_with_journal(
        *read_tables(spark, data_dir, "tracks", "invoice_items"),
        _run_price_adjustments(spark, data_dir)
    )


def track_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's closing price for every month in which it has a committed correction."""
    requests, tracks, items = read_tables(spark, data_dir, *INPUTS)
    commits = settle.settle_requests(requests, tracks, items).filter("reason IS NULL")
    return book.compute_month_end_prices(
        commits.withColumn("change_date", to_date("requested_at")), tracks
    )


def check_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each correction in isolation, and flag those that could commit in any order."""
    return settle.validate_independently(*read_tables(spark, data_dir, *INPUTS))


def update_prices_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all requested amounts to the track prices, and return each track's old and new price."""
    store = TableStore.temporary(spark, "prices")
    book.add_to_track_prices(
        *read_tables(spark, data_dir, "price_requests", "tracks"), store
    )
    return (
        store.read(book.TRACKS)
        .join(store.read(book.MATCHES), "track_id", "left")
        .selectExpr(
            "track_id",
            "CAST(coalesce(old_price, unit_price) AS decimal(10,2)) AS old_price",
            "unit_price AS new_price",
            "coalesce(matched, 0) AS matched",
        )
    )
