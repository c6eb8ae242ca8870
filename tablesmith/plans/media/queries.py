"""Media store jobs and reports that run on a directory of input tables. Output tables go to scratch storage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablesmith.operators.joins import union_all
from tablesmith.plans.media import (
    baskets,
    catalogue,
    discount,
    people,
    publish,
    recommend,
    sales,
)
from tablesmith.sources.inputs import read_table, read_tables
from tablesmith.sources.store import TableStore

REPORT_PARAMETERS = publish.ReportParameters(as_of=date(2025, 1, 15))


def publish_store_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten standard reports and return the row count of each."""
    store = TableStore.temporary(spark, "store-reports")
    publish.publish_reports(spark, data_dir, store, REPORT_PARAMETERS)
    return union_all(
        store.read(table).select(
            lit(name).alias("report"), count("*").alias("row_count")
        )
        for name, table in store.tables.items()
    )


def buyers_in_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct last names and locations of buyers in Brazil or Canada."""
    return people.buyers_in_countries(
        *read_tables(spark, data_dir, "store_customers", "invoices"),
        REPORT_PARAMETERS.countries
    )


def buyers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buyers in each Brazilian state."""
    return people.buyers_per_state(
        *read_tables(spark, data_dir, "store_customers", "invoices"),
        REPORT_PARAMETERS.states_of
    )


def customers_without_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with no invoice, using ``NOT IN`` null semantics."""
    return people.customers_without_purchase(
        *read_tables(spark, data_dir, "store_customers", "invoices")
    )


def average_tenure(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_PARAMETERS.as_of
) -> DataFrame:
    """Compute mean employee tenure in calendar months."""
    return people.average_tenure(read_table(spark, data_dir, "employees"), as_of)


def tracks_per_album(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per album title."""
    return catalogue.tracks_per_album(*read_tables(spark, data_dir, "albums", "tracks"))


def popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genres with at least five tracks, ranked by descending track count."""
    return catalogue.popular_genres(
        *read_tables(spark, data_dir, "genres", "tracks"), REPORT_PARAMETERS.min_tracks
    )


def titles_containing(
    spark: SparkSession, data_dir: str, text: str = REPORT_PARAMETERS.title_text
) -> DataFrame:
    """Count albums whose title contains ``text`` (case-insensitive)."""
    return catalogue.titles_containing(read_table(spark, data_dir, "albums"), text)


def hours_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's total playing time in hours."""
    return catalogue.hours_per_artist(*read_tables(spark, data_dir, "albums", "tracks"))


def longest_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest playlists with their duration in hours and minutes."""
    return catalogue.longest_playlists(
        *read_tables(spark, data_dir, "playlist_tracks", "tracks")
    )


def legacy_longest_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all playlists at least as long as the first one, matching the legacy report."""
    return catalogue.longest_playlists(
        *read_tables(spark, data_dir, "playlist_tracks", "tracks"), legacy=True
    )


def multi_genre_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists with tracks in more than three genres."""
    tables = read_tables(spark, data_dir, "albums", "tracks", "genres")
    return catalogue.multi_genre_artists(*tables, REPORT_PARAMETERS.more_genres_than)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items into a total price and quantity per invoice."""
    return baskets.invoice_totals(read_table(spark, data_dir, "invoice_items"))


def mean_total_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean invoice total for each basket size (units bought)."""
    return baskets.mean_total_by_basket_size(
        read_table(spark, data_dir, "invoice_items")
    )


def fit_basket_price_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of invoice total on basket size."""
    return baskets.fit_basket_price_regression(
        read_table(spark, data_dir, "invoice_items")
    )


def ad_hoc_basket_bands(
    spark: SparkSession, data_dir: str, first_year: int = 2022, last_year: int = 2023
) -> DataFrame:
    """Aggregate invoices by basket size band using a parameterised SQL query."""
    return baskets.aggregate_basket_bands(
        *read_tables(spark, data_dir, "invoice_items", "invoices"),
        first_year,
        last_year
    )


def typical_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10% trimmed mean of line amounts."""
    return baskets.typical_line_amount(read_table(spark, data_dir, "invoice_items"))


def trimmed_total_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 10% trimmed mean of invoice totals per country."""
    return baskets.trimmed_total_by_country(
        *read_tables(spark, data_dir, "invoices", "store_customers")
    )


def approx_typical_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trimmed mean, trim bounds and median of line amounts per year."""
    return baskets.estimate_typical_amounts(
        *read_tables(spark, data_dir, "invoice_items", "invoices")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks that appear on at least 0.1% of invoice lines, with approximate line counts."""
    return baskets.estimate_best_sellers(read_table(spark, data_dir, "invoice_items"))


def apply_volume_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 10% discount to invoices with more than ten units, then write all invoices and read them back."""
    store = TableStore.temporary(spark, "invoices")
    discount.apply_volume_discount(
        *read_tables(spark, data_dir, "invoices", "invoice_items"), store
    )
    return store.read(discount.INVOICES)


def revenue_by_genre_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue and buyer counts per genre by month, quarter and year, and read them back."""
    store = TableStore.temporary(spark, "revenue")
    sales.build_revenue_star(
        *read_tables(spark, data_dir, "invoice_items", "invoices", "tracks", "genres"),
        store
    )
    return sales.read_revenue_star(store)


def top_artists_per_country(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` artists by revenue in each customer country."""
    tables = read_tables(
        spark,
        data_dir,
        "invoice_items",
        "invoices",
        "store_customers",
        "tracks",
        "albums",
    )
    return sales.top_artists_per_country(*tables, places)


def unsold_tracks(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return tracks with no sales in ``year``."""
    tables = read_tables(
        spark, data_dir, "tracks", "invoice_items", "invoices", "playlist_tracks"
    )
    return sales.unsold_tracks(*tables, year)


def store_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the media store that have no matching parent row."""
    table_names = {
        name for child, _, parent in sales.FOREIGN_KEYS for name in (child, parent)
    }
    return sales.find_orphan_keys(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def recommend_tracks(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    min_gain: float = recommend.MIN_GAIN,
) -> DataFrame:
    """Recommend unpurchased tracks to each customer based on purchases and playlists."""
    tables = read_tables(
        spark, data_dir, "invoice_items", "invoices", "tracks", "playlist_tracks"
    )
    return recommend.recommend_tracks(*tables, places, min_gain)
