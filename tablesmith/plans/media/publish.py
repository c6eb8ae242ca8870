"""Publish the media store's ten standard reports in a single commit."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from tablesmith.plans.media import catalogue, people
from tablesmith.session import run_concurrently
from tablesmith.sources.inputs import read_tables
from tablesmith.sources.store import Table, TableStore


@dataclass(frozen=True)
class ReportParameters:
    """Filters, thresholds and reference date for the standard reports."""

    countries: tuple[str, ...] = ("Brazil", "Canada")
    states_of: str = "Brazil"
    min_tracks: int = 5
    more_genres_than: int = 3
    title_text: str = "symphony"
    as_of: date = field(default_factory=date.today)


def publish_reports(
    spark: SparkSession, data_dir: str, store: TableStore, params: ReportParameters
) -> None:
    """Write each report as a table, replacing all ten in one commit.

    Each input is opened once, so all reports see the same snapshot even if new files arrive during the run.
    """
    customers, invoices, employees = read_tables(
        spark, data_dir, "store_customers", "invoices", "employees"
    )
    albums, tracks, genres, playlists = read_tables(
        spark, data_dir, "albums", "tracks", "genres", "playlist_tracks"
    )
    reports = {
        "buyers_in_countries": lambda: people.buyers_in_countries(
            customers, invoices, params.countries
        ),
        "tracks_per_album": lambda: catalogue.tracks_per_album(albums, tracks),
        "popular_genres": lambda: catalogue.popular_genres(
            genres, tracks, params.min_tracks
        ),
        "average_tenure": lambda: people.average_tenure(employees, params.as_of),
        "buyers_per_state": lambda: people.buyers_per_state(
            customers, invoices, params.states_of
        ),
        "customers_without_purchase": lambda: people.customers_without_purchase(
            customers, invoices
        ),
        "titles_containing": lambda: catalogue.titles_containing(
            albums, params.title_text
        ),
        "hours_per_artist": lambda: catalogue.hours_per_artist(albums, tracks),
        "longest_playlists": lambda: catalogue.longest_playlists(playlists, tracks),
        "multi_genre_artists": lambda: catalogue.multi_genre_artists(
            albums, tracks, genres, params.more_genres_than
        ),
    }
    store.commit(
        replace=dict(
            zip(map(Table, reports), run_concurrently(spark, *reports.values()))
        )
    )
