"""Reports on albums, tracks, genres and playlists.

Tracks are pre-aggregated by album or genre, so even a large album contributes only one row to a join. Reports grouped
by title or artist name merge entities that share a name; reports grouped by ID keep them separate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by

from tablesmith.functions.dates import MILLISECONDS_PER_HOUR, split_duration
from tablesmith.functions.money import rounded_ratio
from tablesmith.functions.text import contains_ignore_case
from tablesmith.operators.selection import max_with_ties, rank_by_count
from tablesmith.sources.scratch import materialize


def tracks_per_album(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count tracks per album title, omitting titles with no tracks."""
    per_album = tracks.groupBy("album_id").count().join(albums, "album_id")
    return per_album.groupBy("title").agg(F.sum("count").alias("track_count"))


def popular_genres(genres: DataFrame, tracks: DataFrame, min_tracks: int) -> DataFrame:
    """Rank genres with at least ``min_tracks`` tracks by descending track count; ties share a rank."""
    counts = tracks.groupBy("genre_id").agg(count("*").alias("track_count"))
    popular = genres.join(counts.filter(col("track_count") >= min_tracks), "genre_id")
    return rank_by_count(popular, "track_count").orderBy("rank", "genre_id")


def titles_containing(albums: DataFrame, text: str) -> DataFrame:
    """Count albums whose title contains ``text``, ignoring case."""
    return albums.filter(contains_ignore_case("title", text)).agg(
        count("*").alias("album_count")
    )


def hours_per_artist(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the total playing time per artist name, in hours rounded to two decimal places."""
    per_album = tracks.groupBy("album_id").agg(F.sum("milliseconds").alias("length"))
    per_artist = per_album.join(_select_artist_names(albums), "album_id").groupBy(
        "artist_name"
    )
    hours = rounded_ratio("sum(length)", str(MILLISECONDS_PER_HOUR), 2)
    return per_artist.agg(hours.cast("decimal(20,2)").alias("total_hours"))


def multi_genre_artists(
    albums: DataFrame, tracks: DataFrame, genres: DataFrame, genre_threshold: int
) -> DataFrame:
    """Return the artist names with tracks in more than ``genre_threshold`` known genres."""
    album_genres = (
        tracks.select("album_id", "genre_id")
        .distinct()
        .join(genres, "genre_id", "left_semi")
    )
    per_artist = album_genres.join(_select_artist_names(albums), "album_id").groupBy(
        "artist_name"
    )
    return per_artist.agg(count_distinct("genre_id").alias("genre_count")).filter(
        col("genre_count") > genre_threshold
    )


def longest_playlists(
    playlist_tracks: DataFrame, tracks: DataFrame, legacy: bool = False
) -> DataFrame:
    """Return all playlists tied for the longest positive duration, with that duration in hours and minutes.

    With ``legacy``, reproduce the old report, which listed every playlist at least as long as the first one by ID.
    """
    durations = materialize(
        playlist_tracks.join(
            tracks.selectExpr("track_id", "milliseconds", "TRUE AS known"),
            "track_id",
            "left",
        )
        .groupBy("playlist_id")
        .agg(
            F.min("playlist_name").alias("name"),
            F.sum("milliseconds").alias("length"),
            F.max("known").alias("known"),
        )
        .filter("known")
    )
    if legacy:
        longest = durations.filter(
            col("length") >= durations.agg(min_by("length", "playlist_id")).scalar()
        )
    else:
        longest = max_with_ties(durations, "length")
    return (
        longest.filter("length > 0")
        .withColumns(split_duration("length"))
        .drop("length", "known")
    )


def _select_artist_names(albums: DataFrame) -> DataFrame:
    return albums.filter("artist_id IS NOT NULL").select("album_id", "artist_name")
