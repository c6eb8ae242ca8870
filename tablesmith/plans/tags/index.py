"""Parse and validate uploaded file names, and build the tag index, usage statistics and tag suggestions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    min_by,
    octet_length,
    posexplode,
    sha2,
    struct,
)

from tablesmith.functions.hashtags import clean_name, build_object_path, extract_tags
from tablesmith.operators.joins import lookup
from tablesmith.operators.overlap import find_frequent_pairs
from tablesmith.operators.selection import first_per_key
from tablesmith.sources.scratch import materialize

LISTING_ORDER = ("folder", "file_name", "file_id")
ARRIVAL_ORDER = ("modified_at", "file_id")
OBJECT_KEY = ("tag", "name")


def parse_file_names(files: DataFrame) -> DataFrame:
    """Add each file's ``tags``, its cleaned ``name``, and a rejection ``reason`` if it cannot be stored."""
    # Exploding a single-element array stops downstream filters from evaluating each expression a second time.
    with_tags = files.withColumn("tags", explode(array(extract_tags("file_name"))))
    with_name = with_tags.withColumn(
        "name", explode(array(clean_name("file_name", "tags")))
    )
    reason_expr = "CASE WHEN size(tags) = 0 THEN 'no_tags' WHEN left(name, 1) IN ('', '.') THEN 'blank_name' END"
    return with_name.withColumn("reason", expr(reason_expr))


def explode_tags(parsed_files: DataFrame) -> DataFrame:
    """Return one row per valid file and distinct ``tag``."""
    valid_files = parsed_files.filter("reason IS NULL")
    return valid_files.selectExpr("*", "explode(array_distinct(tags)) AS tag").drop(
        "tags", "reason"
    )


def explode_tags_with_size(files: DataFrame) -> DataFrame:
    """Parse file names and apply ``explode_tags``, replacing each file's content with its ``size`` in bytes."""
    return explode_tags(
        parse_file_names(
            files.withColumn("size", octet_length("content")).drop("content")
        )
    )


def extract_hashtags(files: DataFrame) -> DataFrame:
    """Return every tag in each file name, with a single ``#`` prefix and its 1-based position."""
    exploded = files.select("file_id", posexplode(extract_tags("file_name")))
    return exploded.selectExpr(
        "file_id", "pos + 1 AS position", "concat('#', col) AS hashtag"
    )


def manifest(parsed_files: DataFrame, *columns: str) -> DataFrame:
    """Return each valid file's cleaned name, comma-separated tags, and any additional ``columns``."""
    return parsed_files.filter("reason IS NULL").selectExpr(
        "file_id", "name", "array_join(tags, ', ') AS tags", *columns
    )


def get_rejected_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files rejected for having no tags or a blank name."""
    return parsed_files.filter("reason IS NOT NULL").select(
        "file_id", "folder", "file_name", "reason"
    )


def tag_index(files: DataFrame, order_by: Sequence[str] = LISTING_ORDER) -> DataFrame:
    """Classify each file per tag as ``stored``, ``same_content`` (a duplicate) or ``lost`` (a name collision).

    Contents are compared by SHA-256 digest to avoid shuffling them.
    """
    candidates = materialize(
        explode_tags(
            parse_file_names(files.withColumn("content", sha2("content", 256)))
        )
    )
    stored_files = first_per_key(candidates, OBJECT_KEY, order_by)
    stored_files = stored_files.selectExpr(
        *OBJECT_KEY, "file_id AS stored_file_id", "content AS stored"
    )
    status_expr = """CASE WHEN file_id = stored_file_id THEN 'stored'
        WHEN content = stored THEN 'same_content' ELSE 'lost' END"""
    return lookup(candidates, stored_files, OBJECT_KEY, "inner").select(
        "file_id",
        "tag",
        build_object_path(*OBJECT_KEY).alias("path"),
        "stored_file_id",
        expr(status_expr).alias("status"),
    )


def tag_usage(files: DataFrame, order_by: Sequence[str] = LISTING_ORDER) -> DataFrame:
    """Return each tag's file count, stored object count, stored bytes and latest upload time."""
    objects = (
        explode_tags_with_size(files)
        .groupBy(*OBJECT_KEY)
        .agg(
            count("*").alias("files"),
            min_by("size", struct(*order_by)).alias("size"),
            F.max("modified_at").alias("modified_at"),
        )
    )
    return objects.groupBy("tag").agg(
        F.sum("files").alias("files"),
        count("*").alias("objects"),
        F.sum("size").alias("bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def suggest_tags(
    files: DataFrame, min_files: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest missing tags that frequently co-occur with one of a file's existing tags.

    An association rule A -> B requires at least ``min_files`` files with both tags, making up at least
    ``min_confidence`` of the files with A. Each suggestion reports its highest-confidence rule, with ties broken
    by the lowest antecedent tag.
    """
    file_tags = materialize(
        explode_tags(parse_file_names(files.select("file_id", "file_name"))).select(
            "tag", "file_id"
        )
    )
    tag_counts = file_tags.groupBy("tag").count()
    pairs = find_frequent_pairs(file_tags, min_files).selectExpr(
        "stack(2, a, b, b, a) AS (tag, suggested)", "shared"
    )
    rules = lookup(pairs, tag_counts, ["tag"], "inner").selectExpr(
        "tag", "suggested", "shared / count AS confidence"
    )
    candidates = file_tags.join(
        rules.filter(col("confidence") >= min_confidence), "tag"
    ).selectExpr("file_id", "suggested AS tag", "tag AS because_of", "confidence")
    missing_tags = candidates.join(file_tags, ["file_id", "tag"], "left_anti")
    return first_per_key(
        missing_tags, ["file_id", "tag"], [desc("confidence"), "because_of"]
    )
