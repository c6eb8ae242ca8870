"""The tag store: file contents stored in Parquet, partitioned by tag.

All data lives in the current generation, a directory under the root. Clearing the store starts a new generation,
so it is a single pointer update regardless of the store's size.
"""

import json
import secrets
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    url_encode,
    when,
)

from tablesmith.functions.hashtags import build_object_path
from tablesmith.operators.joins import lookup, without_keys
from tablesmith.operators.selection import first_per_key
from tablesmith.plans.tags import index
from tablesmith.plans.tags.index import LISTING_ORDER, OBJECT_KEY
from tablesmith.session import run_concurrently
from tablesmith.sources.filesystem import Location, ManagedFolder
from tablesmith.sources.inputs import SCHEMAS
from tablesmith.sources.scratch import materialize
from tablesmith.sources.store import Table

OBJECTS = Table(
    "objects",
    "tag string, name string, file_id bigint, content binary, tag_folder string",
    OBJECT_KEY,
)
# Uploads are keyed by path and modification time because file_id is not stable across directory listings.
_UPLOAD_KEY = ("folder", "file_name", "modified_at")
QUARANTINE = Table(
    "quarantine", f"{SCHEMAS['tagged_files']}, reason string", _UPLOAD_KEY
)
MANIFEST = Table(
    "manifest",
    "file_id bigint, name string, tags string, folder string, file_name string, modified_at timestamp_ntz",
    _UPLOAD_KEY,
)

# Target file size. Tags with more content than this are split across multiple write tasks.
BYTES_PER_FILE = 128 * 2**20


def tag_folder(tag: Column) -> Column:
    """Return a filesystem-safe partition value: the URL-encoded tag, or its SHA-256 digest if that is too long.

    Underscores are also encoded because Spark treats some paths that contain them specially.
    """
    encoded = regexp_replace(url_encode(tag), "_", "%5F")
    return when(length(encoded) <= 80, encoded).otherwise(sha2(tag, 256))


class TagStore:
    """An object store under ``root``, keyed by tag and normalized name. Existing objects are never overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._own_generation: ManagedFolder | None = None

    def set_up(self) -> None:
        """Initialize the store if it does not exist, leaving any existing data unchanged."""
        if not self._pointers():
            self._start_generation()

    def clear(self) -> list[str]:
        """Empty the store, keeping its root directory.

        A generation created by this instance is deleted. Generations from earlier runs stay on disk and their
        paths are returned for the caller to clean up, because the library only deletes what it created.
        """
        owned_generation = self._own_generation
        self._start_generation()
        if owned_generation is not None:
            owned_generation.remove()
        current_path = self._generation()
        paths = (
            f"{self.root.path}/{name}"
            for name in self.root.names()
            if name.startswith("generation-")
        )
        return [path for path in paths if path != current_path]

    def load(
        self,
        files: DataFrame,
        order: Sequence[str] = LISTING_ORDER,
        with_manifest: bool = False,
    ) -> None:
        """Store each file under each of its tags, keeping the first file by ``order`` for each tag and name.

        The load is idempotent: only missing rows are appended, so a rerun completes an interrupted load.
        """
        self.set_up()
        parsed = materialize(
            index.parse_file_names(
                files.withColumn("size", octet_length("content")).drop("content")
            )
        )
        contents = files.select("file_id", "content")
        jobs = [
            partial(self._add_objects, index.explode_tags(parsed), contents, order),
            partial(
                self._add_missing,
                QUARANTINE,
                parsed.filter("reason IS NOT NULL").join(contents, "file_id"),
            ),
        ]
        if with_manifest:
            jobs.append(
                partial(
                    self._add_missing, MANIFEST, index.manifest(parsed, *_UPLOAD_KEY)
                )
            )
        run_concurrently(self.spark, *jobs)

    def read(self, table: Table = OBJECTS) -> DataFrame:
        """Read the objects, quarantine or manifest table, returning an empty DataFrame if it does not exist."""
        generation = self._generation()
        if (
            generation is None
            or not Location(self.spark, f"{generation}/{table.name}").exists()
        ):
            return table.empty(self.spark)
        return self.spark.read.schema(table.schema).parquet(
            f"{generation}/{table.name}"
        )

    def fetch(self, *tags: str) -> DataFrame:
        """Return the objects for ``tags`` with their path, size and content, scanning only those tags' partitions.

        Tags are matched exactly after removing every ``#``. Unknown tags return no rows.
        """
        normalized_tags = sorted({tag.replace("#", "") for tag in tags})
        partition_filter = col("tag_folder").isin(
            [tag_folder(lit(tag)) for tag in normalized_tags]
        )
        objects = self.read().filter(
            partition_filter & col("tag").isin(normalized_tags)
        )
        size = expr("bigint(octet_length(content)) AS size")
        return objects.select(
            *OBJECT_KEY, build_object_path(*OBJECT_KEY).alias("path"), size, "content"
        )

    def listing(self) -> DataFrame:
        """List each object with its path, source file ID, content size and SHA-256 digest."""
        return self.read().select(
            *OBJECT_KEY,
            build_object_path(*OBJECT_KEY).alias("path"),
            "file_id",
            expr("bigint(octet_length(content)) AS size"),
            sha2("content", 256).alias("digest"),
        )

    def summary(self) -> DataFrame:
        """Return one row with the tag count, object count, total bytes and whether the root exists."""
        return self.read().agg(
            count_distinct("tag").alias("tags"),
            count("*").alias("objects"),
            expr("coalesce(sum(octet_length(content)), 0) AS bytes"),
            lit(self.root.exists()).alias("root_exists"),
        )

    def _add_objects(
        self, candidates: DataFrame, contents: DataFrame, order: Sequence[str]
    ) -> None:
        """Append new objects, deduplicating on metadata first so only content being written is replicated per tag."""
        deduplicated = first_per_key(candidates, OBJECT_KEY, order)
        new_rows = materialize(
            without_keys(deduplicated, self.read(), OBJECT_KEY).select(
                *OBJECT_KEY, "file_id", "size"
            )
        )
        parts_per_tag = new_rows.groupBy("tag").agg(
            expr(f"1 + sum(size + octet_length(name)) div {BYTES_PER_FILE} AS parts")
        )
        objects = lookup(new_rows, parts_per_tag, ["tag"], "inner").join(
            contents, "file_id"
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = objects.repartition(
            num_partitions, "tag", expr("pmod(hash(name), parts)")
        )
        self._append(
            OBJECTS,
            repartitioned.withColumn("tag_folder", tag_folder(col("tag"))),
            "tag_folder",
        )

    def _add_missing(self, table: Table, df: DataFrame) -> None:
        self._append(table, without_keys(df, self.read(table), table.key))

    def _append(
        self, table: Table, df: DataFrame, partition_by: str | None = None
    ) -> None:
        # Use a random attempt ID so this write does not commit files left behind by an interrupted one.
        writer = df.select(*table.schema.names).write.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.parquet(
            f"{self._generation()}/{table.name}",
            mode="append",
            partitionBy=partition_by,
        )

    def _pointers(self) -> list[str]:
        return [
            name for name in (self.root / "_current").names() if name.endswith(".json")
        ]

    def _generation(self) -> str | None:
        pointers = self._pointers()
        if not pointers:
            return None
        pointer = json.loads((self.root / f"_current/{pointers[-1]}").read_text())
        return f"{self.root.path}/{pointer['generation']}"

    def _start_generation(self) -> None:
        self._own_generation = ManagedFolder(self.spark, self.root.path, "generation")
        pointer = self.root / f"_current/{len(self._pointers()) + 1:08d}.json"
        pointer.publish_text(json.dumps({"generation": self._own_generation.name}))
