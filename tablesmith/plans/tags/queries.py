"""Tag store jobs and reports that run on a directory of input tables. Stores are written to scratch space."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tablesmith.operators.joins import union_all
from tablesmith.plans.tags import index
from tablesmith.plans.tags.store import TagStore
from tablesmith.sources.inputs import read_table
from tablesmith.sources.scratch import materialize, scratch_path

# Tags that could be misparsed as numbers, patterns, paths or hidden files, plus one that matches no file.
EDGE_CASE_TAGS = ("#007", "k++", "a=b", "50%", "[old]", "null", "_inbox", "no-such-tag")


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_files")


def store_files_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file into a new store under each of its tags, and list the stored objects."""
    store = TagStore(spark, scratch_path(spark, "tags"))
    store.load(_read_files(spark, data_dir), with_manifest=True)
    return store.listing()


def fetch_tag_objects(
    spark: SparkSession, data_dir: str, tags: Sequence[str] = EDGE_CASE_TAGS
) -> DataFrame:
    """Load a store, then fetch the objects for ``tags`` and for the tag with the most objects."""
    root = scratch_path(spark, "tags")
    TagStore(spark, root).load(_read_files(spark, data_dir))
    store = TagStore(spark, root)
    top_tag_rows = (
        store.read().groupBy("tag").count().orderBy(desc("count"), "tag").take(1)
    )
    return store.fetch(*tags, *(row.tag for row in top_tag_rows))


def reset_tag_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize, load, reinitialize, clear and reload a store, returning its summary after each stage."""
    store = TagStore(spark, scratch_path(spark, "tags"))
    load = partial(store.load, _read_files(spark, data_dir))
    stages = {
        "created": store.set_up,
        "loaded": load,
        "created_again": store.set_up,
        "cleared": store.clear,
        "reloaded": load,
    }
    summaries = []
    for stage, run_stage in stages.items():
        run_stage()
        summaries.append(
            materialize(store.summary().select(lit(stage).alias("stage"), "*"))
        )
    return union_all(summaries)


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from each file name, whether they come before or after the extension."""
    return index.extract_hashtags(_read_files(spark, data_dir))


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid file's normalized name and target tags."""
    return index.manifest(index.parse_file_names(_read_files(spark, data_dir)))


def reject_bad_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that fail name validation, with the rejection reason."""
    return index.get_rejected_files(
        index.parse_file_names(_read_files(spark, data_dir))
    )


def tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid file and tag, flagging content that would be lost to a name collision."""
    return index.tag_index(_read_files(spark, data_dir))


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input file count, stored object count and stored bytes per tag."""
    return index.tag_usage(_read_files(spark, data_dir))


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest additional tags for each file based on co-occurrence with its existing tags."""
    return index.suggest_tags(_read_files(spark, data_dir))
