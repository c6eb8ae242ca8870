"""HyperLogLog sketches of authors per journal and year, which can be rolled up without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    xxhash64,
)

from tablesmith.plans.bibliography.tables import NAME, explode_authors
from tablesmith.sources.scratch import materialize
from tablesmith.sources.store import Table, TableStore

SKETCHES = Table(
    "author_sketches",
    "issn string, year int, sketch binary",
    ("issn", "year"),
    clustered=True,
)
COLUMNS = ("pmid", "issn", "year", "authors")

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
LG_CONFIG_K = 14


def add_authors(parsed: DataFrame, store: TableStore) -> None:
    """Merge the authors in ``parsed`` into the stored sketches. Reprocessing the same records is idempotent."""
    store.create(SKETCHES)
    authors = explode_authors(parsed.filter("pmid IS NOT NULL"), *SKETCHES.key)
    new_sketches = authors.groupBy(*SKETCHES.key).agg(
        hll_sketch_agg(xxhash64(*NAME), LG_CONFIG_K).alias("fresh")
    )
    new_sketches = materialize(new_sketches)
    joined = new_sketches.join(
        store.read(SKETCHES, near=new_sketches), list(SKETCHES.key), "left"
    )
    store.commit(
        upsert={
            SKETCHES: joined.withColumn(
                "sketch", coalesce(hll_union("sketch", "fresh"), "fresh")
            )
        }
    )


def estimate_authors(store: TableStore) -> DataFrame:
    """Estimate distinct ``authors`` per journal-year, journal, year and overall; null marks a rolled-up dimension."""
    cube = store.read(SKETCHES).cube(*SKETCHES.key)
    return cube.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"))
