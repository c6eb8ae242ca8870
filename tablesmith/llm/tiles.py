"""Shared similarity join steps: group exact duplicates, partition buckets into tiles, and cluster linked rows.

Candidate pairs are only generated within a tile. For each linked row, a tile emits its link count and the lowest
reachable id, so the output stays linear in the tiles' row count even for a very large group of near-duplicates.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, pmod, when, xxhash64

from tablesmith.llm.groups import Groups, map_groups
from tablesmith.operators.components import connected_components
from tablesmith.operators.joins import flag_matching_keys, lookup, union_all
from tablesmith.sources.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]
PairMatcher = Callable[[pa.RecordBatch, np.ndarray], Pairs]

_LINKS_SCHEMA = "id bigint, n_links bigint, root bigint"
# A block and its two neighbours, treating a bucket's blocks as a ring.
_NEARBY_BLOCKS = 3


def group_exact_duplicates(df: DataFrame, id_column: str, digest: Column) -> DataFrame:
    """Return ``(id, representative, copies)``: each row's id with the minimum id and row count for its digest."""
    digests = materialize(df.select(col(id_column).alias("id"), digest.alias("digest")))
    groups = (
        digests.groupBy("digest")
        .agg(F.min("id").alias("lowest"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = lookup(digests, groups, ["digest"])
    return materialize(
        members.selectExpr(
            "id", "nvl(lowest, id) AS representative", "nvl(size, 1) AS copies"
        )
    )


def partition_into_tiles(
    members: DataFrame, bucket_keys: Sequence[str], weight: Column, needed: str = "TRUE"
) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each row to every tile (block pair) containing its block.

    ``weight`` is the fraction of a block that a row occupies. Buckets with a single row, or with no row matching the
    ``needed`` predicate, are dropped. Adds ``tile``, ``block`` and ``partner``, the tile's other block.
    """
    return _replicate_to_tiles(
        _dealt(
            members,
            _count_bucket_blocks(members, bucket_keys, weight, needed),
            bucket_keys,
        ),
        "0",
        "blocks",
    )


def connect_buckets(
    members: DataFrame,
    contents: DataFrame,
    bucket_keys: Sequence[str],
    weight: Column,
    matcher: PairMatcher,
    needed: str = "TRUE",
) -> DataFrame:
    """Return ``(id, root)`` links with the same connectivity as comparing all tiles, skipping already connected pairs.

    The first pass compares each block with itself and its two neighbours, which fully covers small buckets. In large
    buckets it connects groups of near-duplicates at linear cost, leaving only cross-component pairs for the second
    pass. ``contents`` provides the columns that ``matcher`` reads, keyed by ``id``.
    """
    block_counts = materialize(
        _count_bucket_blocks(members, bucket_keys, weight, needed)
    )
    nearby_tiles = _replicate_to_tiles(
        _dealt(members, block_counts, bucket_keys),
        "block - 1",
        f"least(blocks, {_NEARBY_BLOCKS})",
    )
    links = link_tiles(nearby_tiles.join(contents, "id"), bucket_keys, matcher)
    large_buckets = block_counts.filter(f"blocks > {_NEARBY_BLOCKS}")
    if large_buckets.isEmpty():
        return links
    components = connected_components(links.select("id", "root")).toDF(
        "id", "component"
    )
    labelled = lookup(
        lookup(members, large_buckets, bucket_keys, "left_semi"), components, ["id"]
    )
    cross_tiles = _build_cross_component_tiles(
        materialize(labelled.withColumn("component", coalesce("component", "id"))),
        bucket_keys,
        weight,
    )
    return union_all(
        [
            components.toDF("id", "root"),
            link_tiles(
                materialize(cross_tiles).join(contents, "id"), bucket_keys, matcher
            ),
        ]
    )


def link_tiles(
    tiled: DataFrame,
    bucket_keys: Sequence[str],
    matcher: PairMatcher,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``matcher`` with each tile's rows and a boolean matrix of its candidate pairs.

    ``matcher`` returns the row indices of matching pairs. The result is materialized as ``(id, n_links, root)`` plus
    the ``keep`` columns, with each link weighted by the other row's ``copies``. If there is a ``component`` column,
    pairs within the same component are skipped.
    """

    def summarize_links(tiles: Groups) -> Iterator[pa.RecordBatch]:
        for batches in tiles:
            tile = pa.concat_batches(list(batches))
            block = tile["block"].to_numpy()
            is_diagonal = block[0] == tile["partner"][0].as_py()
            candidate_mask = (
                np.tri(len(tile), k=-1, dtype=bool)
                if is_diagonal
                else block[:, None] > block
            )
            if "component" in tile.column_names:
                component = tile["component"].to_numpy()
                candidate_mask &= component[:, None] != component
            left, right = matcher(tile, candidate_mask)
            if len(left):
                ids = tile["id"].to_numpy()
                copies = tile["copies"].to_numpy()
                n_links = np.zeros(len(tile), np.int64)
                np.add.at(n_links, left, copies[right])
                np.add.at(n_links, right, copies[left])
                summary = {
                    "id": ids,
                    "n_links": n_links,
                    "root": ids[_find_component_roots(len(tile), left, right)],
                }
                yield pa.record_batch(
                    summary | {name: tile[name] for name in keep}
                ).filter(n_links > 0)

    schema = ", ".join(
        [
            _LINKS_SCHEMA,
            *(
                f"`{name}` {tiled.schema[name].dataType.simpleString()}"
                for name in keep
            ),
        ]
    )
    return materialize(
        map_groups(tiled, [*bucket_keys, "tile"], summarize_links, schema, ["id"])
    )


def assign_components(
    members: DataFrame, links: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the lowest reachable id) to the ``members`` of exact-duplicate groups.

    Exact duplicates count as linked to each other, and members inherit their representative's other columns from
    ``representatives``. This takes a single join, which adaptive query execution can split if a group is skewed.
    """
    components = connected_components(links.select("id", "root")).toDF(
        "id", "component"
    )
    min_ids = components.groupBy("component").agg(F.min("id").alias("lowest"))
    extra_columns = representatives.drop("id").columns
    combined = union_all(
        [links, lookup(components, min_ids, ["component"]), representatives]
    )
    representative_stats = combined.groupBy(col("id").alias("representative")).agg(
        F.sum("n_links").alias("n"),
        *(F.min(name).alias(name) for name in ("lowest", *extra_columns)),
    )
    return lookup(members, representative_stats, ["representative"]).selectExpr(
        "id",
        *extra_columns,
        "copies - 1 + zeroifnull(n) AS n_links",
        "coalesce(lowest, representative) AS component_id",
    )


def _count_bucket_blocks(
    members: DataFrame, bucket_keys: Sequence[str], weight: Column, needed: str
) -> DataFrame:
    has_candidates = expr(f"count(*) > 1 AND bool_or({needed})")
    return (
        members.groupBy(*bucket_keys)
        .agg(when(has_candidates, ceil(F.sum(weight))).alias("blocks"))
        .dropna()
    )


def _dealt(
    members: DataFrame, block_counts: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    return lookup(members, block_counts, bucket_keys, "inner").withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )


def _replicate_to_tiles(members: DataFrame, start: str, count: str) -> DataFrame:
    """Replicate each row to the tiles pairing its block with ``count`` blocks from ``start``, wrapping around."""
    paired = members.filter(f"{count} > 0").selectExpr(
        "*", f"explode(sequence(0, {count} - 1)) AS partner"
    )
    paired = paired.withColumn("partner", expr(f"pmod({start} + partner, blocks)"))
    return paired.withColumn(
        "tile", expr("least(block, partner) * blocks + greatest(block, partner)")
    ).drop("blocks")


def _build_cross_component_tiles(
    members: DataFrame, bucket_keys: Sequence[str], weight: Column
) -> DataFrame:
    """Tile by component: one that fills a block gets dedicated blocks, never paired together; smaller ones share."""
    component_sizes = members.groupBy(*bucket_keys, "component").agg(
        F.sum(weight).alias("size")
    )
    # The window partitions stay small: a bucket has at most one of these rows per block.
    allocations = component_sizes.groupBy(
        *bucket_keys, expr("IF(size >= 1, component, NULL)").alias("owner")
    )
    allocations = allocations.agg(ceil(F.sum("size")).alias("own"))
    window = Window.partitionBy(*bucket_keys)
    extents = {
        "behind": F.sum("own").over(window.orderBy("owner")),
        "blocks": F.sum("own").over(window),
    }
    allocations = materialize(allocations.withColumns(extents))

    flagged = flag_matching_keys(
        members,
        allocations.withColumnRenamed("owner", "component"),
        [*bucket_keys, "component"],
        "is_large",
    )
    allocated = lookup(
        flagged.selectExpr("*", "IF(is_large, component, NULL) AS owner"),
        allocations,
        [*bucket_keys, "owner"],
    )
    with_blocks = allocated.withColumn(
        "block", expr("behind - 1 - pmod(xxhash64(id), own)")
    )
    return _replicate_to_tiles(
        with_blocks, "behind", "IF(is_large, blocks - own, blocks)"
    ).drop("is_large", "owner", "own", "behind")


def _find_component_roots(
    num_rows: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, for each row of a tile, the lowest row index in its connected component."""
    roots = np.arange(num_rows)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
