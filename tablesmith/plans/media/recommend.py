"""Recommend unpurchased tracks to each customer using community detection.

Customers and playlists are both treated as collections of tracks. Communities (the ``taste`` column) in the
collection-track graph are found by label propagation that maximises bipartite modularity (Barber and Clark,
Phys. Rev. E 80, 2009), with albums as the initial labels. Every step is linear in the number of purchases: no
track pairs are generated, and no customer is scored against the whole catalogue. The graph is materialized once
as adjacency lists, so each propagation step shuffles one row per purchase only once.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    expr,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from tablesmith.operators.joins import lookup, union_all, without_keys
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.operators.partitions import deal
from tablesmith.operators.selection import first_per_key, top_k_per_key
from tablesmith.session import run_concurrently
from tablesmith.sources.scratch import materialize

# Convergence threshold: stop when an iteration improves modularity (which is at most 1) by no more than this.
MIN_GAIN = 0.02
# Community scores are smoothed towards global popularity with a prior equivalent to this many collections.
PRIOR_WEIGHT = 5
# To limit skew, the edges of a node with more neighbours than this are salted into buckets (``lane``) of about this size.
LANE_SIZE = 20_000

# Sorts compare the first key without reading the row, so the high-cardinality column goes first.
_OWNER_KEY = ["owner", "bought"]


def recommend_tracks(
    items: DataFrame,
    invoices: DataFrame,
    tracks: DataFrame,
    playlist_tracks: DataFrame,
    places: int,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Return the top ``places`` unpurchased tracks per invoiced customer, with ``rank``, ``score`` and ``basis``.

    The score estimates the fraction of collections in the customer's community that contain the track
    (basis ``taste``), or the fraction of all collections if that is higher (basis ``popularity``).
    """
    buyers = invoices.filter("customer_id IS NOT NULL").select(
        "invoice_id", "customer_id"
    )
    purchases = items.filter("quantity > 0").join(buyers, "invoice_id")
    collections = purchases.selectExpr(
        "TRUE AS bought", "customer_id AS owner", "track_id"
    ).union(playlist_tracks.selectExpr("FALSE", "playlist_id", "track_id"))
    initial_labels = tracks.selectExpr(
        "track_id", "coalesce(album_id, xxhash64(track_id)) AS taste"
    )
    distinct_edges = deal(
        collections, items.count() + playlist_tracks.count(), *_OWNER_KEY, "track_id"
    ).distinct()
    edges = materialize(
        distinct_edges.join(initial_labels.hint("shuffle_hash"), "track_id")
    )
    owner_side, track_side = run_concurrently(
        items.sparkSession,
        partial(_BipartiteSide, edges, _OWNER_KEY, ["track_id"]),
        partial(_BipartiteSide, edges, ["track_id"], _OWNER_KEY, "taste"),
    )
    labels = _detect_communities(owner_side, track_side, min_gain)
    edges = owner_side.lists.join(labels, _OWNER_KEY).selectExpr(
        *_OWNER_KEY, "taste", "degree", "inline(neighbours)"
    )
    rankings = materialize(
        _rank_tracks_by_community(
            deal(edges, owner_side.total, "track_id", "taste"),
            labels,
            track_side.degrees,
        )
    )

    customer_labels = labels.filter("bought").selectExpr(
        "owner AS customer_id", "taste"
    )
    targets = union_all([customer_labels, buyers.select("customer_id").distinct()])
    owned = edges.filter("bought").selectExpr(
        "owner AS customer_id", "degree", "track_id", "taste"
    )
    candidates = lookup(
        _find_unowned_ranks(targets, owned, rankings, places),
        rankings,
        ["taste", "place"],
        "inner",
    )
    scored = (
        deal(candidates, owner_side.total, "customer_id")
        .groupBy("customer_id", "track_id")
        .agg(
            F.max("score").alias("score"),
            expr(
                "IF(max(IF(taste IS NULL, NULL, score)) = max(score), 'taste', 'popularity') AS basis"
            ),
        )
    )
    top_tracks = top_k_per_key(
        scored, ["customer_id"], [desc("score"), "track_id"], places
    )
    return top_tracks.select("customer_id", "rank", "track_id", "score", "basis")


class _BipartiteSide:
    """One side of the bipartite graph (collections or tracks), with its node ``degrees`` and adjacency ``lists``."""

    def __init__(
        self, edges: DataFrame, keys: list[str], other: list[str], *extra_cols: str
    ):
        self.keys = keys
        self.total = max(edges.count(), 1)
        self.degrees = materialize(
            edges.dropna(subset=other).groupBy(*keys).agg(count("*").alias("degree"))
        )
        partitioned = self._dealt(edges, *other)
        group_cols = [*keys, "lane", *extra_cols]
        schema = partitioned.select(
            *group_cols, *(array(name).alias(name) for name in other)
        ).schema.toNullable()
        adjacency = partitioned.mapInArrow(
            partial(_build_adjacency_lists, group_cols, other), schema
        )
        neighbours = arrays_zip(*other).alias("neighbours")
        self.lists = materialize(
            adjacency.select(*keys, *extra_cols, neighbours, size(other[0]).alias("n"))
        )

    def vote(self, adjacency: DataFrame) -> DataFrame:
        """Assign each node the label whose count among its neighbours most exceeds the expected count.

        ``adjacency`` holds the labelled adjacency lists of the opposite side.
        """
        volumes = adjacency.groupBy("taste").agg(F.sum("n").alias("volume"))
        votes = lookup(adjacency, volumes, ["taste"], "inner").selectExpr(
            "inline(neighbours)", "taste", "volume"
        )
        partitioned = self._dealt(votes, "taste")
        schema = partitioned.selectExpr(
            *self.keys, "taste", "degree", "0D AS surplus"
        ).schema.toNullable()
        candidates = partitioned.mapInArrow(
            partial(_count_votes, self.keys, self.total), schema
        )
        return materialize(
            first_per_key(candidates, self.keys, [desc("surplus"), "taste"])
        )

    def _dealt(self, rows: DataFrame, *by: str) -> DataFrame:
        """Repartition ``rows`` by node, salting high-degree nodes with a hash of the ``by`` columns.

        A salted node can span partitions, so its rows include its total ``degree``.
        """
        hot_keys = broadcast(self.degrees.filter(f"degree >= {LANE_SIZE}"))
        with_degree = rows.join(hot_keys, self.keys, "left").withColumn(
            "degree", zeroifnull("degree")
        )
        salt = pmod(xxhash64(*by), expr(f"degree div {LANE_SIZE} + 1"))
        return deal(
            with_degree.withColumn("lane", salt), self.total, *self.keys, "lane"
        )


def _build_adjacency_lists(
    group: list[str], other: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        adjacency = (
            pa.Table.from_batches(buffered)
            .group_by(group, use_threads=False)
            .aggregate([(c, "list") for c in other])
        )
        yield from adjacency.rename_columns([*group, *other]).to_batches()


def _count_votes(
    keys: list[str], total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's highest-scoring label within one partition, breaking ties by the lowest label."""
    if not (buffered := list(batches)):
        return
    votes, node_codes = pa.concat_batches(buffered), 0
    for key in keys:
        encoded = votes[key].dictionary_encode("encode")
        node_codes = node_codes * len(
            encoded.dictionary
        ) + encoded.indices.to_numpy().astype(np.int64)
    labels, label_codes = np.unique(votes["taste"].to_numpy(), return_inverse=True)
    order = np.argsort(pair_codes := node_codes * len(labels) + label_codes)
    pair_starts = np.flatnonzero(np.diff(pair_codes[order], prepend=-1))
    row_idx = order[pair_starts]
    counts = np.diff(pair_starts, append=len(order))

    is_node_start = np.diff(node_codes[row_idx], prepend=-1) != 0
    node_starts = np.flatnonzero(is_node_start)
    node_idx = np.cumsum(is_node_start) - 1
    degree = np.maximum(
        np.add.reduceat(counts, node_starts)[node_idx],
        votes["degree"].to_numpy()[row_idx],
    )
    surplus = counts - degree * (votes["volume"].to_numpy()[row_idx] / total)
    tied_idx = np.flatnonzero(
        surplus == np.maximum.reduceat(surplus, node_starts)[node_idx]
    )
    best_idx = tied_idx[np.diff(node_idx[tied_idx], prepend=-1) != 0]
    columns = {name: votes[name].take(row_idx[best_idx]) for name in (*keys, "taste")}
    yield pa.record_batch(
        {**columns, "degree": degree[best_idx], "surplus": surplus[best_idx]}
    )


def _detect_communities(
    owner_side: _BipartiteSide, track_side: _BipartiteSide, min_gain: float
) -> DataFrame:
    """Return each collection's community label (``taste``) and ``degree``, starting from the initial track labels.

    Alternately update track and collection labels until modularity improves by no more than ``min_gain``.
    """
    labels = owner_side.vote(track_side.lists)
    prev_modularity = -1.0
    while (
        modularity := (labels.agg(F.sum("surplus")).first()[0] or 0) / owner_side.total
    ) > prev_modularity + min_gain:
        track_labels = track_side.vote(owner_side.lists.join(labels, _OWNER_KEY))
        labels = owner_side.vote(
            track_side.lists.drop("taste").join(track_labels, "track_id")
        )
        prev_modularity = modularity
    return labels.drop("surplus")


def _rank_tracks_by_community(
    edges: DataFrame, labels: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Rank tracks per community and globally (null ``taste``), with a ``score`` and a zero-based ``place``."""
    global_scores = tracks.select(
        "track_id", (col("degree") / max(labels.count(), 1)).alias("score")
    )
    sizes = labels.groupBy("taste").agg(count("*").alias("size"))
    community_tracks = edges.groupBy("taste", "track_id").count().filter("count > 1")
    # A single occurrence carries no signal about a community, since every collection has tracks unique to it.
    score_expr = (
        f"(count - 1 + {PRIOR_WEIGHT} * score) / (size + {PRIOR_WEIGHT}) AS score"
    )
    community_tracks = lookup(
        lookup(community_tracks, sizes, ["taste"]), global_scores, ["track_id"]
    ).selectExpr("taste", "track_id", score_expr)
    scores = community_tracks.unionByName(
        global_scores, allowMissingColumns=True
    ).selectExpr("*", "-score AS descending")
    return running_aggregates(
        scores,
        ["taste"],
        ["descending", "track_id"],
        place=RunningAggregate("sum", "1"),
    )


def _find_unowned_ranks(
    targets: DataFrame, owned: DataFrame, rankings: DataFrame, places: int
) -> DataFrame:
    """Return the positions of the top ``places`` unowned tracks per customer and ranking, with no depth limit."""
    keys = ["customer_id", "taste"]
    community_ranks = owned.join(rankings.hint("shuffle_hash"), ["track_id", "taste"])
    global_ranks = owned.drop("taste").join(
        rankings.filter("taste IS NULL").hint("shuffle_hash"), "track_id"
    )
    owned_ranks = (
        community_ranks.unionByName(global_ranks)
        .filter(f"place < degree + {places}")
        .select(*keys, "place")
    )
    skipped = running_aggregates(
        materialize(owned_ranks), keys, ["place"], earlier=RunningAggregate("sum", "1")
    )
    skipped = materialize(skipped.filter(f"place - earlier < {places}"))
    top_ranks = targets.selectExpr(
        *keys, f"explode(sequence(0L, {places - 1})) AS place"
    )
    return without_keys(
        top_ranks.union(skipped.selectExpr(*keys, f"earlier + {places}")),
        skipped,
        [*keys, "place"],
    )
