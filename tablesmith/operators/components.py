"""Connected components by randomised graph contraction, based on Boruvka's algorithm.

In each iteration every node points to its neighbour with the lowest hash. Following the pointers reaches a two-node
cycle, usually within a few steps, and a node merges into whichever of the last two visited nodes has the lower hash.
This contracts any star in one iteration and removes a large fraction of the nodes regardless of topology, so even a
long chain needs only a logarithmic number of iterations. A high-degree node costs a single min aggregate, which is
partially aggregated before the shuffle.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tablesmith.operators.joins import lookup
from tablesmith.sources.scratch import keeps_only_result, materialize

# Maximum number of edges that a task contracts at a time.
EDGES_PER_TASK = 500_000
_STEPS = 4


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected ``edges`` (two bigint columns) as ``(node, component)``.

    Each component's ID is the ID of one of its nodes. Nodes with only self-loops are omitted.
    """
    edges = materialize(edges.toDF("a", "b").filter("a <> b"))
    merge_mappings = []
    while not edges.isEmpty():
        merge_mappings.append(_choose_merge_targets(edges, len(merge_mappings)))
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                merge_mappings[-1].toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
            )
        contracted = edges.filter("new_a <> new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted.distinct())

    labels = merge_mappings.pop() if merge_mappings else edges
    for mapping in reversed(merge_mappings):
        labelled = lookup(mapping, labels.toDF("target", "component"), ["target"])
        labels = labelled.selectExpr("node", "coalesce(component, target)")
    return labels.toDF("node", "component")


def label_components(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column for the node in ``node_col``; an isolated node is its own component.

    Each task first contracts its partition's edges in bounded batches. This often leaves few or no edges for
    ``connected_components``: one for each repeat occurrence of a node in another batch or partition.
    """
    distinct_edges = edges.toDF("a", "b").filter("a <> b").distinct()
    local_labels = materialize(
        distinct_edges.mapInArrow(
            _contract_local_edges, "node bigint, component bigint"
        )
    )
    labels = local_labels.groupBy("node").agg(F.min("component").alias("root"))
    cross_batch_edges = build_star_edges(local_labels, ["node"], "component")
    if not cross_batch_edges.isEmpty():
        labels = _with_components(
            labels, "root", connected_components(cross_batch_edges)
        ).drop("root")
    return _with_components(rows, node_col, labels)


def build_star_edges(rows: DataFrame, keys: list[str], node_col: str) -> DataFrame:
    """Build edges linking all nodes that share a key to the group's minimum node ID, at most one edge per row."""
    centres = rows.groupBy(*keys).agg(
        F.min(node_col).alias("_centre"), F.max(node_col).alias("_last")
    )
    return lookup(rows, centres.filter("_centre < _last"), keys, "inner").select(
        "_centre", node_col
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, next)").groupBy(
        "node"
    )
    pointers = materialize(
        neighbours.agg(expr(f"min_by(next, xxhash64(next, {seed})) AS next"))
    )
    paths = pointers
    for _ in range(_STEPS - 1):
        paths = lookup(
            paths.selectExpr("node", "next AS last"),
            pointers.toDF("last", "next"),
            ["last"],
            "inner",
        )
    target_expr = f"IF(xxhash64(last, {seed}) < xxhash64(next, {seed}), last, next)"
    return materialize(paths.selectExpr("node", f"{target_expr} AS target"))


def _with_components(rows: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    labelled = lookup(rows, labels.toDF(node_col, "component"), [node_col])
    return labelled.withColumn("component", coalesce("component", node_col))


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, labelling every node with the minimum node ID in its local component."""

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for edges in batched(
        (edge for batch in batches for edge in zip(*batch.to_pydict().values())),
        EDGES_PER_TASK,
    ):
        parents = {}
        for edge in edges:
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
        yield pa.record_batch(
            [list(parents), list(map(find_root, parents))], ["node", "component"]
        )
