"""Exact counts over many-to-many relationships that avoid join explosion on very large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, explode, expr, sort_array

from tablesmith.operators.joins import lookup, union_all, without_keys
from tablesmith.operators.selection import top_k_per_key
from tablesmith.sources.scratch import materialize

# A join key value referenced by more than this many groups is a hub (hot key).
HUB_GROUP_THRESHOLD = 64
# Maximum hubs per group, largest first, whose member count is shared with other groups.
SHARED_HUBS = 8
# Approximate number of members on each side of a tile in a set's self-join.
TILE_SIZE = 1_000


def count_linked_members(
    groups: DataFrame,
    members: DataFrame,
    join_key: str,
    name: str,
    hub_groups: int = HUB_GROUP_THRESHOLD,
) -> DataFrame:
    """Count the distinct members linked to each group through ``join_key``.

    The remaining columns of each DataFrame identify a group or a member. Groups without members are omitted.
    Joining on a hub would produce the cross product of its groups and members, so hub members are counted once
    per distinct set of hubs, and each group adds only the members not covered by its hubs.
    """
    group_keys = [column for column in groups.columns if column != join_key]
    member_keys = [column for column in members.columns if column != join_key]
    groups = groups.distinct()

    def join_members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.join(members, join_key).select(*keys, *member_keys).distinct()

    hubs = (
        groups.groupBy(join_key)
        .count()
        .filter(f"count > {hub_groups}")
        .select(join_key)
    )
    if hubs.isEmpty():
        return (
            join_members(groups, group_keys)
            .groupBy(*group_keys)
            .agg(count("*").alias(name))
        )

    hubs = members.groupBy(join_key).agg(count("*").alias("_size")).join(hubs, join_key)
    group_hubs = lookup(groups, hubs, [join_key], "inner")
    top_hubs = materialize(
        top_k_per_key(group_hubs, group_keys, [desc("_size"), join_key], SHARED_HUBS)
    )
    hub_sets = top_hubs.groupBy(*group_keys).agg(
        sort_array(collect_list(join_key)).alias("_hubs")
    )
    hub_members = join_members(
        hub_sets.select("_hubs").distinct().withColumn(join_key, explode("_hubs")),
        ["_hubs"],
    )
    other_members = join_members(
        without_keys(groups, top_hubs, [*group_keys, join_key]), group_keys
    )
    uncovered_members = without_keys(
        lookup(other_members, hub_sets, group_keys),
        hub_members,
        ["_hubs", *member_keys],
    )
    counts = [
        lookup(hub_sets, hub_members.groupBy("_hubs").count(), ["_hubs"]),
        uncovered_members.groupBy(*group_keys).count(),
    ]
    return union_all(counts).groupBy(*group_keys).agg(F.sum("count").alias(name))


def find_frequent_pairs(
    memberships: DataFrame, at_least: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return member pairs ``(a, b, shared)``, a < b, that co-occur in ``at_least`` or more sets (minimum 2).

    ``memberships`` must have two non-null columns, member and set, and no duplicate rows. Uses prefix filtering
    (Chaudhuri, Ganti and Kaushik, ICDE 2006): each member's ``at_least`` - 1 largest sets form its suffix and are
    excluded from candidate generation, since any qualifying pair also shares a smaller set. A very large set
    therefore generates no candidates by itself; suffixes are only checked to complete the candidates' counts.
    """
    if at_least < 2:
        raise ValueError(
            "at_least must be 2 or more; one shared set would pair all members of every set"
        )
    memberships = memberships.toDF("member", "set_id")
    set_sizes = memberships.groupBy("set_id").agg(count("*").alias("size"))
    with_sizes = materialize(lookup(memberships, set_sizes, ["set_id"], "inner"))
    largest_sets = top_k_per_key(
        with_sizes, ["member"], [desc("size"), desc("set_id")], at_least - 1
    )
    suffixes = largest_sets.groupBy("member").agg(
        expr("sort_array(collect_list(struct(size, set_id))) AS held")
    )
    prefixes = materialize(
        lookup(with_sizes, suffixes, ["member"], "inner").filter(
            "struct(size, set_id) < held[0]"
        )
    )

    candidates = (
        _generate_candidate_pairs(prefixes, tile_size)
        .groupBy("a", "b", "held_a", "held_b")
        .count()
    )
    # Any shared set not yet counted is in whichever of the two suffixes starts first.
    suffix_probes = candidates.selectExpr(
        "a",
        "b",
        "count",
        "IF(held_a[0] <= held_b[0], b, a) AS member",
        "inline(IF(held_a[0] <= held_b[0], held_a, held_b))",
    )
    probe_results = lookup(
        suffix_probes,
        with_sizes.selectExpr("member", "set_id", "1 AS found"),
        ["member", "set_id"],
    )
    pairs = probe_results.groupBy("a", "b").agg(
        expr("max(count) + count(found) AS shared")
    )
    return pairs.filter(f"shared >= {at_least}")


def _generate_candidate_pairs(prefixes: DataFrame, tile_size: int) -> DataFrame:
    """Pair members whose prefixes share a set, tiling the self-join to spread large sets across tasks."""
    tile_counts = prefixes.groupBy("set_id").agg(
        expr(f"CAST(ceil(count(*) / {tile_size}) AS int) AS tiles")
    )
    tiled = lookup(prefixes, tile_counts, ["set_id"], "inner").selectExpr(
        "set_id",
        "pmod(hash(member), tiles) AS own",
        "explode(sequence(0, tiles - 1))",
        "member",
        "held",
    )
    left = tiled.toDF("set_id", "row", "column", "a", "held_a")
    right = tiled.toDF("set_id", "column", "row", "b", "held_b")
    return left.join(right, ["set_id", "row", "column"]).filter("a < b")
