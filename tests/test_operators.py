from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull

from tablesmith.operators import (
    changes,
    components,
    joins,
    ordered,
    overlap,
    selection,
    trimmed,
)
from tablesmith.operators.capacity import admit_within_capacity
from tablesmith.operators.components import connected_components
from tablesmith.operators.ordered import RunningAggregate
from tablesmith.operators.waves import (
    process_in_waves,
    process_sorted_groups,
    replace_columns,
)
from tablesmith.sources.inputs import create_literal_df
from tests.support import assert_rows, physical_plan, collect_rows, settings

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def skewed(spark):
    """Return 600 unordered rows with gaps in ``step``; about a third have the key 'hot' and a sixth a null key."""
    rng = Random(1)
    keys = ["hot", "hot", None]
    rows = [
        (
            rng.choice(keys + [f"k{n % 40}"] * 3),
            n**5 - 999,
            rng.choice([None, -2, 1, 7]),
        )
        for n in range(600)
    ]
    rng.shuffle(rows)
    return create_literal_df(spark, rows, "key string, step bigint, value int")


def final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_rows_are_numbered_across_partitions(skewed):
    expected = [
        (*row, number)
        for number, row in enumerate(
            sorted(collect_rows(skewed), key=lambda row: -row[1]), 11
        )
    ]
    assert_rows(ordered.number_rows(skewed, [desc("step")], "id", after=10), expected)
    assert_rows(ordered.number_rows(skewed.filter("step IS NULL"), ["step"], "id"), [])


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("step")
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    sparse_expr = "IF(step % 97 = 0, step, NULL)"
    expected = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(before)),
        F.max(expr(sparse_expr)).over(before),
        F.min(expr(sparse_expr)).over(after),
    )
    specs = {
        "total": RunningAggregate("sum", "value"),
        "last": RunningAggregate("max", sparse_expr),
        "next": RunningAggregate("min", sparse_expr, ahead=True),
    }
    assert_rows(
        ordered.running_aggregates(skewed, keys, ["step"], **specs),
        collect_rows(expected),
    )


def test_values_and_nulls_are_forward_filled_across_partitions(skewed):
    expected, fill_value = [], None
    for key, step, value in sorted(collect_rows(skewed), key=lambda row: row[1]):
        fill_value = value if key == "k7" else fill_value
        expected.append((key, step, fill_value))
    assert_rows(
        ordered.carry_forward(skewed, "step", {"value": "key = 'k7'"}), expected
    )


def test_top_k_limits_hot_key_before_shuffle(skewed):
    plan = final_plan(selection.top_k_per_key(skewed, ["key"], ["step"], 5))
    assert "5, Partial" in plan[plan.index("Exchange") :]


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    joined_df = joins.lookup(df, df.groupBy("key").count(), ["key"])
    joined_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in final_plan(joined_df)


def test_filter_new_rows_keeps_late_arriving_ids(spark):
    batch, history = (
        create_literal_df(spark, zip(ids), "id bigint")
        for ids in ([2, 3, 9], [1, 3, 5])
    )
    assert_rows(joins.filter_new_rows(batch, history, "id"), [(2,), (9,)])


def test_connected_components_finds_long_chains_stars_and_pairs(spark):
    chain = Random(2).sample(range(-5_000, 0), 300)
    groups = [chain, list(range(200)), *([n, n + 1] for n in range(1_000, 1_040, 2))]
    edges = [
        *zip(chain, chain[1:]),
        *((7, n) for n in range(200)),
        *map(tuple, groups[2:]),
        (9_999, 9_999),
    ]
    nodes_by_component = defaultdict(list)
    labels_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    for node, component in collect_rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("edges_per_task", [7, 1_000])
def test_local_components_are_merged_across_tasks(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(components, "EDGES_PER_TASK", edges_per_task)
    edges = spark.range(297).selectExpr("id", "id + 3")
    labels_df = components.label_components(spark.range(302), "id", edges)
    assert_rows(
        labels_df.groupBy("component").count().select("count"),
        zip([100, 100, 100, 1, 1]),
    )


@pytest.mark.parametrize("at_least", [2, 3, 4])
def test_frequent_pairs_match_brute_force_counts(spark, at_least):
    rng = Random(at_least)
    sets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 5, 8]))) for _ in range(60)
    ]
    sets += [range(30), range(15, 40)]
    pair_counts = Counter(pair for members in sets for pair in combinations(members, 2))
    memberships = create_literal_df(
        spark,
        [(m, n) for n, members in enumerate(sets) for m in members],
        "m int, s int",
    )
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= at_least
    ]
    assert_rows(
        overlap.find_frequent_pairs(memberships, at_least, tile_size=4), expected
    )


def test_single_large_set_generates_no_candidate_pairs(spark):
    large_set_df = spark.range(300_000).selectExpr("id", "0 AS set_id")
    assert_rows(
        overlap.find_frequent_pairs(
            large_set_df.union(spark.range(2).selectExpr("id", "1")), 2
        ),
        [(0, 1, 2)],
    )


def test_linked_member_counts_are_exact_with_many_hubs(spark):
    rng = Random(3)
    groups = [
        (rng.randrange(25), rng.randrange(rng.choice([14, 90]))) for _ in range(700)
    ] + [(99, 500)]
    members = [(rng.randrange(80), rng.randrange(150)) for _ in range(300)]
    pairs = {
        (group, member)
        for group, link in groups
        for member_link, member in members
        if link == member_link
    }
    dfs = create_literal_df(spark, groups, "g int, link int"), create_literal_df(
        spark, members, "link int, m int"
    )
    assert_rows(
        overlap.count_linked_members(*dfs, "link", "n", hub_groups=6),
        Counter(g for g, _ in pairs).items(),
    )


def test_hub_does_not_cause_join_explosion(spark):
    size = 100_000
    groups = spark.range(size).selectExpr("id AS g", "explode(array(-1, id)) AS link")
    members = spark.range(size).selectExpr("stack(2, -1L, id, id, 2 * id) AS (link, m)")
    counts = (
        overlap.count_linked_members(groups, members, "link", "n").groupBy("n").count()
    )
    assert_rows(counts, [(size, size // 2), (size + 1, size // 2)])


def count_in_task(batches):
    """Yield each batch with ``value`` set to the number of rows in this task that share the row's key."""
    buffered_batches = list(batches)
    key_counts = Counter(
        key for batch in buffered_batches for key in batch.column("key").to_pylist()
    )
    for batch in buffered_batches:
        yield replace_columns(
            batch, value=[key_counts[key] for key in batch.column("key").to_pylist()]
        )


def test_wave_size_limits_group_rows_per_task(skewed):
    result_df = process_in_waves(
        skewed, ["key"], ["step"], count_in_task, lambda wave, _: wave, wave_size=60
    )
    assert_rows(result_df.drop("value"), collect_rows(skewed.drop("value")))
    assert result_df.agg(F.max("value")).first()[0] == 60


def test_group_stays_in_one_partition_after_union_of_two_shuffles(spark):
    def make_top_k_df(num_rows):
        df = spark.range(num_rows).selectExpr("id % 40 AS key", "xxhash64(id) AS step")
        return selection.top_k_per_key(df, ["key"], ["step"], 500, "value")

    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "5k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
    }
    with settings(spark, coalesce_conf):
        result_df = process_sorted_groups(
            make_top_k_df(20_000).union(make_top_k_df(40)),
            ["key"],
            ["step"],
            count_in_task,
        )
        assert {size for *_, size in collect_rows(result_df)} == {501}


@pytest.mark.parametrize(
    "lifetimes", [[None, 300], [5, 20, 60]], ids=["full for good", "always changing"]
)
def test_capacity_is_allocated_in_request_order_for_hot_key(spark, lifetimes):
    rng = Random(4)
    schema = "room string, who int, since int, until int"
    existing = [("hot", member, -1, 20 * member) for member in range(1, 6)]
    allocations, expected = list(existing), []
    for start in range(1, 500, 2):
        room, member, lifetime = (
            rng.choice(["hot", "hot", None]),
            rng.randrange(8),
            rng.choice(lifetimes),
        )
        active_members = [
            row[1]
            for row in allocations
            if row[0] == room and (row[3] is None or row[3] > start)
        ]
        status = (
            "repeated"
            if member in active_members
            else "full" if len(active_members) >= 5 else "admitted"
        )
        expected.append((room, member, start, lifetime and start + lifetime, status))
        if status == "admitted":
            allocations.append(expected[-1])
    requests = create_literal_df(spark, [row[:4] for row in expected], schema)
    assert_rows(
        admit_within_capacity(
            requests,
            create_literal_df(spark, existing, schema),
            ["room"],
            "who",
            5,
            wave_size=40,
        ),
        expected,
    )


@pytest.mark.parametrize("percent", [0, 10, 29])
def test_trimmed_totals_match_sort_based_reference(skewed, percent):
    values_by_key, expected = defaultdict(list), []
    for key, _, value in collect_rows(skewed):
        values_by_key[key].append(value)
    for key, values in values_by_key.items():
        non_null = sorted(value for value in values if value is not None)
        trim_count = len(non_null) * percent // 100
        retained = non_null[trim_count : len(non_null) - trim_count]
        stats = (
            (sum(retained), retained[0], retained[-1])
            if retained
            else (None, None, None)
        )
        expected.append(
            (key, len(non_null), len(values) - len(non_null), len(retained), *stats)
        )
    assert_rows(
        trimmed.compute_trimmed_totals(skewed, "value", percent / 100, ["key"]),
        expected,
    )


def test_trimmed_mean_estimate_is_accurate_for_smooth_cancelling_and_step_distributions(
    spark,
):
    n = 50_000
    shapes = {
        "smooth": "id * id % 1009",
        "cancelling": f"1000 * (id - {n // 2}) + 501",
        "jumping": f"IF(id < {n * 9 // 10}, 1L, 1000000000L)",
    }
    stack_args = ", ".join(f"'{name}', {value}" for name, value in shapes.items())
    df = spark.range(n).selectExpr(f"stack(3, {stack_args}) AS (shape, v)")
    estimates = dict(
        collect_rows(
            trimmed.estimate_trimmed_mean(df, "v", 0.1, ["shape"]).select(
                "shape", "trimmed_mean"
            )
        )
    )
    for shape in shapes:
        retained = sorted(value for name, value in collect_rows(df) if name == shape)[
            n // 10 : -n // 10
        ]
        assert estimates[shape] == pytest.approx(
            sum(retained) / len(retained), rel=0.01
        )


def test_delete_where_keeps_rows_with_null_condition(spark):
    df = create_literal_df(spark, zip([1, 2, None]), "n int")
    assert_rows(changes.delete_where(df, col("n") == 1), [(2,), (None,)])


def test_adding_column_or_unknown_member_is_idempotent(spark):
    df = create_literal_df(spark, [(1, Decimal(2))], "id int, price decimal(5,2)")
    for _ in range(2):
        df = changes.ensure_column(
            changes.ensure_column(df, "PRICE", "int"), "note", "string"
        )
        df = changes.with_unknown_member(
            df, "id", {"id": None, "price": None, "note": "unknown"}
        )
    assert_rows(df, [(1, 2, None), (None, None, "unknown")])
