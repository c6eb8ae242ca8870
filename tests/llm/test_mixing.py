import random
from collections import ChainMap, Counter, defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import expr

from tablesmith.llm.mixing import Mixture, allocate_leaf_budgets, mix_sources
from tablesmith.sources.inputs import create_literal_df
from tests.llm.corpora import documents, prose
from tests.support import assert_rows, collect_rows

LEAVES = [
    ("books", "en", "a", 10),
    ("books", "en", "b", 200),
    ("books", "fr", "c", 30),
    ("web", "en", "d", 1000),
    ("web", "en", "e", 1000),
    ("web", None, None, 1000),
    ("web", "en", "spam", 1000),
]


@pytest.mark.parametrize(
    ("tokens", "budgets"),
    [
        # Sibling b covers source a's 20-token shortfall, so the French and web budgets are unaffected.
        (160, {"a": 10, "b": 50, "c": 20, "d": 40, "e": 20, None: 20}),
        # The books domain is 180 tokens short in total, and only that shortfall is reallocated to web.
        (840, {"a": 10, "b": 200, "c": 30, "d": 300, "e": 150, None: 150}),
        (10**15, {"a": 10, "b": 200, "c": 30, "d": 1000, "e": 1000, None: 1000}),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, tokens, budgets):
    mixture = Mixture(
        language_weights={"en": 3},
        source_weights={"d": 2, "spam": 0},
        tokens=tokens,
        max_epochs=1,
    )
    leaves_df = create_literal_df(
        spark, LEAVES, "domain string, lang string, source string, tokens bigint"
    )
    assert_rows(
        allocate_leaf_budgets(leaves_df, mixture).select("source", "budget"),
        budgets.items(),
    )


def recursive_budgets(leaves, budget, weights):
    """Allocate the budget by weight, capping each child at its available tokens and redistributing the rest."""
    if not weights:
        return {leaves[0][:-1]: budget}
    depth, shares = 3 - len(weights), {}
    children = {
        name: [leaf for leaf in leaves if leaf[depth] == name]
        for name in {leaf[depth] for leaf in leaves}
    }
    pending = {
        name: sum(leaf[-1] for leaf in child_leaves)
        for name, child_leaves in children.items()
    }
    while pending:
        tokens_per_weight = (budget - sum(shares.values())) / sum(
            weights[0].get(name, 1) for name in pending
        )
        fair_shares = {
            name: tokens_per_weight * weights[0].get(name, 1) for name in pending
        }
        shares |= {
            name: tokens
            for name, tokens in pending.items()
            if tokens <= fair_shares[name]
        } or fair_shares
        pending = {
            name: tokens for name, tokens in pending.items() if name not in shares
        }
    return dict(
        ChainMap(
            *(
                recursive_budgets(children[name], share, weights[1:])
                for name, share in shares.items()
            )
        )
    )


def test_budgets_match_recursive_allocation(spark):
    rng = random.Random(16)
    leaves = [
        (*path, rng.choice([3, 40, 900, 20_000]))
        for path in rng.sample(list(product("abc", "de", "fghi")), 17)
    ]
    weights = [
        {name: rng.choice([0.5, 1, 3, 7]) for name in names}
        for names in ("ab", "d", "fgh")
    ]
    leaves_df = create_literal_df(
        spark, leaves, "domain string, lang string, source string, tokens bigint"
    )
    actual = collect_rows(
        allocate_leaf_budgets(
            leaves_df, Mixture({}, *weights, tokens=30_000, max_epochs=1)
        )
    )
    assert {row[:3]: row[4] for row in actual} == pytest.approx(
        recursive_budgets(leaves, 30_000, weights), abs=3
    )


def test_leaf_samples_prefix_of_shuffled_order_using_token_count_column(spark):
    docs_df = spark.range(60).selectExpr(
        "id AS doc_id", "'en' AS lang", "'a' AS source", "nullif(id % 7, 3) AS size"
    )
    expected, remaining_tokens = [], 200
    for epoch in range(2):
        for doc_id, *_, size in (
            docs_df.filter("size > 0")
            .orderBy(expr(f"xxhash64(0, {epoch}, doc_id)"))
            .collect()
        ):
            expected += [(doc_id, epoch, min(size, remaining_tokens))] * (
                remaining_tokens > 0
            )
            remaining_tokens -= size
    assert_rows(
        mix_sources(docs_df, Mixture(tokens=200), "size").select(
            "doc_id", "epoch", "taken_tokens"
        ),
        expected,
    )


def test_each_leaf_samples_full_epochs_then_seeded_prefix(spark):
    rng = random.Random(12)
    rows = [(n, prose(rng, rng.choice([10, 10, 25])), "en", "hot") for n in range(300)]
    rows += [(n, prose(rng, 70), "en", "rare") for n in range(300, 310)] + [
        (310, prose(rng, 50_000), None, None)
    ]
    rows += [
        (311, None, "en", "hot"),
        (312, " ", "de", "none"),
        (None, "a b", "en", "hot"),
        rows[0],
    ]
    mixture = Mixture(domain_of_source={"rare": "books"}, tokens=4001, max_epochs=3)
    sampled_rows = collect_rows(mix_sources(documents(spark, rows), mixture))

    source_tokens = Counter()
    ids_by_source_epoch = defaultdict(list)
    for doc_id, _, _, source, epoch, n_tokens, taken_tokens in sampled_rows:
        assert 0 < taken_tokens <= n_tokens == len(rows[doc_id][1].split())
        source_tokens[source] += taken_tokens
        ids_by_source_epoch[source, epoch].append(doc_id)
    assert source_tokens.total() == 4001 and source_tokens == pytest.approx(
        {"rare": 2000, "hot": 1000, None: 1000}, abs=1
    )
    assert [len(ids_by_source_epoch["rare", epoch]) for epoch in range(3)] == [
        10,
        10,
        9,
    ]
    assert all(len(set(ids)) == len(ids) for ids in ids_by_source_epoch.values())
    assert max(Counter(row[3] for row in sampled_rows if row[6] < row[5]).values()) == 1

    assert_rows(
        mix_sources(documents(spark, rows[::-1]).repartition(5), mixture), sampled_rows
    )
    reseeded_df = mix_sources(documents(spark, rows), replace(mixture, seed=1)).filter(
        "source = 'hot'"
    )
    assert {row[0] for row in collect_rows(reseeded_df)} != set(
        ids_by_source_epoch["hot", 0]
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        Mixture(source_weights={"a": -1})
