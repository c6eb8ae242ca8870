"""Mix data sources according to target weights over a domain, language and source hierarchy.

A node's capacity is its token count times the maximum number of epochs. Token budgets are allocated top-down by weight.
If a node's share exceeds its capacity, it is capped and the shortfall is redistributed to its siblings. The shortfall
passes to the parent's siblings only when all of the parent's children are at capacity.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    posexplode,
    try_element_at,
    xxhash64,
)

from tablesmith.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    select_text_rows,
)
from tablesmith.llm.texts import iter_text_chunks, split_words
from tablesmith.operators.joins import lookup
from tablesmith.operators.ordered import RunningAggregate, running_aggregates
from tablesmith.sources.scratch import keeps_only_result, materialize

LEVELS = ("domain", "lang", "source")
# Weights are quantized to this scale, relative to the largest at their level, so that budgets are exact integers.
_WEIGHT_SCALE = 720_720_000


@dataclass(frozen=True)
class Mixture:
    """Data mixture configuration. Weights are relative among siblings and default to 1 for unlisted or null names.

    ``tokens`` is the total token budget and defaults to the corpus token count. Documents are sampled at most
    ``max_epochs`` times and zero-weight subtrees are excluded, even if that leaves the budget unmet.
    """

    domain_of_source: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = chain(
            self.domain_weights.values(),
            self.language_weights.values(),
            self.source_weights.values(),
        )
        if min(*weights, self.tokens or 0, self.max_epochs - 1) < 0:
            raise ValueError(
                "weights and tokens must not be negative, and there is at least one epoch"
            )


@keeps_only_result
def mix_sources(
    docs: DataFrame, mixture: Mixture, token_column: str | None = None
) -> DataFrame:
    """Sample documents per ``mixture``, returning ``(doc_id, domain, lang, source, epoch, n_tokens, taken_tokens)``.

    Within each leaf and epoch, documents are ordered pseudorandomly based on the seed and epoch. Tokens are taken in
    that order until the leaf's budget is met, so only its last document can have ``taken_tokens`` below ``n_tokens``.
    Token counts come from ``token_column`` if given, and otherwise from counting whitespace-separated words.

    Documents with no tokens or a null ID are never sampled. Duplicate IDs are resolved by keeping the row with the
    most tokens. A null language or source is treated as a regular node.

    Empty input returns no rows, and extra columns are ignored. Texts are never truncated or split across tasks, so
    each needs memory proportional to its length.
    """
    token_counts_df = _with_token_counts(docs, mixture, token_column)
    leaves_df = allocate_leaf_budgets(
        token_counts_df.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens")), mixture
    )
    quotas_df = leaves_df.selectExpr(
        *LEVELS, "int(budget div tokens) AS whole", "budget % tokens AS rest"
    )
    # Full epochs include every document, so only the final partial epoch needs a random order.
    sort_key = xxhash64(lit(mixture.seed), "whole", "doc_id")
    keyed_df = lookup(token_counts_df, quotas_df, LEVELS, "inner").withColumn(
        "draw", sort_key
    )
    cumulative_df = running_aggregates(
        keyed_df, LEVELS, ["draw", "doc_id"], before=RunningAggregate("sum", "n_tokens")
    )
    epochs_df = cumulative_df.selectExpr(
        "*", "explode(sequence(0, whole)) AS epoch"
    ).filter("epoch < whole OR before < rest")
    taken_tokens_expr = (
        "IF(epoch < whole, n_tokens, least(n_tokens, rest - before)) AS taken_tokens"
    )
    return epochs_df.selectExpr(
        "doc_id", *LEVELS, "epoch", "n_tokens", taken_tokens_expr
    )


def sample_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampled rows with all columns and untruncated texts, once per epoch in which they are sampled.

    Duplicate IDs are resolved by keeping the row with the greatest text.
    """
    deduped_df = deduplicate_by_id(docs)
    sampled_ids_df = broadcast_if_small(
        mix_sources(deduped_df, mixture).select("doc_id")
    )
    return deduped_df.join(
        sampled_ids_df, deduped_df["doc_id"] == sampled_ids_df["doc_id"]
    ).select(deduped_df["*"])


def allocate_leaf_budgets(leaves_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``budget`` column to the ``(domain, lang, source, tokens)`` leaves, excluding zero-weight subtrees.

    The budgets sum to the mixture's token budget or the tree's total capacity, whichever is smaller.
    """
    leaves_df = materialize(leaves_df)
    weight_maps = (
        mixture.domain_weights,
        mixture.language_weights,
        mixture.source_weights,
    )
    weights = array(
        *(
            _scaled_weight(level, weight_map)
            for level, weight_map in zip(LEVELS, weight_maps)
        )
    )
    hierarchy_df = leaves_df.filter(array_min(weights) > 0).select(
        "*", posexplode(weights).alias("depth", "weight")
    )
    path, depth = array(*LEVELS), col("depth")
    parent = F.slice(path, 1, depth).alias("parent")
    node = F.slice(path, 1, depth + 1).alias("node")
    nodes = hierarchy_df.groupBy(parent, node, "weight")
    nodes = nodes.agg(
        F.sum("tokens").alias("tokens"),
        (F.sum("tokens") * mixture.max_epochs).alias("capacity"),
    )
    # Sort siblings in the order they reach capacity as the parent's budget increases.
    ranked_df = running_aggregates(
        nodes.withColumn("supply", col("capacity") / col("weight")),
        ["parent"],
        ["supply", "node"],
        capacity_before=RunningAggregate("sum", "capacity"),
        weight_after=RunningAggregate("sum", "weight", ahead=True),
    )
    ranked_df = materialize(ranked_df)

    total_budget = F.sum("tokens") if mixture.tokens is None else lit(mixture.tokens)
    budgets_df = materialize(
        leaves_df.agg(
            array().cast("array<string>").alias("node"), total_budget.alias("budget")
        )
    )
    for _ in LEVELS:
        parent_budgets_df = budgets_df.selectExpr(
            "node AS parent", "CAST(budget AS decimal(19, 0)) AS offer"
        )
        budgets_df = materialize(
            _allocate_sibling_budgets(
                lookup(ranked_df, parent_budgets_df, ["parent"], "inner")
            )
        )
    return budgets_df.selectExpr(
        *(f"node[{index}] AS {level}" for index, level in enumerate(LEVELS)),
        "tokens",
        "budget",
    )


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Cap siblings at their capacity and split the remaining budget among the others by weight, in whole tokens."""
    is_capped_expr = "CAST(capacity AS decimal(19, 0)) * (weight + weight_after) <= (offer - capacity_before) * weight"
    nodes_df = nodes_df.withColumn("short", expr(is_capped_expr))
    remainders_df = (
        nodes_df.filter("NOT short")
        .groupBy("parent")
        .agg(
            expr("CAST(max(offer - capacity_before) AS decimal(19, 0)) AS remainder"),
            F.sum("weight").alias("open_weight"),
        )
    )
    share_expr = "remainder * (weight + weight_after) div open_weight - remainder * weight_after div open_weight"
    return lookup(nodes_df, remainders_df, ["parent"]).selectExpr(
        "node", "tokens", f"IF(short, capacity, {share_expr}) AS budget"
    )


def _with_token_counts(
    docs: DataFrame, mixture: Mixture, token_column: str | None
) -> DataFrame:
    @arrow_udf("bigint")
    def count_words(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            yield pa.array(np.diff(split_words(chunk["text"]).bounds))

    input_df = docs if token_column else select_text_rows(docs, "lang", "source")
    token_count = col(token_column) if token_column else count_words("text")
    level_columns = [col(name).cast("string") for name in ("lang", "source")]
    token_counts_df = materialize(
        input_df.select(
            col("doc_id").cast("bigint"),
            token_count.cast("bigint").alias("n_tokens"),
            *level_columns,
        )
    )
    domain = _map_values("source", mixture.domain_of_source, mixture.default_domain)
    return (
        deduplicate_by_id(token_counts_df)
        .filter("n_tokens > 0")
        .withColumn("domain", domain)
    )


def _scaled_weight(level: str, weights: Mapping[str, float]) -> Column:
    scale = _WEIGHT_SCALE / max([1, *weights.values()])

    def quantize(weight: float) -> int:
        return max(round(weight * scale), int(weight > 0))

    return _map_values(
        level, {name: quantize(weight) for name, weight in weights.items()}, quantize(1)
    ).cast("bigint")


def _map_values(column: str, mapping: Mapping[str, object], default: object) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(lookup_map, col(column)), lit(default))
