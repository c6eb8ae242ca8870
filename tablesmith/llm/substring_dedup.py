"""Deduplicate passages across documents using seed-and-extend matching on winnowed anchors.

Runs of windows that share an anchor are not compared pairwise. Each is compared with the earliest run (the leader) by
extending word by word in both directions, and a match at least one window long is a duplicate. Any window not covered
by the match contains the word where extension stopped, as does every identical window. That word is therefore hashed
into the seed, and the rest of the run is compared with a new leader among the runs that stopped at the same word. This
finds every duplicate window, with work linear in the number of runs regardless of how many documents share a passage.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    nth_value,
    pmod,
    struct,
    when,
    xxhash64,
)

from tablesmith.llm.anchors import Winnowing, get_skew_threshold
from tablesmith.llm.corpus import deduplicate_by_id, count_text_bytes, select_text_rows
from tablesmith.llm.postings import BYTES_PER_WORD
from tablesmith.llm.spans import remove_spans
from tablesmith.llm.texts import single_spaced_words, split_words, hash_words
from tablesmith.operators.joins import union_all
from tablesmith.operators.selection import first_per_key
from tablesmith.sources.inputs import create_literal_df
from tablesmith.sources.scratch import keeps_only_result, materialize

_SALTS_PER_PARTITION = 4


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 12
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also appears in a document with a lower ID.

    Words are split on ASCII whitespace and compared exactly, always against the original input. Duplicates within a
    single document are kept. Returns ``doc_id``, ``n_words``, ``n_removed``, the merged ``spans`` of removed words, and
    the remaining ``text`` with its formatting preserved. Null text is treated as empty, rows with a null ID are dropped,
    and duplicate IDs resolve to the maximum text value. ``anchor_words`` affects only performance.

    Empty input returns no rows, and other columns are ignored. Each text is loaded in full by a single task, using
    memory proportional to its length.
    """
    texts = deduplicate_by_id(select_text_rows(docs))
    deduplicated = remove_spans(
        texts,
        _find_duplicate_spans(
            texts, Winnowing(min_words, min(anchor_words, min_words))
        ),
        split_words,
    )
    return deduplicated.selectExpr(
        "doc_id", "n_units AS n_words", "n_removed", "spans", "string(kept) AS text"
    )


@keeps_only_result
def _find_duplicate_spans(texts: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return ``(doc_id, starts, ends)`` with the word spans covering each document's duplicate windows."""
    runs = winnowing.recurring_runs(
        texts, _hash_text_words, count_text_bytes(texts) // BYTES_PER_WORD
    )
    excerpts = winnowing.excerpts(texts, runs, single_spaced_words).withColumn(
        "words", expr("string(excerpt)")
    )
    anchor_sql = f"substring_index(substring_index(words, ' ', offset + {winnowing.anchor}), ' ', -{winnowing.anchor})"
    pending = materialize(
        excerpts.selectExpr(
            "doc_id", f"xxhash64({anchor_sql}) AS seed", "start", "offset", "words"
        )
    )

    span_dfs = [
        create_literal_df(texts.sparkSession, [], "doc_id bigint, start int, end int")
    ]
    while n_pending := pending.count():
        extended = materialize(
            _extend_matches(_with_leaders(pending, n_pending), winnowing.window)
        )
        span_dfs.append(
            extended.filter("end IS NOT NULL").select("doc_id", "start", "end")
        )
        pending = extended.filter("end IS NULL").drop("end")
    return (
        union_all(span_dfs)
        .groupBy("doc_id")
        .agg(*(collect_list(name).alias(f"{name}s") for name in ("start", "end")))
    )


def _hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_words(words), words.bounds


def _with_leaders(runs: DataFrame, n_runs: int) -> DataFrame:
    """Add each seed's earliest run as a ``leader`` column, and drop the leader rows themselves.

    Skewed seeds are salted, with the leader replicated to every salt bucket. These seeds are inlined in the query
    plan, since there are fewer than ``_SALTS_PER_PARTITION`` of them per shuffle partition.
    """
    order_cols = ["doc_id", "start"]
    rows_per_salt = get_skew_threshold(runs, n_runs) / _SALTS_PER_PARTITION
    skewed_seeds = (
        runs.groupBy("seed")
        .agg(ceil(count("*") / rows_per_salt).alias("lanes"))
        .filter("lanes > 1")
    )
    salt_counts = dict(skewed_seeds.collect())
    is_skewed = col("seed").isin(list(salt_counts))
    n_salts = max(salt_counts.values(), default=1)
    salted = runs.withColumn(
        "lane", when(is_skewed, pmod(xxhash64(*order_cols), lit(n_salts))).otherwise(0)
    )
    leaders = first_per_key(runs.filter(is_skewed), ["seed"], order_cols)
    combined = salted.unionByName(
        leaders.withColumn("lane", expr(f"explode(sequence(0L, {n_salts - 1}))"))
    )

    window_spec = (
        Window.partitionBy("seed", "lane")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_leader = combined.withColumn(
        "leader", nth_value(struct(*order_cols, "offset", "words"), 1).over(window_spec)
    )
    return with_leader.filter("doc_id <> leader.doc_id OR start <> leader.start")


def _extend_matches(runs: DataFrame, window: int) -> DataFrame:
    """Return up to three rows per run: its match with the leader (non-null ``end``) and the remainder on each side."""

    def build_prefix_length_sql(run_words: str, leader_words: str) -> str:
        return f"int(array_position(concat(zip_with({run_words}, {leader_words}, (a, b) -> a <=> b), array(FALSE)), FALSE)) - 1"

    def build_remainder_sql(first: str, last: str, mismatch_idx: str) -> str:
        """Build SQL for the windows starting at ``first`` through ``last``, which all contain word ``mismatch_idx``."""
        return f"""IF({first} <= {last}, struct(
            xxhash64(seed, {mismatch_idx} - offset, ours[{mismatch_idx}]) AS seed, start + {first} AS start, int(NULL) AS end,
            offset - {first} AS offset, array_join(slice(ours, {first} + 1, {last} - {first} + {window}), ' ') AS words
        ), NULL)"""

    equals_leader = "offset = leader.offset AND words = leader.words"
    tokenized = runs.selectExpr(
        *(
            "doc_id",
            "seed",
            "start",
            "offset",
            "leader.doc_id AS source",
            "leader.offset AS their_offset",
        ),
        "split(words, ' ') AS ours",
        f"IF({equals_leader}, NULL, split(leader.words, ' ')) AS theirs",
    )
    left_length = build_prefix_length_sql(
        "reverse(slice(ours, 1, offset))", "reverse(slice(theirs, 1, their_offset))"
    )
    right_length = build_prefix_length_sql(
        "slice(ours, offset + 1, size(ours))",
        "slice(theirs, their_offset + 1, size(theirs))",
    )
    matched = tokenized.selectExpr(
        "*",
        f"IF(theirs IS NULL, 0, offset - ({left_length})) AS low",
        f"IF(theirs IS NULL, size(ours), offset + {right_length}) AS high",
    )
    duplicate_span = f"""IF(high - low >= {window} AND source < doc_id, struct(
        seed, start + low AS start, start + high AS end, offset, string(NULL) AS words
    ), NULL)"""
    left_remainder = build_remainder_sql(
        "0", f"least(low - 1, size(ours) - {window})", "low - 1"
    )
    right_remainder = build_remainder_sql(
        f"greatest(low, high - {window} + 1)", f"(size(ours) - {window})", "high"
    )
    return matched.selectExpr(
        "doc_id",
        f"inline(array_compact(array({duplicate_span}, {left_remainder}, {right_remainder})))",
    )
