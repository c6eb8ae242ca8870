"""Decode all chunks of a conversation in parallel using rank convergence (Maleki, Musuvathi and Mytkowicz, 2014).

A chunk's input cost vector depends on the chunks after it, so each chunk is first swept from a speculative vector, as
if it ended the conversation. Fix-up passes then rerun it from the output vectors of other chunks, stopping once the
rerun differs from the speculative sweep only by a constant. This usually takes a few turns, and a chunk that converges
produces the same output vector for any input.

Sequences of turns with a single role never converge. Propagating the true vector through them sequentially would take
one pass per chunk, so each chunk is rerun from all of its conversation's few distinct vectors, and the runs are
composed by recursive doubling. The initial grammar state of each chunk is resolved the same way, in forward order.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tablesmith.llm.turn_grammar import START, STATES, ViterbiDecoder, EditCosts
from tablesmith.operators.joins import lookup, semi_join, without_keys
from tablesmith.sources.scratch import materialize

_CHUNK_KEYS = ["conv_id", "chunk"]
_RUN_COLUMNS = [*_CHUNK_KEYS, "given", "handed_on"]
_VECTOR_TYPE = pa.list_(pa.int32())
_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "offset": pa.int32(),
            "edit": pa.string(),
            "cost": pa.int64(),
            "role": pa.string(),
        }
    )
)
_BACKWARDS, _FORWARDS = -1, 1


def decode_chunks(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add an ``edits`` column to materialized ``(conv_id, chunk, is_last, symbols)`` rows; ``chunk`` is zero-based.

    Each edit holds its operation letter (``edit``), ``cost``, optional new ``role`` and turn ``offset`` in the chunk.
    """
    decoder = ViterbiDecoder(costs)
    terminal_costs = F.array(*map(lit, decoder.ending))
    split_chunks = chunks.where("chunk > 0 OR NOT is_last").select(
        *_CHUNK_KEYS, "is_last", "symbols"
    )
    vectors = _resolve_chunk_inputs(
        _compute_cost_runs(split_chunks, decoder, terminal_costs), _BACKWARDS, "behind"
    )

    def with_suffix_costs(df: DataFrame) -> DataFrame:
        return lookup(df, vectors, _CHUNK_KEYS).withColumn(
            "behind", coalesce("behind", terminal_costs)
        )

    def get_exit_state(symbols: str, suffix_costs: list, state: int) -> int:
        return decoder.trace(symbols, tuple(suffix_costs), state, ends=False)[-1][
            1
        ].state

    def trace_edits(
        symbols: str, suffix_costs: list, state: int, is_last: bool
    ) -> list[tuple]:
        path = decoder.trace(symbols, tuple(suffix_costs), state, is_last)
        return [(offset, edit.letter, edit.cost, edit.role) for offset, edit in path]

    entry_states = when(col("chunk") == 0, F.array(lit(START))).otherwise(
        F.array(*map(lit, STATES))
    )
    state_inputs = with_suffix_costs(split_chunks.where("NOT is_last")).withColumn(
        "given", explode(entry_states)
    )
    state_runs = state_inputs.withColumn(
        "handed_on",
        _apply_chunk_udf(get_exit_state, pa.int32(), "symbols", "behind", "given"),
    )
    resolved = lookup(
        with_suffix_costs(chunks),
        _resolve_chunk_inputs(
            materialize(state_runs.select(*_RUN_COLUMNS)), _FORWARDS, "state"
        ),
        _CHUNK_KEYS,
    )
    edits_col = _apply_chunk_udf(
        trace_edits,
        _EDITS_TYPE,
        "symbols",
        "behind",
        coalesce("state", lit(START)),
        "is_last",
    )
    return resolved.select(*chunks.columns, edits_col.alias("edits"))


def _compute_cost_runs(
    chunks: DataFrame, decoder: ViterbiDecoder, terminal_costs: Column
) -> DataFrame:
    """Sweep each chunk speculatively, then run fix-up passes until every reachable input vector is covered."""

    def speculate(symbols: str) -> tuple:
        return decoder.sweep(symbols, decoder.ending)[0]

    def fix_up(symbols: str, suffix_costs: list, speculative_result: list) -> tuple:
        return decoder.fix_up(symbols, tuple(suffix_costs), tuple(speculative_result))

    speculative = materialize(
        chunks.withColumn(
            "speculated", _apply_chunk_udf(speculate, _VECTOR_TYPE, "symbols")
        )
    )
    runs = new_runs = speculative.select(
        *_CHUNK_KEYS,
        terminal_costs.alias("given"),
        col("speculated").alias("handed_on"),
    )
    while not new_runs.isEmpty():
        inputs = (
            new_runs.where("chunk > 0")
            .selectExpr("conv_id", "handed_on AS given")
            .distinct()
        )
        pending = without_keys(
            lookup(speculative.where("NOT is_last"), inputs, ["conv_id"], "inner"),
            runs,
            [*_CHUNK_KEYS, "given"],
        )
        output_costs = _apply_chunk_udf(
            fix_up, _VECTOR_TYPE, "symbols", "given", "speculated"
        )
        new_runs = materialize(
            pending.withColumn("handed_on", output_costs).select(*_RUN_COLUMNS)
        )
        runs = runs.union(new_runs)
    return runs


def _resolve_chunk_inputs(runs: DataFrame, direction: int, name: str) -> DataFrame:
    """Resolve each chunk's actual input, as column ``name``, by propagating chunk outputs in ``direction``.

    A chunk is resolved once all its runs have the same output. Otherwise its runs are composed with upstream runs.
    """
    stride = direction
    while True:
        outputs = materialize(
            runs.groupBy(*_CHUNK_KEYS).agg(collect_set("handed_on").alias("outcomes"))
        )
        unresolved = outputs.where("size(outcomes) > 1")
        if unresolved.isEmpty():
            return outputs.selectExpr(
                "conv_id", f"chunk + {direction} AS chunk", f"outcomes[0] AS {name}"
            )
        upstream = runs.selectExpr(
            "conv_id",
            f"chunk + {stride} AS chunk",
            "handed_on AS given",
            "given AS origin",
        )
        composed = lookup(
            semi_join(runs, unresolved, _CHUNK_KEYS),
            upstream,
            [*_CHUNK_KEYS, "given"],
            "inner",
        )
        composed = composed.withColumn("given", col("origin")).select(*_RUN_COLUMNS)
        runs = materialize(without_keys(runs, unresolved, _CHUNK_KEYS).union(composed))
        stride = 2 * stride


def _apply_chunk_udf(
    func: Callable, kind: pa.DataType, *columns: str | Column
) -> Column:
    @arrow_udf(from_arrow_type(kind))
    def map_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *(array.to_pylist() for array in arrays))), kind)

    return map_chunks(*columns)
