"""Tests for conversation repair. All chat turns are synthetic."""

from itertools import product
from random import Random

import pytest

from tablesmith.llm import viterbi
from tablesmith.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from tablesmith.llm.corpus import SCHEMAS
from tablesmith.llm.turn_grammar import START, ViterbiDecoder, EditCosts
from tablesmith.sources.inputs import create_literal_df
from tests.llm.brute_force import find_min_cost_repair, conversation_repairs
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, collect_rows


def make_turns_df(spark, rows):
    conflicting_exprs = (
        "'x' AS digest",
        "'x' AS place",
        "'x' AS step",
        "'x' AS fault",
        "'x' AS chunk",
    )
    return with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMAS["conversations"])
    ).selectExpr("*", *conflicting_exprs)


def generate_edge_case_turns(rng):
    edge_case_texts = [
        None,
        "",
        " \t\x0b\n",
        "\xa0",
        "Again.",
        "Again.",
        "cut of",
        "Why? \n",
        "é語!",
        "end. ",
    ]
    rows = []
    for conv_id in [None, *range(-3, 90)]:
        for turn in range(rng.choice([1, 2, 3, 6, 9, 40])):
            role = ("user", "assistant")[(turn + (conv_id == 7)) % 2]
            text = f"Turn {turn}."
            if rng.random() < 0.25:
                role = rng.choice(
                    [
                        None,
                        "",
                        "user",
                        "assistant",
                        "system",
                        "system",
                        "tool",
                        "User",
                        "unknown",
                    ]
                )
            if rng.random() < 0.25:
                text = rng.choice(edge_case_texts)
            rows += [
                (conv_id, rng.choice([None, 3, *[turn] * 18]), role, text)
            ] * rng.choice([0, 2, *[1] * 9])
    rows += [
        (100, 2**62, "user", "long " * 400_000),
        (100, -5, "system", "Be kind."),
        (101, None, None, None),
    ]
    return rng.sample(rows, len(rows))


def assert_repaired(edits_df, rows):
    expected = conversation_repairs(rows)
    assert_rows(
        build_repair_report(edits_df),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    expected_turns = [
        (conv_id, turn, *line)
        for conv_id, (_, lines) in expected.items()
        for turn, line in enumerate(lines)
    ]
    assert_rows(get_repaired_turns(edits_df), expected_turns)


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break():
    decoder = ViterbiDecoder(EditCosts())
    faults = {"-": "blank", "S": "truncated", "U": "truncated", "A": "truncated"}
    for symbols in (
        "".join(chars)
        for length in range(5)
        for chars in product("suaoSUA-", repeat=length)
    ):
        edits = [
            edit for _, edit in decoder.trace(symbols, decoder.ending, START, ends=True)
        ]
        expected = find_min_cost_repair(
            [(symbol.lower(), "", faults.get(symbol)) for symbol in symbols]
        )
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.letter for edit in edits),
        ) == expected[:2]


def test_fix_up_stops_on_convergence_with_speculative_sweep():
    decoder = ViterbiDecoder(EditCosts())
    suffix_costs = decoder.sweep("a", decoder.ending)[0]
    assert decoder.fix_up("ua" * 20, suffix_costs, "speculated") == "speculated"
    assert (
        decoder.fix_up("-" * 20, suffix_costs, "speculated")
        == suffix_costs
        != decoder.ending
    )


@pytest.mark.parametrize("chunk_turns", [3, 256])
def test_repairs_match_brute_force_regardless_of_chunk_size(spark, chunk_turns):
    rows = generate_edge_case_turns(Random(chunk_turns))
    assert_repaired(
        repair_conversations(make_turns_df(spark, rows), chunk_turns=chunk_turns), rows
    )


def test_long_non_converging_conversation_takes_few_passes(
    spark, scattered, monkeypatch
):
    roles = ["user"] * 101 + ["tool"] * 100 + ["assistant"] * 50
    rows = [(1, turn, role, f"Turn {turn}.") for turn, role in enumerate(roles)] + [
        (1, 150, "user", "Same.")
    ] * 260
    materialized_dfs = []
    materialize = viterbi.materialize
    monkeypatch.setattr(
        viterbi,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert_repaired(
        repair_conversations(make_turns_df(spark, rows), chunk_turns=4), rows
    )
    assert len(materialized_dfs) < 45


def test_edits_report_faults_and_costs(spark):
    rows = [
        (1, 0, "assistant", "Hello."),
        (1, 1, "user", "Hi"),
        (1, 4, "user", "Fine."),
        (1, 5, "user", "Fine."),
    ]
    edits_df = (
        repair_conversations(make_turns_df(spark, rows))
        .orderBy("step")
        .drop("conv_id", "step")
    )
    assert edits_df.columns == [
        "edit",
        "cost",
        "turn",
        "old_role",
        "fault",
        "gap",
        "illegal",
        "role",
        "text",
    ]
    assert collect_rows(edits_df) == [
        ("I", 2, None, None, None, None, None, "user", ""),
        ("K", 0, 0, "assistant", None, 0, False, "assistant", "Hello."),
        ("K", 1, 1, "user", "truncated", 0, False, "user", "Hi"),
        ("R", 2, 4, "user", None, 2, True, "assistant", "Fine."),
        ("D", 3, 5, "user", "duplicate", 0, True, None, None),
    ]
    zero_cost_deletes_df = repair_conversations(
        make_turns_df(spark, rows), EditCosts(delete=0)
    )
    assert_rows(
        build_repair_report(zero_cost_deletes_df).select("cost", "audit"), [(0, "DDDD")]
    )


def test_empty_table_returns_no_rows(spark):
    assert_repaired(repair_conversations(make_turns_df(spark, [])), [])
