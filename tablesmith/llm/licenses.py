"""Detect licenses in text using templates compiled to word-level nondeterministic finite automata (NFAs).

A word is a run of ASCII letters, digits or non-ASCII characters, with ASCII letters lowercased. Matching therefore
ignores case, punctuation, line breaks and comment markers, but every required template word must match exactly.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablesmith.llm.arrays import find, lists, get_segment_ids
from tablesmith.llm.corpus import select_text_rows
from tablesmith.llm.license_templates import BASE_PHRASES, TEMPLATES
from tablesmith.llm.texts import ALPHANUMERIC, iter_text_chunks, split_words, hash_words

_TEMPLATE_TOKEN = re.compile(r"<\w+:\d+-\d+>|[][()|]|[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_NO_WORD, _ANY_WORD = "", "*"
_OTHER_WORD, _END_OF_TEXT = -1, -2
_MATCH_TYPE = "struct<label: string, base: boolean, first_word: bigint, end_word: bigint, fixed_words: bigint>"
# Longer matches are less likely to be passing mentions: 1 - score halves for every this many literal words matched.
_WORDS_PER_HALVING = 4


class Automaton(NamedTuple):
    """An NFA in which ``moves[state]`` lists the ``(word, next_state)`` transitions.

    Transitions always lead to higher-numbered states, and the last state is the accepting state.
    """

    moves: list[list[tuple[str, int]]]

    def first_words(self, state: int = 0) -> set[str]:
        """Return the words that can be consumed first from ``state``, plus the wildcard if it accepts empty input."""
        first_sets = [
            self.first_words(target) if word == _NO_WORD else {word}
            for word, target in self.moves[state]
        ]
        return set().union(*first_sets) or {_ANY_WORD}


def compile_template(template: str) -> Automaton:
    """Compile a template with ``[optional]`` groups, ``(a | b)`` alternatives and placeholders into an NFA.

    The placeholder ``<holder:1-8>`` matches any one to eight words. Groups can be nested. A template must start with a
    literal word.
    """
    tokens = deque(_TEMPLATE_TOKEN.findall(template.encode().lower().decode()))
    transitions: list[list[tuple[str, int]]] = [[]]

    def add_state(word: str, *sources: int) -> int:
        for source in sources:
            transitions[source].append((word, len(transitions)))
        transitions.append([])
        return len(transitions) - 1

    def parse_group(entry_state: int, closing_bracket: str | None) -> int:
        state = entry_state
        exit_states = [entry_state] if closing_bracket == "]" else []
        while (token := tokens.popleft() if tokens else None) != closing_bracket:
            if token in (None, "]", ")"):
                raise ValueError(f"unbalanced brackets in the template {template!r}")
            if token == "|":
                exit_states.append(state)
                state = entry_state
            elif token in _CLOSING_BRACKETS:
                state = parse_group(state, _CLOSING_BRACKETS[token])
            elif token.startswith("<"):
                min_words, max_words = map(int, token[:-1].partition(":")[2].split("-"))
                wildcard_states = [state]
                for _ in range(max_words):
                    wildcard_states.append(add_state(_ANY_WORD, wildcard_states[-1]))
                state = add_state(_NO_WORD, *wildcard_states[min_words:])
            else:
                state = add_state(token, state)
        return add_state(_NO_WORD, *exit_states, state)

    parse_group(0, None)
    if _ANY_WORD in Automaton(transitions).first_words():
        raise ValueError(f"the template {template!r} does not start with fixed wording")
    return Automaton(transitions)


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Iterable[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Scan each text for labelled base ``phrases`` and ``templates``, without a shuffle.

    Returns one row per input row, including duplicates and rows with a null ID, with these columns:

    - ``doc_id`` and ``n_words``.
    - ``n_base``: the number of base phrase matches.
    - ``first_word`` and ``last_word``: the zero-based start positions of the first and last phrase matches, or null.
    - ``base_labels`` (phrases only) and ``labels`` (phrases and templates): sorted, comma-separated matched labels.
    - ``score``: 0 if nothing matches, approaching 1 as the number of literal words in the best match increases.
    - ``matches``: all matches with their word spans, except those nested in a longer match of the same template.

    A null or empty text has no words, no matches and empty labels.

    Empty input returns no rows, and extra columns are ignored. Texts are never truncated or split across tasks, so
    each needs memory proportional to its length.
    """
    rules = [(label, True, compile_template(phrase)) for label, phrase in phrases]
    rules += [
        (label, False, compile_template(template)) for label, template in templates
    ]
    matches_df = select_text_rows(docs).mapInArrow(
        partial(_scan, rules),
        f"doc_id bigint, n_words bigint, matches array<{_MATCH_TYPE}>",
    )
    return matches_df.selectExpr(
        "*", "filter(matches, match -> match.base) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        f"1 - pow(0.5, coalesce(array_max(matches.fixed_words), 0) / {_WORDS_PER_HALVING}) AS score",
        "matches",
    )


def _scan(
    rules: list[tuple[str, bool, Automaton]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([rule[0] for rule in rules], pa.string())
    is_base = np.array([rule[1] for rule in rules], bool)
    symbols = {
        word
        for *_, automaton in rules
        for transitions in automaton.moves
        for word, _ in transitions
    }
    vocabulary = sorted(symbols - {_NO_WORD, _ANY_WORD})
    vocab_hashes = hash_words(split_words(pa.array(vocabulary, pa.string())))
    word_to_id = {
        vocabulary[index]: word_id
        for word_id, index in enumerate(np.argsort(vocab_hashes))
    }
    vocab_hashes.sort()
    first_word_ids = [
        word_to_id[word] for *_, automaton in rules for word in automaton.first_words()
    ]

    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"], lower=True, letters=ALPHANUMERIC)
        # Append a sentinel token to each text so that matches cannot cross text boundaries.
        offsets = words.bounds + np.arange(len(words.bounds))
        tokens = np.full(offsets[-1], _OTHER_WORD)
        tokens[offsets[1:] - 1] = _END_OF_TEXT
        known_indices, known_ids = find(vocab_hashes, hash_words(words))
        tokens[known_indices + get_segment_ids(words.bounds)[known_indices]] = known_ids
        starts = np.flatnonzero(np.isin(tokens, first_word_ids))

        all_matches = [np.zeros((4, 0), np.int64)]
        for rule_index, (*_, automaton) in enumerate(rules):
            if (
                rule_matches := _find_matches(automaton, word_to_id, tokens, starts)
            ) is not None:
                all_matches.append(
                    np.vstack(
                        [rule_matches, np.full(rule_matches.shape[1], rule_index)]
                    )
                )
        all_matches = np.hstack(all_matches)
        match_starts, match_ends, literal_counts, rule_indices = all_matches[
            :, np.argsort(all_matches[0], kind="stable")
        ]
        match_offsets = np.searchsorted(match_starts, offsets)
        text_starts = offsets[get_segment_ids(match_offsets)]
        matches = pa.StructArray.from_arrays(
            [
                labels.take(rule_indices),
                is_base[rule_indices],
                match_starts - text_starts,
                match_ends - text_starts,
                literal_counts,
            ],
            ["label", "base", "first_word", "end_word", "fixed_words"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "matches": lists(match_offsets, matches),
            }
        )


def _find_matches(
    automaton: Automaton,
    word_to_id: dict[str, int],
    tokens: np.ndarray,
    starts: np.ndarray,
) -> np.ndarray | None:
    """Run the NFA from all ``starts`` at once. Each run is a column of (start, position, literal word count)."""
    pending_runs = defaultdict(
        list, {0: [np.stack([starts, starts, np.zeros_like(starts)])]}
    )
    while pending_runs:
        state = min(pending_runs)
        runs = np.hstack(pending_runs.pop(state))
        if state == len(automaton.moves) - 1:
            return _drop_nested_matches(runs)
        next_tokens = tokens[runs[1]]
        for word, target in automaton.moves[state]:
            if word == _NO_WORD:
                next_runs = runs
            elif word == _ANY_WORD:
                next_runs = runs[:, next_tokens != _END_OF_TEXT] + [[0], [1], [0]]
            else:
                next_runs = runs[:, next_tokens == word_to_id[word]] + [[0], [1], [1]]
            if next_runs.size:
                pending_runs[target].append(next_runs)
    return None


def _drop_nested_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches[:, np.lexsort((-matches[2], -matches[1], matches[0]))]
    return matches[:, np.diff(np.maximum.accumulate(matches[1]), prepend=-1) > 0]
