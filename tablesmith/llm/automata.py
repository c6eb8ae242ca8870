"""Compile byte-level regular expressions into a single minimal DFA, stored as transition arrays.

Patterns may use literals, classes, ``.``, groups, ``|`` and the greedy quantifiers ``? * + {m} {m,} {m,n}``. They are
compiled to a position automaton (Glushkov), determinized by subset construction and minimized with Moore's algorithm.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import isqrt
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit texts that are scanned together.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_TOKEN = re.compile(
    rb"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|\(\?.|\{\d+,?\d*\}|.", re.DOTALL
)
_QUANTIFIER = re.compile(rb"[?*+]|\{(\d+)(,?)(\d*)\}")
_UNSUPPORTED = re.compile(rb"[$^{]|\\[0-9ABZb]|\(\?[^:]")
_QUANTIFIER_SHORTHANDS = {b"?": b"{0,1}", b"*": b"{0,}", b"+": b"{1,}"}

# A syntax tree node is either a set of bytes or one of these operators with a list of child nodes.
_ALL, _ANY, _LOOP = "all", "any", "loop"
_SyntaxTree = frozenset[int] | tuple[str, list]


class Pattern(NamedTuple):
    """A regular expression over UTF-8 bytes. ``ignore_case`` applies to ASCII letters only."""

    text: str
    ignore_case: bool = False


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0, next state ``transitions[state, classes[byte]]`` and an ``accepts`` column per pattern."""

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that are scanned in lockstep, each speculatively starting in state 0. Each lane is
        then rescanned from its actual start state until the result converges with the speculative scan.
        """
        lane_width = isqrt(len(data)) + 1
        classes = (data + SEPARATOR * (-len(data) % lane_width)).translate(self.classes)
        steps = np.frombuffer(classes, np.uint8).reshape(-1, lane_width).T.copy()
        lane_states = np.empty(steps.shape, np.uint16)
        current = np.zeros(steps.shape[1], np.intp)
        for step, column in enumerate(steps):
            lane_states[step] = current = self.transitions.take(
                current * self.transitions.shape[1] + column
            )

        states = lane_states.T.ravel()
        states_view = memoryview(states)
        transitions = memoryview(self.transitions)
        for start in range(lane_width, len(states), lane_width):
            state = states_view[start - 1]
            for offset in range(start, start + lane_width):
                state = transitions[state, classes[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states[: len(data)]

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of matches of an anchored automaton's first pattern at ``start``, shortest first."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = 0
        dead_state = transitions[0, self.classes[SEPARATOR[0]]]
        for offset in range(start, len(data) + 1):
            if accepts[state, 0]:
                yield offset
            if (
                offset == len(data)
                or (state := transitions[state, self.classes[data[offset]]])
                == dead_state
            ):
                return


def compile_anchored_dfa(pattern: Pattern) -> Automaton:
    """Compile a DFA that accepts exactly the strings the pattern matches."""
    return _minimize_dfa(
        _PositionAutomaton([pattern], backwards=False).deterministic(anywhere=False)
    )


def compile_reverse_dfa(patterns: Sequence[Pattern]) -> Automaton:
    """Compile a DFA that scans text in reverse and accepts a pattern at every byte where a match starts."""
    return _minimize_dfa(
        _PositionAutomaton(patterns, backwards=True).deterministic(anywhere=True)
    )


def _parse(pattern: Pattern) -> _SyntaxTree:
    flags = re.IGNORECASE if pattern.ignore_case else re.NOFLAG
    tokens = iter(_TOKEN.findall(re.compile(pattern.text.encode()).pattern))

    def parse_group() -> _SyntaxTree:
        branches, previous = [[]], b""
        for token in tokens:
            if _UNSUPPORTED.fullmatch(token) or (
                _QUANTIFIER.fullmatch(token) and _QUANTIFIER.fullmatch(previous)
            ):
                raise ValueError(
                    f"{pattern.text!r} uses {(previous + token).decode()!r}, which is not supported"
                )
            if token == b")":
                break
            if token == b"|":
                branches.append([])
            elif token in (b"(", b"(?:"):
                branches[-1].append(parse_group())
            elif _QUANTIFIER.fullmatch(token):
                branches[-1].append(_expand_quantifier(branches[-1].pop(), token))
            else:
                atom = re.compile(token, flags)
                branches[-1].append(
                    frozenset(
                        byte
                        for byte in range(SEPARATOR[0])
                        if atom.match(bytes([byte]))
                    )
                )
            previous = token
        return _ANY, [(_ALL, branch) for branch in branches]

    return parse_group()


def _expand_quantifier(tree: _SyntaxTree, token: bytes) -> _SyntaxTree:
    min_count, comma, max_count = _QUANTIFIER.fullmatch(
        _QUANTIFIER_SHORTHANDS.get(token, token)
    ).groups()
    optional = (
        [(_LOOP, [tree])]
        if comma and not max_count
        else [tree] * (int(max_count or min_count) - int(min_count))
    )
    return _ALL, [tree] * int(min_count) + [
        (_ANY, [subtree, (_ALL, [])]) for subtree in optional
    ]


class _Fragment(NamedTuple):
    """The first and last position sets of a subexpression, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _PositionAutomaton:
    """A Glushkov NFA with one position per byte set in the patterns and a follow set for each position."""

    def __init__(self, patterns: Sequence[Pattern], backwards: bool):
        self._bytes: list[frozenset[int]] = []
        self._following: list[set[int]] = []
        self._backwards = backwards
        self._patterns = [self._add(_parse(pattern)) for pattern in patterns]

    def deterministic(self, anywhere: bool) -> Automaton:
        """Build a DFA by subset construction. Each state holds the possible next positions and the matched patterns."""
        byte_positions = [
            frozenset(p for p, byte_set in enumerate(self._bytes) if byte in byte_set)
            for byte in range(256)
        ]
        classes = list(dict.fromkeys(byte_positions))
        first = frozenset().union(*(pattern.first for pattern in self._patterns))
        restart_positions = first if anywhere else frozenset()
        states = [(first, tuple(pattern.optional for pattern in self._patterns))]
        state_ids = {states[0]: 0}
        targets = {}
        transitions = []
        for next_positions, _ in states:
            for consumed in (next_positions & positions for positions in classes):
                if consumed not in targets:
                    matched = tuple(
                        bool(consumed & pattern.last) or (anywhere and pattern.optional)
                        for pattern in self._patterns
                    )
                    state = (
                        restart_positions.union(
                            *(self._following[position] for position in consumed)
                        ),
                        matched,
                    )
                    targets[consumed] = state_ids.setdefault(state, len(states))
                    if targets[consumed] == len(states):
                        states.append(state)
                transitions.append(targets[consumed])
            if len(states) > MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; use + instead of counted repeats"
                )
        table = np.array(transitions, np.intp).reshape(len(states), -1)
        return Automaton(
            bytes(map(classes.index, byte_positions)),
            table,
            np.array([matched for _, matched in states], bool),
        )

    def _add(self, tree: _SyntaxTree) -> _Fragment:
        if isinstance(tree, frozenset):
            positions = frozenset([len(self._bytes)])
            self._bytes.append(tree)
            self._following.append(set())
            return _Fragment(positions, positions, optional=False)
        operator = tree[0]
        fragments = [self._add(child) for child in tree[1]]
        if operator == _ANY:
            first, last, optional = zip(*fragments)
            return _Fragment(
                frozenset().union(*first), frozenset().union(*last), any(optional)
            )
        if operator == _LOOP:
            return self._chain(fragments[0], fragments[0])
        return reduce(
            self._chain, fragments[::-1] if self._backwards else fragments, _Fragment()
        )

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in head.last:
            self._following[position] |= tail.first
        first = head.first | tail.first if head.optional else head.first
        return _Fragment(
            first,
            tail.last | head.last if tail.optional else tail.last,
            head.optional and tail.optional,
        )


def _minimize_dfa(automaton: Automaton) -> Automaton:
    """Partition states by accepted patterns, then refine by transitions. A block's ID is its first state."""

    def assign_blocks(signatures: np.ndarray) -> np.ndarray:
        block_ids = {}
        return np.array(
            [
                block_ids.setdefault(row.tobytes(), state)
                for state, row in enumerate(signatures)
            ]
        )

    blocks = None
    refined = assign_blocks(automaton.accepts)
    while not np.array_equal(blocks, refined):
        blocks = refined
        refined = assign_blocks(
            np.column_stack([refined, refined[automaton.transitions]])
        )
    representatives, state_ids = np.unique(blocks, return_inverse=True)
    return Automaton(
        automaton.classes,
        state_ids[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )
