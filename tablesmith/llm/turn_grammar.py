"""Find the minimum-cost edits that make a sequence of turns match the grammar ``(system? (user assistant)+)?``.

Each turn is encoded as one symbol: ``s``, ``u``, ``a`` or ``o`` for any other role, uppercase if the turn is
truncated, or ``-`` if it must be deleted. A cost vector holds the remaining cost from each grammar state. Only
relative costs within a vector matter, so vectors are normalized to a minimum of 0, which makes vectors that differ
only by a constant compare equal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
UNUSABLE = "-"

# For each state, the role that an edit can assign and the resulting state.
_EXPECTED_TRANSITIONS = (
    ("user", AFTER_USER),
    ("user", AFTER_USER),
    ("assistant", AFTER_ASSISTANT),
    ("user", AFTER_USER),
)

CostVector = tuple[int, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a turn is free; a truncated turn adds ``truncated`` unless it is deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError("no cost is negative, and an insert costs at least 1")


class Edit(NamedTuple):
    """A ``D``elete, ``I``nsert, ``K``eep or ``R``erole operation with its cost, optional new role and next state."""

    letter: str
    cost: int
    role: str | None
    state: int


class ViterbiDecoder:
    """Backward Viterbi decoder. Steps are memoized because there are few distinct normalized cost vectors."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._steps: dict[tuple[CostVector, str], tuple[CostVector, list[Edit]]] = {}
        self.ending: CostVector = (0, 2 * costs.insert, costs.insert, 0)

    def sweep(self, symbols: str, suffix_costs: CostVector) -> list[CostVector]:
        """Return the cost vector before each turn, followed by ``suffix_costs``, the vector after the last turn."""
        vectors = accumulate(
            reversed(symbols),
            lambda vector, symbol: self._step(vector, symbol)[0],
            initial=suffix_costs,
        )
        return list(vectors)[::-1]

    def fix_up(
        self, symbols: str, suffix_costs: CostVector, speculative_result: CostVector
    ) -> CostVector:
        """Return the cost vector before the first turn, given the result of a speculative sweep from ``ending``.

        Stops early once the two sweeps differ only by a constant, since they stay converged from then on.
        """
        speculative_costs = self.ending
        for symbol in reversed(symbols):
            if suffix_costs == speculative_costs:
                return speculative_result
            suffix_costs = self._step(suffix_costs, symbol)[0]
            speculative_costs = self._step(speculative_costs, symbol)[0]
        return suffix_costs

    def trace(
        self, symbols: str, suffix_costs: CostVector, state: int, ends: bool
    ) -> list[tuple[int | None, Edit]]:
        """Return minimum-cost (turn index, edit) pairs from ``state``. Ties break by letter; inserts have no index."""
        edits = []
        for turn_idx, (symbol, vector) in enumerate(
            zip(symbols, self.sweep(symbols, suffix_costs)[1:])
        ):
            best_edits = self._step(vector, symbol)[1]
            while (edit := best_edits[state]).letter == "I":
                edits.append((None, edit))
                state = edit.state
            edits.append((turn_idx, edit))
            state = edit.state
        while ends and self.ending[state]:
            edits.append((None, edit := self._insert(state)))
            state = edit.state
        return edits

    def _step(
        self, suffix_costs: CostVector, symbol: str
    ) -> tuple[CostVector, list[Edit]]:
        """Return the costs before a turn and each state's best edit. Ties resolve here: letters fix the next state."""
        if (suffix_costs, symbol) not in self._steps:
            candidates = (self._uses(state, symbol) for state in STATES)
            inserts = [self._insert(state) for state in STATES]
            best = [
                min((edit.cost + suffix_costs[edit.state], edit) for edit in edits)
                for edits in candidates
            ]
            for _ in STATES:
                best = [
                    min(current, (edit.cost + best[edit.state][0], edit))
                    for current, edit in zip(best, inserts)
                ]
            totals, best_edits = zip(*best)
            self._steps[suffix_costs, symbol] = tuple(
                total - min(totals) for total in totals
            ), list(best_edits)
        return self._steps[suffix_costs, symbol]

    def _insert(self, state: int) -> Edit:
        return Edit("I", self._costs.insert, *_EXPECTED_TRANSITIONS[state])

    def _uses(self, state: int, symbol: str) -> Iterator[Edit]:
        yield Edit("D", self._costs.delete, None, state)
        if symbol != UNUSABLE:
            penalty, (role, next_state) = (
                self._costs.truncated * symbol.isupper(),
                _EXPECTED_TRANSITIONS[state],
            )
            yield Edit("R", self._costs.rerole + penalty, role, next_state)
            if symbol.lower() == role[0]:
                yield Edit("K", penalty, None, next_state)
            elif symbol.lower() == "s" and state == START:
                yield Edit("K", penalty, None, AFTER_SYSTEM)
