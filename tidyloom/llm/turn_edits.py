"""Find the minimum-cost edit script that makes a sequence of n turns a valid dialogue, in O(sqrt(n)) memory.

A valid dialogue is empty, or an optional system turn followed by user/assistant pairs. A four-state automaton
recognises it. A backward dynamic programming pass computes the minimum remaining cost from each state, checkpointing
only every sqrt(n)-th cost vector. The forward pass recomputes one block of vectors at a time and picks the first edit,
in opcode order, that still achieves the minimum total. The opcode determines the next state, so the result is the
lexicographically smallest optimal script.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, product
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
# Indexed by state: the role expected next, and the state after a turn with that role.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)
_ROLE_INITIALS = ("s", "u", "a")

# The search's only input per turn: the role's first letter (None if unrecognised) and the turn's fault, if any.
TurnSignature = tuple[str | None, str | None]
# Indexed by state: the minimum remaining cost from a given position.
Vector = Sequence[float]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is added for a truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class Edit(NamedTuple):
    initial: str
    before: int
    after: int
    cost: int


def get_turn_signature(role: str, fault: str | None) -> TurnSignature:
    return role[0] if role.startswith(_ROLE_INITIALS) else None, fault


class EditSearch:
    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        signatures = product((*_ROLE_INITIALS, None), (*FAULTS, None))
        self._choices = {
            sig: [sorted(self._edits(state, *sig)) for state in STATES]
            for sig in signatures
        }
        self.at_end = self._with_inserts([0, math.inf, math.inf, 0])

    def _edits(
        self, state: int, role_initial: str | None, fault: str | None
    ) -> Iterator[Edit]:
        yield Edit(DELETE, state, state, self._costs.delete)
        yield self._insertion(state)
        if fault not in (BLANK, DUPLICATE):
            penalty = self._costs.truncated if fault == TRUNCATED else 0
            yield Edit(
                REROLE,
                state,
                _STATE_AFTER_EXPECTED_ROLE[state],
                self._costs.rerole + penalty,
            )
            if role_initial == EXPECTED_ROLES[state][0]:
                yield Edit(KEEP, state, _STATE_AFTER_EXPECTED_ROLE[state], penalty)
            elif role_initial == "s" and state == START:
                yield Edit(KEEP, state, BRIEFED, penalty)

    def _insertion(self, state: int) -> Edit:
        return Edit(
            INSERT, state, _STATE_AFTER_EXPECTED_ROLE[state], self._costs.insert
        )

    def _with_inserts(self, base_costs: Vector) -> Vector:
        asked_cost = min(base_costs[ASKED], self._costs.insert + base_costs[ANSWERED])
        return [
            (
                asked_cost
                if state == ASKED
                else min(base_costs[state], self._costs.insert + asked_cost)
            )
            for state in STATES
        ]

    def _step_back(self, next_costs: Vector, turn: TurnSignature) -> Vector:
        return self._with_inserts(
            [
                min(
                    [
                        cost + next_costs[next_state]
                        for opcode, _, next_state, cost in choices
                        if opcode != INSERT
                    ]
                )
                for choices in self._choices[turn]
            ]
        )

    def before(self, turns: Sequence[TurnSignature], suffix_costs: Vector) -> Vector:
        """Compute the cost vector before ``turns`` from the cost vector after them."""
        return reduce(self._step_back, reversed(turns), suffix_costs)

    def transfers(self, turns: Sequence[TurnSignature]) -> list[Vector]:
        """Return the matrix of minimum transition costs across ``turns``, indexed by end state, then start state."""
        return [
            self.before(
                turns, [0 if state == end_state else math.inf for state in STATES]
            )
            for end_state in STATES
        ]

    def walk(
        self,
        turns: Sequence[TurnSignature],
        state: int = START,
        suffix_costs: Vector | None = None,
    ) -> Iterator[Edit]:
        """Yield the optimal edits starting from ``state``.

        ``suffix_costs`` is the cost vector of any subsequent turns. If omitted, the dialogue ends after ``turns``.
        """
        block_size = max(math.isqrt(len(turns)), 1)
        starts = range(0, len(turns), block_size)
        checkpoints = [self.at_end if suffix_costs is None else suffix_costs]
        for start in reversed(starts[1:]):
            checkpoints.append(
                self.before(turns[start : start + block_size], checkpoints[-1])
            )
        for start in starts:
            block = turns[start : start + block_size]
            vectors = list(
                accumulate(reversed(block), self._step_back, initial=checkpoints.pop())
            )[::-1]
            for turn, current_costs, next_costs in zip(block, vectors, vectors[1:]):
                while (
                    edit := self._first_tight(turn, state, current_costs, next_costs)
                ).initial == INSERT:
                    yield edit
                    state = edit.after
                yield edit
                state = edit.after
        while suffix_costs is None and self.at_end[state]:
            yield self._insertion(state)
            state = _STATE_AFTER_EXPECTED_ROLE[state]

    def _first_tight(
        self, turn: TurnSignature, state: int, current_costs: Vector, next_costs: Vector
    ) -> Edit:
        return next(
            edit
            for edit in self._choices[turn][state]
            if edit.cost
            + (current_costs if edit.initial == INSERT else next_costs)[edit.after]
            == current_costs[state]
        )
