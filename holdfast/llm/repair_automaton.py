"""Find the minimum-cost edits that make a conversation's signature well-formed, using an automaton of shared suffixes.

A signature has one character per row: ``s``, ``u``, ``a`` or ``o`` (any other role), uppercase if the row is truncated,
or ``-`` if it must be deleted. Signatures are solved right to left, so equal suffixes share a node regardless of their
prefix. The remaining cost and edits depend only on the node and the grammar state, so they are computed once per pair.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

# States of the grammar (s?(ua)+)?: the start state, plus one for each possible previous role.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Goal state meaning that the conversation ends here and must be complete.
END = len(STATES)
UNREACHABLE_COST = 1 << 60

_EXPECTED_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEEP_TRANSITIONS = {(START, "s"): SYSTEM} | {
    (state, "u" if role == USER else "a"): role
    for state, role in _EXPECTED_ROLE.items()
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated row. Keeping any other row costs nothing."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class EditPath(NamedTuple):
    """The optimal path from a node and state, as a linked list: total cost, first edits and the rest of the path."""

    cost: int
    edits: str = ""
    rest: EditPath | None = None

    def audit(self) -> str:
        """Return the audit string: the one-letter codes of all edits along the path."""
        path, edits = self, []
        while path:
            edits.append(path.edits)
            path = path.rest
        return "".join(edits)


def _moves(symbol: str, state: int, costs: EditCosts) -> Iterator[tuple[int, str, int]]:
    """Yield the cost, edits and next state of each transition for one row. Consecutive inserts are never optimal."""
    role = symbol.lower()
    penalty = costs.truncated * symbol.isupper()
    for insert_cost, insert_edit, from_state in (
        (0, "", state),
        (costs.insert, "I", _EXPECTED_ROLE[state]),
    ):
        yield insert_cost + costs.delete, insert_edit + "D", from_state
        if (from_state, role) in _KEEP_TRANSITIONS:
            yield insert_cost + penalty, insert_edit + "K", _KEEP_TRANSITIONS[
                from_state, role
            ]
        if symbol != "-":
            yield insert_cost + costs.rerole + penalty, insert_edit + "R", _EXPECTED_ROLE[
                from_state
            ]


class SuffixAutomaton:
    """Solves signatures sorted by goal and then by reversed signature, so that each node is built exactly once.

    In this order a discarded node is never needed again, so only the current signature's nodes are kept in memory.
    """

    def __init__(self, costs: EditCosts):
        self.nodes_made = 0
        self._moves = {
            symbol: [list(_moves(symbol, state, costs)) for state in STATES]
            for symbol in "suaoSUAO-"
        }
        self._goals = [
            [EditPath(0 if state == goal else UNREACHABLE_COST) for state in STATES]
            for goal in STATES
        ]
        self._goals.append(
            [
                EditPath(0),
                EditPath(2 * costs.insert, "II"),
                EditPath(costs.insert, "I"),
                EditPath(0),
            ]
        )
        self._goal = None
        self._letters = ""
        self._nodes = []

    def solve(self, goal: int, reversed_signature: str) -> list[EditPath]:
        """Return the minimum-cost path to ``goal`` from each state, breaking ties by ASCII order of the edits."""
        if goal != self._goal:
            self._goal, self._letters, self._nodes = goal, "", [self._goals[goal]]
        shared_length = len(os.path.commonprefix([self._letters, reversed_signature]))
        del self._nodes[shared_length + 1 :]
        for symbol in reversed_signature[shared_length:]:
            suffix, node = self._nodes[-1], []
            for moves in self._moves[symbol]:
                cost, edits, state = min(
                    (weight + suffix[state].cost, edits, state)
                    for weight, edits, state in moves
                )
                node.append(EditPath(min(cost, UNREACHABLE_COST), edits, suffix[state]))
            self._nodes.append(node)
        self.nodes_made += len(reversed_signature) - shared_length
        self._letters = reversed_signature
        return self._nodes[-1]


def find_min_cost_path(
    options: Sequence[Sequence[tuple[int, int, int]]],
) -> Iterator[tuple[int, int]]:
    """Yield each segment's entry state and goal along the minimum-cost path through all segments.

    A segment's options are (entry state, goal, cost) tuples sorted by audit string. Within a segment, no audit string
    is a prefix of another, so always picking the first minimum-cost option gives the smallest audit string overall.
    """
    remaining_cost, choices = {END: 0}, []
    for segment in reversed(options):
        best: dict[int, tuple[int, int]] = {}
        for entry, goal, cost in segment:
            if goal in remaining_cost and (
                entry not in best or cost + remaining_cost[goal] < best[entry][0]
            ):
                best[entry] = cost + remaining_cost[goal], goal
        remaining_cost = {entry: cost for entry, (cost, _) in best.items()}
        choices.append(
            bytes(best[state][1] if state in best else END for state in STATES)
        )
    state = START
    for goals in reversed(choices):
        yield state, goals[state]
        state = goals[state]
