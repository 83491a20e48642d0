"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

Each turn is encoded as a *symbol* for its role and defect, if any. Each symbol has a min-plus matrix holding the
minimum edit cost between any two states of the pattern's state machine. Runs of identical symbols use cached binary
powers of that matrix. A backward pass computes the remaining cost from every state, and a forward pass picks the edits.

Min-plus products are associative, so the segments of a long conversation can be solved on different machines:
each is summarized as a ``TransitionMatrix``, and ``boundaries`` finds the states between segments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache, lru_cache, reduce
from itertools import groupby
from operator import add
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Penalty for retaining a truncated turn.
TRUNCATION_COST = 1

# A valid turn's symbol is the initial of its role, or OTHER_ROLE. Truncated turns use the uppercase form.
ROLE_INITIALS = "sua"
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"

# States of the pattern's state machine. Every conversation starts in OUTSIDE and returns to it on END.
STATES = OUTSIDE, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_TRANSITIONS = {
    OUTSIDE: {"s": _AFTER_SYSTEM, "u": _AFTER_USER, END: OUTSIDE},
    _AFTER_SYSTEM: {"u": _AFTER_USER},
    _AFTER_USER: {"a": _AFTER_ASSISTANT},
    _AFTER_ASSISTANT: {"u": _AFTER_USER, END: OUTSIDE},
}
# A third consecutive insertion would only reach the same state as the first.
_MAX_INSERTS = 2

CostVector = tuple[float, ...]
# Indexed by entry and exit state: the minimum cost, and the rank of its audit string among those with the same entry.
TransitionMatrix = Sequence[Sequence[Sequence[float]]]


class EditStep(NamedTuple):
    """A turn of the repaired conversation. ``source`` is None for inserted turns, and ``role`` is None if unchanged."""

    edit: str
    source: int | None
    role: str | None


class EditScript(NamedTuple):
    cost: int
    audit: str
    steps: tuple[EditStep, ...]


class _EditOption(NamedTuple):
    """A candidate edit for one symbol, including any insertions before it."""

    cost: int
    audit: str
    roles: tuple[str | None, ...]
    state: int


@lru_cache(maxsize=1024)
def cheapest(
    symbols: str, entry: int = OUTSIDE, goal: int = OUTSIDE
) -> EditScript | None:
    """Return the minimum-cost edits from ``entry`` to ``goal``, or None. Ties go to the smallest audit string."""
    runs = [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
    suffix_costs = [_terminal_costs(goal)]
    for symbol, length in reversed(runs):
        suffix_costs.append(_costs_before_run(symbol, length, suffix_costs[-1]))
    if (cost := suffix_costs.pop()[entry]) == math.inf:
        return None

    path, state = [], entry
    for symbol, length in runs:
        costs_after_run = suffix_costs.pop()
        for remaining_length in reversed(range(length)):
            remaining_costs = _costs_before_run(
                symbol, remaining_length, costs_after_run
            )
            path.append(
                min(
                    (option.cost + remaining_costs[option.state], option.audit, option)
                    for option in _edit_options(symbol, state)
                )[-1]
            )
            state = path[-1].state
    steps = tuple(
        EditStep(edit, None if edit == INSERT else source_index, role)
        for source_index, option in enumerate(path)
        for edit, role in zip(option.audit, option.roles)
        if edit != DELETE
    )
    return EditScript(cost, "".join(option.audit for option in path), steps)


def passage(symbols: str) -> TransitionMatrix:
    def get_cost_and_audit(entry: int, goal: int) -> tuple:
        script = cheapest(symbols, entry, goal)
        return (script.cost, script.audit) if script else (math.inf, "")

    return [
        _rank_outcomes([get_cost_and_audit(entry, goal) for goal in STATES])
        for entry in STATES
    ]


def chained(passages: Sequence[TransitionMatrix]) -> TransitionMatrix:
    """Compose the transition matrices of consecutive segments into one."""

    def find_best_outcome(
        first: TransitionMatrix, second: TransitionMatrix, entry: int, goal: int
    ) -> tuple:
        transition_pairs = (
            (first[entry][middle], second[middle][goal]) for middle in STATES
        )
        return min(
            (cost + next_cost, (rank, next_rank))
            for (cost, rank), (next_cost, next_rank) in transition_pairs
        )

    def compose(first: TransitionMatrix, second: TransitionMatrix) -> TransitionMatrix:
        return [
            _rank_outcomes(
                [find_best_outcome(first, second, entry, goal) for goal in STATES]
            )
            for entry in STATES
        ]

    return reduce(compose, passages)


def boundaries(
    passages: Sequence[TransitionMatrix], entry: int, goal: int
) -> list[int]:
    """Return the states before, between and after the segments, on the path ``cheapest`` takes through all of them."""
    suffix_costs = [_terminal_costs(goal)]
    for matrix in reversed(passages[1:]):
        suffix_costs.append(
            _min_plus_product(
                [[cost for cost, _ in row] for row in matrix], suffix_costs[-1]
            )
        )
    states = [entry]
    for matrix, remaining_costs in zip(passages, reversed(suffix_costs)):
        states.append(
            min(
                (cost + remaining_costs[next_state], rank, next_state)
                for next_state, (cost, rank) in enumerate(matrix[states[-1]])
            )[-1]
        )
    return states


@cache
def _edit_options(symbol: str, state: int) -> list[_EditOption]:
    options = []
    inserted_roles = ()
    penalty = TRUNCATION_COST * symbol.isupper()
    for insert_count in range(_MAX_INSERTS + 1):
        cost = insert_count * EDIT_COSTS[INSERT]
        audit = insert_count * INSERT
        expected_role = "assistant" if state == _AFTER_USER else "user"
        keep_state = _TRANSITIONS[state].get(symbol.lower())
        rerole_state = _TRANSITIONS[state][expected_role[0]]
        if keep_state is not None:
            options.append(
                _EditOption(
                    cost + EDIT_COSTS[KEEP] + penalty,
                    audit + KEEP * (symbol != END),
                    (*inserted_roles, None),
                    keep_state,
                )
            )
        if symbol != END:
            options.append(
                _EditOption(
                    cost + EDIT_COSTS[DELETE],
                    audit + DELETE,
                    (*inserted_roles, None),
                    state,
                )
            )
        if symbol not in (END, UNUSABLE):
            options.append(
                _EditOption(
                    cost + EDIT_COSTS[REROLE] + penalty,
                    audit + REROLE,
                    (*inserted_roles, expected_role),
                    rerole_state,
                )
            )
        inserted_roles = (*inserted_roles, expected_role)
        state = rerole_state
    return options


@cache
def _matrix_power(symbol: str, exponent: int) -> Sequence[CostVector]:
    """Return the min-plus cost matrix for ``2 ** exponent`` repetitions of ``symbol``."""
    if exponent:
        half_matrix = _matrix_power(symbol, exponent - 1)
        return list(
            zip(
                *(
                    _min_plus_product(half_matrix, column)
                    for column in zip(*half_matrix)
                )
            )
        )
    return [
        tuple(
            min(
                (
                    option.cost
                    for option in _edit_options(symbol, entry)
                    if option.state == next_state
                ),
                default=math.inf,
            )
            for next_state in STATES
        )
        for entry in STATES
    ]


def _costs_before_run(
    symbol: str, length: int, remaining_costs: CostVector
) -> CostVector:
    """Return the remaining cost from each state before a run, given the remaining costs after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            remaining_costs = _min_plus_product(
                _matrix_power(symbol, exponent), remaining_costs
            )
    return remaining_costs


def _min_plus_product(
    matrix: Sequence[Sequence[float]], costs: CostVector
) -> CostVector:
    return tuple(min(map(add, row, costs)) for row in matrix)


def _terminal_costs(goal: int) -> CostVector:
    return tuple(0 if state == goal else math.inf for state in STATES)


def _rank_outcomes(outcomes: list[tuple]) -> list[list[float]]:
    sorted_audits = sorted(audit for _, audit in outcomes)
    return [[cost, sorted_audits.index(audit)] for cost, audit in outcomes]
