"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many chunks of each length are packed into one sequence. The linear program chooses how
often to use each pattern to pack all chunks into the fewest sequences. It has one constraint per length but too many
patterns to enumerate, so a knapsack pricing subproblem generates candidates from the dual prices.

The input is a histogram, so time and memory depend only on the capacity, not on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

# (length, chunk count) pairs in descending order of length.
Pattern = tuple[tuple[int, int], ...]

OPTIMALITY_GAP = 1e-6
MAX_STALLED_ROUNDS = 6
_COLUMNS_PER_PRICING = 64
_EPSILON = 1e-7


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return patterns and integer usage counts that pack exactly ``histogram[length]`` chunks of each length."""
    if not histogram:
        return []
    if min(histogram) < 1 or max(histogram) > capacity:
        raise ValueError(f"Lengths must lie between 1 and {capacity}.")
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[length] for length in lengths])
    plan: Counter[Pattern] = Counter()
    for counts, usage in _round_solution(
        *solve_relaxation(lengths, demand, capacity), lengths, demand, capacity
    ):
        plan[
            tuple(
                (int(lengths[row]), int(counts[row]))
                for row in np.flatnonzero(counts)[::-1]
            )
        ] += usage
    return sorted(plan.items(), reverse=True)


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex; return the basis (one pattern per row) and fractional usage counts.

    Stop when the gap to a proven lower bound, or the improvement over the last ``MAX_STALLED_ROUNDS`` pricing rounds,
    is below the tolerance: the larger of half a sequence and ``OPTIMALITY_GAP`` times the initial lower bound.
    Every basis is feasible, so stopping early can only add padding.
    """
    basis, inverse, usage = _build_greedy_basis(lengths, demand, capacity)
    lower_bound = lengths @ demand / capacity
    objective_history = [np.inf] * MAX_STALLED_ROUNDS
    tolerance = max(0.5, OPTIMALITY_GAP * lower_bound)
    while True:
        duals = inverse.sum(axis=0)
        objective = usage.sum()
        candidates = _generate_patterns(lengths, duals, capacity)
        # Dividing the dual prices by the best pattern's value makes them dual feasible (Farley, 1990).
        lower_bound = max(lower_bound, objective / (candidates[0] @ duals))
        if (
            min(
                objective - lower_bound,
                objective_history[-MAX_STALLED_ROUNDS] - objective,
            )
            < tolerance
        ):
            return basis, usage
        objective_history.append(objective)
        for pattern in candidates:
            gain = pattern @ duals - 1
            if gain > _EPSILON:
                leaving_row = _pivot(inverse, usage, pattern)
                basis[leaving_row] = pattern
                duals -= gain * inverse[leaving_row]


def _generate_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the best pattern containing each top-scoring length, best first, using unbounded knapsack DP."""
    dual_by_length = np.zeros(capacity + 1)
    row_by_length = np.full(capacity + 1, -1)
    positive_rows = np.flatnonzero(duals > 0)
    dual_by_length[lengths[positive_rows]], row_by_length[lengths[positive_rows]] = (
        duals[positive_rows],
        positive_rows,
    )
    best_value = np.zeros(capacity + 1)
    last_length = np.zeros(capacity + 1, int)
    for free_capacity in range(1, capacity + 1):
        values = best_value[:free_capacity] + dual_by_length[free_capacity:0:-1]
        prev_capacity = values.argmax()
        best_value[free_capacity], last_length[free_capacity] = (
            values[prev_capacity],
            free_capacity - prev_capacity,
        )

    seed_rows = np.argsort(-(duals + best_value[capacity - lengths]), kind="stable")[
        :_COLUMNS_PER_PRICING
    ]
    patterns = np.zeros((len(seed_rows), len(lengths)))
    for pattern, seed_row in zip(patterns, seed_rows, strict=True):
        pattern[seed_row], free_capacity = 1, capacity - lengths[seed_row]
        while free_capacity:
            if (row := row_by_length[last_length[free_capacity]]) >= 0:
                pattern[row] += 1
            free_capacity -= last_length[free_capacity]
    return patterns


def _pivot(inverse: np.ndarray, usage: np.ndarray, pattern: np.ndarray) -> int:
    """Pivot the pattern into the basis, updating ``inverse`` and ``usage`` in place; return the leaving row index."""
    nonzero_rows = np.flatnonzero(pattern)
    direction = inverse[:, nonzero_rows] @ pattern[nonzero_rows]
    eligible_rows = np.flatnonzero(direction > _EPSILON)
    # Adding epsilon breaks ratio-test ties in favour of the largest pivot, for numerical stability.
    leaving_row = eligible_rows[
        ((usage[eligible_rows] + _EPSILON) / direction[eligible_rows]).argmin()
    ]
    step = usage[leaving_row] / direction[leaving_row]
    np.maximum(usage - step * direction, 0, out=usage)
    usage[leaving_row] = step
    _update_basis_inverse(inverse, direction, leaving_row)
    return leaving_row


def _update_basis_inverse(
    inverse: np.ndarray, direction: np.ndarray, pivot_row: int
) -> None:
    """Update the inverse for a pattern entering at ``pivot_row``; ``direction`` expresses it in the old basis."""
    scaled_row = inverse[pivot_row] / direction[pivot_row]
    nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], scaled_row)
    inverse[pivot_row] = scaled_row


def _build_greedy_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an initial feasible basis and return its patterns, inverse and usage counts.

    Each pattern is used until the demand for one of its lengths is met, and is stored in that length's row. No later
    pattern contains that length, so the basis is triangular and each pattern equals its own direction vector.
    """
    basis = np.eye(len(lengths))
    inverse = np.eye(len(lengths))
    usage = np.zeros(len(lengths))
    remaining = demand.astype(float)
    is_active = np.ones(len(lengths), bool)
    while is_active.any():
        pattern = _build_greedy_pattern(
            lengths, is_active * np.maximum(np.ceil(remaining), 1), capacity
        )
        nonzero_rows = np.flatnonzero(pattern)
        row = nonzero_rows[(remaining[nonzero_rows] / pattern[nonzero_rows]).argmin()]
        basis[row], usage[row], is_active[row] = (
            pattern,
            remaining[row] / pattern[row],
            False,
        )
        _update_basis_inverse(inverse, pattern, row)
        remaining = np.maximum(remaining - usage[row] * pattern, 0)
    return basis, inverse, usage


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, free_capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest available chunk that fits."""
    pattern = np.zeros(len(lengths), int)
    while len(
        eligible_rows := np.flatnonzero(
            (lengths <= free_capacity) & (pattern < available)
        )
    ):
        row = eligible_rows[-1]
        pattern[row] = min(available[row], free_capacity // lengths[row])
        free_capacity -= pattern[row] * lengths[row]
    return pattern


def _round_solution(
    basis: np.ndarray,
    usage: np.ndarray,
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> Iterator[tuple[np.ndarray, int]]:
    """Round usage counts down, then pack the residual demand (under one sequence per length), longest first."""
    remaining = demand.copy()

    def allocate_pattern(pattern: np.ndarray, max_count: float) -> int:
        nonzero_rows = np.flatnonzero(pattern)
        count = int(
            min(max_count, (remaining[nonzero_rows] // pattern[nonzero_rows]).min())
        )
        remaining[nonzero_rows] -= count * pattern[nonzero_rows]
        return count

    for pattern, target_count in zip(basis.astype(int), usage + _EPSILON, strict=True):
        if count := allocate_pattern(pattern, target_count):
            yield pattern, count
    while remaining.any():
        pattern = _build_greedy_pattern(lengths, remaining, capacity)
        yield pattern, allocate_pattern(pattern, np.inf)
