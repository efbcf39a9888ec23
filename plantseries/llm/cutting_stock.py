"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go into one bin. Running time depends only on the bin
capacity, not on the number of items.
"""

from itertools import count

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_INVERSION = 500

# The sizes of the items in one bin, largest first.
type Pattern = tuple[int, ...]


def plan_bins(
    histogram: dict[int, int], capacity: int, gap: float = 1e-3
) -> dict[Pattern, int]:
    """Return the number of bins to fill with each pattern so that every item is packed exactly once.

    Args:
        histogram: The number of items of each size from 1 to ``capacity``.
        gap: The relative optimality gap at which the linear program is considered solved.
    """
    if not histogram:
        return {}
    sizes, demand = np.array(sorted(histogram.items(), reverse=True)).T
    patterns, bin_counts = solve_relaxation(sizes, demand, capacity, gap)

    plan: dict[Pattern, int] = {}
    remaining = demand.copy()

    def allocate_bins(pattern: np.ndarray, max_bins: int) -> None:
        in_pattern = pattern > 0
        if num_bins := min(
            max_bins, int((remaining[in_pattern] // pattern[in_pattern]).min())
        ):
            remaining[:] -= num_bins * pattern
            key = tuple(np.repeat(sizes, pattern).tolist())
            plan[key] = plan.get(key, 0) + num_bins

    for pattern, bin_count in zip(patterns, bin_counts):
        allocate_bins(pattern, int(bin_count))
    for index in np.argsort(-(bin_counts % 1), kind="stable"):
        if bin_counts[index] % 1 >= 0.5:
            allocate_bins(patterns[index], 1)
    # Rounding leaves less than one bin of residual demand per pattern.
    while remaining.any():
        allocate_bins(
            _find_residual_pattern(sizes, remaining, capacity), int(remaining.max())
        )
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation of covering the demand with the fewest bins.

    Returns the patterns, as rows of item counts per size, and the fractional bin count of each.

    Uses the revised simplex method. The dual prices are the item values of a knapsack subproblem, whose
    solution gives the entering pattern and a lower bound on the optimum (Farley, 1990).
    """
    # Perturb the demand slightly to prevent cycling on degenerate pivots.
    rhs = (
        demand * (1 + np.random.default_rng(0).uniform(1e-13, 1e-12, len(sizes)))
        + np.sqrt(sizes) * 1e-7
    )
    basis = np.diag(capacity // sizes).astype(float)
    costs = np.ones(len(sizes))
    lower_bound = sizes @ rhs / capacity
    for num_pivots in count():
        if num_pivots % _PIVOTS_PER_INVERSION == 0:
            inverse = np.linalg.inv(basis)
        solution = np.maximum(inverse @ rhs, 0)
        prices = costs @ inverse
        if prices.min() < -_EPSILON:
            # A surplus variable enters the basis, since exceeding the demand for a size has zero cost.
            column = -1.0 * (np.arange(len(sizes)) == prices.argmin())
            cost = 0
        else:
            column = solve_knapsack(sizes, prices, capacity)
            cost = 1
            num_bins = costs @ solution
            lower_bound = max(lower_bound, num_bins / (prices @ column))
            if num_bins <= lower_bound * (1 + gap + _EPSILON):
                return basis.T[costs > 0].astype(np.int64), solution[costs > 0]

        direction = inverse @ column
        candidate_rows = np.flatnonzero(direction > 1e-7)
        leaving = candidate_rows[
            np.argmin(solution[candidate_rows] / direction[candidate_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(direction)
        inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        inverse[leaving], basis[:, leaving], costs[leaving] = pivot_row, column, cost


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming and return the item count for each size."""
    # Sizes with no items represent unused capacity and have zero value.
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = prices
    best_value = np.zeros(capacity + 1)
    last_size = [0]
    for cap in range(1, capacity + 1):
        candidates = best_value[:cap] + price_by_size[cap:0:-1]
        prev_cap = candidates.argmax()
        best_value[cap] = candidates[prev_cap]
        last_size.append(cap - prev_cap)

    counts, cap = np.zeros(capacity + 1), capacity
    while cap:
        counts[last_size[cap]] += 1
        cap -= last_size[cap]
    return counts[sizes]


def _find_residual_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the fullest pattern of remaining items that includes the largest, avoiding small items if possible."""
    largest, *others = np.repeat(
        sizes, np.minimum(remaining, capacity // sizes)
    ).tolist()
    # Subset-sum bitsets: bit n of an entry is set if the items up to that entry can fill exactly n.
    reachable = [1 << largest]
    for size in others:
        reachable.append(
            (reachable[-1] | reachable[-1] << size) & ((2 << capacity) - 1)
        )

    selected = [largest]
    total = reachable.pop().bit_length() - 1
    for size, prev_reachable in zip(reversed(others), reversed(reachable)):
        if not prev_reachable >> total & 1:
            selected.append(size)
            total -= size
    return np.bincount(selected, minlength=capacity + 1)[sizes]
