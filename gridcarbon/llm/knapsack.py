"""Choose how many documents of each length to sample so that their total length meets a budget."""

import numpy as np

# Up to this much of a budget is solved exactly. Anything beyond it is allocated proportionally.
MAX_EXACT_BUDGET = 1 << 15


def allocate_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the sample count for each of the ascending `lengths`, given the available `counts`.

    All lengths are sampled at about the same rate, to avoid bias towards short or long documents.
    The result is optimal for budgets up to `MAX_EXACT_BUDGET`. Length zero is never sampled.
    """
    counts = np.where(lengths > 0, counts, 0)
    sample_counts = _allocate_proportionally(
        lengths, counts, max(budget - MAX_EXACT_BUDGET, 0)
    )
    return sample_counts + _solve_bounded_knapsack(
        lengths, counts - sample_counts, budget - int(sample_counts @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate within the budget, carrying each rounding error over to the next shorter length."""
    sample_counts = np.zeros_like(counts)
    sample_rate = budget / max(int(lengths @ counts), 1)
    carry = 0.0
    for index in np.flatnonzero(counts)[::-1]:
        length = int(lengths[index])
        count = int(counts[index])
        carry += sample_rate * count * length
        sample_counts[index] = n_sampled = max(
            0, min(round(carry / length), count, budget // length)
        )
        carry -= n_sampled * length
        budget -= n_sampled * length
    return sample_counts


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Find the counts closest to the budget, tracking the first item to reach each subset sum."""
    limit = budget + min(budget, int(lengths.max(initial=0)))
    items = [
        (index, size)
        for index in np.flatnonzero(counts)
        for size in _binary_split_sizes(min(counts[index], limit // lengths[index]))
    ]
    reachable = np.zeros(limit + 1, bool)
    reachable[0] = True
    reached_by = np.zeros(limit + 1, np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[budget]:
            break
        index, size = items[item_index]
        weight = size * lengths[index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], reached_by[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.argmin(np.abs(sums - budget))]
    sample_counts = np.zeros_like(counts)
    while total:
        index, size = items[reached_by[total]]
        sample_counts[index] += size
        total -= size * lengths[index]
    return sample_counts


def _binary_split_sizes(count: int) -> list[int]:
    """Split `count` into 1, 2, 4, ... and a remainder, whose subset sums cover 0 to `count`."""
    sizes = []
    while count:
        sizes.append(min(1 << len(sizes), count))
        count -= sizes[-1]
    return sizes
