"""Vectorized prefilter that prunes clusters with too little overlap with others of the same seed.

A matching passage requires the two texts to share `min_pairs` word bigrams and `min_equal` words.
Few clusters with the same seed meet both thresholds, and only those need individual comparison.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gridcarbon.llm import arrays
from gridcarbon.llm.extension import HASH_BYTES, Rule, pair_hashes

# Sort key layout, high to low bits: seed's first row index, 32-bit word or bigram hash, row index.
_ROW_BITS = 12
_BLOCK_ROWS = 1 << _ROW_BITS
_HASH_MASK = (1 << 32) - 1
# End a block at the first seed boundary from this many rows on, so its arrays fit in the CPU cache.
_ENOUGH_ROWS = 512


def screen_candidates(
    batches: Iterable[pa.RecordBatch], rule: Rule
) -> Iterator[pa.RecordBatch]:
    """Yield clusters that may share a passage, clearing `is_open` and `is_holder` where ruled out.

    Input must be sorted by `seed`, `part` and `doc_id`, and that order is preserved. Seeds too
    large for one block pass through unfiltered.
    """
    for rows, is_complete in _rebatch_by_seed(batches):
        for hash_fn, min_overlap in (
            (pair_hashes, rule.min_pairs),
            (np.asarray, rule.min_equal),
        ):
            if is_complete and min_overlap > 0 and len(rows):
                rows = _filter_candidate_rows(rows, hash_fn, min_overlap)
        yield rows


def _rebatch_by_seed(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield (block, is_complete) pairs, where the flag is False for chunks of an oversized seed."""
    pending, is_complete = [], True
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        while len(rows) > _BLOCK_ROWS:
            n_rows, at_boundary = _block_end(rows, is_complete)
            yield rows[:n_rows], is_complete and at_boundary
            rows, is_complete = rows[n_rows:], at_boundary
        pending = [rows]
    for rows in pending:
        while len(rows):
            n_rows, _ = _block_end(rows, is_complete)
            yield rows[:n_rows], is_complete
            rows, is_complete = rows[n_rows:], True


def _block_end(rows: pa.RecordBatch, starts_at_boundary: bool) -> tuple[int, bool]:
    """Return the next block's row count and whether a new seed starts immediately after it."""
    ends = _group_start_indices(rows[: _BLOCK_ROWS + 1])[1:]
    if not len(ends):
        return min(len(rows), _BLOCK_ROWS), False
    return (
        int(ends[ends[:-1].searchsorted(_ENOUGH_ROWS if starts_at_boundary else 0)]),
        True,
    )


def _group_start_indices(rows: pa.RecordBatch) -> np.ndarray:
    seeds = rows["seed"].to_numpy()
    parts = rows["part"].to_numpy()
    return np.flatnonzero(
        np.append(True, (seeds[1:] != seeds[:-1]) | (parts[1:] != parts[:-1]))
    )


def _filter_candidate_rows(
    rows: pa.RecordBatch, hash_fn: Callable, least: int
) -> pa.RecordBatch:
    doc_ids, is_open, is_holder = (
        rows[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "is_open", "is_holder")
    )
    group_starts = _group_start_indices(rows)
    group_starts = np.repeat(group_starts, np.diff(group_starts, append=len(rows)))
    keep_open, keep_holder = np.zeros((2, len(rows)), bool)
    item_rows, item_ids = _shared_items(rows["words"], hash_fn, group_starts)
    for left, right in _find_candidate_pairs(item_rows, item_ids, group_starts, least):
        is_eligible = (
            is_open[left] & is_holder[right] & (doc_ids[right] < doc_ids[left])
        )
        keep_open[left[is_eligible]] = keep_holder[right[is_eligible]] = True
    for name, flags in (("is_open", keep_open), ("is_holder", keep_holder)):
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(flags))
    return rows.filter(keep_open | keep_holder)


def _shared_items(
    words: pa.Array, hash_fn: Callable, group_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row indices, item ids) for words or bigrams that rows of the same seed may share.

    Each repeat within a row gets its own id, so overlap is counted as a multiset intersection.
    Hash collisions and bigrams that span row boundaries can only overestimate the overlap.
    """
    data, offsets = arrays.flatten_texts(words)
    hashes = hash_fn(data.view("<u4"))
    row_keys = group_starts << (32 + _ROW_BITS) | np.arange(len(group_starts))
    keys = np.repeat(row_keys, np.diff(offsets) // HASH_BYTES)[: len(hashes)]
    keys |= np.left_shift(hashes, _ROW_BITS, dtype=np.int64)
    keys = _find_duplicate_keys(keys)
    repeats = np.flatnonzero(keys[1:] == keys[:-1]) + 1
    ranks = repeats - keys.searchsorted(keys[repeats])
    keys[repeats] ^= (ranks * 0x9E3779B1 & _HASH_MASK) << _ROW_BITS
    keys = _find_duplicate_keys(keys)
    return keys & ((1 << _ROW_BITS) - 1), np.cumsum(
        np.diff(keys >> _ROW_BITS, prepend=0) != 0
    )


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Sort `keys` in place and return those that have a duplicate, ignoring the row index bits."""
    keys.sort()
    matches_prev = np.zeros(len(keys) + 1, bool)
    matches_prev[1:-1] = keys[1:] ^ keys[:-1] < 1 << _ROW_BITS
    return keys.compress(matches_prev[:-1] | matches_prev[1:])


def _find_candidate_pairs(
    item_rows: np.ndarray, item_ids: np.ndarray, group_starts: np.ndarray, least: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) row indices for pairs that share `least` or more items.

    All such pairs with right < left are included, along with some others. Each iteration assigns
    one bit to each of the next 64 rows of every seed, then counts those bits for these and all
    later rows. Several counters are packed into each 64-bit sum (SWAR).
    """
    counts = np.bincount(item_rows, minlength=len(group_starts))
    candidates = np.flatnonzero(counts >= least)
    if not len(candidates):
        return
    ranks = np.arange(len(candidates)) - candidates.searchsorted(
        group_starts[candidates]
    )
    order = np.argsort(ranks, kind="stable")
    rows, ranks = candidates[order], ranks[order]
    row_positions = np.full(len(group_starts), -1)
    row_positions[rows] = np.arange(len(rows))
    keys = row_positions[item_rows] << 32 | item_ids
    masks = np.zeros(item_ids[-1] + 1, np.uint64)
    item_ids = np.sort(keys[keys >= 0]) & _HASH_MASK
    offsets = arrays.lengths_to_offsets(counts[rows])

    counter_dtype = np.min_scalar_type(counts.max())
    counter_bits = 8 * counter_dtype.itemsize
    n_counters = 8 // counter_dtype.itemsize
    (low_bit_mask,) = np.ones(n_counters, counter_dtype).view(np.uint64)
    row_bits = 1 << (
        ranks % n_counters * counter_bits + ranks % 64 // n_counters
    ).astype(np.uint64)
    for low, high in pairwise(ranks.searchsorted(np.arange(0, ranks[-1] + 65, 64))):
        chunk_items = item_ids[offsets[low] : offsets[high]]
        np.bitwise_or.at(
            masks, chunk_items, np.repeat(row_bits[low:high], counts[rows[low:high]])
        )
        item_masks, starts = (
            masks[item_ids[offsets[low] :]],
            offsets[low:-1] - offsets[low],
        )
        masks[chunk_items] = 0
        sums = [
            np.add.reduceat(item_masks >> shift & low_bit_mask, starts)
            for shift in range(counter_bits)
        ]
        left, columns = np.nonzero(np.stack(sums, axis=1).view(counter_dtype) >= least)
        left += low
        yield rows[left], candidates[order[left] - ranks[left] + ranks[low] + columns]
