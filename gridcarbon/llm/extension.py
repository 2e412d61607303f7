"""Seed-and-extend alignment: extend a shared seed into near-duplicate passages.

A query occurrence of a seed (`ours`) is aligned with its source occurrences (`theirs`) in earlier
documents. An alignment's surplus is its match reward minus its edit penalty, weighted so that it
is non-negative exactly when the similarity threshold is met. Three filters run before alignment:

1. Whole clusters of occurrences are pruned if they share too few words and bigrams with the query.
2. Counting every word that appears anywhere in the source's flank as a match gives a cheap upper
   bound on the surplus, which prunes most sources.
3. A longest common subsequence (LCS) bound prunes sources with too few words in the right order.

The LCS filter and the alignment iterate word by word, so they batch the tasks of many seeds.
"""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import cache
from math import ceil
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

HASH_BYTES = 4

# Size of the word bitmap for each flank of a source occurrence.
_MARKS = 2048
# Log2 of the size of each cluster's word and bigram bitmaps.
_CLUSTER_BITS = 14
# Batch sizes: (seed, source) pairs to buffer, and rows of words to compare at once.
_BATCH_PAIRS = 1024
_BATCH_ROWS = 192
_NEVER = -(1 << 60)


class Rule(NamedTuple):
    """Passage match thresholds and the search parameters derived from them.

    Every passage has `seed_words` consecutive matching words. A minimal passage (one containing no
    shorter passage) has fewer than `min_words` words on each side of some gap, so it spans at most
    `reach` words in both texts.
    """

    min_words: int
    gain: int
    cost: int
    seed_words: int
    reach: int

    @classmethod
    def of(cls, min_words: int, min_similarity: float) -> "Rule":
        threshold = Fraction(min_similarity).limit_denominator(10**6)
        if not 0 < threshold <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")
        reach = ceil(2 * min_words / threshold)
        min_matches = {
            size: ceil(threshold * size) for size in range(min_words, reach + 1)
        }
        seed_words = min(
            ceil(matches / (size - matches + 1))
            for size, matches in min_matches.items()
        )
        cost, denominator = threshold.as_integer_ratio()
        return cls(min_words, denominator - cost, cost, seed_words, reach)

    @property
    def min_equal(self) -> int:
        """Minimum number of matching words in a passage."""
        return self.min_words * self.cost // (self.cost + self.gain)

    @property
    def min_pairs(self) -> int:
        """Minimum number of shared bigrams in a passage, given that an edit breaks only one."""
        return self.min_words * (self.cost - self.gain) // (self.cost + self.gain) - 1


class SeedOccurrence(NamedTuple):
    """A seed at word offset `x`, with the hashes of up to `reach` words before `x` and from `x` on.

    `lead` is the number of hashes before `x`. It defaults to `min(x, reach)`.
    """

    doc_id: int
    x: int
    words: bytes
    lead: int | None = None


class OccurrenceCluster(NamedTuple):
    """Nearby occurrences of a seed, with the word hashes from offset `start` on.

    Each entry of `places` is (x, context start, context end, is_open, follows).
    """

    doc_id: int
    start: int
    words: bytes
    places: Sequence[Sequence[int]]

    def occurrence(self, x: int, start: int, end: int) -> SeedOccurrence:
        words = self.words[
            HASH_BYTES * (start - self.start) : HASH_BYTES * (end - self.start)
        ]
        return SeedOccurrence(self.doc_id, x, words, x - start)


class ExtensionTask(NamedTuple):
    """A seed and the source occurrences to align it with.

    Words are grouped by flank and ordered from the seed outwards. `limits` gives the maximum number
    of words of `ours` that a passage can include on each flank.
    """

    seed: SeedOccurrence
    ours: np.ndarray
    limits: np.ndarray
    holders: list[SeedOccurrence]
    theirs: np.ndarray


class Holders:
    """An index of the source occurrences of one seed, which must be added in document order."""

    def __init__(self, rule: Rule):
        self._rule = rule
        self._held, self._seen = [], set()
        self._nearest = bytearray(), bytearray()
        self._clusters = []
        self._cluster_numbers = array("q")
        self._cluster_pairs = _ClusterBitmapIndex(self._clusters, pair_hashes)
        self._cluster_words = _ClusterBitmapIndex(self._clusters, lambda hashes: hashes)
        self._laid_out, self._rows = [], {}
        self._words = np.zeros((0, 2, rule.reach), np.uint32)
        self._marks = np.zeros((0, 2, _MARKS), bool)

    def add(self, seed: SeedOccurrence) -> None:
        """Add an occurrence, unless an earlier one has identical context."""
        self.add_cluster(self._alone(seed, follows=False))

    def add_cluster(self, cluster: OccurrenceCluster) -> None:
        """Add every occurrence in a cluster, deduplicating as in `add`."""
        initial_count = len(self._held)
        for *span, _, _ in cluster.places:
            seed = cluster.occurrence(*span)
            if (seed.lead, seed.words) in self._seen:
                continue
            self._seen.add((seed.lead, seed.words))
            self._held.append(seed)
            self._cluster_numbers.append(len(self._clusters))
            for i, buffer in enumerate(self._nearest, seed.lead - 1):
                buffer += seed.words[HASH_BYTES * i : HASH_BYTES * (i + 1)] or bytes(
                    HASH_BYTES
                )
        if len(self._held) > initial_count:
            self._clusters.append(cluster.words)

    def passages(self, seed: SeedOccurrence, follows: bool) -> Iterator[list]:
        """Yield the earliest-starting and latest-ending passages through `seed`.

        Each row has both document ids, the bounds in both texts, the similarity, and the seed's
        offset in both texts. If the seed `follows` another seed that is also extended, sources that
        share both seeds are skipped, since the preceding seed covers them.
        """
        return extend_seeds(self.trials(self._alone(seed, follows)), self._rule)

    def trials(self, cluster: OccurrenceCluster) -> Iterator[ExtensionTask]:
        """Yield the extension tasks needed to find `passages` for a cluster's `is_open` occurrences."""
        n_sources = bisect_left(self._held, (cluster.doc_id,))
        spans_by_anchor = defaultdict(list)
        for x, start, end, is_open, follows in cluster.places:
            offset = HASH_BYTES * (x - cluster.start)
            if n_sources and is_open and offset < len(cluster.words):
                anchor = cluster.words[
                    offset - HASH_BYTES * follows : offset + HASH_BYTES
                ]
                spans_by_anchor[anchor].append((x, start, end))
        for anchor, spans in spans_by_anchor.items():
            if len(source_ids := self._candidates(cluster, anchor, n_sources)):
                rows = self._lay_out(source_ids.tolist())
                for batch in _split_into_batches(spans, ceil(_BATCH_PAIRS / len(rows))):
                    yield from self._trials_in(
                        [cluster.occurrence(*span) for span in batch], rows
                    )

    def _trials_in(
        self, seeds: list[SeedOccurrence], rows: np.ndarray
    ) -> Iterator[ExtensionTask]:
        ours, sizes = _extract_flanks(seeds, self._rule)
        before, after = (
            self._most_surplus(rows, side, ours[:, side], sizes[:, side])
            for side in (0, 1)
        )
        left_ends = _valid_passage_ends(before, after, self._rule)
        (pairs,) = left_ends.any(axis=1).nonzero()
        if not len(pairs):
            return
        ends = left_ends[pairs], _valid_passage_ends(
            after[pairs], before[pairs], self._rule
        )
        max_extents = np.stack(
            [mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1) for mask in ends], 1
        )
        seed_indices, group_starts = np.unique(pairs // len(rows), return_index=True)
        limits = np.maximum.reduceat(max_extents, group_starts)
        rows_by_seed = np.split(rows[pairs % len(rows)], group_starts[1:])
        for i, limit, seed_rows in zip(
            seed_indices.tolist(), limits, rows_by_seed, strict=True
        ):
            sources = [self._laid_out[row] for row in seed_rows.tolist()]
            yield ExtensionTask(
                seeds[i], ours[i], limit, sources, self._words[seed_rows]
            )

    def _candidates(
        self, cluster: OccurrenceCluster, anchor: bytes, n_sources: int
    ) -> np.ndarray:
        """Return the ids of the first `n_sources` sources that pass the cluster-level filters.

        `anchor` is the hash of the seed's first word, prefixed with that of the previous word if
        the seed follows another seed.
        """
        prev_words, first_words = (
            np.frombuffer(words, "<u4", n_sources) for words in self._nearest
        )
        *prefix, word = np.frombuffer(anchor, "<u4")
        is_new_match = first_words == word
        if prefix:
            is_new_match &= prev_words != prefix[0]
        (source_ids,) = is_new_match.nonzero()
        if not len(source_ids):
            return source_ids
        cluster_ids = np.frombuffer(self._cluster_numbers, np.int64)[source_ids]
        has_bigrams = (
            self._cluster_pairs.count(cluster.words, cluster_ids)
            >= self._rule.min_pairs
        )
        if not has_bigrams.any():
            return source_ids[:0]
        cluster_ids, inverse = np.unique_inverse(cluster_ids[has_bigrams])
        is_present = self._cluster_words.are_held(cluster.words, cluster_ids)
        seed_offsets = [
            x - cluster.start for x, _, _, is_open, _ in cluster.places if is_open
        ]
        is_candidate = _has_enough_matches(
            is_present, min(seed_offsets), max(seed_offsets), self._rule
        )
        for batch in _split_into_batches(np.flatnonzero(is_candidate)):
            theirs = [self._clusters[cluster_id] for cluster_id in cluster_ids[batch]]
            is_candidate[batch] = _passes_count_filter(
                cluster.words, theirs, self._rule
            )
        return source_ids[has_bigrams][is_candidate[inverse]]

    def _lay_out(self, source_ids: list[int]) -> np.ndarray:
        """Return the sources' flank and bitmap row indices. Rows are built lazily, as most need none."""
        for new_ids in _split_into_batches(
            [i for i in source_ids if i not in self._rows]
        ):
            start = len(self._rows)
            end = len(self._rows) + len(new_ids)
            if end > len(self._words):
                self._words = _grow_rows(self._words, 2 * end)
                self._marks = _grow_rows(self._marks, 2 * end)
            self._rows.update(zip(new_ids, range(start, end), strict=True))
            self._laid_out += [self._held[i] for i in new_ids]
            words, sizes = _extract_flanks(self._laid_out[start:], self._rule)
            buckets = (
                _MARKS * np.arange(2 * start, 2 * end).reshape(-1, 2, 1)
                + words % _MARKS
            )
            self._marks.put(
                buckets[np.arange(self._rule.reach) < sizes[:, :, None]], True
            )
            self._words[start:end] = words
        return np.array([self._rows[i] for i in source_ids])

    def _alone(self, seed: SeedOccurrence, follows: bool) -> OccurrenceCluster:
        start = seed.x - (
            min(seed.x, self._rule.reach) if seed.lead is None else seed.lead
        )
        entry = seed.x, start, start + len(seed.words) // HASH_BYTES, True, follows
        return OccurrenceCluster(seed.doc_id, start, seed.words, [entry])

    def _most_surplus(
        self, rows: np.ndarray, side: int, words: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return surplus upper bounds, with a row per (seed, source) pair and a column per length."""
        words = words[:, None, : sizes.max()]
        is_present = self._marks.take(
            ((2 * rows + side) * _MARKS)[:, None] + words % _MARKS
        )
        prefix_lengths = np.arange(words.shape[2] + 1)
        surplus = np.zeros((len(words), len(rows), len(prefix_lengths)), np.int64)
        is_present.cumsum(axis=2, out=surplus[:, :, 1:])
        surplus *= self._rule.gain + self._rule.cost
        surplus += np.where(
            prefix_lengths <= sizes[:, None, None],
            -self._rule.cost * prefix_lengths,
            _NEVER,
        )
        return surplus.reshape(-1, len(prefix_lengths))


class _ClusterBitmapIndex:
    """A hashed bitmap index over a growing list of clusters. Lookups may give false positives."""

    def __init__(
        self, clusters: list[bytes], item_hashes: Callable[[np.ndarray], np.ndarray]
    ):
        self._clusters = clusters
        self._item_hashes = item_hashes
        self._bits = np.zeros((1 << _CLUSTER_BITS, 1), np.uint8)
        self._n_marked = 0
        self._last = None, None

    def are_held(self, words: bytes, cluster_ids: np.ndarray) -> np.ndarray:
        """Return a membership mask by cluster and item of `words`. `cluster_ids` must be sorted."""
        return self._of_all(words, cluster_ids[-1]).view(bool).T[cluster_ids]

    def count(self, words: bytes, cluster_ids: np.ndarray) -> np.ndarray:
        """Count the items of `words` that each cluster may contain, as reported by `are_held`."""
        is_present = self._of_all(words, cluster_ids[-1])
        return np.add.reduce(
            is_present, axis=0, dtype=np.min_scalar_type(len(is_present))
        )[cluster_ids]

    def _of_all(self, words: bytes, max_cluster_id: int) -> np.ndarray:
        for cluster_words in self._clusters[self._n_marked : max_cluster_id + 1]:
            byte, bit = divmod(self._n_marked, 8)
            if byte == self._bits.shape[1]:
                self._bits = np.hstack([self._bits, np.zeros_like(self._bits)])
            self._bits[:, byte][self._places(cluster_words)] |= 128 >> bit
            self._n_marked += 1
        return np.unpackbits(
            self._bits[self._places(words), : max_cluster_id // 8 + 1], axis=1
        )

    def _places(self, words: bytes) -> np.ndarray:
        if words is not self._last[0]:
            self._last = words, _top_bits(
                self._item_hashes(np.frombuffer(words, "<u4"))
            )
        return self._last[1]


class _AlignmentScores(NamedTuple):
    """Best scores and aligned source lengths, indexed by source and query prefix length."""

    scores: np.ndarray
    lengths: np.ndarray


class _SeedFlanks:
    """Both flanks of each (seed, source) pair. Flanks with the same match mask are scored once."""

    def __init__(self, tasks: list[ExtensionTask], task_ids: np.ndarray, rule: Rule):
        self._rule = rule
        self._ours = np.stack([task.ours for task in tasks])[task_ids].reshape(
            -1, rule.reach
        )
        self._limits = np.stack([task.limits for task in tasks])[task_ids].ravel()
        self._theirs = np.concatenate([task.theirs for task in tasks]).reshape(
            -1, rule.reach
        )
        matches = [
            self._matches(batch)
            for batch in _split_into_batches(np.arange(len(self._limits)))
        ]
        first_indices, inverse = _unique_rows(np.concatenate(matches))
        self._alike = first_indices[inverse].reshape(-1, 2)

    def compare(self, score_fn: Callable, pairs: np.ndarray) -> list[np.ndarray]:
        """Apply `score_fn` to the left and right flanks, giving results by pair and prefix length."""
        flank_ids, inverse = np.unique_inverse(self._alike[pairs])
        prefix_lengths, results = np.arange(self._rule.reach + 1), None
        for rows in _split_into_batches(np.argsort(self._limits[flank_ids])):
            batch_ids = flank_ids[rows]
            limit = self._limits[batch_ids[-1]]
            batch_results = score_fn(
                self._ours[batch_ids, :limit], self._theirs[batch_ids], self._rule
            )
            if results is None:
                results = np.empty(
                    (len(batch_results), len(flank_ids), len(prefix_lengths)), np.int64
                )
            results[:, rows, : limit + 1] = batch_results
        np.copyto(results, _NEVER, where=prefix_lengths > self._limits[flank_ids, None])
        return [results[:, indices] for indices in inverse.T]

    def _matches(self, flank_ids: np.ndarray) -> np.ndarray:
        """Return a bitmask per flank of the matching word pairs within the alignment band."""
        reach = self._rule.reach
        diagonals = sliding_window_view(
            _pad_for_band(self._theirs[flank_ids], self._rule), reach, axis=1
        )
        is_equal = np.equal(diagonals, self._ours[flank_ids, None], order="C")
        is_equal &= np.arange(reach) < self._limits[flank_ids, None, None]
        return np.packbits(is_equal.reshape(len(flank_ids), -1), axis=1)


def extend_seeds(tasks: Iterable[ExtensionTask], rule: Rule) -> Iterator[list]:
    """Run extension tasks in batches, yielding passages in the format of `Holders.passages`."""
    batch, n_pairs = [], 0
    for task in tasks:
        batch.append(task)
        n_pairs += len(task.holders)
        if n_pairs >= _BATCH_PAIRS:
            yield from _extend_seed_batch(batch, rule)
            batch, n_pairs = [], 0
    if batch:
        yield from _extend_seed_batch(batch, rule)


def shared_bigrams_upper_bound(ours: np.ndarray, theirs: np.ndarray) -> int:
    """Return an upper bound on the number of bigrams in `ours` that also occur in `theirs`."""
    source_bigrams = set(pair_hashes(theirs).tolist())
    return sum(bigram in source_bigrams for bigram in pair_hashes(ours).tolist())


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """Combine adjacent word hashes into bigram hashes."""
    return hashes[:-1] * 0x9E3779B1 + hashes[1:]


def _extend_seed_batch(tasks: list[ExtensionTask], rule: Rule) -> Iterator[list]:
    sources = [source for task in tasks for source in task.holders]
    task_ids = np.repeat(np.arange(len(tasks)), [len(task.holders) for task in tasks])
    flanks = _SeedFlanks(tasks, task_ids, rule)
    (before,), (after,) = flanks.compare(_lcs_upper_bound, np.arange(len(task_ids)))
    (pairs,) = _valid_passage_ends(before, after, rule).any(axis=1).nonzero()
    if not len(pairs):
        return

    before, after = map(_AlignmentScores._make, flanks.compare(_extend, pairs))
    (valid_rows,) = (
        _valid_passage_ends(before.scores, after.scores, rule).any(axis=1).nonzero()
    )
    for rows in np.split(
        valid_rows, np.flatnonzero(np.diff(task_ids[pairs[valid_rows]])) + 1
    ):
        scores = _trim_weak_ends(before.scores[rows], after.scores[rows], rule)
        for i, n_left, n_right in _outermost_ends(*scores, rule):
            row = rows[i]
            seed, (source_doc_id, y, *_) = (
                tasks[task_ids[pairs[row]]].seed,
                sources[pairs[row]],
            )
            matches, edits = _decode_scores(
                before.scores[row, n_left] + after.scores[row, n_right], rule
            )
            source_span = (
                y - before.lengths[row, n_left],
                y + after.lengths[row, n_right],
            )
            bounds = map(int, [seed.x - n_left, seed.x + n_right, *source_span])
            yield [
                seed.doc_id,
                source_doc_id,
                *bounds,
                float(matches / (matches + edits)),
                seed.x,
                y,
            ]


def _extract_flanks(
    seeds: list[SeedOccurrence], rule: Rule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's left flank (reversed) and right flank (including the seed), with sizes."""
    flanks = np.zeros((len(seeds), 2, rule.reach), np.uint32)
    sizes = []
    for seed_flanks, seed in zip(flanks, seeds, strict=True):
        words = np.frombuffer(seed.words, "<u4")
        before = words[: seed.lead][::-1]
        after = words[seed.lead :]
        seed_flanks[0, : len(before)], seed_flanks[1, : len(after)] = before, after
        sizes.append((len(before), len(after)))
    return flanks, np.array(sizes)


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (32 - _CLUSTER_BITS)).astype(np.intp)


def _split_into_batches(rows: Sequence, size: int = _BATCH_ROWS) -> list:
    return [rows[i : i + size] for i in range(0, len(rows), size)]


def _unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse mapping."""
    first_indices = {}
    row_keys = np.ascontiguousarray(rows).view(f"V{rows[0].nbytes}").ravel().tolist()
    return np.unique_inverse(
        [first_indices.setdefault(key, i) for i, key in enumerate(row_keys)]
    )


def _passes_count_filter(ours: bytes, theirs: list[bytes], rule: Rule) -> np.ndarray:
    """Check whether each of `theirs` shares enough words and bigrams with `ours`, as multisets."""
    cluster_ids = np.repeat(
        np.arange(len(theirs)), [len(words) // HASH_BYTES for words in theirs]
    )
    words = np.frombuffer(ours, "<u4"), np.frombuffer(b"".join(theirs), "<u4")

    def count_shared(query: np.ndarray, source: np.ndarray) -> np.ndarray:
        items, counts = np.unique_counts(query)
        item_indices = items[:-1].searchsorted(source)
        cells = (cluster_ids[: len(source)] * len(items) + item_indices)[
            items[item_indices] == source
        ]
        source_counts = np.bincount(cells, minlength=len(theirs) * len(items)).reshape(
            len(theirs), -1
        )
        return np.minimum(source_counts, counts).sum(axis=1)

    is_candidate = count_shared(*words) >= rule.min_equal
    if rule.min_pairs > 0:
        is_candidate &= count_shared(*map(pair_hashes, words)) >= rule.min_pairs
    return is_candidate


def _has_enough_matches(
    is_present: np.ndarray, first: int, last: int, rule: Rule
) -> np.ndarray:
    """Check whether the shared words could form a passage overlapping query words `first` to `last`."""
    n_starts = is_present.shape[1] - rule.min_words + 1
    if n_starts < 1:
        return np.zeros(len(is_present), bool)
    # Deduplicate the masks: in repetitive text, most clusters contain the same query words.
    first_indices, inverse = _unique_rows(np.packbits(is_present, axis=1))
    is_present = is_present[first_indices]
    surplus = np.where(is_present, rule.gain, -rule.cost).cumsum(axis=1)
    positions = np.arange(is_present.shape[1])
    starts = np.where(is_present & (positions <= last), rule.gain - surplus, _NEVER)[
        :, :n_starts
    ]
    ends = np.where(is_present & (positions >= first), surplus, _NEVER)[:, -n_starts:]
    return (np.maximum.accumulate(starts, axis=1) + ends >= 0).any(axis=1)[inverse]


def _grow_rows(rows: np.ndarray, capacity: int) -> np.ndarray:
    resized = np.zeros((capacity, *rows.shape[1:]), rows.dtype)
    resized[: len(rows)] = rows
    return resized


def _band_radius(rule: Rule) -> int:
    """Return the maximum difference between the positions of two aligned words."""
    return rule.reach * rule.gain // (rule.gain + rule.cost)


def _pad_for_band(theirs: np.ndarray, rule: Rule) -> np.ndarray:
    return np.pad(theirs, [(0, 0), (_band_radius(rule),) * 2])


@cache
def _band_bitmasks(rule: Rule) -> np.ndarray:
    positions = np.arange(rule.reach)
    return _pack_bits(abs(positions[:, None] - positions) <= _band_radius(rule))


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit integers, leaving at least one padding bit."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    bits = np.zeros((*flags.shape[:-1], flags.shape[-1] // 64 + 1), "<u8")
    bits.view(np.uint8)[..., : packed.shape[-1]] = packed
    return bits


def _lcs_upper_bound(
    ours: np.ndarray, theirs: np.ndarray, rule: Rule
) -> tuple[np.ndarray]:
    """Return an upper bound on the surplus from `_extend`, using bit-parallel LCS.

    A single integer holds one bit per word of every source, cleared where that source's LCS grows.
    """
    ours = np.atleast_2d(ours).T
    matches = _pack_bits(np.equal(ours[:, :, None], theirs, order="C"))
    matches &= _band_bitmasks(rule)[: len(ours), None]
    initial_state = _pack_bits(np.ones(theirs.shape, bool)).tobytes()
    unmatched = full_mask = int.from_bytes(initial_state, "little")
    states, state = [], initial_state
    for match in np.frombuffer(matches.tobytes(), f"V{len(state)}").tolist():
        if matched := unmatched & int.from_bytes(match, "little"):
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
            state = unmatched.to_bytes(len(state), "little")
        states.append(state)
    n_unmatched = np.bitwise_count(np.frombuffer(b"".join(states), "<u8")).reshape(
        matches.shape
    )
    lcs_lengths = rule.reach - sum(n_unmatched.T.astype(np.int64))
    edits = np.arange(1, len(ours) + 1) - lcs_lengths
    surplus = np.zeros((len(theirs), len(ours) + 1), np.int64)
    surplus[:, 1:] = np.where(
        sum(matches.T > 0), rule.gain * lcs_lengths - rule.cost * edits, _NEVER
    )
    return (surplus,)


def _score_scale(rule: Rule) -> int:
    """Return the scale used to encode scores as `surplus * scale + matches`."""
    return 2 * rule.reach + 1


def _decode_scores(scores: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    surplus, matches = np.divmod(scores, _score_scale(rule))
    return matches, (rule.gain * matches - surplus) // rule.cost


def _extend(ours: np.ndarray, theirs: np.ndarray, rule: Rule) -> _AlignmentScores:
    """Find the best banded alignment ending in a match for each prefix of `ours` and row of `theirs`.

    `ours` is either a single row of words shared by all of `theirs`, or one row per source.
    """
    ours = np.atleast_2d(ours).T.copy()
    padded = _pad_for_band(theirs, rule).T.copy()
    radius = _band_radius(rule)
    width = 2 * _band_radius(rule) + 1
    # Scores are scaled by `width` here, so the remainder can encode the diagonal the best one ends on.
    gain = (rule.gain * _score_scale(rule) + 1) * width
    cost = rule.cost * _score_scale(rule) * width
    max_score = (gain + cost) * (rule.reach + width + 1)
    score_type = np.min_scalar_type(-2 * max_score).type
    diagonals = np.arange(-radius, radius + 1)[:, None]
    prefix_lengths = np.arange(1, len(ours) + 1)
    bias = (cost * (radius + 1 - diagonals) + radius - diagonals).astype(score_type)
    # The DP row stores scores plus `cost` per source word, so skipping a source word adds no penalty.
    dp_row = np.tile(
        np.where(diagonals < 0, -max_score, 0).astype(score_type), len(theirs)
    )
    match_scores = np.zeros((len(ours), len(theirs)), score_type)
    strides = [1 << power for power in range((width - 1).bit_length())]
    for i, words in enumerate(ours):
        is_equal = padded[i : i + width] == words
        gap_scores = dp_row[1:] - score_type(cost)
        dp_row += is_equal * score_type(gain + cost)
        ((dp_row + bias) * is_equal).max(axis=0, out=match_scores[i])
        np.maximum(dp_row[:-1], gap_scores, out=dp_row[:-1])
        for stride in strides:
            dp_row[stride:] = np.maximum(dp_row[stride:], dp_row[:-stride])
    end_scores, remainders = np.divmod(match_scores.T.astype(np.int64), width)
    scores, lengths = np.zeros((2, len(theirs), len(ours) + 1), np.int64)
    scores[:, 1:] = np.where(
        end_scores > 0,
        end_scores - cost // width * (radius + 1 + prefix_lengths),
        _NEVER,
    )
    lengths[:, 1:] = prefix_lengths + radius - remainders
    # Prune alignments that skip ahead to match the same words, as they inflate a short repeat's length.
    best = np.maximum.accumulate(scores, axis=1)
    scores[
        (scores < best) & (scores % _score_scale(rule) <= best % _score_scale(rule))
    ] = _NEVER
    return _AlignmentScores(scores, lengths)


def _valid_passage_ends(
    flank: np.ndarray, opposite: np.ndarray, rule: Rule
) -> np.ndarray:
    """Return a mask of the `flank` lengths that form a passage with some length of `opposite`."""
    suffix_max = np.maximum.accumulate(opposite[:, ::-1], axis=1)
    slack = opposite.shape[1] - 1 - rule.min_words + np.arange(flank.shape[1])
    return (flank + suffix_max.take(slack, axis=1, mode="clip") >= 0) & (slack >= 0)


def _trim_weak_ends(
    before: np.ndarray, after: np.ndarray, rule: Rule
) -> tuple[np.ndarray, np.ndarray]:
    """Mask out ends that add more edits than matches, if the source still has a passage without them.

    Otherwise a near-exact copy's surplus would extend the passage into unrelated surrounding text.
    """
    trimmed = []
    for scores in (before, after):
        net_matches = np.subtract(*_decode_scores(scores, rule))
        suffix_max = np.maximum.accumulate(net_matches[:, ::-1], axis=1)[:, ::-1]
        trimmed.append(np.where(suffix_max == suffix_max[:, :1], scores, _NEVER))
    has_passage = _valid_passage_ends(*trimmed, rule).any(axis=1, keepdims=True)
    return np.where(has_passage, trimmed[0], before), np.where(
        has_passage, trimmed[1], after
    )


def _furthest_end(ends: np.ndarray) -> int:
    return int(np.flatnonzero(ends.any(axis=0))[-1])


def _outermost_ends(
    before: np.ndarray, after: np.ndarray, rule: Rule
) -> set[tuple[int, int, int]]:
    """Return (first source row, left length, right length) for the furthest passage on each side."""
    extents = set()
    for flank, opposite in ((before, after), (after, before)):
        if (ends := _valid_passage_ends(flank, opposite, rule)).any():
            flank_end = _furthest_end(ends)
            is_similar = flank[:, [flank_end]] + opposite >= 0
            opposite_end = _furthest_end(is_similar)
            row = int(is_similar[:, opposite_end].argmax())
            extents.add(
                (row, flank_end, opposite_end)
                if flank is before
                else (row, opposite_end, flank_end)
            )
    return extents
