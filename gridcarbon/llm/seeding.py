"""Select the seed n-grams for the passage search within one block of documents.

Each stage prunes only n-grams that provably cannot lead to a matching passage.
"""

from collections.abc import Callable, Iterator, Sequence
from struct import Struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gridcarbon.llm import arrays, chaining
from gridcarbon.llm.extension import HASH_BYTES, Rule
from gridcarbon.llm.pooling import KeyGroups, BlockQuery

PAIR_AND_BOUNDS = "doc_id long, source_doc_id long, start long, end long, source_start long, source_end long"
PLACE = Struct("<5i")
# Align a chain only if it spans this fraction of `min_words`; otherwise its seeds stay uncovered.
_MIN_CHAIN_SHARE = 0.3
# Chunk size for per-word operations, small enough for their arrays to stay in the CPU cache.
_PIECE_WORDS = 1 << 15
# Up to this many anchors, merging them is slower than chaining them directly.
_FEW_ANCHORS = 24
_BASE = 0x9E3779B97F4A7C15
_NO_ID = np.iinfo(np.int64).min


class SeedShape(NamedTuple):
    """Seeds of `words` words, with at least one sampled per `spacing` consecutive positions.

    Two texts with `words + spacing - 1` consecutive matching words always share a seed.
    """

    words: int
    spacing: int


class DocumentBlock:
    """The flattened word hashes of a block of documents, which must be sorted by `doc_id`."""

    def __init__(self, docs: pa.Table):
        self.texts = docs
        data, offsets = arrays.flatten_texts(self.texts["words"].combine_chunks())
        self.hashes = data.view("<u4")
        self.first_words = offsets // HASH_BYTES
        self.lengths = np.diff(self.first_words)

    def by_word(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def by_place(self, doc_values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Like `by_word`, but only for the word positions in `places`, which must be sorted."""
        return np.repeat(doc_values, np.diff(places.searchsorted(self.first_words)))

    def doc_ids(self, places: np.ndarray) -> np.ndarray:
        return self.by_place(self.texts["doc_id"].to_numpy(), places)

    def xs(self, places: np.ndarray) -> np.ndarray:
        return places - self.by_place(self.first_words[:-1], places)

    def starts_a_run(self, words: int) -> np.ndarray:
        """Return a mask of the positions where an n-gram of `words` words fits in the document."""
        n_starts = np.maximum(self.lengths - words + 1, 0)
        counts = np.stack([n_starts, self.lengths - n_starts], axis=1).ravel()
        return np.repeat(np.tile([True, False], len(n_starts)), counts)

    def in_pieces(self, func: Callable, *args) -> list[np.ndarray]:
        """Compute `func(self, *args)` in chunks. Its first column must be word positions."""
        results = []
        for chunk in list(arrays.slices_by_weight(self.lengths, _PIECE_WORDS)) or [
            slice(0, 0)
        ]:
            positions, *columns = func(DocumentBlock(self.texts[chunk]), *args)
            results.append([positions + self.first_words[chunk.start], *columns])
        return [np.concatenate(parts) for parts in zip(*results, strict=True)]

    def with_only(
        self, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Return (doc_id, words), zeroing all words outside the given spans of `doc_indices`."""
        depths = np.zeros(len(self.hashes) + 1, np.int64)
        offsets = self.first_words[doc_indices]
        np.add.at(depths, offsets + starts, 1)
        np.add.at(depths, offsets + np.minimum(ends, self.lengths[doc_indices]), -1)
        hashes = self.hashes * (depths.cumsum(out=depths)[:-1] > 0)
        words = arrays.binary_array(hashes, HASH_BYTES * self.first_words)
        return self.texts.select(["doc_id"]).append_column("words", words)

    def is_shared(self) -> np.ndarray:
        return arrays.flatten_texts(self.texts["shared"].combine_chunks())[0].view(bool)


class SharedNgramsQuery(BlockQuery):
    """Flag the short n-grams that also occur in another document, and drop documents with none.

    Hashes are truncated for comparison, which allows a few false positives but no false negatives.
    """

    FACTS, ANSWERS = ("<u4", "?"), ("?",)
    FIELDS = "doc_id long, words binary, shared binary"

    def __init__(self, docs: pa.Table, rule: Rule):
        self._block = DocumentBlock(docs.sort_by("doc_id"))
        self._places, hashes = self._block.in_pieces(_short_ngrams, rule)
        self.seeds = KeyGroups(hashes)

    def facts(self) -> list[np.ndarray]:
        return [self.seeds.keys, self.seeds.varies(self._block.doc_ids(self._places))]

    @staticmethod
    def answers(seeds: np.ndarray, is_shared_in_block: np.ndarray) -> list[np.ndarray]:
        groups = KeyGroups(seeds)
        return [is_shared_in_block | groups.spread(groups.counts > 1)]

    def result(self, is_shared: np.ndarray) -> list:
        block = self._block
        positions = self._places[is_shared]
        flags = np.zeros(len(block.hashes), np.uint8)
        flags[positions] = 1
        docs = block.texts.select(["doc_id", "words"])
        docs = docs.append_column(
            "shared", arrays.binary_array(flags, block.first_words)
        )
        return docs.filter(
            np.diff(np.searchsorted(positions, block.first_words)) > 0
        ).columns


class FirstOccurrenceChainsQuery(BlockQuery):
    """Chain the seeds whose first occurrences are in the same earlier document."""

    FACTS, ANSWERS = ("<u8", "<i8", "<i4"), ("<i8", "<i4")
    FIELDS = f"{PAIR_AND_BOUNDS}, chain array<array<int>>"

    def __init__(self, docs: pa.Table, rule: Rule, shapes: Sequence[SeedShape]):
        block = DocumentBlock(docs.sort_by("doc_id"))
        self._min_words = rule.min_words
        seeds_by_shape = (
            block.in_pieces(_select_seeds, shape, rule) for shape in shapes
        )
        positions, hashes = zip(*seeds_by_shape, strict=True)
        self._lengths = np.repeat(
            [shape.words for shape in shapes], list(map(len, positions))
        )
        self._doc_ids = np.concatenate(list(map(block.doc_ids, positions)))
        self._xs = np.concatenate(list(map(block.xs, positions)))
        self.seeds = KeyGroups(np.concatenate(hashes))

    def facts(self) -> list[np.ndarray]:
        first_indices = self.seeds.reduce(np.minimum, np.arange(len(self._xs)))
        return [self.seeds.keys, self._doc_ids[first_indices], self._xs[first_indices]]

    @staticmethod
    def answers(
        seeds: np.ndarray, doc_ids: np.ndarray, xs: np.ndarray
    ) -> list[np.ndarray]:
        groups = KeyGroups(seeds)
        source_ids = groups.spread(groups.reduce(np.minimum, doc_ids))
        return [
            source_ids,
            groups.spread(groups.reduce(np.maximum, xs * (doc_ids == source_ids))),
        ]

    def result(self, source_ids: np.ndarray, ys: np.ndarray) -> list:
        matches = np.flatnonzero(source_ids < self._doc_ids)
        matches = matches[np.lexsort((source_ids[matches], self._doc_ids[matches]))]
        pairs = np.stack([self._doc_ids[matches], source_ids[matches]], axis=1)
        anchors = np.stack(
            [self._xs[matches], ys[matches], self._lengths[matches]], axis=1
        )
        pair_starts = np.flatnonzero(np.diff(pairs, axis=0, prepend=0).any(axis=1))
        pair_ends = np.append(pair_starts[1:], len(pairs))
        spans = _longest_spans(
            anchors, pair_starts, max(self._min_words, chaining.MERGE_GAP)
        )
        chains = []
        for pair_index in np.flatnonzero(spans >= _MIN_CHAIN_SHARE * self._min_words):
            start = pair_starts[pair_index]
            end = pair_ends[pair_index]
            chains += pair_chains(
                pairs[start].tolist(), anchors[start:end], self._min_words
            )
        return list(zip(*chains, strict=True))


class UncoveredSeedsQuery(BlockQuery):
    """Find uncovered short n-grams that occur in an earlier document, and the documents with them.

    An n-gram is uncovered if it lies outside the passages found so far, which are the input rows
    with null `words`. Each document gets its seed `clusters`, whose `start` and `end` bound any
    passage through them. Words outside those bounds are zeroed.
    """

    FACTS, ANSWERS = ("<u8", "<i8", "<i8", "<u4", "<u4", "?"), ("<i8", "<i8")
    FIELDS = (
        "doc_id long, words binary, clusters array<struct<seed long, last_open long,"
        " n_holders long, x int, start int, end int, is_open boolean, places binary>>"
    )

    def __init__(self, rows: pa.Table, rule: Rule):
        block = DocumentBlock(rows.filter(rows["words"].is_valid()).sort_by("doc_id"))
        uncovered = _uncovered_mask(block, rows.filter(rows["words"].is_null()), rule)
        positions, self._hashes, self._starts, self._ends = block.in_pieces(
            _dense_seeds, rule
        )
        self._block, self._places = block, positions
        self._doc_ids = block.doc_ids(positions)
        self._xs = block.xs(positions)
        self._is_open, self._follows = uncovered[positions], uncovered[
            positions - 1
        ] & (self._xs > 0)
        self._previous = block.hashes[positions - 1] * (self._xs > 0)
        self.seeds = KeyGroups(self._hashes)
        self._reach = rule.reach

    def facts(self) -> list[np.ndarray]:
        groups = self.seeds
        min_doc_ids = groups.reduce(np.minimum, self._doc_ids)
        max_uncovered_ids = groups.reduce(
            np.maximum, np.where(self._is_open, self._doc_ids, _NO_ID)
        )
        match_starts = _find_match_starts(
            groups, self._previous, self._is_open & ~self._follows
        )
        return [
            groups.keys,
            min_doc_ids,
            max_uncovered_ids,
            groups.counts,
            *match_starts,
        ]

    @staticmethod
    def answers(*facts: np.ndarray) -> list[np.ndarray]:
        seeds, min_doc_ids, max_uncovered_ids, counts, *match_starts = facts
        groups = KeyGroups(seeds)
        max_uncovered_ids = groups.reduce(np.maximum, max_uncovered_ids)
        counts = groups.reduce(np.add, counts)
        _, is_candidate = _find_match_starts(groups, *match_starts)
        is_candidate &= groups.reduce(np.minimum, min_doc_ids) < max_uncovered_ids
        return [
            groups.spread(max_uncovered_ids * is_candidate),
            groups.spread(counts * is_candidate),
        ]

    def result(self, max_uncovered_ids: np.ndarray, n_holders: np.ndarray) -> list:
        selected = np.flatnonzero(
            (n_holders > 0) & (self._is_open | (self._doc_ids < max_uncovered_ids))
        )
        block = self._block
        doc_indices = (
            np.searchsorted(block.first_words, self._places[selected], "right") - 1
        )
        selected = selected[np.lexsort((self._hashes[selected], doc_indices))]
        seeds = self._hashes[selected].view(np.int64)
        xs = self._xs[selected]
        cluster_starts = np.flatnonzero(
            np.diff([seeds, doc_indices, xs // self._reach], prepend=-1).any(axis=0)
        )
        occurrences = self._xs, self._starts, self._ends, self._is_open, self._follows
        occurrences = np.stack(
            [column[selected] for column in occurrences], axis=1
        ).astype("<i4")
        clusters = {
            "seed": seeds[cluster_starts],
            "last_open": max_uncovered_ids[selected[cluster_starts]],
            "n_holders": n_holders[selected[cluster_starts]],
            "x": xs[cluster_starts],
            "start": np.minimum.reduceat(self._starts[selected], cluster_starts),
            "end": np.maximum.reduceat(self._ends[selected], cluster_starts),
            "is_open": np.logical_or.reduceat(self._is_open[selected], cluster_starts),
            "places": arrays.binary_array(
                occurrences.ravel(), PLACE.size * np.append(cluster_starts, len(xs))
            ),
        }
        docs = block.with_only(
            doc_indices[cluster_starts], clusters["start"], clusters["end"]
        )
        offsets = (
            doc_indices[cluster_starts]
            .searchsorted(np.arange(len(docs) + 1))
            .astype(np.int32)
        )
        structs = pa.StructArray.from_arrays(list(clusters.values()), list(clusters))
        docs = docs.append_column(
            "clusters", pa.ListArray.from_arrays(offsets, structs)
        )
        return docs.filter(np.diff(offsets) > 0).columns


def pair_chains(
    pair: Sequence[int], anchors: np.ndarray, min_words: int
) -> Iterator[list]:
    """Yield a document pair's candidate chains and the ranges to fetch, padded by `min_words`."""
    min_span = _MIN_CHAIN_SHARE * min_words
    seeds = _merge_adjacent_anchors(anchors) if len(anchors) > _FEW_ANCHORS else anchors
    for chain in chaining.build_chains(seeds.tolist(), max_gap=min_words):
        first, last = chain[0], chain[-1]
        if last.x_end - first.x >= min_span:
            x, y = max(first.x - min_words, 0), max(first.y - min_words, 0)
            bounds = [x, last.x_end + min_words, y, last.y_end + min_words]
            yield [
                *pair,
                *bounds,
                [[anchor.x - x, anchor.y - y, anchor.length] for anchor in chain],
            ]


def _longest_spans(
    anchors: np.ndarray, group_starts: np.ndarray, max_gap: int
) -> np.ndarray:
    """Return each anchor group's longest span, in words, that has no gap larger than `max_gap`."""
    xs, _, lengths = anchors.T
    starts = xs + (
        np.repeat(group_starts, np.diff(group_starts, append=len(anchors))) << 32
    )
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    starts[1:] *= starts[1:] > ends[:-1] + max_gap
    return np.maximum.reduceat(ends - np.maximum.accumulate(starts), group_starts)


def _merge_adjacent_anchors(anchors: np.ndarray) -> np.ndarray:
    """Merge anchors at consecutive positions in both documents, unless the text is periodic."""
    xs, ys, lengths = anchors.T
    breaks = np.flatnonzero((np.diff(anchors, axis=0) != (1, 1, 0)).any(axis=1))
    firsts = np.append(0, breaks + 1)
    lasts = np.append(breaks, len(anchors) - 1)
    merged = np.stack(
        [xs[firsts], ys[firsts], lengths[firsts] + lasts - firsts], axis=1
    )
    return anchors if _is_periodic(anchors) or _is_periodic(merged) else merged


def _is_periodic(anchors: np.ndarray) -> bool:
    """Return whether any anchor is covered by its own repeats, so that chaining would drop it."""
    if len(anchors) < 3:
        return False
    xs, ys, lengths = anchors[np.lexsort(anchors.T)].T
    return bool(((ys[2:] == ys[:-2]) & (xs[2:] <= xs[:-2] + lengths[:-2])).any())


def _short_ngrams(block: DocumentBlock, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all short n-grams (`rule.seed_words` words each)."""
    positions = np.flatnonzero(block.starts_a_run(rule.seed_words))
    return positions, _ngram_hashes(block.hashes, rule.seed_words)[positions]


def _select_seeds(
    block: DocumentBlock, shape: SeedShape, rule: Rule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the `shape` seeds whose short n-grams are all shared."""
    hashes = _ngram_hashes(block.hashes, shape.words)
    is_valid_window = block.starts_a_run(shape.spacing + shape.words - 1)
    positions = np.flatnonzero(_minimizer_mask(hashes, is_valid_window, shape))
    n_short = max(shape.words - rule.seed_words + 1, 0)
    cum_shared = arrays.lengths_to_offsets(block.is_shared())
    positions = positions[
        cum_shared[positions + n_short] - cum_shared[positions] == n_short
    ]
    return positions, hashes[positions]


def _uncovered_mask(block: DocumentBlock, passages: pa.Table, rule: Rule) -> np.ndarray:
    """Return a mask of short n-grams not yet in a passage, in documents long enough for one."""
    uncovered = block.by_word(block.lengths >= rule.min_words)
    masks = np.split(uncovered, block.first_words[1:-1])
    doc_ids = block.texts["doc_id"].to_numpy()
    columns = passages.select(["doc_id", "start", "end"]).to_pydict().values()
    for doc_id, start, end in zip(*columns, strict=True):
        for mask in masks[
            doc_ids.searchsorted(doc_id) : doc_ids.searchsorted(doc_id, "right")
        ]:
            mask[start : end - rule.seed_words + 1] = False
    return uncovered


def _dense_seeds(block: DocumentBlock, rule: Rule) -> tuple[np.ndarray, ...]:
    """Find the shared n-grams in regions dense enough to contain a passage.

    Returns their positions, their hashes, and the start and end bounds of a passage through each.

    An edit breaks fewer than `seed_words` of the n-grams that start at matching words, so a minimum
    fraction of a passage's n-grams is shared in both documents: 7 of the 47 in 50 words at 80%
    similarity.
    """
    overlap = rule.seed_words - 1
    hit_score = rule.gain + rule.cost
    penalty = rule.cost - overlap * rule.gain
    # A source can be shorter than `min_words`, so spans may extend into padding after a document.
    padded_offsets = arrays.lengths_to_offsets(block.lengths + rule.min_words)
    positions = np.flatnonzero(block.is_shared())
    padded_pos = block.by_place(padded_offsets[:-1], positions) + block.xs(positions)
    scores = np.full(padded_offsets[-1], -penalty)
    scores[padded_pos] += hit_score
    scores[padded_offsets[1:] - 1] = -hit_score * (
        block.lengths + np.roll(block.lengths, -1) + overlap + 1
    )

    cum_scores = arrays.lengths_to_offsets(scores)
    suffix_max = np.maximum.accumulate(cum_scores[::-1])[::-1]
    thresholds = cum_scores - overlap * (hit_score - penalty)
    n_ngrams = rule.min_words - overlap
    starts = np.flatnonzero(suffix_max[n_ngrams:] >= thresholds[:-n_ngrams])
    ends = np.maximum.accumulate(
        np.searchsorted(-suffix_max, -thresholds[starts], "right") - 1
    )
    first_span = ends.searchsorted(padded_pos, "right")
    last_span = starts.searchsorted(padded_pos, "right") - 1
    is_dense = first_span <= last_span
    positions = positions[is_dense]
    padded_pos = padded_pos[is_dense]
    left_extent = np.clip(padded_pos - starts[first_span[is_dense]], 1, rule.reach)
    right_extent = np.minimum(
        ends[last_span[is_dense]] + overlap - padded_pos, rule.reach
    )
    xs = block.xs(positions)
    hashes = _ngram_hashes(block.hashes, rule.seed_words)[positions]
    return positions, hashes, np.maximum(xs - left_extent, 0), xs + right_extent


def _find_match_starts(
    groups: KeyGroups, prev_hashes: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's minimum preceding word hash, and whether a match can start at the seed.

    A match can start there if the seed one word earlier does not account for every occurrence.
    """
    min_prev = groups.reduce(np.minimum, prev_hashes)
    max_prev = groups.reduce(np.maximum, prev_hashes)
    return min_prev, (min_prev < max_prev) | groups.reduce(np.logical_or, is_start)


def _ngram_hashes(word_hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash every n-gram of `words` words with a polynomial rolling hash modulo 2**64."""
    hashes = _rolling_polynomial_sums(word_hashes.astype(np.uint64), words)
    hashes ^= hashes >> 31
    hashes *= np.uint64(_BASE)
    return hashes


def _rolling_polynomial_sums(terms: np.ndarray, window_size: int) -> np.ndarray:
    """Sum each sliding window of terms, weighted by increasing powers of `_BASE`."""
    if window_size == 1:
        return terms
    prefix_size = window_size - 1 if window_size % 2 else window_size // 2
    prefix_sums = _rolling_polynomial_sums(terms, prefix_size)
    sums = (terms if window_size % 2 else prefix_sums)[prefix_size:] * np.uint64(
        pow(_BASE, prefix_size, 1 << 64)
    )
    sums += prefix_sums[: len(sums)]
    return sums


def _minimizer_mask(
    hashes: np.ndarray, is_valid_window: np.ndarray, shape: SeedShape
) -> np.ndarray:
    """Return a mask of hashes that are the minimum of a `spacing`-wide window in one document."""
    n_windows = max(len(hashes) - shape.spacing + 1, 0)
    minima = hashes[:n_windows].copy()
    for shift in range(1, shape.spacing):
        np.minimum(minima, hashes[shift : shift + n_windows], out=minima)
    is_valid_window = is_valid_window[:n_windows]
    mask = np.zeros(len(hashes), bool)
    for shift in range(shape.spacing):
        mask[shift : shift + n_windows] |= is_valid_window & (
            hashes[shift : shift + n_windows] == minima
        )
    return mask
