"""Chain the seed matches between two texts and extend them into aligned passages.

Positions are word offsets: `x` in the later text (the query) and `y` in its source.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

# Gap penalty for each word that a chain skips in either text. A matched word scores 1.
GAP_COST = 0.05
# Seeds on the same diagonal at most this many words apart are merged into one anchor.
MERGE_GAP = 8
# X-drop extension past a chain's ends: the penalty per edit, and the drop below the best score
# at which extension stops.
_EDIT_PENALTY = 2
_X_DROP_THRESHOLD = 10


class AlignedRun(NamedTuple):
    """An ungapped alignment of `length` words, starting at `x` in the query and `y` in the source."""

    x: int
    y: int
    length: int

    @property
    def x_end(self) -> int:
        return self.x + self.length

    @property
    def y_end(self) -> int:
        return self.y + self.length


class PrefixMaxTree:
    """A Fenwick tree with increase-only point updates and prefix-maximum queries."""

    def __init__(self, size: int, least: tuple):
        self._tree = [least] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        index += 1
        while index < len(self._tree):
            self._tree[index] = max(self._tree[index], value)
            index += index & -index

    def best_before(self, index: int) -> tuple:
        best = self._tree[0]
        while index:
            best = max(best, self._tree[index])
            index -= index & -index
        return best


def compute_chain_scores(anchors: Sequence[AlignedRun]) -> list[tuple[float, int]]:
    """Return the score and predecessor index of the best chain ending at each anchor.

    Anchors must be sorted by `x`. The gap cost separates into one term per endpoint, so the tree
    stores each score with its own term added, and the best predecessor is a prefix maximum over
    `y`. The first anchor of a chain has predecessor -1.
    """
    y_ends = sorted({anchor.y_end for anchor in anchors})
    tree = PrefixMaxTree(len(y_ends), (-np.inf, -1))
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].x_end)
    scores = []
    for anchor in anchors:
        while pending and (candidate := anchors[pending[-1]]).x_end <= anchor.x:
            adjusted_score = scores[pending[-1]][0] + GAP_COST * (
                candidate.x_end + candidate.y_end
            )
            tree.offer(
                bisect_left(y_ends, candidate.y_end), (adjusted_score, pending.pop())
            )
        adjusted_score, predecessor = tree.best_before(bisect_right(y_ends, anchor.y))
        gain = adjusted_score - GAP_COST * (anchor.x + anchor.y)
        scores.append(
            (anchor.length + gain, predecessor) if gain > 0 else (anchor.length, -1)
        )
    return scores


def build_chains(
    seeds: Iterable[AlignedRun], max_gap: int
) -> Iterator[list[AlignedRun]]:
    """Group seeds into collinear chains with gaps of at most `max_gap` words, best score first."""
    anchors = _merge_on_diagonals(_prune_periodic_seeds(seeds))
    if len(anchors) == 1:
        yield anchors
        return
    scores = compute_chain_scores(anchors)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index][0]):
        chain = []
        while index in unused and not (
            chain and _edits_between(anchors[index], chain[-1]) > max_gap
        ):
            unused.remove(index)
            chain.append(anchors[index])
            index = scores[index][1]
        if chain:
            yield chain[::-1]


def align(
    query: np.ndarray, source: np.ndarray, chain: Sequence[AlignedRun]
) -> list[AlignedRun]:
    """Return a chain's exact-match runs, aligning its gaps and extending both ends with X-drop."""
    first, last = chain[0], chain[-1]
    if last.x_end > len(query) or last.y_end > len(source):
        return []
    left_extension = _wavefront_align(
        query[: first.x][::-1], source[: first.y][::-1], to_end=False
    )
    runs = [
        AlignedRun(first.x - run.x_end, first.y - run.y_end, run.length)
        for run in left_extension[::-1]
    ]
    for anchor, next_anchor in zip(
        chain, [*chain[1:], AlignedRun(len(query), len(source), 0)], strict=True
    ):
        runs += _split_into_exact_matches(query, source, anchor)
        gap = query[anchor.x_end : next_anchor.x], source[anchor.y_end : next_anchor.y]
        gap_runs = _wavefront_align(*gap, to_end=anchor is not last)
        runs += [
            AlignedRun(anchor.x_end + x, anchor.y_end + y, length)
            for x, y, length in gap_runs
        ]
    return runs


def find_similar_segments(
    runs: Sequence[AlignedRun], min_words: int, min_similarity: float
) -> Iterator[tuple[AlignedRun, AlignedRun, float]]:
    """Yield the longest alignment segments that meet `min_words` and `min_similarity`, left to right.

    Each result is (first run, last run, similarity), where similarity is matches / (matches + edits).
    """
    if not runs:
        return
    lengths = np.array([run.length for run in runs])
    cum_matches = np.cumsum(lengths)
    cum_edits = np.cumsum([0, *map(_edits_between, runs, runs[1:])])
    cum_scores = (1 - min_similarity) * cum_matches - min_similarity * cum_edits
    suffix_max = np.maximum.accumulate(cum_scores[::-1])
    min_end_scores = cum_scores - (1 - min_similarity) * lengths - 1e-9
    furthest_ends = len(runs) - 1 - np.searchsorted(suffix_max, min_end_scores)
    first = 0
    while first < len(runs):
        last = furthest_ends[first]
        if runs[last].x_end - runs[first].x < min_words:
            first += 1
            continue
        matches = cum_matches[last] - cum_matches[first] + lengths[first]
        yield runs[first], runs[last], float(
            matches / (matches + cum_edits[last] - cum_edits[first])
        )
        first = last + 1


def _edits_between(run: AlignedRun, following: AlignedRun) -> int:
    return max(following.x - run.x_end, following.y - run.y_end)


def _split_into_exact_matches(
    query: np.ndarray, source: np.ndarray, anchor: AlignedRun
) -> Iterator[AlignedRun]:
    x, y, length = anchor
    (mismatches,) = (query[x : x + length] != source[y : y + length]).nonzero()
    for mismatch, end in pairwise([-1, *mismatches.tolist(), length]):
        if (start := mismatch + 1) < end:
            yield AlignedRun(x + start, y + start, end - start)


def _prune_periodic_seeds(seeds: Iterable[AlignedRun]) -> list[AlignedRun]:
    """Reduce a seed's overlapping repeats, as in periodic text, to the fewest covering the same words."""
    max_length_by_start = {(x, y): length for x, y, length in sorted(seeds)}
    pruned = []
    for y, length, x in sorted(
        (y, length, x) for (x, y), length in max_length_by_start.items()
    ):
        if len(pruned) > 1 and pruned[-2][1:] == (y, length) and x <= pruned[-2].x_end:
            pruned.pop()
        pruned.append(AlignedRun(x, y, length))
    return pruned


def _merge_on_diagonals(seeds: Iterable[AlignedRun]) -> list[AlignedRun]:
    spans = []
    for diagonal, start, end in sorted(
        (y - x, x, x + length) for x, y, length in seeds
    ):
        if spans and spans[-1][0] == diagonal and start <= spans[-1][2] + MERGE_GAP:
            spans[-1][2] = max(spans[-1][2], end)
        else:
            spans.append([diagonal, start, end])
    return sorted(
        AlignedRun(start, start + diagonal, end - start)
        for diagonal, start, end in spans
    )


def _wavefront_align(
    query: np.ndarray, source: np.ndarray, to_end: bool
) -> tuple[AlignedRun, ...]:
    """Align two sequences from their starts and return the exact-match runs.

    Each wavefront keeps only the furthest-reaching point per diagonal. With `to_end`, the alignment
    is global. Otherwise it is an X-drop extension, trimmed to the last point that maximizes matches
    minus edits.
    """
    query, source = query.tolist(), source.tolist()
    # An X-drop extension terminates within this many words if it finds no match.
    lookahead = None if to_end else _X_DROP_THRESHOLD // _EDIT_PENALTY + 2
    if set(query[:lookahead]).isdisjoint(source[:lookahead]):
        return ()
    query_len, source_len = len(query), len(source)
    wavefront = {0: (0, 0, ())}
    best_score = 0
    best_end_score = (0, 0)
    best_runs = ()
    for edits in count():
        next_wavefront = {}
        for diagonal, (start, matches, runs) in wavefront.items():
            x, y = start, start + diagonal
            while x < query_len and y < source_len and query[x] == source[y]:
                x, y = x + 1, y + 1
            if x > start:
                matches += x - start
                runs += (AlignedRun(start, start + diagonal, x - start),)
                best_score = max(best_score, matches - _EDIT_PENALTY * edits)
                if (end_score := (matches - edits, matches)) > best_end_score:
                    best_end_score, best_runs = end_score, runs
            if to_end and x == query_len and y == source_len:
                return runs
            if (
                to_end
                or matches - _EDIT_PENALTY * edits > best_score - _X_DROP_THRESHOLD
            ):
                state = (x, matches, runs)
                advanced_state = (x + 1, matches, runs)
                if (
                    x < query_len
                    and y < source_len
                    and advanced_state > next_wavefront.get(diagonal, ())
                ):
                    next_wavefront[diagonal] = advanced_state
                if x < query_len and advanced_state > next_wavefront.get(
                    diagonal - 1, ()
                ):
                    next_wavefront[diagonal - 1] = advanced_state
                if y < source_len and state > next_wavefront.get(diagonal + 1, ()):
                    next_wavefront[diagonal + 1] = state
        if not next_wavefront:
            return best_runs
        wavefront = next_wavefront
