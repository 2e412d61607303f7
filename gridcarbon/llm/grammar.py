"""Re-Pair compression of one sequence of token ids, with random access.

Frequent adjacent pairs are repeatedly replaced by new symbols (Larsson and Moffat, "Off-line
dictionary-based compression", 2000). Each pass replaces many pairs at once. When two occurrences
overlap, the more frequent pair takes priority, as it would with sequential replacement.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from gridcarbon.llm.arrays import lengths_to_offsets

# A rule costs two symbols and a length to store, and each use of it saves one symbol.
MIN_PAIR_COUNT = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence and its rules. Symbols below `n_terminals` are token ids. Symbol
    `n_terminals + i` expands to `left[i]` followed by `right[i]`, `lengths[i]` ids in total.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the ids in [start, stop), expanding only the symbols that overlap that range."""
        stop = len(self) if stop is None else min(stop, len(self))
        if start >= stop:
            return np.zeros(0, np.int32)
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = (self._offsets[first:last] - start).astype(np.int32)
        ids = np.empty(stop - start, np.int32)
        while len(symbols):
            # A nonterminal written here is later overwritten by the first id of its expansion.
            ids[np.maximum(positions, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols[nonterminals] - self.n_terminals
            positions = positions[nonterminals]
            left, right = self.left[rules], self.right[rules]
            right_starts = positions + self._widths[left]
            has_left = right_starts > 0
            has_right = right_starts < len(ids)
            symbols = np.concatenate([left[has_left], right[has_right]])
            positions = np.concatenate([positions[has_left], right_starts[has_right]])
        return ids

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int32), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._widths[self.sequence])


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of non-negative ids into a Re-Pair grammar."""
    sequence = np.array(ids, np.int32)
    n_terminals = int(sequence.max(initial=-1)) + 1
    left = right = np.zeros(0, np.int32)
    widths = np.ones(n_terminals, np.int32)
    # A rare pair never becomes frequent, so only candidate positions need to be recounted.
    is_candidate = np.ones(len(sequence), bool)
    while len(positions := np.flatnonzero(is_candidate[:-1])):
        pairs, pair_codes = _factorize_pairs(sequence, positions)
        ranks = np.zeros(len(sequence), np.int32)
        ranks[positions] = _ranks_by_frequency(pair_codes)[pair_codes]
        selected = np.flatnonzero(_select_non_overlapping(ranks)[positions])
        is_rule = (
            np.bincount(pair_codes[selected], minlength=len(pairs)) >= MIN_PAIR_COUNT
        )
        selected = selected[is_rule[pair_codes[selected]]]
        replaced = positions[selected]

        new_symbols = np.cumsum(is_rule, dtype=np.int32) + len(widths) - 1
        sequence[replaced] = new_symbols[pair_codes[selected]]
        new_left, new_right = pairs[is_rule].T
        left = np.append(left, new_left)
        right = np.append(right, new_right)
        widths = np.append(widths, widths[new_left] + widths[new_right])

        is_candidate = ranks > 0
        is_candidate[replaced - 1] = True
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[replaced + 1] = False
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence[keep_indices]
        is_candidate = is_candidate[keep_indices]
        if len(replaced) < MIN_GAIN * len(sequence):
            break
    return Grammar(n_terminals, left, right, widths[n_terminals:], sequence)


def _factorize_pairs(
    sequence: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs starting at `positions` and the pair code for each position."""
    packed_pairs = np.ndarray(
        len(sequence) - 1, np.int64, sequence, strides=sequence.strides
    )
    pair_codes, pairs = pd.factorize(
        packed_pairs[positions], size_hint=len(positions) // 4
    )
    return pairs.view(np.int32).reshape(-1, 2), pair_codes


def _ranks_by_frequency(pair_codes: np.ndarray) -> np.ndarray:
    """Rank pairs by ascending frequency, starting at 1. Rare pairs get rank 0.

    Ties are shuffled: in order of appearance, only the last pair of a long repeat would be selected.
    """
    counts = np.bincount(pair_codes)
    frequent = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= MIN_PAIR_COUNT)
    )
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent[np.argsort(counts[frequent], kind="stable")]] = np.arange(
        1, len(frequent) + 1
    )
    return ranks


def _select_non_overlapping(ranks: np.ndarray) -> np.ndarray:
    """Flag pairs that outrank both neighbours, taking alternate pairs in a run of one symbol."""
    tied = np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] > 0)) + 1
    run_starts = np.maximum.accumulate(np.where(np.diff(tied, prepend=-1) > 1, tied, 0))
    ranks = ranks.copy()
    ranks[tied[(tied - run_starts) % 2 == 0]] = 0
    is_selected = ranks > 0
    is_selected[1:] &= ranks[1:] > ranks[:-1]
    is_selected[:-1] &= ranks[:-1] > ranks[1:]
    return is_selected
