"""Fuzzy hashing with the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, whose index is its
hash. For any two words within distance 2, some word is within distance 1 of both. Hashing a word
and its one-bit neighbours therefore gives at most six keys, and two such words share at least one.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
MESSAGE_BITS = 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CHECK_BITS = WORD_BITS - MESSAGE_BITS


def decode(words: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each word."""
    return (words ^ _errors_by_syndrome()[_syndromes(words)]) >> _CHECK_BITS


def nearby_codeword_indices(
    words: np.ndarray, width: int = WORD_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of each `width`-bit word as (word indices, codeword indices)."""
    flip_masks = np.append(1 << np.arange(width), 0)
    indices = np.sort(decode(words[:, None] ^ flip_masks), axis=1)
    word_indices, columns = np.nonzero(np.diff(indices, axis=1, prepend=-1))
    return word_indices, indices[word_indices, columns]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial over GF(2)."""
    for shift in reversed(range(MESSAGE_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS)) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _errors_by_syndrome() -> np.ndarray:
    bits = [1 << position for position in range(WORD_BITS)]
    errors = np.array(
        [
            sum(error_bits)
            for weight in range(4)
            for error_bits in combinations(bits, weight)
        ]
    )
    return errors[np.argsort(_syndromes(errors))]
