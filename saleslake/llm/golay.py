"""The perfect (23, 12) Golay code as a fuzzy hash of bit strings.

Every 23-bit word lies within three bits of exactly one codeword, whose 12 message bits are
the word's index. A word's near indices are those of the word and of all words one bit away:
one or six of them. Two words that differ in at most two bits have a word between them that
is one bit from both, so they share a near index.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
NEAR = 6


def _remainder(word: int) -> int:
    """Remainder of the word, as a polynomial over two elements, by the generator."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


# Remainders of the low and high halves of a word, and the error that a remainder stands for.
_LOW = np.array([_remainder(w) for w in range(1 << 12)], np.int64)
_HIGH = np.array([_remainder(w << 12) for w in range(1 << CHECK_BITS)], np.int64)
_ERRORS = np.zeros(1 << CHECK_BITS, np.int64)
for _weight in range(1, 4):
    for _bits in combinations(range(LENGTH), _weight):
        _error = sum(1 << b for b in _bits)
        _ERRORS[_remainder(_error)] = _error


def index(words: np.ndarray) -> np.ndarray:
    """Message bits of the codeword nearest to each 23-bit word."""
    error = _ERRORS[_LOW[words & 0xFFF] ^ _HIGH[words >> 12]]
    return (words ^ error) >> CHECK_BITS


def near_indices(words: np.ndarray, bits: int) -> np.ndarray:
    """The distinct near indices of words whose lowest `bits` bits are in use, one row of NEAR
    columns each, padded with -1."""
    flips = np.array([0, *(1 << b for b in range(bits))], np.int64)
    found = np.sort(index(words[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return -np.sort(-found, axis=1)[:, :NEAR]
