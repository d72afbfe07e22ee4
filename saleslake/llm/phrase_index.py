"""An FM-index over the words of one shard of texts, and the phrases that it enumerates.

The texts' word ids stand in one array with a 0 between pieces. Its rows are the places of that
array sorted by the next DEPTH ids, and the index keeps only the id before each row: the
Burrows-Wheeler transform. All rows that begin with the same phrase form an interval. Putting a
word in front of a phrase (extension to the left) takes the rows of its interval that the word
precedes to the interval of the longer phrase; cutting an interval by the next word is extension
to the right. Both are done for all intervals of a length together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words of the longest phrase.
DEPTH = 4

# A phrase's key is made from the last word to the first: its bits turn by this many places and
# take in the word's hash.
TURN = 23


def _extended(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word in front, from the keys without it and the word's hash."""
    return ((keys << np.uint64(TURN)) | (keys >> np.uint64(64 - TURN))) ^ hashes


def phrase_keys(ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to DEPTH, the key of the phrase that starts at each place of `ids`, and
    whether it lies within one piece. `hashes` are those of each word id."""
    first = keys = hashes[ids]
    word = whole = ids > 0
    yield keys, whole
    for _ in range(DEPTH - 1):
        keys, whole = _extended(np.roll(keys, -1), first), word & np.roll(whole, -1)
        yield keys, whole


def frequent_runs(ids: np.ndarray, hashes: np.ndarray, frequent: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The runs of words in `ids` in which every two neighbours are a frequent pair, a 0 behind
    each. They hold all occurrences of every frequent phrase of two or more words."""
    _, (keys, joined) = islice(phrase_keys(ids, hashes), 2)
    joined = joined & frequent(keys)
    kept = joined | np.roll(joined, 1)
    ids, size = ids[kept], 2 - joined[kept]
    runs = np.zeros(size.sum() + 1, np.int32)
    runs[np.cumsum(size) - size] = ids
    return runs


class PhraseIndex:
    def __init__(self, ids: np.ndarray):
        """`ids` are word ids from 1, with a 0 behind each piece of text."""
        ids = ids.astype(np.int64)
        pairs = ids * (ids.max() + 1) + np.roll(ids, -1)
        ranks = np.unique(pairs, return_inverse=True)[1]
        rows = np.argsort(ranks * (ranks.max() + 1) + np.roll(ranks, -2))
        self.before = ids[rows - 1].astype(np.int32)
        # Row that each row's place goes to when the word before it is put in front.
        self.left = np.argsort(self.before, kind="stable")
        self.first = self.before[self.left]

    def phrases(self, hashes: np.ndarray,
                frequent: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from two words to DEPTH, the distinct frequent phrases: their word ids,
        one row each, and counts.

        `frequent` takes keys and tells which belong to frequent phrases; a phrase with a rare
        part is left out too. `hashes` are those of each word id.
        """
        starts = np.flatnonzero(np.diff(self.first, prepend=-1))
        front = self.first[starts]
        words, whole, keys = front[:, None], front > 0, hashes[front]
        for _ in range(DEPTH - 1):
            interval = np.zeros(len(self.first), np.int32)
            interval[starts[1:]] = 1
            interval = np.cumsum(interval, dtype=np.int32)  # of the phrase one shorter, by row
            rest = interval[self.left]
            starts = np.flatnonzero(np.diff(self.first, prepend=-1) | np.diff(rest, prepend=-1))
            rest, begun, front = rest[starts], interval[starts], self.first[starts]
            words, keys = np.column_stack([front, words[rest]]), _extended(keys[rest], hashes[front])
            whole = whole[rest] & whole[begun] & (front > 0) & frequent(keys)
            yield words[whole], np.diff(starts, append=len(self.first))[whole]


def phrase_texts(words: np.ndarray, vocabulary: pa.Array) -> pa.Array:
    """The phrases' words, joined by spaces."""
    return pc.binary_join_element_wise(*[vocabulary.take(pa.array(column)) for column in words.T], " ")
