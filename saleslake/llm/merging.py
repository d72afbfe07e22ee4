"""Merging BPE symbols of many words at the same time, held in ragged arrays."""

from __future__ import annotations

import numpy as np


class ArrayMerger:
    """Applies ranked merges. `merges` has rows (left symbol, right symbol, joined symbol) in
    order of rank."""

    def __init__(self, merges: np.ndarray):
        self._width = int(merges.max(initial=0)) + 1
        keys = merges[:, 0] * self._width + merges[:, 1]
        order = np.argsort(keys)
        self._keys, self._ranks, self._joined = keys[order], order, merges[:, 2]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; pairs without one get the number of merges."""
        key = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], len(self._keys))

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of consecutive words of the given sizes; returns the same pair.

        In each round every word joins all places of its own lowest-ranked pair. Words that
        have none left are done and leave the arrays.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), len(self._keys))
        if len(symbols) > 1:
            rank[:-1] = np.where(word[1:] == word[:-1], self._rank(symbols[:-1], symbols[1:]), len(self._keys))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            active = lowest < len(self._keys)
            if not active.all():
                done.append((symbols[~active], word[~active]))
                symbols, word, rank, lowest = symbols[active], word[active], rank[active], lowest[active]
                if not len(symbols):
                    break
            join = rank == lowest
            after = np.r_[False, join[:-1]]
            if (join & after).any():
                # In a run of overlapping places (aaaa), every other one is joined, from the left.
                place = np.arange(len(join))
                begin = np.maximum.accumulate(np.where(join & ~after, place, 0))
                join &= (place - begin) % 2 == 0
                after = np.r_[False, join[:-1]]
            symbols = np.where(join, self._joined[np.where(join, rank, 0)], symbols)[~after]
            word, rank, changed = word[~after], rank[~after], join[~after]
            # Only pairs beside a joined symbol have a new rank.
            redo = changed | np.r_[changed[1:], False]
            left = np.flatnonzero(redo)
            right = np.minimum(left + 1, len(symbols) - 1)
            inside = (right > left) & (word[right] == word[left])
            rank[left] = np.where(inside, self._rank(symbols[left], symbols[right]), len(self._keys))
        if not done:
            return symbols, sizes
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(sizes))
