"""Helpers shared by the operators that work on text in Arrow batches."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc

# Unicode White_Space, which the tokenizers' split patterns mean by \s.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Characters of text that one step of a batch works on at a time.
SLICE_CHARS = 4_000_000


@lru_cache(maxsize=None)
def char_class(major: str) -> str:
    """The inside of a regular-expression set with every character whose Unicode category
    starts with `major` ("L" letters, "N" numbers)."""
    ranges: list[list[int]] = []
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] == major:
            if ranges and ranges[-1][1] == code - 1:
                ranges[-1][1] = code
            else:
                ranges.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" if b > a else f"\\U{a:08x}" for a, b in ranges)


def text_slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into runs of rows of about SLICE_CHARS characters, each with its texts
    (NULL as empty), so that memory follows the longest text and not the batch size. What Arrow
    needed for a batch is given back after it; a worker process outlives the tasks it runs."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start, size = 0, 0
        lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        for i, n in enumerate(lengths):
            if i > start and size + n > SLICE_CHARS:
                yield _with_texts(batch.slice(start, i - start), text)
                start, size = i, 0
            size += n
        if len(lengths) > start:
            yield _with_texts(batch.slice(start), text)
        del batch, column
        pa.default_memory_pool().release_unused()


def _with_texts(part: pa.RecordBatch, text: str) -> tuple[pa.RecordBatch, list[str]]:
    return part, [t or "" for t in part.column(part.schema.get_field_index(text)).to_pylist()]


class PieceCache(dict):
    """What `solve` gives for the distinct pieces of text seen so far.

    `solve` takes a list of new pieces and returns their values, so that new pieces of a
    whole slice are worked out together. The cache starts anew when it holds `limit`
    pieces; that changes speed only, never a result.
    """

    def __init__(self, solve: Callable[[list[str]], Iterable], limit: int = 400_000):
        super().__init__()
        self._solve, self._limit = solve, limit

    def learn(self, pieces: Iterable[str]) -> None:
        """Make sure that every one of `pieces` has a value."""
        pieces = set(pieces)
        new = list(pieces.difference(self))
        if len(self) + len(new) > self._limit:
            self.clear()
            new = list(pieces)
        self.update(zip(new, self._solve(new)))
