"""Token counts by merging whole batches of words at once.

Texts are lower-cased and split into pre-tokens; the distinct new pre-tokens of a batch lie
in one ragged integer array. In each round every word joins all places of its own
lowest-ranked pair, all words at the same time (see merging.py). The symbols that are left
when no pair of any word can be joined are the tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .bpe import byte_letters
from .merging import ArrayMerger
from .textcells import WHITE_SPACE, PieceCache, char_class, text_slices


class WordBPE:
    """A BPE vocabulary whose last symbol of a word carries an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self._merger = ArrayMerger(np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64))
        self._letter, self._last = np.empty(256, np.int64), np.empty(256, np.int64)
        for letter, byte in byte_letters().items():
            self._letter[byte], self._last[byte] = vocab[letter], vocab[letter + end]
        letters, numbers = char_class("L"), char_class("N")
        self._pretoken = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]"
                                    f"|[^{WHITE_SPACE}{letters}{numbers}]+").findall
        special = [t["content"] for t in spec["added_tokens"]]
        self._specials = re.compile("|".join(map(re.escape, special)))
        self._words = PieceCache(self._count_words)
        self._cells = PieceCache(self._count_cells)

    def _count_words(self, words: list[str]) -> list[int]:
        if not words:
            return []
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        letters = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self._letter[letters]
        ends = np.cumsum(sizes)
        symbols[ends - 1] = self._last[letters[ends - 1]]
        return self._merger.merge(symbols, sizes)[1].tolist()

    def _count_cells(self, cells: list[str]) -> list[int]:
        # Letters are lower-cased one by one, so a final sigma is written like any other.
        split = [self._pretoken(unicodedata.normalize("NFC", c).replace("Σ", "σ").lower()) for c in cells]
        self._words.learn(chain.from_iterable(split))
        word = self._words.__getitem__
        return [sum(map(word, words)) for words in split]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. A special string in a text counts as one token."""
        parts = [self._specials.split(t) for t in texts]
        cells = [[c for p in ps for c in p.split(" ") if c] for ps in parts]
        self._cells.learn(chain.from_iterable(cells))
        cell = self._cells.__getitem__
        return [sum(map(cell, c)) + len(ps) - 1 for c, ps in zip(cells, parts)]


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBPE:
    """The vocabulary at `path`, read once per Python process."""
    return WordBPE(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """Replace the text column by n_bytes (UTF-8) and the number of tokens of the whole text.
    NULL counts as empty. `vocabulary` is the path of a BPE tokenizer file (JSON) with word
    ends that every executor can read. Columns named n_bytes or `count` are replaced."""
    others = [f for f in docs.schema.fields if f.name not in (text, count, "n_bytes")]
    names = [f.name for f in others]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_word_bpe(vocabulary)
        for part, texts in text_slices(batches, text):
            size = pc.binary_length(part.column(part.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(part.schema.get_field_index(n)) for n in names),
                 pc.fill_null(size, 0).cast(pa.int64()), pa.array(bpe.count(texts), pa.int64())],
                [*names, "n_bytes", count])

    return docs.select(*names, text).mapInArrow(run, f"{fields}`n_bytes` long, `{count}` long")
