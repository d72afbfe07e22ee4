"""Byte-level BPE: encoding by speculation and verification, and decoding.

For a pre-token (a word with its leading space, a run of digits, ...), greedy longest match
against the vocabulary proposes tokens. The proposal is what merging gives exactly when every
token is reached by merging its own bytes and every two neighbours are compatible: merging
the joined bytes of the two alone ends in just these two. Compatibility depends on the pair
only, so the pairs of a whole batch are checked together against sorted tables of pairs
already decided. Only pre-tokens with a failing pair are merged from their bytes.

Equal pre-tokens of a batch are found by Arrow and encoded once; their ids are then gathered for
all texts together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .merging import ArrayMerger
from .pretokens import pretoken_starts
from .textcells import text_slices

# Decided token pairs that a process remembers.
MAX_PAIRS = 4_000_000

# Encoded pre-tokens that a process remembers.
MAX_WORDS = 800_000


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBPE:
    """A byte-level BPE vocabulary with its merge ranks and special strings. Without
    `speculate`, every new pre-token is merged from its bytes; the ids are the same."""

    def __init__(self, path: str, speculate: bool = True):
        self._speculate = speculate
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, model = byte_letters(), spec["model"]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(self.ids[as_bytes(a)], self.ids[as_bytes(b)], self.ids[as_bytes(a + b)]) for a, b in pairs]
        self._merger = ArrayMerger(np.array(merges, np.int64))
        self._letters = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in chain(self.ids.items(), ((s.encode(), i) for s, i in self.special.items())):
            self.token_bytes[i] = token
        self._build_trie()
        self._specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        ids, sizes = self.merge(self.token_bytes)
        # Whether merging a token's own bytes gives the token.
        self._whole = np.zeros(len(sizes), bool)
        self._whole[sizes == 1] = ids[(np.cumsum(sizes) - 1)[sizes == 1]] == np.flatnonzero(sizes == 1)
        # Pairs of tokens decided so far, sorted, and whether they are compatible.
        self._pairs, self._fits = np.empty(0, np.int64), np.empty(0, bool)
        self._forget()

    def _build_trie(self) -> None:
        """Prefixes of tokens as numbered nodes; the first 256 are the single bytes. `_steps`
        holds node * 256 + next byte, sorted, and `_next` the node that each step leads to."""
        nodes = {bytes([b]): b for b in range(256)}
        steps: dict[int, int] = {}
        for token in self.ids:
            node = token[0]
            for i in range(1, len(token)):
                step = node * 256 + token[i]
                node = steps.setdefault(step, 256 + len(steps))
            nodes[token] = node
        self._steps = np.array(sorted(steps), np.int64)
        self._next = np.array([steps[s] for s in self._steps.tolist()], np.int64)
        # Token id of each node; -1 where a node is only a prefix.
        self._token_at = np.full(256 + len(steps), -1, np.int64)
        for token, node in nodes.items():
            self._token_at[node] = self.ids[token]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and the number of ids of each word."""
        letters = self._letters[np.frombuffer(b"".join(words), np.uint8)]
        return self._merger.merge(letters, np.fromiter(map(len, words), np.int64, len(words)))

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match from the left: ids of all words and the number of each word's ids.

        The longest token at every byte is found for all bytes together, one byte deeper in
        each step; reading a word then jumps from token to token.
        """
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        left = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(data))
        token, length = self._token_at[data], np.ones(len(data), np.int64)
        at, node, depth = np.arange(len(data)), data.astype(np.int64), 1
        while True:
            inside = left[at] > depth
            at, node = at[inside], node[inside]
            step = node * 256 + data[at + depth]
            found = np.minimum(np.searchsorted(self._steps, step), len(self._steps) - 1)
            hit = self._steps[found] == step
            at, node, depth = at[hit], self._next[found[hit]], depth + 1
            if not len(at):
                break
            ids = self._token_at[node]
            token[at[ids >= 0]], length[at[ids >= 0]] = ids[ids >= 0], depth
        jump, starts, sizes, i = length.tolist(), [], [], 0
        for end in ends.tolist():
            before = len(starts)
            while i < end:
                starts.append(i)
                i += jump[i]
            sizes.append(len(starts) - before)
        return token[np.array(starts, np.int64)], np.array(sizes, np.int64)

    def _compatible(self, pairs: np.ndarray) -> np.ndarray:
        """For packed pairs of tokens, whether merging their joined bytes gives the two again."""
        if len(self._pairs) > MAX_PAIRS:  # forgotten pairs are decided again
            self._pairs, self._fits = self._pairs[:0], self._fits[:0]
        known = np.isin(pairs, self._pairs)
        if not known.all():
            new = np.unique(pairs[~known])
            left, right = new >> 32, new & 0xFFFFFFFF
            token = self.token_bytes.__getitem__
            ids, sizes = self.merge([token(a) + token(b) for a, b in zip(left.tolist(), right.tolist())])
            two, ends = sizes == 2, np.cumsum(sizes)
            fits = np.zeros(len(new), bool)
            fits[two] = (ids[ends[two] - 2] == left[two]) & (ids[ends[two] - 1] == right[two])
            at = np.searchsorted(self._pairs, new)
            self._pairs, self._fits = np.insert(self._pairs, at, new), np.insert(self._fits, at, fits)
        return self._fits[np.searchsorted(self._pairs, pairs)]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pre-tokens, one after the other, and the number of ids of each."""
        if not self._speculate:
            return self.merge(words)
        flat, sizes = self.propose(words)
        word_of = np.repeat(np.arange(len(words)), sizes)
        inside = word_of[1:] == word_of[:-1]
        failing = np.zeros(len(words), bool)
        failing[word_of[~self._whole[flat]]] = True
        failing[word_of[1:][inside][~self._compatible(((flat[:-1] << 32) | flat[1:])[inside])]] = True
        wrong = np.flatnonzero(failing)
        if len(wrong):
            ids, merged = self.merge([words[i] for i in wrong.tolist()])
            keep = ~failing[word_of]
            order = np.argsort(np.r_[word_of[keep], np.repeat(wrong, merged)], kind="stable")
            flat, sizes[wrong] = np.r_[flat[keep], ids][order], merged
        return flat, sizes

    def _places(self, words: list[bytes]) -> np.ndarray:
        """Where each of these distinct pre-tokens stands among the known ones; new ones are learnt."""
        places = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(places < 0)
        if len(self._known) + len(new) > MAX_WORDS:  # forgotten pre-tokens are encoded again
            self._forget()
            new = np.arange(len(words))
        if len(new):
            places[new] = len(self._known) + np.arange(len(new))
            fresh = [words[i] for i in new.tolist()]
            ids, sizes = self._encode_words(fresh)
            self._known.update(zip(fresh, places[new].tolist()))
            self._begin = np.append(self._begin, len(self._ids) + np.cumsum(sizes) - sizes)
            self._size, self._ids = np.append(self._size, sizes), np.append(self._ids, ids.astype("<u4"))
        return places

    def _forget(self) -> None:
        """Start without known pre-tokens: their numbers, and where their ids stand in `_ids`."""
        self._known: dict[bytes, int] = {}
        self._begin, self._size, self._ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts in which special strings have no meaning, and where each text's ids end."""
        raw = [t.encode() for t in texts]
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(r) for r in raw], dtype=np.int64)
        starts = pretoken_starts(data, ends)
        offsets = np.append(starts, len(data)).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        words = words.dictionary_encode()
        places = self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        sizes = self._size[places]
        filled = np.append(0, np.cumsum(sizes))
        ids = self._ids[np.repeat(self._begin[places] - filled[:-1], sizes) + np.arange(filled[-1])]
        return ids, filled[np.searchsorted(starts, ends)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids end. The
        vocabulary's special strings become their special ids."""
        if not self.special:
            return self._encode_plain(texts)
        parts = [self._specials.split(t) for t in texts]
        ids, ends = self._encode_plain([p for ps in parts for p in ps[::2]])
        marks = [self.special[p] for ps in parts for p in ps[1::2]]
        last = np.cumsum([len(ps) // 2 + 1 for ps in parts], dtype=np.int64) - 1
        if marks:
            ids = np.insert(ids, np.delete(ends, last), marks)
        return ids, ends[last] + last - np.arange(len(texts))

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load_bpe(path: str, speculate: bool = True) -> ByteBPE:
    """The vocabulary at `path`, read once per Python process."""
    return ByteBPE(path, speculate)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the text column by the token ids of every whole text, an array<int> column.

    NULL and empty texts get an empty array; a column named `ids` is replaced. `vocabulary` is
    the path of a byte-level BPE tokenizer file (JSON) that every executor can read.
    """
    others = [f for f in docs.schema.fields if f.name not in (text, ids)]
    names = [f.name for f in others]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for part, texts in text_slices(batches, text):
            values, ends = bpe.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(part.schema.get_field_index(n)) for n in names),
                 pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values.view("<i4"))], [*names, ids])

    return docs.select(*names, text).mapInArrow(run, f"{fields}`{ids}` array<int>")


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Replace the token id column by the text that it stands for; NULL ids stay NULL."""
    others = [f for f in tokens.schema.fields if f.name not in (ids, text)]
    names = [f.name for f in others]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(vocabulary)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            flat, ends = column.values.to_numpy(), column.offsets.to_numpy()
            texts = [bpe.decode(flat[a:b]) if ok else None
                     for a, b, ok in zip(ends, ends[1:], column.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in names), pa.array(texts, pa.string())],
                [*names, text])

    return tokens.select(*names, ids).mapInArrow(run, f"{fields}`{text}` string")
