"""Personal data in texts: patterns, and a skip-chain model that finds what they miss.

Four patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Around them
stands a conditional random field over the tokens that hold a digit or an @; plain words are
never personal data here. Neighbouring tokens are linked, and so are tokens of a document that
repeat each other, however far apart (skip links). The patterns' own finds are known labels.
Loopy message passing carries them along the links, so that a phone number written without its
country code, or a part of it further down, gets the label that its form and its links suggest.

The potentials are learned piece by piece from all documents: each is a ratio of counts of what
the patterns labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .textcells import text_slices

# Kinds of personal data, in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
SPANS = "spans array<struct<kind: string, start: int, end: int, base: boolean>>"

# Forms of tokens are told apart by a hash of so many values.
FORMS = 4096
# Rounds of message passing, and the least probability of an added span.
ROUNDS = 8
SURE = 0.9

_LABELS = len(KINDS) + 1  # 0: no personal data
_NEIGHBOUR, _SKIP = 0, 1
_CELLS = FORMS * _LABELS + 2 * _LABELS**2

# The patterns run in linear time: runs of digits or labels are never given back, and what stands
# before an @ is found from the @ leftwards.
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGES = "\"'.,;:!?[]{}<>*#$%&|"
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"\d")
_SIGNS = re.compile(r"[\W_]+")


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything that the patterns find, by kind and start. Matches of a
    kind don't overlap; one that fails its check is dropped."""
    spans = []
    if "@" in text:
        left = 0
        for m in _DOMAIN.finditer(text):
            start = left + len(text[left:m.start()].rstrip(_LOCAL))
            found = start < m.start()
            left = m.end() if found else m.start() + 1
            if found:
                spans.append((0, start, m.end()))
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in (g.lstrip("0") for g in m.groups())):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGITS.sub("", m[0])
            if 13 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


class TokenGraph:
    """Tokens of several texts with their forms, known labels and links."""

    def __init__(self, texts: Iterable[str]):
        self.spans: list[list[tuple[int, int, int]]] = []
        self.places: list[tuple[int, int, int]] = []  # text, start, end
        forms, labels, links = [], [], []
        for number, text in enumerate(texts):
            spans = pattern_spans(text)
            self.spans.append(spans)
            by_start = sorted((start, end, kind + 1) for kind, start, end in spans)
            at, covered = 0, (0, 0)
            last_end, seen = None, {}
            for m in _TOKEN.finditer(text):
                core = m[0].strip(_EDGES)
                if not core:
                    continue
                node = len(forms)
                start = m.start() + m[0].index(core)
                end = start + len(core)
                while at < len(by_start) and by_start[at][0] < end:
                    covered = max(covered, by_start[at][1:])  # the span that reaches furthest
                    at += 1
                labels.append(covered[1] if covered[0] > start else 0)
                forms.append(crc32(_DIGIT.sub("9", _LETTERS.sub("a", core)).encode()) % FORMS)
                self.places.append((number, start, end))
                if last_end is not None and m.start() - last_end <= 2 and text[last_end:m.start()].isspace():
                    links.append((node - 1, node, _NEIGHBOUR))
                last_end = m.end()
                key = _SIGNS.sub("", core).lower()
                if len(key) > 3:
                    if key in seen and (seen[key] < node - 1 or not links or links[-1][1] != node):
                        links.append((seen[key], node, _SKIP))
                    seen[key] = node
        self.forms = np.array(forms, np.int64)
        self.labels = np.array(labels, np.int64)
        self.links = np.array(links, np.int64).reshape(-1, 3)

    def counts(self) -> np.ndarray:
        """How often forms go with labels, and labels with labels along each sort of link."""
        a, b, sort = self.links.T
        pairs = FORMS * _LABELS + (sort * _LABELS + self.labels[a]) * _LABELS + self.labels[b]
        return np.bincount(np.concatenate([self.forms * _LABELS + self.labels, pairs]), minlength=_CELLS)


class SkipChainModel:
    def __init__(self, counts: np.ndarray):
        """Potentials from counts as TokenGraph gives them, summed over all texts."""
        forms = counts[:FORMS * _LABELS].reshape(FORMS, _LABELS) + 0.0
        share = (forms.sum(0) + 1) / (forms.sum() + _LABELS)
        self.by_form = (forms + share) / (forms.sum(1, keepdims=True) + 1)
        pairs = counts[FORMS * _LABELS:].reshape(2, _LABELS, _LABELS) + 0.5
        pairs = pairs + pairs.transpose(0, 2, 1)
        sides = pairs.sum(2, keepdims=True)
        self.links = pairs * pairs.sum((1, 2), keepdims=True) / (sides * sides.transpose(0, 2, 1))

    def beliefs(self, graph: TokenGraph) -> np.ndarray:
        """Probabilities of every token's labels after ROUNDS rounds of loopy message passing."""
        own = np.log(self.by_form[graph.forms])
        known = graph.labels > 0
        own[known] = -50.0
        own[known, graph.labels[known]] = 0.0
        a, b, sort = graph.links.T
        source, target, sort = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([sort, sort])
        back = np.roll(np.arange(len(source)), len(a))  # the message the other way
        messages = np.zeros((len(source), _LABELS))

        def gathered() -> np.ndarray:
            total = own.copy()
            for label in range(_LABELS):
                total[:, label] += np.bincount(target, messages[:, label], len(own))
            return total

        for _ in range(ROUNDS if len(a) else 0):
            sent = gathered()[source] - messages[back]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            for kind in (_NEIGHBOUR, _SKIP):
                sent[sort == kind] = sent[sort == kind] @ self.links[kind]
            messages = np.log(sent / sent.sum(1, keepdims=True))
        total = gathered()
        total = np.exp(total - total.max(1, keepdims=True))
        return total / total.sum(1, keepdims=True)

    def spans(self, texts: Iterable[str]) -> list[list[dict]]:
        """All spans of each text, by kind and start: the patterns' own, and runs of tokens that
        the model is sure of and that no pattern covers."""
        graph = TokenGraph(texts)
        found = [[(*span, True) for span in spans] for spans in graph.spans]
        if len(graph.forms):
            beliefs = self.beliefs(graph)
            best = beliefs.argmax(1)
            joined = set(graph.links[graph.links[:, 2] == _NEIGHBOUR, 1].tolist())
            previous = None
            for node in np.flatnonzero((best > 0) & (graph.labels == 0) & (beliefs.max(1) >= SURE)).tolist():
                number, start, end = graph.places[node]
                kind = int(best[node]) - 1
                if previous == (node - 1, kind) and node in joined:
                    start = found[number].pop()[1]
                found[number].append((kind, start, end, False))
                previous = node, kind
        return [[dict(kind=KINDS[k], start=s, end=e, base=base) for k, s, e, base in sorted(spans)] for spans in found]


def learn(docs: DataFrame) -> SkipChainModel:
    """The model learned from all texts of `docs`. Spark sums the counts; what reaches the driver
    has a fixed size."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, np.int64)
        for _, texts in text_slices(batches, "text"):
            total += TokenGraph(texts).counts()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    counts = np.zeros(_CELLS, np.int64)
    for row in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return SkipChainModel(counts)


def personal_data(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """`docs` with `spans`, the personal data of each whole text: kind, start, end (code points, end
    exclusive) and whether a pattern found it (`base`), by kind and start.

    A NULL or empty text has no spans. A column `spans` of `docs` is replaced; all others stay.
    """
    rest = docs.drop("spans")
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.spans(texts), spans_type)],
                                             names=[*part.schema.names, "spans"])

    return rest.mapInArrow(find, StructType(rest.schema.fields + StructType.fromDDL(SPANS).fields))
