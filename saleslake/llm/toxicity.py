"""Toxic texts told by two Kneser-Ney language models of how words are spelled.

One model is trained on texts labelled toxic and one on ordinary texts. Both predict a
letter of a word from the letters before it. An ending that a class has hardly seen backs off
to shorter contexts and at last to counts that both classes share, so rare words score about
the same under both models and don't sway the verdict, while a known stem gives away words
that were never seen whole. A text's score rests on the difference of its two
log-likelihoods, normalised by its length, and is turned into a probability by a logistic
curve fitted on the training texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textcells import PieceCache, text_slices

# Training texts per class, about, at most.
SAMPLE_DOCS = 2000
ORDER = 5
DISCOUNT = 0.75
NOISE = 2.5  # nats of a word's ratio

_WORDS = re.compile(r"[^\W\d_]+").findall


class _LetterRatios(dict):
    """Log-likelihood ratios of letters in context, worked out when first asked for. The
    context's length is bounded, so the alphabet bounds their number."""

    def __init__(self, model: SpellingModel):
        super().__init__()
        self._model = model

    def __missing__(self, gram: str) -> float:
        toxic, ordinary = (self._model.probability(side, gram[:-1], gram[-1]) for side in (0, 1))
        self[gram] = math.log(toxic / ordinary)
        return self[gram]


class SpellingModel:
    """Log-likelihood ratios of words under the toxic and the ordinary model.

    `followed` tells behind how many different contexts each letter stands in the whole corpus."""

    def __init__(self, toxic: Counter, ordinary: Counter, followed: dict[str, int], order: int = ORDER,
                 discount: float = DISCOUNT):
        self.order, self.discount = order, discount
        self.counts = [self._grams(toxic), self._grams(ordinary)]
        contexts = sum(followed.values()) + len(followed) + 1
        self.shared = {letter: (n + 1) / contexts for letter, n in followed.items()}
        self.unseen = 1 / contexts
        self._start_caches()

    def __getstate__(self) -> dict:
        """Everything but the caches, which each process fills for itself."""
        return {k: v for k, v in self.__dict__.items() if k not in ("letters", "ratios")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start_caches()

    def _start_caches(self) -> None:
        self.letters = _LetterRatios(self)
        self.ratios = PieceCache(lambda words: map(self.ratio, words))

    def _grams(self, words: Counter) -> tuple[dict[str, tuple[int, int]], Counter]:
        """Per context its total count and number of distinct followers, and the counts of
        letters in context. The longest contexts have plain counts; shorter ones count the
        distinct longer contexts they end."""
        grams: Counter = Counter()
        for word, n in words.items():
            marked = f"^{word}$"
            for i in range(1, len(marked)):
                grams[marked[max(0, i - self.order + 1):i + 1]] += n
        level = grams
        while level:
            shorter = Counter(g[1:] for g in level if len(g) > 2)
            grams.update(shorter)
            level = {g: n for g, n in shorter.items()}
        contexts: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for gram, n in grams.items():
            entry = contexts[gram[:-1]]
            entry[0] += n
            entry[1] += 1
        return dict(contexts), grams

    def probability(self, side: int, context: str, letter: str) -> float:
        """P(letter | context), interpolated from the shared counts upwards."""
        contexts, grams = self.counts[side]
        p = self.shared.get(letter, self.unseen)
        for start in range(len(context) - 1, -1, -1):
            seen = contexts.get(context[start:])
            if seen is None:
                break
            n = grams.get(context[start:] + letter, 0)
            p = (max(n - self.discount, 0) + self.discount * seen[1] * p) / seen[0]
        return p

    def ratio(self, word: str) -> float:
        """log P(word | toxic) - log P(word | ordinary), less what counts of this size give by
        chance."""
        marked = f"^{word}$"
        total = sum(map(self.letters.__getitem__,
                        [marked[max(0, i - self.order + 1):i + 1] for i in range(1, len(marked))]))
        return math.copysign(max(abs(total) - NOISE, 0.0), total)


def text_features(model: SpellingModel, texts: list[str]) -> np.ndarray:
    """Per text the mean log-likelihood ratio of its distinct words, and their sum divided by
    the square root of their number, which keeps a few telling words visible in a long text."""
    split = [set(_WORDS(t.lower())) for t in texts]
    model.ratios.learn(w for words in split for w in words)
    ratio = model.ratios.__getitem__
    sums = np.array([sum(map(ratio, words)) for words in split], float)
    n = np.array([max(len(words), 1) for words in split], float)
    return np.stack([sums / n, sums / np.sqrt(n)], axis=1)


def _logistic(features: np.ndarray, labels: np.ndarray, steps: int = 60) -> np.ndarray:
    """Weights (bias last) of a lightly regularised logistic curve, by Newton's method. Both
    classes weigh the same in all."""
    x = np.c_[features, np.ones(len(features))]
    share = np.where(labels, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - labels)) + 1e-2 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


class ToxicityModel:
    """Two spelling models and the curve from their ratio to a probability."""

    def __init__(self, texts: list[str], toxic: list[bool], followed: dict[str, int]):
        labels, self._followed = np.array(toxic, bool), followed
        folds = np.arange(len(texts)) % 2 == 0
        # The curve is fitted on texts that the models it sees were not trained on.
        features = np.zeros((len(texts), 2))
        for fold in (folds, ~folds):
            half = self._spelling([t for t, f in zip(texts, fold) if not f], labels[~fold])
            features[fold] = text_features(half, [t for t, f in zip(texts, fold) if f])
        self.weights = _logistic(features, labels) if len(texts) else np.zeros(3)
        self.spelling = self._spelling(texts, labels)

    def _spelling(self, texts: list[str], labels: np.ndarray) -> SpellingModel:
        words = [Counter(), Counter()]
        for text, toxic in zip(texts, labels.tolist()):
            words[0 if toxic else 1].update(set(_WORDS(text.lower())))
        return SpellingModel(*words, self._followed)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        x = np.c_[text_features(self.spelling, texts), np.ones(len(texts))]
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def letter_contexts(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Behind how many different pairs of letters each letter stands, over all texts. Only the
    triples that occur are shuffled, and one number for each letter reaches the driver."""
    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[str] = set()
        for _, texts in text_slices(batches, text):
            words = {word for t in texts for word in _WORDS(t.lower())}
            found.update(marked[i:i + 3] for marked in map("^{}$".format, words) for i in range(len(marked) - 2))
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["triple"])

    counts = docs.select(text).mapInArrow(triples, "triple string").distinct().groupBy(F.right("triple", F.lit(1))).count()
    return dict(map(tuple, counts.collect()))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic",
          sample_docs: int = SAMPLE_DOCS, sample_chars: int = 40_000) -> ToxicityModel:
    """Fit on about `sample_docs` labelled texts of each class at most, chosen by a hash of their
    doc_id, that have at most `sample_chars` characters. `labels` has doc_id and the label; rows
    without either are left out. The counts that both classes share come from all of `docs`."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col(label) == 1).alias("is_toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)).alias("draw"))
    shares = {row.is_toxic: sample_docs / row["count"] for row in known.groupBy("is_toxic").count().collect()}
    share = F.when(F.col("is_toxic"), shares.get(True, 1.0)).otherwise(shares.get(False, 1.0))
    chosen = known.filter(F.col("draw") < share * (1 << 32))
    # Some thousand ids, so the texts stay where they are and only the chosen ones move.
    sample = (docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id").filter(F.char_length(text) <= sample_chars)
              .select("draw", text, "is_toxic").toPandas().sort_values(["draw", text]))
    return ToxicityModel(sample[text].tolist(), sample["is_toxic"].tolist(), letter_contexts(docs, text))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score (0 to 1) of every whole text; NULL counts as empty, and a text without
    words gets the score of the curve at zero. A column named `score` is replaced."""
    docs = docs.drop(score)
    names = docs.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.scores(texts))], [*names, score])

    return docs.mapInArrow(run, f"{fields}, `{score}` double")
