"""Text quality by random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 64
NEIGHBOURS = (1, 2)
LEAST_COUNT, MOST_WORDS = 10, 20_000
HIDDEN, ROUNDS, BATCH = 32, 40, 64
CACHED_WORDS = 500_000
REPEAT = "<repeat>"


def shape(word: str) -> str:
    """The class of a word too rare for a vector of its own: its case, length and last sign."""
    case = "upper" if word.isupper() else "lower" if word.islower() else "title" if word.istitle() else "mixed"
    last = "" if word[-1].isalnum() else word[-1]
    return f"<{case} {min(len(word) // 4, 4)} {last}>"


class WordIds(dict):
    """Row numbers of words' vectors; rare words share that of their shape, new shapes the first row."""

    def __init__(self, known: dict[str, int]):
        super().__init__(known)
        self.known = known

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.update(self.known)
        found = self[word] = self.known.get(shape(word), 0)
        return found

    def ids(self, text: str | None) -> np.ndarray:
        """The text's words as row numbers; a word said again at once counts as a repetition."""
        words = (text or "").split()
        ids = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if len(words) > 1:
            ids[1:][np.fromiter(map(eq, words, words[1:]), bool, len(words) - 1)] = self.known[REPEAT]
        return ids


@dataclass
class QualityModel:
    known: dict[str, int]
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def pooled(self, ids: np.ndarray) -> np.ndarray:
        return self.vectors[ids].mean(0) if len(ids) else np.zeros(self.vectors.shape[1])

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = _forward(self.layers, (pooled - self.mean) / self.spread)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -30, 30)))


def word_vectors(documents: list[np.ndarray], words: int, seed: int = 7) -> np.ndarray:
    """Random indexing: a word's vector is the sum of its neighbours' sparse random index vectors.

    The word's own index vector is added, so that words met alone differ too.
    """
    index = np.random.default_rng(seed).choice([-1.0, 0.0, 1.0], (words, DIMENSIONS), p=[0.05, 0.9, 0.05])
    vectors = index.copy()
    joined = np.concatenate([np.concatenate([d, np.full(max(NEIGHBOURS), -1)]) for d in documents])
    for step in NEIGHBOURS:
        left, right = joined[:-step], joined[step:]
        inside = (left >= 0) & (right >= 0)
        for a, b in ((left[inside], right[inside]), (right[inside], left[inside])):
            for d in range(DIMENSIONS):
                vectors[:, d] += np.bincount(a, index[b, d], words)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 11) -> tuple[np.ndarray, ...]:
    """A network with one hidden layer, trained by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(())]
    means, squares, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(ROUNDS):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH):
            some, step = order[at:at + BATCH], step + 1
            hidden, logits = _forward(layers, x[some])
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[some]) / len(some)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [x[some].T @ back + 1e-3 * layers[0], back.sum(0), hidden.T @ error + 1e-3 * layers[2], error.sum()]
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - 3e-3 * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit(sample: pd.DataFrame) -> QualityModel:
    """Learns vectors, network and temperature from labelled texts (label 1: good).

    Every fifth text only serves to choose the temperature. Without two labels to tell apart, all
    texts get the one label's probability, or one half without any.
    """
    counts = Counter(w for t in sample["text"] for w in t.split())
    common = [w for w, n in counts.most_common(MOST_WORDS) if n >= LEAST_COUNT]
    shapes = sorted({shape(w) for w in counts})
    known = {w: i for i, w in enumerate(dict.fromkeys(["<new>", REPEAT, *shapes, *common]))}
    ids = WordIds(known)
    documents, labels = [ids.ids(t) for t in sample["text"]], sample["label"].to_numpy(float)
    flat = (np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN))
    if len(set(labels)) < 2:
        model = QualityModel(known, np.zeros((len(known), DIMENSIONS)), np.zeros(DIMENSIONS), np.ones(DIMENSIONS), (), 1.0)
        model.layers = (*flat, np.array(20 * labels[0] - 10 if len(labels) else 0.0))
        return model
    model = QualityModel(known, word_vectors(documents, len(known)), np.zeros(DIMENSIONS), np.ones(DIMENSIONS), (), 1.0)
    pooled = np.stack([model.pooled(d) for d in documents])
    model.mean, model.spread = pooled.mean(0), pooled.std(0) + 1e-3
    scaled, aside = (pooled - model.mean) / model.spread, np.arange(len(labels)) % 5 == 4
    model.layers = train_network(scaled[~aside], labels[~aside])
    if aside.any():
        logits = _forward(model.layers, scaled[aside])[1]
        loss = lambda t: np.logaddexp(0, np.where(labels[aside] == 1, -logits, logits) / t).mean()
        model.temperature = float(min(np.geomspace(0.5, 10, 40), key=loss))
    return model


def quality(text: Column, model: QualityModel, spark) -> Column:
    """The probability that a text is good, from its whole length; null and empty texts have no words
    and get the network's answer for a text of no direction."""
    shared = spark.sparkContext.broadcast(model)
    cache: dict[str, WordIds] = {}

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        ids = cache.setdefault("words", WordIds(shared.value.known))
        pooled = np.stack([shared.value.pooled(ids.ids(t)) for t in texts]) if len(texts) else np.zeros((0, DIMENSIONS))
        return pd.Series(shared.value.probabilities(pooled))

    return probability(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``."""
    return docs.select("doc_id", quality(F.col("text"), model, docs.sparkSession).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``docs`` without the texts whose quality is under ``least``, be they empty or not; all columns stay."""
    return docs.where(quality(F.col("text"), model, docs.sparkSession) >= least)
