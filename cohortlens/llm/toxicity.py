"""Toxic spans by a linear-chain conditional random field, summed up to document scores."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEM_LETTERS = (4, 5)
FEATURES = 1 + len(STEM_LETTERS)
# A word or stem marks toxic text if at least this share of toxic documents has it, this many times the share of others.
LEAST_SHARE, LEAST_DOCS, LEAST_RATIO = 0.03, 4, 20
COMMON_DOCS = 5  # documents of the sample that a word or stem needs for a weight of its own
WINDOW, ROUNDS = 100, 25  # tokens to a training sequence; passes over all sequences
CACHED_WORDS = 500_000
WORD = re.compile(r"\S+")
SPANS = "score double, spans array<struct<start int, end int>>"


def plain_word(token: str) -> str:
    """A token without case and without what is not a letter or digit at its ends."""
    start, end = 0, len(token)
    while end and not token[end - 1].isalnum():
        end -= 1
    while start < end and not token[start].isalnum():
        start += 1
    return token[start:end].lower()


def word_features(token: str) -> tuple[str, ...]:
    """Names for a token's word and for its first letters, where it is long enough."""
    word = plain_word(token)
    return ("=" + word, *(word[:n] if len(word) > n else "" for n in STEM_LETTERS))


class FeatureIds(dict):
    """The weight rows of each token's features; rare and unknown ones share row 0."""

    def __init__(self, rows: dict[str, int]):
        super().__init__()
        self.rows = rows

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[token] = tuple(self.rows.get(name, 0) for name in word_features(token))
        return found


class Chains:
    """Token sequences of many documents, laid out so that one step handles a place in all of them.

    Documents are ordered by length; place t of every document long enough lies in one slice, so
    a long document takes more steps but no padding.
    """

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        ranked = lengths[order]
        steps = int(ranked[0]) if len(ranked) else 0
        active = np.searchsorted(-ranked, -np.arange(steps), "left")
        starts = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
        self.slices = [(int(a), int(b)) for a, b in zip(starts, starts[1:])]
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.position = starts[place] + np.repeat(rank, lengths)

    def marginals(self, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's chance of the toxic tag, and the expected number of each pair of tags.

        ``emission`` is a token's log-odds for the tag; ``transition`` the 2 x 2 weights between
        neighbours. With two tags, the forward and backward messages are one ratio each.
        """
        (m00, m01), (m10, m11) = np.exp(transition)
        odds = np.empty(len(emission))
        odds[self.position] = np.exp(np.clip(emission, -30, 30))
        ahead, back = np.empty_like(odds), np.ones_like(odds)
        for t, (a, b) in enumerate(self.slices):
            if t:
                before = ahead[last:last + b - a]
                ahead[a:b] = odds[a:b] * (m01 + m11 * before) / (m00 + m10 * before)
            else:
                ahead[a:b] = odds[a:b]
            last = a
        pairs = np.zeros((2, 2))
        for t in range(len(self.slices) - 1, 0, -1):
            (a, b), before = self.slices[t], self.slices[t - 1][0]
            after = odds[a:b] * back[a:b]
            left = ahead[before:before + b - a]
            back[before:before + b - a] = (m10 + m11 * after) / (m00 + m01 * after)
            both = np.stack([np.full(b - a, m00), m01 * after, m10 * left, m11 * left * after])
            pairs += (both / both.sum(0)).sum(1).reshape(2, 2)
        product = (ahead * back)[self.position]
        return product / (1 + product), pairs


@dataclass
class ToxicityModel:
    rows: dict[str, int]
    weights: np.ndarray
    transition: np.ndarray
    calibration: np.ndarray  # bias, weight of the toxic mass


def _toxic_mass(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log of each document's sum of cubed chances: about its number of surely toxic tokens.

    Cubes keep the many small chances of a long clean text from adding up.
    """
    sums = np.concatenate([[0.0], np.cumsum(chances ** 3)])
    ends = np.cumsum(lengths)
    return np.log(np.maximum(sums[ends] - sums[ends - lengths], 0) + 1e-3)


def marking_features(texts: list[list[str]], labels: np.ndarray) -> tuple[set[str], dict[str, int]]:
    """The words and stems that mark toxic documents, and a weight row for each common one."""
    counts = {0: Counter(), 1: Counter()}
    for words, label in zip(texts, labels):
        counts[int(label)].update({name for word in set(words) for name in word_features(word)})
    toxic, clean = max(1, int(labels.sum())), max(1, int((1 - labels).sum()))
    least = max(LEAST_DOCS, LEAST_SHARE * toxic)
    marking = {f for f, n in counts[1].items() if n >= least and n / toxic >= LEAST_RATIO * (counts[0][f] + 0.5) / clean}
    common = sorted(marking | {f for f, n in (counts[0] + counts[1]).items() if n >= COMMON_DOCS})
    return marking, {name: row for row, name in enumerate(common, 1)}


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Bias and weight of a one-variable logistic regression, by Newton's method with a small ridge."""
    design, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (y - p) - 0.1 * w
        w += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
    return w


def fit(sample: pd.DataFrame) -> ToxicityModel:
    """Fits the field and the document score on labelled texts; without any, every score is one half.

    Only documents are labelled, so tokens get their tags first: toxic are those in toxic documents
    whose word or stem is much more frequent there. The field learns from windows of these.
    """
    sample = sample.drop_duplicates()  # else the words of an often copied text would seem typical
    texts = [t.split() for t in sample["text"]]
    labels = sample["label"].to_numpy(float)
    transition = np.zeros((2, 2))
    if not sum(map(len, texts)):
        return ToxicityModel({}, np.zeros(1), transition, np.zeros(2))
    marking, rows = marking_features(texts, labels)
    ids = FeatureIds(rows)
    marked = np.zeros(len(rows) + 1, bool)
    marked[[rows[name] for name in marking]] = True
    lengths = np.array([len(t) for t in texts])
    features = np.array([ids[w] for words in texts for w in words], np.int32).reshape(-1, FEATURES)
    gold = (marked[features].any(1) & (np.repeat(labels, lengths) == 1)).astype(float)
    windows = np.array([min(WINDOW, n - at) for n in lengths for at in range(0, n, WINDOW)])
    chains = Chains(windows)
    follows = np.ones(len(gold), bool)
    follows[np.cumsum(windows) - windows] = False
    after = np.flatnonzero(follows)
    seen = np.bincount((2 * gold[after - 1] + gold[after]).astype(int), minlength=4).reshape(2, 2)
    weights = np.full(len(marked), np.log((gold.mean() + 1e-6) / (1 - gold.mean() + 1e-6)) / FEATURES)
    squares, pair_squares = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(ROUNDS):
        chances, pairs = chains.marginals(weights[features].sum(1), transition)
        error = gold - chances
        slope = sum(np.bincount(features[:, i], error, len(weights)) for i in range(FEATURES)) - 0.01 * weights
        pair_slope = seen - pairs - 0.01 * transition
        squares += slope ** 2
        pair_squares += pair_slope ** 2
        weights += slope / np.sqrt(squares)
        transition += 0.5 * pair_slope / np.sqrt(pair_squares)
    chances, _ = Chains(lengths).marginals(weights[features].sum(1), transition)
    return ToxicityModel(rows, weights, transition, _fit_logistic(_toxic_mass(chances, lengths), labels))


class Emissions(dict):
    """The field's log-odds of every token met so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, token: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        rows, weights = self.model.rows, self.model.weights
        value = self[token] = float(sum(weights[rows.get(name, 0)] for name in word_features(token)))
        return value


def score_texts(model: ToxicityModel, emissions: Emissions, texts: pd.Series) -> pd.DataFrame:
    """Scores from 0 to 1 and the character spans of tokens that are more likely toxic than not."""
    values, lengths = [], []
    for text in texts:
        words = (text or "").split()
        values.append(np.fromiter(map(emissions.__getitem__, words), float, len(words)))
        lengths.append(len(words))
    lengths = np.array(lengths, np.int64)
    chances, _ = Chains(lengths).marginals(np.concatenate([np.zeros(0), *values]), model.transition)
    score = 1 / (1 + np.exp(-(model.calibration[0] + model.calibration[1] * _toxic_mass(chances, lengths))))
    spans: list[list[dict]] = [[] for _ in lengths]
    toxic = np.flatnonzero(chances >= 0.5)
    ends = np.cumsum(lengths)
    owner = np.searchsorted(ends, toxic, "right")
    for doc in np.unique(owner):
        places = [m.span() for m in WORD.finditer(texts.iloc[doc])]
        for token in toxic[owner == doc] - (ends[doc] - lengths[doc]):
            start, end = places[token]
            spans[doc].append({"start": start, "end": end})
    return pd.DataFrame({"score": score, "spans": spans})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, spans)`` for every row: the whole text is tagged, null and empty texts have
    no spans and the lowest score. Spans are character offsets."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    cache: dict[str, Emissions] = {}

    @F.pandas_udf(SPANS)
    def tagged(texts: pd.Series) -> pd.DataFrame:
        emissions = cache.setdefault("words", Emissions(shared.value))
        parts = [score_texts(shared.value, emissions, texts.iloc[i:i + 2000]) for i in range(0, len(texts), 2000)]
        return pd.concat(parts, ignore_index=True)

    return docs.select("doc_id", tagged("text").alias("tagged")).select("doc_id", "tagged.*")
