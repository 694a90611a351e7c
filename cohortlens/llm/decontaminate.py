"""Finding benchmark passages in documents by SimHash over item-sized windows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.simhash import majority_bits

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Windows this similar to an item are about 9 bits from it, and practically never more than this.
RADIUS = 20
BLOCKS = 8  # of a byte each: fingerprints within RADIUS bits have a block within RADIUS // BLOCKS bits
BLOCK_CHARACTERS = 20_000_000  # of benchmark text held by a worker at a time
FILTER_BITS = 22
CACHED_WORDS = 500_000
LEAKS = "array<struct<item_id long, start_word int, words int, similarity double>>"


class WordHashes(dict):
    """64-bit hashes of words without case and outer punctuation; zero if nothing is left."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = word.lower()
        while plain and not plain[-1].isalnum():
            plain = plain[:-1]
        while plain and not plain[0].isalnum():
            plain = plain[1:]
        found = self[word] = xxhash.xxh64_intdigest(plain) if plain else 0
        return found


WORDS = WordHashes()


def shingle_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's word shingles, and each shingle's first word among white-space words."""
    words = (text or "").split()
    hashes = np.fromiter(map(WORDS.__getitem__, words), np.uint64, len(words))
    at = np.flatnonzero(hashes)
    hashes = hashes[at]
    count = max(0, len(hashes) - SHINGLE_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for i in range(SHINGLE_WORDS):
        out = (out ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out, at[:count]


@dataclass
class Item:
    item_id: int
    counts: Counter
    size: int


class LeakIndex:
    """The items of one benchmark block: their shingles, fingerprints and shingle weights.

    ``used`` says how many of the whole benchmark's ``total`` items hold each shingle of the block.
    """

    def __init__(self, items: pd.DataFrame, used: dict[int, int], total: int):
        self.items, shingles = [], []
        for item_id, text in items.itertuples(index=False):
            hashes, _ = shingle_hashes(text)
            if len(hashes):
                self.items.append(Item(int(item_id), Counter(hashes.tolist()), len(hashes)))
                shingles.append(hashes)
        sizes = np.array([len(s) for s in shingles], np.int64)
        every = np.concatenate(shingles) if shingles else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.keys = every[order]
        self.owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = (np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[every & np.uint64((1 << FILTER_BITS) - 1)] = True
        self.prints = np.array([majority_bits(s) for s in shingles], np.uint64)
        self.rarity = float(np.log1p(total))
        self.weights = {h: float(np.log1p(total / n)) for h, n in used.items()}
        bits = self.prints.astype(">u8").view(np.uint8).reshape(-1, BLOCKS)
        self.blocks = [[np.flatnonzero(np.bitwise_count(bits[:, b] ^ np.uint8(v)) <= RADIUS // BLOCKS) for v in range(256)]
                       for b in range(BLOCKS)]

    def windows(self, hashes: np.ndarray) -> np.ndarray:
        """Distinct ``(first shingle, shingles)`` windows that line up with an item at a shared shingle.

        A window that shares no shingle with an item can't be similar to it, so it needs no fingerprint.
        """
        at = np.flatnonzero(self.present[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        low, high = np.searchsorted(self.keys, hashes[at], "left"), np.searchsorted(self.keys, hashes[at], "right")
        matches = high - low
        entry = np.repeat(low - np.cumsum(matches) + matches, matches) + np.arange(matches.sum())
        start = np.maximum(np.repeat(at, matches) - self.place[entry], 0)
        sizes = np.array([item.size for item in self.items], np.int64)[self.owner[entry]]
        return np.unique(np.stack([start, sizes], 1), axis=0)

    def near(self, fingerprint: int) -> np.ndarray:
        """All items within ``RADIUS`` bits, by way of the blocks that must then be close."""
        found = [self.blocks[b][v] for b, v in enumerate(fingerprint.to_bytes(8, "big"))]
        some = np.unique(np.concatenate(found))
        return some[np.bitwise_count(self.prints[some] ^ np.uint64(fingerprint)) <= RADIUS]

    def similarity(self, item: Item, window: Counter) -> float:
        """Weighted Jaccard similarity of two shingle multisets.

        An item's shingles weigh more the fewer items hold them; those it lacks weigh as much as the rarest.
        """
        weights, rarity = self.weights, self.rarity
        shared = sum(weights[h] * min(n, window[h]) for h, n in item.counts.items())
        either = sum((weights[h] if h in item.counts else rarity) * n for h, n in (item.counts | window).items())
        return shared / either if either else 0.0

    def leaks(self, text: str | None) -> list[dict]:
        """The best matching window of every item found in the text."""
        hashes, words = shingle_hashes(text)
        if not len(hashes) or not self.items:
            return []
        best: dict[int, dict] = {}
        for start, size in self.windows(hashes).tolist():
            window = hashes[start:start + size]
            counts = Counter(window.tolist())
            for i in self.near(majority_bits(window)).tolist():
                item = self.items[i]
                similarity = self.similarity(item, counts)
                if similarity >= SIMILARITY and similarity > best.get(i, {"similarity": 0})["similarity"]:
                    length = int(words[start + len(window) - 1] - words[start]) + SHINGLE_WORDS
                    best[i] = {"item_id": item.item_id, "start_word": int(words[start]), "words": length,
                               "similarity": similarity}
        return list(best.values())


def _search(index: Broadcast) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.leaks(t) for t in texts], dtype=object)

    return leaks(F.col("text"))


def _distinct_shingles(text: str) -> Column:
    @F.pandas_udf("array<long>")
    def distinct(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(shingle_hashes(t)[0]).view(np.int64) for t in texts], dtype=object)

    return distinct(text)


def _searches(benchmark: DataFrame) -> Iterator[Column]:
    """For each block of the benchmark, the leaks of column ``text``.

    Shingles are counted over the whole benchmark first, so the blocks make no difference to what is found.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    shingles = items.select("block", _distinct_shingles("text").alias("shingles")).where(F.size("shingles") > 0).checkpoint()
    used = shingles.select("block", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("items"), F.collect_set("block").alias("blocks")).checkpoint()
    total = shingles.count()
    for block in range(blocks):
        own = used.where(F.array_contains("blocks", F.lit(block).cast("long"))).select("shingle", "items").toPandas()
        counts = dict(zip(own["shingle"].to_numpy().view(np.uint64).tolist(), own["items"].tolist()))
        part = items.where(F.col("block") == block).select("item_id", "text").toPandas()
        yield _search(benchmark.sparkSession.sparkContext.broadcast(LeakIndex(part, counts, total)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start_word, words, similarity)`` for every benchmark item in a document.

    An item is found where a window of its own length has a weighted similarity of at least 0.8 on
    five-word shingles, case and punctuation aside. Items and documents under five words take no
    part, nor do null ones. The benchmark is searched in blocks of bounded size, each in one pass
    over the documents without a shuffle; repeated rows are reported as often as they come.
    """
    found = None
    for leaks in _searches(benchmark):
        part = docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.union(part)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`find_leaks` reports; all columns stay."""
    for leaks in _searches(benchmark):
        docs = docs.where(F.size(leaks) == 0)
    return docs
