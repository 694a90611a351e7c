"""Near-duplicate documents by SimHash fingerprints, found with a pigeonring filter."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.graph import connected_components

BITS = 64
SEED = 42


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, highest bit first.

    Unpacked bits are added as eight-byte words, up to 255 rows at a time, so that no byte
    overflows into its neighbour.
    """
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of the hashes; zero for none."""
    if not len(hashes):
        return 0
    return int.from_bytes(np.packbits(2 * bit_counts(hashes) > len(hashes)).tobytes(), "big")


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words split at ASCII white space; a text with fewer words
    than a shingle is one shingle, and one without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
    return majority_bits(np.frombuffer(digests, ">u8"))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """(shift, width) of ``count`` nearly equal segments of a fingerprint, in ring order."""
    widths = [BITS // count + (i < BITS % count) for i in range(count)]
    return [(sum(widths[:i]), w) for i, w in enumerate(widths)]


def _mask(segments: list[tuple[int, int]], first: int, length: int) -> int:
    """A signed mask over ``length`` consecutive segments of the ring."""
    mask = sum(((1 << w) - 1) << s for s, w in (segments[(first + i) % len(segments)] for i in range(length)))
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _signed_bit(bit: int) -> int:
    return -(1 << 63) if bit == 63 else 1 << bit


def similar_fingerprints(nodes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints at most ``max_bits`` bits apart.

    ``nodes`` has one distinct fingerprint per row in column ``fp``. With ``max_bits + 1``
    segments on a ring, some segment starts a chain whose first k segments differ in fewer than k
    bits, for every k (the strong pigeonhole principle). The first two links of the chain are
    looked up by equality: one side lists its pair of segments, the other the same pair with no
    or one bit of the second segment turned. Longer chains are tested on what the join finds, and
    the whole distance last. A pair may be returned more than once.
    """
    segments = _segments(max_bits + 1)
    ring = range(len(segments))
    pair = min(2, len(segments))
    exact, turned = [], []
    for i in ring:
        two = F.col("fp").bitwiseAND(F.lit(_mask(segments, i, pair)))
        exact.append(F.struct(F.lit(i).alias("i"), two.alias("key")))
        turned.append(F.struct(F.lit(i).alias("i"), two.alias("key")))
        if pair == 2:
            shift, width = segments[(i + 1) % len(segments)]
            turned += [F.struct(F.lit(i).alias("i"), two.bitwiseXOR(F.lit(_signed_bit(shift + b))).alias("key"))
                       for b in range(width)]
    # Each row becomes dozens, so the few partitions that hold the rows themselves would be too few.
    nodes = nodes.repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("fp"))
    left = nodes.select(F.col("fp").alias("a"), F.explode(F.array(*turned)).alias("k")).select("a", "k.*")
    right = nodes.select(F.col("fp").alias("b"), F.explode(F.array(*exact)).alias("k")).select("b", "k.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = F.lit(True)
    for k in range(3, len(segments)):
        mask = F.element_at(F.array(*(F.lit(_mask(segments, i, k)) for i in ring)), F.col("l.i") + 1)
        near = near & (F.bit_count(differing.bitwiseAND(mask)) < k)
    near = near & (F.bit_count(differing) <= max_bits)
    same = (F.col("l.key") == F.col("r.key")) & (F.col("l.i") == F.col("r.i")) & (F.col("a") < F.col("b"))
    return left.alias("l").join(right.alias("r"), same & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits`` differing bits
    reach. Documents with equal fingerprints are one node, so large groups of copies cost no more
    than one document; texts without words share fingerprint zero. Rows with a null doc_id get
    their group's id but never name a group; repeated rows are returned as often as they come.
    """
    hashed = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")).checkpoint()
    nodes = hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(similar_fingerprints(nodes.select("fp"), max_bits))
    grouped = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(named, "root").select("fp", "component_id")
    return hashed.join(names, "fp").select("doc_id", "fp", "component_id")
