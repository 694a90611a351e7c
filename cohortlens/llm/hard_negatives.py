"""Hard negatives for embedding training, found with cover trees over norm-augmented vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.knn import exact_products, nearest_pivot, vector_matrix

PIVOTS = 64
BLOCK_ROWS = 4_096
ANCHOR_BLOCK_ROWS = 8_192
LEAF_ROWS = 16
BROADCAST_ROWS = 1_000_000
ANY_SCORE = -(1 << 63), (1 << 63) - 1


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a ** 2).sum(1)[:, None] - 2 * a @ b.T + (b ** 2).sum(1), 0))


def _net(points: np.ndarray, rows: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of rows around centres that are more than ``reach`` apart; every row lies within it of its own."""
    # Measured from one of the rows, so that rounding stays small beside their distances.
    near, left = points[rows] - points[rows[0]], np.arange(len(rows))
    while len(left):
        ahead = left[:256]
        within = _distances(near[ahead], near[ahead]) <= reach
        free, picked = np.ones(len(ahead), bool), []
        for i in range(len(ahead)):
            if free[i]:
                picked.append(i)
                free &= ~within[i]
        apart = _distances(near[left], near[ahead[picked]])
        apart[picked, np.arange(len(picked))] = -1
        owner, covered = apart.argmin(1), apart.min(1) <= reach
        order = np.argsort(np.where(covered, owner, len(picked)), kind="stable")[:covered.sum()]
        groups = np.split(rows[left[order]], np.flatnonzero(np.diff(owner[order])) + 1)
        yield from zip(groups, rows[ahead[picked]])
        left = left[~covered]


class Level(NamedTuple):
    centres: np.ndarray
    radii: np.ndarray
    parents: np.ndarray
    leaves: np.ndarray  # places of this level's leaves


class CoverTree:
    """Rows under centres whose distance from each other halves from level to level.

    A further component brings all vectors to the same length, as inner products are then distances.
    The covering radius r of a node with centre c bounds the product of any row below it with a query
    q to q.c - |q|r .. q.c + |q|r.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.plain = vectors.astype(float)
        squares = (self.plain ** 2).sum(1)
        points = np.column_stack([self.plain, np.sqrt(squares.max() - squares)])
        self.levels: list[Level] = []
        self.leaf_rows: list[np.ndarray] = []
        nodes = [(np.arange(len(ids)), 0, 0)]
        while nodes:
            below, radii, leaves = [], [], []
            for at, (rows, centre, _) in enumerate(nodes):
                radii.append(np.linalg.norm(points[rows] - points[centre], axis=1).max())
                if len(rows) <= LEAF_ROWS or radii[-1] == 0:
                    leaves.append(at)
                    self.leaf_rows.append(rows)
                else:
                    below += [(own, c, at) for own, c in _net(points, rows, radii[-1] / 2)]
            _, centres, parents = zip(*nodes)
            self.levels.append(Level(np.array(centres), np.array(radii), np.array(parents), np.array(leaves, int)))
            nodes = below

    def leaf_bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest product of each query with the rows of each leaf; (inf, -inf) where a node
        above the leaf lies outside low .. high."""
        length = np.linalg.norm(queries, axis=1)[:, None]
        inside, least, greatest = np.ones((len(queries), 1), bool), [], []
        for level in self.levels:
            middle, reach = queries @ self.plain[level.centres].T, length * level.radii
            reach = reach + 1e-9 * (np.abs(middle) + reach) + 1e-6
            inside = inside[:, level.parents] & (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
            at = level.leaves
            least.append(np.where(inside[:, at], middle[:, at] - reach[:, at], np.inf))
            greatest.append(np.where(inside[:, at], middle[:, at] + reach[:, at], -np.inf))
        return np.hstack(least), np.hstack(greatest)

    def best(self, query: np.ndarray, allowed: np.ndarray, least: np.ndarray, greatest: np.ndarray,
             low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best allowed rows with scores in low .. high, ties to the smaller id.

        Leaves are read best first, and no further once k rows beat whatever the others may hold.
        """
        leaves = np.flatnonzero((greatest >= low) & (least <= high))
        leaves = leaves[np.argsort(-greatest[leaves])]
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        at, step = 0, 4 * k
        while at < len(leaves) and (len(ids) < k or scores[-1] <= greatest[leaves[at]]):
            rows = np.concatenate([self.leaf_rows[leaf] for leaf in leaves[at:at + step]])
            rows = rows[allowed[rows]]
            found = exact_products(query[None], self.vectors[rows])[0]
            fits = (found >= low) & (found <= high)
            ids, scores = np.append(ids, self.ids[rows[fits]]), np.append(scores, found[fits])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores, at, step = ids[order], scores[order], at + step, 2 * step
        return ids, scores


def _search_block(asked: pd.DataFrame, tree: CoverTree, width: int, same_label: bool, k: int) -> Iterator[pd.DataFrame]:
    """The k best rows of one block for every window of every anchor."""
    for start in range(0, len(asked), 128):
        some = asked.iloc[start:start + 128]
        queries = vector_matrix(some["v"], width)
        least, greatest = tree.leaf_bounds(queries.astype(float), np.array([min(x) for x in some["low"]], float),
                                           np.array([max(x) for x in some["high"]], float))
        for i, (own, label, tags, lows, highs) in enumerate(
                zip(some["vec_id"], some["label"], some["tag"], some["low"], some["high"])):
            allowed = ((tree.labels == label) == same_label) & (tree.ids != own)
            for tag, low, high in zip(tags, lows, highs):
                ids, scores = tree.best(queries[i], allowed, least[i], greatest[i], low, high, k)
                yield pd.DataFrame({"anchor_id": own, "tag": tag, "vec_id": ids, "score": scores})


class CoverForest:
    """All rows in blocks of bounded size, each of which gets its own cover tree where it is searched.

    Up to ``PIVOTS`` rows serve as the top level: rows go to the nearest, and the covering radius of
    each pivot tells which anchors need its rows. The rows of one pivot are dealt over blocks of
    about ``BLOCK_ROWS``, so a vector that is repeated very often fills many blocks, not one.
    """

    def __init__(self, vectors: DataFrame):
        self.width = vectors.agg(F.max(F.size("v"))).first()[0] or 0
        sample = vectors.select("vec_id", "v").orderBy(F.xxhash64("vec_id"), "vec_id", "v").limit(PIVOTS).toPandas()
        self.pivots = pivots = np.unique(vector_matrix(sample["v"], self.width).astype(float), axis=0)
        width = self.width

        def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                part, distance = nearest_pivot(vector_matrix(rows["v"], width).astype(float), pivots)
                yield rows.assign(part=part, distance=distance)

        self.placed = vectors.select("vec_id", "label", "v").mapInPandas(
            nearest, "vec_id long, label long, v array<long>, part long, distance double") if len(pivots) else None
        if self.placed is not None:
            self.parts = self.placed.groupBy("part").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).toPandas()

    def search(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """``(anchor_id, tag, rank, vec_id, score)``: for each window of each anchor the k best rows.

        ``anchors`` has ``vec_id``, ``label``, ``v`` and the arrays ``tag``, ``low`` and ``high``, one
        entry per window; a row counts if its score lies in low .. high and its label is the anchor's
        (``same_label``) or another. The anchor's own id never counts.
        """
        parts, width = self.parts["part"].to_numpy(), self.width
        centres, radii = self.pivots[parts], self.parts["radius"].to_numpy()
        blocks = -(-self.parts["rows"].to_numpy() // BLOCK_ROWS)
        anchor_blocks = -(-anchors.count() // ANCHOR_BLOCK_ROWS) or 1

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                q = vector_matrix(rows["v"], width).astype(float)
                middle, reach = q @ centres.T, np.linalg.norm(q, axis=1)[:, None] * radii
                reach = reach + 1e-9 * (np.abs(middle) + reach) + 1e-6
                low, high = (np.array([pick(x) for x in rows[c]], float)[:, None] for c, pick in (("low", min), ("high", max)))
                at, part = np.nonzero((middle + reach >= low) & (middle - reach <= high))
                yield rows.iloc[at].assign(part=parts[part], blocks=blocks[part])

        windows = "vec_id long, label long, v array<long>, tag array<long>, low array<long>, high array<long>"
        asked = anchors.select("vec_id", "label", "v", "tag", "low", "high").mapInPandas(
            send, f"{windows}, part long, blocks long").withColumn("anchor_block", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)))
        # Rows go only to those blocks of anchors of which some need them.
        wanted = asked.select(*(F.col(c).alias(c) for c in ("part", "blocks", "anchor_block"))).distinct()
        if anchor_blocks * PIVOTS <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        held = self.placed.join(wanted, "part").withColumn("block", F.pmod(F.xxhash64("vec_id", "v"), F.col("blocks")))
        asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        keys = ["part", "block", "anchor_block"]
        found = "anchor_id long, tag long, vec_id long, score long"

        def solve(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(asked) and len(rows):
                tree = CoverTree(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vector_matrix(rows["v"], width))
                out = [x for x in _search_block(asked, tree, width, same_label, k) if len(x)]
            return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in found.split(", ")}, dtype="int64")

        best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(solve, found)
        order = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
        return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that are not too good.

    Both tables come from :func:`cohortlens.llm.knn.integer_vectors` with ``label`` kept; rows without
    a label take no part. A row's score is its inner product with the anchor; higher scores come
    first, ties by smaller ``vec_id``. The positives are the first ``positives`` other rows of the
    anchor's label. Negatives have another label and a score between ``low_percent`` and ``high_percent``
    per cent of the positive's; the first ``negatives`` are returned as ``(anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score)``. A positive without such rows, as one with a
    negative score, gives none. A repeated anchor or positive counts once (the least of its versions, if
    they differ), other repeated rows as often as they come. Vectors of different lengths count as
    filled up with zeros.
    """
    spark = vectors.sparkSession
    vectors, anchors = (t.where("label IS NOT NULL").select("vec_id", F.col("label").cast("long").alias("label"), "v")
                        for t in (vectors, anchors))
    forest = CoverForest(vectors)
    if forest.placed is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    one = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*").checkpoint()
    lowest, highest = (F.array(F.lit(x)) for x in ANY_SCORE)
    near = forest.search(one.select("*", F.array(F.lit(0).cast("long")).alias("tag"), lowest.alias("low"), highest.alias("high")),
                         same_label=True, k=positives)
    near = near.groupBy("anchor_id", F.col("vec_id").alias("positive_id")).agg(F.max("score").alias("positive_score")).checkpoint()

    score = F.col("positive_score").cast("decimal(19,0)")
    window = F.struct(F.col("positive_id").alias("tag"), F.ceil(score * low_percent / 100).cast("long").alias("low"),
                      F.floor(score * high_percent / 100).cast("long").alias("high"))
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("w"))
    hard = forest.search(one.join(windows, "vec_id").select("vec_id", "label", "v", "w.tag", "w.low", "w.high"),
                         same_label=False, k=negatives)
    return hard.withColumnRenamed("tag", "positive_id").join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
