"""Exact top-k search by inner product as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
PIVOTS = 64
RINGS = 16
BLOCK_ROWS = 20_000
QUERY_BLOCK_ROWS = 20_000
BROADCAST_ROWS = 1_000_000
EXACT_FLOAT = 2 ** 53


def integer_vectors(rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(vec_id, v)`` with every component as floor(256 x), and the columns in ``keep``.

    Rows whose vector is null or holds a null, infinite or undefined component are left out, as are
    rows without an id. What is too large for a long becomes the largest long, and so do scores.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(x.isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda c: F.floor(c * SCALE)).alias("v"), *keep)


def vector_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros, which add nothing to a product."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows of a with all rows of b, by floating point where that is exact."""
    largest = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * a.shape[1]
    if largest < EXACT_FLOAT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    if largest < 2.0 ** 62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.T.astype(object), -(1 << 63), (1 << 63) - 1).astype(np.int64)


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest pivot and its distance."""
    squares = (points ** 2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots ** 2).sum(1)
    cell = squares.argmin(1)
    return cell, np.linalg.norm(points - pivots[cell], axis=1)


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k best scores, ties to the smaller id, without the row's own id."""
    others = ids[None, :] != own[:, None]
    if scores.shape[1] > k:
        floor = np.partition(np.where(others, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k]
        others &= scores >= floor[:, None]
    row, column = np.nonzero(others)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row, "left")
    return row[place < k], column[place < k]


def top_k(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query, itself left out.

    Both tables come from :func:`integer_vectors`. Returns ``(query_id, rank, vec_id, score)``,
    ties going to the smaller vec_id; a query with fewer candidates gets all of them, and with no
    data or no queries the result is empty. A repeated query counts once (the least vector, if they
    differ), repeated data as often as it comes.

    Up to ``PIVOTS`` data rows serve as pivots. Data is grouped by nearest pivot and, within that
    cell, by distance to it. A summary of each group (rows, largest distance r) bounds its products
    with a query q to q.p - |q|r .. q.p + |q|r, so the summaries alone give a score that k other
    rows are sure to reach; q is then sent only to groups that can reach it. Large groups are split
    into blocks of about ``BLOCK_ROWS`` rows, and the queries that meet a block into blocks as
    well, so no task grows with a common vector. Blocks keep their k best; those are merged.
    """
    spark = data.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    width = max(data.agg(F.max(F.size("v"))).first()[0] or 0, queries.agg(F.max(F.size("v"))).first()[0] or 0)
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    result = "query_id long, rank int, vec_id long, score long"
    if sample.empty:
        return spark.createDataFrame([], result)
    pivots = np.unique(vector_matrix(sample["v"], width).astype(float), axis=0)
    distances = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    ring_width = max(1.0, float(distances.max()) / RINGS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            cell, distance = nearest_pivot(vector_matrix(rows["v"], width).astype(float), pivots)
            ring = np.minimum(distance / ring_width, RINGS - 1).astype(int)
            yield rows.assign(part=cell * RINGS + ring, distance=distance)

    placed = data.mapInPandas(place, "vec_id long, v array<long>, part long, distance double")
    summary = placed.groupBy("part").agg(F.count("*").alias("rows"), F.max("distance").alias("radius")).toPandas()
    parts, counts = summary["part"].to_numpy(), summary["rows"].to_numpy()
    radii, centres = summary["radius"].to_numpy(), pivots[summary["part"].to_numpy() // RINGS]
    blocks = -(-counts // BLOCK_ROWS)
    query_blocks = -(-queries.count() // QUERY_BLOCK_ROWS) or 1
    own = data.join(queries.select(F.col("vec_id")), "vec_id", "left_semi").groupBy("vec_id").count()
    own_rows = own.agg(F.max("count")).first()[0] or 0

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            q = vector_matrix(rows["v"], width).astype(float)
            middle, reach = q @ centres.T, np.linalg.norm(q, axis=1)[:, None] * radii
            order = np.argsort(reach - middle, axis=1)
            # More than k, since the query itself may be among the counted rows.
            enough = (np.cumsum(counts[order], axis=1) >= k + own_rows).argmax(1)
            sure = np.take_along_axis(middle - reach, order, 1)[np.arange(len(q)), enough]
            sure = np.where(counts.sum() >= k + own_rows, sure, -np.inf)
            slack = 1e-9 * (np.abs(middle) + reach) + 1e-6
            at, group = np.nonzero(middle + reach + slack >= sure[:, None])
            yield pd.DataFrame({"vec_id": rows["vec_id"].to_numpy()[at], "v": rows["v"].to_numpy()[at],
                                "part": parts[group], "blocks": blocks[group]})

    def solve(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            ids, matrix = held["vec_id"].to_numpy(), vector_matrix(held["v"], width)
            for at in range(0, len(asked), 256):
                some = asked.iloc[at:at + 256]
                own, scores = some["vec_id"].to_numpy(), exact_products(vector_matrix(some["v"], width), matrix)
                row, column = _best(scores, ids, own, k)
                out.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": scores[row, column]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    per_part = F.create_map(*(F.lit(int(x)) for pair in zip(parts, blocks) for x in pair))
    asked = queries.mapInPandas(send, "vec_id long, v array<long>, part long, blocks long").select(
        "vec_id", "v", "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(int(query_blocks))).cast("int").alias("query_block"))
    # Data goes only to those blocks of queries of which some need its part.
    wanted = asked.select(*(F.col(c).alias(c) for c in ("part", "query_block"))).distinct()
    if query_blocks * PIVOTS * RINGS <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    held = placed.join(wanted, "part").select(
        "vec_id", "v", "part", F.pmod(F.xxhash64("vec_id"), per_part[F.col("part")]).alias("block"), "query_block")
    keys = ["part", "block", "query_block"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(
        solve, "query_id long, vec_id long, score long")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    merged = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "row"))
    return merged.select("query_id", (F.col("at") + 1).alias("rank"), F.col("row.vec_id").alias("vec_id"),
                         (-F.col("row.minus")).alias("score"))
