"""The trie of conversations that begin with the same turns, found by truncation peeling.

Training or serving a shared beginning once saves its tokens; the trie says where and how many.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import unique_folder

UNIT = 16  # bytes a turn: 12 of its hash and 4 of the length of its text
SHARE = 64  # partitions whose unfinished nodes one task of the next pass takes
MEASURES = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_characters")
NODES = pa.schema([("path", pa.binary()), ("key", pa.binary()), ("parent_key", pa.binary()), ("parent_conv_id", pa.int64()),
                   ("depth", pa.int32()), *((m, pa.int64()) for m in MEASURES), ("spread", pa.bool_())])
NODES_DDL = ("path binary, key binary, parent_key binary, parent_conv_id long, depth int, "
             + ", ".join(f"{m} long" for m in MEASURES) + ", spread boolean")


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``(conv_id, path)``: each conversation's turns in order, ``UNIT`` bytes each.

    Turns are ordered by ``turn``, a null first, then by role and text; a null role or text counts
    as empty. Repeated rows are turns of their own, and rows without a conv_id are left out. Texts
    stay behind: only the units of a conversation meet in one row.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    length = F.char_length(text)
    content = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    unit = F.concat(F.substring(content, 1, 24), F.lpad(F.hex(length), 8, "0"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), unit.alias("unit"))))
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("turns")).select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.unit", "")).alias("path"))


def path_key(path: bytes) -> bytes:
    """What names a node outside its task; equals ``unhex(md5(path))``."""
    return hashlib.md5(path).digest()


class Node:
    """What is known so far of the conversations that begin with a node's turns."""

    __slots__ = (*MEASURES, "spread", "complete")

    def __init__(self):
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_characters = None, 0, 0, 0, 0
        self.spread = self.complete = False

    def add(self, conv_id: int, n_convs: int, n_children: int, n_leaves: int, saved_characters: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_characters += saved_characters

    def measures(self) -> tuple[int, ...]:
        return self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_characters


Levels = defaultdict[int, dict[bytes, Node]]


def _common(a: bytes, b: bytes) -> bytes:
    """The turns that both paths begin with."""
    n = len(os.path.commonprefix([a, b]))
    return a[:n - n % UNIT]


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], bytes | None]]:
    """The rows of each batch with the first path of the batch after it."""
    held = []
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns)))
        if held and rows:
            yield held, rows[0][0]
        held = rows or held
    if held:
        yield held, None


def _peel(levels: Levels, waits) -> list[tuple]:
    """Completes the nodes that don't wait, from the greatest depth upwards, and returns their rows.

    The nodes of a depth are what ended there and what survived from below. Each gives up its last
    turn and joins the others with the same remaining turns.
    """
    done = []
    for depth in range(max(levels), -1, -1):
        for path in list(levels[depth]):
            node, parent = levels[depth][path], None
            if waits(path):
                node.spread = True
                continue
            del levels[depth][path]
            node.complete = True
            node.n_leaves = node.n_leaves or 1
            if path:
                node.saved_characters += (node.n_convs - 1) * int.from_bytes(path[-4:])
                parent = levels[depth - 1].setdefault(path[:-UNIT], Node())
                parent.add(node.conv_id, node.n_convs, 1, node.n_leaves, node.saved_characters)
            done.append((path, depth, node, parent))
    return [(None, path_key(path), path_key(path[:-UNIT]) if parent else None,
             parent.conv_id if parent and parent.complete else None, depth, *node.measures(), node.spread)
            for path, depth, node, parent in done]


def _peeler(first_pass: bool, last_pass: bool):
    """Peels one partition, whose rows come in the order of their paths.

    Nodes that later rows may still reach wait. At the end, those that other partitions may share are
    returned with their path for the next pass; in the last pass there are no other partitions.
    """

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels: Levels = defaultdict(dict)
        edges = []
        for rows, following in _with_next(batches):
            for path, *measures in rows:
                node = levels[len(path) // UNIT].setdefault(path, Node())
                node.add(*measures)
                node.spread |= not first_pass
            last = rows[-1][0]
            if not last_pass:
                edges = edges[:1] or [rows[0][0]]
            if following is not None:
                waiting = [*edges, _common(last, following)]
            else:
                waiting = [] if last_pass else [*edges, last]
            yield _batch(_peel(levels, lambda path: any(w.startswith(path) for w in waiting)))
        yield _batch([(path, None, None, None, depth, *node.measures(), True)
                      for depth, level in levels.items() for path, node in level.items()])

    return peel


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in NODES]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over ``paths``, which hold ``(conv_id, path)`` (:func:`conversation_paths`).

    A node is a sequence of turns that at least one conversation begins with; the root has none, and
    every conversation, also one without turns, is its member. Columns: ``key`` (MD5 of the node's
    path), ``depth``, ``conv_id`` (smallest member), ``parent_conv_id`` (the parent's, null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or below it) and
    ``saved_characters`` (over the same nodes: members but one, times the length of the last text).
    Without conversations there are no nodes.

    Equal conversations are counted before anything else. Ordered by path, a partition holds whole
    subtrees but for the nodes on its two edges. Those alone go on to a pass with
    fewer partitions, down to one that reads the edges of at most about ``SHARE`` others. A
    beginning shared by a third of all conversations therefore spreads over many tasks.
    """
    spark = paths.sparkSession
    folder = unique_folder(spark, "prefix-trie")
    left = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).select(
        "path", "conv_id", "n_convs", *(F.lit(0).cast("long").alias(m) for m in MEASURES[2:]))
    partitions, found = int(spark.conf.get("spark.sql.shuffle.partitions")), []
    while True:
        last = partitions <= 1
        dealt = left.coalesce(1) if last else left.repartitionByRange(partitions, "path")
        peeled = dealt.sortWithinPartitions("path").mapInArrow(_peeler(not found, last), NODES_DDL)
        peeled.write.parquet(f"{folder}/{len(found)}")
        found.append(spark.read.parquet(f"{folder}/{len(found)}"))
        if last:
            break
        left = found[-1].where("path IS NOT NULL").select("path", *MEASURES)
        partitions //= SHARE
    nodes = spark.read.parquet(*(f"{folder}/{n}" for n in range(len(found)))).where("path IS NULL")
    columns = ("key", "depth", "conv_id", "parent_conv_id", *MEASURES[1:])
    known = nodes.where("parent_conv_id IS NOT NULL OR parent_key IS NULL")
    # Parents that spread over batches were finished after some of their children.
    parents = nodes.where("spread").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("late_conv_id"))
    others = nodes.where("parent_conv_id IS NULL AND parent_key IS NOT NULL").join(parents, "parent_key").withColumn(
        "parent_conv_id", F.col("late_conv_id"))
    return known.select(*columns).unionByName(others.select(*columns))


def ends_digests(paths: DataFrame) -> DataFrame:
    """``(key, ends_sha256)`` of every node where conversations end: the SHA-256 of their ids as decimals,
    in ascending order, with commas between.

    Ids are joined where they lie after sorting, so of many equal conversations only a few long
    strings come together, and those are read one after the other.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids = rows["conv_id"].astype(str).groupby(rows["key"], sort=False)
            yield pd.DataFrame({"first": rows["conv_id"].groupby(rows["key"], sort=False).min(), "ids": ids.agg(",".join)}
                               ).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for rows in batches:
            done = []
            for at, ids in zip(rows["key"], rows["ids"]):
                if at == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, state.hexdigest())], columns=["key", "ends_sha256"])

    keyed = paths.select(F.unhex(F.md5("path")).alias("key"), "conv_id")
    chunks = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(
        join, "key binary, first long, ids string")
    return chunks.repartition("key").sortWithinPartitions("key", "first").mapInPandas(digest, "key binary, ends_sha256 string")
