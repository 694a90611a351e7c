"""The prefix trie against a plain walk over all beginnings, on conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, key int"


def brute_force(rows):
    """Nodes as (depth, conv_id, parent, members, children, leaves, saved characters, ids that end there)."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(set)
    for conv_id, own in turns.items():
        own = tuple((role, text) for *_, role, text in sorted(own, key=lambda t: t[:3]))
        turns[conv_id] = own
        for depth in range(len(own) + 1):
            members[own[:depth]].add(conv_id)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(map(str, sorted(i for i in ids if turns[i] == path)))
        out.append((len(path), min(ids), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves),
                    saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out, key=str)


def made_up(seed):
    rng = random.Random(seed)
    rows = []
    for conv_id in range(400):
        shared = rng.choice([0, 0, 2, 9, 30])
        turns = [("user", f"turn {i} é" * (i % 3)) for i in range(shared)]
        turns += [(rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", None, ""])) for _ in range(rng.randint(0, 4))]
        rows += [(conv_id + (1 << 60), i if i else None, role, text, "clash", 1) for i, (role, text) in enumerate(turns)]
    return rows + [(None, 1, "user", "no conversation", "clash", 1), (7, 1, "user", "twice", "", 1), (7, 1, "user", "twice", "", 1)]


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_trie_equals_a_plain_walk(spark, monkeypatch, batch_rows):
    monkeypatch.setattr(prefix_trie, "SHARE", 3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = made_up(batch_rows)
        random.Random(1).shuffle(rows)
        paths = prefix_trie.conversation_paths(spark.createDataFrame(rows, SCHEMA).repartition(4)).checkpoint()
        nodes = prefix_trie.prefix_trie(paths).join(prefix_trie.ends_digests(paths), "key", "left")
        got = nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_characters",
                           "ends_sha256").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, got), key=str) == brute_force(rows)


def test_no_conversations_and_one_without_turns(spark):
    none = prefix_trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert prefix_trie.prefix_trie(none).count() == 0 and prefix_trie.ends_digests(none).count() == 0
    empty = spark.range(3).select(F.col("id").alias("conv_id"), F.lit(b"").alias("path"))
    [root] = prefix_trie.prefix_trie(empty).collect()
    assert (root.depth, root.conv_id, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (0, 0, None, 3, 0, 1)
