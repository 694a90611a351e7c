"""Packing documents into as few sequences as possible, planned over the histogram of lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ID_BYTES, word_encoder
from cohortlens.session import unique_folder

SEPARATOR = bytes(ID_BYTES)  # token id 0 ends every document
PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("part", pa.int32()), ("place", pa.int64())])
BATCH_BYTES = 16 << 20
UNUSED = 1 << 60  # more empty sequences than any plan can fill
SLOTS = "length long, from_rank long, to_rank long, each long, first_sequence long, first_offset long"


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places ``counts[length]`` pieces of each length, longest first, each where the least room is left.

    Sequences with equal room are handled together, so the work depends on the number of different
    lengths and not on the number of pieces. A row of the plan (see ``SLOTS``) says where the pieces of
    one length with ranks ``from_rank`` to ``to_rank`` go: ``each`` of them side by side into each
    sequence from ``first_sequence`` on, starting at ``first_offset``.
    """
    slots = []
    rooms, sequences = [capacity], {capacity: [(0, UNUSED)]}
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            room = rooms[bisect_left(rooms, length)]
            first, available = sequences[room].pop()
            each = min(room // length, counts[length] - rank)
            used = min(available, (counts[length] - rank) // each)
            slots.append((length, rank, rank + used * each, each, first, capacity - room))
            rank += used * each
            for left, start, n in ((room, first + used, available - used), (room - each * length, first, used)):
                if n and left:
                    if left not in sequences:
                        insort(rooms, left)
                    sequences.setdefault(left, []).append((start, n))
            if not sequences[room]:
                del sequences[room], rooms[bisect_left(rooms, room)]
    return slots


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Every document as pieces of at most ``capacity`` ids, numbered by length within its partition.

    The numbers (``part``, ``place``) hold only once the rows are written, since a repeated task may
    see its input in another order.
    """

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_encoder(tokenizer).encode, TaskContext.get().partitionId()
        places: Counter[int] = Counter()
        rows, size = [], 0

        def flush() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + SEPARATOR
                for piece, at in enumerate(range(0, len(ids), capacity * ID_BYTES)):
                    own = ids[at:at + capacity * ID_BYTES]
                    length = len(own) // ID_BYTES
                    rows.append((doc_id, piece, at // ID_BYTES, length, own, part, places[length]))
                    places[length] += 1
                size += len(ids)
                if size > BATCH_BYTES:
                    yield flush()
                    rows, size = [], 0
        yield flush()

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(worker, "doc_id long, piece int, start long, length long, ids binary, part int, place long")


def pack_best_fit(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens by best fit; one row per piece.

    A document is its token ids and a closing id 0; a null or empty text is that id alone. Only longer
    documents are cut, into pieces of ``capacity`` tokens and a rest. Columns: ``doc_id``, ``piece``
    (from 0), ``start`` (ids of the document before it), ``length``, ``ids`` (packed little-endian
    unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (place in the sequence). Repeated rows are
    packed as often as they come, null ids stay null, and extra columns are left out.

    The pieces are written once to the shared checkpoint folder. Only how many there are of each length
    reaches the driver, at most ``capacity`` numbers, where :func:`plan_slots` plans the sequences. Each
    piece then takes the slot of its rank among all pieces of its length. The rank is its place within
    its own partition plus the pieces of earlier partitions, so one frequent length never gathers in a task.
    """
    spark = docs.sparkSession
    folder = unique_folder(spark, "best-fit")
    cut_documents(docs, tokenizer, capacity).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    counts.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = spark.createDataFrame(pd.DataFrame(plan_slots(histogram, capacity), columns=SLOTS.replace(" long", "").split(", ")), SLOTS)

    ranked = pieces.join(counts.select("part", "length", "before"), ["part", "length"]).withColumn(
        "rank", F.col("place") + F.col("before"))
    # The plan's size depends on the capacity alone, so every executor can hold it.
    placed = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("from_rank"))
                         & (F.col("rank") < F.col("to_rank"))).drop(slots["length"])
    nth = F.col("rank") - F.col("from_rank")
    return placed.select("doc_id", "piece", "start", "length", "ids",
                         (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                         (F.col("first_offset") + nth % F.col("each") * F.col("length")).alias("offset"))
