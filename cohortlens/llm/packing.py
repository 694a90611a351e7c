"""Packing documents into fixed-length training sequences by harmonic classes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ID_BYTES, encoder

SEPARATOR = bytes(ID_BYTES)  # token id 0 ends every document
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
BATCH_BYTES = 16 << 20


def cut(tokens: int, capacity: int, waste: float) -> Iterator[tuple[int, int]]:
    """Cuts a document into ``(length, class)`` pieces; k pieces of class k fit one sequence.

    A rest joins its class when that leaves at most the share ``waste`` of its place unused;
    otherwise a piece that fills a place of the next class is cut off it first.
    """
    for _ in range(tokens // capacity):
        yield capacity, 1
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if k * rest < capacity * (1 - waste):
            k += 1
            yield capacity // k, k
            rest -= capacity // k
        else:
            yield rest, k
            rest = 0


class HarmonicPacker:
    """Fills sequences of one worker: a sequence of class k takes exactly k pieces of that class.

    Pieces wait only until their sequence is full, so at most k - 1 of each class are held.
    """

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // ID_BYTES
            yield doc_id, start, length, doc_tokens, self.next_sequence, offset, ids
            offset += length
        self.next_sequence += 1

    def add(self, piece: tuple, k: int) -> Iterator[tuple]:
        waiting = self.waiting[k]
        waiting.append(piece)
        if len(waiting) == k:
            yield from self._sequence(waiting)
            waiting.clear()

    def finish(self) -> Iterator[tuple]:
        """Packs what is left of all classes together, longest pieces first, each where it fits first."""
        room, bins = [], []
        for piece in sorted((p for w in self.waiting.values() for p in w), key=lambda p: -len(p[2])):
            length = len(piece[2]) // ID_BYTES
            at = next((i for i, r in enumerate(room) if r >= length), len(bins))
            if at == len(bins):
                room.append(self.capacity)
                bins.append([])
            room[at] -= length
            bins[at].append(piece)
        for pieces in bins:
            yield from self._sequence(pieces)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, waste: float = 1 / 32) -> DataFrame:
    """Packs every document into sequences of at most ``capacity`` tokens; one row per piece.

    A document is its token ids and a closing id 0; a null or empty text is that id alone. Columns:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (packed little-endian unsigned
    32-bit numbers). Each worker packs its own partition without a shuffle, so one source or one
    long document never gathers in a task, and at most about one sequence per partition is partly
    filled. Repeated rows are packed as often as they come; extra columns are left out.
    ``tokenizer`` is a vocabulary file that every worker can open.
    """

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 36)
        rows, size = [], 0

        def flush() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[] for _ in PIECES]
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + SEPARATOR
                total, start = len(ids) // ID_BYTES, 0
                for length, k in cut(total, capacity, waste):
                    piece = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                    rows.extend(packer.add((doc_id, start, piece, total), k))
                    start += length
                size += len(ids)
                if size > BATCH_BYTES:
                    yield flush()
                    rows, size = [], 0
        rows.extend(packer.finish())
        yield flush()

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(worker, "doc_id long, start long, length long, doc_tokens long, "
                                    "sequence_id long, offset long, ids binary")
