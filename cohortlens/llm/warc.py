"""Web archives: one Zstandard frame per WARC record, behind a shared dictionary."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import unique_folder

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_BYTES = 64 << 10
SAMPLE_PAGES, SAMPLE_BYTES = 500, 32 << 10
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 16 << 10
# An empty skippable frame. Spark's text writer ends each archive with it, and readers pass over it.
SPACER = "P*M\x18\x00\x00\x00\x00"
ID_PREFIX = "<urn:page:"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


class ArchiveError(ValueError):
    """An archive breaks its format."""


def skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary; with too few samples to train one, their plain text serves."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstd.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def build_record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit record that keeps only the HTTP headers."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {ID_PREFIX}{page_id}>",
        f"WARC-Target-URI: {' '.join(url.split())}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers += [f"WARC-Refers-To: {ID_PREFIX}{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> tuple[str, dict[str, str]]:
    first, *rest = lines.decode("utf-8").split("\r\n")
    pairs = [line.partition(":") for line in rest]
    if not all(colon for _, colon, _ in pairs):
        raise ArchiveError("a header line has no colon")
    return first, {name.lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """Splits a record and checks its version, lengths and, where it has the payload, the digest."""
    head, end, rest = record.partition(b"\r\n\r\n")
    version, headers = _headers(head)
    if not end or not version.startswith("WARC/1."):
        raise ArchiveError("not a WARC record")
    try:
        length, kind = int(headers["content-length"]), headers["warc-type"]
        page_id, digest = headers["warc-record-id"], headers["warc-payload-digest"].removeprefix("sha1:")
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ArchiveError(f"{page_id}: the block has not the stated length")
        http, _, payload = rest[:length].partition(b"\r\n\r\n")
        payload_bytes = int(_headers(http)[1]["content-length"])
    except KeyError as missing:
        raise ArchiveError(f"header {missing} is missing") from missing
    if kind == "response" and (len(payload) != payload_bytes or _base32_sha1(payload) != digest):
        raise ArchiveError(f"{page_id}: the payload has not the stated length or digest")
    refers_to = headers.get("warc-refers-to")
    return {"page_id": _page(page_id), "url": headers["warc-target-uri"], "record_type": kind, "payload_digest": digest,
            "payload_bytes": payload_bytes, "refers_to": _page(refers_to) if refers_to else None,
            "payload": payload if kind == "response" else None}


def _page(record_id: str) -> int | None:
    """The page's id; a page without one is recorded as None."""
    page = record_id.removeprefix(ID_PREFIX).removesuffix(">")
    return None if page == str(None) else int(page)


def _base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_frames(archive: bytes) -> Iterator[bytes]:
    """The records of one archive: the dictionary of the leading skippable frame, then a frame each.

    A frame doesn't state its compressed length, and the decompressor copies what it is given beyond the
    frame's end. It therefore gets ``READ_BYTES`` at a time, never the whole rest of the archive.
    """
    view, at, reader = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise ArchiveError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE_MAGICS:
            if magic == DICTIONARY_MAGIC and at == 0:
                reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(bytes(view[8:8 + size])))
            at += 8 + size
            continue
        if reader is None:
            raise ArchiveError("the archive does not begin with its dictionary")
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            piece = view[at:at + READ_BYTES]
            if not piece:
                raise ArchiveError("the archive ends inside a frame")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(page_id, url, payload, sha1, refers_to)``: of equal payloads of at least ``min_bytes``
    bytes, all but the one with the smallest page_id refer to that one.

    A page without an id can refer to another, but none refers to it.

    Only digests that occur more than once are joined back, and the groups are counted before
    they are shuffled. Their table is written, so its size is known: while it is small, Spark sends
    it to the pages and no payload moves; beyond that, it splits the join where a payload is frequent.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= min_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    folder = unique_folder(spark, "repeated-payloads")
    repeated.write.parquet(folder)
    repeated = spark.read.schema("sha1 string, first long").parquet(folder)
    is_first = F.col("first").eqNullSafe(F.col("page_id"))
    refers = F.when(~is_first & (F.octet_length("payload") >= min_bytes), F.col("first"))
    return rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", "sha1", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> None:
    """Writes one WARC record per page into Zstandard archives below ``folder``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; nulls count as empty, extra columns are left
    out. ``folder`` is any location Spark can write. An archive is closed once it holds ``ARCHIVE_BYTES``
    compressed bytes, so that one worker can hold and read any of them. Spark's text writer stores it as
    the bytes it is, and commits whole files, so a lost executor leaves nothing half written.
    The dictionary is trained on at most ``SAMPLE_PAGES`` pages of up to ``SAMPLE_BYTES`` characters.
    """
    sample = pages.where("html <> ''").select(F.substring("html", 1, SAMPLE_BYTES)).limit(SAMPLE_PAGES).collect()
    dictionary = train_dictionary([row[0].encode() for row in sample]) or b"\r\n\r\n"

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstd.ZstdCompressor(level=3, dict_data=zstd.ZstdCompressionDict(dictionary))
        lead = skippable(DICTIONARY_MAGIC, dictionary)
        frames, size = [lead], 0
        for batch in batches:
            for page_id, url, payload, sha1, refers_to in zip(*(column for column in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                record = build_record(page_id.as_py(), url.as_py(), payload.as_py(), digest, refers_to.as_py())
                frames.append(writer.compress(record))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch({"archive": pa.array([b"".join(frames)], pa.binary())})
                    frames, size = [lead], 0
        if size:
            yield pa.record_batch({"archive": pa.array([b"".join(frames)], pa.binary())})

    archives = mark_revisits(pages, min_bytes).mapInArrow(compress, "archive binary")
    archives.select(F.col("archive").cast("string")).write.option("lineSep", SPACER).option("compression", "none").option(
        "maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives below ``folder``, payloads included (null for revisits).

    Archives are read whole, one per task at a time. A broken header, length, digest or frame
    raises :class:`ArchiveError`; an empty folder gives no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for archive in files.column(0):
                rows, size = [], 0
                for record in read_frames(archive.as_py()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > SAMPLE_BYTES * SAMPLE_PAGES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORDS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(parse, "page_id long, url string, record_type string, payload_digest string, "
                                   "payload_bytes long, refers_to long, payload binary")
