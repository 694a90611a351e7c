"""Archive round trips and exact search against brute force, on rows made up for the tests."""

import base64
import hashlib
from types import SimpleNamespace

import numpy as np
import pytest
import zstandard as zstd

from cohortlens.llm import knn, warc

PAGES = [(3, "https://a.example/1", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "https://a.example/ü", None), (4, "u", ""),
         (5, "u", "é" * 70_000), (6, "u\r\nX: y", "\r\n\r\nWARC/1.1\r\n")]


def test_archives_give_back_what_was_written(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, str(tmp_path / "a"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert got.keys() == {1, 2, 3, 4, 5, 6}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), got[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = {3: 1, 4: 2}.get(page_id)
        assert (row.record_type, row.refers_to) == (("revisit", refers_to) if refers_to else ("response", None))
        assert row.payload == (None if refers_to else payload)


def test_large_and_missing_ids_in_several_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 200)
    first, last = (1 << 60) + 1, (1 << 63) - 1
    rows = [(first, "u", "same"), (last, "u", "same"), (None, "u", "same"), (None, "u", "own"), *((i, "u", f"page {i}") for i in range(20))]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path / "a"))
    assert len(list((tmp_path / "a").glob("part-*"))) > 3
    got = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()]
    expected = [(first, "response", None), (last, "revisit", first), (None, "revisit", first), (None, "response", None)]
    assert sorted(got, key=str) == sorted(expected + [(i, "response", None) for i in range(20)], key=str)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "x"), (2, "u", "x")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), min_bytes=2)
    assert {r.record_type for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {"response"}


def test_archives_of_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_broken_records_are_refused():
    record = warc.build_record(1, "u", b"text", base64.b32encode(hashlib.sha1(b"text").digest()).decode(), None)
    assert warc.parse_record(record)["payload"] == b"text"
    for broken in (record[:-1], record.replace(b"text", b"test"), record.replace(b"WARC/1.1", b"HTTP"), b""):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)
    with pytest.raises(warc.ArchiveError):
        list(warc.read_frames(b"\x28\xb5\x2f\xfd" * 4))


def test_reading_costs_no_more_a_record_in_a_longer_archive(monkeypatch):
    taken = []

    class Recorded:
        """A decompressor that notes how many bytes it is given."""

        def __init__(self, **options):
            self.reader = zstd.ZstdDecompressor(**options)

        def decompressobj(self):
            self.frame = self.reader.decompressobj()
            return self

        def decompress(self, data):
            taken.append(len(data))
            return self.frame.decompress(data)

        eof = property(lambda self: self.frame.eof)
        unused_data = property(lambda self: self.frame.unused_data)

    records = [bytes([i]) * 50 + np.random.default_rng(i).bytes(1000 * (i % 3)) for i in range(200)] + [b""]
    writer = zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(b"plain text"))
    archive = warc.skippable(warc.DICTIONARY_MAGIC, b"plain text") + b"".join(map(writer.compress, records))
    monkeypatch.setattr(warc, "READ_BYTES", 700)
    monkeypatch.setattr(warc, "zstd", SimpleNamespace(ZstdDecompressor=Recorded, ZstdCompressionDict=zstd.ZstdCompressionDict))
    assert list(warc.read_frames(archive)) == records
    assert sum(taken) <= len(archive) + 700 * len(records)
    with pytest.raises(warc.ArchiveError):
        list(warc.read_frames(archive[:-1]))


def brute_force(rows, k):
    held = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for i, q in held:
        if i % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in held if j != i)
            yield from ((i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores[:k]))


@pytest.mark.parametrize("rows_in_block", [7, 20_000])
def test_top_k_equals_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(knn, "BLOCK_ROWS", rows_in_block)
    monkeypatch.setattr(knn, "QUERY_BLOCK_ROWS", rows_in_block)
    rng = np.random.default_rng(5)
    common = rng.normal(size=6)
    rows = [(i, (common if i % 4 == 0 else rng.normal(size=6) * 3).tolist()) for i in range(150)]
    rows += [(300, None), (303, [1.0, None, 2.0]), (306, [float("nan")] * 6), (309, [float("inf")] * 6), (312, [0.5]), (315, []),
             (None, [1.0] * 6), (318, [1e5] * 6)]
    vectors = knn.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = knn.top_k(vectors.where("vec_id % 3 = 0"), vectors, 5).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, 5))


def test_top_k_with_few_or_no_rows(spark):
    two = knn.integer_vectors(spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in knn.top_k(two.where("vec_id = 1"), two).collect()] == [(1, 1, 2, 256 * 512)]
    assert knn.top_k(two.limit(0), two).count() == 0 and knn.top_k(two, two.limit(0)).count() == 0


def test_repeated_queries_and_large_components(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [1e15]), (3, [1e300]), (4, [-1.0]), (5, [0.5])]
    vectors = knn.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = knn.top_k(vectors.where("vec_id = 1"), vectors, 3).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 2 ** 63 - 1), (1, 2, 3, 2 ** 63 - 1), (1, 3, 5, 256 * 128)]
