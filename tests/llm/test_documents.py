"""Line dedup, packing and SimHash against plain versions, on small texts made up for the tests."""

import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cohortlens.llm import packing, simhash, tokens
from cohortlens.llm.graph import connected_components
from cohortlens.llm.line_dedup import drop_recurring_lines

SCHEMA = "doc_id long, text string, fp string, line int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def test_recurring_lines_keep_their_first_copy(spark):
    own = {i: f"document {'abcdefgh'[i]} has one line of its own about {'stuvwxyz'[i]}" for i in range(6)}
    menu = "Printed on ward {} by the night staff at the desk"
    rows = [(i, f"{own[i]}\n{menu.format(100 + i)}\nYes.") for i in range(6)]
    rows += [(6, None), (7, ""), (None, "only here"), (8, menu.format(5))]
    got = {r.doc_id: (r.text, r.lines_dropped, r.fp) for r in drop_recurring_lines(frame(spark, rows)).collect()}
    assert got[0] == (rows[0][1], 0, "x")
    assert all(got[i] == (f"{own[i]}\nYes.", 1, "x") for i in range(1, 6))
    assert got[6] == (None, 0, "x") and got[7] == ("", 0, "x") and got[8] == ("", 1, "x")
    assert got[None] == ("only here", 0, "x")


def test_repeated_rows_lose_their_recurring_lines_too(spark):
    menu = "Printed on ward {} by the night staff at the desk"
    texts = [f"own words of number {'abcdef'[i]}\n{menu.format(100 + i)}" for i in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(4, texts[4]), (0, texts[0])]
    got = sorted((r.doc_id, r.text, r.lines_dropped) for r in drop_recurring_lines(frame(spark, rows)).collect())
    assert got == sorted((i, t if i == 0 else t.split("\n")[0], int(i > 0)) for i, t in rows)


def test_one_variable_field_follows_the_template_and_two_do_not(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu".split()
    changed = [w if i != 5 else "other" for i, w in enumerate(words)]
    far = [w if i not in (5, 11) else "other" for i, w in enumerate(words)]
    texts = [" ".join(words)] * 3 + [" ".join(changed), " ".join(far)]
    got = {r.doc_id: r.lines_dropped for r in drop_recurring_lines(frame(spark, enumerate(texts))).collect()}
    assert [got[i] for i in (0, 1, 2, 4)] == [0, 1, 1, 0]


def test_short_lines_and_rows_of_numbers_must_match_in_full(spark):
    ends = "rest water sleep light food".split()
    own = [f"Patients often need {w}\nShe asked for some {w}\n{i}7 {i + 3} 12.{i} 140\nNa {i} K 4.{i} Cl 10{i} Ca 2.{i} Mg 0.{i}"
           for i, w in enumerate(ends)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(frame(spark, enumerate(t + "\nAll rights reserved." for t in own))).collect()}
    assert got == {i: t + "\nAll rights reserved." * (i == 0) for i, t in enumerate(own)}


def test_line_dedup_of_an_empty_table(spark):
    assert drop_recurring_lines(frame(spark, [])).count() == 0


ODD_TEXTS = ["", None, " ", "a", "two  spaces \n and\n\n lines ", "<|endoftext|> inside", "日本語　text", "word " * 5000,
             "x" * 3000, "It's Dr. O'Neil's 12,345.6 mg\tdose\r\n"]


def test_encoder_gives_the_tokenizers_ids():
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    encoder = tokens.TokenEncoder(tokens.default_tokenizer())
    for text in ODD_TEXTS:
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_packed_pieces_rebuild_every_document(spark):
    texts = list(enumerate(ODD_TEXTS * 8))
    rows = packing.pack(frame(spark, texts), tokens.default_tokenizer(), capacity=128).toPandas()
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = plain.encode(texts[doc_id][1] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == ids
        assert (pieces["doc_tokens"] == len(ids)).all()
    assert rows["doc_id"].nunique() == len(texts)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces["offset"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert pieces["length"].sum() <= 128
    partitions = rows["sequence_id"].floordiv(1 << 36).nunique()
    assert rows["length"].sum() >= 0.95 * 128 * (rows["sequence_id"].nunique() - 2 * partitions)


def plain_fingerprint(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "One", "ÄÖ two three", "a b c d e f g a b c d", "w " * 700])
def test_fingerprint_matches_the_plain_one(text):
    assert simhash.text_fingerprint(text, 4) == plain_fingerprint(text, 4)


def test_pigeonring_finds_exactly_the_near_fingerprints(spark):
    rng = np.random.default_rng(3)
    values = [0, (1 << 64) - 1]
    for base in rng.integers(0, 1 << 63, 40, dtype=np.uint64):
        values.append(int(base))
        for flips in range(1, 8):
            values.append(int(base) ^ sum(1 << int(b) for b in rng.choice(64, flips, replace=False)))
    signed = np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()
    for bits in (1, 4, 6):
        found = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), bits)
        expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits}
        assert {tuple(r) for r in found.collect()} == expected


def test_near_duplicates_group_copies_and_empty_texts(spark):
    texts = [(5, "the same text of six words"), (3, "the same text of six words"), (9, None), (8, " "), (7, "alone here"),
             (None, "the same text of six words"), (3, "the same text of six words")]
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame(spark, texts)).collect())
    assert got == {(5, 3): 1, (3, 3): 2, (None, 3): 1, (9, 8): 1, (8, 8): 1, (7, 7): 1}


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (200, 200)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).distinct().collect())
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_crc_of_packed_ids_is_that_of_their_bytes(spark):
    from pyspark.sql import functions as F

    row = packing.pack(frame(spark, [(1, "a b")]), tokens.default_tokenizer()).select("ids", F.crc32("ids")).first()
    assert row[1] == zlib.crc32(row[0])
