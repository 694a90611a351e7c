"""Streaming jobs over files that arrive in two waves, with a restart between them."""

import os
import tempfile
import uuid

import pytest

from cohortlens.operators.extract import extract_mentions
from cohortlens.operators.mentions import parse_mentions
from cohortlens.streaming import jobs
from tests.compare import normalise, spark_rows
from tests.minicdm import day


@pytest.fixture()
def place(spark, scratch):
    name = f"stream_{uuid.uuid4().hex[:8]}"
    root = tempfile.mkdtemp(prefix="stream-", dir=scratch)
    spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(root, 'db')}'")
    return name, root


def _waves(spark, rows, schema, folder, waves=2):
    df = spark.createDataFrame(rows, schema)
    for w in range(waves):
        part = [r for i, r in enumerate(rows) if i % waves == w]
        spark.createDataFrame(part, schema).repartition(2).write.mode("append").parquet(folder)
        yield df.schema


MENTION_SCHEMA = "doc_id string, prone_status string, anchored_sentence string, snippets string"
# Made-up tool output for the test, with a repeated row and malformed names.
MENTIONS = [("1_10.txt", "Treated", "Proned.", "a"), ("1_10.txt", "Treated", "Proned.", "a"),
            (" 2_ 20.txt", "Intent", "Plan to prone.", None), ("bad.txt", "Other", None, None),
            ("3_30.txt", None, "x", "y"), ("1_11.txt", "NotTreated", "Not proned.", "z")]


def test_mention_ingest_is_exactly_once_across_restarts(spark, place):
    db, root = place
    landing, checkpoint = os.path.join(root, "in"), os.path.join(root, "cp")
    for schema in _waves(spark, MENTIONS, MENTION_SCHEMA, landing):
        out = jobs.ingest_mentions(jobs.arriving_parquet(spark, landing, schema), f"{db}.mentions", checkpoint)
    again = jobs.ingest_mentions(jobs.arriving_parquet(spark, landing, schema), f"{db}.mentions", checkpoint)
    expected = spark_rows(parse_mentions(spark.createDataFrame(MENTIONS, MENTION_SCHEMA)))
    assert spark_rows(out) == expected
    assert spark_rows(again) == expected


def test_dedup_drops_repeats_arriving_in_later_waves(spark, place):
    db, root = place
    rows = [(1, "a"), (2, "b"), (1, "a"), (3, None), (3, None), (2, "c")]
    landing, checkpoint = os.path.join(root, "in"), os.path.join(root, "cp")
    for schema in _waves(spark, rows, "id long, v string", landing):
        out = jobs.dedup_arriving_rows(jobs.arriving_parquet(spark, landing, schema), f"{db}.rows", checkpoint)
    assert spark_rows(out) == normalise({(1, "a"), (2, "b"), (3, None), (2, "c")})


def test_daily_counts_include_late_notes(spark, place):
    db, root = place
    # Made-up notes for the test; the last one arrives late for an earlier date.
    notes = [(1, day(0), "Patient proned."), (2, day(1), None), (3, day(1), "prone to falls"),
             (4, day(2), "stable"), (5, day(0), "PRONING planned")]
    landing, checkpoint = os.path.join(root, "in"), os.path.join(root, "cp")
    for schema in _waves(spark, notes, "note_id long, note_date date, note_text string", landing):
        out = jobs.note_daily_counts(jobs.arriving_parquet(spark, landing, schema), f"{db}.daily", checkpoint)
    assert spark_rows(out) == normalise([(day(0), 2, 0, 2), (day(1), 2, 1, 1), (day(2), 1, 0, 0)])


def test_note_extract_stream_equals_batch(spark, place):
    db, root = place
    # Made-up notes for the test.
    notes = [(1, 7, "Proned overnight. Will not prone again."), (2, 7, None), (3, 8, "prone to falls; proning.")]
    schema = "note_id long, person_id long, note_text string"
    landing, checkpoint = os.path.join(root, "in"), os.path.join(root, "cp")
    for s in _waves(spark, notes, schema, landing):
        out = jobs.extract_arriving_notes(jobs.arriving_parquet(spark, landing, s), f"{db}.extracted", checkpoint)
    assert spark_rows(out) == spark_rows(extract_mentions(spark.createDataFrame(notes, schema)))


def test_live_summary_keeps_one_row_per_member(spark, place):
    db, root = place
    cohort = spark.createDataFrame([(141, 1, day(0), day(100)), (141, 2, day(0), day(100)), (141, 3, day(0), day(100))],
                                   "cohort_definition_id int, subject_id long, cohort_start_date date, cohort_end_date date")
    notes = spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "note_id long, person_id long")
    landing, checkpoint = os.path.join(root, "in"), os.path.join(root, "cp")
    for schema in _waves(spark, MENTIONS, MENTION_SCHEMA, landing):
        out = jobs.live_patient_summary(jobs.arriving_parquet(spark, landing, schema), cohort, notes, 141,
                                        f"{db}.summary", checkpoint)
    rows = {r.person_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].treated_count, rows[1].not_treated_count, rows[1].prone_treatment) == (2, 1, "Treated")
    assert (rows[2].intent_count, rows[2].prone_treatment) == (1, "Intent")
    assert (rows[3].treated_count, rows[3].prone_treatment) == (None, "NoDocumentation")
