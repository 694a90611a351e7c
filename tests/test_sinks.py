"""Round trips of the sinks and sources: cohort partitions, tables, note files and the tool's CSV."""

import csv
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.mentions import parse_mentions, read_mention_csv
from cohortlens.operators.notes import NoteExport, export_notes, published_files, unlisted_files
from cohortlens.sources.cdm import Cdm, CdmSchemaError, schema_check
from cohortlens.sources.sinks import (
    cohort_replace, cohort_rows, superseded_versions, table_append, table_create_as, table_open, table_replace)
from tests.conftest import data_dir
from tests.minicdm import day


@pytest.fixture()
def database(spark, scratch):
    name = f"sinks_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(scratch, name)}'")
    return name


def _cohort(spark, cid, people):
    return spark.createDataFrame([(cid, p, day(0), day(10)) for p in people],
                                 "cohort_definition_id int, subject_id long, cohort_start_date date, cohort_end_date date")


def test_cohort_replace_keeps_other_definitions(spark, database):
    table = f"{database}.cohort"
    cohort_replace(_cohort(spark, 142, [1, 2]), table, 142)
    cohort_replace(_cohort(spark, 141, [1, 2, 3]), table, 141)
    cohort_replace(_cohort(spark, 141, [4]), table, 141)
    assert sorted(r.subject_id for r in cohort_rows(spark, table, 141).collect()) == [4]
    cohort_replace(_cohort(spark, 141, []), table, 141)
    assert cohort_rows(spark, table, 141).count() == 0
    assert sorted(r.subject_id for r in cohort_rows(spark, table, 142).collect()) == [1, 2]
    assert cohort_rows(spark, table).columns == ["cohort_definition_id", "subject_id", "cohort_start_date",
                                                 "cohort_end_date"]


def test_replace_and_append(spark, database):
    table = f"{database}.t"
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    table_replace(df, table)
    table_replace(df, table)
    assert spark.table(table).count() == 2
    assert table_append(df, table).count() == 4


def test_create_as_refuses_an_existing_table(spark, database):
    table = f"{database}.created"
    df = spark.createDataFrame([(1,)], "k long")
    assert table_create_as(df, table).count() == 1
    with pytest.raises(Exception):
        table_create_as(df, table)


def test_readers_finish_on_the_rows_they_opened(spark, database):
    """Another session replaces a cohort and a table while this one reads them."""
    cohorts, table = f"{database}.cohort", f"{database}.t"
    numbers = spark.range(5).withColumn("v", F.lit("old"))
    cohort_replace(_cohort(spark, 141, range(50)), cohorts, 141)
    cohort_replace(_cohort(spark, 142, [1, 2]), cohorts, 142)
    table_replace(numbers, table)
    reader, lazy, by_name = cohort_rows(spark, cohorts), table_open(spark, table), spark.table(cohorts)
    assert reader.count() == by_name.count() == 52

    other = spark.newSession()
    cohort_replace(_cohort(other, 141, [7]), cohorts, 141)
    table_replace(other.range(2).withColumn("v", F.lit("new")), table)
    assert reader.where("cohort_definition_id = 141").count() == 50 and reader.count() == 52
    assert {r.v for r in lazy.collect()} == {"old"} and lazy.count() == 5
    assert {tuple(r)[:2] for r in cohort_rows(spark, cohorts).collect()} == {(141, 7), (142, 1), (142, 2)}
    assert {(r.cohort_definition_id, r.subject_id) for r in spark.table(cohorts).collect()} == {(141, 7), (142, 1), (142, 2)}
    assert {r.v for r in table_open(spark, table).collect()} == {"new"}
    spark.catalog.refreshTable(table)
    assert {r.v for r in spark.table(table).collect()} == {"new"}
    assert len(superseded_versions(spark, cohorts)) == len(superseded_versions(spark, table)) == 1


def test_a_replacement_that_stops_half_way_changes_nothing(spark, database):
    cohorts, table = f"{database}.cohort", f"{database}.t"
    cohort_replace(_cohort(spark, 141, [1, 2]), cohorts, 141)
    table_replace(spark.range(3), table)
    stops = F.when(F.col("id") == 900, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id"))
    half = spark.range(1000).repartition(4).select(stops.cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        table_replace(half, table)
    with pytest.raises(Exception, match="stopped for the test"):
        cohort_replace(half.select(F.col("id").alias("subject_id"), F.current_date().alias("cohort_start_date"),
                                   F.current_date().alias("cohort_end_date")), cohorts, 141)
    for rows in (table_open(spark, table), spark.table(table)):
        assert rows.count() == 3
    assert sorted(r.subject_id for r in cohort_rows(spark, cohorts, 141).collect()) == [1, 2]


def test_a_table_may_be_replaced_by_its_own_rows_and_columns_may_change(spark, database):
    table = f"{database}.t"
    table_replace(spark.range(4), table)
    table_replace(spark.table(table).where("id > 1"), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [2, 3]
    table_replace(table_open(spark, table).withColumn("w", F.lit(1.5)), table)
    assert spark.table(table).columns == ["id", "w"]
    with pytest.raises(FileNotFoundError):
        table_open(spark, f"{database}.never_stored")


def test_tables_of_others_are_left_alone(spark, database):
    table = f"{database}.theirs"
    spark.range(3).write.saveAsTable(table)
    with pytest.raises(FileExistsError):
        table_replace(spark.range(1), table)
    assert spark.table(table).count() == 3


def test_vocabulary_can_live_elsewhere(spark):
    cdm = Cdm(spark, location=data_dir("odd"), vocabulary_location=data_dir("sf0.01"))
    assert cdm.table("concept").inputFiles()[0].startswith("file://" + data_dir("sf0.01"))
    assert cdm.table("visit_occurrence").inputFiles()[0].startswith("file://" + data_dir("odd"))


def test_note_export_writes_exact_bodies(spark, scratch):
    folder = tempfile.mkdtemp(prefix="notes-", dir=scratch)
    # Made-up note bodies for the test.
    rows = [(1, 7, "Line one.\r\nLine two — done", ), (2, 7, None), (3, 8, ""), (4, 8, "  leading blanks\n")]
    notes = spark.createDataFrame([(n, p, day(0), t) for n, p, t in rows],
                                  "note_id long, person_id long, note_date date, note_text string")
    meta = {r.file_name: r for r in export_notes(notes, folder).collect()}
    names = sorted(f for f in os.listdir(folder) if not f.startswith("."))
    assert names == sorted(meta) == ["7_1.txt", "7_2.txt", "8_3.txt", "8_4.txt"]
    for n, p, t in rows:
        with open(os.path.join(folder, f"{p}_{n}.txt"), "rb") as f:
            content = f.read()
        assert content == (t or "").encode("utf-8")
        assert meta[f"{p}_{n}.txt"].byte_length == len(content)
    export_notes(notes, folder)
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == names


def test_an_export_follows_its_notes(spark, scratch):
    folder = tempfile.mkdtemp(prefix="notes-", dir=scratch)

    def notes(*rows):
        # Made-up note bodies for the test.
        return spark.createDataFrame([(n, 7, text) for n, text in rows], "note_id long, person_id long, note_text string")

    def files():
        return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder) if f.endswith(".txt") and f[0] != "."}

    export = NoteExport(spark, folder)
    assert published_files(spark, folder).count() == 0
    assert {r.state for r in export.publish(notes((1, "one"), (2, None), (3, "three"))).collect()} == {"added"}
    first = files()
    got = {r.note_id: (r.state, r.byte_length) for r in export.publish(notes((2, None), (3, "third"), (4, "é"))).collect()}
    assert got == {1: ("removed", None), 2: ("kept", 0), 3: ("kept", 5), 4: ("added", 2)}
    second = files()
    assert sorted(second) == ["7_2.txt", "7_3.txt", "7_4.txt"]
    assert second["7_2.txt"] == first["7_2.txt"] and second["7_3.txt"] != first["7_3.txt"]
    export.publish(notes((2, None), (3, "third"), (4, "é")))
    assert files() == second

    later = NoteExport(spark, folder)
    later.publish(notes((4, "é")))
    assert [r.file_name for r in published_files(spark, folder).collect()] == ["7_4.txt"]
    assert sorted(files()) == sorted(second)
    assert {"7_2.txt", "7_3.txt"} <= {r.file_name for r in unlisted_files(spark, folder).collect()}
    os.rename(os.path.join(folder, "7_4.txt"), os.path.join(folder, "moved"))
    later.publish(notes((4, "é"), (5, "five")))
    assert {"7_4.txt", "7_5.txt"} <= set(files())
    later.publish(notes((6, "six")))
    assert sorted(files()) == ["7_2.txt", "7_3.txt", "7_4.txt", "7_6.txt"]


def test_mention_csv_keeps_free_text(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "mentions.csv")
    # Made-up tool output for the test.
    rows = [
        ["12_34.txt", "Treated", "Patient was proned.", 'said "prone, now"\nsecond line \\ end'],
        [" 12_ 35.txt", "Intent", "Plan to prone, later.", ""],
        ["bad.txt", "Other", "", "x"],
    ]
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(["DocID", "Prone_Status", "Anchored_Sentence", "Snippets"])
        w.writerows(rows)
    got = parse_mentions(read_mention_csv(spark, path)).collect()
    assert len(got) == 3
    by_doc = {r.doc_id: r for r in got}
    assert by_doc["12_34.txt"].snippets == rows[0][3]
    assert (by_doc["12_34.txt"].person_id, by_doc["12_34.txt"].note_id) == (12, 34)
    assert (by_doc[" 12_ 35.txt"].person_id, by_doc[" 12_ 35.txt"].note_id) == (12, 35)
    assert (by_doc["bad.txt"].person_id, by_doc["bad.txt"].note_id) == (None, None)


def test_mention_csv_load_stores_the_table(spark, database, scratch):
    from cohortlens.plans.study import load_mention_csv

    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "tool.csv")
    # Made-up tool output for the test.
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(["DocID", "Prone_Status", "Anchored_Sentence", "Snippets"])
        w.writerows([["3_4.txt", "Treated", "Proned.", "x, y"], ["3_4.txt", "Treated", "Proned.", "x, y"]])
    for _ in range(2):
        stored = load_mention_csv(spark, path, f"{database}.mentions")
    assert [(r.person_id, r.note_id, r.snippets) for r in stored.collect()] == [(3, 4, "x, y")] * 2


def test_study_takes_mentions_per_cohort(spark, database):
    from cohortlens.plans import presets
    from cohortlens.plans.study import Study, StudyTables

    # Made-up tool output for the test.
    only_141 = spark.createDataFrame([("1_2.txt", "Treated", "Proned.", None)], MENTION_SCHEMA)
    study = Study(Cdm(spark, data_dir("sf0.001")), tables=StudyTables(database=database),
                  mention_source={141: only_141})
    assert [r.doc_id for r in study.raw_mentions(presets.HOSPITALISED).collect()] == ["1_2.txt"]
    assert study.raw_mentions(presets.NO_PROCEDURE).count() == study.cdm.table("nlp_mention").count()


MENTION_SCHEMA = "doc_id string, prone_status string, anchored_sentence string, snippets string"


def test_doc_id_overflow_is_malformed(spark):
    df = spark.createDataFrame([("99999999999999999999_1.txt",), ("1_2.txt",)], "doc_id string")
    got = {r.doc_id: (r.person_id, r.note_id) for r in parse_mentions(df).collect()}
    assert got == {"99999999999999999999_1.txt": (None, None), "1_2.txt": (1, 2)}


def test_schema_check_reports_missing_and_wrong_types(spark):
    bad_visits = spark.createDataFrame([(1, 2, "9201")], "visit_occurrence_id long, PERSON_ID long, visit_concept_id string")
    cdm = Cdm(spark, overrides={"visit_occurrence": bad_visits})
    got = {(r.table_name, r.column_name, r.problem) for r in schema_check(cdm, ["visit_occurrence"]).collect()}
    assert got == {
        ("visit_occurrence", "visit_concept_id", "wrong_type"),
        ("visit_occurrence", "visit_start_date", "missing"),
        ("visit_occurrence", "visit_end_date", "missing"),
    }
    with pytest.raises(CdmSchemaError):
        cdm.require(["visit_occurrence"])
