"""Outcome jobs against independently written SQL, the status model on held-out sentences, and study updates."""

import csv
import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.operators.mentions import parse_mentions
from cohortlens.operators.status_model import fit_status_model, predict_status
from cohortlens.operators.summary import label_changes
from cohortlens.operators.survival import cumulative_incidence
from cohortlens.plans import outcome_jobs as jobs
from cohortlens.plans import outcome_sql as sql
from cohortlens.plans.study import Study, StudyTables, load_mention_folder
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.sinks import cohort_rows, table_open
from tests.compare import assert_same_bag, normalise, spark_rows
from tests.conftest import data_dir

CASES = [
    (jobs.treatment_incidence_by_age_sex, sql.TREATMENT_INCIDENCE_BY_AGE_SEX_SQL),
    (jobs.cohort_characteristics, sql.COHORT_CHARACTERISTICS_SQL),
    (jobs.icu_stay_proning, sql.ICU_STAY_PRONING_SQL),
    (jobs.proning_cumulative_incidence, sql.PRONING_CUMULATIVE_INCIDENCE_SQL),
    (jobs.care_pathways, sql.CARE_PATHWAYS_SQL),
    (jobs.condition_incidence, sql.CONDITION_INCIDENCE_SQL),
    (jobs.note_copy_forward, sql.NOTE_COPY_FORWARD_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, statement):
    location = data_dir(folder)
    assert_same_bag(job(spark, location), duck(location), statement)


def test_cumulative_incidence_equals_a_plain_loop(spark):
    rng = random.Random(4)
    members = [(g, last, rng.choice([None, rng.randint(0, last)])) for g in "ab" for last in (rng.randint(0, 30) for _ in range(90))]
    members += [("none", 5, None), ("all", 3, 3)]
    expected = []
    for group in ("a", "b", "all"):
        mine, free = [(last, event) for g, last, event in members if g == group], 1.0
        for day in sorted({event for _, event in mine if event is not None}):
            at_risk = sum(last >= day and (event is None or event >= day) for last, event in mine)
            events = sum(event == day for _, event in mine)
            free *= 1 - events / at_risk
            expected.append((group, day, at_risk, events, 1 - free))
    got = cumulative_incidence(spark.createDataFrame(members, "g string, last_day int, event_day int"), "g")
    assert normalise(map(tuple, got.collect())) == normalise(expected)


def test_an_update_from_new_rows_ends_like_a_full_run(spark):
    """The test's own split: later records, earlier procedures and a third of the mentions arrive afterwards."""
    full = first = Cdm(spark, data_dir("sf0.01"))
    delivery = {}
    for table, late in (("visit_occurrence", "visit_start_date >= '2021-03-01'"), ("procedure_occurrence", "procedure_date >= '2020-06-01'"),
                        ("note", "note_date >= '2021-01-01'"), ("nlp_mention", "length(doc_id) % 3 = 0")):
        first, delivery[table] = first.with_table(table, full.table(table).where(f"NOT ({late})")), full.table(table).where(late)
    names = [f"updates_{uuid.uuid4().hex[:8]}" for _ in range(2)]
    for name in names:
        spark.sql(f"CREATE DATABASE {name}")
    updated, whole = (StudyTables(database=name) for name in names)
    before = Study(first, tables=updated).run(export=False)
    changes = Study(full, tables=updated).update(delivery, export=False)
    after = Study(full, tables=whole).run(export=False)
    assert spark_rows(changes) == spark_rows(label_changes(before, after)) and {r.change for r in changes.collect()} >= {"added", "removed"}
    assert spark_rows(cohort_rows(spark, updated.cohort_table())) == spark_rows(cohort_rows(spark, whole.cohort_table()))
    for kind in ("notes", "mentions", "summary"):
        for n in (1, 2, 3):
            tables = [table_open(spark, getattr(t, kind)(n)) for t in (updated, whole)]
            assert spark_rows(tables[0]) == spark_rows(tables[1].select(*tables[0].columns)), (kind, n)


def test_statuses_are_learned_for_notes_held_out(spark):
    mentions = parse_mentions(Cdm(spark, data_dir("sf0.1")).table("nlp_mention")).where(
        "prone_status IN ('Treated', 'Intent', 'NotTreated', 'Other') AND anchored_sentence IS NOT NULL")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = fit_status_model(mentions.where(~held_out))
    unseen = mentions.where(held_out).select("anchored_sentence", F.col("prone_status").alias("truth"))
    right, rows = predict_status(model, unseen).agg(F.count_if(F.col("truth") == F.col("prone_status")), F.count("*")).first()
    assert rows > 100 and right >= 0.95 * rows


def test_propensity_is_the_penalised_optimum(spark):
    """Plain gradient conditions of the stated minimum, on the jobs' own baseline features."""
    folder = data_dir("sf0.1")
    got = {r.person_id: (r.treated, r.propensity) for r in jobs.prone_propensity(spark, folder).collect()}
    treated = sum(t for t, _ in got.values())
    assert 0 < treated < len(got)
    assert abs(sum(p for _, p in got.values()) - treated) < 1e-3 * len(got)
    study = jobs.Study(Cdm(spark, folder), definitions=(jobs.presets.HOSPITALISED,))
    members = jobs._labelled_members(study).withColumn("treated", F.col("prone_treatment") == "Treated").checkpoint()
    features = defaultdict(set)
    for r in jobs._baseline_features(study, members).collect():
        features[r.domain, r.value_id].add(r.person_id)
    names, people = sorted(features), sorted(got)
    x = np.array([[p in features[name] for name in names] for p in people], float)
    y, propensity = np.array([got[p] for p in people], float).T
    # At the minimum each weight equals minus its part of the mean gradient over twice the penalty.
    weights = x.T @ (y - propensity) / len(people) / 0.01
    constant = np.mean(np.log(propensity / (1 - propensity)) - x @ weights)
    assert np.abs(1 / (1 + np.exp(-(x @ weights + constant))) - propensity).max() < 1e-3


def test_reviewed_statuses(spark):
    folder = data_dir("sf0.01")
    judgements, latest = Cdm(spark, folder).table("sentence_judgement").collect(), {}
    for j in sorted(judgements, key=lambda j: (j.judged_at, j.judgement_id)):
        latest[j.sentence_id, j.reviewer_id] = (j.prone_status or "").strip().lower()
    votes = defaultdict(Counter)
    for (sentence, _), status in latest.items():
        if status in ("treated", "intent", "nottreated", "other"):
            votes[sentence][status] += 1
    rows = jobs.status_review_validation(spark, folder).collect()
    assert len(rows) == Cdm(spark, folder).table("review_sentence").where("sentence_text IS NOT NULL").count()
    reviewed = [r for r in rows if r.reviewed_status]
    for r in rows:
        ranked = votes[r.sentence_id].most_common(2) + [(None, 0)] * 2
        assert r.votes == votes[r.sentence_id].total()
        assert (r.reviewed_status or "").lower() == (ranked[0][0] if ranked[0][1] > ranked[1][1] else "")
    if len(reviewed) >= 100:
        common = Counter(r.reviewed_status for r in reviewed).most_common(1)[0][1]
        assert sum(r.model_status == r.reviewed_status for r in reviewed) > common
        assert sum(r.clause_status == r.reviewed_status for r in reviewed) > common


def test_status_model_leaves_out_notes_the_tool_has_seen(spark):
    folder = data_dir("sf0.01")
    found = jobs.mention_status_model(spark, folder)
    seen = parse_mentions(Cdm(spark, folder).table("nlp_mention"))
    assert found.count() > 0 and found.join(seen, "note_id", "left_semi").count() == 0


def test_files_with_different_column_orders(spark, tmp_path):
    # Made-up tool output: NA stands for a missing value, other spellings and empty text don't.
    rows = [{"DocID": "1_2.txt", "Prone_Status": "NA", "Anchored_Sentence": 'said "prone",\nthen \\ left', "Snippets": ""},
            {"DocID": "NA", "Prone_Status": "na", "Anchored_Sentence": " NA ", "Snippets": "x"}]
    for name, order in (("a", list(rows[0])), ("b", list(rows[0])[::-1])):
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, order, lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
    loaded = load_mention_folder(spark, str(tmp_path), "mentions_of_two_files").collect()
    want = [("1_2.txt", 1, 2, None, 'said "prone",\nthen \\ left', ""), (None, None, None, "na", " NA ", "x")]
    assert sorted(map(tuple, loaded), key=str) == sorted(want * 2, key=str)


def test_label_changes(spark):
    schema = "cohort_definition_id int, person_id long, prone_treatment string"
    before = spark.createDataFrame([(141, 1, "Intent"), (141, 2, "Treated"), (141, 3, "Intent")], schema)
    after = spark.createDataFrame([(141, 1, "Treated"), (141, 3, "Intent"), (142, 2, "Treated")], schema)
    assert sorted(map(tuple, label_changes(before, after).collect())) == [
        (141, 1, "relabelled", "Intent", "Treated"), (141, 2, "removed", "Treated", None), (142, 2, "added", None, "Treated")]
