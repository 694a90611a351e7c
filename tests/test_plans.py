"""Plan shape: no Cartesian products, nested-loop joins or Python UDFs in the main jobs, and
filters and column pruning reach the Parquet scans."""

import contextlib
import io

import pytest

from cohortlens.plans import cohort_jobs, era_jobs, note_jobs, quality_jobs
from cohortlens.plans.cohort_builder import CohortBuild
from cohortlens.plans import presets
from cohortlens.sources.cdm import Cdm
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scans(text, table):
    return text.count(f"/{table}.parquet]")


@pytest.mark.parametrize("definition", presets.STUDY_COHORTS, ids=lambda d: str(d.cohort_definition_id))
def test_cohort_plan_is_clean(spark, definition):
    cdm = Cdm(spark, data_dir("sf0.01"))
    text = plan_text(CohortBuild(cdm, definition).cohort)
    for bad in FORBIDDEN:
        assert bad not in text
    assert "PushedFilters: [" in text
    assert "measurement_datetime" not in text


def _evidence(spark, location):
    return CohortBuild(Cdm(spark, location), presets.HOSPITALISED).additional_counts


def _drug_pairs(spark, location):
    from cohortlens.operators.windows import window_pairs

    build = CohortBuild(Cdm(spark, location), presets.NEW_DRUG_USER)
    return window_pairs(build.primary_events, presets.STUDY_DRUG_STARTED.group.criteria[0], build.cdm.table,
                        build.codesets, ["event_id", "observation_period_id"], ["drug_exposure_id"], index_dates=build.entry_dates)


def test_pairs_read_only_the_dates_they_can_match(spark):
    text = plan_text(_drug_pairs(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(drug_exposure_start_date,2021-03-01)" in text


@pytest.mark.parametrize("job", [note_jobs.prone_mention_extract, era_jobs.era_collapse_drug, _drug_pairs, _evidence,
                                 cohort_jobs.cohort_membership])
def test_job_plans_are_clean(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    for bad in FORBIDDEN:
        assert bad not in text


def test_family_shares_the_evidence_evaluation(spark):
    from cohortlens.plans.cohort_builder import CohortFamily

    family = CohortFamily(Cdm(spark, data_dir("sf0.01")), presets.STUDY_COHORTS)
    try:
        for cid in (141, 142, 143):
            text = plan_text(family[cid].cohort)
            assert "InMemoryTableScan" in text
            top = text.split("===== Subqueries =====")[0].split("InMemoryRelation")[0]
            assert "measurement" not in top.split("\n\n")[0]
    finally:
        family.release()


def test_extract_reads_only_needed_columns(spark):
    text = plan_text(note_jobs.prone_mention_extract(spark, data_dir("sf0.01")))
    assert "note_title" not in text and "note_datetime" not in text


def test_criteria_scans_are_bounded_by_date(spark):
    build = CohortBuild(Cdm(spark, data_dir("sf0.001")), presets.NO_PROCEDURE)
    text = plan_text(build.cohort)
    assert "GreaterThanOrEqual(procedure_date,2019-11-16)" in text
    assert "LessThanOrEqual(procedure_date" in text
    assert "GreaterThanOrEqual(measurement_date," in text and "GreaterThanOrEqual(condition_start_date," in text


def test_joined_code_sets_scan_each_domain_table_once(spark):
    from cohortlens.operators.concepts import Codesets
    from cohortlens.operators.windows import tagged_candidates
    from cohortlens.plans.cohort_builder import resolve_codesets

    cdm = Cdm(spark, data_dir("sf0.001"))
    criteria = [c for c in presets.HOSPITALISED.additional.criteria if c.domain == "measurement"]
    assert len(criteria) > 1
    codesets = Codesets.materialize(resolve_codesets(cdm), literal_rows=0)
    assert scans(plan_text(tagged_candidates(cdm.table, codesets, criteria)), "measurement") == 1


def test_quality_report_scans_each_event_table_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # reuse shows in the plan only then
    try:
        text = plan_text(quality_jobs.cdm_quality_report(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for table in ("measurement", "visit_occurrence", "drug_exposure"):
        assert scans(text, table) == 1
