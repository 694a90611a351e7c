"""Properties of the study results that hold whatever the data: nesting of cohorts, one
summary row per member, and independence from row order and partitioning."""

from pyspark.sql import functions as F

from cohortlens.plans import note_jobs, presets
from cohortlens.plans.cohort_builder import CohortBuild
from cohortlens.sources.cdm import Cdm
from tests.compare import spark_rows
from tests.conftest import data_dir

EVENT_TABLES = ("visit_occurrence", "observation_period", "measurement", "observation", "condition_occurrence",
                "procedure_occurrence", "drug_exposure")


def test_no_procedure_cohort_is_within_hospitalised(spark):
    cdm = Cdm(spark, data_dir("sf0.01"))
    c141 = CohortBuild(cdm, presets.HOSPITALISED).cohort
    c142 = CohortBuild(cdm, presets.NO_PROCEDURE).cohort
    outside = c142.select("subject_id", "cohort_start_date").join(
        c141.select("subject_id", "cohort_start_date"), ["subject_id", "cohort_start_date"], "left_anti")
    assert outside.count() == 0


def test_one_summary_row_per_member(spark):
    rows = note_jobs.prone_study_run(spark, data_dir("odd"))
    dupes = rows.groupBy("cohort_definition_id", "person_id").count().where("count > 1")
    assert dupes.count() == 0


def test_joined_code_sets_match_literal_code_sets(spark):
    from cohortlens.operators.concepts import Codesets
    from cohortlens.plans.cohort_builder import resolve_codesets

    cdm = Cdm(spark, data_dir("odd"))
    literal = Codesets.materialize(resolve_codesets(cdm))
    assert literal.literals is not None
    joined = Codesets.materialize(literal.df, literal_rows=0)
    assert joined.literals is None
    got = spark_rows(CohortBuild(cdm, presets.NEW_DRUG_USER, joined).masked_events)
    assert got == spark_rows(CohortBuild(cdm, presets.NEW_DRUG_USER, literal).masked_events)


def test_results_ignore_row_order_and_partitioning(spark):
    location = data_dir("sf0.01")
    plain = Cdm(spark, location)
    shuffled = Cdm(spark, location)
    for t in EVENT_TABLES:
        shuffled = shuffled.with_table(t, plain.table(t).orderBy(F.rand(7)).repartition(5))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        got = spark_rows(CohortBuild(shuffled, presets.NEW_DRUG_USER).masked_events)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == spark_rows(CohortBuild(plain, presets.NEW_DRUG_USER).masked_events)
