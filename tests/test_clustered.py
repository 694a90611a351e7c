"""Tables laid out by person: the same rows, and joins by person that don't shuffle them."""

import uuid

import pytest

from cohortlens.operators.notes import cohort_subset
from cohortlens.operators.periods import attach_observation_period
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import CohortBuild
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.clustered import store_by_person
from tests.compare import spark_rows
from tests.conftest import data_dir
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def cdms(spark):
    plain, name = Cdm(spark, data_dir("sf0.01")), f"by_person_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return plain, store_by_person(plain, name, buckets=5)


def test_cohorts_are_the_same(cdms):
    rows = [spark_rows(CohortBuild(cdm, presets.NO_PROCEDURE).cohort) for cdm in cdms]
    assert rows[0] == rows[1] and rows[0]


def test_joins_by_person_shuffle_only_the_other_side(spark, cdms):
    cohort = CohortBuild(cdms[0], presets.HOSPITALISED).cohort.checkpoint()
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        shuffles = []
        for cdm in cdms:
            visits = cdm.table("visit_occurrence")
            shuffles.append([plan_text(df).count(") Exchange\n") for df in (
                cohort_subset(cdm.table("note"), cohort, "note_date"),
                attach_observation_period(visits, cdm.table("observation_period"), "visit_start_date"))])
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert shuffles == [[2, 2], [1, 0]]
