"""Cohort jobs against independently written SQL, on the regular and the odd tables."""

import pytest

from cohortlens.plans import cohort_jobs as jobs
from cohortlens.plans import cohort_sql as sql
from tests.compare import assert_same_bag
from tests.conftest import data_dir

CASES = [
    (jobs.concept_set_resolve, sql.CONCEPT_SETS_SQL),
    (jobs.concept_set_item_check, sql.CONCEPT_SET_ITEM_CHECK_SQL),
    (jobs.visit_events, sql.VISIT_EVENTS_SQL),
    (jobs.measurement_events, sql.MEASUREMENT_EVENTS_SQL),
    (jobs.observation_events, sql.OBSERVATION_EVENTS_SQL),
    (jobs.condition_events, sql.CONDITION_EVENTS_SQL),
    (jobs.procedure_events, sql.PROCEDURE_EVENTS_SQL),
    (jobs.drug_events, sql.DRUG_EVENTS_SQL),
    (jobs.observation_period_attach, sql.OBSERVATION_PERIOD_ATTACH_SQL),
    (jobs.first_event_per_person, sql.FIRST_EVENT_PER_PERSON_SQL),
    (jobs.primary_events, sql.PRIMARY_EVENTS_SQL),
    (jobs.evidence_flags, sql.EVIDENCE_FLAGS_SQL),
    (jobs.qualified_events, sql.QUALIFIED_EVENTS_SQL),
    (jobs.procedure_window_count, sql.PROCEDURE_WINDOW_COUNT_SQL),
    (jobs.visits_without_procedure, sql.VISITS_WITHOUT_PROCEDURE_SQL),
    (jobs.study_drug_start_pairs, sql.STUDY_DRUG_START_PAIRS_SQL),
    (jobs.washout_check, sql.WASHOUT_CHECK_SQL),
    (jobs.cohort_alternative_exits, sql.COHORT_ALTERNATIVE_EXITS_SQL),
    (jobs.condition_during_visit, sql.CONDITION_DURING_VISIT_SQL),
    (jobs.inclusion_rule_mask, sql.INCLUSION_RULE_MASK_SQL),
    (jobs.inclusion_rule_attrition, sql.INCLUSION_RULE_ATTRITION_SQL),
    (jobs.included_events, sql.INCLUDED_EVENTS_SQL),
    (jobs.cohort_hospitalised, sql.HOSPITALISED_COHORT_SQL),
    (jobs.cohort_no_procedure, sql.NO_PROCEDURE_COHORT_SQL),
    (jobs.cohort_new_drug_user, sql.NEW_DRUG_USER_COHORT_SQL),
    (jobs.cohort_membership, sql.COHORT_MEMBERSHIP_SQL),
    (jobs.cohort_difference_143_142, sql.COHORT_DIFFERENCE_SQL),
    (jobs.cohort_attrition, sql.COHORT_ATTRITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, statement):
    location = data_dir(folder)
    assert_same_bag(job(spark, location), duck(location), statement)
