"""The three cohorts of the proning study.

All three enter on an inpatient-type visit (code set 5) inside an observation period, need
evidence of SARS-CoV-2 infection around admission, keep each person's first qualifying visit,
end with the observation period and merge eras 90 days apart.
"""

from __future__ import annotations

from cohortlens.operators.windows import NONE_AT_ALL, CriteriaGroup, Criterion, Window
from cohortlens.plans.definitions import FIRST, CohortDefinition, EntryCriteria, InclusionRule

# Code sets of the study definition (resolved from the concept_set_item table).
POSITIVE_TEST = 1          # positive SARS-CoV-2 test result
SARS_COV_2_TEST = 2        # SARS-CoV-2 test with a recorded result value
COVID_CONDITION = 4        # COVID-19 conditions
INPATIENT_VISIT = 5        # inpatient-type visits
AIRWAY_PROCEDURE = 12      # procedures that disqualify a stay
STUDY_DRUG = 15            # the study drug (dexamethasone)
WASHOUT_DRUGS = 16         # drugs that must be absent in the year before admission

# Result-value concepts that count as a positive test result.
POSITIVE_RESULT_CONCEPTS = (4126681, 45877985, 9191, 45884084, 4181412, 45879438)

# Cohort ids as the study publishes them.
HOSPITALISED_ID = 141
NO_PROCEDURE_ID = 142
NEW_DRUG_USER_ID = 143

ERA_PAD_DAYS = 90

# Evidence of infection; any one suffices. A set-1 test counts when its day after lies in
# [-21, +7] around admission; result tests must be dated in [-21, +7]; a disease condition must
# start from the day before admission to discharge (a visit without a discharge date fails it).
INFECTION_EVIDENCE = CriteriaGroup("any", (
    Criterion("measurement", POSITIVE_TEST, (Window(-21, 7, event_date="end"),), name="positive_test"),
    Criterion("measurement", SARS_COV_2_TEST, (Window(-21, 7),), POSITIVE_RESULT_CONCEPTS,
              name="positive_measurement"),
    Criterion("observation", SARS_COV_2_TEST, (Window(-21, 7),), POSITIVE_RESULT_CONCEPTS,
              name="positive_observation"),
    Criterion("condition", COVID_CONDITION, (Window(-1, None), Window(None, 0, index_date="end")),
              name="covid_condition"),
))

NO_AIRWAY_PROCEDURE = InclusionRule("no airway procedure from 15 days before to 30 after admission",
                                    CriteriaGroup("all", (
                                        Criterion("procedure", AIRWAY_PROCEDURE, (Window(-15, 30),),
                                                  occurrence=NONE_AT_ALL, name="airway_procedure"),
                                    )))
STUDY_DRUG_STARTED = InclusionRule("study drug started within 14 days of admission",
                                   CriteriaGroup("all", (
                                       Criterion("drug", STUDY_DRUG, (Window(0, 14),), name="study_drug"),
                                   )))
NO_WASHOUT_DRUG = InclusionRule("no washout drug started in the year before admission",
                                CriteriaGroup("all", (
                                    Criterion("drug", WASHOUT_DRUGS, (Window(-365, -1),),
                                              occurrence=NONE_AT_ALL, name="washout_drug"),
                                )))

STUDY_START = "2019-12-01"
NEW_DRUG_START = "2021-03-01"
STUDY_END = "2021-11-01"


def _entry(start_from: str) -> EntryCriteria:
    return EntryCriteria("visit", INPATIENT_VISIT, start_from, STUDY_END)


HOSPITALISED = CohortDefinition(
    HOSPITALISED_ID, "hospitalised with COVID-19", _entry(STUDY_START), INFECTION_EVIDENCE,
    qualified_limit=FIRST, expression_limit=FIRST, era_pad_days=ERA_PAD_DAYS,
)
NO_PROCEDURE = CohortDefinition(
    NO_PROCEDURE_ID, "hospitalised with COVID-19, no airway procedure near admission",
    _entry(STUDY_START), INFECTION_EVIDENCE, inclusion_rules=(NO_AIRWAY_PROCEDURE,),
    era_pad_days=ERA_PAD_DAYS,
)
NEW_DRUG_USER = CohortDefinition(
    NEW_DRUG_USER_ID, "hospitalised with COVID-19 from March 2021, new users of the study drug",
    _entry(NEW_DRUG_START), INFECTION_EVIDENCE,
    inclusion_rules=(NO_AIRWAY_PROCEDURE, STUDY_DRUG_STARTED, NO_WASHOUT_DRUG),
    era_pad_days=ERA_PAD_DAYS,
)

STUDY_COHORTS = (HOSPITALISED, NO_PROCEDURE, NEW_DRUG_USER)
