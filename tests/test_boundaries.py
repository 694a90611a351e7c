"""Boundary cases of the study rules on hand-built rows (edges of every window, NULL ends,
observation-period clipping, rule masks, code-set validity and tie-breaks)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.operators.concepts import resolve_concept_sets
from cohortlens.operators.eras import era_collapse
from cohortlens.operators.notes import cohort_subset
from cohortlens.operators.summary import patient_summary
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import CohortBuild
from tests.minicdm import ANCHOR_2021, POSITIVE, SEEDS, MiniCdm, day


def members(cdm, definition):
    return {r.subject_id for r in CohortBuild(cdm, definition).cohort.collect()}


def qualified(person_ids, mini, anchor=None):
    for pid in person_ids:
        if anchor:
            mini.condition(pid, 0, anchor=anchor)
        else:
            mini.condition(pid, 0)


@pytest.fixture(scope="module")
def study_cdm(spark):
    m = MiniCdm(spark)
    # Entry dates: only visits from 2019-12-01 to 2021-11-01 enter.
    for pid, d in zip((1, 2, 3, 4), ("2019-11-30", "2019-12-01", "2021-11-01", "2021-11-02")):
        a = dt.date.fromisoformat(d)
        m.person(pid, anchor=a)
        m.visit(pid, 0, anchor=a)
        m.condition(pid, 0, anchor=a)
    # A set-1 test counts when dated 22 days before to 6 days after admission.
    for pid, d in zip((11, 12, 13, 14), (-23, -22, 6, 7)):
        m.person(pid), m.visit(pid, 0), m.measurement(pid, d, codeset=1)
    # A positive set-2 result counts from 21 days before to 7 after.
    for pid, d in zip((21, 22, 23, 24), (-22, -21, 7, 8)):
        m.person(pid), m.visit(pid, 0), m.measurement(pid, d, codeset=2, value=POSITIVE)
    for pid, d in zip((25, 26, 27, 28), (-22, -21, 7, 8)):
        m.person(pid), m.visit(pid, 0), m.observation(pid, d, codeset=2, value=POSITIVE)
    # A result needs a listed value.
    m.person(31), m.visit(31, 0), m.measurement(31, 0, codeset=2, value=None)
    m.person(32), m.visit(32, 0), m.measurement(32, 0, codeset=2, value=4132135)
    # Conditions count from the day before admission to discharge (day 5).
    for pid, d in zip((41, 42, 43, 44), (-2, -1, 5, 6)):
        m.person(pid), m.visit(pid, 0), m.condition(pid, d)
    # A visit without a discharge date fails the condition criterion but not the test criteria.
    m.person(51), m.visit(51, 0, end=None), m.condition(51, 0)
    m.person(52), m.visit(52, 0, end=None), m.measurement(52, 0, codeset=2, value=POSITIVE)
    # Disqualifying procedures from 15 days before to 30 after admission.
    for pid, d in zip((61, 62, 63, 64), (-16, -15, 30, 31)):
        m.person(pid), m.visit(pid, 0), m.condition(pid, 0), m.procedure(pid, d)
    # Study drug from admission to 14 days after (cohort 143 enters from March 2021).
    for pid, d in zip((71, 72, 73, 74), (-1, 0, 14, 15)):
        m.person(pid, anchor=ANCHOR_2021), m.visit(pid, 0, anchor=ANCHOR_2021)
        m.condition(pid, 0, anchor=ANCHOR_2021), m.drug(pid, d, codeset=15, anchor=ANCHOR_2021)
    # Washout drugs must not start from 365 days before to the day before admission.
    for pid, d in zip((81, 82, 83, 84), (-366, -365, -1, 0)):
        m.person(pid, start=-500, anchor=ANCHOR_2021), m.visit(pid, 0, anchor=ANCHOR_2021)
        m.condition(pid, 0, anchor=ANCHOR_2021), m.drug(pid, 0, codeset=15, anchor=ANCHOR_2021)
        m.drug(pid, d, codeset=16, anchor=ANCHOR_2021)
    # The look-back is clipped to the observation period.
    m.person(91, start=-10, anchor=ANCHOR_2021), m.visit(91, 0, anchor=ANCHOR_2021)
    m.condition(91, 0, anchor=ANCHOR_2021), m.drug(91, 0, codeset=15, anchor=ANCHOR_2021)
    m.drug(91, -30, codeset=16, anchor=ANCHOR_2021)
    # Only start dates count: an older exposure still running does not break the washout.
    m.person(92, start=-500, anchor=ANCHOR_2021), m.visit(92, 0, anchor=ANCHOR_2021)
    m.condition(92, 0, anchor=ANCHOR_2021), m.drug(92, 0, codeset=15, anchor=ANCHOR_2021)
    m.drug(92, -380, codeset=16, end=3, anchor=ANCHOR_2021)
    # The first qualifying visit is chosen before the rules.
    m.person(101), m.visit(101, 0), m.condition(101, 0), m.visit(101, 100), m.condition(101, 100)
    m.procedure(101, 1)
    # Rules 0 and 2 pass, rule 1 fails.
    m.person(111, anchor=ANCHOR_2021), m.visit(111, 0, anchor=ANCHOR_2021), m.condition(111, 0, anchor=ANCHOR_2021)
    # In 141 and 143 but not in 142: a 2020 stay with a procedure, then a qualifying April 2021 stay.
    m.person(121, start=-400, end=600)
    m.visit(121, 0), m.condition(121, 0), m.procedure(121, 2)
    april = dt.date(2021, 4, 10)
    m.visit(121, 0, anchor=april), m.condition(121, 0, anchor=april), m.drug(121, 1, codeset=15, anchor=april)
    # A set-4 concept recorded only as an observation does not count.
    m.items.append((4, 37311060, False, True, False))
    m.person(131), m.visit(131, 0), m.observation(131, 0, concept=37311060)
    # Two visits on one day: the lower id is the entry.
    m.person(141), m.visit(141, 0, vid=9002), m.visit(141, 0, vid=9001), m.condition(141, 0)
    return m.cdm()


def test_entry_date_range(study_cdm):
    got = members(study_cdm, presets.HOSPITALISED)
    assert {1, 2, 3, 4} & got == {2, 3}


def test_positive_test_window_is_a_day_earlier(study_cdm):
    assert {11, 12, 13, 14} & members(study_cdm, presets.HOSPITALISED) == {12, 13}


def test_result_windows(study_cdm):
    got = members(study_cdm, presets.HOSPITALISED)
    assert {21, 22, 23, 24} & got == {22, 23}
    assert {25, 26, 27, 28} & got == {26, 27}


def test_result_value_required(study_cdm):
    assert {31, 32} & members(study_cdm, presets.HOSPITALISED) == set()


def test_condition_window_and_null_end(study_cdm):
    got = members(study_cdm, presets.HOSPITALISED)
    assert {41, 42, 43, 44} & got == {42, 43}
    assert {51, 52} & got == {52}


def test_procedure_rule(study_cdm):
    assert {61, 62, 63, 64} <= members(study_cdm, presets.HOSPITALISED)
    assert {61, 62, 63, 64} & members(study_cdm, presets.NO_PROCEDURE) == {61, 64}


def test_study_drug_and_washout_rules(study_cdm):
    got = members(study_cdm, presets.NEW_DRUG_USER)
    assert {71, 72, 73, 74} & got == {72, 73}
    assert {81, 82, 83, 84} & got == {81, 84}
    assert {91, 92} <= got


def test_first_visit_chosen_before_rules(study_cdm):
    assert 101 in members(study_cdm, presets.HOSPITALISED)
    assert 101 not in members(study_cdm, presets.NO_PROCEDURE)


def test_mask_of_partial_pass(study_cdm):
    masked = CohortBuild(study_cdm, presets.NEW_DRUG_USER).masked_events
    row = masked.where("person_id = 111").collect()
    assert [r.inclusion_mask for r in row] == [5]
    assert 111 not in members(study_cdm, presets.NEW_DRUG_USER)


def test_new_drug_user_is_not_a_subset_of_no_procedure(study_cdm):
    assert 121 in members(study_cdm, presets.HOSPITALISED)
    assert 121 not in members(study_cdm, presets.NO_PROCEDURE)
    assert 121 in members(study_cdm, presets.NEW_DRUG_USER)


def test_condition_concept_only_searched_in_conditions(study_cdm):
    assert 131 not in members(study_cdm, presets.HOSPITALISED)


def test_same_day_visits_take_lower_id(study_cdm):
    q = CohortBuild(study_cdm, presets.HOSPITALISED).qualified_events.where("person_id = 141").collect()
    assert [r.visit_occurrence_id for r in q] == [9001]


def test_cohort_ends_with_observation_period(study_cdm):
    rows = CohortBuild(study_cdm, presets.HOSPITALISED).cohort.where("subject_id = 42").collect()
    assert [(r.cohort_start_date, r.cohort_end_date) for r in rows] == [(day(0), day(200))]


def test_concept_set_validity(spark):
    concept = spark.createDataFrame(
        [(1, "D"), (2, "D"), (3, None), (4, None), (5, None)], "concept_id long, invalid_reason string")
    ancestor = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (4, 4), (4, 5), (2, 2), (3, 3), (5, 5)],
        "ancestor_concept_id long, descendant_concept_id long")
    items = spark.createDataFrame(
        [(20, 1, False, True, False), (20, 99, False, True, False), (20, 4, False, True, False),
         (20, 5, True, False, False)],
        "codeset_id int, concept_id long, is_excluded boolean, include_descendants boolean, include_mapped boolean")
    got = {(r.codeset_id, r.concept_id) for r in resolve_concept_sets(concept, ancestor, items).collect()}
    # invalid seed kept; invalid descendant dropped; unknown seed dropped; excluded concept removed
    assert got == {(20, 1), (20, 3), (20, 4)}


def test_note_interval_edges_and_overlaps(spark):
    notes = spark.createDataFrame(
        [(1, 7, day(-1)), (2, 7, day(0)), (3, 7, day(200)), (4, 7, day(201)), (5, 8, day(50))],
        "note_id long, person_id long, note_date date")
    cohort = spark.createDataFrame(
        [(141, 7, day(0), day(200)), (141, 8, day(0), day(100)), (141, 8, day(40), day(60))],
        "cohort_definition_id int, subject_id long, cohort_start_date date, cohort_end_date date")
    got = sorted(r.note_id for r in cohort_subset(notes, cohort, "note_date").collect())
    assert got == [2, 3, 5]


def test_multi_cohort_subsets_tag_each_note_once_per_cohort(spark):
    from cohortlens.operators.notes import cohort_subsets

    notes = spark.createDataFrame(
        [(1, 7, day(5)), (2, 7, day(50)), (3, 8, day(50)), (4, 8, day(200))],
        "note_id long, person_id long, note_date date")
    cohorts = spark.createDataFrame(
        [(141, 7, day(0), day(60)), (141, 7, day(40), day(100)), (142, 7, day(0), day(10)),
         (141, 8, day(0), day(100)), (143, 8, day(50), day(50)), (143, 8, day(51), day(200))],
        "cohort_definition_id int, subject_id long, cohort_start_date date, cohort_end_date date")
    got = sorted((r.cohort_definition_id, r.note_id) for r in cohort_subsets(notes, cohorts, "note_date").collect())
    assert got == [(141, 1), (141, 2), (141, 3), (142, 1), (143, 3), (143, 4)]


def test_summary_counts_flags_and_labels(spark):
    cohort = spark.createDataFrame(
        [(141, p, day(0), day(10)) for p in (1, 2, 3, 4, 5)] + [(141, 5, day(20), day(30))],
        "cohort_definition_id int, subject_id long, cohort_start_date date, cohort_end_date date")
    mentions = spark.createDataFrame(
        [(2, "Other"), (3, "Intent")] + [(3, "NotTreated")] * 3 + [(4, "Intent")] + [(4, "NotTreated")] * 3
        + [(4, "Treated"), (5, "treated"), (99, "Treated")],
        "person_id long, prone_status string")
    rows = {r.person_id: r for r in patient_summary(cohort, mentions, 141).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert (rows[1].treated_count, rows[1].prone_treatment) == (None, "NoDocumentation")
    assert (rows[2].treated_count, rows[2].intent_count, rows[2].prone_treatment) == (0, 0, "NoDocumentation")
    assert (rows[3].intent, rows[3].not_treated, rows[3].prone_treatment) == (1, 1, "Intent")
    assert rows[4].prone_treatment == "Treated"
    assert (rows[5].treated, rows[5].prone_treatment) == (0, "NoDocumentation")
    assert patient_summary(cohort, mentions, 141).columns == [
        "person_id", "cohort_definition_id", "treated", "intent", "not_treated",
        "treated_count", "not_treated_count", "intent_count", "prone_treatment"]


@pytest.mark.parametrize("intervals,expected", [
    ([(0, 10), (100, 110)], [(0, 110, 2)]),
    ([(0, 10), (101, 110)], [(0, 10, 1), (101, 110, 1)]),
    ([(0, 300), (10, 20), (350, 360)], [(0, 360, 3)]),
    ([(0, 10), (0, 10), (5, 8)], [(0, 10, 3)]),
])
def test_era_edges(spark, intervals, expected):
    df = spark.createDataFrame([(1, day(a), day(b)) for a, b in intervals],
                               "person_id long, start_date date, end_date date")
    got = sorted((r.era_start, r.era_end, r.rows) for r in era_collapse(df, ["person_id"], 90).collect())
    assert got == [(day(a), day(b), n) for a, b, n in expected]


def test_the_earliest_end_on_or_after_each_start(spark):
    from cohortlens.operators.cohort_steps import earliest_end

    events = spark.createDataFrame([(1, day(0), "a"), (1, day(4), "b"), (1, day(5000), "c"), (2, day(0), "d"), (3, day(0), "e")],
                                   "person_id long, start_date date, end string")
    many = [(1, day(9 + n)) for n in range(3000)] * 2
    ends = spark.createDataFrame([(1, day(-1)), (1, day(4)), (2, day(0)), (2, None), (3, day(-5)), (4, day(1)), *many],
                                 "person_id long, end_date date")
    got = sorted((r.end, r.next_end) for r in earliest_end(events, ends).collect())
    assert got == [("a", day(4)), ("b", day(4)), ("c", None), ("d", day(0)), ("e", None)]


def test_members_leave_at_discharge_or_after_the_last_drug_use(spark):
    from dataclasses import replace

    from cohortlens.plans.definitions import EXIT_AT_EVENT_END, EndOfUse

    m = MiniCdm(spark)
    m.person(1, start=-400, end=400)
    m.visit(1, 0), m.condition(1, 0)
    for exit_rule, codesets in ((EXIT_AT_EVENT_END, 0), (EndOfUse(presets.STUDY_DRUG), 1)):
        definition = replace(presets.HOSPITALISED, exit=exit_rule)
        assert len(definition.codeset_ids() - presets.HOSPITALISED.codeset_ids()) == codesets
        [row] = CohortBuild(m.cdm(), definition).cohort.collect()
        assert (row.cohort_end_date < day(400)) == (exit_rule == EXIT_AT_EVENT_END)


def test_all_limits_merge_eras_in_the_build(spark):
    from dataclasses import replace

    from cohortlens.plans.definitions import ALL

    m = MiniCdm(spark)
    m.person(1, start=-400, end=150)
    m.visit(1, 0), m.condition(1, 0), m.visit(1, 100), m.condition(1, 100)
    m.person(2, start=-400, end=150), m.person(2, start=300, end=500)
    m.visit(2, 0), m.condition(2, 0), m.visit(2, 350), m.condition(2, 350)
    definition = replace(presets.HOSPITALISED, cohort_definition_id=900,
                         entry=replace(presets.HOSPITALISED.entry, start_to="2022-12-31"),
                         qualified_limit=ALL, expression_limit=ALL)
    assert not definition.one_row_per_person()
    rows = sorted((r.subject_id, r.cohort_start_date, r.cohort_end_date)
                  for r in CohortBuild(m.cdm(), definition).cohort.collect())
    assert rows == [(1, day(0), day(150)), (2, day(0), day(150)), (2, day(350), day(500))]


def test_first_entry_limit_and_occurrence_rules(spark):
    from dataclasses import replace

    from cohortlens.operators.windows import CriteriaGroup, Criterion, Occurrence, Window
    from cohortlens.plans.definitions import FIRST, InclusionRule

    m = MiniCdm(spark)
    # Person 1: first visit without evidence, second with it.
    m.person(1), m.visit(1, 0), m.visit(1, 20), m.condition(1, 20)
    # Persons 2-4: evidence on the visit and 0, 1 or 2 procedures in the window.
    for pid, n in ((2, 0), (3, 1), (4, 2)):
        m.person(pid), m.visit(pid, 0), m.condition(pid, 0)
        for k in range(n):
            m.procedure(pid, k)
    cdm = m.cdm()
    first_entry = replace(presets.HOSPITALISED, entry=replace(presets.HOSPITALISED.entry, limit=FIRST))
    assert 1 not in members(cdm, first_entry)
    assert 1 in members(cdm, presets.HOSPITALISED)

    def with_rule(op, count):
        rule = InclusionRule("procedures", CriteriaGroup("all", (
            Criterion("procedure", 12, (Window(-15, 30),), occurrence=Occurrence(op, count)),)))
        return replace(presets.HOSPITALISED, cohort_definition_id=901, inclusion_rules=(rule,))

    assert {2, 3, 4} & members(cdm, with_rule("at_most", 1)) == {2, 3}
    assert {2, 3, 4} & members(cdm, with_rule("exactly", 1)) == {3}
    assert {2, 3, 4} & members(cdm, with_rule("at_least", 2)) == {4}


def test_all_group_needs_every_criterion(spark):
    from dataclasses import replace

    from cohortlens.operators.windows import CriteriaGroup

    m = MiniCdm(spark)
    m.person(1), m.visit(1, 0), m.condition(1, 0), m.measurement(1, 0, codeset=2, value=POSITIVE)
    m.person(2), m.visit(2, 0), m.condition(2, 0)
    m.person(3), m.visit(3, 0), m.measurement(3, 0, codeset=2, value=POSITIVE)
    evidence = presets.INFECTION_EVIDENCE.criteria
    both = replace(presets.HOSPITALISED, additional=CriteriaGroup("all", (evidence[1], evidence[3])))
    assert members(m.cdm(), both) == {1}


def test_date_helpers(spark):
    from cohortlens.functions.dates import date_from_parts, date_shift, end_date_fallback

    df = spark.createDataFrame([(2021, 3, 1, None, 7), (2020, 2, 29, dt.date(2020, 3, 5), None)],
                               "y int, m int, d int, e date, supply int")
    rows = df.select(
        date_from_parts(F.col("y"), F.col("m"), F.col("d")).alias("s"),
        date_shift(date_from_parts(F.col("y"), F.col("m"), F.col("d")), -1).alias("before"),
        end_date_fallback(date_from_parts(F.col("y"), F.col("m"), F.col("d")), F.col("e"), F.col("supply")).alias("end"),
    ).collect()
    assert [(r.s, r.before, r.end) for r in rows] == [
        (dt.date(2021, 3, 1), dt.date(2021, 2, 28), dt.date(2021, 3, 8)),
        (dt.date(2020, 2, 29), dt.date(2020, 2, 28), dt.date(2020, 3, 5)),
    ]


def test_seed_table_matches_presets():
    assert SEEDS[5] in (262, 9201)
    assert presets.INPATIENT_VISIT == 5


def test_no_rows_for_unknown_person(study_cdm):
    cohort = CohortBuild(study_cdm, presets.HOSPITALISED).cohort
    assert cohort.where(F.col("subject_id") == 999).count() == 0
