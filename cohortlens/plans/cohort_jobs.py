"""Cohort jobs over a CDM location: concept sets, events, criteria, rules and the cohorts.

Each job takes ``(spark, cdm_location)`` and returns a DataFrame. The cohort jobs also write
their rows into the shared cohort table, replacing only their own definition's rows.
"""

from __future__ import annotations

import functools
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.concepts import Codesets, concept_set_item_problems
from cohortlens.operators.events import DOMAINS, domain_events
from cohortlens.operators.periods import attach_observation_period
from cohortlens.operators.windows import criteria_counts, window_pairs
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import CohortBuild, CohortFamily, resolve_codesets
from cohortlens.plans.definitions import EXIT_AT_EVENT_END, CohortDefinition, EndOfUse
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.cdm import Cdm
from cohortlens.sources.sinks import cohort_replace

COHORT_TABLE = "cohort"


def _cdm(spark: SparkSession, location: str) -> Cdm:
    return Cdm(spark, location)


# Concept sets ---------------------------------------------------------------------------

def concept_set_resolve(spark: SparkSession, location: str) -> DataFrame:
    """Every code set of the study definition as (codeset_id, concept_id)."""
    return resolve_codesets(_cdm(spark, location))


def concept_set_item_check(spark: SparkSession, location: str) -> DataFrame:
    """Definition items naming unknown or invalid concepts, or sitting on both sides of a set."""
    cdm = _cdm(spark, location)
    return concept_set_item_problems(cdm.table("concept"), cdm.table("concept_ancestor"),
                                     cdm.table("concept_set_item"))


# Normalised events ----------------------------------------------------------------------

def _events(spark, location, domain, codeset_ids) -> DataFrame:
    cdm = _cdm(spark, location)
    codesets = Codesets.materialize(resolve_codesets(cdm, codeset_ids))
    return domain_events(cdm.table(DOMAINS[domain].table), domain, codesets, codeset_ids)


def visit_events(spark: SparkSession, location: str) -> DataFrame:
    """Inpatient-type visits (code set 5) as normalised events; a NULL end stays NULL."""
    return _events(spark, location, "visit", [presets.INPATIENT_VISIT])


def measurement_events(spark: SparkSession, location: str) -> DataFrame:
    """Measurements in the two test code sets, with their result value."""
    return _events(spark, location, "measurement", [presets.POSITIVE_TEST, presets.SARS_COV_2_TEST])


def observation_events(spark: SparkSession, location: str) -> DataFrame:
    """Observations in the test code set, with their result value."""
    return _events(spark, location, "observation", [presets.SARS_COV_2_TEST])


def condition_events(spark: SparkSession, location: str) -> DataFrame:
    """Conditions in the disease code set; a missing end becomes the next day."""
    return _events(spark, location, "condition", [presets.COVID_CONDITION])


def procedure_events(spark: SparkSession, location: str) -> DataFrame:
    """Procedures in the disqualifying-procedure code set."""
    return _events(spark, location, "procedure", [presets.AIRWAY_PROCEDURE])


def drug_events(spark: SparkSession, location: str) -> DataFrame:
    """Study-drug and washout exposures; the end falls back to days of supply, then the next day."""
    return _events(spark, location, "drug", [presets.STUDY_DRUG, presets.WASHOUT_DRUGS])


# Entry events -----------------------------------------------------------------------------

def observation_period_attach(spark: SparkSession, location: str) -> DataFrame:
    """Each visit with the observation period holding its start; visits outside all periods drop."""
    cdm = _cdm(spark, location)
    visits = cdm.table("visit_occurrence").select(
        "visit_occurrence_id", "person_id", "visit_start_date"
    )
    attached = attach_observation_period(visits, cdm.table("observation_period"), date_col="visit_start_date")
    return attached.select("visit_occurrence_id", "person_id", "visit_start_date", "observation_period_id",
                           "op_start_date", "op_end_date")


def first_event_per_person(spark: SparkSession, location: str) -> DataFrame:
    """Each person's earliest inpatient-type visit, whatever its date or period, and their count."""
    cdm = _cdm(spark, location)
    codesets = Codesets.materialize(resolve_codesets(cdm, [presets.INPATIENT_VISIT]))
    visits = domain_events(cdm.table("visit_occurrence"), "visit", codesets, [presets.INPATIENT_VISIT])
    visits = visits.select("person_id", "event_id", "start_date")
    counted = visits.groupBy("person_id").agg(
        F.min(F.struct("start_date", "event_id")).alias("_first"), F.count(F.lit(1)).alias("visits")
    )
    return counted.select("person_id", F.col("_first.event_id").alias("visit_occurrence_id"),
                          F.col("_first.start_date").alias("visit_start_date"), "visits")


_OPEN_BUILDS = threading.local()


def _build(spark, location, definition: CohortDefinition) -> CohortBuild:
    build = CohortBuild(_cdm(spark, location), definition)
    open_builds = getattr(_OPEN_BUILDS, "builds", None)
    if open_builds is not None:
        open_builds.append(build)
    return build


def stored(job):
    """Runs a job over cohort-build stages, checkpoints its result into the shared checkpoint
    folder and then drops the stages its builds persisted, so nothing stays cached after the
    job and its result no longer depends on them."""

    @functools.wraps(job)
    def run(spark: SparkSession, location: str, *args, **kwargs) -> DataFrame:
        _OPEN_BUILDS.builds = []
        try:
            ensure_checkpoint_dir(spark)
            return job(spark, location, *args, **kwargs).checkpoint()
        finally:
            for build in _OPEN_BUILDS.builds:
                build.release()
            _OPEN_BUILDS.builds = None

    return run


@stored
def primary_events(spark: SparkSession, location: str) -> DataFrame:
    """Cohort 141's candidate entry visits, numbered per person, with their observation period."""
    numbered = _build(spark, location, presets.HOSPITALISED).numbered_primary_events()
    return numbered.select("person_id", F.col("ordinal").alias("event_id"), "visit_occurrence_id",
                           "start_date", "end_date", "op_start_date", "op_end_date")


@stored
def evidence_flags(spark: SparkSession, location: str) -> DataFrame:
    """Which of the four infection-evidence criteria each candidate visit of cohort 141 meets."""
    build = _build(spark, location, presets.HOSPITALISED)
    counted = build.additional_counts
    return counted.select(
        "person_id", "visit_occurrence_id",
        (F.col("_n0") >= 1).alias("meas_set1"),
        (F.col("_n1") >= 1).alias("meas_positive"),
        (F.col("_n2") >= 1).alias("obs_positive"),
        (F.col("_n3") >= 1).alias("condition"),
    )


@stored
def qualified_events(spark: SparkSession, location: str) -> DataFrame:
    """Each person's first candidate visit of cohort 141 with evidence of infection."""
    q = _build(spark, location, presets.HOSPITALISED).qualified_events
    return q.select("person_id", "visit_occurrence_id", "start_date", "end_date", "op_start_date", "op_end_date")


def _rule_counts_on_primary(spark, location, definition, rule):
    build = _build(spark, location, definition)
    return criteria_counts(build.primary_events, rule.group.criteria, build.cdm.table, build.codesets,
                           key_cols=("event_id", "observation_period_id"), bin_days=build.bin_days,
                           index_dates=build.entry_dates)


@stored
def procedure_window_count(spark: SparkSession, location: str) -> DataFrame:
    """Disqualifying procedures from 15 days before to 30 after admission, per candidate visit of 142."""
    counted = _rule_counts_on_primary(spark, location, presets.NO_PROCEDURE, presets.NO_AIRWAY_PROCEDURE)
    return counted.select("person_id", "visit_occurrence_id", F.col("_n0").cast("long").alias("procedure_count"))


@stored
def visits_without_procedure(spark: SparkSession, location: str) -> DataFrame:
    """Candidate visits of cohort 142 with no disqualifying procedure near admission."""
    counted = _rule_counts_on_primary(spark, location, presets.NO_PROCEDURE, presets.NO_AIRWAY_PROCEDURE)
    return counted.where(F.col("_n0") == 0).select("person_id", "visit_occurrence_id", "start_date")


@stored
def washout_check(spark: SparkSession, location: str) -> DataFrame:
    """Whether each candidate visit of cohort 143 had no washout drug start in the prior year."""
    counted = _rule_counts_on_primary(spark, location, presets.NEW_DRUG_USER, presets.NO_WASHOUT_DRUG)
    return counted.select("person_id", "visit_occurrence_id", (F.col("_n0") == 0).alias("washout_pass"))


@stored
def study_drug_start_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Candidate visits of 143 paired with study-drug exposures starting within 14 days."""
    build = _build(spark, location, presets.NEW_DRUG_USER)
    criterion = presets.STUDY_DRUG_STARTED.group.criteria[0]
    pairs = window_pairs(build.primary_events, criterion, build.cdm.table, build.codesets,
                         index_cols=["event_id", "observation_period_id", "visit_occurrence_id"],
                         event_cols=["drug_exposure_id", "drug_concept_id", "drug_exposure_start_date"],
                         bin_days=build.bin_days, index_dates=build.entry_dates)
    return pairs.select("person_id", "visit_occurrence_id", "drug_exposure_id", "drug_concept_id",
                        "drug_exposure_start_date")


@stored
def condition_during_visit(spark: SparkSession, location: str) -> DataFrame:
    """Candidate visits of 141 paired with disease conditions from the day before admission to discharge."""
    build = _build(spark, location, presets.HOSPITALISED)
    criterion = presets.INFECTION_EVIDENCE.criteria[3]
    pairs = window_pairs(build.primary_events, criterion, build.cdm.table, build.codesets,
                         index_cols=["event_id", "observation_period_id", "visit_occurrence_id"],
                         event_cols=["condition_occurrence_id", "condition_start_date"],
                         bin_days=build.bin_days, index_dates=build.entry_dates)
    return pairs.select("person_id", "visit_occurrence_id", "condition_occurrence_id", "condition_start_date")


# Inclusion rules ------------------------------------------------------------------------

@stored
def inclusion_rule_mask(spark: SparkSession, location: str) -> DataFrame:
    """The rule bit mask of each qualified visit of cohort 143; included when all rules pass."""
    build = _build(spark, location, presets.NEW_DRUG_USER)
    full = (1 << len(build.definition.inclusion_rules)) - 1
    return build.masked_events.select(
        "person_id", "visit_occurrence_id", "inclusion_mask", (F.col("inclusion_mask") == full).alias("included")
    )


@stored
def inclusion_rule_attrition(spark: SparkSession, location: str) -> DataFrame:
    """Qualified persons of 143 passing each rule alone, and all rules up to it.

    One aggregation over the masked events, then unpivoted to one row per rule.
    """
    build = _build(spark, location, presets.NEW_DRUG_USER)
    n = len(build.definition.inclusion_rules)
    aggs = [F.count(F.lit(1)).alias("q")]
    for i in range(n):
        upto = F.lit(True)
        for j in range(i + 1):
            upto = upto & F.col(f"rule_{j}")
        aggs.append(F.count_if(F.col(f"rule_{i}")).alias(f"p{i}"))
        aggs.append(F.count_if(upto).alias(f"r{i}"))
    totals = build.masked_events.agg(*aggs)
    pieces = ["-1, q, q"] + [f"{i}, p{i}, r{i}" for i in range(n)]
    stacked = totals.selectExpr(f"stack({n + 1}, {', '.join(pieces)}) AS (rule_id, persons_passing, persons_remaining)")
    return stacked.select(F.col("rule_id").cast("int"), F.col("persons_passing").cast("long"),
                          F.col("persons_remaining").cast("long"))


@stored
def included_events(spark: SparkSession, location: str) -> DataFrame:
    """Qualified visits of 143 passing all rules, each person's earliest."""
    kept = _build(spark, location, presets.NEW_DRUG_USER).included_events
    return kept.select("person_id", "visit_occurrence_id", "start_date", "op_end_date")


# Cohorts --------------------------------------------------------------------------------

def write_cohort(build: CohortBuild, table: str = COHORT_TABLE) -> DataFrame:
    """Replaces the definition's rows in the shared cohort table; returns them as stored."""
    stored = cohort_replace(build.cohort, table, build.definition.cohort_definition_id)
    build.release()
    return stored


def cohort_hospitalised(spark: SparkSession, location: str) -> DataFrame:
    """Cohort 141, written to the cohort table: first inpatient stay with evidence of infection."""
    return write_cohort(_build(spark, location, presets.HOSPITALISED))


def cohort_no_procedure(spark: SparkSession, location: str) -> DataFrame:
    """Cohort 142, written to the cohort table: 141's stay without an airway procedure near admission."""
    return write_cohort(_build(spark, location, presets.NO_PROCEDURE))


def cohort_new_drug_user(spark: SparkSession, location: str) -> DataFrame:
    """Cohort 143, written to the cohort table: new users of the study drug from March 2021."""
    return write_cohort(_build(spark, location, presets.NEW_DRUG_USER))


@stored
def cohort_alternative_exits(spark: SparkSession, location: str) -> DataFrame:
    """When cohort 143's members would leave at discharge, or on stopping the study drug, instead of with
    their observation period. Shows how much follow-up depends on the choice of exit."""
    build = _build(spark, location, presets.NEW_DRUG_USER)
    rules = {"discharge": EXIT_AT_EVENT_END, "drug_use": EndOfUse(presets.STUDY_DRUG, presets.ERA_PAD_DAYS)}
    ended = [build.ended_events(rule).select(F.lit(name).alias("exit_rule"), F.col("person_id").alias("subject_id"),
                                             F.col("start_date").alias("cohort_start_date"), "cohort_end_date")
             for name, rule in rules.items()]
    return ended[0].unionByName(ended[1])


def study_cohorts(cdm: Cdm) -> dict[int, DataFrame]:
    """The three study cohorts, built as one family (shared code sets and criteria) and
    checkpointed into the shared checkpoint folder, after which the family's persisted
    stages are dropped."""
    ensure_checkpoint_dir(cdm.spark)
    family = CohortFamily(cdm, presets.STUDY_COHORTS)
    try:
        return {d.cohort_definition_id: family[d.cohort_definition_id].cohort.checkpoint()
                for d in presets.STUDY_COHORTS}
    finally:
        family.release()


def cohort_membership(spark: SparkSession, location: str) -> DataFrame:
    """For every person in any study cohort, which of the three hold them."""
    cohorts = study_cohorts(_cdm(spark, location))
    tagged = None
    for cid, rows in cohorts.items():
        part = rows.select("subject_id", F.lit(cid).alias("cid"))
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [F.max(F.col("cid") == cid).alias(f"in_{cid}") for cid in cohorts]
    return tagged.groupBy("subject_id").agg(*flags)


def cohort_difference_143_142(spark: SparkSession, location: str) -> DataFrame:
    """Persons in cohort 143 but not in 142, with their 143 and (if any) 141 entry dates."""
    cohorts = study_cohorts(_cdm(spark, location))
    c141 = cohorts[presets.HOSPITALISED_ID].select("subject_id", F.col("cohort_start_date").alias("start_141"))
    c142 = cohorts[presets.NO_PROCEDURE_ID].select("subject_id")
    c143 = cohorts[presets.NEW_DRUG_USER_ID].select("subject_id", F.col("cohort_start_date").alias("start_143"))
    return c143.join(c142, "subject_id", "left_anti").join(c141, "subject_id", "left").select(
        "subject_id", "start_143", "start_141"
    )


def cohort_attrition(spark: SparkSession, location: str) -> DataFrame:
    """Per study cohort: persons left after entry, the evidence criteria, each inclusion rule
    in turn, and the final cohort. One small aggregation per stage, stacked."""
    cdm = _cdm(spark, location)
    ensure_checkpoint_dir(spark)
    family = CohortFamily(cdm, presets.STUDY_COHORTS)
    parts = []
    for d in presets.STUDY_COHORTS:
        build = family[d.cohort_definition_id]
        cid = d.cohort_definition_id

        def stage(df, order, name, cond=None, cid=cid):
            rows = df if cond is None else df.where(cond)
            return rows.agg(F.count_distinct("person_id").alias("persons")).select(
                F.lit(cid).cast("int").alias("cohort_definition_id"), F.lit(order).cast("int").alias("stage_order"),
                F.lit(name).alias("stage"), F.col("persons").cast("long"))

        parts.append(stage(build.primary_events, 0, "entry events"))
        parts.append(stage(build.qualified_events, 1, "infection evidence"))
        upto = F.lit(True)
        for i, rule in enumerate(d.inclusion_rules):
            upto = upto & F.col(f"rule_{i}")
            parts.append(stage(build.masked_events, 2 + i, rule.name, upto))
        final = build.cohort.select(F.col("subject_id").alias("person_id"))
        parts.append(stage(final, 2 + len(d.inclusion_rules), "cohort"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    try:
        return out.checkpoint()
    finally:
        family.release()
