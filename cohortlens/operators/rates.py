"""New cases per person-time, for every concept of a hierarchy at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.eras import era_collapse
from cohortlens.operators.periods import observation_periods

YEAR = 365.25


def risk_intervals(periods: DataFrame, prior_days: int) -> DataFrame:
    """``(person_id, risk_start, risk_end)``: the days on which a person has been observed for ``prior_days``, each once."""
    at_risk = observation_periods(periods).select(
        "person_id", F.date_add("op_start_date", prior_days).alias("start_date"), F.col("op_end_date").alias("end_date"))
    merged = era_collapse(at_risk.where("start_date <= end_date"), ["person_id"], 0)
    return merged.select("person_id", F.col("era_start").alias("risk_start"), F.col("era_end").alias("risk_end"))


def concept_incidence(events: DataFrame, ancestor: DataFrame, periods: DataFrame, prior_days: int = 365) -> DataFrame:
    """Per concept: ``cases``, ``person_years`` and ``rate`` per 1,000 person-years, descendants included.

    ``events`` holds ``(person_id, concept_id, start_date)``. A person is at risk of a concept on the days
    of :func:`risk_intervals`, up to the first event with it or a descendant, and is a case if that
    event falls on such a day. A concept without time at risk has no rate.

    Everybody is at risk of nearly every concept, so only the exceptions are counted: from the time
    at risk of all persons, each concept loses what follows the first events with it. Events are reduced
    to the first of each person and concept before the hierarchy multiplies them.
    """
    first = events.groupBy("person_id", "concept_id").agg(F.min("start_date").alias("first_date"))
    links = ancestor.select(F.col("descendant_concept_id").alias("concept_id"), F.col("ancestor_concept_id").alias("c")).union(
        first.select("concept_id", F.col("concept_id").alias("c")).distinct()).distinct()
    first = first.join(links, "concept_id").groupBy("person_id", F.col("c").alias("concept_id")).agg(
        F.min("first_date").alias("first_date"))
    risk = risk_intervals(periods, prior_days)
    total = risk.agg(F.sum(F.datediff("risk_end", "risk_start") + 1)).first()[0] or 0
    after = F.datediff("risk_end", F.greatest(F.date_sub("risk_start", 1), "first_date"))
    known = first.join(risk, "person_id", "left").groupBy("concept_id").agg(
        F.count_if(F.col("first_date").between(F.col("risk_start"), F.col("risk_end"))).alias("cases"),
        F.coalesce(F.sum(F.greatest(after, F.lit(0))), F.lit(0)).alias("lost"))
    years = (F.lit(total) - F.col("lost")) / YEAR
    return known.select("concept_id", "cases", years.alias("person_years"),
                        F.when(years > 0, 1000 * F.col("cases") / years).alias("rate"))
