"""Era jobs: drug exposures and inpatient stays merged into eras 90 days apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.concepts import Codesets
from cohortlens.operators.eras import era_collapse
from cohortlens.operators.events import DOMAINS, domain_events
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import resolve_codesets
from cohortlens.sources.cdm import Cdm


def drug_eras(drug_exposure: DataFrame, pad_days: int = presets.ERA_PAD_DAYS) -> DataFrame:
    """Per person and drug concept: eras of exposures, with the number of exposures merged."""
    d = DOMAINS["drug"]
    intervals = drug_exposure.select(
        F.col("person_id").cast("long").alias("person_id"),
        F.col("drug_concept_id").cast("long").alias("drug_concept_id"),
        F.col(d.start_col).alias("start_date"),
        d.end_date(drug_exposure).alias("end_date"),
    )
    return era_collapse(intervals, ["person_id", "drug_concept_id"], pad_days, count_col="exposure_count")


def era_collapse_drug(spark: SparkSession, location: str) -> DataFrame:
    """Each person's exposures to each drug concept merged into eras (gaps up to 90 days)."""
    eras = drug_eras(Cdm(spark, location).table("drug_exposure"))
    return eras.select("person_id", "drug_concept_id", "era_start", "era_end", "exposure_count")


def era_collapse_visit(spark: SparkSession, location: str) -> DataFrame:
    """Each person's inpatient-type stays (with a discharge date) merged into eras."""
    cdm = Cdm(spark, location)
    codesets = Codesets.materialize(resolve_codesets(cdm, [presets.INPATIENT_VISIT]))
    visits = domain_events(cdm.table("visit_occurrence"), "visit", codesets, [presets.INPATIENT_VISIT])
    intervals = visits.where(F.col("end_date").isNotNull()).select("person_id", "start_date", "end_date")
    eras = era_collapse(intervals, ["person_id"], presets.ERA_PAD_DAYS, count_col="visits")
    return eras.select("person_id", "era_start", "era_end", "visits")
