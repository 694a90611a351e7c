"""Input checks and vocabulary jobs over a CDM location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators.hierarchy import closure_from_links, compare_with_shipped, direct_links
from cohortlens.operators.quality import concept_usage, exact_dedup, quality_report
from cohortlens.sources.cdm import Cdm, schema_check
from cohortlens.sources.sinks import table_replace

QUALITY_TABLES = ("concept", "observation_period", "visit_occurrence", "measurement", "observation",
                  "condition_occurrence", "procedure_occurrence", "drug_exposure")


def cdm_schema_check(spark: SparkSession, location: str) -> DataFrame:
    """One row per required column that an input table lacks or holds with an unusable type.

    Reads only the tables' schemas (Parquet footers). The study runner calls
    ``Cdm.require`` and stops when this would return any row.
    """
    return schema_check(Cdm(spark, location))


def cdm_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Rows breaking basic record rules in each clinical event table, zeros included."""
    cdm = Cdm(spark, location)
    cdm.require(QUALITY_TABLES)
    return quality_report(cdm.table, cdm.table("concept"), cdm.table("observation_period"))


def event_exact_dedup(spark: SparkSession, location: str, table: str = "measurement") -> DataFrame:
    """Measurement rows with exact repeats removed, stored as ``table`` for later jobs.

    Later jobs read it through ``Cdm.with_table("measurement", spark.table(table))``.
    """
    cleaned = exact_dedup(Cdm(spark, location).table("measurement"))
    return table_replace(cleaned, table)


def concept_usage_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per concept and domain table: rows, distinct persons and the concept's name."""
    cdm = Cdm(spark, location)
    return concept_usage(cdm.table, cdm.table("concept"))


def ancestor_closure_rebuild(spark: SparkSession, location: str) -> DataFrame:
    """The hierarchy closed again from its direct links, compared pair by pair with the shipped one."""
    cdm = Cdm(spark, location)
    ancestor = cdm.table("concept_ancestor")
    rebuilt = closure_from_links(cdm.table("concept"), direct_links(ancestor))
    return compare_with_shipped(rebuilt, ancestor)
