"""Approximate summaries of the CDM with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.labels import LABELS
from cohortlens.operators.approx import approx_distinct_per_key, approx_quantiles, heavy_hitters, sample_fraction
from cohortlens.operators.mentions import mentions_of_notes, parse_mentions
from cohortlens.operators.notes import cohort_subset
from cohortlens.operators.summary import patient_summary
from cohortlens.plans import presets
from cohortlens.plans.cohort_builder import CohortBuild
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.cdm import Cdm

# Share of all measurement rows from which a concept counts as a heavy hitter.
HEAVY_HITTER_SHARE = 0.02
# Absolute error allowed on each label share.
LABEL_SHARE_ERROR = 0.03
SAMPLE_SEED = 20211101


def approx_concept_person_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per measurement concept, the estimated number of distinct persons (within 5%)."""
    m = Cdm(spark, location).table("measurement").select(
        F.col("measurement_concept_id").cast("long").alias("measurement_concept_id"),
        F.col("person_id").cast("long").alias("person_id"),
    )
    out = approx_distinct_per_key(m, "measurement_concept_id", "person_id")
    return out.select("measurement_concept_id", F.col("_approx").alias("approx_persons"))


def approx_note_length_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Median, 90th and 99th percentile of note length in characters (NULL bodies left out)."""
    lengths = Cdm(spark, location).table("note").select(F.length("note_text").alias("length_chars"))
    out = approx_quantiles(lengths, "length_chars", (0.5, 0.9, 0.99))
    return out.select("q", F.col("value").alias("length_chars"))


def approx_top_measurement_concepts(spark: SparkSession, location: str) -> DataFrame:
    """Measurement concepts holding at least 2% of all measurement rows, with their row counts."""
    m = Cdm(spark, location).table("measurement").select(
        F.col("measurement_concept_id").cast("long").alias("measurement_concept_id"))
    top = heavy_hitters(m, "measurement_concept_id", HEAVY_HITTER_SHARE)
    return top.select("measurement_concept_id", F.col("rows").cast("long").alias("approx_rows"))


def approx_cohort_label_shares(spark: SparkSession, location: str) -> DataFrame:
    """Each label's share of cohort 141, estimated from a random sample of its members.

    Only the sampled members' notes and mentions are read past the cohort build. The sample
    is sized for an absolute error of 0.03 at four standard deviations; a cohort smaller
    than that is taken whole, which makes the shares exact.
    """
    cdm = Cdm(spark, location)
    ensure_checkpoint_dir(spark)
    cohort = CohortBuild(cdm, presets.HOSPITALISED).cohort.checkpoint()
    members = cohort.count()
    fraction = sample_fraction(members, LABEL_SHARE_ERROR)
    sampled = cohort if fraction >= 1.0 else cohort.sample(fraction=fraction, seed=SAMPLE_SEED)
    notes = cohort_subset(cdm.table("note").select("note_id", "person_id", "note_date"), sampled, "note_date")
    mentions = mentions_of_notes(parse_mentions(cdm.table("nlp_mention")), notes)
    summary = patient_summary(sampled, mentions, presets.HOSPITALISED_ID)
    counted = summary.groupBy("prone_treatment").agg(F.count(F.lit(1)).alias("_n"))
    labels = spark.createDataFrame([(label,) for label in LABELS], "prone_treatment string")
    total = summary.select(F.count(F.lit(1))).scalar()
    out = F.broadcast(labels).join(counted, "prone_treatment", "left")
    return out.select(
        "prone_treatment",
        F.when(total > 0, F.coalesce(F.col("_n"), F.lit(0)) / total).otherwise(F.lit(0.0)).cast("double").alias("share"),
    )
