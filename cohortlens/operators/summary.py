"""One treatment label per cohort member, from the mentions of the cohort's own notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import month_start
from cohortlens.functions.labels import (
    INTENT,
    LABELS,
    NOT_TREATED,
    TREATED,
    count_status,
    status_flag,
    treatment_label,
)

SUMMARY_COLUMNS = (
    "person_id", "cohort_definition_id", "treated", "intent", "not_treated",
    "treated_count", "not_treated_count", "intent_count", "prone_treatment",
)


def status_counts(mentions: DataFrame) -> DataFrame:
    """Per person: rows of each counted status (0 when only other statuses occur)."""
    return mentions.groupBy("person_id").agg(
        count_status(F.col("prone_status"), TREATED).cast("long").alias("treated_count"),
        count_status(F.col("prone_status"), NOT_TREATED).cast("long").alias("not_treated_count"),
        count_status(F.col("prone_status"), INTENT).cast("long").alias("intent_count"),
    )


def patient_summary(cohort: DataFrame, mentions: DataFrame, cohort_definition_id: int) -> DataFrame:
    """Flags, per-status counts and one label for every member of one cohort.

    ``mentions`` must already be limited to the cohort's own notes. Counts are aggregated per
    person before the join (partial aggregation, then one shuffle on ``person_id``); members
    keep one row however many intervals they have. A member without any mention row gets NULL
    counts, 0 flags and ``NoDocumentation``; mentions of non-members are dropped by the join.
    """
    counts = status_counts(mentions.where(F.col("person_id").isNotNull()))
    return summary_from_counts(cohort, counts, cohort_definition_id)


def cohort_members(cohort: DataFrame, cohort_definition_id: int) -> DataFrame:
    """One row per member of one cohort, however many intervals they have."""
    return (
        cohort.where(F.col("cohort_definition_id") == int(cohort_definition_id))
        .select(F.col("subject_id").cast("long").alias("person_id"))
        .distinct()
    )


def summary_from_counts(cohort: DataFrame, counts: DataFrame, cohort_definition_id: int) -> DataFrame:
    """The summary rows from per-person status counts (see ``status_counts``)."""
    members = cohort_members(cohort, cohort_definition_id)
    return labelled(members.join(counts, "person_id", "left"), cohort_definition_id)


def labelled(joined: DataFrame, cohort_definition_id: int) -> DataFrame:
    """Summary rows from ``person_id`` and the three status counts (NULL when no mention)."""
    treated = status_flag(F.col("treated_count"))
    intent = status_flag(F.col("intent_count"))
    not_treated = status_flag(F.col("not_treated_count"))
    return joined.select(
        "person_id",
        F.lit(int(cohort_definition_id)).cast("int").alias("cohort_definition_id"),
        treated.alias("treated"),
        intent.alias("intent"),
        not_treated.alias("not_treated"),
        "treated_count",
        "not_treated_count",
        "intent_count",
        treatment_label(treated, intent, not_treated).alias("prone_treatment"),
    )


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per cohort and person that joined, left or has another label: added, removed or relabelled."""
    key = ["cohort_definition_id", "person_id"]
    old = before.select(*key, F.col("prone_treatment").alias("old_label"))
    new = after.select(*key, F.col("prone_treatment").alias("new_label"))
    change = F.when(F.col("old_label").isNull(), "added").when(F.col("new_label").isNull(), "removed").otherwise("relabelled")
    return old.join(new, key, "full").where(~F.col("old_label").eqNullSafe(F.col("new_label"))).select(
        *key, change.alias("change"), "old_label", "new_label")


def treatment_incidence(summaries: DataFrame, cohort_ids) -> DataFrame:
    """Per cohort and label: persons, cohort size and their proportion.

    Every (cohort, label) pair appears, with 0 persons where no member has the label. The
    (cohort, label) frame is a small fixed grid built from the given ids and the four labels;
    it is broadcast against the per-cohort counts, which are aggregated first.
    """
    spark = summaries.sparkSession
    grid = spark.createDataFrame(
        [(int(c), label) for c in cohort_ids for label in LABELS],
        "cohort_definition_id int, prone_treatment string",
    )
    counted = summaries.groupBy("cohort_definition_id", "prone_treatment").agg(
        F.count(F.lit(1)).alias("persons")
    )
    full = F.broadcast(grid).join(counted, ["cohort_definition_id", "prone_treatment"], "left").fillna(
        0, subset=["persons"]
    )
    per_cohort = Window.partitionBy("cohort_definition_id")
    with_size = full.withColumn("cohort_persons", F.sum("persons").over(per_cohort))
    return with_size.select(
        "cohort_definition_id",
        "prone_treatment",
        F.col("persons").cast("long").alias("persons"),
        F.col("cohort_persons").cast("long").alias("cohort_persons"),
        F.when(F.col("cohort_persons") > 0, F.col("persons") / F.col("cohort_persons")).alias("proportion"),
    )


def treatment_incidence_rate(summaries: DataFrame, cohorts: DataFrame, cohort_ids) -> DataFrame:
    """Per cohort and label: persons, their cohort person-days, the cohort's person-days, and
    persons per 1,000 person-years of cohort time.

    A member's time is every day of their cohort intervals (both ends counted). Labels carry
    no event date, so each labelled person counts once against the whole cohort's time.
    """
    spark = summaries.sparkSession
    days = cohorts.groupBy("cohort_definition_id", F.col("subject_id").alias("person_id")).agg(
        F.sum(F.datediff("cohort_end_date", "cohort_start_date") + 1).alias("_days"))
    per_label = summaries.join(days, ["cohort_definition_id", "person_id"], "left").groupBy(
        "cohort_definition_id", "prone_treatment").agg(
        F.count(F.lit(1)).alias("persons"), F.sum(F.coalesce("_days", F.lit(0))).alias("person_days"))
    grid = spark.createDataFrame([(int(c), label) for c in cohort_ids for label in LABELS],
                                 "cohort_definition_id int, prone_treatment string")
    full = F.broadcast(grid).join(per_label, ["cohort_definition_id", "prone_treatment"], "left").fillna(
        0, subset=["persons", "person_days"])
    total = F.sum("person_days").over(Window.partitionBy("cohort_definition_id"))
    out = full.withColumn("cohort_person_days", total)
    return out.select(
        "cohort_definition_id", "prone_treatment",
        F.col("persons").cast("long"), F.col("person_days").cast("long"),
        F.col("cohort_person_days").cast("long"),
        F.when(F.col("cohort_person_days") > 0,
               F.col("persons") * F.lit(365250.0) / F.col("cohort_person_days")).alias("per_1000_person_years"),
    )


def treatment_incidence_by_month(summaries: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per cohort, entry month and label present: persons, members entering that month, share."""
    entries = cohorts.select(
        "cohort_definition_id",
        F.col("subject_id").alias("person_id"),
        month_start(F.col("cohort_start_date")).alias("entry_month"),
    ).distinct()
    joined = summaries.join(entries, ["cohort_definition_id", "person_id"])
    counted = joined.groupBy("cohort_definition_id", "entry_month", "prone_treatment").agg(
        F.count(F.lit(1)).alias("persons")
    )
    per_month = Window.partitionBy("cohort_definition_id", "entry_month")
    out = counted.withColumn("month_persons", F.sum("persons").over(per_month))
    return out.select(
        "cohort_definition_id", "entry_month", "prone_treatment",
        F.col("persons").cast("long").alias("persons"),
        F.col("month_persons").cast("long").alias("month_persons"),
        (F.col("persons") / F.col("month_persons")).alias("proportion"),
    )
