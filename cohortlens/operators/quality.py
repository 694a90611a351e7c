"""Record-rule checks on the clinical event tables.

A table's rows are first counted per distinct row, and all its checks start from those counts:
Spark scans and shuffles the table once and reuses that exchange. Each check then shrinks them
before anything is joined, to (person, start date) for the observation-period test and to the
concept for the vocabulary test, so the joins see at most one row per key. They are outer joins
whose unmatched rows count: an anti-join would be moved below the grouping and end the reuse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.events import DOMAINS
from cohortlens.operators.periods import observation_periods

# Tables checked, by the domain that describes their columns.
CHECKED_TABLES = ("visit", "measurement", "observation", "condition", "procedure", "drug")

OUTSIDE_PERIOD = "outside_period"
REPEATED_ROW = "repeated_row"
UNKNOWN_CONCEPT = "unknown_concept"
END_BEFORE_START = "end_before_start"


def _check(table: str, check: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("violations"),
    )


def counted_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Each distinct row once, NULLs counting as equal, with its number of copies in ``_n``.

    Only ``columns`` are kept. A 64-bit hash stands for the whole row beside them, so the columns that
    no check reads are not shuffled. It also covers which columns are NULL, as hashes pass over those.
    """
    nulls = F.array(*(F.col(c).isNull() for c in df.columns))
    whole = F.xxhash64(*df.columns, nulls).alias("_row")
    return df.select(*columns, whole).groupBy(*columns, "_row").agg(F.count(F.lit(1)).alias("_n"))


def outside_period_rows(counted: DataFrame, periods: DataFrame, start_col: str) -> DataFrame:
    """Rows whose start lies in no observation period of their person (one-row count)."""
    per_day = counted.groupBy(F.col("person_id").cast("long").alias("person_id"),
                              F.col(start_col).alias("_d")).agg(F.sum("_n").alias("_rows"))
    ops = observation_periods(periods)
    cond = (per_day["person_id"] == ops["person_id"]) & (per_day["_d"] >= ops["op_start_date"]) & (
        per_day["_d"] <= ops["op_end_date"])
    outside = per_day.join(ops, cond, "left").where(ops["op_start_date"].isNull())
    return outside.agg(F.sum("_rows").alias("v"))


def repeated_rows(counted: DataFrame) -> DataFrame:
    """Rows minus distinct rows (one-row count)."""
    return counted.agg(F.sum(F.col("_n") - 1).alias("v"))


def unknown_concept_rows(counted: DataFrame, concept_col: str, concept: DataFrame) -> DataFrame:
    per_concept = counted.groupBy(F.col(concept_col).cast("long").alias("concept_id")).agg(
        F.sum("_n").alias("_rows"))
    known = concept.select(F.col("concept_id").cast("long").alias("concept_id"))
    unknown = per_concept.join(known, per_concept["concept_id"] == known["concept_id"], "left").where(
        known["concept_id"].isNull())
    return unknown.agg(F.sum("_rows").alias("v"))


def end_before_start_rows(counted: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return counted.agg(F.sum(F.when(F.col(end_col) < F.col(start_col), F.col("_n"))).alias("v"))


def quality_report(table, concept: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per (table_name, check_name) with its violation count, zeros included.

    ``table`` maps a table name to its DataFrame.
    """
    parts = []
    for name in CHECKED_TABLES:
        d = DOMAINS[name]
        df = counted_rows(table(d.table), "person_id", d.concept_col, d.start_col, *filter(None, [d.end_col]))
        parts.append(_check(d.table, OUTSIDE_PERIOD, outside_period_rows(df, periods, d.start_col)))
        parts.append(_check(d.table, REPEATED_ROW, repeated_rows(df)))
        parts.append(_check(d.table, UNKNOWN_CONCEPT, unknown_concept_rows(df, d.concept_col, concept)))
        if d.end_col:
            parts.append(_check(d.table, END_BEFORE_START, end_before_start_rows(df, d.start_col, d.end_col)))
    parts.append(_check("observation_period", END_BEFORE_START, end_before_start_rows(
        counted_rows(periods, "observation_period_start_date", "observation_period_end_date"),
        "observation_period_start_date", "observation_period_end_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_dedup(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing in any column are all kept."""
    return df.distinct()


def concept_usage(table, concept: DataFrame) -> DataFrame:
    """Per (table, concept): rows (repeats included), distinct persons and the concept's name.

    Rows are first counted per (table, concept, person), so the distinct-person count is a
    second, much smaller aggregation instead of a per-group set of person ids.
    """
    parts = []
    for name in CHECKED_TABLES:
        d = DOMAINS[name]
        parts.append(table(d.table).select(
            F.lit(d.table).alias("table_name"),
            F.col(d.concept_col).cast("long").alias("concept_id"),
            F.col("person_id").cast("long").alias("person_id"),
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_person = rows.groupBy("table_name", "concept_id", "person_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_concept = per_person.groupBy("table_name", "concept_id").agg(
        F.sum("_rows").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("person_count")
    )
    names = concept.select(F.col("concept_id").cast("long").alias("concept_id"), "concept_name")
    return per_concept.join(names, "concept_id", "left").select(
        "table_name", "concept_id", "concept_name", "row_count", "person_count"
    )
