"""Normalised dated events from the six clinical domain tables.

Every domain becomes the same shape: ``codeset_id, person_id, event_id, start_date,
end_date, visit_occurrence_id`` (plus ``value_as_concept_id`` where the domain has one).
``event_id`` is the source row's own id. The code-set filter is a literal membership test
inside the scan when the resolved sets are small, else a join against them; repeated input
rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import end_date_fallback, next_day
from cohortlens.operators.concepts import Codesets


@dataclass(frozen=True)
class Domain:
    """Where one domain keeps its id, concept and dates, and how its end date is derived."""

    name: str
    table: str
    id_col: str
    concept_col: str
    start_col: str
    end_rule: str  # "recorded", "next_day", "recorded_or_next_day" or "drug"
    end_col: str | None = None
    value_col: str | None = None

    def end_date(self, df: DataFrame) -> Column:
        start = F.col(self.start_col)
        if self.end_rule == "recorded":
            return F.col(self.end_col)
        if self.end_rule == "next_day":
            return next_day(start)
        if self.end_rule == "recorded_or_next_day":
            return end_date_fallback(start, F.col(self.end_col))
        if self.end_rule == "drug":
            return end_date_fallback(start, F.col(self.end_col), F.col("days_supply"))
        raise ValueError(self.end_rule)


# The six domains the cohort definitions can search.
DOMAINS: dict[str, Domain] = {
    "visit": Domain("visit", "visit_occurrence", "visit_occurrence_id", "visit_concept_id",
                    "visit_start_date", "recorded", end_col="visit_end_date"),
    "measurement": Domain("measurement", "measurement", "measurement_id", "measurement_concept_id",
                          "measurement_date", "next_day", value_col="value_as_concept_id"),
    "observation": Domain("observation", "observation", "observation_id", "observation_concept_id",
                          "observation_date", "next_day", value_col="value_as_concept_id"),
    "condition": Domain("condition", "condition_occurrence", "condition_occurrence_id",
                        "condition_concept_id", "condition_start_date", "recorded_or_next_day",
                        end_col="condition_end_date"),
    "procedure": Domain("procedure", "procedure_occurrence", "procedure_occurrence_id",
                        "procedure_concept_id", "procedure_date", "next_day"),
    "drug": Domain("drug", "drug_exposure", "drug_exposure_id", "drug_concept_id",
                   "drug_exposure_start_date", "drug", end_col="drug_exposure_end_date"),
}


def in_ids(column: str, ids) -> Column:
    """``column IN (ids)`` for integer ids, built as one expression on the JVM side.

    ``Column.isin`` makes one driver round trip per literal, which for a code set of thousands
    of concepts costs seconds of planning; the parsed expression costs one, and Catalyst still
    plans it as a hash-set lookup pushed into the Parquet scan.
    """
    values = sorted({int(i) for i in ids})
    if not values:
        return F.lit(False)
    return F.expr(f"`{column}` IN ({', '.join(str(v) for v in values)})")


def select_codesets(codesets: DataFrame | Codesets, codeset_ids: Iterable[int]) -> DataFrame:
    """The rows of the listed sets."""
    if isinstance(codesets, Codesets):
        return codesets.select(codeset_ids)
    ids = sorted({int(i) for i in codeset_ids})
    return codesets.where(F.col("codeset_id").isin(ids)).select("codeset_id", "concept_id")


def codeset_filter(df: DataFrame, column: str, codesets: DataFrame | Codesets, codeset_ids: Iterable[int]) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in a listed code set, tagged with ``codeset_id``.

    A row appears once per listed set holding its concept.
    """
    if isinstance(codesets, Codesets) and codesets.literals is not None:
        return tag_codesets(df, {int(k): in_ids(column, codesets.ids(k))
                                 for k in sorted(set(codeset_ids))}, "codeset_id")
    small = select_codesets(codesets, codeset_ids)
    return df.join(small, df[column] == small["concept_id"]).drop(small["concept_id"])


def tag_codesets(df: DataFrame, tests: dict[int, Column], tag: str) -> DataFrame:
    """Rows passing any test, once per passing test, tagged with that test's key.

    One scan and no join: each row is kept when a test holds and exploded over the keys of
    the tests it passes (usually one).
    """
    keys = list(tests)
    if not keys:
        return df.where(F.lit(False)).withColumn(tag, F.lit(None).cast("int"))
    if len(keys) == 1:
        return df.where(tests[keys[0]]).withColumn(tag, F.lit(keys[0]).cast("int"))
    any_test = tests[keys[0]]
    for k in keys[1:]:
        any_test = any_test | tests[k]
    passing = F.filter(F.array(*[F.when(tests[k], F.lit(int(k))) for k in keys]), lambda x: x.isNotNull())
    return df.where(any_test).withColumn(tag, F.explode(passing))


def domain_events(
    df: DataFrame,
    domain: Domain | str,
    codesets: DataFrame,
    codeset_ids: Iterable[int],
    keep_value: bool = True,
) -> DataFrame:
    """Normalised events of one domain table for the listed code sets."""
    d = DOMAINS[domain] if isinstance(domain, str) else domain
    tagged = codeset_filter(df, d.concept_col, codesets, codeset_ids)
    visit_id = F.col(d.id_col) if d.name == "visit" else F.col("visit_occurrence_id")
    cols = [
        F.col("codeset_id").cast("int").alias("codeset_id"),
        F.col("person_id").cast("long").alias("person_id"),
        F.col(d.id_col).cast("long").alias("event_id"),
        F.col(d.start_col).alias("start_date"),
        d.end_date(tagged).alias("end_date"),
        visit_id.cast("long").alias("visit_occurrence_id"),
    ]
    if keep_value and d.value_col:
        cols.append(F.col(d.value_col).cast("long").alias("value_as_concept_id"))
    return tagged.select(*cols)


def date_range_filter(events: DataFrame, lo: str | None, hi: str | None, column: str = "start_date") -> DataFrame:
    """Events whose date lies in [lo, hi], bounds inclusive; a None bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) >= F.to_date(F.lit(lo)))
    if hi is not None:
        cond = cond & (F.col(column) <= F.to_date(F.lit(hi)))
    return events.where(cond)


def value_concept_filter(events: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Events whose value concept is listed; NULL never passes; no descendants."""
    return events.where(in_ids("value_as_concept_id", ids))
