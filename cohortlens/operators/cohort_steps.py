"""Steps of a cohort build between the entry events and the cohort rows.

Index events are keyed by ``(event_id, observation_period_id)``: the entry row's own id and the
period it was matched to. This key is stable under recomputation, unlike a row number over
rows that tie on date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.ids import full_mask, rule_bit

EVENT_KEY = ("event_id", "observation_period_id")

# Ties on the start date go to the lower source id, then to the earlier period.
EVENT_ORDER = ("start_date", "event_id", "op_start_date", "observation_period_id")


def first_per_person(events: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Each person's first event in ``order``.

    Written as a ``min`` over a struct: a plain aggregation with map-side partial results, so
    a person with very many events never has to be gathered and sorted in one task.
    """
    payload = [c for c in events.columns if c != "person_id" and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    first = events.groupBy("person_id").agg(F.min(packed).alias("_first"))
    return first.select("person_id", *[F.col(f"_first.{c}").alias(c) for c in [*order, *payload]]).select(
        *events.columns
    )


def event_ordinal(events: DataFrame, order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Numbers each person's events from 1 in ``order`` (the entry-event ordinal).

    ``order`` starts with the event date. Events are numbered within (person, date), then
    shifted by the number of the person's events on earlier dates. That count comes from a
    window over one row per (person, date), so no task ever sorts all of one person's events:
    the largest group is one person's events on a single day.
    """
    date, rest = order[0], list(order[1:])
    per_day = events.groupBy("person_id", date).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("person_id").orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("person_id", date, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same_day = Window.partitionBy("person_id", date).orderBy(*rest)
    local = events.withColumn("_local", F.row_number().over(same_day))
    numbered = local.join(offsets, ["person_id", date])
    return numbered.withColumn("ordinal", (F.col("_before") + F.col("_local")).cast("long")).select(
        *events.columns, "ordinal")


def inclusion_mask(events: DataFrame, passes: Sequence) -> DataFrame:
    """Adds ``inclusion_mask``: the sum of 2^i over the rules i the event passes (0 if none)."""
    mask = F.lit(0).cast("long")
    for i, passed in enumerate(passes):
        mask = mask + F.when(passed, rule_bit(i)).otherwise(F.lit(0).cast("long"))
    return events.withColumn("inclusion_mask", mask)


def inclusion_filter(events: DataFrame, rule_count: int) -> DataFrame:
    """Events that pass every rule; all events when there are no rules."""
    if rule_count == 0:
        return events
    return events.where(F.col("inclusion_mask") == F.lit(full_mask(rule_count)).cast("long"))


def earliest_end(events: DataFrame, ends: DataFrame) -> DataFrame:
    """Adds ``next_end``: the person's earliest date in ``ends`` on or after the event's ``start_date``.

    ``ends`` holds ``(person_id, end_date)`` in any number and order; events without a later end get
    NULL. Starts and distinct ends of a person are put in one order, latest first, and one pass
    carries the last end seen: however many ends there are, no pair of a start and an end is formed.
    """
    known = events.select(F.struct(*events.columns).alias("event"), "person_id", F.col("start_date").alias("day"),
                          F.lit(None).cast("date").alias("end"))
    marks = ends.select("person_id", F.col("end_date").alias("end")).where("end IS NOT NULL").distinct()
    both = known.unionByName(marks.withColumn("day", F.col("end")), allowMissingColumns=True)
    # On the same day the end comes first, so that it counts for the start.
    latest_first = Window.partitionBy("person_id").orderBy(F.desc("day"), F.col("end").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    passed = both.withColumn("next_end", F.last("end", ignorenulls=True).over(latest_first))
    return passed.where("event IS NOT NULL").select("event.*", "next_end")
