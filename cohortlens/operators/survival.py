"""Time-to-event estimates from members who are observed for different lengths of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_incidence(members: DataFrame, group: str) -> DataFrame:
    """The share of each group's members with the event by each day, one row per day with an event.

    ``members`` has one row per member: ``group``, ``last_day`` (days observed since entry) and
    ``event_day`` (NULL without an event, never after ``last_day``). A member is at risk up to the day of
    the event, or to the last day observed; those who leave early count as long as they were seen, which
    is what a plain proportion gets wrong. ``cumulative_share`` is 1 minus the product of
    ``1 - events / at_risk`` over all rows so far (the Kaplan-Meier estimate).

    Members are first counted per group and day, so the ordered passes see at most one row per
    calendar day of follow-up, however large the group.
    """
    day = F.least("event_day", "last_day")
    leaving = members.groupBy(group, day.cast("int").alias("day")).agg(
        F.count("*").alias("leaving"), F.count("event_day").alias("events"))
    onwards = Window.partitionBy(group).orderBy(F.desc("day"))
    at_risk = leaving.withColumn("at_risk", F.sum("leaving").over(onwards)).where("events > 0")
    so_far = Window.partitionBy(group).orderBy("day")
    return at_risk.select(group, "day", "at_risk", "events", (
        1 - F.product(1 - F.col("events") / F.col("at_risk")).over(so_far)).alias("cumulative_share"))
