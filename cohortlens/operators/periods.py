"""Observation periods: the closed intervals in which a person's record counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observation_periods(periods: DataFrame) -> DataFrame:
    """Normalised periods; a period that ends before it starts holds no date and is dropped."""
    return periods.select(
        F.col("person_id").cast("long").alias("person_id"),
        F.col("observation_period_id").cast("long").alias("observation_period_id"),
        F.col("observation_period_start_date").alias("op_start_date"),
        F.col("observation_period_end_date").alias("op_end_date"),
    ).where(F.col("op_start_date") <= F.col("op_end_date"))


def attach_observation_period(
    events: DataFrame,
    periods: DataFrame,
    date_col: str = "start_date",
    prior_days: int = 0,
    post_days: int = 0,
) -> DataFrame:
    """Each event with the period that holds its date, needing ``prior_days`` of observation
    before and ``post_days`` after. Events outside every period are dropped; an event in two
    overlapping periods appears once per period.

    This is a point-in-interval join: an equi-join on person with a range residual. Periods
    per person are few, so the buffered side of each key stays small; AQE splits a skewed
    event partition.
    """
    ops = observation_periods(periods)
    joined = events.join(ops, "person_id")
    date = F.col(date_col)
    return joined.where(
        (F.date_add(F.col("op_start_date"), prior_days) <= date)
        & (F.date_add(date, post_days) <= F.col("op_end_date"))
    )
