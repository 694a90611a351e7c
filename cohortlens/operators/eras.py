"""Era collapse: merge each group's intervals when the next one starts soon after.

Sorted by start, an interval joins the current era when its start is at most ``pad_days``
after the latest end seen so far (a gap of exactly ``pad_days`` merges); otherwise it opens a
new era. An era spans its earliest start to its latest unpadded end.

Plan: intervals are first reduced to one row per (group, start date) with the latest end and
the row count. That partial aggregation bounds each group by the number of distinct days,
whatever the number of rows, before the ordered window pass: a running ``max(end)`` over the
preceding rows marks era starts, a running sum numbers the eras, and one aggregation emits
them. Because rows are sorted by start, the running maximum over all earlier rows decides
exactly as the maximum within the current era would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def era_collapse(
    intervals: DataFrame,
    group_cols: Sequence[str],
    pad_days: int,
    start_col: str = "start_date",
    end_col: str = "end_date",
    count_col: str = "rows",
) -> DataFrame:
    """One row per era: ``*group_cols, era_start, era_end, <count_col>``.

    ``count_col`` counts the input rows merged into the era (repeats count).
    """
    group_cols = list(group_cols)
    days = intervals.groupBy(*group_cols, F.col(start_col).alias("_start")).agg(
        F.max(end_col).alias("_end"), F.count(F.lit(1)).alias("_rows")
    )
    ordered = Window.partitionBy(*group_cols).orderBy("_start")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max("_end").over(before)
    opens = F.when(latest.isNull() | (F.col("_start") > F.date_add(latest, pad_days)), 1).otherwise(0)
    numbered = days.withColumn("_opens", opens).withColumn("_era", F.sum("_opens").over(upto))
    return numbered.groupBy(*group_cols, "_era").agg(
        F.min("_start").alias("era_start"),
        F.max("_end").alias("era_end"),
        F.sum("_rows").cast("long").alias(count_col),
    ).drop("_era")
