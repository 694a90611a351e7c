"""Approximate statistics with stated error bounds, and where exact answers are as cheap.

* Distinct persons per concept: a HyperLogLog sketch per concept, merged map-side, that starts
  as a short list and grows with the persons seen, so rare concepts shuffle a few bytes. Rare
  concepts are counted exactly, since a relative error would matter there.
* Note-length quantiles: Spark's Greenwald-Khanna summary (``percentile_approx``), whose rank
  error is at most N / accuracy and whose answers are actual values.
* Heavy hitters: the number of distinct concepts is bounded by the vocabulary, so an exact
  per-concept count (partial aggregation, one small shuffle) costs what a sketch would; the
  threshold uses the exact total as a scalar subquery.
* Label shares: estimated from a Bernoulli sample of cohort members large enough for the
  requested absolute error; the sample is the whole cohort when the cohort is smaller.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import ensure_checkpoint_dir

# Logarithm of a sketch's registers; 2 ** 14 of them give a standard deviation under 1%.
SKETCH_LOG_REGISTERS = 14
# Concepts whose estimate is at most this are counted exactly (covers every concept with up
# to 100 persons: at 1% deviation an estimate never doubles).
EXACT_BELOW = 200


def approx_distinct_per_key(df: DataFrame, key: str, value: str, log_registers: int = SKETCH_LOG_REGISTERS,
                            exact_below: int = EXACT_BELOW) -> DataFrame:
    """(key, _approx) estimated with HyperLogLog sketches; keys with small estimates counted exactly.

    The estimates (one row per key) are checkpointed, so the selection of the rare keys
    and the final join read them instead of aggregating the table again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    est = df.groupBy(key).agg(F.hll_sketch_estimate(F.hll_sketch_agg(value, log_registers)).alias("_est")).checkpoint()
    small_keys = est.where(F.col("_est") <= exact_below).select(key)
    exact = (
        df.join(small_keys, key, "left_semi")
        .select(key, value).where(F.col(value).isNotNull()).distinct()
        .groupBy(key).agg(F.count(F.lit(1)).alias("_exact"))
    )
    out = est.join(exact, key, "left")
    return out.select(key, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("_approx"))


def approx_quantiles(values: DataFrame, column: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """(q, value) per requested quantile; rank error at most N / accuracy."""
    agg = values.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return agg.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.v").cast("long").alias("value"))


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The total is the sum of the per-key counts, a scalar subquery over the same aggregation,
    so the table is scanned and shuffled once.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= total * F.lit(min_share))


def sample_size_for_share(abs_error: float, z: float = 4.0) -> int:
    """Members to sample so a share's error stays within ``abs_error`` at ``z`` deviations."""
    return int(math.ceil((z * 0.5 / abs_error) ** 2))


def sample_fraction(population: int, abs_error: float, z: float = 4.0) -> float:
    """Bernoulli sampling fraction for the target error, with a finite-population correction."""
    if population <= 0:
        return 1.0
    n0 = sample_size_for_share(abs_error, z)
    needed = n0 / (1.0 + (n0 - 1.0) / population)
    # Bernoulli sample sizes vary; aim 20% above the need so a short draw still suffices.
    return min(1.0, 1.2 * needed / population)
