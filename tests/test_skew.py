"""One person holding a third of all measurement rows: results stay exact and the person's rows
spread over many range-join keys."""

import os

import duckdb
from pyspark.sql import functions as F

from cohortlens.operators.windows import _event_buckets, tagged_candidates
from cohortlens.plans import cohort_sql, presets
from cohortlens.plans.cohort_builder import CohortBuild
from cohortlens.sources.cdm import Cdm
from tests.compare import assert_same_bag
from tests.conftest import CDM_TABLES, data_dir


def _skewed(spark, location):
    cdm = Cdm(spark, location)
    hot = CohortBuild(cdm, presets.HOSPITALISED).cohort.select("subject_id").orderBy("subject_id").first()[0]
    measurement = cdm.table("measurement")
    hot_rows = F.pmod(F.col("measurement_id"), F.lit(3)) == 0
    skewed = measurement.withColumn("person_id", F.when(hot_rows, F.lit(hot)).otherwise(F.col("person_id")))
    return cdm.with_table("measurement", skewed.select(*measurement.columns)), hot


def test_cohort_is_exact_under_skew(spark):
    location = data_dir("sf0.01")
    cdm, hot = _skewed(spark, location)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CDM_TABLES:
        source = f"read_parquet('{os.path.join(location, t + '.parquet')}')"
        if t == "measurement":
            source = (f"(SELECT * REPLACE (CASE WHEN measurement_id % 3 = 0 THEN {hot} ELSE person_id END"
                      f" AS person_id) FROM {source})")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM {source}")
    assert_same_bag(CohortBuild(cdm, presets.HOSPITALISED).cohort, con, cohort_sql.HOSPITALISED_COHORT_SQL)


def test_hot_person_spreads_over_many_join_keys(spark):
    cdm, hot = _skewed(spark, data_dir("sf0.01"))
    criteria = presets.INFECTION_EVIDENCE.criteria
    build = CohortBuild(cdm, presets.HOSPITALISED)
    candidates = tagged_candidates(cdm.table, build.codesets, criteria)
    per_day = candidates.groupBy("_crit", "person_id", "_s", "_e").agg(F.count(F.lit(1)).alias("_rows"))
    keys = _event_buckets(per_day, criteria, 30).where(F.col("person_id") == hot).groupBy("_crit", "_bin").count()
    stats = keys.agg(F.count(F.lit(1)).alias("keys"), F.max("count").alias("largest")).first()
    assert stats.keys >= 10
    assert stats.largest <= 31
