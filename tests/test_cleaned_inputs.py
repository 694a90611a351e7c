"""The study reads the cleaned tables that the checking jobs store."""

from cohortlens.plans import note_jobs
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_study_reads_checked_mentions_and_distinct_measurements(spark):
    location = data_dir("odd")
    summaries = note_jobs.checked_study_run(spark, location)
    loaded, checked = spark.table("nlp_mention_t1"), spark.table("nlp_mention_checked")
    assert spark_rows(loaded) == spark_rows(checked)
    assert checked.where("note_id IS NULL OR prone_status IS NULL").count() == 0
    assert checked.count() + spark.table("nlp_mention_quarantine").count() == spark.read.parquet(
        f"{location}/nlp_mention.parquet").count()
    measurements = spark.table("measurement_checked")
    assert measurements.count() == measurements.distinct().count()
    counted = summaries.where("treated_count > 0 OR intent_count > 0 OR not_treated_count > 0")
    assert counted.count() > 0
