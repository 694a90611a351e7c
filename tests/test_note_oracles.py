"""Note, mention and summary jobs against independently written SQL."""

import pytest

from cohortlens.plans import note_jobs as jobs
from cohortlens.plans import note_sql as sql
from tests.compare import assert_same_bag
from tests.conftest import data_dir

CASES = [
    (jobs.mention_csv_load, sql.MENTION_LOAD_SQL),
    (jobs.mention_counts, sql.MENTION_COUNTS_SQL),
    (jobs.mention_quarantine, sql.MENTION_QUARANTINE_SQL),
    (jobs.cohort_note_subset, sql.COHORT_NOTE_SUBSET_SQL),
    (jobs.cohort_subset_measurement, sql.COHORT_SUBSET_MEASUREMENT_SQL),
    (jobs.note_file_export, sql.NOTE_FILE_EXPORT_SQL),
    (jobs.prone_summary, sql.PRONE_SUMMARY_SQL),
    (jobs.prone_study_run, sql.PRONE_STUDY_RUN_SQL),
    (jobs.treatment_incidence, sql.TREATMENT_INCIDENCE_SQL),
    (jobs.treatment_incidence_by_month, sql.TREATMENT_INCIDENCE_BY_MONTH_SQL),
    (jobs.treatment_incidence_rate, sql.TREATMENT_INCIDENCE_RATE_SQL),
    (jobs.time_to_proning, sql.TIME_TO_PRONING_SQL),
    (jobs.cohort_notes_per_person, sql.COHORT_NOTES_PER_PERSON_SQL),
    (jobs.cohort_overview, sql.COHORT_OVERVIEW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, statement):
    location = data_dir(folder)
    assert_same_bag(job(spark, location), duck(location), statement)
