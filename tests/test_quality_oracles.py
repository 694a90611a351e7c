"""Quality, vocabulary and era jobs against independently written SQL."""

import pytest

from cohortlens.plans import era_jobs, quality_jobs
from cohortlens.plans import quality_sql as sql
from tests.compare import assert_same_bag
from tests.conftest import data_dir

CASES = [
    (quality_jobs.cdm_quality_report, sql.CDM_QUALITY_REPORT_SQL),
    (quality_jobs.event_exact_dedup, sql.EVENT_EXACT_DEDUP_SQL),
    (quality_jobs.concept_usage_counts, sql.CONCEPT_USAGE_COUNTS_SQL),
    (quality_jobs.ancestor_closure_rebuild, sql.ANCESTOR_CLOSURE_REBUILD_SQL),
    (era_jobs.era_collapse_drug, sql.ERA_COLLAPSE_DRUG_SQL),
    (era_jobs.era_collapse_visit, sql.ERA_COLLAPSE_VISIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, folder, job, statement):
    location = data_dir(folder)
    assert_same_bag(job(spark, location), duck(location), statement)
