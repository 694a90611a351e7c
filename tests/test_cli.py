"""The command line lists the jobs and runs one."""

from cohortlens.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_jobs_are_listed(capsys):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out
    assert "cohort_hospitalised:" in listed and "prone_study_run:" in listed
    assert {"cohort_attrition", "era_collapse_drug", "approx_note_length_quantiles"} <= set(available_jobs())


def test_one_job_runs(spark, capsys):
    assert main(["job", "cohort_membership", "--cdm", data_dir("sf0.001"), "--show", "3"]) == 0
    assert "in_141" in capsys.readouterr().out


def test_unknown_job(spark):
    assert main(["job", "no_such_job", "--cdm", data_dir("sf0.001")]) == 2
