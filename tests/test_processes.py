"""Jobs in separate processes: results in one warehouse, and the master that spark-submit names."""

import os
import subprocess
import sys

import pyspark

from tests.conftest import data_dir

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
ENV = os.environ | {"PYTHONPATH": ROOT}

RUN = """
import sys
from cohortlens.plans import cohort_jobs, note_jobs
from cohortlens.session import local_session
from cohortlens.sources.sinks import cohort_rows, cohort_table_create
spark = local_session(cores=4, shuffle_partitions=4, scratch_dir=sys.argv[1])
for name in sys.argv[3:]:
    job = getattr(cohort_jobs, name, None) or getattr(note_jobs, name)
    print("rows", name, job(spark, sys.argv[2]).count())
cohort_table_create(spark, "cohort")
print("stored", *sorted({r[0] for r in cohort_rows(spark, "cohort").select("cohort_definition_id").collect()}))
"""


def run(*args):
    done = subprocess.run([sys.executable, *args], cwd=ROOT, env=ENV, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    return done.stdout


def test_later_processes_replace_and_keep_results(tmp_path):
    folder = data_dir("sf0.01")
    first = run("-c", RUN, str(tmp_path), folder, "cohort_hospitalised", "cohort_no_procedure")
    assert "stored 141 142" in first
    second = run("-c", RUN, str(tmp_path), folder, "cohort_new_drug_user", "cohort_hospitalised")
    assert "stored 141 142 143" in second
    assert [x for x in first.splitlines() if "hospitalised" in x] == [x for x in second.splitlines() if "hospitalised" in x]
    third = run("-c", RUN, str(tmp_path), folder, "prone_study_run", "prone_summary", "mention_csv_load")
    assert third == run("-c", RUN, str(tmp_path), folder, "prone_study_run", "prone_summary", "mention_csv_load")


def test_the_command_line_uses_the_submitted_master(tmp_path):
    script = tmp_path / "master.py"
    script.write_text("from cohortlens.__main__ import _session\nprint('master', _session().sparkContext.master)\n")
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    done = subprocess.run([submit, "--master", "local[3]", "--conf", "spark.ui.enabled=false", str(script)], cwd=tmp_path,
                          env=ENV | {"PYSPARK_PYTHON": sys.executable}, capture_output=True, text=True, timeout=300)
    assert "master local[3]" in done.stdout, done.stderr[-3000:]
