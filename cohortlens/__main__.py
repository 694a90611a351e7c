"""Command line: run the study, or one job, against a CDM.

    python -m cohortlens study --cdm /data/cdm [--database results] [--mentions-csv /shared/tool/*.csv]
    python -m cohortlens job cohort_hospitalised --cdm /data/cdm [--show 20]
    python -m cohortlens jobs

Under ``spark-submit`` the cluster's session settings apply; run directly, a local session is
started.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from cohortlens.plans import approx_jobs, cohort_jobs, era_jobs, note_jobs, outcome_jobs, quality_jobs
from cohortlens.session import local_session


def available_jobs() -> dict:
    """Every job of the library that takes (spark, cdm_location)."""
    out = {}
    for module in (cohort_jobs, note_jobs, outcome_jobs, quality_jobs, era_jobs, approx_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "location"):
                    out[name] = fn
    return out


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    if "PYSPARK_GATEWAY_PORT" in os.environ:  # set by spark-submit, whose settings the session takes
        return SparkSession.builder.appName("cohortlens").getOrCreate()
    return local_session()


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens")
    sub = parser.add_subparsers(dest="command", required=True)
    study = sub.add_parser("study", help="build cohorts 141-143, subset and export notes, summarise")
    study.add_argument("--cdm", required=True, help="folder of CDM Parquet tables")
    study.add_argument("--database", help="database for the study's tables")
    study.add_argument("--export", help="shared folder for note files")
    study.add_argument("--mentions-csv", help="the annotation tool's CSV output instead of table nlp_mention: "
                                                "one path for all cohorts, or 141=path,142=path,... per cohort")
    job = sub.add_parser("job", help="run one job and show its rows")
    job.add_argument("name")
    job.add_argument("--cdm", required=True)
    job.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(available_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    spark = _session()
    if args.command == "study":
        from cohortlens.operators.mentions import read_mention_csv
        from cohortlens.plans.study import Study, StudyTables
        from cohortlens.sources.cdm import Cdm

        mentions = None
        if args.mentions_csv and "=" in args.mentions_csv:
            mentions = {int(cid): read_mention_csv(spark, path)
                        for cid, path in (item.split("=", 1) for item in args.mentions_csv.split(","))}
        elif args.mentions_csv:
            mentions = read_mention_csv(spark, args.mentions_csv)
        summaries = Study(Cdm(spark, args.cdm), tables=StudyTables(database=args.database),
                          export_root=args.export, mention_source=mentions).run()
        summaries.groupBy("cohort_definition_id", "prone_treatment").count().orderBy(
            "cohort_definition_id", "prone_treatment").show(truncate=False)
        return 0
    jobs = available_jobs()
    if args.name not in jobs:
        print(f"unknown job {args.name!r}; see `python -m cohortlens jobs`", file=sys.stderr)
        return 2
    jobs[args.name](spark, args.cdm).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
