"""Approximate jobs stay within their stated error bounds of the exact answers."""

import pytest

from cohortlens.plans import approx_jobs, note_sql
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_persons_within_five_percent(spark, duck, folder):
    location = data_dir(folder)
    exact = dict(duck(location).execute(
        "SELECT measurement_concept_id, count(DISTINCT person_id) FROM measurement GROUP BY 1").fetchall())
    got = {r.measurement_concept_id: r.approx_persons for r in
           approx_jobs.approx_concept_person_counts(spark, location).collect()}
    assert set(got) == set(exact)
    for concept, n in exact.items():
        if n <= 100:
            assert got[concept] == n
        else:
            assert abs(got[concept] - n) <= 0.05 * n


def test_length_quantiles_rank_error(spark, duck):
    location = data_dir("sf0.01")
    lengths = sorted(r[0] for r in duck(location).execute(
        "SELECT length(note_text) FROM note WHERE note_text IS NOT NULL").fetchall())
    n = len(lengths)
    rows = approx_jobs.approx_note_length_quantiles(spark, location).orderBy("q").collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    values = [r.length_chars for r in rows]
    assert values == sorted(values)
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(lengths) if v == r.length_chars]
        assert ranks, "must be an actual length"
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters(spark, duck):
    location = data_dir("sf0.01")
    con = duck(location)
    total = con.execute("SELECT count(*) FROM measurement").fetchall()[0][0]
    counts = dict(con.execute("SELECT measurement_concept_id, count(*) FROM measurement GROUP BY 1").fetchall())
    got = {r.measurement_concept_id: r.approx_rows for r in
           approx_jobs.approx_top_measurement_concepts(spark, location).collect()}
    for concept, n in counts.items():
        if n >= 0.02 * total:
            assert concept in got
        if n < 0.01 * total:
            assert concept not in got
    for concept, est in got.items():
        assert abs(est - counts[concept]) <= 0.005 * total


def test_label_shares(spark, duck):
    location = data_dir("sf0.01")
    rows = duck(location).execute(note_sql.PRONE_SUMMARY_SQL).fetchall()
    exact = {}
    for r in rows:
        exact[r[-1]] = exact.get(r[-1], 0) + 1 / len(rows)
    got = {r.prone_treatment: r.share for r in approx_jobs.approx_cohort_label_shares(spark, location).collect()}
    assert set(got) == {"Treated", "Intent", "NotTreated", "NoDocumentation"}
    assert abs(sum(got.values()) - 1) <= 1e-9
    for label, share in got.items():
        assert abs(share - exact.get(label, 0.0)) <= 0.03
