"""Era collapse equals a sequential merge, and collapsing eras again changes nothing."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.operators.eras import era_collapse

BASE = dt.date(2020, 1, 1)

intervals = st.lists(
    st.tuples(st.integers(0, 4), st.integers(0, 600), st.integers(-3, 200)),
    min_size=1, max_size=40,
)


def sequential(rows, pad):
    out = []
    for person in sorted({p for p, _, _ in rows}):
        mine = sorted((s, s + d) for p, s, d in rows if p == person)
        eras = []
        for s, e in mine:
            if eras and s <= eras[-1][2] + pad:
                start, end, latest, n = eras[-1]
                eras[-1] = (start, max(end, e), max(latest, e), n + 1)
            else:
                eras.append((s, e, e, 1))
        out.extend((person, s, e, n) for s, e, _, n in eras)
    return sorted(out)


@settings(max_examples=12, deadline=None)
@given(intervals)
def test_matches_sequential_merge(spark, rows):
    df = spark.createDataFrame(
        [(p, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + d)) for p, s, d in rows],
        "person_id long, start_date date, end_date date")
    got = sorted(((r.person_id, (r.era_start - BASE).days, (r.era_end - BASE).days, r.rows)
                  for r in era_collapse(df, ["person_id"], 90).collect()))
    assert got == sequential(rows, 90)


@settings(max_examples=8, deadline=None)
@given(intervals)
def test_collapse_is_idempotent(spark, rows):
    df = spark.createDataFrame(
        [(p, BASE + dt.timedelta(days=s), BASE + dt.timedelta(days=s + abs(d))) for p, s, d in rows],
        "person_id long, start_date date, end_date date")
    once = era_collapse(df, ["person_id"], 90).select("person_id", "era_start", "era_end")
    twice = era_collapse(once.withColumnRenamed("era_start", "start_date").withColumnRenamed("era_end", "end_date"),
                         ["person_id"], 90)
    assert sorted((r.person_id, r.era_start, r.era_end) for r in once.collect()) == sorted(
        (r.person_id, r.era_start, r.era_end) for r in twice.collect())
