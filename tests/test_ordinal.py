"""The split entry-event ordinal equals numbering each person's sorted events."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortlens.operators.cohort_steps import event_ordinal

BASE = dt.date(2020, 1, 1)

rows = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6), st.integers(1, 40), st.integers(0, 2)),
                min_size=1, max_size=60, unique_by=lambda r: r[2])


@settings(max_examples=10, deadline=None)
@given(rows)
def test_matches_sorted_numbering(spark, events):
    df = spark.createDataFrame(
        [(p, BASE + dt.timedelta(days=d), e, op, BASE) for p, d, e, op in events],
        "person_id long, start_date date, event_id long, observation_period_id long, op_start_date date")
    got = {(r.person_id, r.event_id): r.ordinal for r in event_ordinal(df).collect()}
    expected = {}
    for person in {p for p, _, _, _ in events}:
        mine = sorted((d, e, op) for p, d, e, op in events if p == person)
        for i, (_, e, _) in enumerate(mine, start=1):
            expected[(person, e)] = i
    assert got == expected
