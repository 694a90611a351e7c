"""Stays labelled by the notes linked to them, against the mentions taken one by one."""

from collections import Counter

from cohortlens.plans import cohort_jobs, note_jobs
from cohortlens.sources.cdm import Cdm
from tests.conftest import data_dir


def test_stays_carry_the_mentions_of_their_own_notes(spark):
    folder = data_dir("sf0.01")
    stays = {r.visit_occurrence_id: r for r in note_jobs.prone_mentions_per_visit(spark, folder).collect()}
    members = {r.subject_id for r in cohort_jobs.cohort_hospitalised(spark, folder).collect()}
    assert {r.person_id for r in stays.values()} == members
    visit_of, notes = {}, Counter()
    for note in Cdm(spark, folder).table("note").select("note_id", "person_id", "visit_occurrence_id").collect():
        stay = stays.get(note.visit_occurrence_id)
        if stay and stay.person_id == note.person_id:
            visit_of[note.note_id] = note.visit_occurrence_id
            notes[note.visit_occurrence_id] += 1
    found = Counter((visit_of[m.note_id], m.prone_status) for m in note_jobs.prone_mention_extract(spark, folder).select(
        "note_id", "prone_status").collect() if m.note_id in visit_of)
    mentioned = {visit for visit, _ in found}
    assert mentioned
    for visit, stay in stays.items():
        counts = [found[visit, status] for status in ("Treated", "Intent", "NotTreated")] if visit in mentioned else [None] * 3
        assert [stay.treated_count, stay.intent_count, stay.not_treated_count] == counts and stay.notes == notes[visit]
        label = next((s for s, n in zip(("Treated", "Intent", "NotTreated"), counts) if n), "NoDocumentation")
        assert stay.prone_treatment == label
