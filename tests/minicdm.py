"""Tiny hand-built CDMs for boundary tests. Dates are given as day offsets from an anchor."""

from __future__ import annotations

import datetime as dt

from cohortlens.sources.cdm import Cdm

ANCHOR = dt.date(2020, 6, 1)
ANCHOR_2021 = dt.date(2021, 6, 1)

# Seed concepts of each code set used by the study.
SEEDS = {1: 37310282, 2: 756055, 4: 439676, 5: 9201, 12: 4003571, 15: 1518254, 16: 1551099}
POSITIVE = 9191


def day(n: int, anchor: dt.date = ANCHOR) -> dt.date:
    return anchor + dt.timedelta(days=n)


class MiniCdm:
    """Collects rows per table and serves them as a ``Cdm``."""

    def __init__(self, spark):
        self.spark = spark
        self.concepts = {cid: None for cid in SEEDS.values()}
        self.concepts[37311060] = None
        self.ancestors = [(c, c, 0, 0) for c in self.concepts]
        self.items = [(k, c, False, True, False) for k, c in SEEDS.items()]
        self.periods = []
        self.visits = []
        self.measurements = []
        self.observations = []
        self.conditions = []
        self.procedures = []
        self.drugs = []
        self.notes = []
        self.mentions = []
        self._ids = 1000

    def next_id(self) -> int:
        self._ids += 1
        return self._ids

    def person(self, pid: int, start: int = -400, end: int = 200, anchor: dt.date = ANCHOR):
        self.periods.append((self.next_id(), pid, day(start, anchor), day(end, anchor), 44814724))
        return pid

    def visit(self, pid, start, end=5, anchor=ANCHOR, concept=9201, vid=None):
        vid = vid or self.next_id()
        self.visits.append((vid, pid, concept, day(start, anchor), None if end is None else day(start + end, anchor),
                            32817, None, "IP"))
        return vid

    def measurement(self, pid, d, codeset=1, value=None, anchor=ANCHOR):
        self.measurements.append((self.next_id(), pid, SEEDS[codeset], day(d, anchor), None, None, value, None, None))

    def observation(self, pid, d, codeset=2, value=None, anchor=ANCHOR, concept=None):
        self.observations.append((self.next_id(), pid, concept or SEEDS[codeset], day(d, anchor), value, None, None))

    def condition(self, pid, d, end=None, anchor=ANCHOR, concept=None):
        self.conditions.append((self.next_id(), pid, concept or SEEDS[4], day(d, anchor),
                                None if end is None else day(end, anchor), None, None))

    def procedure(self, pid, d, anchor=ANCHOR):
        self.procedures.append((self.next_id(), pid, SEEDS[12], day(d, anchor), None, None))

    def drug(self, pid, d, codeset=15, end=None, anchor=ANCHOR):
        self.drugs.append((self.next_id(), pid, SEEDS[codeset], day(d, anchor),
                           None if end is None else day(end, anchor), None, None, None, None))

    def note(self, pid, d, text="note", anchor=ANCHOR, nid=None):
        nid = nid or self.next_id()
        ts = dt.datetime.combine(day(d, anchor), dt.time(12, 0))
        self.notes.append((nid, pid, day(d, anchor), ts, 44814637, None, text, None))
        return nid

    def mention(self, doc_id, status, sentence=None, snippet=None):
        self.mentions.append((doc_id, status, sentence, snippet))

    def cdm(self) -> Cdm:
        s = self.spark
        tables = {
            "concept": s.createDataFrame(
                [(c, f"concept {c}", "Domain", "Vocab", "Class", "S", str(c), dt.date(1970, 1, 1), dt.date(2099, 12, 31), r)
                 for c, r in self.concepts.items()],
                "concept_id long, concept_name string, domain_id string, vocabulary_id string, concept_class_id string,"
                " standard_concept string, concept_code string, valid_start_date date, valid_end_date date,"
                " invalid_reason string"),
            "concept_ancestor": s.createDataFrame(
                self.ancestors, "ancestor_concept_id long, descendant_concept_id long,"
                                " min_levels_of_separation int, max_levels_of_separation int"),
            "concept_set_item": s.createDataFrame(
                self.items, "codeset_id int, concept_id long, is_excluded boolean, include_descendants boolean,"
                            " include_mapped boolean"),
            "observation_period": s.createDataFrame(
                self.periods, "observation_period_id long, person_id long, observation_period_start_date date,"
                              " observation_period_end_date date, period_type_concept_id long"),
            "visit_occurrence": s.createDataFrame(
                self.visits, "visit_occurrence_id long, person_id long, visit_concept_id long, visit_start_date date,"
                             " visit_end_date date, visit_type_concept_id long, care_site_id long,"
                             " visit_source_value string"),
            "measurement": s.createDataFrame(
                self.measurements, "measurement_id long, person_id long, measurement_concept_id long,"
                                   " measurement_date date, measurement_datetime timestamp, value_as_number double,"
                                   " value_as_concept_id long, unit_concept_id long, visit_occurrence_id long"),
            "observation": s.createDataFrame(
                self.observations, "observation_id long, person_id long, observation_concept_id long,"
                                   " observation_date date, value_as_concept_id long, value_as_string string,"
                                   " visit_occurrence_id long"),
            "condition_occurrence": s.createDataFrame(
                self.conditions, "condition_occurrence_id long, person_id long, condition_concept_id long,"
                                 " condition_start_date date, condition_end_date date,"
                                 " condition_status_concept_id long, visit_occurrence_id long"),
            "procedure_occurrence": s.createDataFrame(
                self.procedures, "procedure_occurrence_id long, person_id long, procedure_concept_id long,"
                                 " procedure_date date, quantity int, visit_occurrence_id long"),
            "drug_exposure": s.createDataFrame(
                self.drugs, "drug_exposure_id long, person_id long, drug_concept_id long,"
                            " drug_exposure_start_date date, drug_exposure_end_date date, days_supply int,"
                            " quantity double, route_source_value string, visit_occurrence_id long"),
            "note": s.createDataFrame(
                self.notes, "note_id long, person_id long, note_date date, note_datetime timestamp,"
                            " note_type_concept_id long, note_title string, note_text string,"
                            " visit_occurrence_id long"),
            "nlp_mention": s.createDataFrame(
                self.mentions, "doc_id string, prone_status string, anchored_sentence string, snippets string"),
        }
        return Cdm(s, location=None, overrides=tables)
