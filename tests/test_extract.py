"""The lexicon extractor against a plain-Python reading of the same rules."""

import re

import pyarrow.parquet as pq
import pytest

from cohortlens.functions.lexicon import CLAUSE_LEXICON
from cohortlens.operators.extract import extract_mentions
from cohortlens.plans import note_jobs
from tests.compare import normalise, spark_rows
from tests.conftest import data_dir

SENTENCE = re.compile(r"[^.!?\n]+")
IDIOM = re.compile(r"\bprone to\b")
TRIGGER = re.compile(r"\b(pron(?:e|ed|ing))\b")
NEGATION = re.compile(r"\b(?:no|not|declined|refused|unable)\b")
PLAN = re.compile(r"\b(?:plan|consider|will|recommend)\b")


def brute_force(rows):
    out = []
    for note_id, person_id, text in rows:
        if not text:
            continue
        for si, m in enumerate(SENTENCE.finditer(text)):
            sentence = m.group(0)
            low = sentence.lower()
            status = "NotTreated" if NEGATION.search(low) else "Intent" if PLAN.search(low) else "Treated"
            for mi, t in enumerate(TRIGGER.finditer(IDIOM.sub(" " * 8, low))):
                out.append((note_id, person_id, si, mi, t.group(1), status, sentence))
    return normalise(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_matches_brute_force(spark, folder):
    location = data_dir(folder)
    table = pq.read_table(f"{location}/note.parquet", columns=["note_id", "person_id", "note_text"]).to_pylist()
    expected = brute_force((r["note_id"], r["person_id"], r["note_text"]) for r in table)
    got = spark_rows(note_jobs.prone_mention_extract(spark, location))
    assert got == expected
    assert len(expected) > 0


def test_extract_edge_cases(spark):
    # Made-up note bodies for the test.
    notes = [
        (1, 10, "Patient was PRONED overnight. Not proned today!\r\nWill consider proning."),
        (2, 10, "Patient is prone to falls. Prone positioning started; prone again later."),
        (3, 11, None),
        (4, 11, ""),
        (5, 12, "  Declined proning—plan to prone later? proneness is not a trigger"),
        (6, 12, "...\n\n"),
    ]
    df = spark.createDataFrame(notes, "note_id long, person_id long, note_text string")
    assert spark_rows(extract_mentions(df)) == brute_force(notes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_by_note_type(spark, folder):
    location = data_dir(folder)
    table = pq.read_table(f"{location}/note.parquet", columns=["note_id", "note_type_concept_id"]).to_pylist()
    per_note = {}
    for note_id, _, _, _, _, status, _ in _extracted_table(location):
        per_note.setdefault(note_id, []).append(status)
    expected = {}
    for r in table:
        row = expected.setdefault(r["note_type_concept_id"], [0, 0, 0, 0, 0])
        statuses = per_note.get(r["note_id"], [])
        row[0] += 1
        row[1] += 1 if statuses else 0
        row[2] += statuses.count("Treated")
        row[3] += statuses.count("Intent")
        row[4] += statuses.count("NotTreated")
    got = spark_rows(note_jobs.mention_status_by_note_type(spark, location))
    assert got == normalise((k, *v) for k, v in expected.items())


def clause_statuses(rows):
    """A plain reading of the clause rule: (note, sentence, match, term, status, sentence text)."""
    ends = re.compile(r"[,;:]|\b(?:but|however|though|although|yet)\b")
    for note_id, person_id, text in rows:
        for si, m in enumerate(SENTENCE.finditer(text or "")):
            low, match = m.group(0).lower(), 0
            for clause in ends.split(low):
                status = "NotTreated" if NEGATION.search(clause) else "Intent" if PLAN.search(clause) else "Treated"
                for t in TRIGGER.finditer(IDIOM.sub(" " * 8, clause)):
                    yield note_id, person_id, si, match, t.group(1), status, m.group(0)
                    match += 1


def test_clause_edge_cases(spark):
    # Made-up note bodies for the test.
    cases = {"Not intubated but proned": ["Treated"], "Proned today, will repeat": ["Treated"],
             "Declined proning, now asleep": ["NotTreated"], "Proning discussed — refused": ["NotTreated"],
             "Not sedated, plan to prone": ["Intent"], "Prone; not proned, butter, prone to falls": ["Treated", "NotTreated"]}
    df = spark.createDataFrame(list(enumerate(cases)), "note_id long, note_text string").selectExpr("*", "1L AS person_id")
    got = sorted((r.note_id, r.match_index, r.prone_status) for r in extract_mentions(df, CLAUSE_LEXICON).collect())
    assert got == [(i, j, s) for i, statuses in enumerate(cases.values()) for j, s in enumerate(statuses)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clause_extract_matches_a_plain_reading(spark, folder):
    location = data_dir(folder)
    table = pq.read_table(f"{location}/note.parquet", columns=["note_id", "person_id", "note_text"]).to_pylist()
    expected = normalise(clause_statuses((r["note_id"], r["person_id"], r["note_text"]) for r in table))
    assert spark_rows(note_jobs.clause_mention_extract(spark, location)) == expected


def test_another_lexicon(spark):
    from cohortlens.functions.lexicon import Lexicon

    lexicon = Lexicon(trigger=r"\b(intubat(?:ed|ion))\b", stem="intubat", negation_cues=("no",))
    # Made-up note bodies for the test.
    notes = spark.createDataFrame([(1, 5, "Intubated at 3am. No intubation needed today"), (2, 5, "stable")],
                                  "note_id long, person_id long, note_text string")
    got = sorted((r.sentence_index, r.match_index, r.term, r.prone_status)
                 for r in extract_mentions(notes, lexicon).collect())
    assert got == [(0, 0, "intubated", "Treated"), (1, 0, "intubation", "NotTreated")]


JAVA_BLANKS = "[ \t\n\x0b\f\r]"


def normalised(sentence):
    return re.sub(JAVA_BLANKS + r"*[.!?]*(?:" + JAVA_BLANKS + r"|[.!?])*$", "",
                  re.sub("^" + JAVA_BLANKS + "+", "", sentence))


def _extracted_table(location):
    table = pq.read_table(f"{location}/note.parquet", columns=["note_id", "person_id", "note_text"]).to_pylist()
    return brute_force((r["note_id"], r["person_id"], r["note_text"]) for r in table)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_from_extracted(spark, folder):
    import duckdb
    import pandas as pd

    from cohortlens.plans import note_sql

    location = data_dir(folder)
    con = duckdb.connect()
    for t in ("concept", "concept_ancestor", "concept_set_item", "observation_period", "visit_occurrence",
              "measurement", "observation", "condition_occurrence", "procedure_occurrence", "drug_exposure",
              "note", "nlp_mention"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    extracted = pd.DataFrame(_extracted_table(location),
                             columns=["note_id", "person_id", "s", "m", "term", "prone_status", "sentence"])
    con.register("extracted", extracted)
    sql = note_sql.PRONE_STUDY_RUN_SQL.replace("FROM mentions m", "FROM extracted m")
    expected = normalise(con.execute(sql).fetchall())
    got = spark_rows(note_jobs.prone_summary_from_extracted(spark, location))
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_agreement_matches_pairing(spark, duck, folder):
    from cohortlens.plans import note_sql

    location = data_dir(folder)
    tool = duck(location).execute(
        "SELECT note_id, prone_status, anchored_sentence FROM (" + note_sql.MENTION_LOAD_SQL + ") WHERE note_id IS NOT NULL"
    ).fetchall()
    lexicon = {}
    for note_id, _, _, _, _, status, sentence in _extracted_table(location):
        lexicon.setdefault((note_id, normalised(sentence)), []).append(status)
    counts = {}
    for note_id, status, sentence in tool:
        partners = lexicon.get((note_id, normalised(sentence)), []) if sentence is not None else []
        key_tool = status if status is not None else "<null>"
        for lex in partners or ["<none>"]:
            counts[(key_tool, lex)] = counts.get((key_tool, lex), 0) + 1
    expected = normalise((t, lx, n) for (t, lx), n in counts.items())
    assert spark_rows(note_jobs.extract_vs_tool_agreement(spark, location)) == expected
