"""SQL statements of what the note, mention and summary jobs compute, for DuckDB cross-checks.

Like ``cohort_sql``, these are written directly from the study rules and run over the CDM
tables registered as views under their own names.
"""

from cohortlens.plans.cohort_sql import (
    HOSPITALISED_COHORT_SQL,
    NEW_DRUG_USER_COHORT_SQL,
    NO_PROCEDURE_COHORT_SQL,
)

_DOC = r"'^\s*(\d+)_\s*(\d+)\.txt$'"

# Parsed mention rows: ids from the file name, both NULL unless well formed and in range.
MENTIONS_CTE = f"""
parsed AS (
  SELECT doc_id, prone_status, anchored_sentence, snippets,
         TRY_CAST(regexp_extract(doc_id, {_DOC}, 1) AS BIGINT) AS p,
         TRY_CAST(regexp_extract(doc_id, {_DOC}, 2) AS BIGINT) AS n,
         regexp_matches(doc_id, {_DOC}) AS ok
  FROM nlp_mention
),
mentions AS (
  SELECT doc_id,
         CASE WHEN ok AND p IS NOT NULL AND n IS NOT NULL THEN p END AS person_id,
         CASE WHEN ok AND p IS NOT NULL AND n IS NOT NULL THEN n END AS note_id,
         prone_status, anchored_sentence, snippets
  FROM parsed
)"""

_COHORTS = (
    f"c141 AS ({HOSPITALISED_COHORT_SQL}),\n"
    f"c142 AS ({NO_PROCEDURE_COHORT_SQL}),\n"
    f"c143 AS ({NEW_DRUG_USER_COHORT_SQL})"
)


def _notes_of(cohort: str) -> str:
    return f"""
notes_{cohort} AS (
  SELECT n.* FROM note n
  WHERE EXISTS (SELECT 1 FROM {cohort} c WHERE c.subject_id = n.person_id
                AND n.note_date BETWEEN c.cohort_start_date AND c.cohort_end_date)
)"""


def _summary_of(cohort: str, cohort_id: int, mentions: str = "mentions", note_key: str = "note_id") -> str:
    return f"""
counts_{cohort} AS (
  SELECT m.person_id,
         count(*) FILTER (WHERE m.prone_status = 'Treated') AS tc,
         count(*) FILTER (WHERE m.prone_status = 'NotTreated') AS nc,
         count(*) FILTER (WHERE m.prone_status = 'Intent') AS ic
  FROM {mentions} m
  WHERE EXISTS (SELECT 1 FROM notes_{cohort} x WHERE x.person_id = m.person_id AND x.note_id = m.{note_key})
  GROUP BY m.person_id
),
summary_{cohort} AS (
  SELECT c.subject_id AS person_id, {cohort_id} AS cohort_definition_id,
         CASE WHEN k.tc >= 1 THEN 1 ELSE 0 END AS treated,
         CASE WHEN k.ic >= 1 THEN 1 ELSE 0 END AS intent,
         CASE WHEN k.nc >= 1 THEN 1 ELSE 0 END AS not_treated,
         k.tc AS treated_count, k.nc AS not_treated_count, k.ic AS intent_count,
         CASE WHEN k.tc >= 1 THEN 'Treated' WHEN k.ic >= 1 THEN 'Intent'
              WHEN k.nc >= 1 THEN 'NotTreated' ELSE 'NoDocumentation' END AS prone_treatment
  FROM (SELECT DISTINCT subject_id FROM {cohort}) c LEFT JOIN counts_{cohort} k ON k.person_id = c.subject_id
)"""


STUDY_CTE = ("WITH " + MENTIONS_CTE + ",\n" + _COHORTS + ","
             + ",".join(_notes_of(c) for c in ("c141", "c142", "c143")) + ","
             + ",".join(_summary_of(c, int(c[1:])) for c in ("c141", "c142", "c143")) + """,
study AS (SELECT * FROM summary_c141 UNION ALL SELECT * FROM summary_c142 UNION ALL SELECT * FROM summary_c143)
""")

MENTION_LOAD_SQL = "WITH " + MENTIONS_CTE + """
SELECT doc_id, person_id, note_id, prone_status, anchored_sentence, snippets FROM mentions"""

MENTION_COUNTS_SQL = "WITH " + MENTIONS_CTE + """
SELECT person_id, count(*) AS mentions,
       count(*) FILTER (WHERE prone_status = 'Treated') AS treated,
       count(*) FILTER (WHERE prone_status = 'NotTreated') AS not_treated,
       count(*) FILTER (WHERE prone_status = 'Intent') AS intent
FROM mentions WHERE person_id IS NOT NULL GROUP BY person_id"""

MENTION_QUARANTINE_SQL = "WITH " + MENTIONS_CTE + """
SELECT doc_id, prone_status, reason FROM (
  SELECT doc_id, prone_status,
    CASE WHEN person_id IS NULL THEN 'bad_doc_id'
         WHEN prone_status IS NULL OR prone_status NOT IN ('Treated', 'Intent', 'NotTreated', 'Other')
           THEN 'unknown_status'
         WHEN NOT EXISTS (SELECT 1 FROM note x WHERE x.note_id = m.note_id AND x.person_id = m.person_id)
           THEN 'orphan_note'
    END AS reason
  FROM mentions m
) WHERE reason IS NOT NULL"""

COHORT_NOTE_SUBSET_SQL = "WITH " + _COHORTS + "," + _notes_of("c141") + """
SELECT note_id, person_id, note_date, note_datetime, note_type_concept_id, note_title, note_text, visit_occurrence_id
FROM notes_c141"""

COHORT_SUBSET_MEASUREMENT_SQL = "WITH " + _COHORTS + """
SELECT m.* FROM measurement m
WHERE EXISTS (SELECT 1 FROM c141 c WHERE c.subject_id = m.person_id
              AND m.measurement_date BETWEEN c.cohort_start_date AND c.cohort_end_date)"""

NOTE_FILE_EXPORT_SQL = "WITH " + _COHORTS + "," + _notes_of("c141") + """
SELECT CAST(person_id AS VARCHAR) || '_' || CAST(note_id AS VARCHAR) || '.txt' AS file_name,
       note_id, person_id, CAST(octet_length(encode(coalesce(note_text, ''))) AS BIGINT) AS byte_length
FROM notes_c141"""

PRONE_SUMMARY_SQL = ("WITH " + MENTIONS_CTE + ",\n" + _COHORTS + "," + _notes_of("c141") + ","
                     + _summary_of("c141", 141) + "\nSELECT * FROM summary_c141")

PRONE_STUDY_RUN_SQL = STUDY_CTE + "SELECT * FROM study"

TREATMENT_INCIDENCE_SQL = STUDY_CTE + """,
grid AS (SELECT c AS cohort_definition_id, l AS prone_treatment
         FROM (VALUES (141), (142), (143)) AS a(c),
              (VALUES ('Treated'), ('Intent'), ('NotTreated'), ('NoDocumentation')) AS b(l)),
counted AS (SELECT cohort_definition_id, prone_treatment, count(*) AS persons FROM study GROUP BY ALL),
sized AS (SELECT g.cohort_definition_id, g.prone_treatment, coalesce(k.persons, 0) AS persons
          FROM grid g LEFT JOIN counted k USING (cohort_definition_id, prone_treatment))
SELECT cohort_definition_id, prone_treatment, persons,
       CAST(sum(persons) OVER (PARTITION BY cohort_definition_id) AS BIGINT) AS cohort_persons,
       CASE WHEN sum(persons) OVER (PARTITION BY cohort_definition_id) > 0
            THEN persons / sum(persons) OVER (PARTITION BY cohort_definition_id) END AS proportion
FROM sized"""

TREATMENT_INCIDENCE_BY_MONTH_SQL = STUDY_CTE + """,
entries AS (SELECT cohort_definition_id, subject_id AS person_id, date_trunc('month', cohort_start_date) AS entry_month
            FROM (SELECT * FROM c141 UNION ALL SELECT * FROM c142 UNION ALL SELECT * FROM c143)),
counted AS (SELECT s.cohort_definition_id, e.entry_month, s.prone_treatment, count(*) AS persons
            FROM study s JOIN entries e USING (cohort_definition_id, person_id) GROUP BY ALL)
SELECT cohort_definition_id, CAST(entry_month AS DATE) AS entry_month, prone_treatment, persons,
       CAST(sum(persons) OVER (PARTITION BY cohort_definition_id, entry_month) AS BIGINT) AS month_persons,
       persons / sum(persons) OVER (PARTITION BY cohort_definition_id, entry_month) AS proportion
FROM counted"""

TREATMENT_INCIDENCE_RATE_SQL = STUDY_CTE + """,
all_cohorts AS (SELECT * FROM c141 UNION ALL SELECT * FROM c142 UNION ALL SELECT * FROM c143),
days AS (SELECT cohort_definition_id, subject_id AS person_id,
                sum(cohort_end_date - cohort_start_date + 1) AS d
         FROM all_cohorts GROUP BY ALL),
grid AS (SELECT c AS cohort_definition_id, l AS prone_treatment
         FROM (VALUES (141), (142), (143)) AS a(c),
              (VALUES ('Treated'), ('Intent'), ('NotTreated'), ('NoDocumentation')) AS b(l)),
per_label AS (
  SELECT s.cohort_definition_id, s.prone_treatment, count(*) AS persons, sum(coalesce(d.d, 0)) AS person_days
  FROM study s LEFT JOIN days d USING (cohort_definition_id, person_id) GROUP BY ALL
),
filled AS (
  SELECT g.cohort_definition_id, g.prone_treatment, coalesce(p.persons, 0) AS persons,
         coalesce(p.person_days, 0) AS person_days
  FROM grid g LEFT JOIN per_label p USING (cohort_definition_id, prone_treatment)
)
SELECT cohort_definition_id, prone_treatment, CAST(persons AS BIGINT) AS persons,
       CAST(person_days AS BIGINT) AS person_days,
       CAST(sum(person_days) OVER (PARTITION BY cohort_definition_id) AS BIGINT) AS cohort_person_days,
       CASE WHEN sum(person_days) OVER (PARTITION BY cohort_definition_id) > 0
            THEN persons * 365250.0 / sum(person_days) OVER (PARTITION BY cohort_definition_id) END
         AS per_1000_person_years
FROM filled"""

TIME_TO_PRONING_SQL = "WITH " + MENTIONS_CTE + ",\n" + _COHORTS + "," + _notes_of("c141") + """
SELECT c.subject_id AS person_id, c.cohort_start_date, min(n.note_date) AS first_treated_note_date,
       CAST(min(n.note_date) - c.cohort_start_date AS INTEGER) AS days_to_proning
FROM c141 c
JOIN notes_c141 n ON n.person_id = c.subject_id
JOIN mentions m ON m.person_id = n.person_id AND m.note_id = n.note_id AND m.prone_status = 'Treated'
GROUP BY c.subject_id, c.cohort_start_date"""

COHORT_NOTES_PER_PERSON_SQL ="WITH " + _COHORTS + "," + _notes_of("c141") + """
SELECT c.subject_id AS person_id, count(n.note_id) AS notes,
       count(n.note_id) FILTER (WHERE n.note_text IS NULL) AS null_texts,
       CAST(coalesce(sum(length(n.note_text)), 0) AS BIGINT) AS text_chars
FROM c141 c LEFT JOIN notes_c141 n ON n.person_id = c.subject_id
GROUP BY c.subject_id"""

COHORT_OVERVIEW_SQL = ("WITH " + _COHORTS + "," + ",".join(_notes_of(c) for c in ("c141", "c142", "c143")) + """,
per_member AS (
  SELECT 141 AS cid, c.subject_id, c.cohort_end_date - c.cohort_start_date + 1 AS days,
         (SELECT count(*) FROM notes_c141 n WHERE n.person_id = c.subject_id) AS notes FROM c141 c
  UNION ALL
  SELECT 142, c.subject_id, c.cohort_end_date - c.cohort_start_date + 1,
         (SELECT count(*) FROM notes_c142 n WHERE n.person_id = c.subject_id) FROM c142 c
  UNION ALL
  SELECT 143, c.subject_id, c.cohort_end_date - c.cohort_start_date + 1,
         (SELECT count(*) FROM notes_c143 n WHERE n.person_id = c.subject_id) FROM c143 c
)
SELECT ids.cid AS cohort_definition_id, count(p.subject_id) AS members, avg(p.days) AS mean_days,
       CAST(coalesce(sum(p.notes), 0) AS BIGINT) AS notes,
       count(p.subject_id) FILTER (WHERE p.notes = 0) AS members_without_notes
FROM (VALUES (141), (142), (143)) AS ids(cid) LEFT JOIN per_member p ON p.cid = ids.cid
GROUP BY ids.cid""")
