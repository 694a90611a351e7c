"""SQL statements of what the outcome jobs compute, for DuckDB cross-checks."""

from cohortlens.plans.cohort_sql import CODESETS_CTE, HOSPITALISED_COHORT_SQL
from cohortlens.plans.note_sql import MENTIONS_CTE, STUDY_CTE

_MEMBERS = STUDY_CTE + """,
members AS (
  SELECT s.cohort_definition_id, s.person_id, s.prone_treatment, c.cohort_start_date AS entry,
         p.gender_concept_id, year(c.cohort_start_date) - p.year_of_birth AS age
  FROM study s
  JOIN (SELECT * FROM c141 UNION ALL SELECT * FROM c142 UNION ALL SELECT * FROM c143) c
    ON c.cohort_definition_id = s.cohort_definition_id AND c.subject_id = s.person_id
  LEFT JOIN person p ON p.person_id = s.person_id
)"""

TREATMENT_INCIDENCE_BY_AGE_SEX_SQL = _MEMBERS + """,
placed AS (
  SELECT cohort_definition_id, prone_treatment,
         CASE WHEN age >= 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) ELSE 'unknown' END AS age_group,
         CASE gender_concept_id WHEN 8507 THEN 'male' WHEN 8532 THEN 'female' ELSE 'unknown' END AS gender
  FROM members
),
strata AS (SELECT cohort_definition_id, age_group, gender, count(*) AS n FROM placed GROUP BY ALL)
SELECT s.cohort_definition_id, s.age_group, s.gender, l.label AS prone_treatment,
       count(p.prone_treatment) AS persons, s.n AS stratum_persons, count(p.prone_treatment) / s.n AS proportion
FROM strata s CROSS JOIN (VALUES ('Treated'), ('Intent'), ('NotTreated'), ('NoDocumentation')) AS l(label)
LEFT JOIN placed p ON p.cohort_definition_id = s.cohort_definition_id AND p.age_group = s.age_group
                  AND p.gender = s.gender AND p.prone_treatment = l.label
GROUP BY s.cohort_definition_id, s.age_group, s.gender, l.label, s.n"""

COHORT_CHARACTERISTICS_SQL = _MEMBERS + """,
records AS (
  SELECT 'condition' AS domain, person_id, condition_concept_id AS value_id, condition_start_date AS d FROM condition_occurrence
  UNION ALL SELECT 'drug', person_id, drug_concept_id, drug_exposure_start_date FROM drug_exposure
  UNION ALL SELECT 'procedure', person_id, procedure_concept_id, procedure_date FROM procedure_occurrence
  UNION ALL SELECT 'measurement', person_id, measurement_concept_id, measurement_date FROM measurement
),
features AS (
  SELECT DISTINCT m.cohort_definition_id, m.person_id, r.domain, r.value_id
  FROM members m JOIN records r ON r.person_id = m.person_id AND r.d BETWEEN m.entry - 365 AND m.entry - 1
  UNION ALL SELECT cohort_definition_id, person_id, 'gender', gender_concept_id FROM members WHERE gender_concept_id IS NOT NULL
  UNION ALL SELECT cohort_definition_id, person_id, 'age_group', CAST(floor(age / 10) * 10 AS BIGINT) FROM members WHERE age IS NOT NULL
),
counted AS (
  SELECT f.cohort_definition_id, f.domain, f.value_id,
         count(*) FILTER (WHERE m.prone_treatment = 'Treated') AS treated_persons,
         count(*) FILTER (WHERE m.prone_treatment <> 'Treated') AS other_persons
  FROM features f JOIN members m USING (cohort_definition_id, person_id) GROUP BY ALL
),
sizes AS (
  SELECT cohort_definition_id, count(*) FILTER (WHERE prone_treatment = 'Treated') AS t,
         count(*) FILTER (WHERE prone_treatment <> 'Treated') AS o
  FROM members GROUP BY ALL
),
shares AS (
  SELECT c.*, treated_persons / nullif(z.t, 0) AS treated_share, other_persons / nullif(z.o, 0) AS other_share
  FROM counted c JOIN sizes z USING (cohort_definition_id)
)
SELECT *, (treated_share - other_share) / nullif(sqrt(
         (treated_share * (1 - treated_share) + other_share * (1 - other_share)) / 2), 0) AS std_diff
FROM shares"""

ICU_STAY_PRONING_SQL = "WITH " + MENTIONS_CTE + ",\nc141 AS (" + HOSPITALISED_COHORT_SQL + """),
segments AS (
  SELECT person_id, visit_detail_start_date AS s, coalesce(visit_detail_end_date, visit_detail_start_date) AS e
  FROM visit_detail
  WHERE visit_detail_concept_id = 32037 AND person_id IN (SELECT subject_id FROM c141)
    AND coalesce(visit_detail_end_date, visit_detail_start_date) >= visit_detail_start_date
),
-- A stay opens where no earlier segment reaches to the day before.
opened AS (
  SELECT DISTINCT person_id, s FROM segments a
  WHERE NOT EXISTS (SELECT 1 FROM segments b WHERE b.person_id = a.person_id AND b.s < a.s AND b.e >= a.s - 1)
),
stays AS (
  SELECT g.person_id, o.s AS icu_start, max(g.e) AS icu_end, count(*) AS segments
  FROM segments g JOIN opened o ON o.person_id = g.person_id
   AND o.s = (SELECT max(x.s) FROM opened x WHERE x.person_id = g.person_id AND x.s <= g.s)
  GROUP BY g.person_id, o.s
),
kept AS (
  SELECT y.* FROM stays y JOIN c141 c ON c.subject_id = y.person_id
  WHERE y.icu_start BETWEEN c.cohort_start_date AND c.cohort_end_date
),
found AS (
  SELECT k.person_id, k.icu_start, count(*) FILTER (WHERE m.prone_status = 'Treated') AS t,
         count(*) FILTER (WHERE m.prone_status = 'Intent') AS i, count(*) FILTER (WHERE m.prone_status = 'NotTreated') AS n,
         min(x.note_date) FILTER (WHERE m.prone_status = 'Treated') AS first_treated
  FROM kept k JOIN note x ON x.person_id = k.person_id AND x.note_date BETWEEN k.icu_start AND k.icu_end
  JOIN mentions m ON m.person_id = x.person_id AND m.note_id = x.note_id
  GROUP BY k.person_id, k.icu_start
)
SELECT k.person_id, k.icu_start, k.icu_end, k.segments, f.t AS treated_count, f.i AS intent_count, f.n AS not_treated_count,
       CASE WHEN f.t >= 1 THEN 'Treated' WHEN f.i >= 1 THEN 'Intent' WHEN f.n >= 1 THEN 'NotTreated'
            ELSE 'NoDocumentation' END AS prone_treatment,
       f.first_treated AS first_treated_date
FROM kept k LEFT JOIN found f USING (person_id, icu_start)"""

PRONING_CUMULATIVE_INCIDENCE_SQL = STUDY_CTE + """,
treated AS (SELECT DISTINCT person_id, note_id FROM mentions WHERE prone_status = 'Treated'),
followed AS (
  SELECT c.cohort_definition_id, c.subject_id, c.cohort_end_date - c.cohort_start_date AS last_day,
         min(n.note_date) - c.cohort_start_date AS event_day
  FROM (SELECT * FROM c141 UNION ALL SELECT * FROM c142 UNION ALL SELECT * FROM c143) c
  LEFT JOIN (SELECT person_id, note_date FROM note SEMI JOIN treated USING (person_id, note_id)) n
    ON n.person_id = c.subject_id AND n.note_date BETWEEN c.cohort_start_date AND c.cohort_end_date
  GROUP BY c.cohort_definition_id, c.subject_id, c.cohort_start_date, c.cohort_end_date
),
steps AS (
  SELECT e.cohort_definition_id, e.day, e.events,
         (SELECT count(*) FROM followed f WHERE f.cohort_definition_id = e.cohort_definition_id
          AND coalesce(f.event_day, f.last_day) >= e.day AND f.last_day >= e.day) AS at_risk
  FROM (SELECT cohort_definition_id, event_day AS day, count(*) AS events FROM followed
        WHERE event_day IS NOT NULL GROUP BY ALL) e
)
SELECT cohort_definition_id, CAST(day AS INTEGER) AS day, at_risk, events,
       1 - product(1 - events / at_risk) OVER (PARTITION BY cohort_definition_id ORDER BY day) AS cumulative_share
FROM steps"""

CONDITION_INCIDENCE_SQL = """
WITH diagnoses AS (
  SELECT a.ancestor_concept_id AS c, o.person_id, min(o.condition_start_date) AS f
  FROM condition_occurrence o
  JOIN (SELECT ancestor_concept_id, descendant_concept_id FROM concept_ancestor
        UNION SELECT condition_concept_id, condition_concept_id FROM condition_occurrence) a
    ON a.descendant_concept_id = o.condition_concept_id
  GROUP BY ALL
),
-- One row per person and day at risk, so that days in overlapping periods count once.
days AS (
  SELECT DISTINCT person_id, unnest(generate_series(observation_period_start_date + 365, observation_period_end_date,
                                                    INTERVAL 1 DAY))::DATE AS day
  FROM observation_period WHERE observation_period_start_date + 365 <= observation_period_end_date
),
counted AS (
  SELECT c, count(*) FILTER (WHERE day = f) AS cases, count(*) FILTER (WHERE day > f) AS lost
  FROM diagnoses LEFT JOIN days USING (person_id) GROUP BY c
)
SELECT c AS concept_id, concept_name, cases, ((SELECT count(*) FROM days) - lost) / 365.25 AS person_years,
       CASE WHEN (SELECT count(*) FROM days) > lost
            THEN 1000 * cases / (((SELECT count(*) FROM days) - lost) / 365.25) END AS rate
FROM counted LEFT JOIN concept ON concept_id = c"""

NOTE_COPY_FORWARD_SQL = r"""
WITH split AS (
  SELECT note_id, person_id, note_datetime, unnest(regexp_extract_all(note_text, '[^.!?\n]+')) AS sentence FROM note
),
sentences AS (
  SELECT note_id, person_id, note_datetime, trim(regexp_replace(lower(sentence), '[ \t\r]+', ' ', 'g')) AS same,
         len(regexp_extract_all(regexp_replace(lower(sentence), '\bprone to\b', '        ', 'g'), '\bpron(?:e|ed|ing)\b')) AS mentions
  FROM split
),
marked AS (
  SELECT *, first_value(note_id) OVER (PARTITION BY person_id, same ORDER BY note_datetime, note_id) <> note_id AS copied
  FROM sentences WHERE same <> ''
)
SELECT n.note_id, n.person_id, count(same) AS sentences, count(*) FILTER (WHERE copied) AS copied_sentences,
       CAST(coalesce(sum(mentions), 0) AS BIGINT) AS mentions,
       CAST(coalesce(sum(mentions) FILTER (WHERE copied), 0) AS BIGINT) AS copied_mentions
FROM note n LEFT JOIN marked m USING (note_id) GROUP BY n.note_id, n.person_id"""

CARE_PATHWAYS_SQL = STUDY_CTE + """,
""" + CODESETS_CTE + """,
steps AS (
  SELECT person_id, 'drug' AS step, drug_exposure_start_date AS day FROM drug_exposure
  WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 15)
  UNION ALL SELECT person_id, 'airway', procedure_date FROM procedure_occurrence
  WHERE procedure_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 12)
  UNION ALL SELECT person_id, 'icu', visit_detail_start_date FROM visit_detail WHERE visit_detail_concept_id = 32037
  UNION ALL SELECT n.person_id, 'prone', n.note_date FROM notes_c141 n
  JOIN mentions m ON m.person_id = n.person_id AND m.note_id = n.note_id AND m.prone_status = 'Treated'
),
firsts AS (
  SELECT subject_id, step, min(day) AS day FROM c141 JOIN steps ON person_id = subject_id
  WHERE day BETWEEN cohort_start_date AND least(cohort_start_date + 30, cohort_end_date) GROUP BY ALL
),
days AS (SELECT subject_id, day, string_agg(step, '+' ORDER BY step) AS s FROM firsts GROUP BY ALL),
paths AS (SELECT subject_id, string_agg(s, ' > ' ORDER BY day) AS pathway FROM days GROUP BY ALL)
SELECT coalesce(pathway, 'none') AS pathway, count(*) AS persons,
       count(*) / (SELECT count(DISTINCT subject_id) FROM c141) AS share
FROM (SELECT DISTINCT subject_id FROM c141) LEFT JOIN paths USING (subject_id) GROUP BY ALL"""
