"""SQL statements of what the cohort jobs compute, written independently of the Spark plans.

They run on DuckDB over the CDM tables registered as views under their own names and serve
as the tests' second opinion. Each is a plain, row-at-a-time reading of the study rules:
correlated EXISTS tests instead of bucketed range joins, window ranks instead of struct
minima.
"""

# Code sets: included seeds that exist in the vocabulary plus valid descendants of items
# that ask for them, minus the same for excluded items.
CODESETS_CTE = """
codesets AS (
  WITH items AS (SELECT DISTINCT codeset_id, concept_id, is_excluded, include_descendants FROM concept_set_item),
  side AS (
    SELECT i.codeset_id, i.is_excluded, c.concept_id
    FROM items i JOIN concept c ON c.concept_id = i.concept_id
    UNION
    SELECT i.codeset_id, i.is_excluded, ca.descendant_concept_id
    FROM items i
    JOIN concept_ancestor ca ON ca.ancestor_concept_id = i.concept_id
    JOIN concept c ON c.concept_id = ca.descendant_concept_id AND c.invalid_reason IS NULL
    WHERE i.include_descendants
  )
  SELECT codeset_id, concept_id FROM side WHERE NOT is_excluded
  EXCEPT
  SELECT codeset_id, concept_id FROM side WHERE is_excluded
)"""

_POSITIVE = "(4126681, 45877985, 9191, 45884084, 4181412, 45879438)"


def _primary(start_from: str) -> str:
    return f"""
pe AS (
  SELECT v.person_id, v.visit_occurrence_id, v.visit_start_date AS s, v.visit_end_date AS e,
         op.observation_period_id, op.observation_period_start_date AS op_start,
         op.observation_period_end_date AS op_end
  FROM visit_occurrence v
  JOIN observation_period op ON op.person_id = v.person_id
   AND v.visit_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date
  WHERE v.visit_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 5)
    AND v.visit_start_date BETWEEN DATE '{start_from}' AND DATE '2021-11-01'
)"""


_FLAGS = f"""
flags AS (
  SELECT pe.*,
    EXISTS (SELECT 1 FROM measurement m
            WHERE m.person_id = pe.person_id
              AND m.measurement_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 1)
              AND m.measurement_date BETWEEN pe.op_start AND pe.op_end
              AND m.measurement_date + 1 BETWEEN pe.s - 21 AND pe.s + 7) AS meas_set1,
    EXISTS (SELECT 1 FROM measurement m
            WHERE m.person_id = pe.person_id
              AND m.measurement_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 2)
              AND m.value_as_concept_id IN {_POSITIVE}
              AND m.measurement_date BETWEEN pe.op_start AND pe.op_end
              AND m.measurement_date BETWEEN pe.s - 21 AND pe.s + 7) AS meas_positive,
    EXISTS (SELECT 1 FROM observation o
            WHERE o.person_id = pe.person_id
              AND o.observation_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 2)
              AND o.value_as_concept_id IN {_POSITIVE}
              AND o.observation_date BETWEEN pe.op_start AND pe.op_end
              AND o.observation_date BETWEEN pe.s - 21 AND pe.s + 7) AS obs_positive,
    EXISTS (SELECT 1 FROM condition_occurrence co
            WHERE co.person_id = pe.person_id
              AND co.condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 4)
              AND co.condition_start_date BETWEEN pe.op_start AND pe.op_end
              AND co.condition_start_date BETWEEN pe.s - 1 AND pe.e) AS condition
  FROM pe
)"""

_QUALIFIED = """
qualified AS (
  SELECT * FROM flags
  WHERE meas_set1 OR meas_positive OR obs_positive OR condition
  QUALIFY row_number() OVER (PARTITION BY person_id
                             ORDER BY s, visit_occurrence_id, op_start, observation_period_id) = 1
)"""

_RULES = """
ruled AS (
  SELECT q.*,
    NOT EXISTS (SELECT 1 FROM procedure_occurrence p
                WHERE p.person_id = q.person_id
                  AND p.procedure_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 12)
                  AND p.procedure_date BETWEEN q.op_start AND q.op_end
                  AND p.procedure_date BETWEEN q.s - 15 AND q.s + 30) AS r0,
    EXISTS (SELECT 1 FROM drug_exposure d
            WHERE d.person_id = q.person_id
              AND d.drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 15)
              AND d.drug_exposure_start_date BETWEEN q.op_start AND q.op_end
              AND d.drug_exposure_start_date BETWEEN q.s AND q.s + 14) AS r1,
    NOT EXISTS (SELECT 1 FROM drug_exposure d
                WHERE d.person_id = q.person_id
                  AND d.drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 16)
                  AND d.drug_exposure_start_date BETWEEN q.op_start AND q.op_end
                  AND d.drug_exposure_start_date BETWEEN q.s - 365 AND q.s - 1) AS r2
  FROM qualified q
)"""

_CTE_141 = "WITH " + ",".join([CODESETS_CTE, _primary("2019-12-01"), _FLAGS, _QUALIFIED, _RULES])
_CTE_143 = "WITH " + ",".join([CODESETS_CTE, _primary("2021-03-01"), _FLAGS, _QUALIFIED, _RULES])

CONCEPT_SETS_SQL = "WITH " + CODESETS_CTE + "\nSELECT codeset_id, concept_id FROM codesets"

HOSPITALISED_COHORT_SQL = _CTE_141 + """
SELECT 141 AS cohort_definition_id, person_id AS subject_id, s AS cohort_start_date, op_end AS cohort_end_date
FROM qualified"""

NO_PROCEDURE_COHORT_SQL = _CTE_141 + """
SELECT 142 AS cohort_definition_id, person_id AS subject_id, s AS cohort_start_date, op_end AS cohort_end_date
FROM ruled WHERE r0"""

NEW_DRUG_USER_COHORT_SQL = _CTE_143 + """
SELECT 143 AS cohort_definition_id, person_id AS subject_id, s AS cohort_start_date, op_end AS cohort_end_date
FROM ruled WHERE r0 AND r1 AND r2"""

PRIMARY_EVENTS_SQL = _CTE_141 + """
SELECT person_id,
       row_number() OVER (PARTITION BY person_id ORDER BY s, visit_occurrence_id, op_start, observation_period_id) AS event_id,
       visit_occurrence_id, s AS start_date, e AS end_date, op_start AS op_start_date, op_end AS op_end_date
FROM pe"""

EVIDENCE_FLAGS_SQL = _CTE_141 + """
SELECT person_id, visit_occurrence_id, meas_set1, meas_positive, obs_positive, condition FROM flags"""

QUALIFIED_EVENTS_SQL = _CTE_141 + """
SELECT person_id, visit_occurrence_id, s AS start_date, e AS end_date, op_start AS op_start_date, op_end AS op_end_date
FROM qualified"""

PROCEDURE_WINDOW_COUNT_SQL = _CTE_141 + """
SELECT pe.person_id, pe.visit_occurrence_id,
       (SELECT count(*) FROM procedure_occurrence p
        WHERE p.person_id = pe.person_id
          AND p.procedure_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 12)
          AND p.procedure_date BETWEEN pe.op_start AND pe.op_end
          AND p.procedure_date BETWEEN pe.s - 15 AND pe.s + 30) AS procedure_count
FROM pe"""

VISITS_WITHOUT_PROCEDURE_SQL = _CTE_141 + """
SELECT pe.person_id, pe.visit_occurrence_id, pe.s AS start_date
FROM pe
WHERE NOT EXISTS (SELECT 1 FROM procedure_occurrence p
                  WHERE p.person_id = pe.person_id
                    AND p.procedure_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 12)
                    AND p.procedure_date BETWEEN pe.op_start AND pe.op_end
                    AND p.procedure_date BETWEEN pe.s - 15 AND pe.s + 30)"""

STUDY_DRUG_START_PAIRS_SQL = _CTE_143 + """
SELECT pe.person_id, pe.visit_occurrence_id, d.drug_exposure_id, d.drug_concept_id, d.drug_exposure_start_date
FROM pe JOIN drug_exposure d ON d.person_id = pe.person_id
WHERE d.drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 15)
  AND d.drug_exposure_start_date BETWEEN pe.op_start AND pe.op_end
  AND d.drug_exposure_start_date BETWEEN pe.s AND pe.s + 14"""

WASHOUT_CHECK_SQL = _CTE_143 + """
SELECT pe.person_id, pe.visit_occurrence_id,
       NOT EXISTS (SELECT 1 FROM drug_exposure d
                   WHERE d.person_id = pe.person_id
                     AND d.drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 16)
                     AND d.drug_exposure_start_date BETWEEN pe.op_start AND pe.op_end
                     AND d.drug_exposure_start_date BETWEEN pe.s - 365 AND pe.s - 1) AS washout_pass
FROM pe"""

CONDITION_DURING_VISIT_SQL = _CTE_141 + """
SELECT pe.person_id, pe.visit_occurrence_id, co.condition_occurrence_id, co.condition_start_date
FROM pe JOIN condition_occurrence co ON co.person_id = pe.person_id
WHERE co.condition_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 4)
  AND co.condition_start_date BETWEEN pe.op_start AND pe.op_end
  AND co.condition_start_date BETWEEN pe.s - 1 AND pe.e"""

INCLUSION_RULE_MASK_SQL = _CTE_143 + """
SELECT person_id, visit_occurrence_id,
       CAST(CASE WHEN r0 THEN 1 ELSE 0 END + CASE WHEN r1 THEN 2 ELSE 0 END + CASE WHEN r2 THEN 4 ELSE 0 END AS BIGINT)
         AS inclusion_mask,
       r0 AND r1 AND r2 AS included
FROM ruled"""

INCLUSION_RULE_ATTRITION_SQL = _CTE_143 + """
SELECT -1 AS rule_id, count(*) AS persons_passing, count(*) AS persons_remaining FROM ruled
UNION ALL SELECT 0, count(*) FILTER (WHERE r0), count(*) FILTER (WHERE r0) FROM ruled
UNION ALL SELECT 1, count(*) FILTER (WHERE r1), count(*) FILTER (WHERE r0 AND r1) FROM ruled
UNION ALL SELECT 2, count(*) FILTER (WHERE r2), count(*) FILTER (WHERE r0 AND r1 AND r2) FROM ruled"""

INCLUDED_EVENTS_SQL = _CTE_143 + """
SELECT person_id, visit_occurrence_id, s AS start_date, op_end AS op_end_date
FROM ruled WHERE r0 AND r1 AND r2"""

COHORT_ALTERNATIVE_EXITS_SQL = _CTE_143 + """,
members AS (SELECT person_id, visit_occurrence_id, s, op_end FROM ruled WHERE r0 AND r1 AND r2),
used AS (
  SELECT person_id, drug_exposure_start_date AS a,
         greatest(drug_exposure_start_date, coalesce(drug_exposure_end_date, drug_exposure_start_date + days_supply,
                                                     drug_exposure_start_date + 1)) AS b
  FROM drug_exposure WHERE drug_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 15)
),
-- An exposure's end closes an era if no other one that started earlier lasts longer or is followed within 90 days.
ends AS (
  SELECT DISTINCT person_id, b FROM used u
  WHERE NOT EXISTS (SELECT 1 FROM used o WHERE o.person_id = u.person_id AND o.a <= u.b + 90 AND o.b > u.b)
)
SELECT 'discharge' AS exit_rule, m.person_id AS subject_id, s AS cohort_start_date,
       CASE WHEN v.visit_end_date >= s THEN least(op_end, v.visit_end_date) ELSE op_end END AS cohort_end_date
FROM members m JOIN visit_occurrence v USING (visit_occurrence_id)
UNION ALL
SELECT 'drug_use', m.person_id, s,
       least(op_end, coalesce((SELECT min(b) FROM ends e WHERE e.person_id = m.person_id AND b >= s), op_end))
FROM members m"""

FIRST_EVENT_PER_PERSON_SQL = "WITH " + CODESETS_CTE + """,
v AS (SELECT * FROM visit_occurrence
      WHERE visit_concept_id IN (SELECT concept_id FROM codesets WHERE codeset_id = 5))
SELECT person_id, visit_occurrence_id, visit_start_date,
       count(*) OVER (PARTITION BY person_id) AS visits
FROM v
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY visit_start_date, visit_occurrence_id) = 1"""

OBSERVATION_PERIOD_ATTACH_SQL = """
SELECT v.visit_occurrence_id, v.person_id, v.visit_start_date, op.observation_period_id,
       op.observation_period_start_date AS op_start_date, op.observation_period_end_date AS op_end_date
FROM visit_occurrence v JOIN observation_period op ON op.person_id = v.person_id
 AND v.visit_start_date BETWEEN op.observation_period_start_date AND op.observation_period_end_date"""


def _domain_events(table, id_col, concept_col, start_col, end_expr, sets, value=False):
    value_col = ", t.value_as_concept_id" if value else ""
    visit = "t.visit_occurrence_id"
    return ("WITH " + CODESETS_CTE + f"""
SELECT c.codeset_id, t.person_id, t.{id_col} AS event_id, t.{start_col} AS start_date, {end_expr} AS end_date,
       {visit}{value_col}
FROM {table} t JOIN codesets c ON c.concept_id = t.{concept_col}
WHERE c.codeset_id IN ({sets})""")


VISIT_EVENTS_SQL = _domain_events("visit_occurrence", "visit_occurrence_id", "visit_concept_id",
                                  "visit_start_date", "t.visit_end_date", "5")
MEASUREMENT_EVENTS_SQL = _domain_events("measurement", "measurement_id", "measurement_concept_id",
                                        "measurement_date", "t.measurement_date + 1", "1, 2", value=True)
OBSERVATION_EVENTS_SQL = _domain_events("observation", "observation_id", "observation_concept_id",
                                        "observation_date", "t.observation_date + 1", "2", value=True)
CONDITION_EVENTS_SQL = _domain_events("condition_occurrence", "condition_occurrence_id", "condition_concept_id",
                                      "condition_start_date",
                                      "coalesce(t.condition_end_date, t.condition_start_date + 1)", "4")
PROCEDURE_EVENTS_SQL = _domain_events("procedure_occurrence", "procedure_occurrence_id", "procedure_concept_id",
                                      "procedure_date", "t.procedure_date + 1", "12")
DRUG_EVENTS_SQL = _domain_events("drug_exposure", "drug_exposure_id", "drug_concept_id",
                                 "drug_exposure_start_date",
                                 "coalesce(t.drug_exposure_end_date, t.drug_exposure_start_date + t.days_supply,"
                                 " t.drug_exposure_start_date + 1)", "15, 16")

_THREE_COHORTS = ("WITH c141 AS (" + HOSPITALISED_COHORT_SQL + "), c142 AS (" + NO_PROCEDURE_COHORT_SQL
                  + "), c143 AS (" + NEW_DRUG_USER_COHORT_SQL + ")")

COHORT_MEMBERSHIP_SQL = _THREE_COHORTS + """
SELECT subject_id,
       subject_id IN (SELECT subject_id FROM c141) AS in_141,
       subject_id IN (SELECT subject_id FROM c142) AS in_142,
       subject_id IN (SELECT subject_id FROM c143) AS in_143
FROM (SELECT subject_id FROM c141 UNION SELECT subject_id FROM c142 UNION SELECT subject_id FROM c143) AS members"""

COHORT_DIFFERENCE_SQL = _THREE_COHORTS + """
SELECT c143.subject_id, c143.cohort_start_date AS start_143, c141.cohort_start_date AS start_141
FROM c143 LEFT JOIN c141 ON c141.subject_id = c143.subject_id
WHERE c143.subject_id NOT IN (SELECT subject_id FROM c142)"""

CONCEPT_SET_ITEM_CHECK_SQL = "WITH " + CODESETS_CTE + """,
items AS (SELECT DISTINCT codeset_id, concept_id, is_excluded, include_descendants FROM concept_set_item),
side AS (
  SELECT i.codeset_id, i.is_excluded, c.concept_id FROM items i JOIN concept c ON c.concept_id = i.concept_id
  UNION
  SELECT i.codeset_id, i.is_excluded, ca.descendant_concept_id
  FROM items i JOIN concept_ancestor ca ON ca.ancestor_concept_id = i.concept_id
  JOIN concept c ON c.concept_id = ca.descendant_concept_id AND c.invalid_reason IS NULL
  WHERE i.include_descendants
),
checked AS (
  SELECT i.codeset_id, i.concept_id, i.is_excluded,
    CASE WHEN NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = i.concept_id) THEN 'unknown_concept'
         WHEN EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = i.concept_id AND c.invalid_reason IS NOT NULL)
           THEN 'invalid_concept'
         WHEN EXISTS (SELECT 1 FROM side a WHERE a.codeset_id = i.codeset_id AND a.concept_id = i.concept_id AND a.is_excluded)
          AND EXISTS (SELECT 1 FROM side b WHERE b.codeset_id = i.codeset_id AND b.concept_id = i.concept_id AND NOT b.is_excluded)
           THEN 'included_and_excluded'
    END AS problem
  FROM items i
)
SELECT codeset_id, concept_id, is_excluded, problem FROM checked WHERE problem IS NOT NULL"""

_ATTRITION_141 = _CTE_141 + """
SELECT 141 AS cohort_definition_id, 0 AS stage_order, 'entry events' AS stage, count(DISTINCT person_id) AS persons FROM pe
UNION ALL SELECT 141, 1, 'infection evidence', count(DISTINCT person_id) FROM qualified
UNION ALL SELECT 141, 2, 'cohort', count(DISTINCT person_id) FROM qualified"""

_ATTRITION_142 = _CTE_141 + """
SELECT 142 AS cohort_definition_id, 0 AS stage_order, 'entry events' AS stage, count(DISTINCT person_id) AS persons FROM pe
UNION ALL SELECT 142, 1, 'infection evidence', count(DISTINCT person_id) FROM qualified
UNION ALL SELECT 142, 2, 'no airway procedure from 15 days before to 30 after admission', count(*) FILTER (WHERE r0) FROM ruled
UNION ALL SELECT 142, 3, 'cohort', count(*) FILTER (WHERE r0) FROM ruled"""

_ATTRITION_143 = _CTE_143 + """
SELECT 143 AS cohort_definition_id, 0 AS stage_order, 'entry events' AS stage, count(DISTINCT person_id) AS persons FROM pe
UNION ALL SELECT 143, 1, 'infection evidence', count(DISTINCT person_id) FROM qualified
UNION ALL SELECT 143, 2, 'no airway procedure from 15 days before to 30 after admission', count(*) FILTER (WHERE r0) FROM ruled
UNION ALL SELECT 143, 3, 'study drug started within 14 days of admission', count(*) FILTER (WHERE r0 AND r1) FROM ruled
UNION ALL SELECT 143, 4, 'no washout drug started in the year before admission', count(*) FILTER (WHERE r0 AND r1 AND r2) FROM ruled
UNION ALL SELECT 143, 5, 'cohort', count(*) FILTER (WHERE r0 AND r1 AND r2) FROM ruled"""

COHORT_ATTRITION_SQL = ("SELECT * FROM (" + _ATTRITION_141 + ") UNION ALL SELECT * FROM (" + _ATTRITION_142
                        + ") UNION ALL SELECT * FROM (" + _ATTRITION_143 + ")")
