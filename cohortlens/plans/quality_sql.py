"""SQL statements of what the quality, vocabulary and era jobs compute, for DuckDB cross-checks."""

# (table, start column, concept column, end column or None) of each checked event table.
_TABLES = (
    ("visit_occurrence", "visit_start_date", "visit_concept_id", "visit_end_date"),
    ("measurement", "measurement_date", "measurement_concept_id", None),
    ("observation", "observation_date", "observation_concept_id", None),
    ("condition_occurrence", "condition_start_date", "condition_concept_id", "condition_end_date"),
    ("procedure_occurrence", "procedure_date", "procedure_concept_id", None),
    ("drug_exposure", "drug_exposure_start_date", "drug_concept_id", "drug_exposure_end_date"),
)


def _table_checks(table, start, concept, end):
    parts = [
        f"""SELECT '{table}' AS table_name, 'outside_period' AS check_name,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM observation_period op WHERE op.person_id = t.person_id
           AND t.{start} BETWEEN op.observation_period_start_date AND op.observation_period_end_date)) AS violations
FROM {table} t""",
        f"""SELECT '{table}', 'repeated_row',
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))""",
        f"""SELECT '{table}', 'unknown_concept',
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM concept c WHERE c.concept_id = t.{concept}))
FROM {table} t""",
    ]
    if end:
        parts.append(f"""SELECT '{table}', 'end_before_start', count(*) FILTER (WHERE {end} < {start}) FROM {table}""")
    return parts


CDM_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [p for spec in _TABLES for p in _table_checks(*spec)]
    + ["""SELECT 'observation_period', 'end_before_start',
       count(*) FILTER (WHERE observation_period_end_date < observation_period_start_date) FROM observation_period"""]
)

EVENT_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM measurement"

CONCEPT_USAGE_COUNTS_SQL = "WITH used AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {c} AS concept_id, person_id FROM {t}" for t, _, c, _ in _TABLES
) + """
)
SELECT u.table_name, u.concept_id, c.concept_name, count(*) AS row_count, count(DISTINCT u.person_id) AS person_count
FROM used u LEFT JOIN concept c ON c.concept_id = u.concept_id
GROUP BY u.table_name, u.concept_id, c.concept_name"""

ANCESTOR_CLOSURE_REBUILD_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT ancestor_concept_id AS a, descendant_concept_id AS d
  FROM concept_ancestor WHERE min_levels_of_separation = 1
),
paths(a, d, k) AS (
  SELECT a, d, 1 FROM links
  UNION
  SELECT p.a, l.d, p.k + 1 FROM paths p JOIN links l ON l.a = p.d
),
closure AS (
  SELECT a, d, min(k) AS mn, max(k) AS mx
  FROM (SELECT a, d, k FROM paths UNION ALL SELECT concept_id, concept_id, 0 FROM concept)
  GROUP BY a, d
)
SELECT a AS ancestor_concept_id, d AS descendant_concept_id, CAST(mn AS INTEGER) AS min_levels,
       CAST(mx AS INTEGER) AS max_levels,
       EXISTS (SELECT 1 FROM concept_ancestor s
               WHERE s.ancestor_concept_id = a AND s.descendant_concept_id = d
                 AND s.min_levels_of_separation = mn AND s.max_levels_of_separation = mx) AS in_shipped
FROM closure"""


def _eras(intervals: str, group: str, count_name: str) -> str:
    return f"""
WITH iv AS ({intervals}),
days AS (SELECT {group}, s, max(e) AS e, count(*) AS n FROM iv GROUP BY {group}, s),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY {group} ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM days
),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR s > prev + 90 THEN 1 ELSE 0 END)
              OVER (PARTITION BY {group} ORDER BY s ROWS UNBOUNDED PRECEDING) AS era
  FROM marked
)
SELECT {group}, min(s) AS era_start, max(e) AS era_end, CAST(sum(n) AS BIGINT) AS {count_name}
FROM numbered GROUP BY {group}, era"""


ERA_COLLAPSE_DRUG_SQL = _eras(
    """SELECT person_id, drug_concept_id, drug_exposure_start_date AS s,
              coalesce(drug_exposure_end_date, drug_exposure_start_date + days_supply,
                       drug_exposure_start_date + 1) AS e
       FROM drug_exposure""",
    "person_id, drug_concept_id", "exposure_count")

_VISIT_CODESET = """
WITH items AS (SELECT DISTINCT codeset_id, concept_id, is_excluded, include_descendants
               FROM concept_set_item WHERE codeset_id = 5),
side AS (
  SELECT i.is_excluded, c.concept_id FROM items i JOIN concept c ON c.concept_id = i.concept_id
  UNION
  SELECT i.is_excluded, ca.descendant_concept_id FROM items i
  JOIN concept_ancestor ca ON ca.ancestor_concept_id = i.concept_id
  JOIN concept c ON c.concept_id = ca.descendant_concept_id AND c.invalid_reason IS NULL
  WHERE i.include_descendants
)
SELECT concept_id FROM side WHERE NOT is_excluded EXCEPT SELECT concept_id FROM side WHERE is_excluded"""

ERA_COLLAPSE_VISIT_SQL = _eras(
    f"""SELECT person_id, visit_start_date AS s, visit_end_date AS e FROM visit_occurrence
        WHERE visit_end_date IS NOT NULL AND visit_concept_id IN ({_VISIT_CODESET})""",
    "person_id", "visits")
