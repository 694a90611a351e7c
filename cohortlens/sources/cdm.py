"""Reading CDM tables, and checking that they carry the columns the study reads.

A CDM location is either a folder of Parquet tables (``<folder>/<table>.parquet``, a file or
a folder) or a catalog database. Reads are lazy: Catalyst prunes the columns each job selects
and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column kinds the jobs can work with.
INTEGRAL = "integral"
DATE = "date"
TEXT = "text"

# The columns each input table must have, by kind. Extra columns are allowed and names
# match case-insensitively, as Spark resolves them.
REQUIRED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "concept": (("concept_id", INTEGRAL), ("invalid_reason", TEXT)),
    "concept_ancestor": (("ancestor_concept_id", INTEGRAL), ("descendant_concept_id", INTEGRAL)),
    "observation_period": (
        ("person_id", INTEGRAL),
        ("observation_period_start_date", DATE),
        ("observation_period_end_date", DATE),
    ),
    "visit_occurrence": (
        ("visit_occurrence_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("visit_concept_id", INTEGRAL),
        ("visit_start_date", DATE),
        ("visit_end_date", DATE),
    ),
    "measurement": (
        ("measurement_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("measurement_concept_id", INTEGRAL),
        ("measurement_date", DATE),
        ("visit_occurrence_id", INTEGRAL),
        ("value_as_concept_id", INTEGRAL),
    ),
    "observation": (
        ("observation_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("observation_concept_id", INTEGRAL),
        ("observation_date", DATE),
        ("visit_occurrence_id", INTEGRAL),
        ("value_as_concept_id", INTEGRAL),
    ),
    "condition_occurrence": (
        ("condition_occurrence_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("condition_concept_id", INTEGRAL),
        ("condition_start_date", DATE),
        ("visit_occurrence_id", INTEGRAL),
        ("condition_end_date", DATE),
    ),
    "procedure_occurrence": (
        ("procedure_occurrence_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("procedure_concept_id", INTEGRAL),
        ("procedure_date", DATE),
        ("visit_occurrence_id", INTEGRAL),
    ),
    "drug_exposure": (
        ("drug_exposure_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("drug_concept_id", INTEGRAL),
        ("drug_exposure_start_date", DATE),
        ("visit_occurrence_id", INTEGRAL),
        ("drug_exposure_end_date", DATE),
        ("days_supply", INTEGRAL),
    ),
    "note": (
        ("note_id", INTEGRAL),
        ("person_id", INTEGRAL),
        ("note_date", DATE),
        ("note_text", TEXT),
    ),
}

PERSON_TABLES = tuple(t for t, columns in REQUIRED_COLUMNS.items() if ("person_id", INTEGRAL) in columns)
VOCABULARY_TABLES = ("concept", "concept_ancestor", "concept_set_item")


def _kind_ok(kind: str, dtype: T.DataType) -> bool:
    if kind == INTEGRAL:
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return True
        return isinstance(dtype, T.DecimalType) and dtype.scale == 0
    if kind == DATE:
        return isinstance(dtype, T.DateType)
    if kind == TEXT:
        return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))
    raise ValueError(kind)


def schema_violations(table: str, schema: T.StructType) -> list[tuple[str, str, str]]:
    """(table, column, 'missing' | 'wrong_type') for each required column not usable."""
    present = {f.name.lower(): f.dataType for f in schema.fields}
    problems = []
    for column, kind in REQUIRED_COLUMNS.get(table, ()):
        dtype = present.get(column)
        if dtype is None:
            problems.append((table, column, "missing"))
        elif not _kind_ok(kind, dtype):
            problems.append((table, column, "wrong_type"))
    return problems


class CdmSchemaError(ValueError):
    """Raised when an input table lacks a column the study reads."""


@dataclass
class Cdm:
    """Lazy access to the tables of one CDM (clinical data plus its vocabulary).

    ``location`` is a folder of Parquet tables; ``database`` names a catalog database
    instead. ``vocabulary_location`` defaults to the CDM's own.
    """

    spark: SparkSession
    location: str | None = None
    database: str | None = None
    vocabulary_location: str | None = None
    suffix: str = ".parquet"
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _resolved: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table as a lazy DataFrame, resolved once per ``Cdm``.

        Resolving a Parquet table lists its files and reads a footer for the schema (a small
        Spark job), so repeated reads of the same table reuse the first DataFrame.
        """
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._resolved:
            self._resolved[name] = self._resolve(name)
        return self._resolved[name]

    def _resolve(self, name: str) -> DataFrame:
        if self.database:
            return self.spark.table(f"{self.database}.{name}")
        base = self.location
        if name in VOCABULARY_TABLES and self.vocabulary_location:
            base = self.vocabulary_location
        if base is None:
            raise ValueError("Cdm needs a location or a database")
        return self.spark.read.parquet(os.path.join(base, name + self.suffix))

    def with_table(self, name: str, df: DataFrame) -> "Cdm":
        """A copy that serves ``df`` as table ``name`` (for cleaned or streamed inputs)."""
        overrides = dict(self.overrides)
        overrides[name] = df
        return Cdm(self.spark, self.location, self.database, self.vocabulary_location,
                   self.suffix, overrides)

    def of_persons(self, persons: DataFrame) -> "Cdm":
        """A copy that holds only the records of ``persons`` (column ``person_id``, no repeats).

        The semi-joins filter each table where it is read, before anything is shuffled, while the
        persons are few enough for Spark to broadcast.
        """
        out = self
        for name in PERSON_TABLES:
            out = out.with_table(name, self.table(name).join(persons, "person_id", "left_semi"))
        return out

    def schema_problems(self, tables=None) -> list[tuple[str, str, str]]:
        """Schema violations of the given tables; reads only Parquet footers, never data."""
        problems = []
        for name in tables or REQUIRED_COLUMNS:
            problems.extend(schema_violations(name, self.table(name).schema))
        return problems

    def require(self, tables=None) -> None:
        """Stop before any job runs when a required column is missing or unusable."""
        problems = self.schema_problems(tables)
        if problems:
            lines = ", ".join(f"{t}.{c} ({p})" for t, c, p in problems)
            raise CdmSchemaError(f"CDM tables are not usable: {lines}")


SCHEMA_CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("problem", T.StringType(), False),
])


def schema_check(cdm: Cdm, tables=None) -> DataFrame:
    """One row per required column that is missing or of an unusable type."""
    return cdm.spark.createDataFrame(cdm.schema_problems(tables), SCHEMA_CHECK_SCHEMA)
