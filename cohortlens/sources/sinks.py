"""Table sinks. These are the only places where the jobs trigger Spark actions.

Tables are replaced without disturbing their readers. Each replacement goes into a new version
folder of the table (for the cohort table, of one definition). Spark marks the folder as finished
when its job commits, and only then do readers find it: the newest finished version is the current
one, so a replacement that stops half-way changes nothing. A DataFrame from :func:`table_open` or
:func:`cohort_rows` keeps to the version that was current when it was made, whose files stay in place.
:func:`superseded_versions` lists what may be deleted once no reader needs it.

The folders lie within the database's own, so processes that don't share a catalog find each other's
tables. The session's catalog also points at the current versions, for use in SQL; a session that has
read a table by name keeps to that version until ``REFRESH TABLE``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COHORT_TABLE_DDL = """
CREATE TABLE IF NOT EXISTS {table} (
  subject_id BIGINT,
  cohort_start_date DATE,
  cohort_end_date DATE,
  cohort_definition_id INT
) USING parquet PARTITIONED BY (cohort_definition_id) LOCATION '{location}'"""

COHORT_COLUMNS = ("cohort_definition_id", "subject_id", "cohort_start_date", "cohort_end_date")
COHORT_SCHEMA = "subject_id long, cohort_start_date date, cohort_end_date date, cohort_definition_id int, version string"


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's versions."""
    database, _, name = table.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{root}/cohortlens/{name}"


def new_version(folder: str) -> str:
    """A name for the next version in ``folder``; later ones sort behind earlier ones."""
    return f"{folder}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finished_versions(spark: SparkSession, folder: str) -> list[str]:
    """The finished versions in ``folder``, which may be a pattern, oldest first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = [status.getPath().getParent().toString() for status in files.globStatus(pattern) or ()]
    return sorted(found, key=lambda version: version.rpartition("/")[2])


def path_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists, on whatever file system the cluster names it with."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path)


def _current_definitions(spark: SparkSession, table: str) -> dict[int, str]:
    """The current version of each definition in the cohort table."""
    versions = finished_versions(spark, f"{table_location(spark, table)}/cohort_definition_id=*")
    return {int(version.split("/")[-2].partition("=")[2]): version for version in versions}


def _point_definition(spark: SparkSession, table: str, cohort_definition_id: int, version: str) -> None:
    partition = f"PARTITION (cohort_definition_id = {cohort_definition_id})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{version}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{version}'")


def cohort_table_create(spark: SparkSession, table: str) -> None:
    """Creates the four-column cohort table, partitioned by definition id, if it is missing.

    Definitions that an earlier process stored in its folder are taken over.
    """
    if spark.catalog.tableExists(table):
        return
    spark.sql(COHORT_TABLE_DDL.format(table=table, location=table_location(spark, table)))
    for cohort_definition_id, version in _current_definitions(spark, table).items():
        _point_definition(spark, table, cohort_definition_id, version)


def cohort_replace(rows: DataFrame, table: str, cohort_definition_id: int) -> DataFrame:
    """Replaces one definition's rows, keeps every other definition's, and returns the new rows.

    An empty result empties the definition. Whoever is reading the earlier rows can finish.
    """
    spark, cohort_definition_id = rows.sparkSession, int(cohort_definition_id)
    version = new_version(f"{table_location(spark, table)}/cohort_definition_id={cohort_definition_id}")
    rows.select(F.col("subject_id").cast("long"), "cohort_start_date", "cohort_end_date").write.parquet(version)
    cohort_table_create(spark, table)
    _point_definition(spark, table, cohort_definition_id, version)
    return _read_definitions(spark, table, [version])


def _read_definitions(spark: SparkSession, table: str, versions: list[str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], COHORT_SCHEMA).select(*COHORT_COLUMNS)
    reader = spark.read.schema(COHORT_SCHEMA).option("basePath", table_location(spark, table))
    return reader.parquet(*versions).select(*COHORT_COLUMNS)


def cohort_rows(spark: SparkSession, table: str, cohort_definition_id: int | None = None) -> DataFrame:
    """The cohort table's rows as they are now, one definition or all; later replacements don't change them."""
    current = _current_definitions(spark, table)
    if cohort_definition_id is not None:
        current = {k: v for k, v in current.items() if k == int(cohort_definition_id)}
    return _read_definitions(spark, table, list(current.values()))


def superseded_versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of versions that newer ones have replaced. Nothing here deletes them, as jobs of
    other processes may still be reading; remove them when such jobs have ended."""
    location = table_location(spark, table)
    current = {*_current_definitions(spark, table).values(), *finished_versions(spark, location)[-1:]}
    every = finished_versions(spark, location) + finished_versions(spark, f"{location}/cohort_definition_id=*")
    return [version for version in every if version not in current]


def _point_table(spark: SparkSession, table: str, version: str, schema) -> None:
    """Makes the catalog's table the given version; its name never disappears unless its columns change.

    A table whose files the catalog itself manages was stored by someone else, and is left alone.
    """
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType == "MANAGED":
            raise FileExistsError(f"table {table} was not stored by this library; choose another name")
        if spark.table(table).dtypes == [(f.name, f.dataType.simpleString()) for f in schema.fields]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=version, source="parquet", schema=schema)


def table_open(spark: SparkSession, table: str) -> DataFrame:
    """A table that this or an earlier process stored, as it is now; later replacements don't change it."""
    versions = finished_versions(spark, table_location(spark, table))
    if not versions:
        raise FileNotFoundError(f"table {table} has not been stored")
    return spark.read.parquet(versions[-1])


def table_create_as(df: DataFrame, table: str) -> DataFrame:
    """Saves a result as a new table; fails if the table exists."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) or finished_versions(spark, table_location(spark, table)):
        raise FileExistsError(f"table {table} exists")
    return table_replace(df, table)


def table_replace(df: DataFrame, table: str) -> DataFrame:
    """Stores ``df`` as the table's next version and returns it; the table may be missing.

    ``df`` may read the table itself, and whoever is reading the earlier version can finish.
    """
    spark = df.sparkSession
    version = new_version(table_location(spark, table))
    df.write.parquet(version)
    _point_table(spark, table, version, df.schema)
    return spark.read.schema(df.schema).parquet(version)


def table_append(df: DataFrame, table: str) -> DataFrame:
    """Adds a batch to a table (creating it if missing), keeping every earlier row.

    A DataFrame that was opened earlier doesn't see the new rows.
    """
    spark = df.sparkSession
    versions = finished_versions(spark, table_location(spark, table))
    if not versions:
        return table_replace(df, table)
    df.write.mode("append").parquet(versions[-1])
    _point_table(spark, table, versions[-1], df.schema)
    return spark.read.schema(df.schema).parquet(versions[-1])
