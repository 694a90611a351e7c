"""Selecting each cohort's rows from person-keyed tables, and exporting notes as files."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.ids import doc_file_name
from cohortlens.operators.eras import era_collapse
from cohortlens.sources.sinks import finished_versions, new_version

PUBLISHED = "_published"
PUBLISHED_SCHEMA = "file_name string, note_id long, person_id long, byte_length long, content string"


def cohort_subset(df: DataFrame, cohort: DataFrame, date_col: str, person_col: str = "person_id") -> DataFrame:
    """All columns of ``df``'s rows dated within a cohort interval of their person.

    A left semi-join on the person with a ``between`` residual: each input row appears once
    even when intervals overlap, and repeated input rows stay repeated. Spark broadcasts the
    cohort's intervals (three narrow columns) while they are under its size limit, so the wide
    side (note bodies) is filtered where it is read; above that both sides shuffle on the person id.
    """
    intervals = cohort.select(
        F.col("subject_id").cast("long").alias("_person"),
        F.col("cohort_start_date").alias("_start"),
        F.col("cohort_end_date").alias("_end"),
    )
    cond = (
        (df[person_col] == intervals["_person"])
        & (df[date_col] >= intervals["_start"])
        & (df[date_col] <= intervals["_end"])
    )
    return df.join(intervals, cond, "left_semi")


def disjoint_intervals(cohorts: DataFrame) -> DataFrame:
    """Each person's intervals per cohort, with overlapping or touching ones merged, so that a
    date lies in at most one interval of a (cohort, person)."""
    intervals = cohorts.select(
        "cohort_definition_id",
        F.col("subject_id").cast("long").alias("person_id"),
        F.col("cohort_start_date").alias("start_date"),
        F.col("cohort_end_date").alias("end_date"),
    )
    merged = era_collapse(intervals, ["cohort_definition_id", "person_id"], 0, count_col="_rows")
    return merged.select("cohort_definition_id", F.col("person_id").alias("subject_id"),
                         F.col("era_start").alias("cohort_start_date"), F.col("era_end").alias("cohort_end_date"))


def cohort_subsets(df: DataFrame, cohorts: DataFrame, date_col: str, person_col: str = "person_id") -> DataFrame:
    """All columns of ``df`` plus ``cohort_definition_id``: each row once per cohort with an
    interval of its person holding its date, from a single pass over ``df``.

    The intervals of all cohorts are made disjoint per (cohort, person) and joined in one go,
    so a wide table such as the notes is read once for any number of cohorts.
    """
    intervals = disjoint_intervals(cohorts).select(
        F.col("cohort_definition_id"),
        F.col("subject_id").alias("_person"),
        F.col("cohort_start_date").alias("_start"),
        F.col("cohort_end_date").alias("_end"),
    )
    cond = (
        (df[person_col] == intervals["_person"])
        & (df[date_col] >= intervals["_start"])
        & (df[date_col] <= intervals["_end"])
    )
    return df.join(intervals, cond).select(*[df[c] for c in df.columns], intervals["cohort_definition_id"])


def note_files(notes: DataFrame, *more: Column) -> DataFrame:
    """What ``export_notes`` writes for each note: file name, ids and byte length.

    Computed from the note table itself, so it never needs the written files. ``more`` adds columns.
    """
    return notes.select(
        doc_file_name(F.col("person_id"), F.col("note_id")).alias("file_name"),
        F.col("note_id").cast("long").alias("note_id"),
        F.col("person_id").cast("long").alias("person_id"),
        F.octet_length(F.coalesce(F.col("note_text"), F.lit(""))).cast("long").alias("byte_length"),
        *more,
    )


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or a URL, and the folder's path there."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def _write_partition(folder: str, marker: str):
    def write(rows):
        files, root = _file_system(folder)
        if files.get_file_info(f"{root}/{marker}").type == fs.FileType.NotFound:
            raise FileNotFoundError(f"{folder} is not shared between the driver and this executor")
        for row in rows:
            target = f"{root}/{row.file_name}"
            if row.unchanged and files.get_file_info(target).size == row.byte_length:
                continue
            staging = f"{root}/.{row.file_name}.{uuid.uuid4().hex}.tmp"
            with files.open_output_stream(staging) as out:
                out.write((row.note_text or "").encode("utf-8"))
            files.move(staging, target)

    return write


def _delete_partition(folder: str):
    def delete(rows):
        files, root = _file_system(folder)
        for row in rows:
            if files.get_file_info(f"{root}/{row.file_name}").type != fs.FileType.NotFound:
                files.delete_file(f"{root}/{row.file_name}")

    return delete


def export_notes(notes: DataFrame, folder: str) -> DataFrame:
    """Writes each note body to ``<folder>/<person_id>_<note_id>.txt`` and returns ``note_files``.

    The bodies are written by the executors, partition by partition, straight into a folder
    they all share, given as a mounted path or a URL that pyarrow can open (``hdfs://``,
    ``s3://``, ``gs://``); nothing is collected on the driver. An executor that doesn't see the
    folder the driver made stops the export instead of writing to its own disk. Each file is
    written under a temporary name and renamed into place, so a retried task overwrites whole files
    and readers never see a half-written one. The content is the text exactly, with no added
    newline; a NULL body gives an empty file.
    """
    _write_files(notes.withColumn("unchanged", F.lit(False)), folder)
    return note_files(notes)


def _write_files(notes: DataFrame, folder: str) -> None:
    """Writes the notes that aren't ``unchanged``, or whose file is missing or of another size."""
    payload = notes.select(doc_file_name(F.col("person_id"), F.col("note_id")).alias("file_name"), "note_text",
                           F.octet_length(F.coalesce("note_text", F.lit(""))).alias("byte_length"), "unchanged")
    files, root = _file_system(folder)
    files.create_dir(root, recursive=True)
    marker = f".export-{uuid.uuid4().hex}"
    with files.open_output_stream(f"{root}/{marker}"):
        pass
    try:
        payload.foreachPartition(_write_partition(folder, marker))
    finally:
        files.delete_file(f"{root}/{marker}")


class NoteExport:
    """A folder of note files that follows a changing set of notes.

    Each :meth:`publish` ends by listing the export's files under ``<folder>/_published``, once all of
    them are complete. :func:`published_files` reads the newest finished list, so a reader never takes
    an export under way for a finished one. Files of notes that have left are deleted if this object
    brought them into the folder. Those of earlier runs only leave the list: see :func:`unlisted_files`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._earlier: DataFrame | None = None

    def publish(self, notes: DataFrame) -> DataFrame:
        """Makes the folder hold the files of ``notes`` and returns what changed since the last list.

        One row per note that is or was in the export: ``file_name``, ``note_id``, ``person_id``, ``state``
        (added, kept or removed) and ``byte_length`` (NULL if removed). A file with the right content
        isn't written again. Files have the names and contents of :func:`export_notes`.
        """
        body = F.sha2(F.coalesce("note_text", F.lit("")), 256)
        before = published_files(self.spark, self.folder)
        known = before.select("note_id", "person_id", F.col("content").alias("known_content"))
        marked = notes.join(known, ["note_id", "person_id"], "left").withColumn(
            "unchanged", F.coalesce(body == F.col("known_content"), F.lit(False)))
        _write_files(marked, self.folder)
        version = new_version(f"{self.folder}/{PUBLISHED}")
        note_files(notes, body.alias("content")).write.parquet(version)
        now = self.spark.read.schema(PUBLISHED_SCHEMA).parquet(version)

        if self._earlier is None:
            self._earlier = before
        else:
            gone = before.join(now, "file_name", "left_anti").join(self._earlier, "file_name", "left_anti")
            gone.select("file_name").foreachPartition(_delete_partition(self.folder))
        key = ["file_name", "note_id", "person_id"]
        old, new = before.select(*key, F.lit(True).alias("old")), now.select(*key, "byte_length", F.lit(True).alias("new"))
        state = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("kept")
        return old.join(new, key, "full").select(*key, state.alias("state"), "byte_length")


def published_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the last finished export into ``folder``: name, ids, byte length and SHA-256 of the content."""
    versions = finished_versions(spark, f"{folder}/{PUBLISHED}")
    reader = spark.read.schema(PUBLISHED_SCHEMA)
    return reader.parquet(versions[-1]) if versions else spark.createDataFrame([], PUBLISHED_SCHEMA)


def unlisted_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name)`` of files that earlier exports listed and the last one doesn't. They may be deleted."""
    versions = finished_versions(spark, f"{folder}/{PUBLISHED}")
    earlier = spark.read.schema(PUBLISHED_SCHEMA).parquet(*versions) if versions else published_files(spark, folder)
    return earlier.select("file_name").distinct().join(published_files(spark, folder), "file_name", "left_anti")
