"""Streaming jobs: each turns an arriving table into a table that is current after every batch.

``source`` arguments are streaming DataFrames (for example ``arriving_parquet``). Each job
runs until the input present at start is consumed (``availableNow``) and returns the result
table; started again with the same checkpoint, it processes only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from cohortlens.functions.lexicon import mentions_positioning
from cohortlens.operators.extract import extract_mentions
from cohortlens.operators.mentions import mentions_of_notes, parse_mentions
from cohortlens.operators.notes import cohort_subset
from cohortlens.operators.summary import SUMMARY_COLUMNS, labelled, status_counts, summary_from_counts
from cohortlens.session import ensure_checkpoint_dir
from cohortlens.sources.sinks import new_version, path_exists, table_location, table_replace


def arriving_parquet(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_available(writer: DataStreamWriter, table: str | None = None) -> None:
    """Runs a stream over everything that has arrived, then stops; raises its failure."""
    writer = writer.trigger(availableNow=True)
    query = writer.toTable(table) if table else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append(df: DataFrame, table: str, checkpoint: str) -> DataFrame:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    run_available(writer, table)
    return _current(df.sparkSession, table)


def _current(spark: SparkSession, table: str) -> DataFrame:
    """The table as the stream left it; micro-batches write through their own session, so
    this session's cached file listing is refreshed first."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def ingest_mentions(source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Arriving tool output, ids parsed from the file names, appended to the mention table.

    Malformed names stay, with NULL ids. The file sink commits each batch once, also across
    restarts from the checkpoint.
    """
    return _append(parse_mentions(source), table, checkpoint)


def extract_arriving_notes(source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Positioning mentions of arriving notes, appended once per note."""
    return _append(extract_mentions(source), table, checkpoint)


def route_cohort_notes(source: DataFrame, cohort: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Arriving notes of cohort members dated within their interval, appended to the note table.

    A stream-static left semi-join against the stored cohort rows: no stream state, and each
    note is appended once, whenever it arrives.
    """
    return _append(cohort_subset(source, cohort, "note_date"), table, checkpoint)


def dedup_arriving_rows(source: DataFrame, table: str, checkpoint: str, key: list[str] | None = None) -> DataFrame:
    """Arriving rows passed on once: a row equal in every column to an earlier one is dropped.

    The seen rows are the stream's state, kept in the checkpoint. Where the feed guarantees that
    rows with equal ids are equal, name the id columns as ``key``: the state then holds only those.
    The state grows with the feed, so let the session keep it in RocksDB (``cluster_conf`` does).
    """
    return _append(source.dropDuplicates(key), table, checkpoint)


def note_daily_counts(source: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Per note date: notes, NULL bodies and notes mentioning positioning; late notes count.

    No watermark, so nothing is dropped; the state holds one row per calendar date. Each batch
    rewrites the small result table from the complete state, which makes a replayed batch
    harmless.
    """
    counts = source.groupBy("note_date").agg(
        F.count(F.lit(1)).cast("long").alias("notes"),
        F.count_if(F.col("note_text").isNull()).cast("long").alias("null_texts"),
        F.count_if(F.coalesce(mentions_positioning(F.col("note_text")), F.lit(False))).cast("long").alias("prone_notes"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        table_replace(batch, table)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    run_available(writer)
    return _current(source.sparkSession, table)


COUNT_COLUMNS = ("treated_count", "not_treated_count", "intent_count")
# Hash buckets of the live summary table: an update rewrites only the buckets it touches.
SUMMARY_BUCKETS = 64


def live_patient_summary(source: DataFrame, cohort: DataFrame, notes: DataFrame, cohort_definition_id: int,
                         table: str, checkpoint: str, buckets: int = SUMMARY_BUCKETS) -> DataFrame:
    """Keeps a cohort's summary table current as tool output arrives, by upserting members.

    On a fresh checkpoint the table is (re)created with every member and no counts, split into
    ``buckets`` partitions by a hash of ``person_id``. Mentions are parsed, limited to the
    cohort's own notes (stream-static semi-join) and counted per person in the stream's state;
    each micro-batch carries only the persons whose running counts changed. Their buckets are
    read, merged with the new counts, checkpointed and written back with a dynamic partition
    overwrite, so a batch costs the buckets it touches, not the whole cohort. The counts are
    running totals, so a replayed batch writes the same rows and a restart never counts a
    mention twice.
    """
    spark = source.sparkSession
    bucket = F.pmod(F.xxhash64(F.col("person_id")), F.lit(buckets)).cast("int").alias("person_bucket")
    if not path_exists(spark, f"{checkpoint}/offsets"):
        empty = spark.createDataFrame([], "person_id long, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS))
        start = summary_from_counts(cohort, empty, cohort_definition_id)
        start.select("*", bucket).write.mode("overwrite").partitionBy("person_bucket").format(
            "parquet").option("path", new_version(table_location(spark, table))).saveAsTable(table)
    own = mentions_of_notes(parse_mentions(source), notes)
    counts = status_counts(own.where(F.col("person_id").isNotNull()))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        ensure_checkpoint_dir(session)
        changed = batch.select("person_id", *COUNT_COLUMNS, bucket)
        touched = [r.person_bucket for r in changed.select("person_bucket").distinct().collect()]
        if not touched:
            return
        stored = session.table(table)
        current = stored.where(F.col("person_bucket").isin(touched)).select("person_id", "person_bucket",
                                                                             *COUNT_COLUMNS)
        merged = current.alias("c").join(changed.alias("n"), ["person_id", "person_bucket"], "left").select(
            "person_id", "person_bucket",
            *[F.coalesce(F.col(f"n.{c}"), F.col(f"c.{c}")).alias(c) for c in COUNT_COLUMNS])
        # Checkpointed so the overwrite below no longer reads the partitions it replaces.
        rows = labelled(merged, cohort_definition_id).select("*", bucket).checkpoint()
        rows.select(*stored.columns).write.insertInto(table, overwrite=True)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    run_available(writer)
    return _current(spark, table).select(*SUMMARY_COLUMNS)
