"""Mention rows from the note-annotation tool: parsing, checking and counting.

A mention row names its note file (``doc_id`` = ``<person_id>_<note_id>.txt``), a status
(Treated, Intent, NotTreated or Other) and the sentence and context it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.ids import doc_id_parts
from cohortlens.functions.labels import INTENT, KNOWN_STATUSES, NOT_TREATED, TREATED, count_status

MENTION_COLUMNS = ("doc_id", "person_id", "note_id", "prone_status", "anchored_sentence", "snippets")

# The tool's CSV header names, mapped to the table's column names.
CSV_HEADER = {
    "DocID": "doc_id",
    "Prone_Status": "prone_status",
    "Anchored_Sentence": "anchored_sentence",
    "Snippets": "snippets",
}


def read_mention_csv(spark: SparkSession, path: str | list[str], missing: str | None = None) -> DataFrame:
    """Reads the tool's CSV output: a header row and quoted free-text fields.

    Quoted fields may hold commas, doubled quotes, backslashes and line breaks, so records are
    parsed in multi-line mode (a multi-line file is read by one task; the tool writes one
    file per cohort, and many files read in parallel: give a folder or a list of paths). Every
    column is read as a string. ``missing`` is the text that stands for NULL, such as the "NA" of R.
    All files must have the same column order; :func:`read_mention_folder` takes any.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if missing is not None:
        raw = raw.replace(missing, None)
    renames = {c: CSV_HEADER.get(c, c.lower()) for c in raw.columns}
    return raw.select(*[F.col(f"`{c}`").alias(renames[c]) for c in raw.columns])


def read_mention_folder(spark: SparkSession, path: str | list[str], missing: str = "NA") -> DataFrame:
    """Reads many of the tool's CSV files, each with its four columns in an order of its own.

    Columns are matched by each file's header. A field that is exactly ``missing`` is NULL; empty
    text stays empty. The headers, one short row per file, are joined back to the file's records.
    """
    names = [f"_c{i}" for i in range(len(CSV_HEADER))]
    lines = spark.read.csv(path, schema=", ".join(f"{n} string" for n in names), multiLine=True, quote='"', escape='"')
    lines = lines.select(F.col("_metadata.file_path").alias("file"),
                         F.array(*(F.coalesce(n, F.lit("")) for n in names)).alias("values"))
    is_header = F.size(F.array_intersect("values", F.array(*map(F.lit, CSV_HEADER)))) == len(CSV_HEADER)
    headers = lines.where(is_header).select("file", F.col("values").alias("header"))
    records = lines.where(~is_header).join(headers, "file")
    return records.select(*(
        F.nullif(F.element_at("values", F.array_position("header", F.lit(title)).cast("int")), F.lit(missing)).alias(column)
        for title, column in CSV_HEADER.items()))


def parse_mentions(raw: DataFrame) -> DataFrame:
    """Adds ``person_id`` and ``note_id`` parsed from ``doc_id`` (NULL when malformed).

    Text fields pass through unchanged, case kept; every input row gives one output row.
    """
    person, note = doc_id_parts(F.col("doc_id"))
    cols = {c.lower() for c in raw.columns}

    def text(name):
        return F.col(name).cast("string") if name in cols else F.lit(None).cast("string")

    return raw.select(
        F.col("doc_id").cast("string").alias("doc_id"),
        person.alias("person_id"),
        note.alias("note_id"),
        text("prone_status").alias("prone_status"),
        text("anchored_sentence").alias("anchored_sentence"),
        text("snippets").alias("snippets"),
    )


def drop_mention_text(mentions: DataFrame) -> DataFrame:
    """Mentions without the sentence and context columns (for narrow uploads)."""
    return mentions.drop("anchored_sentence", "snippets")


def mentions_of_notes(mentions: DataFrame, notes: DataFrame) -> DataFrame:
    """Mention rows whose (person_id, note_id) names one of ``notes``; repeats kept."""
    keys = notes.select(F.col("person_id").cast("long").alias("person_id"),
                        F.col("note_id").cast("long").alias("note_id"))
    return mentions.join(keys, ["person_id", "note_id"], "left_semi")


def mention_counts(mentions: DataFrame) -> DataFrame:
    """Per person: all mention rows and those of each counted status (exact, case-sensitive)."""
    rows = mentions.where(F.col("person_id").isNotNull())
    return rows.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        count_status(F.col("prone_status"), TREATED).alias("treated"),
        count_status(F.col("prone_status"), NOT_TREATED).alias("not_treated"),
        count_status(F.col("prone_status"), INTENT).alias("intent"),
    )


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("prone_status", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def mention_problems(mentions: DataFrame, notes: DataFrame) -> DataFrame:
    """Parsed mentions with ``reason``: bad_doc_id, unknown_status, orphan_note, or NULL if usable.

    The orphan test is a left join on (person_id, note_id) against the note keys; only the
    two key columns of the note table are read, and as ``note_id`` is unique they need no
    de-duplication. Malformed names have no key to join on and are added back afterwards, or all
    of them would meet in one task.
    """
    keys = notes.select(
        F.col("person_id").cast("long").alias("person_id"),
        F.col("note_id").cast("long").alias("note_id"),
        F.lit(True).alias("_note_exists"),
    )
    named = mentions.where(F.col("person_id").isNotNull()).join(keys, ["person_id", "note_id"], "left")
    reason = (
        F.when(~F.coalesce(F.col("prone_status").isin(list(KNOWN_STATUSES)), F.lit(False)), F.lit("unknown_status"))
        .when(F.col("_note_exists").isNull(), F.lit("orphan_note"))
    )
    malformed = mentions.where(F.col("person_id").isNull()).withColumn("reason", F.lit("bad_doc_id"))
    return named.withColumn("reason", reason).drop("_note_exists").unionByName(malformed)


def split_quarantine(mentions: DataFrame, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable mention rows, quarantined rows as doc_id, prone_status, reason)."""
    checked = mention_problems(mentions, notes)
    good = checked.where(F.col("reason").isNull()).select(*MENTION_COLUMNS)
    bad = checked.where(F.col("reason").isNotNull()).select("doc_id", "prone_status", "reason")
    return good, bad
