"""Positioning mentions extracted from note bodies with a trigger-and-cue lexicon.

The whole job is built-in Spark expressions inside the scan's codegen stage: a substring
prefilter, ``posexplode`` of the sentences, a second prefilter per sentence, ``posexplode`` of
the trigger words and a ``when`` chain for the status. No Python runs per row, and every note
is processed whole, however long. Notes are independent, so the job never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.lexicon import DEFAULT_LEXICON, Lexicon

EXTRACT_COLUMNS = ("note_id", "person_id", "sentence_index", "match_index", "term", "prone_status",
                   "anchored_sentence")


def extract_mentions(notes: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """One row per trigger word: note_id, person_id, sentence_index, match_index, term,
    prone_status, anchored_sentence (the sentence as written).

    Indexes are 0-based: the sentence among all the note's sentences, the trigger among the
    sentence's triggers. NULL and empty bodies give no rows.
    """
    candidates = notes.where(F.lower(F.col("note_text")).contains(lexicon.stem))
    split = candidates.select(
        F.col("note_id").cast("long").alias("note_id"),
        F.col("person_id").cast("long").alias("person_id"),
        F.posexplode(lexicon.sentences(F.col("note_text"))).alias("sentence_index", "anchored_sentence"),
    )
    lowered = split.withColumn("_lower", F.lower(F.col("anchored_sentence"))).where(
        F.col("_lower").contains(lexicon.stem)
    )
    found = lowered.select(
        "note_id", "person_id", "sentence_index", "anchored_sentence",
        F.posexplode(lexicon.judged_triggers(F.col("_lower"))).alias("match_index", "_found"),
    )
    return found.select(
        "note_id", "person_id",
        F.col("sentence_index").cast("int").alias("sentence_index"),
        F.col("match_index").cast("int").alias("match_index"),
        F.col("_found.term").alias("term"), F.col("_found.status").alias("prone_status"), "anchored_sentence",
    )
