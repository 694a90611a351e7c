"""Sentences that repeat a person's earlier notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.lexicon import DEFAULT_LEXICON, Lexicon


def same_sentence(sentence: Column) -> Column:
    """What counts when sentences are compared: the text without case or differences in blanks."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[ \t\r]+", " "))


def copied_sentences(notes: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Per note: sentences and positioning mentions, and how many of each an earlier note of the person holds.

    Notes are ordered by ``note_datetime``, then ``note_id``; a repeat within one note is no copy. Notes
    without text have zeros.

    Each sentence becomes a hash and a number of mentions where the note is read, so no text is
    shuffled, and one pass per (person, sentence) finds the earliest note with it.
    """
    def short(sentence: Column) -> Column:
        mentions = F.size(lexicon.triggers(F.lower(sentence)))
        return F.struct(F.xxhash64(same_sentence(sentence)).alias("hash"), mentions.alias("mentions"))

    filled = F.filter(lexicon.sentences(F.col("note_text")), lambda s: same_sentence(s) != "")
    rows = notes.select("note_id", "person_id", F.struct("note_datetime", "note_id").alias("place"),
                        F.explode_outer(F.transform(filled, short)).alias("sentence"))
    rows = rows.select("note_id", "person_id", "place", "sentence.*")
    earliest = F.min("place").over(Window.partitionBy("person_id", "hash"))
    copied = F.col("hash").isNotNull() & (earliest < F.col("place"))
    counted = rows.withColumn("copied", copied).groupBy("note_id", "person_id").agg(
        F.count("hash").alias("sentences"), F.count_if("copied").alias("copied_sentences"),
        F.coalesce(F.sum("mentions"), F.lit(0)).alias("mentions"),
        F.coalesce(F.sum(F.when(F.col("copied"), F.col("mentions"))), F.lit(0)).alias("copied_mentions"))
    return counted
