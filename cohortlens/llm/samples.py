"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 4_000
SAMPLE_CHARACTERS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold for held-out tests: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> pd.DataFrame:
    """``(text, label)`` of at most ``SAMPLE_ROWS`` labelled documents outside the held-out fold.

    Chosen by a hash of their ids, so that every run takes the same ones. Texts over
    ``SAMPLE_CHARACTERS`` characters are passed over, which bounds what reaches the driver. The
    ids are chosen before any text is read, and a repeated id gives one row.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out)).select(
        "doc_id", F.col(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    short = docs.where((F.length("text") <= SAMPLE_CHARACTERS) & (F.length("text") > 0)).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.min(F.struct("text", "label")).alias("row")).select("doc_id", "row.*").toPandas()
    return rows.sort_values(["doc_id", "text"]).reset_index(drop=True)[["text", "label"]]
