"""The operators of this package applied to whole tables.

Each job takes ``(spark, location)``, the folder of ``<table>.parquet`` tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import best_fit, decontaminate, knn, line_dedup, packing, page_text, quality, samples, simhash
from cohortlens.llm import tokens, toxicity, warc
from cohortlens.session import ensure_checkpoint_dir, unique_folder


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{location}/{table}.parquet")


def documents_without_recurring_lines(spark: SparkSession, location: str) -> DataFrame:
    """Every document, its text without lines that follow a template recurring across documents."""
    return line_dedup.drop_recurring_lines(read(spark, location, "documents"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read(spark, location, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.withColumns({"held_out": samples.fold(F.col("doc_id"), folds) == held_out,
                               "predicted": (F.col("score") >= 0.5).cast("int")})


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """How toxic each document is and where; a fifth of the labels is held out from training."""
    docs = read(spark, location, "documents")
    model = toxicity.fit(samples.labelled_sample(docs, read(spark, location, "labels"), "toxic", folds=5, held_out=0))
    return _judged(toxicity.score_toxicity(docs, model), 5, 0).select("doc_id", "held_out", "score", "predicted", "spans")


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is of good quality; a third of the labels is held out from training."""
    docs = read(spark, location, "documents")
    model = quality.fit(samples.labelled_sample(docs, read(spark, location, "labels"), "quality", folds=3, held_out=1))
    return _judged(quality.score_quality(docs, model), 3, 1).select("doc_id", "held_out", "score", "predicted")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens.

    The ids themselves are summed up by their CRC-32; :func:`packing.pack` returns them.
    """
    pieces = packing.pack(read(spark, location, "documents"), tokens.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_fit_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every document lies when sequences of 2,048 tokens are as few as possible.

    The ids themselves are summed up by their CRC-32; :func:`best_fit.pack_best_fit` returns them.
    """
    pieces = best_fit.pack_best_fit(read(spark, location, "documents"), tokens.word_tokenizer())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Writes every page into compressed web archives and returns what reading them back gives."""
    folder = unique_folder(spark, "archives")
    warc.write_archives(read(spark, location, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash and the smallest doc_id among its near-duplicates, itself included."""
    found = simhash.near_duplicates(read(spark, location, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = knn.integer_vectors(read(spark, location, "embeddings"))
    return knn.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return decontaminate.find_leaks(read(spark, location, "documents"), read(spark, location, "benchmark"))
