"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, location)`` and returns the documents it keeps; the last returns the
sequences' pieces. ``location`` is the folder of ``<table>.parquet`` tables, for labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontaminate, line_dedup, packing, quality, samples, simhash, tokens
from cohortlens.llm.jobs import read
from cohortlens.session import unique_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    sample = samples.labelled_sample(docs, read(spark, location, "labels"), "quality", folds=3, held_out=1)
    return quality.keep_good(docs, quality.fit(sample))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Cuts recurring lines, and leaves out documents that held nothing else."""
    cleaned = line_dedup.drop_recurring_lines(docs)
    return cleaned.where("lines_dropped = 0 OR text <> ''").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by id and text, so different texts under one id, or without an id, are each
    judged by themselves, and of equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("version"))
    found = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words=4, max_bits=4).groupBy("doc_id").agg(
        F.min("component_id").alias("kept"), F.count("*").alias("rows"))
    found = found.where("doc_id <> kept OR rows > 1").checkpoint()
    repeated = found.where("doc_id = kept")
    named = docs.withColumn("row", row)
    once = named.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti")
    first_of_equal = named.join(repeated.select(F.col("doc_id").alias("row")), "row", "left_semi").dropDuplicates(["row"])
    return once.unionByName(first_of_equal).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    return decontaminate.drop_leaking(docs, read(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Packs the documents into sequences of 1,024 tokens."""
    return packing.pack(docs, tokens.default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Runs all stages over the documents, each from the Parquet files of the one before."""
    docs = read(spark, location, "documents")
    folder = unique_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
