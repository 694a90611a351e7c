"""Token totals kept up to date by signed changes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.tokens import ID_BYTES, encoder
from cohortlens.sources.sinks import finished_versions, new_version

KEYS = ("source", "lang", "tokenizer")
ROLLUP = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, documents, tokens)``: one insertion per document.

    Null and empty texts have no tokens but count as documents. ``tokenizer`` is a vocabulary file
    that every worker can open, ``version`` the name its counts are kept under.
    """

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encode = encoder(tokenizer).encode
        return pd.Series([len(encode(t)) // ID_BYTES for t in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.lit(1).cast("long").alias("documents"),
                       tokens("text").alias("tokens"))


def deletions(counts: DataFrame) -> DataFrame:
    """The changes that take earlier insertions back."""
    return counts.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that replace earlier counts of documents by new ones, whatever their new source or language."""
    return deletions(before).unionByName(after)


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit(changes: DataFrame, folder: str, batch: str) -> None:
    """Adds a batch of changes to the rollup in ``folder``.

    Changes are summed by source, language and tokenizer version before they are written. A batch has
    a folder of its own, where its last finished version counts: committing it again, after a failure
    or by mistake, counts once.
    """
    _summed(changes).coalesce(1).write.parquet(new_version(f"{folder}/batch={batch}"))


def _open(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """The last merged totals with all batches since, and the names of all batches."""
    merged = finished_versions(spark, f"{folder}/merged")[-1:]
    names = spark.read.schema(ROLLUP).parquet(*merged).where("batch IS NOT NULL").collect() if merged else []
    included = {row["batch"] for row in names}
    batches = {version.split("/")[-2].partition("=")[2]: version for version in finished_versions(spark, f"{folder}/batch=*")}
    parts = merged + [version for batch, version in batches.items() if batch not in included]
    rows = spark.read.schema(ROLLUP).parquet(*parts) if parts else spark.createDataFrame([], ROLLUP)
    return rows, sorted(included | batches.keys())


def merge(spark: SparkSession, folder: str) -> None:
    """Sums up all batches so far, so that later totals need not read them again.

    A merged batch is final: committing it once more changes nothing. Run this every some hundred batches.
    """
    rows, batches = _open(spark, folder)
    names = spark.createDataFrame([(batch,) for batch in batches], "batch string")
    _summed(rows).unionByName(names, allowMissingColumns=True).coalesce(1).write.parquet(new_version(f"{folder}/merged"))


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches.

    Groups whose documents were all deleted are left out. Null sources and languages are groups of
    their own. Before the first batch there are no totals.
    """
    rows, _ = _open(spark, folder)
    return _summed(rows).where("documents <> 0 OR tokens <> 0")
