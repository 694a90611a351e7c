"""Learning the annotation tool's statuses from the sentences it has labelled."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.labels import KNOWN_STATUSES

FEATURES = 1 << 14


def fit_status_model(mentions: DataFrame) -> PipelineModel:
    """A classifier of ``anchored_sentence`` by its words and word pairs.

    Rows without a sentence or with an unknown status are left out. Equal sentences become one
    weighted row, so the training data grows with the variety of sentences, not with the rows.
    The model knows only phrasings like those it was given: what it says of others is a guess.
    """
    known = mentions.where(F.col("prone_status").isin(*KNOWN_STATUSES) & F.col("anchored_sentence").isNotNull())
    rows = known.groupBy("anchored_sentence", "prone_status").agg(F.count("*").cast("double").alias("weight"))
    label = F.array_position(F.array(*map(F.lit, KNOWN_STATUSES)), F.col("prone_status")) - 1
    return Pipeline(stages=[
        RegexTokenizer(inputCol="anchored_sentence", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="word_features"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="pairs", outputCol="pair_features"),
        VectorAssembler(inputCols=["word_features", "pair_features"], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.001, weightCol="weight"),
    ]).fit(rows.withColumn("label", label.cast("double")))


def predict_status(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """``sentences`` with the likeliest ``prone_status`` and its ``probability``."""
    scored = model.transform(sentences)
    status = F.element_at(F.array(*map(F.lit, KNOWN_STATUSES)), F.col("prediction").cast("int") + 1)
    return scored.select(*sentences.columns, status.alias("prone_status"),
                         F.array_max(vector_to_array("probability")).alias("probability"))
