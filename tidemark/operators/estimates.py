"""Estimates of an article's score, learned from the texts that are already scored."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.texts import distinct_words
from tidemark.operators.articles import current_scores

#: Words are hashed to this many columns, which bounds the model whatever the vocabulary.
COLUMNS = 1 << 18
#: Words whose link with the scores is weaker than about this get no weight.
PENALTY = 0.02


def scored_texts(texts: DataFrame, scores: DataFrame) -> DataFrame:
    """Every successfully scraped text whose URL has a good score, with that score."""
    known = current_scores(scores).where(~F.isnan("overall_sentiment"))
    return texts.where((F.col("success") == "True") & F.col("text").isNotNull()).select("url", "text").join(known, "url").select("text", "overall_sentiment")


def _features(rows: DataFrame) -> DataFrame:
    """Which words a text has; how often, and how long the text is, doesn't matter."""
    hashed = HashingTF(numFeatures=COLUMNS, binary=True, inputCol="words", outputCol="features")
    return hashed.transform(rows.withColumn("words", distinct_words(F.col("text")))).drop("words")


def learn(scored: DataFrame) -> LinearRegressionModel | None:
    """A sparse linear model of the score on the words of a text; None without any texts."""
    if scored.isEmpty():
        return None
    line = LinearRegression(labelCol="overall_sentiment", regParam=PENALTY, elasticNetParam=1.0, maxIter=50)
    return line.fit(_features(scored).select("features", "overall_sentiment"))


def estimate(rows: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """``rows`` with ``estimated_sentiment`` in [-1, 1], from ``text`` alone; 0 without a model."""
    if model is None:
        return rows.withColumn("estimated_sentiment", F.lit(0.0))
    guess = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("prediction")))
    return model.transform(_features(rows)).withColumn("estimated_sentiment", guess).drop("features", "prediction")


def held_out_error(scored: DataFrame, parts: int = 10) -> DataFrame:
    """One row: the mean absolute error on texts kept out of the learning, next to that of always guessing the mean score.

    One text in ``parts`` is kept out, chosen by its content, so that copies of a
    text stay on one side. Errors are NULL where there are no such texts.
    """
    out = F.pmod(F.xxhash64("text"), F.lit(parts)) == 0
    kept = scored.where(~out)
    learned, mean = kept.agg(F.count(F.lit(1)), F.coalesce(F.avg("overall_sentiment"), F.lit(0.0))).first()
    off = lambda guess: F.avg(F.abs(guess - F.col("overall_sentiment")))
    return estimate(scored.where(out), learn(kept)).agg(
        F.lit(learned).cast("long").alias("learned_texts"), F.count(F.lit(1)).alias("held_out_texts"),
        off(F.col("estimated_sentiment")).alias("mean_error"), off(F.lit(mean)).alias("mean_error_of_guess"))
