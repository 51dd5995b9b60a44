"""Stored scores by publisher, by aspect, and by what social posts share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.urls import url_domain
from tidemark.operators.articles import current_scores, link_target, published_news
from tidemark.schemas import ASPECTS


def by_source(scores: DataFrame) -> DataFrame:
    """Per hour and source domain: rows, scores, their mean, and the source's part in the hour's overall mean.

    The parts of an hour's sources add up to its mean. Scores are reduced to one
    row per hour and source before the hour's total is taken.
    """
    rows = scores.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), url_domain(F.col("article_url")).alias("source")).agg(
        F.count(F.lit(1)).alias("article_count"), F.count("overall_sentiment").alias("scored_count"),
        F.avg("overall_sentiment").alias("avg_sentiment"), F.coalesce(F.sum("overall_sentiment"), F.lit(0.0)).alias("total"))
    scored = F.sum("scored_count").over(Window.partitionBy("hour"))
    return rows.withColumn("contribution", F.try_divide("total", scored)).drop("total")


def by_aspect(scores: DataFrame) -> DataFrame:
    """Per date and aspect: how many rows address it, their mean and their spread. Each date has all aspects."""
    value = lambda a: F.when(F.col(f"sentiment_aspects.{a}.relevant"), F.col(f"sentiment_aspects.{a}.sentiment"))
    each = F.inline(F.array(*(F.struct(F.lit(a).alias("aspect"), value(a).alias("value")) for a in ASPECTS)))
    return scores.select(F.to_date("timestamp").alias("date"), each).groupBy("date", "aspect").agg(
        F.count("value").alias("value_count"), F.avg("value").alias("avg_sentiment"), F.stddev_samp("value").alias("spread"))


def shared_daily(posts: DataFrame, news: DataFrame, scores: DataFrame) -> DataFrame:
    """Per date: the mean sentiment of the articles that posts link to, next to that of the articles published."""
    current = current_scores(scores)
    shares = posts.where(F.col("created_at").isNotNull()).select("id", link_target().alias("url"), F.to_date("created_at").alias("date")).distinct()
    shared = shares.join(current, "url", "left").groupBy("date").agg(
        F.count(F.lit(1)).alias("share_count"), F.count("overall_sentiment").alias("scored_count"), F.avg("overall_sentiment").alias("shared_sentiment"))
    published = published_news(news).join(current, "url").groupBy(F.to_date("published_at").alias("date")).agg(F.avg("overall_sentiment").alias("news_sentiment"))
    return shared.join(published, "date", "left")
