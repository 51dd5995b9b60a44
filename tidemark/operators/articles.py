"""All known articles in one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import NEWS_TIME, news_time
from tidemark.functions.urls import url_domain
from tidemark.operators.scoring import keep_good_scores


def current_scores(scores: DataFrame) -> DataFrame:
    """The latest good score of every URL (ties in time go to the larger score)."""
    latest = F.max(F.struct("timestamp", "overall_sentiment"))["overall_sentiment"]
    return keep_good_scores(scores).groupBy(F.col("article_url").alias("url")).agg(latest.alias("overall_sentiment"))


def published_news(news: DataFrame) -> DataFrame:
    """Every news URL with its earliest valid time of publication, if any, and a title."""
    return news.where(F.col("url").isNotNull()).groupBy("url").agg(F.min(_published()).alias("published_at"), F.min("title").alias("title"))


def _published() -> Column:
    return F.when(F.col("publishedAt").rlike(NEWS_TIME), news_time(F.col("publishedAt")))


def link_target() -> Column:
    """What a post points to: its link card's URL, else the post itself."""
    return F.when(F.col("card_url") != "", F.col("card_url")).otherwise(F.col("url"))


def all_articles(news: DataFrame, posts: DataFrame, blacklist: DataFrame, texts: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per URL of the news, the scraped texts, the scores and the posts' links, with its state.

    The five tables are reduced to a few columns, put under each other and
    aggregated by URL once. A URL with very many rows, such as a placeholder for
    removed articles, is reduced within each task first.
    """
    parts = [
        news.select("url", "title", _published().alias("published_at"), F.lit(True).alias("known")),
        # a post found by several polls counts once
        posts.select(link_target().alias("url"), "id").distinct().select("url", F.lit(1).alias("post"), F.lit(True).alias("known")),
        texts.select("url", F.col("success").eqNullSafe("True").alias("scraped"), F.lit(True).alias("known")),
        keep_good_scores(scores).select(F.col("article_url").alias("url"), F.struct("timestamp", "overall_sentiment").alias("score"), F.lit(True).alias("known")),
        scores.select(F.col("article_url").alias("url"), F.lit(True).alias("known")),
        blacklist.select("url", F.lit(True).alias("blacklisted")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    found = rows.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.min("title").alias("title"), F.min("published_at").alias("published_at"), F.coalesce(F.sum("post"), F.lit(0)).alias("post_count"),
        F.max("score").alias("score"), F.max("scraped").alias("scraped"), F.max("blacklisted").alias("blacklisted"), F.max("known").alias("known"))
    # scraped is true after any success, false after failures alone, and missing without any attempt
    stage = (F.when(F.col("score").isNotNull(), "scored").when(F.col("scraped"), "scraped").when(F.col("scraped").isNotNull(), "failed")
             .when(F.col("blacklisted"), "blacklisted").otherwise("new"))
    return found.where("known").select(
        "url", url_domain(F.col("url")).alias("domain"), "title", "published_at", "post_count", stage.alias("stage"),
        F.col("score.overall_sentiment").alias("overall_sentiment"), F.col("score.timestamp").alias("scored_at"))
