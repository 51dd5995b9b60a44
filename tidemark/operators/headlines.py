"""Words that the headlines of a day use more than those of the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.texts import distinct_words
from tidemark.operators.articles import published_news


def rising_words(news: DataFrame, days: int = 7, k: int = 20) -> DataFrame:
    """Per date, the ``k`` words whose share of articles grew most against the ``days`` dates before.

    An article is a URL, dated by its earliest time of publication, and has the
    words of all its titles. Both shares divide by all articles of their dates,
    also those without a title. A date with no articles in the days before it
    has nothing to compare with and gives no rows. Ties go to the smaller word.
    """
    dated = published_news(news).where(F.col("published_at").isNotNull()).select("url", F.to_date("published_at").alias("date"))
    # a URL that many rows share is reduced to its different titles, then words, before the join
    titles = news.where(F.col("url").isNotNull() & F.col("title").isNotNull()).select("url", "title").distinct()
    words = titles.select("url", F.explode(distinct_words(F.col("title"))).alias("word")).distinct()
    counts = words.join(dated, "url").groupBy("date", "word").agg(F.count(F.lit(1)).alias("article_count"))

    totals = dated.groupBy("date").agg(F.count(F.lit(1)).alias("articles"))
    # each date's total is dealt to the dates that look back on it
    before = totals.select(F.explode(F.sequence(F.date_add("date", 1), F.date_add("date", days))).alias("date"), "articles") \
        .groupBy("date").agg(F.sum("articles").alias("articles_before"))
    # one row per date for each word, so that a window stays as small as the calendar
    earlier = Window.partitionBy("word").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    found = counts.withColumn("count_before", F.coalesce(F.sum("article_count").over(earlier), F.lit(0))) \
        .join(totals, "date").join(before, "date")
    # within a date, both shares have fixed divisors, so this whole number orders words as the exact difference does
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    growth = whole("article_count") * whole("articles_before") - whole("count_before") * whole("articles")
    order = Window.partitionBy("date").orderBy(F.desc("growth"), "word")
    return (found.withColumn("growth", growth).withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .select("date", "word", "article_count", (F.col("article_count") / F.col("articles")).alias("share"),
                    (F.col("count_before") / F.col("articles_before")).alias("week_share")))
