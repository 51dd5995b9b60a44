"""The index and its parts over the whole history, to judge them against prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import hourly, index
from tidemark.operators.articles import current_scores, published_news


def backtest_daily(scores: DataFrame, prices: DataFrame, trends: DataFrame, days: int = 7) -> DataFrame:
    """The index as it stood at the end of every scored UTC date, and the price change over the next day.

    Each hour is dealt to the ``days`` daily slices that hold it, and every
    window and scale of the index is taken within one slice: at most
    ``days * 24`` rows, whatever the length of the history. Nothing after the
    date plays a part, but for ``next_day_change``.
    """
    hours = hourly.hourly_metrics_last_price(scores, prices)
    day = F.to_date("hour")
    scored = hours.select(day.alias("date")).distinct()
    slices = hours.withColumn("date", F.explode(F.sequence(day, F.date_add(day, days - 1)))).join(scored, "date", "left_semi")
    order = index.CHRONOLOGICAL
    rows = index.fear_greed(index.sequence(slices, order, keys=("date",)), trends, order, keys=("date",))
    last = rows.groupBy("date").agg(F.max_by("fear_greed_index", "pos").alias("fear_greed_index"))

    closes = hourly.last_prices(prices, F.to_date("tick_time").alias("date"))
    after = closes.select(F.date_sub("date", 1).alias("date"), F.col("btc_price").alias("after"))
    change = F.when(F.col("btc_price") > 0, 100 * (F.col("after") / F.col("btc_price") - 1))
    return (index.zones(last).join(closes, "date", "left").join(after, "date", "left")
            .select("date", "fear_greed_index", "zone", change.alias("next_day_change")))


def price_moves(prices: DataFrame) -> DataFrame:
    """Relative price change of every clock hour that, like the hour before it, has a price above 0."""
    price = hourly.last_prices(prices, "hour").where(F.col("btc_price") > 0)
    before = price.select((F.col("hour") + F.expr("interval 1 hour")).alias("hour"), F.col("btc_price").alias("before"))
    return price.join(before, "hour").select("hour", (F.col("btc_price") / F.col("before") - 1).alias("move"))


def shock_news(news: DataFrame, scores: DataFrame, prices: DataFrame, moves: int = 20, hours: int = 24) -> DataFrame:
    """The news published in the ``hours`` hours up to each of the largest hourly price moves.

    A move is dealt to the hours before it, and meets the articles of each by
    equality; a move without articles keeps one row.
    """
    largest = price_moves(prices).orderBy(F.abs("move").desc(), "hour").limit(moves)
    slots = largest.select("*", F.explode(F.sequence(F.col("hour") - F.make_dt_interval(F.lit(0), F.lit(hours - 1)), "hour", F.expr("interval 1 hour"))).alias("slot"))
    articles = published_news(news).withColumn("slot", F.date_trunc("hour", "published_at")).where(F.col("slot").isNotNull())
    near = slots.join(articles, "slot").join(current_scores(scores), "url", "left").drop("slot", "move")
    return largest.join(near, "hour", "left").select("hour", (100 * F.col("move")).alias("price_change"), "url", "title", "published_at", "overall_sentiment")


def lead_lag(scores: DataFrame, prices: DataFrame, reach: int = 24) -> DataFrame:
    """Correlation of hourly sentiment with the price move ``lag_hours`` later, for every lag up to ``reach`` either way.

    A positive lag means that sentiment comes first. A move needs prices above
    0 in two neighbouring clock hours. Each scored hour is dealt to the hours
    of all its lags once, and each lag is reduced to one row.
    """
    sentiment = hourly.hourly_sentiment(scores).where(F.col("avg_sentiment").isNotNull()).select(F.col("hour").alias("scored"), "avg_sentiment")
    moves = price_moves(prices)

    lags = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("lag_hours")
    hour = F.col("scored") + F.make_dt_interval(F.lit(0), F.col("lag_hours"))
    pairs = sentiment.select("*", lags).withColumn("hour", hour).join(moves, "hour")
    varies = (F.max("avg_sentiment") > F.min("avg_sentiment")) & (F.max("move") > F.min("move"))
    correlation = F.try_divide(F.covar_pop("avg_sentiment", "move"), F.stddev_pop("avg_sentiment") * F.stddev_pop("move"))
    found = pairs.groupBy("lag_hours").agg(F.count("*").alias("pairs"), F.when(varies, correlation).alias("correlation"))
    every = sentiment.sparkSession.range(1).select(lags)
    return every.join(found, "lag_hours", "left").select("lag_hours", F.coalesce("pairs", F.lit(0)).cast("long").alias("pair_count"), "correlation")
