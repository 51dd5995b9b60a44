"""Hourly sentiment against price.

Scores are rolled up by the hour in which they were *scored*; price ticks are
validated and attached to their hour.  The rollup is a plain group-by with
map-side partial aggregation, so a hot hour costs one partial row per task
before the shuffle; both sides of the price join are already reduced to hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import tick_price, tick_time

HOURLY_COLUMNS = ["hour", "avg_sentiment", "price_sentiment", "article_count", "btc_price"]


def as_timestamp(value) -> Column:
    """A literal instant ('yyyy-MM-dd HH:mm:ss' in the session zone, UTC) or a Column."""
    return value if isinstance(value, Column) else F.to_timestamp(F.lit(str(value)))


def hourly_sentiment(scores: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per UTC hour of ``time_col``: mean overall score, mean price-aspect score
    over rows whose price aspect is relevant, and the count of all rows
    (failed and repeated rows included)."""
    price = F.col("sentiment_aspects.price")
    price_score = F.when(price["relevant"] & price["sentiment"].isNotNull(), price["sentiment"])
    return (scores
            .groupBy(F.date_trunc("hour", F.col(time_col)).alias("hour"))
            .agg(F.avg("overall_sentiment").alias("avg_sentiment"),
                 F.avg(price_score).alias("price_sentiment"),
                 F.count(F.lit(1)).alias("article_count")))


def valid_ticks(prices: DataFrame) -> DataFrame:
    """Price ticks whose time is strict ISO and whose price is a plain decimal:
    (tick_time, hour, btc_price)."""
    ts = tick_time(F.col("timestamp"))
    price = tick_price(F.col("price"))
    return (prices
            .select(ts.alias("tick_time"), price.alias("btc_price"))
            .where(F.col("tick_time").isNotNull() & F.col("btc_price").isNotNull())
            .withColumn("hour", F.date_trunc("hour", "tick_time")))


def hourly_metrics(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Every scored hour joined to every valid tick of that hour.

    Two ticks in an hour give two rows, an hour without a tick one row with a
    NULL price; hours with ticks but no scores give none.
    """
    hours = hourly_sentiment(scores)
    ticks = valid_ticks(prices).select("hour", "btc_price")
    return hours.join(ticks, "hour", "left").select(*HOURLY_COLUMNS)


def last_prices(prices: DataFrame, *by) -> DataFrame:
    """The price of the latest valid tick for each value of ``by`` (ties in time go to the larger price)."""
    return valid_ticks(prices).groupBy(*by).agg(F.max_by("btc_price", F.struct("tick_time", "btc_price")).alias("btc_price"))


def hourly_metrics_last_price(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per scored hour with the price of the hour's latest valid tick
    (ties in time go to the larger price); NULL without a tick."""
    hours, last = hourly_sentiment(scores), last_prices(prices, "hour")
    return hours.join(last, "hour", "left").select(*HOURLY_COLUMNS)


def since(df: DataFrame, as_of, days: int = 7, col: str = "hour") -> DataFrame:
    """Rows with ``col`` at or after ``as_of - days``; there is no upper bound."""
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(days))
    return df.where(F.col(col) >= cutoff)


def recent_scores(scores: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Scores that can fall in hours at or after ``as_of - days``.

    A filter on the raw time column that Parquet can push down: an hour at or
    after the cutoff needs a timestamp at or after the cutoff truncated to
    the hour.  The exact hour filter is applied after the rollup.
    """
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(days))
    return scores.where(F.col("timestamp") >= F.date_trunc("hour", cutoff))


def recent_ticks(prices: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Price rows that can be valid ticks of hours at or after ``as_of - days``.

    Valid tick times are fixed-width ISO strings, whose text order is time
    order, so this is a plain string comparison that Parquet can push down.
    """
    cutoff = F.date_format(F.date_trunc("hour", as_timestamp(as_of) - F.make_dt_interval(F.lit(days))),
                           "yyyy-MM-dd'T'HH")
    return prices.where(F.col("timestamp") >= cutoff)


def recent_hourly(scores: DataFrame, prices: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The last ``days`` days of :func:`hourly_metrics`, newest hour first."""
    table = hourly_metrics(recent_scores(scores, as_of, days), recent_ticks(prices, as_of, days))
    return newest_first(since(table, as_of, days))


def newest_first(table: DataFrame) -> DataFrame:
    """Hourly rows, newest hour first, then by price."""
    return table.orderBy(F.col("hour").desc(), F.col("btc_price").asc_nulls_last())
