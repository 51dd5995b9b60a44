"""The dashboard's fear-and-greed index and the series around it.

All of these work on the recent hourly slice (at most ``days * 24`` hours,
times the ticks per hour), which is bounded by time and not by the size of
the score table, so a window over the whole slice is cheap.  Two row orders
are offered:

* ``newest_first`` (default, as the dashboard computes it): positions count
  from the newest hour, so the six-row windows look at *later* hours and a
  steep rise gives a negative momentum;
* ``chronological``: positions count forward in time.

Search interest is attached by an as-of lookup: at or after the hour in the
default order, at or before it in the chronological one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.hourly import hourly_metrics_last_price, recent_scores, recent_ticks, since

NEWEST_FIRST = "newest_first"
CHRONOLOGICAL = "chronological"

# Index weights and the value a missing part counts as.
WEIGHTS = {"volatility": 0.25, "momentum": 0.25, "sentiment": 0.35, "trend": 0.15}
NEUTRAL = 50.0
WINDOW_ROWS = 6


def _order(order: str) -> list[Column]:
    if order == NEWEST_FIRST:
        return [F.col("hour").desc(), F.col("btc_price").asc_nulls_last()]
    if order == CHRONOLOGICAL:
        return [F.col("hour").asc(), F.col("btc_price").asc_nulls_last()]
    raise ValueError(f"unknown order {order!r}")


def sequence(hourly: DataFrame, order: str = NEWEST_FIRST, keys: tuple[str, ...] = ()) -> DataFrame:
    """Number the rows of the hourly slice: ``pos`` 0 is the first row in ``order``.

    ``keys`` (for example an asset or topic column) make each key its own
    series; every window below is then partitioned by them.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return hourly.withColumn("pos", F.row_number().over(w) - 1)


def _whole(keys: tuple[str, ...] = ()) -> Window:
    return Window.partitionBy(*keys)


def _by_pos(keys: tuple[str, ...] = ()) -> Window:
    return Window.partitionBy(*keys).orderBy("pos")


def rolling_volatility(seq: DataFrame, rows: int = WINDOW_ROWS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sample standard deviation of the non-NULL prices over the row and the
    ``rows - 1`` rows before it in sequence order; NULL with fewer than two."""
    w = _by_pos(keys).rowsBetween(-(rows - 1), 0)
    return seq.withColumn("volatility", F.stddev_samp("btc_price").over(w))


def volatility_score(vol: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``100 - 100 * v / max(v)`` with the maximum over the whole slice."""
    top = F.max("volatility").over(_whole(keys))
    return vol.withColumn(
        "volatility_score",
        F.when(F.col("volatility").isNotNull() & (top != 0), 100 - 100 * F.col("volatility") / top))


def price_momentum(seq: DataFrame, rows: int = WINDOW_ROWS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Percent change of the carried price against the row ``rows`` positions
    earlier in sequence order; prices are carried over NULLs from earlier
    positions first."""
    carried = F.last("btc_price", ignorenulls=True).over(
        _by_pos(keys).rowsBetween(Window.unboundedPreceding, 0))
    with_carry = seq.withColumn("_carried", carried)
    earlier = F.lag("_carried", rows).over(_by_pos(keys))
    return (with_carry
            .withColumn("momentum", (F.try_divide(F.col("_carried"), earlier) - 1) * 100)
            .drop("_carried"))


def momentum_score(mom: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Min-max scaling of momentum to 0-100 over the whole slice; NULL if constant."""
    lo = F.min("momentum").over(_whole(keys))
    hi = F.max("momentum").over(_whole(keys))
    return mom.withColumn(
        "momentum_score",
        F.when(hi != lo, 100 * (F.col("momentum") - lo) / (hi - lo)))


def sentiment_score(df: DataFrame) -> DataFrame:
    """Mean article sentiment mapped from -1..1 onto 0-100 (not clamped)."""
    return df.withColumn("sentiment_score", (F.col("avg_sentiment") + 1) * 50)


def reduce_trends(trends: DataFrame) -> DataFrame:
    """One point per datetime: the largest non-NULL value, NULL only if all are."""
    return trends.groupBy("datetime").agg(F.max("bitcoin").alias("bitcoin"))


def trend_asof(hours: DataFrame, trends: DataFrame, order: str = NEWEST_FIRST) -> DataFrame:
    """Attach to each distinct ``hour`` the reduced search-interest point at or
    after it (``newest_first``) or at or before it (``chronological``).

    An exact match counts, there is no distance limit, and a matched NULL
    value stays NULL.  Times compare as UTC wall-clock.

    Hours meet the points of their own day in one time-ordered window per day,
    so no pairs are formed and history of any length spreads over tasks.  An
    hour beyond its day's points takes the nearest point of another day, from a
    list of one point for each calendar day.
    """
    if order not in (NEWEST_FIRST, CHRONOLOGICAL):
        raise ValueError(f"unknown order {order!r}")
    later = order == NEWEST_FIRST
    points = reduce_trends(trends).select(F.col("datetime").alias("t"), F.to_date("datetime").alias("day"), F.struct("bitcoin").alias("point"))
    edge = F.min_by if later else F.max_by
    edges = (points.groupBy("day").agg(edge("point", "t").alias("point"))
             .agg(F.array_sort(F.collect_list(F.struct("day", "point"))).alias("edges")))

    keys = hours.select("hour").distinct()
    stream = (keys.select(F.col("hour").cast("timestamp_ntz").alias("t"), "hour", F.lit(None).cast("struct<bitcoin:double>").alias("point"))
              .withColumn("day", F.to_date("t")).unionByName(points.withColumn("hour", F.lit(None).cast("timestamp"))))
    # walk towards the hour and keep the last point seen, its own included
    w = (Window.partitionBy("day").orderBy(F.desc("t") if later else F.asc("t"), F.desc(F.col("point").isNotNull().cast("int")))
         .rowsBetween(Window.unboundedPreceding, 0))
    nearest = (stream.withColumn("near", F.last("point", ignorenulls=True).over(w)).where(F.col("hour").isNotNull())
               .withColumn("edges", edges.scalar()))
    beyond = (F.array_min(F.filter("edges", lambda e: e["day"] > F.col("day"))) if later
              else F.array_max(F.filter("edges", lambda e: e["day"] < F.col("day"))))
    return nearest.select("hour", F.coalesce("near", beyond["point"])["bitcoin"].alias("trend"))


def _part(c: Column) -> Column:
    return F.coalesce(F.nanvl(c, F.lit(NEUTRAL)), F.lit(NEUTRAL))


def fear_greed(seq: DataFrame, trends: DataFrame, order: str = NEWEST_FIRST,
               rows: int = WINDOW_ROWS, keys: tuple[str, ...] = ()) -> DataFrame:
    """The index per row of a numbered slice: 0.25 V + 0.25 M + 0.35 S + 0.15 T,
    each missing part counted as 50, clipped to 0-100.  ``keys`` as in
    :func:`sequence`; the search-interest series is shared by all keys."""
    scored = sentiment_score(momentum_score(price_momentum(
        volatility_score(rolling_volatility(seq, rows, keys), keys), rows, keys), keys))
    trend = trend_asof(seq.select("hour"), trends, order)
    index = (WEIGHTS["volatility"] * _part(F.col("volatility_score"))
             + WEIGHTS["momentum"] * _part(F.col("momentum_score"))
             + WEIGHTS["sentiment"] * _part(F.col("sentiment_score"))
             + WEIGHTS["trend"] * _part(F.col("trend")))
    return (scored.join(trend, "hour", "left")
            .withColumn("fear_greed_index", F.least(F.lit(100.0), F.greatest(F.lit(0.0), index))))


def zones(index: DataFrame) -> DataFrame:
    """Extreme-fear (index at most 25) and extreme-greed (at least 75) bands."""
    v = F.col("fear_greed_index")
    return index.withColumn(
        "zone", F.when(v <= 25, F.lit("extreme fear")).when(v >= 75, F.lit("extreme greed")))


def price_trend_line(recent: DataFrame) -> DataFrame:
    """Least-squares line of price on sentiment over rows having both, with each
    row's fitted price.  NULL line with fewer than two points or constant x."""
    pts = recent.where(F.col("avg_sentiment").isNotNull() & F.col("btc_price").isNotNull())
    x, y = F.col("avg_sentiment"), F.col("btc_price")
    defined = (F.count("*") >= 2) & (F.max(x) > F.min(x))
    line = pts.agg(F.struct(F.when(defined, F.regr_slope(y, x)).alias("slope"), F.when(defined, F.regr_intercept(y, x)).alias("intercept")).alias("line"))
    return (pts.withColumn("line", line.scalar())
            .select(*pts.columns, "line.slope", "line.intercept", (F.col("line.intercept") + F.col("line.slope") * x).alias("fitted")))


def price_interest_series(scores: DataFrame, prices: DataFrame, trends: DataFrame,
                          as_of, days: int = 7) -> DataFrame:
    """Hourly prices of the recent slice and every search-interest point on one
    wall-clock time axis; a time in only one series still appears."""
    recent = hourly_metrics_last_price(recent_scores(scores, as_of, days), recent_ticks(prices, as_of, days))
    price_pts = since(recent, as_of, days) \
        .select(F.col("hour").cast("timestamp_ntz").alias("ts"), "btc_price")
    interest = reduce_trends(trends).select(F.col("datetime").alias("ts"), F.col("bitcoin").alias("trend"))
    return price_pts.join(interest, "ts", "full").select("ts", "btc_price", "trend")


def trends_newest_first(trends: DataFrame) -> DataFrame:
    """Every stored interest point, newest first, without a date filter."""
    return trends.select("datetime", "bitcoin").orderBy(F.col("datetime").desc())
