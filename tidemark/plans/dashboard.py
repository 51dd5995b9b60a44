"""Dashboard jobs: the hourly sentiment-versus-price table and the index.

``as_of`` is the reporting instant; the slice is the ``days`` days before it
with no upper bound.  Every job reads only the columns it needs, and filters
on the score time reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import hourly, index
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans.common import built, load, open_store
from tidemark.sources.tables import TableStore

INDEX_COLUMNS = ["hour", "btc_price", "avg_sentiment", "trend", "fear_greed_index"]

# DuckDB form of the hourly rollup, used as an independent check.
HOURLY_SENTIMENT_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour,
       avg(overall_sentiment) AS avg_sentiment,
       avg(CASE WHEN sentiment_aspects.price.relevant AND sentiment_aspects.price.sentiment IS NOT NULL
                THEN sentiment_aspects.price.sentiment END) AS price_sentiment,
       count(*) AS article_count
FROM article_sentiments GROUP BY 1
"""

VALID_TICKS_CTE_SQL = """
ticks AS (
  SELECT date_trunc('hour', strptime(replace("timestamp", 'T', ' '),
                      ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) AS hour,
         strptime(replace("timestamp", 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS t,
         TRY_CAST(trim(price) AS DOUBLE) AS btc_price
  FROM prices_raw
  WHERE regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
    AND regexp_full_match(trim(price), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
)"""

HOURLY_METRICS_SQL = f"""
WITH h AS ({HOURLY_SENTIMENT_SQL}), {VALID_TICKS_CTE_SQL}
SELECT h.hour, h.avg_sentiment, h.price_sentiment, h.article_count, ticks.btc_price
FROM h LEFT JOIN ticks ON h.hour = ticks.hour
"""

HOURLY_METRICS_LAST_PRICE_SQL = f"""
WITH h AS ({HOURLY_SENTIMENT_SQL}), {VALID_TICKS_CTE_SQL},
last AS (SELECT hour, arg_max(btc_price, (t, btc_price)) AS btc_price FROM ticks GROUP BY hour)
SELECT h.hour, h.avg_sentiment, h.price_sentiment, h.article_count, last.btc_price
FROM h LEFT JOIN last ON h.hour = last.hour
"""

RECENT_HOURLY_SQL = f"""
SELECT * FROM ({HOURLY_METRICS_SQL}) m
WHERE hour >= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 7 DAY
ORDER BY hour DESC, btc_price ASC NULLS LAST
"""

_RECENT_HOURS_SQL = f"""
SELECT DISTINCT hour FROM ({HOURLY_METRICS_SQL})
WHERE hour >= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 7 DAY
"""

_POINTS_SQL = "SELECT datetime, max(bitcoin) AS bitcoin FROM trends_data GROUP BY datetime"

TRENDS_ASOF_SQL = f"""
WITH h AS ({_RECENT_HOURS_SQL}), p AS ({_POINTS_SQL})
SELECT h.hour, p.bitcoin AS trend
FROM h ASOF LEFT JOIN p ON CAST(timezone('UTC', h.hour) AS TIMESTAMP) <= p.datetime
"""

TRENDS_ASOF_CHRONOLOGICAL_SQL = f"""
WITH h AS ({_RECENT_HOURS_SQL}), p AS ({_POINTS_SQL})
SELECT h.hour, p.bitcoin AS trend
FROM h ASOF LEFT JOIN p ON CAST(timezone('UTC', h.hour) AS TIMESTAMP) >= p.datetime
"""

PRICE_INTEREST_SERIES_SQL = f"""
WITH pr AS (SELECT CAST(timezone('UTC', hour) AS TIMESTAMP) AS ts, btc_price
            FROM ({HOURLY_METRICS_LAST_PRICE_SQL})
            WHERE hour >= TIMESTAMPTZ '{DEFAULT_AS_OF}+00' - INTERVAL 7 DAY),
p AS ({_POINTS_SQL})
SELECT coalesce(pr.ts, p.datetime) AS ts, pr.btc_price, p.bitcoin AS trend
FROM pr FULL OUTER JOIN p ON pr.ts = p.datetime
"""

SENTIMENT_PRICE_TREND_SQL = f"""
WITH pts AS (SELECT hour, avg_sentiment, btc_price FROM ({RECENT_HOURLY_SQL})
             WHERE avg_sentiment IS NOT NULL AND btc_price IS NOT NULL),
line AS (SELECT CASE WHEN count(*) >= 2 AND max(avg_sentiment) > min(avg_sentiment)
                     THEN regr_slope(btc_price, avg_sentiment) END AS slope,
                CASE WHEN count(*) >= 2 AND max(avg_sentiment) > min(avg_sentiment)
                     THEN regr_intercept(btc_price, avg_sentiment) END AS intercept FROM pts)
SELECT hour, avg_sentiment, btc_price, slope, intercept, intercept + slope * avg_sentiment AS fitted
FROM pts, line
"""



def _index_sql(order: str, trend_sql: str) -> str:
    """DuckDB form of the index columns over the recent slice in ``order``."""
    return f"""
WITH s AS (SELECT *, row_number() OVER (ORDER BY {order}, btc_price ASC NULLS LAST) - 1 AS pos
           FROM ({RECENT_HOURLY_SQL})),
v AS (SELECT *, stddev_samp(btc_price) OVER (ORDER BY pos ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS volatility,
             last_value(btc_price IGNORE NULLS) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               AS carried
      FROM s),
m AS (SELECT *, (carried / nullif(lag(carried, 6) OVER (ORDER BY pos), 0) - 1) * 100 AS momentum FROM v),
x AS (SELECT *, max(volatility) OVER () AS top, min(momentum) OVER () AS lo, max(momentum) OVER () AS hi FROM m),
sc AS (SELECT x.*,
              CASE WHEN volatility IS NOT NULL AND top <> 0 THEN 100 - 100 * volatility / top END AS volatility_score,
              CASE WHEN hi <> lo THEN 100 * (momentum - lo) / (hi - lo) END AS momentum_score,
              (avg_sentiment + 1) * 50 AS sentiment_score,
              t.trend
       FROM x LEFT JOIN ({trend_sql}) t ON x.hour = t.hour)
SELECT *, greatest(0.0, least(100.0, 0.25 * coalesce(volatility_score, 50) + 0.25 * coalesce(momentum_score, 50)
                                     + 0.35 * coalesce(sentiment_score, 50) + 0.15 * coalesce(trend, 50)))
          AS fear_greed_index
FROM sc
"""


_NEWEST_FIRST_INDEX_SQL = _index_sql("hour DESC", TRENDS_ASOF_SQL)
_CHRONOLOGICAL_INDEX_SQL = _index_sql("hour ASC", TRENDS_ASOF_CHRONOLOGICAL_SQL)

ROLLING_VOLATILITY_SQL = f"SELECT hour, btc_price, volatility FROM ({_NEWEST_FIRST_INDEX_SQL})"
VOLATILITY_SCORE_SQL = f"SELECT hour, btc_price, volatility_score FROM ({_NEWEST_FIRST_INDEX_SQL})"
PRICE_MOMENTUM_SQL = f"SELECT hour, btc_price, momentum FROM ({_NEWEST_FIRST_INDEX_SQL})"
MOMENTUM_SCORE_SQL = f"SELECT hour, btc_price, momentum_score FROM ({_NEWEST_FIRST_INDEX_SQL})"
SENTIMENT_SCORE_SQL = f"SELECT hour, btc_price, sentiment_score FROM ({_NEWEST_FIRST_INDEX_SQL})"
FEAR_GREED_INDEX_SQL = (f"SELECT hour, btc_price, avg_sentiment, trend, fear_greed_index "
                        f"FROM ({_NEWEST_FIRST_INDEX_SQL})")
FEAR_GREED_INDEX_CHRONOLOGICAL_SQL = (f"SELECT hour, btc_price, avg_sentiment, trend, fear_greed_index "
                                      f"FROM ({_CHRONOLOGICAL_INDEX_SQL})")
FEAR_GREED_ZONES_SQL = f"""
SELECT hour, btc_price, fear_greed_index,
       CASE WHEN fear_greed_index <= 25 THEN 'extreme fear' WHEN fear_greed_index >= 75 THEN 'extreme greed' END AS zone
FROM ({_NEWEST_FIRST_INDEX_SQL})
"""

TRENDS_SERIES_SQL = "SELECT datetime, bitcoin FROM trends_data ORDER BY datetime DESC"


def _scores(spark, folder):
    return load(spark, folder, "article_sentiments")


def _prices(spark, folder):
    return load(spark, folder, "prices_raw")


def _trends(spark, folder):
    refreshed = built(spark, folder, "trends")
    return load(spark, folder, "trends_data") if refreshed is None else refreshed


def hourly_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Scores rolled up by the UTC hour in which they were scored."""
    return hourly.hourly_sentiment(_scores(spark, folder))


def rebuild_hourly_metrics(store: TableStore) -> DataFrame:
    """Replace the stored ``hourly_metrics`` table as a whole from the stored
    scores and price ticks, and return it."""
    table = hourly.hourly_metrics(store.read("article_sentiments"), store.read("prices_raw"))
    return store.replace("hourly_metrics", table.orderBy("hour", F.col("btc_price").asc_nulls_last()))


def hourly_metrics_rebuild(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Every scored hour joined to every valid price tick of that hour, written
    as the new ``hourly_metrics`` table."""
    return rebuild_hourly_metrics(open_store(spark, folder, store, "hourly"))


def hourly_metrics_last_price(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scored hour with the price of its latest valid tick."""
    return hourly.hourly_metrics_last_price(_scores(spark, folder), _prices(spark, folder))


def recent_hourly(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """The last ``days`` days of the hourly table, newest hour first.

    A store whose ``hourly_metrics`` has been rebuilt gives its rows;
    otherwise they are derived from the scores and prices.
    """
    table = built(spark, folder, "hourly_metrics")
    if table is not None:
        return hourly.newest_first(hourly.since(table, as_of, days))
    return hourly.recent_hourly(_scores(spark, folder), _prices(spark, folder), as_of, days)


def _sequence(spark, folder, as_of, order):
    return index.sequence(recent_hourly(spark, folder, as_of), order)


def rolling_volatility(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six-row price volatility of the recent slice in newest-first order."""
    return (index.rolling_volatility(_sequence(spark, folder, as_of, index.NEWEST_FIRST))
            .orderBy("pos").select("hour", "btc_price", "volatility"))


def volatility_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Volatility scaled to a 0-100 calm score against the slice's largest."""
    seq = _sequence(spark, folder, as_of, index.NEWEST_FIRST)
    return (index.volatility_score(index.rolling_volatility(seq))
            .orderBy("pos").select("hour", "btc_price", "volatility_score"))


def price_momentum(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent price change against the row six places earlier, newest first."""
    return (index.price_momentum(_sequence(spark, folder, as_of, index.NEWEST_FIRST))
            .orderBy("pos").select("hour", "btc_price", "momentum"))


def momentum_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Momentum min-max scaled to 0-100 over the slice."""
    seq = _sequence(spark, folder, as_of, index.NEWEST_FIRST)
    return (index.momentum_score(index.price_momentum(seq))
            .orderBy("pos").select("hour", "btc_price", "momentum_score"))


def sentiment_score(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean sentiment mapped onto 0-100."""
    return index.sentiment_score(recent_hourly(spark, folder, as_of)).select("hour", "btc_price", "sentiment_score")


def trends_series(spark: SparkSession, folder: str) -> DataFrame:
    """All stored search-interest points, newest first."""
    return index.trends_newest_first(_trends(spark, folder))


def _trend_asof(spark, folder, as_of, order):
    hours = recent_hourly(spark, folder, as_of).select("hour")
    return index.trend_asof(hours, _trends(spark, folder), order)


def trends_asof(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each recent scored hour with the interest point at or after it."""
    return _trend_asof(spark, folder, as_of, index.NEWEST_FIRST)


def trends_asof_chronological(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each recent scored hour with the latest interest point at or before it."""
    return _trend_asof(spark, folder, as_of, index.CHRONOLOGICAL)


def _index(spark, folder, as_of, order):
    seq = _sequence(spark, folder, as_of, order)
    return index.fear_greed(seq, _trends(spark, folder), order)


def fear_greed_index(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fear-and-greed index per recent hourly row, in the dashboard's
    newest-first order (its windows look at later hours)."""
    return _index(spark, folder, as_of, index.NEWEST_FIRST).orderBy("pos").select(*INDEX_COLUMNS)


def fear_greed_index_chronological(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The index computed in time order: each row looks only at earlier hours."""
    return _index(spark, folder, as_of, index.CHRONOLOGICAL).orderBy("pos").select(*INDEX_COLUMNS)


def fear_greed_zones(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The index with its extreme-fear / extreme-greed band."""
    return (index.zones(_index(spark, folder, as_of, index.NEWEST_FIRST))
            .orderBy("pos").select("hour", "btc_price", "fear_greed_index", "zone"))


def sentiment_price_trend(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Least-squares line of price on hourly sentiment with fitted prices."""
    return (index.price_trend_line(recent_hourly(spark, folder, as_of))
            .select("hour", "avg_sentiment", "btc_price", "slope", "intercept", "fitted"))


def price_interest_series(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hourly price and search interest on one time axis."""
    return index.price_interest_series(_scores(spark, folder), _prices(spark, folder),
                                       _trends(spark, folder), as_of)
