"""Jobs over the whole history of scores and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import history
from tidemark.plans.common import load

INDEX_BACKTEST_DAILY_SQL = """
WITH good AS (
  SELECT strptime(replace("timestamp", 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS t, TRY_CAST(trim(price) AS DOUBLE) AS p
  FROM prices_raw
  WHERE regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
    AND regexp_full_match(trim(price), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')),
hours AS (SELECT timezone('UTC', date_trunc('hour', "timestamp")) AS hour, avg(overall_sentiment) AS s FROM article_sentiments GROUP BY 1),
rows AS (SELECT hours.*, (SELECT arg_max(p, (t, p)) FROM good WHERE date_trunc('hour', t) = hour) AS p FROM hours),
dates AS (SELECT DISTINCT CAST(hour AS DATE) AS date FROM hours),
slice AS (SELECT date, hour, s, p FROM dates JOIN rows ON hour >= date - INTERVAL 6 DAY AND hour < date + INTERVAL 1 DAY),
v AS (SELECT *, stddev_samp(p) OVER (PARTITION BY date ORDER BY hour ROWS 5 PRECEDING) AS vol,
             last_value(p IGNORE NULLS) OVER (PARTITION BY date ORDER BY hour ROWS UNBOUNDED PRECEDING) AS carried FROM slice),
m AS (SELECT *, (carried / nullif(lag(carried, 6) OVER (PARTITION BY date ORDER BY hour), 0) - 1) * 100 AS mom FROM v),
x AS (SELECT *, max(vol) OVER w AS top, min(mom) OVER w AS lo, max(mom) OVER w AS hi FROM m WINDOW w AS (PARTITION BY date)),
last AS (SELECT * FROM x QUALIFY row_number() OVER (PARTITION BY date ORDER BY hour DESC) = 1),
points AS (SELECT datetime, max(bitcoin) AS b FROM trends_data GROUP BY 1),
i AS (SELECT date, greatest(0, least(100, 0.25 * coalesce(CASE WHEN top <> 0 THEN 100 - 100 * vol / top END, 50)
                 + 0.25 * coalesce(CASE WHEN hi <> lo THEN 100 * (mom - lo) / (hi - lo) END, 50)
                 + 0.35 * coalesce((s + 1) * 50, 50) + 0.15 * coalesce(b, 50))) AS v
      FROM last ASOF LEFT JOIN points ON hour >= datetime),
c AS (SELECT *, (SELECT arg_max(p, (t, p)) FROM good WHERE CAST(t AS DATE) = date) AS a,
                (SELECT arg_max(p, (t, p)) FROM good WHERE CAST(t AS DATE) = date + 1) AS b FROM i)
SELECT date, v, CASE WHEN v <= 25 THEN 'extreme fear' WHEN v >= 75 THEN 'extreme greed' END, CASE WHEN a > 0 THEN 100 * (b / a - 1) END FROM c
"""

SENTIMENT_PRICE_LEAD_LAG_SQL = """
WITH p AS (
  SELECT date_trunc('hour', t) AS h, arg_max(p, (t, p)) AS p
  FROM (SELECT strptime(replace("timestamp", 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS t, TRY_CAST(trim(price) AS DOUBLE) AS p
        FROM prices_raw
        WHERE regexp_full_match("timestamp", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
          AND regexp_full_match(trim(price), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)'))
  GROUP BY 1 HAVING arg_max(p, (t, p)) > 0),
r AS (SELECT a.h, a.p / b.p - 1 AS r FROM p a JOIN p b ON b.h = a.h - INTERVAL 1 HOUR),
s AS (SELECT timezone('UTC', date_trunc('hour', "timestamp")) AS h, avg(overall_sentiment) AS s
      FROM article_sentiments GROUP BY 1 HAVING avg(overall_sentiment) IS NOT NULL)
SELECT CAST(k AS INTEGER), count(r), CASE WHEN count(r) > 1 AND max(s) FILTER (r IS NOT NULL) > min(s) FILTER (r IS NOT NULL) AND max(r) > min(r) THEN corr(s, r) END
FROM (SELECT k, s.h + to_hours(k) AS moved, s FROM range(-24, 25) l(k) LEFT JOIN s ON true) LEFT JOIN r ON r.h = moved
GROUP BY k
"""


def index_backtest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """For every scored date, the fear-and-greed index without later knowledge, and the price change that followed."""
    return history.backtest_daily(load(spark, folder, "article_sentiments"), load(spark, folder, "prices_raw"), load(spark, folder, "trends_data"))


def sentiment_price_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How hourly sentiment goes with price moves up to a day before and after it."""
    return history.lead_lag(load(spark, folder, "article_sentiments"), load(spark, folder, "prices_raw"))
