"""The index and its parts over the whole history. All scores and prices are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, duck, spark_rows
from tidemark.operators import history
from tidemark.plans import history as jobs
from tidemark.plans.common import load

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.index_backtest_daily, jobs.INDEX_BACKTEST_DAILY_SQL),
                                     (jobs.sentiment_price_lead_lag, jobs.SENTIMENT_PRICE_LEAD_LAG_SQL)], ids=["backtest", "lead_lag"])
def test_matches_duckdb(spark, sf001, folder_name, job, sql):
    folder = f"{sf001.rsplit('/', 1)[0]}/{folder_name}"
    assert bag(spark_rows(job(spark, folder))) == bag(duck(folder, sql))


def test_later_data_changes_only_the_next_day_change(spark, sf001):
    scores, prices, trends = (load(spark, sf001, t) for t in ("article_sentiments", "prices_raw", "trends_data"))
    whole = {r.date: r for r in history.backtest_daily(scores, prices, trends).collect()}
    end = dt.date(2024, 2, 10)
    cut = history.backtest_daily(scores.where(F.col("timestamp") < F.lit(end)), prices.where(F.col("timestamp") < str(end)),
                                 trends.where(F.col("datetime") < F.lit(end))).collect()
    assert len(cut) > 20 and max(r.date for r in cut) < end
    assert all((r.fear_greed_index, r.zone) == (whole[r.date].fear_greed_index, whole[r.date].zone) for r in cut)


def series(spark, mood, price):
    at = lambda h: START + dt.timedelta(hours=h)
    scores = spark.createDataFrame([(at(h), float(s)) for h, s in enumerate(mood)], "timestamp timestamp, overall_sentiment double").withColumn(
        "sentiment_aspects", F.expr("named_struct('price', named_struct('sentiment', 0D, 'relevant', false))"))
    return scores, spark.createDataFrame([(f"{p:.6f}", at(h).isoformat()) for h, p in enumerate(price)], "price string, timestamp string")


def test_a_planted_lag_is_found(spark):
    mood = [math.sin(h * h) / 2 for h in range(400)]
    price = [1000.0]
    for h in range(1, 400):
        price.append(price[-1] * (1 + 0.01 * (mood[h - 3] if h >= 3 else 0)))
    scores, prices = series(spark, mood, price)
    rows = {r.lag_hours: r for r in history.lead_lag(scores, prices).collect()}
    assert sorted(rows) == list(range(-24, 25))
    assert max(rows, key=lambda k: rows[k].correlation) == 3 and rows[3].correlation > 0.99
    assert rows[3].pair_count == 397 and rows[-24].pair_count == 375
    # neither another currency nor a brighter scorer changes it
    other = history.lead_lag(scores.withColumn("overall_sentiment", F.col("overall_sentiment") + 0.25), prices.withColumn("price", (F.col("price").cast("double") * 7).cast("string")))
    assert all(r.correlation == pytest.approx(rows[r.lag_hours].correlation, abs=1e-6) for r in other.collect())


def test_constant_or_missing_series_have_no_correlation(spark):
    scores, prices = series(spark, [0.5] * 30, range(1, 31))
    assert {r.correlation for r in history.lead_lag(scores, prices).collect()} == {None}
    assert {r.pair_count for r in history.lead_lag(scores.limit(0), prices).collect()} == {0}
