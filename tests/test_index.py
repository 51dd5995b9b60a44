"""The index and trend line on a small hand-built slice of ten hourly rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import index

# hour offset, price, mean sentiment
ROWS = [(0, 100.0, 0.2), (1, 102.0, -0.4), (2, 101.0, None), (3, None, 0.6), (4, 105.0, 0.1),
        (5, 110.0, 0.9), (6, 108.0, -1.0), (7, 107.0, 0.3), (8, 111.0, 0.5), (9, 115.0, -0.2)]
TREND_POINTS = [(1, 20.0), (4, 80.0), (7, 40.0)]
T0 = dt.datetime(2024, 1, 1)

# expected (trend, index) per hour, newest-first and chronological orders
EXPECTED_DEFAULT = {0: (20, 33.2341), 1: (20, 39.7587), 2: (80, 33.3194), 3: (80, 52.0230), 4: (80, 47.0625),
                    5: (40, 57.4644), 6: (40, 21.2453), 7: (40, 41.4811), 8: (None, 53.7358), 9: (None, 46.5000)}
EXPECTED_CHRONO = {0: (None, 53.5000), 1: (20, 42.2429), 2: (20, 51.8078), 3: (20, 62.3078), 4: (80, 55.3733),
                   5: (80, 57.7500), 6: (80, 21.9033), 7: (40, 32.5694), 8: (40, 56.4154), 9: (40, 48.3125)}


@pytest.fixture
def slice_(spark):
    rows = [(T0 + dt.timedelta(hours=h), s, p) for h, p, s in ROWS]
    return spark.createDataFrame(rows, "hour timestamp, avg_sentiment double, btc_price double")


@pytest.fixture
def trends(spark):
    rows = [(T0 + dt.timedelta(hours=h), v) for h, v in TREND_POINTS]
    return spark.createDataFrame(rows, "datetime timestamp_ntz, bitcoin double")


@pytest.mark.parametrize("order,expected", [(index.NEWEST_FIRST, EXPECTED_DEFAULT),
                                            (index.CHRONOLOGICAL, EXPECTED_CHRONO)])
def test_index_matches_hand_computed_values(spark, slice_, trends, order, expected):
    out = index.fear_greed(index.sequence(slice_, order), trends, order).collect()
    assert len(out) == 10
    for r in out:
        h = int((r["hour"] - T0).total_seconds() // 3600)
        want_trend, want_index = expected[h]
        assert r["trend"] == want_trend
        assert r["fear_greed_index"] == pytest.approx(want_index, abs=1e-4)


def test_index_is_neutral_for_constant_price_without_other_inputs(spark, trends):
    rows = [(T0 + dt.timedelta(hours=h), None, 100.0) for h in range(8)]
    flat = spark.createDataFrame(rows, "hour timestamp, avg_sentiment double, btc_price double")
    empty = trends.limit(0)
    out = index.fear_greed(index.sequence(flat), empty).collect()
    assert {r["fear_greed_index"] for r in out} == {50.0}


def test_index_stays_within_bounds(spark, slice_, trends):
    for order in (index.NEWEST_FIRST, index.CHRONOLOGICAL):
        vals = [r[0] for r in index.fear_greed(index.sequence(slice_, order), trends, order)
                .select("fear_greed_index").collect()]
        assert all(0 <= v <= 100 for v in vals)


def test_trend_line(spark, slice_):
    out = index.price_trend_line(slice_).collect()
    assert len(out) == 8
    assert out[0]["slope"] == pytest.approx(1.008403, abs=1e-6)
    assert out[0]["intercept"] == pytest.approx(107.199580, abs=1e-6)
    for r in out:
        assert r["fitted"] == pytest.approx(r["intercept"] + r["slope"] * r["avg_sentiment"])


def test_trend_line_is_null_for_constant_sentiment(spark):
    rows = [(T0 + dt.timedelta(hours=h), 0.3, 100.0 + h) for h in range(4)]
    flat = spark.createDataFrame(rows, "hour timestamp, avg_sentiment double, btc_price double")
    assert {(r["slope"], r["intercept"]) for r in index.price_trend_line(flat).collect()} == {(None, None)}


def test_volatility_and_momentum_against_pandas(spark, slice_):
    import pandas as pd
    pdf = pd.DataFrame(ROWS, columns=["h", "price", "s"]).sort_values("h", ascending=False).reset_index(drop=True)
    vol = pdf["price"].rolling(6, min_periods=1).std()
    mom = pdf["price"].ffill().pct_change(6) * 100
    seq = index.sequence(slice_, index.NEWEST_FIRST)
    got = (index.price_momentum(index.rolling_volatility(seq)).orderBy("pos")
           .select("volatility", "momentum").collect())
    for i, r in enumerate(got):
        for g, w in ((r["volatility"], vol[i]), (r["momentum"], mom[i])):
            if pd.isna(w):
                assert g is None
            else:
                assert g == pytest.approx(w)


def test_repeated_trend_times_keep_the_largest_value(spark):
    hours = spark.createDataFrame([(T0,)], "hour timestamp")
    pts = spark.createDataFrame([(T0, 10.0), (T0, 30.0), (T0, None)], "datetime timestamp_ntz, bitcoin double")
    assert index.trend_asof(hours, pts).collect()[0]["trend"] == 30.0


def test_matched_null_point_stays_null(spark):
    hours = spark.createDataFrame([(T0,)], "hour timestamp")
    pts = spark.createDataFrame([(T0 + dt.timedelta(hours=1), None), (T0 + dt.timedelta(hours=2), 5.0)],
                                "datetime timestamp_ntz, bitcoin double")
    assert index.trend_asof(hours, pts, index.NEWEST_FIRST).collect()[0]["trend"] is None


def test_keys_make_independent_series(spark, slice_, trends):
    one = index.fear_greed(index.sequence(slice_), trends).select("hour", "fear_greed_index")
    two = (slice_.withColumn("asset", F.lit("a"))
           .unionByName(slice_.withColumn("asset", F.lit("b"))))
    keyed = index.fear_greed(index.sequence(two, keys=("asset",)), trends, keys=("asset",))
    want = sorted((r.hour, round(r.fear_greed_index, 9)) for r in one.collect())
    for asset in ("a", "b"):
        got = sorted((r.hour, round(r.fear_greed_index, 9))
                     for r in keyed.where(F.col("asset") == asset).collect())
        assert got == want
