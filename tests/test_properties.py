"""Properties that hold whatever the data: partitioning, bounds and laws."""

import datetime as dt

import pytest


from tests.helpers import bag, spark_rows
from tidemark.operators import health, hourly, index, scoring, scrape
from tidemark.plans import dashboard
from tidemark.plans.common import load


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_results_do_not_depend_on_partitioning(spark, odd, parts):
    scores = load(spark, odd, "article_sentiments")
    prices = load(spark, odd, "prices_raw")
    replies = load(spark, odd, "model_replies")
    fa = load(spark, odd, "fetch_attempts")
    current = scrape.strategy_current(load(spark, odd, "domain_strategies"))
    base = [hourly.hourly_metrics(scores, prices), scoring.score_replies(replies),
            scrape.scrape_resolve(fa, current), health.daily_totals(load(spark, odd, "processing_metrics"))]
    moved = [hourly.hourly_metrics(scores.repartition(parts), prices.repartition(parts)),
             scoring.score_replies(replies.repartition(parts)),
             scrape.scrape_resolve(fa.repartition(parts), current),
             health.daily_totals(load(spark, odd, "processing_metrics").repartition(parts))]
    for a, b in zip(base, moved):
        assert bag(spark_rows(a)) == bag(spark_rows(b))


def test_zone_bounds_are_inclusive(spark):
    vals = [(0, 25.0), (1, 25.0001), (2, 74.9999), (3, 75.0), (4, None)]
    df = spark.createDataFrame(vals, "pos int, fear_greed_index double")
    got = {r.pos: r.zone for r in index.zones(df).collect()}
    assert got == {0: "extreme fear", 1: None, 2: None, 3: "extreme greed", 4: None}


def test_index_rows_match_recent_slice(spark, odd):
    idx = dashboard.fear_greed_index(spark, odd).collect()
    recent = dashboard.recent_hourly(spark, odd).collect()
    assert [(r.hour, r.btc_price) for r in idx] == [(r.hour, r.btc_price) for r in recent]
    assert all(0 <= r.fear_greed_index <= 100 for r in idx)


def test_success_and_failure_counts_add_up(spark, odd):
    rows = scoring.batch_metrics(scoring.score_replies(load(spark, odd, "model_replies")),
                                 load(spark, odd, "model_replies")).collect()
    assert rows
    for r in rows:
        assert r.successful_scrapes + r.failed_scrapes == r.total_articles
        assert sum(e["count"] for e in r.errors) == r.failed_scrapes
        assert [e["error_type"] for e in r.errors] == sorted(e["error_type"] for e in r.errors)
