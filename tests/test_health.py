"""Health reports on small hand-built batch rows."""

import datetime as dt

import pytest

from tidemark.operators import health

SCHEMA = ("date date, total_articles long, successful_scrapes long, failed_scrapes long, "
          "avg_processing_time double, errors array<struct<error_type:string,count:long>>, "
          "source_stats array<struct<source:string,success_rate:double>>")
D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 5)


@pytest.fixture
def metrics(spark):
    rows = [
        (D1, 10, 9, 1, 2.0, [("Exception", 1)], [("s.example", 1.0), ("t.example", 0.0)]),
        (D1, 9, 0, 9, 4.0, [("TypeError", 2), ("Exception", 2), None], [("s.example", 0.0)]),
        (D2, 5, 5, 0, 3.0, [], [("s.example", 0.49), ("u.example", 0.5), ("v.example", 0.75)]),
        (D3, 1, 1, 0, 100.0, [], []),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_day_without_errors_is_kept_with_null_summary(metrics):
    report = {r.date: r for r in health.daily_health_report(metrics).collect()}
    assert list(report) == [D3, D2, D1]
    assert report[D2].error_summary is None and report[D3].source_stats_summary is None
    assert [(e["error_type"], e["count"]) for e in report[D1].error_summary] == [("Exception", 3), ("TypeError", 2)]
    assert report[D1].avg_processing_time == 3.0


def test_mean_of_batch_rates_not_of_articles(metrics):
    rates = {r.source: r.mean_rate for r in health.source_mean_rate(metrics).collect()}
    assert rates["s.example"] == pytest.approx((1.0 + 0.0 + 0.49) / 3)
    assert rates["t.example"] == 0.0


def test_worst_sources_bands_and_zero_exclusion(metrics):
    out = [(r.source, r.band) for r in
           health.worst_sources(health.source_mean_rate(metrics)).collect()]
    assert ("t.example", "low") not in out and all(s != "t.example" for s, _ in out)
    assert out == [("s.example", "low"), ("u.example", "middle"), ("v.example", "high")]


def test_latest_days_skips_calendar_gaps(metrics):
    assert [r.date for r in health.latest_days(metrics, n=2).collect()] == [D3, D2]
