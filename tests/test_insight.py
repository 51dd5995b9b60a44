"""Jobs that explain the index. Rows written here are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from tests.helpers import bag, spark_rows
from tidemark.operators import headlines
from tidemark.plans import dashboard, scoring
from tidemark.plans.common import load
from tidemark.sources.tables import TableStore


def test_new_scores_keep_their_place_in_time(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="rescore-"), seed=sf001)
    before = {r.hour: r for r in dashboard.hourly_sentiment(spark, sf001).collect()}
    rows = scoring.rescore_history(spark, sf001, store).collect()
    after = {r.hour: r for r in dashboard.hourly_sentiment(spark, store).collect()}
    assert set(before) == set(after) == {r.hour for r in rows} and any(r.replaced_count for r in rows)
    for r in rows:
        assert r.article_count == before[r.hour].article_count == after[r.hour].article_count
        assert (r.old_avg_sentiment, r.new_avg_sentiment) == (pytest.approx(before[r.hour].avg_sentiment), pytest.approx(after[r.hour].avg_sentiment))
        assert r.replaced_count or r.old_avg_sentiment == pytest.approx(r.new_avg_sentiment)
    stored = bag(spark_rows(store.read("article_sentiments")))
    scoring.rescore_history(spark, sf001, store)
    assert bag(spark_rows(store.read("article_sentiments"))) == stored


def test_words_that_rise_in_headlines(spark):
    rows = [("a", "Fund's RALLY rally", "2024-01-01 10:00:00"), ("b", None, "2024-01-02 00:00:00"), ("c", "rally über 5", "2024-01-09 09:00:00"),
            ("c", "Rally again", "2024-01-08 09:00:00"), ("d", "ÜBER", "2024-01-08 23:59:59"), ("e", "lost", "soon"), (None, "lost", "2024-01-08 09:00:00"),
            ("f", "after a gap", "2024-02-01 09:00:00")]
    news = spark.createDataFrame(rows * 2, "url string, title string, publishedAt string")
    # c counts on its first date with the words of both titles; the 1st has no date before it, and the 1st of February only old ones
    got = {(str(r.date), r.word): (r.article_count, r.share, r.week_share) for r in headlines.rising_words(news).collect()}
    assert got == {("2024-01-08", "über"): (2, 1.0, 0.0), ("2024-01-08", "again"): (1, 0.5, 0.0), ("2024-01-08", "5"): (1, 0.5, 0.0),
                   ("2024-01-08", "rally"): (1, 0.5, 0.5)}
    first = headlines.rising_words(news, k=2).collect()
    assert [r.word for r in sorted(first, key=lambda r: -r.share)] == ["über", "5"]
    assert headlines.rising_words(news.limit(0)).isEmpty()
