"""Multi-step jobs: what they write to the table store, and in which order."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, spark_rows
from tidemark.operators import hourly, scoring
from tidemark.plans import scoring as scoring_jobs
from tidemark.plans import scrape as scrape_jobs
from tidemark.plans.common import load
from tidemark.sources.tables import TableStore


def fresh(spark, seed=None):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"), seed=seed)


def test_store_append_replace_and_seed(spark, sf001):
    st = fresh(spark, seed=sf001)
    base = load(spark, sf001, "blacklisted_urls").count()
    extra = spark.createDataFrame([("https://x.example/1",), (None,)], "url string")
    st.append("blacklisted_urls", extra)
    assert st.read("blacklisted_urls").count() == base + 2
    st.replace("blacklisted_urls", st.read("blacklisted_urls").where(F.col("url").isNotNull()))
    st.append("blacklisted_urls", extra.limit(1))
    urls = [r.url for r in st.read("blacklisted_urls").collect()]
    assert None not in urls and urls.count("https://x.example/1") == 2


def test_unknown_source_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        scrape_jobs.scrape_cycle(fresh(spark, seed=sf001), "rss")


def test_sentiment_cycle(spark, sf001):
    st = fresh(spark, seed=sf001)
    out = scoring_jobs.sentiment_cycle(spark, sf001, store=st)
    purged = scoring.keep_good_scores(load(spark, sf001, "article_sentiments"))
    pending = scoring.pending_articles(load(spark, sf001, "url_text"), purged)
    new = pending.select("article_url").join(scoring.score_replies(load(spark, sf001, "model_replies")),
                                             "article_url")
    scores = purged.unionByName(scoring.nest_aspects(new))
    want = hourly.hourly_metrics(scores, load(spark, sf001, "prices_raw"))
    assert bag(spark_rows(out)) == bag(spark_rows(want))
    assert bag(spark_rows(st.read("article_sentiments"))) == bag(spark_rows(scores))
    metrics = st.read("processing_metrics").count() - load(spark, sf001, "processing_metrics").count()
    assert metrics == new.select("batch_id").distinct().count()


def test_unfinished_snapshot_is_ignored_and_skipped(spark, sf001):
    st = fresh(spark, seed=sf001)
    spark.createDataFrame([("https://half.example/",)], "url string").write.parquet(
        f"{st.root}/blacklisted_urls/v=1/_temporary/part")  # a crashed write: no _SUCCESS
    assert st.read("blacklisted_urls").count() == load(spark, sf001, "blacklisted_urls").count()
    st.replace("blacklisted_urls", spark.createDataFrame([("https://x.example/",)], "url string"))
    assert [r.url for r in st.read("blacklisted_urls").collect()] == ["https://x.example/"]
