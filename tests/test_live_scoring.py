"""Live scoring with a caller-supplied scorer: one retry, one row per article."""

import json
import sys
import tempfile
import time

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidemark.operators import scoring
from tidemark.plans import scoring as jobs
from tidemark.plans.common import load
from tidemark.sources.tables import TableStore


def make_flaky_scorer():
    """A made-up scorer: prose on the first request, JSON on the retry."""
    def scorer(prompt: str) -> str:
        if prompt.startswith(scoring.RETRY_INSTRUCTIONS):
            return "```json\n" + json.dumps({"overall_sentiment": 0.25, "confidence_score": 0.5}) + "\n```"
        if "zzz" in prompt:
            raise RuntimeError("made-up call failure")
        return "Sure! Here is my analysis."
    return scorer


def test_every_article_retries_once_and_scores(spark, sf001):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    store = TableStore(spark, tempfile.mkdtemp(prefix="live-"), seed=sf001)
    out = jobs.score_articles_with_model(spark, sf001, make_scorer=make_flaky_scorer,
                                         model_version="flaky-1", store=store)
    pending = (scoring.pending_articles(load(spark, sf001, "url_text"), load(spark, sf001, "article_sentiments"))
               .select("article_url").distinct())
    rows = out.collect()
    assert len(rows) == pending.count() == len({r.article_url for r in rows})
    assert {(r.overall_sentiment, r.confidence_score, r.model_version) for r in rows} == {(0.25, 0.5, "flaky-1")}
    calls = spark.read.parquet(f"{store.root}/_live/calls-2/*")
    assert calls.where(F.col("attempt") == 2).count() == len(rows)


def make_slow_scorer():
    """A made-up scorer that waits as a remote model would."""
    def scorer(prompt: str) -> str:
        time.sleep(0.2)
        return json.dumps({"overall_sentiment": len(prompt) / 1000, "confidence_score": 1})
    return scorer


def test_several_calls_run_at_once(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    prompts = spark.createDataFrame([(f"u{i}", "x" * i) for i in range(60)], "article_url string, prompt string").coalesce(1)
    start = time.monotonic()
    rows = scoring.call_scorer(prompts, make_slow_scorer, "slow-1", at_once=20).collect()
    assert time.monotonic() - start < 60 * 0.2 / 2
    assert {r.article_url: json.loads(r.reply)["overall_sentiment"] for r in rows} == {f"u{i}": i / 1000 for i in range(60)}
