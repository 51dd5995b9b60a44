"""Jobs that are stopped after any of their writes, and jobs that run again on a used store."""

import tempfile

import pytest
from tidemark.plans import scoring
from tidemark.sources.tables import TableStore


class Stopping(TableStore):
    """A store whose job is stopped before its write number ``writes`` counts."""

    def __init__(self, *args, writes: int, **kwargs):
        super().__init__(*args, **kwargs)
        self.left = writes

    def _commit(self, *args):
        if self.left == 0:
            raise RuntimeError("stopped for the test")
        self.left -= 1
        super()._commit(*args)


def test_deletion_leaves_other_days_as_they_are(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="days-"))
    rows = [(f"u{i}", s, f"2024-03-0{1 + i % 3} 10:00:00", v) for i, (s, v) in enumerate([(0.1, "a"), (0.2, "a"), (None, "a"), (0.3, None), (0.4, "a"), (0.5, "failed")])]
    rows.append(("undated", 0.7, None, "a"))
    scores = spark.createDataFrame(rows, "article_url string, overall_sentiment double, timestamp string, model_version string").selectExpr(
        "article_url", "overall_sentiment", "0D confidence_score", "cast(timestamp as timestamp) timestamp", "model_version",
        "cast(null as struct<price: struct<sentiment: double, relevant: boolean>, adoption: struct<sentiment: double, relevant: boolean>, "
        "regulation: struct<sentiment: double, relevant: boolean>, technology: struct<sentiment: double, relevant: boolean>>) sentiment_aspects", "'' raw_analysis")
    store.append("article_sentiments", scores)
    before = set(store.read("article_sentiments").inputFiles())
    left = scoring.purge_failed(store)
    assert sorted(r.article_url for r in left.collect()) == ["u0", "u1", "u3", "u4", "undated"]
    stayed = before & set(left.inputFiles())
    assert {f.split("day=")[1][:10] for f in before - stayed} == {"2024-03-03"} and stayed
