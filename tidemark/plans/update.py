"""One whole update: from landed payloads to the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import frontier
from tidemark.plans import DEFAULT_AS_OF, dashboard, ingest, scoring, scrape
from tidemark.plans.common import open_store
from tidemark.sources.tables import TableStore


def full_update_cycle(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Ingest landed payloads, scrape, refresh search interest, score, and return the new index.

    Every stage works on the tables as earlier stages left them: articles from
    new payloads are scraped, their texts scored, and the index counts the new
    ticks and scores. A stage without new rows doesn't stop later ones.
    """
    st = open_store(spark, folder, store, "update")
    for job in (ingest.news_ingest_job, ingest.posts_ingest_job, ingest.price_ingest_job):
        job(spark, st)
    for source in (frontier.NEWS, frontier.POSTS):
        scrape.scrape_cycle(st, source, as_of, cap=None)
    ingest.trends_refresh_job(spark, st, as_of)
    scoring.run_sentiment_cycle(st, st.read("model_replies").unionByName(st.read("fetched_replies")))
    return dashboard.fear_greed_index(spark, st, as_of)
