"""The table of all articles, the audit, and the whole update on one store. Rows written here are made up for the tests."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag, duck, spark_rows
from tidemark.operators import hourly, index
from tidemark.plans import DEFAULT_AS_OF, dashboard, warehouse
from tidemark.plans.common import load
from tidemark.plans.update import full_update_cycle
from tidemark.sources.tables import TableStore

BAD_ROWS_SQL = {
    ("api_payloads", "body"): """CASE feed WHEN 'news' THEN json_type(b, '$.articles') = 'ARRAY' WHEN 'posts' THEN json_type(b, '$.statuses') = 'ARRAY'
        WHEN 'price' THEN json_type(b, '$.data.amount') = 'VARCHAR' AND b->>'$.data.amount' <> '' END""",
    ("posts_raw", "created"): "created_at IS NOT NULL",
    ("trends_data", "value"): "bitcoin BETWEEN 0 AND 100",
    ("domain_strategies", "method"): "strategies IN ('requests', 'trafilatura', 'selenium')",
    ("url_text", "success"): "success IN ('True', 'False')",
    ("url_text", "text"): "text IS NOT NULL OR success IS DISTINCT FROM 'True'",
    ("article_sentiments", "score"): "model_version IS DISTINCT FROM 'failed' AND overall_sentiment IS NOT NULL",
    ("article_sentiments", "aspects"): " AND ".join(f"coalesce(sentiment_aspects.{a}.sentiment BETWEEN -1 AND 1, true)" for a in ("price", "adoption", "regulation", "technology")),
    ("news_raw", "published"): r"regexp_full_match(publishedAt, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(publishedAt AS TIMESTAMP) IS NOT NULL",
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_articles_table(spark, sf001, folder_name):
    folder = f"{sf001.rsplit('/', 1)[0]}/{folder_name}"
    store = TableStore(spark, tempfile.mkdtemp(prefix="articles-"), seed=folder)
    got = warehouse.articles_table_build(spark, folder, store)
    assert bag(spark_rows(got)) == bag(duck(folder, warehouse.ARTICLES_TABLE_SQL))
    assert got.count() == got.select("url").distinct().count() == store.read("articles").count()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_audit_counts_and_sets_aside(spark, sf001, folder_name):
    folder = f"{sf001.rsplit('/', 1)[0]}/{folder_name}"
    store = TableStore(spark, tempfile.mkdtemp(prefix="audit-"), seed=folder)
    rows = {(r.table_name, r.rule): r for r in warehouse.stored_tables_audit(spark, folder, store).collect()}
    assert len(rows) == 11
    for (table, rule), sound in BAD_ROWS_SQL.items():
        source = "(SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS b FROM api_payloads)" if table == "api_payloads" else table
        assert duck(folder, f"SELECT count(*), count(*) FILTER (NOT coalesce({sound}, false)) FROM {source}") == [
            (rows[table, rule].row_count, rows[table, rule].bad_rows)], (table, rule)
    assert rows["prices_raw", "tick"].row_count - rows["prices_raw", "tick"].bad_rows == hourly.valid_ticks(load(spark, folder, "prices_raw")).count()
    aside = {(r.table_name, r.rule): r["count"] for r in store.read("quarantine").groupBy("table_name", "rule").count().collect()}
    assert aside == {key: r.bad_rows for key, r in rows.items() if r.bad_rows}


def test_full_update_works_on_what_earlier_stages_stored(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="update-"), seed=sf001)
    got = full_update_cycle(spark, sf001, store=store)
    # the index equals one computed anew from the final scores, ticks and interest
    slice_ = hourly.recent_hourly(store.read("article_sentiments"), store.read("prices_raw"), DEFAULT_AS_OF)
    want = index.fear_greed(index.sequence(slice_), store.read("trends"))
    assert bag(spark_rows(got)) == bag(spark_rows(want.select(*dashboard.INDEX_COLUMNS)))
    # ticks from payloads and articles scraped in this run count in it
    new_ticks = store.read("prices_raw").exceptAll(load(spark, sf001, "prices_raw"))
    scraped = store.read("url_text").join(load(spark, sf001, "url_text"), "url", "left_anti")
    scored = store.read("article_sentiments").join(scraped, F.col("article_url") == F.col("url"), "left_semi")
    assert new_ticks.count() and scraped.count() and scored.count()
    assert bag(spark_rows(got)) != bag(spark_rows(dashboard.fear_greed_index(spark, sf001)))
    assert scored.where(F.col("model_version") != "failed").count() > 0
    assert store.read("url_text").groupBy("url").count().join(scraped.select("url"), "url").where("count > 1").isEmpty()
