"""Jobs over the stored tables as a whole: the table of all articles, and the audit of every table's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from tidemark.operators import articles, audit
from tidemark.plans.common import open_store
from tidemark.sources.tables import TableStore

ARTICLES_TABLE_SQL = r"""
WITH target AS (SELECT CASE WHEN card_url <> '' THEN card_url ELSE url END AS url, id FROM posts_raw),
good AS (SELECT article_url AS url, max((timestamp, overall_sentiment)) AS s FROM article_sentiments
         WHERE model_version IS DISTINCT FROM 'failed' AND overall_sentiment IS NOT NULL GROUP BY 1),
known AS (SELECT url FROM news_raw UNION SELECT url FROM target UNION SELECT url FROM url_text UNION SELECT article_url FROM article_sentiments),
n AS (SELECT url, min(title) AS title, min(TRY_CAST(publishedAt || '+00' AS TIMESTAMPTZ))
        FILTER (regexp_full_match(publishedAt, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')) AS published FROM news_raw GROUP BY url),
p AS (SELECT url, count(DISTINCT id) AS posts FROM target GROUP BY url),
t AS (SELECT url, bool_or(coalesce(success, '') = 'True') AS ok FROM url_text GROUP BY url),
a AS (SELECT url, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1) AS host FROM known WHERE url IS NOT NULL)
SELECT a.url, CASE WHEN contains(host, '[') <> contains(host, ']') THEN 'unknown' ELSE replace(host, 'www.', '') END, title, published, coalesce(posts, 0),
       CASE WHEN s IS NOT NULL THEN 'scored' WHEN ok THEN 'scraped' WHEN ok IS NOT NULL THEN 'failed'
            WHEN a.url IN (SELECT url FROM blacklisted_urls WHERE url IS NOT NULL) THEN 'blacklisted' ELSE 'new' END, s[2], s[1]
FROM a LEFT JOIN good USING (url) LEFT JOIN n USING (url) LEFT JOIN p USING (url) LEFT JOIN t USING (url)
"""


def articles_table_build(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Every known article with its feed data, number of posts, state and current score, stored as table ``articles``."""
    st = open_store(spark, folder, store, "articles")
    names = ("news_raw", "posts_raw", "blacklisted_urls", "url_text", "article_sentiments")
    return st.replace("articles", articles.all_articles(*(st.read(name) for name in names)))


def stored_tables_audit(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """For each rule of each table, how many rows there are and how many break it.

    Broken rows are copied to table ``quarantine`` with their table and rule.
    Each table is read once for both, and stays as it is.
    """
    st = open_store(spark, folder, store, "audit")
    counts = []
    for name, rules in audit.rules().items():
        seen = Observation()
        broken = st.append("quarantine", audit.broken_rows(st.read(name), name, rules, seen)).groupBy("rule").count()
        bad = {r["rule"]: r["count"] for r in broken.collect()}
        counts += [(name, rule, seen.get[name], bad.get(rule, 0)) for rule in rules]
    return spark.createDataFrame(counts, "table_name string, rule string, row_count long, bad_rows long")
