"""Scrape jobs: plans, resolution, strategy upkeep and whole scrape cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import frontier, scrape
from tidemark.plans import DEFAULT_AS_OF
from tidemark.plans.common import load, open_store
from tidemark.plans.frontier import NEWS_URL_FRONTIER_SQL, POSTS_URL_FRONTIER_SQL
from tidemark.sources.tables import TableStore, write_batch

STRATEGY_CURRENT_SQL = """
SELECT domain, arg_max({'s': strategies}, seq).s AS strategy
FROM domain_strategies WHERE domain IS NOT NULL GROUP BY domain
"""


STRATEGY_PLAN_SQL = f"""
WITH cur AS ({STRATEGY_CURRENT_SQL}),
u AS (SELECT DISTINCT url FROM fetch_attempts),
d AS (SELECT url, CASE WHEN contains(n, '[') <> contains(n, ']') THEN 'unknown'
                       ELSE replace(n, 'www.', '') END AS domain
      FROM (SELECT url, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS n FROM u))
SELECT d.url, 1 AS rank, d.domain, cur.strategy FROM d JOIN cur ON d.domain = cur.domain
UNION ALL
SELECT d.url, m.rank, d.domain, m.strategy
FROM d CROSS JOIN (VALUES (1, 'requests'), (2, 'trafilatura'), (3, 'selenium')) m(rank, strategy)
WHERE d.domain NOT IN (SELECT domain FROM cur)
"""


def _page_text_sql(body: str) -> str:
    """DuckDB form of the page-text rule (one pass per dropped element)."""
    c = f"regexp_replace({body}, '(?s)<!--.*?(?:-->|$)', '', 'g')"
    for tag in ("script", "style", "nav", "footer"):
        c = f"regexp_replace({c}, '(?is)<{tag}\\b[^>]*>.*?(?:</{tag}\\s*>|$)', '', 'g')"
    return c


_GATE_WITH_TEXT_SQL = f"""
WITH c AS (SELECT url, strategy, attempt, status_code, body,
                  {_page_text_sql('body')} AS cleaned FROM fetch_attempts),
r AS (SELECT *, CASE WHEN regexp_matches(cleaned, '(?i)<article\\b')
                     THEN regexp_extract(cleaned, '(?is)<article\\b[^>]*>(.*?)(?:</article\\s*>|$)', 1)
                     WHEN regexp_matches(cleaned, '(?i)<main\\b')
                     THEN regexp_extract(cleaned, '(?is)<main\\b[^>]*>(.*?)(?:</main\\s*>|$)', 1)
                     WHEN regexp_matches(cleaned, '(?i)<body\\b')
                     THEN regexp_extract(cleaned, '(?is)<body\\b[^>]*>(.*?)(?:</body\\s*>|$)', 1)
                     ELSE cleaned END AS region FROM c),
t AS (SELECT *, trim(regexp_replace(
                  replace(replace(replace(replace(regexp_replace(region, '<[^>]*>', '', 'g'),
                      '&middot;', '·'), '&quot;', '"'), '&copy;', '©'), '&amp;', '&'),
                  '[\\s\\x{{00A0}}]+', ' ', 'g')) AS text FROM r)
SELECT url, strategy, attempt,
       coalesce(status_code = 200 AND body IS NOT NULL AND length(trim(body, ' ' || chr(9) || chr(10) || chr(13))) > 25
                AND length(text) >= 25 AND (strategy <> 'requests' OR octet_length(encode(body)) > 1000), false)
         AS passes,
       text
FROM t
"""

FETCH_QUALITY_GATE_SQL = f"SELECT url, strategy, attempt, passes FROM ({_GATE_WITH_TEXT_SQL})"

_CANDIDATES_SQL = f"""
WITH g AS ({_GATE_WITH_TEXT_SQL}),
p AS ({STRATEGY_PLAN_SQL})
SELECT g.url, g.strategy, g.attempt, g.passes, g.text, p.rank, p.domain
FROM g JOIN p ON g.url = p.url AND g.strategy = p.strategy
WHERE g.attempt BETWEEN 1 AND 3
"""

SCRAPE_RESOLVE_SQL = f"""
SELECT url, arg_min(text, (attempt, rank)) AS text, '200' AS status_code, 'True' AS success,
       CAST(min(attempt) AS VARCHAR) AS retry_count, arg_min(strategy, (attempt, rank)) AS scraping_method
FROM ({_CANDIDATES_SQL}) WHERE passes GROUP BY url
"""

STRATEGY_FAILURES_SQL = f"""
WITH cur AS ({STRATEGY_CURRENT_SQL}),
u AS (SELECT DISTINCT url, CASE WHEN contains(n, '[') <> contains(n, ']') THEN 'unknown'
                                ELSE replace(n, 'www.', '') END AS domain
      FROM (SELECT url, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS n
            FROM fetch_attempts)),
g AS ({_GATE_WITH_TEXT_SQL})
SELECT DISTINCT u.domain FROM u JOIN cur ON u.domain = cur.domain
WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.url = u.url AND g.strategy = cur.strategy AND g.attempt = 1 AND g.passes)
"""

STRATEGY_LEARN_SQL = f"""
WITH cur AS ({STRATEGY_CURRENT_SQL}),
r AS (SELECT url, CASE WHEN contains(n, '[') <> contains(n, ']') THEN 'unknown'
                       ELSE replace(n, 'www.', '') END AS domain, scraping_method
      FROM (SELECT url, scraping_method,
                   regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS n
            FROM ({SCRAPE_RESOLVE_SQL})))
SELECT domain, arg_max(scraping_method, url) AS strategies FROM r
WHERE domain NOT IN (SELECT domain FROM cur) GROUP BY domain
"""

STRATEGY_EVICT_SQL = f"""
SELECT domain, strategies, seq FROM domain_strategies
WHERE domain IS NULL OR domain NOT IN (SELECT domain FROM ({STRATEGY_FAILURES_SQL}))
"""


SCRAPE_RESOLVE_WITH_FAILURES_SQL = f"""
WITH ok AS ({SCRAPE_RESOLVE_SQL}),
p AS ({STRATEGY_PLAN_SQL}),
first AS (SELECT p.url, p.strategy,
                 (SELECT max(f.status_code) FROM fetch_attempts f
                  WHERE f.url = p.url AND f.strategy = p.strategy AND f.attempt = 1) AS status
          FROM p WHERE p.rank = 1)
SELECT * FROM ok
UNION ALL
SELECT url, '{scrape.FAILURE_TEXT}' AS text, CAST(status AS VARCHAR) AS status_code, 'False' AS success,
       '3' AS retry_count, strategy AS scraping_method
FROM first WHERE url NOT IN (SELECT url FROM ok)
"""

ARTICLE_EXTRACT_SQL = f"SELECT url, strategy, attempt, text FROM ({_GATE_WITH_TEXT_SQL})"


def _cycle_rows_sql(frontier_sql: str) -> str:
    """DuckDB: the text rows a scrape cycle appends for the URLs of ``frontier_sql``."""
    return f"SELECT * FROM ({SCRAPE_RESOLVE_SQL}) WHERE url IN (SELECT url FROM ({frontier_sql}))"


NEWS_SCRAPE_CYCLE_SQL = _cycle_rows_sql(NEWS_URL_FRONTIER_SQL)
POSTS_SCRAPE_CYCLE_SQL = _cycle_rows_sql(POSTS_URL_FRONTIER_SQL)


def _attempts(spark, folder):
    return load(spark, folder, "fetch_attempts")


def _current(spark, folder):
    return scrape.strategy_current(load(spark, folder, "domain_strategies"))


def strategy_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current scraping method per domain (latest appended row wins)."""
    return _current(spark, folder)


def strategy_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Methods to try, in order, for every fetched URL."""
    return scrape.strategy_plan(_attempts(spark, folder), _current(spark, folder))


def fetch_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each recorded fetch is good enough to keep as article text."""
    return scrape.fetch_quality_gate(_attempts(spark, folder))


def article_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Main article text of every fetched page."""
    return scrape.article_text(_attempts(spark, folder))


def scrape_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """One scrape result per URL: the first acceptable fetch by attempt and method rank."""
    return scrape.scrape_resolve(_attempts(spark, folder), _current(spark, folder))


def scrape_resolve_with_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Scrape results that also record URLs whose every attempt failed."""
    return scrape.scrape_resolve(_attempts(spark, folder), _current(spark, folder), emit_failures=True)


def strategy_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Known domains whose stored method failed a first attempt in the batch."""
    return scrape.strategy_failures(_attempts(spark, folder), _current(spark, folder))


def strategy_evict(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Strategy rows minus those of failed domains, written as a new snapshot."""
    st = open_store(spark, folder, store, "evict")
    strategies = st.read("domain_strategies")
    failed = scrape.strategy_failures(st.read("fetch_attempts"), scrape.strategy_current(strategies))
    return st.replace("domain_strategies", scrape.strategy_evict(strategies, failed))


def strategy_learn(spark: SparkSession, folder: str) -> DataFrame:
    """Methods learned for domains that had none, from the batch's resolved URLs."""
    current = _current(spark, folder)
    return scrape.strategy_learn(scrape.scrape_resolve(_attempts(spark, folder), current), current)


def strategy_table_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Final current strategies after replaying every recorded run in order."""
    return scrape.replay_strategies(_attempts(spark, folder), load(spark, folder, "domain_strategies"))


def scrape_cycle(store: TableStore, source: str, as_of=DEFAULT_AS_OF, time_filter: bool = False,
                 cap: int | None = frontier.DEFAULT_CAP) -> DataFrame:
    """One scrape cycle for ``source`` ('news' or 'posts').

    Picks the frontier, resolves its URLs against their recorded fetches
    under the current strategy table, appends the text rows to ``url_text``,
    writes the strategy table minus the failed domains as a new snapshot and
    appends what the batch learned.  When no URL resolves, ``url_text`` stays
    as it is, and the failed domains are still evicted.
    Returns the appended ``url_text`` rows.
    """
    if source not in frontier.SOURCES:
        raise ValueError(f"source must be one of {frontier.SOURCES}, got {source!r}")
    news = store.read("news_raw") if source == frontier.NEWS else None
    posts = store.read("posts_raw") if source == frontier.POSTS else None
    batch = frontier.url_frontier(source, news, posts, store.read("blacklisted_urls"),
                                  store.read("url_text"), as_of, time_filter, cap)
    strategies = store.read("domain_strategies")
    current = scrape.strategy_current(strategies)
    # the batch's fetches are written once, dealt out by URL for the HTML work that branches from them
    attempts = write_batch(store.read("fetch_attempts").join(batch.select("url"), "url", "left_semi").repartition("url"),
                           f"{store.root}/_cycle/{source}-fetches")

    rows = write_batch(scrape.scrape_resolve(attempts, current), f"{store.root}/_cycle/{source}-rows")
    failed = scrape.strategy_failures(attempts, current)
    learned = scrape.strategy_learn(rows, current)
    top = strategies.agg(F.max("seq")).first()[0] or 0
    # reads the written rows and the previous strategy snapshot only, so it is stable
    learned_rows = scrape.append_learned(learned, top)
    if not rows.isEmpty():
        store.append("url_text", rows)
    store.replace("domain_strategies", scrape.strategy_evict(strategies, failed))
    store.append("domain_strategies", learned_rows)
    return rows


def news_scrape_cycle(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, time_filter: bool = False,
                      cap: int | None = frontier.DEFAULT_CAP, store: TableStore | None = None) -> DataFrame:
    """One scrape cycle over the news frontier; returns the appended text rows."""
    return scrape_cycle(open_store(spark, folder, store, "news-scrape"), frontier.NEWS, as_of, time_filter, cap)


def posts_scrape_cycle(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                       cap: int | None = frontier.DEFAULT_CAP, store: TableStore | None = None) -> DataFrame:
    """One scrape cycle over URLs linked from recent posts; returns the appended text rows."""
    return scrape_cycle(open_store(spark, folder, store, "posts-scrape"), frontier.POSTS, as_of, False, cap)
