"""Scoring jobs: work queue, reply handling, score rows, batch health, cycles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import replies
from tidemark.operators import estimates, hourly, scoring
from tidemark.plans.dashboard import VALID_TICKS_CTE_SQL
from tidemark.schemas import ASPECTS
from tidemark.plans.common import load, open_store
from tidemark.schemas import TABLES
from tidemark.sources.tables import TableStore, write_batch

PURGE_FAILED_SCORES_SQL = """
SELECT article_url, overall_sentiment, confidence_score, "timestamp", model_version,
       sentiment_aspects.price.sentiment AS price_sentiment, sentiment_aspects.price.relevant AS price_relevant,
       sentiment_aspects.adoption.sentiment AS adoption_sentiment,
       sentiment_aspects.adoption.relevant AS adoption_relevant,
       sentiment_aspects.regulation.sentiment AS regulation_sentiment,
       sentiment_aspects.regulation.relevant AS regulation_relevant,
       sentiment_aspects.technology.sentiment AS technology_sentiment,
       sentiment_aspects.technology.relevant AS technology_relevant, raw_analysis
FROM article_sentiments
WHERE model_version IS DISTINCT FROM 'failed' AND overall_sentiment IS NOT NULL
"""

PENDING_ARTICLES_SQL = """
SELECT url AS article_url, text AS article_text FROM url_text u
WHERE success = 'True' AND text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM article_sentiments s WHERE s.article_url = u.url)
"""


def _repaired_sql(source: str) -> str:
    """DuckDB: the rows of ``source`` with ``repaired``, the fixed clean-up of ``reply``."""
    nl = "chr(10)"
    return f"""
SELECT *, replace(replace(replace(replace(replace(replace(b, {nl}, ''), ' ', ''), chr(9), ''),
              '}}{{', '}},{{'), '""', '"'), ',,', ',') AS repaired
FROM (SELECT *, CASE WHEN NOT starts_with(s, '```') THEN s
                     WHEN contains(s, {nl})
                     THEN regexp_replace(substr(s, strpos(s, {nl}) + 1), {nl} || '[^' || {nl} || ']*$', '')
                END AS b
      FROM (SELECT *, regexp_replace(reply, '^\\s+|\\s+$', '', 'g') AS s FROM ({source})))
"""


REPLY_REPAIR_SQL = f"""
SELECT DISTINCT article_url, attempt, repaired
FROM ({_repaired_sql("SELECT * FROM model_replies WHERE reply IS NOT NULL")})
"""


def _truthy_sql(v: str) -> str:
    """DuckDB: Python truthiness of the JSON text ``v`` (NULL when absent)."""
    return (f"({v} IS NOT NULL AND CAST({v} AS VARCHAR) NOT IN ('null', 'false', '\"\"', '[]', '{{}}') "
            f"AND NOT coalesce(json_type({v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"AND TRY_CAST(CAST({v} AS VARCHAR) AS DOUBLE) = 0, false))")


def _parsed_sql(source: str) -> str:
    """DuckDB: rows of ``source`` (with ``repaired``) plus ``parsed`` and the picked fields."""
    return f"""
WITH p AS (SELECT *, CASE WHEN coalesce(json_valid(repaired), false) THEN json_type(repaired) = 'OBJECT'
                          ELSE false END AS parsed
           FROM ({source})),
q AS (SELECT *, CASE WHEN parsed THEN repaired END AS j FROM p),
f AS (SELECT *, json_extract(j, '$.overall_sentiment') AS o1, json_extract(j, '$.sentiment') AS o2,
             json_extract(j, '$.confidence_score') AS c1, json_extract(j, '$.confidence') AS c2,
             json_extract(j, '$.aspects') AS a
      FROM q)
SELECT * EXCLUDE (j, o1, o2, c1, c2, a),
       CASE WHEN parsed THEN CAST(CASE WHEN {_truthy_sql('o1')} THEN o1 ELSE o2 END AS VARCHAR) END AS overall,
       CASE WHEN parsed THEN CAST(CASE WHEN {_truthy_sql('c1')} THEN c1 ELSE c2 END AS VARCHAR) END AS confidence,
       CASE WHEN parsed THEN CAST(a AS VARCHAR) END AS aspects
FROM f
"""


REPLY_PARSE_SQL = f"""
SELECT article_url, attempt, parsed, overall, confidence, aspects FROM ({_parsed_sql(REPLY_REPAIR_SQL)})
"""

_NUMERIC_JSON = "('UBIGINT', 'BIGINT', 'DOUBLE')"
_FLOAT_TEXT_SQL = r"'^[+-]?((\d(_?\d)*)(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?$|^[+-]?(?i:inf|infinity|nan)$'"


def _float_sql(x: str) -> tuple[str, str]:
    """DuckDB: Python float() of the JSON text ``x``: (value, error type)."""
    s = f"json_extract_string({x}, '$')"
    value = (f"CASE WHEN json_type({x}) IN {_NUMERIC_JSON} THEN TRY_CAST(CAST({x} AS VARCHAR) AS DOUBLE) "
             f"WHEN json_type({x}) = 'BOOLEAN' THEN CASE WHEN CAST({x} AS VARCHAR) = 'true' THEN 1.0 ELSE 0.0 END "
             f"WHEN json_type({x}) = 'VARCHAR' AND regexp_matches({s}, {_FLOAT_TEXT_SQL}) "
             f"THEN TRY_CAST(replace({s}, '_', '') AS DOUBLE) END")
    error = (f"CASE WHEN {x} IS NULL OR json_type({x}) NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'VARCHAR') "
             f"THEN 'TypeError' WHEN ({value}) IS NULL THEN 'ValueError' END")
    return value, error


def _normalized_sql(source: str) -> str:
    """DuckDB: rows of ``source`` (with picked fields) plus typed scores and ``error_type``."""
    o_val, o_err = _float_sql("CAST(overall AS JSON)")
    c_val, c_err = _float_sql("CAST(confidence AS JSON)")
    nodes, rels, sents, cols, errs = [], [], [], [], ["o_err", "c_err"]
    for a in ASPECTS:
        nodes.append(f"coalesce(json_extract(av, '$.{a}'), '{{}}') AS n_{a}")
        r = f"json_extract(n_{a}, '$.relevant')"
        rels.append(f"CASE WHEN {r} IS NULL THEN false WHEN json_type({r}) = 'NULL' THEN NULL "
                    f"WHEN json_type({r}) = 'BOOLEAN' THEN CAST(CAST({r} AS VARCHAR) AS BOOLEAN) "
                    f"ELSE {_truthy_sql(r)} END AS rel_{a}")
        sents.append(f"json_extract(n_{a}, '$.sentiment') AS s_{a}")
        s_val, s_err = _float_sql(f"s_{a}")
        active = f"coalesce(rel_{a}, false)"
        cols.append(f"CASE WHEN {active} THEN CASE WHEN s_{a} IS NULL THEN 0.0 ELSE {s_val} END END AS sent_{a}")
        cols.append(f"CASE WHEN json_type(av) <> 'OBJECT' OR json_type(n_{a}) <> 'OBJECT' THEN 'AttributeError' "
                    f"WHEN {active} AND s_{a} IS NOT NULL THEN {s_err} END AS err_{a}")
        errs.append(f"err_{a}")
    outs = ", ".join(f"CASE WHEN error_type IS NULL THEN sent_{a} END AS {a}_sentiment, "
                     f"CASE WHEN error_type IS NULL THEN rel_{a} END AS {a}_relevant" for a in ASPECTS)
    helpers = ", ".join(["o", "o_err", "c", "c_err", "av"] + [f"{k}_{a}" for a in ASPECTS
                                                             for k in ("n", "rel", "s", "sent", "err")])
    return f"""
WITH v AS (SELECT *, {o_val} AS o, {o_err} AS o_err, {c_val} AS c, {c_err} AS c_err,
                  CAST(coalesce(aspects, '{{}}') AS JSON) AS av FROM ({source})),
n AS (SELECT *, {", ".join(nodes)} FROM v),
r AS (SELECT *, {", ".join(rels)}, {", ".join(sents)} FROM n),
e AS (SELECT *, {", ".join(cols)} FROM r),
t AS (SELECT *, coalesce({", ".join(errs)}) AS error_type FROM e)
SELECT * EXCLUDE ({helpers}),
       CASE WHEN error_type IS NULL THEN greatest(-1.0, least(1.0, o)) END AS overall_sentiment,
       CASE WHEN error_type IS NULL THEN greatest(-1.0, least(1.0, c)) END AS confidence_score,
       {outs}
FROM t
"""


_SCORE_COLUMNS_SQL = ("overall_sentiment, confidence_score, "
                      + ", ".join(f"{a}_sentiment, {a}_relevant" for a in ASPECTS))

SCORE_NORMALIZE_SQL = f"""
SELECT article_url, attempt, {_SCORE_COLUMNS_SQL}, error_type
FROM ({_normalized_sql(REPLY_PARSE_SQL)}) WHERE parsed
"""

_CALLS_SQL = _normalized_sql(_parsed_sql(_repaired_sql("SELECT * FROM model_replies")))

SCORE_ARTICLES_SQL = f"""
WITH c AS (SELECT *, error IS NULL AND reply IS NOT NULL AND parsed AS usable FROM ({_CALLS_SQL})),
k AS (SELECT article_url,
             arg_min({{'attempt': attempt, 'reply': reply, 'scored_at': scored_at, 'model_version': model_version,
                      'error_type': error_type, {", ".join(f"'{c}': {c}" for c in _SCORE_COLUMNS_SQL.split(", "))}}},
                     (attempt, -epoch_us(scored_at), reply)) FILTER (WHERE usable) AS u,
             max(scored_at) AS last_call, max(batch_id) AS batch_id
      FROM c GROUP BY article_url),
g AS (SELECT *, CASE WHEN u IS NULL THEN 'Exception' ELSE u.error_type END AS et FROM k)
SELECT article_url,
       CASE WHEN et IS NULL THEN u.overall_sentiment END AS overall_sentiment,
       CASE WHEN et IS NULL THEN u.confidence_score END AS confidence_score,
       CASE WHEN et IS NULL THEN u.scored_at ELSE last_call END AS "timestamp",
       CASE WHEN et IS NULL THEN u.model_version ELSE 'failed' END AS model_version,
       {", ".join(f"CASE WHEN et IS NULL THEN u.{a}_sentiment END AS {a}_sentiment, "
                  f"CASE WHEN et IS NULL THEN u.{a}_relevant ELSE false END AS {a}_relevant" for a in ASPECTS)},
       CASE WHEN et IS NULL THEN u.reply END AS raw_analysis, et AS error_type, batch_id
FROM g
"""

BATCH_ERROR_COUNTS_SQL = f"""
SELECT batch_id, error_type, count(*) AS count FROM ({SCORE_ARTICLES_SQL})
WHERE error_type IS NOT NULL GROUP BY batch_id, error_type
"""

_DOMAIN_OF_ARTICLE_SQL = """CASE WHEN contains(n, '[') <> contains(n, ']') THEN 'unknown' ELSE replace(n, 'www.', '') END"""

BATCH_SOURCE_RATES_SQL = f"""
SELECT batch_id, {_DOMAIN_OF_ARTICLE_SQL} AS source,
       avg(CASE WHEN model_version IS DISTINCT FROM 'failed' THEN 1.0 ELSE 0.0 END) AS success_rate
FROM (SELECT *, regexp_extract(article_url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS n
      FROM ({SCORE_ARTICLES_SQL}))
GROUP BY 1, 2
"""


BATCH_METRICS_SQL = f"""
WITH s AS ({SCORE_ARTICLES_SQL}),
t AS (SELECT batch_id, article_url, attempt, arg_max(elapsed_seconds, (scored_at, elapsed_seconds)) AS e,
             max(scored_at) AS sa
      FROM model_replies GROUP BY 1, 2, 3),
tim AS (SELECT batch_id, sum(e) AS elapsed, max(sa) AS last_call FROM t GROUP BY 1),
cnt AS (SELECT batch_id, count(*) AS total,
               count(*) FILTER (WHERE model_version IS DISTINCT FROM 'failed') AS ok,
               count(*) FILTER (WHERE model_version = 'failed') AS bad
        FROM s GROUP BY 1),
err AS (SELECT batch_id, list({{'error_type': error_type, 'count': count}} ORDER BY error_type) AS errors
        FROM ({BATCH_ERROR_COUNTS_SQL}) GROUP BY 1),
src AS (SELECT batch_id, list({{'source': source, 'success_rate': success_rate}} ORDER BY source) AS source_stats
        FROM ({BATCH_SOURCE_RATES_SQL}) GROUP BY 1)
SELECT cnt.batch_id, CAST(timezone('UTC', last_call) AS DATE) AS date, total AS total_articles,
       ok AS successful_scrapes, bad AS failed_scrapes, elapsed / total AS avg_processing_time,
       coalesce(errors, []) AS errors, coalesce(source_stats, []) AS source_stats
FROM cnt LEFT JOIN tim ON cnt.batch_id = tim.batch_id LEFT JOIN err ON cnt.batch_id = err.batch_id
         LEFT JOIN src ON cnt.batch_id = src.batch_id
"""


def _sql_text(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


PROMPT_BUILD_SQL = f"""
SELECT article_url, {_sql_text(scoring.PROMPT_INSTRUCTIONS)} || article_text AS prompt,
       {_sql_text(scoring.RETRY_INSTRUCTIONS)} || article_text AS retry_prompt
FROM ({PENDING_ARTICLES_SQL})
"""

_GOOD_SCORES_SQL = """
SELECT * FROM article_sentiments WHERE model_version IS DISTINCT FROM 'failed' AND overall_sentiment IS NOT NULL
"""

_PENDING_AFTER_PURGE_SQL = f"""
SELECT url AS article_url FROM url_text u
WHERE success = 'True' AND text IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({_GOOD_SCORES_SQL}) s WHERE s.article_url = u.url)
"""

STREAM_SCORE_PENDING_SQL = f"""
SELECT article_url, overall_sentiment, confidence_score, "timestamp", model_version,
       {_SCORE_COLUMNS_SQL.replace("overall_sentiment, confidence_score, ", "")}, raw_analysis
FROM ({SCORE_ARTICLES_SQL})
WHERE article_url IN (SELECT article_url FROM ({_PENDING_AFTER_PURGE_SQL}))
  AND model_version IS DISTINCT FROM 'failed' AND overall_sentiment IS NOT NULL
"""

SENTIMENT_CYCLE_SQL = f"""
WITH new AS (SELECT s.* FROM ({_PENDING_AFTER_PURGE_SQL}) p JOIN ({SCORE_ARTICLES_SQL}) s
             ON p.article_url = s.article_url),
scores AS (SELECT "timestamp", overall_sentiment, sentiment_aspects.price.sentiment AS ps,
                  sentiment_aspects.price.relevant AS pr FROM ({_GOOD_SCORES_SQL})
           UNION ALL
           SELECT "timestamp", overall_sentiment, price_sentiment, price_relevant FROM new),
h AS (SELECT date_trunc('hour', "timestamp") AS hour, avg(overall_sentiment) AS avg_sentiment,
             avg(CASE WHEN pr AND ps IS NOT NULL THEN ps END) AS price_sentiment, count(*) AS article_count
      FROM scores GROUP BY 1),
{VALID_TICKS_CTE_SQL.strip()}
SELECT h.hour, h.avg_sentiment, h.price_sentiment, h.article_count, ticks.btc_price
FROM h LEFT JOIN ticks ON h.hour = ticks.hour
"""


def purge_failed(store: TableStore) -> DataFrame:
    """Remove failed or scoreless rows from the stored ``article_sentiments`` and
    return what is left. Only the days that hold such rows are written anew."""
    return store.delete("article_sentiments", scoring.is_failed())


def purge_failed_scores(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Remove failed or scoreless score rows (written as a new snapshot), so
    that those articles are scored again; aspects spread into eight columns."""
    return scoring.spread_aspects(purge_failed(open_store(spark, folder, store, "purge")))


def pending_articles(spark: SparkSession, folder: str, cap: int | None = None) -> DataFrame:
    """Successful scrapes with no stored score yet: the scoring work queue."""
    return scoring.pending_articles(load(spark, folder, "url_text"), load(spark, folder, "article_sentiments"), cap)


def prompt_build(spark: SparkSession, folder: str) -> DataFrame:
    """The scoring request and retry request for each pending article."""
    return scoring.build_prompts(pending_articles(spark, folder))


def _replies(spark, folder):
    return load(spark, folder, "model_replies")


def reply_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded replies after the fixed clean-up."""
    return scoring.repaired_replies(_replies(spark, folder))


def reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired replies parsed strictly, with the picked score fields."""
    return scoring.parse_repaired(reply_repair(spark, folder))


def score_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, clamped scores and aspects of the parsed replies, or the error type."""
    return scoring.normalize_parsed(reply_parse(spark, folder))


def recorded_scores(store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Score rows and the replies they came from.

    The replies are written once and everything branches from that copy, so
    the score rows can be recomputed from it if an executor is lost.
    """
    replies = write_batch(store.read("model_replies"), f"{store.root}/_scoring/replies")
    return scoring.score_replies(replies), replies


def score_articles(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """One score row per article from its recorded replies (one retry, else a failure row)."""
    rows, _ = recorded_scores(open_store(spark, folder, store, "score"))
    return rows


def batch_metrics(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """One health row per scoring batch, also appended to ``processing_metrics``."""
    st = open_store(spark, folder, store, "batch-metrics")
    rows, replies = recorded_scores(st)
    metrics = write_batch(scoring.batch_metrics(write_batch(rows, f"{st.root}/_scoring/rows"), replies), f"{st.root}/_scoring/metrics")
    st.append("processing_metrics", metrics)
    return metrics


def batch_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed articles per batch and error type."""
    return scoring.batch_error_counts(scoring.score_replies(_replies(spark, folder)))


def batch_source_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring success rate per batch and source domain."""
    return scoring.batch_source_rates(scoring.score_replies(_replies(spark, folder)))


def sentiment_cycle(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """One scoring cycle: purge failed scores, select pending texts, score them
    from their recorded replies, append scores and batch health rows, and
    rebuild the hourly table (always, also when nothing is pending)."""
    return run_sentiment_cycle(open_store(spark, folder, store, "sentiment"))


def run_sentiment_cycle(store: TableStore, recorded: DataFrame | None = None) -> DataFrame:
    """The steps of :func:`sentiment_cycle` on a store, in order; a failed write raises.

    ``recorded`` holds the scorer's replies, ``model_replies`` by default.
    """
    purged = purge_failed(store)
    pending = scoring.pending_articles(store.read("url_text"), purged)
    # recorded replies are a stored table, so reading them again gives the same rows
    replies = (store.read("model_replies") if recorded is None else recorded).join(
        pending.select(F.col("article_url")).distinct(), "article_url", "left_semi")
    scored = scoring.score_replies(replies)
    new_rows = write_batch(
        pending.select("article_url").join(scored, "article_url"), f"{store.root}/_cycle/scores")
    store.append("article_sentiments", scoring.nest_aspects(new_rows))
    store.append("processing_metrics", scoring.batch_metrics(new_rows, replies))
    table = hourly.hourly_metrics(store.read("article_sentiments"), store.read("prices_raw"))
    return store.replace("hourly_metrics", table)


def rescore_history(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Give stored scores the values of newer replies, each at its own time, and rebuild the hourly table.

    Returns, for every hour, how many rows took a new score and the mean before
    and after. A second run changes nothing more.
    """
    st = open_store(spark, folder, store, "rescore")
    fresh = scoring.score_replies(st.read("model_replies")).where("error_type is null")
    new = scoring.nest_aspects(fresh).select("article_url", F.struct("*").alias("new"))
    kept = ("article_url", "timestamp")
    take = [F.col(c) if c in kept else F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in TABLES["article_sentiments"].names]
    rows = write_batch(st.read("article_sentiments").join(new, "article_url", "left").select(
        *take, F.col("overall_sentiment").alias("old"), F.col("new").isNotNull().alias("replaced")), f"{st.root}/_rescore")
    st.replace("article_sentiments", rows)
    st.replace("hourly_metrics", hourly.hourly_metrics(st.read("article_sentiments"), st.read("prices_raw")))
    return rows.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("article_count"), F.count_if("replaced").alias("replaced_count"),
        F.avg("old").alias("old_avg_sentiment"), F.avg("overall_sentiment").alias("new_avg_sentiment"))


def pending_score_estimates(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """A score for every text that waits for the scorer, learned from all texts scored so far.

    Ranks the queue and fills gaps until the scores arrive. How far such
    estimates are off on scored texts kept out of the learning is appended to
    the ``estimate_errors`` table; the returned estimates learn from all texts.
    """
    st = open_store(spark, folder, store, "estimates")
    texts, scores = st.read("url_text"), st.read("article_sentiments")
    scored = write_batch(estimates.scored_texts(texts, scores), f"{st.root}/_estimates")
    st.append("estimate_errors", estimates.held_out_error(scored))
    pending = scoring.pending_articles(texts, scores).withColumnRenamed("article_text", "text")
    return estimates.estimate(pending, estimates.learn(scored)).select("article_url", "estimated_sentiment")


def score_articles_with_model(spark: SparkSession, folder: str, make_scorer: Callable, model_version: str,
                              store: TableStore | None = None, cap: int | None = None, at_once: int = 8) -> DataFrame:
    """Score the pending texts live with a caller-supplied model.

    ``make_scorer`` builds, once per task, a callable from prompt to reply
    text; up to ``at_once`` calls of a task run at the same time, so it must
    allow that. Each article gets one call, and a second one with the retry
    prompt if the reply is unusable; its score row follows from the two.

    Prompts are a pure function of the stored tables, which this job does not
    change; the replies are not (a model may answer differently when a task
    is re-run), so each round of calls is written once and read back.
    """
    st = open_store(spark, folder, store, "live-score")
    pending = scoring.pending_articles(st.read("url_text"), st.read("article_sentiments"), cap)
    prompts = scoring.build_prompts(pending.dropDuplicates(["article_url"]))
    first = write_batch(scoring.call_scorer(prompts, make_scorer, model_version, at_once=at_once), f"{st.root}/_live/calls-1")
    checked = replies.with_parse(first.withColumn("repaired", replies.repair(F.col("reply"))))
    unusable = checked.where(F.col("error").isNotNull() | ~F.col("parsed")).select("article_url")
    retry = (prompts.join(unusable, "article_url", "left_semi")
             .select("article_url", F.col("retry_prompt").alias("prompt")))
    second = write_batch(scoring.call_scorer(retry, make_scorer, model_version, at_once=at_once)
                         .withColumn("attempt", F.lit(2)), f"{st.root}/_live/calls-2")
    return scoring.score_replies(first.unionByName(second)).drop("error_type", "batch_id")
