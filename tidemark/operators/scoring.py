"""Scoring article text: work queue, prompts, replies, score rows and batch health.

A scorer (a language model) answers each prompt with a JSON reply.  Replies
are recorded in a ``model_replies`` table (one row per article and attempt)
and everything after the call is column expressions: repair, strict parse,
typed scores, one retry for an unusable first reply, and a failure row
otherwise.  Exactly one score row leaves per article.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import replies
from tidemark.functions.urls import url_domain
from tidemark.schemas import ASPECTS, ERROR_COUNT, SOURCE_RATE

FAILED_VERSION = "failed"
CALL_ERROR = "Exception"  # the error type of an article whose calls all failed

ASPECT_COLUMNS = [c for a in ASPECTS for c in (f"{a}_sentiment", f"{a}_relevant")]
SCORE_COLUMNS = (["article_url", "overall_sentiment", "confidence_score", "timestamp", "model_version"]
                 + ASPECT_COLUMNS + ["raw_analysis"])

# The scoring request: fixed instructions followed by the whole article.
PROMPT_INSTRUCTIONS = (
    "You rate how a news article bears on the bitcoin market.\n"
    "Reply with a single JSON object and nothing else, with these keys:\n"
    '  "overall_sentiment": a number from -1.0 (very negative) to 1.0 (very positive),\n'
    '  "confidence_score": a number from 0.0 to 1.0 saying how sure you are,\n'
    '  "aspects": an object with the keys "price", "adoption", "regulation" and '
    '"technology", each an object {"sentiment": number from -1.0 to 1.0, '
    '"relevant": true or false}.\n'
    "Judge only what the article says.\n\n"
    "Article:\n")
# The shorter request sent once after an unusable reply.
RETRY_INSTRUCTIONS = (
    "Answer with the JSON object only, no prose and no markdown: "
    '{"overall_sentiment": <-1.0..1.0>, "confidence_score": <0.0..1.0>, '
    '"aspects": {"price"|"adoption"|"regulation"|"technology": '
    '{"sentiment": <number>, "relevant": <true|false>}}}\n'
    "Article:\n")


def spread_aspects(scores: DataFrame) -> DataFrame:
    """Stored score rows with ``sentiment_aspects`` spread into eight columns."""
    cols = []
    for a in ASPECTS:
        cols += [F.col(f"sentiment_aspects.{a}.sentiment").alias(f"{a}_sentiment"),
                 F.col(f"sentiment_aspects.{a}.relevant").alias(f"{a}_relevant")]
    return scores.select("article_url", "overall_sentiment", "confidence_score", "timestamp",
                         "model_version", *cols, "raw_analysis")


def nest_aspects(rows: DataFrame) -> DataFrame:
    """Score rows with eight aspect columns folded back into ``sentiment_aspects``."""
    aspects = F.struct(*[F.struct(F.col(f"{a}_sentiment").alias("sentiment"),
                                  F.col(f"{a}_relevant").alias("relevant")).alias(a) for a in ASPECTS])
    return rows.select("article_url", "overall_sentiment", "confidence_score", "timestamp",
                       "model_version", aspects.alias("sentiment_aspects"), "raw_analysis")


def is_failed() -> Column:
    """True for failed score rows (version exactly 'failed') and rows without an overall score."""
    return F.col("model_version").eqNullSafe(FAILED_VERSION) | F.col("overall_sentiment").isNull()


def keep_good_scores(scores: DataFrame) -> DataFrame:
    """Scores without the failed ones; those articles become pending again."""
    return scores.where(~is_failed())


def pending_articles(scraped: DataFrame, scores: DataFrame, cap: int | None = None) -> DataFrame:
    """Successful scrapes ('True' exactly, text present) without any score row.

    Not deduplicated: a URL stored twice gives two rows.  With ``cap``, the
    first ``cap`` rows by (article_url, article_text).
    """
    scored = scores.select(F.col("article_url").alias("url")).where(F.col("url").isNotNull()).distinct()
    rows = (scraped.where((F.col("success") == "True") & F.col("text").isNotNull())
            .select("url", "text")
            .join(scored, "url", "left_anti")
            .select(F.col("url").alias("article_url"), F.col("text").alias("article_text")))
    if cap is not None:
        rows = rows.orderBy("article_url", "article_text").limit(cap)
    return rows


def build_prompts(pending: DataFrame) -> DataFrame:
    """The scoring request and the shorter retry request for each pending article."""
    text = F.col("article_text")
    return pending.select("article_url",
                          F.concat(F.lit(PROMPT_INSTRUCTIONS), text).alias("prompt"),
                          F.concat(F.lit(RETRY_INSTRUCTIONS), text).alias("retry_prompt"))


def repaired_replies(recorded: DataFrame) -> DataFrame:
    """One row per distinct (article_url, attempt) with a reply, repaired."""
    return (recorded.where(F.col("reply").isNotNull())
            .select("article_url", "attempt", "reply").distinct()
            .select("article_url", "attempt", replies.repair(F.col("reply")).alias("repaired")))


def parse_repaired(repaired: DataFrame) -> DataFrame:
    """Strict parse of each repaired reply, with the picked score fields as JSON text."""
    return (replies.with_parse(repaired)
            .select("article_url", "attempt", "parsed", "overall", "confidence", "aspects"))


def normalize_parsed(parsed: DataFrame) -> DataFrame:
    """Typed, clamped scores and aspects (or an error type) for parsed replies."""
    out = replies.with_normalize(parsed.where(F.col("parsed")))
    return out.select("article_url", "attempt", "overall_sentiment", "confidence_score",
                      *ASPECT_COLUMNS, "error_type")


def score_replies(recorded: DataFrame, zero_is_missing: bool = True) -> DataFrame:
    """Exactly one score row per article from its recorded calls.

    Attempt 1 is used if usable (no call error, a strict single object), else
    attempt 2 if usable; with neither the article fails with 'Exception'.  A
    used reply whose scores do not convert fails with that error type and is
    not retried.  Failed rows have NULL scores, version 'failed' and the
    article's latest call time.  ``zero_is_missing`` is passed to the field
    picking (see :func:`tidemark.functions.replies.with_parse`).

    Every call is converted before the per-article choice, so the choice is
    one aggregation (one shuffle, by article; at most two calls per article)
    and the output columns are plain references to its result.  Repeated
    identical call rows need no de-duplication: they cannot change the pick.
    An attempt recorded twice with different content counts by its latest
    recording (then the smaller reply text), so the pick never depends on
    row order.
    """
    calls = (recorded.select("article_url", "attempt", "reply", "error", "scored_at",
                             "model_version", "batch_id")
             .withColumn("repaired", replies.repair(F.col("reply"))))
    usable = "error IS NULL AND reply IS NOT NULL AND attempt <= 2"
    calls = (replies.with_parse(calls, usable=usable, zero_is_missing=zero_is_missing)
             .withColumn("usable", F.expr(f"({usable}) AND parsed")))
    calls = replies.with_normalize(calls)
    score_cols = ["overall_sentiment", "confidence_score"] + ASPECT_COLUMNS
    used = F.struct("attempt", "reply", "scored_at", "model_version", "error_type", *score_cols)
    per_article = (calls.groupBy("article_url")
                   .agg(F.min_by(used, F.when(F.col("usable"), F.struct(
                       "attempt", F.negative(F.unix_micros("scored_at")), "reply"))).alias("u"),
                        F.max("scored_at").alias("last_call"),
                        F.max("batch_id").alias("batch_id")))
    error_type = F.when(F.col("u").isNull(), F.lit(CALL_ERROR)).otherwise(F.col("u.error_type"))
    good = error_type.isNull()
    cols = [F.col("article_url"),
            F.when(good, F.col("u.overall_sentiment")).alias("overall_sentiment"),
            F.when(good, F.col("u.confidence_score")).alias("confidence_score"),
            F.when(good, F.col("u.scored_at")).otherwise(F.col("last_call")).alias("timestamp"),
            F.when(good, F.col("u.model_version")).otherwise(F.lit(FAILED_VERSION)).alias("model_version")]
    for a in ASPECTS:
        cols += [F.when(good, F.col(f"u.{a}_sentiment")).alias(f"{a}_sentiment"),
                 F.when(good, F.col(f"u.{a}_relevant")).otherwise(F.lit(False)).alias(f"{a}_relevant")]
    cols += [F.when(good, F.col("u.reply")).alias("raw_analysis"), error_type.alias("error_type"),
             F.col("batch_id")]
    return per_article.select(*cols)


def batch_error_counts(scored: DataFrame) -> DataFrame:
    """Failed articles per (batch_id, error_type)."""
    return (scored.where(F.col("error_type").isNotNull())
            .groupBy("batch_id", "error_type").agg(F.count(F.lit(1)).alias("count")))


def batch_source_rates(scored: DataFrame) -> DataFrame:
    """Share of non-failed articles per (batch_id, source domain)."""
    ok = (F.col("model_version") != FAILED_VERSION) | F.col("model_version").isNull()
    return (scored.groupBy("batch_id", url_domain(F.col("article_url")).alias("source"))
            .agg(F.avg(ok.cast("double")).alias("success_rate")))


def batch_metrics(scored: DataFrame, recorded: DataFrame) -> DataFrame:
    """One health row per batch: date of its latest call, counts, time per
    article (distinct calls' elapsed time over articles), error counts and
    per-source success rates (both in ascending key order)."""
    ok = (F.col("model_version") != FAILED_VERSION) | F.col("model_version").isNull()
    # one timing per (article, attempt); a call recorded twice counts by its latest recording
    calls = (recorded.groupBy("batch_id", "article_url", "attempt")
             .agg(F.max_by("elapsed_seconds", F.struct("scored_at", "elapsed_seconds")).alias("elapsed_seconds"),
                  F.max("scored_at").alias("scored_at")))
    timing = calls.groupBy("batch_id").agg(F.sum("elapsed_seconds").alias("elapsed"),
                                           F.max("scored_at").alias("last_call"))
    counts = scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("total_articles"),
                                            F.count_if(ok).alias("successful_scrapes"),
                                            F.count_if(~ok).alias("failed_scrapes"))
    errors = (batch_error_counts(scored)
              .groupBy("batch_id")
              .agg(F.sort_array(F.collect_list(F.struct("error_type", "count"))).alias("errors")))
    sources = (batch_source_rates(scored)
               .groupBy("batch_id")
               .agg(F.sort_array(F.collect_list(F.struct("source", "success_rate"))).alias("source_stats")))
    empty_errors = F.array().cast(T.ArrayType(ERROR_COUNT))
    empty_sources = F.array().cast(T.ArrayType(SOURCE_RATE))
    return (counts.join(timing, "batch_id", "left")
            .join(errors, "batch_id", "left")
            .join(sources, "batch_id", "left")
            .select("batch_id",
                    F.to_date("last_call").alias("date"),
                    "total_articles", "successful_scrapes", "failed_scrapes",
                    (F.col("elapsed") / F.col("total_articles")).alias("avg_processing_time"),
                    F.coalesce("errors", empty_errors).alias("errors"),
                    F.coalesce("source_stats", empty_sources).alias("source_stats")))


Scorer = Callable[[str], str]

CALL_SCHEMA = T.StructType([
    T.StructField("article_url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_seconds", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def call_scorer(prompts: DataFrame, make_scorer: Callable[[], Scorer], model_version: str,
                batch_id: int = 0, at_once: int = 8) -> DataFrame:
    """Send each prompt to a scorer, once, in Arrow batches on the executors.

    ``make_scorer`` is called once per task to build the client (it must be
    picklable); the returned callable maps a prompt to the raw reply text and
    may raise, which is recorded as the call's error.  A call mostly waits for
    the model, so each task has up to ``at_once`` calls open at a time, from as
    many threads.  Output rows have the ``model_replies`` layout for attempt 1.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = make_scorer()

        def call(url: str, prompt: str) -> tuple:
            start = time.monotonic()
            reply, error = None, None
            try:
                reply = scorer(prompt)
            except Exception as exc:  # the call's failure is data, not a job failure
                error = f"{type(exc).__name__}: {exc}"
            return url, 1, reply, error, time.monotonic() - start, datetime.now(timezone.utc), model_version, batch_id

        with ThreadPoolExecutor(at_once) as calls:
            for pdf in batches:
                yield pd.DataFrame(calls.map(call, pdf["article_url"], pdf["prompt"]), columns=CALL_SCHEMA.fieldNames())

    return prompts.select("article_url", "prompt").mapInPandas(run, CALL_SCHEMA)
