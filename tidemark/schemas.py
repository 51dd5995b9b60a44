"""Declared schemas of every stored table and landed payload.

Tables are always read and written under these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

ASPECTS = ("price", "adoption", "regulation", "technology")

_ASPECT = T.StructType([
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("relevant", T.BooleanType()),
])

SENTIMENT_ASPECTS = T.StructType([T.StructField(a, _ASPECT) for a in ASPECTS])

ERROR_COUNT = T.StructType([
    T.StructField("error_type", T.StringType()),
    T.StructField("count", T.LongType()),
])

SOURCE_RATE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("success_rate", T.DoubleType()),
])


def _strings(*names):
    return [T.StructField(n, T.StringType()) for n in names]


TABLES = {
    "api_payloads": T.StructType([
        T.StructField("payload_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    "news_raw": T.StructType(_strings(
        "source", "title", "author", "description", "url", "publishedAt", "uploadedAt")),
    "posts_raw": T.StructType(
        _strings("id", "author", "author_display_name", "content")
        + [T.StructField("created_at", T.TimestampType())]
        + _strings("url", "language", "card_url", "card_title", "card_description", "card_provider")
        + [T.StructField("tags", T.ArrayType(T.StringType()))]),
    "prices_raw": T.StructType(_strings("price", "timestamp")),
    "trends_data": T.StructType([
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("bitcoin", T.DoubleType()),
        T.StructField("isPartial", T.BooleanType()),
    ]),
    "blacklisted_urls": T.StructType(_strings("url")),
    "domain_strategies": T.StructType(
        _strings("domain", "strategies") + [T.StructField("seq", T.LongType())]),
    "url_text": T.StructType(_strings(
        "url", "text", "status_code", "success", "retry_count", "scraping_method")),
    "fetch_attempts": T.StructType([
        T.StructField("url", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]),
    "model_replies": T.StructType([
        T.StructField("article_url", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("reply", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]),
    "article_sentiments": T.StructType([
        T.StructField("article_url", T.StringType()),
        T.StructField("overall_sentiment", T.DoubleType()),
        T.StructField("confidence_score", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("sentiment_aspects", SENTIMENT_ASPECTS),
        T.StructField("raw_analysis", T.StringType()),
    ]),
    "processing_metrics": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("total_articles", T.LongType()),
        T.StructField("successful_scrapes", T.LongType()),
        T.StructField("failed_scrapes", T.LongType()),
        T.StructField("avg_processing_time", T.DoubleType()),
        T.StructField("errors", T.ArrayType(ERROR_COUNT)),
        T.StructField("source_stats", T.ArrayType(SOURCE_RATE)),
    ]),
    "hourly_metrics": T.StructType([
        T.StructField("hour", T.TimestampType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("price_sentiment", T.DoubleType()),
        T.StructField("article_count", T.LongType()),
        T.StructField("btc_price", T.DoubleType()),
    ]),
    "trends": T.StructType([
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("bitcoin", T.DoubleType()),
    ]),
}

TABLES["fetched_replies"] = TABLES["model_replies"]

# Rows as each ingest stream took them in, with the payload they came from.
_PAYLOAD = [T.StructField("payload_id", T.LongType())]
TABLES |= {
    "news_stream": T.StructType(_PAYLOAD + TABLES["news_raw"].fields),
    "posts_stream": T.StructType(_PAYLOAD + [T.StructField("position", T.IntegerType())] + TABLES["posts_raw"].fields),
    "price_stream": T.StructType(_PAYLOAD + TABLES["prices_raw"].fields),
}

# Score rows as the scoring stream derived them, failed ones with their error.
TABLES["stream_scores"] = T.StructType(
    [f for f in TABLES["article_sentiments"].fields if f.name not in ("sentiment_aspects", "raw_analysis")]
    + [T.StructField(f"{a}_{f.name}", f.dataType) for a in ASPECTS for f in _ASPECT.fields]
    + [T.StructField("raw_analysis", T.StringType()), T.StructField("error_type", T.StringType()), T.StructField("batch_id", T.LongType())])

# Every known article with its state, built from the feeds, the scrapes and the scores.
TABLES["articles"] = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("post_count", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("overall_sentiment", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# Rows that later jobs would skip or misread, as JSON, one for each rule that they break.
TABLES["quarantine"] = T.StructType(_strings("table_name", "rule", "row"))

# How far estimated scores were off on texts kept out of the learning, one row for each run.
TABLES["estimate_errors"] = T.StructType([
    T.StructField("learned_texts", T.LongType()),
    T.StructField("held_out_texts", T.LongType()),
    T.StructField("mean_error", T.DoubleType()),
    T.StructField("mean_error_of_guess", T.DoubleType()),
])

# Tables stored in one folder for each UTC day of a column.
DIVIDED_BY_DAY = {"article_sentiments": "timestamp"}

# Landed payload bodies, only the fields the jobs read.
NEWS_PAYLOAD = T.StructType([
    T.StructField("articles", T.ArrayType(T.StructType([
        T.StructField("source", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
    ]))),
])

POSTS_PAYLOAD = T.StructType([
    T.StructField("statuses", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("account", T.StructType([
            T.StructField("username", T.StringType()),
            T.StructField("display_name", T.StringType()),
        ])),
        T.StructField("card", T.StructType([
            T.StructField("url", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("provider_name", T.StringType()),
        ])),
        T.StructField("tags", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("url", T.StringType()),
        ]))),
    ]))),
])
