"""Pipeline-health jobs over the stored batch health rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import health
from tidemark.plans.common import load

# DuckDB forms of the daily reports, used as independent checks.
DAILY_TOTALS_SQL = """
SELECT date, sum(total_articles) AS total_articles, sum(successful_scrapes) AS successful_scrapes,
       sum(failed_scrapes) AS failed_scrapes, avg(avg_processing_time) AS avg_processing_time
FROM processing_metrics GROUP BY date
"""

DAILY_ERRORS_SQL = """
SELECT date, e.error_type AS error_type, sum(e.count) AS error_count
FROM (SELECT date, unnest(errors) AS e FROM processing_metrics)
WHERE e IS NOT NULL GROUP BY date, e.error_type
"""

DAILY_ERROR_SUMMARY_SQL = f"""
SELECT date, list({{'error_type': error_type, 'count': error_count}}
                 ORDER BY error_count DESC NULLS LAST, error_type ASC NULLS LAST) AS error_summary
FROM ({DAILY_ERRORS_SQL}) GROUP BY date
"""

DAILY_SOURCE_SUMMARY_SQL = """
SELECT date, list(s ORDER BY s.source ASC NULLS LAST, s.success_rate ASC NULLS LAST) AS source_stats_summary
FROM (SELECT date, unnest(source_stats) AS s FROM processing_metrics) WHERE s IS NOT NULL GROUP BY date
"""

LATEST_DAYS_SQL = f"SELECT * FROM ({DAILY_TOTALS_SQL}) ORDER BY date DESC LIMIT 30"

DAILY_HEALTH_REPORT_SQL = f"""
WITH days AS ({LATEST_DAYS_SQL})
SELECT days.*, e.error_summary, s.source_stats_summary
FROM days LEFT JOIN ({DAILY_ERROR_SUMMARY_SQL}) e ON days.date = e.date
          LEFT JOIN ({DAILY_SOURCE_SUMMARY_SQL}) s ON days.date = s.date
ORDER BY days.date DESC
"""

WORST_SOURCES_SQL = f"""
WITH days AS ({LATEST_DAYS_SQL}),
obs AS (SELECT s.source AS source, s.success_rate AS r
        FROM (SELECT unnest(source_stats) AS s FROM processing_metrics
              WHERE date IN (SELECT date FROM days)) WHERE s IS NOT NULL),
m AS (SELECT source, avg(r) AS mean_rate FROM obs GROUP BY source)
SELECT source, 100 * mean_rate AS success_pct,
       CASE WHEN mean_rate < 0.5 THEN 'low' WHEN mean_rate < 0.75 THEN 'middle' ELSE 'high' END AS band
FROM m WHERE mean_rate IS NOT NULL AND mean_rate <> 0
ORDER BY mean_rate, source LIMIT 20
"""

SOURCE_MEAN_RATE_SQL = f"""
WITH days AS ({LATEST_DAYS_SQL}),
obs AS (SELECT s.source AS source, s.success_rate AS r
        FROM (SELECT unnest(source_stats) AS s FROM processing_metrics
              WHERE date IN (SELECT date FROM days)) WHERE s IS NOT NULL)
SELECT source, avg(r) AS mean_rate FROM obs GROUP BY source
"""

ERROR_DISTRIBUTION_SQL = f"""
WITH days AS ({LATEST_DAYS_SQL}),
obs AS (SELECT e.error_type AS error_type, e.count AS c
        FROM (SELECT unnest(errors) AS e FROM processing_metrics
              WHERE date IN (SELECT date FROM days)) WHERE e IS NOT NULL)
SELECT error_type, sum(c) AS total_count FROM obs GROUP BY error_type
"""


def _metrics(spark, folder):
    return load(spark, folder, "processing_metrics")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: summed counts and the unweighted mean time per article."""
    return health.daily_totals(_metrics(spark, folder))


def daily_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per (date, error_type): summed error counts."""
    return health.daily_errors(_metrics(spark, folder))


def daily_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: its error types and counts, largest first."""
    return health.daily_error_summary(_metrics(spark, folder))


def daily_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: all per-batch source success rates."""
    return health.daily_source_summary(_metrics(spark, folder))


def latest_days(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Daily totals of the ``n`` latest dates with data, newest first."""
    return health.latest_days(_metrics(spark, folder), n)


def daily_health_report(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """The dashboard's daily health table."""
    return health.daily_health_report(_metrics(spark, folder), n)


def error_distribution(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Total failures per error type over the health table's days."""
    return health.error_distribution(_metrics(spark, folder), n)


def source_mean_rate(spark: SparkSession, folder: str, n: int = 30) -> DataFrame:
    """Mean of per-batch success rates per source over the health table's days."""
    return health.source_mean_rate(_metrics(spark, folder), n)


def worst_sources(spark: SparkSession, folder: str, n: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` sources with the lowest non-zero mean success rate."""
    return health.worst_sources(source_mean_rate(spark, folder, n), k)
