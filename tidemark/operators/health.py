"""Pipeline-health reports over the stored batch health rows.

``processing_metrics`` holds one row per scoring batch.  The daily reports are
group-bys by date; the dashboard table keeps the ``n`` latest dates that have
data, so those dates are chosen first (a top-``n`` of a per-date rollup) and
only their rows are unnested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_COLUMNS = ["date", "total_articles", "successful_scrapes", "failed_scrapes", "avg_processing_time"]


def daily_totals(metrics: DataFrame) -> DataFrame:
    """Per date: summed counts and the unweighted mean of the batch mean times."""
    return metrics.groupBy("date").agg(
        F.sum("total_articles").alias("total_articles"),
        F.sum("successful_scrapes").alias("successful_scrapes"),
        F.sum("failed_scrapes").alias("failed_scrapes"),
        F.avg("avg_processing_time").alias("avg_processing_time"))


def daily_errors(metrics: DataFrame) -> DataFrame:
    """Unnested error counts summed per (date, error_type); NULL elements dropped."""
    return (metrics.select("date", F.explode("errors").alias("e"))
            .where(F.col("e").isNotNull())
            .groupBy("date", F.col("e.error_type").alias("error_type"))
            .agg(F.sum("e.count").alias("error_count")))


def _count_desc_type_asc(a: Column, b: Column) -> Column:
    """Comparator: count descending (NULL last), then error_type ascending (NULL last)."""
    by_count = (F.when(a["count"].isNull() & b["count"].isNull(), 0)
                .when(a["count"].isNull(), 1).when(b["count"].isNull(), -1)
                .when(a["count"] > b["count"], -1).when(a["count"] < b["count"], 1)
                .otherwise(0))
    by_type = (F.when(a["error_type"].isNull() & b["error_type"].isNull(), 0)
               .when(a["error_type"].isNull(), 1).when(b["error_type"].isNull(), -1)
               .when(a["error_type"] < b["error_type"], -1).when(a["error_type"] > b["error_type"], 1)
               .otherwise(0))
    return F.when(by_count != 0, by_count).otherwise(by_type)


def _source_then_rate(a: Column, b: Column) -> Column:
    """Comparator: source ascending, then success_rate ascending, NULLs last."""
    def asc(x: Column, y: Column) -> Column:
        return (F.when(x.isNull() & y.isNull(), 0).when(x.isNull(), 1).when(y.isNull(), -1)
                .when(x < y, -1).when(x > y, 1).otherwise(0))
    first = asc(a["source"], b["source"])
    return F.when(first != 0, first).otherwise(asc(a["success_rate"], b["success_rate"]))


def daily_error_summary(metrics: DataFrame) -> DataFrame:
    """Per date: every error type with its count, largest first."""
    entries = daily_errors(metrics).select(
        "date", F.struct("error_type", F.col("error_count").alias("count")).alias("e"))
    return entries.groupBy("date").agg(
        F.array_sort(F.collect_list("e"), _count_desc_type_asc).alias("error_summary"))


def daily_source_summary(metrics: DataFrame) -> DataFrame:
    """Per date: every batch's per-source rate, repeats kept, sorted by source then rate."""
    entries = (metrics.select("date", F.explode("source_stats").alias("s"))
               .where(F.col("s").isNotNull()))
    return entries.groupBy("date").agg(
        F.array_sort(F.collect_list("s"), _source_then_rate).alias("source_stats_summary"))


def latest_days(metrics: DataFrame, n: int = 30) -> DataFrame:
    """Daily totals of the ``n`` latest dates that have data, newest first."""
    return daily_totals(metrics).orderBy(F.col("date").desc()).limit(n)


def daily_health_report(metrics: DataFrame, n: int = 30) -> DataFrame:
    """The dashboard's daily table: the ``n`` latest dates with their error
    summary and source-rate list (NULL when the date has none)."""
    days = latest_days(metrics, n)
    # only the chosen dates' batch rows are unnested: at most n dates
    chosen = metrics.join(days.select("date"), "date", "left_semi")
    return (days
            .join(daily_error_summary(chosen), "date", "left")
            .join(daily_source_summary(chosen), "date", "left")
            .select(*TOTAL_COLUMNS, "error_summary", "source_stats_summary")
            .orderBy(F.col("date").desc()))


def _shown(metrics: DataFrame, n: int) -> DataFrame:
    """The batch rows of the ``n`` latest dates with data."""
    return metrics.join(metrics.select("date").distinct().orderBy(F.col("date").desc()).limit(n), "date", "left_semi")


def error_distribution(metrics: DataFrame, n: int = 30) -> DataFrame:
    """Total count per error type over the ``n`` dates of the daily report."""
    return (daily_errors(_shown(metrics, n)).groupBy("error_type").agg(F.sum("error_count").alias("total_count")))


def source_mean_rate(metrics: DataFrame, n: int = 30) -> DataFrame:
    """Unweighted mean of per-batch success rates per source over the ``n`` dates of the daily report."""
    return (_shown(metrics, n).select(F.explode("source_stats").alias("s")).where(F.col("s").isNotNull())
            .groupBy(F.col("s.source").alias("source")).agg(F.avg("s.success_rate").alias("mean_rate")))


def worst_sources(mean_rates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lowest non-zero mean rates, as percentages with a band."""
    rate = F.col("mean_rate")
    band = F.when(rate < 0.5, "low").when(rate < 0.75, "middle").otherwise("high")
    return (mean_rates.where(rate.isNotNull() & (rate != 0))
            .orderBy(rate.asc(), F.col("source").asc())
            .limit(k)
            .select("source", (100 * rate).alias("success_pct"), band.alias("band")))
