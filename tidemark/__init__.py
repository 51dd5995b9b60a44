"""tidemark: news and social-media sentiment against market prices, as Spark jobs.

The package turns landed API payloads, scraped article text and scorer replies
into stored tables, and derives the hourly sentiment-versus-price series, a
fear-and-greed index and pipeline-health reports from them.  Every operator is a
``DataFrame -> DataFrame`` function built from ``pyspark.sql.functions``; the
jobs in :mod:`tidemark.plans` load tables from a folder and compose them.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
