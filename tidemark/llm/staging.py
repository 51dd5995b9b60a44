"""Intermediate tables, and columns that operators carry along."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import session


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the time of a block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    What follows starts from the written files: a lost executor costs no
    earlier work, and rows keep the values they were written with.
    """
    spark = df.sparkSession
    path = session.run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``pos``, each row's place from 0 in its ``group`` by ``order``, and ``size``, the group's number of rows.

    Rows are sorted over all partitions at once, so a group may span many of
    them; only its count in each partition is added up in one place.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows, part = staged(ordered.withColumn("at", F.monotonically_increasing_id()), "sorted"), F.shiftright("at", 33)
    counts = rows.groupBy(F.col(group).alias("of"), part.alias("in")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy("of")
    before = F.coalesce(F.sum("n").over(whole.orderBy("in").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("of", "in", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return (rows.join(starts, F.col(group).eqNullSafe(F.col("of")) & (part == F.col("in")))
            .withColumn("pos", F.col("at") + F.col("shift")).drop("of", "in", "at", "shift"))


def packed(documents: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one struct named rest."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("doc_id", "text")]
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("rest"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns in their order again; n_chars follows the text."""
    length = F.length("text").cast("long").alias("n_chars")
    return df.select(*(F.col(c) if c in ("doc_id", "text") else length if c == "n_chars" else F.col("rest")[c].alias(c) for c in columns))
