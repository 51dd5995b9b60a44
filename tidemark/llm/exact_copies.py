"""Exact copies of documents, found by a stream whose state is kept for good."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.staging import settings
from tidemark.sources.tables import is_directory

#: State lives in RocksDB files on the executors' disks and is saved with the stream's checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # without reserved space for logs: there is one store for each partition, and most are small
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Bits that tell which digests may have copies; 512 KB, whatever the number of documents.
FLAGS = 1 << 22


def folded(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # ASCII alone, where the faster lower() does the same
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(rows: DataFrame, digest) -> DataFrame:
    """Every document's id, text and digest, and where its text is stored: the file and the row in it."""
    return (rows.select(F.col("doc_id").cast("long"), folded(F.col("text")).alias("text"),
                        F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
            .withColumn("digest", digest(F.col("text"))))


def _maybe_copied(copies: DataFrame) -> Column:
    """True for every digest in ``copies`` and a few others, told by a fixed number of bits.

    Texts without copies thus stay where they are. Full bits let more of them through, never fewer.
    """
    bit = lambda digest: F.pmod(F.xxhash64(digest), F.lit(FLAGS))
    marks = copies.select(bit("digest").alias("bit")).groupBy(F.expr("bit div 64").alias("id")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("flags"))
    every = copies.sparkSession.range(FLAGS // 64).join(marks, "id", "left").select("id", F.coalesce("flags", F.lit(0)).alias("flags"))
    table = every.agg(F.array_sort(F.collect_list(F.struct("id", "flags")))["flags"].alias("flags")).scalar()
    return F.getbit(F.get(table, (bit("digest") / 64).cast("int")), (bit("digest") % 64).cast("int")) == 1


def exact_copies(spark: SparkSession, path: str, store: str, digest=text_digest) -> DataFrame:
    """Group the documents stored at ``path`` by equal text, and say which one of each group stays.

    Texts are equal when identical after lower-casing A-Z; a null text is an
    empty one. Of each group the row with the largest doc_id stays. Between
    repeated rows with one doc_id, the last stored row stays; rows without
    doc_id give way to all others. An empty table gives no rows, and further
    columns are not read.

    New files are read as a stream. Its state keeps, for every digest ever
    seen, the number of rows and the doc_id and place of the row that stays;
    it never expires, so a document that arrives years later still meets its
    copy. Call again with the same ``store`` to take in files added since.

    Equal digests alone prove nothing: all documents whose digest was met more
    than once are read again and compared byte by byte. Where a digest covers
    different texts, its documents are grouped by the texts themselves.

    Returns doc_id, keep_id, group_size, kept and digest for every document.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        arriving = reader.parquet(path)
    else:
        folder, name = path.rsplit("/", 1)
        arriving = reader.option("pathGlobFilter", name).parquet(folder)
    met = (_located(arriving, digest).groupBy("digest")
           .agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("group_size")))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/met/batch={batch}")  # a repeated batch replaces its own rows

    with settings(spark, STATE_SETTINGS):
        query = (met.writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{store}/state").trigger(availableNow=True).start())
        query.awaitTermination()

    documents = _located(spark.read.schema(schema).parquet(path), digest)
    saved = spark.read.schema("digest string, keep struct<doc_id: long, place: struct<file_path: string, row_index: long>>, group_size long")
    latest = (saved.parquet(f"{store}/met").where("group_size > 1").groupBy("digest")
              .agg(F.max(F.struct("group_size", "keep")).alias("last")).select("digest", "last.*"))
    latest.write.mode("overwrite").parquet(f"{store}/copies")
    copies = spark.read.schema(latest.schema).parquet(f"{store}/copies")

    texts = documents.where(_maybe_copied(copies)).groupBy("digest", "text")
    several = texts.agg(F.max(F.struct("doc_id", "place")).alias("keep"), F.count("*").alias("group_size"))
    mixed = several.groupBy("digest").count().where("count > 1").select("digest")
    mixed.write.mode("overwrite").parquet(f"{store}/mixed")
    mixed = spark.read.schema("digest string").parquet(f"{store}/mixed")

    if mixed.isEmpty():
        return _judged(documents.drop("text").join(copies, "digest", "left"))
    apart = several.join(mixed, "digest", "left_semi")
    return _judged(documents.join(mixed, "digest", "left_anti").drop("text").join(copies, "digest", "left").unionByName(
        documents.join(apart, ["digest", "text"]).drop("text")))


def _judged(rows: DataFrame) -> DataFrame:
    alone = F.col("keep").isNull()
    return rows.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("place") == F.col("keep.place"))).alias("kept"), "digest")
