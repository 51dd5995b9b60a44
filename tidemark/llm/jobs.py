"""Jobs over the stored text tables; each takes (spark, folder).

Vocabulary files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.llm import pieces
from tidemark.llm.decontaminate import benchmark_passages
from tidemark.llm.exact_copies import exact_copies
from tidemark.llm.page_text import extract_pages
from tidemark.llm.private_data import private_spans
from tidemark.llm.quality import judge_documents
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.set_similarity import similar_documents
from tidemark.llm.shards import training_order
from tidemark.llm.url_templates import judge_urls

#: Key of the training order; another key gives another order.
ORDER_KEY = 20240131


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is taken from benchmark items, and from which."""
    found = benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", F.expr("aggregate(hits, 0L, (n, h) -> n + h.end - h.start)").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that these decode to."""
    model = vocabulary("piece_bpe_32k.model")
    return pieces.decode(pieces.encode(_table(spark, folder, "documents"), model), model)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page's address is allowed."""
    return judge_urls(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures, verdict and the text without failing lines for every document."""
    return judge_documents(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without words repeated from earlier ones, as counts and a digest."""
    left = remove_repeats(_table(spark, folder, "documents"), size=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of similar documents it belongs to."""
    return similar_documents(_table(spark, folder, "documents"), size=5, percent=75)


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document.

    The counts and base_sha256 cover what the fixed patterns find, and spans all.
    """
    joined = lambda spans: f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return private_spans(_table(spark, folder, "documents")).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        F.sha2(F.expr(joined("filter(spans, s -> s.base)")), 256).alias("base_sha256"), F.expr(joined("spans")).alias("spans"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All token sequences of the documents in training order, as written to shard files."""
    return training_order(_table(spark, folder, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"), ORDER_KEY)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    session.prepare(spark)
    found = exact_copies(spark, f"{folder}/documents.parquet", session.run_folder(spark, "copies"))
    return found.withColumnRenamed("digest", "text_sha256")
