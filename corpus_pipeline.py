"""From stored documents to token ids: five stages, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.llm.decontaminate import decontaminate
from tidemark.llm.jobs import vocabulary
from tidemark.llm.pieces import encode
from tidemark.llm.private_data import masked_documents
from tidemark.llm.quality import judge_documents
from tidemark.llm.set_similarity import similar_documents
from tidemark.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    text = {"text": F.col("clean_text").alias("text"), "n_chars": F.length("clean_text").cast("long").alias("n_chars")}
    return judge_documents(docs).where("kept").select(*(text.get(c, F.col(c)) for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents, the one with the smallest doc_id; documents without doc_id stay."""
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of benchmark items; a document mostly made of them is dropped."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data masked."""
    return masked_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_documents),
    ("similar documents", one_of_each_group),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_private_data),
    ("token ids", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    session.prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
