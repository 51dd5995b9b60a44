"""Token sequences in training order, as binary files with records of one size.

Every sequence gets a slot in a keyed random order of all sequences. The order is
a permutation that is computed, not stored: a Feistel network on the least even
number of bits that holds all numbers, applied again to results beyond the last
slot. A training run reads the files from front to back, and finds the place
to resume at from the slot alone: file ``slot // per_shard``, record
``slot % per_shard``.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import session
from tidemark.llm.words import mixed, slices

#: How text is cut before byte pairs are merged. Of several white space characters before
#: a word, the last one belongs to the word. A look-ahead for this would slow down the whole
#: pattern, so texts are parted there first.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PARTING = re.compile(f"[{_WHITE}](?=[{_WHITE}][^{_WHITE}])")
#: Ends each record, so that it holds a whole number of 16-bit values.
RECORD_END = "\n\n"
#: Document id, offset of the first token in it, and number of tokens, before the tokens.
HEAD = np.dtype([("doc_id", "<i8"), ("at", "<i8"), ("n_tokens", "<i4")])

_U = np.uint64


def slots(numbers: np.ndarray, total: int, key: int, rounds: int = 4) -> np.ndarray:
    """The slot of each number below ``total``: a permutation of 0 to ``total - 1``."""
    half = _U(max(1, (total - 1).bit_length() + 1 >> 1))
    low = _U((1 << int(half)) - 1)
    out = numbers.astype(_U)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for i in range(rounds):
            left, right = right, left ^ (mixed(right + _U((key * 0x9E3779B97F4A7C15 + i * 0xD1B54A32D192ED03) % 2**64)) & low)
        out[todo] = left << half | right
        todo = todo[out[todo] >= total]
    return out.astype(np.int64)


def _coding(ranks: bytes) -> tuple[tiktoken.Encoding, int]:
    """The byte-pair coding of a vocabulary file, and its first free id."""
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("shards", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={}), len(pairs)


def _tokens(coding: tiktoken.Encoding, text: str | None) -> list[int]:
    """The tokens of a text; none for null."""
    out, at = [], 0
    for parting in PARTING.finditer(text or ""):
        out += coding.encode_ordinary(text[at : parting.end()])
        at = parting.end()
    rest = coding.encode_ordinary(text[at:] if text else "")
    return out + rest if out else rest


def _sequences(batches: Iterator[pa.RecordBatch], ranks: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Heads and tokens of the sequences of one task: its documents one after another, each with an end token."""
    coding, end = _coding(ranks)
    held, ids, starts = np.zeros(0, np.uint16), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def cut(n: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(n) * length
        of = np.searchsorted(starts, at, "right") - 1
        heads = np.zeros(n, HEAD)
        heads["doc_id"], heads["at"] = ids[of], at - starts[of]
        heads["n_tokens"] = np.minimum(length, len(held) - at)
        return heads, np.pad(held[: n * length], (0, max(0, n * length - len(held))), constant_values=end).reshape(n, length)

    for part in (p for b in batches for p in slices(b, "text")):
        rows = [np.array([*_tokens(coding, t), end], np.uint16) for t in part["text"].to_pylist()]
        at = len(held) + np.concatenate([[0], np.cumsum([len(r) for r in rows])[:-1]])
        held = np.concatenate([held, *rows])
        ids, starts = np.concatenate([ids, part["doc_id"].fill_null(-1).to_numpy()]), np.concatenate([starts, at])
        if n := len(held) // length:
            yield cut(n)
            last = np.searchsorted(starts, n * length, "right") - 1
            held, ids, starts = held[n * length :], ids[last:], starts[last:] - n * length
    if len(held):
        yield cut(1)


def write_shards(documents: DataFrame, folder: str, ranks_path: str, key: int, length: int = 512, per_shard: int = 16384) -> int:
    """Tokenise documents and write all sequences in training order; returns their number.

    ``documents`` needs doc_id and text, and must be a stored table, whose
    partitions are the same each time it is read: it is read once to number the
    sequences and once to write them. ``ranks_path`` is a byte-pair vocabulary
    of fewer than 65,536 tokens, a file that the driver reads; the first free id
    ends each document and fills up the last sequence of a partition. ``folder``
    must not exist yet. Shard ``k`` is the one file in ``shard=k``; ``read_shards``
    tells how it is laid out. Null and empty texts are an end token alone, and a null
    doc_id is stored as -1.
    """
    spark = documents.sparkSession
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding, _ = _coding(ranks.value)
        tokens = sum(len(_tokens(coding, t.as_py())) + 1 for b in batches for t in b["text"])
        yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([-(-tokens // length)])], ["task", "n"])

    # a row for each partition of the table
    counts = {r.task: r.n for r in texts.mapInArrow(count, "task long, n long").collect()}
    total, firsts = 0, {}
    for task in sorted(counts):
        firsts[task] = total
        total += counts[task]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        at = firsts.get(task, 0)
        for heads, tokens in _sequences(batches, ranks.value, length):
            slot = slots(np.arange(at, at + len(heads)), total, key)
            at += len(heads)
            records = np.concatenate([heads.view(np.uint8).reshape(len(heads), -1), tokens.view(np.uint8).reshape(len(heads), -1)], axis=1)
            offsets = np.arange(len(heads) + 1, dtype=np.int32) * records.shape[1]
            yield pa.record_batch([
                pa.array(slot // per_shard), pa.array(slot),
                pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(records))])],
                ["shard", "slot", "record"])
        if at != firsts.get(task, 0) + counts.get(task, 0):
            raise RuntimeError("the documents changed between numbering and writing")

    (texts.mapInArrow(place, "shard long, slot long, record binary")
     .repartition(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("record").cast("string").alias("record"))  # the bytes stay as they are
     .write.partitionBy("shard").option("lineSep", RECORD_END).text(folder))
    return total


def read_shards(df: DataFrame, length: int = 512, per_shard: int = 16384) -> DataFrame:
    """The records of shard files, given as Spark's ``binaryFile`` source reads them.

    A record is HEAD, then ``length`` 16-bit tokens, then RECORD_END, so record i
    of a file begins at i times this size. Returns slot, doc_id and at (the document of the
    first token and its place there), n_tokens, and tokens: 16-bit numbers, least byte
    first, without padding.
    """
    record = np.dtype([("head", HEAD), ("tokens", "<u2", length), ("end", "S2")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"]):
                rows = np.frombuffer(content.as_buffer(), record)
                head, sizes = rows["head"], rows["head"]["n_tokens"]
                tokens = np.ascontiguousarray(rows["tokens"][np.arange(length) < sizes[:, None]])
                offsets = np.concatenate([[0], np.cumsum(sizes) * 2]).astype(np.int32)
                yield pa.record_batch([
                    pa.array(shard * per_shard + np.arange(len(rows))), pa.array(head["doc_id"].copy()), pa.array(head["at"].copy()), pa.array(sizes.copy()),
                    pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])],
                    ["slot", "doc_id", "at", "n_tokens", "tokens"])

    return df.select(F.col("shard").cast("long"), "content").mapInArrow(parse, "slot long, doc_id long, at long, n_tokens int, tokens binary")


def training_order(documents: DataFrame, ranks_path: str, key: int, length: int = 512, per_shard: int = 16384) -> DataFrame:
    """Write the shards of ``documents`` to a new shared folder and read them back."""
    spark = documents.sparkSession
    folder = session.run_folder(spark, "shards")
    write_shards(documents, folder, ranks_path, key, length, per_shard)
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary, shard long").load(folder)
    return read_shards(files, length, per_shard)
