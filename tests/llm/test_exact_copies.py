"""Exact copies against grouping in memory. All texts are made up for the tests."""

import hashlib
import string
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm.exact_copies import exact_copies

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = ["Same Text", "same text", "SAME TEXT", None, "", " ", "É", "é", "İ", "i", "K", "k", "long " * 300_000, "LONG " * 300_000, "Alone", "ÉA", "Éa"]
SCHEMA = "text string, doc_id long, digest string, keep int, count string"


def saved(spark, rows, folder=None, mode="error"):
    folder = folder or f"{tempfile.mkdtemp()}/documents.parquet"
    spark.createDataFrame([(t, i, "x", 1, None) for i, t in rows], SCHEMA).repartition(3).write.mode(mode).parquet(folder)
    return folder


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


def test_equal_texts_whatever_the_digest(spark):
    rows = list(enumerate(TEXTS * 3))
    path = saved(spark, rows)
    assert sorted(map(tuple, exact_copies(spark, path, tempfile.mkdtemp()).collect())) == expected(rows)
    # a digest of one character covers many different texts
    weak = exact_copies(spark, path, tempfile.mkdtemp(), digest=lambda text: F.substring(F.sha2(text, 256), 1, 1))
    assert sorted(tuple(r)[:4] for r in weak.collect()) == [r[:4] for r in expected(rows)]


def test_later_files_meet_the_state_of_earlier_ones(spark):
    rows, later, store = list(enumerate(TEXTS)), list(enumerate(TEXTS[::2], 100)), tempfile.mkdtemp()
    path = saved(spark, rows)
    exact_copies(spark, path, store).collect()
    saved(spark, later, path, "append")
    assert sorted(map(tuple, exact_copies(spark, path, store).collect())) == expected(rows + later)
    assert sorted(map(tuple, exact_copies(spark, path, store).collect())) == expected(rows + later)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    path = saved(spark, [(7, "a"), (7, "A"), (None, "a"), (None, "b"), (None, "b")])
    found = exact_copies(spark, path, tempfile.mkdtemp()).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in found) == [(0, 2, False), (0, 2, True), (7, 3, False), (7, 3, False), (7, 3, True)]
    assert exact_copies(spark, saved(spark, []), tempfile.mkdtemp()).collect() == []
