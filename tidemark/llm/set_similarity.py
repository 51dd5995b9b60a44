"""Self-join of documents on the Jaccard similarity of their word shingles.

Documents are similar when their sets of distinct word shingles share at
least a given part of their union. Candidate pairs come from prefix
filtering: with every set in one global order, two similar sets must have a
shingle in common among their first few. Rare shingles come first in that
order, so that common passages hardly ever bring documents together.

A group of many near copies is joined without listing its pairs. Documents
are first linked to some neighbours in each group of a prefix shingle; once
these links have formed components, only pairs that still lie in different
components are compared. The components are the same as those of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import settings, staged
from tidemark.llm.words import mixed, slices, windows, words

#: Counters for how common shingles are, and how many of the fullest count in the order.
COUNTERS = 1 << 22
COMMON = 1 << 16
#: Longs in the short form of a set's bits, and rounds of linking across components.
FOLDS = 8
ROUNDS = 2

_U = np.uint64


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, whose letters A-Z count as small ones."""
    found = words(texts, lower=True)
    hashes = windows(found.hashes, size)
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= size:
            yield np.unique(hashes[a : b - size + 1])
        elif b > a:  # a short text is one shingle
            yield windows(found.hashes[a:b], int(b - a)) + _U(b - a)
        else:
            yield np.zeros(0, _U)


def _class(items: np.ndarray) -> int:
    """A 63-bit name for a set: equal sets have equal names."""
    return int(mixed(np.array([mixed(items).sum() + _U(len(items))], _U))[0] >> _U(1))


def _bits(items: np.ndarray) -> np.ndarray:
    """About one bit per item: the parity of the items that fall on it."""
    width = max(64, 1 << (len(items) - 1).bit_length())
    return np.packbits((np.bincount((items >> _U(8)).astype(np.int64) & (width - 1), minlength=width) & 1).astype(bool))


def _folded(sets: list[np.ndarray]) -> pa.Array:
    """The same parity on a fixed number of bits, as longs."""
    width = 64 * FOLDS
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = np.bincount(of * width + (np.concatenate(sets) >> _U(8)).astype(np.int64) % width, minlength=width * len(sets)) & 1
    longs = np.packbits(bits.astype(bool)).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * FOLDS, longs)


def _describe(size: int):
    """One row for each document, then the fullest counters of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTERS, np.int32), 0
        for part in (p for b in batches for p in slices(b, "text")):
            sets = list(_sets(part["text"], size))
            merged = np.concatenate(sets)
            np.add.at(counts, (merged >> _U(42)).astype(np.int64), 1)
            seen += len(merged)
            n = len(sets)
            yield pa.record_batch([
                part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class(s) for s in sets], pa.int64()), pa.array([_bits(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                _folded(sets), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())], ["doc_id", "n", "class", "bits", "folds", "counter", "load"])
        mean = seen / COUNTERS
        full = np.flatnonzero(counts > 6 + mean + 6 * mean**0.5)
        n = len(full)
        yield pa.record_batch([
            pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(pa.int64())),
            pa.array(full, pa.int64()), pa.array(counts[full], pa.int64())], ["doc_id", "n", "class", "bits", "folds", "counter", "load"])

    return run


def _prefixes(size: int, percent: int, level):
    """Rows (token, place, class) for the rarest shingles of each distinct set.

    The upper 6 bits of a token say how common it is, so tokens sort from
    rare to common. ``place`` holds the set's size and the token's position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.zeros(COUNTERS, np.uint8)
        counters, steps = level.value
        levels[counters] = steps
        for part in (p for b in batches for p in slices(b, "text")):
            done, tokens, places, classes = set(), [], [], []
            for items in _sets(part["text"], size):
                n = len(items)
                if not n or (name := _class(items)) in done:
                    continue
                done.add(name)
                ordered = np.sort((levels[(items >> _U(42)).astype(np.int64)].astype(_U) << _U(57)) | (items >> _U(7)))
                kept = ordered[: n - -(-percent * n // 100) + 1]
                tokens.append(kept)
                places.append((n << 32) + np.arange(len(kept)))
                classes.append(np.full(len(kept), name))
            if tokens:
                yield pa.record_batch([np.concatenate(tokens).view(np.int64), np.concatenate(places), np.concatenate(classes)], ["token", "place", "class"])

    return run


def _fits(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Length and positional filter on the places of a shared token, a's set the smaller."""
    n, m = a >> 32, b >> 32
    least = -(-percent * (n + m) // (100 + percent))  # shared shingles that similar sets have
    left = np.minimum(n - (a & 0xFFFFFFFF), m - (b & 0xFFFFFFFF))
    return (100 * n >= percent * m) & (left >= least)


def _neighbours(percent: int):
    """From rows sorted by token and place: pairs of neighbours, and the rows of groups of three or more.

    Holds a batch and four rows, whatever the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge = np.array([[-1, -2], [0, 0], [-1, -1]])  # tokens are never negative
        held = edge

        def rows(held: np.ndarray) -> pa.RecordBatch:
            token, place, name = held
            a, b = slice(2, -2), slice(3, -1)  # each new row beside its successor
            near = (token[a] == token[b]) & _fits(place[a], place[b], percent)
            pairs = np.unique(np.stack([name[a][near], name[b][near]]), axis=1)
            same = token[2:] == token[:-2]
            many = same[:-2] | same[1:-1] | same[2:]
            g = [x[2:-2][many] for x in held]
            k, n = pairs.shape[1], len(g[0])
            return pa.record_batch([
                pa.array(np.concatenate([pairs[0], g[2]])),
                pa.concat_arrays([pa.array(pairs[1]), pa.nulls(n, pa.int64())]),
                pa.concat_arrays([pa.nulls(k, pa.int64()), pa.array(g[0])]),
                pa.concat_arrays([pa.nulls(k, pa.int64()), pa.array(g[1])])], ["a", "b", "token", "place"])

        for batch in batches:
            new = np.stack([batch[c].to_numpy() for c in ("token", "place", "class")])
            held = np.concatenate([held, new], axis=1)
            fresh = np.ones(held.shape[1], bool)
            fresh[1:] = (held[:, 1:] != held[:, :-1]).any(axis=0)  # equal sets from elsewhere
            held = held[:, fresh]
            if held.shape[1] > 4:
                yield rows(held)
                held = held[:, -4:]
        held = np.concatenate([held, [[-3, -4], [0, 0], [-1, -1]]], axis=1)
        if held.shape[1] > 4:
            yield rows(held)

    return run


def _apart(x: bytes, y: bytes) -> int:
    """At least so many items are in only one of two sets with these bits."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(a) != len(b):  # halves of the wider one fall on each other
        a, b = (a, b) if len(a) < len(b) else (b, a)
        b = b[: len(b) // 2] ^ b[len(b) // 2 :]
    return int(np.bitwise_count(a ^ b).sum())


def _possible(percent: int):
    """Suffix filter: leave out pairs whose bits already differ too much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, m, x, y = (batch[c].to_pylist() for c in ("n_a", "n_b", "bits_a", "bits_b"))
            ok = [_apart(p, q) <= i + j - 2 * -(-percent * (i + j) // (100 + percent)) for i, j, p, q in zip(n, m, x, y)]
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def _whole_sets(size: int, wanted):
    """Rows (class, items) for sets that occur in a pair, and a few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.zeros(COUNTERS // 64, _U)
        flags[wanted.value[0]] = wanted.value[1]
        for part in (p for b in batches for p in slices(b, "text")):
            out = {}
            for items in _sets(part["text"], size):
                if len(items):
                    name = _class(items)
                    slot = name % COUNTERS
                    if int(flags[slot >> 6]) >> (slot & 63) & 1:
                        out[name] = items.tobytes()
            yield pa.record_batch([pa.array(list(out), pa.int64()), pa.array(list(out.values()), pa.binary())], ["class", "items"])

    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for x, y in zip(batch["x"], batch["y"]):
                a, b = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                both = np.concatenate([a, b])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                ok.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def _items(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The whole sets of the ``wanted`` classes, and of a few others."""
    # a fixed number of bits tells which are wanted; full bits let more sets through, never fewer
    flags = (wanted.select(F.expr(f"class % {COUNTERS}").alias("s")).groupBy(F.expr("s div 64").alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(s % 64 as int)))").alias("f")).toArrow())
    bits = texts.sparkSession.sparkContext.broadcast((flags["at"].to_numpy(), flags["f"].to_numpy().view(_U)))
    return texts.mapInArrow(_whole_sets(size, bits), "class long, items binary").groupBy("class").agg(F.first("items").alias("items"))


def _candidates(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    one = lambda end: sets.select(F.col("class").alias(end), F.col("n").alias(f"n_{end}"), F.col("bits").alias(f"bits_{end}"))
    return staged(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                  .join(one("a").hint("merge"), "a").join(one("b").hint("merge"), "b").mapInArrow(_possible(percent), "a long, b long"), "similar-candidates")


def _links(items: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose sets are similar."""
    return staged(
        pairs.join(items.select(F.col("class").alias("a"), F.col("items").alias("x")), "a")
        .join(items.select(F.col("class").alias("b"), F.col("items").alias("y")), "b")
        .mapInArrow(_verified(percent), "a long, b long"), "similar-pairs")


def _fitting(percent: int) -> Column:
    """Length, positional and suffix filter on the rows x and y of a token, x's set the smaller."""
    n, m = "shiftright(x.place, 32)", "shiftright(y.place, 32)"
    left = f"least({n} - (x.place & 4294967295), {m} - (y.place & 4294967295))"
    differing = " + ".join(f"bit_count(x.folds[{i}] ^ y.folds[{i}])" for i in range(FOLDS))
    return F.expr(f"""100 * {n} >= {percent} * {m} and {100 + percent} * {left} >= {percent} * ({n} + {m})
        and {100 + percent} * ({n} + {m} - ({differing})) >= {2 * percent} * ({n} + {m})""")


def _labelled(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels.withColumnRenamed("node", "class").hint("merge"), "class", "left").withColumn("label", F.coalesce("label", "class"))


def _joined_groups(texts: DataFrame, sets: DataFrame, groups: DataFrame, links: DataFrame, size: int, percent: int) -> DataFrame:
    """Component labels of all similar pairs, from those of some of them.

    ``groups`` has the rows (token, place, class) of shared prefix tokens. In each
    round, rows are compared with a neighbour from another component, which soon
    joins nearly all that belongs together. Then all pairs between components are
    compared that are still apart.
    """
    labels = components(links)
    labelled = _labelled(groups, labels)
    apart = labelled.groupBy("token").agg(F.min("label").alias("p"), F.max("label").alias("q")).where("p <> q").select("token")
    groups = staged(labelled.join(apart, "token").drop("label").join(sets.select("class", "folds"), "class"), "shingle-groups")
    items = staged(_items(texts, groups, size), "shingle-items")
    for turn in range(ROUNDS):
        order = Window.partitionBy("token").orderBy(F.xxhash64("class", F.lit(turn)), "class")
        beside = (_labelled(groups, labels).select(F.struct("*").alias("x"), F.lag(F.struct("*")).over(order).alias("y"))
                  .where("x.label <> y.label")
                  .select(F.expr("if(x.place <= y.place, x, y)").alias("x"), F.expr("if(x.place <= y.place, y, x)").alias("y"))
                  .where(_fitting(percent)).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))
        found = _links(items, _candidates(sets, beside, percent), percent)
        if found.isEmpty():
            break
        labels = components(labels.union(found))
    labelled = _labelled(groups, labels)
    between = (labelled.alias("x").join(labelled.alias("y"), F.expr("x.token = y.token and x.label <> y.label") & _fitting(percent)
                                        & F.expr("struct(x.place, x.class) < struct(y.place, y.class)"))
               .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")))
    found = _links(items, _candidates(sets, between, percent), percent)
    return labels if found.isEmpty() else components(labels.union(found))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    ``documents`` needs doc_id (long) and text; other columns are ignored. Two
    documents are linked when ``100 * shared >= percent * union`` over their
    distinct shingles of ``size`` words (runs without white space, with A-Z in
    lower case). A text of fewer words is one shingle; a text without words, or null, is linked with
    nothing. Returns a row per document: doc_id, n_shingles, and component_id,
    the smallest doc_id that links lead to. Repeated rows are linked like any
    equal texts, and a null doc_id counts for no component_id but its own.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # many small jobs follow; each removes what it has shuffled as soon as its result is written
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        described = staged(texts.mapInArrow(
            _describe(size), "doc_id long, n long, class long, bits binary, folds array<long>, counter long, load long"), "shingle-sets")
        rows = described.where("counter is null")
        common = (described.where("counter is not null").groupBy("counter").agg(F.sum("load").alias("load"))
                  .orderBy(F.desc("load"), "counter").limit(COMMON).toArrow())
        level = spark.sparkContext.broadcast((
            common["counter"].to_numpy(), np.minimum(63, 1 + 2 * np.log2(np.maximum(1, common["load"].to_numpy()))).astype(np.uint8)))

        found = staged(
            texts.mapInArrow(_prefixes(size, percent, level), "token long, place long, class long")
            .repartition("token").sortWithinPartitions("token", "place", "class")
            .mapInArrow(_neighbours(percent), "a long, b long, token long, place long"), "shingle-neighbours")
        sets = rows.where("n > 0").groupBy("class").agg(F.first("n").alias("n"), F.first("bits").alias("bits"), F.first("folds").alias("folds"))
        near = _candidates(sets, found.where("b is not null"), percent)
        links = _links(_items(texts, near.select(F.explode(F.array("a", "b")).alias("class")), size), near, percent)
        groups = found.where("b is null").select("token", "place", F.col("a").alias("class"))
        labels = _joined_groups(texts, sets, groups, links, size, percent)

    named = _labelled(rows, labels)
    least = named.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    return named.join(least, "label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.expr("if(n > 0 and doc_id is not null, least, doc_id)").alias("component_id"))
