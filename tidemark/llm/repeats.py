"""Removal of word sequences that already occur earlier in the documents.

A repeated passage consists of windows of ``size`` words that occur more than
once. The windows are not shuffled one by one. Neighbouring windows mostly share
their least short run of words, the anchor (a minimizer), so they travel in one
row for each anchor, and equal windows meet because their anchors are equal.

1. Anchors that occur only once cannot lie in a repeated passage. A grouping
   by anchor leaves only the others, and a join takes them back to their texts.
2. The remaining stretches carry the hashes of their windows to a second
   grouping by anchor. There, each window is kept at its least coordinate
   (document, then position) and marked everywhere else.
3. A second join brings the marks to the texts, where the marked windows are
   laid over each other and their words removed.

Repeats inside one batch of documents are settled before the shuffle, so an
anchor that a third of all documents hold arrives as one row for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, mixed, slices, whole, windows, words

#: Words in an anchor at least, and windows that one row carries at most.
ANCHOR = 8
STRETCH = 32

_U = np.uint64


def _stretches(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each stretch.

    The windows of a stretch hold the same anchor at the same position, so no
    two of them are equal, and equal windows elsewhere have an equal anchor.
    """
    short = max(min(ANCHOR, size), size - STRETCH + 1)
    runs = windows(found.hashes, short)
    inside = whole(found.first, size)
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, _U)
    least, width, full = (runs >> _U(30) << _U(30)) | np.arange(len(runs), dtype=_U), 1, size - short + 1
    while width * 2 <= full:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < full:
        least = np.minimum(least[: len(least) - full + width], least[full - width :])
    anchor = (least & _U(2**30 - 1)).astype(np.int64)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    firsts = found.first[:-1][np.diff(found.first) >= size]
    begins[firsts] = True
    at = np.flatnonzero(begins)
    before = np.concatenate([[0], np.cumsum(inside)])
    return at, np.diff(before[np.append(at, len(inside))]), runs[anchor[at]]


def _places(part: pa.RecordBatch, found: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, document and place (text mark, then position) of the windows ``at``."""
    row = np.searchsorted(found.first, at, "right") - 1
    return row, part["doc"].to_numpy()[row], (part["mark"].to_numpy()[row] << 32) + at - found.first[row]


def _anchors(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found = words(part["text"])
            at, _, anchor = _stretches(found, size)
            _, doc, place = _places(part, found, at)
            _, one, group, times = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
            known = times[group] > 1
            spread = np.ones(len(at), bool)  # these need not meet the others of their anchor
            spread[one] = False
            anchor = np.where(spread, mixed(anchor + place.view(_U) + doc.view(_U)), anchor)
            yield pa.record_batch([anchor.view(np.int64), doc, place, known], ["anchor", "doc", "place", "known"])

    return run


def _occurring_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by anchor, those whose anchor is known to repeat or has a neighbour."""
    held, last = None, None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        if held.num_rows > 1:
            anchor = held["anchor"].to_numpy()
            same = np.concatenate([[last == anchor[0]], anchor[1:] == anchor[:-1]])
            keep = (same[:-1] | same[1:]) | held["known"].to_numpy(zero_copy_only=False)[:-1]
            yield _split(held.slice(0, held.num_rows - 1).filter(pa.array(keep)))
            last, held = anchor[-2], held.slice(held.num_rows - 1)
    if held is not None and held.num_rows:
        if held["known"][0].as_py() or last == held["anchor"][0].as_py():
            yield _split(held)


def _split(rows: pa.RecordBatch, *more: tuple[str, pa.Array]) -> pa.RecordBatch:
    place = rows["place"].to_numpy()
    return pa.record_batch([rows["doc"], pa.array(place >> 32), pa.array(place & 0xFFFFFFFF), *(x for _, x in more)], ["doc", "mark", "at", *(x for x, _ in more)])


def _carried(size: int):
    """The stretches with repeated anchors, with the hashes of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b.filter(b["anchors"].is_valid()), "text")):
            found = words(part["text"])
            at, counts, anchor = _stretches(found, size)
            wanted = np.zeros(len(found.starts) + 1, bool)
            lists = part["anchors"]
            row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            wanted[found.first[row] + lists.flatten().to_numpy()] = True
            keep = wanted[at]
            at, counts, anchor = at[keep], counts[keep], anchor[keep]
            if not len(at):
                continue
            _, doc, place = _places(part, found, at)
            ends = np.cumsum(counts)
            of = np.repeat(np.arange(len(at)), counts)
            bit = np.arange(ends[-1]) - (ends - counts)[of]
            hashes = windows(found.hashes, size)[at[of] + bit]
            # here, a window stays at its least coordinate
            order = np.lexsort((place[of] + bit, doc[of], hashes))
            h, d, p = hashes[order], doc[of][order], (place[of] + bit)[order]
            head = np.concatenate([[True], h[1:] != h[:-1]])
            top = np.flatnonzero(head)[np.cumsum(head) - 1]
            later = np.zeros(len(h), bool)
            later[order] = (d != d[top]) | (p != p[top])
            marks = np.bincount(of, later * 2.0**bit, len(at)).astype(np.int64)
            done = np.bincount(of, later, len(at)) == counts
            sent = np.where(done, 0, counts)
            anchor = np.where(done, mixed(anchor + place.view(_U) + doc.view(_U)), anchor)
            payload = hashes[~done[of]]
            offsets = pa.array(np.concatenate([[0], np.cumsum(sent) * 8]).astype(np.int32))
            carried = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets.buffers()[1], pa.py_buffer(payload.tobytes())])
            yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(place), pa.array(marks), carried], ["anchor", "doc", "place", "marks", "windows"])

    return run


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows that rows further up, sorted by anchor and coordinate, have too.

    Between batches it holds the distinct windows of one anchor.
    """
    seen, last = np.zeros(0, _U), None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch[c].to_numpy() for c in ("anchor", "doc", "place")])
        fresh = np.ones(key.shape[1], bool)
        fresh[1:] = (key[:, 1:] != key[:, :-1]).any(axis=0)
        fresh[0] = last is None or (key[:, 0] != last).any()
        if not (last is None or key[0, 0] == last[0]):
            seen = np.zeros(0, _U)
        last = key[:, -1]
        batch, anchor = batch.filter(pa.array(fresh)), key[0][fresh]  # equal rows of the input count once
        counts = np.array([len(x) for x in map(pa.BinaryScalar.as_buffer, batch["windows"])], np.int64) // 8 if batch.num_rows else np.zeros(0, np.int64)
        flat = np.frombuffer(b"".join(x.as_py() for x in batch["windows"]), _U)
        of = np.repeat(np.arange(len(counts)), counts)
        bit = np.arange(len(flat)) - (np.cumsum(counts) - counts)[of]
        first = np.zeros(len(seen) + len(flat), bool)
        first[np.unique(np.concatenate([seen, flat]), return_index=True)[1]] = True
        marks = np.bincount(of, ~first[len(seen) :] * 2.0**bit, len(counts)).astype(np.int64) | batch["marks"].to_numpy()
        if len(anchor):
            tail = flat[(anchor == last[0])[of]]
            seen = np.unique(np.concatenate([seen, tail]) if anchor[0] == last[0] else tail)
        some = marks != 0
        yield _split(batch.filter(pa.array(some)), ("marks", pa.array(marks[some])))


def _removed(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            for text, repeats in zip(batch["text"], batch["repeats"]):
                found = text.as_buffer().to_pybytes().split() if text.is_valid else []
                total.append(len(found))
                gone = 0
                if repeats.is_valid:
                    values = repeats.values
                    at, marks = values.field("at").to_numpy(), values.field("marks").to_numpy()
                    which, bit = np.nonzero(marks[:, None] >> np.arange(STRETCH) & 1)
                    starts = at[which] + bit
                    over = np.bincount(starts, minlength=len(found) + 1) - np.bincount(starts + size, minlength=len(found) + 1)
                    stays = np.cumsum(over)[:-1] == 0
                    gone = len(found) - int(stays.sum())
                    found = compress(found, stays.tolist())
                removed.append(gone)
                texts.append(b" ".join(found))
            yield pa.record_batch([
                batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """Remove all words of windows of ``size`` words that also start earlier.

    ``documents`` needs doc_id (long) and text; other columns are ignored. Words
    are runs without white space. Earlier means in a document with a smaller
    doc_id, or further up in the same one; the input decides, not what is left
    of it. Returns doc_id, n_words, n_removed and text, the words that stay,
    joined by one space. Null and empty texts have no words. A null doc_id
    counts as the largest. Of different texts under one doc_id, one is earlier
    throughout; rows equal in both count as one document and come out equal.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.expr("coalesce(xxhash64(cast(text as string)) & 2147483647, 0L)").alias("mark"))

    repeated = (texts.mapInArrow(_anchors(size), "anchor long, doc long, place long, known boolean")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_occurring_twice, "doc long, mark long, at long"))
    anchors = repeated.groupBy("doc", "mark").agg(F.collect_list("at").alias("anchors"))
    marked = (texts.join(anchors.hint("shuffle_hash"), ["doc", "mark"], "left")
              .mapInArrow(_carried(size), "anchor long, doc long, place long, marks long, windows binary")
              .repartition("anchor").sortWithinPartitions("anchor", "doc", "place")
              .mapInArrow(_later, "doc long, mark long, at long, marks long"))
    repeats = marked.groupBy("doc", "mark").agg(F.collect_list(F.struct("at", "marks")).alias("repeats"))
    return (texts.join(repeats.hint("shuffle_hash"), ["doc", "mark"], "left")
            .mapInArrow(_removed(size), "doc_id long, n_words long, n_removed long, text string"))
