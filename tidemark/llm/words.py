"""Words and word windows of whole Arrow text columns, as numpy arrays.

A text column lies in memory as one run of UTF-8 bytes, so words are found
and hashed for many documents at once. Words are told apart by bytes alone:
every separator is an ASCII character, and no byte of a longer UTF-8
character is an ASCII byte.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20
#: Bytes and words hashed at once, so that a very long text takes little more memory than its words.
BLOCK_BYTES = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but digits and small letters (after lower-casing).
NOT_ALNUM = np.zeros(256, bool)
NOT_ALNUM[:128] = True
NOT_ALNUM[ord("0") : ord("9") + 1] = NOT_ALNUM[ord("a") : ord("z") + 1] = False

_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20240131).integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xC2B2AE3D27D4EB4B


@dataclass
class Words:
    """Words of some documents: byte ranges in ``data``, and hashes.

    Document ``i`` has the words ``first[i]`` up to ``first[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, i: int, j: int) -> str:
        """The words ``i`` up to ``j`` with what stands between them."""
        return self.data[self.starts[i] : self.ends[j - 1]].tobytes().decode("utf-8", "replace")


def give_back() -> None:
    """Return memory that this worker no longer uses, as Spark keeps workers for later tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc alone has it
        trim(0)


def tidied(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, after which the worker keeps no memory of it."""

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()

    return through


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about SLICE_BYTES of text at most."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """The first BLOCK_BYTES powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(BLOCK_BYTES, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges from one running sum over the data, which is kept for a block at a time."""
    power, inverse = _powers()
    out = np.zeros(len(starts), np.uint64)
    before, scale, i, j = np.uint64(0), 1, 0, 0
    for at in range(0, len(data), BLOCK_BYTES):
        block = data[at : at + BLOCK_BYTES]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[: len(block)], out=sums[1:])
        sums = sums * np.uint64(scale) + before
        a, b = i, j
        i, j = np.searchsorted(starts, at + len(block)), np.searchsorted(ends, at + len(block), "right")
        out[a:i] -= sums[starts[a:i] - at]
        out[b:j] += sums[ends[b:j] - at]
        before, scale = sums[-1], scale * int(power[-1]) * _BASE % 2**64
    # a hash doesn't depend on where its range begins
    high = np.array([pow(_BASE, -at, 2**64) for at in range(0, len(data) + 1, BLOCK_BYTES)], np.uint64)
    for a in range(0, len(out), BLOCK_BYTES):
        part, first = slice(a, a + BLOCK_BYTES), starts[a : a + BLOCK_BYTES]
        out[part] = mixed(out[part] * inverse[first % BLOCK_BYTES] * high[first // BLOCK_BYTES] + (ends[part] - first).astype(np.uint64))
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def words(column: pa.Array, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Find and hash the words of a string column; null has none."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    at -= at[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    cut = np.zeros(len(data) + 1, bool)  # a document begins here
    cut[at] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    del inside, cut
    return Words(data, starts, ends, _hashed(data, starts, ends), np.searchsorted(starts, at))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words, by its first word.

    Runs that cross documents are hashed too; callers leave them out.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    out, done, power = np.zeros(len(hashes) - size + 1, np.uint64), 0, _WORD_BASE
    block, width = hashes, 1
    while True:  # blocks of 1, 2, 4 ... words make up the window
        if size & width:
            out += block[done : done + len(out)] * np.uint64(pow(_WORD_BASE, done, 2**64))
            done += width
        if done == size:
            return mixed(out)
        block = block[:-width] + block[width:] * np.uint64(power)
        power, width = power * power % 2**64, width * 2


def whole(first: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words, by first word, lie in one document."""
    n = max(0, int(first[-1]) - size + 1)
    ok = np.ones(n + size, np.int8)
    for back in range(1, size):  # the last size - 1 words of each document begin no run
        at = first[1:] - back
        ok[at[at >= first[:-1]]] = 0
    return ok[:n].astype(bool)
