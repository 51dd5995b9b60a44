"""Finding and removing passages of benchmark items in documents.

The items form one suffix automaton over their words: a state stands for word
sequences that end at the same places in the items. The words of a document
run through it once; at every word the automaton knows the longest sequence,
ending there, that some item contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import packed, unpacked
from tidemark.llm.words import NOT_ALNUM, slices, tidied, whole, windows, words

#: Words of items that one automaton holds; more items are matched in further passes.
BLOCK_WORDS = 1_000_000


class Passages:
    """Suffix automaton of items; finds their windows of ``window`` words."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        # items by the state of each window; items too short for one count as a whole
        self.items: dict[int, set[int]] = {}
        self.shorter: dict[int, dict[int, set[int]]] = {}
        for key, item in items:
            state = 0
            for i, word in enumerate(item, 1):
                state = self.next[state][word]
                if i >= window:
                    state = self._window(state)
                    self.items.setdefault(state, set()).add(key)
            if 0 < len(item) < window:
                while self.length[self.link[state]] >= len(item):
                    state = self.link[state]
                self.shorter.setdefault(state, {}).setdefault(len(item), set()).add(key)

    def _extend(self, last: int, word: bytes) -> int:
        """Append a word to the item that ends in state ``last``."""
        if word in self.next[last]:
            return self._exact(last, word)
        state = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._exact(last, word)
        return state

    def _exact(self, last: int, word: bytes) -> int:
        """The state for ``last`` and ``word`` alone, split off if it also has longer sequences."""
        found = self.next[last][word]
        if self.length[found] == self.length[last] + 1:
            return found
        part = self._state(dict(self.next[found]), self.length[last] + 1, self.link[found])
        self.link[found] = part
        while last >= 0 and self.next[last].get(word) == found:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _state(self, after: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _window(self, state: int) -> int:
        """The state of the last ``window`` words of what ``state`` matched."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, run: list[bytes], hit: np.ndarray) -> set[int]:
        """Mark the words of ``run`` that lie in a window; returns the items."""
        state, length, found = 0, 0, set()
        for i, word in enumerate(run, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                state = self._window(state)
                length = self.window
                hit[i - length : i] = True
                found |= self.items[state]
            up = state if self.shorter else 0
            while up:
                for size, keys in self.shorter.get(up, {}).items():
                    if size <= length:
                        hit[i - size : i] = True
                        found |= keys
                up = self.link[up]
        return found


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _joined(hits: list[dict]) -> list[dict]:
    """Hits, also of several blocks of items, as ranges that don't overlap."""
    out: list[dict] = []
    for a, b in sorted((h["start"], h["end"]) for h in hits):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(b, out[-1]["end"])
        else:
            out.append({"start": a, "end": b})
    return out


def _matching(block, window: int):
    """Add the hits of one block of items to the columns hits and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, texts = zip(*block.value)
        found = words(pa.array(texts, pa.string()), NOT_ALNUM, lower=True)
        items = [(key, found.data[found.starts[a] : found.ends[b - 1]].tobytes().translate(_BLANKS).split() if b > a else [])
                 for key, a, b in zip(keys, found.first[:-1], found.first[1:])]
        passages = Passages(items, window)
        least = min((min(window, len(x)) for _, x in items if x), default=0)
        # only runs of words whose neighbours also stand together in an item can hold a window
        near = min(least, 3)
        known = np.unique(windows(found.hashes, near)[whole(found.first, near)]) if near else np.zeros(0, np.uint64)
        quick = np.zeros(1 << 16, bool)
        quick[(known >> np.uint64(48)).astype(np.int64)] = True
        for part in (p for b in batches for p in slices(b, "text")):
            found = words(part["text"], NOT_ALNUM, lower=True)
            hits, matched = [[] for _ in range(part.num_rows)], [set() for _ in range(part.num_rows)]
            if near and len(found.starts) >= near:
                grams = windows(found.hashes, near)
                some = np.flatnonzero(quick[(grams >> np.uint64(48)).astype(np.int64)] & whole(found.first, near))
                some = some[known[np.minimum(np.searchsorted(known, grams[some]), len(known) - 1)] == grams[some]]
                flags = np.zeros(len(grams), bool)
                flags[some] = True
                # a run ends with its document
                cuts = found.first[1:-1]
                starts, ends = _ranges(flags)
                long_enough = ends - starts + near - 1 >= least
                for a, b in zip(starts[long_enough], ends[long_enough] + near - 1):
                    inner = cuts[(cuts > a) & (cuts < b)] if len(cuts) else []
                    for p, q in zip([a, *inner], [*inner, b]):
                        row = int(np.searchsorted(found.first, p, "right")) - 1
                        hit = np.zeros(q - p, bool)
                        run_words = found.data[found.starts[p] : found.ends[q - 1]].tobytes().translate(_BLANKS).split()
                        matched[row] |= passages.match(run_words, hit)
                        hits[row] += [{"start": int(p + x - found.first[row]), "end": int(p + y - found.first[row])} for x, y in zip(*_ranges(hit))]
            old = zip(part["hits"].to_pylist(), part["items"].to_pylist())
            both = [(_joined(h + x), sorted(m | set(y))) for h, m, (x, y) in zip(hits, matched, old)]
            yield pa.record_batch([
                part["doc_id"], part["text"], part["rest"], pa.array(np.diff(found.first), pa.int64()),
                pa.array([h for h, _ in both], _HITS), pa.array([m for _, m in both], pa.list_(pa.int64()))],
                ["doc_id", "text", "rest", "n_words", "hits", "items"])

    return run


_BLANKS = bytes(32 if NOT_ALNUM[i] else i for i in range(256))
_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the windows of benchmark items in every document.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Words are runs of ASCII letters, digits and any other
    characters beyond ASCII, with A-Z in lower case. A window is ``window``
    consecutive words of an item, or all words of a shorter item. Returns
    doc_id, text, n_words, hits (separate ranges of word numbers, end exclusive) and
    items (sorted ids of the items with a window in the document). Null and
    empty texts have no words; items without words or id match nothing.

    Items go to the executors in blocks of at most BLOCK_WORDS words, one pass
    over the documents for each block.
    """
    found = _unmatched(documents.select("doc_id", "text"))
    return found.mapInArrow(_together(_passes(benchmark, window)), found.schema).drop("rest")


def _unmatched(documents: DataFrame) -> DataFrame:
    return packed(documents).select("*", F.expr("0L n_words"), F.expr("cast(array() as array<struct<start: long, end: long>>) hits"),
                                    F.expr("cast(array() as array<long>) items"))


def _together(passes: list):
    """All passes in one: each mapInArrow of a stage would keep a Python worker of its own for every core."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in passes:
            batches = step(batches)
        yield from batches

    return tidied(run)


def _passes(benchmark: DataFrame, window: int) -> list:
    """A pass over the documents for each block of items."""
    blocks, room = [[]], BLOCK_WORDS
    for key, text in benchmark.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        size = len(text) // 2 + 1
        if size > room and blocks[-1]:
            blocks.append([])
            room = BLOCK_WORDS
        blocks[-1].append((key, text))
        room -= size
    share = benchmark.sparkSession.sparkContext.broadcast
    return [_matching(share(block or [(0, "")]), window) for block in blocks]


def _without(longest: int, largest_share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            covered = [sum(h["end"] - h["start"] for h in hits) for hits in part["hits"].to_pylist()]
            part = part.filter(pa.array([not c or c <= largest_share * n for c, n in zip(covered, part["n_words"].to_pylist())], pa.bool_()))
            if not pc.any(pc.greater(pc.list_value_length(part["hits"]), 0)).as_py():
                yield pa.record_batch([part["doc_id"], part["text"], part["rest"]], ["doc_id", "text", "rest"])
                continue
            found, texts = words(part["text"], NOT_ALNUM, lower=True), part["text"].to_pylist()
            at = part["text"].buffers()[1]
            for i, hits in enumerate(part["hits"].to_pylist()):
                cut = [(h["start"], h["end"]) for h in hits if h["end"] - h["start"] > longest]
                if cut:
                    raw, first = texts[i].encode(), found.first[i]
                    begin = int(np.frombuffer(at, np.int32)[part["text"].offset + i] - np.frombuffer(at, np.int32)[part["text"].offset])
                    edges = [0, *(int(x) - begin for a, b in cut for x in (found.starts[first + a], found.ends[first + b - 1])), len(raw)]
                    texts[i] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            yield pa.record_batch([part["doc_id"], pa.array(texts, pa.string()), part["rest"]], ["doc_id", "text", "rest"])

    return run


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = 10, longest: int = 0, largest_share: float = 0.5) -> DataFrame:
    """Remove benchmark passages of more than ``longest`` words from the texts.

    Documents in which they cover more than ``largest_share`` of the words are
    dropped. All columns stay; a text keeps its characters outside the removed
    passages. ``benchmark_passages`` tells what a passage is.
    """
    found = _unmatched(documents)
    passes = [*_passes(benchmark, window), _without(longest, largest_share)]
    return unpacked(found.mapInArrow(_together(passes), found.select("doc_id", "text", "rest").schema), documents.columns)
