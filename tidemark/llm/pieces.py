"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of a model and reads a text once. At each
position its output links name every piece that ends there, and each of them
may improve the best segmentation up to this position. For a unigram model the
best one has the highest sum of scores. For a BPE model it is the one that the
model's merges would make: a piece follows another only if merging their
joined text gives exactly these two, and one segmentation at most does so.

Pieces never run from one word into the next, so each different word is
segmented once per worker and looked up afterwards.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import give_back, slices

SPACE = "▁"
#: Words that a worker remembers before it starts anew, and neighbouring pieces: about 150 MB together.
KEPT_WORDS = 350_000
KEPT_PAIRS = 1 << 18
BPE = 2
UNKNOWN_PENALTY = 10.0


def _field(data: bytes, wanted: int) -> bytes | int | None:
    """The last value of a field in a protocol buffer message."""
    at, value = 0, None

    def number() -> int:
        nonlocal at
        n = shift = 0
        while True:
            n |= (data[at] & 127) << shift
            shift, at = shift + 7, at + 1
            if data[at - 1] < 128:
                return n

    while at < len(data):
        key = number()
        if key & 7 == 0:
            found = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            found, at = data[at : at + size], at + size
        if key >> 3 == wanted:
            value = found
    return value


class Pieces(dict):
    """Maps words to entries of ``ends``; a new word is segmented when asked for."""

    def __init__(self, model: bytes) -> None:
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merges = _field(_field(model, 2) or b"", 3) == BPE
        normal = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.names = {i: m.id_to_piece(i) for i in normal}
        self.scores = {i: m.get_score(i) for i in normal}
        self.of = {x: i for i, x in self.names.items()}
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.bytes = [m.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.falls_back = m.is_byte(self.bytes[0])
        self.score_of = {x: self.scores[i] for x, i in self.of.items()}
        self.lengths = {i: len(x) for i, x in self.names.items()}
        self.automaton = ahocorasick.Automaton()
        for i, name in self.names.items():  # a pair of pieces is known by the second one's key plus the first one's id
            self.automaton.add_word(name, (i, len(name), (i + 1) * (m.get_piece_size() + 1)))
        self.automaton.make_automaton()
        lone = "\n" if not any("\n" in x and len(x) > 1 for x in self.of) else ""
        self.split = re.compile(rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if lone else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.made_by = lru_cache(None)(self._merges)
        self.fits: dict[int, bool] = {}
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.ids, self.ends = array("i"), array("q", [0])  # of all known words, one after another

    def __missing__(self, word: str) -> int:
        self.ids.extend(self.segment(word))
        self.ends.append(len(self.ids))
        n = self[word] = len(self)
        return n

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """The merges that make a piece, best first: each one's score with the first and last part before it.

        The last entry stands for the piece itself. No entries: merges leave its text in other pieces.
        """
        parts, out = list(self.names[piece]), []
        while len(parts) > 1:
            scores = [self.score_of.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = scores.index(max(scores))
            joined = self.of.get(parts[best] + parts[best + 1])
            if joined is None:
                return []
            out.append((scores[best], parts[0], parts[-1]))
            parts[best : best + 2] = [self.names[joined]]
        return [*out, (-np.inf, parts[0], parts[0])]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether merges leave ``piece`` as it is after ``before`` (negative: none).

        They do unless, at some point, the parts on both sides of the border make
        a piece with a better score than the next merge of either side.
        """
        left, right = ([(-np.inf, "", "")] if i < 0 else self.made_by(i) for i in (before, piece))
        if before < 0 or not left or not right:
            return bool(left and right)
        i = j = 0
        while True:
            (a, _, x), (b, y, _) = left[i], right[j]
            across = self.score_of.get(x + y)
            if across is not None and across > a and across >= b:  # of equal scores, the first in the text is merged
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                i += 1
            else:
                j += 1

    def _merged_ends(self, word: str) -> list[int]:
        """The last piece of the merged word up to each position; -1 for an unknown character."""
        last, fits = [-1] * (len(word) + 1), self.fits
        for end, (piece, size, key) in self.automaton.iter(word):
            if last[end + 1] < 0:
                pair = key + last[end + 1 - size]
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= KEPT_PAIRS:
                        fits.clear()
                    fit = fits[pair] = self._fits(last[end + 1 - size], piece)
                if fit:
                    last[end + 1] = piece
        return last

    def _best_ends(self, word: str) -> list[int]:
        """The last piece of the segmentation with the highest sum of scores up to each position; -1 for an unknown character."""
        last, sums = [-1] * (len(word) + 1), [0.0] + [-np.inf] * len(word)
        ends: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (piece, size, _) in self.automaton.iter(word):
            ends[end].append((piece, size))
        for end, found in enumerate(ends, 1):
            for piece, size in found:
                if (score := sums[end - size] + self.scores[piece]) > sums[end]:
                    sums[end], last[end] = score, piece
            if word[end - 1] not in self.of and sums[end - 1] + self.unknown > sums[end]:
                sums[end], last[end] = sums[end - 1] + self.unknown, -1
        return last

    def segment(self, word: str) -> list[int]:
        last = self._merged_ends(word) if self.merges else self._best_ends(word)
        out, end = [], len(word)
        while end:
            piece = last[end]
            if piece >= 0:
                out.append(piece)
                end -= self.lengths[piece]
                continue
            end -= 1
            if self.falls_back:
                out += [self.bytes[b] for b in reversed(word[end].encode())]
            else:
                out.append(self.model.unk_id())
        out.reverse()
        return out

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text; none for an empty text or null."""
        if len(self) > KEPT_WORDS:
            self.clear()
        found = [self.split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        at = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), np.int64)
        known = np.array(self.ends)
        starts, sizes = known[at], np.diff(known)[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.frombuffer(self.ids, np.int32)[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])] if self.ids else np.zeros(0, np.int32)
        offsets = ends[np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    """The pieces of a model; a worker keeps them, and the words it has seen, for its next tasks."""
    return Pieces(model)


def _encoding(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back()
        pieces = _pieces(model.value)
        for part in (p for b in batches for p in slices(b, "text")):
            yield pa.record_batch([part["doc_id"], pieces.encode(part["text"].to_pylist())], ["doc_id", "pieces"])
        give_back()  # the worker waits while later stages need memory

    return run


def _decoding(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        kinds = range(m.get_piece_size())
        table = np.array([bytes([int(m.id_to_piece(i)[1:-1], 16)]) if m.is_byte(i) else b"" if m.is_control(i) else
                          b" \xe2\x81\x87 " if m.is_unknown(i) else m.id_to_piece(i).replace(SPACE, " ").encode() for i in kinds], object)
        for batch in batches:
            lists = batch["pieces"]
            texts = [b"".join(table[x.values.to_numpy()])[1:].decode("utf-8", "replace") if x.is_valid and len(x.values) else "" for x in lists]
            yield pa.record_batch([batch["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "pieces", "text"])

    return run


def _shared(df: DataFrame, model_path: str):
    with open(model_path, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode whole texts with the SentencePiece model in a file that the driver reads.

    ``documents`` needs doc_id and text; other columns are ignored. Returns
    doc_id and pieces (ids). Null and empty texts have no pieces. The model must
    be one without text normalisation, and with a space put before each text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_encoding(_shared(documents, model_path)), "doc_id long, pieces array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add the text of the column pieces to doc_id and pieces."""
    return encoded.select("doc_id", "pieces").mapInArrow(
        _decoding(_shared(encoded, model_path)), "doc_id long, pieces array<int>, text string")
