"""Finding and masking personal data: emails, IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A linear-chain conditional random field
over the shapes of words adds forms that they miss, such as a phone number
without a country code. Plain words are features too, so that "call" and "order"
before the same digits lead to different labels. It is trained from a small
labelled table, and looks at words near digits and at signs, where such data can be.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import packed, unpacked
from tidemark.llm.words import Words, slices, tidied, words

KINDS = ("email", "ip", "card", "phone")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

#: Words of context on either side of a signal.
CONTEXT = 2
#: Labels read from one decoded sequence, and the words around them that it has too.
CORE, MARGIN = 48, 12
#: Parts of sequences decoded at once.
AT_ONCE = 1000
#: Features of a word, and the numbers that each can have.
FEATURES, BUCKETS = 4, 1 << 12
#: Digits that a number of each kind has at least and at most.
DIGITS = {"ip": (4, 12), "card": (13, 19), "phone": (9, 15)}

#: Made-up examples by kind: 9 stands for any digit, a for any letter; an empty kind is not personal.
EXAMPLES = (
    ("phone", "(999) 999-9999"), ("phone", "999-999-9999"), ("phone", "1 (999) 999-9999"), ("phone", "999.999.9999"), ("phone", "+9 999 999 9999"),
    ("phone", "+99 999 9999999"), ("phone", "+9 (999) 999-9999"),
    ("email", "aaaa@aaaa.aaa"), ("email", "aaa.99@aaaa9.aaaaaaa.aaa"), ("email", "aaaa.aaa @ aaaaa.aaa"), ("email", "aaa99 @aaaaa.aa"), ("email", "aaaaa@ aaaa.aaa"),
    ("ip", "99.999.99.999"), ("ip", "999.99.9.99"), ("ip", "9.99.999.9"),
    ("card", "9999 9999 9999 9999"), ("card", "9999-9999-9999-9999"), ("card", "9999999999999999"),
    ("", "99.99.9999"), ("", "9999-99-99"), ("", "99/99/9999"), ("", "9999"), ("", "99%"), ("", "9,999,999"), ("", "99:99"), ("", "9.9.9"), ("", "a9a9a99a9a9"),
    ("", "99 999 999"), ("", "9 99 999 9"), ("", "9999 99 9999"), ("", "@aaaaa"), ("", "99999"), ("", "aaaa=a9a99a9aa9999"), ("", "99.9"), ("", "AA-999999"),
    ("", "999-9999-99999-9-9"), ("", "999999999999"), ("", "aaa-99-99"), ("", "99 9999 99 9999 99 999 999"), ("", "9999999999"),
)

#: Number forms that can be a phone number or something else; the words before them tell.
UNCLEAR = ("999 999 9999", "999-999-9999", "999 9999 9999", "99999 999999", "9999 999 999", "9999 999999", "999.999.9999", "99 99 99 99 99", "9999999999")
#: Words before phone numbers, and before numbers that aren't personal data, in several languages.
PHONE_CUES = tuple((
    "call|phone|tel|tel:|mobile|cell|fax|dial|telephone|ring|whatsapp|text me at|reach us at|call me on|phone number|my number is|"
    "telefon|anrufen|handy|téléphone|appelez|portable|teléfono|llame al|móvil").split("|"))
OTHER_CUES = tuple((
    "order|order number|invoice|member id|id|ticket|case|reference|ref|serial|account|tracking|part|isbn|model|batch|customer id|permit|"
    "bestellung|rechnung|nummer|commande|facture|dossier|pedido|factura|expediente").split("|"))

#: Labels of words: the first word of an item, by kind, then any further word of one; 0 is no personal data.
LABELS = ("", *KINDS, *(f"more {k}" for k in KINDS))


def examples(each: int = 25, seed: int = 7) -> list[list[tuple[str, str]]]:
    """The labelled table: sequences of (word, label) with plain words around each example, or around a list of its form."""
    pick = np.random.default_rng(seed)
    letters, out = list("abcdefghijklmnopqrstuvwxyz"), []
    plain = lambda: [("".join(pick.choice(letters, pick.integers(1, 11))) + pick.choice(["", "", "", ",", "."]), "") for _ in range(pick.integers(0, 4))]
    for i, (kind, form) in enumerate(EXAMPLES * each):
        items = []
        for _ in range(1 if i // len(EXAMPLES) % 3 else 2):
            text = "".join(str(pick.integers(10)) if c == "9" else str(pick.choice(letters)) if c == "a" else c for c in form) + pick.choice(["", "", ".", ","])
            items += [(w, f"more {kind}" if kind and j else kind) for j, w in enumerate(text.split())]
        out.append(plain() + items + plain())
    for kind, cues in (("phone", PHONE_CUES), ("", OTHER_CUES)):
        for form in UNCLEAR:
            for cue in pick.choice(cues, each):
                text = "".join(str(pick.integers(10)) if c == "9" else c for c in form) + pick.choice(["", "", ".", ","])
                before = [(w, "") for w in (cue + pick.choice(["", "", ":"])).split()]
                out.append(plain() + before + [(w, f"more {kind}" if kind and j else kind) for j, w in enumerate(text.split())] + plain())
    return out


def _features(word: str) -> tuple[int, ...]:
    """Numbers for the shape of a word: its runs with lengths, without them, and its digits; and for a short word without digits itself."""
    core = word.strip(",.;:!?\"'")
    shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", core))
    runs = re.sub(r"a+", "a", shape)
    n = sum(map(runs.count, "9"))
    keys = (runs if len(runs) < 24 else f"long{min(n, 24)}", re.sub(r"9+", "9", runs), f"#{min(n, 20)}{'@' in core}{'.' in core}", core.lower() if not n and len(core) < 16 else "")
    return tuple(_bucket(i, k) for i, k in enumerate(keys))


def _bucket(i: int, key: str) -> int:
    h = i + 1
    for c in key:
        h = (h * 1000003 ^ ord(c)) & 0xFFFFFFFF
    return (h ^ h >> 15) % BUCKETS


class Field:
    """A linear-chain conditional random field over LABELS."""

    def __init__(self) -> None:
        n = len(LABELS)
        self.at = np.zeros((3, FEATURES * BUCKETS, n))  # by place: the word before, the word, the word after
        self.next = np.zeros((n, n))

    @staticmethod
    def _laid_out(sequences: list[list[tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers as (sequence, word, feature), and which words exist."""
        sizes = np.array([len(s) for s in sequences])
        there = np.arange(sizes.max()) < sizes[:, None]
        ids = np.zeros((*there.shape, FEATURES), np.int64)
        ids[there] = np.array([f for s in sequences for f in s]) + np.arange(FEATURES) * BUCKETS
        return ids, there

    def _scores(self, ids: np.ndarray, there: np.ndarray) -> np.ndarray:
        each = [np.where(there[..., None], table[ids].sum(axis=2), 0) for table in self.at]
        out = each[1]
        out[:, 1:] += each[0][:, :-1]  # what a word says about the one after it
        out[:, :-1] += each[2][:, 1:]
        return out

    def fit(self, table: list[list[tuple[str, str]]], steps: int = 120, rate: float = 0.3, decay: float = 1e-3) -> Field:
        """Raise the likelihood of the labels by gradient steps over the whole table."""
        ids, there = self._laid_out([[_features(w) for w, _ in s] for s in table])
        n, size, labels = *there.shape, len(self.next)
        truth = np.zeros((n, size, labels))
        for i, s in enumerate(table):
            truth[i, np.arange(len(s)), [LABELS.index(k) for _, k in s]] = 1
        both = there[:, 1:] & there[:, :-1]
        pairs = truth[:, :-1][both].T @ truth[:, 1:][both]
        seen = [np.zeros_like(self.at), np.zeros_like(self.next)]
        # for each place and feature: which words add to which number, in order of the numbers
        sums_of = []
        for place, at, ok in ((1, ids, there), (0, ids[:, :-1], both), (2, ids[:, 1:], both)):
            for f in range(FEATURES):
                order = np.argsort(at[..., f][ok], kind="stable")
                sums_of.append((place, order, *np.unique(at[..., f][ok][order], return_index=True)))
        for _ in range(steps):
            scores = self._scores(ids, there)
            step = np.exp(self.next)
            e = np.exp(scores - scores.max(axis=2, keepdims=True))
            ahead, back = np.zeros_like(e), np.ones_like(e)
            ahead[:, 0] = e[:, 0] / e[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, size):
                a = np.where(there[:, t, None], (ahead[:, t - 1] @ step) * e[:, t], ahead[:, t - 1])
                ahead[:, t] = a / a.sum(axis=1, keepdims=True)
            for t in range(size - 2, -1, -1):
                b = np.where(there[:, t + 1, None], (back[:, t + 1] * e[:, t + 1]) @ step.T, 1)
                back[:, t] = b / b.sum(axis=1, keepdims=True)
            single = ahead * back
            single /= single.sum(axis=2, keepdims=True)
            one, other = ahead[:, :-1][both], (e * back)[:, 1:][both]
            other /= ((one @ step) * other).sum(axis=1, keepdims=True)
            gap = np.where(there[..., None], truth - single, 0)
            slopes = [np.zeros_like(self.at), pairs - step * (one.T @ other)]
            shifted = {1: gap[there], 0: gap[:, 1:][both], 2: gap[:, :-1][both]}
            for place, order, numbers, starts in sums_of:
                slopes[0][place][numbers] += np.add.reduceat(shifted[place][order], starts)
            for weights, slope, sums in zip((self.at, self.next), slopes, seen):
                slope = slope - decay * weights * n
                sums += slope**2
                weights += rate * slope / np.sqrt(sums + 1e-8)
        return self

    def decode(self, sequences: list[list[tuple[int, ...]]]) -> list[np.ndarray]:
        """The likeliest labels of each sequence, by Viterbi over all of them at once."""
        if not sequences:
            return []
        ids, there = self._laid_out(sequences)
        scores = self._scores(ids, there)
        best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, there.shape[1]):
            ways = best[:, :, None] + self.next
            back[:, t] = np.where(there[:, t, None], ways.argmax(axis=1), np.arange(len(self.next)))
            best = np.where(there[:, t, None], ways.max(axis=1) + scores[:, t], best)
        out = np.zeros(there.shape, np.int8)
        out[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(out))
        for t in range(there.shape[1] - 1, 0, -1):
            out[:, t - 1] = back[rows, t, out[:, t]]
        return [o[: len(s)] for o, s in zip(out, sequences)]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """What the fixed patterns find: (number of the kind, start, end), by kind and start."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (found := _DOMAIN.match(text, at)):
            out.append((0, start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    out += [(1, *m.span()) for m in IP.finditer(text) if all(int(x[-9:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                out.append((kind, *m.span()))
    return out


def _possible(kind: int, chars: str) -> bool:
    """Whether a span that the field finds can be what it says at all."""
    digits = re.sub(r"[^0-9]", "", chars)
    if not kind:
        return "@" in chars
    least, most = DIGITS[KINDS[kind]]
    return least <= len(digits) <= most and (kind != 2 or _luhn(digits)) and (kind != 1 or bool(base_spans(chars)))


_SIGNAL = np.zeros(256, np.int8)
_SIGNAL[[*range(ord("0"), ord("9") + 1), ord("@")]] = 1


def _labels(field: Field, found: Words, runs: list[list[int]]) -> Iterator[np.ndarray]:
    """The labels of runs of any length; long ones are decoded in parts that overlap."""
    parts = ((a, b, at) for _, a, b in runs for at in range(a, b, CORE))
    labels: list[np.ndarray] = []
    while some := list(islice(parts, AT_ONCE)):
        spans = [(max(a, at - MARGIN), min(b, at + CORE + MARGIN)) for a, b, at in some]
        decoded = field.decode([[_features(found.text(i, i + 1)) for i in range(x, y)] for x, y in spans])
        for (_, b, at), (x, _), each in zip(some, spans, decoded):
            labels.append(each[at - x :][:CORE])
            if at + CORE >= b:
                yield np.concatenate(labels)
                labels = []


def _signals(found: Words) -> np.ndarray:
    """The words with a digit or an at sign."""
    size = 1 << 20
    marks = (at + np.flatnonzero(_SIGNAL[found.data[at : at + size]]) for at in range(0, len(found.data), size))
    return np.unique(np.concatenate([np.zeros(0, np.int64), *(np.unique(np.searchsorted(found.starts, m, "right") - 1) for m in marks)]))


def _added(field: Field, part: pa.RecordBatch, texts: list[str | None], base: dict[int, list[tuple[int, int, int]]]) -> None:
    """Add the spans that only the field finds."""
    found = words(part["text"])
    signals = _signals(found)
    row = np.searchsorted(found.first, signals, "right") - 1
    start, end = np.maximum(signals - CONTEXT, found.first[row]), np.minimum(signals + CONTEXT + 1, found.first[row + 1])
    runs: list[list[int]] = []
    for r, a, b in zip(row.tolist(), start.tolist(), end.tolist()):
        if runs and runs[-1][0] == r and a <= runs[-1][2]:
            runs[-1][2] = b
        else:
            runs.append([r, a, b])
    now, at, chars_before, taken = -1, 0, 0, []
    for (r, a, _), labels in zip(runs, _labels(field, found, runs)):
        if r != now:
            now, at = r, int(found.starts[found.first[r]])
            chars_before = len(texts[r]) - len(texts[r].lstrip(" \t\n\v\f\r"))
            taken = sorted(((x, y) for _, x, y in base.get(r, [])), reverse=True)
        for i in np.flatnonzero((labels > 0) & ((labels <= len(KINDS)) | (np.concatenate([[0], labels[:-1]]) != labels))).tolist():
            kind, j = (int(labels[i]) - 1) % len(KINDS), i + 1
            if i and labels[i] > len(KINDS) and labels[i - 1] == 1 + kind:
                continue  # goes on with the item before it
            while j < len(labels) and labels[j] == 1 + len(KINDS) + kind:
                j += 1
            chars = found.text(a + i, a + j)
            lead = len(chars) - len(chars.lstrip(",.;:!?\"'"))
            chars = chars.strip(",.;:!?\"'")
            if not _possible(kind, chars):
                continue
            # characters begin with any byte but a following one of UTF-8
            chars_before += int(np.count_nonzero((found.data[at : found.starts[a + i]] & 0xC0) != 0x80))
            at = int(found.starts[a + i])
            s = chars_before + lead
            while taken and taken[-1][1] <= s:
                taken.pop()
            if not taken or taken[-1][0] >= s + len(chars):
                base.setdefault(r, []).append((kind, s, s + len(chars)))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def _finding(model, masked: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = model.value
        for part in (p for b in batches for p in slices(b, "text")):
            texts = part["text"].to_pylist()
            spans = {i: s for i, t in enumerate(texts) if t and (s := base_spans(t))}
            regular = {(i, *s) for i, found in spans.items() for s in found}
            _added(field, part, texts, spans)
            if masked:
                for i, found in spans.items():
                    done, pieces = 0, []
                    for start, end, kind in sorted((s, e, k) for k, s, e in found):
                        if end > done:
                            pieces += [texts[i][done:start], f"[{KINDS[kind]}]"] if start >= done else []
                            done = end
                    texts[i] = "".join([*pieces, texts[i][done:]])
                result = pa.array(texts, pa.string())
            else:
                result = pa.array([[(KINDS[s[0]], s[1], s[2], (i, *s) in regular) for s in sorted(spans.get(i, []))] for i in range(len(texts))], _SPANS)
            if masked:
                yield pa.record_batch([part["doc_id"], result, part["rest"]], ["doc_id", "text", "rest"])
            else:
                yield pa.record_batch([part["doc_id"], result], ["doc_id", "spans"])

    return run


def _shared(documents: DataFrame, field: Field | None):
    return documents.sparkSession.sparkContext.broadcast(field or Field().fit(examples()))


def private_spans(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """Find personal data in whole texts.

    ``documents`` needs doc_id and text; other columns are ignored. Returns
    doc_id and spans: kind, start and end (characters, end exclusive), and
    whether a fixed pattern found it; ordered by kind as in KINDS, then start.
    Spans of the patterns may overlap between kinds; added ones overlap none.
    Null and empty texts have no spans. Without ``field`` one is trained first.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(
        _finding(_shared(documents, field), False), "doc_id long, spans array<struct<kind: string, start: long, end: long, base: boolean>>")


def masked_documents(documents: DataFrame, field: Field | None = None) -> DataFrame:
    """The documents, all columns, with the kind in brackets in place of personal data."""
    texts = packed(documents)
    return unpacked(texts.mapInArrow(tidied(_finding(_shared(documents, field), True)), texts.schema), documents.columns)
