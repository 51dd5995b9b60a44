"""Words of very long texts, and personal data in them. All texts and numbers are made up for the tests."""

import time

import pyarrow as pa
import pytest

from tidemark.llm import private_data
from tidemark.llm.words import BLOCK_BYTES, words


def test_equal_words_have_equal_hashes_wherever_they_stand():
    long = "x" * (2 * BLOCK_BYTES + 5)
    texts = [f"one two {long} one", None, "", "a" * (BLOCK_BYTES - 1) + " two", "b" * BLOCK_BYTES + " one " + long, ("one two " * BLOCK_BYTES)]
    found = words(pa.array(texts, pa.string()))
    want = [w for t in texts if t for w in t.split()]
    assert [found.text(i, i + 1) for i in range(len(want))] == want
    known = {}
    for word, value in zip(want, found.hashes.tolist()):
        assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


@pytest.fixture(scope="module")
def field():
    return private_data.Field().fit(private_data.examples())


def _found(field, *texts):
    part = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    spans = {i: s for i, t in enumerate(texts) if t and (s := private_data.base_spans(t))}
    private_data._added(field, part, texts, spans)
    return [[(private_data.KINDS[k], texts[i][a:b]) for k, a, b in sorted(spans.get(i, []))] for i in range(len(texts))]


HELD_OUT = [
    ("Please call 020 7946 0958 before the office closes.", "020 7946 0958"), ("His new mobile 0171 2345678 works abroad too.", "0171 2345678"),
    ("For a table by the window: phone 555 123 4567, after six", "555 123 4567"), ("You reach Anna on (212) 555-0187 or at her desk", "(212) 555-0187"),
    ("appelez 01 23 45 67 89 pour réserver", "01 23 45 67 89"), ("Die Praxis hat Telefon 0302 345 678 am Vormittag", "0302 345 678"),
    ("The fax 415-555-0132 is out of paper", "415-555-0132"), ("Llame al 9155 512345 para más datos", "9155 512345"),
    ("Her member id 482-113-9931 has expired", None), ("Your order 555 123 4567 was shipped on Monday", None), ("His SSN 123-45-6789 stays with us", None),
    ("We sold 1200 of them in 2019 for 35 each", None), ("See invoice 4155 550 132 for the sum", None), ("Rows 10 20 30 40 50 were left out of the table", None),
]


def test_words_around_numbers_decide(field):
    """At least nine in ten sentences that the field wasn't trained on are right."""
    got = _found(field, *(text for text, _ in HELD_OUT))
    right = [found == ([("phone", number)] if number else []) for found, (_, number) in zip(got, HELD_OUT)]
    assert sum(right) >= 0.9 * len(right), [g for g, ok in zip(got, right) if not ok]


def test_places_count_characters(field):
    text = "\n né à 東京 call 020 7946 0958, or ü@example.org and a@example.org; call 0171 2345678"
    # the fixed pattern takes ASCII addresses alone, the field others too
    assert _found(field, None, text, "") == [[], [("email", "ü@example.org"), ("email", "a@example.org"), ("phone", "020 7946 0958"), ("phone", "0171 2345678")], []]


def test_long_contact_lists_take_linear_time(field):
    seconds = []
    for n in (4_000, 16_000):
        start = time.process_time()
        (found,) = _found(field, "(555) 123-4567\n" * n)
        seconds.append(time.process_time() - start)
        assert found == [("phone", "(555) 123-4567")] * n
    assert seconds[1] < 10 * seconds[0] + 1
