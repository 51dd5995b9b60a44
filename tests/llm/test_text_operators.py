"""The text operators against brute-force versions and exact round trips.

All texts, addresses and numbers here are made up for the tests.
"""

import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

import corpus_pipeline
from tidemark.llm import decontaminate as decontamination
from tidemark.llm import pieces, private_data, shards
from tidemark.llm.decontaminate import benchmark_passages, decontaminate
from tidemark.llm.page_text import main_text
from tidemark.llm.preferences import format_preferences
from tidemark.llm.quality import judge_documents
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.set_similarity import _sets, similar_documents
from tidemark.llm.url_templates import judge_urls

ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "a " * 300), (904, "a " * 90), (905, "one two"), (906, "one two")]


def near_copies(seed: int, n: int) -> list[tuple[int, str]]:
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [pick.choices(vocabulary, k=pick.randint(1, 80)) for _ in range(30)]
    rows = []
    for i in range(n):
        text = list(pick.choice(bases[:4] if i % 2 else bases))
        for _ in range(pick.choice([0, 0, 1, 2, 3])):
            text[pick.randrange(len(text))] = pick.choice(vocabulary)
        rows.append((i, " ".join(text + text if i % 9 == 0 else text)))
    return rows + ODD


def table(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def test_similar_documents(spark):
    rows = near_copies(5, 250)
    sets = []
    for _, text in rows:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min(rows[i][0] for i, y in enumerate(label) if y == x) for x in label}
    expected = sorted((d, len(sets[i]), least[label[i]]) for i, (d, _) in enumerate(rows))
    assert sorted(map(tuple, similar_documents(table(spark, rows)).collect())) == expected


def test_case_of_latin_letters_does_not_part_similar_documents(spark):
    rows = [(1, "One two THREE four five one two three FOUR five"), (2, "ONE TWO three four five one two three four five"), (3, "É B"), (4, "é b"), (5, "é B")]
    got = sorted(map(tuple, similar_documents(table(spark, rows)).collect()))
    assert got == [(1, 5, 1), (2, 5, 1), (3, 1, 3), (4, 1, 4), (5, 1, 4)]


def test_shingles_are_made_of_lower_case_words():
    mixed, small, other = _sets(pa.array(["One TWO three Four five SIX", "one two three four five six", "one two three four six five"]), 5)
    assert len(mixed) == 2 and mixed.tolist() == small.tolist() != other.tolist()


def test_workers_return_memory_after_the_last_encoded_text(monkeypatch):
    seen = []
    monkeypatch.setattr(pieces, "give_back", lambda: seen.append("returned"))
    monkeypatch.setattr(pieces, "_pieces", lambda model: SimpleNamespace(encode=lambda texts: seen.append("encoded") or pa.array([[1]] * len(texts))))
    batch = pa.record_batch([pa.array([1, 2]), pa.array(["a", "b"])], ["doc_id", "text"])
    assert [b.num_rows for b in pieces._encoding(SimpleNamespace(value=b""))(iter([batch, batch]))] == [2, 2]
    assert seen[-3:] == ["encoded", "encoded", "returned"]


def test_removed_repeats(spark):
    rows, seen, expected = near_copies(6, 250), set(), []
    for doc, text in sorted(rows):
        w = (text or "").split()
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected.append((doc, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
    assert sorted(map(tuple, remove_repeats(table(spark, rows)).collect())) == expected


def test_benchmark_passages(spark):
    pick = random.Random(3)
    texts = lambda n, most: [(i, " ".join(pick.choices("a b c d E".split(), k=pick.randint(0, most)))) for i in range(n)]
    documents, items = texts(150, 30) + ODD, texts(20, 14) + [(90, None), (91, "--")]
    split = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    windows: dict[tuple, set] = {}
    for key, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 4)):
            if w:
                windows.setdefault(tuple(w[i : i + 5]), set()).add(key)
    expected = []
    for doc, text in documents:
        w = split(text)
        hit, found = [0] * len(w), set()
        for n in range(1, 6):
            for i in range(len(w) - n + 1):
                if keys := windows.get(tuple(w[i : i + n])):
                    hit[i : i + n] = [1] * n
                    found |= keys
        expected.append((doc, len(w), sum(hit), sorted(found)))
    got = benchmark_passages(table(spark, documents), table(spark, items, "item_id long, text string"), 5).collect()
    assert sorted((r.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) for r in got) == sorted(expected)


def test_passages_are_cut_and_other_columns_stay(spark):
    documents = spark.createDataFrame([(1, "É x, One two THREE four! end", "k", 7), (2, "clean", None, None), (3, "one two three four", "k", 1)],
                                      "doc_id long, text string, hits string, n_words int")
    items = table(spark, [(1, "one two three four")], "item_id long, text string")
    got = {r.doc_id: tuple(r) for r in decontaminate(documents, items, 4, largest_share=0.7).collect()}
    assert got == {1: (1, "É x, ! end", "k", 7), 2: (2, "clean", None, None)}


def test_texts_with_and_without_passages_in_one_task(spark):
    clean = "word " * 300_000  # fills a slice of its own
    documents = table(spark, [(1, clean), (2, "x y one two three four z w v u"), (3, clean)]).coalesce(1)
    items = table(spark, [(1, "one two three four")], "item_id long, text string")
    assert {tuple(r) for r in decontaminate(documents, items, 4).collect()} == {(1, clean), (2, "x y  z w v u"), (3, clean)}


def test_hits_do_not_depend_on_the_blocks_of_items(spark, monkeypatch):
    documents = table(spark, [(1, "x a b c d e f y z"), (2, "a b c d e f"), (3, "x " * 9)])
    items = table(spark, [(1, "a b c d"), (2, "c d e f"), (3, "b c d e")], "item_id long, text string").coalesce(1)
    found = lambda: (sorted(map(tuple, benchmark_passages(documents, items, 4).collect())),
                     sorted(map(tuple, decontaminate(documents, items, 4, largest_share=0.7).collect())))
    whole = found()
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 1)
    assert found() == whole
    assert [sum(h.end - h.start for h in row[3]) for row in whole[0]] == [6, 6, 0] and [row[0] for row in whole[1]] == [1, 3]


def test_blocks_of_items_share_a_python_worker(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 3)
    documents, items = table(spark, [(1, "a b c d e")]), table(spark, [(1, "a b c"), (2, "c d e")], "item_id long, text string")
    for found in benchmark_passages(documents, items, 3), decontaminate(documents, items, 3):
        found.explain()
        assert capsys.readouterr().out.count("MapInArrow") == 1


def test_corpus_keeps_long_documents_without_their_passage(spark, tmp_path):
    passage, before, after = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 10), ("b", 60), ("a", 60)))
    table(spark, [(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = table(spark, [(1, f"{before} {passage} {after}"), (2, f"{passage} b1"), (3, before)])
    got = corpus_pipeline.without_benchmarks(spark, documents, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(1, f"{before}  {after}"), (3, before)}


def test_quality_figures(spark):
    rows = near_copies(8, 120) + [(910, "a b c a b c\na b\na b"), (911, "x\x0by  z#"), (912, "Home | News | Mail | Help\n" * 20)]
    for r in judge_documents(table(spark, rows)).collect():
        w = (r.text or "").split()
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        times = Counter(runs)
        again = {j for i, x in enumerate(runs) if times[x] > 1 for j in range(i, i + 3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(again))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in r.text or "") and not (r.base_failed and r.kept)


def test_failing_lines_leave_the_corpus(spark):
    prose = [" ".join(f"{c}{i}" for i in range(40)) + "." for c in "ab"]
    text = f"Home | News | Mail | Help\n{prose[0]}\n\n  \n## $$ **\n{prose[1]}\nAccept all cookies"
    documents = table(spark, [(1, text, 0), (2, "\n".join(prose), 0), (3, None, 0)], "doc_id long, text string, n_chars long")
    judged = {r.doc_id: r for r in judge_documents(documents).collect()}
    clean = f"{prose[0]}\n\n  \n{prose[1]}"
    assert (judged[1].clean_text, judged[1].text, judged[1].n_words) == (clean, text, len(text.split()))
    assert (judged[2].clean_text, judged[3].clean_text) == ("\n".join(prose), None)
    got = {tuple(r) for r in corpus_pipeline.good_documents(spark, documents, "").collect()}
    assert got == {(1, clean, len(clean)), (2, "\n".join(prose), len("\n".join(prose)))}


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


TEXTS = ["  two  spaces ", "\n\nx\n", "日本語😀", "a\tb", "don't 12345 ...", "   ", "", None, "aaaaaaaaaaaaa", "The quick brown fox jumps"]


def test_pieces_equal_the_library_and_decode(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert pieces.Pieces(model).encode(TEXTS).to_pylist() == [library.encode(t or "") for t in TEXTS]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = pieces.decode(pieces.encode(table(spark, list(enumerate(TEXTS))), path), path).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_neighbouring_pieces_are_those_that_merges_leave(model):
    coder, pick = pieces.Pieces(model), random.Random(4)

    def merged(text: str) -> list[str]:
        parts = list(text)
        while len(parts) > 1:
            score, at = max((coder.scores.get(coder.of.get(a + b), -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at : 2 - at] = ["".join(parts[-at : 2 - at])]
        return parts

    some = pick.sample([i for i, x in coder.names.items() if len(x) < 4], 40)
    for a in [-1, *some]:
        for b in some:
            names = [coder.names[i] for i in (a, b) if i >= 0]
            assert coder._fits(a, b) == (merged("".join(names)) == names)
    assert coder.made_by.cache_info().misses == len(some)  # merges are worked out for each piece, not for each pair


def test_unigram_segmentation_is_the_best(model):
    coder = pieces.Pieces(model)
    coder.merges = False

    def best(word: str) -> float:
        return max((coder.scores[i] + best(word[len(x) :]) for x, i in coder.of.items() if word.startswith(x)), default=0.0 if not word else -np.inf)

    for word in ("▁then", "▁thing", "ation"):
        assert sum(coder.scores[i] for i in coder.segment(word)) == best(word)


def test_personal_data():
    text = "é Mail bo.b@mail.example.com, or 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 or +1 (988) 555-2485."
    assert [(private_data.KINDS[k], text[a:b]) for k, a, b in private_data.base_spans(text)] == [
        ("email", "bo.b@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    field, held_out = private_data.Field().fit(private_data.examples()), private_data.examples(5, seed=99)
    labels = field.decode([[private_data._features(w) for w, _ in s] for s in held_out])
    right = [bool(n) == bool(kind) for s, found in zip(held_out, labels) for (_, kind), n in zip(s, found)]
    assert sum(right) / len(right) > 0.97


@pytest.mark.parametrize("n", [2, 100])
def test_lists_of_phone_numbers_are_masked(spark, n):
    numbers = [f"(555) {200 + 7 * i}-{1000 + 13 * i}" for i in range(n)]  # made up for the test
    rows = [(1, "Call us:\n" + "\n".join(numbers)), (2, "Call +1 (988) 555-2485 " + " ".join(numbers))]
    got = {r.doc_id: r.text for r in private_data.masked_documents(table(spark, rows)).collect()}
    assert got == {1: "Call us:\n" + "\n".join(["[phone]"] * n), 2: "Call [phone] " + " ".join(["[phone]"] * n)}


def test_masking_keeps_other_columns(spark):
    rows = [(1, "to a@b.example now", "x"), (2, None, None), (3, "plain", "y")]
    got = private_data.masked_documents(table(spark, rows, "doc_id long, text string, spans string")).collect()
    assert {tuple(r) for r in got} == {(1, "to [email] now", "x"), (2, None, None), (3, "plain", "y")}


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies.</div>
      <div id="content"><h1>Title &eacute;</h1><p>First <b>para</b>graph with, some text. And more of it.</p><p>Second one, long enough
      to be seen.</div><script>"</p>"</script><section class="comments"><p>Nice article!</p></section><footer>&copy;</footer>"""
    assert main_text(page) == "Title é\n\nFirst paragraph with, some text. And more of it.\n\nSecond one, long enough to be seen."
    assert main_text("") == main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_keeps_short_parts_of_the_article(element):
    prose = [f"Paragraph {i}, " + "with words " * 26 + "at last." for i in range(20)]
    names, cells = [f"entry {i:02}" for i in range(10)], [f"c{i}" for i in range(100)]
    sources = [f"Source {i}" for i in range(5)]
    page = (f"<body><div><a href=x>Home</a></div><{element}>" + "".join(f"<p>{x}</p>" for x in prose) + "<ul>" + "".join(f"<li>{x}</li>" for x in names)
            + "</ul><table>" + "".join(f"<tr><td>{x}</td></tr>" for x in cells) + "</table><ol>" + "".join(f"<li><a href=y>{x}</a></li>" for x in sources)
            + f"</ol><div class=share>Share</div></{element}><div><a href=z>Imprint</a></div></body>")
    assert main_text(page).split("\n\n") == prose + names + cells + sources


def test_page_addresses(spark):
    rows = [(1, "http://A.com/x?q"), (2, "https://m.example.com/en/1"), (3, "https://www.example.com/en/1#a"), (4, "x.net/es/"), (5, None),
            (6, "http://b.net/fr/2"), (7, "http://b.net"), (8, "http://notexample.com/en/")]
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(table(spark, rows, "page_id long, url string")).collect()}
    assert got == {
        1: ("a.com", "/x", "com/", "allow"), 2: ("m.example.com", "/en/1", "example.com/en/", "block"), 3: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("b.net", "/fr/2", "net/fr/", "block"), 7: ("b.net", "", None, "allow"),
        8: ("notexample.com", "/en/", "com/", "allow")}


def test_templates_tell_later_segments_apart(spark):
    paths = [f"es/docs/old/{i}" for i in range(30)] + [f"team{i}/docs/{part}/{i}" for i in range(12) for part in ("old", "guide")]
    rows = list(enumerate(f"http://a.net/{p}" for p in paths))
    got = {r.path[1:]: r.verdict for r in judge_urls(table(spark, rows, "page_id long, url string")).collect()}
    assert got == {p: "allow" if "guide" in p else "block" for p in paths}


def test_preferences(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = table(spark, [(1, 1, "assistant", "good"), (1, 0, "user", "q"), (1, 0, "user", "q"), (2, 0, "user", None), (None, 0, "user", "x")], schema)
    rejected = table(spark, [(1, 0, "user", "q"), (1, 1, "assistant", "bad"), (1, 2, "user", "why"), (2, 0, "user", None)], schema)
    got = {r.conv_id: r for r in format_preferences(chosen, rejected).collect()}
    assert (got[1].n_shared, got[1].prompt) == (1, "<|user|>\nq<|end|>\n")
    assert [tuple(x) for x in got[1].chosen] == [("<|assistant|>\ngood<|end|>\n", True)]
    assert [x.learn for x in got[1].rejected] == [True, False]
    assert (got[2].n_shared, got[2].chosen, got[2].rejected) == (1, [], []) and set(got) == {1, 2}


@pytest.mark.parametrize("total", [1, 2, 3, 100, 4097])
def test_slots_are_a_permutation(total):
    assert sorted(shards.slots(np.arange(total), total, 5)) == list(range(total))


def test_white_space_is_cut_as_with_a_look_ahead():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        coding, _ = shards._coding(file.read())
    assert "(?!" not in shards.PATTERN  # it would slow down the search for every word
    ahead = tiktoken.Encoding("ahead", pat_str=shards.PATTERN.replace(r"|\s+", r"|\s+(?!\S)|\s+"), mergeable_ranks=coding._mergeable_ranks, special_tokens={})
    pick = random.Random(6)
    for text in ["", "a  b", "a \n\n  b\n", *("".join(pick.choices(" \n\t\x1c\x85\xa0\u3000\u200bab1'.s", k=9)) for _ in range(3000))]:
        assert shards._tokens(coding, text) == ahead.encode_ordinary(text)


def test_shards_hold_all_tokens(spark, tmp_path):
    path = str(tmp_path / "documents")
    table(spark, near_copies(9, 60)).write.parquet(path)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = shards.training_order(spark.read.parquet(path), ranks, key=3, length=16, per_shard=50).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    with open(ranks, "rb") as file:
        coding, _ = shards._coding(file.read())
    texts = {r.doc_id: r.text for r in spark.read.parquet(path).collect()}
    assert sum(r.n_tokens for r in rows) == sum(len(coding.encode_ordinary(t or "")) + 1 for t in texts.values())
    for r in rows:
        ids = coding.encode_ordinary(texts[r.doc_id] or "")[r["at"] : r["at"] + 16]
        assert np.frombuffer(r.tokens, "<u2")[: len(ids)].tolist() == ids


def test_empty_tables(spark):
    empty = table(spark, [])
    assert similar_documents(empty).count() == remove_repeats(empty).count() == judge_documents(empty).count() == 0
