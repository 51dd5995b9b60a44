"""Score estimates from texts. All texts are made up for the tests."""

import random
import tempfile

from tidemark.operators import estimates
from tidemark.plans import scoring
from tidemark.sources.tables import TableStore


def _texts(n: int, seed: int) -> list[tuple[str, float]]:
    """Random words; half of the texts also hold one word that decides the score."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(pick.paretovariate(0.6)) % 5000}" for _ in range(pick.randint(5, 300))]
        if i % 2:
            words.insert(pick.randrange(len(words)), "Soaring")
        rows.append((" ".join(words), 0.8 if i % 2 else -0.8))
    return rows


def test_one_telling_word_is_learned(spark):
    scored = spark.createDataFrame(_texts(2000, 1), "text string, overall_sentiment double")
    new = spark.createDataFrame(_texts(400, 2), "text string, truth double")
    rows = estimates.estimate(new, estimates.learn(scored)).collect()
    assert len(rows) == 400 and all(-1 <= r.estimated_sentiment <= 1 for r in rows)
    assert sum((r.estimated_sentiment > 0) == (r.truth > 0) for r in rows) >= 396
    error = estimates.held_out_error(scored).first()
    assert error.learned_texts + error.held_out_texts == 2000 and error.held_out_texts > 100
    assert error.mean_error < 0.1 < 0.7 < error.mean_error_of_guess


def test_without_scores_every_estimate_is_zero(spark):
    none = spark.createDataFrame([], "text string, overall_sentiment double")
    texts = spark.createDataFrame([("a b",), ("",), (None,)], "text string")
    assert estimates.learn(none) is None
    assert [r.estimated_sentiment for r in estimates.estimate(texts, None).collect()] == [0.0] * 3
    assert estimates.held_out_error(none).first().asDict() == {"learned_texts": 0, "held_out_texts": 0, "mean_error": None, "mean_error_of_guess": None}


def test_equal_scores_and_odd_texts(spark):
    scored = spark.createDataFrame([("same words", 0.4), ("", 0.4), ("\u4ef7\u683c x" * 9, 0.4)], "text string, overall_sentiment double")
    texts = spark.createDataFrame([("same words",), ("",), (None,), ("new",)], "text string")
    assert {round(r.estimated_sentiment, 6) for r in estimates.estimate(texts, estimates.learn(scored)).collect()} == {0.4}


def test_every_waiting_text_gets_an_estimate(spark, sf001, odd):
    for folder in (sf001, odd):
        store = TableStore(spark, tempfile.mkdtemp(prefix="estimates-"), seed=folder)
        rows = scoring.pending_score_estimates(spark, folder, store).collect()
        waiting = {r.article_url: r.article_text for r in scoring.pending_articles(spark, folder).collect()}
        assert len(rows) == scoring.pending_articles(spark, folder).count() and {r.article_url for r in rows} == set(waiting)
        assert all(-1 <= r.estimated_sentiment <= 1 for r in rows)
        assert store.read("estimate_errors").count() == 1
