"""Reply clean-up, parsing and score conversion: made-up replies with the results they must give."""

import pytest

from tidemark.operators import scoring

ASPECTS = ["price", "adoption", "regulation", "technology"]


def scored(aspects: str) -> str:
    """A made-up reply with the given aspects."""
    return '{"overall_sentiment": 0.2, "confidence_score": 0.9, "aspects": %s}' % aspects


REPAIRED = {  # made-up reply: text after clean-up
    '  {"sentiment": 0.5,\n\t"confidence": 1}\n': '{"sentiment":0.5,"confidence":1}',
    '```json\n{"sentiment": 0.5}\n```': '{"sentiment":0.5}',
    '```json\n{"sentiment":\n0.5\n}': '{"sentiment":0.5',
    '```{"sentiment": 0.5}```': None,
    '{"a": 1}{"b": 2}': '{"a":1},{"b":2}',
    '{""a"": 1,, "b": 2}': '{"a":1,"b":2}',
    "": "",
}

NOT_ONE_OBJECT = [  # made-up replies that hold something other than one JSON object
    "", "```", "not json", "0.5", "null",
    '```json\n{\n "overall_sentiment": 0.5,\n "confidence_score": 0.9\n}',
    '{"overall_sentiment": 0.1}{"confidence_score": 0.4}',
    '{"overall_sentiment": 0.1, "confidence_score": 0.4} thanks',
    '{"overall_sentiment": 0.1, "confidence_score": 0.4},"END"] thanks',
    '[{"overall_sentiment": 0.1, "confidence_score": 0.4}]',
    '{"overall_sentiment": 0.3, "confidence_score": 0.5, "summary": "a ""quoted"" word"}',
]

SCORES = {  # made-up reply: overall score and confidence, or the name of the error
    '{"overall_sentiment": 0.5, "confidence_score": 0.9}': (0.5, 0.9),
    '{"sentiment": -0.3, "confidence": 0.4}': (-0.3, 0.4),
    '{"overall_sentiment": 0.1, "confidence_score": 0.4, "overall_sentiment": 0.6}': (0.6, 0.4),
    '{"overall_sentiment": 1.7, "confidence_score": -3}': (1.0, -1.0),
    '{"overall_sentiment": "0.5",, "confidence_score": 0.9}': (0.5, 0.9),
    '{"sentiment": 0.0, "confidence_score": 0.9}': (0.0, 0.9),
    '{"overall_sentiment": true, "confidence_score": "0.25"}': (1.0, 0.25),
    '{"overall_sentiment": [], "sentiment": 0.3, "confidence_score": {}, "confidence": 0.2}': (0.3, 0.2),
    '{"overall_sentiment": 0.0, "confidence_score": 0.9}': "TypeError",
    '{"overall_sentiment": -0.0, "confidence_score": 0.6}': "TypeError",
    '{"overall_sentiment": 0.5}': "TypeError",
    '{"overall_sentiment": "high", "confidence_score": 0.9}': "ValueError",
    '{"overall_sentiment": "nan", "confidence_score": 0.9}': "ValueError",
    scored("[]"): "AttributeError",
    scored('{"price": null}'): "AttributeError",
    scored('{"price": {"sentiment": null, "relevant": true}}'): "TypeError",
    scored('{"price": {"sentiment": "x", "relevant": true}}'): "ValueError",
}

PRICE_ASPECT = {  # made-up aspects: sentiment and relevance of the price
    "{}": (None, False),
    '{"price": {"relevant": true}}': (0.0, True),
    '{"price": {"sentiment": 3, "relevant": true}}': (3.0, True),
    '{"price": {"sentiment": 0.8, "relevant": false}}': (None, False),
    '{"price": {"sentiment": 0.4, "relevant": null}}': (None, None),
    '{"price": {"sentiment": true, "relevant": 1}}': (1.0, True),
}


@pytest.fixture(scope="module")
def read(spark):
    """Runs a step over replies and returns its rows by reply."""

    def run(replies, step):
        replies = list(replies)
        df = spark.createDataFrame([(str(i), 1, r) for i, r in enumerate(replies)], "article_url string, attempt int, reply string")
        return {replies[int(r["article_url"])]: r for r in step(scoring.repaired_replies(df)).collect()}

    return run


def test_replies_are_cleaned_up(read):
    assert {k: r["repaired"] for k, r in read(REPAIRED, lambda df: df).items()} == REPAIRED


def test_only_one_whole_object_counts_as_parsed(read):
    rows = read([*NOT_ONE_OBJECT, *SCORES], scoring.parse_repaired)
    assert {k for k, r in rows.items() if not r["parsed"]} == set(NOT_ONE_OBJECT)


def test_scores_and_errors(read):
    rows = read(SCORES, lambda df: scoring.normalize_parsed(scoring.parse_repaired(df)))
    assert {k: r["error_type"] or (r["overall_sentiment"], r["confidence_score"]) for k, r in rows.items()} == SCORES


def test_aspects(read):
    rows = read(map(scored, PRICE_ASPECT), lambda df: scoring.normalize_parsed(scoring.parse_repaired(df)))
    assert {k: (rows[scored(k)]["price_sentiment"], rows[scored(k)]["price_relevant"]) for k in PRICE_ASPECT} == PRICE_ASPECT


def test_one_row_per_article_with_retry(spark):
    rows = [  # made-up call records: (url, attempt, reply, error)
        ("u1", 1, "not json", None), ("u1", 2, '{"overall_sentiment": 0.4, "confidence_score": 0.5}', None),
        ("u2", 1, None, "quota exceeded"), ("u2", 2, None, "quota exceeded"),
        ("u3", 1, '{"overall_sentiment": 0.0, "confidence_score": 0.5}', None),
        ("u3", 2, '{"overall_sentiment": 0.9, "confidence_score": 0.5}', None),
        ("u4", 1, '{"overall_sentiment": 0.7, "confidence_score": 0.5}', None),
        ("u4", 1, '{"overall_sentiment": 0.7, "confidence_score": 0.5}', None),
    ]
    df = spark.createDataFrame(
        [(u, a, r, e, 1.5, None, "m-1", 7) for u, a, r, e in rows],
        "article_url string, attempt int, reply string, error string, elapsed_seconds double, "
        "scored_at timestamp, model_version string, batch_id long")
    out = {r["article_url"]: r for r in scoring.score_replies(df).collect()}
    assert set(out) == {"u1", "u2", "u3", "u4"}
    assert out["u1"]["overall_sentiment"] == 0.4 and out["u1"]["error_type"] is None
    assert out["u2"]["model_version"] == "failed" and out["u2"]["error_type"] == "Exception"
    assert out["u3"]["error_type"] == "TypeError" and out["u3"]["overall_sentiment"] is None
    assert all(out["u3"][f"{a}_relevant"] is False for a in ASPECTS)
    assert out["u4"]["overall_sentiment"] == 0.7


def test_zero_can_be_kept_as_a_score(spark):
    rows = [("u1", 1, '{"overall_sentiment": 0.0, "confidence_score": 0.5}', None),
            ("u2", 1, '{"overall_sentiment": null, "sentiment": 0.3, "confidence_score": 0.5}', None)]
    df = spark.createDataFrame(
        [(u, a, r, e, 1.0, None, "m-1", 1) for u, a, r, e in rows],
        "article_url string, attempt int, reply string, error string, elapsed_seconds double, "
        "scored_at timestamp, model_version string, batch_id long")
    default = {r.article_url: r for r in scoring.score_replies(df).collect()}
    kept = {r.article_url: r for r in scoring.score_replies(df, zero_is_missing=False).collect()}
    assert default["u1"].error_type == "TypeError" and kept["u1"].overall_sentiment == 0.0
    assert default["u2"].overall_sentiment == 0.3 and kept["u2"].overall_sentiment == 0.3
