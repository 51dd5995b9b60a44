"""Scrape resolution, the quality gate and strategy upkeep on hand-built fetches."""

import pytest
from pyspark.sql import functions as F

from tidemark.operators import scrape
from tidemark.plans.common import load

FA_SCHEMA = "url string, strategy string, attempt int, status_code int, body string, run_id long"
DS_SCHEMA = "domain string, strategies string, seq long"


def page(words: int, pad: int = 0) -> str:
    """A made-up page whose article holds ``words`` five-letter words."""
    text = " ".join(["abcde"] * words)
    return (f"<html><body><nav>menu menu menu</nav><article><p>{text}</p>"
            f"<script>var x='</p>';</script></article>{'x' * pad}</body></html>")


def attempts(spark, rows):
    return spark.createDataFrame([r + (1,) if len(r) == 5 else r for r in rows], FA_SCHEMA)


def test_gate_boundaries(spark):
    short = "<article>" + "a" * 24 + "</article>" + " " * 40
    ok = "<article>" + "a" * 25 + "</article>" + " " * 40
    small = page(10)
    big = small + "x" * (1001 - len(small.encode()))
    exact = small + "x" * (1000 - len(small.encode()))
    df = attempts(spark, [("u1", "trafilatura", 1, 200, short), ("u2", "trafilatura", 1, 200, ok),
                          ("u3", "requests", 1, 200, exact), ("u4", "requests", 1, 200, big),
                          ("u5", "selenium", 1, 503, ok), ("u6", "selenium", 1, 200, None)])
    got = {r.url: r.passes for r in scrape.fetch_quality_gate(df).collect()}
    assert got == {"u1": False, "u2": True, "u3": False, "u4": True, "u5": False, "u6": False}


def test_script_does_not_end_a_paragraph(spark):
    df = attempts(spark, [("u", "selenium", 1, 200, page(8))])
    text = scrape.article_text(df).collect()[0].text
    assert "var x" not in text and "menu" not in text and text.startswith("abcde")


def test_known_domain_retry_and_eviction(spark):
    good = page(20, pad=1200)
    fa = attempts(spark, [
        ("https://known.example/a", "selenium", 1, 503, None),
        ("https://known.example/a", "selenium", 2, 200, good),
        ("https://new.example/b", "requests", 1, 503, None),
        ("https://new.example/b", "trafilatura", 1, 200, good),
        ("https://new.example/b", "requests", 2, 200, good),
        ("https://dead.example/c", "requests", 1, 404, None),
    ])
    ds = spark.createDataFrame([("known.example", "selenium", 1), ("dead.example", "requests", 2)], DS_SCHEMA)
    current = scrape.strategy_current(ds)
    rows = {r.url: r for r in scrape.scrape_resolve(fa, current).collect()}
    assert rows["https://known.example/a"].retry_count == "2"
    assert rows["https://new.example/b"].scraping_method == "trafilatura"
    assert "https://dead.example/c" not in rows
    failed = {r.domain for r in scrape.strategy_failures(fa, current).collect()}
    assert failed == {"known.example", "dead.example"}
    learned = {r.domain: r.strategies for r in scrape.strategy_learn(scrape.scrape_resolve(fa, current), current).collect()}
    assert learned == {"new.example": "trafilatura"}
    with_failures = {r.url: r for r in scrape.scrape_resolve(fa, current, emit_failures=True).collect()}
    dead = with_failures["https://dead.example/c"]
    assert (dead.success, dead.retry_count, dead.status_code, dead.scraping_method) == ("False", "3", "404", "requests")


def brute_force_replay(spark, fa, ds):
    """Run the batch operators run by run, rebuilding the table each time."""
    table = ds.withColumn("learned_run", F.lit(None).cast("long"))
    for (run,) in fa.select("run_id").distinct().orderBy("run_id").collect():
        batch = fa.where(F.col("run_id") == run)
        current = scrape.strategy_current(table.select("domain", "strategies", "seq"))
        resolved = scrape.scrape_resolve(batch, current)
        failed = scrape.strategy_failures(batch, current)
        learned = scrape.strategy_learn(resolved, current)
        top = table.agg(F.max("seq")).first()[0] or 0
        table = (table.join(failed, "domain", "left_anti")
                 .unionByName(scrape.append_learned(learned, top).withColumn("learned_run", F.lit(run))))
        table = spark.createDataFrame(table.collect(), table.schema)  # small test table; cut the plan
    final = (table.where(F.col("domain").isNotNull()).groupBy("domain")
             .agg(F.max_by(F.struct("strategies", "learned_run"), "seq").alias("s")))
    return {r.domain: (r.s.strategies, r.s.learned_run) for r in final.collect()}


@pytest.mark.parametrize("block", [1024, 2])
def test_replay_matches_run_by_run(spark, sf001, block):
    root = sf001.rsplit("/", 1)[0]
    fa = load(spark, f"{root}/sf0.1", "fetch_attempts")
    ds = load(spark, f"{root}/sf0.1", "domain_strategies")
    got = {r.domain: (r.strategy, r.learned_run) for r in scrape.replay_strategies(fa, ds, block).collect()}
    assert got == brute_force_replay(spark, fa, ds)
