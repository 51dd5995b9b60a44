"""Scraping: method plans, the fetch quality gate, resolution and strategy learning.

Live fetching is outside Spark; what it returns is recorded in a
``fetch_attempts`` table (one row per URL, method and attempt).  Resolution is
then a per-URL aggregation over those rows:

* a domain with a stored method tries only that method, any other domain
  tries ``requests``, ``trafilatura`` and ``selenium`` in that order;
* for attempts 1-3, the first row passing the quality gate by (attempt,
  method rank) wins.

The stored strategy table is small and fixed in size (one row per learned
domain); it is joined by domain and Spark broadcasts it when its measured size
is under the broadcast threshold.  Every other step keeps the fetch rows where
they are and shuffles once, by URL (at most nine rows per URL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.html import with_page_text
from tidemark.functions.times import strip
from tidemark.functions.urls import url_domain

# Scraping methods tried, in order, for a domain without a stored method.
DEFAULT_METHODS = ("requests", "trafilatura", "selenium")
MIN_BODY_CHARS = 25        # stripped body must be longer than this
MIN_TEXT_CHARS = 25        # extracted text must be at least this long
MIN_REQUESTS_BYTES = 1000  # a 'requests' body must be longer than this (UTF-8 bytes)
MAX_ATTEMPT = 3
FAILURE_TEXT = "scrape failed: no method produced an acceptable page"


def strategy_current(strategies: DataFrame) -> DataFrame:
    """One stored method per non-NULL domain: the row with the highest ``seq``
    wins, its value kept verbatim (odd spellings and NULL included)."""
    return (strategies.where(F.col("domain").isNotNull())
            .groupBy("domain")
            .agg(F.max_by("strategies", "seq").alias("strategy")))


def _with_plan_info(df: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``domain``, ``known`` and the stored ``stored_strategy`` to rows with a url."""
    known = current.select("domain", F.col("strategy").alias("stored_strategy"),
                           F.lit(True).alias("known"))
    return (df.withColumn("domain", url_domain(F.col("url")))
            .join(known, "domain", "left")
            .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))


def _default_rank(strategy: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, m in reversed(list(enumerate(DEFAULT_METHODS, start=1))):
        expr = F.when(strategy == m, F.lit(i)).otherwise(expr)
    return expr


def strategy_plan(urls: DataFrame, current: DataFrame) -> DataFrame:
    """Methods to try per distinct URL: the stored one (rank 1) for a known
    domain, else the three defaults in order."""
    base = _with_plan_info(urls.select("url").distinct(), current)
    defaults = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(m).alias("strategy"))
                         for i, m in enumerate(DEFAULT_METHODS, start=1)])
    stored = F.array(F.struct(F.lit(1).alias("rank"), F.col("stored_strategy").alias("strategy")))
    return (base.select("url", "domain", F.explode(F.when(F.col("known"), stored).otherwise(defaults)).alias("p"))
            .select("url", F.col("p.rank").alias("rank"), "domain", F.col("p.strategy").alias("strategy")))


def passes_gate(status: Column, body: Column, strategy: Column, text: Column) -> Column:
    """The quality gate for one fetch (see :func:`fetch_quality_gate`).

    Cheap checks come first; the page text is only needed when they pass.
    """
    cheap = ((status == 200) & body.isNotNull()
             & (F.length(strip(body)) > MIN_BODY_CHARS)
             & ((strategy != "requests") | (F.octet_length(body) > MIN_REQUESTS_BYTES))
             & strategy.isNotNull())
    return F.when(cheap, F.coalesce(F.length(text) >= MIN_TEXT_CHARS, F.lit(False))).otherwise(F.lit(False))


def fetch_quality_gate(attempts: DataFrame) -> DataFrame:
    """For every recorded fetch: status 200, a non-NULL body longer than 25
    characters stripped, main text of at least 25 characters, and for
    ``requests`` a body over 1,000 bytes."""
    staged = with_page_text(attempts, "body", "_text", when=F.col("status_code") == 200)
    gate = passes_gate(F.col("status_code"), F.col("body"), F.col("strategy"), F.col("_text"))
    return staged.select("url", "strategy", "attempt", gate.alias("passes"))


def success_by_method(attempts: DataFrame) -> DataFrame:
    """Per domain and method: recorded fetches, those that pass the gate, and the rate; ``overall_rate`` is the method's over all domains."""
    gate = fetch_quality_gate(attempts)
    rows = gate.groupBy(url_domain(F.col("url")).alias("domain"), "strategy").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("passes").alias("passed"))
    overall = rows.groupBy("strategy").agg((F.sum("passed") / F.sum("attempts")).alias("overall_rate"))
    return rows.join(overall, "strategy").select("domain", "strategy", "attempts", "passed", (F.col("passed") / F.col("attempts")).alias("success_rate"), "overall_rate")


def article_text(attempts: DataFrame) -> DataFrame:
    """Main text of every fetched page, without script, navigation and footer."""
    return with_page_text(attempts, "body", "text").select("url", "strategy", "attempt", "text")


def _candidates(attempts: DataFrame, current: DataFrame) -> DataFrame:
    """Fetch rows of planned methods and attempts 1-3, with their rank and gate result.

    Planning is done on the fetch rows themselves (a per-row lookup of the
    domain's stored method), so no per-URL plan table is joined back.
    """
    planned = _with_plan_info(attempts, current)
    rank = F.when(F.col("known"), F.when(F.col("strategy") == F.col("stored_strategy"), F.lit(1))) \
        .otherwise(_default_rank(F.col("strategy")))
    planned = with_page_text(planned.withColumn("rank", rank), "body", "text",
                             when=F.col("rank").isNotNull() & (F.col("status_code") == 200))
    return (planned
            .withColumn("rank1_strategy", F.when(F.col("known"), F.col("stored_strategy"))
                        .otherwise(F.lit(DEFAULT_METHODS[0])))
            .withColumn("passes", F.col("rank").isNotNull()
                        & F.col("attempt").between(1, MAX_ATTEMPT)
                        & passes_gate(F.col("status_code"), F.col("body"), F.col("strategy"), F.col("text"))))


def _resolve(attempts: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Per URL (and ``keys``): the winning passing fetch, plus what a failure row needs."""
    cand = _candidates(attempts, current)
    order = F.when(F.col("passes"), F.struct("attempt", "rank"))
    winner = F.min_by(F.struct("attempt", "strategy", "text"), order)
    first_status = F.max(F.when((F.col("attempt") == 1)
                                & F.col("strategy").eqNullSafe(F.col("rank1_strategy")),
                                F.col("status_code")))
    return (cand.groupBy("url", *keys)
            .agg(winner.alias("w"),
                 F.first("domain").alias("domain"),
                 F.first("rank1_strategy").alias("rank1_strategy"),
                 first_status.alias("first_status")))


def _url_text_rows(resolved: DataFrame, emit_failures: bool) -> DataFrame:
    ok = F.col("w").isNotNull()
    rows = resolved if emit_failures else resolved.where(ok)
    return rows.select(
        "url",
        F.when(ok, F.col("w.text")).otherwise(
            F.lit(FAILURE_TEXT)).alias("text"),
        F.when(ok, F.lit("200")).otherwise(F.col("first_status").cast("string")).alias("status_code"),
        F.when(ok, F.lit("True")).otherwise(F.lit("False")).alias("success"),
        F.when(ok, F.col("w.attempt").cast("string")).otherwise(F.lit(str(MAX_ATTEMPT))).alias("retry_count"),
        F.when(ok, F.col("w.strategy")).otherwise(F.col("rank1_strategy")).alias("scraping_method"))


def scrape_resolve(attempts: DataFrame, current: DataFrame, emit_failures: bool = False) -> DataFrame:
    """One ``url_text`` row per URL: the first passing fetch by (attempt, rank).

    URLs without a passing fetch give no row, or with ``emit_failures`` a
    failure row (success 'False', retry_count '3', the rank-1 method and the
    status of its first attempt) so that they leave the frontier.
    """
    return _url_text_rows(_resolve(attempts, current, []), emit_failures)


def strategy_failures(attempts: DataFrame, current: DataFrame) -> DataFrame:
    """Known domains where some URL's first attempt with the stored method is
    missing or fails the gate (a later success does not save the domain)."""
    cand = _candidates(attempts, current).where(F.col("known"))
    first_ok = F.max(((F.col("attempt") == 1) & F.coalesce(F.col("passes"), F.lit(False))).cast("int"))
    per_url = cand.groupBy("domain", "url").agg(first_ok.alias("ok"))
    return per_url.where(F.col("ok") == 0).select("domain").distinct()


def strategy_evict(strategies: DataFrame, failed_domains: DataFrame) -> DataFrame:
    """Stored strategy rows minus every row of a failed domain (exact match;
    rows with a NULL domain stay)."""
    return strategies.join(failed_domains.select("domain").distinct(), "domain", "left_anti") \
        .select("domain", "strategies", "seq")


def strategy_learn(resolved: DataFrame, current: DataFrame) -> DataFrame:
    """For domains without a stored method: the method of the domain's resolved
    URL that is last in URL order."""
    rows = resolved.where(F.col("success") == "True").withColumn("domain", url_domain(F.col("url")))
    return (rows.join(current.select("domain"), "domain", "left_anti")
            .groupBy("domain")
            .agg(F.max_by("scraping_method", "url").alias("strategies")))


def append_learned(learned: DataFrame, top_seq: int) -> DataFrame:
    """Learned rows numbered after ``top_seq`` (the largest existing ``seq``),
    in domain order.  A batch learns at most one row per domain it touched."""
    n = F.row_number().over(Window.orderBy("domain"))
    return learned.select("domain", "strategies", (F.lit(top_seq) + n).cast("long").alias("seq"))


# Replay states of one domain, by index: unknown, the original stored method,
# or a method learned during the replay.
_STATES = ("unknown", "original") + DEFAULT_METHODS
_UNKNOWN, _ORIGINAL = 0, 1
# A transition table maps each state index to ``run_code * 8 + next_state``;
# run_code 0 means no learned run, 1 keeps the run that set the state, and
# n + 2 is the run numbered n.
_NONE, _KEEP = 0, 1


def _entry(state: Column, run_code: Column) -> Column:
    return (run_code * 8 + state).cast("long")


def _run_table(fails: list[Column], learned: Column, seq_no: Column) -> Column:
    """One run's effect on a domain: evict a failing known state, learn for an unknown one."""
    learned_state = F.lit(None).cast("int")
    for i, m in enumerate(DEFAULT_METHODS, start=2):
        learned_state = F.when(learned == m, F.lit(i)).otherwise(learned_state)
    unknown = F.when(learned_state.isNotNull(), _entry(learned_state, seq_no + 2)) \
        .otherwise(_entry(F.lit(_UNKNOWN), F.lit(_NONE)))
    known = [F.when(fail, _entry(F.lit(_UNKNOWN), F.lit(_NONE))).otherwise(_entry(F.lit(i), F.lit(_KEEP)))
             for i, fail in enumerate(fails, start=1)]
    return F.array(unknown, *known)


def _identity_table() -> Column:
    return F.array(*[F.lit(i + 8 * _KEEP).cast("long") for i in range(len(_STATES))])


def _then(first: Column, second: Column) -> Column:
    """The table of applying ``first`` and then ``second``."""
    def step(e: Column) -> Column:
        nxt = F.element_at(second, (e % 8 + 1).cast("int"))
        code = F.floor(nxt / 8)
        return F.when(code == _KEEP, F.floor(e / 8) * 8 + nxt % 8).otherwise(nxt).cast("long")
    return F.transform(first, step)


def _fold_blocks(tables: DataFrame, key: str, block: int) -> DataFrame:
    """Compose the tables of each group of ``block`` consecutive ``key`` values.

    Each group holds at most ``block`` tables, so no task ever gathers more
    than ``block`` of a domain's runs; the result is keyed by the group.
    """
    grouped = (tables.withColumn("_blk", F.floor(F.col(key) / block))
               .groupBy("domain", "_blk")
               .agg(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), "f"))).alias("fs")))
    return grouped.select("domain", F.col("_blk").alias(key),
                          F.aggregate("fs", _identity_table(), lambda acc, x: _then(acc, x["f"])).alias("f"))


def replay_strategies(attempts: DataFrame, strategies: DataFrame, block: int = 1024) -> DataFrame:
    """Replay every recorded scrape run in ``run_id`` order against the strategy
    table the previous run left, and return the final current strategies with
    the run that learned each (NULL when it came from the original table).

    The table only changes per domain, and a domain's next state depends only
    on its own URLs in the run: a known domain is evicted when one of its URLs
    fails its first attempt with the stored method; an unknown domain learns
    the method of its last resolved URL.  So every (domain, run) is reduced in
    one distributed pass to a small transition table over the five states a
    domain can be in (unknown, original method, or one of three learned
    methods).  Applying tables one after another is associative, so each
    domain's runs are composed in blocks of ``block`` consecutive runs, then
    blocks of blocks, and the result is applied to the domain's start state:
    no task holds more than ``block`` tables, however many runs a hot domain
    took part in.
    """
    current = strategy_current(strategies)
    rows = (attempts.withColumn("domain", url_domain(F.col("url")))
            .join(current.select("domain", F.col("strategy").alias("orig")), "domain", "left"))
    rows = with_page_text(rows, "body", "_text", when=F.col("status_code") == 200)
    rows = rows.withColumn("ok", F.col("attempt").between(1, MAX_ATTEMPT)
                           & passes_gate(F.col("status_code"), F.col("body"), F.col("strategy"), F.col("_text")))

    def first_ok(strategy: Column) -> Column:
        return F.max(((F.col("attempt") == 1) & (F.col("strategy") == strategy) & F.col("ok")).cast("int"))

    rank = _default_rank(F.col("strategy"))
    per_url = (rows.groupBy("run_id", "domain", "url")
               .agg(first_ok(F.col("orig")).alias("ok_orig"),
                    *[first_ok(F.lit(m)).alias(f"ok_{m}") for m in DEFAULT_METHODS],
                    F.min_by("strategy", F.when(F.col("ok") & rank.isNotNull(),
                                                F.struct("attempt", rank))).alias("method")))
    per_run = (per_url.groupBy("domain", "run_id")
               .agg(*[(F.min(f"ok_{k}") == 0).alias(f"fail_{k}") for k in ("orig",) + DEFAULT_METHODS],
                    F.max_by("method", F.when(F.col("method").isNotNull(), F.col("url"))).alias("learned")))
    # runs numbered 0, 1, 2, ... in run_id order (one small row per run)
    order = (attempts.select("run_id").distinct()
             .withColumn("seq_no", F.dense_rank().over(Window.orderBy("run_id")) - 1))
    fails = [F.coalesce(F.col("fail_orig"), F.lit(True))] + [F.col(f"fail_{m}") for m in DEFAULT_METHODS]
    tables = (per_run.join(order, "run_id")
              .select("domain", "seq_no", _run_table(fails, F.col("learned"), F.col("seq_no")).alias("f")))
    # compose in blocks until at most ``block`` tables per domain remain
    runs = order.count()
    level, width = tables, 1
    while width * block < runs:
        level = _fold_blocks(level, "seq_no", block)
        width *= block
    per_domain = _fold_blocks(level, "seq_no", max(2, runs))

    start = current.select("domain", "strategy", F.lit(True).alias("known"))
    begin = F.when(F.col("known"), F.lit(_ORIGINAL)).otherwise(F.lit(_UNKNOWN))
    # a domain that took part in no run keeps its start state
    table = F.coalesce(F.col("f"), _identity_table())
    final = F.element_at(table, (begin + 1).cast("int"))
    names = F.lit(None).cast("string")
    for i, m in enumerate(DEFAULT_METHODS, start=2):
        names = F.when(F.col("state") == i, F.lit(m)).otherwise(names)
    ended = (per_domain.join(start, "domain", "full")
             .select("domain", "strategy", (final % 8).alias("state"), F.floor(final / 8).alias("code"))
             .where(F.col("state") != _UNKNOWN))
    learned_at = order.select((F.col("seq_no") + 2).alias("code"), F.col("run_id").alias("learned_run"))
    return (ended.join(learned_at, "code", "left")
            .select("domain",
                    F.when(F.col("state") == _ORIGINAL, F.col("strategy")).otherwise(names).alias("strategy"),
                    "learned_run"))


def domain_scrape_success(scraped: DataFrame) -> DataFrame:
    """Per domain of ``url_text``: rows, successful rows ('True' exactly), rate,
    and the most frequent method among successes (ties: smallest name)."""
    ok = (F.col("success") == "True")
    per_method = (scraped.groupBy(url_domain(F.col("url")).alias("domain"), "scraping_method")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("ok")))
    top = F.min_by("scraping_method",
                   F.when(F.col("ok") > 0, F.struct(F.negative("ok"), F.col("scraping_method"))))
    return (per_method.groupBy("domain")
            .agg(F.sum("n").alias("scraped_rows"), F.sum("ok").alias("success_rows"), top.alias("top_method"))
            .select("domain", "scraped_rows", "success_rows",
                    (F.col("success_rows") / F.col("scraped_rows")).alias("success_rate"), "top_method"))
