"""Judging page addresses by rules and by path templates, as DataFrame expressions.

Rules decide the pages they fit. Those pages also label the path templates of
their host, and a template decides the pages that no rule fits. A template has
all segments of a path. Templates form a tree for each host: a level with many different segments, such as numbers or
titles, becomes one wildcard branch, and branches whose labels tell the same
story share their evidence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

#: Verdict and rule: a host with its subdomains, then the start of the path.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _rule(rules: tuple[tuple[str, str], ...]) -> F.Column:
    """The longest rule that fits host and path, else null."""
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _templates(paths: DataFrame, many: int) -> DataFrame:
    """Add the template of every path, given host, path and the number ``n`` of its pages.

    Segments are settled from the first to the last. A wildcard takes the place
    of a segment where its branch has many different ones, most of them rare. A
    branch with no more than ``many`` paths can't have that further down either,
    so its paths keep what is left of them.
    """
    level = ["host", "template"]
    left = paths.select("*", F.lit("").alias("template"), F.split(F.expr("substring(path, 2)"), "/").alias("left"))
    done = None
    while True:
        kinds = left.groupBy(*level, F.col("left")[0].alias("segment")).agg(F.sum("n").alias("n"), F.count("*").alias("paths"))
        branches = (kinds.groupBy(*level).agg((F.count("*") > F.greatest(F.lit(many), F.sum("n") / 10)).alias("varies"), F.sum("paths").alias("paths"))
                    .where(F.col("paths") > many).drop("paths"))
        step = F.concat("template", F.lit("/"), F.when(F.col("varies"), "*").otherwise(F.col("left")[0]))
        rest = F.concat("template", F.lit("/"), F.array_join("left", "/"))
        settled = staged(left.join(branches, level, "left").select(
            *paths.columns, F.when(F.col("varies").isNull(), rest).otherwise(step).alias("template"),
            F.when(F.col("varies").isNotNull(), F.expr("slice(left, 2, size(left))")).otherwise(F.array().cast("array<string>")).alias("left")), "templates")
        ended = settled.where("size(left) = 0").drop("left")
        done = ended if done is None else done.unionByName(ended)
        left = settled.where("size(left) > 0")
        if left.isEmpty():
            return done


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, many: int = 8, prior: float = 5.0, limit: float = 0.5) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` needs page_id and url; other columns are ignored. The host is what
    follows the first ``://``, in lower case (A-Z); the path ends before ``?`` or
    ``#``. Both are empty for null and for a url without ``://``. A rule fits its
    host and all subdomains if the path starts with the rule's, and the longest
    decides. Other pages are blocked if the blocked part of their template's
    labelled pages, smoothed with ``prior`` pages of the host's own rate, exceeds
    ``limit``; without labelled pages a template is allowed. Returns page_id,
    host, path, rule and verdict, a row for each row of ``pages``.
    """
    verdicts = dict((rule, verdict) for verdict, rule in rules)
    verdict = F.lit(None).cast("string")
    for rule, value in verdicts.items():
        verdict = F.when(F.col("rule") == rule, F.lit(value)).otherwise(verdict)
    at = F.instr("url", "://")
    tail = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    judged = (pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")).select("page_id", tail.alias("tail"))
              .withColumn("raw", F.regexp_extract("tail", r"^[^/?#]*", 0))
              .select("page_id", F.translate("raw", _UPPER, _LOWER).alias("host"),
                      F.regexp_extract(F.expr("substring(tail, length(raw) + 1)"), r"^[^?#]*", 0).alias("path"))
              .withColumn("rule", _rule(rules)).withColumn("verdict", verdict))

    # one row for each path, however many pages share it
    leaves = judged.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    tree = _templates(staged(leaves, "paths"), many)
    counts = [F.sum(c).alias(c) for c in ("labelled", "blocked")]
    templates = tree.groupBy("host", "template").agg(*counts)
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    rate = (F.col("blocked") + prior * F.col("host_rate")) / (F.col("labelled") + prior)
    # a branch within two standard errors of its host's rate is no different from the other such branches
    error = 2 * F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / F.greatest("labelled", F.lit(1)))
    branches = (templates.join(hosts, "host").where("labelled > 0")
                .withColumn("host_rate", F.try_divide("all_blocked", "all_labelled"))
                .withColumn("alike", F.abs(F.try_divide("blocked", "labelled") - F.col("host_rate")) <= error))
    merged = branches.groupBy("host", "alike").agg(F.sum("labelled").alias("m_labelled"), F.sum("blocked").alias("m_blocked"))
    purity = (branches.join(merged, ["host", "alike"])
              .withColumn("labelled", F.when(F.col("alike"), F.col("m_labelled")).otherwise(F.col("labelled")))
              .withColumn("blocked", F.when(F.col("alike"), F.col("m_blocked")).otherwise(F.col("blocked")))
              .select("host", "template", (rate > limit).alias("bad")))
    bad = tree.join(purity.where("bad"), ["host", "template"]).select("host", "path", "bad")
    return judged.join(bad, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("bad"), "block"), F.lit("allow")).alias("verdict"))
