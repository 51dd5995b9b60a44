"""The Merkle manifest against one built in memory. All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidemark.llm.manifest import verify_rows

FIELDS = ["doc_id", "source", "text"]


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def paths(leaves):
    """The top of a tree, and for each leaf the (left, right) hashes on its way there."""
    steps, above, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, at in enumerate(above):
            run = at - at % 3
            steps[i].append((level[run:at], level[at + 1 : run + 3]))
        level, above = [digest(level[i : i + 3]) for i in range(0, len(level), 3)], [a // 3 for a in above]
    return level[0], steps


def expected(rows, received):
    names = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(r for r in rows if r[1] == s) for s in names}
    built = {s: paths([leaf(r) for r in trees[s]]) for s in names}
    root, over = paths([built[s][0] for s in names])
    out = []
    for s, top in zip(names, over):
        for row, steps in zip(trees[s], built[s][1]):
            hashes, folded = [], leaf(received(row))
            for left, right in steps + top:
                hashes += left + right
                folded = digest([*left, folded, *right])
            out.append((row[0], leaf(row), built[s][0], root, digest(hashes), folded, folded == root))
    return sorted(out)


def as_hex(found):
    return sorted((r[0], *(bytes(c).hex() for c in r[1:6]), r[6]) for r in found.collect())


@pytest.mark.parametrize("stride", [1, 2, 6])
def test_every_row_climbs_to_the_root(spark, stride):
    pick = random.Random(3)
    sources = [None, "", "web", "wéb", "one"] + ["big"] * 6
    rows = [(i, pick.choice(sources[:4] + sources[5:]), pick.choice([None, "", "a\nb", "plain", "é\n"])) for i in range(130)] + [(500, "one", "x\ny")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, hash int").repartition(5)
    clean = F.when(F.col("doc_id") % 2 == 0, F.replace(F.col("text"), F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = verify_rows(table, FIELDS, {"text": clean}, stride=stride)
    assert as_hex(found) == expected(rows, lambda r: (r[0], r[1], r[2].replace("\n", "") if r[2] and r[0] % 2 == 0 else r[2]))


def test_one_row_repeated_rows_and_no_rows(spark):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, text string")
    one = [(1, None, "a")]
    assert as_hex(verify_rows(table(one), FIELDS, {})) == expected(one, lambda r: r)
    again = verify_rows(table([(1, "a", "x"), (1, "a", "x"), (None, "a", None), (None, None, None)]), FIELDS, {}).collect()
    assert len(again) == 4 and all(r.verified for r in again)
    assert verify_rows(table([]), FIELDS, {}).collect() == []
