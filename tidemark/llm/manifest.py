"""Merkle manifest of a dataset, and the check of received rows against it."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import numbered, settings, staged

#: Nodes hashed together into one of the next level.
RUN = 3

LINK = "tree long, stage int, pos long, up_tree long, up_stage int, up_pos long, beside array<struct<left: binary, right: binary>>"


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, or - for null."""
    parts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in (f.cast("string") for f in fields)]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hash(nodes: list[bytes]) -> bytes:
    return hashlib.sha256("".join(n.hex() for n in nodes).encode()).digest()


def _block(stage: int, last: bool, stride: int, rows: pd.DataFrame) -> pd.DataFrame:
    """The links of up to RUN ** stride neighbouring nodes to their common ancestor, and its hash."""
    rows = rows.sort_values("pos")
    level, size = list(rows["hash"]), int(rows["size"].iloc[0])
    beside: list[list] = [[] for _ in level]
    above = list(range(len(level)))  # where each node's ancestor stands in the level at hand
    for _ in range(stride):
        if size == 1:
            break
        for mine, at in zip(beside, above):
            run = at - at % RUN
            mine.append({"left": b"".join(level[run:at]), "right": b"".join(level[at + 1 : run + RUN])})
        level = [_hash(level[i : i + RUN]) for i in range(0, len(level), RUN)]
        above, size = [at // RUN for at in above], -(-size // RUN)
    tree, block = int(rows["tree"].iloc[0]), int(rows["pos"].iloc[0]) // RUN**stride
    # the top of a source's tree is a leaf of the tree over all sources, which has number -1
    up = (tree, stage + 1, block) if size > 1 else (None, None, None) if last else (-1, 0, tree)
    return pd.DataFrame({"tree": tree, "stage": stage, "pos": rows["pos"], "up_tree": up[0], "up_stage": up[1], "up_pos": up[2],
                         "beside": beside, "block": block, "top": level[0], "size": size})


def _tree(nodes: DataFrame, last: bool, stride: int) -> tuple[DataFrame, DataFrame]:
    """Build all levels over ``nodes`` (tree, pos, size, hash). Returns the links and each tree's top (tree, top)."""
    links, tops, stage = [], [], 0

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        return _block(stage, last, stride, rows)

    while True:
        built = staged(nodes.groupBy("tree", F.expr(f"pos div {RUN**stride}"))
                       .applyInPandas(block, f"{LINK}, block long, top binary, size long"), "nodes")
        links.append(built.drop("block", "top", "size"))
        done = built.where(f"pos % {RUN**stride} = 0").select("tree", F.col("block").alias("pos"), "size", F.col("top").alias("hash"))
        tops.append(done.where("size = 1").select("tree", F.col("hash").alias("top")))
        nodes, stage = done.where("size > 1"), stage + 1
        if nodes.isEmpty():
            break
    union = lambda parts: parts[0] if len(parts) == 1 else parts[0].unionByName(union(parts[1:]))
    return union(links), union(tops)


CLIMB = f"""
WITH RECURSIVE climb(tree0, pos0, tree, stage, pos, folded, beside) AS (
  SELECT tree, pos, up_tree, up_stage, up_pos, {{fold}}, beside FROM {{leaves}}
  UNION ALL
  SELECT c.tree0, c.pos0, l.up_tree, l.up_stage, l.up_pos, {{fold}}, concat(c.beside, l.beside)
  FROM climb c JOIN {{links}} l ON c.tree = l.tree AND c.stage = l.stage AND c.pos = l.pos)
SELECT tree0 AS tree, pos0 AS pos, folded,
       unhex(sha2(array_join(transform(beside, b -> lower(concat(hex(b.left), hex(b.right)))), ''), 256)) AS proof
FROM climb WHERE tree IS NULL
"""
FOLD = "aggregate({beside}, {start}, (h, b) -> unhex(sha2(lower(concat(hex(b.left), hex(h), hex(b.right))), 256)))"


def verify_rows(rows: DataFrame, fields: list[str], received: dict[str, Column], group: str = "source", order: str = "doc_id",
                stride: int = 6) -> DataFrame:
    """Build the Merkle tree of ``rows`` and check the rows as received against its root.

    The rows of each ``group`` are leaves in ``order``; every three
    neighbouring nodes (at the end fewer) make one of the next level, until
    one is left. The groups' tops, in order of the group with null first, make
    the root in the same way. ``received`` gives the fields that may have
    changed on the way, as expressions over the row.

    Built nodes are stored, each with a link to its ancestor ``stride`` levels up
    and the hashes beside that path, so a climb takes few steps. A recursive query climbs from every received
    row to the root, collects the hashes that it passes and folds its own hash
    with them. The row is unchanged if it arrives at the root.

    Nulls in any column count as values of their own. Rows that repeat, and
    rows without ``order``, are leaves too, placed by their own hash among
    equals. An empty table gives no rows; further columns play no part.
    Returns ``order``, leaf, subroot, root, proof, folded_root (binary digests)
    and verified for every row.
    """
    spark = rows.sparkSession
    leaf = row_digest([F.col(f) for f in fields])
    # only rows that changed are hashed a second time
    changed = [~F.col(f).eqNullSafe(new) for f, new in received.items()]
    differs = F.lit(False) if not changed else changed[0] if len(changed) == 1 else F.greatest(*changed)
    leaves = staged(rows.select(F.col(group).alias("group"), F.col(order).alias("id"), leaf.alias("hash"),
                                F.when(differs, row_digest([received.get(f, F.col(f)) for f in fields])).alias("new")), "leaves")
    if leaves.isEmpty():
        nothing = ", ".join(f"{c} binary" for c in ("leaf", "subroot", "root", "proof", "folded_root"))
        return spark.createDataFrame([], f"{order} {rows.schema[order].dataType.simpleString()}, {nothing}, verified boolean")

    groups = numbered(leaves.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"])
    groups = staged(groups.select("group", F.col("pos").alias("tree"), F.col("size").alias("trees")), "groups")
    placed = staged(numbered(leaves, "group", ["id", "hash", "new"]).join(groups.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g")))
                    .select("tree", "pos", "size", "id", "hash", "new"), "placed")
    links, subroots = _tree(placed.select("tree", "pos", "size", "hash"), last=False, stride=stride)
    tops = subroots.join(groups, "tree").select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("pos"), F.col("trees").alias("size"), F.col("top").alias("hash"))
    over, top = _tree(tops, last=True, stride=stride)
    root = F.lit(bytes(top.first().top))

    first = placed.select("tree", "pos", F.coalesce("new", "hash").alias("start")).join(links.where("stage = 0"), ["tree", "pos"])
    views = {"leaves": first, "links": links.where("stage > 0").unionByName(over)}
    sql = CLIMB.replace("{fold}", "{first}", 1).format(
        first=FOLD.format(beside="beside", start="start"), fold=FOLD.format(beside="l.beside", start="c.folded"), leaves="{leaves}", links="{links}")
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "-1"}):
        climbed = staged(spark.sql(sql, **views), "climbed")
    return (placed.join(climbed, ["tree", "pos"]).join(subroots, "tree")
            .select(F.col("id").alias(order), F.col("hash").alias("leaf"), F.col("top").alias("subroot"), root.alias("root"), "proof",
                    F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified")))
