"""Hard negatives for contrastive training: the closest wrong answers that are not too close."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import session
from tidemark.llm.staging import numbered, staged

#: Rows that the tree's split points are chosen from, and that give first bounds on scores. All rows are indexed.
SAMPLE = 8192
#: Split points of a node, and sampled rows below which a node is not split again.
FANOUT, LEAF = 16, 64
#: Anchors searched for at once; they are sent to all tasks.
BLOCK = 4096


def _matrix(vectors) -> np.ndarray:
    return np.stack(vectors).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def _lift(x: np.ndarray, radius: float) -> np.ndarray:
    """One more coordinate that gives all vectors the length ``radius``; distances then fall as inner products rise."""
    return np.sqrt(np.maximum(radius**2 - (x**2).sum(1), 0))


def _distances(x: np.ndarray, y: np.ndarray, radius: float) -> np.ndarray:
    flat = (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T
    return np.sqrt(np.maximum(flat, 0) + (_lift(x, radius)[:, None] - _lift(y, radius)) ** 2)


@dataclass
class Node:
    """Split points; each row belongs below its nearest one. ``low`` and ``high`` [i, j] bound the distances from split point i to the rows below j."""

    number: int
    points: np.ndarray
    below: list = field(default_factory=list)  # a Node, or a leaf's number
    low: np.ndarray | None = None
    high: np.ndarray | None = None


@dataclass
class Tree:
    radius: float
    root: Node | int = 0
    nodes: list[Node] = field(default_factory=list)
    leaves: int = 0

    def grow(self, x: np.ndarray) -> Node | int:
        """Split sampled rows around points that lie far apart."""
        points = [0]
        nearest = _distances(x, x[:1], self.radius)[:, 0] if len(x) > LEAF else np.zeros(1)
        while len(points) < FANOUT and nearest.max() > 0:
            points.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(x, x[points[-1:]], self.radius)[:, 0])
        if len(points) == 1:
            self.leaves += 1
            return self.leaves - 1
        node = Node(len(self.nodes), x[points])
        self.nodes.append(node)
        side = _distances(x, node.points, self.radius).argmin(1)
        node.below = [self.grow(x[side == j]) for j in range(len(points))]
        return node

    def place(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """Each row's leaf, and (least, greatest) distances from split points to rows by (node, point, branch)."""
        leaf, bounds = np.zeros(len(x), np.int32), {}
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                leaf[rows] = node
            elif len(rows):
                far = _distances(x[rows], node.points, self.radius)
                side = far.argmin(1)
                for j in np.unique(side):
                    mine = far[side == j]
                    bounds |= {(node.number, i, int(j)): ends for i, ends in enumerate(zip(mine.min(0), mine.max(0)))}
                    todo.append((node.below[j], rows[side == j]))
        return leaf, bounds

    def measure(self, bounds: list[tuple]) -> None:
        """Take over the (node, point, branch, low, high) of all rows; branches without rows stay out of reach."""
        for node in self.nodes:
            node.low, node.high = np.full((len(node.points),) * 2, np.inf), np.full((len(node.points),) * 2, -np.inf)
        for number, i, j, low, high in bounds:
            self.nodes[number].low[i, j], self.nodes[number].high[i, j] = low, high

    def reach(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves can hold rows whose score with each of ``x`` lies from low to high.

        Scores between the two lie in a ring around the anchor. A branch is
        passed over if, seen from any split point, its range of distances
        can't meet that ring.
        """
        base, slack = (x**2).sum(1) + self.radius**2, 1e-6 * (1 + self.radius)
        outer, inner = (np.sqrt(np.maximum(base - 2 * s, 0)) for s in (low, high))
        found = np.zeros((len(x), max(self.leaves, 1)), bool)
        todo = [(self.root, np.flatnonzero(low <= high))]
        while todo:
            node, rows = todo.pop()
            if isinstance(node, int):
                found[rows, node] = True
                continue
            for j, below in enumerate(node.below):
                away = np.sqrt(np.maximum(base[rows, None] - 2 * x[rows] @ node.points.T, 0))
                least = np.maximum(away - node.high[:, j], node.low[:, j] - away).max(1)
                most = (away + node.high[:, j]).min(1)
                stay = (least <= outer[rows] + slack) & (most >= inner[rows] - slack)
                if stay.any():
                    todo.append((below, rows[stay]))
        return found


@dataclass
class Anchors:
    """A block of anchors with one or more score windows each; an empty window has low above high."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool  # look for rows of the anchor's own label, or of all others
    best: int

    def matches(self, who: np.ndarray, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        """(anchor, window, row id, score) of the best matches among some rows, for the anchors numbered ``who``."""
        scores = self.vectors[who] @ x.T
        low, high = self.low[who], self.high[who]
        fits = (self.labels[who][:, None] == labels) == self.same
        fits &= (scores >= low.min(1)[:, None]) & (scores <= np.where(low <= high, high, -np.inf).max(1)[:, None])
        a, r = np.nonzero(fits & (self.ids[who][:, None] != ids))
        s = scores[a, r]
        k, w = np.nonzero((s[:, None] >= low[a]) & (s[:, None] <= high[a]))
        a, r, s = who[a[k]], ids[r[k]], s[k]
        order = np.lexsort((r, -s, w, a))
        a, w, r, s = a[order], w[order], r[order], s[order]
        group = a * self.low.shape[1] + w
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        keep = rank < self.best
        return a[keep], w[keep], r[keep], s[keep]

    def tighten(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> None:
        """Raise each window's low end to the last place that sampled rows already fill."""
        for start in range(0, len(self.ids), 512):
            a, w, _, s = self.matches(np.arange(start, min(start + 512, len(self.ids))), ids, labels, x)
            full = np.flatnonzero((a[self.best - 1 :] == a[: len(a) - self.best + 1]) & (w[self.best - 1 :] == w[: len(a) - self.best + 1]))
            last = full + self.best - 1
            self.low[a[last], w[last]] = s[last]


def _search(rows: DataFrame, tree: Tree, anchors: Anchors) -> DataFrame:
    """The best matches of every anchor and window among all rows: (a, w, id, score, place)."""
    reached = tree.reach(anchors.vectors, anchors.low.min(1), np.where(anchors.low <= anchors.high, anchors.high, -np.inf).max(1))
    sent = rows.sparkSession.sparkContext.broadcast((anchors, reached))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mine, reached = sent.value
        for batch in batches:
            for leaf, part in batch.groupby("leaf"):
                who = np.flatnonzero(reached[:, leaf])
                for start in range(0, len(part), 2048):
                    some = part.iloc[start : start + 2048]
                    x, ids, labels = _matrix(some["v"]), some["id"].to_numpy(), some["label"].to_numpy()
                    for at in range(0, len(who), 1024):
                        yield pd.DataFrame(dict(zip(("a", "w", "id", "score"), mine.matches(who[at : at + 1024], ids, labels, x))))

    leaves = [int(i) for i in np.flatnonzero(reached.any(0))]
    found = rows.where(F.col("leaf").isin(leaves)).mapInPandas(look, "a int, w int, id long, score long")
    place = F.row_number().over(Window.partitionBy("a", "w").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= anchors.best)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """For every anchor and each of its best matches of the same label, the best rows of other labels that score clearly lower.

    ``vectors`` has vec_id, label and embedding; ``anchor`` picks the rows to
    search for. Components are multiplied by ``scale`` and rounded down, so
    scores, their inner products, are exact integers (below 2 ** 53). Higher
    scores come first, then smaller vec_ids. An anchor's positives are its
    first other rows of its label. A positive's negatives are the first rows
    of other labels with a score from ``low`` to ``high`` percent of its own.

    All rows are placed in a tree whose nodes hold split points chosen from a
    sample; each row goes to its nearest one. Every split point knows the range
    of its distances to the rows of each neighbouring branch. Anchors come in
    blocks, and skip the branches that their score windows can't reach; the
    rows of all other leaves are compared exactly.

    Rows with a null label, a null vector, or a null, infinite or NaN component
    take no part, as do rows without vec_id. Shorter vectors are filled up with
    zeros. Repeated rows each count, but a row never matches its own vec_id.
    Anchors without positives or negatives give no rows, as does an empty
    table; further columns play no part. Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    whole = F.expr(f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as long))")
    fit = "vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and abs(cast(x as double)) < double('infinity'))"
    usable = staged(vectors.where(fit).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("v"), anchor.alias("anchor")), "vectors")
    size, square = usable.agg(F.max(F.size("v")), F.max(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)"))).first()
    output = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not size:
        return spark.createDataFrame([], output)
    usable = usable.withColumn("v", F.expr(f"concat(v, array_repeat(0L, {size} - size(v)))"))

    sample = usable.orderBy(F.xxhash64("id", "v"), "id").limit(SAMPLE).select("id", "label", "v").toPandas()
    known = sample["id"].to_numpy(), sample["label"].to_numpy(), _matrix(sample["v"])
    tree = Tree(float(np.sqrt(square)))
    tree.root = tree.grow(known[2])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=tree.place(_matrix(batch["v"]))[0])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bounds = tree.place(_matrix(batch["v"]))[1]
            yield pd.DataFrame([(*key, *ends) for key, ends in bounds.items()], columns=["node", "i", "j", "low", "high"])

    placed = usable.mapInPandas(place, "id long, label long, v array<long>, anchor boolean, leaf int")
    rows = staged(placed.repartitionByRange("leaf", "id").sortWithinPartitions("leaf", "id"), "leaves")
    ranges = rows.select("v").mapInPandas(measure, "node int, i int, j int, low double, high double")
    tree.measure([tuple(r) for r in ranges.groupBy("node", "i", "j").agg(F.min("low"), F.max("high")).collect()])

    chosen = staged(numbered(rows.where("anchor").select("id", "label", "v", "leaf", F.lit(0).alias("all")), "all", ["leaf", "id"]), "anchors")
    store = session.run_folder(spark, "negatives")
    spark.createDataFrame([], output).write.parquet(f"{store}/none")
    total = chosen.count()
    for start in range(0, total, BLOCK):
        block = chosen.where((F.col("pos") >= start) & (F.col("pos") < start + BLOCK)).orderBy("pos").toPandas()
        about = block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["v"])
        near = Anchors(*about, np.full((len(block), 1), -np.inf), np.full((len(block), 1), np.inf), True, positives)
        near.tighten(*known)
        found = _search(rows, tree, near).toPandas()

        score = np.full((len(block), positives), np.nan)
        pair = np.zeros(score.shape, np.int64)
        at = found["a"].to_numpy(), found["place"].to_numpy() - 1
        score[at], pair[at] = found["score"], found["id"]
        window = [np.where(np.isnan(score), empty, edge) for empty, edge in
                  ((np.inf, np.ceil(low * score / 100)), (-np.inf, np.floor(high * score / 100)))]
        apart = Anchors(*about, *window, False, negatives)
        apart.tighten(*known)
        named = pd.DataFrame({"a": at[0], "w": at[1], "anchor_id": about[0][at[0]], "positive_id": pair[at], "positive_score": score[at].astype(np.int64)})
        names = spark.createDataFrame(named, "a int, w int, anchor_id long, positive_id long, positive_score long")
        _search(rows, tree, apart).join(names, ["a", "w"]).select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{store}/from-{start}")
    return spark.read.schema(output).option("recursiveFileLookup", "true").parquet(store)
