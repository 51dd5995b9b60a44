"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

#: Edges that a task collects, at least, before it joins them.
COLLECTED = 1 << 16


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges that lead to a smaller node, and the least node that each leads to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    to = np.arange(len(nodes))
    while (apart := to[x] != to[y]).any():
        x, y = to[x[apart]], to[y[apart]]
        np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
        while (to[to] != to).any():
            to = to[to]
    more = to != np.arange(len(nodes))
    return nodes[more], nodes[to[more]]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's edges as rows (node, label): a node, once, and the least one that these edges lead to."""
    node = label = np.zeros(0, np.int64)
    firsts, seconds, waiting = [node], [label], 0
    for batch in batches:
        firsts.append(batch[0].to_numpy())
        seconds.append(batch[1].to_numpy())
        waiting += batch.num_rows
        if waiting > COLLECTED + len(node):
            node, label = _roots(np.concatenate(firsts), np.concatenate(seconds))
            firsts, seconds, waiting = [node], [label], 0
    yield pa.record_batch(list(_roots(np.concatenate(firsts), np.concatenate(seconds))), ["node", "label"])


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two columns) with the least node it is connected to.

    Each task first joins the edges it reads, so a node has one label for each
    task at most. Then two steps alternate until nothing changes: the labels of
    a node are linked to the least of them, and each label is replaced by its
    own label. Returns (node, label).
    """
    state = edges
    figures = F.count("*"), F.sum(F.hash("node", "label").cast("long"))
    while True:
        met = staged(
            state.mapInArrow(_stars, "node long, label long").groupBy("node").agg(F.min("label").alias("label"), F.collect_set("label").alias("labels"))
            .select(F.explode(F.array_append("labels", F.col("node"))).alias("end"), "label", "node").where("end <> label")
            .select(F.col("end").alias("node"), "label", (F.col("end") == F.col("node")).alias("own")), "component-nodes")
        # merged, not broadcast: many small rounds would fill the driver with copies
        further = met.groupBy(F.col("node").alias("label")).agg(F.min("label").alias("next")).hint("merge")
        state = staged(met.join(further, "label", "left").select("node", F.coalesce("next", "label").alias("label")), "components")
        *before, linked = met.agg(*figures, F.count_if(~F.col("own"))).first()
        if not linked and before == list(state.agg(*figures).first()):
            return state.union(state.select("label", "label").distinct())
