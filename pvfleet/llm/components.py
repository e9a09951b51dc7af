"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.staging import staged
from pvfleet.llm.words import mix

BATCH = 1 << 20


def forest(a: np.ndarray, b: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links and the node that stands for its component.

    The seed decides which node stands for a component, so that repeated
    contraction doesn't keep meeting the same unlucky order.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(mix(nodes.astype(np.uint64) + np.uint64(seed * 7919)), kind="stable")
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    x, y = rank[ends[: len(a)]], rank[ends[len(a) :]]
    root = np.arange(len(nodes))
    while len(x):
        low, high = np.minimum(x, y), np.maximum(x, y)
        np.minimum.at(root, high, low)
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
        x, y = root[x], root[y]
        x, y = x[x != y], y[x != y]
    return nodes, nodes[order[root[rank]]]


def _contract(seed: int):
    def stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, held = [], [], 0
        for batch in batches:
            a.append(batch.column(0).to_numpy())
            b.append(batch.column(1).to_numpy())
            held += batch.num_rows
            if held > BATCH:
                yield _star(a, b, seed)
                a, b, held = [], [], 0
        if held:
            yield _star(a, b, seed)

    return stars


def _star(a: list, b: list, seed: int) -> pa.RecordBatch:
    nodes, roots = forest(np.concatenate(a), np.concatenate(b), seed)
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, component): each linked node and the smallest node it can reach.

    ``links`` has two long columns. Each round contracts links inside every
    task, a million at a time, then keeps as new links only the disagreements
    between tasks about one node, dealt out at about a million a task. The
    rounds shrink the link table by a constant factor at least and mostly end
    after one or two. Nothing is gathered on the driver; a node without links gets no row.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    rest = links.select(a.alias("a"), b.alias("b")).where("a <> b")
    levels = []
    while True:
        stars = rest.mapInArrow(_contract(len(levels)), "node long, root long")
        # A node has one root for each task and batch at most.
        roots = staged(stars.groupBy("node").agg(F.collect_set("root").alias("roots")), "components")
        level = roots.select("node", F.array_min("roots").alias("root"))
        levels.append(level)
        split = roots.where(F.size("roots") > 1)
        count = split.agg(F.sum(F.size("roots") - 1)).first()[0]
        if not count:
            break
        lowest = F.array_min("roots")
        rest = split.select(F.explode("roots").alias("a"), lowest.alias("b")).where("a <> b")
        # The fewer tasks hold the links, the further each contracts them.
        rest = rest.coalesce(-(-count // BATCH))
    whole = levels.pop()
    while levels:
        upper = whole.select(F.col("node").alias("root"), F.col("root").alias("top"))
        whole = levels.pop().join(upper, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    least = whole.groupBy("root").agg(F.min("node").alias("component"))
    return whole.join(least, "root").select("node", "component")
