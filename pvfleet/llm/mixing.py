"""Mixing sources to target weights through a tree of domains, languages and sources.

A token budget runs down the tree. At each node it is shared among the children
by weight; what a child can't supply, its siblings take over, and only what all
siblings together lack has already been given to the node's own siblings one
level up. A leaf then takes whole epochs of its documents and the first part of
one more, each in an order that a seed fixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.llm.staging import staged

#: Documents of a leaf are dealt to 2 ** BUCKET_BITS hash ranges, so that no task sums up a whole leaf.
BUCKET_BITS = 12


def share_out(nodes: DataFrame, parent: list[str], budget: str, capacity: str = "capacity", weight: str = "weight") -> DataFrame:
    """Adds ``tokens``: each node's part of its parent's budget.

    Siblings get tokens in proportion to their weights, up to their capacity,
    and what one can't supply goes to the others. Nodes with a weight of 0 get
    nothing. With nodes in order of capacity per weight, the common level that
    uses up the budget is the highest of those that each node would leave to
    itself and the nodes after it.
    """
    # A level is one row for each node, summed up from the documents.
    order = Window.partitionBy(*parent).orderBy(F.try_divide(F.col(capacity), F.col(weight)).asc_nulls_last(), *[c for c in nodes.columns if c not in (capacity, weight, budget)])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    taken = F.coalesce(F.sum(F.when(F.col(weight) > 0, F.col(capacity))).over(before), F.lit(0))
    level = F.try_divide(F.greatest(F.col(budget) - taken, F.lit(0)), F.sum(weight).over(after))
    levels = nodes.withColumn("level", level)
    top = F.coalesce(F.max("level").over(Window.partitionBy(*parent)), F.lit(0))
    return levels.withColumn("tokens", F.least(F.col(capacity), top * F.col(weight))).drop("level")


def plan_leaves(leaves: DataFrame, levels: list[str], share: float, epochs: int, weights: dict[tuple[str, ...], float]) -> DataFrame:
    """Per leaf: its path and ``tokens`` to take, from its path and ``available`` tokens."""
    spark = leaves.sparkSession
    # What lies below a weight of 0 gets nothing, so no node above may count on it.
    closed = F.lit(False)
    for depth in range(1, len(levels) + 1):
        paths = ["/".join(path) for path, w in weights.items() if w <= 0 and len(path) == depth]
        closed |= F.concat_ws("/", *levels[:depth]).isin(paths)
    leaves = leaves.withColumn("capacity", F.when(closed, 0).otherwise(F.col("available") * epochs).cast("double"))
    total = leaves.agg((F.coalesce(F.sum("available"), F.lit(0)) * share).alias("budget"))
    given = [("/".join(path), float(w)) for path, w in weights.items()]
    given = spark.createDataFrame(given, "path string, given double")
    upper = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("path", F.concat_ws("/", *path)).join(given, "path", "left").drop("path")
        nodes = nodes.withColumn("weight", F.coalesce("given", F.lit(1.0))).drop("given")
        nodes = nodes.join(F.broadcast(total)) if upper is None else nodes.join(upper, path[:-1])
        upper = share_out(nodes, path[:-1], "budget").select(*path, F.col("tokens").alias("budget"))
    return upper.withColumnRenamed("budget", "tokens")


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    share: float = 0.5,
    epochs: int = 4,
    weights: dict[tuple[str, ...], float] | None = None,
    seed: int = 1,
) -> DataFrame:
    """One row per document: its id, its place in the tree, ``n_tokens`` and ``times`` it is taken.

    ``levels`` names the tree's levels from the top and says how each is read
    from a document; a null there is a node of its own, named ``?``. The budget
    is ``share`` of all tokens, counted as words between white space.
    ``weights`` gives nodes other weights than 1, by path. No document is taken
    more than ``epochs`` times. A leaf's last epoch is cut after the document
    that reaches its budget, so a leaf exceeds it by less than one document.
    Texts without words have no tokens and are taken as their neighbours are.
    Other columns are ignored; repeated rows each count.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    path = list(levels)
    rows = docs.select(
        F.col(f"`{id_col}`").alias("__id"),
        *[F.coalesce(column.cast("string"), F.lit("?")).alias(name) for name, column in levels.items()],
        F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long").alias("n_tokens"),
    )
    rows = staged(rows, "mixing-tokens")
    leaves = rows.groupBy(*path).agg(F.sum("n_tokens").alias("available"))
    plan = plan_leaves(leaves, path, share, epochs, weights or {}).join(leaves, path)
    whole = F.when(F.col("available") > 0, F.floor(F.col("tokens") / F.col("available") + 1e-9)).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("int"))
    plan = staged(plan.select(*path, "whole", (F.col("tokens") - F.col("whole") * F.col("available")).alias("rest")), "mixing-plan")

    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "whole", "__id"), 1)
    rows = rows.join(plan, path).withColumn("order", order).withColumn("bucket", F.shiftright("order", 63 - BUCKET_BITS))
    sums = rows.groupBy(*path, "bucket").agg(F.sum("n_tokens").alias("sum"))
    earlier = Window.partitionBy(*path).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*path, "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy(*path, "bucket").orderBy("order", "__id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("earlier") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    picked = rows.join(sums, [*path, "bucket"]).withColumn("reached", reached)
    # A rest below half a token comes from rounding.
    once = (F.col("reached") < F.col("rest") - 0.5).cast("int")
    return picked.select(F.col("__id").alias(id_col), *path, "n_tokens", (F.col("whole") + once).alias("times"))


def take_mixed(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, each as often as ``mixed`` takes it, with all their columns."""
    times = mixed.where("times > 0").groupBy(F.col(f"`{id_col}`").alias("__id")).agg(F.max("times").alias("__times"))
    rows = docs.join(times, F.col(f"`{id_col}`").eqNullSafe(F.col("__id")))
    return rows.withColumn("__time", F.explode(F.sequence(F.lit(1), "__times"))).drop("__id", "__times", "__time")
