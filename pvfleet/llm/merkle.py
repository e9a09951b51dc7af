"""A Merkle manifest of a table: one root digest for all rows, and a proof for each row.

Rows are leaves. The leaves of a group (a language, say) form a tree in id
order, and the groups' roots form the top tree. A node is named by its tree,
its level above the leaves and its place on that level.

Leaves are kept in blocks of ``RUN`` neighbours. For all its rows together a
block needs only the few nodes it can't derive itself: the siblings on the way
from its own top node to the root. It asks for their names, gets them in one
join, and builds every row's proof from them and its own nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.llm.staging import staged
from pvfleet.session import prepare

#: Levels of a block, and leaves in it.
RISE = 8
RUN = 1 << RISE
#: The tree whose leaves are the groups' roots; groups count from 0.
TOP = -1

NODES = "tree long, level int, at long, width long, digest string"


def row_digest(*columns: Column | str) -> Column:
    """Lowercase hex SHA-256 of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height(width: int) -> int:
    """Levels above a level of ``width`` nodes, up to the one with a single node."""
    return (width - 1).bit_length()


def levels_above(nodes: list[str], rise: int) -> list[list[str]]:
    """The given run of nodes and the ``rise`` levels above it; a node without a partner goes up alone."""
    levels = [nodes]
    for _ in range(rise):
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(tree: int, at: int, width: int, level: int = 0) -> Iterator[tuple[int, int, int] | None]:
    """Names of the siblings on the way up from a node on a level of ``width`` nodes; None where it has none."""
    while width > 1:
        yield (tree, level, at ^ 1) if at ^ 1 < width else None
        at, width, level = at >> 1, (width + 1) >> 1, level + 1


def missing_nodes(tree: int, block: int, width: int, trees: int) -> list[tuple[int, int, int]]:
    """Names of all nodes that the proofs of a block's leaves need and the block can't derive.

    ``width`` is the number of leaves of the block's tree and ``trees`` the
    number of trees. The last two are the roots that proofs lead to.
    """
    within = [s for s in siblings(tree, block, -(-width // RUN), RISE) if s]
    top = [s for s in siblings(TOP, tree, trees) if s]
    return [*within, *top, (tree, height(width), 0), (TOP, height(trees), 0)]


def fold(leaf: str, at: int, beside: list[str | None]) -> str:
    """The root that a leaf and the siblings on its way up lead to."""
    for other in beside:
        leaf = digest(leaf) if other is None else digest(other, leaf) if at & 1 else digest(leaf, other)
        at >>= 1
    return leaf


def _tops(batches):
    """The top node of each block."""
    for batch in batches:
        rows = []
        for tree, block, width, leaves in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "width", "digests"))):
            rise = min(RISE, height(width))
            rows.append((tree, rise, block, -(-width // (1 << rise)), levels_above(leaves, rise)[-1][0]))
        yield _node_batch(rows)


def _levels(batches):
    """All nodes above each run of nodes."""
    for batch in batches:
        rows = []
        columns = ("tree", "level", "block", "width", "digests")
        for tree, level, block, width, nodes in zip(*(batch.column(c).to_pylist() for c in columns)):
            rise = min(RISE, height(width))
            for up, found in enumerate(levels_above(nodes, rise)[1:], 1):
                first = block << (RISE - up)
                rows += [(tree, level + up, first + i, -(-width // (1 << up)), node) for i, node in enumerate(found)]
        yield _node_batch(rows)


def _node_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], ["tree", "level", "at", "width", "digest"])


def _grow(nodes: DataFrame, level: int) -> DataFrame:
    """The given nodes, and all nodes above those on the given level."""
    found = nodes
    while not (open_ := nodes.where((F.col("width") > 1) & (F.col("level") == level))).isEmpty():
        runs = open_.groupBy("tree", "level", "width", F.shiftright("at", RISE).alias("block"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("at", "digest"))).getField("digest").alias("digests"))
        nodes = staged(runs.mapInArrow(_levels, NODES), "merkle-nodes")
        found, level = found.unionByName(nodes), level + RISE
    return found


def _wanted(batches):
    names = ["tree", "block", "want_tree", "want_level", "want_at"]
    for batch in batches:
        rows = []
        for tree, block, width, trees in zip(*(c.to_pylist() for c in batch.columns)):
            rows += [(tree, block, *name) for name in missing_nodes(tree, block, width, trees)]
        columns = zip(*rows) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)


def _prove(batches):
    names = ["id", "leaf", "subroot", "root", "proof", "folded_root"]
    for batch in batches:
        for i in range(batch.num_rows):
            part = batch.slice(i, 1)
            tree, block, width, trees = (part.column(c)[0].as_py() for c in ("tree", "block", "width", "trees"))
            leaves, claims = part.column("digests")[0].as_py(), part.column("claims")[0].as_py()
            fetched = {(n["tree"], n["level"], n["at"]): n["digest"] for n in part.column("fetched")[0].as_py()}
            subroot, root = fetched[tree, height(width), 0], fetched[TOP, height(trees), 0]
            rise = min(RISE, height(width))
            own = levels_above(leaves, rise)
            above = [fetched.get(s) for s in siblings(tree, block, -(-width // RUN), RISE)]
            above += [fetched.get(s) for s in siblings(TOP, tree, trees)]
            # Places in the top tree continue those in the block's tree: a root is at place 0 of its own.
            up = height(-(-width // RUN))
            proofs, roots = [], []
            for at, claim in enumerate(claims):
                beside = [own[k][(at >> k) ^ 1] if (at >> k) ^ 1 < len(own[k]) else None for k in range(rise)] + above
                proofs.append([s for s in beside if s])
                roots.append(fold(claim, at | block << rise | tree << (rise + up), beside))
            n = len(leaves)
            known = [pa.array(c) for c in (leaves, [subroot] * n, [root] * n)]
            proven = [pa.array(proofs, pa.list_(pa.string())), pa.array(roots)]
            yield pa.RecordBatch.from_arrays([part.column("ids").flatten(), *known, *proven], names)


def prove_rows(rows: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "lang", claim: Column | None = None) -> DataFrame:
    """One row per row: its id, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    ``leaf`` is the row's digest, as by :func:`row_digest`. ``proof`` lists the
    sibling digests from the leaf to the root, leaving out levels without one.
    ``folded_root`` is the root that the ``claim`` (by default the leaf itself)
    and those siblings lead to; ``verified`` says whether it is the true root.

    Groups come in ascending order with the null group first, and so do the ids
    within a group. Rows with the same id are ordered by their digest; repeated
    rows are separate leaves. An empty table gives no rows. Groups should be
    few, as languages are: one task puts them in order.
    """
    prepare(rows.sparkSession)
    claim = leaf if claim is None else claim
    leaves = rows.select(F.col(f"`{group_col}`").alias("group"), F.col(f"`{id_col}`").alias("id"), leaf.alias("digest"), claim.alias("claim"))
    leaves = staged(leaves, "merkle-leaves")
    groups = leaves.groupBy("group").agg(F.count("*").alias("width"))
    order = F.row_number().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1
    groups = staged(groups.select("*", order.cast("long").alias("tree"), F.count("*").over(Window.partitionBy()).alias("trees")), "merkle-groups")

    by = [F.col("group").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("digest")]
    ordered = leaves.repartitionByRange(*by).sortWithinPartitions(*by)
    ordered = staged(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "merkle-ordered")
    starts = ordered.groupBy("group", "part").agg(F.min("row").alias("start"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("group").orderBy("part")) - F.col("n")
    starts = starts.select(F.col("group").alias("g"), F.col("part").alias("p"), (before - F.col("start")).alias("shift"))
    placed = ordered.join(starts, F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    place = F.col("row") + F.col("shift")
    blocks = placed.groupBy("group", F.shiftright(place, RISE).alias("block"))
    blocks = blocks.agg(F.array_sort(F.collect_list(F.struct(place.alias("at"), "id", "digest", "claim"))).alias("leaves"))
    blocks = blocks.join(groups.withColumnRenamed("group", "g"), F.col("group").eqNullSafe(F.col("g")))
    lists = [F.col(f"leaves.{c}").alias(f"{c}s") for c in ("id", "digest", "claim")]
    blocks = staged(blocks.select("tree", "trees", "width", "block", *lists), "merkle-blocks")

    nodes = _grow(staged(blocks.select("tree", "block", "width", "digests").mapInArrow(_tops, NODES), "merkle-tops"), RISE)
    roots = nodes.where("width = 1").join(groups.select("tree", "trees"), "tree")
    top = _grow(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("at"), F.col("trees").alias("width"), "digest"), 0)
    nodes = nodes.unionByName(top).select(F.col("tree").alias("want_tree"), F.col("level").cast("long").alias("want_level"), F.col("at").alias("want_at"), "digest")
    wanted = blocks.select("tree", "block", "width", "trees").mapInArrow(_wanted, "tree long, block long, want_tree long, want_level long, want_at long")
    node = F.struct(F.col("want_tree").alias("tree"), F.col("want_level").alias("level"), F.col("want_at").alias("at"), "digest")
    fetched = wanted.join(nodes, ["want_tree", "want_level", "want_at"]).groupBy("tree", "block").agg(F.collect_list(node).alias("fetched"))

    kind = leaves.schema["id"].dataType.simpleString()
    proven = blocks.join(fetched, ["tree", "block"]).mapInArrow(_prove, f"id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string")
    return proven.select(F.col("id").alias(id_col), "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
