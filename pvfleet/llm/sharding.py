"""Resharding files of rows so that the fewest bytes move.

Rows lie in old shards of uneven size and shall lie in a given number of new
ones of near equal size. Old shards are cut into blocks of neighbouring rows.
How many bytes go from which old shard to which new one is a flow of minimum
cost: bytes that stay cost nothing, bytes that move cost one each. Blocks are
then dealt to fill that flow, and only files that gain or lose rows are written
again; a file whose blocks all stay is left where it is.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pvfleet.session import prepare, work_dir

#: Blocks that make up a new shard; a block's size bounds how uneven shards are.
BLOCKS = 500
#: Bytes of rows that one task writes.
FILE_BYTES = 128 << 20
#: Cost of moving a byte to another shard.
MOVE = 1


def cheapest_flow(supply: list[int], room: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Amounts from each source to each target that cost least in total.

    All of ``supply`` is sent and no target gets more than its ``room``, which
    must be enough. Each step sends as much as possible along the cheapest
    way through what is still free, which may take back parts of earlier steps.
    """
    sources, targets = len(supply), len(room)
    left, free = list(supply), list(room)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    while any(left):
        # Cheapest ways from any source with supply, by relaxing until nothing improves.
        far = [0 if n else float("inf") for n in left] + [float("inf")] * targets
        came: list[int | None] = [None] * (sources + targets)
        changed = True
        while changed:
            changed = False
            for i in range(sources):
                for j in range(targets):
                    t = sources + j
                    if far[i] + cost[i][j] < far[t]:
                        far[t], came[t], changed = far[i] + cost[i][j], i, True
                    if flow.get((i, j)) and far[t] - cost[i][j] < far[i]:
                        far[i], came[i], changed = far[t] - cost[i][j], t, True
        end = min((t for t in range(targets) if free[t]), key=lambda t: far[sources + t])
        way, at = [], sources + end
        while came[at] is not None:
            way.append((came[at], at))
            at = came[at]
        amount = min([left[at], free[end], *(flow[b, a - sources] for a, b in way if a >= sources)])
        for a, b in way:
            if a < sources:
                flow[a, b - sources] += amount
            else:
                flow[b, a - sources] -= amount
        left[at] -= amount
        free[end] -= amount
    return {k: v for k, v in flow.items() if v}


def deal_blocks(old: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old shard (-1: one that ends) and its bytes."""
    total = int(sizes.sum())
    room = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    sources = np.unique(old).tolist()
    supply = [int(sizes[old == s].sum()) for s in sources]
    flow = cheapest_flow(supply, room, [[0 if s == t else MOVE for t in range(shards)] for s in sources])
    quota = {s: np.zeros(shards, np.int64) for s in sources}
    for (i, t), amount in flow.items():
        quota[sources[i]][t] = amount
    free, out = np.array(room, np.int64), np.zeros(len(sizes), np.int64)
    # Large blocks first, so that small ones even out what is left.
    for k in np.argsort(-sizes, kind="stable").tolist():
        mine = quota[int(old[k])]
        fits = mine > 0
        to = int(np.where(fits, free, np.iinfo(np.int64).min).argmax() if fits.any() else free.argmax())
        mine[to] -= sizes[k]
        free[to] -= sizes[k]
        out[k] = to
    return out


def going_on(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The new shard that each file's old shard goes on as, or -1.

    Files in a folder ``shard=N`` belong to old shard N; any other file is an
    old shard of its own. Numbers that no folder has go to the largest others.
    """
    named = {f: int(m.group(1)) for f in sizes if (m := re.search(r"/shard=(\d+)/[^/]*$", f))}
    spare = sorted(set(range(shards)) - set(named.values()))
    largest = sorted(set(sizes) - set(named), key=lambda f: (-sizes[f], f))[: len(spare)]
    numbers = named | dict(zip(sorted(largest), spare))
    return {f: n if (n := numbers.get(f, -1)) < shards else -1 for f in sizes}


def reshard(spark: SparkSession, path: str, shards: int, size: Column, target: str | None = None) -> DataFrame:
    """Deal the rows of the Parquet files under ``path`` to ``shards`` new shards of near equal size.

    ``size`` gives a row's bytes. Returns all rows with their columns in the
    struct ``row``, their ``shard`` (from 0) and ``slot``, the place in the
    shard (from 0, without gaps). Rows are read from the new layout: files that
    were left alone, and new ones in ``target`` (a new folder in the work
    folder unless given) as ``shard=N/``. No old file is changed or removed.

    A single row is never cut, so one that is larger than a shard fills it
    alone. A null size counts as one byte. Repeated rows are rows of their own. Without rows, none come back.
    Only the sizes of blocks pass through the driver, ``BLOCKS`` for each new
    shard and one more for each file.
    """
    prepare(spark)
    source = spark.read.parquet(path)
    file, at = (source.metadataColumn("_metadata").getField(c) for c in ("file_path", "row_index"))
    whole = F.struct(*[F.col(f"`{c}`") for c in source.columns])
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)).cast("long")
    rows = source.select(whole.alias("row"), size.alias("size"), file.alias("file"), at.alias("at"))
    total = source.count()
    block = F.expr(f"at div {max(1, -(-total // (shards * BLOCKS)))}")
    blocks = rows.groupBy("file", block.alias("block")).agg(F.sum("size").alias("size")).orderBy("file", "block").toArrow()
    names, sizes = blocks["file"].to_pylist(), blocks["size"].to_numpy()
    held: dict[str, int] = defaultdict(int)
    for name, bytes_ in zip(names, sizes.tolist()):
        held[name] += bytes_
    shard_of = going_on(held, shards)
    old = np.array([shard_of[n] for n in names], np.int64)
    new = deal_blocks(old, sizes, shards) if total else old

    rewritten = {n for n, o, s in zip(names, old.tolist(), new.tolist()) if o != s}
    # New files are cut so that each task writes about FILE_BYTES of one shard.
    written = [n in rewritten for n in names]
    tasks = np.bincount(new[written], sizes[written], minlength=shards) // FILE_BYTES + 1 if total else np.ones(shards)
    first = np.concatenate([[0], np.cumsum(tasks)]).astype(int)
    dealt = zip(names, blocks["block"].to_pylist(), new.tolist())
    moves = [(n, b, s, int(first[s] + b % tasks[s])) for n, b, s in dealt if n in rewritten]
    moves = spark.createDataFrame(moves, "file string, block long, shard int, task int")
    moved = rows.withColumn("block", block).join(F.broadcast(moves), ["file", "block"])
    target = target or work_dir(spark, "shards")
    moved = moved.repartitionById(int(first[-1]), "task").sortWithinPartitions("shard", "file", "at")
    moved.select("row", "shard").write.partitionBy("shard").parquet(target)

    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")]
    schema = StructType([rows.schema["row"], StructField("shard", IntegerType())])
    new_rows = spark.read.schema(schema).parquet(target).select("row", "shard", *place)
    kept = [(n, shard_of[n]) for n in held if n not in rewritten]
    if kept:
        stays = spark.createDataFrame(kept, "file string, shard int")
        kept_rows = rows.where(F.col("file").isin([n for n, _ in kept])).join(F.broadcast(stays), "file")
        new_rows = new_rows.unionByName(kept_rows.select("row", "shard", "file", "at"))
    counts = new_rows.groupBy("shard", "file").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("file")) - F.col("n")
    starts = counts.select("file", before.alias("start"))
    # One row for each file.
    return new_rows.join(F.broadcast(starts), "file").select("row", "shard", (F.col("start") + F.col("at")).alias("slot"))
