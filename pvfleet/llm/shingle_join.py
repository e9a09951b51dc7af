"""Jaccard join of documents on word shingles, found through token combinations.

Every document becomes its set of distinct word shingles, and equal sets are
joined once. Shingles are in the order of their hashes. Two sets that are similar
enough agree on nearly all shingles, so early in that order many neighbouring
shingles are in both sets and neighbours in both: those two-shingle combinations
are the index keys. Unrelated texts share single shingles often enough to chain
a corpus together, while they hardly ever share a combination. Texts with a
passage in common do share some. A set therefore takes part only if it shares
as many keys with others as a linked pair does at the least.

Sets with a common key form candidate groups. A group that fits a task is
compared there, every set with every other. The sets of a larger one are dealt
out once, to blocks that also hold a few representatives of the group: near
copies of one text then join, without all meeting each other. Only the sets outside a
group's largest cluster still meet all others, so that no link is missed. A
spanning forest of the links is all that leaves a task: thousands of near
copies produce no table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.llm.components import connected_components, forest
from pvfleet.llm.staging import bit_set, in_bit_set, list_rows, runs, staged
from pvfleet.llm.words import mix, shingle_hashes, slices, word_hashes
from pvfleet.session import prepare

#: Sets of a block, and their shingles; two blocks can meet in one task.
BLOCK = 192
BLOCK_SHINGLES = 2_000_000
#: Sets of a large group, on average, that are compared with all others.
REPRESENTATIVES = 8
#: Chance that a linked pair shares too few keys to be found.
MISS = 1e-10
#: Distinct shingles compared at once in a block.
WIDTH = 16384


def prefix_length(similarity: float, miss: float = MISS) -> int:
    """Shingles to index: twice as many as a linked pair needs to share a key but for a chance of ``miss``.

    The order follows hashes, so a linked pair's differing shingles are spread
    evenly over it.
    """
    odd = 1 - similarity
    # Each further shingle lowers the chance that no two common ones are neighbours by this factor.
    shrink = (odd + math.sqrt(odd * odd + 4 * odd * similarity)) / 2
    return 2 * math.ceil(math.log(miss) / math.log(shrink))


def least_shared(percent: int, length: int, miss: float = MISS) -> list[int]:
    """For sets of 0 to ``length`` shingles, and last for all larger ones, the keys that a linked pair shares at the least.

    Sets up to ``length`` are indexed whole, as are those that they can link
    with: there the number is certain. Larger ones share fewer with a chance
    below ``miss``.
    """
    least = [1]
    for size in range(1, length + 1):
        # Each differing shingle parts two neighbouring common ones at most.
        common = -(-size * percent // 100)
        least.append(max(1, common - 1 - common * (100 - percent) // percent))
    # Chances of each number of shared keys, by whether the last shingle is a common one.
    last_common, last_differs = np.zeros(length + 1), np.zeros(length + 1)
    last_differs[0] = 1
    for _ in range(length):
        further = np.concatenate([[0], last_common[:-1]])
        last_common, last_differs = (
            percent / 100 * (last_differs + further),
            (1 - percent / 100) * (last_common + last_differs),
        )
    return [*least, max(1, int(np.searchsorted(np.cumsum(last_common + last_differs), miss, "right")))]


def set_keys(tokens: np.ndarray, percent: int, length: int) -> np.ndarray:
    """Keys of the set's first ``length`` shingles, or of all if a set of that size can link with it."""
    head = tokens if len(tokens) * percent <= 100 * length else tokens[:length]
    return mix(head[:-1] * np.uint64(3) + mix(head[1:]))


def _sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            yield part, list(shingle_hashes(*word_hashes(part.column(1)), width))


def _identity(tokens: np.ndarray) -> int:
    return int(mix(tokens ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64).astype(np.int64)) if len(tokens) else 0


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, length: int) -> DataFrame:
    """Per document: its id, set size, set identity, and the set's index keys.

    The identity is a 64-bit hash of the whole set; together with the size it
    stands for the set.
    """

    def summarise(batches):
        for part, sets in _sets(batches, width):
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_identity(s) for s in sets], pa.int64()),
                    _lists([set_keys(s, percent, length) for s in sets]),
                ],
                ["id", "size", "set_id", "keys"],
            )

    return _texts(docs, id_col, text_col).mapInArrow(summarise, "id long, size long, set_id long, keys array<long>")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))


def shared_keys(sets: DataFrame, percent: int, length: int) -> DataFrame:
    """Keys that several sets have, with the size band of each of these sets.

    Sets that share fewer keys than a linked pair are left out.
    """
    same = Window.partitionBy("key")
    keys = sets.select(F.explode("keys").alias("key"), "set_id", "size")
    shared = keys.withColumn("low", F.min("set_id").over(same)).withColumn("high", F.max("set_id").over(same))
    shared = staged(shared.where("low < high").select("key", "set_id", "size").distinct(), "shingle-shared-keys")
    least = F.array(*map(F.lit, least_shared(percent, length)))
    enough = shared.groupBy("set_id", "size").count().where(F.col("count") >= least[F.least("size", F.lit(length + 1)).cast("int")])
    # Linked sets lie in the same or neighbouring bands; the margin covers rounding.
    band = F.floor(F.log("size") / (1.0001 * math.log(100 / percent))).cast("int")
    return staged(shared.join(enough.select("set_id", "size"), ["set_id", "size"]).select("key", band.alias("band"), "set_id"), "shingle-keys")


def _blocks(members: Column, shingles: Column) -> Column:
    """How many blocks hold so many sets with so many shingles in all."""
    return F.ceil(F.greatest(members / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")


def _candidate_groups(shared: DataFrame, first: DataFrame) -> DataFrame:
    """Groups of all sets that share a key and are of similar size, with the number of blocks each is cut into.

    For each key, the sets of a size band are tied to one of them, and these to
    each other where bands are neighbours: a row or two for each posting,
    however many sets have the key.
    """
    bands = shared.groupBy("key", "band").agg(F.min("set_id").alias("pivot"))
    below = Window.partitionBy("key").orderBy("band")
    steps = bands.select("pivot", F.lag("pivot").over(below).alias("other"), (F.col("band") - F.lag("band").over(below)).alias("gap"))
    within = shared.join(bands, ["key", "band"]).select("set_id", "pivot")
    links = within.union(steps.where("gap = 1").select("other", "pivot")).where("set_id <> pivot")
    # All links of a set in one task contract to one there.
    groups = connected_components(links.repartition("set_id")).select(F.col("node").alias("set_id"), "component")
    groups = staged(groups.join(first, "set_id").select("set_id", F.col("first").alias("id"), "size", "component"), "shingle-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("members"), F.sum("size").alias("shingles")).where("members > 1")
    sizes = sizes.select("component", "members", _blocks(F.col("members"), F.col("shingles")).alias("blocks"))
    return staged(groups.join(sizes, "component"), "shingle-blocks")


def _rest(groups: DataFrame, linked: DataFrame) -> DataFrame:
    """Sets of groups of several blocks that are not one cluster yet, with the ``tasks`` in which they meet.

    Sets outside the largest cluster are cut into blocks that meet all blocks
    of the group. Two sets of the largest cluster need not meet.
    """
    large = groups.where("blocks > 1").join(linked, "id", "left").select("id", "size", "component", F.coalesce("cluster", "id").alias("cluster"))
    large = staged(large, "shingle-large-groups")
    clusters = large.groupBy("component", "cluster").agg(F.count("*").alias("members"), F.sum("size").alias("shingles"))
    main = clusters.groupBy("component").agg(
        F.max(F.struct("members", "cluster", "shingles")).alias("main"), F.sum("members").alias("members"), F.sum("shingles").alias("shingles")
    )
    inside = _blocks(F.col("main.members"), F.col("main.shingles"))
    outside = _blocks(F.col("members") - F.col("main.members"), F.col("shingles") - F.col("main.shingles"))
    main = main.select("component", F.col("main.cluster").alias("main"), inside.alias("inside"), outside.alias("outside")).where("outside > 0")
    apart = F.col("cluster") != F.col("main")
    own = F.pmod(F.xxhash64("id", F.lit(17)), F.when(apart, F.col("outside")).otherwise(F.col("inside"))).cast("int")
    own = F.when(apart, own).otherwise(own + F.col("outside"))
    met = F.sequence(F.lit(0), F.when(apart, F.col("outside") + F.col("inside")).otherwise(F.col("outside")) - 1)
    tasks = F.transform(F.filter(met, lambda k: k != own), lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))
    return staged(large.join(main, "component").select("id", "component", tasks.alias("tasks")), "shingle-rest")


def _tokens_of(docs: DataFrame, id_col: str, text_col: str, width: int, wanted: np.ndarray) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(wanted)

    def tokens(batches):
        for batch in batches:
            ids = batch.column(0).fill_null(-1).to_numpy()
            some = batch.filter(pa.array(in_bit_set(held.value, ids)))
            for part, sets in _sets([some], width):
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(sets)], ["id", "tokens"])

    return _texts(docs, id_col, text_col).mapInArrow(tokens, "id long, tokens array<long>")


def overlaps(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all sets of a block with one another."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, column, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    rows, column = rows[keep], place[column[keep]]
    total = np.zeros((len(bounds) - 1,) * 2, np.float64)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, int(shared.sum()), WIDTH):
        a, b = np.searchsorted(column, [start, start + WIDTH])
        part = np.zeros((len(total), min(WIDTH, int(shared.sum()) - start)), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _links(percent: int):
    def link(batches):
        a, b = [], []
        for group in runs(batches, "task"):
            flat, bounds = list_rows(group.column("tokens"))
            ids, size = group.column("id").to_numpy(), np.diff(bounds)
            common = overlaps(flat, bounds)
            union = size[:, None] + size[None, :] - common
            x, y = np.nonzero(np.triu(100 * common >= percent * union, 1))
            if len(x):
                node, root = forest(ids[x], ids[y])
                a.append(node)
                b.append(root)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return link


def _clusters(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("cluster"))


def _compared(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, groups: DataFrame) -> DataFrame:
    """Links (a, b) that hold together the linked sets of each task; ``tasks`` lists those a set takes part in."""
    tokens = _tokens_of(docs, id_col, text_col, width, bit_set(docs.sparkSession, groups, "id"))
    dealt = tokens.join(groups, "id").withColumn("part", F.explode("tasks"))
    dealt = dealt.select(F.xxhash64("component", "part").alias("task"), "id", "tokens")
    links = dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_links(percent), "a long, b long")
    return staged(links, "shingle-links")


def jaccard_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, width: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``width``-word shingles have at
    least ``percent`` hundredths of their union in common; ``component_id`` is
    the smallest id reachable by links, the document itself included. Words are
    runs of anything but ASCII white space, with A-Z lower-cased. A document
    with fewer words has its whole sequence as its only shingle. One without
    words, or with a null text, has an empty set and links with nothing. A row
    with a null id gets a null component unless its text equals another's.
    Other columns are ignored, and repeated rows each give a row.
    """
    spark = prepare(docs.sparkSession)
    length = prefix_length(percent / 100)
    sets = staged(shingle_sets(docs, id_col, text_col, width, percent, length), "shingle-sets")
    first = (
        sets.where("size > 0 and id is not null").groupBy("set_id", "size").agg(F.min("id").alias("first"))
    )
    groups = _candidate_groups(shared_keys(sets, percent, length), first)
    own = F.pmod(F.xxhash64("id", F.lit(17)), "blocks").cast("int")
    stands = F.pmod(F.xxhash64("id", F.lit(5)), "members") < REPRESENTATIVES
    tasks = F.when(stands, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    links = _compared(docs, id_col, text_col, width, percent, groups.select("id", "component", tasks.alias("tasks")))
    linked = _clusters(links)
    if not groups.where("blocks > 1").isEmpty():
        rest = _rest(groups, linked)
        linked = _clusters(links.union(_compared(docs, id_col, text_col, width, percent, rest)))
    linked = linked.select(F.col("id").alias("first"), F.col("cluster").alias("component"))
    named = first.join(linked, "first", "left").select(
        "set_id", "size", F.coalesce("component", "first").alias("component_id")
    )
    return sets.join(named, ["set_id", "size"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

