"""Near-duplicate vectors by random-hyperplane signs, exact cosines and connected components.

In each of several tables a vector's bucket is the pattern of its signs against
a few random hyperplanes. Similar vectors fall on the same side of most planes,
so nearly every similar pair shares a bucket in some table. Vectors of a bucket
are compared exactly, in blocks, and a pair counts only in the first table where
its signs agree, so counts are right without a table of pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.components import connected_components, forest
from pvfleet.llm.staging import block_pairs, list_rows, runs, staged
from pvfleet.session import prepare

#: Vectors a bucket holds on average in the largest class; sets the number of planes.
BUCKET = 64
#: Rows of a block, so that two blocks meet in one task.
BLOCK = 256
#: Least chance that a pair right at the threshold shares a bucket.
RECALL = 0.999


def tables_for(rows: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Planes in a table and number of tables for classes of up to ``rows`` vectors.

    Planes grow with the logarithm of the rows, which keeps buckets small; the
    tables follow so that the recall stays the same.
    """
    planes = min(62, max(1, math.ceil(math.log2(max(2, rows / BUCKET)))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _signs(planes: int, tables: int, seed: int):
    weights = (1 << np.arange(planes, dtype=np.int64)).astype(np.int64)

    def signs(batches):
        normals: dict[int, np.ndarray] = {}
        for batch in batches:
            flat, bounds = list_rows(batch.column("vector"))
            sizes = np.diff(bounds)
            out = np.zeros((batch.num_rows, tables), np.int64)
            for size in np.unique(sizes).tolist():
                if size not in normals:
                    normals[size] = np.random.default_rng([seed, size]).standard_normal((size, planes * tables))
                rows = np.flatnonzero(sizes == size)
                vectors = flat[bounds[rows][:, None] + np.arange(size)].astype(np.float64)
                side = (vectors @ normals[size] >= 0).reshape(len(rows), tables, planes)
                out[rows] = side @ weights
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * tables
            signs = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(out.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, signs], [*batch.schema.names, "signs"])

    return signs


def _compare(cosine: float):
    def compare(batches):
        for group in runs(batches, "task"):
            if group.num_rows < 2:
                continue
            flat, bounds = list_rows(group.column("vector"))
            signs = list_rows(group.column("signs"))[0].reshape(group.num_rows, -1)
            table, own, node, copies = (group.column(c).to_numpy() for c in ("table", "own", "node", "copies"))
            vectors = flat.reshape(group.num_rows, -1).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            x, y = np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))
            # Two blocks meet to compare across; a block compares its own rows where it is paired with itself.
            meet = own[x] != own[y] if group.column("across")[0].as_py() else np.ones(len(x), bool)
            at = int(table[0])
            meet &= (signs[x, :at] != signs[y, :at]).all(axis=1)
            x, y = x[meet], y[meet]
            if not len(x):
                continue
            links = np.zeros(group.num_rows, np.int64)
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            nodes, roots = forest(node[x], node[y])
            root = dict(zip(nodes.tolist(), roots.tolist()))
            some = np.flatnonzero(links)
            ends = pa.array([root[n] for n in node[some].tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(node[some]), ends, pa.array(links[some])], ["node", "root", "links"])

    return compare


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    *,
    cosine: float = 0.93,
    seed: int = 7,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with equal, non-null labels are linked when their cosine in double
    precision is at least ``cosine``. ``n_links`` counts the other vectors
    linked directly, copies included; ``component_id`` is the smallest id
    reachable by links and ``kept`` marks the vector with that id. A vector
    that is null, empty, zero, or has null or non-finite components links with
    nothing, as does one with a null label or id. Repeated rows count as copies
    of one another. Other columns are ignored.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{label_col}`").alias("label"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("label", "vector")
    distinct = staged(distinct.agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    planes, tables = tables_for(largest, cosine)

    schema = "label {}, vector array<double>, node long, copies long, signs array<long>"
    signed = distinct.mapInArrow(_signs(planes, tables, seed), schema.format(distinct.schema["label"].dataType.simpleString()))
    signed = staged(signed, "vector-signs")
    bucket = F.xxhash64("label", F.size("vector"), "table", "sign")
    sizes = signed.select("label", "vector", F.posexplode("signs").alias("table", "sign")).select(bucket.alias("bucket"))
    sizes = sizes.groupBy("bucket").count().where("count > 1")
    in_tables = signed.select("*", F.posexplode("signs").alias("table", "sign")).withColumn("bucket", bucket)
    tasks = in_tables.join(sizes, "bucket").withColumn("pair", F.explode(block_pairs(F.col("count"), F.col("node"), BLOCK)))
    tasks = tasks.select(
        F.xxhash64("bucket", "pair.i", "pair.j").alias("task"),
        F.expr("pair.i < pair.j").alias("across"),
        F.col("pair.own").alias("own"),
        "table", "node", "copies", "vector", "signs",
    )
    compared = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(cosine), "node long, root long, links long")
    compared = staged(compared, "vector-links")
    counts = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select("node", "root"))
    found = distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "label",
        "vector",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    return rows.join(found, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )
