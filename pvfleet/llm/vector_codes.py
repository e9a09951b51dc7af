"""Vector compression: each vector becomes a few one-byte indexes into learned codebooks.

A vector is cut into equal parts, and each part is replaced by the nearest
entry of its position's codebook. Codebooks are learned in rounds, as in
k-means: assign every part, then move each entry to the mean of its parts.

Most parts keep their entry from round to round, and a bound shows it without
comparing all entries. A part keeps the distance to its second nearest entry
and the round in which that was measured. All past codebooks are kept, so the
true way that every entry has gone since that round is known: no other entry
can be nearer than the old distance less the longest such way. Entries that go
back and forth cost nothing, unlike in a sum of their steps. Only parts for
which the bound doesn't decide are compared with all entries again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.staging import list_rows, staged
from pvfleet.session import prepare

#: Components times ``scale`` must stay below this, so that squared distances fit a long.
LARGEST = 1 << 26
#: Share by which a bound must win, far above the rounding error of a root.
MARGIN = 1e-9

STATE = "id {}, label {}, vector array<long>, codes array<int>, rounds array<int>, bounds array<double>, error long"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the nearest entry (the lowest of equals), its squared distance and the second's distance."""
    # Whole numbers below 2^53 are exact as floats, which multiply much faster.
    size = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * parts.shape[1] * int(size) ** 2 < 1 << 53 else np.int64
    x, c = parts.astype(kind), entries.astype(kind)
    squares = (x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)
    codes = squares.argmin(1)
    rows = np.arange(len(parts))
    first = squares[rows, codes].astype(np.int64)
    if len(entries) == 1:
        return codes, first, np.full(len(parts), np.inf)
    squares[rows, codes] = np.iinfo(np.int64).max
    return codes, first, np.sqrt(squares.min(1).astype(np.float64))


def reassign(parts: np.ndarray, history: list[np.ndarray], codes: np.ndarray, rounds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bring codes, rounds and bounds to the newest codebook, in place; return squared distances."""
    now = history[-1]
    squares = ((parts - now[codes]) ** 2).sum(1)
    gone = np.zeros(len(parts))
    for past in np.unique(rounds).tolist():
        ways = np.sqrt(((now - history[past]) ** 2).sum(1).astype(np.float64))
        longest = ways.argmax()
        others = np.delete(ways, longest).max(initial=0)
        of = rounds == past
        gone[of] = np.where(codes[of] == longest, others, ways[longest])
    scan = np.flatnonzero(np.sqrt(squares.astype(np.float64)) * (1 + MARGIN) >= (bounds - gone) * (1 - MARGIN))
    codes[scan], squares[scan], bounds[scan] = nearest(parts[scan], now)
    rounds[scan] = len(history) - 1
    return squares


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return list_rows(batch.column(column))[0].reshape(batch.num_rows, -1)


def _lists(values: np.ndarray) -> pa.ListArray:
    bounds = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.ravel()))


def _assign(history: list[np.ndarray]):
    """Assign each part to its nearest entry; codebooks are (part, entry, component)."""

    def assign(batches):
        count, entries, width = history[-1].shape
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _matrix(batch, "vector").reshape(-1, count, width)
            # Parts without a code yet have a bound that decides nothing.
            codes, rounds, bounds = (_matrix(batch, c).copy() for c in ("codes", "rounds", "bounds"))
            error = np.zeros(batch.num_rows, np.int64)
            for p in range(count):
                c, r, b = codes[:, p].copy(), rounds[:, p].copy(), bounds[:, p].copy()
                error += reassign(parts[:, p], [h[p] for h in history], c, r, b)
                codes[:, p], rounds[:, p], bounds[:, p] = c, r, b
            columns = [batch.column("id"), batch.column("label"), batch.column("vector"), *map(_lists, (codes, rounds, bounds)), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "codes", "rounds", "bounds", "error"])

    return assign


def _sums(shape: tuple[int, int, int]):
    """Count and component sums of each entry's parts, one row for each entry that a task used."""

    def sums(batches):
        count, entries, width = shape
        total = np.zeros((count, entries, width + 1), np.int64)
        for batch in batches:
            parts = _matrix(batch, "vector").reshape(-1, count, width)
            codes = _matrix(batch, "codes")
            for p in range(count):
                np.add.at(total[p, :, 1:], codes[:, p], parts[:, p])
                total[p, :, 0] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), _lists(total[part, entry])], ["part", "entry", "sums"])

    return sums


def _means(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with each used entry at the mean of its parts, rounded down."""
    used = assigned.select("vector", "codes").mapInArrow(_sums(codebooks.shape), "part long, entry long, sums array<long>")
    used = used.select("part", "entry", F.posexplode("sums")).groupBy("part", "entry", "pos").agg(F.sum("col").alias("sum")).toArrow()
    part, entry, pos, sums = (used[c].to_numpy() for c in ("part", "entry", "pos", "sum"))
    total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    total[part, entry, pos] = sums
    some = total[:, :, 0] > 0
    moved = codebooks.copy()
    moved[some] = total[some][:, 1:] // total[some][:, :1]
    return moved


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    *,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of every vector, and the codebooks as whole numbers (part, entry, component).

    The first result has one row per vector: its id, its label, ``codes`` (an
    entry's index for each part) and ``error``, the squared distance between the
    codes' entries and the vector's components times ``scale``, rounded down.
    Codebooks start as the parts of the ``entries`` smallest ids (nulls last,
    equal ids by their vectors); an entry that no part uses stays as it is.

    Vectors that are null, empty or have null or non-finite components are left
    out, as are those of another length than the smallest id's. A length that
    ``parts`` doesn't divide is filled up with zeros. Repeated rows each count
    and each give a row. An empty table gives no rows and empty codebooks.
    Components of 65,536 or more (at the default scale) raise an error. Only
    the codebooks and their sums pass through the driver.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector")
    )
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    fits = F.forall("vector", lambda x: F.abs(x) * scale < LARGEST)
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = staged(rows.select("id", "label", F.when(fits, whole).otherwise(F.raise_error(F.lit("a component is too large"))).alias("vector")), "whole-vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(1).collect()
    width = -(-len(first[0].vector) // parts) if first else 1
    if first:
        length = len(first[0].vector)
        zeros = F.array_repeat(F.lit(0).cast("long"), parts * width - length)
        rows = rows.where(F.size("vector") == length).withColumn("vector", F.concat("vector", zeros))
    start = rows.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = np.array([r.vector for r in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    fresh = [F.array_repeat(F.lit(v).cast(t), parts).alias(c) for c, v, t in (("codes", 0, "int"), ("rounds", 0, "int"), ("bounds", float("-inf"), "double"))]
    state = rows.select("id", "label", "vector", *fresh)
    schema = STATE.format(rows.schema["id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString())
    history = [codebooks]
    for _ in range(rounds if start else 0):
        state = staged(state.mapInArrow(_assign(list(history)), schema), "vector-codes")
        history.append(_means(state, history[-1]))
    last = state.mapInArrow(_assign(list(history)), schema).select("id", "label", "codes", "error")
    names = last.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", "error")
    return staged(names, "vector-codes"), history[-1]
