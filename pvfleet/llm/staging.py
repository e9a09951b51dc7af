"""Tables written between steps, bounded bit sets, and groups read from sorted rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.session import work_dir

BITS = 24


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back.

    Later steps then read files that every executor sees, so a lost executor
    costs at most the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bit_words(values: DataFrame, column: str) -> DataFrame:
    low = F.col(column).bitwiseAND((1 << BITS) - 1)
    return (
        values.select(low.alias("low"))
        .groupBy(F.shiftright("low", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(low & 63 as int))")).alias("bits"))
    )


def bit_words(values: DataFrame, column: str) -> DataFrame:
    """The set of ``bit_set`` as a table: 64 bits for each ``word`` that has any."""
    low = F.col(column).bitwiseAND((1 << BITS) - 1)
    return (
        values.select(low.alias("low"))
        .groupBy(F.shiftright("low", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(low & 63 as int))")).alias("bits"))
    )


def bit_set(spark: SparkSession, values: DataFrame, column: str) -> np.ndarray:
    """A bit for the low ``BITS`` bits of each value: a set that never grows beyond 2 MB.

    Membership has false positives and no false negatives, so it only serves
    as a first filter or as an ordering hint.
    """
    words = bit_words(values, column).toArrow()
    out = np.zeros(1 << (BITS - 6), np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def split_by_bits(rows: DataFrame, column: str, words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be in the set ``words``, and those where it surely isn't.

    Rows stay in their partitions, so that wide ones need no shuffle; only the
    first part is left to an exact join. The column has no nulls.
    """
    low = F.col(column).bitwiseAND((1 << BITS) - 1)
    held = F.broadcast(words.select(F.col("word").alias("__word"), F.col("bits").alias("__bits")))
    marked = rows.join(held, F.shiftright(low, 6).cast("int") == F.col("__word"), "left")
    bit = F.expr(f"shiftright(coalesce(__bits, 0L), cast(`{column}` & 63 as int)) & 1")
    return marked.where(bit == 1).select(rows.columns), marked.where(bit == 0).select(rows.columns)


def in_bit_set(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    low = values.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & np.uint64(1) == 1


def block_pairs(size: Column, row: Column, block: int) -> Column:
    """Pairs of blocks that a row of a large group takes part in, as structs (i, j, own).

    A group of ``size`` rows is cut into blocks of about ``block`` rows by the
    row's hash, and every two blocks meet in one pair. No task then holds more
    than two blocks, however large the group is.
    """
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64(row, F.lit(17)), blocks).cast("int")
    return F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(
            F.least(own, other).alias("i"), F.greatest(own, other).alias("j"), own.alias("own")
        ),
    )


def runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The rows of each value of ``column``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and keys[start] != last:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.concat_batches(held) if len(held) > 1 else held[0]


def list_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column and the bounds of each row's values."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
    return flat, bounds
