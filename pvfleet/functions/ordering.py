"""Numbering rows in order within a key without sorting a whole key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, keys: list[str], order: list[str], name: str = "seq", bucket: Column | None = None) -> DataFrame:
    """Add a 1-based position of each row within ``keys`` in ``order``.

    Rows are split into buckets (by default the UTC day of ``order[0]``). Each
    (key, bucket) is numbered on its own; the counts per (key, bucket), one row
    per key and day, give each bucket its offset. A key with years of rows is
    therefore spread over many tasks.
    """
    b = bucket if bucket is not None else F.to_date(F.col(order[0]))
    d = df.withColumn("_bucket", b)
    local = d.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = d.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return local.join(offsets, [*keys, "_bucket"]).withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_bucket", "_local", "_offset"
    )
