"""Tables that a stream keeps up to date, as a log of changes with snapshots.

Each micro-batch writes the rows it changed to a folder of its own. From time
to time the newest row of every key is written as a snapshot, and later batches
go to a new folder beside it. A reader opens the last finished snapshot and the
batches after it, however long the stream has run. A snapshot counts only once
it is marked as finished, after it is whole; if that fails, the batches before
it are still there. Old files are left for the storage's own retention.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.streaming.common import write_batch


BATCH = T.StructField("batch", T.LongType())


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows under ``path``; none when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


class ChangeLog:
    """The newest row per key of a streamed table under ``root``.

    ``newest`` reduces rows to those of the table. It must give the same result
    when some rows come twice, as a batch may be written again after a restart.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, newest: Callable, partition_by=None, every: int = 100):
        self.spark, self.root, self.schema, self.newest = spark, root.rstrip("/"), schema, newest
        self.partition_by, self.every = partition_by, every
        self.snapshot = self.last_snapshot()

    def last_snapshot(self) -> int:
        """The last batch in the last finished snapshot, or -1."""
        last = read_if_written(self.spark, f"{self.root}/finished", "batch long").groupBy().max("batch").first()[0]
        return -1 if last is None else last

    def rows(self) -> DataFrame:
        """Rows of the last snapshot and of all batches after it, older versions included."""
        later = read_if_written(self.spark, f"{self.root}/after={self.snapshot}", self.schema).drop("batch")
        if self.snapshot < 0:
            return later
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/snapshot={self.snapshot}").unionByName(later)

    def read(self) -> DataFrame:
        return self.newest(self.rows())

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Add a batch's changed rows; every so many batches a snapshot follows."""
        write_batch(changed, f"{self.root}/after={self.snapshot}", batch_id, self.partition_by)
        if (batch_id + 1) % self.every == 0 and batch_id > self.snapshot:
            self.compact(batch_id)

    def compact(self, batch_id: int) -> None:
        """Write the newest rows up to ``batch_id`` as a snapshot, then mark it as finished."""
        writer = self.read().write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/snapshot={batch_id}")
        self.spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
        self.snapshot = batch_id


class Landed:
    """Rows that a stream has received, by period, each batch in folders of its own."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, period: str, kind: T.DataType):
        self.spark, self.root, self.period = spark, root, period
        self.schema = T.StructType([*schema.fields, T.StructField(period, kind), BATCH])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.period, "batch").parquet(self.root)

    def read(self, periods: DataFrame) -> DataFrame:
        """The rows of the given periods, of which at least one must have some; no other folder is listed."""
        names = ",".join(sorted(str(r[0]) for r in periods.distinct().collect()))
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(f"{self.root}/{self.period}={{{names}}}")
