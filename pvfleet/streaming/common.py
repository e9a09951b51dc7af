"""Shared streaming plumbing: typed file streams, idempotent batch output, triggers.

Sinks are exactly-once. Where Spark's file sink fits (append of final rows),
it is used with its own commit log. Where a batch needs several writes or a
changelog of updated keys, ``foreachBatch`` writes each micro-batch to its own
folder named by batch id with overwrite, so a batch replayed after a restart
replaces its earlier partial output instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pvfleet import schemas
from pvfleet.session import prepare

DEFAULT_TRIGGER = "60 seconds"


def table_source(base: str, name: str) -> str:
    """A stream source path for ``<base>/<name>.parquet``, whether that is a folder or one file."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    if os.path.isfile(path):
        # A file stream needs a folder or a glob; a one-character class matches just this file.
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one landing table with its declared schema."""
    prepare(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt of that batch."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(root, batch_id))


def with_trigger(writer, trigger: str | None):
    """``None`` runs everything available then stops; otherwise a processing-time trigger."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def finish(query: StreamingQuery, trigger: str | None) -> StreamingQuery:
    """Wait for an ``availableNow`` run to end (re-raising its failure); leave others running."""
    if trigger is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
