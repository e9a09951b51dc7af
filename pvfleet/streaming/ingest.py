"""Continuous ingest of landed payloads into the typed tables.

Three streams run side by side, one per landing folder:

* register polls: each micro-batch is matched against the registry snapshot
  readable at that moment (re-read at least every ``refresh_s`` seconds; a
  failed read keeps the last good copy), decoded, conformed and written;
* cloud responses: polls are assembled, numbered (temperatures on every fifth
  poll), normalised, named from the account responses and conformed;
* weather responses: parsed, limited to weather sites, and throttled per site.

Every batch is written to folders named by batch id with overwrite, so a
restart from the checkpoint neither loses nor repeats rows.

A cloud poll's responses may be spread over files, and files may come in any
order, while a poll's number and a weather row's fate depend on all that came
before in time. Both streams therefore keep what has landed, by hour or day. A
batch works out its own polls or fetches again together with the later ones of
the same inverter or site, and says from when on older rows no longer count;
readers leave those out. When everything comes in order, a batch reads the last
hours only and replaces nothing.
"""

from __future__ import annotations

import time as _time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.functions.timebounds import DEFAULT_TZ
from pvfleet.operators import cloud, registers, registry, weather
from pvfleet.plans.ingest import CHECKED_STORED, READINGS_STORED, register_readings, weather_candidates
from pvfleet.schemas import CLOUD_RESPONSES, READING_COLUMNS, SITES, WEATHER, WEATHER_COLUMNS
from pvfleet.session import work_dir
from pvfleet.sources.tables import read_table, table_path
from pvfleet.streaming.changelog import BATCH, ChangeLog, Landed, read_if_written
from pvfleet.streaming.common import batch_path, finish, read_stream, table_source, with_trigger, write_batch

REFRESH_S = 300


class RegistryCache:
    """The registry snapshot as of the last successful read, re-read at most every ``refresh_s``.

    Each good read is copied under ``copies`` so the copy in force never
    depends on the snapshot folder staying readable, also after a restart.
    """

    def __init__(self, spark: SparkSession, snapshot: str, copies: str, refresh_s: int = REFRESH_S):
        self.spark, self.snapshot, self.copies, self.refresh_s = spark, snapshot, copies, refresh_s
        self.current: DataFrame | None = None
        self.loaded_at = float("-inf")
        self.version = 0
        self._take_over()

    def _take_over(self) -> None:
        """Put the newest copy of an earlier run in force, if there is one."""
        stored = T.StructType([*SITES.fields, T.StructField("version", T.IntegerType())])
        try:
            last = self.spark.read.schema(stored).parquet(self.copies).agg(F.max("version")).first()[0]
        except AnalysisException:  # no copies yet
            return
        if last is not None:
            self.version = last
            self.current = self.spark.read.schema(SITES).parquet(f"{self.copies}/version={last}")

    def get(self) -> DataFrame:
        now = _time.monotonic()
        if self.current is None or now - self.loaded_at >= self.refresh_s:
            try:
                fresh = self.spark.read.schema(SITES).parquet(self.snapshot)
                self.version += 1
                path = f"{self.copies}/version={self.version}"
                fresh.write.mode("overwrite").parquet(path)
                self.current = self.spark.read.schema(SITES).parquet(path)
                self.loaded_at = now
            except Exception:
                if self.current is None:
                    raise
        return self.current


def _write_checked(batch: DataFrame, batch_id: int, readings: str, rejects: str, staging: str, tz: str) -> None:
    """Write one batch's conformed rows: accepted to ``readings``, refused to ``rejects``."""
    stage = batch_path(staging, batch_id)
    batch.withColumns({"refused": F.col("reason").isNotNull(), "local_date": F.to_date(F.from_utc_timestamp("time", tz))}).write.mode(
        "overwrite"
    ).partitionBy("refused", "local_date").parquet(stage)
    stored = batch.sparkSession.read.schema(CHECKED_STORED).parquet(stage)
    write_batch(stored.filter(~F.col("refused")).drop("reason", "refused"), readings, batch_id, ["local_date"])
    write_batch(stored.filter(F.col("refused")).drop("refused"), rejects, batch_id)


def start_register_stream(
    spark, source, sites_path, register_map, readings, rejects, checkpoint, trigger=None, tz=DEFAULT_TZ, refresh_s=REFRESH_S, attach_only=False
):
    """Register polls to readings (or, with ``attach_only``, to registry-attached polls)."""
    cache = RegistryCache(spark, sites_path, f"{checkpoint}-registry", refresh_s)
    staging = f"{checkpoint}-staging"

    def each(batch: DataFrame, batch_id: int):
        sites = cache.get()
        if attach_only:
            a = registry.attach_registry(batch, sites)
            write_batch(a.select("time", "site_name", "inverter_name", "inverter_sn", "dongle_serial", "source_type"), readings, batch_id)
            return
        _write_checked(register_readings(batch, sites, register_map), batch_id, readings, rejects, staging, tz)

    polls = read_stream(spark, source, "register_polls")
    writer = polls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return finish(with_trigger(writer, trigger).start(), trigger)


CLOUD_KEYS = ["site_name", "inverter_sn"]
POLL_COUNTS = "site_name string, inverter_sn string, hour long, kept long, version long"
LAST_KEPT = "site_name string, day date, last timestamp, version long"


def newest_version(keys: list[str]):
    """Keeps the row with the highest version of each key."""

    def newest(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*keys, "version")]
        return rows.groupBy(*keys).agg(F.max(F.struct("version", *rest)).alias("n")).select(*keys, *[f"n.{c}" for c in rest], "n.version")

    return newest


def replace_older(since: DataFrame, out: str, batch_id: int) -> None:
    """Make rows under ``out`` from earlier batches void for the keys of ``since`` from its time on."""
    if not since.isEmpty():
        write_batch(since.withColumn("by", F.lit(batch_id).cast("long")), f"{out}/_replaced", batch_id)


def without_replaced(rows: DataFrame, out: str, keys: list[str]) -> DataFrame:
    """Rows (with their ``batch``) that no later batch has worked out again."""
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField("since", T.TimestampType()), T.StructField("by", T.LongType())])
    replaced = read_if_written(rows.sparkSession, f"{out}/_replaced", schema).alias("x")
    same = [F.col(f"r.{k}") == F.col(f"x.{k}") for k in keys]
    return rows.alias("r").join(replaced, [*same, F.col("r.time") >= F.col("x.since"), F.col("r.batch") < F.col("x.by")], "left_anti")


def start_cloud_stream(
    spark, source, sites: DataFrame, plants: DataFrame, readings, rejects, checkpoint, trigger=None, tz=DEFAULT_TZ, max_files_per_trigger=None
):
    """Cloud responses to readings, equal to the batch ingest of all that has landed.

    A poll's responses may be up to an hour apart in time.
    """
    landed = Landed(spark, f"{checkpoint}-landed", CLOUD_RESPONSES, "hour", T.LongType())
    counts = ChangeLog(spark, f"{checkpoint}-counts", POLL_COUNTS, newest_version([*CLOUD_KEYS, "hour"]))
    hour = F.floor(F.unix_seconds("time") / 3600)

    def each(batch: DataFrame, batch_id: int):
        rows = batch.withColumn("hour", hour)
        new = rows.groupBy(*CLOUD_KEYS).agg((F.min("hour") - 1).alias("start"))
        if new.isEmpty():
            return
        landed.add(rows, batch_id)
        known = counts.read().join(new, CLOUD_KEYS)
        later = known.filter("hour >= start")
        hours = rows.select("hour").union(later.select("hour"))
        stored = landed.read(hours.union(hours.select(F.col("hour") - 1))).join(new, CLOUD_KEYS).filter("hour >= start - 1")

        polls = stored.groupBy("poll_id", *CLOUD_KEYS, "start").agg(
            F.max("time").alias("time"),
            F.min("time").alias("first"),
            (cloud._failed() == 0).cast("long").alias("kept"),
            (F.max("batch") == batch_id).alias("touched"),
            (F.min("batch") < batch_id).alias("seen"),
        )
        path = batch_path(f"{checkpoint}-polls", batch_id)
        polls.withColumn("hour", hour).filter("hour >= start").write.mode("overwrite").parquet(path)
        polls = spark.read.parquet(path)

        since = polls.filter("touched").groupBy(*CLOUD_KEYS).agg(F.min("first").alias("since"))
        before = known.filter("hour < start").groupBy(*CLOUD_KEYS).agg(F.sum("kept").alias("before"))
        again = polls.join(since, CLOUD_KEYS).join(before, CLOUD_KEYS, "left")
        number = F.coalesce("before", F.lit(0)) + F.sum("kept").over(Window.partitionBy(*CLOUD_KEYS).orderBy("time", "poll_id"))
        numbers = again.withColumn("poll_number", number).filter("time >= since AND kept = 1").select(
            "poll_id", "poll_number", ((F.col("poll_number") - 1) % cloud.TEMPERATURE_EVERY == 0).alias("temp_poll")
        )
        responses = stored.join(numbers, "poll_id", "left_semi").select(*CLOUD_RESPONSES.fieldNames())
        checked = registers.conform(cloud.cloud_readings(responses, sites, plants, numbers))
        _write_checked(checked, batch_id, readings, rejects, f"{checkpoint}-staging", tz)
        replace_older(again.filter("time >= since AND seen").select(*CLOUD_KEYS, "since").distinct(), readings, batch_id)

        # An hour whose polls have all moved or failed counts none.
        emptied = later.select(*CLOUD_KEYS, "hour", F.lit(0).cast("long").alias("kept"))
        kept = polls.select(*CLOUD_KEYS, "hour", "kept").union(emptied).groupBy(*CLOUD_KEYS, "hour").agg(F.sum("kept").alias("kept"))
        counts.write(kept.withColumn("version", F.lit(batch_id).cast("long")), batch_id)

    responses = read_stream(spark, source, "cloud_responses", max_files_per_trigger)
    writer = responses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return finish(with_trigger(writer, trigger).start(), trigger)


def start_weather_stream(
    spark, source, sites: DataFrame, weather_out, checkpoint, trigger=None, seconds=900, tz=DEFAULT_TZ, max_files_per_trigger=None
):
    """Weather responses to spaced weather rows, equal to the batch ingest of all that has landed."""
    landed = Landed(spark, f"{checkpoint}-landed", WEATHER, "day", T.DateType())
    last_kept = ChangeLog(spark, f"{checkpoint}-last", LAST_KEPT, newest_version(["site_name", "day"]))

    def each(batch: DataFrame, batch_id: int):
        day = F.to_date("time")
        rows = batch.filter("_readable").select(*WEATHER_COLUMNS).withColumn("day", day)
        new = rows.groupBy("site_name").agg(F.min("time").alias("since"), F.min("day").alias("start"))
        if new.isEmpty():
            return
        landed.add(rows, batch_id)
        known = last_kept.read().join(new, "site_name")
        later = known.filter("day >= start")
        stored = landed.read(rows.select("day").union(later.select("day"))).join(new, "site_name").filter("day >= start")
        # The last row kept before these days decides which of them is kept first.
        anchor = known.filter("day < start").groupBy("site_name").agg(F.max("last").alias("time")).filter("time IS NOT NULL")
        chain = stored.select(*WEATHER_COLUMNS).unionByName(anchor, allowMissingColumns=True)
        path = batch_path(f"{checkpoint}-kept", batch_id)
        weather.keep_throttled(chain, seconds).write.mode("overwrite").parquet(path)
        kept = spark.read.schema(WEATHER).parquet(path).join(new, "site_name").withColumn("day", day).filter("day >= start")

        write_batch(kept.filter("time >= since").select(*WEATHER_COLUMNS), weather_out, batch_id)
        seen = stored.filter((F.col("time") >= F.col("since")) & (F.col("batch") < batch_id))
        replace_older(seen.select("site_name", "since").distinct(), weather_out, batch_id)
        days = later.select("site_name", "day", F.lit(None).cast("timestamp").alias("last")).union(kept.select("site_name", "day", "time"))
        days = days.groupBy("site_name", "day").agg(F.max("last").alias("last"))
        last_kept.write(days.withColumn("version", F.lit(batch_id).cast("long")), batch_id)

    parsed = weather_candidates(read_stream(spark, source, "weather_responses", max_files_per_trigger), sites, tz)
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return finish(with_trigger(writer, trigger).start(), trigger)


def start_refused_weather_stream(spark, source, sites: DataFrame, refused, checkpoint, trigger=None, tz=DEFAULT_TZ):
    """Keeps the time and site of every unreadable weather response, with the reason.

    It has its own query because the throttle's state only ever sees readable rows.
    """
    parsed = weather_candidates(read_stream(spark, source, "weather_responses"), sites, tz)
    bad = parsed.filter(~F.col("_readable")).select("time", "site_name", F.lit("unreadable response").alias("reason"))
    writer = bad.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda b, i: write_batch(b, refused, i))
    return finish(with_trigger(writer, trigger).start(), trigger)


def start_ingest(
    spark: SparkSession,
    landing: dict[str, str],
    sites_path: str,
    plants: DataFrame,
    register_map: DataFrame,
    readings: str,
    weather_out: str,
    rejects: str,
    checkpoint: str,
    trigger: str | None = "60 seconds",
    tz: str = DEFAULT_TZ,
    max_files_per_trigger: int | None = None,
):
    """Start the ingest streams; returns their queries (already finished when ``trigger`` is None).

    ``max_files_per_trigger`` bounds the batches that work off a backlog.
    """
    sites = spark.read.schema(SITES).parquet(sites_path)
    return [
        start_register_stream(spark, landing["register_polls"], sites_path, register_map, f"{readings}/feed=register", f"{rejects}/feed=register", f"{checkpoint}/register", trigger, tz),
        start_cloud_stream(spark, landing["cloud_responses"], sites, plants, f"{readings}/feed=cloud", f"{rejects}/feed=cloud", f"{checkpoint}/cloud", trigger, tz, max_files_per_trigger),
        start_weather_stream(spark, landing["weather_responses"], sites, weather_out, f"{checkpoint}/weather", trigger, tz=tz, max_files_per_trigger=max_files_per_trigger),
        start_refused_weather_stream(spark, landing["weather_responses"], sites, f"{rejects}/feed=weather", f"{checkpoint}/weather-refused", trigger, tz),
    ]


def ingested_readings(spark: SparkSession, readings: str) -> DataFrame:
    """The readings that the ingest streams have written, each in its newest version."""
    schema = T.StructType([*READINGS_STORED.fields, BATCH])
    cloud_rows = without_replaced(read_if_written(spark, f"{readings}/feed=cloud", schema), f"{readings}/feed=cloud", CLOUD_KEYS)
    return read_if_written(spark, f"{readings}/feed=register", schema).unionByName(cloud_rows).select(*READING_COLUMNS)


def ingested_weather(spark: SparkSession, weather_out: str) -> DataFrame:
    """The weather rows that the ingest streams have written, each in its newest version."""
    rows = read_if_written(spark, weather_out, T.StructType([*WEATHER.fields, BATCH]))
    return without_replaced(rows, weather_out, ["site_name"]).select(*WEATHER_COLUMNS)


def stream_ingest(spark, base, tz=DEFAULT_TZ):
    """Run all three ingest streams over the bundled landing tables; returns the readings appended."""
    readings, weather_out = work_dir(spark, "stream-readings"), work_dir(spark, "stream-weather")
    rejects, ckpt = work_dir(spark, "stream-refused"), work_dir(spark, "stream-ingest-checkpoint")
    landing = {n: table_source(base, n) for n in ("register_polls", "cloud_responses", "weather_responses")}
    start_ingest(
        spark,
        landing,
        table_path(base, "sites"),
        read_table(spark, base, "cloud_plants"),
        read_table(spark, base, "register_map"),
        readings,
        weather_out,
        rejects,
        ckpt,
        trigger=None,
        tz=tz,
    )
    return ingested_readings(spark, readings)


def stream_registry(spark, base):
    """Attach registry identity to streamed register polls; returns the attached polls."""
    out, ckpt = work_dir(spark, "stream-registry"), work_dir(spark, "stream-registry-checkpoint")
    start_register_stream(
        spark, table_source(base, "register_polls"), table_path(base, "sites"), None, out, None, ckpt, trigger=None, attach_only=True
    )
    schema = "time timestamp, site_name string, inverter_name string, inverter_sn string, dongle_serial long, source_type string"
    return spark.read.schema(schema).parquet(out).select("time", "site_name", "inverter_name", "inverter_sn", "dongle_serial", "source_type")
