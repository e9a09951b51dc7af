"""Streaming live flow, minute series and day counters over the readings stream.

* Live flow keeps the newest row per inverter (state bounded by the number of
  inverters) as a log of changed keys with snapshots; the site roll-up is the
  batch ``live_flow`` over the current newest rows.
* Minute series append each minute once, when it is closed: when a reading at
  least ten minutes past its end has come. Each batch keeps how far time had
  come, so that every later row of a closed minute is counted.
* Day counters log the newest counter row per inverter and local day of every
  trigger, by date, so days can arrive in any order and no state is held.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.functions.timebounds import DEFAULT_TZ, SNAPSHOT_AS_OF, instant, local_date_col, restrict, scope_bounds
from pvfleet.operators import live
from pvfleet.operators.readings import TIE_BREAK, pv_total
from pvfleet.schemas import READINGS
from pvfleet.session import work_dir
from pvfleet.sources.tables import read_table
from pvfleet.streaming.changelog import ChangeLog, Landed, read_if_written
from pvfleet.streaming.common import finish, read_stream, table_source, with_trigger, write_batch


# ---------------------------------------------------------------- live flow


LIVE_ORDER = ["time", *TIE_BREAK]


def newest_live(rows: DataFrame) -> DataFrame:
    """Newest live row per inverter."""
    rest = [c for c in live.LIVE_COLUMNS if c not in LIVE_ORDER]
    return rows.groupBy("site_name", "inverter_name").agg(F.max(F.struct(*LIVE_ORDER, *rest)).alias("newest")).select("newest.*")


def live_log(spark: SparkSession, out: str, every: int = 100) -> ChangeLog:
    return ChangeLog(spark, out, T.StructType([f for f in READINGS.fields if f.name in live.LIVE_COLUMNS]), newest_live, every=every)


def start_live_state(
    spark: SparkSession, source: str, out: str, checkpoint: str, as_of=None, trigger: str | None = "10 seconds", snapshot_every: int = 100
):
    """Keep each inverter's newest reading from a readings stream under ``out``.

    Rows after ``as_of`` (when given) are ignored; a late row older than the
    kept one never replaces it, because the newest row is a maximum.
    """
    rows = read_stream(spark, source, "solar_readings").select(*live.LIVE_COLUMNS)
    if as_of is not None:
        rows = rows.filter(F.col("time") <= F.lit(instant(as_of)))
    log = live_log(spark, out, snapshot_every)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda b, i: log.write(newest_live(b), i))
    return finish(with_trigger(writer, trigger).start(), trigger)


def newest_rows(spark: SparkSession, out: str, as_of) -> DataFrame:
    """Newest row per inverter from the live log, where it is recent enough to be live at ``as_of``."""
    return newest_live(restrict(live_log(spark, out).rows(), scope_bounds("live", as_of)))


def live_from_state(spark: SparkSession, out: str, sites: DataFrame, as_of) -> DataFrame:
    """Live flow and freshness of every enabled site from the kept newest rows."""
    flow = live.with_freshness(live.live_flow(newest_rows(spark, out, as_of), sites, as_of), as_of)
    return flow


def stream_live_flow(spark, base, as_of=SNAPSHOT_AS_OF):
    """Run the live-state stream over the bundled readings and emit every enabled site's live flow."""
    out, ckpt = work_dir(spark, "live-state"), work_dir(spark, "live-state-checkpoint")
    start_live_state(spark, table_source(base, "solar_readings"), out, ckpt, as_of, trigger=None)
    return live_from_state(spark, out, read_table(spark, base, "sites"), as_of)


# ---------------------------------------------------------------- minute series


SERIES_COLUMNS = ["time", "site_name", "inverter_name", "pv1_power", "pv2_power", "load_power", "battery_power", "grid_power"]
EARLIEST = datetime(1900, 1, 1)
PROGRESS = "newest timestamp, late long, version long"


def progress_log(spark: SparkSession, out: str) -> ChangeLog:
    """Greatest time seen and late rows, for each batch until a snapshot adds them up."""

    def newest(rows: DataFrame) -> DataFrame:
        one = rows.groupBy("version").agg(F.max("newest").alias("newest"), F.max("late").alias("late"))
        return one.agg(F.max("newest").alias("newest"), F.sum("late").alias("late"), F.max("version").alias("version"))

    return ChangeLog(spark, f"{out}-progress", PROGRESS, newest)


def start_minute_series(
    spark: SparkSession, source: str, out: str, checkpoint: str, trigger: str | None = "60 seconds", delay_s: int = 600, max_files_per_trigger=None
):
    """Append each closed minute's power per site once to ``out``.

    A minute is closed when the greatest time seen is ``delay_s`` past its end.
    Rows of minutes that earlier batches closed are dropped and counted.
    """
    readings = T.StructType([READINGS[c] for c in SERIES_COLUMNS])
    landed = Landed(spark, f"{checkpoint}-landed", readings, "hour", T.LongType())
    log = progress_log(spark, out)
    hour = F.floor(F.unix_seconds("time") / 3600)
    end = F.date_trunc("minute", "time") + F.expr("INTERVAL 1 MINUTE")
    delay = timedelta(seconds=delay_s)

    def each(batch: DataFrame, batch_id: int):
        # A batch that is written again must not see its own progress.
        seen = log.rows().filter(F.col("version") < batch_id).agg(F.max("newest")).first()[0] or EARLIEST
        newest, late = batch.agg(F.max("time"), F.count_if(end <= F.lit(seen - delay))).first()
        if newest is None:
            return
        newest = max(newest, seen)
        rows = batch.filter(end > F.lit(seen - delay)).withColumn("hour", hour)
        landed.add(rows, batch_id)
        if newest > seen:
            # Earlier rows of open minutes lie between the two ends of the delay.
            open_hours = spark.range(1).select(F.explode(F.array(*[F.floor(F.unix_seconds(F.lit(t)) / 3600) for t in (seen - delay, seen)])))
            stored = landed.read(rows.select("hour").union(open_hours)).filter(F.col("batch") <= batch_id)
            closed = stored.filter((end > F.lit(seen - delay)) & (end <= F.lit(newest - delay)))
            write_batch(minute_series_batch(closed), out, batch_id)
        log.write(spark.createDataFrame([(newest, late, batch_id)], PROGRESS), batch_id)

    rows = read_stream(spark, source, "solar_readings", max_files_per_trigger).select(*SERIES_COLUMNS)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return finish(with_trigger(writer, trigger).start(), trigger)


def late_rows(spark: SparkSession, out: str) -> int:
    """Rows that came too late for the minute series under ``out``."""
    return progress_log(spark, out).read().first()["late"] or 0


def minute_series(spark: SparkSession, out: str) -> DataFrame:
    """The closed minutes under ``out``."""
    return read_if_written(spark, out, "site_name string, minute timestamp, pv_w double, load_w double, batt_w double, grid_w double").drop("batch")


def stream_minute_series(spark, base):
    """Run the minute-series stream over the stored readings; returns the emitted minutes."""
    out, ckpt = work_dir(spark, "minute-series"), work_dir(spark, "minute-series-checkpoint")
    start_minute_series(spark, table_source(base, "solar_readings"), out, ckpt, trigger=None)
    return minute_series(spark, out)


# ---------------------------------------------------------------- day counters

COUNTER_COLUMNS = [
    "daily_pv_energy",
    "daily_load_energy",
    "daily_grid_import",
    "daily_battery_charge",
    "daily_battery_discharge",
]


COUNTER_KEYS = ["site_name", "inverter_name", "local_date"]
COUNTER_ROW = ["time", *TIE_BREAK, *COUNTER_COLUMNS]


def newest_counters(rows: DataFrame) -> DataFrame:
    """Newest counter row per inverter and local day."""
    newest = rows.groupBy(*COUNTER_KEYS).agg(F.max(F.struct(*COUNTER_ROW)).alias("newest"))
    return newest.select(*COUNTER_KEYS, "newest.*")


def counter_log(spark: SparkSession, out: str, every: int = 100) -> ChangeLog:
    stored = T.StructType([READINGS[c] for c in ("site_name", "inverter_name", *COUNTER_ROW)]).add("local_date", "date")
    return ChangeLog(spark, out, stored, newest_counters, ["local_date"], every)


def start_day_counters(
    spark: SparkSession, source: str, out: str, checkpoint: str, tz: str = DEFAULT_TZ, trigger: str | None = "60 seconds", snapshot_every: int = 100
):
    """Write every trigger's newest counters per inverter and local day to a log under ``out``.

    Rows without a PV counter are ignored. Days may arrive in any order and at
    any age: the log keeps each trigger's newest rows, by date, and
    :func:`day_counters_from_log` takes the newest of all.
    """
    rows = read_stream(spark, source, "solar_readings").filter(F.col("daily_pv_energy").isNotNull())
    rows = rows.select("site_name", "inverter_name", local_date_col("time", tz).alias("local_date"), *COUNTER_ROW)
    log = counter_log(spark, out, snapshot_every)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda b, i: log.write(newest_counters(b), i))
    return finish(with_trigger(writer, trigger).start(), trigger)


def day_counters_from_log(spark: SparkSession, out: str) -> DataFrame:
    """The newest counters per inverter and local day; a filter on ``local_date`` reads only its folders."""
    return counter_log(spark, out).read().select(*COUNTER_KEYS, "time", *COUNTER_COLUMNS)


def stream_day_counters(spark, base, tz=DEFAULT_TZ):
    """Run the day-counter stream over the bundled readings; returns the final counters per key."""
    out, ckpt = work_dir(spark, "day-counters"), work_dir(spark, "day-counters-checkpoint")
    start_day_counters(spark, table_source(base, "solar_readings"), out, ckpt, tz, trigger=None)
    return day_counters_from_log(spark, out)


def minute_series_batch(r: DataFrame, as_of: datetime | str | None = None) -> DataFrame:
    """Power per site and minute: sums over inverters of each inverter's mean."""
    per_inv = r.groupBy("site_name", "inverter_name", F.date_trunc("minute", "time").alias("minute")).agg(
        F.avg(pv_total()).alias("pv"), F.avg("load_power").alias("load"), F.avg("battery_power").alias("batt"), F.avg("grid_power").alias("grid")
    )
    s = per_inv.groupBy("site_name", "minute").agg(*[F.sum(c).cast("double").alias(f"{c}_w") for c in ("pv", "load", "batt", "grid")])
    return s
