"""Streams whose rule is sequential per key: poll cadence and weather throttle.

Both keep one small state per key in Spark's checkpointed state store through
``applyInPandasWithState``: a poll counter per cloud inverter, the last kept
time per weather site. Each micro-batch's rows of a key arrive as pandas
frames, are ordered, and are decided against the state.

Cloud polls are numbered as their responses arrive. The state also keeps what
is known of the polls of the last hour, so that responses of a poll may be spread
over several micro-batches: a later one updates the poll's own row. A poll older
than the last numbered one still gets the next number, so earlier output is
never renumbered.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pvfleet.operators import cloud, weather
from pvfleet.session import work_dir
from pvfleet.streaming.changelog import ChangeLog
from pvfleet.streaming.common import finish, read_stream, table_source, with_trigger

CADENCE_SCHEMA = (
    "poll_id string, site_name string, inverter_sn string, time timestamp, poll_number long, "
    "temp_poll boolean, dc_temp double, inverter_temp double"
)
#: Polls numbered so far, and the polls of the last hour as JSON.
CADENCE_STATE = "polls long, recent string"
RECENT_US = 3_600_000_000

THROTTLE_SCHEMA = "site_name string, time timestamp, kept_index long"
THROTTLE_STATE = "last_time timestamp, kept long"


# ---------------------------------------------------------------- poll cadence


def response_values(responses: DataFrame) -> DataFrame:
    """Responses reduced to what numbering needs: status, time and a temperature value."""
    temp = F.when(F.col("endpoint").isin(*cloud.TEMPERATURE_ENDPOINTS), cloud.last_positive(cloud._data_text()))
    return responses.select("poll_id", "time", "site_name", "inverter_sn", "endpoint", "status", temp.alias("value"))


def add_responses(recent: dict[str, dict], frames: Iterator[pd.DataFrame]) -> set[str]:
    """Add responses to what is known of their polls; returns the ids of those polls."""
    touched = set()
    for pdf in frames:
        times = pdf["time"].to_numpy(dtype="datetime64[us]").astype(np.int64).tolist()
        for poll_id, time, endpoint, status, value in zip(pdf["poll_id"], times, pdf["endpoint"], pdf["status"], pdf["value"]):
            poll = recent.setdefault(poll_id, {"time": time, "number": None, "failed": False})
            poll["time"] = max(poll["time"], time)
            poll["failed"] |= status not in cloud.OK_STATUSES
            if status == 200 and not pd.isna(value):
                poll[endpoint] = max(value, poll.get(endpoint, value))
            touched.add(poll_id)
    return touched


def _number_polls(key, frames: Iterator[pd.DataFrame], state: GroupState, every: int = cloud.TEMPERATURE_EVERY) -> Iterator[pd.DataFrame]:
    site, sn = key
    count, text = state.get if state.exists else (0, "{}")
    recent = json.loads(text)
    touched = add_responses(recent, frames)
    in_order = sorted(touched, key=lambda i: (recent[i]["time"], i))
    # A poll that turns out to have failed gives its number back if it was the last one.
    for poll in sorted((recent[i] for i in touched if recent[i]["failed"] and recent[i]["number"]), key=lambda p: -p["number"]):
        count -= poll["number"] == count
        poll["number"], poll["void"] = None, True
    for poll in (recent[i] for i in in_order):
        if not poll["failed"] and poll["number"] is None:
            count += 1
            poll["number"] = count
    newest = max(p["time"] for p in recent.values())
    kept = {i: p for i, p in recent.items() if p["time"] > newest - RECENT_US}
    state.update((count, json.dumps(kept)))

    rows = []
    for poll_id in in_order:
        poll = recent[poll_id]
        if poll["failed"] and "void" not in poll:
            continue
        number = poll["number"]
        temp_poll = None if number is None else (number - 1) % every == 0
        inverter = poll.get("temp", poll.get("ac_temp"))
        values = (poll.get("dc_temp"), inverter) if temp_poll else (None, None)
        rows.append((poll_id, site, sn, pd.Timestamp(poll["time"], unit="us"), number, temp_poll, *values))
    if rows:
        out = pd.DataFrame(rows, columns=[f.split()[0] for f in CADENCE_SCHEMA.split(", ")])
        yield out.astype({"poll_number": "Int64", "temp_poll": "boolean", "dc_temp": "float64", "inverter_temp": "float64"})


def cadence_stream(responses: DataFrame) -> DataFrame:
    """Numbered cloud polls with temperatures on every fifth poll, state carried across batches.

    A poll comes again when later responses change it; without a number if it has failed.
    """
    return (
        response_values(responses)
        .groupBy("site_name", "inverter_sn")
        .applyInPandasWithState(_number_polls, CADENCE_SCHEMA, CADENCE_STATE, "append", GroupStateTimeout.NoTimeout)
    )


def cadence_log(spark: SparkSession, out: str) -> ChangeLog:
    """The newest version of every numbered poll."""

    def newest(rows: DataFrame) -> DataFrame:
        columns = [c for c in rows.columns if c not in ("poll_id", "version")]
        return rows.groupBy("poll_id").agg(F.max(F.struct("version", *columns)).alias("n")).select("poll_id", "n.*")

    return ChangeLog(spark, out, CADENCE_SCHEMA + ", version long", newest)


def start_temperature_cadence(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: str | None = "60 seconds", max_files_per_trigger=None):
    stream = cadence_stream(read_stream(spark, source, "cloud_responses", max_files_per_trigger))
    log = cadence_log(spark, out)
    writer = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda b, i: log.write(b.withColumn("version", F.lit(i).cast("long")), i))
    return finish(with_trigger(writer, trigger).start(), trigger)


def numbered_polls(spark: SparkSession, out: str) -> DataFrame:
    """The polls that the cadence stream has numbered so far."""
    return cadence_log(spark, out).read().filter("poll_number IS NOT NULL").drop("version")


def stream_temperature_cadence(spark, base):
    """Run the cadence stream over the landed cloud responses; returns the numbered polls."""
    out, ckpt = work_dir(spark, "cadence"), work_dir(spark, "cadence-checkpoint")
    start_temperature_cadence(spark, table_source(base, "cloud_responses"), out, ckpt, trigger=None)
    return numbered_polls(spark, out)


# ---------------------------------------------------------------- weather throttle


def throttle_frame(times: np.ndarray, last_us: int | None, gap_us: int) -> tuple[list[int], int | None]:
    """Kept times (microseconds, ascending input) given the last kept time; rows older than it are dropped."""
    kept = []
    for t in times:
        t = int(t)
        if last_us is None or t >= last_us + gap_us:
            kept.append(t)
            last_us = t
    return kept, last_us


def _throttle(key, frames: Iterator[pd.DataFrame], state: GroupState, seconds: int = 900) -> Iterator[pd.DataFrame]:
    (site,) = key
    pdf = pd.concat(list(frames), ignore_index=True)
    t = np.sort(pdf["time"].to_numpy(dtype="datetime64[us]").astype(np.int64))
    last = None
    kept_before = 0
    if state.exists:
        last_time, kept_before = state.get
        last = int(pd.Timestamp(last_time).value // 1000)
        t = t[t >= last]
    kept, last = throttle_frame(t, last, seconds * 1_000_000)
    if not kept:
        return
    state.update((pd.Timestamp(last, unit="us"), kept_before + len(kept)))
    yield pd.DataFrame(
        {
            "site_name": site,
            "time": pd.to_datetime(np.array(kept, dtype=np.int64), unit="us"),
            "kept_index": np.arange(kept_before + 1, kept_before + 1 + len(kept), dtype=np.int64),
        }
    )


def throttle_stream(parsed: DataFrame, seconds: int = 900) -> DataFrame:
    fn = _throttle if seconds == 900 else (lambda k, f, s: _throttle(k, f, s, seconds))
    return (
        parsed.select("site_name", "time")
        .groupBy("site_name")
        .applyInPandasWithState(fn, THROTTLE_SCHEMA, THROTTLE_STATE, "append", GroupStateTimeout.NoTimeout)
    )


def start_throttle_weather(spark: SparkSession, source: str, out: str, checkpoint: str, trigger: str | None = "60 seconds", seconds: int = 900, max_files_per_trigger=None):
    parsed = weather.normalise_weather(read_stream(spark, source, "weather_responses", max_files_per_trigger))
    q = throttle_stream(parsed, seconds).writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return finish(with_trigger(q, trigger).start(), trigger)


def stream_throttle_weather(spark, base):
    """Run the weather throttle stream over the bundled responses; returns the kept fetches."""
    out, ckpt = work_dir(spark, "throttle"), work_dir(spark, "throttle-checkpoint")
    start_throttle_weather(spark, table_source(base, "weather_responses"), out, ckpt, trigger=None)
    return spark.read.schema(THROTTLE_SCHEMA).parquet(out)
