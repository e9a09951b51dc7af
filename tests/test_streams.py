"""Streams equal their batch versions, across several files and a restart from the checkpoint."""

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import SNAPSHOT_AS_OF
from pvfleet.operators import live
from pvfleet.operators.readings import end_of_day
from pvfleet.plans import ingest
from pvfleet.sources.tables import read_table, table_path
from pvfleet.streaming import ingest as stream_ingest
from pvfleet.streaming import stateful, views
from pvfleet.streaming.changelog import ChangeLog
from tests.rows import readings_df, utc


def land(spark, base, name, folder, parts=3, time_col="time"):
    """Copy a table into a landing folder as ``parts`` files in time order; returns the cut times."""
    df = read_table(spark, base, name)
    lo, hi = df.agg(F.min(time_col), F.max(time_col)).collect()[0]
    step = (hi - lo) / parts
    cuts = [lo + step * i for i in range(1, parts)]
    bounds = [None, *cuts, None]
    files = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col(time_col) >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.filter(F.col(time_col) < F.lit(bounds[i + 1]))
        files.append(part)
    return files


def write_part(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def same_bag(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def tmp(spark):
    return tempfile.mkdtemp(prefix="pvfleet-stream-test-")


def test_cadence_and_throttle_across_files_and_restart(spark, sf0001, tmp):
    for name, start, batch in (
        ("cloud_responses", stateful.start_temperature_cadence, ingest.temperature_cadence),
        ("weather_responses", stateful.start_throttle_weather, ingest.throttle_weather),
    ):
        landing, out, ckpt = (os.path.join(tmp, name, x) for x in ("landing", "out", "ckpt"))
        parts = land(spark, sf0001, name, landing)
        for p in parts[:2]:
            write_part(p, landing)
        start(spark, landing, out, ckpt, trigger=None, max_files_per_trigger=1)
        write_part(parts[2], landing)
        start(spark, landing, out, ckpt, trigger=None, max_files_per_trigger=1)
        cadence = name == "cloud_responses"
        got = stateful.numbered_polls(spark, out) if cadence else spark.read.schema(stateful.THROTTLE_SCHEMA).parquet(out)
        assert same_bag(got, batch(spark, sf0001)), name


def test_live_state_and_day_counters(spark, sf0001, tmp):
    landing = os.path.join(tmp, "readings")
    parts = land(spark, sf0001, "solar_readings", landing)
    for p in parts:
        write_part(p, landing)
    out, ckpt = os.path.join(tmp, "live"), os.path.join(tmp, "live-ckpt")
    views.start_live_state(spark, landing, out, ckpt, SNAPSHOT_AS_OF, trigger=None)
    sites = read_table(spark, sf0001, "sites")
    streamed = views.live_from_state(spark, out, sites, SNAPSHOT_AS_OF)
    r = read_table(spark, sf0001, "solar_readings")
    batch = live.with_freshness(live.live_flow(r, sites, SNAPSHOT_AS_OF), SNAPSHOT_AS_OF)
    assert same_bag(streamed, batch)

    # The newest days land first.
    landing, out, ckpt = (os.path.join(tmp, x) for x in ("days-landing", "days", "days-ckpt"))
    for p in reversed(parts):
        write_part(p, landing)
        views.start_day_counters(spark, landing, out, ckpt, trigger=None)
    got = views.day_counters_from_log(spark, out)
    eod = end_of_day(r.filter(F.col("daily_pv_energy").isNotNull()))
    want = eod.select("site_name", "inverter_name", "local_date", "time", *views.COUNTER_COLUMNS)
    assert same_bag(got, want)


def test_minute_series_emits_closed_minutes_once(spark, sf0001, tmp):
    landing = os.path.join(tmp, "readings-min")
    for p in land(spark, sf0001, "solar_readings", landing):
        write_part(p, landing)
    out, ckpt = os.path.join(tmp, "min"), os.path.join(tmp, "min-ckpt")
    views.start_minute_series(spark, landing, out, ckpt, trigger=None)
    got = views.minute_series(spark, out)
    r = read_table(spark, sf0001, "solar_readings")
    max_time = r.agg(F.max("time")).collect()[0][0]
    closed = max_time - timedelta(minutes=10)
    want = views.minute_series_batch(r).filter(F.col("minute") + F.expr("INTERVAL 1 MINUTE") <= F.lit(closed))
    assert got.count() == got.select("site_name", "minute").distinct().count()
    assert same_bag(got.select("site_name", "minute", "pv_w", "load_w", "batt_w", "grid_w"), want.select("site_name", "minute", "pv_w", "load_w", "batt_w", "grid_w"))


def test_every_late_row_is_counted(spark, tmp):
    landing, out, ckpt = (os.path.join(tmp, "late", x) for x in ("landing", "out", "ckpt"))
    batches = [["10:00:10", "10:05:00"], ["10:00:40", "10:20:30"], ["10:00:50"] * 5 + ["10:12:00"], ["10:10:59"] * 2 + ["10:25:00"]]
    for times in batches:
        write_part(readings_df(spark, [{"time": utc(f"2024-02-10 {t}"), "pv1_power": 60, "load_power": i} for i, t in enumerate(times)]), landing)
        views.start_minute_series(spark, landing, out, ckpt, trigger=None)
    got = {r.minute.strftime("%H:%M"): (r.pv_w, r.load_w, r.batt_w) for r in views.minute_series(spark, out).collect()}
    # At 10:20:30 all minutes up to 10:10 are closed; that of 10:10 ends later and still takes rows.
    assert got == {"10:00": (60, 0, None), "10:05": (60, 1, None), "10:10": (60, 0.5, None), "10:12": (60, 5, None)}
    assert views.late_rows(spark, out) == 5


def test_ingest_stream_equals_batch_ingest_after_restart(spark, sf0001, tmp):
    landing = {}
    parts = {}
    for name in ("register_polls", "cloud_responses", "weather_responses"):
        landing[name] = os.path.join(tmp, "land", name)
        parts[name] = land(spark, sf0001, name, landing[name], parts=2)
        write_part(parts[name][0], landing[name])
    readings, weather_out, rejects, ckpt = (os.path.join(tmp, x) for x in ("r", "w", "x", "c"))
    args = (table_path(sf0001, "sites"), read_table(spark, sf0001, "cloud_plants"), read_table(spark, sf0001, "register_map"))
    stream_ingest.start_ingest(spark, landing, *args, readings, weather_out, rejects, ckpt, trigger=None)
    for name in landing:
        write_part(parts[name][1], landing[name])
    stream_ingest.start_ingest(spark, landing, *args, readings, weather_out, rejects, ckpt, trigger=None)
    assert same_bag(stream_ingest.ingested_readings(spark, readings), ingest.union_sources(spark, sf0001))
    assert same_bag(stream_ingest.ingested_weather(spark, weather_out), ingest.ingest_weather(spark, sf0001))


def test_ingest_does_not_depend_on_files_or_their_order(spark, sf0001, tmp):
    """Files that cut polls in half, overlap and arrive in reverse, with a restart after each."""
    landing = {n: os.path.join(tmp, "mixed", n) for n in ("register_polls", "cloud_responses", "weather_responses")}
    readings, weather_out, rejects, ckpt = (os.path.join(tmp, x) for x in ("mr", "mw", "mx", "mc"))
    args = (table_path(sf0001, "sites"), read_table(spark, sf0001, "cloud_plants"), read_table(spark, sf0001, "register_map"))
    tables = {n: land(spark, sf0001, n, None, parts=2) for n in landing}
    # The first and last files of each half hold different responses of the same polls; some come in both.
    half = F.pmod(F.crc32("endpoint"), F.lit(4))
    clouds = [p.filter(c) for p in reversed(tables["cloud_responses"]) for c in (half <= 2, half >= 2)]
    odd = F.pmod(F.unix_seconds("time"), F.lit(7)) < 3
    weathers = [p.filter(c) for p in reversed(tables["weather_responses"]) for c in (odd, ~odd)]
    for k in range(4):
        write_part(clouds[k], landing["cloud_responses"])
        write_part(weathers[k], landing["weather_responses"])
        if k < 2:
            write_part(tables["register_polls"][1 - k], landing["register_polls"])
        stream_ingest.start_ingest(spark, landing, *args, readings, weather_out, rejects, ckpt, trigger=None)
    assert same_bag(stream_ingest.ingested_readings(spark, readings), ingest.union_sources(spark, sf0001))
    assert same_bag(stream_ingest.ingested_weather(spark, weather_out), ingest.ingest_weather(spark, sf0001))


def test_a_poll_over_two_files_keeps_its_number(spark, sf0001, tmp):
    landing, out, ckpt = (os.path.join(tmp, "halves", x) for x in ("landing", "out", "ckpt"))
    half = F.pmod(F.crc32("endpoint"), F.lit(2)) == 0
    for part in land(spark, sf0001, "cloud_responses", landing, parts=3):
        for c in (half, ~half):
            write_part(part.filter(c), landing)
            stateful.start_temperature_cadence(spark, landing, out, ckpt, trigger=None)
    got = stateful.numbered_polls(spark, out)
    failed = read_table(spark, sf0001, "cloud_responses").groupBy("site_name", "inverter_sn").agg(F.max((F.col("status").isNull() | ~F.col("status").isin(200, 404)).cast("int")).alias("f"))
    whole = failed.filter("f = 0").drop("f")
    want = ingest.temperature_cadence(spark, sf0001)
    assert same_bag(got.select("poll_id"), want.select("poll_id"))
    assert same_bag(got.join(whole, ["site_name", "inverter_sn"]), want.join(whole, ["site_name", "inverter_sn"]))


def test_readers_open_the_snapshot_and_later_batches_only(spark, tmp):
    schema = "key long, value long"
    newest = lambda rows: rows.groupBy("key").agg(F.max("value").alias("value"))
    make = lambda: ChangeLog(spark, os.path.join(tmp, "log"), schema, newest, every=4)
    log, want = make(), {}
    for i in range(10):
        if i == 5:
            log = make()
        changed = {i % 3: i, 100 + i: i}
        want |= changed
        log.write(spark.createDataFrame(list(changed.items()), schema), i)
    assert dict(map(tuple, log.read().collect())) == want
    files = log.rows().inputFiles()
    assert log.snapshot == 7 and all("snapshot=7" in f or "after=7" in f for f in files)

    # A snapshot that was being written when its run ended counts for nothing, and its batch is written again.
    log.rows().limit(1).write.parquet(os.path.join(tmp, "log", "snapshot=11"))
    restarted = make()
    assert restarted.snapshot == 7 and dict(map(tuple, restarted.read().collect())) == want
    for i in (9, 10, 11):
        changed = {i % 3: i, 100 + i: i}
        want |= changed
        restarted.write(spark.createDataFrame(list(changed.items()), schema), i)
    assert restarted.snapshot == 11 and dict(map(tuple, make().read().collect())) == want


def test_registry_outlives_an_unreadable_snapshot(spark, sf0001, tmp):
    copies = os.path.join(tmp, "registry")
    first = stream_ingest.RegistryCache(spark, table_path(sf0001, "sites"), copies)
    want = first.get()
    restarted = stream_ingest.RegistryCache(spark, os.path.join(tmp, "missing"), copies)
    assert same_bag(restarted.get().select("site_name", "enabled"), want.select("site_name", "enabled"))
    again = stream_ingest.RegistryCache(spark, table_path(sf0001, "sites"), copies)
    assert again.get().count() == want.count() and again.version > first.version
