"""Appending weather to a stored table: a rerun over the same responses adds nothing."""

import os
import tempfile

from pvfleet.plans import ingest
from pvfleet.schemas import TABLES, WEATHER
from pvfleet.sources.tables import read_table
from pvfleet.streaming.ingest import start_refused_weather_stream
from tests.rows import utc


def test_rerun_adds_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="pvfleet-weather-")
    table, discarded = os.path.join(folder, "weather"), os.path.join(folder, "discarded")
    stored = read_table(spark, sf001, "weather_readings")
    stored.write.parquet(table)
    before = set(os.listdir(table))
    first = ingest.append_weather(spark, sf001, table, discarded).count()
    assert first > stored.count()
    assert before <= set(os.listdir(table))
    assert ingest.append_weather(spark, sf001, table, discarded).count() == first
    assert spark.read.parquet(discarded).count() > 0


def test_empty_table_takes_what_the_ingest_keeps(spark, sf0001):
    table = os.path.join(tempfile.mkdtemp(prefix="pvfleet-weather-"), "weather")
    spark.createDataFrame([], WEATHER).write.parquet(table)
    added = ingest.append_weather(spark, sf0001, table)
    kept = ingest.ingest_weather(spark, sf0001)
    assert added.exceptAll(kept).isEmpty() and kept.exceptAll(added).isEmpty()


def test_stream_keeps_refused_responses(spark):
    # Made-up responses: one readable, one cut short.
    folder = tempfile.mkdtemp(prefix="pvfleet-weather-")
    landing, refused = os.path.join(folder, "landing"), os.path.join(folder, "refused")
    rows = [(utc("2024-02-10 10:00:00"), "site_a", '{"current": {"temperature_2m": 20.5}}'), (utc("2024-02-10 11:00:00"), "site_a", '{"current": {"temp')]
    spark.createDataFrame(rows, TABLES["weather_responses"]).write.parquet(landing)
    sites = spark.createDataFrame([("site_a", True, -26.0, 28.0)], "site_name string, enabled boolean, latitude double, longitude double")
    start_refused_weather_stream(spark, landing, sites, refused, os.path.join(folder, "checkpoint"))
    assert [tuple(r) for r in spark.read.parquet(refused).selectExpr("hour(time)", "reason").collect()] == [(11, "unreadable response")]
