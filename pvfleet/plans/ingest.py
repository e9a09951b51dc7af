"""Ingest jobs: landed payloads to typed readings and weather rows.

Each job reads its landing tables with declared schemas, normalises them with
native expressions, writes the run's rows to a fresh folder (partitioned by
local date for readings), appends them to the target table when one is given,
writes refused rows with a reason to a side table, and returns the run's rows
read back from storage, so the returned plan no longer carries the parse
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.functions.timebounds import DEFAULT_TZ, SNAPSHOT_AS_OF, local_date_col
from pvfleet.operators import cloud, registers, registry, weather
from pvfleet.schemas import READING_COLUMNS, READINGS, WEATHER, WEATHER_COLUMNS
from pvfleet.session import prepare, work_dir
from pvfleet.sources import sinks
from pvfleet.sources.tables import read_table

READINGS_STORED = T.StructType(READINGS.fields + [T.StructField("local_date", T.DateType())])


def _read(spark, base, *names):
    prepare(spark)
    return [read_table(spark, base, n) for n in names]


# ---------------------------------------------------------------- readings from registers


def register_readings(polls: DataFrame, sites: DataFrame, register_map: DataFrame) -> DataFrame:
    """Conformed readings (with ``reason``) from register polls of eligible inverters of enabled
    register-polled sites."""
    attached = registry.attach_registry(polls, sites, vendor="deye")
    wide, _ = registers.decode_wide(attached, register_map)
    wide = wide.withColumn("source_type", F.lit("deye"))
    return registers.conform(wide, wide_prefix="_wide_")


def cloud_register(responses: DataFrame, sites: DataFrame, plants: DataFrame) -> DataFrame:
    """Conformed readings (with ``reason``) from cloud responses of resolved inverters."""
    return registers.conform(cloud.cloud_readings(responses, sites, plants))


CHECKED_STORED = T.StructType(
    READINGS.fields
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("refused", T.BooleanType()),
        T.StructField("local_date", T.DateType()),
    ]
)


def write_checked(spark: SparkSession, checked: DataFrame, batch: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Write conformed rows once, split by ``refused`` and local date; return the stored frame."""
    checked.withColumns({"refused": F.col("reason").isNotNull(), "local_date": local_date_col("time", tz)}).write.mode(
        "errorifexists"
    ).partitionBy("refused", "local_date").parquet(batch)
    return spark.read.schema(CHECKED_STORED).parquet(batch)


def write_readings(spark: SparkSession, checked: DataFrame, name: str, table: str | None, rejects: str | None, tz: str):
    """Write one run's conformed rows; append accepted rows to ``table`` and refused ones to
    ``rejects`` when given. Returns the run's accepted rows read back."""
    stored = write_checked(spark, checked, work_dir(spark, name), tz)
    good = stored.filter(~F.col("refused"))
    if rejects:
        stored.filter(F.col("refused")).drop("refused").write.mode("append").parquet(rejects)
    if table:
        good.drop("reason", "refused").write.mode("append").partitionBy("local_date").parquet(table)
    return good.select(*READING_COLUMNS)


def ingest_register_polls(spark, base, readings_table=None, rejects_table=None, tz=DEFAULT_TZ):
    """Landed register polls to typed readings for registered inverters; refused rows kept aside."""
    polls, sites, rmap = _read(spark, base, "register_polls", "sites", "register_map")
    return write_readings(spark, register_readings(polls, sites, rmap), "register-ingest", readings_table, rejects_table, tz)


def ingest_cloud_polls(spark, base, readings_table=None, rejects_table=None, tz=DEFAULT_TZ):
    """Landed cloud responses to typed readings for resolved inverters; refused rows kept aside."""
    responses, sites, plants = _read(spark, base, "cloud_responses", "sites", "cloud_plants")
    return write_readings(spark, cloud_register(responses, sites, plants), "cloud-ingest", readings_table, rejects_table, tz)


def union_sources(spark, base, readings_table=None, rejects_table=None, tz=DEFAULT_TZ):
    """Readings from both vendors as one bag, each row tagged by its source.

    Both vendors' conformed rows are unioned before the one staged write, so a
    single job runs the two branches side by side; nothing is merged.
    """
    polls, responses, sites, rmap, plants = _read(spark, base, "register_polls", "cloud_responses", "sites", "register_map", "cloud_plants")
    both = register_readings(polls, sites, rmap).unionByName(cloud_register(responses, sites, plants), allowMissingColumns=True)
    return write_readings(spark, both, "union-ingest", readings_table, rejects_table, tz)


def decode_registers(spark, base):
    """Each landed register poll decoded into the 28 typed measures and a success flag."""
    polls, rmap = _read(spark, base, "register_polls", "register_map")
    return registers.decode_registers(polls, rmap)


def attach_registry(spark, base):
    """Landed register polls of eligible inverters with registry serial, dongle and vendor."""
    polls, sites = _read(spark, base, "register_polls", "sites")
    a = registry.attach_registry(polls, sites)
    return a.select("time", "site_name", "inverter_name", "inverter_sn", "dongle_serial", "source_type")


# ---------------------------------------------------------------- cloud pieces


def assemble_cloud_poll(spark, base):
    (r,) = _read(spark, base, "cloud_responses")
    return cloud.assemble_cloud_poll(r)


def normalise_cloud(spark, base):
    """Each cloud poll's payloads merged into one set of inverter measures."""
    (r,) = _read(spark, base, "cloud_responses")
    return cloud.normalise_cloud(cloud.assemble_cloud_poll(r)).select("poll_id", *cloud.MEASURES, "poll_success")


def last_positive_temperature(spark, base):
    (r,) = _read(spark, base, "cloud_responses")
    return cloud.last_positive_temperature(r)


def temperature_cadence(spark, base):
    (r,) = _read(spark, base, "cloud_responses")
    return cloud.temperature_cadence(r)


def resolve_cloud_inverters(spark, base):
    s, p = _read(spark, base, "sites", "cloud_plants")
    return cloud.resolve_cloud_inverters(s, p)


# ---------------------------------------------------------------- weather


def weather_candidates(responses: DataFrame, sites: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Parsed responses of enabled sites with both coordinates, with a readable flag."""
    ws = registry.weather_sites(sites).select("site_name")
    return weather.normalise_weather(responses.join(ws, "site_name", "left_semi"), tz, keep_discarded=True)


def _readable_weather(spark: SparkSession, base: str, discarded_table: str | None, tz: str) -> DataFrame:
    """Parsed rows of the landed responses, written once; unreadable ones go to a side table with the reason."""
    responses, sites = _read(spark, base, "weather_responses", "sites")
    candidates = weather_candidates(responses, sites, tz)
    path = work_dir(spark, "weather-parsed")
    candidates.write.parquet(path)
    parsed = spark.read.schema(candidates.schema).parquet(path)
    bad = parsed.filter(~F.col("_readable")).select("time", "site_name", F.lit("unreadable response").alias("reason"))
    bad.write.mode("append").parquet(discarded_table or work_dir(spark, "weather-discarded"))
    return parsed.filter("_readable").drop("_readable")


def _written_weather(spark: SparkSession, kept: DataFrame, name: str, weather_table: str | None) -> DataFrame:
    """A run's weather rows, written to the work folder and appended to ``weather_table`` when given."""
    batch = work_dir(spark, name)
    kept.select(*WEATHER_COLUMNS).write.parquet(batch)
    written = spark.read.schema(WEATHER).parquet(batch)
    if weather_table:
        sinks.append_weather(written, weather_table)
    return written


def ingest_weather(spark, base, weather_table=None, discarded_table=None, seconds=900, tz=DEFAULT_TZ):
    """Parse landed weather responses, keep one per site per ``seconds``, append typed rows.

    Unreadable responses are written, with the reason, to a side table.
    """
    good = _readable_weather(spark, base, discarded_table, tz)
    return _written_weather(spark, weather.keep_throttled(good, seconds), "weather-ingest", weather_table)


def append_weather(spark, base, weather_table=None, discarded_table=None, seconds=900, tz=DEFAULT_TZ):
    """The stored weather table after newly landed weather is appended to it.

    A site's first new row comes at least ``seconds`` after its newest stored
    one, so that a rerun or restart over the same responses adds nothing. With
    ``weather_table``, rows are compared with that table and appended to it;
    without it, the stored table of the folder stays as it is and the added
    rows are kept in the work folder. Stored rows are never rewritten.
    """
    (stored,) = _read(spark, base, "weather_readings")
    if weather_table:
        stored = spark.read.schema(WEATHER).parquet(weather_table)
    newest = stored.groupBy("site_name").agg(F.max("time").alias("_newest"))
    gap = F.unix_micros("time") - F.unix_micros("_newest")
    new = _readable_weather(spark, base, discarded_table, tz).join(newest, "site_name", "left")
    new = new.filter(F.col("_newest").isNull() | (gap >= seconds * 1_000_000)).drop("_newest")
    added = _written_weather(spark, weather.keep_throttled(new, seconds), "weather-append", weather_table)
    if weather_table:
        return spark.read.schema(WEATHER).parquet(weather_table)
    return stored.select(*WEATHER_COLUMNS).unionByName(added)


def normalise_weather(spark, base, tz=DEFAULT_TZ):
    (r,) = _read(spark, base, "weather_responses")
    return weather.normalise_weather(r, tz)


def throttle_weather(spark, base, seconds=900, tz=DEFAULT_TZ):
    (r,) = _read(spark, base, "weather_responses")
    return weather.throttle_weather(weather.normalise_weather(r, tz), seconds)


def weather_label(spark, base, variant="display"):
    w, c = _read(spark, base, "weather_readings", "weather_codes")
    return weather.weather_label(w.select("time", "site_name", "weather_code"), c, variant)


def latest_weather(spark, base, as_of=SNAPSHOT_AS_OF):
    w, c = _read(spark, base, "weather_readings", "weather_codes")
    return weather.latest_weather(w, c, as_of)


def sunrise_countdown(spark, base, as_of=SNAPSHOT_AS_OF):
    w, c = _read(spark, base, "weather_readings", "weather_codes")
    latest = weather.with_sunrise_countdown(weather.latest_weather(w, c, as_of), as_of)
    return latest.select("site_name", "sunrise", "sunrise_in_h", "sunrise_in_min")


def weather_card(spark, base, as_of=SNAPSHOT_AS_OF):
    w, c, s = _read(spark, base, "weather_readings", "weather_codes", "sites")
    return weather.weather_card(w, c, s, as_of)
