"""Report jobs over the typed tables: each takes (spark, tables_dir, **params).

``tables_dir`` is the folder holding ``<table>.parquet`` for every table. Each
job pins the session to UTC, scans only the tables it needs with declared
schemas and returns a lazy DataFrame; nothing is collected here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import DEFAULT_TZ, SNAPSHOT_AS_OF
from pvfleet.operators import energy, history, live, readings, series
from pvfleet.schemas import READING_COLUMNS
from pvfleet.session import prepare
from pvfleet.sources.tables import read_table


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, base, n) for n in names]


# ---------------------------------------------------------------- readings


def time_scope(spark, base, as_of=SNAPSHOT_AS_OF, scope="today", tz=DEFAULT_TZ):
    """Readings of one dashboard scope ending at ``as_of``."""
    (r,) = _tables(spark, base, "solar_readings")
    return readings.time_scope(r, scope, as_of, tz).select(*READING_COLUMNS)


def site_filter(spark, base, pattern="%"):
    """Readings of the sites whose name matches a LIKE pattern, ignoring case."""
    (r,) = _tables(spark, base, "solar_readings")
    return readings.site_filter(r, pattern).select(*READING_COLUMNS)


def latest_per_inverter(spark, base, as_of=SNAPSHOT_AS_OF):
    """The newest whole reading of each inverter at or before ``as_of``."""
    (r,) = _tables(spark, base, "solar_readings")
    return readings.latest_per_inverter(r, as_of).select(*READING_COLUMNS)


def end_of_day(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """The newest whole reading of each inverter per local day."""
    (r,) = _tables(spark, base, "solar_readings")
    return readings.end_of_day(r, as_of, tz)


def import_audit(spark, base):
    """Per site: row count, first and last reading time."""
    (r,) = _tables(spark, base, "solar_readings")
    return readings.import_audit(r)


# ---------------------------------------------------------------- energy


def daily_energy(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, days=14):
    """Per site and local day: PV, load, grid, charge and discharge from end-of-day counters."""
    (r,) = _tables(spark, base, "solar_readings")
    return energy.daily_energy(r, as_of, tz, days)


def daily_energy_by_inverter(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, days=14):
    """Per site, inverter and local day: the day-end counters behind the daily energy table."""
    (r,) = _tables(spark, base, "solar_readings")
    return energy.daily_energy_by_inverter(r, as_of, tz, days)


def recent_days(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, n=7):
    """The last ``n`` days of the daily energy table per site, today flagged in progress."""
    (r,) = _tables(spark, base, "solar_readings")
    return energy.recent_days(energy.daily_energy(r, as_of, tz), as_of, tz, n)


def tariff_cost(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Cost of each site's daily load under every tariff."""
    r, t = _tables(spark, base, "solar_readings", "tariff_blocks")
    return energy.tariff_cost(energy.daily_energy(r, as_of, tz), t)


def tariff_month_bill(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """This local month's grid-import bill per enabled site under every tariff."""
    r, s, t = _tables(spark, base, "solar_readings", "sites", "tariff_blocks")
    return energy.tariff_month_bill(r, s, t, as_of, tz)


def month_pv(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """This local month's PV energy per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return energy.month_pv(r, s, as_of, tz)


def month_grid(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """This local month's grid import per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return energy.month_grid(r, s, as_of, tz)


def month_value(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, tariff="block"):
    """Tariff value of this month's PV and cost of this month's grid import."""
    r, s, t = _tables(spark, base, "solar_readings", "sites", "tariff_blocks")
    return energy.monthly_statement(r, s, t, as_of, tz, tariff).select("site_name", "pv_value_r", "grid_cost_r")


def monthly_statement(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, tariff="block"):
    """Per enabled site: this month's PV and grid kWh and their tariff values."""
    r, s, t = _tables(spark, base, "solar_readings", "sites", "tariff_blocks")
    return energy.monthly_statement(r, s, t, as_of, tz, tariff)


# ---------------------------------------------------------------- live


def live_flow(spark, base, as_of=SNAPSHOT_AS_OF):
    """Current power flow per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return live.live_flow(r, s, as_of)


def freshness(spark, base, as_of=SNAPSHOT_AS_OF):
    """Age of each site's last live reading and whether it is stale."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return live.freshness(live.live_flow(r, s, as_of), as_of)


def today_counters(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Today's load, grid import and PV energy per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return live.today_counters(r, s, as_of, tz)


def self_sufficiency(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, rate=live.FLAT_RATE):
    """Today's self-sufficiency percentage and flat-rate savings per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    ss = live.with_self_sufficiency(live.today_counters(r, s, as_of, tz), rate)
    return ss.select("site_name", "self_suff", "daily_load_kwh", "daily_grid_kwh", "daily_pv_kwh", "solar_savings_r")


def daily_savings(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, tariff="block"):
    """Today's tariff savings per enabled site."""
    r, s, t = _tables(spark, base, "solar_readings", "sites", "tariff_blocks")
    ss = live.with_daily_savings(live.with_self_sufficiency(live.today_counters(r, s, as_of, tz)), t, tariff)
    return ss.select("site_name", "daily_savings_r")


def power_status(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Status level and advice per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return live.with_power_status(live.live_flow(r, s, as_of), as_of, tz).select("site_name", "status_level", "status_label")


def flow_state(spark, base, as_of=SNAPSHOT_AS_OF):
    """Grid and battery state and the four flows' direction and intensity per enabled site."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return live.with_flow_state(live.live_flow(r, s, as_of)).select(*live.FLOW_STATE_COLUMNS)


def live_site_cards(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, tariff="block"):
    """One live card per enabled site."""
    r, s, t = _tables(spark, base, "solar_readings", "sites", "tariff_blocks")
    return live.live_site_cards(r, s, t, as_of, tz, tariff)


# ---------------------------------------------------------------- series


def minute_rollup(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Per site, inverter and minute today: counts and means shared by every chart."""
    (r,) = _tables(spark, base, "solar_readings")
    return series.minute_rollup(r, as_of, tz)


def pv_by_inverter(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.pv_by_inverter(r, as_of, tz)


def pv_combined(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.pv_combined(r, as_of, tz)


def load_by_inverter(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.load_by_inverter(r, as_of, tz)


def load_combined(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.load_combined(r, as_of, tz)


def battery_power_series(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.battery_power_series(r, as_of, tz)


def battery_soc_series(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.battery_soc_series(r, as_of, tz)


def grid_power_series(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.grid_power_series(r, as_of, tz)


def grid_voltage_series(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.grid_voltage_series(r, as_of, tz)


def temperature_series(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.temperature_series(r, as_of, tz)


def today_peaks(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    r, s = _tables(spark, base, "solar_readings", "sites")
    return series.today_peaks(r, s, as_of, tz)


def series_extent(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    (r,) = _tables(spark, base, "solar_readings")
    return series.todays_series_extent(r, as_of, tz)


def level_bands(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Band names for battery charge, self-sufficiency, cloud cover and battery temperature validity."""
    from pyspark.sql import functions as F

    from pvfleet.functions import rules
    from pvfleet.operators import weather

    r, s, w, c = _tables(spark, base, "solar_readings", "sites", "weather_readings", "weather_codes")
    flow = live.live_flow(r, s, as_of).select("site_name", "soc", "batt_temp")
    ss = live.with_self_sufficiency(live.today_counters(r, s, as_of, tz)).select("site_name", "self_suff")
    cloud = weather.latest_weather(w, c, as_of).select("site_name", "cloud_cover")
    j = flow.join(ss, "site_name").join(cloud, "site_name", "left")
    return j.select(
        "site_name",
        rules.soc_band(F.col("soc")).alias("soc_band"),
        rules.self_suff_band(F.col("self_suff")).alias("self_suff_band"),
        rules.cloud_band(F.col("cloud_cover")).alias("cloud_band"),
        rules.batt_temp_valid(F.col("batt_temp")).alias("batt_temp_valid"),
    )


def power_advice(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Per enabled site, the power status and the sentence that says what to do about it."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    status = live.with_power_status(live.live_flow(r, s, as_of), as_of, tz)
    return live.with_power_advice(status, as_of, tz).select("site_name", "status_level", "status_label", "advice")


def grid_outages(spark, base, tz=DEFAULT_TZ):
    """Every grid outage an inverter saw, with its start, end and lowest battery charge."""
    (r,) = _tables(spark, base, "solar_readings")
    return history.grid_outages(r, tz)


def pv_performance(spark, base, tz=DEFAULT_TZ):
    """Per inverter and local day, PV energy against what the measured sunlight should have given."""
    r, w = _tables(spark, base, "solar_readings", "weather_readings")
    return history.pv_performance(r, w, tz)


def reconcile_counters(spark, base, tz=DEFAULT_TZ):
    """Per inverter, local day and measure, energy by the day counter and by the power readings."""
    (r,) = _tables(spark, base, "solar_readings")
    return history.reconcile_counters(r, tz)


def fleet_health(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ):
    """Per registered site: reporting state, inverters seen today and the partial-poll share."""
    r, s = _tables(spark, base, "solar_readings", "sites")
    return live.fleet_health(r, s, as_of, tz)


def export_chart_json(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, out=None):
    """Export today's per-inverter PV chart as JSON documents per site and inverter.

    Returns the written documents read back: site_name and the document text.
    """
    from pvfleet.session import work_dir
    from pvfleet.sources.sinks import export_json

    (r,) = _tables(spark, base, "solar_readings")
    path = out or work_dir(spark, "chart-json")
    export_json(series.pv_by_inverter(r, as_of, tz), ["inverter_name"], "minute", path)
    return spark.read.schema("value string, site_name string").text(path).select("site_name", F.col("value").alias("document"))
