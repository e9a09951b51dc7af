"""Dashboard documents: a small fleet worked by hand, and all answers against their own jobs."""

import json
import os

from pyspark.sql import functions as F

from pvfleet.plans import analytics, dashboard, ingest
from pvfleet.schemas import SITES, WEATHER
from pvfleet.sources.tables import read_table
from tests.rows import readings_df, utc

AS_OF = "2024-02-10 10:30:00"


def small_fleet(spark, tmp_path):
    sites = [(k, name, name, "deye", on, *[None] * 5, utc("2024-01-01"), utc("2024-01-01")) for k, (name, on) in enumerate([("007", True), ("é/=x", True), ("off", False)])]
    readings = [
        {"site_name": site, "time": utc("2024-02-10 10:29:30"), "inverter_name": inv, "pv1_power": 100, "load_power": 40, "grid_voltage": 230}
        for site, inv in (("007", "b"), ("007", "A"), ("off", "b"))
    ]
    weather = [(utc("2024-02-10 09:00:00"), "007", *[None] * (len(WEATHER) - 2))]
    codes = spark.createDataFrame([], "code int, emoji string, ingest_label string, display_label string")
    path = str(tmp_path / "out")
    frames = (readings_df(spark, readings), spark.createDataFrame(sites, SITES), spark.createDataFrame(weather, WEATHER), codes)
    dashboard.write_dashboard(*frames, path, AS_OF)
    return path


def test_documents_worked_by_hand(spark, tmp_path):
    path = small_fleet(spark, tmp_path)
    found = {}
    for r in spark.read.text(path).collect():
        line = json.loads(r.value)
        found.setdefault(line["site_name"], {})[r.answer] = line["data"]
    assert set(found) == {"007", "é/=x"}
    assert set(found["007"]) == {*dashboard.CHARTS, "flow", "monthly", "weather", "peaks"}
    assert found["007"]["flow"]["solar_w"] == 200 and found["007"]["flow"]["age_s"] == 30 and found["007"]["flow"]["stale"] is False
    time = "2024-02-10T10:29:00.000000Z"
    assert found["007"]["pv"]["combined"] == [{"time": time, "combined_w": 200}]
    assert found["007"]["pv"]["per_inv"] == [{"time": time, "inverter_name": i, "pv_w": 100} for i in ("A", "b")]
    assert found["007"]["battery"] == {"power": [{"time": time, "batt_w": None}], "soc": []}
    assert found["007"]["weather"]["temp_c"] is None and found["007"]["weather"]["description"] == "Code None"
    # Without data a site has defaults and empty lists, and no weather.
    assert "weather" not in found["é/=x"] and found["é/=x"]["daily"] == [] and found["é/=x"]["grid"] == {"power": [], "voltage": []}
    assert found["é/=x"]["flow"]["age_s"] is None and found["é/=x"]["peaks"] == {"peak_pv": 0, "peak_load": 0, "peak_grid": 0}


def test_fields_keep_their_kind(spark, tmp_path):
    fields = dashboard.dashboard_fields(spark, small_fleet(spark, tmp_path))
    got = {(r.site_name, r.answer, r.series, r.position, r.field): (r.number, r.instant and r.instant.isoformat(), r.text) for r in fields.collect()}
    assert got["007", "temps", "", 2, "inverter_name"] == (None, None, "b")
    assert got["007", "temps", "", 2, "time"] == (None, "2024-02-10T10:29:00", None)
    assert got["007", "temps", "", 2, "dc_temp"] == (None, None, None)
    assert got["007", "flow", "", 1, "stale"] == (None, None, "false")
    assert got["007", "grid", "voltage", 1, "grid_v"] == (230.0, None, None)



def test_answers_equal_their_own_jobs(spark, sf0001, tmp_path):
    fields = dashboard.export_dashboard(spark, sf0001, out=os.path.join(tmp_path, "all")).cache()
    enabled = read_table(spark, sf0001, "sites").filter("enabled").select("site_name")
    cases = [
        ("flow", "", analytics.live_flow, "solar_w", []),
        ("flow", "", analytics.self_sufficiency, "solar_savings_r", []),
        ("monthly", "", analytics.month_grid, "month_grid_kwh", []),
        ("weather", "", ingest.latest_weather, "temp_c", []),
        ("peaks", "", analytics.today_peaks, "peak_load", []),
        ("daily", "", analytics.daily_energy, "pv", ["day"]),
        ("temps", "", analytics.temperature_series, "inv_temp", ["minute", "inverter_name"]),
        ("pv", "per_inv", analytics.pv_by_inverter, "pv_w", ["minute", "inverter_name"]),
        ("battery", "soc", analytics.battery_soc_series, "soc", ["minute"]),
    ]
    for answer, series, job, field, order in cases:
        mine = fields.filter((F.col("answer") == answer) & (F.col("series") == series) & (F.col("field") == field))
        got = {(r.site_name, r.position): r.number for r in mine.collect()}
        want, place = {}, {}
        for r in job(spark, sf0001).join(enabled, "site_name").orderBy("site_name", *order).collect():
            place[r.site_name] = place.get(r.site_name, 0) + 1
            want[r.site_name, place[r.site_name]] = None if r[field] is None else float(r[field])
        assert got == want and got, (answer, series)
    fields.unpersist()
