"""Sinks: appended readings are conformed, and exported chart JSON round-trips."""

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from pvfleet.plans import analytics
from pvfleet.sources import sinks
from pvfleet.sources.tables import read_path
from tests.rows import utc


def test_append_readings_defaults_and_refusals(spark):
    folder = tempfile.mkdtemp(prefix="pvfleet-append-")
    table, rejects = os.path.join(folder, "readings"), os.path.join(folder, "rejects")
    rows = [
        (utc("2024-02-10 10:00:00"), "site_a", "inv1", "SN1", 12.5, 40.0),
        (utc("2024-02-10 10:01:00"), "site_a", "inv1", None, 1.0, 40.0),
        (utc("2024-02-10 10:02:00"), "site_a", "inv1", "SN1", 1.0, 123456.0),
    ]
    df = spark.createDataFrame(rows, "time timestamp, site_name string, inverter_name string, inverter_sn string, pv1_power double, battery_soc double")
    out = sinks.append_readings(spark, df, table, rejects)
    got = out.collect()
    assert len(got) == 1 and got[0]["source_type"] == "deye" and got[0]["poll_success"] is True
    assert got[0]["pv1_power"] == Decimal("12.50")
    reasons = sorted(r["reason"] for r in spark.read.parquet(rejects).collect())
    assert reasons == ["battery_soc out of range", "missing inverter_sn"]
    assert read_path(spark, table, "solar_readings").count() == 1


def test_export_json_documents(spark, sf0001):
    docs = analytics.export_chart_json(spark, sf0001)
    rows = docs.collect()
    assert rows
    first = json.loads(rows[0]["document"])
    assert set(first) == {"site_name", "inverter_name", "points"}
    minutes = [p["minute"] for p in first["points"]]
    assert minutes == sorted(minutes)
    series = analytics.pv_by_inverter(spark, sf0001)
    assert docs.count() == series.select("site_name", "inverter_name").distinct().count()
    assert sum(len(json.loads(r["document"])["points"]) for r in rows) == series.count()
    assert docs.filter(F.col("site_name").isNull()).count() == 0
