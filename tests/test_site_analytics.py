"""The hand-worked site example: one site at 12:00 local with four readings today."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pvfleet.operators import energy, live, series
from pvfleet.schemas import SITES, TARIFF_BLOCKS
from tests.rows import readings_df, utc

AS_OF = "2024-02-10 10:00:00"  # 12:00 local


@pytest.fixture(scope="module")
def r(spark):
    return readings_df(
        spark,
        [
            dict(time=utc("2024-02-09 22:10:00"), inverter_name="inv1", pv1_power=0, pv2_power=0, grid_power=5000,
                 daily_pv_energy=20, daily_load_energy=30, daily_grid_import=9),
            dict(time=utc("2024-02-10 09:58:10"), inverter_name="inv1", pv1_power=1000, pv2_power=500, grid_power=200,
                 daily_pv_energy=6, daily_load_energy=7.9, daily_grid_import=3),
            dict(time=utc("2024-02-10 09:58:50"), inverter_name="inv1", pv1_power=1200, pv2_power=None, grid_power=-100,
                 daily_pv_energy=6.1, daily_load_energy=8, daily_grid_import=3),
            dict(time=utc("2024-02-10 09:58:30"), inverter_name="inv2", pv1_power=None, pv2_power=700, grid_power=50,
                 daily_pv_energy=4, daily_load_energy=11, daily_grid_import=0),
        ],
    )


@pytest.fixture(scope="module")
def sites(spark):
    t = utc("2024-01-01 00:00:00")
    rows = [
        (1, "site_a", "Site A", "deye", True, None, None, None, None, None, t, t),
        (2, "site_empty", "Empty", "deye", True, None, None, None, None, None, t, t),
        (3, "site_off", "Off", "deye", False, None, None, None, None, None, t, t),
    ]
    return spark.createDataFrame(rows, SITES)


@pytest.fixture(scope="module")
def tariffs(spark):
    from decimal import Decimal as D

    rows = [
        ("flat", D("0"), None, D("4.5"), D("1.00")),
        ("block", D("0"), D("100"), D("2.9790"), D("1.15")),
        ("block", D("100"), D("400"), D("3.4864"), D("1.15")),
        ("block", D("400"), D("650"), D("3.7983"), D("1.15")),
        ("block", D("650"), None, D("4.0948"), D("1.15")),
    ]
    return spark.createDataFrame(rows, TARIFF_BLOCKS)


def by_site(df):
    return {row["site_name"]: row for row in df.collect()}


def test_live_flow_and_freshness(r, sites):
    flow = by_site(live.with_freshness(live.live_flow(r, sites, AS_OF), AS_OF))
    a = flow["site_a"]
    assert (a["solar_w"], a["grid_w"], a["age_s"], a["stale"], a["has_data"]) == (1200, -50, 70, False, True)
    e = flow["site_empty"]
    assert (e["solar_w"], e["batt_w"], e["grid_w"], e["load_w"], e["age_s"], e["stale"], e["has_data"]) == (0, 0, 0, 0, None, False, False)
    assert "site_off" not in flow


def test_counters_self_sufficiency_and_defaults(r, sites):
    ss = by_site(live.with_self_sufficiency(live.today_counters(r, sites, AS_OF)))
    a = ss["site_a"]
    assert (float(a["load_kwh"]), float(a["grid_kwh"]), float(a["pv_kwh"])) == (8.0, 3.0, 10.1)
    assert (a["self_suff"], a["solar_savings_r"]) == (62, 22.5)
    e = ss["site_empty"]
    assert (e["daily_load_kwh"], e["self_suff"], e["solar_savings_r"], e["has_data"]) == (1.0, 100, 4.5, False)


def test_month_pv_and_grid(r, sites):
    pv = by_site(energy.month_pv(r, sites, AS_OF))
    grid = by_site(energy.month_grid(r, sites, AS_OF))
    assert pv["site_a"]["month_pv_kwh"] == 10.1
    assert grid["site_a"]["month_grid_kwh"] == 9.0
    assert pv["site_empty"]["month_pv_kwh"] == 0.0 and grid["site_empty"]["month_grid_kwh"] == 0.0


def test_pv_combined_minutes(r):
    got = {row["minute"]: row["combined_w"] for row in series.pv_combined(r, AS_OF).collect()}
    assert got[datetime(2024, 2, 9, 22, 10)] == 0.0
    assert got[datetime(2024, 2, 10, 9, 58)] == 1350.0


def test_daily_energy(r):
    rows = energy.daily_energy(r, AS_OF).filter(F.col("day") == "2024-02-10").collect()
    assert len(rows) == 1
    assert (float(rows[0]["pv"]), float(rows[0]["load"]), float(rows[0]["grid"])) == (10.1, 11.0, 3.0)


def test_today_peaks(r, sites):
    p = by_site(series.today_peaks(r, sites, AS_OF))
    assert (p["site_a"]["peak_pv"], p["site_a"]["peak_grid"]) == (1350.0, 150.0)
    assert (p["site_empty"]["peak_pv"], p["site_empty"]["peak_load"], p["site_empty"]["peak_grid"]) == (0.0, 0.0, 0.0)


def test_live_site_card_of_a_silent_site(r, sites, tariffs):
    cards = by_site(live.live_site_cards(r, sites, tariffs, AS_OF))
    e = cards["site_empty"]
    assert (e["solar_w"], e["age_s"], e["stale"], e["has_data"], e["daily_load_kwh"], e["self_suff"], e["solar_savings_r"]) == (
        0, None, False, False, 1.0, 100, 4.5,
    )
    assert set(cards) == {"site_a", "site_empty"}


def test_block_tariff_examples(spark, tariffs):
    from decimal import Decimal

    from pvfleet.functions import rules

    df = spark.createDataFrame([(Decimal(k),) for k in (0, 100, 400, 650, 700)], "kwh decimal(12,1)")
    got = [float(x[0]) for x in rules.with_tariff_costs(df, tariffs, "block", {"cost": F.col("kwh")}).select("cost").collect()]
    assert got == pytest.approx([0, 342.585, 1545.393, 2637.40425, 2872.85525], abs=1e-9)
    flat = [float(x[0]) for x in rules.with_tariff_costs(df, tariffs, "flat", {"cost": F.col("kwh")}).select("cost").collect()]
    assert flat == pytest.approx([0, 450, 1800, 2925, 3150])


def test_live_scope_excludes_a_row_exactly_ten_minutes_old(spark, sites):
    r = readings_df(spark, [dict(time=utc("2024-02-10 09:50:00"), pv1_power=100), dict(time=utc("2024-02-10 09:50:00.000001"), inverter_name="inv2", pv1_power=7)])
    flow = by_site(live.live_flow(r, sites, AS_OF))
    assert flow["site_a"]["solar_w"] == 7


def test_staleness_boundary(spark, sites):
    for offset, stale in (("09:54:59.1", False), ("09:54:59", True)):
        r = readings_df(spark, [dict(time=utc(f"2024-02-10 {offset}"), pv1_power=1)])
        f = by_site(live.with_freshness(live.live_flow(r, sites, AS_OF), AS_OF))
        assert f["site_a"]["stale"] is stale
