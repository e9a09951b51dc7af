"""Live site state: power flow, freshness, today's counters and what follows from them.

Each site-level frame has one row per enabled site, even for a site with no
data: the aggregate side is left-joined to the registry and its NULLs are
turned into the dashboard's defaults. Derived measures are added as columns to
those frames, so a full live card is two small aggregates and one join.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions import rules
from pvfleet.functions.timebounds import DEFAULT_TZ, instant, local_hour_col, restrict, scope_bounds
from pvfleet.operators.energy import enabled_sites
from pvfleet.operators.readings import latest_per_inverter, pv_total

STALE_AFTER_S = 300
FLAT_RATE = Decimal("4.50")

LIVE_COLUMNS = [
    "time",
    "site_name",
    "inverter_name",
    "grid_power",
    "load_power",
    "battery_power",
    "pv1_power",
    "pv2_power",
    "battery_soc",
    "battery_temp",
    "battery_voltage",
    "grid_voltage",
    "grid_frequency",
]


def _round_int(c: Column) -> Column:
    return F.coalesce(F.round(c, 0), F.lit(0)).try_cast("int")


def _round_avg(c: Column, places: int, precision: int) -> Column:
    return F.coalesce(F.round(F.avg(c), places), F.lit(0)).try_cast(f"decimal({precision},{places})")


def live_flow(r: DataFrame, sites: DataFrame, as_of: str | datetime) -> DataFrame:
    """Power flow per enabled site from each inverter's newest row of the last ten minutes.

    Sums of PV, battery, grid and load power are rounded to whole watts; charge,
    temperatures, voltages and frequency are averaged. A site with nothing recent
    gets zeros and a NULL ``last_poll``; a figure too large for its column is NULL.
    """
    rows = restrict(r, scope_bounds("live", as_of)).select(*LIVE_COLUMNS)
    newest = latest_per_inverter(rows)
    flow = newest.groupBy("site_name").agg(
        F.sum(pv_total()).alias("_pv"),
        F.sum("battery_power").alias("_batt"),
        F.sum("grid_power").alias("_grid"),
        F.sum("load_power").alias("_load"),
        _round_avg(F.col("battery_soc"), 1, 5).alias("soc"),
        _round_avg(F.col("battery_temp"), 1, 5).alias("batt_temp"),
        _round_avg(F.col("battery_voltage"), 2, 5).alias("batt_v"),
        _round_avg(F.col("grid_voltage"), 1, 5).alias("grid_v"),
        _round_avg(F.col("grid_frequency"), 2, 5).alias("grid_hz"),
        F.max("time").alias("last_poll"),
    )
    out = enabled_sites(sites).join(flow, "site_name", "left")
    zero1 = F.lit(0).cast("decimal(5,1)")
    zero2 = F.lit(0).cast("decimal(5,2)")
    return out.select(
        "site_name",
        _round_int(F.col("_pv")).alias("solar_w"),
        _round_int(F.col("_batt")).alias("batt_w"),
        _round_int(F.col("_grid")).alias("grid_w"),
        _round_int(F.col("_load")).alias("load_w"),
        F.coalesce("soc", zero1).alias("soc"),
        F.coalesce("batt_temp", zero1).alias("batt_temp"),
        F.coalesce("batt_v", zero2).alias("batt_v"),
        F.coalesce("grid_v", zero1).alias("grid_v"),
        F.coalesce("grid_hz", zero2).alias("grid_hz"),
        "last_poll",
    )


def with_freshness(flow: DataFrame, as_of: str | datetime, stale_after_s: int = STALE_AFTER_S) -> DataFrame:
    """Add ``age_s`` (whole seconds since ``last_poll``, truncated), ``stale`` and ``has_data``."""
    now_us = F.unix_micros(F.lit(instant(as_of)))
    age = F.floor((now_us - F.unix_micros("last_poll")) / F.lit(1_000_000)).cast("bigint")
    return flow.withColumns(
        {
            "age_s": age,
            "stale": F.coalesce(age > stale_after_s, F.lit(False)),
            "has_data": F.col("last_poll").isNotNull(),
        }
    )


def freshness(flow: DataFrame, as_of: str | datetime) -> DataFrame:
    return with_freshness(flow, as_of).select("site_name", "last_poll", "age_s", "stale", "has_data")


def today_counters(r: DataFrame, sites: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Today's load, grid import and PV energy per enabled site.

    From 01:00 local (after the counters restart), rows with a plausible load
    counter (0 < kWh < 200) are kept before each inverter's newest row is taken.
    Load is the largest among inverters that import, else the largest overall.
    """
    rows = (
        restrict(r, scope_bounds("settled", as_of, tz))
        .filter((F.col("daily_load_energy") > 0) & (F.col("daily_load_energy") < 200))
        .select(
            "time",
            "site_name",
            "inverter_name",
            "grid_power",
            "load_power",
            "battery_power",
            "daily_load_energy",
            "daily_grid_import",
            "daily_pv_energy",
        )
    )
    newest = latest_per_inverter(rows)
    counters = newest.groupBy("site_name").agg(
        F.coalesce(
            F.max(F.when(F.col("daily_grid_import") > 0, F.col("daily_load_energy"))),
            F.max("daily_load_energy"),
        ).alias("load_kwh"),
        F.max("daily_grid_import").alias("grid_kwh"),
        F.sum("daily_pv_energy").alias("pv_kwh"),
        F.lit(True).alias("has_data"),
    )
    out = enabled_sites(sites).join(counters, "site_name", "left")
    return out.select("site_name", "load_kwh", "grid_kwh", "pv_kwh", F.coalesce("has_data", F.lit(False)).alias("has_data"))


def with_self_sufficiency(counters: DataFrame, rate: Decimal | float = FLAT_RATE) -> DataFrame:
    """Add self-sufficiency (%) and flat-rate savings from today's counters.

    Without counters the load defaults to 1 kWh and grid to 0, so such a site
    shows 100% and one kWh of savings. Rounding is half to even, on exact decimals.
    """
    load = F.coalesce(F.col("load_kwh"), F.lit(Decimal("1")))
    grid = F.coalesce(F.col("grid_kwh"), F.lit(Decimal("0")))
    pv = F.coalesce(F.col("pv_kwh"), F.lit(Decimal("0")))
    ratio = grid / F.greatest(load, F.lit(Decimal("0.001")))
    pct = F.bround(F.lit(100) * (F.lit(1) - ratio), 0)
    clamped = F.least(F.lit(100), F.greatest(F.lit(0), pct)).cast("int")
    savings = F.greatest(F.lit(Decimal(0)), (load - grid) * F.lit(Decimal(str(rate))))
    return counters.withColumns(
        {
            "self_suff": clamped,
            "daily_load_kwh": F.bround(load, 1).cast("double"),
            "daily_grid_kwh": F.bround(grid, 1).cast("double"),
            "daily_pv_kwh": F.bround(pv, 1).cast("double"),
            "solar_savings_r": F.bround(savings, 2).cast("double"),
        }
    )


def with_daily_savings(ss: DataFrame, tariffs: DataFrame, tariff: str = "block") -> DataFrame:
    """Add tariff savings: cost(load) - cost(grid) on the rounded kWh, floored at 0, 2 places."""
    load = F.col("daily_load_kwh").cast("decimal(12,1)")
    grid = F.col("daily_grid_kwh").cast("decimal(12,1)")
    priced = rules.with_tariff_costs(ss, tariffs, tariff, {"_load_cost": load, "_grid_cost": grid})
    saved = F.greatest(F.lit(Decimal(0)), F.col("_load_cost") - F.col("_grid_cost"))
    return priced.withColumn("daily_savings_r", F.round(saved, 2).cast("double")).drop("_load_cost", "_grid_cost")


def with_power_status(flow: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    hour = local_hour_col(F.lit(instant(as_of)), tz)
    level, label = rules.power_status_cols(hour, F.col("soc"), F.col("solar_w"))
    return flow.withColumns({"status_level": level, "status_label": label})


def with_power_advice(status: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Add the advice sentence that goes with the power status."""
    hour = local_hour_col(F.lit(instant(as_of)), tz)
    return status.withColumn("advice", rules.power_advice(hour, F.col("solar_w"), F.col("status_level")))


def with_flow_state(flow: DataFrame) -> DataFrame:
    """Add grid and battery state plus the direction and intensity of the four flows.

    Battery power is negated for its flow so that charging runs forward.
    """
    flows = {
        "solar": F.col("solar_w"),
        "load": F.col("load_w"),
        "grid": F.col("grid_w"),
        "battery": -F.col("batt_w"),
    }
    cols = {
        "grid_state": rules.grid_state(F.col("grid_w")),
        "battery_state": rules.battery_state(F.col("batt_w")),
    }
    for name, x in flows.items():
        cols[f"{name}_intensity"] = rules.intensity(x)
    for name, x in flows.items():
        cols[f"{name}_direction"] = rules.direction(x)
    cols["solar_active"] = F.col("solar_w") > rules.ACTIVE_THRESHOLD_W
    cols["load_active"] = F.col("load_w") > rules.ACTIVE_THRESHOLD_W
    return flow.withColumns(cols)


FLOW_STATE_COLUMNS = [
    "site_name",
    "grid_state",
    "battery_state",
    "solar_intensity",
    "load_intensity",
    "grid_intensity",
    "battery_intensity",
    "solar_direction",
    "load_direction",
    "grid_direction",
    "battery_direction",
    "solar_active",
    "load_active",
]


def live_site_cards(
    r: DataFrame, sites: DataFrame, tariffs: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ, tariff: str = "block"
) -> DataFrame:
    """One card per enabled site: flow, freshness, counters, savings, status and flow states."""
    flow = with_flow_state(with_power_status(with_freshness(live_flow(r, sites, as_of), as_of), as_of, tz))
    money = with_daily_savings(with_self_sufficiency(today_counters(r, sites, as_of, tz)), tariffs, tariff)
    card = flow.join(money.drop("has_data"), "site_name")
    return card.select(
        "site_name",
        "solar_w",
        "batt_w",
        "grid_w",
        "load_w",
        "soc",
        "last_poll",
        "age_s",
        "stale",
        "has_data",
        "self_suff",
        "daily_load_kwh",
        "daily_grid_kwh",
        "daily_pv_kwh",
        "solar_savings_r",
        "daily_savings_r",
        "status_label",
        "grid_state",
        "battery_state",
    )


def fleet_health(r: DataFrame, sites: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per registered site: reporting state, inverters seen today against configured, partial-poll share.

    ``state`` is fresh up to 300 s since the last reading, stale below 600 s,
    else silent. Aggregation is two-level (per inverter, then per site), so a
    site with many inverters is combined from partial results.
    """
    from pvfleet.functions.timebounds import local_midnight

    l0 = F.lit(local_midnight(as_of, tz))
    rows = r.filter(F.col("time") <= F.lit(instant(as_of))).select("site_name", "inverter_name", "time", "poll_success")
    today = F.col("time") >= l0
    per_inv = rows.groupBy("site_name", "inverter_name").agg(
        F.max("time").alias("_last"),
        F.sum(F.when(today, 1).otherwise(0)).alias("_rows"),
        F.sum(F.when(today & ~F.col("poll_success"), 1).otherwise(0)).alias("_partial"),
    )
    per_site = per_inv.groupBy("site_name").agg(
        F.max("_last").alias("last_poll"),
        F.sum("_rows").alias("rows_today"),
        F.sum(F.when(F.col("_rows") > 0, 1).otherwise(0)).alias("inverters_today"),
        F.sum("_partial").alias("_partial"),
    )
    j = sites.select("site_name", "enabled", "inverters").join(per_site, "site_name", "left")
    now_us = F.unix_micros(F.lit(instant(as_of)))
    age = F.floor((now_us - F.unix_micros("last_poll")) / F.lit(1_000_000)).cast("bigint")
    rows_today = F.coalesce(F.col("rows_today"), F.lit(0)).cast("bigint")
    return j.select(
        "site_name",
        "enabled",
        "last_poll",
        age.alias("age_s"),
        F.when(age <= STALE_AFTER_S, "fresh").when(age < 600, "stale").otherwise("silent").alias("state"),
        rows_today.alias("rows_today"),
        F.coalesce(F.col("inverters_today"), F.lit(0)).cast("bigint").alias("inverters_today"),
        F.when(rows_today > 0, F.col("_partial") / rows_today).cast("double").alias("partial_share"),
        F.coalesce(F.size("inverters"), F.lit(0)).cast("int").alias("configured"),
    )
