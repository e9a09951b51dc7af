"""Daily and monthly energy from the inverters' running day counters.

``daily_*`` columns are running totals that restart each local day, so a day's
energy is the counter's last (or largest) value, never a sum over time. Power,
PV and battery energy add across inverters; load and grid import are metered
once per site and take the maximum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.functions import rules
from pvfleet.functions.timebounds import DEFAULT_TZ, local_date_col, local_day, restrict, scope_bounds
from pvfleet.operators.readings import end_of_day

COUNTERS = [
    "daily_pv_energy",
    "daily_load_energy",
    "daily_grid_import",
    "daily_battery_charge",
    "daily_battery_discharge",
]


def enabled_sites(sites: DataFrame) -> DataFrame:
    return sites.filter(F.col("enabled")).select("site_name")


def day_end_counters(r: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ, days: int = 14) -> DataFrame:
    """Per inverter and local day of the rolling window: the counters of its last row of the day.

    Rows without a PV counter are dropped before the last row is picked, so a
    day's figures all come from one reading. Output: site_name, inverter_name,
    local_date and the five day counters.
    """
    rows = restrict(r, scope_bounds("fortnight", as_of, tz, days)).filter(
        F.col("daily_pv_energy").isNotNull()
    )
    rows = rows.select("time", "site_name", "inverter_name", *COUNTERS, "grid_power", "load_power", "battery_power")
    return end_of_day(rows, None, tz).select("site_name", "inverter_name", "local_date", *COUNTERS)


def daily_energy_by_inverter(r: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ, days: int = 14) -> DataFrame:
    """Per site, inverter and local day: the day-end counters the site totals are built from."""
    return day_end_counters(r, as_of, tz, days).select(
        "site_name",
        "inverter_name",
        F.date_format("local_date", "yyyy-MM-dd").alias("day"),
        F.col("daily_pv_energy").alias("pv"),
        F.col("daily_load_energy").alias("load"),
        F.col("daily_grid_import").alias("grid"),
        F.col("daily_battery_charge").alias("chg"),
        F.col("daily_battery_discharge").alias("dis"),
    )


def daily_energy(r: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ, days: int = 14) -> DataFrame:
    """Per site and local day of the rolling window: PV, load, grid, charge and discharge.

    PV and battery energy add across the inverters' day-end counters; load and
    grid import are metered once per site and take the largest.
    """
    last = day_end_counters(r, as_of, tz, days)
    return (
        last.groupBy("site_name", "local_date")
        .agg(
            F.sum("daily_pv_energy").alias("pv"),
            F.max("daily_load_energy").alias("load"),
            F.max("daily_grid_import").alias("grid"),
            F.sum("daily_battery_charge").alias("chg"),
            F.sum("daily_battery_discharge").alias("dis"),
        )
        .select(
            "site_name",
            F.date_format("local_date", "yyyy-MM-dd").alias("day"),
            "pv",
            "load",
            "grid",
            "chg",
            "dis",
        )
    )


def recent_days(daily: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ, n: int = 7) -> DataFrame:
    """The last ``n`` days per site of :func:`daily_energy`, with today flagged ``in_progress``.

    The daily table has at most one row per site and date, so the per-site
    window holds a handful of rows.
    """
    today = local_day(as_of, tz).isoformat()
    w = Window.partitionBy("site_name").orderBy(F.col("day").desc())
    return (
        daily.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= n)
        .drop("_rank")
        .withColumn("in_progress", F.col("day") == F.lit(today))
    )


def price_under_every_tariff(df: DataFrame, keys: list[str], tariffs: DataFrame, floor: bool = False) -> DataFrame:
    """Cost of each row's ``kwh`` under every tariff: one output row per (keys..., tariff).

    The tariffs are one array, looked up when the query runs, so pricing is a
    narrow projection. With ``floor`` a negative cost becomes 0.
    """
    every = rules.tariff_blocks(tariffs).agg(F.collect_list(F.struct("tariff", "blocks"))).scalar()
    cost = rules.block_cost(F.col("kwh"), F.col("_tariff.blocks"))
    if floor:
        cost = F.greatest(F.lit(0).cast("decimal(1,0)"), cost)
    priced = df.select(*keys, "kwh", F.explode(every).alias("_tariff"))
    return priced.select(*keys, "_tariff.tariff", "kwh", cost.cast("double").alias("cost"))


def tariff_cost(daily: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Cost of each daily load under every tariff: one output row per (site, day, tariff)."""
    return price_under_every_tariff(daily.select("site_name", "day", F.col("load").alias("kwh")), ["site_name", "day"], tariffs)


def tariff_month_bill(r: DataFrame, sites: DataFrame, tariffs: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per enabled site and tariff: this local month's grid-import bill, floored at 0.

    The kWh is the monthly grid figure rounded to one place, as the monthly
    statement prices it; every tariff of the table is applied to it.
    """
    month = local_day(as_of, tz).strftime("%Y-%m")
    grid = month_grid(r, sites, as_of, tz).select(
        "site_name", F.lit(month).alias("month"), F.col("month_grid_kwh").cast("decimal(12,1)").alias("kwh")
    )
    bills = price_under_every_tariff(grid, ["site_name", "month"], tariffs, floor=True)
    return bills.select("site_name", "month", "tariff", F.col("kwh").cast("double").alias("grid_kwh"), F.col("cost").alias("bill_r"))


def month_pv(r: DataFrame, sites: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per enabled site, this local month's PV: the sum of each inverter's end-of-day counters."""
    rows = restrict(r, scope_bounds("month", as_of, tz)).filter(F.col("daily_pv_energy") > 0)
    rows = rows.select("time", "site_name", "inverter_name", "daily_pv_energy", "grid_power", "load_power", "battery_power")
    last = end_of_day(rows, None, tz)
    total = last.groupBy("site_name").agg(F.sum("daily_pv_energy").alias("_pv"))
    return enabled_sites(sites).join(total, "site_name", "left").select(
        "site_name", F.coalesce(F.bround("_pv", 1), F.lit(0)).cast("double").alias("month_pv_kwh")
    )


def month_grid(r: DataFrame, sites: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per enabled site, this month's import: the sum over local days of the day's largest counter.

    There is no 01:00 guard, so a counter that restarts late can carry the
    previous day's total into a new date.
    """
    rows = restrict(r, scope_bounds("month", as_of, tz)).filter(
        F.col("daily_grid_import").between(0.01, 9000)
    )
    per_day = (
        rows.select("site_name", local_date_col("time", tz).alias("local_date"), "daily_grid_import")
        .groupBy("site_name", "local_date")
        .agg(F.max("daily_grid_import").alias("_day"))
    )
    total = per_day.groupBy("site_name").agg(F.sum("_day").alias("_grid"))
    return enabled_sites(sites).join(total, "site_name", "left").select(
        "site_name", F.coalesce(F.bround("_grid", 1), F.lit(0)).cast("double").alias("month_grid_kwh")
    )


def month_value(monthly: DataFrame, tariffs: DataFrame, tariff: str = "block") -> DataFrame:
    """PV value and grid cost of the rounded monthly figures under one tariff, floored at 0."""
    pv = F.col("month_pv_kwh").cast("decimal(12,1)")
    grid = F.col("month_grid_kwh").cast("decimal(12,1)")
    priced = rules.with_tariff_costs(monthly, tariffs, tariff, {"pv_value_r": pv, "grid_cost_r": grid})
    zero = F.lit(0).cast("decimal(1,0)")
    return priced.withColumns({c: F.greatest(zero, c).cast("double") for c in ("pv_value_r", "grid_cost_r")})


def monthly_statement(r: DataFrame, sites: DataFrame, tariffs: DataFrame, as_of, tz: str = DEFAULT_TZ, tariff: str = "block") -> DataFrame:
    """Per enabled site: month PV and grid kWh with the tariff value of each."""
    monthly = month_pv(r, sites, as_of, tz).join(month_grid(r, sites, as_of, tz), "site_name")
    return month_value(monthly, tariffs, tariff).select(
        "site_name", "month_pv_kwh", "month_grid_kwh", "pv_value_r", "grid_cost_r"
    )
