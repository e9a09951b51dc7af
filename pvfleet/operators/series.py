"""Per-minute chart series, all derived from one per-inverter minute rollup.

The rollup keeps sums and counts beside the means, so row-weighted series
(battery charge, grid voltage) stay exact after inverters are combined. Means
are computed on decimals and cast to double only on output. Combined series
add only the inverters seen in a minute; gaps are not filled.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import DEFAULT_TZ, local_midnight, minute_col, restrict, scope_bounds
from pvfleet.operators.energy import enabled_sites
from pvfleet.operators.readings import pv_total

ROLLUP_DOUBLE = ["pv_w", "load_w", "batt_w", "grid_w", "grid_pos_w", "soc_sum", "grid_v_sum"]


def rollup(r: DataFrame, as_of: str | datetime, tz: str = DEFAULT_TZ, scope: str = "today") -> DataFrame:
    """Per (site, inverter, minute) of the scope: row count and exact decimal means and sums."""
    rows = restrict(r, scope_bounds(scope, as_of, tz))
    grid = F.col("grid_power")
    return (
        rows.select(
            "site_name",
            "inverter_name",
            minute_col("time").alias("minute"),
            pv_total().alias("_pv"),
            "load_power",
            "battery_power",
            "grid_power",
            F.when(grid > 0, grid).otherwise(F.lit(0)).alias("_grid_pos"),
            "battery_soc",
            "grid_voltage",
            "inverter_temp",
            "dc_temp",
            "battery_temp",
        )
        .groupBy("site_name", "inverter_name", "minute")
        .agg(
            F.count("*").alias("rows"),
            F.avg("_pv").alias("pv_w"),
            F.avg("load_power").alias("load_w"),
            F.avg("battery_power").alias("batt_w"),
            F.avg("grid_power").alias("grid_w"),
            F.avg("_grid_pos").alias("grid_pos_w"),
            F.sum("battery_soc").alias("soc_sum"),
            F.count("battery_soc").alias("soc_n"),
            F.sum("grid_voltage").alias("grid_v_sum"),
            F.count("grid_voltage").alias("grid_v_n"),
            F.avg(F.when(F.col("inverter_temp") < 100, F.col("inverter_temp"))).alias("inv_temp"),
            F.avg(F.when(F.col("dc_temp") < 100, F.col("dc_temp"))).alias("dc_temp"),
            F.avg(F.when(F.col("battery_temp") > 0, F.col("battery_temp"))).alias("batt_temp"),
        )
    )


def minute_rollup(r: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """The shared rollup as published: counts, means and sums as doubles."""
    ru = rollup(r, as_of, tz)
    return ru.select(
        "site_name",
        "inverter_name",
        "minute",
        "rows",
        *[F.col(c).cast("double").alias(c) for c in ["pv_w", "load_w", "batt_w", "grid_w", "grid_pos_w"]],
        F.col("soc_sum").cast("double").alias("soc_sum"),
        "soc_n",
        F.col("grid_v_sum").cast("double").alias("grid_v_sum"),
        "grid_v_n",
    )


def per_inverter(ru: DataFrame, measure: str, alias: str) -> DataFrame:
    return ru.select("site_name", "minute", "inverter_name", F.col(measure).cast("double").alias(alias))


def combined(ru: DataFrame, measure: str, alias: str) -> DataFrame:
    """Sum over the inverters seen in each minute of their mean ``measure``."""
    return ru.groupBy("site_name", "minute").agg(F.sum(measure).cast("double").alias(alias))


def row_weighted(ru: DataFrame, total: str, count: str, alias: str) -> DataFrame:
    """Mean over all rows of the minute (not a mean of means); minutes with no value are absent."""
    return (
        ru.filter(F.col(count) > 0)
        .groupBy("site_name", "minute")
        .agg((F.sum(total) / F.sum(count)).cast("double").alias(alias))
    )


def pv_by_inverter(r, as_of, tz=DEFAULT_TZ):
    return per_inverter(rollup(r, as_of, tz), "pv_w", "pv_w")


def pv_combined(r, as_of, tz=DEFAULT_TZ):
    return combined(rollup(r, as_of, tz), "pv_w", "combined_w")


def load_by_inverter(r, as_of, tz=DEFAULT_TZ):
    return per_inverter(rollup(r, as_of, tz), "load_w", "load_w")


def load_combined(r, as_of, tz=DEFAULT_TZ):
    return combined(rollup(r, as_of, tz), "load_w", "combined_w")


def battery_power_series(r, as_of, tz=DEFAULT_TZ):
    """Battery power per minute; ``charge_w`` is its negation so charging plots positive."""
    s = combined(rollup(r, as_of, tz), "batt_w", "batt_w")
    return s.withColumn("charge_w", -F.col("batt_w"))


def battery_soc_series(r, as_of, tz=DEFAULT_TZ):
    return row_weighted(rollup(r, as_of, tz), "soc_sum", "soc_n", "soc")


def grid_power_series(r, as_of, tz=DEFAULT_TZ):
    return combined(rollup(r, as_of, tz), "grid_w", "grid_w")


def grid_voltage_series(r, as_of, tz=DEFAULT_TZ):
    return row_weighted(rollup(r, as_of, tz), "grid_v_sum", "grid_v_n", "grid_v")


def temperature_series(r, as_of, tz=DEFAULT_TZ):
    """Per inverter and minute: inverter and DC temperatures below 100, battery above 0."""
    return temperatures(rollup(r, as_of, tz))


def temperatures(ru: DataFrame) -> DataFrame:
    """:func:`temperature_series` of a rollup."""
    return ru.select(
        "site_name",
        "minute",
        "inverter_name",
        F.col("inv_temp").cast("double").alias("inv_temp"),
        F.col("dc_temp").cast("double").alias("dc_temp"),
        F.col("batt_temp").cast("double").alias("batt_temp"),
    )


def today_peaks(r: DataFrame, sites: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per enabled site, the highest one-minute PV, load and grid-import totals since 01:00.

    01:00 local falls on a minute boundary, so the settled scope is the rollup's
    minutes from that instant on. The three peaks may come from different minutes.
    """
    return peaks(rollup(r, as_of, tz), sites, as_of, tz)


def peaks(ru: DataFrame, sites: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """:func:`today_peaks` of a rollup."""
    start = local_midnight(as_of, tz) + timedelta(hours=1)
    per_minute = ru.filter(F.col("minute") >= F.lit(start)).groupBy("site_name", "minute").agg(
        F.sum("pv_w").alias("_pv"), F.sum("load_w").alias("_load"), F.sum("grid_pos_w").alias("_grid")
    )
    highest = per_minute.groupBy("site_name").agg(
        F.max("_pv").alias("_pv"), F.max("_load").alias("_load"), F.max("_grid").alias("_grid")
    )
    out = enabled_sites(sites).join(highest, "site_name", "left")
    return out.select(
        "site_name",
        *[F.coalesce(F.col(f"_{m}").cast("double"), F.lit(0.0)).alias(f"peak_{m}") for m in ("pv", "load", "grid")],
    )


def series_extent(*series: DataFrame) -> DataFrame:
    """First and last minute per site over several minute series; a site with none has no row."""
    stacked = None
    for s in series:
        part = s.select("site_name", "minute")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("site_name").agg(F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"))


def todays_series_extent(r: DataFrame, as_of, tz: str = DEFAULT_TZ) -> DataFrame:
    """Extent of today's power, charge and voltage series.

    The PV series has a row for every (site, minute) of the rollup, and every
    other series is a subset of those minutes, so the extent of all six is the
    extent of the rollup itself: one aggregate instead of a six-way union.
    """
    ru = rollup(r, as_of, tz)
    return ru.groupBy("site_name").agg(F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"))
