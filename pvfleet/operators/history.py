"""Reports over each inverter's whole stored history.

Readings are first reduced within an inverter's local day, so no task holds more
than a day of one inverter; only what is left of each day is then put in line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import DEFAULT_TZ, local_date_col
from pvfleet.operators.readings import pv_total

INVERTER = ["site_name", "inverter_name"]
DAY = [*INVERTER, "local_date"]
#: Two readings further apart than this don't bound a step of energy.
LONGEST_STEP_S = 600


def _readings(r: DataFrame, values: dict[str, Column], merged: list[Column], tz: str) -> DataFrame:
    """``values`` of every row, those of one inverter and time ``merged``, dealt out by inverter and day."""
    rows = r.select(*INVERTER, local_date_col("time", tz).alias("local_date"), "time", *[c.alias(n) for n, c in values.items()])
    return rows.repartition(*DAY).groupBy(*DAY, "time").agg(*merged)


def grid_outages(r: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One row per outage: an unbroken run of an inverter's readings with a grid voltage of 0.

    ``ended`` is the time of the next reading with a voltage, NULL if none
    followed. Readings without a voltage neither start, end nor count in an
    outage, but their battery charge counts while one lasts.
    """
    readings = _readings(
        r,
        {"voltage": F.col("grid_voltage"), "soc": F.col("battery_soc")},
        [(F.max("voltage") == 0).alias("out"), F.min("soc").alias("soc")],
        tz,
    )
    in_day = Window.partitionBy(*DAY).orderBy("time")
    runs = (
        readings.withColumn("turn", (~F.col("out").eqNullSafe(F.lag("out").over(in_day))).cast("int"))
        .withColumn("run", F.sum("turn").over(in_day))
        .groupBy(*DAY, "run")
        .agg(
            F.max("out").alias("out"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.count("*").alias("readings"),
            F.min("soc").alias("soc"),
        )
    )
    # A run with power closes the outage before it, so the number of earlier such runs tells outages apart.
    earlier = Window.partitionBy(*INVERTER).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    outage = [*INVERTER, "outage"]
    whole = Window.partitionBy(*outage)
    out = F.col("out")
    parts = runs.withColumn("outage", F.count(F.when(~out, 1)).over(earlier)).withColumns(
        {"started": F.min(F.when(out, F.col("first"))).over(whole), "last_out": F.max(F.when(out, F.col("last"))).over(whole)}
    )
    lasting = (F.col("first") >= F.col("started")) & (F.col("last") <= F.col("last_out"))
    return (
        parts.where("started is not null")
        .groupBy(*outage, "started", "last_out")
        .agg(
            F.min(F.when(~out, F.col("first"))).alias("ended"),
            F.sum(F.when(out, F.col("readings"))).alias("readings"),
            F.min(F.when(lasting, F.col("soc"))).alias("min_soc"),
        )
        .drop("outage")
    )


def pv_performance(r: DataFrame, weather: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per inverter and local day, PV energy against what its own history predicts for the sunlight.

    Each inverter has one factor from sunlight to power, fitted by least squares
    over all its hours with both; a day far below 1 points at dirt or a fault.
    """
    hour = F.date_trunc("hour", "time").alias("hour")
    power = r.select(*INVERTER, hour, pv_total().cast("double").alias("pv")).groupBy(*INVERTER, "hour").agg(F.avg("pv").alias("pv"))
    sun = weather.select("site_name", hour, F.col("solar_rad").cast("double").alias("rad")).groupBy("site_name", "hour").agg(F.avg("rad").alias("rad"))
    days = (
        power.where("pv is not null")
        .join(sun.where("rad > 0"), ["site_name", "hour"])
        .groupBy(*INVERTER, local_date_col("hour", tz).alias("local_date"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("pv").alias("pv"),
            F.sum("rad").alias("rad"),
            F.sum(F.col("pv") * F.col("rad")).alias("pv_rad"),
            F.sum(F.col("rad") * F.col("rad")).alias("rad_rad"),
        )
    )
    history = Window.partitionBy(*INVERTER)
    factor = F.sum("pv_rad").over(history) / F.sum("rad_rad").over(history)
    return days.select(
        *DAY, "hours", (F.col("pv") / 1000).alias("actual_kwh"), (factor * F.col("rad") / 1000).alias("expected_kwh")
    ).withColumn("performance", F.try_divide("actual_kwh", "expected_kwh"))


def reconcile_counters(r: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per inverter, local day and measure, energy by the counter and energy by the power readings.

    Both are summed over the same steps between neighbouring readings, so gaps
    in polling and counters that restart late count on neither side.
    """
    battery = F.col("battery_power")
    measures = {
        "pv": (pv_total(), F.col("daily_pv_energy")),
        "charge": (F.when(battery < 0, -battery).when(battery >= 0, 0), F.col("daily_battery_charge")),
        "discharge": (F.when(battery > 0, battery).when(battery <= 0, 0), F.col("daily_battery_discharge")),
    }
    values, merged, sums = {}, [], []
    before = Window.partitionBy(*DAY).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    steps = {}
    for name, (power, counter) in measures.items():
        values[f"{name}_power"] = F.when(counter.isNotNull(), power)
        values[f"{name}_counter"] = F.when(power.isNotNull(), counter)
        merged += [F.max(f"{name}_power").alias(f"{name}_power"), F.max(f"{name}_counter").alias(f"{name}_counter")]
        now = F.struct("time", F.col(f"{name}_power").alias("power"), F.col(f"{name}_counter").alias("counter"))
        steps[name] = F.struct(
            now.alias("now"), F.last(F.when(F.col(f"{name}_power").isNotNull(), now), ignorenulls=True).over(before).alias("last")
        )
        now, last = F.col(f"{name}.now"), F.col(f"{name}.last")
        seconds = (F.unix_micros(now["time"]) - F.unix_micros(last["time"])) / 1e6
        step = (seconds <= LONGEST_STEP_S) & (now["counter"] >= last["counter"])
        energy = (now["power"] + last["power"]).cast("double") / 2 * seconds / 3_600_000
        sums.append(
            F.struct(
                F.lit(name).alias("measure"),
                F.count(F.when(step, 1)).alias("steps"),
                F.sum(F.when(step, energy)).alias("power_kwh"),
                F.sum(F.when(step, now["counter"] - last["counter"])).cast("double").alias("counter_kwh"),
            )
        )
    days = _readings(r, values, merged, tz).select(*DAY, *[c.alias(n) for n, c in steps.items()]).groupBy(*DAY).agg(F.array(*sums).alias("sums"))
    return days.select(*DAY, F.inline("sums")).where("steps > 0")
