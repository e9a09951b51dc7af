"""Business rules of the dashboard as native Column expressions.

Tariffs, status advice, flow states and level bands are pure functions of a
row, so they are plain ``when``/``greatest``/``least`` expressions that stay
inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------- tariffs

# Holds every digit of kWh times rate times VAT, so that costs add up exactly.
COST = "decimal(30,8)"


def tariff_blocks(tariffs: DataFrame) -> DataFrame:
    """One row per tariff, with its distinct blocks as an array of (lo, hi, rate, vat)."""
    return tariffs.groupBy("tariff").agg(F.collect_set(F.struct("lo", "hi", "rate", "vat")).alias("blocks"))


def block_cost(kwh: Column, blocks: Column) -> Column:
    """Cost of ``kwh`` under marginal blocks: sum of rate * max(0, min(kwh, hi) - lo), times VAT.

    An open block has a NULL ``hi``. ``kwh <= 0`` costs 0 and a NULL ``kwh`` costs NULL.
    """

    def add(total, block):
        part = F.greatest(F.lit(Decimal(0)), F.least(kwh, block["hi"]) - block["lo"])
        return (total + part * block["rate"] * block["vat"]).cast(COST)

    zero = F.lit(Decimal(0)).cast(COST)
    return F.when(kwh.isNull(), F.lit(None)).when(kwh <= 0, zero).otherwise(F.aggregate(blocks, zero, add))


def with_tariff_costs(df: DataFrame, tariffs: DataFrame, tariff: str, kwh: dict[str, Column]) -> DataFrame:
    """Add the cost of each kWh column under one tariff, whose blocks are looked up when the query runs."""
    own = tariffs.where(F.col("tariff") == tariff)
    if own.isEmpty():
        raise ValueError(f"unknown tariff {tariff!r}")
    looked_up = df.withColumn("_blocks", tariff_blocks(own).select("blocks").scalar())
    return looked_up.withColumns({name: block_cost(c, F.col("_blocks")) for name, c in kwh.items()}).drop("_blocks")


# ---------------------------------------------------------------- status

# Advice labels by period and level (local hour, battery charge, solar power).
NIGHT_LABELS = ("GOOD OVERNIGHT RESERVE", "MODERATE RESERVE", "LOW RESERVE")
MORNING_LABELS = ("GOOD", "MODERATE", "CONSERVE POWER")
DAY_LABELS = ("PLENTY OF POWER", "MODERATE", "CONSERVE POWER")


# What to do about it, likewise.
NIGHT_ADVICE = ("Sufficient charge for the night ✓", "Limit heavy appliances tonight", "Avoid high loads — battery running low")
MORNING_ADVICE = ("Solar charging — safe to use appliances", "Wait for solar to ramp up", "Avoid heavy appliances")
DAY_ADVICE = ("Safe to run heavy appliances ✓", "Light usage recommended", "Avoid heavy appliances")


def _periods(hour: Column | int, solar_w: Column) -> tuple[Column, Column]:
    """Whether it is night, and whether it is a morning with little sun yet."""
    h = F.lit(hour) if isinstance(hour, int) else hour
    return (h >= 18) | (h <= 5), (h >= 6) & (h <= 9) & (solar_w < 500)


def _worded(periods: tuple[Column, Column], level: Column, night: tuple, morning: tuple, day: tuple) -> Column:
    def pick(texts):
        return F.when(level == "good", texts[0]).when(level == "moderate", texts[1]).otherwise(texts[2])

    return F.when(periods[0], pick(night)).when(periods[1], pick(morning)).otherwise(pick(day))


def power_advice(hour: Column | int, solar_w: Column, level: Column) -> Column:
    """The sentence that goes with a status level at that hour."""
    return _worded(_periods(hour, solar_w), level, NIGHT_ADVICE, MORNING_ADVICE, DAY_ADVICE)


def power_status_cols(hour: Column | int, soc: Column, solar_w: Column) -> tuple[Column, Column]:
    """(status_level, status_label): the first matching period, then the first matching level."""
    night, morning = _periods(hour, solar_w)
    level = (
        F.when(night, F.when(soc > 70, "good").when(soc > 40, "moderate").otherwise("low"))
        .when(morning, F.when(soc > 60, "good").when(soc > 30, "moderate").otherwise("low"))
        .otherwise(
            F.when((soc > 80) | (solar_w > 3000), "good")
            .when((soc > 40) | (solar_w > 1000), "moderate")
            .otherwise("low")
        )
    )
    return level, _worded((night, morning), level, NIGHT_LABELS, MORNING_LABELS, DAY_LABELS)


# ---------------------------------------------------------------- flow states

STATE_THRESHOLD_W = 15
ACTIVE_THRESHOLD_W = 50


def grid_state(grid_w: Column) -> Column:
    return F.when(grid_w > STATE_THRESHOLD_W, "Importing").when(grid_w < -STATE_THRESHOLD_W, "Exporting").otherwise("Idle")


def battery_state(batt_w: Column) -> Column:
    return F.when(batt_w > STATE_THRESHOLD_W, "Discharging").when(batt_w < -STATE_THRESHOLD_W, "Charging").otherwise("Idle")


def intensity(x: Column) -> Column:
    """Animation speed of a flow: idle below 15 W, slow below 600, med below 2500, else fast."""
    a = F.abs(x)
    return F.when(a < 15, "idle").when(a < 600, "slow").when(a < 2500, "med").otherwise("fast")


def direction(x: Column) -> Column:
    return F.when(F.abs(x) < 15, "idle").when(x > 0, "fwd").otherwise("rev")


# ---------------------------------------------------------------- bands


def soc_band(soc: Column) -> Column:
    return F.when(soc > 60, "good").when(soc > 25, "moderate").otherwise("low")


def self_suff_band(pct: Column) -> Column:
    return F.when(pct > 80, "good").when(pct > 50, "moderate").otherwise("low")


def cloud_band(cover: Column) -> Column:
    c = F.coalesce(cover, F.lit(0))
    return F.when(c < 30, "clear").when(c < 70, "partial").otherwise("overcast")


def batt_temp_valid(temp: Column) -> Column:
    return temp > 5
