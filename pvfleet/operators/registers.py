"""Decoding register polls and conforming readings to the stored schema.

A poll is a map from register address to an unsigned 16-bit word. The register
map (a small lookup table) says which column each address feeds, its scale,
whether it is signed, and whether it is a temperature. Decoding is one
projection of literal expressions built from that table; no Python runs on
the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import DEFAULT_TZ, local_date_col
from pvfleet.schemas import DECODED_COLUMNS, MEASURE_TYPES, READING_COLUMNS, READINGS

IDENTITY = ["time", "site_name", "source_type", "inverter_name", "inverter_sn"]


def register_entries(register_map: DataFrame) -> list[dict]:
    """The register that feeds each measure of a reading: one at most, so their number is bounded by the schema."""
    entry = F.struct("address", "column_name", "scale", "signed", "kind")
    known = register_map.where(F.col("column_name").isin(*MEASURE_TYPES))
    rows = known.groupBy("column_name").agg(F.min(entry).alias("entry")).select("entry.*").collect()
    return [r.asDict() for r in rows]


def decode_word(word: Column, scale: Decimal, signed: bool, kind: str, column: str) -> Column:
    """One register word to its measure, before the cast to the stored type.

    Signed words above 32767 wrap to negative. Temperature words carry a
    +1000 offset when above 1000, and 901..1000 read as 0. Then the scale is
    applied. A battery temperature of exactly 0 is the device's "no sensor"
    value and becomes NULL.
    """
    w = word
    if signed:
        w = F.when(w > 32767, w - 65536).otherwise(w)
    if kind == "temperature":
        w = F.when(w > 1000, w - 1000).when(w > 900, F.lit(0)).otherwise(w)
    value = w.cast("decimal(10,0)") * F.lit(scale)
    if column == "battery_temp":
        value = F.when(w == 0, F.lit(None)).otherwise(value)
    return value


def decode_wide(polls: DataFrame, register_map: DataFrame) -> tuple[DataFrame, list[str]]:
    """Decode every mapped register into ``_wide_<column>`` (unbounded decimals) plus ``poll_success``."""
    entries = register_entries(register_map)
    regs = F.col("registers")
    wide = {
        f"_wide_{e['column_name']}": decode_word(
            F.try_element_at(regs, F.lit(e["address"])), e["scale"], bool(e["signed"]), e["kind"], e["column_name"]
        )
        for e in entries
    }
    addresses = F.array(*[F.lit(e["address"]) for e in entries])
    complete = F.coalesce(F.forall(addresses, lambda a: F.map_contains_key(regs, a)), F.lit(False))
    out = polls.withColumns({**wide, "poll_success": complete})
    return out, [e["column_name"] for e in entries]


def decode_registers(polls: DataFrame, register_map: DataFrame) -> DataFrame:
    """One row per poll: identity as landed, the mapped measures in stored types, and the success flag.

    A value that does not fit its stored type is NULL here; ingest refuses such rows.
    """
    wide, mapped = decode_wide(polls, register_map)
    cols = []
    for c in DECODED_COLUMNS:
        if c in MEASURE_TYPES:
            src = F.col(f"_wide_{c}") if c in mapped else F.lit(None)
            cols.append(src.try_cast(MEASURE_TYPES[c]).alias(c))
        else:
            cols.append(F.col(c))
    return wide.select(*cols)


def conform(df: DataFrame, wide_prefix: str | None = None) -> DataFrame:
    """Readings in the stored 35-column schema plus ``reason``: NULL for an accepted row.

    A row is refused alone when an identity column is NULL or a measure does
    not fit its stored decimal type (the first reason found is given).

    Jobs write this frame once, partitioned by whether the row was refused, and
    read the two parts back. Filtering it directly would make the optimizer
    push the check below the projection and evaluate every payload expression
    twice.
    """
    sources = {}
    for f in READINGS.fields:
        name = f"{wide_prefix}{f.name}" if wide_prefix and f"{wide_prefix}{f.name}" in df.columns else f.name
        sources[f.name] = F.col(name) if name in df.columns else F.lit(None)
    measured = [n for n in MEASURE_TYPES if n in df.columns or (wide_prefix and f"{wide_prefix}{n}" in df.columns)]
    staged = df.select(
        *[sources[f.name].try_cast(f.dataType).alias(f.name) for f in READINGS.fields],
        *[sources[n].alias(f"_src_{n}") for n in measured],
    )
    reason = None
    for c in IDENTITY + ["poll_success"]:
        cond = F.col(c).isNull()
        reason = F.when(cond, F.lit(f"missing {c}")) if reason is None else reason.when(cond, F.lit(f"missing {c}"))
    for n in measured:
        reason = reason.when(F.col(f"_src_{n}").isNotNull() & F.col(n).isNull(), F.lit(f"{n} out of range"))
    return staged.select(*READING_COLUMNS, reason.alias("reason"))


def accepted(checked: DataFrame) -> DataFrame:
    """The accepted rows of a conformed frame (for small frames and tests; jobs use the written split)."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def with_local_date(df: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return df.withColumn("local_date", local_date_col("time", tz))
