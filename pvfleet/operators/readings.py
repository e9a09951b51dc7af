"""Operators over the typed readings table.

The newest-row operators are aggregations, not windows: ``max(struct(order
keys..., every column))`` is computed partially on each map task before the
shuffle, so a site that holds a large share of the rows never lands in one
task as a whole. The struct's field order is the tie-break order, and struct
comparison puts NULL fields lowest, which is exactly the rule the dashboard
needs (greater grid power, then load, then battery power, NULLs lowest). Any
rows still tied are broken by the remaining columns, so results repeat.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import DEFAULT_TZ, local_date_col, restrict, scope_bounds
from pvfleet.schemas import READING_COLUMNS

# Order of precedence when two readings of one inverter share a time.
TIE_BREAK = ("grid_power", "load_power", "battery_power")


def time_scope(r: DataFrame, scope: str, as_of: str | datetime, tz: str = DEFAULT_TZ, days: int = 14) -> DataFrame:
    """Rows of one dashboard scope ending at ``as_of`` (see :func:`scope_bounds`)."""
    return restrict(r, scope_bounds(scope, as_of, tz, days))


def like_to_regex(pattern: str) -> str:
    """A SQL LIKE pattern (``%`` any run, ``_`` one character, no escape) as an anchored,
    case-insensitive Java regex."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return "(?isu)^" + "".join(parts) + r"\z"


def site_match(pattern: str | None, col: str = "site_name") -> Column:
    """Case-insensitive whole-name match with ``%`` and ``_`` wildcards; no pattern matches all."""
    if pattern is None:
        return F.lit(True)
    return F.col(col).rlike(like_to_regex(pattern))


def site_filter(r: DataFrame, pattern: str | None = "%") -> DataFrame:
    """Rows of the sites whose name matches ``pattern``; sites are never merged."""
    if pattern is None:
        return r
    return r.filter(site_match(pattern))


def _newest(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    order = ["time", *TIE_BREAK]
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_newest"))
    return picked.select(*[F.col(f"_newest.{c}").alias(c) for c in columns])


def latest_per_inverter(r: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """The newest whole row of each (site_name, inverter_name) at or before ``as_of``."""
    if as_of is not None:
        r = restrict(r, scope_bounds("all", as_of))
    cols = [c for c in r.columns]
    return _newest(r, ["site_name", "inverter_name"], cols)


def end_of_day(r: DataFrame, as_of: str | datetime | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """The newest whole row of each inverter per local date, plus ``local_date``."""
    if as_of is not None:
        r = restrict(r, scope_bounds("all", as_of))
    # Always the date in ``tz``: a partition folder's date may come from another zone.
    r = r.withColumn("local_date", local_date_col("time", tz))
    cols = [c for c in r.columns]
    return _newest(r, ["site_name", "inverter_name", "local_date"], cols)


def dedupe_readings(r: DataFrame) -> DataFrame:
    """Distinct rows (NULL equals NULL); same-time rows that differ elsewhere are kept."""
    return r.select(*READING_COLUMNS).distinct()


def duplicate_report(r: DataFrame) -> DataFrame:
    """Per site: rows, removed exact repeats, and same-time twin groups.

    A twin group is a (time, inverter_name) key with two or more distinct rows.
    """
    counted = r.select(*READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count("*").alias("copies"))
    return duplicate_report_from_counts(counted)


def duplicate_report_from_counts(counted: DataFrame) -> DataFrame:
    """The duplicate report from distinct rows with their number of ``copies``."""
    per_key = counted.groupBy("site_name", "inverter_name", "time").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("repeats"), F.count("*").alias("variants")
    )
    return per_key.groupBy("site_name").agg(
        F.sum("rows").alias("rows"),
        F.sum("repeats").alias("removed_repeats"),
        F.sum(F.when(F.col("variants") > 1, 1).otherwise(0)).alias("twin_groups"),
    )


def import_audit(r: DataFrame) -> DataFrame:
    """Row count, earliest and latest time per site (repeats counted)."""
    return r.groupBy("site_name").agg(
        F.count("*").alias("readings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def pv_total(df: DataFrame | None = None) -> Column:
    """PV power of a row: string 1 plus string 2, a NULL string 2 counting 0.

    A NULL string 1 makes the total NULL, as the dashboard has always shown it.
    """
    return F.col("pv1_power") + F.coalesce(F.col("pv2_power"), F.lit(0))
