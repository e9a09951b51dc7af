"""Sinks: appending readings and weather rows, and exporting chart series as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.functions.timebounds import DEFAULT_TZ
from pvfleet.operators import registers
from pvfleet.schemas import WEATHER

READING_DEFAULTS = {"source_type": "deye", "poll_success": True}


def append_readings(spark: SparkSession, df: DataFrame, table: str, rejects: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Cast readings to the stored schema and append them, partitioned by local date.

    A missing vendor defaults to ``deye`` and a missing success flag to true.
    Rows with a missing identity or a value that does not fit are refused alone
    and appended to ``rejects`` with a reason. Returns the appended rows.
    """
    from pvfleet.plans.ingest import write_readings

    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(d)) if c in df.columns else F.lit(d) for c, d in READING_DEFAULTS.items()})
    return write_readings(spark, registers.conform(filled), "append-readings", table, rejects, tz)


def append_weather(df: DataFrame, table: str) -> DataFrame:
    """Drop helper columns (names starting with ``_``), cast to the weather schema, append."""
    kept = df.drop(*[c for c in df.columns if c.startswith("_")])
    cols = [(F.col(f.name) if f.name in kept.columns else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in WEATHER.fields]
    out = kept.select(*cols)
    out.write.mode("append").parquet(table)
    return out


def export_json(series: DataFrame, keys: list[str], time_col: str, path: str) -> None:
    """Write chart series as JSON documents: one per (site, series key), under a folder per site.

    Each document holds the key columns and its points in time order; decimals
    and timestamps are written as strings and NULL fields are kept. A site's
    documents together are what its chart loads; no document spans more than
    one key, so the largest site is split over as many tasks as it has series.
    """
    values = [c for c in series.columns if c not in ("site_name", *keys)]
    as_text = [F.col(c).cast("string").alias(c) if c == time_col or dict(series.dtypes)[c].startswith("decimal") else F.col(c) for c in values]
    points = series.select("site_name", *keys, F.struct(*as_text).alias("p"))
    docs = points.groupBy("site_name", *keys).agg(F.sort_array(F.collect_list("p")).alias("points"))
    text = docs.select(
        "site_name",
        F.to_json(F.struct(*[F.col(k) for k in ["site_name", *keys]], "points"), {"ignoreNullFields": "false"}).alias("value"),
    )
    text.write.mode("errorifexists").partitionBy("site_name").text(path)
