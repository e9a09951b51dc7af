"""Weather: parsing landed responses, throttling fetches, labels and the weather card.

A response is read the way the poller read it: floats accept numbers and
numeric strings, integer fields accept numbers (truncated) and whole-number
strings, and one unreadable value discards the whole response. Missing or null
values are NULL, and a missing ``is_day`` is false.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.functions import jsonvalues as J
from pvfleet.functions import rules
from pvfleet.functions.timebounds import DEFAULT_TZ, instant
from pvfleet.schemas import WEATHER, WEATHER_COLUMNS

# Decimal fields: (output column, JSON key in ``current``, precision, scale).
DECIMAL_FIELDS = [
    ("temp_c", "temperature_2m", 5, 1),
    ("feels_like_c", "apparent_temperature", 5, 1),
    ("precipitation", "precipitation", 6, 2),
    ("wind_speed", "wind_speed_10m", 6, 1),
    ("uv_index", "uv_index", 4, 1),
    ("solar_rad", "shortwave_radiation", 8, 2),
]
# Integer fields: (output column, JSON key in ``current``).
INT_FIELDS = [
    ("cloud_cover", "cloud_cover"),
    ("wind_direction", "wind_direction_10m"),
    ("humidity", "relative_humidity_2m"),
    ("weather_code", "weather_code"),
]

THERMOMETER = "\U0001f321️"
QUESTION = "❓"
# A zone offset after a time of day ("...T05:50+02:00", "...T05:50Z"); a bare date has none.
OFFSET_SUFFIX = r"[T ][0-9]{2}:[0-9]{2}.*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_local_iso(text: Column, tz: str = DEFAULT_TZ) -> Column:
    """ISO date-time text to an instant: local to ``tz`` unless it carries an offset.

    Empty or unparsable text gives NULL.
    """
    with_offset = F.coalesce(
        text.try_cast("timestamp"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mmXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXX")),
    )
    naive = F.to_utc_timestamp(text.try_cast("timestamp_ntz").cast("timestamp"), tz)
    return F.when((text.isNull()) | (F.length(text) == 0), F.lit(None)).when(text.rlike(OFFSET_SUFFIX), with_offset).otherwise(naive)


def _first_text(v: Column, path: str) -> Column:
    x = J.get(v, path)
    return F.when(J.is_string(x), J.as_string(x))


def normalise_weather(raw: DataFrame, tz: str = DEFAULT_TZ, keep_discarded: bool = False) -> DataFrame:
    """One typed weather row per readable response (time and site as landed).

    With ``keep_discarded`` every response is returned with a ``_readable`` flag,
    so callers can count what was discarded.
    """
    raw = raw.withColumn("_v", J.parse(F.col("body")))
    raw = raw.withColumns({"_cur": J.get(F.col("_v"), "$.current"), "_daily": J.get(F.col("_v"), "$.daily")})
    v, cur, daily = F.col("_v"), F.col("_cur"), F.col("_daily")
    cols: dict[str, Column] = {}
    unreadable = []
    for out, key, p, s in DECIMAL_FIELDS:
        x = J.get(cur, f"$.{key}")
        cols[out] = J.as_decimal(x, p, s)
        unreadable.append(~J.is_null_or_missing(x) & cols[out].isNull())
    for out, key in INT_FIELDS:
        x = J.get(cur, f"$.{key}")
        cols[out] = J.as_truncated_int(x)
        unreadable.append(~J.is_null_or_missing(x) & cols[out].isNull())
    is_day_raw = J.get(cur, "$.is_day")
    is_day_int = J.as_truncated_int(is_day_raw)
    unreadable.append(~J.is_null_or_missing(is_day_raw) & is_day_int.isNull())
    cols["is_day"] = F.coalesce(is_day_int != 0, F.lit(False))
    cols["sunrise"] = parse_local_iso(_first_text(v, "$.daily.sunrise[0]"), tz)
    cols["sunset"] = parse_local_iso(_first_text(v, "$.daily.sunset[0]"), tz)

    bad_value = F.lit(False)
    for u in unreadable:
        bad_value = bad_value | F.coalesce(u, F.lit(False))
    readable = (
        J.is_object(v)
        & ~J.truthy(J.get(v, "$.error"))
        & (cur.isNull() | J.is_object(cur))
        & (daily.isNull() | J.is_object(daily))
        & ~bad_value
    )
    out = raw.select("time", "site_name", readable.alias("_readable"), *[c.alias(n) for n, c in cols.items()])
    out = out.select(*WEATHER_COLUMNS, "_readable")
    if keep_discarded:
        return out
    return out.filter("_readable").drop("_readable")


# ---------------------------------------------------------------- throttle

CHUNK_SECONDS = 86_400


def _chunk_entries(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """For one (site, chunk): every row that could be the chunk's first kept row, with the
    last kept time and kept count of the chain that starts there."""
    t = np.sort(pdf["t"].to_numpy(dtype=np.int64))
    m = len(t)
    nxt = np.searchsorted(t, t + gap_us, side="left")
    exit_idx = np.empty(m, dtype=np.int64)
    count = np.empty(m, dtype=np.int64)
    for j in range(m - 1, -1, -1):
        if nxt[j] >= m:
            exit_idx[j], count[j] = j, 1
        else:
            exit_idx[j], count[j] = exit_idx[nxt[j]], count[nxt[j]] + 1
    start = int(pdf["chunk"].iloc[0]) * CHUNK_SECONDS * 1_000_000
    n_cand = int(np.searchsorted(t, start + gap_us, side="left"))
    cand = np.arange(min(n_cand + 1, m))
    return pd.DataFrame(
        {
            "site_name": pdf["site_name"].iloc[0],
            "chunk": int(pdf["chunk"].iloc[0]),
            "entry_t": t[cand],
            "exit_t": t[exit_idx[cand]],
            "kept": count[cand],
        }
    )


def _link_chunks(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """For one site: walk the chunks in order and pick each chunk's actual entry row."""
    pdf = pdf.sort_values(["chunk", "entry_t"])
    rows = []
    last = None
    offset = 0
    for chunk, g in pdf.groupby("chunk", sort=True):
        entries = g["entry_t"].to_numpy()
        if last is None:
            k = 0
        else:
            k = int(np.searchsorted(entries, last + gap_us, side="left"))
            if k >= len(entries):
                continue
        row = g.iloc[k]
        rows.append((row["site_name"], int(chunk), int(row["entry_t"]), offset))
        offset += int(row["kept"])
        last = int(row["exit_t"])
    return pd.DataFrame(rows, columns=["site_name", "chunk", "entry_t", "offset"])


def _emit_kept(pdf: pd.DataFrame, gap_us: int) -> pd.DataFrame:
    """For one (site, chunk) with its entry: the kept rows and their 1-based index per site."""
    t = np.sort(pdf["t"].to_numpy(dtype=np.int64))
    entry = int(pdf["entry_t"].iloc[0])
    j = int(np.searchsorted(t, entry, side="left"))
    kept = []
    while j < len(t):
        kept.append(t[j])
        j = int(np.searchsorted(t, t[j] + gap_us, side="left"))
    offset = int(pdf["offset"].iloc[0])
    return pd.DataFrame(
        {"site_name": pdf["site_name"].iloc[0], "t": np.array(kept, dtype=np.int64), "kept_index": np.arange(offset + 1, offset + 1 + len(kept))}
    )


def throttle_times(times: DataFrame, seconds: int = 900) -> DataFrame:
    """Per site, keep the first time and each time at least ``seconds`` after the last kept one.

    The rule is sequential, but no site is processed in one task: times are cut
    into (site, day) chunks. Only rows in a chunk's first ``seconds`` can be its
    first kept row, so each chunk is solved for every such entry in parallel;
    a per-site pass over the chunk summaries (a few rows per chunk) links the
    chunks; a last parallel pass emits the kept rows. Output: site_name, time,
    kept_index (1, 2, ... per site).
    """
    gap_us = seconds * 1_000_000
    t = times.select("site_name", F.unix_micros("time").alias("t")).distinct()
    t = t.withColumn("chunk", F.floor(F.col("t") / F.lit(CHUNK_SECONDS * 1_000_000)).cast("long"))
    entries = t.groupBy("site_name", "chunk").applyInPandas(
        lambda pdf: _chunk_entries(pdf, gap_us),
        "site_name string, chunk long, entry_t long, exit_t long, kept long",
    )
    chosen = entries.groupBy("site_name").applyInPandas(
        lambda pdf: _link_chunks(pdf, gap_us), "site_name string, chunk long, entry_t long, offset long"
    )
    kept = (
        t.join(chosen, ["site_name", "chunk"])
        .groupBy("site_name", "chunk")
        .applyInPandas(lambda pdf: _emit_kept(pdf, gap_us), "site_name string, t long, kept_index long")
    )
    return kept.select("site_name", F.timestamp_micros("t").alias("time"), "kept_index")


def throttle_weather(parsed: DataFrame, seconds: int = 900) -> DataFrame:
    """Throttle parsed weather rows per site (see :func:`throttle_times`)."""
    return throttle_times(parsed.select("site_name", "time"), seconds)


def keep_throttled(parsed: DataFrame, seconds: int = 900) -> DataFrame:
    """The parsed weather rows the throttle keeps, one per kept time."""
    kept = throttle_times(parsed.select("site_name", "time"), seconds).select("site_name", "time")
    one = parsed.groupBy("site_name", "time").agg(F.min(F.struct(*[c for c in WEATHER_COLUMNS if c not in ("site_name", "time")])).alias("_w"))
    return one.join(kept, ["site_name", "time"], "left_semi").select(
        "time", "site_name", *[F.col(f"_w.{c}").alias(c) for c in WEATHER_COLUMNS if c not in ("site_name", "time")]
    )


# ---------------------------------------------------------------- labels and cards


def weather_label(w: DataFrame, codes: DataFrame, variant: str = "display") -> DataFrame:
    """Add ``emoji`` and ``description`` for each row's WMO code.

    An unlisted code gives the thermometer and ``Code <n>``; a NULL code gives
    ``Code None`` in the display wording and a question mark with ``Unknown`` in
    the ingest wording.
    """
    if variant not in ("display", "ingest"):
        raise ValueError("variant must be 'display' or 'ingest'")
    label_col = "display_label" if variant == "display" else "ingest_label"
    lookup = codes.select(F.col("code").alias("_code"), F.col("emoji").alias("_emoji"), F.col(label_col).alias("_label"))
    j = w.join(lookup, w["weather_code"] == lookup["_code"], "left")
    code = F.col("weather_code")
    if variant == "display":
        null_emoji, null_label = F.lit(THERMOMETER), F.lit("Code None")
    else:
        null_emoji, null_label = F.lit(QUESTION), F.lit("Unknown")
    emoji = F.when(code.isNull(), null_emoji).otherwise(F.coalesce(F.col("_emoji"), F.lit(THERMOMETER)))
    label = F.when(code.isNull(), null_label).otherwise(
        F.coalesce(F.col("_label"), F.concat(F.lit("Code "), code.cast("string")))
    )
    return j.withColumns({"emoji": emoji, "description": label}).drop("_code", "_emoji", "_label")


def latest_weather(w: DataFrame, codes: DataFrame, as_of: str | datetime) -> DataFrame:
    """The newest weather row per site at any age up to ``as_of``, labelled for display."""
    rest = [c for c in WEATHER_COLUMNS if c not in ("time", "site_name")]
    newest = (
        w.filter(F.col("time") <= F.lit(instant(as_of)))
        .groupBy("site_name")
        .agg(F.max(F.struct("time", *rest)).alias("_w"))
        .select("site_name", *[F.col(f"_w.{c}").alias(c) for c in rest], F.col("_w.time").alias("last_updated"))
    )
    return weather_label(newest, codes, "display")


def with_sunrise_countdown(latest: DataFrame, as_of: str | datetime) -> DataFrame:
    """Add whole hours and minutes to sunrise, when it is not day and sunrise is still ahead."""
    d = F.unix_millis("sunrise") - F.unix_millis(F.lit(instant(as_of)))
    ahead = F.coalesce(~F.col("is_day"), F.lit(True)) & (d > 0)
    return latest.withColumns(
        {
            "sunrise_in_h": F.when(ahead, F.floor(d / 3_600_000)).cast("int"),
            "sunrise_in_min": F.when(ahead, F.floor((d % 3_600_000) / 60_000)).cast("int"),
        }
    )


def weather_card(w: DataFrame, codes: DataFrame, sites: DataFrame, as_of: str | datetime) -> DataFrame:
    """Per enabled site with weather: latest conditions, label, cloud band and sunrise countdown."""
    latest = with_sunrise_countdown(latest_weather(w, codes, as_of), as_of)
    enabled = sites.filter(F.col("enabled")).select("site_name")
    card = enabled.join(latest, "site_name")
    return card.select(
        "site_name",
        "last_updated",
        "temp_c",
        "feels_like_c",
        "cloud_cover",
        "weather_code",
        "emoji",
        "description",
        "is_day",
        "sunrise",
        "sunset",
        rules.cloud_band(F.col("cloud_cover")).alias("cloud_band"),
        "sunrise_in_h",
        "sunrise_in_min",
    )


WEATHER_TYPE: T.StructType = WEATHER
