"""Every answer of the dashboard as JSON documents, one per site and answer.

A page then loads ready documents and nothing is computed when it is opened.
Documents have different shapes: ``flow``, ``monthly``, ``weather`` and
``peaks`` are objects, ``daily`` and ``temps`` are lists of points, and the
other charts hold two named lists each. They are written as lines of JSON
files, by answer, beside the name of their site; NULL fields are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.functions import jsonvalues as J
from pvfleet.functions.timebounds import DEFAULT_TZ, SNAPSHOT_AS_OF
from pvfleet.operators import energy, live, series, weather
from pvfleet.session import prepare, work_dir
from pvfleet.sources.tables import read_table

#: The lists of each chart; a chart with a single unnamed list is that list.
CHARTS = {
    "daily": [""],
    "temps": [""],
    "pv": ["per_inv", "combined"],
    "load": ["per_inv", "combined"],
    "battery": ["power", "soc"],
    "grid": ["power", "voltage"],
}
#: Fields that hold instants; JSON has only text for them.
INSTANTS = ["time", "sunrise", "sunset", "last_updated"]
WRITTEN = "site_name string, data variant, answer string"
JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _object(df: DataFrame) -> Column:
    """All columns but the site's name as a JSON object."""
    return F.to_json(F.struct(*[c for c in df.columns if c != "site_name"]), JSON)


def _points(df: DataFrame, answer: str, name: str = "") -> DataFrame:
    """A series as JSON points with what they are ordered by."""
    df = df.withColumnRenamed("minute", "time")
    at = "time" if "time" in df.columns else "day"
    inverter = F.col("inverter_name") if "inverter_name" in df.columns else F.lit(None).cast("string")
    point = F.struct(F.lit(name).alias("series"), F.col(at).cast("timestamp").alias("at"), inverter.alias("inverter"), _object(df).alias("json"))
    return df.select("site_name", F.lit(answer).alias("answer"), point.alias("point"))


def _chart(names: list[str]) -> Column:
    """A chart's document from its ordered points."""

    def listed(name: str) -> Column:
        mine = F.filter("points", lambda p: p["series"] == name)
        return F.concat(F.lit("["), F.coalesce(F.array_join(F.transform(mine, lambda p: p["json"]), ","), F.lit("")), F.lit("]"))

    if names == [""]:
        return listed("")
    pairs = [F.concat(F.lit(f'"{name}":'), listed(name)) for name in names]
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def objects(r: DataFrame, ru: DataFrame, sites: DataFrame, w: DataFrame, codes: DataFrame, as_of, tz: str) -> dict[str, DataFrame]:
    """The answers with one row per site."""
    counters = live.with_self_sufficiency(live.today_counters(r, sites, as_of, tz)).drop("load_kwh", "grid_kwh", "pv_kwh", "has_data")
    flow = live.with_freshness(live.live_flow(r, sites, as_of), as_of).drop("last_poll", "has_data")
    return {
        "flow": flow.join(counters, "site_name"),
        "monthly": energy.month_pv(r, sites, as_of, tz).join(energy.month_grid(r, sites, as_of, tz), "site_name"),
        "weather": energy.enabled_sites(sites).join(weather.latest_weather(w, codes, as_of), "site_name"),
        "peaks": series.peaks(ru, sites, as_of, tz),
    }


def points(r: DataFrame, ru: DataFrame, as_of, tz: str) -> DataFrame:
    """The points of all charts: site_name, answer, point."""
    parts = [
        _points(energy.daily_energy(r, as_of, tz), "daily"),
        _points(series.temperatures(ru), "temps"),
        _points(series.per_inverter(ru, "pv_w", "pv_w"), "pv", "per_inv"),
        _points(series.combined(ru, "pv_w", "combined_w"), "pv", "combined"),
        _points(series.per_inverter(ru, "load_w", "load_w"), "load", "per_inv"),
        _points(series.combined(ru, "load_w", "combined_w"), "load", "combined"),
        _points(series.combined(ru, "batt_w", "batt_w"), "battery", "power"),
        _points(series.row_weighted(ru, "soc_sum", "soc_n", "soc"), "battery", "soc"),
        _points(series.combined(ru, "grid_w", "grid_w"), "grid", "power"),
        _points(series.row_weighted(ru, "grid_v_sum", "grid_v_n", "grid_v"), "grid", "voltage"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_dashboard(
    r: DataFrame, sites: DataFrame, w: DataFrame, codes: DataFrame, path: str, as_of=SNAPSHOT_AS_OF, tz: str = DEFAULT_TZ
) -> None:
    """Write every enabled site's documents under ``path``, a new folder.

    A site without readings gets documents with defaults and empty lists; one
    without weather gets no weather document. A chart's document holds its
    site's whole day, as the page needs it: it grows with the site's inverters,
    not with the stored history. All charts share one rollup of today's
    readings, which is computed once.
    """
    spark = r.sparkSession
    rolled = series.rollup(r, as_of, tz)
    folder = work_dir(spark, "dashboard-rollup")
    rolled.write.parquet(folder)
    ru = spark.read.schema(rolled.schema).parquet(folder)

    charts = energy.enabled_sites(sites).select("site_name", F.explode(F.array(*map(F.lit, CHARTS))).alias("answer"))
    drawn = points(r, ru, as_of, tz).groupBy("site_name", "answer").agg(F.sort_array(F.collect_list("point")).alias("points"))
    documents = charts.join(drawn, ["site_name", "answer"], "left").select(
        "site_name", "answer", F.coalesce(*[F.when(F.col("answer") == a, _chart(names)) for a, names in CHARTS.items()]).alias("json")
    )
    for answer, df in objects(r, ru, sites, w, codes, as_of, tz).items():
        documents = documents.unionByName(df.select("site_name", F.lit(answer).alias("answer"), _object(df).alias("json")))
    documents.select("site_name", F.parse_json("json").alias("data"), "answer").write.partitionBy("answer").json(path)


def dashboard_fields(spark: SparkSession, path: str) -> DataFrame:
    """The fields of all documents under ``path``, one row each, NULLs included.

    ``series`` names the list within the document ('' where it has no named
    lists), ``position`` counts the points of a list from 1. A value is in
    ``number``, ``instant`` or ``text``, by its kind; booleans are text.
    """
    documents = spark.read.schema(WRITTEN).json(path)
    named = [a for a, names in CHARTS.items() if names != [""]]
    single = documents.filter(~F.col("answer").isin(*CHARTS)).selectExpr("site_name", "answer", "'' AS series", "1 AS position", "data AS point")
    lists = documents.filter(F.col("answer").isin(*CHARTS) & ~F.col("answer").isin(*named)).selectExpr("site_name", "answer", "'' AS series", "data AS list")
    inner = spark.sql(
        "SELECT site_name, answer, l.key AS series, l.value AS list FROM {d}, LATERAL variant_explode(data) AS l",
        d=documents.filter(F.col("answer").isin(*named)),
    )
    listed = spark.sql(
        "SELECT site_name, answer, series, p.pos + 1 AS position, p.value AS point FROM {d}, LATERAL variant_explode(list) AS p",
        d=lists.unionByName(inner),
    )
    fields = spark.sql(
        "SELECT site_name, answer, series, position, f.key AS field, f.value AS value FROM {d}, LATERAL variant_explode(point) AS f",
        d=single.unionByName(listed),
    )
    value, instant = F.col("value"), F.col("field").isin(*INSTANTS)
    text = F.when(~J.is_number(value) & ~J.is_null_or_missing(value), J.as_string(value))
    return fields.select(
        "site_name",
        "answer",
        "series",
        "position",
        "field",
        F.when(J.is_number(value), F.try_variant_get(value, F.lit("$"), "double")).alias("number"),
        F.when(instant, text.cast("timestamp")).alias("instant"),
        F.when(~instant, text).alias("text"),
    )


def export_dashboard(spark, base, as_of=SNAPSHOT_AS_OF, tz=DEFAULT_TZ, out=None):
    """Write all dashboard answers of every enabled site as JSON documents; returns their fields read back."""
    prepare(spark)
    r, s, w, c = (read_table(spark, base, n) for n in ("solar_readings", "sites", "weather_readings", "weather_codes"))
    path = out or work_dir(spark, "dashboard")
    write_dashboard(r, s, w, c, path, as_of, tz)
    return dashboard_fields(spark, path)
