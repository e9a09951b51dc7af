"""The site registry: listings, eligibility, validation and change application.

The registry is a snapshot table (one row per site). Changes never overwrite
the snapshot being read; jobs write a new snapshot. Names compare exactly:
case and spaces matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvfleet.schemas import SITE_COLUMNS, SITES
from pvfleet.session import work_dir

VENDORS = ("deye", "sunsynk")
PLACEHOLDER_PREFIX = "CONFIRM"


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """A gap-free 1-based position over the whole frame in ``order``, without a one-task window.

    The frame is range-partitioned by the sort; each partition numbers its own
    rows and adds the count of all rows in earlier partitions. Only the
    per-partition counts (one row per partition) are combined globally. The
    sorted rows are written once, so that both uses see the same partitions.
    """
    spark = df.sparkSession
    path = work_dir(spark, "positions")
    parts = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    parts.write.parquet(path)
    sorted_df = spark.read.schema(parts.schema).parquet(path)
    local = sorted_df.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = sorted_df.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def list_sites(sites: DataFrame) -> DataFrame:
    """Enabled sites as (name, display) in display order; position 1 is the default site."""
    enabled = sites.filter(F.col("enabled")).select(F.col("site_name").alias("name"), F.col("display_name").alias("display"))
    ranked = global_position(enabled, [F.col("display"), F.col("name")])
    return ranked.select("name", "display", "position", (F.col("position") == 1).alias("is_default"))


def route_sites(sites: DataFrame) -> DataFrame:
    """Enabled sites in polling order: by vendor, then name (code-point order)."""
    enabled = sites.filter(F.col("enabled")).select("site_name", "source_type")
    return global_position(enabled, [F.col("source_type"), F.col("site_name")]).select("site_name", "source_type", "position")


def weather_sites(sites: DataFrame) -> DataFrame:
    """Enabled sites with both coordinates: the sites weather is fetched for."""
    return sites.filter(F.col("enabled") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_name", "latitude", "longitude"
    )


def _eligible(entry_sn: Column) -> Column:
    return entry_sn.isNull() | ~entry_sn.startswith(PLACEHOLDER_PREFIX)


def inverter_entries(sites: DataFrame) -> DataFrame:
    """Every inverter-list entry of every site with its 0-based position."""
    return sites.select(
        "site_name", "source_type", "enabled", F.posexplode("inverters").alias("position", "entry")
    ).select(
        "site_name",
        "source_type",
        "enabled",
        F.col("position").cast("int").alias("position"),
        F.col("entry.name").alias("inverter_name"),
        F.col("entry.ip").alias("ip"),
        F.col("entry.dongle_serial").alias("dongle_serial"),
        F.col("entry.inverter_sn").alias("inverter_sn"),
    )


def inverter_inventory(sites: DataFrame) -> DataFrame:
    """One row per configured register-polled inverter of enabled sites, placeholders skipped."""
    e = inverter_entries(sites.filter(F.col("enabled") & (F.col("source_type") == "deye")))
    return e.filter(_eligible(F.col("inverter_sn"))).select(
        "site_name", "position", "inverter_name", "ip", "dongle_serial", "inverter_sn"
    )


def eligible_inverters(sites: DataFrame, vendor: str | None = None) -> DataFrame:
    """Poll-eligible entries of enabled sites, one per (site, name): the first in list order."""
    s = sites.filter(F.col("enabled"))
    if vendor is not None:
        s = s.filter(F.col("source_type") == vendor)
    e = inverter_entries(s).filter(_eligible(F.col("inverter_sn")))
    first = e.groupBy("site_name", "inverter_name").agg(
        F.min(F.struct("position", "inverter_sn", "dongle_serial", "source_type")).alias("_e")
    )
    return first.select(
        "site_name",
        "inverter_name",
        F.col("_e.inverter_sn").alias("inverter_sn"),
        F.col("_e.dongle_serial").alias("dongle_serial"),
        F.col("_e.source_type").alias("source_type"),
    )


def attach_registry(polls: DataFrame, sites: DataFrame, vendor: str | None = None) -> DataFrame:
    """Keep polls of eligible inverters and attach the registry serial, dongle and vendor.

    Every poll row is kept once per occurrence (repeats included); polls of
    unknown, disabled or placeholder inverters are dropped.
    """
    inv = eligible_inverters(sites, vendor)
    return polls.join(inv, ["site_name", "inverter_name"], "inner")


# ---------------------------------------------------------------- changes


def _distinct_changes(changes: DataFrame, op: str | None = None) -> DataFrame:
    c = changes if op is None else changes.filter(F.col("op") == op)
    return c.dropDuplicates(["change_id"])


def validate_sites(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Check each proposed insert: required fields, an allowed vendor and a unique name.

    The first failing check is the reason; a name is a duplicate when it is in
    the registry or an earlier candidate (by changed_at, then change_id) that
    passes the other checks has it.
    """
    cand = _distinct_changes(changes, "insert")
    # The first candidate per name comes from a partially aggregated min, so a
    # name proposed very often is not ranked inside one task.
    order = F.struct("changed_at", "change_id")
    complete = cand.filter(F.col("display_name").isNotNull() & F.col("source_type").isin(*VENDORS))
    first = complete.groupBy("site_name").agg(F.min(order).alias("_first"))
    existing = sites.select("site_name").distinct().withColumn("_exists", F.lit(True))
    c = cand.join(first, "site_name", "left").join(existing, "site_name", "left")
    reason = (
        F.when(F.col("display_name").isNull(), "missing display_name")
        .when(F.col("source_type").isNull(), "missing source_type")
        .when(~F.col("source_type").isin(*VENDORS), "bad source_type")
        .when(F.col("_exists").isNotNull() | (order != F.col("_first")), "duplicate site_name")
    )
    return c.select("change_id", "site_name", reason.isNull().alias("valid"), reason.alias("reason"))


def _new_ids(sites: DataFrame, change_id: Column) -> Column:
    """An id no existing site uses: above the registry's largest id, unique per change."""
    top = sites.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    return (top + change_id).cast("bigint")


def seed_sites(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """The registry plus every valid proposed site; existing rows win and a rerun adds nothing."""
    valid = validate_sites(sites, changes).filter("valid").select("change_id")
    new = _distinct_changes(changes, "insert").join(valid, "change_id", "left_semi")
    rows = new.select(
        _new_ids(sites, F.col("change_id")).alias("id"),
        "site_name",
        "display_name",
        "source_type",
        F.lit(True).alias("enabled"),
        "location",
        "latitude",
        "longitude",
        "inverters",
        F.lit(None).cast("string").alias("sunsynk_plant_id"),
        F.col("changed_at").alias("created_at"),
        F.col("changed_at").alias("updated_at"),
    )
    return sites.select(*SITE_COLUMNS).unionByName(rows)


def _last_non_null(col: str) -> Column:
    """Value of the latest change (by changed_at, change_id) that sets ``col``."""
    order = F.struct("changed_at", "change_id")
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order))


def update_sites(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply update changes (coordinates, location, inverter list) to sites matched by exact name."""
    fields = ["location", "latitude", "longitude", "inverters"]
    upd = _distinct_changes(changes, "update").groupBy("site_name").agg(
        *[_last_non_null(f).alias(f"_new_{f}") for f in fields]
    )
    j = sites.select("site_name", *fields).join(upd, "site_name", "left")
    out = j.select(
        "site_name",
        *[F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in fields],
        *[F.col(f).alias(f"_old_{f}") for f in fields],
    )
    changed = None
    for f in fields:
        d = ~F.col(f).eqNullSafe(F.col(f"_old_{f}"))
        changed = d if changed is None else (changed | d)
    return out.select("site_name", *fields, changed.alias("changed"))


def _set_serial(inverters: Column, patches: Column) -> Column:
    """Replace ``inverter_sn`` at each patched position (a map of position to serial)."""
    return F.transform(
        inverters,
        lambda e, i: F.when(
            F.map_contains_key(patches, i),
            F.struct(
                e["name"].alias("name"),
                e["ip"].alias("ip"),
                e["dongle_serial"].alias("dongle_serial"),
                F.element_at(patches, i).alias("inverter_sn"),
            ),
        ).otherwise(e),
    )


def patch_inverter(sites: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply serial patches by exact name and 0-based position; the latest patch of a position wins."""
    p = _distinct_changes(changes, "patch").filter(F.col("inverter_sn").isNotNull() & F.col("inverter_index").isNotNull())
    last = p.groupBy("site_name", "inverter_index").agg(
        F.max_by("inverter_sn", F.struct("changed_at", "change_id")).alias("sn")
    )
    s = sites.select("site_name", "inverters")
    valid = last.join(s, "site_name").filter(
        F.col("inverters").isNotNull() & (F.col("inverter_index") >= 0) & (F.col("inverter_index") < F.size("inverters"))
    )
    per_site = valid.groupBy("site_name").agg(
        F.map_from_entries(F.collect_list(F.struct("inverter_index", "sn"))).alias("_patches")
    )
    j = s.join(per_site, "site_name", "left")
    return j.select(
        "site_name",
        F.when(F.col("_patches").isNull(), F.col("inverters")).otherwise(_set_serial(F.col("inverters"), F.col("_patches"))).alias("inverters"),
    )


def evolve_schema(df: DataFrame, schema: T.StructType = SITES) -> DataFrame:
    """Bring a snapshot to ``schema``: missing columns become typed NULLs; present ones keep values."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


# ---------------------------------------------------------------- change feed fold

_STATE_FIELDS = [
    "exists",
    "id",
    "display_name",
    "source_type",
    "enabled",
    "location",
    "latitude",
    "longitude",
    "inverters",
    "sunsynk_plant_id",
    "created_at",
    "updated_at",
    "insert_change_id",
    "rejects",
]


def _state(**over: str) -> str:
    return "named_struct(" + ", ".join(f"'{f}', {over.get(f, 's.' + f)}" for f in _STATE_FIELDS) + ")"


def _reject(reason: str) -> str:
    entry = f"named_struct('change_id', e.change_id, 'op', e.op, 'reason', '{reason}')"
    return _state(rejects=f"concat(s.rejects, array({entry}))")


_PATCHED = (
    "transform(s.inverters, (x, i) -> IF(i = e.inverter_index, named_struct('name', x.name, 'ip', x.ip, "
    "'dongle_serial', x.dongle_serial, 'inverter_sn', e.inverter_sn), x))"
)

_UPDATE_CHANGED = (
    "(NOT (coalesce(e.location, s.location) <=> s.location) OR NOT (coalesce(e.latitude, s.latitude) <=> s.latitude) "
    "OR NOT (coalesce(e.longitude, s.longitude) <=> s.longitude) OR NOT (coalesce(e.inverters, s.inverters) <=> s.inverters))"
)

_FOLD = f"""aggregate(events, init, (s, e) -> CASE
  WHEN e.op = 'insert' THEN CASE
    WHEN s.exists THEN {_reject('duplicate site_name')}
    WHEN e.display_name IS NULL THEN {_reject('missing display_name')}
    WHEN e.source_type IS NULL THEN {_reject('missing source_type')}
    WHEN e.source_type NOT IN ('deye', 'sunsynk') THEN {_reject('bad source_type')}
    ELSE {_state(exists='true', id='CAST(NULL AS BIGINT)', display_name='e.display_name', source_type='e.source_type',
                 enabled='true', location='e.location', latitude='e.latitude', longitude='e.longitude',
                 inverters='e.inverters', sunsynk_plant_id='CAST(NULL AS STRING)', created_at='e.changed_at',
                 updated_at='e.changed_at', insert_change_id='e.change_id')}
  END
  WHEN e.op = 'update' THEN CASE
    WHEN NOT s.exists THEN {_reject('unknown site_name')}
    ELSE {_state(location='coalesce(e.location, s.location)', latitude='coalesce(e.latitude, s.latitude)',
                 longitude='coalesce(e.longitude, s.longitude)', inverters='coalesce(e.inverters, s.inverters)',
                 updated_at=f'IF({_UPDATE_CHANGED}, e.changed_at, s.updated_at)')}
  END
  WHEN e.op = 'patch' THEN CASE
    WHEN NOT s.exists THEN {_reject('unknown site_name')}
    WHEN s.inverters IS NULL THEN {_reject('no inverter list')}
    WHEN e.inverter_index IS NULL OR e.inverter_index < 0 OR e.inverter_index >= size(s.inverters)
      THEN {_reject('inverter_index outside the list')}
    WHEN e.inverter_sn IS NULL THEN {_reject('missing inverter_sn')}
    ELSE {_state(inverters=_PATCHED,
                 updated_at='IF(s.inverters[e.inverter_index].inverter_sn <=> e.inverter_sn, s.updated_at, e.changed_at)')}
  END
  ELSE {_reject('unknown op')}
END)"""

_EVENT = T.StructType(
    [
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("inverters", SITES["inverters"].dataType),
        T.StructField("inverter_index", T.IntegerType()),
        T.StructField("inverter_sn", T.StringType()),
    ]
)


def apply_site_changes(sites: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the whole change feed in (changed_at, change_id) order: (new snapshot, rejected changes).

    Each site's changes are folded in order with ``aggregate``, so an insert
    followed by an update and a patch of the same new site behaves as it would
    applied one by one. Sites without changes pass through untouched. Inserted
    sites get an id above every existing one.
    """
    events = (
        _distinct_changes(changes)
        .groupBy("site_name")
        .agg(F.array_sort(F.collect_list(F.struct(*[F.col(f.name) for f in _EVENT.fields]))).alias("events"))
    )
    base = sites.select(*SITE_COLUMNS).withColumn("_present", F.lit(True))
    j = base.join(events, "site_name", "full_outer")
    rejects_type = "array<struct<change_id:bigint,op:string,reason:string>>"
    init = F.struct(
        F.coalesce(F.col("_present"), F.lit(False)).alias("exists"),
        F.col("id"),
        F.col("display_name"),
        F.col("source_type"),
        F.col("enabled"),
        F.col("location"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("inverters"),
        F.col("sunsynk_plant_id"),
        F.col("created_at"),
        F.col("updated_at"),
        F.lit(None).cast("bigint").alias("insert_change_id"),
        F.array().cast(rejects_type).alias("rejects"),
    )
    folded = j.withColumn("init", init).withColumn(
        "_s", F.when(F.col("events").isNull(), F.col("init")).otherwise(F.expr(_FOLD))
    ).select("site_name", "_s")
    snapshot = folded.filter(F.col("_s.exists")).select(
        F.coalesce(F.col("_s.id"), _new_ids(sites, F.col("_s.insert_change_id"))).alias("id"),
        "site_name",
        *[F.col(f"_s.{c}").alias(c) for c in SITE_COLUMNS if c not in ("id", "site_name")],
    )
    rejects = folded.select("site_name", F.explode("_s.rejects").alias("r")).select(
        F.col("r.change_id").alias("change_id"), "site_name", F.col("r.op").alias("op"), F.col("r.reason").alias("reason")
    )
    return snapshot, rejects
