"""Cloud-polled inverters: assembling endpoint responses into readings.

One cloud poll of an inverter is several HTTP responses (flow, input, battery,
grid, load and, on every fifth poll, three day-history temperature series).
Responses are grouped by poll with conditional aggregation, payloads are read
with Variant so Python truthiness rules (``0`` and ``""`` fall through, ``"0"``
does not) hold, and the merged fields follow each endpoint's precedence.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.functions import jsonvalues as J
from pvfleet.functions.ordering import sequence_number
from pvfleet.schemas import READING_COLUMNS

ENDPOINTS = ["flow", "input", "battery", "grid", "load", "dc_temp", "temp", "ac_temp"]
TEMPERATURE_ENDPOINTS = ["dc_temp", "temp", "ac_temp"]
OK_STATUSES = (200, 404)
TEMPERATURE_EVERY = 5
#: Measures that the payloads of a poll give.
MEASURES = [
    *[f"pv{n}_{m}" for n in (1, 2) for m in ("voltage", "current", "power")],
    *[f"battery_{m}" for m in ("voltage", "current", "power", "soc", "temp")],
    *[f"grid_{m}" for m in ("voltage", "frequency", "power", "current")],
    "load_power",
    "load_voltage",
    "daily_pv_energy",
    "total_pv_energy",
    *[f"daily_{m}" for m in ("battery_charge", "battery_discharge", "grid_import", "grid_export", "load_energy")],
]


def _data_text() -> Column:
    """JSON text of the envelope's ``data`` member; NULL for 404, non-JSON or null data."""
    data = J.get(J.parse(F.col("body")), "$.data")
    return F.when((F.col("status") == 200) & ~J.is_null_or_missing(data), F.to_json(data))


def _failed() -> Column:
    """A poll fails when any response has a status other than 200 or 404, or none."""
    return F.max(F.when(F.col("status").isNull() | ~F.col("status").isin(*OK_STATUSES), 1).otherwise(0))


def poll_keys(responses: DataFrame) -> DataFrame:
    """The kept polls (poll_id, time, site_name, inverter_sn) from the responses' small columns.

    Same polls, times and identities as :func:`assemble_cloud_poll`, without
    reading any payload; repeated responses change none of these values.
    """
    r = responses.select("poll_id", "time", "site_name", "inverter_sn", "status")
    polls = r.groupBy("poll_id").agg(
        _failed().alias("_failed"),
        F.max("time").alias("time"),
        F.min("site_name").alias("site_name"),
        F.min("inverter_sn").alias("inverter_sn"),
    )
    return polls.filter(F.col("_failed") == 0).drop("_failed")


def poll_numbers(responses: DataFrame, every: int = TEMPERATURE_EVERY) -> DataFrame:
    """Each kept poll's number per inverter in time order, and whether it carries temperatures."""
    numbered = sequence_number(poll_keys(responses), ["site_name", "inverter_sn"], ["time", "poll_id"], "poll_number")
    return numbered.select("poll_id", "poll_number", (((F.col("poll_number") - 1) % every) == 0).alias("temp_poll"))


def assemble_cloud_poll(responses: DataFrame) -> DataFrame:
    """One row per cloud poll with every endpoint's payload, dropping polls with a failed call.

    A poll fails when any response has a status other than 200 or 404, or none.
    Repeated responses count once: each endpoint gives one payload and one
    elapsed time, so payloads are shuffled only to be lined up by poll.
    """
    elapsed = [F.coalesce(F.max(F.when(F.col("endpoint") == e, F.col("elapsed_ms"))), F.lit(0)).cast("bigint") for e in ENDPOINTS]
    polls = responses.withColumn("_data", _data_text()).groupBy("poll_id").agg(
        _failed().alias("_failed"),
        F.max("time").alias("time"),
        F.min("site_name").alias("site_name"),
        F.min("inverter_sn").alias("inverter_sn"),
        *[F.max(F.when(F.col("endpoint") == e, F.col("_data"))).alias(e) for e in ENDPOINTS],
        reduce(add, elapsed).alias("elapsed_ms"),
    )
    return polls.filter(F.col("_failed") == 0).select("poll_id", "time", "site_name", "inverter_sn", *ENDPOINTS, "elapsed_ms")


def last_positive(payload: Column) -> Column:
    """The last record value above 0, by position, in the first series of a day history.

    Only finite numbers and strings that hold one count.
    """
    records = F.try_variant_get(J.parse(payload), "$.infos[0].records", "array<variant>")
    kind = lambda rec: F.schema_of_variant(F.try_variant_get(rec, "$.value", "variant"))
    values = F.transform(records, lambda rec: F.when(kind(rec) != "BOOLEAN", F.try_variant_get(rec, "$.value", "double")))
    return F.try_element_at(F.filter(values, lambda x: (x > 0) & (x < float("inf"))), F.lit(-1))


def last_positive_temperature(responses: DataFrame) -> DataFrame:
    """Per poll with a temperature response: DC temperature and inverter temperature.

    The inverter temperature is the ``temp`` series, or ``ac_temp`` when that
    gives nothing.
    """
    r = responses.filter((F.col("status") == 200) & F.col("endpoint").isin(*TEMPERATURE_ENDPOINTS)).withColumn("_v", last_positive(_data_text()))
    per_poll = r.groupBy("poll_id").agg(
        *[F.max(F.when(F.col("endpoint") == e, F.col("_v"))).alias(e) for e in TEMPERATURE_ENDPOINTS]
    )
    return per_poll.select(
        "poll_id", F.col("dc_temp").alias("dc_temp"), F.coalesce("temp", "ac_temp").alias("inverter_temp")
    )


def temperature_cadence(responses: DataFrame, every: int = TEMPERATURE_EVERY) -> DataFrame:
    """Number each inverter's kept polls in time order; only polls 1, 1+every, ... carry temperatures.

    Nothing is carried forward: the other polls have NULL temperatures. Each
    history is reduced to its temperature before anything is shuffled.
    """
    numbered = sequence_number(poll_keys(responses), ["site_name", "inverter_sn"], ["time", "poll_id"], "poll_number")
    temp_poll = ((F.col("poll_number") - 1) % every) == 0
    return numbered.join(last_positive_temperature(responses), "poll_id", "left").select(
        "poll_id",
        "site_name",
        "inverter_sn",
        "time",
        "poll_number",
        temp_poll.alias("temp_poll"),
        F.when(temp_poll, F.col("dc_temp")).alias("dc_temp"),
        F.when(temp_poll, F.col("inverter_temp")).alias("inverter_temp"),
    )


def resolve_cloud_inverters(sites: DataFrame, plants: DataFrame) -> DataFrame:
    """Each enabled cloud site's plant, serials and positional names ``Inverter_1``, ...

    The plant is the configured id, else the first plant of the latest account
    response. Serials are the plant's inverter list (``sn``, else
    ``serialNum``), or the configured serials when that list is empty.
    """
    ok = plants.filter(F.col("status") == 200)
    latest_plants = (
        ok.filter(F.col("endpoint") == "plants")
        .groupBy("site_name")
        .agg(F.max_by("body", F.struct("fetched_at", "body")).alias("_plants"))
    )
    latest_inv = (
        ok.filter(F.col("endpoint") == "plant_inverters")
        .groupBy("plant_id")
        .agg(F.max_by("body", F.struct("fetched_at", "body")).alias("_inv"))
    )
    s = sites.filter(F.col("enabled") & (F.col("source_type") == "sunsynk")).select("site_name", "sunsynk_plant_id", "inverters")
    first_plant = J.as_string(J.get(J.parse(F.col("_plants")), "$.data.infos[0].id"))
    configured_plant = F.col("sunsynk_plant_id").isNotNull() & (F.length("sunsynk_plant_id") > 0)
    with_plant = s.join(latest_plants, "site_name", "left").withColumn(
        "plant_id", F.when(configured_plant, F.col("sunsynk_plant_id")).otherwise(first_plant)
    )
    with_plant = with_plant.filter(F.col("plant_id").isNotNull())
    j = with_plant.join(latest_inv, "plant_id", "left")
    entries = F.try_variant_get(J.parse(F.col("_inv")), "$.data.inverters", "array<variant>")

    def serial(e):
        sn, alt = J.get(e, "$.sn"), J.get(e, "$.serialNum")
        return F.when(J.truthy(sn), J.as_string(sn)).when(J.truthy(alt), J.as_string(alt))

    from_plant = F.filter(F.transform(entries, serial), lambda x: x.isNotNull())
    configured = F.filter(F.transform(F.col("inverters"), lambda e: e["inverter_sn"]), lambda x: x.isNotNull() & (F.length(x) > 0))
    serials = F.when(F.coalesce(F.size(from_plant), F.lit(0)) > 0, from_plant).otherwise(configured)
    out = j.select("site_name", "plant_id", F.posexplode(serials).alias("_pos", "inverter_sn"))
    return out.select(
        "site_name",
        "plant_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.concat(F.lit("Inverter_"), (F.col("_pos") + 1).cast("string")).alias("inverter_name"),
        "inverter_sn",
    )


def _payload(name: str) -> Column:
    """A payload as Variant when it is a non-empty JSON object, else NULL."""
    v = J.parse(F.col(name))
    return F.when(J.is_object(v) & J.truthy(v), v)


def _num(v: Column, path: str) -> Column:
    return J.as_double(J.get(v, path))


_PV_ENTRY = "array<struct<no:double,vpv:double,ipv:double,ppv:double,ppv_set:boolean>>"


def _pv_entries(inp: Column) -> Column:
    """The input payload's ``pvIV`` list as typed structs, read once.

    ``no`` is set only for a numeric ``pvNo`` (a quoted number never matches a
    string number, as in the poller); ``ppv_set`` is the truthiness of ``ppv``.
    """
    entries = F.try_variant_get(inp, "$.pvIV", "array<variant>")
    return F.transform(
        entries,
        lambda e: F.struct(
            F.when(J.is_number(J.get(e, "$.pvNo")), _num(e, "$.pvNo")).alias("no"),
            _num(e, "$.vpv").alias("vpv"),
            _num(e, "$.ipv").alias("ipv"),
            _num(e, "$.ppv").alias("ppv"),
            J.truthy(J.get(e, "$.ppv")).alias("ppv_set"),
        ),
    )


def _pv_string(entries: Column, number: int):
    """(voltage, current, power, power_set) for one PV string from the typed ``pvIV`` list.

    The last entry with that number gives voltage and current; the last entry
    whose ``ppv`` is truthy gives the power, even when it does not parse.
    """
    mine = F.filter(entries, lambda e: F.coalesce(e["no"] == number, F.lit(False)))
    last = F.try_element_at(mine, F.lit(-1))
    powered = F.filter(mine, lambda e: e["ppv_set"])
    has_power = F.coalesce(F.size(powered) > 0, F.lit(False))
    return last["vpv"], last["ipv"], F.try_element_at(powered, F.lit(-1))["ppv"], has_power


def normalise_cloud(polls: DataFrame) -> DataFrame:
    """Merge an assembled poll's payloads into the reading's 26 measures (doubles) and the flag.

    Precedence: PV power from the input strings when their ``ppv`` is truthy,
    else from the flow; battery power and charge from the flow, else the battery
    payload; grid power from the flow, else the grid payload; load power from the
    load payload when present (``totalPower`` if truthy, else ``upsPowerTotal``),
    else the flow. ``poll_success`` is true when the flow payload exists, even
    empty. Temperatures come from the cadence columns when present.

    Work is staged: payloads are parsed once, then the nested lists and the
    fields with fall-backs are reduced to small typed columns, then measures
    are read from those, so no payload expression is repeated.
    """
    names = ("flow", "input", "battery", "grid", "load")
    staged = polls.withColumns({f"_{n}_v": _payload(n) for n in names})
    flow, inp, bat, grid, load = (F.col(f"_{n}_v") for n in names)

    soc_raw = J.get(bat, "$.soc")
    total = J.get(load, "$.totalPower")
    staged = staged.withColumns(
        {
            "_pvs": F.try_variant_get(flow, "$.pv", "array<variant>"),
            "_iv": _pv_entries(inp).cast(_PV_ENTRY),
            "_vip0": F.try_element_at(F.try_variant_get(grid, "$.vip", "array<variant>"), F.lit(1)),
            "_lvip0": F.try_element_at(F.try_variant_get(load, "$.vip", "array<variant>"), F.lit(1)),
            "_bat_soc": J.as_double(F.when(J.truthy(soc_raw), soc_raw).otherwise(J.get(bat, "$.bmsSoc"))),
            "_load_pow": J.as_double(F.when(J.truthy(total), total).otherwise(J.get(load, "$.upsPowerTotal"))),
        }
    )
    pvs, iv, vip0, lvip0 = F.col("_pvs"), F.col("_iv"), F.col("_vip0"), F.col("_lvip0")
    flow_pv1 = _num(F.try_element_at(pvs, F.lit(1)), "$.power")
    flow_pv2 = _num(F.try_element_at(pvs, F.lit(2)), "$.power")
    v1, i1, p1, has_p1 = _pv_string(iv, 1)
    v2, i2, p2, has_p2 = _pv_string(iv, 2)
    m = {
        "pv1_voltage": v1,
        "pv1_current": i1,
        "pv1_power": F.when(has_p1, p1).otherwise(flow_pv1),
        "pv2_voltage": v2,
        "pv2_current": i2,
        "pv2_power": F.when(has_p2, p2).otherwise(flow_pv2),
        "battery_voltage": _num(bat, "$.voltage"),
        "battery_current": _num(bat, "$.current"),
        "battery_power": F.coalesce(_num(flow, "$.battPower"), _num(bat, "$.power")),
        "battery_soc": F.coalesce(_num(flow, "$.soc"), F.col("_bat_soc")),
        "battery_temp": _num(bat, "$.temp"),
        "grid_voltage": _num(vip0, "$.volt"),
        "grid_frequency": _num(grid, "$.fac"),
        "grid_power": F.coalesce(_num(flow, "$.gridOrMeterPower"), _num(vip0, "$.power")),
        "grid_current": _num(vip0, "$.current"),
        "load_power": F.when(load.isNotNull(), F.col("_load_pow")).otherwise(_num(flow, "$.loadOrEpsPower")),
        "load_voltage": _num(lvip0, "$.volt"),
        "daily_pv_energy": _num(inp, "$.etoday"),
        "total_pv_energy": _num(inp, "$.etotal"),
        "daily_battery_charge": _num(bat, "$.etodayChg"),
        "daily_battery_discharge": _num(bat, "$.etodayDischg"),
        "daily_grid_import": _num(grid, "$.etodayFrom"),
        "daily_grid_export": _num(grid, "$.etodayTo"),
        "daily_load_energy": _num(load, "$.dailyUsed"),
    }
    if "cadence_inverter_temp" in polls.columns:
        m["inverter_temp"] = F.col("cadence_inverter_temp")
        m["dc_temp"] = F.col("cadence_dc_temp")
    else:
        m["inverter_temp"] = F.lit(None).cast("double")
        m["dc_temp"] = F.lit(None).cast("double")
    m["ct_power"] = F.lit(None).cast("double")
    m["ct_load_power"] = F.lit(None).cast("double")
    out = staged.withColumns({**m, "poll_success": F.col("flow").isNotNull()})
    return out.drop(*[f"_{n}_v" for n in names], "_pvs", "_iv", "_vip0", "_lvip0", "_bat_soc", "_load_pow")


def cloud_readings(responses: DataFrame, sites: DataFrame, plants: DataFrame, numbers: DataFrame | None = None) -> DataFrame:
    """Cloud polls as readings (before the cast to the stored types).

    Polls of serials the registry does not resolve for an enabled cloud site are
    dropped. ``numbers`` (poll_id, poll_number, temp_poll) says which polls carry
    temperatures; by default the responses are taken to be all there are.
    """
    polls = assemble_cloud_poll(responses)
    # Numbering reads only the small columns, so payloads are assembled once.
    numbers = poll_numbers(responses) if numbers is None else numbers
    names = resolve_cloud_inverters(sites, plants).select("site_name", "inverter_sn", "inverter_name")
    names = names.groupBy("site_name", "inverter_sn").agg(F.min("inverter_name").alias("inverter_name"))
    joined = polls.join(names, ["site_name", "inverter_sn"]).join(numbers, "poll_id", "left")
    temp_poll = F.coalesce(F.col("temp_poll"), F.lit(False))
    joined = joined.withColumns(
        {
            "cadence_dc_temp": F.when(temp_poll, last_positive(F.col("dc_temp"))),
            "cadence_inverter_temp": F.when(temp_poll, F.coalesce(last_positive(F.col("temp")), last_positive(F.col("ac_temp")))),
        }
    ).drop("poll_number", "temp_poll")
    rows = normalise_cloud(joined).withColumns(
        {
            "source_type": F.lit("sunsynk"),
            "poll_duration_ms": F.col("elapsed_ms").try_cast("int"),
        }
    )
    return rows.select(*READING_COLUMNS)
