"""Decoding rules for register words, cloud payloads and weather responses.

All payloads here are made up for the tests; the serials and sites are not real.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pvfleet.functions import rules
from pvfleet.operators import cloud, registers, weather
from pvfleet.schemas import CLOUD_RESPONSES, REGISTER_MAP, REGISTER_POLLS, WEATHER_RESPONSES
from tests.rows import utc

# Register map: column, address, scale, signed, kind (the 28 registers of a register-polled inverter).
REGISTER_MAP_ROWS = [
    ("pv1_power", 186, "1", True, "plain"), ("pv2_power", 187, "1", True, "plain"),
    ("battery_power", 190, "1", True, "plain"), ("grid_power", 169, "1", True, "plain"),
    ("ct_power", 172, "1", True, "plain"), ("ct_load_power", 167, "1", True, "plain"),
    ("battery_soc", 184, "1", False, "plain"), ("load_power", 178, "1", False, "plain"),
    ("pv1_voltage", 109, "0.1", False, "plain"), ("pv1_current", 110, "0.1", False, "plain"),
    ("pv2_voltage", 111, "0.1", False, "plain"), ("pv2_current", 112, "0.1", False, "plain"),
    ("grid_voltage", 150, "0.1", False, "plain"), ("load_voltage", 154, "0.1", False, "plain"),
    ("daily_pv_energy", 108, "0.1", False, "plain"), ("daily_battery_charge", 70, "0.1", False, "plain"),
    ("daily_battery_discharge", 71, "0.1", False, "plain"), ("daily_grid_import", 76, "0.1", False, "plain"),
    ("daily_grid_export", 77, "0.1", False, "plain"), ("daily_load_energy", 84, "0.1", False, "plain"),
    ("total_pv_energy", 68, "0.1", False, "plain"), ("battery_temp", 182, "0.1", False, "temperature"),
    ("inverter_temp", 90, "0.1", False, "temperature"), ("dc_temp", 91, "0.1", False, "temperature"),
    ("battery_current", 191, "0.01", True, "plain"), ("grid_current", 160, "0.01", True, "plain"),
    ("battery_voltage", 183, "0.01", False, "plain"), ("grid_frequency", 79, "0.01", False, "plain"),
]


@pytest.fixture(scope="module")
def register_map(spark):
    from decimal import Decimal

    rows = [(a, c, Decimal(s), sg, k) for c, a, s, sg, k in REGISTER_MAP_ROWS]
    return spark.createDataFrame(rows, REGISTER_MAP)


def decode(spark, register_map, words: dict[int, int], full=True):
    base = {a: 0 for _, a, _, _, _ in REGISTER_MAP_ROWS} if full else {}
    base.update(words)
    polls = spark.createDataFrame([(utc("2024-02-10 10:00:00"), "site_a", "inv1", base, 100)], REGISTER_POLLS)
    return registers.decode_registers(polls, register_map).collect()[0]


def test_signed_and_scaled_words(spark, register_map):
    for word, expected in ((32767, 32767), (32768, -32768), (65036, -500)):
        assert float(decode(spark, register_map, {190: word})["battery_power"]) == expected
    assert float(decode(spark, register_map, {191: 64302})["battery_current"]) == -12.34
    assert float(decode(spark, register_map, {178: 65036})["load_power"]) == 65036


def test_temperature_words(spark, register_map):
    for word, expected in ((900, 90.0), (901, 0.0), (1000, 0.0), (1001, 0.1), (1253, 25.3)):
        assert float(decode(spark, register_map, {90: word})["inverter_temp"]) == expected
    for word, expected in ((0, None), (950, None), (1000, None), (1253, 25.3)):
        row = decode(spark, register_map, {182: word})
        assert (None if row["battery_temp"] is None else float(row["battery_temp"])) == expected
        assert row["poll_success"] is True


def test_missing_register_clears_success(spark, register_map):
    words = {a: 1 for _, a, _, _, _ in REGISTER_MAP_ROWS if a != 186}
    row = decode(spark, register_map, words, full=False)
    assert row["pv1_power"] is None and row["poll_success"] is False
    assert decode(spark, register_map, {}, full=False)["poll_success"] is False


def _poll(spark, payloads: dict, statuses: dict | None = None):
    """Responses of one cloud poll; each payload goes in the envelope's data member."""
    statuses = statuses or {}
    rows = []
    for i, (ep, data) in enumerate(payloads.items()):
        status = statuses.get(ep, 200)
        body = json.dumps({"code": 0, "msg": "Success", "data": data}) if status == 200 else json.dumps({"code": status})
        rows.append(("poll-1", utc("2024-02-10 10:00:00"), "site_c", "SN-TEST-9", ep, status, body, 10 + i))
    return spark.createDataFrame(rows, CLOUD_RESPONSES)


def merged(spark, payloads, statuses=None):
    polls = cloud.assemble_cloud_poll(_poll(spark, payloads, statuses))
    return cloud.normalise_cloud(polls).collect()[0]


def test_pv_power_precedence(spark):
    flow = {"pv": [{"power": 800}], "battPower": 0, "soc": 50, "gridOrMeterPower": 0, "loadOrEpsPower": 400}
    for ppv, expected in (("812.5", 812.5), ("0", 0.0), (0, 800.0), ("n/a", None)):
        row = merged(spark, {"flow": flow, "input": {"pvIV": [{"pvNo": 1, "vpv": 300, "ipv": 2, "ppv": ppv}]}})
        assert row["pv1_power"] == expected, ppv


def test_load_power_precedence(spark):
    flow = {"pv": [], "loadOrEpsPower": 400}
    assert merged(spark, {"flow": flow})["load_power"] == 400.0
    assert merged(spark, {"flow": flow, "load": {}})["load_power"] == 400.0
    assert merged(spark, {"flow": flow, "load": {"dailyUsed": 3}})["load_power"] is None
    assert merged(spark, {"flow": flow, "load": {"totalPower": 0, "upsPowerTotal": 120}})["load_power"] == 120.0
    assert merged(spark, {"flow": flow, "load": None}, {"load": 404})["load_power"] == 400.0


def test_battery_charge_fallback_without_flow(spark):
    row = merged(spark, {"battery": {"soc": 0, "bmsSoc": 44}})
    assert row["battery_soc"] == 44.0 and row["poll_success"] is False


def test_only_finite_numbers_and_numeric_strings_are_measures(spark):
    values = {"1.5": 1.5, " 2 ": 2.0, "1e2": 100.0, 7: 7.0, -0.25: -0.25, "0": 0.0}
    values |= dict.fromkeys(["NaN", "Infinity", "-Infinity", "1f", "0x10", "n/a", "", "1e999", None, True])
    for sent, expected in values.items():
        assert merged(spark, {"battery": {"voltage": sent}})["battery_voltage"] == expected, sent


def test_repeated_responses_count_once(spark):
    once = _poll(spark, {"flow": {"soc": 1}, "grid": {"fac": 50}})
    polls = cloud.assemble_cloud_poll(once.unionByName(once)).collect()
    assert [(r["elapsed_ms"], r["grid"]) for r in polls] == [(21, '{"fac":50}')]


def test_failed_call_drops_the_poll(spark):
    assert cloud.assemble_cloud_poll(_poll(spark, {"flow": {"soc": 1}, "grid": {}}, {"grid": 502})).count() == 0


def test_last_positive_temperature(spark):
    records = [{"time": f"t{i}", "value": v} for i, v in enumerate(["40.5", "42", "0", "bad"])]
    df = _poll(spark, {"flow": {}, "temp": {"infos": [{"records": records}]}, "dc_temp": {"infos": []}})
    row = cloud.last_positive_temperature(df).collect()[0]
    assert row["inverter_temp"] == 42.0 and row["dc_temp"] is None


def test_temperature_cadence_every_fifth_poll(spark):
    rows = []
    for i in range(12):
        t = utc(f"2024-02-10 10:{i:02d}:00")
        rows.append((f"p{i:02d}", t, "site_c", "SN-TEST-9", "flow", 200, json.dumps({"data": {"soc": 1}}), 5))
        rows.append((f"p{i:02d}", t, "site_c", "SN-TEST-9", "temp", 200, json.dumps({"data": {"infos": [{"records": [{"value": 30 + i}]}]}}), 5))
    out = cloud.temperature_cadence(spark.createDataFrame(rows, CLOUD_RESPONSES)).orderBy("poll_number").collect()
    assert [r["poll_number"] for r in out if r["temp_poll"]] == [1, 6, 11]
    assert [r["inverter_temp"] for r in out if r["inverter_temp"] is not None] == [30.0, 35.0, 40.0]


def parse_weather(spark, body: str):
    raw = spark.createDataFrame([(utc("2024-02-10 10:00:00"), "site_w", body)], WEATHER_RESPONSES)
    return weather.normalise_weather(raw).collect()


def test_weather_sunrise_and_missing_is_day(spark):
    body = json.dumps({"current": {"temperature_2m": 21.25, "cloud_cover": "40"}, "daily": {"sunrise": ["2024-02-10T05:50"], "sunset": ["2024-02-10T19:01+03:00"]}})
    (row,) = parse_weather(spark, body)
    assert row["sunrise"] == datetime(2024, 2, 10, 3, 50)
    assert row["sunset"] == datetime(2024, 2, 10, 16, 1)
    assert row["is_day"] is False and row["cloud_cover"] == 40 and float(row["temp_c"]) == 21.3


def test_unreadable_weather_value_discards_the_response(spark):
    assert parse_weather(spark, json.dumps({"current": {"humidity": 1, "relative_humidity_2m": "45.0"}})) == []
    assert parse_weather(spark, json.dumps({"current": {"wind_speed_10m": "n/a"}})) == []
    assert parse_weather(spark, '{"current": {"temperature_2m": 1') == []
    assert parse_weather(spark, json.dumps({"error": True, "reason": "made-up failure"})) == []
    (row,) = parse_weather(spark, json.dumps({"current": {"wind_direction_10m": 96.9, "precipitation": None}}))
    assert row["wind_direction"] == 96 and row["precipitation"] is None


def test_power_status_rules(spark):
    df = spark.createDataFrame([(18, 70.0, 0), (9, 65.0, 499), (9, 65.0, 500), (12, 10.0, 3001), (3, 20.0, 0)], "h int, soc double, solar int")
    level, label = rules.power_status_cols(F.col("h"), F.col("soc"), F.col("solar"))
    got = [(r[0], r[1]) for r in df.select(level, label).collect()]
    assert got == [
        ("moderate", "MODERATE RESERVE"),
        ("good", "GOOD"),
        ("moderate", "MODERATE"),
        ("good", "PLENTY OF POWER"),
        ("low", "LOW RESERVE"),
    ]


def test_flow_state_thresholds(spark):
    df = spark.createDataFrame([(15, -16, 51, 50)], "grid_w int, batt_w int, solar_w int, load_w int")
    row = df.select(
        rules.grid_state(F.col("grid_w")), rules.battery_state(F.col("batt_w")), rules.intensity(F.col("grid_w")),
        rules.direction(-F.col("batt_w")), F.col("solar_w") > 50, F.col("load_w") > 50,
    ).collect()[0]
    assert tuple(row) == ("Idle", "Charging", "slow", "fwd", True, False)


def test_sunrise_date_only_is_local_midnight(spark):
    (row,) = parse_weather(spark, json.dumps({"current": {}, "daily": {"sunrise": ["2024-02-10"], "sunset": [""]}}))
    assert row["sunrise"] == datetime(2024, 2, 9, 22, 0)
    assert row["sunset"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_poll_keys_match_the_assembled_polls(spark, folder):
    import os

    from pvfleet.sources.tables import read_table
    from tests.conftest import data_root
    from tests.frames import assert_same

    responses = read_table(spark, os.path.join(data_root(), folder), "cloud_responses")
    keys = ["poll_id", "time", "site_name", "inverter_sn"]
    assert_same(cloud.poll_keys(responses).select(*keys), cloud.assemble_cloud_poll(responses).select(*keys).toPandas())
    numbered = cloud.temperature_cadence(responses).select("poll_id", "poll_number", "temp_poll")
    assert_same(cloud.poll_numbers(responses), numbered.toPandas())
