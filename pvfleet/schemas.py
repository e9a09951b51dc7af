"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: every scan, stream and sink uses one of these types, so a
malformed file fails loudly at read time instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql import types as T

D72 = T.DecimalType(7, 2)
D92 = T.DecimalType(9, 2)
D122 = T.DecimalType(12, 2)
D51 = T.DecimalType(5, 1)
D63 = T.DecimalType(6, 3)

# The 28 measures of one inverter poll, in stored column order, with their types.
MEASURES: list[tuple[str, T.DataType]] = [
    ("pv1_voltage", D72),
    ("pv1_current", D72),
    ("pv1_power", D92),
    ("pv2_voltage", D72),
    ("pv2_current", D72),
    ("pv2_power", D92),
    ("battery_voltage", D72),
    ("battery_current", D72),
    ("battery_power", D92),
    ("battery_soc", D51),
    ("battery_temp", D51),
    ("grid_voltage", D72),
    ("grid_frequency", D63),
    ("grid_power", D92),
    ("grid_current", D72),
    ("load_power", D92),
    ("load_voltage", D72),
    ("inverter_temp", D51),
    ("dc_temp", D51),
    ("daily_pv_energy", D92),
    ("total_pv_energy", D122),
    ("daily_battery_charge", D92),
    ("daily_battery_discharge", D92),
    ("daily_grid_import", D92),
    ("daily_grid_export", D92),
    ("daily_load_energy", D92),
]
CT_MEASURES: list[tuple[str, T.DataType]] = [("ct_power", D92), ("ct_load_power", D92)]
MEASURE_TYPES: dict[str, T.DataType] = dict(MEASURES + CT_MEASURES)

INVERTER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("dongle_serial", T.LongType()),
        T.StructField("inverter_sn", T.StringType()),
    ]
)
INVERTERS = T.ArrayType(INVERTER)


def _fields(pairs, nullable=True):
    return [T.StructField(n, t, nullable) for n, t in pairs]


READINGS = T.StructType(
    _fields(
        [
            ("time", T.TimestampType()),
            ("site_name", T.StringType()),
            ("source_type", T.StringType()),
            ("inverter_name", T.StringType()),
            ("inverter_sn", T.StringType()),
        ]
    )
    + _fields(MEASURES)
    + _fields(
        [
            ("poll_duration_ms", T.IntegerType()),
            ("poll_success", T.BooleanType()),
        ]
    )
    + _fields(CT_MEASURES)
)
READING_COLUMNS = READINGS.fieldNames()

LEGACY_READINGS = T.StructType(
    [f for f in READINGS.fields if f.name not in ("site_name", "source_type")]
)

# The order decode_registers emits: identity, measures, duration, ct columns, flag.
DECODED_COLUMNS = (
    ["time", "site_name", "inverter_name"]
    + [n for n, _ in MEASURES]
    + ["poll_duration_ms", "ct_power", "ct_load_power", "poll_success"]
)

WEATHER = T.StructType(
    _fields(
        [
            ("time", T.TimestampType()),
            ("site_name", T.StringType()),
            ("temp_c", D51),
            ("feels_like_c", D51),
            ("cloud_cover", T.IntegerType()),
            ("precipitation", T.DecimalType(6, 2)),
            ("wind_speed", T.DecimalType(6, 1)),
            ("wind_direction", T.IntegerType()),
            ("humidity", T.IntegerType()),
            ("weather_code", T.IntegerType()),
            ("uv_index", T.DecimalType(4, 1)),
            ("sunrise", T.TimestampType()),
            ("sunset", T.TimestampType()),
            ("solar_rad", T.DecimalType(8, 2)),
            ("is_day", T.BooleanType()),
        ]
    )
)
WEATHER_COLUMNS = WEATHER.fieldNames()

SITES = T.StructType(
    _fields(
        [
            ("id", T.LongType()),
            ("site_name", T.StringType()),
            ("display_name", T.StringType()),
            ("source_type", T.StringType()),
            ("enabled", T.BooleanType()),
            ("location", T.StringType()),
            ("latitude", T.DecimalType(9, 6)),
            ("longitude", T.DecimalType(9, 6)),
            ("inverters", INVERTERS),
            ("sunsynk_plant_id", T.StringType()),
            ("created_at", T.TimestampType()),
            ("updated_at", T.TimestampType()),
        ]
    )
)
SITE_COLUMNS = SITES.fieldNames()

SITE_CHANGES = T.StructType(
    _fields(
        [
            ("change_id", T.LongType()),
            ("changed_at", T.TimestampType()),
            ("op", T.StringType()),
            ("site_name", T.StringType()),
            ("display_name", T.StringType()),
            ("source_type", T.StringType()),
            ("location", T.StringType()),
            ("latitude", T.DecimalType(9, 6)),
            ("longitude", T.DecimalType(9, 6)),
            ("inverters", INVERTERS),
            ("inverter_index", T.IntegerType()),
            ("inverter_sn", T.StringType()),
        ]
    )
)

REGISTER_POLLS = T.StructType(
    _fields(
        [
            ("time", T.TimestampType()),
            ("site_name", T.StringType()),
            ("inverter_name", T.StringType()),
            ("registers", T.MapType(T.IntegerType(), T.IntegerType())),
            ("poll_duration_ms", T.IntegerType()),
        ]
    )
)

CLOUD_RESPONSES = T.StructType(
    _fields(
        [
            ("poll_id", T.StringType()),
            ("time", T.TimestampType()),
            ("site_name", T.StringType()),
            ("inverter_sn", T.StringType()),
            ("endpoint", T.StringType()),
            ("status", T.IntegerType()),
            ("body", T.StringType()),
            ("elapsed_ms", T.IntegerType()),
        ]
    )
)

CLOUD_PLANTS = T.StructType(
    _fields(
        [
            ("fetched_at", T.TimestampType()),
            ("site_name", T.StringType()),
            ("endpoint", T.StringType()),
            ("plant_id", T.StringType()),
            ("status", T.IntegerType()),
            ("body", T.StringType()),
        ]
    )
)

WEATHER_RESPONSES = T.StructType(
    _fields(
        [
            ("time", T.TimestampType()),
            ("site_name", T.StringType()),
            ("body", T.StringType()),
        ]
    )
)

TARIFF_BLOCKS = T.StructType(
    _fields(
        [
            ("tariff", T.StringType()),
            ("lo", T.DecimalType(9, 2)),
            ("hi", T.DecimalType(9, 2)),
            ("rate", T.DecimalType(8, 4)),
            ("vat", T.DecimalType(4, 2)),
        ]
    )
)

REGISTER_MAP = T.StructType(
    _fields(
        [
            ("address", T.IntegerType()),
            ("column_name", T.StringType()),
            ("scale", T.DecimalType(4, 2)),
            ("signed", T.BooleanType()),
            ("kind", T.StringType()),
        ]
    )
)

WEATHER_CODES = T.StructType(
    _fields(
        [
            ("code", T.IntegerType()),
            ("emoji", T.StringType()),
            ("ingest_label", T.StringType()),
            ("display_label", T.StringType()),
        ]
    )
)

TABLES: dict[str, T.StructType] = {
    "solar_readings": READINGS,
    "legacy_readings": LEGACY_READINGS,
    "weather_readings": WEATHER,
    "sites": SITES,
    "site_changes": SITE_CHANGES,
    "register_polls": REGISTER_POLLS,
    "cloud_responses": CLOUD_RESPONSES,
    "cloud_plants": CLOUD_PLANTS,
    "weather_responses": WEATHER_RESPONSES,
    "tariff_blocks": TARIFF_BLOCKS,
    "register_map": REGISTER_MAP,
    "weather_codes": WEATHER_CODES,
}
