"""Properties: tariff cost shape, order and partitioning independence, series sums, idempotence."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pvfleet.functions import rules
from pvfleet.functions.timebounds import SNAPSHOT_AS_OF
from pvfleet.operators import energy, readings, registry, series
from pvfleet.sources.tables import read_table

from tests.frames import assert_same

CENT = Decimal("0.01")
ORDER_FREE = {
    "daily_energy": lambda r: energy.daily_energy(r, SNAPSHOT_AS_OF),
    "end_of_day": lambda r: readings.end_of_day(r, SNAPSHOT_AS_OF),
    "latest_per_inverter": lambda r: readings.latest_per_inverter(r, SNAPSHOT_AS_OF),
    "minute_rollup": lambda r: series.minute_rollup(r, SNAPSHOT_AS_OF),
}


@pytest.fixture(scope="session")
def tariffs(spark, sf001):
    return read_table(spark, sf001, "tariff_blocks")


@pytest.fixture(scope="session")
def solar(spark, sf001):
    return read_table(spark, sf001, "solar_readings")


@pytest.fixture(scope="session")
def expected_order_free(solar):
    return {name: op(solar).toPandas() for name, op in ORDER_FREE.items()}


kwh_values = st.lists(
    st.decimals(min_value=Decimal("-5"), max_value=Decimal("2000"), places=2, allow_nan=False, allow_infinity=False),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(values=kwh_values)
def test_block_cost_is_monotone_and_continuous(spark, tariffs, values):
    blocks = {row["tariff"]: row["blocks"] for row in rules.tariff_blocks(tariffs).collect()}
    # Block edges are where a wrong formula would jump.
    edges = {b[0] for bs in blocks.values() for b in bs} | {b[1] for bs in blocks.values() for b in bs if b[1] is not None}
    points = sorted({*values, *edges, Decimal(0)})
    df = spark.createDataFrame([(p,) for p in points], "kwh decimal(12,2)")
    nxt = F.col("kwh") + F.lit(CENT)
    for name, bs in blocks.items():
        top = max(rate * vat for _, _, rate, vat in bs)
        rows = rules.with_tariff_costs(df, tariffs, name, {"c": F.col("kwh"), "c_next": nxt}).collect()
        for row in rows:
            step = row["c_next"] - row["c"]
            assert step >= 0, (name, row)
            assert step <= top * CENT + Decimal("1e-9"), (name, row)
            if row["kwh"] <= 0:
                assert row["c"] == 0, (name, row)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(parts=st.integers(min_value=1, max_value=9), seed=st.integers(min_value=0, max_value=2**31 - 1))
def test_results_ignore_row_order_and_partitioning(solar, expected_order_free, parts, seed):
    shuffled = solar.repartition(parts, F.rand(seed)).sortWithinPartitions(F.rand(seed + 1))
    for name, op in ORDER_FREE.items():
        assert_same(op(shuffled), expected_order_free[name])


def test_combined_series_is_the_sum_of_per_inverter_series(solar):
    for by_inverter, total, measure in (
        (series.pv_by_inverter, series.pv_combined, "pv_w"),
        (series.load_by_inverter, series.load_combined, "load_w"),
    ):
        summed = by_inverter(solar, SNAPSHOT_AS_OF).groupBy("site_name", "minute").agg(F.sum(measure).alias("combined_w"))
        assert_same(total(solar, SNAPSHOT_AS_OF), summed.toPandas())


def test_evolve_schema_is_idempotent(spark, sf001):
    old = read_table(spark, sf001, "sites").drop("latitude", "longitude")
    once = registry.evolve_schema(old)
    twice = registry.evolve_schema(once)
    assert once.schema == twice.schema
    assert {"latitude", "longitude"} <= set(once.columns)
    assert_same(twice, once.toPandas())


def test_daily_energy_is_built_from_the_per_inverter_counters(solar):
    per_inverter = energy.daily_energy_by_inverter(solar, SNAPSHOT_AS_OF)
    rebuilt = per_inverter.groupBy("site_name", "day").agg(
        F.sum("pv").alias("pv"),
        F.max("load").alias("load"),
        F.max("grid").alias("grid"),
        F.sum("chg").alias("chg"),
        F.sum("dis").alias("dis"),
    )
    assert_same(energy.daily_energy(solar, SNAPSHOT_AS_OF), rebuilt.toPandas())


def test_block_month_bill_equals_the_statement_grid_cost(spark, sf001, solar, tariffs):
    sites = read_table(spark, sf001, "sites")
    bills = energy.tariff_month_bill(solar, sites, tariffs, SNAPSHOT_AS_OF).filter(F.col("tariff") == "block")
    statement = energy.monthly_statement(solar, sites, tariffs, SNAPSHOT_AS_OF, tariff="block")
    assert_same(bills.select("site_name", "grid_kwh", "bill_r"), statement.select("site_name", "month_grid_kwh", "grid_cost_r").toPandas().set_axis(["site_name", "grid_kwh", "bill_r"], axis=1))
