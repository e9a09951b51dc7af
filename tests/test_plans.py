"""Physical plans: filters and column pruning reach the scan, partial aggregation, no Python."""

import contextlib
import io

from pvfleet.plans import analytics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def explained(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def plan_of(df) -> str:
    return explained(df, "simple")


def formatted(df) -> str:
    return explained(df, "formatted")


def test_time_bounds_are_pushed_to_the_scan(spark, sf001):
    text = formatted(analytics.daily_energy(spark, sf001))
    assert "PushedFilters" in text
    assert "GreaterThan(time" in text and "LessThanOrEqual(time" in text
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and all("pv1_voltage" not in line for line in scan)


def test_newest_row_uses_partial_aggregation(spark, sf001):
    text = plan_of(analytics.latest_per_inverter(spark, sf001))
    assert "partial_max" in text


def test_analytics_plans_stay_in_the_jvm(spark, sf001):
    for name in ("daily_energy", "live_site_cards", "monthly_statement", "minute_rollup", "today_peaks", "fleet_health", "tariff_cost"):
        text = plan_of(getattr(analytics, name)(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), name


def test_scopes_prune_date_partitions(spark, sf001, tmp_path):
    from pvfleet.functions.timebounds import SNAPSHOT_AS_OF, local_date_col
    from pvfleet.operators import energy, readings
    from pvfleet.sources.tables import read_path, read_table

    from tests.frames import assert_same

    flat = read_table(spark, sf001, "solar_readings")
    folder = str(tmp_path / "readings")
    flat.withColumn("local_date", local_date_col("time")).write.partitionBy("local_date").parquet(folder)
    parted = read_path(spark, folder, "solar_readings")
    assert "local_date" in parted.columns

    text = formatted(energy.daily_energy(parted, SNAPSHOT_AS_OF))
    pruned = [line for line in text.splitlines() if line.strip().startswith("PartitionFilters") and "local_date" in line]
    assert pruned and ">=" in pruned[0]
    assert_same(energy.daily_energy(parted, SNAPSHOT_AS_OF), energy.daily_energy(flat, SNAPSHOT_AS_OF).toPandas())
    assert_same(readings.end_of_day(parted, SNAPSHOT_AS_OF), readings.end_of_day(flat, SNAPSHOT_AS_OF).toPandas())
