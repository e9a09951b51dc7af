"""Lookup tables of any size work, and positions don't depend on how a plan is run."""

from decimal import Decimal

from pyspark.sql import functions as F

from pvfleet.functions import rules
from pvfleet.operators import energy, registry, weather


def test_tariffs_and_weather_codes_of_many_rows(spark):
    n = 12_000
    ids = spark.range(n)
    tariffs = ids.select(
        F.lit("fine").alias("tariff"),
        (F.col("id") / 100).cast("decimal(9,2)").alias("lo"),
        ((F.col("id") + 1) / 100).cast("decimal(9,2)").alias("hi"),
        F.lit(Decimal("2.0000")).cast("decimal(8,4)").alias("rate"),
        F.lit(Decimal("1.15")).cast("decimal(4,2)").alias("vat"),
    )
    days = spark.createDataFrame([("a", Decimal("100.00"))], "site_name string, kwh decimal(9,2)")
    assert energy.price_under_every_tariff(days, ["site_name"], tariffs).first()["cost"] == 230
    assert rules.with_tariff_costs(days, tariffs, "fine", {"cost": F.col("kwh")}).first()["cost"] == 230
    codes = ids.select(F.col("id").cast("int").alias("code"), *[F.format_string("%d", "id").alias(c) for c in ("emoji", "ingest_label", "display_label")])
    seen = spark.createDataFrame([("a", n - 1)], "site_name string, weather_code int")
    assert weather.weather_label(seen, codes).first()["description"] == str(n - 1)


def test_site_positions_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        sites = spark.range(20_000).repartition(7).select(
            F.format_string("s%05d", F.pmod(F.xxhash64("id"), F.lit(10**9))).alias("site_name"), F.lit("deye").alias("source_type"), F.lit(True).alias("enabled")
        )
        got = registry.route_sites(sites).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (1, 20_000, 20_000)
