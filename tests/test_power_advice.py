"""The advice sentence follows the period and level of the power status."""

from pyspark.sql import functions as F

from pvfleet.functions import rules
from pvfleet.plans import analytics


def test_advice_by_hour_and_level(spark):
    rows = [(20, 90, 0, "Sufficient charge for the night ✓"), (5, 41, 0, "Limit heavy appliances tonight"), (7, 10, 499, "Avoid heavy appliances"),
            (7, 61, 0, "Solar charging — safe to use appliances"), (7, 50, 500, "Light usage recommended"), (12, 10, 3001, "Safe to run heavy appliances ✓")]
    df = spark.createDataFrame(rows, "hour int, soc int, solar int, want string")
    level, _ = rules.power_status_cols(F.col("hour"), F.col("soc"), F.col("solar"))
    got = df.withColumn("level", level).select("want", rules.power_advice(F.col("hour"), F.col("solar"), F.col("level")).alias("got"))
    assert [r.want for r in got.collect()] == [r.got for r in got.collect()]


def test_advice_of_every_enabled_site(spark, sf0001):
    status = {r.site_name: (r.status_level, r.status_label) for r in analytics.power_status(spark, sf0001).collect()}
    advice = analytics.power_advice(spark, sf0001).collect()
    assert {r.site_name: (r.status_level, r.status_label) for r in advice} == status
    assert all(r.advice for r in advice)
