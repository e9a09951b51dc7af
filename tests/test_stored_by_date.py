"""Jobs on readings that are stored in a folder for each local date, and on values out of range."""

from pyspark.sql import functions as F
from pvfleet.operators.cloud import last_positive
from pvfleet.operators.readings import like_to_regex


def test_only_finite_numbers_are_temperatures(spark):
    values = ['"NaN"', "true", '"Infinity"', "-3", '"x"', "null"]
    rows = [(f'{{"infos": [{{"records": [{{"value": 21.5}}, {{"value": {v}}}]}}]}}',) for v in values]
    got = spark.createDataFrame(rows, "payload string").select(last_positive(F.col("payload"))).collect()
    assert [r[0] for r in got] == [21.5] * len(values)


def test_pattern_matches_whole_names(spark):
    names = spark.createDataFrame([("site_a",), ("site_a\n",)], "name string")
    assert names.where(F.col("name").rlike(like_to_regex("SITE%a"))).count() == 1
