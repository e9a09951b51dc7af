"""The weather throttle and poll numbering against brute-force versions."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from pvfleet.functions.ordering import sequence_number
from pvfleet.operators import weather

EPOCH = datetime(2024, 2, 1, tzinfo=timezone.utc)


def brute_throttle(times, seconds):
    kept, last = [], None
    for t in sorted(set(times)):
        if last is None or (t - last).total_seconds() >= seconds:
            kept.append(t)
            last = t
    return kept


def test_documented_example(spark):
    times = [EPOCH + timedelta(seconds=s) for s in (0, 600, 1000, 1800, 1900)]
    df = spark.createDataFrame([("s", t) for t in times], "site_name string, time timestamp")
    got = [(r["time"], r["kept_index"]) for r in weather.throttle_times(df).orderBy("time").collect()]
    want = [(t.replace(tzinfo=None), i + 1) for i, t in enumerate(brute_throttle(times, 900))]
    assert got == want
    assert [g[0] for g in got] == [EPOCH.replace(tzinfo=None) + timedelta(seconds=s) for s in (0, 1000, 1900)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_across_day_chunks(spark, seed):
    rng = random.Random(seed)
    rows, expected = [], {}
    for site in ("a", "b", "c"):
        t, times = EPOCH, []
        for _ in range(400):
            # Mostly short gaps (chains that cross local midnight), some long silences, some repeats.
            t += timedelta(seconds=rng.choice([0, 30, 200, 600, 899, 900, 901, 1700, 20000, 90000]))
            times.append(t)
        rng.shuffle(times)
        rows += [(site, x) for x in times]
        expected[site] = [x.replace(tzinfo=None) for x in brute_throttle(times, 900)]
    df = spark.createDataFrame(rows, "site_name string, time timestamp")
    got = {}
    for r in weather.throttle_times(df, 900).collect():
        got.setdefault(r["site_name"], []).append((r["kept_index"], r["time"]))
    for site, want in expected.items():
        assert [t for _, t in sorted(got[site])] == want
        assert [i for i, _ in sorted(got[site])] == list(range(1, len(want) + 1))


def test_sequence_number_is_gap_free_across_days(spark):
    rng = random.Random(7)
    rows = [("k1" if i % 3 else "k2", EPOCH + timedelta(hours=rng.randint(0, 24 * 20)), f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "key string, time timestamp, id string")
    out = sequence_number(df, ["key"], ["time", "id"], "n").collect()
    for key in ("k1", "k2"):
        mine = sorted((r["time"], r["id"], r["n"]) for r in out if r["key"] == key)
        assert [n for _, _, n in mine] == list(range(1, len(mine) + 1))
