"""Resharding against exhaustive flows and the rows that went in."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from pvfleet.llm.sharding import cheapest_flow, deal_blocks, going_on, reshard


def least_cost(supply, room, cost):
    """The cheapest of all ways to send every unit on its own."""
    units = [i for i, n in enumerate(supply) for _ in range(n)]
    ways = itertools.product(range(len(room)), repeat=len(units))
    return min(sum(cost[i][j] for i, j in zip(units, w)) for w in ways if all(w.count(j) <= r for j, r in enumerate(room)))


def test_flow_is_as_cheap_as_any():
    rng = np.random.default_rng(3)
    for _ in range(40):
        supply, room = rng.integers(0, 4, 2).tolist(), rng.integers(1, 4, 3).tolist()
        if sum(supply) > sum(room):
            continue
        cost = rng.integers(0, 5, (2, 3)).tolist()
        flow = cheapest_flow(supply, room, cost)
        assert [sum(v for (i, _), v in flow.items() if i == s) for s in range(2)] == supply
        assert all(sum(v for (_, j), v in flow.items() if j == t) <= room[t] for t in range(3))
        assert sum(v * cost[i][j] for (i, j), v in flow.items()) == least_cost(supply, room, cost)


def test_blocks_move_no_more_than_the_surplus():
    rng = np.random.default_rng(5)
    old = np.repeat([0, 1, 2, -1], [600, 100, 50, 50])
    sizes = rng.integers(50, 150, 800)
    new = deal_blocks(old, sizes, 4)
    even = sizes.sum() / 4
    surplus = sum(max(0, sizes[old == k].sum() - even) for k in range(3)) + sizes[old == -1].sum()
    assert abs(sizes[old != new].sum() - surplus) <= 4 * 150
    assert np.ptp([sizes[new == k].sum() for k in range(4)]) <= 150
    assert (new[old == 1] == 1).all() and (new[old == 2] == 2).all()


def test_numbered_folders_keep_their_number():
    sizes = {"/a/shard=1/x": 5, "/a/shard=1/y": 5, "/a/shard=7/x": 90, "/a/b": 1, "/a/c": 2, "/a/d": 3}
    assert going_on(sizes, 3) == {"/a/shard=1/x": 1, "/a/shard=1/y": 1, "/a/shard=7/x": -1, "/a/b": -1, "/a/c": 0, "/a/d": 2}


def write(spark, folder, counts):
    """One file for each count, with rows that repeat, are null, empty or long."""
    n = 0
    for k, count in enumerate(counts):
        rows = [(i % 90, [None, "", "é" * 40, "x" * 700][i % 4] if i % 11 == 0 else f"text {i} " * 5, i, "s") for i in range(n, n + count)]
        n += count
        spark.createDataFrame(rows, "doc_id long, text string, size int, shard string").coalesce(1).write.mode("append").parquet(f"{folder}/part={k}")
    return spark.read.parquet(folder).drop("part")


def check(spark, tmp_path, counts, shards):
    before = write(spark, str(tmp_path / "in"), counts)
    after = reshard(spark, str(tmp_path / "in"), shards, F.octet_length("text"), str(tmp_path / "out"))
    held = after.select("row.doc_id", "row.text", "row.size", "row.shard").collect()
    assert sorted(map(repr, held)) == sorted(map(repr, before.collect()))
    places = {}
    for r in after.collect():
        places.setdefault(r.shard, []).append((r.slot, len((r.row.text or "").encode())))
    assert all(sorted(s for s, _ in p) == list(range(len(p))) for p in places.values())
    sizes = [sum(b for _, b in places.get(k, [])) for k in range(shards)]
    assert max(sizes) - min(sizes) <= 700
    return after


def test_one_large_file_spreads_over_all_shards(spark, tmp_path):
    check(spark, tmp_path, [500], 7)


def test_small_files_stay_where_they_are(spark, tmp_path):
    after = check(spark, tmp_path, [40, 40, 300, 20], 4)
    files = after.select("row.size", "shard").where("size < 80").groupBy("shard").count().collect()
    assert sorted(r["count"] for r in files) == [40, 40]
    new = spark.read.parquet(str(tmp_path / "out")).select("row.size").collect()
    assert min(r.size for r in new) == 80


def test_new_layout_can_be_dealt_again(spark, tmp_path):
    write(spark, str(tmp_path / "in"), [600])
    first = reshard(spark, str(tmp_path / "in"), 3, F.octet_length("text"), str(tmp_path / "out"))
    again = reshard(spark, str(tmp_path / "out"), 4, F.octet_length("row.text"), str(tmp_path / "more"))
    was = {r.size: r.shard for r in first.select("row.size", "shard").collect()}
    now = {r.size: r.shard for r in again.select("row.row.size", "shard").collect()}
    assert len(now) == 600 and set(now.values()) == {0, 1, 2, 3}
    assert {now[k] for k in now if now[k] != was[k]} == {3}


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "in"))
    assert reshard(spark, str(tmp_path / "in"), 3, F.octet_length("text")).collect() == []
