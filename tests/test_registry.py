"""Registry listings, validation and change application, on small made-up registries."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pvfleet.operators import registry
from pvfleet.schemas import SITE_CHANGES, SITES
from tests.rows import utc

T0 = utc("2024-01-01 00:00:00")


def inv(name, sn, ip=None, dongle=None):
    return (name, ip, dongle, sn)


@pytest.fixture(scope="module")
def sites(spark):
    rows = [
        (1, "alpha", "Zulu ", "deye", True, None, None, None, [inv("a1", "100"), inv("a2", "CONFIRM_1"), inv("a1", "101")], None, T0, T0),
        (2, "beta", "Alpha", "sunsynk", True, "Somewhere", None, None, None, "700", T0, T0),
        (3, "gamma", "Mid", "deye", False, None, None, None, [inv("g1", "300")], None, T0, T0),
        (4, "Delta", "Mid", "deye", True, None, None, None, [inv("d1", None)], None, T0, T0),
    ]
    return spark.createDataFrame(rows, SITES)


def change(cid, when, op, name, **kw):
    base = dict(display_name=None, source_type=None, location=None, latitude=None, longitude=None, inverters=None, inverter_index=None, inverter_sn=None)
    base.update(kw)
    return (cid, utc(when), op, name, base["display_name"], base["source_type"], base["location"], base["latitude"], base["longitude"], base["inverters"], base["inverter_index"], base["inverter_sn"])


@pytest.fixture(scope="module")
def changes(spark):
    rows = [
        change(1, "2024-02-01 00:00:00", "insert", "eps", display_name="Eps", source_type="deye", inverters=[inv("e1", "500")]),
        change(1, "2024-02-01 00:00:00", "insert", "eps", display_name="Eps", source_type="deye", inverters=[inv("e1", "500")]),
        change(2, "2024-02-01 00:01:00", "insert", "eps", display_name="Eps again", source_type="deye"),
        change(3, "2024-02-01 00:02:00", "insert", "zeta", display_name=None, source_type="deye"),
        change(4, "2024-02-01 00:03:00", "insert", "eta", display_name="Eta", source_type="growatt"),
        change(5, "2024-02-01 00:04:00", "insert", "alpha", display_name="Dup", source_type="deye"),
        change(6, "2024-02-02 00:00:00", "update", "eps", location="New place"),
        change(7, "2024-02-02 00:01:00", "patch", "eps", inverter_index=0, inverter_sn="501"),
        change(8, "2024-02-02 00:02:00", "patch", "alpha", inverter_index=5, inverter_sn="X"),
        change(9, "2024-02-02 00:03:00", "update", "ALPHA", location="wrong case"),
        change(10, "2024-02-02 00:04:00", "patch", "alpha", inverter_index=1, inverter_sn="102"),
        change(11, "2024-02-02 00:05:00", "update", "beta", location="Elsewhere"),
        change(12, "2024-02-02 00:06:00", "patch", "beta", inverter_index=0, inverter_sn="Y"),
    ]
    return spark.createDataFrame(rows, SITE_CHANGES)


def test_listings(sites):
    listed = {r["name"]: (r["position"], r["is_default"]) for r in registry.list_sites(sites).collect()}
    assert listed == {"beta": (1, True), "Delta": (2, False), "alpha": (3, False)}
    routed = [(r["site_name"], r["position"]) for r in registry.route_sites(sites).orderBy("position").collect()]
    assert routed == [("Delta", 1), ("alpha", 2), ("beta", 3)]


def test_inventory_and_attach(spark, sites):
    inv_rows = {(r["site_name"], r["position"], r["inverter_sn"]) for r in registry.inverter_inventory(sites).collect()}
    assert inv_rows == {("alpha", 0, "100"), ("alpha", 2, "101"), ("Delta", 0, None)}
    polls = spark.createDataFrame(
        [(T0, "alpha", "a1", {1: 1}, 5), (T0, "alpha", "a1", {1: 1}, 5), (T0, "alpha", "a2", {}, 5), (T0, "gamma", "g1", {}, 5)],
        "time timestamp, site_name string, inverter_name string, registers map<int,int>, poll_duration_ms int",
    )
    got = registry.attach_registry(polls, sites).select("inverter_name", "inverter_sn").collect()
    assert sorted(tuple(r) for r in got) == [("a1", "100"), ("a1", "100")]


def test_validation_reasons(sites, changes):
    got = {r["change_id"]: r["reason"] for r in registry.validate_sites(sites, changes).collect()}
    assert got == {1: None, 2: "duplicate site_name", 3: "missing display_name", 4: "bad source_type", 5: "duplicate site_name"}


def test_an_invalid_proposal_does_not_block_a_later_valid_one(spark, sites, changes):
    day = datetime(2024, 2, 3)
    rows = [(k, day, "insert", "zeta", display, source) for k, display, source in [(20, None, "deye"), (21, "Zeta", "other"), (22, "Zeta", None), (23, "Zeta", "deye"), (24, "Zeta", "deye")]]
    new = spark.createDataFrame(rows, "change_id long, changed_at timestamp, op string, site_name string, display_name string, source_type string")
    all_changes = changes.unionByName(new, allowMissingColumns=True)
    got = {r["change_id"]: r["reason"] for r in registry.validate_sites(sites, all_changes).collect()}
    assert [got[k] for k in range(20, 25)] == ["missing display_name", "bad source_type", "missing source_type", None, "duplicate site_name"]
    seeded = {r["site_name"] for r in registry.seed_sites(sites, all_changes).collect()}
    assert seeded == {r["site_name"] for r in registry.apply_site_changes(sites, all_changes)[0].collect()}


def test_seed_is_idempotent(sites, changes):
    once = registry.seed_sites(sites, changes)
    assert once.count() == 5
    twice = registry.seed_sites(once, changes)
    assert twice.count() == 5
    new = once.filter(F.col("site_name") == "eps").collect()[0]
    assert new["id"] > 4 and new["enabled"] is True and new["created_at"] == datetime(2024, 2, 1)


def test_update_and_patch(sites, changes):
    upd = {r["site_name"]: r for r in registry.update_sites(sites, changes).collect()}
    assert upd["beta"]["location"] == "Elsewhere" and upd["beta"]["changed"] is True
    assert upd["alpha"]["changed"] is False
    patched = {r["site_name"]: r["inverters"] for r in registry.patch_inverter(sites, changes).collect()}
    assert [e["inverter_sn"] for e in patched["alpha"]] == ["100", "102", "101"]
    assert patched["beta"] is None


def test_apply_changes_in_order(sites, changes):
    snapshot, rejects = registry.apply_site_changes(sites, changes)
    s = {r["site_name"]: r for r in snapshot.collect()}
    assert set(s) == {"alpha", "beta", "gamma", "Delta", "eps"}
    assert s["eps"]["location"] == "New place" and s["eps"]["inverters"][0]["inverter_sn"] == "501"
    assert s["eps"]["updated_at"] == datetime(2024, 2, 2, 0, 1)
    assert [e["inverter_sn"] for e in s["alpha"]["inverters"]] == ["100", "102", "101"]
    assert s["gamma"]["updated_at"] == datetime(2024, 1, 1)
    ids = [r["id"] for r in snapshot.collect()]
    assert len(ids) == len(set(ids))
    reasons = {r["change_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {
        2: "duplicate site_name",
        3: "missing display_name",
        4: "bad source_type",
        5: "duplicate site_name",
        8: "inverter_index outside the list",
        9: "unknown site_name",
        12: "no inverter list",
    }


def test_evolve_schema_adds_missing_columns(spark, sites):
    old = sites.drop("latitude", "longitude")
    once = registry.evolve_schema(old)
    assert once.schema == SITES
    assert once.filter(F.col("latitude").isNotNull()).count() == 0
    assert registry.evolve_schema(once).exceptAll(once).count() == 0
