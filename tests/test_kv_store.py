"""The key-value store operators on a made-up snapshot."""

import datetime as dt
from decimal import Decimal as D

from rechargeflow.operators import kv_store
from rechargeflow.operators.facts import fact_table
from tests.helpers import GOLDEN, T0, bus_log, provinces

H = dt.timedelta(hours=1)
SNAPSHOT_SCHEMA = "key string, field string, value string, last_write timestamp"


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_sync_keeps_snapshot_in_the_run_and_restarts_expired_keys(spark):
    # Day 20170412: the snapshot wrote A- at T0-10h (values carried on), while
    # C- was last written 100 h before the facts (expired, restarts at zero).
    snap = _snapshot(spark, [
        ("A-20170412", "total", "100", T0 - 10 * H),
        ("A-20170412", "money", "1000.005", T0 - 10 * H),
        ("A-20170412", "cost", "7", T0 - 10 * H),
        ("C-20170412", "广东", "50", T0 - 100 * H),
        ("succ-20170412", None, "40", T0 - 500 * H),
        ("A-20170101", "total", "9", T0 - 1000 * H),
    ])
    log = bus_log(spark, [GOLDEN[0], GOLDEN[1]], times=[T0, T0 + H])
    got = {(r["key"], r["field"]): (r["value"], r["last_write"]) for r in
           kv_store.kv_store_sync(snap, fact_table(log), provinces(spark), T0 + 2 * H).collect()}
    assert got[("A-20170412", "total")][0] == "102"
    # Snapshot money plus 1000 + 3000, two decimals half up.
    assert got[("A-20170412", "money")][0] == "5000.01"
    assert got[("A-20170412", "cost")][0] == str(7 + 3000 + 500)
    # The expired province count restarts from the two new successes.
    assert got[("C-20170412", "广东")][0] == "2"
    # The early counter never expires and keeps adding.
    assert got[("succ-20170412", None)][0] == "42"
    # A key with no recent write is gone; a field without increments keeps its text.
    assert ("A-20170101", "total") not in got
    assert got[("A-20170412", "succ")][0] == "2"
    assert got[("A-20170412", "total")][1].replace(tzinfo=dt.timezone.utc) == T0 + H


def test_expiry_boundary_and_counters(spark):
    as_of = T0 + 100 * H
    snap = _snapshot(spark, [
        ("A-1", "total", "1", as_of - 48 * H),
        ("A-2", "total", "1", as_of - 48 * H - dt.timedelta(seconds=1)),
        ("succ-3", None, "5", as_of - 480 * H),
        ("A-4", "total", "1", as_of + H),
    ])
    kept = {r["key"] for r in kv_store.store_expiry(snap, as_of).collect()}
    assert kept == {"A-1", "succ-3", "A-4"}


def test_amounts_are_rounded_once(spark):
    # Rounding to fewer decimals first would turn the first amount into 12.01.
    snap = _snapshot(spark, [("D-d", "M:0100", "12.004999999999999", T0), ("D-d", "M:0101", "12.005", T0)])
    assert [kv_store.store_minute_lookup(snap, "d", m, T0).first()["money"] for m in ("0100", "0101")] == [D("12.00"), D("12.01")]


def test_consistency_check_and_lookups(spark):
    snap = _snapshot(spark, [
        ("A-d", "total", "3", T0), ("A-d", "succ", "2", T0), ("A-d", "money", "10.004", T0),
        ("B-d", "T:01", "3", T0), ("B-d", "S:01", "1", T0),
        ("C-d", "x", "2", T0),
        ("D-d", "C:0100", "2", T0), ("D-d", "M:0100", "10.0", T0),
    ])
    checks = {r["check"]: (r["expected"], r["actual"], r["ok"]) for r in kv_store.store_consistency_check(snap).collect()}
    assert checks["hours_total"] == (D("3.00"), D("3.00"), True)
    assert checks["hours_succ"] == (D("2.00"), D("1.00"), False)
    assert checks["minutes_money"] == (D("10.00"), D("10.00"), True)
    assert checks["v1_succ"] == (D("2.00"), D("0.00"), False)
    lookup = kv_store.store_minute_lookup(snap, "d", "0100", T0).first()
    assert (lookup["money"], lookup["counts"]) == (D("10.00"), 2)
    missing = kv_store.store_minute_lookup(snap, "d", "0101", T0).first()
    assert (missing["money"], missing["counts"]) == (None, None)
    assert [(r["name"], r["value"]) for r in kv_store.store_readback(snap, "d", T0).collect()] == [("x", 2)]
    assert kv_store.store_readback(snap, "d", T0 + 49 * H).count() == 0
