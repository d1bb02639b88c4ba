"""Properties and plan shapes on the smallest real table folder."""

import os

import pytest
from pyspark.sql import functions as F

from rechargeflow.operators import facts as fact_ops
from rechargeflow.operators import kpis, reports
from rechargeflow.plans import batch
from tests.conftest import data_root
from tests.helpers import rows


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_kpi_laws(spark, folder):
    daily = {r["day"]: r for r in batch.daily_overview(spark, folder).collect()}
    hourly = batch.hourly_orders(spark, folder).groupBy("day").sum("total", "succ").collect()
    for r in hourly:
        assert (r["sum(total)"], r["sum(succ)"]) == (daily[r["day"]]["total"], daily[r["day"]]["succ"])
    for q in (batch.minute_kpis, batch.province_success):
        for r in q(spark, folder).groupBy("day").sum("succ").collect():
            assert r["sum(succ)"] == daily[r["day"]]["succ"]
    assert all(r["succ"] <= r["total"] for r in daily.values())


def test_result_codes_add_up(spark, folder):
    daily = {r["day"]: r for r in batch.daily_overview(spark, folder).collect()}
    per_day = {}
    for r in batch.result_code_counts(spark, folder).collect():
        t, s = per_day.get(r["day"], (0, 0))
        per_day[r["day"]] = (t + r["orders"], s + (r["orders"] if r["result_code"] == "0000" else 0))
    assert per_day == {d: (r["total"], r["succ"]) for d, r in daily.items()}


def test_session_time_zone_does_not_matter(spark, folder):
    before = [rows(q(spark, folder)) for q in (batch.daily_overview, batch.late_arrival_profile, batch.live_minute_report)]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = [rows(q(spark, folder)) for q in (batch.daily_overview, batch.late_arrival_profile, batch.live_minute_report)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_input_order_does_not_matter(spark, folder):
    log = spark.read.parquet(os.path.join(folder, "topup_log.parquet"))
    shuffled = log.orderBy("value").repartition(5)
    assert rows(kpis.daily_overview(fact_ops.fact_table(shuffled))) == rows(batch.daily_overview(spark, folder))


def test_day_minute_series_has_every_minute(spark, folder):
    series = batch.day_minute_series(spark, folder)
    days = batch.daily_overview(spark, folder).count()
    assert series.count() == 1440 * days
    assert series.where("succ > 0").count() == batch.minute_kpis(spark, folder).where("succ > 0").count()


def test_approximate_reports_within_bounds(spark, folder):
    facts = batch.recharge_facts(spark, folder)
    per_day = facts.groupBy("day").agg(F.count("request_id").alias("n"), F.countDistinct("request_id").alias("d"))
    exact = {r["day"]: r["n"] for r in per_day.collect()}
    distinct = {r["day"]: r["d"] for r in per_day.collect()}
    for r in batch.approx_distinct_requests(spark, folder).collect():
        assert r["orders"] == exact[r["day"]]
        assert abs(r["requests"] - distinct[r["day"]]) <= 0.05 * distinct[r["day"]]
    values = {}
    for r in fact_ops.fact_table(spark.read.parquet(os.path.join(folder, "topup_log.parquet"))).where("succ = 1").collect():
        values.setdefault(r["day"], []).append(r["cost_ms"])
    for r in batch.latency_quantiles(spark, folder).collect():
        vals = sorted(values[r["day"]])
        n = len(vals)
        assert r["successes"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(i + 1 - q * n) for i in positions) <= 0.01 * n + 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans(spark, folder):
    plan = _plan(batch.daily_overview(spark, folder))
    # One parse of the line (the strict re-parse only runs for lines containing "}]").
    assert plan.count("from_json(ArrayType") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(batch.province_success(spark, folder))
    assert "Expand" in _plan(batch.all_kpis(spark, folder))
    minute = batch.minute_lookup(spark, folder)
    assert minute.count() == 1


def test_map_reply_is_json_of_distribution(spark, folder):
    import json

    reply = json.loads(batch.map_reply_json(spark, folder).first()["reply"])
    dist = rows(batch.province_distribution(spark, folder))
    assert sorted((x["name"], x["value"]) for x in reply) == dist
    empty = reports.map_reply_json(batch.province_distribution(spark, folder, day="19990101")).first()["reply"]
    assert json.loads(empty) == []


def test_one_scan_and_pushed_filters(spark, folder):
    plan = _plan(batch.all_kpis(spark, folder))
    assert sum("FileScan" in line and "topup_log" in line for line in plan.split("\n")) == 1
    read = [line for line in plan.split("\n") if "FileScan" in line and "topup_log" in line][0]
    assert "value:string" in read and "key:string" not in read and "timestamp" not in read
    live = _plan(batch.live_minute_report(spark, folder))
    assert "LessThanOrEqual(timestamp" in live
    resumed = _plan(batch.resume_from_offsets(spark, folder))
    assert "In(topic, [topup.notify,topup.notify.retry])" in resumed
    # Positions are a condition on the scan, not a join.
    assert "Join" not in resumed
