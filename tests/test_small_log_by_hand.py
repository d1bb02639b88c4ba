"""Queries over a small made-up log, with results worked out by hand from their definitions."""

import datetime as dt
from decimal import Decimal as D

import pytest

from rechargeflow.operators import kpis
from rechargeflow.plans import batch
from tests.helpers import GOLDEN, bus_log, provinces, rows

MAIN, RETRY = "topup.notify", "topup.notify.retry"


def local(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{text}+08:00")


# When the bus received each line of the golden log.
ARRIVED = [local(t) for t in (
    "2017-04-12T03:00:17", "2017-04-12T03:01:01",
    "2017-04-12T03:12:00",  # ten minutes after the end of its minute: just in time
    "2017-04-12T03:16:00.000300",  # 0.3 ms more than that
    "2017-04-12T04:00:00", "2017-04-13T00:00:01", "2017-04-13T00:00:02",
    "2017-04-15T00:00:01.000001",  # over 48 hours after the write before it to the same day
    "2017-04-12T04:00:02", "2017-04-12T04:00:32",
)]
BAD_FEE = GOLDEN[0].replace('"1000"', '"abc"')


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    main = bus_log(spark, [*GOLDEN, BAD_FEE, '{"ServiceName":"reChargeNotifyReq"}'], MAIN, times=[*ARRIVED, *ARRIVED[:2]])
    main.unionByName(bus_log(spark, [BAD_FEE, "{bad"], RETRY)).write.parquet(f"{folder}/topup_log.parquet")
    provinces(spark).write.parquet(f"{folder}/province_codes.parquet")
    spark.createDataFrame(
        [("kpi-live", MAIN, 0, 5, ARRIVED[0]), ("other", MAIN, 0, 9, ARRIVED[0]), ("kpi-live", "gone", 0, 1, ARRIVED[0])],
        "group_id string, topic string, `partition` int, next_offset bigint, committed_at timestamp",
    ).write.parquet(f"{folder}/consumer_offsets.parquet")
    lines = ["\ufeff" + GOLDEN[3] + "\r", "\r", "{bad\r"]
    spark.createDataFrame(
        [("landing/a.jsonl", i + 1, line, ARRIVED[0]) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, value string, modified_at timestamp",
    ).write.parquet(f"{folder}/landing_lines.parquet")
    return str(folder)


def test_record_counts(spark, tables):
    assert rows(batch.service_counts(spark, tables)) == [
        ("RECHARGENOTIFYREQ", 1, True), ("otherReq", 1, False), ("reChargeNotifyReq", 10, True)
    ]
    assert rows(batch.rejects_by_reason(spark, tables)) == [
        (MAIN, "bad_fee", 1), (MAIN, "missing_service", 1), (RETRY, "bad_fee", 1), (RETRY, "bad_json", 1)
    ]


def test_measures_of_each_order(spark, tables):
    got = rows(batch.success_measures(spark, tables), "offset", "result_code", "succ", "fee", "money", "latency_ms", "cost_ms")
    assert got == [
        (0, "0000", 1, D(1000), D(1000), 3000, 3000),
        (1, "0000", 1, D(3000), D(3000), 500, 500),
        (2, "1001", 0, D(5000), D(0), 9000, 0),
        (3, "0000", 1, D("49.99"), D("49.99"), 2000, 2000),
        (5, "0000", 1, D(2000), D(2000), 200, 200),
        (6, "0000", 1, D(500), D(500), -250, -250),
        (7, "0000", 1, D(1000), D(1000), 3000, 3000),
        (8, "2002", 0, None, D(0), 1000, 0),
        (9, "0", 0, D(700), D(0), 1000, 0),
    ]
    keys = {r["offset"]: (r["day"], r["hour"], r["minute"]) for r in batch.request_time_keys(spark, tables).collect()}
    assert len(keys) == 9 and keys[5] == ("20170412", "23", "59") and keys[6] == ("20170413", "00", "00")
    times = {r["offset"]: tuple(r)[3:] for r in batch.request_latency(spark, tables).collect()}
    assert len(times) == 9 and times[5] == ("20170412235959900", "20170413000000100", 200)
    assert times[6] == ("20170413000001000", "20170413000000750", -250)


def test_daily_and_hourly_results(spark, tables):
    assert rows(batch.daily_success(spark, tables)) == [("20170412", 5), ("20170413", 1)]
    assert rows(batch.daily_amount(spark, tables)) == [("20170412", D("7049.99")), ("20170413", D(500))]
    assert rows(batch.daily_latency(spark, tables)) == [("20170412", 8700), ("20170413", -250)]
    assert rows(batch.hourly_success_ratio(spark, tables)) == [
        ("20170412", "03", 5, 4, 0.8), ("20170412", "04", 2, 0, 0.0), ("20170412", "23", 1, 1, 1.0), ("20170413", "00", 1, 1, 1.0)
    ]


def test_profiles(spark, tables):
    assert rows(batch.province_names(spark, tables)) == [("100", "北京"), ("200", "广东"), ("210", "上海"), ("999", "999")]
    assert rows(batch.unknown_province_codes(spark, tables)) == [("999", 1, 1)]
    assert rows(batch.repeated_requests(spark, tables)) == [("20170412030013393001", 2, 2, 1)]
    # The copy was requested at 03:00:13.393 and came 2 days, 20:59:47.607 later.
    assert rows(batch.late_arrival_profile(spark, tables)) == [("20170412", 8, 2, 248_387_607), ("20170413", 1, 0, 1000)]


def test_live_minutes_know_only_what_has_arrived(spark, tables):
    got = rows(batch.live_minute_report(spark, tables, as_of="2017-04-12T03:05:30+08:00", n=6))
    assert got == [(1, "201704120300", 2, 4000)] + [(i, f"20170412030{i - 1}", 0, 0) for i in range(2, 7)]


def test_expired_days_start_again(spark, tables):
    # Exactly 48 hours after the only write to the second day.
    as_of = "2017-04-15T00:00:02+08:00"
    kept = batch.retained_kpis(spark, tables, as_of=as_of)
    assert rows(kpis.family(kept, "daily")) == [("20170412", 1, 1, D(1000), 3000), ("20170413", 1, 1, D(500), -250)]
    assert rows(kpis.family(kept, "hourly")) == [("20170412", "03", 1, 1), ("20170413", "00", 1, 1)]
    assert rows(kpis.family(kept, "province")) == [("20170412", "广东", 1), ("20170413", "广东", 1)]
    assert rows(kpis.family(kept, "minute")) == [("20170412", "03", "00", 1, D(1000)), ("20170413", "00", "00", 1, D(500))]
    assert rows(batch.province_map_report(spark, tables, day="20170412", as_of=as_of)) == [("广东", 1, 1, 999)]
    assert rows(batch.province_map_report(spark, tables, day="20170412")) == sorted(
        [("广东", 2, 1, 999), ("上海", 1, 1, 999), ("999", 1, 1, 999), ("北京", 0, 0, 0)]
    )


def test_stored_positions_reach_the_scan(spark, tables):
    left = batch.resume_from_offsets(spark, tables)
    assert rows(left, "topic", "offset") == [(MAIN, n) for n in range(5, 12)] + [(RETRY, 0), (RETRY, 1)]
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        plan = batch.resume_from_offsets(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,5)" in plan.split("PushedFilters")[1] and "Join" not in plan
