"""Outages, ledger audit, chart replay, settled orders and store write-back on made-up rows."""

import datetime as dt
import json
from decimal import Decimal

from rechargeflow.operators import reports
from rechargeflow.operators.episodes import outage_episodes
from rechargeflow.operators.facts import fact_table
from rechargeflow.operators.ledger_audit import ledger_audit
from rechargeflow.sources.table_store import TableStore, with_expiry
from rechargeflow.streaming.orders import SettledOrders
from rechargeflow.streaming.consumer_group import ConsumerGroupRuns
from tests.helpers import bus_log, provinces, rows


def notice(minute, result="0000", serial="001", notified=None, province="200", fee="1000"):
    """A made-up notification of an order requested in the given minute (yyyyMMddHHmm)."""
    return json.dumps({
        "serviceName": "reChargeNotifyReq", "requestId": f"{minute}00000{serial}", "provinceCode": province,
        "receiveNotifyTime": notified or f"{minute}01000", "bussinessRst": result, "chargefee": fee,
    })


def test_outages_span_hours_and_skip_empty_minutes(spark):
    day = "20250601"
    failed = [notice(day + m, "1001") for m in ("0958", "0959", "0959", "1007", "1010", "1011")]
    log = bus_log(spark, [notice(day + "0957"), *failed, notice(day + "1008"), notice(day + "1010", province="999")])
    # 09:58, 09:59 and 10:07 are successive minutes with orders; 10:10 and 10:11 are too few.
    assert rows(outage_episodes(fact_table(log), provinces(spark))) == [("广东", day + "0958", day + "1007", 3, 4)]
    assert len(rows(outage_episodes(fact_table(log), provinces(spark), min_minutes=2))) == 2
    assert rows(outage_episodes(fact_table(log.limit(0)), provinces(spark))) == []


def test_ledger_audit_counts_records_not_offsets(spark):
    log = spark.createDataFrame([("t", 0, o) for o in (5, 6, 8, 9, 20, 21, 40_000)], "topic string, `partition` int, offset long")
    commits = spark.createDataFrame(
        [("g", 1, "t", 0, 6, 9), ("g", 3, "t", 0, 8, 20), ("g", 4, "t", 0, 21, 21), ("g", 7, "t", 0, 21, 30), ("h", 1, "t", 0, 0, 7)],
        "group_id string, batch_id long, topic string, `partition` int, from_offset long, until_offset long",
    )
    ledger = spark.createDataFrame(
        [("g", "t", 0, 40_001), ("i", "t", 0, 9), ("i", "gone", 2, 9)], "group_id string, topic string, `partition` int, next_offset long"
    )
    assert sorted(map(str, rows(ledger_audit(commits, ledger, log)))) == sorted(map(str, [
        ("g", "t", 0, 40_001, 30, 1, 3, 1),  # 5, 20 and 40000 skipped; 8 read twice
        ("h", "t", 0, None, 7, 0, 0, 0),
        ("i", "t", 0, 9, None, 0, 3, 0),
        ("i", "gone", 2, 9, None, 0, 0, 0),
    ]))


def test_chart_shows_what_had_arrived(spark):
    read = dt.datetime(2025, 6, 1, 2, 0, 30, tzinfo=dt.timezone.utc)  # 10:00:30 local time
    after = read + dt.timedelta(microseconds=1)
    values = [notice("202506011000", fee="150"), notice("202506011000", fee="160"), notice("202506011001"), notice("202505311000", "1001")]
    log = bus_log(spark, values, times=[read, after, read + dt.timedelta(minutes=5), read - dt.timedelta(days=1)])
    got = rows(reports.live_chart_replay(fact_table(log)), "label", "shown_counts", "counts")
    assert got == [("202505311000", 0, 0), ("202506011000", 1, 2), ("202506011001", None, 1)]


def test_latest_notification_wins_whatever_the_batches(spark, tmp_path):
    minute = "202506011000"
    values = [
        notice(minute, "0000", "001", minute + "09000"), notice(minute, "1001", "001", minute + "10000"), notice(minute, "1001", "002"),
        notice(minute, "0000", "001", minute + "02000"), notice(minute, "0000", "002"), "{bad",
    ]
    log = bus_log(spark, values)
    wanted = [(f"{minute}00000001", "1001", 0, 3), (f"{minute}00000002", "0000", 1, 2)]
    for name, cuts in (("one", [(0, 6)]), ("back", [(3, 6), (0, 3), (0, 3)])):
        orders = SettledOrders(spark, str(tmp_path / name))
        for start, end in cuts:
            # The last two are the same batch, run again.
            orders.process_batch(log.where(f"offset >= {start} and offset < {end}"), start)
        assert rows(orders.current(), "request_id", "result_code", "succ", "notifications") == wanted
        assert rows(orders.current(), "money") == [(Decimal("0.00"),), (Decimal("1000.00"),)]


def test_store_forgets_old_fields_and_expired_keys(spark, tmp_path):
    write = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    table = lambda data: with_expiry(spark.createDataFrame(data, "key string, field string, value string, last_write timestamp"))
    store = TableStore(spark, str(tmp_path))
    store.replace_keys(table([("A-1", "total", "1", write), ("A-1", "succ", "1", write), ("A-0", "total", "7", write), ("succ-1", None, "3", write)]), 0)
    for _ in range(2):
        store.replace_keys(table([("A-1", "total", "5", write + dt.timedelta(hours=1))]), 1)
    at = write + dt.timedelta(hours=48)
    assert len(rows(store.read(at), "key", "value")) == 3
    assert rows(store.read(at + dt.timedelta(microseconds=1)), "key", "value") == [("A-1", "5"), ("succ-1", "3")]


def test_daily_runs_count_each_record_once(spark, tmp_path):
    day = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    # Offset 2 is dated a day before offset 1, so the first run that reaches offset 2 reads both.
    times = [day + dt.timedelta(days=d) for d in (0, 1, 0, 1, 2)]
    log = bus_log(spark, [notice("202506011000"), None, notice("202506011000", "1001"), notice("202506011001"), "{bad"], times=times)
    ledger = spark.createDataFrame([("g", "topup.notify", 0, 1)], "group_id string, topic string, `partition` int, next_offset long")
    group = ConsumerGroupRuns(spark, str(tmp_path), ledger, "g")
    for _ in range(2):
        group.run_days(log)
        assert rows(group.runs.committed(), "run_day", "from_offset", "until_offset", "records", "orders", "succ") == [
            ("20250601", 1, 3, 2, 1, 0), ("20250602", 3, 4, 1, 1, 1), ("20250603", 4, 5, 1, 0, 0),
        ]
