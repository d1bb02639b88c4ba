"""Jobs over a log that keeps growing: store runs, the archive, commit delays and the reports beside them."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rechargeflow.operators import commit_delay, reports, settlement
from rechargeflow.operators.facts import fact_table
from rechargeflow.operators.kpis import all_kpis
from rechargeflow.operators.kv_store import export_key_values
from rechargeflow.plans import batch
from rechargeflow.streaming import store_runs
from tests.conftest import data_root
from tests.helpers import GOLDEN, T0, bus_log, notification, provinces, rows
from tests.oracle import diff, duck

QUERIES = {
    batch.commit_delay: commit_delay.COMMIT_DELAY_SQL,
    batch.minute_anomalies: reports.MINUTE_ANOMALIES_SQL,
    batch.settlement_report: settlement.SETTLEMENT_REPORT_SQL,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_results_equal_the_reference_sql(spark, query):
    folder = os.path.join(data_root(), "sf0.001")
    report = diff(query(spark, folder), duck(folder), QUERIES[query])
    assert report == "", report


def test_delays_do_not_depend_on_the_block_size(spark):
    second = lambda s: T0 + dt.timedelta(seconds=s)
    log = bus_log(spark, [None] * 10, partition=3, start_offset=100, times=[second(s) for s in range(10)])
    batches = [
        (100, 104, 20), (106, 108, 30), (103, 107, 25),  # 104 and 105 are skipped at first, 106 is read twice
        (108, 108, 1), (108, 109, 5), (0, 101, 99), (109, 2**62, 40),  # one says it was done before its record came
    ]
    commits = spark.createDataFrame(
        [("g", n, "topup.notify", 3, a, b, second(at)) for n, (a, b, at) in enumerate(batches)] + [("h", 1, "topup.notify", 3, 0, 5, T0), ("g", 1, "x", 0, 0, 9, T0)],
        "group_id string, batch_id long, topic string, `partition` int, from_offset long, until_offset long, committed_at timestamp",
    )
    waits = [20 - 0, 20 - 1, 20 - 2, 20 - 3, 25 - 4, 25 - 5, 25 - 6, 30 - 7, 40 - 9]
    for block in (4, commit_delay.DELAY_BLOCK):
        found = {r.group_id: r for r in commit_delay.commit_delay(log, commits, block).collect()}
        assert found["g"][1:7] == ("topup.notify", 3, "20170412", 10, 0, 1)
        assert found["g"].avg_delay_s == pytest.approx(sum(waits) / len(waits)) and found["g"].max_delay_s == 31
        assert found["h"][4:] == (10, 10, 0, None, None) and len(found) == 2


def test_blocks_that_no_batch_has_reached_count_as_unread(spark):
    log = bus_log(spark, [None] * 12)
    commits = spark.createDataFrame(
        [("g", 1, "topup.notify", 0, 0, 3, T0 + dt.timedelta(seconds=9))],
        "group_id string, batch_id long, topic string, `partition` int, from_offset long, until_offset long, committed_at timestamp",
    )
    assert rows(commit_delay.commit_delay(log, commits, block=4)) == [("g", "topup.notify", 0, "20170412", 12, 9, 0, 8.0, 9.0)]


def test_store_runs_follow_each_other(spark, tmp_path):
    def run(day, lines, store):
        store.run(fact_table(bus_log(spark, lines)), day)

    first, second = GOLDEN[:3], GOLDEN[3:6]
    store = store_runs.DailyStoreRuns(spark, str(tmp_path / "store"), provinces(spark))
    run("20170412", first, store)
    run("20170413", second, store)
    held = rows(store.store.read(store_runs.end_of_day("20170413")), "key", "field", "value")
    together = export_key_values(all_kpis(fact_table(bus_log(spark, GOLDEN[:6])), provinces(spark)))
    assert sorted(map(str, held)) == sorted(map(str, rows_of(together)))
    # A run that is repeated after a failure adds nothing.
    run("20170413", second, store)
    assert sorted(map(str, rows(store.store.read(store_runs.end_of_day("20170413")), "key", "field", "value"))) == sorted(map(str, held))
    # Two days after its last write a key still counts; on the third it starts from zero, but the plain counter doesn't.
    run("20170416", first, store)
    last = {(r.key, r.field): r.value for r in store.store.read(store_runs.end_of_day("20170416")).collect()}
    assert (last["A-20170412", "total"], last["succ-20170412", None]) == ("3", "6")
    kept = store.history(["20170412", "20170413", "20170414", "20170415", "20170416"]).where("key = 'A-20170412' and field = 'total'")
    assert {r.run_day: r.value for r in kept.collect()} == {"20170412": "3", "20170413": "5", "20170414": "5", "20170415": "5", "20170416": "3"}


def rows_of(df):
    return [tuple(r) for r in df.select("key", "field", "value").collect()]


def test_unusual_minutes_are_flagged(spark):
    normal = [(f"2017040{d}", "21", f"{m:02}", 100 + (d * m) % 7) for d in range(1, 8) for m in range(60)]
    # An outage at 21:10 of one day and a rush at 21:20 of another.
    series = [(d, h, m, 3 if (d, m) == ("20170403", "10") else 300 if (d, m) == ("20170405", "20") else n) for d, h, m, n in normal]
    table = spark.createDataFrame(series, "day string, hour string, minute string, succ long").withColumn("label", F.concat("day", "hour", "minute"))
    flagged = reports.minute_anomalies(table, factor=6).where("anomaly is not null")
    assert rows(flagged, "label", "counts", "anomaly") == [("201704032110", 3, "low"), ("201704052120", 300, "high")]


def test_settled_orders_count_where_they_ended(spark):
    first = notification("20170412030013393001", province="100")
    # The same order is sent again unchanged, then fails in another province.
    later = notification("20170412030013393001", "1001", "200").replace('"receiveNotifyTime": "2017', '"receiveNotifyTime": "2018')
    report = settlement.settlement_report(fact_table(bus_log(spark, [later, first, first])), provinces(spark))
    zero = Decimal("0.00")
    assert rows(report) == [("20170412", "北京", 2, Decimal("200.00"), 0, 0, zero), ("20170412", "广东", 0, zero, 1, 0, zero)]
