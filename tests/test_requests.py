"""Requests counted once, and bursts of orders, from logs read in several parts."""

import datetime as dt

import pytest
from rechargeflow.sources.bus import stream_bus_table
from rechargeflow.streaming.requests import  FirstNotifications, OrderBursts
from tests.helpers import T0, bus_log, drop, notification
from tests.oracle import diff


def order(n: int) -> str:
    return f"2017041203001339{n}000"


def at(*minutes):
    return [T0 + dt.timedelta(minutes=m) for m in minutes]


def test_copies_count_once_within_the_limit(spark, tmp_path):
    src = tmp_path / "src"

    def requests():
        job = FirstNotifications(spark, str(tmp_path / "job"), limit=dt.timedelta(hours=1))
        job.start(stream_bus_table(spark, str(src), None), trigger=None).awaitTermination()
        return {r.day: r.requests for r in job.daily_requests().collect()}

    drop(bus_log(spark, [notification(order(1)), notification(order(1), "1001"), notification(order(2)), "{bad"], times=at(0, 1, 2, 3)), src, "a")
    assert requests() == {"20170412": 2}
    # Copies in a later part don't count either; order 3 is new.
    drop(bus_log(spark, [notification(order(n)) for n in (1, 2, 3)], "topup.notify.retry", times=at(30, 31, 32)), src, "b")
    assert requests() == {"20170412": 3}
    # Five hours on, the first ids are forgotten, and a copy counts again.
    drop(bus_log(spark, [notification(order(4))], start_offset=10, times=at(300)), src, "c")
    assert requests() == {"20170412": 4}
    drop(bus_log(spark, [notification(order(1))], start_offset=11, times=at(301)), src, "d")
    assert requests() == {"20170412": 5}


@pytest.mark.parametrize("parts", [[range(7)], [[0, 3, 6], [1, 5], [2, 4]]])
def test_bursts_are_the_same_for_any_split(spark, tmp_path, parts):
    minutes, src = [0, 10, 20, 31, 35, 60, 20], tmp_path / "src"
    job = OrderBursts(spark, str(tmp_path / "job"), gap=dt.timedelta(minutes=10))
    for n, part in enumerate(parts):
        lines = [notification(order(k), "1001" if k == 4 else "0000", "200" if k == 6 else "100") for k in part]
        drop(bus_log(spark, lines, start_offset=10 * n, times=at(*(minutes[k] for k in part))), src, str(n))
        job.start(stream_bus_table(spark, str(src), None), trigger=None).awaitTermination()
    assert job.bursts(1).count() == 0, "late records could still change them"
    job.end.mark()
    job.start(stream_bus_table(spark, str(src), None), trigger=None).awaitTermination()
    since = lambda t: (t - T0.replace(tzinfo=None)).total_seconds() / 60
    found = {(r.province_code, since(r.started), since(r.ended), r.orders, r.succ) for r in job.bursts(1).collect()}
    # Ten minutes to the second still belong to a burst.
    assert found == {("100", 0, 20, 3, 3), ("100", 31, 35, 2, 1), ("100", 60, 60, 1, 1), ("200", 20, 20, 1, 1)}
    assert [r.orders for r in job.bursts(3).collect()] == [3]
