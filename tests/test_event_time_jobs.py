"""Jobs that deliver results once the log's time has passed: matched retries and silence alarms."""

import datetime as dt

from rechargeflow.sources.bus import stream_bus_table
from rechargeflow.streaming.silence import SilenceAlarms, Watch
from tests.helpers import T0, bus_log, drop, notification, provinces

MAIN, RETRY = "topup.notify", "topup.notify.retry"


def order(n: int) -> str:
    return f"2017041203001339{n}000"


def at(*minutes):
    return [T0 + dt.timedelta(minutes=m) for m in minutes]


def test_alarms_need_no_record_of_the_silent_province(spark, tmp_path):
    src, zero = tmp_path / "src", T0.replace(tzinfo=None)
    names = {"100": "北京", "200": "广东", "210": "上海"}

    def run():
        job = SilenceAlarms(spark, str(tmp_path / "job"), provinces(spark), lateness=dt.timedelta(minutes=5))
        job.start(stream_bus_table(spark, str(src), None), trigger=None).awaitTermination()
        minutes = lambda t: t and (t - zero).total_seconds() / 60
        return job, {(r.province, minutes(r.silent_since), minutes(r.alarm_at), minutes(r.resumed_at)) for r in job.alarms().collect()}

    # 广东 only fails, and nothing comes from 上海. Half an hour to the second is no alarm yet.
    first = [notification(order(1)), notification(order(2), "1001", "200"), notification(order(3)), "{bad"]
    drop(bus_log(spark, first, times=at(0, 10, 30, 36)), src, "a")
    silent = {(names["200"], 0, 30, None), (names["210"], 0, 30, None)}
    assert run()[1] == silent
    # An alarm is raised once, and completed when orders succeed again.
    drop(bus_log(spark, [notification(order(4), province="200"), notification(order(5), province="999")], times=at(50, 70), start_offset=10), src, "b")
    silent = {(names["200"], 0, 30, 50), (names["210"], 0, 30, None), (names["100"], 30, 60, None)}
    assert run()[1] == silent
    job, found = run()
    assert found == silent
    # The log's end isn't a silence.
    job.end.mark()
    assert run()[1] == silent


def test_any_order_of_records_gives_the_same_alarms():
    times = [3, 10, 45, 46, 100, 131]
    expected = [(10, 45), (46, 100), (100, 131), (131, None)]
    for split in range(7):
        watch = Watch(None, 30)
        watch.add(False, 0, 170)
        found = []
        for part, now in ((times[split:], 0), (times[:split], 1000)):
            for t in part:
                watch.add(True, t, t)
            watch = Watch(watch.saved(), 30)
            found += watch.settle(now)
        assert found == expected
