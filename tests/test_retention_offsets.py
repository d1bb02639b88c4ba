"""48-hour retention runs and consumer positions, on made-up inputs."""

import datetime as dt

import pytest

from rechargeflow.operators import offsets, retention
from rechargeflow.operators.facts import fact_table
from tests.helpers import GOLDEN, T0, bus_log, rows

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize(
    "writes, as_of, total",
    [([0], 48, 1), ([0], 49, None), ([0, 40], 80, 2), ([0, 50], 51, 1), ([0, 10, 60], 100, 1), ([5], 2, None)],
)
def test_retention_runs(spark, writes, as_of, total):
    log = bus_log(spark, [GOLDEN[0]] * len(writes), times=[T0 + h * HOUR for h in writes])
    got = retention.kpi_retention(fact_table(log), T0 + as_of * HOUR).collect()
    assert (got[0]["total"] if got else None) == total


def test_retention_matches_per_write_scan(spark):
    # Writes spread over days with gaps just under and over the time-to-live.
    hours = [0, 47, 95, 96, 150, 197.5, 198, 246.1]
    log = bus_log(spark, [GOLDEN[0]] * len(hours), times=[T0 + dt.timedelta(hours=h) for h in hours])
    for as_of in (100, 200, 245, 247, 300):
        got = retention.kpi_retention(fact_table(log), T0 + as_of * HOUR).collect()
        written = sorted(h for h in hours if h <= as_of)
        start = 0
        for i in range(1, len(written)):
            if written[i] - written[i - 1] > 48:
                start = i
        visible = written and as_of - written[-1] <= 48
        expected = len(written) - start if visible else None
        assert (got[0]["total"] if got else None) == expected, as_of


def _log(spark):
    p0 = bus_log(spark, [f"v{i}" for i in range(5)], partition=0)
    p1 = bus_log(spark, [f"w{i}" for i in range(3)], partition=1)
    return p0.unionByName(p1)


def _ledger(spark):
    return spark.createDataFrame(
        [("g1", "topup.notify", 0, 3, T0), ("g2", "topup.notify", 1, 2, T0), ("g1", "topup.legacy", 0, 9, T0)],
        "group_id string, topic string, `partition` int, next_offset bigint, committed_at timestamp",
    )


def test_resume_and_ledger(spark):
    log, ledger = _log(spark), _ledger(spark)
    resumed = offsets.resume_from_offsets(log, ledger, "g1", ["topup.notify"])
    assert rows(resumed, "partition", "offset") == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2)]
    after = rows(offsets.offset_ledger(ledger, resumed, "g1"))
    assert after == sorted(
        [("g1", "topup.notify", 0, 5), ("g1", "topup.notify", 1, 3), ("g2", "topup.notify", 1, 2), ("g1", "topup.legacy", 0, 9)]
    )


def test_resume_twice_reads_nothing_new(spark):
    log, ledger = _log(spark), _ledger(spark)
    first = offsets.resume_from_offsets(log, ledger, "g1", ["topup.notify"])
    ledger2 = offsets.offset_ledger(ledger, first, "g1")
    assert offsets.resume_from_offsets(log, ledger2, "g1", ["topup.notify"]).count() == 0


def test_consumer_lag_against_row_count(spark):
    # Offsets with gaps, positions inside gaps, at the end and beyond it.
    offs = [0, 1, 2, 5, 6, 9, 10, 11, 20]
    log = spark.createDataFrame(
        [("t", 0, o, T0, None, "x") for o in offs],
        "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, key string, value string",
    )
    positions = [("a", 3), ("b", 0), ("c", 21), ("d", 30), ("e", 10), ("f", 12)]
    ledger = spark.createDataFrame(
        [(g, "t", 0, p, T0) for g, p in positions] + [("z", "t", 7, 1, T0)],
        "group_id string, topic string, `partition` int, next_offset bigint, committed_at timestamp",
    )
    for block in (1, 2, 4, 1 << 20):
        got = {r["group_id"]: (r["end_offset"], r["next_offset"], r["pending"]) for r in offsets.consumer_lag(log, ledger, block).collect()}
        expected = {g: (21, p, sum(o >= p for o in offs)) for g, p in positions}
        expected["z"] = (21, None, len(offs))
        assert got == expected, block
