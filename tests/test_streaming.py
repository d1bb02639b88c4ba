"""Streaming laws on the made-up golden log split into micro-batches."""

import os
import shutil

from rechargeflow.operators import kpis
from rechargeflow.operators.facts import fact_table
from rechargeflow.sources.bus import stream_bus_table
from rechargeflow.streaming.buckets import (
    BUCKET_COLUMNS, RUNNING_STATE, BucketUpdates, LiveBuckets, running_bucket_rows, watermarked_minute_rows,
)
from rechargeflow.streaming.delta_store import KpiDeltaStore
from rechargeflow.streaming.jobs import DailySuccessCounter
from rechargeflow.streaming.kpi_job import KpiStreamJob
from tests.helpers import GOLDEN, bus_log, drop, provinces, rows


def _batch_kpis(spark):
    return rows(kpis.all_kpis(fact_table(bus_log(spark, GOLDEN)), provinces(spark)))


def test_batches_restart_and_replay(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "job")
    os.makedirs(src)
    # Stream folders hold parquet files directly; each drop is one file.
    def drop(name, values, start):
        df = bus_log(spark, values, start_offset=start).coalesce(1)
        df.write.parquet(os.path.join(str(tmp_path), "stage", name))
        part = [f for f in os.listdir(os.path.join(str(tmp_path), "stage", name)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(str(tmp_path), "stage", name, part), os.path.join(src, f"{name}.parquet"))

    drop("b1", GOLDEN[:4], 0)
    job = KpiStreamJob(spark, root, provinces(spark))
    job.run_available(stream_bus_table(spark, src))
    drop("b2", GOLDEN[4:7], 4)
    drop("b3", GOLDEN[7:], 7)
    # A new job object on the same folder continues from the checkpoint.
    job = KpiStreamJob(spark, root, provinces(spark))
    job.run_available(stream_bus_table(spark, src))
    assert rows(job.totals()) == _batch_kpis(spark)
    # Replaying batch 0 with the same records replaces its delta.
    job.process_batch(bus_log(spark, GOLDEN[:4]), 0)
    assert rows(job.totals()) == _batch_kpis(spark)
    # An empty batch adds nothing.
    job.process_batch(bus_log(spark, GOLDEN[:4]).limit(0), 99)
    assert rows(job.totals()) == _batch_kpis(spark)
    ledger = {r["partition"]: r["next_offset"] for r in job.ledger().collect()}
    assert ledger == {0: 10}
    assert job.quarantine().count() == 0
    assert sum(r["orders"] for r in job.batch_orders().collect()) == 9


def test_any_split_gives_batch_result(spark, tmp_path):
    store = KpiDeltaStore(spark, str(tmp_path / "store"))
    splits = [GOLDEN[:1], GOLDEN[1:2], GOLDEN[2:9], GOLDEN[9:]]
    start = 0
    for batch_id, part in enumerate(splits):
        store.write_delta(kpis.all_kpis(fact_table(bus_log(spark, part, start_offset=start)), provinces(spark)), batch_id)
        start += len(part)
    assert rows(store.totals()) == _batch_kpis(spark)


def test_compaction_keeps_totals(spark, tmp_path):
    store = KpiDeltaStore(spark, str(tmp_path / "store"))
    facts = fact_table(bus_log(spark, GOLDEN))
    store.write_delta(kpis.all_kpis(facts, provinces(spark)), 0)
    store.write_delta(kpis.all_kpis(facts, provinces(spark)), 0)  # replayed batch: one counts
    before = rows(store.totals())
    assert before == _batch_kpis(spark)
    store.compact()
    assert rows(store.totals()) == before
    store.compact()
    assert rows(store.totals()) == before
    store.write_delta(kpis.all_kpis(facts, provinces(spark)), 1)
    doubled = rows(store.totals())
    store.compact()
    assert rows(store.totals()) == doubled


def test_running_buckets_and_watermark(spark, tmp_path):
    src = str(tmp_path / "src")
    os.makedirs(src)
    # First drop: orders at 03:00-03:05; second: one at 23:59 and a late 03:01 failure.
    first, second = GOLDEN[:4], [GOLDEN[5], GOLDEN[2].replace("030100000003", "030101000011")]
    for i, part in enumerate((first, second)):
        stage = str(tmp_path / f"stage{i}")
        bus_log(spark, part, start_offset=10 * i).coalesce(1).write.parquet(stage)
        f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
        os.rename(os.path.join(stage, f), os.path.join(src, f"part{i}.parquet"))

    facts = fact_table(stream_bus_table(spark, src))
    buckets = BucketUpdates(spark, str(tmp_path / "buckets"), ("family", "day", "hour", "minute"))
    buckets.start(running_bucket_rows(facts), trigger=None).awaitTermination()
    daily = [r for r in rows(buckets.latest(BUCKET_COLUMNS)) if r[0] == "daily"]
    assert [(r[1], r[4], r[5]) for r in daily] == [("20170412", 6, 4)]

    facts = fact_table(stream_bus_table(spark, src))
    marked = BucketUpdates(spark, str(tmp_path / "marked"), ("day", "hour", "minute"))
    marked.start(watermarked_minute_rows(facts), trigger=None).awaitTermination()
    got = rows(marked.latest(("day", "hour", "minute", "succ", "money")))
    # The late 03:01 record of the second batch is beyond the 10-minute lateness.
    assert [(r[1], r[2], r[3]) for r in got] == [("03", "00", 2), ("03", "01", 0), ("03", "05", 1), ("23", "59", 1)]


def test_bucket_state_has_few_partitions(spark, tmp_path):
    drop(bus_log(spark, GOLDEN), tmp_path / "src", "log")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        buckets = BucketUpdates(spark, str(tmp_path / "buckets"), ("day", "hour", "minute"))
        buckets.start(watermarked_minute_rows(fact_table(stream_bus_table(spark, str(tmp_path / "src")))), trigger=None).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(tmp_path / "buckets/checkpoint/state/0") if d.isdigit()]) == 8
    assert sum(r.succ for r in buckets.latest(("day", "hour", "minute", "succ", "money")).collect()) == 6


def test_daily_success_counter(spark, tmp_path):
    src = str(tmp_path / "src")
    stage = str(tmp_path / "stage")
    bus_log(spark, GOLDEN).coalesce(1).write.parquet(stage)
    os.makedirs(src)
    f = [x for x in os.listdir(stage) if x.endswith(".parquet")][0]
    os.rename(os.path.join(stage, f), os.path.join(src, "log.parquet"))
    counter = DailySuccessCounter(spark, str(tmp_path / "v1"))
    counter.start(stream_bus_table(spark, src), trigger=None).awaitTermination()
    counter.start(stream_bus_table(spark, src), trigger=None).awaitTermination()  # restart adds nothing
    assert rows(counter.counts()) == [("succ-20170412", "20170412", 5), ("succ-20170413", "20170413", 1)]


def test_store_retention_restarts_a_day(spark, tmp_path):
    import datetime as dt

    store = KpiDeltaStore(spark, str(tmp_path / "store"))
    facts = fact_table(bus_log(spark, GOLDEN))
    store.write_delta(kpis.all_kpis(facts, provinces(spark)), 0)
    first = store.committed().agg({"written_at": "max"}).first()[0].replace(tzinfo=dt.timezone.utc)
    def daily(df):
        return {r["day"]: r["total"] for r in kpis.family(df, "daily").collect()}

    assert daily(store.retained(first + dt.timedelta(hours=48))) == {"20170412": 8, "20170413": 1}
    assert daily(store.retained(first + dt.timedelta(hours=49))) == {}


def test_compaction_repeated_after_a_failure(spark, tmp_path):
    store = KpiDeltaStore(spark, str(tmp_path / "store"))
    store.write_delta(kpis.all_kpis(fact_table(bus_log(spark, GOLDEN)), provinces(spark)), 0)
    store.compact()
    # As if the first attempt had ended after its totals and before its marker.
    shutil.rmtree(tmp_path / "store" / "compactions")
    store.compact()
    assert rows(store.totals()) == _batch_kpis(spark)


def test_readers_open_only_what_compaction_left(spark, tmp_path):
    store = KpiDeltaStore(spark, str(tmp_path / "store"), segment_batches=1)
    families = kpis.all_kpis(fact_table(bus_log(spark, GOLDEN)), provinces(spark)).cache()
    for batch_id in range(3):
        store.write_delta(families.where(f"hash(day, family) % 3 = {batch_id} or hash(day, family) % 3 = -{batch_id}"), batch_id)
    store.compact()
    store.compact()
    store.write_delta(families.where("day = '20170413'"), 3)
    opened = {f.split("/store/")[1].split("/")[0:2][1] for f in store.totals().inputFiles() if "/commits/" not in f}
    assert opened == {"generation=2", "segment=3"}
    day = store.totals(day="20170413")
    assert rows(day) == rows(store.totals().where("day = '20170413'"))
    assert {r["total"] for r in kpis.family(day, "daily").collect()} == {2}
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()


def test_job_compacts_its_deltas(spark, tmp_path):
    job = KpiStreamJob(spark, str(tmp_path / "job"), provinces(spark), compact_every=2)
    for batch_id, part in enumerate((GOLDEN[:3], GOLDEN[3:8], GOLDEN[8:])):
        job.process_batch(bus_log(spark, part, start_offset=10 * batch_id), batch_id)
    assert os.listdir(tmp_path / "job" / "kpis" / "compacted").count("generation=1") == 1
    assert rows(job.totals()) == _batch_kpis(spark)
    # A batch that is run again after it was rolled up still counts once.
    job.process_batch(bus_log(spark, GOLDEN[3:8], start_offset=10), 1)
    assert rows(job.totals()) == _batch_kpis(spark)


def test_live_buckets_are_read_from_the_state(spark, tmp_path):
    src = tmp_path / "src"
    buckets = LiveBuckets(spark, str(tmp_path / "job"), RUNNING_STATE)
    drop(bus_log(spark, GOLDEN).limit(0), src, "empty")
    buckets.start(running_bucket_rows(fact_table(stream_bus_table(spark, str(src)))), trigger=None).awaitTermination()
    assert buckets.running().count() == 0
    for n in range(0, len(GOLDEN), 4):
        drop(bus_log(spark, GOLDEN[n:n + 4], start_offset=n), src, f"part{n}")
        # A restart continues from the checkpoint.
        buckets.start(running_bucket_rows(fact_table(stream_bus_table(spark, str(src)))), trigger=None).awaitTermination()
    found = buckets.running()
    assert found.columns == list(BUCKET_COLUMNS)
    expected = running_bucket_rows(fact_table(bus_log(spark, GOLDEN)))
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) and found.count() > 10
    # Nothing but the checkpoint exists, so no reader can depend on old updates.
    assert os.listdir(tmp_path / "job") == ["checkpoint"]
