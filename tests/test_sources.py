"""Source helpers that need no running services."""

import json

from rechargeflow.sources.bus import kafka_options, only_topics, starting_offsets
from tests.helpers import bus_log


def test_kafka_options_subscribe_from_earliest_with_a_total_cap():
    opts = kafka_options("broker:9092", partitions=6, records_per_partition_per_second=10_000,
                         trigger_seconds=2.0, min_partitions=48)
    assert opts["subscribe"] == "topup.notify,topup.notify.retry"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == str(10_000 * 6 * 2)
    assert opts["minPartitions"] == "48"
    # Records that are gone before they were read stop the job, unless the caller wants to skip them.
    assert opts["failOnDataLoss"] == "true"
    assert kafka_options("broker:9092", extra={"failOnDataLoss": "false"})["failOnDataLoss"] == "false"


def test_topics_match_exactly(spark):
    log = bus_log(spark, ["a"], topic="topup.notify").unionByName(bus_log(spark, ["b"], topic="Topup.Notify"))
    assert [r["value"] for r in only_topics(log, ["topup.notify", "absent"]).collect()] == ["a"]


def test_kafka_starts_from_stored_positions(spark):
    ledger = spark.createDataFrame(
        [("g", "a", 1, 70), ("g", "other", 0, 5), ("h", "a", 0, 9)], "group_id string, topic string, `partition` int, next_offset long"
    )
    assert json.loads(starting_offsets(ledger, "g", {"a": 2, "b": 1})) == {"a": {"0": -2, "1": 70}, "b": {"0": -2}}
