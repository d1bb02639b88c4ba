"""The message-bus log: one row per record with its topic, partition, offset,
bus timestamp, producer key and the raw value text.

In production the log comes from Kafka (``format("kafka")``); archived logs
and tests use a Parquet table with the same six columns. Both paths give the
same rows, and the streaming readers start from the earliest offset and cap
how much one micro-batch takes.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import LOG_TOPICS

BUS_SCHEMA = (
    "topic string, `partition` int, `offset` bigint, `timestamp` timestamp, key string, value string"
)
BUS_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def only_topics(log: DataFrame, topics: Sequence[str] = LOG_TOPICS) -> DataFrame:
    """Records of the listed topics, matched exactly; the filter reaches the scan."""
    return log.where(F.col("topic").isin(list(topics)))


def read_bus_table(spark: SparkSession, path: str, topics: Sequence[str] | None = LOG_TOPICS) -> DataFrame:
    """Batch read of an archived bus log (Parquet with :data:`BUS_SCHEMA` columns)."""
    log = spark.read.parquet(path).select(*BUS_COLUMNS)
    return only_topics(log, topics) if topics is not None else log


def stream_bus_table(
    spark: SparkSession,
    folder: str,
    topics: Sequence[str] | None = LOG_TOPICS,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int = 1,
    spread_partitions: int | None = None,
) -> DataFrame:
    """Streaming read of bus-log Parquet files dropped into ``folder``.

    Files are taken oldest first (``latestFirst`` off), each exactly once, at
    most ``max_files_per_trigger`` per micro-batch. ``spread_partitions``
    hash-distributes each micro-batch on the offset so that a batch of a few
    large files is parsed by that many tasks (Kafka's ``minPartitions`` option
    does the same for a topic with few partitions).
    """
    log = (
        spark.readStream.schema(BUS_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )
    if spread_partitions:
        log = log.repartition(spread_partitions, "offset")
    return only_topics(log, topics) if topics is not None else log


def kafka_options(
    bootstrap_servers: str,
    topics: Sequence[str] = LOG_TOPICS,
    records_per_partition_per_second: int = 10_000,
    partitions: int = 1,
    trigger_seconds: float = 2.0,
    min_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` that subscribe to ``topics``
    from the earliest offset.

    Kafka's cap is a total per trigger, so the per-partition rate is scaled by
    the partition count and the trigger interval. The job fails if records it has
    not read are gone; pass ``failOnDataLoss`` in ``extra`` to skip them instead.
    """
    cap = int(records_per_partition_per_second * partitions * trigger_seconds)
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max(cap, 1)),
        "failOnDataLoss": "true",
    }
    if min_partitions:
        # Split each topic partition's batch so every core parses a share.
        options["minPartitions"] = str(min_partitions)
    if extra:
        options.update(extra)
    return options


def starting_offsets(ledger: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """Kafka's ``startingOffsets`` for a group that continues from its stored positions.

    ``partitions`` gives each topic's number of partitions, since Kafka wants all of
    them named; those without a position start at their earliest record. Pass the
    result to :func:`kafka_options` in ``extra``. It holds for a new checkpoint only.
    """
    earliest = -2
    starts = {topic: dict.fromkeys(map(str, range(n)), earliest) for topic, n in partitions.items()}
    own = ledger.where((F.col("group_id") == group_id) & F.col("topic").isin(list(partitions)))
    # One row per partition of the group.
    for r in own.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")).collect():
        starts[r["topic"]][str(r["partition"])] = r["next_offset"]
    return json.dumps(starts)


def read_bus_kafka(spark: SparkSession, options: dict[str, str], stream: bool = True) -> DataFrame:
    """The Kafka log with the same columns as the archived table."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**options).load()
    return raw.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


# Reference SQL (DuckDB): the records of both log topics, unchanged.
LOG_STREAM_SQL = """
select topic, "partition", "offset", "timestamp", key, value
from topup_log where topic in ('topup.notify', 'topup.notify.retry')
"""
