"""Running totals in request-time buckets, kept as streaming state.

Buckets are the request day, hour and minute (never the arrival time). Without
a watermark a bucket never closes, so a late record still lands in its own
bucket; the state grows by at most 1,440 minute keys per day. A watermark is
opt-in (:func:`watermarked_minute_kpis`) and bounds the state at the price of
dropping records later than the allowed lateness.

:class:`LiveBuckets` reads current totals from the query's own state, whose size is
that of the buckets, however long the job has run. A watermark removes closed buckets
from the state, so :class:`BucketUpdates` stores what each trigger changed instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.config import MONEY_SUM
from rechargeflow.functions.times import epoch_minute_label
from rechargeflow.operators.facts import FACTS_CTE
from rechargeflow.streaming.delta_store import DeltaLog

BUCKET_COLUMNS = ("family", "day", "hour", "minute", "total", "succ", "money", "cost_ms")


def running_bucket_rows(facts: DataFrame) -> DataFrame:
    """Daily, hourly and minute totals of a fact stream in one stateful aggregation."""
    rolled = facts.groupingSets(
        [["day"], ["day", "hour"], ["day", "hour", "minute"]], "day", "hour", "minute"
    ).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("succ").alias("succ"),
        F.sum("money").alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
        F.grouping_id().alias("gid"),
    )
    return _by_family(rolled)


#: The state of the aggregation above, by position. Sums of amounts carry a flag for "no rows yet".
RUNNING_STATE = ("struct<day: string, hour: string, minute: string, gid: bigint>",
                 "struct<total: bigint, succ: bigint, money: decimal(28,2), no_money: boolean, cost_ms: bigint>")


def _by_family(rolled: DataFrame) -> DataFrame:
    gid = F.col("gid")
    family = F.when(gid == 3, F.lit("daily")).when(gid == 1, F.lit("hourly")).otherwise(F.lit("minute"))
    return rolled.select(
        family.alias("family"),
        "day",
        "hour",
        "minute",
        F.when(gid != 0, F.col("total")).alias("total"),
        "succ",
        F.when(gid != 1, F.col("money")).cast(MONEY_SUM).alias("money"),
        F.when(gid == 3, F.col("cost_ms")).alias("cost_ms"),
    )


def late_minute_rows(facts: DataFrame) -> DataFrame:
    """Minute totals with no watermark: every record counts, however late."""
    return facts.groupBy("day", "hour", "minute").agg(
        F.sum("succ").alias("succ"), F.sum("money").cast(MONEY_SUM).alias("money")
    )


LATE_STATE = ("struct<day: string, hour: string, minute: string>", "struct<succ: bigint, money: decimal(28,2), no_money: boolean>")


class LiveBuckets:
    """Running totals that exist only as the state of a streaming aggregation.

    Nothing is stored per batch: readers take the state of the last finished one from
    the checkpoint, while the job runs or after it."""

    def __init__(self, spark: SparkSession, root: str, state: tuple[str, str]):
        """``state`` gives the types of the aggregation's keys and values in its state."""
        self.spark = spark
        self.checkpoint = f"{root.rstrip('/')}/checkpoint"
        self.state = state

    def start(self, totals: DataFrame, trigger: str | None = "2 seconds") -> StreamingQuery:
        writer = totals.writeStream.outputMode("update").format("noop").option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()

    def current(self) -> DataFrame:
        """One row per bucket with its keys and values."""
        key, value = self.state
        rows = self.spark.read.format("statestore").load(self.checkpoint)
        return rows.select(F.col("key").cast(key).alias("key"), F.col("value").cast(value).alias("value")).select("key.*", "value.*")

    def running(self) -> DataFrame:
        """The current rows of :func:`running_bucket_rows`."""
        return _by_family(self.current())


def watermarked_minute_rows(facts: DataFrame, lateness: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Minute totals with an event-time watermark on the request time.

    Records whose request minute is older than the newest request time seen
    minus ``lateness`` are dropped, and closed minutes leave the state.
    """
    seconds = int(lateness.total_seconds())
    timed = facts.withColumn("event_time", F.col("request_wall")).withWatermark(
        "event_time", f"{seconds} seconds"
    )
    per_minute = timed.groupBy(F.window("event_time", "1 minute").alias("w")).agg(
        F.sum("succ").alias("succ"), F.sum("money").cast(MONEY_SUM).alias("money")
    )
    label = epoch_minute_label(F.floor(F.unix_seconds(F.col("w.start")) / 60))
    return per_minute.select(
        F.substring(label, 1, 8).alias("day"),
        F.substring(label, 9, 2).alias("hour"),
        F.substring(label, 11, 2).alias("minute"),
        "succ",
        "money",
    )


#: Most partitions of the state of open buckets. There are a few thousand of those however
#: large the log is, and each partition costs a task and its files in every micro-batch.
STATE_PARTITIONS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class BucketUpdates:
    """Stores each trigger's updated buckets by batch id (append-only, see
    :class:`DeltaLog`); readers take the newest row per key."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.log: DeltaLog | None = None

    def _log_for(self, rows: DataFrame) -> DeltaLog:
        if self.log is None:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
            self.log = DeltaLog(self.spark, f"{self.root}/updates", ddl)
        return self.log

    def write(self, updates: DataFrame, batch_id: int) -> None:
        # A replayed batch id writes a new attempt that supersedes the old one.
        self._log_for(updates).write(updates, batch_id)

    def start(self, rows: DataFrame, trigger: str | None = "2 seconds", name: str | None = None) -> StreamingQuery:
        self._log_for(rows)
        writer = (
            rows.writeStream.outputMode("update")
            .foreachBatch(self.write)
            .option("checkpointLocation", f"{self.root}/checkpoint")
        )
        if name:
            writer = writer.queryName(name)
        writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
        # A query keeps the number of partitions that the session had when it first started.
        conf = rows.sparkSession.conf
        before = conf.get(_SHUFFLE_PARTITIONS)
        conf.set(_SHUFFLE_PARTITIONS, str(min(int(before), STATE_PARTITIONS)))
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS, before)

    def latest(self, columns: tuple[str, ...]) -> DataFrame:
        """Each bucket's row from the newest batch that updated it."""
        measures = [c for c in columns if c not in self.keys]
        updates = self.log.committed()
        newest = updates.groupBy(*self.keys).agg(
            F.max_by(F.struct(*measures), F.col("batch_id")).alias("m")
        )
        return newest.select(*self.keys, *[F.col(f"m.{c}").alias(c) for c in measures]).select(*columns)


# Reference SQL (DuckDB): the final buckets equal the batch totals.
RUNNING_BUCKETS_SQL = FACTS_CTE + """
select 'daily' as family, day, null as hour, null as minute, count(*)::bigint as total, sum(succ)::bigint as succ,
       sum(money)::decimal(28,2) as money, sum(cost_ms)::bigint as cost_ms
from facts group by day
union all
select 'hourly', day, hour, null, count(*)::bigint, sum(succ)::bigint, null, null from facts group by day, hour
union all
select 'minute', day, hour, minute, null, sum(succ)::bigint, sum(money)::decimal(28,2), null
from facts group by day, hour, minute
"""
