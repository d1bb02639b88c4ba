"""The streaming KPI job: bus log in, KPI deltas, quarantine and ledger out.

Each micro-batch is decoded once and cached, then

1. rejected records go to the quarantine with their reason,
2. the batch's daily, hourly, province and minute KPI rows are stored as one
   delta under the batch id (see :class:`KpiDeltaStore`),
3. the consumer positions reached by the batch are recorded,

and one commit row then makes all three visible together, with the batch's
record and order counts. A reader never sees positions without the KPIs
they led to.

Recovery uses the stream's checkpoint: an interrupted batch is run again with
the same id and the same records, and its delta replaces the earlier attempt,
so nothing is lost or counted twice. No watermark is set: a record of any age
adds to its own request-time bucket.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.config import LIVE_GROUP, RECHARGE_SERVICE
from rechargeflow.operators.facts import facts_of, without_used_text
from rechargeflow.operators.kpis import all_kpis
from rechargeflow.operators.records import classified_log
from rechargeflow.operators.rejects import rejects_of
from rechargeflow.sources.dimension import province_lookup
from rechargeflow.streaming.delta_store import COMMIT_SCHEMA, DeltaLog, KpiDeltaStore, commit_batch

LEDGER_COLUMNS = "group_id string, topic string, `partition` int, next_offset bigint"
QUARANTINE_COLUMNS = "topic string, `partition` int, `offset` bigint, reason string, value string"


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


class KpiStreamJob:
    """Keeps the four KPI tables current from a streaming bus log.

    ``root`` is a folder every executor can reach; it holds the checkpoint,
    the delta store, the quarantine and the ledger, so that a new checkpoint
    can never reuse batch ids over old deltas of another one.
    """

    def __init__(self, spark: SparkSession, root: str, provinces: DataFrame,
                 group_id: str = LIVE_GROUP, service: str = RECHARGE_SERVICE, compact_every: int = 1000):
        """``compact_every``: batches after which the KPI deltas are rolled up."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.group_id = group_id
        self.service = service
        self.compact_every = compact_every
        self.provinces = province_lookup(provinces).cache()
        self.commits = f"{self.root}/commits"
        self.store = KpiDeltaStore(spark, f"{self.root}/kpis", commits=self.commits)
        self.quarantine_log = DeltaLog(spark, f"{self.root}/quarantine", QUARANTINE_COLUMNS, commits=self.commits)
        self.ledger_log = DeltaLog(spark, f"{self.root}/ledger", LEDGER_COLUMNS, commits=self.commits)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        classified = without_used_text(
            classified_log(batch, self.service), "topic", "partition", "offset", "timestamp"
        ).persist()
        try:
            # One small job fills the cache and counts the batch.
            fact = F.col("recharge") & F.col("reason").isNull()
            counts = classified.agg(
                F.count(F.lit(1)).alias("records"), F.sum(fact.cast("bigint")).alias("orders")
            ).first()
            if counts["records"] == 0:
                return
            attempt, now = uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)
            rejects = rejects_of(classified, "topic", "partition", "offset")
            self.quarantine_log.write_data(rejects, batch_id, attempt, now)
            facts = facts_of(classified, "topic", "partition", "offset", "timestamp")
            self.store.write_data(all_kpis(facts, self.provinces), batch_id, attempt, now)
            positions = classified.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            self.ledger_log.write_data(
                positions.select(F.lit(self.group_id).alias("group_id"), "topic", "partition", "next_offset"),
                batch_id, attempt, now,
            )
            # The KPI delta, the quarantine and the new positions become
            # visible together, with the batch's counts, in one commit row.
            commit_batch(self.spark, self.commits, batch_id, attempt, now,
                         {"records": counts["records"], "orders": counts["orders"] or 0})
            if (batch_id + 1) % self.compact_every == 0:
                self.store.compact()
        finally:
            classified.unpersist()

    def start(self, log_stream: DataFrame, trigger: str | None = "2 seconds") -> StreamingQuery:
        """Start the query; ``trigger=None`` drains what is available and stops."""
        writer = (
            log_stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .queryName(f"recharge-kpis-{self.group_id}")
        )
        return _trigger(writer, trigger).start()

    def run_available(self, log_stream: DataFrame) -> None:
        query = self.start(log_stream, trigger=None)
        query.awaitTermination()

    # -- readers -----------------------------------------------------------------

    def totals(self, day: str | None = None) -> DataFrame:
        """The stored KPI rows, or those of one day without reading the others' totals."""
        return self.store.totals(day=day)

    def batch_orders(self) -> DataFrame:
        """Per batch id: the number of usable recharge notifications it held
        (from the batch's newest commit)."""
        commits = self.spark.read.schema(COMMIT_SCHEMA + ", segment bigint, records bigint, orders bigint").parquet(self.commits)
        newest = commits.groupBy("batch_id").agg(F.max_by("orders", F.struct("written_at", "attempt")).alias("orders"))
        return newest.select("batch_id", "orders")

    def quarantine(self) -> DataFrame:
        return self.quarantine_log.committed()

    def ledger(self) -> DataFrame:
        """Latest position per (group, topic, partition); positions only move forward."""
        rows = self.ledger_log.committed()
        return rows.groupBy("group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))
