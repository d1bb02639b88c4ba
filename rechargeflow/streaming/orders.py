"""One current row per order, kept up from a stream of notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.operators.facts import FACTS_CTE, fact_table
from rechargeflow.streaming.delta_store import DeltaLog

OUTCOME = ("day", "province_code", "result_code", "succ", "money", "cost_ms")
#: The latest notification of an order is the greatest in these, in this order.
RECENCY = ("receive_notify_time", "timestamp", "topic", "partition", "offset")
ORDER_COLUMNS = (
    "request_id string, day string, province_code string, result_code string, succ bigint, money decimal(18,2), "
    "cost_ms bigint, receive_notify_time string, `timestamp` timestamp, topic string, `partition` int, `offset` bigint, "
    "notifications bigint"
)


def latest_outcomes(rows: DataFrame, notifications) -> DataFrame:
    """Per request id, the outcome of its latest row and the sum of ``notifications``."""
    latest = F.max_by(F.struct(*OUTCOME, *RECENCY), F.struct(*RECENCY)).alias("latest")
    return rows.groupBy("request_id").agg(latest, F.sum(notifications).alias("notifications")).select(
        "request_id", "latest.*", "notifications"
    )


class SettledOrders:
    """Stores each micro-batch's orders under its batch id; a reader merges them.

    The latest notification and the count both merge in any order, so neither the
    split into batches nor late rows matter, and a replayed batch replaces its rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.updates = DeltaLog(spark, f"{self.root}/orders", ORDER_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.updates.write(latest_outcomes(fact_table(batch), F.lit(1).cast("bigint")), batch_id)

    def start(self, log_stream: DataFrame, trigger: str | None = "2 seconds") -> StreamingQuery:
        writer = log_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()

    def current(self) -> DataFrame:
        merged = latest_outcomes(self.updates.committed(), F.col("notifications"))
        return merged.select("request_id", *OUTCOME, "notifications")


# Reference SQL (DuckDB): the outcome of each order's latest notification.
SETTLED_ORDERS_SQL = FACTS_CTE + """
select request_id, day, province_code, result_code, succ, money, cost_ms,
       count(*) over (partition by request_id)::bigint as notifications
from facts
qualify row_number() over (
  partition by request_id order by receive_notify_time desc, "timestamp" desc, topic desc, "partition" desc, "offset" desc
) = 1
"""
