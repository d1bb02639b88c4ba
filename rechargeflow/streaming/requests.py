"""Requests on the live log: each counted once however often it is re-sent, and bursts of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.config import micros
from rechargeflow.operators.facts import FACTS_CTE, fact_table
from rechargeflow.streaming.log_end import LogEnd

FIRST_COLUMNS = "day string, request_id string"
BURST_COLUMNS = "province_code string, started timestamp, ended timestamp, orders bigint, succ bigint"
BURST_GAP = dt.timedelta(minutes=10)


def _append(rows: DataFrame, root: str, trigger: str | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", f"{root}/rows").option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


class FirstNotifications:
    """Delivers each request once, when its first notification is read.

    A request id stays in the state until the log's time is ``limit`` past its first
    notification, so the state holds the ids of that stretch only. A copy that comes later
    counts again, and a record more than ``limit`` behind the newest one is dropped.
    """

    def __init__(self, spark: SparkSession, root: str, limit: dt.timedelta = dt.timedelta(days=2)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.limit = limit

    def start(self, log: DataFrame, trigger: str | None = "10 seconds") -> StreamingQuery:
        requests = fact_table(log).select("day", "request_id", "timestamp").withWatermark("timestamp", f"{micros(self.limit)} microseconds")
        return _append(requests.dropDuplicatesWithinWatermark(["request_id"]).select("day", "request_id"), self.root, trigger)

    def daily_requests(self) -> DataFrame:
        """Per request day, the requests delivered so far."""
        return self.spark.read.schema(FIRST_COLUMNS).parquet(f"{self.root}/rows").groupBy("day").agg(F.count("*").alias("requests"))


class OrderBursts:
    """Finds stretches in which a province's notifications follow each other closely.

    By bus time, a notification up to ``gap`` after the one before it belongs to the same burst.
    A burst is delivered once the log's time is ``lateness`` past its end; until then records
    read late can still extend it or join it with another.
    """

    def __init__(self, spark: SparkSession, root: str, gap: dt.timedelta = BURST_GAP, lateness: dt.timedelta = dt.timedelta(days=1)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gap = gap
        self.lateness = lateness
        self.end = LogEnd(spark, f"{self.root}/end")

    def start(self, log: DataFrame, trigger: str | None = "10 seconds") -> StreamingQuery:
        rows = self.end.added_to(fact_table(log).select("province_code", "succ", "timestamp"))
        rows = rows.withWatermark("timestamp", f"{micros(self.lateness)} microseconds")
        bursts = rows.groupBy(F.session_window("timestamp", f"{micros(self.gap)} microseconds").alias("stretch"), "province_code").agg(
            F.min("timestamp").alias("started"), F.max("timestamp").alias("ended"), F.count("*").alias("orders"), F.sum("succ").alias("succ")
        )
        return _append(bursts.drop("stretch"), self.root, trigger)

    def bursts(self, least_orders: int = 5) -> DataFrame:
        """Delivered bursts of at least ``least_orders`` notifications."""
        return self.spark.read.schema(BURST_COLUMNS).parquet(f"{self.root}/rows").where(F.col("orders") >= least_orders)


# Reference SQL (DuckDB).
FIRST_NOTIFICATIONS_SQL = FACTS_CTE + """
select day, count(distinct request_id)::bigint as requests from facts group by day
"""

ORDER_BURSTS_SQL = FACTS_CTE + """
, marked as (
  select province_code, succ, "timestamp" as t,
         case when "timestamp" <= lag("timestamp") over w + interval 10 minutes then 0 else 1 end as starts
  from facts window w as (partition by province_code order by "timestamp")
), numbered as (
  select *, sum(starts) over (partition by province_code order by t rows unbounded preceding) as burst from marked
)
select province_code, min(t) as started, max(t) as ended, count(*)::bigint as orders, sum(succ)::bigint as succ
from numbered group by province_code, burst having count(*) >= 5
"""
