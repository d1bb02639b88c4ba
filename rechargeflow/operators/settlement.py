"""Daily successes per province with every order counted once, beside the reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import MONEY_SUM
from rechargeflow.operators.kpis import NAMED_FACTS_CTE, with_province_name

#: The latest notification of an order is the greatest in these, in this order.
RECENCY = ("receive_notify_time", "timestamp", "topic", "partition", "offset")


def settlement_report(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per day and province: the sums over all notifications, and over each order's latest one.

    Copies of an order are summed up per province first; then only one row for each
    province an order was reported in takes part in finding its latest outcome.
    """
    outcome = F.struct(*RECENCY, "succ", "money")
    copies = with_province_name(facts, provinces).groupBy("request_id", "day", "province").agg(
        F.sum("succ").alias("succ"), F.sum("money").alias("money"), F.max(outcome).alias("latest")
    )
    settled = F.col("latest") == F.max("latest").over(Window.partitionBy("request_id"))
    total = lambda c: F.coalesce(F.sum(F.when(F.col("settled"), F.col(c))), F.lit(0))
    return copies.withColumn("settled", settled).groupBy("day", "province").agg(
        F.sum("succ").alias("reported_succ"),
        F.sum("money").cast(MONEY_SUM).alias("reported_money"),
        F.count_if("settled").alias("orders"),
        total("latest.succ").alias("settled_succ"),
        total("latest.money").cast(MONEY_SUM).alias("settled_money"),
    )


# Reference SQL (DuckDB).
SETTLEMENT_REPORT_SQL = NAMED_FACTS_CTE + """,
ranked as (
  select *, row_number() over (
    partition by request_id order by receive_notify_time desc, "timestamp" desc, topic desc, "partition" desc, "offset" desc
  ) = 1 as latest from named_facts
)
select day, province, sum(succ)::bigint as reported_succ, sum(money)::decimal(28,2) as reported_money, count(*) filter (latest) as orders,
       coalesce(sum(succ) filter (latest), 0)::bigint as settled_succ, coalesce(sum(money) filter (latest), 0)::decimal(28,2) as settled_money
from ranked group by day, province
"""
