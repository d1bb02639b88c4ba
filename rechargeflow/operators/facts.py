"""The recharge fact table that every KPI reads.

One row per usable recharge notification, repeats and late rows included.
Buckets come from the request time inside ``requestId`` (characters 1-8, 9-10
and 11-12), never from the notification or bus time. ``succ`` is 1 only for the
exact result text ``0000``; failed orders stay as rows with zero money and
latency so that every KPI group they touch still appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import MONEY, RECHARGE_SERVICE, SUCCESS_CODE
from rechargeflow.operators.records import CLASSIFIED_LOG_CTE, classified_log, classify, decode
from rechargeflow.operators.rejects import fail_on_reject

FACT_COLUMNS = (
    "request_id",
    "day",
    "hour",
    "minute",
    "province_code",
    "succ",
    "money",
    "cost_ms",
)


def facts_of(classified: DataFrame, *keys: str, success_code: str = SUCCESS_CODE) -> DataFrame:
    """Facts of classified records, keeping ``keys`` and the wide working
    columns (``result_code, fee, latency_ms, request_wall, notify_wall``) that
    the profile reports use; column pruning drops what a query does not read."""
    c = F.col
    ok = c("result_code") == success_code
    latency = F.unix_millis(c("notify_wall")) - F.unix_millis(c("request_wall"))
    zero = F.lit(0).cast(MONEY)
    return classified.where(c("recharge") & c("reason").isNull()).select(
        *keys,
        "request_id",
        F.substring("request_id", 1, 8).alias("day"),
        F.substring("request_id", 9, 2).alias("hour"),
        F.substring("request_id", 11, 2).alias("minute"),
        "province_code",
        ok.cast("bigint").alias("succ"),
        F.when(ok, c("fee")).otherwise(zero).alias("money"),
        F.when(ok, latency).otherwise(F.lit(0)).cast("bigint").alias("cost_ms"),
        "result_code",
        "fee",
        "receive_notify_time",
        latency.cast("bigint").alias("latency_ms"),
        "request_wall",
        "notify_wall",
    )


def fact_table(
    log: DataFrame, service: str = RECHARGE_SERVICE, strict: bool = False, success_code: str = SUCCESS_CODE
) -> DataFrame:
    """Facts of a bus log, with its ``topic, partition, offset, timestamp``.

    ``service`` and ``success_code`` name the counted service and the result
    code of a success; ``strict`` fails the job on any rejected record."""
    classified = classified_log(log, service, success_code)
    if strict:
        classified = fail_on_reject(classified)
    return facts_of(classified, "topic", "partition", "offset", "timestamp", success_code=success_code)


def recharge_facts(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    return fact_table(log, service).select("topic", "partition", "offset", *FACT_COLUMNS)


def success_measures(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    return fact_table(log, service).select(
        "topic", "partition", "offset", "result_code", "succ", "fee", "money", "latency_ms", "cost_ms"
    )


def request_time_keys(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    return fact_table(log, service).select(
        "topic", "partition", "offset", "request_id", "day", "hour", "minute"
    )


def request_latency(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    return fact_table(log, service).select(
        "topic",
        "partition",
        "offset",
        F.substring("request_id", 1, 17).alias("request_time"),
        F.col("receive_notify_time").alias("notify_time"),
        "latency_ms",
    )


def without_used_text(classified: DataFrame, *keys: str) -> DataFrame:
    """Classified records as they are stored or cached for several outputs: ``keys``,
    what :func:`facts_of` needs, and the raw text of rejects only."""
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return classified.select(
        *keys, "request_id", "province_code", "result_code", "fee", "recharge", "request_wall", "notify_wall",
        "receive_notify_time", "reason", value,
    )


def batch_order_count(facts: DataFrame) -> DataFrame:
    """Exactly one row: the number of facts."""
    return facts.agg(F.count(F.lit(1)).alias("orders"))


__all__ = [
    "FACT_COLUMNS",
    "facts_of",
    "fact_table",
    "recharge_facts",
    "success_measures",
    "request_time_keys",
    "request_latency",
    "batch_order_count",
    "without_used_text",
    "classify",
    "decode",
]


# Reference SQL (DuckDB) for the fact table: ``facts`` is a CTE with the same
# columns as :func:`fact_table`.
def fact_select_sql(classified: str, keys: str) -> str:
    """SELECT of the fact columns (after ``keys``) from a classified CTE."""
    return f"""
  select {keys}, request_id,
    substr(request_id, 1, 8) as day, substr(request_id, 9, 2) as hour, substr(request_id, 11, 2) as minute,
    province_code,
    (result_code = '0000')::bigint as succ,
    case when result_code = '0000' then fee else 0 end::decimal(18,2) as money,
    case when result_code = '0000' then epoch_ms(notify_wall) - epoch_ms(request_wall) else 0 end::bigint as cost_ms,
    result_code, fee, receive_notify_time,
    (epoch_ms(notify_wall) - epoch_ms(request_wall))::bigint as latency_ms,
    request_wall, notify_wall
  from {classified}
  where recharge and reason is null
"""


FACTS_CTE = CLASSIFIED_LOG_CTE + ",\nfacts as (" + fact_select_sql(
    "classified_log", 'topic, "partition", "offset", "timestamp"'
) + ")\n"

RECHARGE_FACTS_SQL = FACTS_CTE + """
select topic, "partition", "offset", request_id, day, hour, minute, province_code, succ, money, cost_ms from facts
"""

SUCCESS_MEASURES_SQL = FACTS_CTE + """
select topic, "partition", "offset", result_code, succ, fee, money, latency_ms, cost_ms from facts
"""

REQUEST_TIME_KEYS_SQL = FACTS_CTE + """
select topic, "partition", "offset", request_id, day, hour, minute from facts
"""

REQUEST_LATENCY_SQL = FACTS_CTE + """
select topic, "partition", "offset", substr(request_id, 1, 17) as request_time,
       receive_notify_time as notify_time, latency_ms from facts
"""

BATCH_ORDER_COUNT_SQL = FACTS_CTE + """
select count(*)::bigint as orders from facts
"""
