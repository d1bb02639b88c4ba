"""Records the KPI job cannot use, each with one reason.

Rejects go to their own table instead of failing the batch; ``strict`` turns
any reject into a job failure for pipelines that must not lose a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import RECHARGE_SERVICE
from rechargeflow.operators.records import CLASSIFIED_LOG_CTE, classified_log


def rejects_of(classified: DataFrame, *keys: str) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*keys, "reason", "value")


def rejected_records(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """``topic, partition, offset, reason, value`` for every rejected record."""
    return rejects_of(classified_log(log, service), "topic", "partition", "offset")


def rejects_by_reason(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """Rejected records per topic and reason (repeats each count)."""
    return (
        rejected_records(log, service)
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Strict mode: the job raises on the first rejected record it meets.

    The check is a filter of its own, so it runs on every record before any
    other condition (such as "is a recharge notification") can skip it.
    """
    message = F.concat(F.lit("rejected log record: "), F.coalesce(F.col("reason"), F.lit("")))
    return classified.where(F.assert_true(F.col("reason").isNull(), message).isNull())


# Reference SQL (DuckDB) for the reject queries, built on the classification CTE.
REJECTED_RECORDS_SQL = CLASSIFIED_LOG_CTE + """
select topic, "partition", "offset", reason, value from classified_log where reason is not null
"""

REJECTS_BY_REASON_SQL = CLASSIFIED_LOG_CTE + """
select topic, reason, count(*)::bigint as records
from classified_log where reason is not null group by topic, reason
"""
