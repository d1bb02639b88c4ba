"""Data-quality and sizing reports over the facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import LOCAL_UTC_OFFSET, micros
from rechargeflow.operators.facts import FACTS_CTE


def repeated_requests(facts: DataFrame) -> DataFrame:
    """Request ids held by two or more facts, with copies, successes and the
    number of distinct result codes. Pre-aggregated by (id, result) so a hot id
    is combined map-side before the shuffle."""
    per_result = facts.groupBy("request_id", "result_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("succ").alias("s")
    )
    return (
        per_result.groupBy("request_id")
        .agg(
            F.sum("n").alias("copies"),
            F.sum("s").alias("successes"),
            F.count("result_code").alias("results"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrival_profile(
    facts: DataFrame,
    lateness: dt.timedelta = dt.timedelta(minutes=10),
    offset: dt.timedelta = LOCAL_UTC_OFFSET,
) -> DataFrame:
    """Per request day: facts, facts that reached the bus more than ``lateness``
    after the end of their request minute, and the longest bus delay in ms."""
    off_ms = micros(offset) // 1000
    request_ms = F.unix_millis("request_wall") - F.lit(off_ms)
    minute_end_ms = F.floor(F.unix_millis("request_wall") / 60_000) * 60_000 + 60_000 - F.lit(off_ms)
    bus_ms = F.unix_millis("timestamp")
    # Bus times carry microseconds, and a part of a millisecond too late is late.
    late = F.unix_micros("timestamp") > minute_end_ms * 1000 + F.lit(micros(lateness))
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum(late.cast("bigint")).alias("late_facts"),
        F.max(bus_ms - request_ms).alias("max_delay_ms"),
    )


def unknown_province_codes(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Codes the dimension does not know (exact text), with facts and successes."""
    per_code = facts.groupBy("province_code").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("succ").alias("succ")
    )
    known = provinces.select("province_code")
    return per_code.join(known, "province_code", "left_anti")


def result_code_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "result_code").agg(F.count(F.lit(1)).alias("orders"))


# Partial sketches are first merged per (day, slot), with the slot taken from
# the map task, so the final merge of a day reads at most this many sketches
# instead of one per map task.
SKETCH_SLOTS = 64


def _slot() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(SKETCH_SLOTS))


def approx_distinct_requests(facts: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day: exact orders and an HLL estimate of distinct request ids.

    ``lg_k = 14`` gives a relative standard error of about 0.8%; sketches are
    unioned in two levels so no task merges more than ``SKETCH_SLOTS`` of them.
    """
    partial = facts.select("day", "request_id", _slot().alias("slot")).groupBy("day", "slot").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("request_id", lg_k).alias("sketch")
    )
    return partial.groupBy("day").agg(
        F.sum("n").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("requests"),
    )


def latency_quantiles(facts: DataFrame, k: int = 1000) -> DataFrame:
    """Per day with successes: approximate p50, p90 and p99 of ``cost_ms``.

    KLL sketches with ``k = 1000`` keep the rank error near 0.3%; each returned
    quantile is one of the day's values. Sketches merge in two levels.
    """
    ok = facts.where(F.col("succ") == 1).select("day", "cost_ms", _slot().alias("slot"))
    partial = ok.groupBy("day", "slot").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("cost_ms", k).alias("sketch")
    )
    merged = partial.groupBy("day").agg(
        F.sum("n").alias("successes"), F.kll_merge_agg_bigint("sketch").alias("sketch")
    )

    def q(p: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(p))

    return merged.select("day", "successes", q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99"))


# Reference SQL (DuckDB) for the exact profiles (the approximate ones have none).
REPEATED_REQUESTS_SQL = FACTS_CTE + """
select request_id, count(*)::bigint as copies, sum(succ)::bigint as successes,
       count(distinct result_code)::bigint as results
from facts group by request_id having count(*) >= 2
"""

LATE_ARRIVAL_PROFILE_SQL = FACTS_CTE + """
select day, count(*)::bigint as facts,
  sum((epoch_us("timestamp") > (epoch_ms(date_trunc('minute', request_wall)) + 60000 - 28800000 + 600000) * 1000)::bigint)::bigint
    as late_facts,
  max((epoch_us("timestamp") - (epoch_ms(request_wall) - 28800000) * 1000) // 1000)::bigint as max_delay_ms
from facts group by day
"""

UNKNOWN_PROVINCE_CODES_SQL = FACTS_CTE + """
select province_code, count(*)::bigint as facts, sum(succ)::bigint as succ
from facts where province_code not in (select province_code from province_codes)
group by province_code
"""

RESULT_CODE_COUNTS_SQL = FACTS_CTE + """
select day, result_code, count(*)::bigint as orders from facts group by day, result_code
"""
