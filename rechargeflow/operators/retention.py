"""KPI retention: a day's KPIs live until 48 hours after the day's last write.

Each fact writes its request day at its bus timestamp. A gap of more than the
time-to-live between consecutive writes lets the day expire, and the next
write starts it again from zero, so a reader sees only the day's *last run*.

Runs are found without sorting a day's writes in one task. Writes are put in
buckets of width ``ttl``: a gap longer than ``ttl`` never fits inside a bucket,
so it lies between the last write of one non-empty bucket and the first write
of the next. Facts are reduced to one row per (KPI key, bucket) in a single
aggregation; the run search then works on a few rows per day, and the last
run is simply "buckets from the run's first bucket on".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import KPI_TTL, LOCAL_UTC_OFFSET, MONEY_SUM, epoch_micros, micros
from rechargeflow.operators.facts import FACTS_CTE
from rechargeflow.operators.kpis import CUBE_KEYS, kpi_families, with_province_name
from rechargeflow.operators.reports import band_columns
from rechargeflow.config import BAND_BOUNDS


def _bucketed_cube(facts: DataFrame, as_of_us: int, ttl_us: int) -> DataFrame:
    """Facts written by ``as_of`` summed per cube key and write bucket, with the
    first and last write (epoch micros) of each row."""
    written = facts.where(F.col("timestamp") <= F.timestamp_micros(F.lit(as_of_us))).withColumn(
        "ts_us", F.unix_micros("timestamp")
    )
    return written.groupBy(*CUBE_KEYS, F.floor(F.col("ts_us") / F.lit(ttl_us)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("succ").alias("succ"),
        F.sum("money").alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
        F.min("ts_us").alias("first_us"),
        F.max("ts_us").alias("last_us"),
    )


def last_runs(segments: DataFrame, keys: list[str], ttl_us: int) -> DataFrame:
    """Start of the last run and last write per key.

    ``segments`` holds ``keys, seg_start_us, seg_end_us``: intervals that are
    covered by writes with no gap over ``ttl`` inside them (a bucket of
    writes, or a single write). A segment starts a run when it begins more
    than ``ttl`` after every earlier segment has ended.
    """
    before = (
        Window.partitionBy(*keys)
        .orderBy("seg_start_us", "seg_end_us")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = F.max("seg_end_us").over(before)
    starts = prev_end.isNull() | (F.col("seg_start_us") - prev_end > F.lit(ttl_us))
    return (
        segments.withColumn("starts_run", starts)
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col("starts_run"), F.col("seg_start_us"))).alias("run_start_us"),
            F.max("seg_end_us").alias("last_write_us"),
        )
    )


def retained_cube(
    facts: DataFrame,
    as_of,
    ttl: dt.timedelta = KPI_TTL,
    offset: dt.timedelta = LOCAL_UTC_OFFSET,
) -> DataFrame:
    """The KPI cube of each day's last run, for the days still visible at ``as_of``."""
    as_of_us = epoch_micros(as_of, offset)
    ttl_us = micros(ttl)
    # The cube feeds both the run search and the kept rows; a reliable
    # checkpoint (in the shared checkpoint folder) stores it once, so the log
    # is parsed once and the lineage after it is short.
    cube = _bucketed_cube(facts, as_of_us, ttl_us).checkpoint()
    segments = cube.groupBy("day", "bucket").agg(
        F.min("first_us").alias("seg_start_us"), F.max("last_us").alias("seg_end_us")
    )
    runs = (
        last_runs(segments, ["day"], ttl_us)
        .where(F.lit(as_of_us) - F.col("last_write_us") <= F.lit(ttl_us))
        .select("day", F.floor(F.col("run_start_us") / F.lit(ttl_us)).alias("start_bucket"))
    )
    # ``runs`` has one row per day; adaptive execution broadcasts it after
    # measuring it.
    kept = cube.join(runs, "day").where(F.col("bucket") >= F.col("start_bucket"))
    return kept.select(*CUBE_KEYS, "total", "succ", "money", "cost_ms")


def kpi_retention(facts: DataFrame, as_of, ttl: dt.timedelta = KPI_TTL) -> DataFrame:
    """Daily KPIs of the days visible at ``as_of``, over each day's last run."""
    return retained_cube(facts, as_of, ttl).groupBy("day").agg(
        F.sum("total").alias("total"),
        F.sum("succ").alias("succ"),
        F.sum("money").cast(MONEY_SUM).alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
    )


def retained_kpis(facts: DataFrame, provinces: DataFrame, as_of, ttl: dt.timedelta = KPI_TTL) -> DataFrame:
    """All four KPI families as a reader sees them at ``as_of``."""
    return kpi_families(retained_cube(facts, as_of, ttl), provinces)


def province_map_report(
    facts: DataFrame,
    provinces: DataFrame,
    day: str,
    as_of=None,
    ttl: dt.timedelta = KPI_TTL,
    bounds=BAND_BOUNDS,
    offset: dt.timedelta = LOCAL_UTC_OFFSET,
) -> DataFrame:
    """The map dashboard for ``day``: retained successes per province with
    colour bands. ``as_of`` defaults to one hour after the day's local end."""
    if as_of is None:
        start = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone(offset))
        as_of = start + dt.timedelta(days=1, hours=1)
    cube = retained_cube(facts.where(F.col("day") == day), as_of, ttl, offset)
    by_code = cube.groupBy("province_code").agg(F.sum("succ").alias("succ"))
    named = with_province_name(by_code, provinces).groupBy("province").agg(F.sum("succ").alias("value"))
    return named.select(F.col("province").alias("name"), "value", *band_columns("value", bounds))


def visible_since(last_write: Column, as_of_us: int, ttl_us: int) -> Column:
    """Still visible: ``as_of - last_write <= ttl`` (writes after ``as_of`` count as visible)."""
    return F.lit(as_of_us) - F.unix_micros(last_write) <= F.lit(ttl_us)


# Reference SQL (DuckDB). Unlike the bucketed search above, it finds the runs
# by comparing every write with the previous one of its day.
def _retained_facts_cte(as_of_sql: str, ttl_us: int = micros(KPI_TTL), where: str = "true") -> str:
    return FACTS_CTE + f""",
written as (
  select * from facts where "timestamp" <= {as_of_sql} and {where}
),
gaps as (
  select day, epoch_us("timestamp") as us,
         epoch_us("timestamp") - lag(epoch_us("timestamp")) over (partition by day order by epoch_us("timestamp")) as gap
  from written
),
runs as (
  select day, max(case when gap is null or gap > {ttl_us} then us end) as run_start, max(us) as last_us
  from gaps group by day
),
retained as (
  select w.* from written w join runs r on r.day = w.day
  where epoch_us({as_of_sql}) - r.last_us <= {ttl_us} and epoch_us(w."timestamp") >= r.run_start
),
named_retained as (
  select r.*, coalesce(p.province_name, r.province_code) as province
  from retained r left join province_codes p on p.province_code = r.province_code
)
"""


_RETENTION_AS_OF = "timestamptz '2025-06-10 00:00:00+08:00'"

KPI_RETENTION_SQL = _retained_facts_cte(_RETENTION_AS_OF) + """
select day, count(*)::bigint as total, sum(succ)::bigint as succ, sum(money)::decimal(28,2) as money,
       sum(cost_ms)::bigint as cost_ms
from retained group by day
"""

RETAINED_KPIS_SQL = _retained_facts_cte(_RETENTION_AS_OF) + """
select 'daily' as family, day, null as hour, null as minute, null as province,
       count(*)::bigint as total, sum(succ)::bigint as succ, sum(money)::decimal(28,2) as money,
       sum(cost_ms)::bigint as cost_ms
from named_retained group by day
union all
select 'hourly', day, hour, null, null, count(*)::bigint, sum(succ)::bigint, null, null
from named_retained group by day, hour
union all
select 'province', day, null, null, province, null, sum(succ)::bigint, null, null
from named_retained group by day, province
union all
select 'minute', day, hour, minute, null, null, sum(succ)::bigint, sum(money)::decimal(28,2), null
from named_retained group by day, hour, minute
"""

PROVINCE_MAP_REPORT_SQL = _retained_facts_cte("timestamptz '2025-06-08 01:00:00+08:00'", where="day = '20250607'") + """
select province as name, succ as value,
  (case when succ >= 10000 then 10000 when succ >= 5000 then 5000 when succ >= 1000 then 1000
        when succ >= 1 then 1 when succ >= 0 then 0 end)::bigint as band_low,
  (case when succ >= 10000 then null when succ >= 5000 then 9999 when succ >= 1000 then 4999
        when succ >= 1 then 999 when succ >= 0 then 0 end)::bigint as band_high
from (select province, sum(succ)::bigint as succ from named_retained group by province)
"""
