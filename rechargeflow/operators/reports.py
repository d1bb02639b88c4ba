"""Dashboard reports: the province map, the minute lookup and the live series.

The series reports never join a generated calendar to the KPIs. They union
zero rows for every wanted minute with the KPI rows of those minutes and sum
by minute, which gives the zeros for empty minutes with one small
aggregation and no join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import BAND_BOUNDS, LOCAL_UTC_OFFSET, MONEY_SUM, MONEY_WIDE, epoch_micros, micros
from rechargeflow.operators.facts import FACTS_CTE
from rechargeflow.operators.kpis import NAMED_FACTS_CTE
from rechargeflow.functions.times import (
    epoch_minute_label,
    local_epoch_minute,
    minute_label_to_epoch_minute,
)


def province_distribution(province_success: DataFrame, day: str) -> DataFrame:
    """``name, value`` per province of one day; an unknown day gives no rows."""
    return province_success.where(F.col("day") == day).select(
        F.col("province").alias("name"), F.col("succ").alias("value")
    )


def map_reply_json(distribution: DataFrame) -> DataFrame:
    """The map service's reply: one row holding a JSON array of ``{name, value}``.

    The array holds one day's provinces, a set bounded by the province
    dimension plus the unknown codes of that day.
    """
    return distribution.agg(
        F.to_json(F.collect_list(F.struct("name", "value"))).alias("reply")
    )


def minute_lookup(minute_kpis: DataFrame, day: str, hhmm: str) -> DataFrame:
    """Exactly one row: the minute's money and count, NULLs when it has no row."""
    hit = minute_kpis.where(
        (F.col("day") == day) & (F.col("hour") == hhmm[:2]) & (F.col("minute") == hhmm[2:])
    )
    return hit.agg(
        F.sum("money").cast(MONEY_WIDE).alias("money"), F.sum("succ").cast("bigint").alias("counts")
    )


def band_columns(value: str, bounds: Sequence[int] = BAND_BOUNDS):
    """``band_low``: greatest bound <= value; ``band_high``: next bound - 1, NULL for the last band."""
    bounds = sorted(bounds)
    low = None
    high = None
    for i, b in enumerate(bounds):
        nxt = bounds[i + 1] - 1 if i + 1 < len(bounds) else None
        cond = F.col(value) >= b
        low = F.when(cond, F.lit(b)) if low is None else F.when(cond, F.lit(b)).otherwise(low)
        high_val = F.lit(nxt).cast("bigint")
        high = F.when(cond, high_val) if high is None else F.when(cond, high_val).otherwise(high)
    return low.cast("bigint").alias("band_low"), high.cast("bigint").alias("band_high")


def province_bands(province_success: DataFrame, day: str, bounds: Sequence[int] = BAND_BOUNDS) -> DataFrame:
    """Each province's successes of one day with its colour band (both ends inclusive)."""
    return province_success.where(F.col("day") == day).select(
        "province", "succ", *band_columns("succ", bounds)
    )


def minute_points(minute_kpis: DataFrame) -> DataFrame:
    """Chart points: label ``yyyyMMddHHmm``, count, and the summed amount truncated toward zero."""
    return minute_kpis.select(
        F.concat("day", "hour", "minute").alias("label"),
        F.col("succ").alias("counts"),
        F.col("money").cast("bigint").alias("amount"),
    )


def live_chart_replay(facts: DataFrame, second: int = 30, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> DataFrame:
    """Per request minute, what the chart showed when it read the minute ``second``
    seconds after its start, beside the minute's final values (with ``day``).

    Only facts that had reached the bus by then were shown; the shown values are
    null if there were none."""
    per_minute = F.concat("day", "hour", "minute")
    start = minute_label_to_epoch_minute(per_minute) * 60_000_000 - F.lit(micros(offset))
    shown = F.unix_micros("timestamp") <= start + F.lit(second * 1_000_000)
    return facts.withColumn("shown", shown).groupBy("day", "hour", "minute").agg(
        F.sum(F.when(F.col("shown"), F.col("succ"))).alias("shown_counts"),
        F.sum(F.when(F.col("shown"), F.col("money"))).cast("bigint").alias("shown_amount"),
        F.sum("succ").alias("counts"),
        F.sum("money").cast("bigint").alias("amount"),
    ).select(per_minute.alias("label"), "shown_counts", "shown_amount", "counts", "amount", "day")


def _series(points: DataFrame, last_minute: int, n: int) -> DataFrame:
    """n rows ending at wall minute ``last_minute``: the points' counts and
    amounts per minute, zeros where there is no point."""
    first = last_minute - (n - 1)
    spark = points.sparkSession
    zeros = spark.range(n).select(
        (F.col("id") + 1).cast("int").alias("pos"),
        epoch_minute_label(F.col("id") + F.lit(first)).alias("label"),
        F.lit(0).cast("bigint").alias("counts"),
        F.lit(0).cast("bigint").alias("amount"),
    )
    lo = _label_of(first)
    hi = _label_of(last_minute)
    hits = points.where(F.col("label").between(lo, hi)).select(
        (minute_label_to_epoch_minute(F.col("label")) - F.lit(first) + 1).cast("int").alias("pos"),
        "label",
        "counts",
        "amount",
    )
    return (
        zeros.unionByName(hits)
        .groupBy("pos", "label")
        .agg(F.sum("counts").alias("counts"), F.sum("amount").alias("amount"))
        .orderBy("pos")
    )


def _label_of(epoch_minute: int) -> str:
    t = dt.datetime(1970, 1, 1) + dt.timedelta(minutes=epoch_minute)
    return t.strftime("%Y%m%d%H%M")


def _epoch_minute_of_label(label: str) -> int:
    t = dt.datetime.strptime(label, "%Y%m%d%H%M")
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() // 60)


def trailing_minutes(points: DataFrame, as_of: str, n: int = 10) -> DataFrame:
    """The ``n`` minutes up to the local minute ``as_of`` (``yyyyMMddHHmm``), oldest first."""
    return _series(points, _epoch_minute_of_label(as_of), n)


def live_minute_report(
    facts: DataFrame,
    as_of,
    n: int = 10,
    offset: dt.timedelta = LOCAL_UTC_OFFSET,
) -> DataFrame:
    """The live chart at instant ``as_of``: facts that reached the bus by then,
    per request minute, for the ``n`` local minutes up to the one holding ``as_of``."""
    as_of_us = epoch_micros(as_of, offset)
    last_minute = (as_of_us + int(offset.total_seconds()) * 1_000_000) // 60_000_000
    arrived = facts.where(F.col("timestamp") <= F.timestamp_micros(F.lit(as_of_us)))
    per_minute = arrived.groupBy("day", "hour", "minute").agg(
        F.sum("succ").alias("succ"), F.sum("money").alias("money")
    )
    return _series(minute_points(per_minute), last_minute, n)


def day_minute_series(minute_kpis: DataFrame) -> DataFrame:
    """1440 rows per day that has minute rows, zeros for minutes without orders.

    A day's minute rows (at most 1,440) are put in order; each row writes
    itself and the empty minutes up to the next row (the first also those
    from midnight, the last those to 23:59). The minute table is computed
    once, with no calendar join.
    """
    idx = F.col("hour").cast("int") * 60 + F.col("minute").cast("int")
    ordered = Window.partitionBy("day").orderBy("idx")
    spans = minute_kpis.withColumn("idx", idx).select(
        "day",
        "idx",
        "succ",
        "money",
        F.when(F.lag("idx").over(ordered).isNull(), F.lit(0)).otherwise(F.col("idx")).alias("first"),
        (F.coalesce(F.lead("idx").over(ordered), F.lit(1440)) - 1).alias("last"),
    )
    filled = spans.select(
        "day", "idx", "succ", "money", F.explode(F.sequence("first", "last")).alias("m")
    )
    hit = F.col("m") == F.col("idx")
    hour = F.lpad(F.floor(F.col("m") / 60).cast("string"), 2, "0")
    minute = F.lpad(F.pmod(F.col("m"), F.lit(60)).cast("string"), 2, "0")
    return filled.select(
        "day",
        hour.alias("hour"),
        minute.alias("minute"),
        F.concat("day", hour, minute).alias("label"),
        F.when(hit, F.col("succ")).otherwise(F.lit(0)).cast("bigint").alias("succ"),
        F.when(hit, F.col("money")).otherwise(F.lit(0)).cast(MONEY_SUM).alias("money"),
    )


def hourly_success_ratio(hourly_orders: DataFrame) -> DataFrame:
    return hourly_orders.select(
        "day", "hour", "total", "succ", (F.col("succ") / F.col("total")).cast("double").alias("ratio")
    )


__all__ = [
    "province_distribution",
    "map_reply_json",
    "minute_lookup",
    "band_columns",
    "province_bands",
    "minute_points",
    "trailing_minutes",
    "live_minute_report",
    "day_minute_series",
    "hourly_success_ratio",
    "local_epoch_minute",
]


def minute_anomalies(series: DataFrame, factor: float = 4.0) -> DataFrame:
    """Minutes whose successes are far from what is usual at that time of day.

    ``usual`` is the median of the same minute on all days of ``series`` and ``spread`` the median
    distance from it, so a few bad days move neither. A minute is ``low`` or ``high`` if it lies more
    than ``factor`` spreads away; a spread below 1 counts as 1.
    """
    same_minute = Window.partitionBy("hour", "minute")
    usual = series.withColumn("usual", F.median("succ").over(same_minute))
    known = usual.withColumn("spread", F.median(F.abs(F.col("succ") - F.col("usual"))).over(same_minute))
    reach = F.lit(factor) * F.greatest("spread", F.lit(1.0))
    anomaly = F.when(F.col("succ") < F.col("usual") - reach, "low").when(F.col("succ") > F.col("usual") + reach, "high")
    return known.select("label", F.col("succ").alias("counts"), "usual", "spread", anomaly.alias("anomaly"))


# Reference SQL (DuckDB) for the reports; the parameters are those the batch
# jobs use by default.
MINUTE_POINTS_SQL = FACTS_CTE + """
select day || hour || minute as label, sum(succ)::bigint as counts, trunc(sum(money))::bigint as amount
from facts group by day, hour, minute
"""

PROVINCE_DISTRIBUTION_SQL = NAMED_FACTS_CTE + """
select province as name, sum(succ)::bigint as value
from named_facts where day = '20250607' group by province
"""

PROVINCE_BANDS_SQL = NAMED_FACTS_CTE + """
select province, succ,
  (case when succ >= 10000 then 10000 when succ >= 5000 then 5000 when succ >= 1000 then 1000
        when succ >= 1 then 1 when succ >= 0 then 0 end)::bigint as band_low,
  (case when succ >= 10000 then null when succ >= 5000 then 9999 when succ >= 1000 then 4999
        when succ >= 1 then 999 when succ >= 0 then 0 end)::bigint as band_high
from (select province, sum(succ)::bigint as succ from named_facts where day = '20250607' group by province)
"""

MINUTE_LOOKUP_SQL = FACTS_CTE + """
select sum(money)::decimal(38,2) as money, sum(succ)::bigint as counts
from facts where day = '20250607' and hour = '21' and minute = '00'
"""

TRAILING_MINUTES_SQL = FACTS_CTE + """,
frame as (
  select (i + 1)::integer as pos,
         strftime(timestamp '2025-06-07 21:00:00' - to_minutes(9 - i), '%Y%m%d%H%M') as label
  from range(10) t(i)
),
points as (
  select day || hour || minute as label, sum(succ)::bigint as counts, trunc(sum(money))::bigint as amount
  from facts group by day, hour, minute
)
select f.pos, f.label, coalesce(p.counts, 0)::bigint as counts, coalesce(p.amount, 0)::bigint as amount
from frame f left join points p on p.label = f.label
"""

LIVE_MINUTE_REPORT_SQL = FACTS_CTE + """,
frame as (
  select (i + 1)::integer as pos,
         strftime(timestamp '2025-06-07 21:00:00' - to_minutes(9 - i), '%Y%m%d%H%M') as label
  from range(10) t(i)
),
points as (
  select day || hour || minute as label, sum(succ)::bigint as counts, trunc(sum(money))::bigint as amount
  from facts where "timestamp" <= timestamptz '2025-06-07 21:00:30+08:00'
  group by day, hour, minute
)
select f.pos, f.label, coalesce(p.counts, 0)::bigint as counts, coalesce(p.amount, 0)::bigint as amount
from frame f left join points p on p.label = f.label
"""

DAY_MINUTE_SERIES_SQL = FACTS_CTE + """,
mk as (
  select day, hour, minute, sum(succ)::bigint as succ, sum(money)::decimal(28,2) as money
  from facts group by day, hour, minute
),
grid as (
  select d.day, lpad((m // 60)::varchar, 2, '0') as hour, lpad((m % 60)::varchar, 2, '0') as minute
  from (select distinct day from mk) d, range(1440) t(m)
)
select g.day, g.hour, g.minute, g.day || g.hour || g.minute as label,
       coalesce(mk.succ, 0)::bigint as succ, coalesce(mk.money, 0)::decimal(28,2) as money
from grid g left join mk on mk.day = g.day and mk.hour = g.hour and mk.minute = g.minute
"""

HOURLY_SUCCESS_RATIO_SQL = FACTS_CTE + """
select day, hour, count(*)::bigint as total, sum(succ)::bigint as succ,
       sum(succ)::double / count(*) as ratio
from facts group by day, hour
"""

LIVE_CHART_REPLAY_SQL = FACTS_CTE + """,
timed as (
  select *, day || hour || minute as label,
    epoch_us("timestamp") <= epoch_us(strptime(day || hour || minute, '%Y%m%d%H%M')) - 8 * 3600000000 + 30000000 as shown
  from facts
)
select label, sum(succ) filter (where shown)::bigint as shown_counts,
       trunc(sum(money) filter (where shown))::bigint as shown_amount,
       sum(succ)::bigint as counts, trunc(sum(money))::bigint as amount
from timed group by label
"""

MINUTE_ANOMALIES_SQL = f"""
with series as ({DAY_MINUTE_SERIES_SQL}),
usual as (select *, median(succ) over (partition by hour, minute) as usual from series),
known as (select *, median(abs(succ - usual)) over (partition by hour, minute) as spread from usual)
select label, succ as counts, usual::double as usual, spread::double as spread,
       case when succ < usual - 4 * greatest(spread, 1) then 'low' when succ > usual + 4 * greatest(spread, 1) then 'high' end as anomaly
from known
"""
