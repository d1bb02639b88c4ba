"""Keeping a key-value store current with one run per day, each adding what is new."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import KPI_TTL, LOCAL_UTC_OFFSET, V1_PREFIX, epoch_micros, micros
from rechargeflow.operators.kpis import NAMED_FACTS_CTE, all_kpis
from rechargeflow.operators.kv_store import STORE_NUMBER, _value_text, key_value_entries
from rechargeflow.sources.table_store import TableStore

def end_of_day(day: str) -> dt.datetime:
    """The midnight that ends a local day (yyyyMMdd)."""
    start = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone(LOCAL_UTC_OFFSET))
    return start + dt.timedelta(days=1)


class DailyStoreRuns:
    """Adds each day's KPIs to what earlier runs left in the store.

    A run is the store's version of its day. It reads the store as the runs before left it, so
    repeating one after a failure replaces its totals instead of adding to them. A key that a run adds to
    lives for ``ttl`` after it, then goes with all its fields; keys with ``prefix`` stay.
    """

    def __init__(self, spark: SparkSession, root: str, provinces: DataFrame, ttl: dt.timedelta = KPI_TTL, prefix: str = V1_PREFIX):
        self.store = TableStore(spark, root)
        self.provinces = provinces
        self.ttl_us = micros(ttl)
        self.prefix = prefix

    def run(self, facts: DataFrame, day: str) -> None:
        """Add the ``facts`` that arrived on ``day``."""
        now = end_of_day(day)
        new = key_value_entries(all_kpis(facts, self.provinces), self.prefix).withColumn("value", F.lit(None).cast("string"))
        held = self.store.read(now, before=int(day)).join(new.select("key").distinct(), "key", "left_semi").select(
            "key", "field", F.col("value").cast(STORE_NUMBER).alias("amount"), F.lit(None).cast("boolean").alias("is_money"), "value"
        )
        sums = new.unionByName(held).groupBy("key", "field").agg(
            F.sum("amount").alias("amount"), F.max("is_money").alias("is_money"), F.max("value").alias("value")
        )
        # Fields without new orders keep their text.
        value = F.when(F.col("is_money").isNull(), F.col("value")).otherwise(_value_text(F.col("amount"), F.col("is_money")))
        expires = F.when(~F.col("key").startswith(self.prefix), F.timestamp_micros(F.lit(epoch_micros(now) + self.ttl_us)))
        self.store.replace_keys(sums.select("key", "field", value.alias("value"), expires.alias("expires_at")), version=int(day))

    def history(self, days: list[str]) -> DataFrame:
        """What the store held after the run of each of ``days``: run_day, key, field, value, expires_at."""
        runs = F.array(*[F.struct(F.lit(day).alias("run_day"), F.lit(epoch_micros(end_of_day(day))).alias("us")) for day in sorted(days)])
        runs = runs.cast("array<struct<run_day: string, us: bigint>>")
        versions = self.store.versions()
        seen = F.filter(runs, lambda r: (r["run_day"].cast("bigint") >= F.col("version"))
                        & (F.col("replaced").isNull() | (r["run_day"].cast("bigint") < F.col("replaced")))
                        & (F.col("expires_at").isNull() | (F.unix_micros("expires_at") >= r["us"])))
        return versions.select(F.explode(seen).alias("run"), "key", "field", "value", "expires_at").select("run.run_day", "key", "field", "value", "expires_at")


# Reference SQL (DuckDB): a key's runs follow each other while none comes after its expiry.
DAILY_STORE_RUNS_SQL = NAMED_FACTS_CTE + """,
run_days as (select distinct strftime("timestamp"::timestamp + interval 8 hours, '%Y%m%d') as run_day from topup_log),
runs as (select run_day, strptime(run_day, '%Y%m%d') + interval 16 hours as at_time from run_days),
arrived as (select *, strftime("timestamp"::timestamp + interval 8 hours, '%Y%m%d') as run_day from named_facts),
added as (
  select run_day, 'A-' || day as key, unnest(['total', 'succ', 'money', 'cost']) as field,
         unnest([count(*), sum(succ), sum(money), sum(cost_ms)]::decimal(28,2)[]) as amount from arrived group by run_day, day
  union all select run_day, 'B-' || day, unnest(['T:' || hour, 'S:' || hour]), unnest([count(*), sum(succ)]::decimal(28,2)[]) from arrived group by run_day, day, hour
  union all select run_day, 'C-' || day, province, sum(succ) from arrived group by run_day, day, province
  union all select run_day, 'D-' || day, unnest(['C:' || hour || minute, 'M:' || hour || minute]), unnest([sum(succ), sum(money)]::decimal(28,2)[])
            from arrived group by run_day, day, hour, minute
  union all select run_day, 'succ-' || day, null, sum(succ) from arrived group by run_day, day
),
writes as (
  select key, run_day, at_time, at_time - lag(at_time) over (partition by key order by run_day) > interval 48 hours and key not like 'succ-%' as fresh,
         lead(run_day) over (partition by key order by run_day) as replaced
  from (select distinct key, run_day from added) join runs using (run_day)
),
lives as (select *, sum(coalesce(fresh, false)::int) over (partition by key order by run_day) as life from writes)
select r.run_day, w.key, a.field,
       case when a.field = 'money' or a.field like 'M:%' and w.key like 'D-%' then sum(a.amount)::decimal(28,2)::varchar else sum(a.amount)::bigint::varchar end as value,
       case when w.key not like 'succ-%' then w.at_time + interval 48 hours end as expires_at
from lives w
join runs r on r.run_day >= w.run_day and (w.replaced is null or r.run_day < w.replaced)
           and (w.key like 'succ-%' or r.at_time <= w.at_time + interval 48 hours)
join lives e on e.key = w.key and e.life = w.life and e.run_day <= w.run_day
join added a on a.key = e.key and a.run_day = e.run_day
group by r.run_day, w.key, a.field, w.at_time
"""
