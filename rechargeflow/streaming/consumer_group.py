"""A consumer group that runs once a day and continues from the positions it stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import LOCAL_UTC_OFFSET, MONEY_SUM, SUCCESS_CODE, micros
from rechargeflow.operators.facts import FACTS_CTE
from rechargeflow.operators.offsets import group_positions
from rechargeflow.operators.records import classified_log
from rechargeflow.streaming.delta_store import DeltaLog

RUN_COLUMNS = (
    "run_day string, topic string, `partition` int, from_offset bigint, until_offset bigint, records bigint, "
    "orders bigint, succ bigint, money decimal(28,2)"
)
RANGE_COLUMNS = "topic string, `partition` int, from_offset bigint, until_offset bigint"


def day_ends(log: DataFrame, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> DataFrame:
    """Per bus partition and local day of bus time, the smallest and largest offset."""
    local = F.floor((F.unix_micros("timestamp") + F.lit(micros(offset))) / F.lit(86_400_000_000)).cast("int")
    day = F.date_format(F.date_add(F.lit(dt.date(1970, 1, 1)), local), "yyyyMMdd")
    return log.groupBy("topic", "partition", day.alias("day")).agg(F.min("offset").alias("low"), F.max("offset").alias("top"))


class ConsumerGroupRuns:
    """Daily runs of one group. A run's counts and the positions it reached are stored
    as one table version, so they appear together: a run that failed left neither, and
    one that is repeated replaces its own rows."""

    def __init__(self, spark: SparkSession, root: str, ledger: DataFrame, group_id: str):
        self.spark = spark
        self.runs = DeltaLog(spark, f"{root.rstrip('/')}/runs", RUN_COLUMNS)
        self.first = {(r["topic"], r["partition"]): r["next_offset"] for r in group_positions(ledger, group_id).collect()}

    def positions(self, before_day: str) -> dict[tuple[str, int], int]:
        """Where the next run starts in each bus partition: one entry per partition."""
        stored = self.runs.committed().where(F.col("run_day") < before_day).groupBy("topic", "partition").agg(
            F.max("until_offset").alias("next_offset")
        )
        return self.first | {(r["topic"], r["partition"]): r["next_offset"] for r in stored.collect()}

    def run(self, log: DataFrame, day: str, ends: dict[tuple[str, int], tuple[int, int]]) -> None:
        """Read from the stored positions to the ends: per bus partition, its smallest
        offset and the largest one of ``day`` or earlier."""
        at = self.positions(day)
        ranges = [(*place, at.get(place, low), top + 1) for place, (low, top) in ends.items() if at.get(place, low) <= top]
        if not ranges:
            return
        # The outer bounds reach the scan, where they skip what was read before.
        new = log.where(F.col("offset").between(min(r[2] for r in ranges), max(r[3] for r in ranges) - 1))
        read = new.join(F.broadcast(self.spark.createDataFrame(ranges, RANGE_COLUMNS)), ["topic", "partition"]).where(
            "offset >= from_offset and offset < until_offset"
        )
        per_range = ("topic", "partition", "from_offset", "until_offset")
        records = read.groupBy(*per_range).agg(F.count(F.lit(1)).alias("records"))
        usable = F.col("recharge") & F.col("reason").isNull()
        good = usable & (F.col("result_code") == SUCCESS_CODE)
        orders = classified_log(read.select("topic", "partition", "offset", "timestamp", "key", "value")).groupBy("topic", "partition").agg(
            F.count_if(usable).alias("orders"),
            F.count_if(good).alias("succ"),
            F.coalesce(F.sum(F.when(good, F.col("fee"))), F.lit(0)).cast(MONEY_SUM).alias("money"),
        )
        self.runs.write(records.join(orders, ["topic", "partition"]).withColumn("run_day", F.lit(day)), int(day))

    def run_days(self, log: DataFrame) -> None:
        """One run for each local day in the log, oldest first."""
        ends: dict[tuple[str, int], tuple[int, int]] = {}
        # One row per bus partition and day.
        found = sorted(day_ends(log).collect(), key=lambda r: r["day"])
        low = {}
        for r in found:
            place = (r["topic"], r["partition"])
            low[place] = min(low.get(place, r["low"]), r["low"])
        for day in sorted({r["day"] for r in found}):
            for r in found:
                if r["day"] == day:
                    place = (r["topic"], r["partition"])
                    ends[place] = (low[place], max(r["top"], ends.get(place, (0, r["top"]))[1]))
            self.run(log, day, ends)


# Reference SQL (DuckDB): every record belongs to the first day whose run reaches it.
CONSUMER_GROUP_RUNS_SQL = FACTS_CTE + """,
t as (
  select *, strftime(make_timestamp(epoch_us("timestamp") + 8 * 3600000000), '%Y%m%d') as day
  from topup_log where topic in ('topup.notify', 'topup.notify.retry')
),
days as (select distinct day from t),
ends as (
  select d.day, t.topic, t."partition", max(t."offset") + 1 as until_offset
  from days d join t on t.day <= d.day group by all
),
starts as (
  select t.topic, t."partition", coalesce(max(c.next_offset), min(t."offset")) as start
  from t left join consumer_offsets c on c.group_id = 'kpi-live' and c.topic = t.topic and c."partition" = t."partition"
  group by all
),
runs as (
  select e.day, e.topic, e."partition", e.until_offset,
    greatest(s.start, coalesce(lag(e.until_offset) over (partition by e.topic, e."partition" order by e.day), s.start)) as from_offset
  from ends e join starts s on s.topic = e.topic and s."partition" = e."partition"
)
select r.day as run_day, r.topic, r."partition", r.from_offset, r.until_offset, count(*)::bigint as records,
  count(f.request_id)::bigint as orders, coalesce(sum(f.succ), 0)::bigint as succ, coalesce(sum(f.money), 0)::decimal(28,2) as money
from runs r
join t on t.topic = r.topic and t."partition" = r."partition" and t."offset" >= r.from_offset and t."offset" < r.until_offset
left join facts f on f.topic = t.topic and f."partition" = t."partition" and f."offset" = t."offset"
group by all
"""
