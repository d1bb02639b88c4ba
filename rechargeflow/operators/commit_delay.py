"""How long log records waited until a consumer group's streaming job had processed them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.functions.times import local_day
from rechargeflow.operators.offsets import LEDGER_KEYS

PARTITION = ["topic", "partition"]
#: Offsets that one task compares with the batches that read them.
DELAY_BLOCK = 1 << 17
_DONE = "group_id string, topic string, `partition` int, day string, done bigint, misdated bigint, waited_us bigint, longest_us bigint"


def _delays(block: int) -> Callable:
    def of_block(key: tuple, records: pd.DataFrame, batches: pd.DataFrame) -> pd.DataFrame:
        topic, partition, number = key
        first = number * block
        # Stands for blocks that no batch has reached. Its columns can't be numbers, which don't turn into text ones.
        found = [pd.DataFrame(columns=["group_id", "day", "done", "misdated", "waited_us", "longest_us"], dtype=object)]
        for group, own in batches.groupby("group_id"):
            # For each offset, when it was first done: later batches are written first, earlier ones over them.
            done = np.full(block, -1, np.int64)
            for start, end, at in own.sort_values("done_us", ascending=False)[["start", "end", "done_us"]].itertuples(index=False):
                done[max(start - first, 0):max(end - first, 0)] = at
            at = done[records["offset"].to_numpy() - first]
            read = records[at >= 0].assign(wait=at[at >= 0] - records["us"].to_numpy()[at >= 0])
            days = read.groupby("day")["wait"]
            waited = read[read["wait"] >= 0].groupby("day")["wait"]
            sums = pd.DataFrame({"done": days.size(), "waited_us": waited.sum(), "longest_us": waited.max(), "misdated": days.agg(lambda w: (w < 0).sum())})
            found.append(sums.rename_axis("day").reset_index().assign(group_id=group))
        return pd.concat(found[1:] or found).assign(topic=topic, partition=partition)[[c.split()[0].strip("`") for c in _DONE.split(", ")]]

    return of_block


def commit_delay(log: DataFrame, commits: DataFrame, block: int = DELAY_BLOCK) -> DataFrame:
    """Per consumer group, partition and local day of arrival, how long records waited.

    A record is done when the first batch that covers its offset is committed. Partitions are
    cut into blocks of offsets, and each block's records meet the batches that reach into it, so a
    busy partition is spread over many tasks and no record is paired with every batch.
    """
    records = log.select(*PARTITION, "offset", F.unix_micros("timestamp").alias("us"), local_day(F.col("timestamp")).alias("day"))
    records = records.withColumn("blk", F.floor(F.col("offset") / block))
    # Batches may claim offsets far beyond the log.
    reach = log.groupBy(*PARTITION).agg(F.min("offset").alias("low"), (F.max("offset") + 1).alias("high"))
    batches = commits.join(reach, PARTITION).select(
        *LEDGER_KEYS, F.greatest("from_offset", "low").alias("start"), F.least("until_offset", "high").alias("end"), F.unix_micros("committed_at").alias("done_us")
    ).where("start < end")
    batches = batches.withColumn("blk", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    unit = [*PARTITION, "blk"]
    done = records.groupBy(*unit).cogroup(batches.groupBy(*unit)).applyInPandas(_delays(block), _DONE)
    done = done.groupBy(*LEDGER_KEYS, "day").agg(
        F.sum("done").alias("done"), F.sum("misdated").alias("misdated"), F.sum(F.col("waited_us").cast("decimal(38,0)")).alias("waited_us"), F.max("longest_us").alias("longest_us")
    )
    arrived = records.groupBy(*PARTITION, "day").agg(F.count(F.lit(1)).alias("records"))
    rows = arrived.join(commits.select(*LEDGER_KEYS).distinct(), PARTITION).join(done, [*LEDGER_KEYS, "day"], "left")
    count = lambda name: F.coalesce(name, F.lit(0))
    return rows.select(
        *LEDGER_KEYS, "day", "records", (F.col("records") - count("done")).alias("unread"), count("misdated").alias("misdated"),
        (F.try_divide(F.col("waited_us").cast("double"), F.col("done") - F.col("misdated")) / 1e6).alias("avg_delay_s"),
        (F.col("longest_us") / 1e6).alias("max_delay_s"),
    )


# Reference SQL (DuckDB).
COMMIT_DELAY_SQL = """
with done as (
  select g.group_id, t.topic, t."partition", t."offset", t."timestamp",
         strftime(t."timestamp"::timestamp + interval 8 hours, '%Y%m%d') as day, min(c.committed_at) as done_at
  from topup_log t
  join (select distinct group_id, topic, "partition" from stream_commits) g on g.topic = t.topic and g."partition" = t."partition"
  left join stream_commits c on c.group_id = g.group_id and c.topic = t.topic and c."partition" = t."partition"
    and c.from_offset <= t."offset" and t."offset" < c.until_offset
  group by all
),
waits as (select *, (epoch_us(done_at) - epoch_us("timestamp")) / 1e6 as wait from done)
select group_id, topic, "partition", day, count(*) as records, count(*) filter (done_at is null) as unread,
       count(*) filter (wait < 0) as misdated, avg(wait) filter (wait >= 0) as avg_delay_s, max(wait) filter (wait >= 0) as max_delay_s
from waits group by all
"""
