"""Consumer positions on the bus log: resuming, recording and measuring lag.

A group's stored ``next_offset`` for a (topic, partition) is the exclusive end
of what it has processed; a partition without a stored position is read from
its first record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rechargeflow.config import LOG_TOPICS
from rechargeflow.sources.bus import BUS_COLUMNS, only_topics

LEDGER_KEYS = ("group_id", "topic", "partition")
# Offsets are grouped in blocks of this many positions for lag counting.
OFFSET_BLOCK = 1 << 20


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """One row per (group, topic, partition); repeated rows of a key are copies."""
    return ledger.groupBy(*LEDGER_KEYS).agg(F.max("next_offset").alias("next_offset"))


def group_positions(ledger: DataFrame, group_id: str) -> DataFrame:
    return (
        ledger_rows(ledger)
        .where(F.col("group_id") == group_id)
        .select("topic", "partition", "next_offset")
    )


def resume_from_offsets(
    log: DataFrame, ledger: DataFrame, group_id: str, topics: Sequence[str] = LOG_TOPICS
) -> DataFrame:
    """Records of ``topics`` at or after the group's stored position.

    The positions (one row per partition of the group, as Kafka's own starting
    offsets have) become a plain condition on topic, partition and offset. It
    reaches the scan, so Parquet skips the row groups that were consumed before.
    """
    positions = group_positions(ledger, group_id).where(F.col("topic").isin(list(topics))).collect()
    return only_topics(log, topics).where(_at_or_after(positions, topics)).select(*BUS_COLUMNS)


def _at_or_after(positions: Sequence[Row], topics: Sequence[str]) -> Column:
    """True for records of ``topics`` that ``positions`` leave to be read."""
    cases = []
    for topic in topics:
        own = {r["partition"]: r["next_offset"] for r in positions if r["topic"] == topic}
        fresh = ~F.col("partition").isin(list(own)) if own else F.lit(True)
        cases.append((F.col("topic") == topic) & fresh)
        cases += [(F.col("topic") == topic) & (F.col("partition") == p) & (F.col("offset") >= n) for p, n in own.items()]
    # Joined pairwise, so that the condition of many partitions isn't nested deeply.
    while len(cases) > 1:
        cases = [reduce(or_, cases[i : i + 2]) for i in range(0, len(cases), 2)]
    return cases[0] if cases else F.lit(False)


def offset_ledger(ledger: DataFrame, consumed: DataFrame, group_id: str) -> DataFrame:
    """The whole ledger after a run of ``group_id`` that consumed ``consumed``:
    for each partition with consumed records its position becomes the largest
    consumed offset + 1; every other row is unchanged."""
    advanced = consumed.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("new_offset")
    ).withColumn("group_id", F.lit(group_id))
    merged = ledger_rows(ledger).join(advanced, list(LEDGER_KEYS), "full_outer")
    return merged.select(
        *LEDGER_KEYS, F.coalesce("new_offset", "next_offset").cast("bigint").alias("next_offset")
    )


def consumer_lag(log: DataFrame, ledger: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per consumer group and log partition: end offset, stored position and
    the number of records still to read (offset gaps do not count).

    Records are counted per offset block (one aggregation over the log). The
    records after a position's block come from a running sum over the small
    block table; only the records inside the position's own block are
    compared with the position itself.
    """
    rows = log.select("topic", "partition", "offset", F.floor(F.col("offset") / block).alias("blk"))
    per_block = rows.groupBy("topic", "partition", "blk").agg(
        F.count(F.lit(1)).alias("n"), F.max("offset").alias("top")
    )
    positions = ledger_rows(ledger).withColumn("blk", F.floor(F.col("next_offset") / block))

    # Markers for positions sort before their own block's row, so the running
    # sum at a marker covers exactly the blocks after it.
    # Both uses of the block table keep the same columns (``top`` too), so
    # its aggregation and shuffle run once and are reused.
    blocks = per_block.select(
        "topic", "partition", "blk", "n", "top",
        F.lit(None).cast("string").alias("group_id"), F.lit(None).cast("bigint").alias("next_offset"),
    )
    markers = positions.select(
        "topic", "partition", "blk", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("top"),
        "group_id", "next_offset",
    )
    order = Window.partitionBy("topic", "partition").orderBy(
        F.col("blk").desc(), F.col("group_id").isNotNull().desc()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = (
        blocks.unionByName(markers)
        .withColumn("after_blk", F.sum("n").over(order))
        .where(F.col("group_id").isNotNull() & F.col("top").isNull())
        .select(*LEDGER_KEYS, "next_offset", "after_blk")
    )
    in_block = (
        rows.join(positions, ["topic", "partition", "blk"])
        .where(F.col("offset") >= F.col("next_offset"))
        .groupBy(*LEDGER_KEYS)
        .agg(F.count(F.lit(1)).alias("in_blk"))
    )
    partitions = per_block.groupBy("topic", "partition").agg(
        (F.max("top") + 1).alias("end_offset"), F.sum("n").alias("records")
    )
    # The report pairs every consumer group with every log partition. The
    # group list (one entry per consumer group) is computed once as a scalar
    # subquery and expanded on each partition row: no join of log rows.
    group_list = ledger.select(F.sort_array(F.collect_set("group_id"))).scalar()
    grid = partitions.select(F.explode(group_list).alias("group_id"), "topic", "partition", "end_offset", "records")
    lag = grid.join(after, list(LEDGER_KEYS), "left").join(in_block, list(LEDGER_KEYS), "left")
    pending = F.when(F.col("next_offset").isNull(), F.col("records")).otherwise(
        F.coalesce("after_blk", F.lit(0)) + F.coalesce("in_blk", F.lit(0))
    )
    return lag.select(*LEDGER_KEYS, "end_offset", "next_offset", pending.cast("bigint").alias("pending"))


# Reference SQL (DuckDB) for group 'kpi-live' over both log topics; pending
# records are counted row by row.
_LEDGER = """
ledger as (select group_id, topic, "partition", max(next_offset) as next_offset
           from consumer_offsets group by group_id, topic, "partition")
"""

RESUME_FROM_OFFSETS_SQL = "with" + _LEDGER + """
select t.topic, t."partition", t."offset", t."timestamp", t.key, t.value
from topup_log t
left join ledger l on l.group_id = 'kpi-live' and l.topic = t.topic and l."partition" = t."partition"
where t.topic in ('topup.notify', 'topup.notify.retry') and (l.next_offset is null or t."offset" >= l.next_offset)
"""

OFFSET_LEDGER_SQL = "with" + _LEDGER + """,
consumed as (
  select t.topic, t."partition", t."offset"
  from topup_log t
  left join ledger l on l.group_id = 'kpi-live' and l.topic = t.topic and l."partition" = t."partition"
  where t.topic in ('topup.notify', 'topup.notify.retry') and (l.next_offset is null or t."offset" >= l.next_offset)
),
advanced as (
  select 'kpi-live' as group_id, topic, "partition", max("offset") + 1 as new_offset
  from consumed group by topic, "partition"
)
select coalesce(l.group_id, a.group_id) as group_id, coalesce(l.topic, a.topic) as topic,
       coalesce(l."partition", a."partition") as "partition",
       coalesce(a.new_offset, l.next_offset)::bigint as next_offset
from ledger l full outer join advanced a
  on a.group_id = l.group_id and a.topic = l.topic and a."partition" = l."partition"
"""

CONSUMER_LAG_SQL = "with" + _LEDGER + """,
parts as (select topic, "partition", max("offset") + 1 as end_offset from topup_log group by topic, "partition"),
groups as (select distinct group_id from consumer_offsets),
grid as (
  select g.group_id, p.topic, p."partition", p.end_offset, l.next_offset
  from groups g cross join parts p
  left join ledger l on l.group_id = g.group_id and l.topic = p.topic and l."partition" = p."partition"
)
select grid.group_id, grid.topic, grid."partition", grid.end_offset, grid.next_offset,
  (select count(*) from topup_log t
   where t.topic = grid.topic and t."partition" = grid."partition"
     and (grid.next_offset is null or t."offset" >= grid.next_offset))::bigint as pending
from grid
"""
