"""Comparing the offsets that streaming checkpoints committed with the consumer ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.operators.offsets import LEDGER_KEYS, ledger_rows

#: Offsets per block when counting the log's records.
AUDIT_BLOCK = 1 << 14


def records_below(log: DataFrame, points: DataFrame, block: int = AUDIT_BLOCK) -> DataFrame:
    """For each distinct ``topic, partition, at`` of ``points``, the number ``below`` of log records with a smaller offset.

    Records are counted per block of offsets. Only the records in a point's own
    block are compared with the point; those before it come from a running sum.
    """
    place = ["topic", "partition"]
    points = points.select(*place, "at").distinct().withColumn("blk", F.floor(F.col("at") / block))
    records = log.select(*place, "offset", F.floor(F.col("offset") / block).alias("blk"))
    blocks = records.groupBy(*place, "blk").agg(F.count(F.lit(1)).alias("n"))
    # A point sorts before its own block, so the sum at it covers the blocks before.
    so_far = Window.partitionBy(*place).orderBy("blk", F.col("at").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before = (
        blocks.withColumn("at", F.lit(None).cast("bigint"))
        .unionByName(points.withColumn("n", F.lit(0).cast("bigint")))
        .withColumn("before", F.sum("n").over(so_far))
        .where("at is not null")
    )
    inside = (
        records.join(points, [*place, "blk"]).where("offset < at").groupBy(*place, "at").agg(F.count(F.lit(1)).alias("inside"))
    )
    return before.join(inside, [*place, "at"], "left").select(
        *place, "at", (F.col("before") + F.coalesce("inside", F.lit(0))).alias("below")
    )


def ledger_audit(commits: DataFrame, ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Per consumer group and partition: both positions, rewound batches, and records skipped or read repeatedly.

    A batch has read the records from ``from_offset`` up to ``until_offset``.
    ``skipped`` counts the records below the ledger's position that no batch of the
    group read, ``repeated`` those that two or more read. Neither pairs records with
    batches: the number of batches that read an offset changes only where a batch
    starts or ends, so counts of the records below those offsets are enough.
    """
    keys = list(LEDGER_KEYS)
    positions = ledger_rows(ledger).withColumnRenamed("next_offset", "ledger_offset")
    batches = commits.groupBy(*keys, "batch_id").agg(F.max("from_offset").alias("start"), F.max("until_offset").alias("end"))
    before = F.lag("end").over(Window.partitionBy(*keys).orderBy("batch_id"))
    per_group = batches.withColumn("rewound", (F.col("start") < before).cast("bigint")).groupBy(*keys).agg(
        F.max_by("end", "batch_id").alias("checkpoint_offset"), F.coalesce(F.sum("rewound"), F.lit(0)).alias("rewinds")
    )

    edges = batches.where("end > start").select(
        *keys, F.inline(F.array(
            F.struct(F.col("start").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("step"))
        ))
    )
    up_to = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    depth = edges.groupBy(*keys, "at").agg(F.sum("step").alias("step")).withColumn("readers", F.sum("step").over(up_to))

    def change(least: int):
        """1 where the offsets from here on have ``least`` readers and those before had fewer, -1 for the reverse."""
        return (F.col("readers") >= least).cast("bigint") - (F.col("readers") - F.col("step") >= least).cast("bigint")

    # The records from a to b are those below b less those below a.
    terms = depth.join(positions, keys, "left").select(*keys, F.inline(F.array(
        F.struct(F.least("at", "ledger_offset").alias("at"), F.when(F.col("ledger_offset").isNull(), 0).otherwise(change(1)).alias("skip"), F.lit(0).cast("bigint").alias("repeat")),
        F.struct(F.col("at"), F.lit(0).cast("bigint").alias("skip"), (-change(2)).alias("repeat")),
    ))).unionByName(
        positions.select(*keys, F.col("ledger_offset").alias("at"), F.lit(1).cast("bigint").alias("skip"), F.lit(0).cast("bigint").alias("repeat"))
    )
    terms = terms.groupBy(*keys, "at").agg(F.sum("skip").alias("skip"), F.sum("repeat").alias("repeat")).where("skip <> 0 or repeat <> 0")
    counts = terms.join(records_below(log, terms), ["topic", "partition", "at"]).groupBy(*keys).agg(
        F.sum(F.col("skip") * F.col("below")).alias("skipped"), F.sum(F.col("repeat") * F.col("below")).alias("repeated")
    )
    none = F.lit(0).cast("bigint")
    return per_group.join(positions, keys, "full_outer").join(counts, keys, "left").select(
        *keys, "ledger_offset", "checkpoint_offset", F.coalesce("rewinds", none).alias("rewinds"),
        F.coalesce("skipped", none).alias("skipped"), F.coalesce("repeated", none).alias("repeated"),
    )


# Reference SQL (DuckDB): compares every record with every batch.
LEDGER_AUDIT_SQL = """
with c as (select distinct * from stream_commits),
l as (select group_id, topic, "partition", max(next_offset) as ledger_offset from consumer_offsets group by all),
k as (select group_id, topic, "partition" from c union select group_id, topic, "partition" from l),
ordered as (
  select *, lag(until_offset) over (partition by group_id, topic, "partition" order by batch_id) as before from c
),
g as (
  select group_id, topic, "partition", arg_max(until_offset, batch_id) as checkpoint_offset,
         count(*) filter (where from_offset < before) as rewinds
  from ordered group by all
),
reads as (
  select k.group_id, k.topic, k."partition", t."offset", count(c.batch_id) as readers
  from k join topup_log t on t.topic = k.topic and t."partition" = k."partition"
  left join c on c.group_id = k.group_id and c.topic = k.topic and c."partition" = k."partition"
    and t."offset" >= c.from_offset and t."offset" < c.until_offset
  group by all
)
select k.group_id, k.topic, k."partition", l.ledger_offset, g.checkpoint_offset,
  coalesce(g.rewinds, 0)::bigint as rewinds,
  (select count(*) from reads r where r.group_id = k.group_id and r.topic = k.topic and r."partition" = k."partition"
     and r.readers = 0 and r."offset" < l.ledger_offset)::bigint as skipped,
  (select count(*) from reads r where r.group_id = k.group_id and r.topic = k.topic and r."partition" = k."partition"
     and r.readers > 1)::bigint as repeated
from k left join l using (group_id, topic, "partition") left join g using (group_id, topic, "partition")
"""
