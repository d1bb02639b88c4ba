"""Stretches of a province's minutes in which no order succeeded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.operators.kpis import NAMED_FACTS_CTE, with_province_name


def outage_episodes(facts: DataFrame, provinces: DataFrame, min_minutes: int = 3) -> DataFrame:
    """One row per longest run of at least ``min_minutes`` successive minutes without a success.

    Only minutes in which the province has orders count; minutes without orders
    neither end a run nor add to it. Orders are summed per minute before the
    runs are looked for, so the window sorts one row per province and minute.
    """
    by_code = facts.groupBy("province_code", F.concat("day", "hour", "minute").alias("label")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("succ").alias("succ")
    )
    minutes = with_province_name(by_code, provinces).groupBy("province", "label").agg(
        F.sum("orders").alias("orders"), F.sum("succ").alias("succ")
    )
    # Minutes of one run have seen the same number of minutes with a success.
    so_far = Window.partitionBy("province").orderBy("label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = minutes.withColumn("run", F.sum((F.col("succ") > 0).cast("bigint")).over(so_far)).where("succ = 0")
    return (
        runs.groupBy("province", "run")
        .agg(
            F.min("label").alias("start_minute"),
            F.max("label").alias("end_minute"),
            F.count(F.lit(1)).alias("minutes"),
            F.sum("orders").alias("failures"),
        )
        .where(F.col("minutes") >= min_minutes)
        .drop("run")
    )


# Reference SQL (DuckDB): a run's minutes keep the same distance between their
# place among all of the province's minutes and among those without a success.
OUTAGE_EPISODES_SQL = NAMED_FACTS_CTE + """,
per_minute as (
  select province, day || hour || minute as label, count(*) as orders, sum(succ) as succ
  from named_facts group by all
),
placed as (select *, row_number() over (partition by province order by label) as place from per_minute),
failed as (
  select *, place - row_number() over (partition by province order by label) as run from placed where succ = 0
)
select province, min(label) as start_minute, max(label) as end_minute, count(*)::bigint as minutes,
       sum(orders)::bigint as failures
from failed group by province, run having count(*) >= 3
"""
