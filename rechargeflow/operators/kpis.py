"""KPI aggregations over the fact table.

Every KPI is a sum or a count, so each is one hash aggregation with a partial
(map-side) step: a hot province or minute is combined inside each task before
the shuffle, and only one row per key and task crosses the network.

When several KPI families are needed at once, facts are first reduced to the
*KPI cube* - one row per (day, hour, minute, province code) - and the families
are rolled up from that small table with grouping sets. The raw log is scanned
and parsed once, and province names are looked up after aggregation, on the
cube rather than on every fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import MONEY_SUM
from rechargeflow.operators.facts import FACTS_CTE
from rechargeflow.sources.dimension import province_lookup

FAMILY_COLUMNS = ("family", "day", "hour", "minute", "province", "total", "succ", "money", "cost_ms")
CUBE_KEYS = ("day", "hour", "minute", "province_code")
MEASURES = ("total", "succ", "money", "cost_ms")


def _fact_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total"),
        F.sum("succ").alias("succ"),
        F.sum("money").alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
    ]


def _rollup_measures() -> list[Column]:
    return [
        F.sum("total").alias("total"),
        F.sum("succ").alias("succ"),
        F.sum("money").cast(MONEY_SUM).alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
    ]


def daily_overview(facts: DataFrame) -> DataFrame:
    """Per request day: orders, successes, successful amount, summed latency of successes."""
    return facts.groupBy("day").agg(*_fact_measures())


def daily_success(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(F.sum("succ").alias("succ"))


def daily_amount(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(F.sum("money").alias("money"))


def daily_latency(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(F.sum("cost_ms").alias("cost_ms"))


def hourly_orders(facts: DataFrame) -> DataFrame:
    """Per request day and hour: orders and successes; failure-only hours stay with 0."""
    return facts.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("total"), F.sum("succ").alias("succ")
    )


def minute_kpis(facts: DataFrame) -> DataFrame:
    """Per request minute: successes and successful amount."""
    return facts.groupBy("day", "hour", "minute").agg(
        F.sum("succ").alias("succ"), F.sum("money").alias("money")
    )


def with_province_name(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Adds ``province``: the dimension's name on an exact code match, else the code itself."""
    named = df.join(province_lookup(provinces), "province_code", "left")
    return named.withColumn("province", F.coalesce("province_name", "province_code")).drop("province_name")


def province_names(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """One row per province code seen in the facts, with its display name."""
    codes = facts.select("province_code").distinct()
    return with_province_name(codes, provinces).select("province_code", "province")


def province_success(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per request day and province name: successes. Aggregated by code first,
    so the lookup runs once per (day, code); codes sharing a name add up."""
    by_code = facts.groupBy("day", "province_code").agg(F.sum("succ").alias("succ"))
    named = with_province_name(by_code, provinces)
    return named.groupBy("day", "province").agg(F.sum("succ").alias("succ"))


def kpi_cube(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Facts summed per (day, hour, minute, province code[, extra keys])."""
    return facts.groupBy(*CUBE_KEYS, *extra_keys).agg(*_fact_measures())


def kpi_families(cube: DataFrame, provinces: DataFrame, *extra_keys: str) -> DataFrame:
    """The daily, hourly, province and minute tables as one family-tagged
    table, rolled up from a KPI cube (or from any rows with the cube's keys and
    measures) with one grouping-sets aggregation. ``extra_keys`` (for
    instance a batch id) stay in every family; being grouped in every set,
    they leave the grouping id's family codes unchanged."""
    named = with_province_name(cube, provinces)
    extra = list(extra_keys)
    rolled = named.groupingSets(
        [extra + ["day"], extra + ["day", "hour"], extra + ["day", "province"], extra + ["day", "hour", "minute"]],
        *extra,
        "day",
        "hour",
        "minute",
        "province",
    ).agg(*_rollup_measures(), F.grouping_id().alias("gid"))
    return _tag(rolled, extra)


def _tag(rolled: DataFrame, extra: list[str] | None = None) -> DataFrame:
    gid = F.col("gid")
    family = (
        F.when(gid == 7, F.lit("daily"))
        .when(gid == 3, F.lit("hourly"))
        .when(gid == 6, F.lit("province"))
        .otherwise(F.lit("minute"))
    )
    return rolled.select(
        *(extra or []),
        family.alias("family"),
        "day",
        "hour",
        "minute",
        "province",
        F.when(gid.isin(7, 3), F.col("total")).alias("total"),
        "succ",
        F.when(gid.isin(7, 1), F.col("money")).alias("money"),
        F.when(gid == 7, F.col("cost_ms")).alias("cost_ms"),
    )


def all_kpis(facts: DataFrame, provinces: DataFrame) -> DataFrame:
    """The four KPI tables from one read of the facts."""
    return kpi_families(kpi_cube(facts), provinces)


def sum_family_rows(rows: DataFrame) -> DataFrame:
    """Adds up family-tagged KPI rows (for instance per-batch deltas) by family and key."""
    return rows.groupBy("family", "day", "hour", "minute", "province").agg(
        F.sum("total").alias("total"),
        F.sum("succ").alias("succ"),
        F.sum("money").cast(MONEY_SUM).alias("money"),
        F.sum("cost_ms").alias("cost_ms"),
    ).select(*FAMILY_COLUMNS)


def family(rows: DataFrame, name: str) -> DataFrame:
    """The rows of one family with that family's own columns."""
    columns = {
        "daily": ("day", "total", "succ", "money", "cost_ms"),
        "hourly": ("day", "hour", "total", "succ"),
        "province": ("day", "province", "succ"),
        "minute": ("day", "hour", "minute", "succ", "money"),
    }[name]
    return rows.where(F.col("family") == name).select(*columns)


# Reference SQL (DuckDB) for the KPI tables, over the fact CTE.
DAILY_OVERVIEW_SQL = FACTS_CTE + """
select day, count(*)::bigint as total, sum(succ)::bigint as succ,
       sum(money)::decimal(28,2) as money, sum(cost_ms)::bigint as cost_ms
from facts group by day
"""

DAILY_SUCCESS_SQL = FACTS_CTE + "select day, sum(succ)::bigint as succ from facts group by day"

DAILY_AMOUNT_SQL = FACTS_CTE + "select day, sum(money)::decimal(28,2) as money from facts group by day"

DAILY_LATENCY_SQL = FACTS_CTE + "select day, sum(cost_ms)::bigint as cost_ms from facts group by day"

HOURLY_ORDERS_SQL = FACTS_CTE + """
select day, hour, count(*)::bigint as total, sum(succ)::bigint as succ from facts group by day, hour
"""

MINUTE_KPIS_SQL = FACTS_CTE + """
select day, hour, minute, sum(succ)::bigint as succ, sum(money)::decimal(28,2) as money
from facts group by day, hour, minute
"""

def named_facts_sql(facts: str) -> str:
    """A ``named_facts`` CTE body: the rows of CTE ``facts`` with their province name."""
    return f"""
named_facts as (
  select f.*, coalesce(p.province_name, f.province_code) as province
  from {facts} f left join province_codes p on p.province_code = f.province_code
)
"""


NAMED_FACTS_CTE = FACTS_CTE + "," + named_facts_sql("facts")

PROVINCE_NAMES_SQL = NAMED_FACTS_CTE + """
select distinct province_code, province from named_facts
"""

PROVINCE_SUCCESS_SQL = NAMED_FACTS_CTE + """
select day, province, sum(succ)::bigint as succ from named_facts group by day, province
"""

FAMILIES_SELECT_SQL = """
select 'daily' as family, day, null as hour, null as minute, null as province,
       count(*)::bigint as total, sum(succ)::bigint as succ, sum(money)::decimal(28,2) as money,
       sum(cost_ms)::bigint as cost_ms
from named_facts group by day
union all
select 'hourly', day, hour, null, null, count(*)::bigint, sum(succ)::bigint, null, null
from named_facts group by day, hour
union all
select 'province', day, null, null, province, null, sum(succ)::bigint, null, null
from named_facts group by day, province
union all
select 'minute', day, hour, minute, null, null, sum(succ)::bigint, sum(money)::decimal(28,2), null
from named_facts group by day, hour, minute
"""

ALL_KPIS_SQL = NAMED_FACTS_CTE + FAMILIES_SELECT_SQL
