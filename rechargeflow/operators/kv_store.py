"""The KPI key-value store: export, expiry, read-back, consistency and merge.

The store keeps one hash per KPI family and day (``A-<day>`` daily,
``B-<day>`` hourly, ``C-<day>`` province, ``D-<day>`` minute) plus the early
version's plain per-day counter ``<prefix><day>``. Values are decimal text;
keys expire 48 hours after their last write, except the early counter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import KPI_TTL, LOCAL_UTC_OFFSET, MONEY_WIDE, V1_PREFIX, epoch_micros, micros
from rechargeflow.functions.money import money_text
from rechargeflow.operators.kpis import NAMED_FACTS_CTE, with_province_name
from rechargeflow.operators.retention import _bucketed_cube, last_runs, visible_since

# Store values are read with enough scale for the float noise they carry.
STORE_NUMBER = "decimal(38,18)"


def _entry(key: Column, field: Column, amount: Column, is_money: bool) -> Column:
    return F.struct(
        key.alias("key"),
        field.cast("string").alias("field"),
        amount.cast(STORE_NUMBER).alias("amount"),
        F.lit(is_money).alias("is_money"),
    )


def _family_entries(prefix: str) -> Column:
    """Array of (key, field, amount, is_money) for one family-tagged KPI row."""
    c = F.col
    day = c("day")
    hhmm = F.concat(c("hour"), c("minute"))
    return (
        F.when(
            c("family") == "daily",
            F.array(
                _entry(F.concat(F.lit("A-"), day), F.lit("total"), c("total"), False),
                _entry(F.concat(F.lit("A-"), day), F.lit("succ"), c("succ"), False),
                _entry(F.concat(F.lit("A-"), day), F.lit("money"), c("money"), True),
                _entry(F.concat(F.lit("A-"), day), F.lit("cost"), c("cost_ms"), False),
                _entry(F.concat(F.lit(prefix), day), F.lit(None), c("succ"), False),
            ),
        )
        .when(
            c("family") == "hourly",
            F.array(
                _entry(F.concat(F.lit("B-"), day), F.concat(F.lit("T:"), c("hour")), c("total"), False),
                _entry(F.concat(F.lit("B-"), day), F.concat(F.lit("S:"), c("hour")), c("succ"), False),
            ),
        )
        .when(
            c("family") == "province",
            F.array(_entry(F.concat(F.lit("C-"), day), c("province"), c("succ"), False)),
        )
        .otherwise(
            F.array(
                _entry(F.concat(F.lit("D-"), day), F.concat(F.lit("C:"), hhmm), c("succ"), False),
                _entry(F.concat(F.lit("D-"), day), F.concat(F.lit("M:"), hhmm), c("money"), True),
            )
        )
    )


def _value_text(amount: Column, is_money: Column) -> Column:
    """Counts as base-10 integer text, money with exactly two decimals (half up)."""
    return F.when(is_money, money_text(amount)).otherwise(amount.cast("decimal(38,0)").cast("string"))


def key_value_entries(families: DataFrame, prefix: str = V1_PREFIX) -> DataFrame:
    """``key, field, amount, is_money`` for family-tagged KPI rows."""
    return families.select(F.inline(_family_entries(prefix)))


def export_key_values(families: DataFrame, prefix: str = V1_PREFIX) -> DataFrame:
    """KPI rows laid out as ``key, field, value`` text for the store."""
    entries = key_value_entries(families, prefix)
    return entries.select("key", "field", _value_text(F.col("amount"), F.col("is_money")).alias("value"))


def parse_store_key(key: Column, prefix: str = V1_PREFIX):
    """(family letter or the prefix, day) of a store key."""
    is_v1 = key.startswith(prefix)
    family = F.when(is_v1, F.lit(prefix)).otherwise(F.regexp_extract(key, r"^([A-D])-", 1))
    day = F.when(is_v1, F.substring(key, len(prefix) + 1, 64)).otherwise(F.regexp_extract(key, r"^[A-D]-(.*)$", 1))
    return family, day


def store_expiry(snapshot: DataFrame, as_of, ttl: dt.timedelta = KPI_TTL, prefix: str = V1_PREFIX) -> DataFrame:
    """Store rows still visible at ``as_of``; the early counters never expire."""
    keep = F.col("key").startswith(prefix) | visible_since(F.col("last_write"), epoch_micros(as_of), micros(ttl))
    return snapshot.where(keep).select("key", "field", "value", "last_write")


def store_readback(snapshot: DataFrame, day: str, as_of, ttl: dt.timedelta = KPI_TTL) -> DataFrame:
    """One day's province map as the map service reads it from the store."""
    live = snapshot.where(
        (F.col("key") == f"C-{day}") & visible_since(F.col("last_write"), epoch_micros(as_of), micros(ttl))
    )
    whole = F.col("value").try_cast(STORE_NUMBER).cast("decimal(38,0)").cast("bigint")
    return live.select(F.col("field").alias("name"), whole.alias("value"))


def store_minute_lookup(snapshot: DataFrame, day: str, hhmm: str, as_of, ttl: dt.timedelta = KPI_TTL) -> DataFrame:
    """Exactly one row: a minute's amount and count read back from the store."""
    live = snapshot.where(
        (F.col("key") == f"D-{day}") & visible_since(F.col("last_write"), epoch_micros(as_of), micros(ttl))
    )
    number = F.col("value").try_cast(STORE_NUMBER)
    return live.agg(
        F.max(F.when(F.col("field") == f"M:{hhmm}", number)).cast(MONEY_WIDE).alias("money"),
        F.max(F.when(F.col("field") == f"C:{hhmm}", number)).cast("decimal(38,0)").cast("bigint").alias("counts"),
    )


# (check, expected field of the daily hash, how the actual value is summed)
CONSISTENCY_CHECKS = (
    "hours_total",
    "hours_succ",
    "provinces_succ",
    "minutes_succ",
    "minutes_money",
    "v1_succ",
)


def store_consistency_check(snapshot: DataFrame, prefix: str = V1_PREFIX) -> DataFrame:
    """Per day with a daily hash: do hours, provinces, minutes and the early
    counter add up to the daily totals? One aggregation over the snapshot."""
    family, day = parse_store_key(F.col("key"), prefix)
    parsed = snapshot.select(
        family.alias("family"), day.alias("day"), "field", F.col("value").try_cast(STORE_NUMBER).alias("x")
    )
    c = F.col
    fam, field, x = c("family"), c("field"), c("x")

    def total_of(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, x)), F.lit(0).cast(STORE_NUMBER))

    def daily(name: str) -> Column:
        return F.max(F.when((fam == "A") & (field == name), x))

    per_day = parsed.groupBy("day").agg(
        F.max((fam == "A").cast("int")).alias("has_daily"),
        daily("total").alias("a_total"),
        daily("succ").alias("a_succ"),
        daily("money").alias("a_money"),
        total_of((fam == "B") & field.startswith("T:")).alias("hours_total"),
        total_of((fam == "B") & field.startswith("S:")).alias("hours_succ"),
        total_of(fam == "C").alias("provinces_succ"),
        total_of((fam == "D") & field.startswith("C:")).alias("minutes_succ"),
        total_of((fam == "D") & field.startswith("M:")).alias("minutes_money"),
        total_of(fam == prefix).alias("v1_succ"),
    ).where(c("has_daily") == 1)

    def check(name: str, expected: str) -> Column:
        return F.struct(
            F.lit(name).alias("check"),
            c(expected).cast(MONEY_WIDE).alias("expected"),
            c(name).cast(MONEY_WIDE).alias("actual"),
        )

    rows = per_day.select(
        "day",
        F.inline(
            F.array(
                check("hours_total", "a_total"),
                check("hours_succ", "a_succ"),
                check("provinces_succ", "a_succ"),
                check("minutes_succ", "a_succ"),
                check("minutes_money", "a_money"),
                check("v1_succ", "a_succ"),
            )
        ),
    )
    return rows.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False)))


def kv_store_sync(
    snapshot: DataFrame,
    facts: DataFrame,
    provinces: DataFrame,
    as_of,
    ttl: dt.timedelta = KPI_TTL,
    prefix: str = V1_PREFIX,
    offset: dt.timedelta = LOCAL_UTC_OFFSET,
) -> DataFrame:
    """Merge the facts' KPI increments into a store snapshot as absolute totals.

    Every key of a day is written at the snapshot's ``last_write`` and at the
    bus timestamp of each fact of that day up to ``as_of``. A gap over ``ttl``
    between consecutive writes of a key empties it; the early counters never
    expire. The result holds, for each key still visible at ``as_of``, the
    fields of its last run: snapshot value (if the snapshot write is in the
    run) plus the run's increments, and the key's last write.
    """
    as_of_us = epoch_micros(as_of, offset)
    ttl_us = micros(ttl)
    family, day = parse_store_key(F.col("key"), prefix)

    snap = snapshot.select(
        "key",
        "field",
        "value",
        family.alias("family"),
        day.alias("day"),
        F.unix_micros("last_write").alias("snap_us"),
    )
    snap_points = snap.groupBy("key", "family", "day").agg(F.max("snap_us").alias("snap_us"))

    # Stored once (reliable checkpoint): the key list, the runs and the
    # increments all read it.
    cube = _bucketed_cube(facts, as_of_us, ttl_us).checkpoint()
    day_segments = cube.groupBy("day", "bucket").agg(
        F.min("first_us").alias("seg_start_us"), F.max("last_us").alias("seg_end_us")
    )
    fact_days = day_segments.select("day").distinct()
    letters = F.array(*[F.lit(x) for x in ("A", "B", "C", "D", prefix)])
    fact_keys = fact_days.select("day", F.explode(letters).alias("family")).select(
        F.when(F.col("family") == prefix, F.concat(F.lit(prefix), "day"))
        .otherwise(F.concat("family", F.lit("-"), "day"))
        .alias("key"),
        "family",
        "day",
    )
    keys = fact_keys.unionByName(snap_points.select("key", "family", "day")).distinct()

    segments = keys.join(day_segments, "day").select("key", "seg_start_us", "seg_end_us").unionByName(
        snap_points.select("key", F.col("snap_us").alias("seg_start_us"), F.col("snap_us").alias("seg_end_us"))
    )
    runs = last_runs(segments, ["key"], ttl_us)
    never_expires = F.col("family") == prefix
    key_runs = (
        keys.join(runs, "key")
        .join(snap_points.select("key", "snap_us"), "key", "left")
        .withColumn("run_start_us", F.when(never_expires, F.lit(None)).otherwise(F.col("run_start_us")))
        .where(never_expires | (F.lit(as_of_us) - F.col("last_write_us") <= F.lit(ttl_us)))
        .select(
            "key",
            "family",
            "day",
            "last_write_us",
            F.floor(F.col("run_start_us") / F.lit(ttl_us)).alias("start_bucket"),
            (F.col("snap_us").isNotNull() & (F.col("run_start_us").isNull() | (F.col("snap_us") >= F.col("run_start_us")))).alias(
                "snapshot_in_run"
            ),
        )
    )

    # Increments: cube rows of each visible key's run, laid out as store fields.
    named = with_province_name(cube, provinces)
    in_run = named.join(key_runs.select("day", "family", "key", "start_bucket"), "day").where(
        F.col("start_bucket").isNull() | (F.col("bucket") >= F.col("start_bucket"))
    )
    c = F.col
    hhmm = F.concat(c("hour"), c("minute"))
    inc_entries = (
        F.when(
            c("family") == "A",
            F.array(
                _entry(c("key"), F.lit("total"), c("total"), False),
                _entry(c("key"), F.lit("succ"), c("succ"), False),
                _entry(c("key"), F.lit("money"), c("money"), True),
                _entry(c("key"), F.lit("cost"), c("cost_ms"), False),
            ),
        )
        .when(
            c("family") == "B",
            F.array(
                _entry(c("key"), F.concat(F.lit("T:"), c("hour")), c("total"), False),
                _entry(c("key"), F.concat(F.lit("S:"), c("hour")), c("succ"), False),
            ),
        )
        .when(c("family") == "C", F.array(_entry(c("key"), c("province"), c("succ"), False)))
        .when(
            c("family") == "D",
            F.array(
                _entry(c("key"), F.concat(F.lit("C:"), hhmm), c("succ"), False),
                _entry(c("key"), F.concat(F.lit("M:"), hhmm), c("money"), True),
            ),
        )
        .otherwise(F.array(_entry(c("key"), F.lit(None), c("succ"), False)))
    )
    increments = (
        in_run.select(F.inline(inc_entries))
        .groupBy("key", "field")
        .agg(F.sum("amount").cast(STORE_NUMBER).alias("inc"), F.max("is_money").alias("is_money"))
    )

    base = snap.join(key_runs.where("snapshot_in_run").select("key"), "key", "left_semi").select(
        "key", "field", "value"
    )
    # Fields are matched with null-safe equality: the early counters have a NULL field.
    b = base.alias("b")
    i = increments.alias("i")
    joined = b.join(i, (F.col("b.key") == F.col("i.key")) & F.col("b.field").eqNullSafe(F.col("i.field")), "full_outer")
    key = F.coalesce(F.col("b.key"), F.col("i.key"))
    fld = F.when(F.col("b.key").isNotNull(), F.col("b.field")).otherwise(F.col("i.field"))
    money_field = F.coalesce(
        F.col("i.is_money"), fld.startswith("M:") | (fld == "money")
    )
    total = F.coalesce(F.col("b.value").try_cast(STORE_NUMBER), F.lit(0).cast(STORE_NUMBER)) + F.col("i.inc")
    value = F.when(F.col("i.inc").isNull(), F.col("b.value")).otherwise(_value_text(total, money_field))
    out = joined.select(key.alias("key"), fld.alias("field"), value.alias("value"))
    return out.join(key_runs.select("key", "last_write_us"), "key").select(
        "key", "field", "value", F.timestamp_micros("last_write_us").alias("last_write")
    )


# Reference SQL (DuckDB) for the store queries, with the batch jobs' default
# parameters (day 20250601, minute 2100, as of 2025-06-02 12:00 at +08:00).
_STORE_VISIBLE = "(epoch_us(timestamptz '2025-06-02 12:00:00+08:00') - epoch_us(last_write) <= 172800000000)"

STORE_EXPIRY_SQL = f"""
select key, field, value, last_write from kpi_store where key like 'succ-%' or {_STORE_VISIBLE}
"""

STORE_READBACK_SQL = f"""
select field as name, round(value::decimal(38,18))::bigint as value
from kpi_store where key = 'C-20250601' and {_STORE_VISIBLE}
"""

STORE_MINUTE_LOOKUP_SQL = f"""
select max(case when field = 'M:2100' then value::decimal(38,18) end)::decimal(38,2) as money,
       round(max(case when field = 'C:2100' then value::decimal(38,18) end))::bigint as counts
from kpi_store where key = 'D-20250601' and {_STORE_VISIBLE}
"""

STORE_CONSISTENCY_CHECK_SQL = """
with parsed as (
  select case when key like 'succ-%' then 'succ-' else split_part(key, '-', 1) end as family,
         case when key like 'succ-%' then substr(key, 6) else split_part(key, '-', 2) end as day,
         field, try_cast(value as decimal(38,18)) as x
  from kpi_store
),
per_day as (
  select day,
    max(case when family = 'A' and field = 'total' then x end) as a_total,
    max(case when family = 'A' and field = 'succ' then x end) as a_succ,
    max(case when family = 'A' and field = 'money' then x end) as a_money,
    coalesce(sum(case when family = 'B' and field like 'T:%' then x end), 0) as hours_total,
    coalesce(sum(case when family = 'B' and field like 'S:%' then x end), 0) as hours_succ,
    coalesce(sum(case when family = 'C' then x end), 0) as provinces_succ,
    coalesce(sum(case when family = 'D' and field like 'C:%' then x end), 0) as minutes_succ,
    coalesce(sum(case when family = 'D' and field like 'M:%' then x end), 0) as minutes_money,
    coalesce(sum(case when family = 'succ-' then x end), 0) as v1_succ
  from parsed group by day having bool_or(family = 'A')
),
checks as (
  select day, 'hours_total' as "check", a_total as expected, hours_total as actual from per_day
  union all select day, 'hours_succ', a_succ, hours_succ from per_day
  union all select day, 'provinces_succ', a_succ, provinces_succ from per_day
  union all select day, 'minutes_succ', a_succ, minutes_succ from per_day
  union all select day, 'minutes_money', a_money, minutes_money from per_day
  union all select day, 'v1_succ', a_succ, v1_succ from per_day
)
select day, "check", expected::decimal(38,2) as expected, actual::decimal(38,2) as actual,
       coalesce(expected::decimal(38,2) = actual::decimal(38,2), false) as ok
from checks
"""

EXPORT_KEY_VALUES_SQL = NAMED_FACTS_CTE + """
select 'A-' || day as key, 'total' as field, count(*)::varchar as value from named_facts group by day
union all select 'A-' || day, 'succ', sum(succ)::varchar from named_facts group by day
union all select 'A-' || day, 'money', sum(money)::decimal(38,2)::varchar from named_facts group by day
union all select 'A-' || day, 'cost', sum(cost_ms)::varchar from named_facts group by day
union all select 'succ-' || day, null, sum(succ)::varchar from named_facts group by day
union all select 'B-' || day, 'T:' || hour, count(*)::varchar from named_facts group by day, hour
union all select 'B-' || day, 'S:' || hour, sum(succ)::varchar from named_facts group by day, hour
union all select 'C-' || day, province, sum(succ)::varchar from named_facts group by day, province
union all select 'D-' || day, 'C:' || hour || minute, sum(succ)::varchar from named_facts group by day, hour, minute
union all select 'D-' || day, 'M:' || hour || minute, sum(money)::decimal(38,2)::varchar
  from named_facts group by day, hour, minute
"""

KV_STORE_SYNC_SQL = NAMED_FACTS_CTE + """,
latest_write as (select max("timestamp") as t from topup_log),
f as (select n.*, epoch_us(n."timestamp") as us from named_facts n, latest_write where n."timestamp" <= latest_write.t),
inc as (
  select 'A-' || day as key, 'total' as field, 1::decimal(38,18) as amount, false as is_money, us from f
  union all select 'A-' || day, 'succ', succ, false, us from f
  union all select 'A-' || day, 'money', money, true, us from f
  union all select 'A-' || day, 'cost', cost_ms, false, us from f
  union all select 'succ-' || day, null, succ, false, us from f
  union all select 'B-' || day, 'T:' || hour, 1, false, us from f
  union all select 'B-' || day, 'S:' || hour, succ, false, us from f
  union all select 'C-' || day, province, succ, false, us from f
  union all select 'D-' || day, 'C:' || hour || minute, succ, false, us from f
  union all select 'D-' || day, 'M:' || hour || minute, money, true, us from f
),
snap as (select key, field, value, epoch_us(last_write) as us from kpi_store),
writes as (select distinct key, us from (select key, us from inc union all select key, us from snap)),
gaps as (select key, us, us - lag(us) over (partition by key order by us) as gap from writes),
runs as (
  select key, max(case when gap is null or gap > 172800000000 then us end) as run_start, max(us) as last_us
  from gaps group by key
),
vis as (
  select r.*, key like 'succ-%' as forever from runs r, latest_write
  where key like 'succ-%' or epoch_us(latest_write.t) - last_us <= 172800000000
),
inc_run as (
  select i.key, i.field, sum(i.amount) as amount, bool_or(i.is_money) as is_money
  from inc i join vis v on v.key = i.key where v.forever or i.us >= v.run_start
  group by i.key, i.field
),
snap_run as (
  select s.* from snap s join vis v on v.key = s.key where v.forever or s.us >= v.run_start
),
merged as (
  select coalesce(s.key, i.key) as key, case when s.key is not null then s.field else i.field end as field,
         s.value as snap_value, i.amount, i.is_money
  from snap_run s full outer join inc_run i on s.key = i.key and s.field is not distinct from i.field
)
select m.key, m.field,
  case when m.amount is null then m.snap_value
       when m.is_money then (coalesce(try_cast(m.snap_value as decimal(38,18)), 0) + m.amount)::decimal(38,2)::varchar
       else round(coalesce(try_cast(m.snap_value as decimal(38,18)), 0) + m.amount)::decimal(38,0)::varchar
  end as value,
  make_timestamptz(v.last_us) as last_write
from merged m join vis v on v.key = m.key
"""
