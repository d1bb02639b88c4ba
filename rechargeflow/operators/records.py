"""Decoding log records and sorting them into facts, rejects and other services.

The JSON of each line is parsed exactly once, in a projection of its own; the
six fields, and then the parsed times and fee, are produced by generators
(``inline``). Catalyst neither pushes filters through a generator nor folds a
projection into one, so no later ``where`` or ``select`` can copy the parse
or the time parsing into several places of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import RECHARGE_SERVICE, SUCCESS_CODE
from rechargeflow.functions.json_log import LOG_FIELDS, decoded_log, is_single_object, parse_wrapped
from rechargeflow.functions.money import fee_amount, is_decimal_text
from rechargeflow.functions.service import same_service
from rechargeflow.functions.times import compact_time

DECODED_FIELDS = tuple(name for name, _ in LOG_FIELDS)

# Reasons a line is rejected, in the order they are tested; the first that
# applies is reported. The last six apply to recharge notifications only.
REJECT_REASONS = (
    "bad_json",
    "missing_service",
    "bad_fee",
    "bad_request_id",
    "bad_notify_time",
    "missing_result",
    "missing_fee",
    "missing_province",
)


_PARSED = "__parsed_json"
_OK = "__single_object"


def decode(records: DataFrame, value: str = "value") -> DataFrame:
    """All columns of ``records`` plus ``corrupt`` and the six decoded fields."""
    columns = records.columns
    parsed = records.select("*", parse_wrapped(F.col(value)).alias(_PARSED))
    checked = parsed.select("*", is_single_object(F.col(value), F.col(_PARSED)).alias(_OK))
    struct = decoded_log(F.col(value), F.col(_PARSED), F.col(_OK))
    return checked.select(*columns, F.inline(F.array(struct)))


def decode_logs(log: DataFrame) -> DataFrame:
    """One row per log record: its key, whether the value is not a single JSON
    object, and the six KPI fields as text."""
    return decode(log).select("topic", "partition", "offset", "corrupt", *DECODED_FIELDS)


def is_service(service: str = RECHARGE_SERVICE) -> Column:
    return F.coalesce(same_service(F.col("service_name"), service), F.lit(False))


def filter_service(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """Records of one service (letter case ignored, white space kept)."""
    return (
        decode(log)
        .where(~F.col("corrupt") & is_service(service))
        .select("topic", "partition", "offset", "service_name")
    )


def service_counts(log: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """Records per service name as sent; ``recharge`` marks the names the KPI job counts."""
    named = decode(log).where(~F.col("corrupt") & F.col("service_name").isNotNull())
    return named.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("records"),
    ).withColumn("recharge", same_service(F.col("service_name"), service))


def classify(decoded: DataFrame, service: str = RECHARGE_SERVICE, success_code: str = SUCCESS_CODE) -> DataFrame:
    """Adds parsed times, the fee, ``recharge`` and the reject ``reason``
    (NULL for usable lines and for other services). A success needs a fee,
    so ``success_code`` decides the ``missing_fee`` reason."""
    request_text = F.substring("request_id", 1, 17)
    derived = F.struct(
        is_service(service).alias("recharge"),
        compact_time(request_text).alias("request_wall"),
        compact_time(F.col("receive_notify_time")).alias("notify_wall"),
        fee_amount(F.col("charge_fee")).alias("fee"),
    )
    with_parsed = decoded.select("*", F.inline(F.array(derived)))
    c = F.col
    reason = (
        F.when(c("corrupt"), F.lit("bad_json"))
        .when(c("service_name").isNull(), F.lit("missing_service"))
        .when(~c("recharge"), F.lit(None))
        # A failed order's amount doesn't count, so it may be too large to be summed.
        .when(~is_decimal_text(c("charge_fee")) | (c("charge_fee").isNotNull() & c("fee").isNull() & (c("result_code") == success_code)), F.lit("bad_fee"))
        .when(c("request_wall").isNull(), F.lit("bad_request_id"))
        .when(c("notify_wall").isNull(), F.lit("bad_notify_time"))
        .when(c("result_code").isNull(), F.lit("missing_result"))
        .when((c("result_code") == success_code) & c("charge_fee").isNull(), F.lit("missing_fee"))
        .when(c("province_code").isNull(), F.lit("missing_province"))
    )
    return with_parsed.withColumn("reason", reason.cast("string"))


def classified_log(log: DataFrame, service: str = RECHARGE_SERVICE, success_code: str = SUCCESS_CODE) -> DataFrame:
    return classify(decode(log), service, success_code)


# Reference SQL (DuckDB dialect) for the decoding and classification above,
# written from the column rules rather than from Spark's JSON reader; the
# tests run it over the same tables and compare. ``classified_log`` is a CTE
# over ``topup_log``; the other queries build on it.
def classified_cte(source_sql: str, name: str = "classified_log", first: bool = True) -> str:
    """CTEs ending in ``name``: the rows of ``source_sql`` (which has a
    ``value`` column) decoded and classified. ``first=False`` continues an
    existing WITH clause."""
    return (
        _CLASSIFIED_TEMPLATE.replace("<source>", source_sql)
        .replace("<name>", name)
        .replace("<lead>", "with" if first else ",")
    )


_CLASSIFIED_TEMPLATE = r"""
<lead> <name>_src as (
  select *, coalesce(case when json_valid(value) then json_type(value) = 'OBJECT' end, false) as ok
  from (<source>)
),
<name>_decoded as (
  select *,
    case when ok then json_extract_string(value, '$.serviceName') end as service_name,
    case when ok then json_extract_string(value, '$.requestId') end as request_id,
    case when ok then json_extract_string(value, '$.receiveNotifyTime') end as receive_notify_time,
    case when ok then json_extract_string(value, '$.bussinessRst') end as result_code,
    case when ok then
      case when json_type(value, '$.chargefee') = 'DOUBLE'
           then regexp_extract(value, '"chargefee"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)
           else json_extract_string(value, '$.chargefee') end
    end as charge_fee,
    case when ok then json_extract_string(value, '$.provinceCode') end as province_code
  from <name>_src
),
<name>_parsed as (
  select *,
    coalesce(lower(service_name) = 'rechargenotifyreq', false) as recharge,
    case when regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
         then try_strptime(substr(request_id, 1, 14), '%Y%m%d%H%M%S')
              + to_milliseconds(cast(substr(request_id, 15, 3) as integer)) end as request_wall,
    case when regexp_full_match(receive_notify_time, '[0-9]{17}')
         then try_strptime(substr(receive_notify_time, 1, 14), '%Y%m%d%H%M%S')
              + to_milliseconds(cast(substr(receive_notify_time, 15, 3) as integer)) end as notify_wall,
    case when regexp_full_match(charge_fee, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         then try_cast(charge_fee as decimal(18,2)) end as fee
  from <name>_decoded
),
<name> as (
  select *,
    case when not ok then 'bad_json'
         when service_name is null then 'missing_service'
         when not recharge then null
         when charge_fee is not null and fee is null then 'bad_fee'
         when request_wall is null then 'bad_request_id'
         when notify_wall is null then 'bad_notify_time'
         when result_code is null then 'missing_result'
         when result_code = '0000' and charge_fee is null then 'missing_fee'
         when province_code is null then 'missing_province'
    end as reason
  from <name>_parsed
)
"""


CLASSIFIED_LOG_CTE = classified_cte('select topic, "partition", "offset", "timestamp", value from topup_log')

DECODE_LOGS_SQL = CLASSIFIED_LOG_CTE + """
select topic, "partition", "offset", not ok as corrupt, service_name, request_id,
       receive_notify_time, result_code, charge_fee, province_code
from classified_log
"""

FILTER_SERVICE_SQL = CLASSIFIED_LOG_CTE + """
select topic, "partition", "offset", service_name from classified_log where ok and recharge
"""

SERVICE_COUNTS_SQL = CLASSIFIED_LOG_CTE + """
select service_name, count(*)::bigint as records, lower(service_name) = 'rechargenotifyreq' as recharge
from classified_log where ok and service_name is not null group by service_name
"""
