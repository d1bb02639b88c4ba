"""Facts and rejects from dropped JSON-lines files.

Lines are cleaned first (one leading byte-order mark and one trailing
carriage return removed); blank lines are neither facts nor rejects. Other
lines follow exactly the rules of bus records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import RECHARGE_SERVICE
from rechargeflow.operators.facts import FACT_COLUMNS, fact_select_sql, facts_of
from rechargeflow.operators.records import classified_cte, classify, decode
from rechargeflow.sources.landing import cleaned_line, is_blank


def classified_lines(lines: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """Non-blank cleaned landing lines with decoded fields and reject reason."""
    cleaned = lines.withColumn("value", cleaned_line(F.col("value")))
    return classify(decode(cleaned.where(~is_blank(F.col("value")))), service)


def landing_facts(lines: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """Facts of landing lines, keyed by ``file_name, line_no`` (with ``modified_at``)."""
    return facts_of(classified_lines(lines, service), "file_name", "line_no", "modified_at")


def landing_fact_rows(lines: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    return landing_facts(lines, service).select("file_name", "line_no", *FACT_COLUMNS)


def landing_rejects(lines: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    return classified_lines(lines, service).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "value"
    )


def landing_file_audit(lines: DataFrame, service: str = RECHARGE_SERVICE) -> DataFrame:
    """Per file: lines, blank, rejected, facts and other-service lines."""
    cleaned = lines.withColumn("value", cleaned_line(F.col("value")))
    classified = classify(decode(cleaned), service)
    blank = is_blank(F.col("value"))
    rejected = ~blank & F.col("reason").isNotNull()
    fact = ~blank & F.col("reason").isNull() & F.col("recharge")
    other = ~blank & F.col("reason").isNull() & ~F.col("recharge")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(blank.cast("bigint")).alias("blank"),
        F.sum(rejected.cast("bigint")).alias("rejected"),
        F.sum(fact.cast("bigint")).alias("facts"),
        F.sum(other.cast("bigint")).alias("other"),
        F.max("modified_at").alias("modified_at"),
    )


# Reference SQL (DuckDB) for the landing lines.
CLEANED_LINES_SQL = r"""select file_name, line_no, modified_at,
              regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') as value
       from landing_lines"""

LANDING_CLASSIFIED_CTE = classified_cte(CLEANED_LINES_SQL)


def landing_facts_cte(first: bool = True) -> str:
    """CTEs ending in ``landing_facts``: facts of the non-blank cleaned landing lines."""
    source = f"select * from ({CLEANED_LINES_SQL}) where not regexp_full_match(value, '\\s*')"
    return (
        classified_cte(source, "landing_classified", first)
        + ",\nlanding_facts as ("
        + fact_select_sql("landing_classified", "file_name, line_no, modified_at")
        + ")\n"
    )


LANDING_FILES_INGEST_SQL = landing_facts_cte() + """
select file_name, line_no, request_id, day, hour, minute, province_code, succ, money, cost_ms
from landing_facts
"""

LANDING_FILE_AUDIT_SQL = LANDING_CLASSIFIED_CTE + r"""
select file_name, count(*)::bigint as lines,
  count(*) filter (where regexp_full_match(value, '\s*'))::bigint as blank,
  count(*) filter (where not regexp_full_match(value, '\s*') and reason is not null)::bigint as rejected,
  count(*) filter (where not regexp_full_match(value, '\s*') and reason is null and recharge)::bigint as facts,
  count(*) filter (where not regexp_full_match(value, '\s*') and reason is null and not recharge)::bigint as other,
  max(modified_at) as modified_at
from classified_log group by file_name
"""
