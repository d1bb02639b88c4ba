"""Batch jobs over the bus log and the province dimension.

The facts-based jobs read every record of ``topup_log``; parameters default
to a day of the archived log so that each job runs as it stands.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import (
    BAND_BOUNDS,
    KPI_TTL,
    LIVE_GROUP,
    LOG_TOPICS,
    RECHARGE_SERVICE,
    V1_PREFIX,
    from_epoch_micros,
    run_dir,
)
from rechargeflow.operators import facts as fact_ops
from rechargeflow.operators import commit_delay as delay
from rechargeflow.operators import episodes
from rechargeflow.operators import ledger_audit as audit
from rechargeflow.operators import kpis, kv_store, landing, offsets, profiles, records, rejects, reports, retention, settlement
from rechargeflow.plans.inputs import Inputs
from rechargeflow.streaming.delta_store import DeltaLog

DEFAULT_DAY = "20250607"
DEFAULT_HHMM = "2100"
DEFAULT_MINUTE = "202506072100"
DEFAULT_LIVE_AS_OF = "2025-06-07T21:00:30+08:00"


def decode_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.decode_logs(Inputs(spark, tables_dir).log())


def filter_service(spark: SparkSession, tables_dir: str, service: str = RECHARGE_SERVICE) -> DataFrame:
    return records.filter_service(Inputs(spark, tables_dir).log(), service)


def service_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.service_counts(Inputs(spark, tables_dir).log())


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects.rejected_records(Inputs(spark, tables_dir).log())


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects.rejects_by_reason(Inputs(spark, tables_dir).log())


def recharge_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.recharge_facts(Inputs(spark, tables_dir).log())


def success_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.success_measures(Inputs(spark, tables_dir).log())


def request_time_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.request_time_keys(Inputs(spark, tables_dir).log())


def request_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.request_latency(Inputs(spark, tables_dir).log())


def batch_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_ops.batch_order_count(Inputs(spark, tables_dir).facts())


def province_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return kpis.province_names(i.facts(), i.provinces())


def daily_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_overview(Inputs(spark, tables_dir).facts())


def daily_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_success(Inputs(spark, tables_dir).facts())


def daily_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_amount(Inputs(spark, tables_dir).facts())


def daily_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.daily_latency(Inputs(spark, tables_dir).facts())


def hourly_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.hourly_orders(Inputs(spark, tables_dir).facts())


def minute_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.minute_kpis(Inputs(spark, tables_dir).facts())


def province_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return kpis.province_success(i.facts(), i.provinces())


def all_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return kpis.all_kpis(i.facts(), i.provinces())


def minute_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.minute_points(kpis.minute_kpis(Inputs(spark, tables_dir).facts()))


def province_distribution(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return reports.province_distribution(kpis.province_success(i.facts(), i.provinces()), day)


def map_reply_json(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return reports.map_reply_json(province_distribution(spark, tables_dir, day))


def minute_lookup(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, hhmm: str = DEFAULT_HHMM) -> DataFrame:
    return reports.minute_lookup(kpis.minute_kpis(Inputs(spark, tables_dir).facts()), day, hhmm)


def province_bands(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, bounds=BAND_BOUNDS) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return reports.province_bands(kpis.province_success(i.facts(), i.provinces()), day, bounds)


def trailing_minutes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_MINUTE, n: int = 10) -> DataFrame:
    points = reports.minute_points(kpis.minute_kpis(Inputs(spark, tables_dir).facts()))
    return reports.trailing_minutes(points, as_of, n)


def live_minute_report(spark: SparkSession, tables_dir: str, as_of=DEFAULT_LIVE_AS_OF, n: int = 10) -> DataFrame:
    return reports.live_minute_report(Inputs(spark, tables_dir).facts(), as_of, n)


def day_minute_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_minute_series(kpis.minute_kpis(Inputs(spark, tables_dir).facts()))


def hourly_success_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_success_ratio(kpis.hourly_orders(Inputs(spark, tables_dir).facts()))


def repeated_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.repeated_requests(Inputs(spark, tables_dir).facts())


def late_arrival_profile(spark: SparkSession, tables_dir: str, lateness=dt.timedelta(minutes=10)) -> DataFrame:
    return profiles.late_arrival_profile(Inputs(spark, tables_dir).facts(), lateness)


def unknown_province_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return profiles.unknown_province_codes(i.facts(), i.provinces())


def result_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.result_code_counts(Inputs(spark, tables_dir).facts())


def approx_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_requests(Inputs(spark, tables_dir).facts())


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.latency_quantiles(Inputs(spark, tables_dir).facts())


# --- retention and the key-value store -------------------------------------

DEFAULT_RETENTION_AS_OF = "2025-06-10T00:00:00+08:00"
DEFAULT_STORE_DAY = "20250601"
DEFAULT_STORE_AS_OF = "2025-06-02T12:00:00+08:00"


def kpi_retention(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RETENTION_AS_OF, ttl=KPI_TTL) -> DataFrame:
    return retention.kpi_retention(Inputs(spark, tables_dir).facts(), as_of, ttl)


def retained_kpis(spark: SparkSession, tables_dir: str, as_of=DEFAULT_RETENTION_AS_OF, ttl=KPI_TTL) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return retention.retained_kpis(i.facts(), i.provinces(), as_of, ttl)


def province_map_report(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, as_of=None, ttl=KPI_TTL, bounds=BAND_BOUNDS
) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return retention.province_map_report(i.facts(), i.provinces(), day, as_of, ttl, bounds)


STORE_COLUMNS = "key string, field string, value string, last_write timestamp, expires_at timestamp"


def _store_table(spark: SparkSession, out_dir: str | None, job: str) -> DeltaLog:
    """A file-backed store table: each write is a new version, read back whole."""
    return DeltaLog(spark, f"{out_dir or run_dir(spark, job)}/store", STORE_COLUMNS)


def export_key_values(spark: SparkSession, tables_dir: str, prefix: str = V1_PREFIX, out_dir: str | None = None) -> DataFrame:
    """The log's KPIs as store rows, written as absolute totals to a store table."""
    i = Inputs(spark, tables_dir)
    rows = kv_store.export_key_values(kpis.all_kpis(i.facts(), i.provinces()), prefix)
    store = _store_table(spark, out_dir, "export_key_values")
    stamped = rows.select(
        "key", "field", "value", F.current_timestamp().alias("last_write"), F.lit(None).cast("timestamp").alias("expires_at")
    )
    store.write(stamped, 0)
    return store.committed().select("key", "field", "value")


def store_expiry(spark: SparkSession, tables_dir: str, as_of=DEFAULT_STORE_AS_OF, ttl=KPI_TTL) -> DataFrame:
    return kv_store.store_expiry(Inputs(spark, tables_dir).kv_snapshot(), as_of, ttl)


def store_readback(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_STORE_DAY, as_of=DEFAULT_STORE_AS_OF, ttl=KPI_TTL
) -> DataFrame:
    return kv_store.store_readback(Inputs(spark, tables_dir).kv_snapshot(), day, as_of, ttl)


def store_minute_lookup(
    spark: SparkSession,
    tables_dir: str,
    day: str = DEFAULT_STORE_DAY,
    hhmm: str = DEFAULT_HHMM,
    as_of=DEFAULT_STORE_AS_OF,
    ttl=KPI_TTL,
) -> DataFrame:
    return kv_store.store_minute_lookup(Inputs(spark, tables_dir).kv_snapshot(), day, hhmm, as_of, ttl)


def store_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kv_store.store_consistency_check(Inputs(spark, tables_dir).kv_snapshot())


def latest_time(log: DataFrame, snapshot: DataFrame) -> dt.datetime:
    """The latest bus timestamp, or the store's latest write if the log is empty."""
    for rows, time in ((log, "timestamp"), (snapshot, "last_write")):
        latest_us = rows.agg(F.unix_micros(F.max(time))).first()[0]
        if latest_us is not None:
            return from_epoch_micros(latest_us)
    return dt.datetime.now(dt.timezone.utc)


def kv_store_sync(spark: SparkSession, tables_dir: str, as_of=None, ttl=KPI_TTL, out_dir: str | None = None) -> DataFrame:
    """Merge the log's KPIs into the store snapshot and write the result back.

    ``as_of`` defaults to the latest bus timestamp of the log (one scalar)."""
    i = Inputs(spark, tables_dir)
    log = i.log()
    if as_of is None:
        as_of = latest_time(log, i.kv_snapshot())
    merged = kv_store.kv_store_sync(i.kv_snapshot(), fact_ops.fact_table(log), i.provinces(), as_of, ttl)
    # Written back as the store's next version, each key's expiry set from its last write.
    expires = F.when(
        ~F.col("key").startswith(V1_PREFIX), F.col("last_write") + F.make_interval(secs=F.lit(int(ttl.total_seconds())))
    )
    store = _store_table(spark, out_dir, "kv_store_sync")
    store.write(merged.withColumn("expires_at", expires), 0)
    return store.committed().select("key", "field", "value", "last_write")


# --- consumer positions --------------------------------------------------------


def log_stream(spark: SparkSession, tables_dir: str, topics=LOG_TOPICS) -> DataFrame:
    """The bus records of ``topics`` as a batch (the streaming form is in
    :mod:`rechargeflow.streaming`)."""
    return Inputs(spark, tables_dir).log(topics)


def resume_from_offsets(spark: SparkSession, tables_dir: str, group_id: str = LIVE_GROUP, topics=LOG_TOPICS) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return offsets.resume_from_offsets(i.log(), i.ledger(), group_id, topics)


def offset_ledger(spark: SparkSession, tables_dir: str, group_id: str = LIVE_GROUP, topics=LOG_TOPICS) -> DataFrame:
    i = Inputs(spark, tables_dir)
    consumed = offsets.resume_from_offsets(i.log(), i.ledger(), group_id, topics)
    return offsets.offset_ledger(i.ledger(), consumed, group_id)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return offsets.consumer_lag(i.log(), i.ledger())


# --- landing files ---------------------------------------------------------------


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.landing_file_audit(Inputs(spark, tables_dir).landing())


def outage_episodes(spark: SparkSession, tables_dir: str, min_minutes: int = 3) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return episodes.outage_episodes(i.facts(), i.provinces(), min_minutes)


def ledger_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return audit.ledger_audit(i.stream_commits(), i.ledger(), i.log())


def commit_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return delay.commit_delay(i.log(), i.stream_commits())


def minute_anomalies(spark: SparkSession, tables_dir: str, factor: float = 4.0) -> DataFrame:
    return reports.minute_anomalies(day_minute_series(spark, tables_dir), factor)


def settlement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return settlement.settlement_report(i.facts(), i.provinces())
