"""Defaults shared by the jobs, and helpers for session-level settings."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import DecimalType

# The service whose notifications are counted, matched ignoring letter case.
RECHARGE_SERVICE = "reChargeNotifyReq"
# Result code of a successful order, compared as exact text.
SUCCESS_CODE = "0000"
# Topics the notification producers write to.
LOG_TOPICS = ("topup.notify", "topup.notify.retry")
# Offset of the wall-clock times inside the log lines (request and notify times).
LOCAL_UTC_OFFSET = dt.timedelta(hours=8)
# KPI keys expire this long after their last write.
KPI_TTL = dt.timedelta(hours=48)
# Lower bounds of the map's colour bands, inclusive.
BAND_BOUNDS = (0, 1, 1000, 5000, 10000)
# Default consumer group of the live KPI job.
LIVE_GROUP = "kpi-live"
# Prefix of the early version's per-day success counter keys.
V1_PREFIX = "succ-"

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
MONEY_WIDE = DecimalType(38, 2)


def local_zone(offset: dt.timedelta = LOCAL_UTC_OFFSET) -> dt.timezone:
    return dt.timezone(offset)


def to_instant(value, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> dt.datetime:
    """Turn a parameter into an aware datetime.

    Accepts an aware or naive ``datetime`` (naive means local wall time at
    ``offset``) or an ISO-8601 string such as ``'2025-06-10T00:00:00+08:00'``.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        raise TypeError(f"expected a datetime or ISO string, got {value!r}")
    if value.tzinfo is None:
        value = value.replace(tzinfo=local_zone(offset))
    return value


def epoch_micros(value, offset: dt.timedelta = LOCAL_UTC_OFFSET) -> int:
    instant = to_instant(value, offset)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_epoch_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, because executors on other hosts could not see it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/rechargeflow/{job}/{uuid.uuid4().hex}"
