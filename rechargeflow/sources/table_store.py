"""A key-value store for KPI totals, and one kept as a table on shared storage."""

from __future__ import annotations

import datetime as dt
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rechargeflow.config import KPI_TTL, V1_PREFIX, epoch_micros
from rechargeflow.streaming.delta_store import DeltaLog

STORE_COLUMNS = "key string, field string, value string, expires_at timestamp"


class KeyValueStore(Protocol):
    """What the write-back job needs of a store; callers can pass their own."""

    def replace_keys(self, rows: DataFrame, version: int) -> None:
        """Let the keys of ``rows`` (key, field, value, expires_at) hold exactly these fields. Repeating a version changes nothing."""

    def read(self, as_of) -> DataFrame:
        """All rows of keys that have not expired before ``as_of``."""


def with_expiry(rows: DataFrame, ttl: dt.timedelta = KPI_TTL, prefix: str = V1_PREFIX) -> DataFrame:
    """Store rows whose keys expire ``ttl`` after their last write; keys with ``prefix`` never do."""
    expires = F.timestamp_micros(F.unix_micros("last_write") + F.lit(int(ttl.total_seconds() * 1_000_000)))
    return rows.select("key", "field", "value", F.when(~F.col("key").startswith(prefix), expires).alias("expires_at"))


class TableStore:
    """A store whose writes are versions of a table; each key's newest version counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = DeltaLog(spark, f"{root.rstrip('/')}/store", STORE_COLUMNS)

    def replace_keys(self, rows: DataFrame, version: int) -> None:
        self.log.write(rows, version)

    def versions(self) -> DataFrame:
        """All that was ever written: key, field, value, expires_at, version and the version that ``replaced`` it."""
        rows = self.log.committed().withColumnRenamed("batch_id", "version")
        order = Window.partitionBy("key").orderBy("version")
        written = rows.select("key", "version").distinct().withColumn("replaced", F.lead("version").over(order))
        return rows.join(written, ["key", "version"]).select("key", "field", "value", "expires_at", "version", "replaced")

    def read(self, as_of, before: int | None = None) -> DataFrame:
        """As it is now, or as it was ``before`` a version was written."""
        rows = self.log.committed()
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        newest = rows.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
        alive = F.col("expires_at").isNull() | (F.unix_micros("expires_at") >= F.lit(epoch_micros(as_of)))
        return rows.join(newest, ["key", "batch_id"], "left_semi").where(alive).select("key", "field", "value", "expires_at")
