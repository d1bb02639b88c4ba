"""Writing KPI rows to a key-value store as absolute totals.

The store client is the caller's: ``client_factory`` is called once per
partition on the executors and must return an object with

* ``hset(key, field, value)`` for hash fields,
* ``set(key, value)`` for plain counters (rows whose field is NULL),
* ``expire(key, seconds)`` to set a key's time-to-live,
* ``close()``.

Values are written as absolute totals, so writing the same rows again leaves
the store unchanged; a retried task or a replayed batch is harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import KPI_TTL, V1_PREFIX


def write_absolute(
    rows: DataFrame,
    client_factory: Callable[[], object],
    ttl: dt.timedelta | None = KPI_TTL,
    prefix: str = V1_PREFIX,
) -> None:
    """Write ``key, field, value`` rows (optionally ``last_write``) through the client.

    Keys get an expiry of ``ttl`` counted from their ``last_write`` when that
    column is present, else from now; keys starting with ``prefix`` (the early
    per-day counters) never expire.
    """
    seconds = None if ttl is None else int(ttl.total_seconds())
    columns = ["key", "field", "value"]
    if "last_write" in rows.columns:
        columns.append(F.unix_seconds("last_write").alias("last_write_s"))
    data = rows.select(*columns)

    def write_partition(partition):
        client = client_factory()
        now = int(dt.datetime.now(dt.timezone.utc).timestamp())
        expiries = {}
        try:
            for row in partition:
                if row["field"] is None:
                    client.set(row["key"], row["value"])
                else:
                    client.hset(row["key"], row["field"], row["value"])
                if seconds is not None and not row["key"].startswith(prefix):
                    written = row["last_write_s"] if "last_write_s" in row else now
                    expiries[row["key"]] = max(expiries.get(row["key"], 0), seconds - (now - written))
            for key, remaining in expiries.items():
                client.expire(key, max(int(remaining), 1))
        finally:
            client.close()

    data.foreachPartition(write_partition)
