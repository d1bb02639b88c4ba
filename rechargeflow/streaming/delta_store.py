"""Append-only stores of per-batch results.

Layout of a :class:`DeltaLog` under ``root``::

    deltas/segment=<s>/batch_id=<n>/attempt=<id>/[<column>=<v>/]*.parquet   rows of one attempt
    commits/segment=<s>/*.parquet                                (batch_id, attempt, written_at)

A segment holds a fixed number of successive batches, so a reader that needs
only the newest batches lists only their folders, however old the log is.

Nothing is overwritten or deleted. A batch's rows become visible when its
commit row is appended; if a batch is written again (a replay after a
failure) the newest commit names the attempt that counts, so readers see the
old rows or the new ones, never both and never neither.

:class:`KpiDeltaStore` keeps family-tagged KPI deltas and adds compaction::

    compacted/generation=<g>/day=<day>/*.parquet   rolled-up totals
    compactions/*.parquet                           (generation, through_batch, written_at)

Compaction writes the current totals as a new generation and then appends a
marker; readers take the newest generation plus the committed deltas after it,
and open neither older generations nor the segments it covers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargeflow.config import KPI_TTL, epoch_micros, micros
from rechargeflow.operators.kpis import FAMILY_COLUMNS, sum_family_rows
from rechargeflow.operators.retention import last_runs

COMMIT_SCHEMA = "batch_id bigint, attempt string, written_at timestamp"
KPI_DELTA_COLUMNS = (
    "family string, hour string, minute string, province string, total bigint, succ bigint, "
    "money decimal(28,2), cost_ms bigint"
)
COMPACTED_SCHEMA = KPI_DELTA_COLUMNS + ", generation bigint, day string"
COMPACTION_SCHEMA = "generation bigint, through_batch bigint, written_at timestamp"


# Batches whose folders lie together in one segment.
SEGMENT_BATCHES = 1000


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the folders ``<name>=<n>`` directly under ``path``."""
    if not path_exists(spark, path):
        return []
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [status.getPath().getName() for status in found]
    return sorted(int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}="))


class DeltaLog:
    """Per-batch rows written once per attempt and made visible by a commit row.

    ``columns`` is the DDL of the stored data columns (without ``written_at``
    and the partition columns); ``partition_by`` names data columns that also
    become folders (they must be the last columns of ``columns``).
    """

    def __init__(self, spark: SparkSession, root: str, columns: str, partition_by: tuple[str, ...] = (),
                 commits: str | None = None, segment_batches: int = SEGMENT_BATCHES):
        self.spark = spark
        self.root = root.rstrip("/")
        self.segment_batches = segment_batches
        # Several logs written by one job can share a commit table, so that one
        # commit row makes all of a batch's outputs visible together.
        self.commits = commits or f"{self.root}/commits"
        self.columns = columns
        self.partition_by = tuple(partition_by)
        fields = spark.createDataFrame([], columns).schema.fields
        self.names = tuple(f.name for f in fields)

        def ddl(f):
            return f"`{f.name}` {f.dataType.simpleString()}"

        data = [ddl(f) for f in fields if f.name not in self.partition_by]
        parts = [ddl(f) for f in fields if f.name in self.partition_by]
        self.read_schema = ", ".join(data + ["written_at timestamp", "segment bigint", "batch_id bigint", "attempt string"] + parts)

    def _stamp(self):
        return uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store one batch's rows as a new attempt and commit it.

        Callers skip empty micro-batches before deriving rows from them, so
        no extra job is spent here testing the derived rows for emptiness.
        """
        attempt, now = self._stamp()
        self.write_data(rows, batch_id, attempt, now)
        commit_batch(self.spark, self.commits, batch_id, attempt, now, segment_batches=self.segment_batches)

    def write_data(self, rows: DataFrame, batch_id: int, attempt: str, now) -> None:
        """Write an attempt's rows without committing them (see :func:`commit_batch`)."""
        writer = rows.select(*self.names).withColumn("written_at", F.lit(now)).write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        segment = int(batch_id) // self.segment_batches
        writer.parquet(f"{self.root}/deltas/segment={segment}/batch_id={int(batch_id)}/attempt={attempt}")

    def write_many(self, rows: DataFrame) -> None:
        """Store many batches in one job (``rows`` has a ``batch_id`` column)."""
        attempt, now = self._stamp()
        tagged = rows.select("batch_id", *self.names).withColumn("attempt", F.lit(attempt)).withColumn(
            "written_at", F.lit(now)
        ).withColumn("segment", F.floor(F.col("batch_id") / self.segment_batches))
        # One task per batch id, so each batch folder gets one file rather
        # than one file per task that happened to hold some of its rows.
        tagged.repartition("batch_id").write.mode("append").partitionBy(
            "segment", "batch_id", "attempt", *self.partition_by
        ).parquet(f"{self.root}/deltas")
        written = (
            self.spark.read.schema(self.read_schema)
            .parquet(f"{self.root}/deltas")
            .where(F.col("attempt") == attempt)
            .select("segment", "batch_id", "attempt", "written_at")
            .distinct()
        )
        written.write.mode("append").partitionBy("segment").parquet(self.commits)

    def _read_segments(self, path: str, schema: str, after: int | None) -> DataFrame:
        segments = numbered_folders(self.spark, path, "segment")
        if after is not None:
            segments = [s for s in segments if s >= (after + 1) // self.segment_batches]
        if not segments:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/segment={s}" for s in segments])
        return rows if after is None else rows.where(F.col("batch_id") > after)

    def committed(self, after: int | None = None) -> DataFrame:
        """Rows of the newest committed attempt of every batch (with ``batch_id``,
        ``written_at``), or only of the batches after ``after``."""
        commits = self._read_segments(self.commits, COMMIT_SCHEMA + ", segment bigint", after)
        newest = commits.groupBy("batch_id").agg(
            F.max_by("attempt", F.struct("written_at", "attempt")).alias("attempt")
        )
        deltas = self._read_segments(f"{self.root}/deltas", self.read_schema, after).drop("segment")
        return deltas.join(newest, ["batch_id", "attempt"], "left_semi")


def commit_batch(spark: SparkSession, commits: str, batch_id: int, attempt: str, now, extra: dict | None = None,
                 segment_batches: int = SEGMENT_BATCHES) -> None:
    """Append one commit row (with optional extra columns, e.g. batch counts)."""
    extra = extra or {}
    schema = COMMIT_SCHEMA + "".join(f", {k} bigint" for k in extra)
    row = (int(batch_id), attempt, now, *[int(v) for v in extra.values()])
    folder = f"{commits}/segment={int(batch_id) // segment_batches}"
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(folder)


class KpiDeltaStore(DeltaLog):
    """Family-tagged KPI rows stored as deltas and read back as totals."""

    def __init__(self, spark: SparkSession, root: str, commits: str | None = None,
                 segment_batches: int = SEGMENT_BATCHES):
        # Deltas are small and short-lived (compaction rolls them up), so they
        # are not split by day; compacted generations are.
        super().__init__(spark, root, KPI_DELTA_COLUMNS + ", day string", commits=commits, segment_batches=segment_batches)

    def write_delta(self, rows: DataFrame, batch_id: int) -> None:
        self.write(rows, batch_id)

    def _latest_compaction(self):
        if not path_exists(self.spark, f"{self.root}/compactions"):
            return None
        marks = self.spark.read.schema(COMPACTION_SCHEMA).parquet(f"{self.root}/compactions")
        row = marks.orderBy(F.col("generation").desc()).select("generation", "through_batch").first()
        return (row["generation"], row["through_batch"]) if row else None

    def totals(self, through_batch: int | None = None, day: str | None = None) -> DataFrame:
        """The KPI totals a reader sees: newest compaction plus later committed
        deltas (only up to ``through_batch`` when given).

        For one ``day``, only that day's folder of the compacted totals is read."""
        generation, through = self._latest_compaction() or (None, None)
        deltas = self.committed(after=through)
        if through_batch is not None:
            deltas = deltas.where(F.col("batch_id") <= through_batch)
        parts = deltas.select(*FAMILY_COLUMNS)
        if generation is not None:
            compacted = (
                self.spark.read.schema(COMPACTED_SCHEMA)
                .option("basePath", f"{self.root}/compacted")
                .parquet(f"{self.root}/compacted/generation={generation}")
            )
            parts = compacted.select(*FAMILY_COLUMNS).unionByName(parts)
        if day is not None:
            parts = parts.where(F.col("day") == day)
        return sum_family_rows(parts)

    def retained(self, as_of, ttl: dt.timedelta = KPI_TTL) -> DataFrame:
        """Totals as a reader sees them at ``as_of`` under the 48-hour expiry:
        a day's writes are the write times of the deltas that hold it; a gap
        over ``ttl`` restarts the day, and a day last written more than
        ``ttl`` before ``as_of`` is gone. Works on committed deltas."""
        as_of_us, ttl_us = epoch_micros(as_of), micros(ttl)
        deltas = self.committed().where(F.col("written_at") <= F.timestamp_micros(F.lit(as_of_us)))
        deltas = deltas.withColumn("w_us", F.unix_micros("written_at"))
        writes = deltas.groupBy("day", "batch_id").agg(F.max("w_us").alias("w_us"))
        points = writes.select("day", F.col("w_us").alias("seg_start_us"), F.col("w_us").alias("seg_end_us"))
        runs = last_runs(points, ["day"], ttl_us).where(F.lit(as_of_us) - F.col("last_write_us") <= F.lit(ttl_us))
        kept = deltas.join(runs.select("day", "run_start_us"), "day").where(F.col("w_us") >= F.col("run_start_us"))
        return sum_family_rows(kept.select(*FAMILY_COLUMNS))

    def _unused_generation(self) -> int:
        """A number that no attempt has used, not even one that broke off before its marker."""
        return max(numbered_folders(self.spark, f"{self.root}/compacted", "generation"), default=0) + 1

    def compact(self) -> int:
        """Roll every committed delta into a new generation of totals.

        The totals are written first and the marker appended after them, so a
        reader switches from "old generation + deltas" to "new generation" in
        one step. Compacting again with no new deltas writes the same totals.
        Returns the new generation number.
        """
        latest = self._latest_compaction()
        generation = self._unused_generation()
        covered = latest[1] if latest else None
        through = self.committed(after=covered).agg(F.max("batch_id")).first()[0]
        if through is None:
            through = -1 if covered is None else covered
        totals = self.totals(through)
        (
            totals.withColumn("generation", F.lit(generation).cast("bigint"))
            .write.mode("append")
            .partitionBy("generation", "day")
            .parquet(f"{self.root}/compacted")
        )
        self.spark.createDataFrame(
            [(generation, int(through), dt.datetime.now(dt.timezone.utc))], COMPACTION_SCHEMA
        ).coalesce(1).write.mode("append").parquet(f"{self.root}/compactions")
        return generation
