"""The other streaming jobs: the early daily-success counter and landing-file ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rechargeflow.config import RECHARGE_SERVICE, V1_PREFIX
from rechargeflow.operators.facts import FACT_COLUMNS, fact_table, facts_of
from rechargeflow.operators.landing import classified_lines
from rechargeflow.sources.landing import number_lines
from rechargeflow.streaming.buckets import LiveBuckets
from rechargeflow.streaming.delta_store import DeltaLog

LANDING_FACT_COLUMNS = (
    "file_name string, line_no bigint, request_id string, day string, hour string, minute string, "
    "province_code string, succ bigint, money decimal(18,2), cost_ms bigint"
)
LANDING_REJECT_COLUMNS = "file_name string, line_no bigint, reason string, value string"


def _start(df: DataFrame, handler, checkpoint: str, trigger: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


class DailySuccessCounter:
    """Per request day, the running count of successful recharge notifications,
    kept under ``<prefix><day>`` and never expired. The counts are the state of the
    stream, so a restart continues from them and a read costs one row per day."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = V1_PREFIX, service: str = RECHARGE_SERVICE):
        self.prefix = prefix
        self.service = service
        self.days = LiveBuckets(spark, root, state=("struct<day: string>", "struct<succ: bigint>"))

    def start(self, log_stream: DataFrame, trigger: str | None = "2 seconds") -> StreamingQuery:
        return self.days.start(fact_table(log_stream, self.service).groupBy("day").agg(F.sum("succ").alias("succ")), trigger)

    def counts(self) -> DataFrame:
        return self.days.current().select(F.concat(F.lit(self.prefix), "day").alias("key"), "day", "succ")


class LandingIngest:
    """Streams dropped JSON-lines files into facts, each file once; bad lines go
    to the quarantine with their file, line number and reason."""

    def __init__(self, spark: SparkSession, root: str, service: str = RECHARGE_SERVICE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.service = service
        self.facts = DeltaLog(spark, f"{self.root}/facts", LANDING_FACT_COLUMNS)
        self.rejects = DeltaLog(spark, f"{self.root}/quarantine", LANDING_REJECT_COLUMNS)

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines.columns:
            # Raw text lines of whole files (see read_landing_lines): number them.
            lines = number_lines(lines)
        classified = classified_lines(lines, self.service).persist()
        if classified.isEmpty():
            classified.unpersist()
            return
        try:
            self.facts.write(facts_of(classified, "file_name", "line_no"), batch_id)
            self.rejects.write(
                classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "value"),
                batch_id,
            )
        finally:
            classified.unpersist()

    def start(self, lines_stream: DataFrame, trigger: str | None = "10 seconds") -> StreamingQuery:
        return _start(lines_stream, self.process_batch, f"{self.root}/checkpoint", trigger)

    def fact_rows(self) -> DataFrame:
        return self.facts.committed().select("file_name", "line_no", *FACT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.rejects.committed().select("file_name", "line_no", "reason", "value")
