"""JSON-lines files dropped by the collectors.

Each row is one line of one file: ``file_name, line_no, value, modified_at``.
Archived landings come as such a table; live folders are read as text in
parallel splits and numbered afterwards, and a streaming read takes whole
files per micro-batch so that all lines of a file arrive together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LANDING_SCHEMA = "file_name string, line_no bigint, value string, modified_at timestamp"
LANDING_COLUMNS = ("file_name", "line_no", "value", "modified_at")


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LANDING_COLUMNS)


def stream_landing_table(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         max_files_per_trigger: int = 1, spread_partitions: int | None = None) -> DataFrame:
    """Streaming read of archived landing-line tables dropped into ``folder``;
    ``spread_partitions`` hash-distributes each micro-batch on the line number."""
    lines = (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
        .select(*LANDING_COLUMNS)
    )
    return lines.repartition(spread_partitions, "line_no") if spread_partitions else lines


def read_landing_lines(spark: SparkSession, folder: str, stream: bool = False,
                       file_glob: str = "*.jsonl", max_files_per_trigger: int = 100) -> DataFrame:
    """Raw ``.jsonl`` lines, split only at ``\n`` (a ``\r`` stays for cleaning),
    with the split each line was read from and its position in the scan.

    Large files are read in parallel splits; :func:`number_lines` turns the
    positions into line numbers. A streaming read takes whole files per
    micro-batch, so all lines of a file arrive together.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("lineSep", "\n").option("pathGlobFilter", file_glob)
    if stream:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        "value",
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
    # Streams get their row ids per micro-batch, in :func:`number_lines`.
    return lines if stream else with_row_ids(lines)


def with_row_ids(lines: DataFrame) -> DataFrame:
    """Position of each line in the scan; consecutive within a split."""
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def number_lines(raw: DataFrame) -> DataFrame:
    """1-based line numbers for lines from :func:`read_landing_lines`.

    A split's lines are read in order by one task, so their row ids are
    consecutive: a line's number is its offset from the split's first row id
    plus the lines of the file's earlier splits. Only the small per-split
    table (one row per split) is aggregated and windowed; the lines are not
    sorted or shuffled.
    """
    if "row_id" not in raw.columns:
        raw = with_row_ids(raw)
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    numbered = raw.join(splits, ["file_name", "split_start"])
    line_no = (F.col("base") + F.col("row_id") - F.col("first_id") + 1).cast("bigint")
    return numbered.select("file_name", line_no.alias("line_no"), "value", "modified_at")


def read_landing_files(spark: SparkSession, folder: str, file_glob: str = "*.jsonl") -> DataFrame:
    """Batch read of ``.jsonl`` files as landing lines with line numbers."""
    return number_lines(read_landing_lines(spark, folder, file_glob=file_glob))


def cleaned_line(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(value, r"\A\x{FEFF}", ""), r"\r\z", "")


def is_blank(line: Column) -> Column:
    """Empty or white space only."""
    return line.rlike(r"^\s*$")
