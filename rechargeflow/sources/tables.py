"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


#: Session setting: how many partitions the raw log is dealt into before it is parsed.
PARSE_PARTITIONS = "spark.rechargeflow.parsePartitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a scan out over as many partitions as the session sets in
    ``spark.rechargeflow.parsePartitions``, by ``keys`` (record positions, so a
    retried task gets the same rows).

    Parsing the log is CPU-bound, and a file with one large row group is read by
    one task. Set it for such files only: it shuffles the raw text. Without the
    setting the scan stays as it is.
    """
    partitions = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(partitions), *keys) if partitions else df
