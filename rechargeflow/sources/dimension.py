"""The province dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_provinces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("province_code", "province_name")


def province_lookup(provinces: DataFrame) -> DataFrame:
    """One row per code (codes are unique; this guards a join against repeats)."""
    return provinces.groupBy("province_code").agg(F.min("province_name").alias("province_name"))
