"""Loading the named input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rechargeflow.operators.facts import fact_table
from rechargeflow.sources.bus import read_bus_table
from rechargeflow.sources.dimension import read_provinces
from rechargeflow.sources.landing import read_landing_table
from rechargeflow.sources.tables import spread, table_path


class Inputs:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def log(self, topics=None) -> DataFrame:
        """The bus log; every topic unless ``topics`` is given."""
        return spread(read_bus_table(self.spark, self.path("topup_log"), topics), "offset")

    def facts(self) -> DataFrame:
        return fact_table(self.log())

    def provinces(self) -> DataFrame:
        return read_provinces(self.spark, self.path("province_codes"))

    def landing(self) -> DataFrame:
        return spread(read_landing_table(self.spark, self.path("landing_lines")), "line_no")

    def ledger(self) -> DataFrame:
        return self.spark.read.parquet(self.path("consumer_offsets"))

    def stream_commits(self) -> DataFrame:
        return self.spark.read.parquet(self.path("stream_commits"))

    def kv_snapshot(self) -> DataFrame:
        return self.spark.read.parquet(self.path("kpi_store"))
