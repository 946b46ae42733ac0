"""Named parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class TableSet:
    """The inputs of the jobs, read lazily from one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @property
    def gazetteer(self) -> DataFrame:
        return self.table("gazetteer")

    @property
    def country_info(self) -> DataFrame:
        return self.table("country_info")

    @property
    def landing_lines(self) -> DataFrame:
        return self.table("landing_lines")
