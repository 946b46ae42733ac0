"""Jobs that keep their result: the table profile as a parquet table, the file profile as a
folder of delimited text.

Each job writes to ``output``, a folder that must not exist yet, and returns the rows as
read back from it.  Without ``output`` it takes a new folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from ..sources.text import read_delimited, write_delimited
from . import box, grid


def keep_table(rows: DataFrame, output: str | None) -> DataFrame:
    """Write ``rows`` as a parquet table and read it back."""
    output = output or work_dir(rows.sparkSession, "table")
    rows.write.mode("errorifexists").parquet(output)
    return rows.sparkSession.read.parquet(output)


def keep_folder(rows: DataFrame, output: str | None) -> DataFrame:
    """Write ``rows`` as delimited text and read it back with the same columns and types."""
    output = output or work_dir(rows.sparkSession, "folder")
    write_delimited(rows, output, mode="errorifexists")
    return read_delimited(rows.sparkSession, output, rows.schema)


def write_clean_observations(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of the observations with -9999 temperatures as NULL."""
    return keep_table(box.clean_observations(spark, tables_dir), output)


def write_unique_stations(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of the distinct station rows."""
    return keep_table(box.unique_stations(spark, tables_dir), output)


def write_box_candidates(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of the scored pairs of stations and places."""
    return keep_table(box.box_candidates(spark, tables_dir), output)


def write_box_station_map(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of the stations' countries by box matching."""
    return keep_table(box.box_station_map(spark, tables_dir), output)


def write_box_enriched(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of the cleaned observations with their country."""
    return keep_table(box.box_enriched(spark, tables_dir), output)


def write_box_totals(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of each country's temperatures over all time."""
    return keep_table(box.box_totals(spark, tables_dir), output)


def write_box_by_date(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Table of each country's temperatures by date."""
    return keep_table(box.box_by_date(spark, tables_dir), output)


def write_grid_station_map(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Text folder of the stations' countries by cell matching."""
    return keep_folder(grid.grid_station_map(spark, tables_dir), output)


def write_grid_detail(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Text folder of each observation's country and temperatures."""
    return keep_folder(grid.grid_detail(spark, tables_dir), output)


def write_grid_totals(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Text folder of each country's temperatures over all time."""
    return keep_folder(grid.grid_totals(spark, tables_dir), output)
