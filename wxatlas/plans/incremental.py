"""Loads of the cleaned feed into partitioned tables: by month of arrival, resumable, and by observed year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import observation_day, utc_day
from ..operators import prepare
from ..schemas import FEED, FEED_COLUMNS
from ..session import work_dir
from ..sources.files import write_parquet
from ..sources.tables import TableSet

ROWS_A_JOB = 50_000_000  # a job takes whole months of arrival until it has so many rows
LOADED = T.StructType([*FEED.fields, T.StructField("arrival_month", T.DateType())])
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _month_range(feed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rows that arrived from the month of ``first`` to that of ``last`` (UTC); the bounds are
    plain timestamps so the filter reaches the parquet scan."""
    lo = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    lo_us = int((lo - _EPOCH).total_seconds()) * 1_000_000
    hi_us = int((hi - _EPOCH).total_seconds()) * 1_000_000
    return feed.where((F.col("received_at") >= F.timestamp_micros(F.lit(lo_us)))
                      & (F.col("received_at") < F.timestamp_micros(F.lit(hi_us))))


def arrival_month() -> Column:
    """First day of the UTC month in which a row arrived."""
    return F.trunc(utc_day(F.col("received_at")), "month")


def months_to_load(feed: DataFrame, loaded: DataFrame, rows_a_job: int) -> list[list[dt.date]]:
    """The first days of the months of arrival of which the table lacks rows, oldest first, cut into jobs.

    One row for each month reaches the driver, however large the feed.
    """
    arrived = feed.groupBy(arrival_month().alias("month")).agg(F.count("*").alias("rows"))
    known = loaded.groupBy(F.col("arrival_month").alias("month")).agg(F.count("*").alias("loaded"))
    pending = arrived.join(known, "month", "left").where("rows != coalesce(loaded, 0)").orderBy("month").collect()
    jobs, size = [], rows_a_job
    for month in pending:
        if size >= rows_a_job:
            jobs.append([])
            size = 0
        jobs[-1].append(month["month"])
        size += month["rows"]
    return jobs


def resumable_clean_load(spark: SparkSession, feed: DataFrame, folder: str, rows_a_job: int = ROWS_A_JOB,
                         stop_after: int | None = None) -> DataFrame:
    """Load the cleaned feed into ``folder``, partitioned by UTC month of arrival; returns the table.

    The partitions themselves tell what is loaded: a month whose rows are not all there, because
    it is new, late files reached it or a run stopped in it, is written again as a whole.  Every
    row must have its time of arrival.
    ``stop_after`` ends the run after so many jobs, as a stopped run would.
    """
    cleaned = prepare.clean_observations(feed, keep_received_at=True).withColumn("arrival_month", arrival_month())
    replace = lambda rows: (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_month").parquet(folder))
    replace(cleaned.limit(0))  # creates the table if it isn't there
    table = lambda: spark.read.schema(LOADED).parquet(folder)
    for months in months_to_load(feed, table(), rows_a_job)[:stop_after]:
        rows = _month_range(cleaned, months[0], months[-1]).where(F.col("arrival_month").isin(months))
        # contiguous slices: a large month is spread over many tasks, and small ones share one
        replace(rows.repartitionByRange("arrival_month", "station", "observation_date"))
    return table().select(*FEED_COLUMNS)


def export_by_year(spark: SparkSession, feed: DataFrame, path: str) -> DataFrame:
    """Write the cleaned feed partitioned by observation year (NULL for a bad date),
    replacing any earlier data set, and return it as read back.

    Rows are range-partitioned on (year, station, date) first, so each task writes a
    contiguous slice — few files per task — and a large year is spread over many tasks.
    """
    cleaned = (prepare.clean_observations(feed, keep_received_at=True)
               .withColumn("year", F.year(observation_day(F.col("observation_date")))))
    ordered = cleaned.repartitionByRange("year", "station", "observation_date")
    write_parquet(ordered, path, partition_by=["year"])
    schema = cleaned.schema
    return spark.read.schema(schema).parquet(path).select(*FEED_COLUMNS, "year")


def resumable_clean_load_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Cleaned observations in a table by month of arrival, which a later run completes."""
    return resumable_clean_load(spark, TableSet(spark, tables_dir).observations, target or work_dir(spark, "clean-load"))


def export_observations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned observations written partitioned by observation year, read back."""
    return export_by_year(spark, TableSet(spark, tables_dir).observations, f"{work_dir(spark, 'export')}/by_year")


RESUMABLE_CLEAN_LOAD_SQL = """
SELECT station, station_name, elevation, latitude, longitude, observation_date, prcp, snwd, snow,
       CASE WHEN tmax = -9999 THEN NULL ELSE tmax END AS tmax,
       CASE WHEN tmin = -9999 THEN NULL ELSE tmin END AS tmin, wesd, received_at
FROM observations"""

EXPORT_OBSERVATIONS_BY_YEAR_SQL = """
SELECT station, station_name, elevation, latitude, longitude, observation_date, prcp, snwd, snow,
       CASE WHEN tmax = -9999 THEN NULL ELSE tmax END AS tmax,
       CASE WHEN tmin = -9999 THEN NULL ELSE tmin END AS tmin, wesd, received_at,
       CAST(year(CASE WHEN regexp_full_match(observation_date, '[0-9]{8}')
                      THEN try_strptime(observation_date, '%Y%m%d') END) AS INTEGER) AS year
FROM observations"""
