"""The nightly job: take in what arrived, keep every station-day's current version, republish.

All tables lie under one named folder, and a later run continues there:

- ``arrivals``: every delivered row, by run, reason of rejection (null: usable) and observed year;
- ``positions`` and ``station_countries``: where stations stood, and their countries, by run;
- ``station_days``: the current version of each station-day, by year;
- ``by_date`` and ``totals``: temperatures by country and date, and by country.

Arrivals are only ever added.  Everything else follows from them, and of the tables by year only
those years are written again in which something changed.  A run that was stopped is repeated
from its own arrivals, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import observation_day
from ..functions.temperature import is_valid, midpoint
from ..operators import nearest, quality, versions
from ..operators.joins import join_dimension
from ..schemas import FEED, FEED_COLUMNS
from ..session import work_dir
from ..sources.tables import TableSet
from ..streaming.feed import feed_stream
from ..streaming.queries import OBSERVATIONS
from .feed import LATEST_CTE
from .nearest import _NEAREST
from .sql_common import PLACED, real_date

STATION_DAYS = T.StructType([*FEED.fields, T.StructField("year", T.IntegerType())])
ARRIVALS = T.StructType([*STATION_DAYS.fields, T.StructField("run", T.LongType()), T.StructField("reason", T.StringType())])
BY_DATE = "country_code string, observation_date date, station_days long, tmax int, tmin int, mean double, midpoints double, midpoint_days long, year int"
REPORT_COLUMNS = ["country_code", "observation_date", "station_days", "tmax", "tmin", "mean"]


def replace_years(rows: DataFrame, folder: str) -> None:
    """Write ``rows``, which have a ``year``, in place of what the folder holds of their years."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year").parquet(folder)


def years_of(rows: DataFrame) -> list[int]:
    """The distinct years of ``rows``: at most one value for each year of the record."""
    return [r["year"] for r in rows.select("year").distinct().collect()]


def keep_arrivals(batch: DataFrame, run: int, folder: str) -> DataFrame:
    """Store a run's rows, replacing those of an unfinished attempt, and read them back."""
    rows = batch.select(*FEED_COLUMNS, quality.quarantine_reason().alias("reason"), F.year(observation_day(F.col("observation_date"))).alias("year"))
    rows.write.mode("overwrite").partitionBy("reason", "year").parquet(f"{folder}/arrivals/run={run}")
    return arrivals(batch.sparkSession, folder).where(F.col("run") == run)


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ARRIVALS).parquet(f"{folder}/arrivals")


def update_station_days(spark: SparkSession, folder: str, usable: Callable[[DataFrame], DataFrame], years: list[int]) -> DataFrame:
    """Choose the current versions of the given years anew from all their arrivals; returns the whole table."""
    own = usable(arrivals(spark, folder)).where(F.coalesce("year", F.lit(0)).isin(years))
    current = versions.latest_versions(own)
    replace_years(current.withColumn("year", F.coalesce(F.year(observation_day(F.col("observation_date"))), F.lit(0))), f"{folder}/station_days")
    return spark.read.schema(STATION_DAYS).parquet(f"{folder}/station_days")


def _update_countries(new: DataFrame, gazetteer: DataFrame, run: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The stations' countries by nearest town after a run, and the stations whose country changed with it."""
    spark, path = new.sparkSession, f"{folder}/station_countries"
    nearest.station_positions(new).write.mode("overwrite").parquet(f"{folder}/positions/run={run}")
    positions = spark.read.schema("station string, latitude double, longitude double").parquet(f"{folder}/positions").distinct()
    towns = nearest.nearest_town(positions, nearest.towns(gazetteer)).select("station", "country_code")
    towns.write.mode("overwrite").parquet(f"{path}/run={run}")
    every = spark.read.schema("station string, country_code string, run long").parquet(path)
    before = every.where(F.col("run") == run - 1).select("station", F.col("country_code").alias("_before"))
    now = every.where(F.col("run") == run).drop("run")
    changed = now.join(before, "station", "full").where(~F.col("country_code").eqNullSafe(F.col("_before"))).select("station")
    return now, changed


def country_days(station_days: DataFrame, countries: DataFrame) -> DataFrame:
    """Temperatures of every country and date, with the sum and number of midpoints behind each mean."""
    tmax, tmin = (F.when(is_valid(F.col(c)), F.col(c)) for c in ("tmax", "tmin"))
    rows = station_days.select("station", "year", observation_day(F.col("observation_date")).alias("observation_date"), tmax.alias("tmax"), tmin.alias("tmin"))
    middle = midpoint(F.col("tmax"), F.col("tmin"))
    return (join_dimension(rows, countries, "station", how="left", materialized=True).groupBy("country_code", "observation_date", "year")
            .agg(F.count("*").alias("station_days"), F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"), F.avg(middle).alias("mean"),
                 F.sum(middle).alias("midpoints"), F.count(middle).alias("midpoint_days")))


def run_nightly(spark: SparkSession, feed: DataFrame, gazetteer: DataFrame, folder: str) -> DataFrame:
    """Take in the files of the stream ``feed`` that no earlier run took in; returns the report by country and date.

    Stations get the country of the nearest town to any of their positions so far.  Changed
    places take effect with the next arrivals.  Without any arrivals the report is empty.
    """
    def take_in(batch: DataFrame, run: int) -> None:
        new = keep_arrivals(batch, run, folder)
        usable = lambda rows: rows.where(F.col("reason").isNull())
        years = years_of(usable(new))
        days = update_station_days(spark, folder, usable, years)
        countries, moved = _update_countries(new, gazetteer, run, folder)
        if run and not moved.isEmpty():
            years = sorted({*years, *years_of(days.join(moved, "station", "left_semi"))})
        replace_years(country_days(days.where(F.col("year").isin(years)), countries), f"{folder}/by_date")
        totals = spark.read.schema(BY_DATE).parquet(f"{folder}/by_date").groupBy("country_code").agg(
            F.sum("station_days").alias("station_days"), F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"),
            F.try_divide(F.sum("midpoints"), F.sum("midpoint_days")).alias("mean"))
        totals.write.mode("overwrite").parquet(f"{folder}/totals")

    continue_stream(feed, take_in, folder)
    return spark.read.schema(BY_DATE).parquet(f"{folder}/by_date").select(*REPORT_COLUMNS)


def continue_stream(feed: DataFrame, take_in: Callable[[DataFrame, int], None], folder: str) -> None:
    """Pass the files that arrived since the last run to ``take_in``; an unfinished run is repeated under its own number."""
    feed.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()


def nightly_country_report(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Every country's temperatures by date, brought up to date with the observations that arrived."""
    feed = feed_stream(spark, f"{tables_dir}/{OBSERVATIONS}")
    return run_nightly(spark, feed, TableSet(spark, tables_dir).gazetteer, target or work_dir(spark, "nightly"))


def merge_observations_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The current version of every station-day, merged into a table by observed year as rows arrive."""
    return upsert_latest(spark, feed_stream(spark, f"{tables_dir}/{OBSERVATIONS}"), target or work_dir(spark, "upsert"))


def upsert_latest(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Merge newly arrived rows into the table of station-days; unreadable dates are keys like any other."""
    def take_in(batch: DataFrame, run: int) -> None:
        years = years_of(keep_arrivals(batch, run, folder).select(F.coalesce("year", F.lit(0)).alias("year")))
        update_station_days(spark, folder, lambda rows: rows, years)

    continue_stream(feed, take_in, folder)
    return spark.read.schema(STATION_DAYS).parquet(f"{folder}/station_days").select(*FEED_COLUMNS)


NIGHTLY_COUNTRY_REPORT_SQL = _NEAREST + f""",
usable AS (SELECT * FROM observations WHERE {real_date('observation_date')} IS NOT NULL AND {PLACED}),
{LATEST_CTE.replace('FROM observations', 'FROM usable')},
valid AS (SELECT station, {real_date('observation_date')} AS observation_date, CASE WHEN tmax <> -9999 THEN tmax END AS tmax,
                 CASE WHEN tmin <> -9999 THEN tmin END AS tmin FROM latest)
SELECT country_code, observation_date, count(*) AS station_days, max(tmax) AS tmax, min(tmin) AS tmin, avg((tmax + tmin) / 2) AS mean
FROM valid LEFT JOIN (SELECT station, country_code FROM near WHERE rn = 1) USING (station) GROUP BY ALL"""
