"""Yearly and monthly climate figures of countries and grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_day
from ..operators import indices, prepare, reports, versions
from ..sources.tables import TableSet
from .box import box_map_of
from .feed import LATEST_CTE
from .grid import grid_map_of
from .nearest import _NEAREST, nearest_town_of
from .sql_common import BOX_BODY, GRID_CTES, PLACED, midpoint, real_date


def country_temperature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly temperature change of each country against every station's own normal."""
    t = TableSet(spark, tables_dir)
    departures = indices.monthly_departures(versions.latest_temperatures(t.observations))
    return indices.temperature_index(departures, nearest_town_of(t.observations, t.gazetteer).select("station", "country_code"))


_SERIES = f"""series AS (SELECT station, {real_date('observation_date')} AS day, latitude, longitude, {midpoint()} AS mean
           FROM latest WHERE day IS NOT NULL AND tmax <> -9999 AND tmin <> -9999)"""

COUNTRY_TEMPERATURE_INDEX_SQL = _NEAREST + f""", {LATEST_CTE}, {_SERIES},
monthly AS (SELECT station, year(day) AS year, month(day) AS month, avg(mean) AS mean FROM series GROUP BY ALL),
normals AS (SELECT station, month, avg(mean) AS normal FROM monthly GROUP BY ALL HAVING count(*) > 1)
SELECT country_code, year, avg(mean - normal) AS departure, count(DISTINCT station) AS stations
FROM monthly JOIN normals USING (station, month) LEFT JOIN (SELECT station, country_code FROM near WHERE rn = 1) USING (station)
GROUP BY ALL"""


def monthly_temperature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of every one-degree cell and month."""
    return indices.monthly_cells(versions.latest_versions(TableSet(spark, tables_dir).observations))


MONTHLY_TEMPERATURE_GRID_SQL = f"""WITH {LATEST_CTE}, {_SERIES},
own AS (SELECT CAST(least(floor(latitude), 89) AS INTEGER) AS lat_cell,
               CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude) END AS INTEGER) AS lon_cell,
               strftime(day, '%Y-%m') AS year_month, station, avg(mean) AS mean
        FROM series WHERE {PLACED} GROUP BY ALL)
SELECT lat_cell, lon_cell, year_month, avg(mean) AS mean, count(*) AS stations FROM own GROUP BY ALL"""


def country_precipitation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precipitation, snowfall and snow depth of each country and year."""
    t = TableSet(spark, tables_dir)
    countries = box_map_of(t.observations, t.gazetteer).select("station", "country_code").distinct()
    return indices.precipitation_totals(versions.latest_versions(t.observations), countries)


COUNTRY_PRECIPITATION_TOTALS_SQL = f"""WITH {BOX_BODY}, {LATEST_CTE},
days AS (SELECT station, year({real_date('observation_date')}) AS year, CASE WHEN prcp <> -9999 THEN prcp END AS prcp,
                CASE WHEN snow <> -9999 THEN snow END AS snow, CASE WHEN snwd <> -9999 THEN snwd END AS snwd
         FROM latest WHERE {real_date('observation_date')} IS NOT NULL)
SELECT country_code, year, sum(prcp) AS prcp, sum(snow) AS snow, sum(snwd) AS snwd,
       count(prcp) AS prcp_days, count(snow) AS snow_days, count(snwd) AS snwd_days
FROM days LEFT JOIN (SELECT DISTINCT station, country_code FROM box_station_map) USING (station) GROUP BY ALL"""


def grid_by_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures of each country by day of the year, stations matched by 0.1-degree cell.

    Stations are reduced to one row for each day of the year before their country joins them.
    """
    t = TableSet(spark, tables_dir)
    rows = prepare.clean_observations(t.observations).withColumn("month_day", month_day(F.col("observation_date")))
    parts = reports.temperature_parts(rows, ["station", "month_day"])
    countries = grid_map_of(t.observations, t.gazetteer).select("station", "country_code")
    days = parts.join(countries, "station").groupBy("country_code", "month_day").agg(*reports.combined_measures())
    return days.where("tmax IS NOT NULL AND tmin IS NOT NULL AND mean IS NOT NULL")


GRID_BY_CALENDAR_DAY_SQL = GRID_CTES + f""", days AS (
SELECT country_code, strftime({real_date('observation_date')}, '%m-%d') AS month_day, max(tmax) FILTER (tmax <> -9999) AS tmax,
       min(tmin) FILTER (tmin <> -9999) AS tmin, avg(mean) FILTER (mean <> -9999) AS mean FROM grid_detail GROUP BY ALL)
SELECT * FROM days WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND mean IS NOT NULL"""
