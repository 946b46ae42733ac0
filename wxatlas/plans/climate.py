"""Climate reports per country and per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import climate, versions
from ..operators.joins import materialize
from ..sources.tables import TableSet
from .box import box_enriched_of, box_map_of
from .feed import LATEST_CTE
from .sql_common import BOX_CTES, midpoint, real_date


def _enriched(spark, tables_dir) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return box_enriched_of(t.observations, t.gazetteer)


def _latest(spark, tables_dir) -> DataFrame:
    return versions.latest_temperatures(TableSet(spark, tables_dir).observations)


def country_month_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country temperatures in each calendar month of each year."""
    return climate.month_climate(_enriched(spark, tables_dir))


COUNTRY_MONTH_CLIMATE_SQL = BOX_CTES + f"""
SELECT country_code, strftime({real_date('observation_date')}, '%Y-%m') AS year_month,
       max(tmax) AS tmax, min(tmin) AS tmin, avg({midpoint()}) AS mean, count(*) AS rows
FROM box_enriched WHERE {real_date('observation_date')} IS NOT NULL GROUP BY 1, 2"""


def country_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean temperature per country and its change from the previous year."""
    return climate.year_trend(_enriched(spark, tables_dir))


_YEARLY = BOX_CTES + f""",
yearly AS (
  SELECT country_code, CAST(year({real_date('observation_date')}) AS INTEGER) AS year, avg({midpoint()}) AS mean
  FROM box_enriched
  WHERE {real_date('observation_date')} IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
  GROUP BY 1, 2)
"""

COUNTRY_YEAR_TREND_SQL = _YEARLY + """
SELECT country_code, year, mean, mean - lag(mean) OVER (PARTITION BY country_code ORDER BY year) AS change
FROM yearly"""


def country_warming_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares yearly warming trend per country."""
    return climate.warming_slope(climate.year_trend(_enriched(spark, tables_dir)))


COUNTRY_WARMING_SLOPE_SQL = _YEARLY + """
SELECT country_code, regr_slope(mean, year) AS slope, count(*) AS years,
       min(year) AS first_year, max(year) AS last_year
FROM yearly GROUP BY country_code HAVING count(*) >= 2"""


def country_extreme_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when each country's extreme temperatures were observed."""
    return climate.extreme_records(_enriched(spark, tables_dir))


COUNTRY_EXTREME_RECORDS_SQL = BOX_CTES + """,
hi AS (SELECT country_code, tmax, station, observation_date, row_number() OVER (
         PARTITION BY country_code ORDER BY tmax DESC, station, observation_date) AS rn
       FROM box_enriched WHERE tmax IS NOT NULL),
lo AS (SELECT country_code, tmin, station, observation_date, row_number() OVER (
         PARTITION BY country_code ORDER BY tmin, station, observation_date) AS rn
       FROM box_enriched WHERE tmin IS NOT NULL),
c AS (SELECT DISTINCT country_code FROM box_enriched)
SELECT c.country_code, hi.tmax AS max_tmax, hi.station AS max_station, hi.observation_date AS max_date,
       lo.tmin AS min_tmin, lo.station AS min_station, lo.observation_date AS min_date
FROM c LEFT JOIN hi ON c.country_code IS NOT DISTINCT FROM hi.country_code AND hi.rn = 1
       LEFT JOIN lo ON c.country_code IS NOT DISTINCT FROM lo.country_code AND lo.rn = 1"""


def station_daily_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure of each station-day from the station's same-calendar-day average."""
    return climate.daily_anomaly(_latest(spark, tables_dir))


_SERIES = "WITH " + LATEST_CTE + f""",
series AS (
  SELECT station, {real_date('observation_date')} AS observation_date, {midpoint()} AS mean
  FROM latest WHERE {real_date('observation_date')} IS NOT NULL
    AND tmax IS NOT NULL AND tmax <> -9999 AND tmin IS NOT NULL AND tmin <> -9999)
"""

STATION_DAILY_ANOMALY_SQL = _SERIES + """
SELECT station, observation_date, mean,
       avg(mean) OVER (PARTITION BY station, strftime(observation_date, '%m-%d')) AS climatology,
       mean - avg(mean) OVER (PARTITION BY station, strftime(observation_date, '%m-%d')) AS anomaly
FROM series"""


def station_rolling_7day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-calendar-day trailing mean temperature per station and reported day."""
    return climate.rolling_mean(_latest(spark, tables_dir))


STATION_ROLLING_7DAY_MEAN_SQL = "WITH " + LATEST_CTE + f""",
days AS (
  SELECT station, {real_date('observation_date')} AS d,
         CASE WHEN tmax IS NOT NULL AND tmax <> -9999 AND tmin IS NOT NULL AND tmin <> -9999
              THEN {midpoint()} END AS m
  FROM latest WHERE {real_date('observation_date')} IS NOT NULL)
SELECT a.station, a.d AS observation_date, avg(b.m) AS rolling_mean, CAST(count(b.m) AS INTEGER) AS days_used
FROM days a JOIN days b ON a.station = b.station AND b.d BETWEEN a.d - INTERVAL 6 DAY AND a.d
GROUP BY a.station, a.d"""


def heat_wave_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive days with tmax of at least 35.0 degrees."""
    return climate.heat_wave_runs(_latest(spark, tables_dir))


HEAT_WAVE_RUNS_SQL = "WITH " + LATEST_CTE + f""",
hot AS (
  SELECT station, {real_date('observation_date')} AS d, tmax FROM latest
  WHERE {real_date('observation_date')} IS NOT NULL AND tmax IS NOT NULL AND tmax <> -9999 AND tmax >= 350),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY station ORDER BY d) AS INTEGER) AS grp FROM hot)
SELECT station, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS INTEGER) AS days, max(tmax) AS peak_tmax
FROM g GROUP BY station, grp HAVING count(*) >= 3"""


def frost_days_per_country_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days below freezing per country and year."""
    t = TableSet(spark, tables_dir)
    countries = materialize(box_map_of(t.observations, t.gazetteer).select("station", "country_code").distinct())
    return climate.frost_days(versions.latest_temperatures(t.observations), countries)


FROST_DAYS_PER_COUNTRY_YEAR_SQL = BOX_CTES + "," + LATEST_CTE + f""",
sc AS (SELECT DISTINCT station, country_code FROM box_station_map),
days AS (SELECT station, CAST(year({real_date('observation_date')}) AS INTEGER) AS year, tmin FROM latest
         WHERE {real_date('observation_date')} IS NOT NULL AND tmin IS NOT NULL AND tmin <> -9999)
SELECT sc.country_code, days.year, count(*) AS station_days, count(*) FILTER (WHERE tmin < 0) AS frost_days
FROM days LEFT JOIN sc ON days.station = sc.station GROUP BY 1, 2"""


def country_daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations with a usable temperature per country and date."""
    return climate.daily_coverage(_enriched(spark, tables_dir))


COUNTRY_DAILY_COVERAGE_SQL = BOX_CTES + """
SELECT country_code, observation_date, count(DISTINCT station) AS stations
FROM box_enriched WHERE tmax IS NOT NULL OR tmin IS NOT NULL GROUP BY 1, 2"""
