"""Reports on drought, on people in the heat, and on how far later arrivals revise a fresh report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import impacts, versions
from ..sources.tables import TableSet
from .feed import LATEST_CTE, LATEST_ORDER_SQL
from .nearest import _NEAREST, nearest_town_of
from .sql_common import PLACED, midpoint, real_date


def country_drought_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month precipitation of each country against its stations' own normals and other years."""
    t = TableSet(spark, tables_dir)
    countries = nearest_town_of(t.observations, t.gazetteer).select("station", "country_code")
    return impacts.drought_index(versions.latest_versions(t.observations), countries)


COUNTRY_DROUGHT_INDEX_SQL = _NEAREST + f""", {LATEST_CTE},
monthly AS (SELECT station, date_trunc('month', {real_date('observation_date')})::DATE AS month, avg(prcp) AS prcp
            FROM latest WHERE {real_date('observation_date')} IS NOT NULL AND prcp <> -9999 GROUP BY ALL),
normals AS (SELECT station, month(month) AS m, avg(prcp) AS normal FROM monthly GROUP BY ALL HAVING count(*) > 1),
country AS (SELECT country_code, month, sum(prcp) AS prcp, sum(normal) AS normal
            FROM monthly JOIN normals ON monthly.station = normals.station AND month(month) = m
            LEFT JOIN (SELECT station, country_code FROM near WHERE rn = 1) n ON monthly.station = n.station GROUP BY ALL),
wet AS (SELECT a.country_code, a.month, (a.prcp + b.prcp + c.prcp) / (a.normal + b.normal + c.normal) AS wetness
        FROM country a
        JOIN country b ON a.country_code IS NOT DISTINCT FROM b.country_code AND b.month = a.month - INTERVAL 1 MONTH
        JOIN country c ON a.country_code IS NOT DISTINCT FROM c.country_code AND c.month = a.month - INTERVAL 2 MONTH
        WHERE a.normal + b.normal + c.normal > 0)
SELECT a.country_code, strftime(a.month, '%Y-%m') AS year_month, any_value(a.wetness) AS wetness, count(*) - 1 AS years,
       count(*) FILTER (b.wetness < a.wetness - 0.000001) AS drier_years
FROM wet a JOIN wet b ON a.country_code IS NOT DISTINCT FROM b.country_code AND month(a.month) = month(b.month)
GROUP BY a.country_code, a.month"""


def population_heat_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-days of extreme heat per country and year, by each town's nearest reporting station."""
    t = TableSet(spark, tables_dir)
    return impacts.heat_exposure(versions.latest_versions(t.observations), t.gazetteer)


POPULATION_HEAT_EXPOSURE_SQL = f"""WITH {LATEST_CTE},
days AS (SELECT station, {real_date('observation_date')} AS day, latitude, longitude, tmax FROM latest WHERE day IS NOT NULL AND tmax <> -9999 AND {PLACED}),
people AS (SELECT DISTINCT geonameid, country_code, population, latitude AS plat, longitude AS plon FROM gazetteer
           WHERE feature_class = 'P' AND country_code <> '' AND population > 0 AND {PLACED}),
links AS (SELECT s.*, p.*, 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(plat - latitude) / 2), 2)
                 + cos(radians(latitude)) * cos(radians(plat)) * pow(sin(radians(plon - longitude) / 2), 2)))) AS km
          FROM (SELECT DISTINCT station, latitude, longitude FROM days) s JOIN people p ON abs(latitude - plat) <= 0.23),
daily AS (SELECT geonameid, country_code, population, day, arg_min(tmax, (km, station)) AS tmax
          FROM days JOIN links USING (station, latitude, longitude) WHERE km <= 25 GROUP BY ALL)
SELECT country_code, year(day) AS year, count(DISTINCT geonameid) AS towns, sum(population)::DOUBLE AS person_days,
       coalesce(sum(population) FILTER (tmax >= 350), 0)::DOUBLE AS hot_person_days,
       coalesce(sum(population) FILTER (tmax >= 350), 0) / sum(population) AS hot_share
FROM daily GROUP BY ALL"""


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's daily temperatures as first published beside the current ones."""
    t = TableSet(spark, tables_dir)
    return versions.revisions(t.observations, nearest_town_of(t.observations, t.gazetteer).select("station", "country_code"))


def _report_sql(rows: str) -> str:
    return f"""(SELECT station, day, {midpoint()} AS mean FROM (
  SELECT *, row_number() OVER (PARTITION BY station, day ORDER BY {LATEST_ORDER_SQL}) AS rn FROM dated WHERE {rows})
  WHERE rn = 1 AND tmax <> -9999 AND tmin <> -9999)"""


REPORT_REVISIONS_SQL = _NEAREST + f""",
dated AS (SELECT *, {real_date('observation_date')} AS day FROM observations WHERE day IS NOT NULL),
first_report AS {_report_sql("received_at < day + INTERVAL 7 DAY")},
current_report AS {_report_sql("true")}
SELECT country_code, day AS observation_date, count(f.mean) AS first_stations, avg(f.mean) AS first_mean,
       count(c.mean) AS stations, avg(c.mean) AS mean, avg(c.mean) - avg(f.mean) AS revision
FROM first_report f FULL JOIN current_report c USING (station, day)
LEFT JOIN (SELECT station, country_code FROM near WHERE rn = 1) USING (station) GROUP BY ALL"""
