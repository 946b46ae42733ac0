"""Data-quality jobs: rule counts, quarantine, duplicates and versions of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prepare, quality
from ..session import work_dir
from ..sources.files import read_parquet, write_parquet
from ..sources.tables import TableSet
from .sql_common import real_date

_BAD_POSITION = ("(latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) "
                 "OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180)")


def observation_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each data-quality rule of the observations."""
    return quality.observation_validation_report(TableSet(spark, tables_dir).observations)


OBSERVATION_VALIDATION_REPORT_SQL = f"""
WITH o AS (SELECT * FROM observations)
SELECT 'bad_date' AS rule, count(*) FILTER (WHERE {real_date('observation_date')} IS NULL) AS failing_rows FROM o
UNION ALL SELECT 'missing_tmax', count(*) FILTER (WHERE tmax IS NULL OR tmax = -9999) FROM o
UNION ALL SELECT 'missing_tmin', count(*) FILTER (WHERE tmin IS NULL OR tmin = -9999) FROM o
UNION ALL SELECT 'tmax_below_tmin', count(*) FILTER (WHERE tmax <> -9999 AND tmin <> -9999 AND tmax < tmin) FROM o
UNION ALL SELECT 'bad_position', count(*) FILTER (WHERE {_BAD_POSITION}) FROM o
UNION ALL SELECT 'missing_elevation', count(*) FILTER (WHERE elevation IS NULL OR isnan(elevation) OR elevation = -9999) FROM o
UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE regexp_matches(station_name, '^\\s|\\s$')) FROM o
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM o) - (SELECT count(*) FROM (SELECT DISTINCT * FROM o))"""


def quarantine_bad_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split observations into a usable cleaned table and a quarantine with a reason;
    both are written, and the quarantine is returned as read back."""
    obs = TableSet(spark, tables_dir).observations.withColumn("reason", quality.quarantine_reason())
    folder = work_dir(spark, "quarantine")
    write_parquet(obs.where(F.col("reason").isNotNull()), f"{folder}/quarantine")
    usable = prepare.clean_observations(obs.where(F.col("reason").isNull()), keep_received_at=True)
    write_parquet(usable, f"{folder}/usable")
    return read_parquet(spark, f"{folder}/quarantine")


QUARANTINE_BAD_OBSERVATIONS_SQL = f"""
SELECT *, CASE WHEN {real_date('observation_date')} IS NULL THEN 'bad_date' ELSE 'bad_position' END AS reason
FROM observations WHERE {real_date('observation_date')} IS NULL OR {_BAD_POSITION}"""


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days delivered more than once and whether their copies disagree."""
    return quality.duplicate_station_days(TableSet(spark, tables_dir).observations)


DUPLICATE_OBSERVATIONS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM observations GROUP BY ALL)
SELECT station, observation_date, sum(n) AS rows, count(*) AS distinct_rows,
       count(DISTINCT CAST(row(prcp, snwd, snow, tmax, tmin, wesd) AS VARCHAR)) > 1 AS conflicting
FROM d GROUP BY station, observation_date HAVING sum(n) > 1"""


def station_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids reporting under more than one name, position or elevation."""
    return quality.station_versions(TableSet(spark, tables_dir).observations)


STATION_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT station, station_name, elevation, latitude, longitude FROM observations)
SELECT station, count(*) AS versions, count(DISTINCT station_name) AS names,
       count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
                            AND NOT isnan(longitude) THEN row(latitude, longitude) END) AS positions
FROM v GROUP BY station HAVING count(*) > 1"""


def station_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station rows, real date range and share of usable tmax."""
    return quality.station_inventory(TableSet(spark, tables_dir).observations)


STATION_INVENTORY_SQL = f"""
SELECT station, count(*) AS rows, min({real_date('observation_date')}) AS first_date,
       max({real_date('observation_date')}) AS last_date,
       count(*) FILTER (WHERE tmax IS NOT NULL AND tmax <> -9999) / count(*) AS tmax_share
FROM observations GROUP BY station"""


def top_reporting_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty station ids with most observation rows."""
    return quality.top_reporting_stations(TableSet(spark, tables_dir).observations)


TOP_REPORTING_STATIONS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, station) AS rank, station, count(*) AS rows
FROM observations GROUP BY station ORDER BY rank LIMIT 20"""


def gazetteer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer rows failing each rule relevant to matching."""
    t = TableSet(spark, tables_dir)
    return quality.gazetteer_validation(t.gazetteer, t.country_info)


GAZETTEER_VALIDATION_SQL = f"""
WITH g AS (SELECT * FROM gazetteer)
SELECT 'null_country' AS rule, count(*) FILTER (WHERE country_code IS NULL) AS failing_rows FROM g
UNION ALL SELECT 'blank_country', count(*) FILTER (WHERE country_code = '') FROM g
UNION ALL SELECT 'unknown_country', count(*) FILTER (WHERE country_code <> ''
          AND country_code NOT IN (SELECT country_code FROM country_info)) FROM g
UNION ALL SELECT 'missing_dem', count(*) FILTER (WHERE dem IS NULL OR dem = -9999) FROM g
UNION ALL SELECT 'bad_position', count(*) FILTER (WHERE {_BAD_POSITION}) FROM g
UNION ALL SELECT 'padded_name', count(*) FILTER (WHERE regexp_matches(name, '^\\s|\\s$')) FROM g
UNION ALL SELECT 'duplicate_id', count(*) - count(DISTINCT geonameid) FROM g
UNION ALL SELECT 'bad_modification_date', count(*) FILTER (WHERE modification_date IS NULL
          OR NOT regexp_full_match(modification_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
          OR try_strptime(modification_date, '%Y-%m-%d') IS NULL) FROM g"""
