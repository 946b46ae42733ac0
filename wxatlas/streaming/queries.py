"""Streaming jobs over a folder of tables: the observations table is the arriving file.

Each runner streams ``observations.parquet``, a file or a folder of part files, through its
job and returns the result table.  Output and checkpoint go to ``target``, where a later run
resumes, or else to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.feed import LATEST_CTE
from ..plans.sql_common import BOX_CTES, midpoint, real_date
from ..session import work_dir
from ..sources.tables import TableSet
from . import feed

# braces make it a pattern, which a file stream resolves to a single file as well as to a folder
OBSERVATIONS = "{observations.parquet}"


def _folders(spark: SparkSession, name: str, target: str | None) -> tuple[str, str]:
    root = target or work_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_stream(spark, f"{tables_dir}/{OBSERVATIONS}")


def _fixed_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return feed.fixed_box_map(t.observations, t.gazetteer)


def stream_clean_observations(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Arriving observations cleaned into an append-only table."""
    return feed.clean_stream(spark, _stream(spark, tables_dir), *_folders(spark, "stream-clean", target))


def stream_country_totals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Running per-country totals, stations mapped by a fixed box station map."""
    return feed.country_totals_stream(spark, _stream(spark, tables_dir), _fixed_map(spark, tables_dir),
                                      *_folders(spark, "stream-totals", target))


def stream_by_date_late_cutoff(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Per-country daily temperatures ignoring rows more than 30 days late."""
    return feed.by_date_late_cutoff_stream(spark, _stream(spark, tables_dir), _fixed_map(spark, tables_dir),
                                           *_folders(spark, "stream-by-date", target))


def stream_dedup_deliveries(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each distinct delivered row once."""
    return feed.dedup_stream(spark, _stream(spark, tables_dir), *_folders(spark, "stream-dedup", target))


def stream_latest_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current version of every station-day."""
    return feed.latest_versions_stream(spark, _stream(spark, tables_dir), *_folders(spark, "stream-latest", target))


def stream_arrival_lateness(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rows, undated rows and late rows per arrival day."""
    return feed.arrival_lateness_stream(spark, _stream(spark, tables_dir), *_folders(spark, "stream-lateness", target))


def stream_new_stations(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each station id once, as it first arrived."""
    return feed.new_stations_stream(spark, _stream(spark, tables_dir), *_folders(spark, "stream-new", target))


STREAM_CLEAN_OBSERVATIONS_SQL = """
SELECT station, station_name, elevation, latitude, longitude, observation_date, prcp, snwd, snow,
       CASE WHEN tmax = -9999 THEN NULL ELSE tmax END AS tmax,
       CASE WHEN tmin = -9999 THEN NULL ELSE tmin END AS tmin, wesd, received_at
FROM observations"""

STREAM_COUNTRY_TOTALS_SQL = BOX_CTES + f"""
SELECT country_code, CAST(max(tmax) AS DOUBLE) AS tmax, CAST(min(tmin) AS DOUBLE) AS tmin, avg({midpoint()}) AS mean
FROM box_enriched GROUP BY country_code"""

_D = real_date("observation_date")
STREAM_BY_DATE_LATE_CUTOFF_SQL = BOX_CTES + f""",
e AS (SELECT o.*, m.country_code,
             coalesce({_D} IS NOT NULL AND epoch_us(o.received_at) / 1e6 - epoch({_D}) <= 30 * 86400, false) AS on_time
      FROM clean o LEFT JOIN box_station_map m ON o.station = m.station)
SELECT country_code, observation_date,
       max(CASE WHEN on_time THEN tmax END) AS tmax, min(CASE WHEN on_time THEN tmin END) AS tmin,
       avg(CASE WHEN on_time THEN {midpoint()} END) AS mean, count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM e GROUP BY country_code, observation_date"""

STREAM_DEDUP_DELIVERIES_SQL = "SELECT DISTINCT * FROM observations"

STREAM_LATEST_VERSIONS_SQL = "WITH " + LATEST_CTE + " SELECT * FROM latest"

STREAM_ARRIVAL_LATENESS_SQL = f"""
WITH r AS (SELECT CAST(to_timestamp(floor(epoch_us(received_at) / 86400e6) * 86400) AS DATE) AS arrival_date,
                  {_D} AS d, epoch_us(received_at) / 1e6 - epoch({_D}) AS delay_s
           FROM observations)
SELECT arrival_date, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE d IS NOT NULL AND delay_s > 3 * 86400) AS late_rows,
       CAST(max(CASE WHEN d IS NOT NULL THEN floor(delay_s / 86400) END) AS INTEGER) AS max_delay_days
FROM r GROUP BY arrival_date"""

STREAM_NEW_STATIONS_SQL = """
SELECT station, received_at AS first_received_at, station_name AS first_name, latitude AS first_latitude,
       longitude AS first_longitude
FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY received_at, observation_date,
                                   station_name NULLS LAST) AS rn FROM observations)
WHERE rn = 1"""
