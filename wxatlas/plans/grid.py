"""Jobs of the file profile: 0.1-degree cell matching, one country per station id,
per-observation detail and per-country totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import grid, prepare, reports
from ..operators.joins import materialize
from ..sources.tables import TableSet
from .sql_common import GRID_CTES


def grid_map_of(observations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Grid station map of the given inputs, computed once and checkpointed."""
    stations = prepare.grid_stations(observations)
    places = prepare.usable_places(gazetteer)
    return materialize(grid.grid_station_countries(grid.grid_candidates(stations, places)))


def grid_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rows paired with places of the same 0.1-degree cell, scored."""
    t = TableSet(spark, tables_dir)
    return grid.grid_candidates(prepare.grid_stations(t.observations), prepare.usable_places(t.gazetteer))


GRID_CANDIDATES_SQL = GRID_CTES + "SELECT * FROM grid_candidates"


def grid_station_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One country per station id by best grid score, or unknown_region."""
    return grid.grid_station_countries(grid_candidates(spark, tables_dir))


GRID_STATION_MAP_SQL = GRID_CTES + "SELECT * FROM grid_station_map"


def grid_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of mapped stations with their grid country."""
    t = TableSet(spark, tables_dir)
    return grid.attach_grid_country(t.observations, grid_map_of(t.observations, t.gazetteer),
                                    materialized=True)


GRID_ENRICHED_SQL = GRID_CTES + "SELECT * FROM grid_enriched"


def grid_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-observation detail with -9999 for missing values."""
    return grid.grid_detail(grid_enriched(spark, tables_dir))


GRID_DETAIL_SQL = GRID_CTES + "SELECT * FROM grid_detail"


def grid_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country totals of the grid detail, each measure over its valid values."""
    t = TableSet(spark, tables_dir)
    stations = reports.temperature_parts(prepare.clean_observations(t.observations), ["station"])
    countries = grid_map_of(t.observations, t.gazetteer).select("station", "country_code")
    totals = stations.join(countries, "station").groupBy("country_code").agg(*reports.combined_measures())
    return totals.where("tmax IS NOT NULL AND tmin IS NOT NULL AND mean IS NOT NULL")


GRID_TOTALS_SQL = GRID_CTES + """
SELECT country_code, max(CASE WHEN tmax <> -9999 THEN tmax END) AS tmax,
       min(CASE WHEN tmin <> -9999 THEN tmin END) AS tmin,
       avg(CASE WHEN mean <> -9999 THEN mean END) AS mean
FROM grid_detail GROUP BY country_code
HAVING max(CASE WHEN tmax <> -9999 THEN tmax END) IS NOT NULL
   AND min(CASE WHEN tmin <> -9999 THEN tmin END) IS NOT NULL
   AND avg(CASE WHEN mean <> -9999 THEN mean END) IS NOT NULL"""


def grid_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country, per-date totals of the grid detail, each measure over its valid values."""
    return reports.grid_by_date(grid_detail(spark, tables_dir))


GRID_BY_DATE_SQL = GRID_CTES + """
SELECT country_code, observation_date, max(CASE WHEN tmax <> -9999 THEN tmax END) AS tmax,
       min(CASE WHEN tmin <> -9999 THEN tmin END) AS tmin, avg(CASE WHEN mean <> -9999 THEN mean END) AS mean
FROM grid_detail GROUP BY country_code, observation_date
HAVING max(CASE WHEN tmax <> -9999 THEN tmax END) IS NOT NULL
   AND min(CASE WHEN tmin <> -9999 THEN tmin END) IS NOT NULL
   AND avg(CASE WHEN mean <> -9999 THEN mean END) IS NOT NULL"""
