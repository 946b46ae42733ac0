"""Jobs of the table profile: clean, extract stations, match by box, enrich, report.

The chain is declared once and Catalyst plans each result end to end; the station map,
which several results share and which is small, is computed once per job and cut from
its lineage before it is joined to the observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_day
from ..operators import box, prepare, reports
from ..operators.joins import broadcast_if_small, join_dimension, materialize
from ..sources.tables import TableSet
from .sql_common import BOX_CTES, CLEAN_CTE, PLACES_CTE, midpoint, real_date


def box_map_of(observations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Box station map of the given inputs, computed once and checkpointed."""
    stations = prepare.unique_stations(observations)
    places = prepare.usable_places(gazetteer)
    return materialize(box.box_station_countries(box.box_candidates(stations, places)))


def box_enriched_of(observations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cleaned observations with the box country (NULL when unmatched)."""
    station_map = box_map_of(observations, gazetteer)
    return box.attach_box_country(prepare.clean_observations(observations), station_map,
                                  materialized=True)


def box_station_parts_of(observations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each station id's combined temperatures, once per box map row (NULL country when unmatched)."""
    countries = box_map_of(observations, gazetteer).select(F.col("station").alias("_station"), "country_code")
    stations = reports.temperature_parts(prepare.clean_observations(observations), ["station"])
    return stations.join(countries, F.col("station") == F.col("_station"), "left")


def clean_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations with -9999 in tmax and tmin replaced by NULL, every row kept."""
    return prepare.clean_observations(TableSet(spark, tables_dir).observations)


CLEAN_OBSERVATIONS_SQL = "WITH " + CLEAN_CTE + """
SELECT station, station_name, elevation, latitude, longitude, observation_date, prcp, snwd, snow,
       tmax, tmin, wesd FROM clean"""


def unique_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (station, station_name, elevation, latitude, longitude) rows."""
    return prepare.unique_stations(TableSet(spark, tables_dir).observations)


UNIQUE_STATIONS_SQL = "SELECT DISTINCT station, station_name, elevation, latitude, longitude FROM observations"


def usable_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places with a non-empty country code, projected to the matching columns."""
    return prepare.usable_places(TableSet(spark, tables_dir).gazetteer)


USABLE_PLACES_SQL = "WITH " + PLACES_CTE + " SELECT geonameid, country_code, latitude, longitude, dem FROM places"


def box_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rows paired with places in the same whole-degree cell and box, scored."""
    t = TableSet(spark, tables_dir)
    return box.box_candidates(prepare.unique_stations(t.observations), prepare.usable_places(t.gazetteer))


BOX_CANDIDATES_SQL = BOX_CTES + "SELECT * FROM box_candidates"


def box_min_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest box score per station id."""
    return box.box_minimum_scores(box_candidates(spark, tables_dir))


BOX_MIN_SCORE_SQL = BOX_CTES + "SELECT * FROM box_min_score"


def box_station_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station rows with the country of their best box candidates, ties kept."""
    return box.box_station_countries(box_candidates(spark, tables_dir))


BOX_STATION_MAP_SQL = BOX_CTES + "SELECT * FROM box_station_map"


def box_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned observation with its box country, unmatched ones with NULL."""
    t = TableSet(spark, tables_dir)
    return box_enriched_of(t.observations, t.gazetteer)


BOX_ENRICHED_SQL = BOX_CTES + "SELECT * FROM box_enriched"


def box_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country maximum, minimum and mean temperature over all time."""
    t = TableSet(spark, tables_dir)
    return box_station_parts_of(t.observations, t.gazetteer).groupBy("country_code").agg(*reports.combined_measures())


BOX_TOTALS_SQL = BOX_CTES + f"""
SELECT country_code, CAST(max(tmax) AS DOUBLE) AS tmax, CAST(min(tmin) AS DOUBLE) AS tmin,
       avg({midpoint()}) AS mean
FROM box_enriched GROUP BY country_code"""


def box_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country, per-date maximum, minimum and mean temperature."""
    return reports.temperature_summary(box_enriched(spark, tables_dir),
                                       ["country_code", "observation_date"], as_double=False)


BOX_BY_DATE_SQL = BOX_CTES + f"""
SELECT country_code, observation_date, max(tmax) AS tmax, min(tmin) AS tmin, avg({midpoint()}) AS mean
FROM box_enriched GROUP BY country_code, observation_date"""


def by_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country temperatures by day of the year (MM-dd), pooling all years."""
    by_date = reports.temperature_parts(box_enriched(spark, tables_dir), ["country_code", "observation_date"])
    # dates are parsed once per country and date, not once per row
    return (by_date.withColumn("month_day", month_day(F.col("observation_date")))
            .groupBy("country_code", "month_day").agg(*reports.combined_measures(as_double=False)))


BY_CALENDAR_DAY_SQL = BOX_CTES + f"""
SELECT country_code, strftime({real_date('observation_date')}, '%m-%d') AS month_day,
       max(tmax) AS tmax, min(tmin) AS tmin, avg({midpoint()}) AS mean
FROM box_enriched GROUP BY 1, 2"""


def country_totals_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box totals with the country's name and continent, for publishing."""
    t = TableSet(spark, tables_dir)
    totals = box_totals(spark, tables_dir)
    info = broadcast_if_small(t.country_info.select("country_code", "country_name", "continent"))
    return (totals.join(info, "country_code", "left")
            .select("country_code", "country_name", "continent", "tmax", "tmin", "mean"))


COUNTRY_TOTALS_NAMED_SQL = BOX_CTES + f""",
totals AS (SELECT country_code, CAST(max(tmax) AS DOUBLE) AS tmax, CAST(min(tmin) AS DOUBLE) AS tmin,
                  avg({midpoint()}) AS mean FROM box_enriched GROUP BY country_code)
SELECT t.country_code, c.country_name, c.continent, t.tmax, t.tmin, t.mean
FROM totals t LEFT JOIN country_info c ON t.country_code = c.country_code"""


def unmatched_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids the box matching gives no country, with their observation counts."""
    t = TableSet(spark, tables_dir)
    station_map = box_map_of(t.observations, t.gazetteer)
    counts = t.observations.groupBy("station").agg(F.count(F.lit(1)).alias("observations"))
    matched = station_map.select("station").distinct()
    return join_dimension(counts, matched, "station", how="left_anti")


UNMATCHED_STATIONS_SQL = BOX_CTES + """
SELECT station, count(*) AS observations FROM observations
WHERE station NOT IN (SELECT station FROM box_station_map) GROUP BY station"""


def tied_station_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids with several box map rows, whose observations count more than once."""
    t = TableSet(spark, tables_dir)
    station_map = box_map_of(t.observations, t.gazetteer)
    return (station_map.groupBy("station")
            .agg(F.count(F.lit(1)).alias("map_rows"),
                 F.array_sort(F.collect_set("country_code")).alias("countries"))
            .where(F.col("map_rows") > 1))


TIED_STATION_MATCHES_SQL = BOX_CTES + """
SELECT station, count(*) AS map_rows, list_sort(list_distinct(list(country_code))) AS countries
FROM box_station_map GROUP BY station HAVING count(*) > 1"""


def continent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature totals per country within its continent, per continent and worldwide."""
    t = TableSet(spark, tables_dir)
    stations = box_station_parts_of(t.observations, t.gazetteer)
    info = broadcast_if_small(t.country_info.select("country_code", "continent"))
    with_continent = stations.join(info, "country_code", "left")
    rolled = (with_continent
              .rollup("continent", "country_code")
              .agg(*reports.combined_measures(), F.sum("rows").alias("rows"),
                   F.grouping_id("continent", "country_code").alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "country").when(F.col("_gid") == 1, "continent").otherwise("world"))
    return rolled.select(level.alias("level"), "continent", "country_code", "tmax", "tmin", "mean", "rows")


CONTINENT_ROLLUP_SQL = BOX_CTES + f""",
e AS (SELECT b.*, c.continent FROM box_enriched b LEFT JOIN country_info c ON b.country_code = c.country_code)
SELECT 'country' AS level, continent, country_code, CAST(max(tmax) AS DOUBLE) AS tmax,
       CAST(min(tmin) AS DOUBLE) AS tmin, avg({midpoint()}) AS mean, count(*) AS rows
FROM e GROUP BY continent, country_code
UNION ALL
SELECT 'continent', continent, NULL, CAST(max(tmax) AS DOUBLE), CAST(min(tmin) AS DOUBLE),
       avg({midpoint()}), count(*) FROM e GROUP BY continent
UNION ALL
SELECT 'world', NULL, NULL, CAST(max(tmax) AS DOUBLE), CAST(min(tmin) AS DOUBLE), avg({midpoint()}), count(*) FROM e"""
