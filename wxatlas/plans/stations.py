"""Reports on the stations' own records, for whoever keeps the network running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stations, versions
from ..session import work_dir
from ..sources.tables import TableSet
from .box import box_map_of
from .feed import LATEST_CTE
from .grid import grid_map_of
from .nearest import _TOWNS, nearest_town_of
from .outputs import keep_table
from .sql_common import BOX_BODY, GRID_BODY, PLACED, midpoint, real_date


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_versions(TableSet(spark, tables_dir).observations)


def station_position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when to when each station stood where, to match observations by the position of their time."""
    return stations.position_history(_latest(spark, tables_dir))


STATION_POSITION_HISTORY_SQL = "WITH " + LATEST_CTE + f""",
days AS (SELECT station, {real_date('observation_date')} AS day, latitude, longitude FROM latest WHERE day IS NOT NULL AND {PLACED}),
moves AS (SELECT *, coalesce(lag(latitude) OVER w <> latitude OR lag(longitude) OVER w <> longitude, true) AS moved
          FROM days WINDOW w AS (PARTITION BY station ORDER BY day)),
periods AS (SELECT *, sum(moved::INT) OVER (PARTITION BY station ORDER BY day) AS period FROM moves)
SELECT station, min(day) AS valid_from, lead(min(day)) OVER (PARTITION BY station ORDER BY min(day)) - 1 AS valid_to,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude, count(*) AS days
FROM periods GROUP BY station, period"""


def station_coverage_gaps(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """How complete each station's record is; every single gap goes to a table of its own, ``output``."""
    latest = versions.latest_temperatures(TableSet(spark, tables_dir).observations)
    gaps = keep_table(stations.coverage_gaps(latest), output or work_dir(spark, "gaps"))
    return stations.coverage(latest, gaps)


STATION_COVERAGE_GAPS_SQL = "WITH " + LATEST_CTE + f""",
days AS (SELECT station, {real_date('observation_date')} AS day,
                coalesce(tmax <> -9999 AND tmin <> -9999, false) AS usable FROM latest WHERE day IS NOT NULL),
steps AS (SELECT *, day - lag(day) OVER (PARTITION BY station ORDER BY day) - 1 AS missing FROM days)
SELECT station, min(day) AS first_date, max(day) AS last_date, count(*) AS reported_days,
       max(day) - min(day) + 1 - count(*) AS missing_days, count(*) FILTER (missing > 0) AS gaps,
       coalesce(max(missing), 0) AS longest_gap, count(*) FILTER (usable) AS usable_days
FROM steps GROUP BY station"""


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day beside the stations within 100 km, to find faulty instruments and wrong positions."""
    return stations.neighbour_differences(_latest(spark, tables_dir))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = "WITH " + LATEST_CTE + f""",
days AS (SELECT station, {real_date('observation_date')} AS day, latitude, longitude, {midpoint()} AS mean
         FROM latest WHERE day IS NOT NULL AND tmax <> -9999 AND tmin <> -9999 AND {PLACED})
SELECT a.station, a.day AS observation_date, any_value(a.mean) AS mean, count(*) AS neighbours, avg(b.mean) AS neighbour_mean,
       any_value(a.mean) - avg(b.mean) AS difference
FROM days a JOIN days b ON a.day = b.day AND a.station <> b.station
 AND 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
     + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 100
GROUP BY a.station, a.day"""


def country_match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each way of matching gives a station the country in which it is registered."""
    t = TableSet(spark, tables_dir)
    official = (t.table("station_registry").where("country_code != ''").select("station", F.col("country_code").alias("official"))
                .join(t.observations.select("station").distinct(), "station", "left_semi"))
    assigned = [("box", box_map_of(t.observations, t.gazetteer).select("station", "country_code")),
                ("grid", grid_map_of(t.observations, t.gazetteer).where("country_code != 'unknown_region'").select("station", "country_code")),
                ("town", nearest_town_of(t.observations, t.gazetteer).select("station", "country_code"))]
    # one row for each station and matching: its countries, or none
    found = None
    for name, countries in assigned:
        own = countries.groupBy("station").agg(F.collect_set("country_code").alias("countries")).withColumn("matching", F.lit(name))
        found = own if found is None else found.unionByName(own)
    every = official.withColumn("matching", F.explode(F.array(*[F.lit(name) for name, _ in assigned])))
    scored = every.join(found, ["station", "matching"], "left")
    right = (F.size("countries") == 1) & (F.col("countries")[0] == F.col("official"))
    counts = [F.count("*").alias("stations"), F.count_if(F.size("countries") > 0).alias("matched"), F.count_if(right).alias("correct")]
    totals = scored.groupingSets([[F.col("matching"), F.col("official")], [F.col("matching")]], "matching", "official").agg(*counts)
    none = spark.createDataFrame([(name, None, 0, 0, 0) for name, _ in assigned], "matching string, official string, stations long, matched long, correct long")
    return (totals.unionByName(none).groupBy("matching", F.col("official").alias("country_code"))
            .agg(*[F.sum(c).alias(c) for c in ("stations", "matched", "correct")])
            .withColumn("accuracy", F.try_divide("correct", "stations")))


COUNTRY_MATCH_ACCURACY_SQL = "WITH " + _TOWNS + ",\n" + BOX_BODY + ",\n" + GRID_BODY + """,
near AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, geonameid) AS rn
                        FROM dist WHERE distance_km <= 25) WHERE rn = 1),
official AS (SELECT station, country_code FROM station_registry
             WHERE country_code <> '' AND station IN (SELECT station FROM observations)),
assigned AS (SELECT DISTINCT 'box' AS matching, station, country_code AS code FROM box_station_map
             UNION ALL SELECT 'grid', station, country_code FROM grid_station_map WHERE country_code <> 'unknown_region'
             UNION ALL SELECT 'town', station, country_code FROM near),
each_one AS (SELECT m.matching, o.station, o.country_code, count(a.code) AS n, coalesce(count(a.code) = 1 AND any_value(a.code) = o.country_code, false) AS correct
             FROM official o CROSS JOIN (VALUES ('box'), ('grid'), ('town')) m(matching)
             LEFT JOIN assigned a ON a.station = o.station AND a.matching = m.matching
             GROUP BY m.matching, o.station, o.country_code),
counted AS (SELECT matching, country_code, n, correct FROM each_one UNION ALL SELECT matching, NULL, n, correct FROM each_one)
SELECT matching, country_code, count(*) AS stations, count(*) FILTER (n > 0) AS matched, count(*) FILTER (correct) AS correct,
       count(*) FILTER (correct) / count(*) AS accuracy
FROM counted GROUP BY ALL"""
