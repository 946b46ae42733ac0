"""Jobs that assign countries by great-circle distance, and spatial summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import degree_cell, finite
from ..functions.geo import valid_position
from ..operators import clusters, nearest, prepare, reports
from ..operators.joins import join_dimension, materialize
from ..sources.tables import TableSet
from .box import box_map_of
from .grid import grid_map_of
from .sql_common import BOX_BODY, CLEAN_CTE, GRID_BODY, midpoint

SITE_KM = 1.0
VOTERS = 5


def nearest_town_of(observations: DataFrame, gazetteer: DataFrame, km: float = nearest.NEAREST_TOWN_KM) -> DataFrame:
    return materialize(nearest.nearest_town(nearest.station_positions(observations), nearest.towns(gazetteer), km))


def nearest_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station id, the nearest populated place with a country within 25 km."""
    t = TableSet(spark, tables_dir)
    return nearest.nearest_town(nearest.station_positions(t.observations), nearest.towns(t.gazetteer))


def _town_enriched(spark, tables_dir) -> DataFrame:
    t = TableSet(spark, tables_dir)
    towns = nearest_town_of(t.observations, t.gazetteer).select(F.col("station").alias("_s"), "country_code")
    clean = prepare.clean_observations(t.observations)
    return join_dimension(clean, towns, "station", "_s", "left", materialized=True)


def nearest_town_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country temperatures with stations assigned by nearest town."""
    t = TableSet(spark, tables_dir)
    stations = reports.temperature_parts(prepare.clean_observations(t.observations), ["station"])
    towns = nearest_town_of(t.observations, t.gazetteer).select("station", "country_code")
    return stations.join(towns, "station", "left").groupBy("country_code").agg(*reports.combined_measures())


def nearest_town_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country, per-date temperatures with stations assigned by nearest town."""
    return reports.temperature_summary(_town_enriched(spark, tables_dir), ["country_code", "observation_date"],
                                       as_double=False)


def profile_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids whose box, grid and nearest-town countries are not one single code."""
    t = TableSet(spark, tables_dir)
    ids = t.observations.select("station").distinct()
    box_sets = (box_map_of(t.observations, t.gazetteer).groupBy("station")
                .agg(F.array_sort(F.collect_set("country_code")).alias("box_countries")))
    grid_map = grid_map_of(t.observations, t.gazetteer).select("station", F.col("country_code").alias("grid_country"))
    town = nearest_town_of(t.observations, t.gazetteer).select("station", F.col("country_code").alias("town_country"))
    joined = (ids.join(box_sets, "station", "left").join(grid_map, "station", "left").join(town, "station", "left")
              .withColumn("box_countries", F.coalesce(F.col("box_countries"), F.array().cast("array<string>"))))
    single = F.element_at(F.col("box_countries"), 1)
    agree = ((F.size("box_countries") == 1) & F.col("grid_country").eqNullSafe(single)
             & F.col("town_country").eqNullSafe(single))
    return joined.where(~agree).select("station", "box_countries", "grid_country", "town_country")


def nearest_town_expanding_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest town per station id, retrying with radii of 25 to 400 km."""
    t = TableSet(spark, tables_dir)
    return nearest.nearest_town_expanding(nearest.station_positions(t.observations), nearest.towns(t.gazetteer))


def station_country_by_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country of each station by majority vote of its five nearest populated places."""
    t = TableSet(spark, tables_dir)
    neighbours = nearest.nearest_places(nearest.station_positions(t.observations), nearest.towns(t.gazetteer), VOTERS)
    return nearest.majority_country(neighbours)


def station_site_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids grouped into sites: chains of positions within one kilometre."""
    t = TableSet(spark, tables_dir)
    positions = materialize(t.observations.select("station", "latitude", "longitude")
                            .where(valid_position(F.col("latitude"), F.col("longitude"))).distinct())
    right = positions.select(F.col("station").alias("_other"), F.col("latitude").alias("_plat"),
                             F.col("longitude").alias("_plon"))
    links = (nearest.pairs_within(positions, right, SITE_KM)
             .where(F.col("station") < F.col("_other"))
             .select(F.col("station").alias("src"), F.col("_other").alias("dst")).distinct())
    labels = clusters.connected_components(positions.select(F.col("station").alias("id")), links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("members"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("station"), F.col("label").alias("site"), "members"))


def place_density_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable places per whole-degree cell, with distinct countries and share of all."""
    places = prepare.usable_places(TableSet(spark, tables_dir).gazetteer)
    cells = (places.where(finite(F.col("latitude")) & finite(F.col("longitude")))
             .select(degree_cell(F.col("latitude")).alias("lat_cell"),
                     degree_cell(F.col("longitude")).alias("lon_cell"), "country_code"))
    counts = cells.groupBy("lat_cell", "lon_cell").agg(F.count(F.lit(1)).alias("places"),
                                                       F.count_distinct("country_code").alias("countries"))
    total = cells.count()
    return counts.withColumn("share", F.col("places") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def _towns_sql(max_km: float | None) -> str:
    """Towns, station positions and their great-circle distances.  With ``max_km`` the
    pairs are limited to a latitude band of that width (a distance of d km never spans
    more than d / (pi R / 180) degrees of latitude), a range join; without it every pair
    is scored."""
    band = "" if max_km is None else f"ON abs(p.latitude - t.plat) <= {max_km / 111.19492664455873 * 1.0001}"
    join = "CROSS JOIN" if max_km is None else "JOIN"
    return f"""towns AS (SELECT geonameid, country_code, latitude AS plat, longitude AS plon FROM gazetteer
                     WHERE feature_class = 'P' AND country_code <> ''),
positions AS (SELECT DISTINCT station, latitude, longitude FROM observations
              WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
dist AS (SELECT p.station, t.geonameid, t.country_code,
                2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
                    pow(sin(radians(t.plat - p.latitude) / 2), 2)
                    + cos(radians(p.latitude)) * cos(radians(t.plat)) * pow(sin(radians(t.plon - p.longitude) / 2), 2)))))
                  AS distance_km
         FROM positions p {join} towns t {band})"""


_TOWNS = _towns_sql(25.0)

_NEAREST = "WITH " + _TOWNS + """,
near AS (SELECT station, geonameid, country_code, distance_km, row_number() OVER (
           PARTITION BY station ORDER BY distance_km, geonameid) AS rn
         FROM dist WHERE distance_km <= 25)
"""

NEAREST_TOWN_SQL = _NEAREST + "SELECT station, geonameid, country_code, distance_km FROM near WHERE rn = 1"

_TOWN_ENRICHED = _NEAREST + ", " + CLEAN_CTE + """,
te AS (SELECT c.*, n.country_code FROM clean c LEFT JOIN (SELECT * FROM near WHERE rn = 1) n ON c.station = n.station)
"""

NEAREST_TOWN_TOTALS_SQL = _TOWN_ENRICHED + f"""
SELECT country_code, CAST(max(tmax) AS DOUBLE) AS tmax, CAST(min(tmin) AS DOUBLE) AS tmin, avg({midpoint()}) AS mean
FROM te GROUP BY country_code"""

NEAREST_TOWN_BY_DATE_SQL = _TOWN_ENRICHED + f"""
SELECT country_code, observation_date, max(tmax) AS tmax, min(tmin) AS tmin, avg({midpoint()}) AS mean
FROM te GROUP BY country_code, observation_date"""

NEAREST_TOWN_EXPANDING_RADIUS_SQL = "WITH " + _towns_sql(400.0) + """,
best AS (SELECT station, geonameid, country_code, distance_km, row_number() OVER (
           PARTITION BY station ORDER BY distance_km, geonameid) AS rn
         FROM dist WHERE distance_km <= 400)
SELECT station, geonameid, country_code, distance_km,
       CASE WHEN distance_km <= 25 THEN 25 WHEN distance_km <= 50 THEN 50 WHEN distance_km <= 100 THEN 100
            WHEN distance_km <= 200 THEN 200 ELSE 400 END AS radius_km
FROM best WHERE rn = 1"""

STATION_COUNTRY_BY_PLACES_SQL = "WITH " + _towns_sql(None) + """,
sd AS (SELECT station, geonameid, country_code, min(distance_km) AS d FROM dist GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY d, geonameid) AS rn FROM sd)
        WHERE rn <= 5),
v AS (SELECT station, country_code, count(*) AS votes, min(d) AS closest FROM top GROUP BY ALL)
SELECT station, country_code, CAST(votes AS INTEGER) AS votes FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY votes DESC, closest, country_code) AS rn FROM v)
WHERE rn = 1"""

PLACE_DENSITY_CELLS_SQL = """
WITH c AS (SELECT CAST(trunc(latitude) AS INTEGER) AS lat_cell, CAST(trunc(longitude) AS INTEGER) AS lon_cell,
                  country_code FROM gazetteer
           WHERE country_code <> '' AND NOT isnan(latitude) AND NOT isnan(longitude))
SELECT lat_cell, lon_cell, count(*) AS places, count(DISTINCT country_code) AS countries,
       count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY 1, 2"""

PROFILE_DISAGREEMENT_SQL = "WITH " + _TOWNS + ",\n" + BOX_BODY + ",\n" + GRID_BODY + """,
near AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, geonameid) AS rn
                        FROM dist WHERE distance_km <= 25) WHERE rn = 1),
ids AS (SELECT DISTINCT station FROM observations),
bx AS (SELECT station, list_sort(list_distinct(list(country_code))) AS box_countries FROM box_station_map GROUP BY station),
j AS (SELECT ids.station, coalesce(bx.box_countries, []) AS box_countries, g.country_code AS grid_country,
             near.country_code AS town_country
      FROM ids LEFT JOIN bx ON ids.station = bx.station LEFT JOIN grid_station_map g ON ids.station = g.station
               LEFT JOIN near ON ids.station = near.station)
SELECT * FROM j
WHERE NOT (len(box_countries) = 1 AND grid_country IS NOT DISTINCT FROM box_countries[1]
           AND town_country IS NOT DISTINCT FROM box_countries[1])"""
