"""The file profile's country matching: floored 0.1-degree cell, degrees-plus-metres score.

A station row is paired with every usable place of the same 0.1-degree cell (coordinates
multiplied by ten and floored); the score adds the absolute latitude and longitude
differences and the height difference.  Each station id gets exactly one country: the
best score below a ceiling, or the label ``unknown_region``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import tenth_cell
from ..functions.temperature import marked, marked_midpoint
from ..schemas import GRID_STATION_COLUMNS
from .joins import join_dimension

# A score must be below this to win; a station whose candidates all fail is unknown.
SCORE_CEILING = 1_000_000.0
UNKNOWN_STATION = "unknown_station"
UNKNOWN_REGION = "unknown_region"


def grid_candidates(stations: DataFrame, places: DataFrame) -> DataFrame:
    """Scored (station row, place) pairs sharing a 0.1-degree cell; no distance limit."""
    s = (stations
         .withColumn("_clat", tenth_cell(F.col("latitude")))
         .withColumn("_clon", tenth_cell(F.col("longitude"))))
    p = places.select("geonameid", "country_code", "dem",
                      F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"),
                      tenth_cell(F.col("latitude")).alias("_clat"),
                      tenth_cell(F.col("longitude")).alias("_clon"))
    score = (F.abs(s["latitude"] - p["_plat"]) + F.abs(s["longitude"] - p["_plon"])
             + F.abs(s["elevation"] - p["dem"]))
    return (s.join(p, ["_clat", "_clon"], "inner")
            .select(*GRID_STATION_COLUMNS, "geonameid", "country_code", score.alias("score")))


def grid_station_countries(candidates: DataFrame, ceiling: float = SCORE_CEILING) -> DataFrame:
    """One row per station id with candidates: the winner's name and country.

    The winner has the smallest score below ``ceiling``, then the smallest geonameid,
    then the smallest station name (a missing name last).  ``min`` over a struct is an ordinary aggregate,
    so it is combined map-side before the shuffle; a station id with many rows costs
    one partial row per task.
    """
    qualifies = F.col("score").isNotNull() & (F.col("score") < F.lit(ceiling))
    best = F.min(F.when(qualifies, F.struct(
        F.col("score").alias("score"), F.col("geonameid").alias("geonameid"),
        F.col("station_name").isNull().alias("name_missing"), F.col("station_name").alias("station_name"), F.col("country_code").alias("country_code"))))
    return (candidates.groupBy("station").agg(best.alias("_best"))
            .select("station",
                    F.coalesce(F.col("_best.station_name"), F.when(F.col("_best").isNull(), F.lit(UNKNOWN_STATION))).alias("station_name"),
                    F.when(F.col("_best").isNull(), F.lit(UNKNOWN_REGION)).otherwise(F.col("_best.country_code")).alias("country_code")))


def attach_grid_country(observations: DataFrame, station_map: DataFrame, materialized: bool = False) -> DataFrame:
    """Observations of mapped stations with their country; temperatures as double with
    NULL shown as -9999.0.  Observations of unmapped station ids are dropped."""
    m = station_map.select(F.col("station").alias("_mstation"), "country_code")
    joined = join_dimension(observations, m, "station", "_mstation", "inner", materialized=materialized)
    return joined.select("station", "country_code", "observation_date",
                         marked(F.col("tmax")).alias("tmax"), marked(F.col("tmin")).alias("tmin"))


def grid_detail(enriched: DataFrame) -> DataFrame:
    """Per-observation detail: country, date, temperatures and midpoint, -9999 for missing."""
    return enriched.select("country_code", "observation_date", "tmax", "tmin",
                           marked_midpoint(F.col("tmax"), F.col("tmin")).alias("mean"))
