"""The table profile's country matching: whole-degree cell, 0.035-degree box, height score.

A station row is paired with every usable place in the same whole-degree cell (both
coordinates truncated toward zero) that lies strictly within ``tolerance`` degrees on
both axes; the score is the absolute difference between the place's modelled height
and the station's elevation.  Each station id keeps the places with its smallest score,
ties included, so one id can map to several countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import block, blocks_within, degree_cell, finite
from ..schemas import BOX_STATION_COLUMNS
from .joins import join_dimension

# Half-width of the search box in degrees.
BOX_TOLERANCE = 0.035


def box_candidates(stations: DataFrame, places: DataFrame, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Scored (station row, place) pairs of the box search.

    The pairs are found with an equi-join on a fine block grid (blocks twice the box
    width; each station row is repeated over the at most 2 x 2 blocks its box touches)
    and the exact conditions — same whole-degree cell, strict box — are applied to
    those pairs.  Blocking on the whole-degree cell alone would compare every station
    with every place of a dense one-degree cell; the fine blocks keep the work
    proportional to the pairs that actually lie close together.
    """
    size = 2.0 * tolerance
    reach = tolerance * 1.001
    s = (stations
         .where(finite(F.col("latitude")) & finite(F.col("longitude")))
         .withColumn("_blat", F.explode(blocks_within(F.col("latitude"), reach, size)))
         .withColumn("_blon", F.explode(blocks_within(F.col("longitude"), reach, size))))
    p = (places
         .where(finite(F.col("latitude")) & finite(F.col("longitude")))
         .select("geonameid", "country_code", "dem",
                 F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"))
         .withColumn("_blat", block(F.col("_plat"), size))
         .withColumn("_blon", block(F.col("_plon"), size)))
    cond = ((s["_blat"] == p["_blat"]) & (s["_blon"] == p["_blon"])
            & (degree_cell(s["latitude"]) == degree_cell(p["_plat"]))
            & (degree_cell(s["longitude"]) == degree_cell(p["_plon"]))
            & (F.abs(s["latitude"] - p["_plat"]) < F.lit(tolerance))
            & (F.abs(s["longitude"] - p["_plon"]) < F.lit(tolerance)))
    return (s.join(p, cond, "inner")
            .select(*[s[c] for c in BOX_STATION_COLUMNS], p["geonameid"], p["country_code"], p["dem"],
                    F.abs(p["dem"] - s["elevation"]).cast("double").alias("subs")))


def box_minimum_scores(candidates: DataFrame) -> DataFrame:
    """Smallest non-NULL score per station id, pooling all of its rows; NULL if none."""
    return candidates.groupBy("station").agg(F.min("subs").alias("minimum"))


def box_station_countries(candidates: DataFrame) -> DataFrame:
    """Station rows with the countries of their best-scoring candidates, ties kept.

    The minimum pools every row of a station id, so a best score reached by an earlier
    position or name of the station keeps only that version.  Station ids whose scores
    are all NULL get no row.  Candidates per id are few (close places only), so the
    window over a station id is small.
    """
    w = Window.partitionBy("station")
    return (candidates
            .withColumn("_min", F.min("subs").over(w))
            .where(F.col("subs") == F.col("_min"))
            .select(*BOX_STATION_COLUMNS, "country_code")
            .distinct())


def attach_box_country(clean: DataFrame, station_map: DataFrame, materialized: bool = False) -> DataFrame:
    """Every cleaned observation with the country of each map row of its station id.

    An unmatched observation keeps one row with a NULL country; one with n map rows
    yields n rows.  The map is small (one row per matched station version) and is
    broadcast when its measured size allows.
    """
    m = station_map.select(F.col("station").alias("_mstation"), "country_code")
    joined = join_dimension(clean, m, "station", "_mstation", "left", materialized=materialized)
    return joined.select(*BOX_STATION_COLUMNS, "country_code", "observation_date", "tmax", "tmin")
