"""Great-circle neighbour searches: nearest town, k nearest, expanding radius, and the
pairs of positions within a distance.

Positions become earth-centred unit vectors and space is cut into cubes whose edge is
the straight-line (chord) length of the search radius.  Two points within the radius
lie in the same or in adjacent cubes, so one side of the join is repeated over its 27
surrounding cubes and equi-joined to the other side's cube: an exact search with no
special case at the poles or the antimeridian, in which each task only compares points
that are actually close.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import finite
from ..functions.geo import chord_for_km, great_circle_km, unit_vector
from .joins import materialize

NEAREST_TOWN_KM = 25.0
EXPANDING_RADII_KM = [25, 50, 100, 200, 400]
# Radii of the k-nearest search; the last one covers the whole sphere.
KNN_RADII_KM = [25.0, 100.0, 400.0, 1600.0, 6400.0, 20040.0]
_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _cube(lat, lon, edge: float):
    return [F.floor(c / F.lit(edge)) for c in unit_vector(lat, lon)]


def by_region(rows: DataFrame, km: float, around: bool = False) -> DataFrame:
    """Add the ``region`` that holds a row's position; with ``around``, repeat the row for every region within ``km``.

    Regions are cubes of space four times as wide as the radius, so that few positions lie
    near more than one.  What is near a region's positions is complete there: pairs need not
    leave it, and only single rows are shuffled.
    """
    reach = chord_for_km(km) * (1.0 + 1e-9) + 1e-12
    edge = 4 * reach
    number = lambda x, y, z: (x * (1 << 20) + y) * (1 << 20) + z
    # one step at a time, so that each number is computed once
    placed = rows.withColumns({f"_{n}": c / edge for n, c in zip("xyz", unit_vector(F.col("latitude"), F.col("longitude")))})
    placed = placed.withColumns({f"_home_{n}": F.floor(f"_{n}") for n in "xyz"})
    if around:
        below = {n: F.col(f"_{n}") - F.col(f"_home_{n}") for n in "xyz"}
        placed = placed.withColumns({f"_next_{n}": F.col(f"_home_{n}") + F.when(b <= 0.5, -1).otherwise(1) for n, b in below.items()}
                                    | {f"_gap_{n}": F.pow(F.least(b, 1 - b), 2) for n, b in below.items()})
        near = [F.when(sum((F.col(f"_gap_{n}") for n in moved), F.lit(0.0)) <= (reach / edge) ** 2,
                       number(*[F.col(f"_next_{n}" if n in moved else f"_home_{n}") for n in "xyz"]))
                for moved in ("", "x", "y", "z", "xy", "xz", "yz", "xyz")]
        regions = F.explode(F.array_compact(F.array(*near)))
    else:
        regions = number(*[F.col(f"_home_{n}") for n in "xyz"])
    return placed.select(*rows.columns, regions.alias("region"))


def pairs_within(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """Every (left row, right row) whose positions lie at most ``km`` apart.

    ``left`` carries ``latitude``/``longitude``; ``right`` carries ``_plat``/``_plon``.
    The result has both sides' columns and ``distance_km``.  Put the smaller side left:
    it is the one repeated over neighbouring cubes.
    """
    edge = chord_for_km(km) * (1.0 + 1e-9) + 1e-12
    lx, ly, lz = _cube(F.col("latitude"), F.col("longitude"), edge)
    neighbours = F.array(*[F.struct((lx + dx).alias("x"), (ly + dy).alias("y"), (lz + dz).alias("z"))
                           for dx, dy, dz in _OFFSETS])
    lhs = (left.where(finite(F.col("latitude")) & finite(F.col("longitude")))
           .withColumn("_cell", F.explode(neighbours))
           .select("*", F.col("_cell.x").alias("_cx"), F.col("_cell.y").alias("_cy"), F.col("_cell.z").alias("_cz"))
           .drop("_cell"))
    rx, ry, rz = _cube(F.col("_plat"), F.col("_plon"), edge)
    rhs = (right.where(finite(F.col("_plat")) & finite(F.col("_plon")))
           .withColumn("_cx", rx).withColumn("_cy", ry).withColumn("_cz", rz))
    distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_plat"), F.col("_plon"))
    return (lhs.join(rhs, ["_cx", "_cy", "_cz"], "inner")
            .drop("_cx", "_cy", "_cz")
            .withColumn("distance_km", distance)
            .where(F.col("distance_km") <= F.lit(km)))


def station_positions(observations: DataFrame) -> DataFrame:
    """Distinct non-NULL, non-NaN positions of each station id."""
    return (observations.select("station", "latitude", "longitude")
            .where(finite(F.col("latitude")) & finite(F.col("longitude")))
            .distinct())


def towns(gazetteer: DataFrame) -> DataFrame:
    """Populated places (feature class P) with a non-empty country code."""
    return (gazetteer.where((F.col("feature_class") == F.lit("P")) & (F.col("country_code") != F.lit("")))
            .select("geonameid", "country_code", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon")))


def _closest(pairs: DataFrame) -> DataFrame:
    """Per station id the closest place, ties by smallest geonameid; a ``min`` over a
    struct, combined map-side, so a station with many close places stays cheap."""
    best = F.min(F.struct("distance_km", "geonameid", "country_code")).alias("_b")
    return pairs.groupBy("station").agg(best).select(
        "station", F.col("_b.geonameid").alias("geonameid"), F.col("_b.country_code").alias("country_code"),
        F.col("_b.distance_km").alias("distance_km"))


def nearest_town(positions: DataFrame, places: DataFrame, km: float = NEAREST_TOWN_KM) -> DataFrame:
    """Per station id, the nearest place within ``km`` of any of its positions."""
    return _closest(pairs_within(positions, places, km))


def nearest_town_expanding(positions: DataFrame, places: DataFrame,
                           radii: list[int] = EXPANDING_RADII_KM) -> DataFrame:
    """Nearest place per station id, searching growing radii until one is found.

    Most stations are settled by the first, cheap radius; only the rest are searched
    again, each round with cubes sized for its radius.
    """
    remaining = materialize(positions)
    found = []
    for km in radii:
        best = materialize(nearest_town(remaining, places, float(km)).withColumn("radius_km", F.lit(int(km))))
        found.append(best)
        remaining = materialize(remaining.join(best.select("station"), "station", "left_anti"))
        if remaining.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def nearest_places(positions: DataFrame, places: DataFrame, k: int,
                   radii: list[float] = KNN_RADII_KM) -> DataFrame:
    """The ``k`` nearest places of every station id at any distance (ties by geonameid).

    A station's distance to a place is the smallest over its positions.  Searching with
    radius r settles a station once it has at least ``k`` places within r: any place
    beyond r is farther than all of those.  Unsettled stations go on to the next radius;
    the last radius spans the sphere, so every station is settled exactly.
    """
    remaining = materialize(positions)
    chosen = []
    for i, km in enumerate(radii):
        pairs = (pairs_within(remaining, places, km)
                 .groupBy("station", "geonameid", "country_code")
                 .agg(F.min("distance_km").alias("distance_km")))
        # rank first: the limit is applied per task before the shuffle, so only k rows
        # per station and task travel, then count within those k
        w = Window.partitionBy("station").orderBy("distance_km", "geonameid")
        ranked = pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
        ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("station")))
        last = i == len(radii) - 1
        settled = ranked if last else ranked.where(F.col("_n") >= k)
        top = materialize(settled.drop("_n"))
        chosen.append(top)
        if last:
            break
        remaining = materialize(remaining.join(top.select("station").distinct(), "station", "left_anti"))
        if remaining.isEmpty():
            break
    out = chosen[0]
    for part in chosen[1:]:
        out = out.unionByName(part)
    return out


def majority_country(neighbours: DataFrame) -> DataFrame:
    """Country occurring most often among each station's neighbours; ties go to the
    country whose nearest member is closer, then to the smaller code."""
    votes = (neighbours.groupBy("station", "country_code")
             .agg(F.count(F.lit(1)).cast("int").alias("votes"), F.min("distance_km").alias("_closest")))
    best = F.min(F.struct((-F.col("votes")).alias("v"), F.col("_closest").alias("d"),
                          F.col("country_code").alias("c"))).alias("_b")
    return votes.groupBy("station").agg(best).select(
        "station", F.col("_b.c").alias("country_code"), (-F.col("_b.v")).cast("int").alias("votes"))
