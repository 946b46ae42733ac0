"""Merging landed places into the gazetteer, and what that changes for the stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import nearest
from ..operators.joins import materialize
from ..schemas import GAZETTEER_FIELDS
from ..session import work_dir
from ..sources.landing import QUARANTINE_COLUMNS, judge_place_lines
from ..sources.tables import TableSet
from .landing import PLACE_LINES_CTE

PLACE_COLUMNS = [name for name, _ in GAZETTEER_FIELDS]


def newest_places(landed: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The landed places that replace or join those of the gazetteer, one for each id.

    The greatest ``modification_date`` wins; on a tie a landed place does, then the last line of
    the last file.
    """
    order = F.struct("modification_date", "file_name", "line_no", *[c for c in PLACE_COLUMNS if c not in ("geonameid", "modification_date")])
    best = landed.where("geonameid IS NOT NULL").groupBy("geonameid").agg(F.max(order).alias("_p")).select("geonameid", "_p.*").select(PLACE_COLUMNS)
    stored = gazetteer.select("geonameid", F.col("modification_date").alias("_stored"))
    return best.join(stored, "geonameid", "left").where("_stored IS NULL OR modification_date >= _stored").drop("_stored")


def changed_countries(observations: DataFrame, before: DataFrame, after: DataFrame, changed: DataFrame) -> DataFrame:
    """Stations whose nearest town's country differs between two gazetteers that differ in the ids of ``changed``.

    Only stations whose town is among these places, before or after, are searched again.
    """
    positions = materialize(nearest.station_positions(observations))
    old = materialize(nearest.nearest_town(positions, nearest.towns(before)))
    lost = old.join(changed.select("geonameid"), "geonameid", "left_semi").select("station")
    near = nearest.pairs_within(positions, nearest.towns(changed), nearest.NEAREST_TOWN_KM).select("station")
    affected = materialize(lost.unionByName(near).distinct())
    new = nearest.nearest_town(positions.join(affected, "station", "left_semi"), nearest.towns(after))
    named = lambda towns, name: towns.select("station", F.col("geonameid").alias(f"{name}_geonameid"), F.col("country_code").alias(f"{name}_country"))
    both = affected.join(named(old, "old"), "station", "left").join(named(new, "new"), "station", "left")
    differing = materialize(both.where(~F.col("old_country").eqNullSafe(F.col("new_country"))))
    counts = observations.join(F.broadcast(differing.select("station")) if differing.count() < 100_000 else differing.select("station"), "station", "left_semi")
    return differing.join(counts.groupBy("station").agg(F.count("*").alias("observations")), "station")


def update_gazetteer(spark: SparkSession, gazetteer: DataFrame, lines: DataFrame, observations: DataFrame, target: str) -> DataFrame:
    """Write the updated gazetteer and the malformed place lines under ``target``; returns the stations that change country.

    ``target`` must not hold an earlier update.
    """
    judged = materialize(judge_place_lines(lines))
    judged.where("NOT good").select(QUARANTINE_COLUMNS).distinct().write.parquet(f"{target}/quarantine")
    changed = materialize(newest_places(judged.where("good"), gazetteer))
    kept = gazetteer.join(changed.select("geonameid"), "geonameid", "left_anti").select(PLACE_COLUMNS)
    kept.unionByName(changed).write.parquet(f"{target}/gazetteer")
    return changed_countries(observations, gazetteer, spark.read.parquet(f"{target}/gazetteer"), changed)


def gazetteer_update_impact(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stations whose country would change with the landed places, before the reports use them."""
    t = TableSet(spark, tables_dir)
    return update_gazetteer(spark, t.gazetteer, t.landing_lines, t.observations, output or work_dir(spark, "gazetteer"))


def _near(places: str, name: str) -> str:
    return f"""{name} AS (
  SELECT station, geonameid, country_code FROM (
    SELECT p.station, t.geonameid, t.country_code, row_number() OVER (PARTITION BY p.station ORDER BY km, t.geonameid) AS rn
    FROM positions p JOIN {places} t ON abs(p.latitude - t.latitude) < 0.226 AND t.feature_class = 'P' AND t.country_code <> '',
    LATERAL (SELECT 2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(t.latitude - p.latitude) / 2), 2) + cos(radians(p.latitude))
             * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - p.longitude) / 2), 2)))) AS km)
    WHERE km <= 25) WHERE rn = 1)"""


GAZETTEER_UPDATE_IMPACT_SQL = f"""WITH {PLACE_LINES_CTE},
versions AS (SELECT geonameid, latitude, longitude, feature_class, country_code, modification_date, 1 AS landed, file_name, line_no
             FROM landed WHERE geonameid IS NOT NULL
             UNION ALL SELECT geonameid, latitude, longitude, feature_class, country_code, modification_date, 0, NULL, NULL FROM gazetteer),
updated AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY geonameid ORDER BY modification_date DESC, landed DESC,
                           file_name DESC, line_no DESC) AS place FROM versions) WHERE place = 1),
positions AS (SELECT DISTINCT station, latitude, longitude FROM observations
              WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)),
{_near('gazetteer', 'old')},
{_near('updated', 'new')}
SELECT station, old.geonameid AS old_geonameid, old.country_code AS old_country, new.geonameid AS new_geonameid,
       new.country_code AS new_country, count(*) AS observations
FROM observations LEFT JOIN old USING (station) LEFT JOIN new USING (station)
WHERE old.country_code IS DISTINCT FROM new.country_code GROUP BY ALL"""
