"""Jobs over the feed's versions: the current version of every station-day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import versions
from ..sources.tables import TableSet

LATEST_ORDER_SQL = ("received_at DESC NULLS LAST, tmax DESC NULLS LAST, tmin DESC NULLS LAST, "
                    "prcp DESC NULLS LAST, snwd DESC NULLS LAST, snow DESC NULLS LAST, wesd DESC NULLS LAST, "
                    "station_name DESC NULLS LAST, elevation DESC NULLS LAST, latitude DESC NULLS LAST, "
                    "longitude DESC NULLS LAST")

LATEST_CTE = f"""latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station, observation_date ORDER BY {LATEST_ORDER_SQL}) AS rn
    FROM observations) WHERE rn = 1)"""


def latest_observation_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently received version of every station-day."""
    return versions.latest_versions(TableSet(spark, tables_dir).observations)


LATEST_OBSERVATION_VERSIONS_SQL = "WITH " + LATEST_CTE + " SELECT * FROM latest"
