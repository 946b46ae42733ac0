"""Cleaning and projection of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temperature import MISSING, null_if_missing
from ..schemas import (BOX_STATION_COLUMNS, GRID_STATION_COLUMNS, OBSERVATION_COLUMNS)


def clean_observations(observations: DataFrame, columns: tuple[str, ...] = ("tmax", "tmin"),
                       keep_received_at: bool = False, marker: int = MISSING) -> DataFrame:
    """Turn the missing-value marker into NULL in the given measures (tmax and tmin by
    default) and keep every row and every other value as delivered."""
    out = [null_if_missing(F.col(c), marker).alias(c) if c in columns else F.col(c)
           for c in OBSERVATION_COLUMNS]
    if keep_received_at:
        out.append(F.col("received_at"))
    return observations.select(*out)


def unique_stations(observations: DataFrame, column_order: list[str] = BOX_STATION_COLUMNS) -> DataFrame:
    """Distinct station rows.  A station id that moved or was renamed has several rows;
    numbers compare by value and NaN equals NaN (Spark normalises grouping keys)."""
    return observations.select(*column_order).distinct()


def usable_places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer points that can give a station a country: a non-empty country code.
    Keeps the modelled ground height ``dem``, the column the matching scores against."""
    return (gazetteer
            .where(F.col("country_code") != F.lit(""))
            .select("geonameid", "country_code", "latitude", "longitude", "dem"))


def grid_stations(observations: DataFrame) -> DataFrame:
    """Distinct station rows in the file profile's order (elevation last)."""
    return unique_stations(observations, GRID_STATION_COLUMNS)
