"""What a station's own record tells: where it stood when, which days it lacks, and how it compares with its neighbours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km, valid_position
from ..functions.temperature import is_valid
from .climate import valid_series, with_day
from .nearest import by_region

NEIGHBOUR_KM = 100.0


def position_history(latest: DataFrame) -> DataFrame:
    """Periods in which each station stayed in one place, without gap or overlap.

    A window holds one station's days, one row for each; only the days on which the position
    changes go on to the second one.
    """
    days = with_day(latest).where(valid_position(F.col("latitude"), F.col("longitude"))).select("station", "day", "latitude", "longitude")
    by_day = Window.partitionBy("station").orderBy("day")
    same = (F.lag("latitude").over(by_day) == F.col("latitude")) & (F.lag("longitude").over(by_day) == F.col("longitude"))
    starts = days.withColumn("_number", F.row_number().over(by_day)).withColumn("_all", F.count("*").over(Window.partitionBy("station")))
    starts = starts.withColumn("_same", F.coalesce(same, F.lit(False))).where("NOT _same")
    return starts.select("station", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"), "latitude", "longitude",
                         (F.lead("_number").over(by_day).cast("long")).alias("_next"), "_number", "_all").select(
        "station", "valid_from", "valid_to", "latitude", "longitude", (F.coalesce("_next", F.col("_all") + 1) - F.col("_number")).cast("long").alias("days"))


def coverage_gaps(latest: DataFrame) -> DataFrame:
    """station, first and last missing day of every run of days without a row between two days that have one."""
    days = with_day(latest).select("station", "day")
    before = F.lag("day").over(Window.partitionBy("station").orderBy("day"))
    return (days.withColumn("_before", before).where(F.datediff("day", "_before") > 1)
            .select("station", F.date_add("_before", 1).alias("first_missing"), F.date_sub("day", 1).alias("last_missing")))


def coverage(latest: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per station: its range of dates, the days reported and missing in it, and the gaps."""
    usable = F.count_if(is_valid(F.col("tmax")) & is_valid(F.col("tmin")))
    reported = with_day(latest).groupBy("station").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").alias("reported_days"), usable.alias("usable_days"))
    missing = (F.datediff("last_missing", "first_missing") + 1).cast("long")
    runs = gaps.groupBy("station").agg(F.count("*").alias("gaps"), F.max(missing).alias("longest_gap"), F.sum(missing).alias("missing_days"))
    return reported.join(runs, "station", "left").select(
        "station", "first_date", "last_date", "reported_days", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("missing_days", "gaps", "longest_gap")], "usable_days")


def neighbour_differences(latest: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """Each station-day's mean temperature beside the average of all others of that day within ``km``.

    The join is on date and region of space together, so a task compares only rows of one day
    that stand close.  A row is compared in its own region alone, to which the rows just outside
    are lent: its neighbours are summed where they meet it, without a further shuffle.
    """
    days = valid_series(latest).where(valid_position(F.col("latitude"), F.col("longitude"))).select(
        "station", F.unix_date("observation_day").alias("day"), "latitude", "longitude", "mean")
    others = by_region(days, km, around=True).select("day", "region", *[F.col(c).alias(f"_{c}") for c in ("station", "latitude", "longitude", "mean")])
    close = F.abs(F.col("latitude") - F.col("_latitude")) <= math.degrees(km / EARTH_RADIUS_KM) + 1e-6  # cheaper than the distance
    pairs = by_region(days, km).join(others, ["day", "region"]).where(
        close & (F.col("station") != F.col("_station"))
        & (great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude")) <= km))
    return (pairs.groupBy("day", "region", "station")
            .agg(F.first("mean").alias("mean"), F.count("*").alias("neighbours"), F.avg("_mean").alias("neighbour_mean"))
            .select("station", F.date_from_unix_date("day").alias("observation_date"), "mean", "neighbours", "neighbour_mean",
                    (F.col("mean") - F.col("neighbour_mean")).alias("difference")))
