"""Current state of a feed that resends and corrects station-days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_midnight_seconds
from ..functions.temperature import valid_midpoint
from ..schemas import FEED_COLUMNS
from .climate import with_day

# Order that decides which delivery of a station-day is current: latest arrival first,
# then the remaining values (NULL lowest), so the choice never depends on row order.
VERSION_ORDER = ["received_at", "tmax", "tmin", "prcp", "snwd", "snow", "wesd",
                 "station_name", "elevation", "latitude", "longitude"]
KEY = ["station", "observation_date"]


def latest_versions(feed: DataFrame) -> DataFrame:
    """One row per (station, observation_date): the greatest by ``VERSION_ORDER``.

    ``max`` over a struct is an ordinary aggregate, so every task first reduces its own
    resends of a station-day and only the survivors cross the shuffle; a station whose
    whole record is resent nightly costs one row per day and task.
    """
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_v")
    return (feed.groupBy(*KEY).agg(best)
            .select(*[F.col(c) if c in KEY else F.col(f"_v.{c}").alias(c) for c in FEED_COLUMNS]))


def latest_temperatures(feed: DataFrame) -> DataFrame:
    """``latest_versions`` with the keys, tmax and tmin only.

    The arrival and these two already decide which temperatures win, so nothing else of
    the feed is read or shuffled.
    """
    best = F.max(F.struct(*VERSION_ORDER[:3])).alias("_v")
    return feed.groupBy(*KEY).agg(best).select(*KEY, F.col("_v.tmax").alias("tmax"), F.col("_v.tmin").alias("tmin"))


def revisions(feed: DataFrame, countries: DataFrame, days: int = 7) -> DataFrame:
    """Daily temperatures by country as first reported, ``days`` after the date began, and as they are now.

    One aggregate finds both versions of a station-day, so the feed is read and shuffled once.
    """
    dated = with_day(feed)
    fresh = F.unix_micros("received_at") < utc_midnight_seconds(F.date_add("day", days)) * 1_000_000
    version = F.struct(*VERSION_ORDER[:3])
    both = dated.groupBy("station", "day").agg(F.max(F.when(fresh, version)).alias("_first"), F.max(version).alias("_now"))
    means = both.select("station", F.col("day").alias("observation_date"), *[
        valid_midpoint(F.col(f"{v}.tmax"), F.col(f"{v}.tmin")).alias(v) for v in ("_first", "_now")])
    return (means.where("_first IS NOT NULL OR _now IS NOT NULL").join(countries, "station", "left").groupBy("country_code", "observation_date")
            .agg(F.count("_first").alias("first_stations"), F.avg("_first").alias("first_mean"), F.count("_now").alias("stations"), F.avg("_now").alias("mean"))
            .withColumn("revision", F.col("mean") - F.col("first_mean")))
