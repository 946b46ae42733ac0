"""Averages that a changing or uneven network of stations does not distort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import valid_position
from ..functions.temperature import null_if_missing
from .climate import valid_series, with_day


def monthly_departures(latest: DataFrame) -> DataFrame:
    """Each station's monthly means less its own normal for that month of the year.

    A window holds one station's means of one calendar month: a row for each year.
    """
    monthly = valid_series(latest).groupBy("station", F.year("observation_day").alias("year"), F.month("observation_day").alias("month")).agg(F.avg("mean").alias("mean"))
    years = Window.partitionBy("station", "month")
    return (monthly.withColumn("_years", F.count("*").over(years)).withColumn("departure", F.col("mean") - F.avg("mean").over(years))
            .where("_years > 1").select("station", "year", "month", "departure"))


def temperature_index(departures: DataFrame, countries: DataFrame) -> DataFrame:
    """Average departure of each country and year, every monthly mean weighing the same.

    Stations are reduced to one row a year before their country joins them.
    """
    yearly = departures.groupBy("station", "year").agg(F.sum("departure").alias("total"), F.count("*").alias("months"))
    return (yearly.join(countries, "station", "left").groupBy("country_code", "year")
            .agg((F.sum("total") / F.sum("months")).alias("departure"), F.count("*").alias("stations")))


def monthly_cells(latest: DataFrame) -> DataFrame:
    """Mean temperature of one-degree cells by month; each station in a cell weighs the same."""
    lat, lon = F.floor("latitude").cast("int"), F.floor("longitude").cast("int")
    days = valid_series(latest).where(valid_position(F.col("latitude"), F.col("longitude")))
    own = (days.groupBy(F.when(lat == 90, 89).otherwise(lat).alias("lat_cell"), F.when(lon == 180, -180).otherwise(lon).alias("lon_cell"),
                        F.date_format("observation_day", "yyyy-MM").alias("year_month"), "station").agg(F.avg("mean").alias("mean")))
    return own.groupBy("lat_cell", "lon_cell", "year_month").agg(F.avg("mean").alias("mean"), F.count("*").alias("stations"))


def precipitation_totals(latest: DataFrame, countries: DataFrame) -> DataFrame:
    """Sums of precipitation, snowfall and snow depth by country and year, with the days behind each.

    A station in several countries counts in each.  Stations are reduced to one row a year first.
    """
    measures = ("prcp", "snow", "snwd")
    values = [null_if_missing(F.col(c)) for c in measures]
    yearly = with_day(latest).groupBy("station", F.year("day").alias("year")).agg(
        *[F.sum(v).alias(c) for v, c in zip(values, measures)], *[F.count(v).alias(f"{c}_days") for v, c in zip(values, measures)])
    return yearly.join(countries, "station", "left").groupBy("country_code", "year").agg(
        *[F.sum(c).alias(c) for c in (*measures, *[f"{m}_days" for m in measures])])
