"""Climate summaries built on the enriched observations and on station-day series.

Station-day series come from the current version of each station-day, so a station
holds at most one row per calendar day of its record; the windows below that run over
one station therefore hold a bounded number of rows (days in the record) however many
resends the feed carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import observation_day
from ..functions.temperature import is_valid, midpoint
from .reports import temperature_summary

# A hot day reaches this maximum temperature (35.0 degrees in tenths of a degree).
HOT_TMAX = 350
MIN_RUN_DAYS = 3


def with_day(df: DataFrame, name: str = "day") -> DataFrame:
    """Add the real date of ``observation_date`` and drop rows that have none."""
    return df.withColumn(name, observation_day(F.col("observation_date"))).where(F.col(name).isNotNull())


def month_climate(enriched: DataFrame) -> DataFrame:
    """Per country and ``yyyy-MM``: extremes (int), mean midpoint and row count."""
    rows = with_day(enriched).withColumn("year_month", F.date_format("day", "yyyy-MM"))
    return temperature_summary(rows, ["country_code", "year_month"], as_double=False, with_rows=True)


def year_trend(enriched: DataFrame) -> DataFrame:
    """Yearly mean midpoint per country and its change from the previous reported year.
    The window over a country holds one row per year."""
    rows = (with_day(enriched)
            .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
            .withColumn("year", F.year("day")))
    yearly = rows.groupBy("country_code", "year").agg(F.avg(midpoint(F.col("tmax"), F.col("tmin"))).alias("mean"))
    w = Window.partitionBy("country_code").orderBy("year")
    return yearly.withColumn("change", F.col("mean") - F.lag("mean").over(w))


def warming_slope(trend: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean on year, for countries with two or more years."""
    return (trend.groupBy("country_code")
            .agg(F.regr_slope(F.col("mean"), F.col("year").cast("double")).alias("slope"),
                 F.count(F.lit(1)).alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .where(F.col("years") >= 2))


def extreme_records(enriched: DataFrame) -> DataFrame:
    """Where and when each country's highest tmax and lowest tmin were observed; ties go
    to the smallest station, then the smallest date string."""
    hot = F.min(F.when(F.col("tmax").isNotNull(), F.struct(
        (-F.col("tmax").cast("long")).alias("k"), F.col("station").alias("s"), F.col("observation_date").alias("d"))))
    cold = F.min(F.when(F.col("tmin").isNotNull(), F.struct(
        F.col("tmin").alias("k"), F.col("station").alias("s"), F.col("observation_date").alias("d"))))
    return (enriched.groupBy("country_code").agg(hot.alias("_h"), cold.alias("_c"))
            .select("country_code", (-F.col("_h.k")).cast("int").alias("max_tmax"),
                    F.col("_h.s").alias("max_station"), F.col("_h.d").alias("max_date"),
                    F.col("_c.k").alias("min_tmin"), F.col("_c.s").alias("min_station"), F.col("_c.d").alias("min_date")))


def valid_series(latest: DataFrame) -> DataFrame:
    """Station-days with a real date and both temperatures present, with their midpoint."""
    return (with_day(latest, "observation_day")
            .where(is_valid(F.col("tmax")) & is_valid(F.col("tmin")))
            .withColumn("mean", midpoint(F.col("tmax"), F.col("tmin"))))


def daily_anomaly(latest: DataFrame) -> DataFrame:
    """Each station-day's midpoint minus the station's average for the same calendar day."""
    series = valid_series(latest).withColumn("_md", F.date_format("observation_day", "MM-dd"))
    w = Window.partitionBy("station", "_md")
    return (series.withColumn("climatology", F.avg("mean").over(w))
            .select("station", F.col("observation_day").alias("observation_date"), "mean", "climatology",
                    (F.col("mean") - F.col("climatology")).alias("anomaly")))


def rolling_mean(latest: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-calendar-day mean midpoint of each station on each reported day."""
    rows = with_day(latest, "observation_day")
    valid_mid = F.when(is_valid(F.col("tmax")) & is_valid(F.col("tmin")), midpoint(F.col("tmax"), F.col("tmin")))
    rows = rows.withColumn("_mid", valid_mid).withColumn("_n", F.unix_date("observation_day"))
    w = Window.partitionBy("station").orderBy("_n").rangeBetween(-(days - 1), 0)
    return rows.select("station", F.col("observation_day").alias("observation_date"),
                       F.avg("_mid").over(w).alias("rolling_mean"),
                       F.count("_mid").over(w).cast("int").alias("days_used"))


def heat_wave_runs(latest: DataFrame, threshold: int = HOT_TMAX, min_days: int = MIN_RUN_DAYS) -> DataFrame:
    """Maximal runs of consecutive hot calendar days per station, at least ``min_days``
    long.  Hot days of one run share ``day number - rank``, which names the run."""
    hot = with_day(latest, "observation_day").where(is_valid(F.col("tmax")) & (F.col("tmax") >= threshold))
    w = Window.partitionBy("station").orderBy("observation_day")
    runs = hot.withColumn("_run", F.unix_date("observation_day") - F.row_number().over(w))
    return (runs.groupBy("station", "_run")
            .agg(F.min("observation_day").alias("start_date"), F.max("observation_day").alias("end_date"),
                 F.count(F.lit(1)).cast("int").alias("days"), F.max("tmax").alias("peak_tmax"))
            .where(F.col("days") >= min_days)
            .drop("_run"))


def frost_days(latest: DataFrame, station_countries: DataFrame) -> DataFrame:
    """Station-days and frost days (tmin below 0) per country and year; a station-day
    counts once for each distinct country of its station, or under NULL if none."""
    days = (with_day(latest, "observation_day").where(is_valid(F.col("tmin")))
            .select("station", F.year("observation_day").alias("year"), "tmin"))
    joined = days.join(station_countries, "station", "left")
    return (joined.groupBy("country_code", "year")
            .agg(F.count(F.lit(1)).alias("station_days"),
                 F.sum(F.when(F.col("tmin") < 0, 1).otherwise(0)).cast("long").alias("frost_days")))


def daily_coverage(enriched: DataFrame) -> DataFrame:
    """Distinct stations reporting a usable temperature per country and date string.
    The distinct (country, date, station) triples are formed first, map-side combined."""
    usable = enriched.where(F.col("tmax").isNotNull() | F.col("tmin").isNotNull())
    triples = usable.select("country_code", "observation_date", "station").distinct()
    return triples.groupBy("country_code", "observation_date").agg(F.count(F.lit(1)).alias("stations"))
