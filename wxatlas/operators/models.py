"""Models learned from the stations' own records: gap filling and outlier flags.

Both are fitted with grouped aggregates (per station and calendar month) and applied
with joins, so training and scoring are ordinary distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temperature import is_valid
from .climate import with_day
from .nearest import pairs_within

NEIGHBOUR_KM = 100.0
OUTLIER_LIMIT = 6.0
MIN_TRAINING_DAYS = 10
# Scale factor that turns a median absolute deviation into a normal standard deviation.
MAD_TO_SD = 1.4826


def station_days(latest: DataFrame) -> DataFrame:
    """Station-days with a real date, month, and temperatures (NULL for missing)."""
    days = with_day(latest, "observation_day")
    return days.select("station", "observation_day", F.month("observation_day").alias("month"),
                       F.when(is_valid(F.col("tmax")), F.col("tmax")).alias("tmax"),
                       F.when(is_valid(F.col("tmin")), F.col("tmin")).alias("tmin"),
                       "latitude", "longitude")


def fit_station_months(days: DataFrame) -> DataFrame:
    """Per station and calendar month, over days that have both values: the means of
    tmax and tmin, and the within-month sums of squares and cross-products used to
    pool a slope over all station-months."""
    both = days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    n = F.count(F.lit(1))
    return both.groupBy("station", "month").agg(
        F.avg("tmax").alias("m_tmax"), F.avg("tmin").alias("m_tmin"),
        (F.covar_pop("tmax", "tmin") * n).alias("s_xy"),
        (F.var_pop("tmin") * n).alias("s_tmin"), (F.var_pop("tmax") * n).alias("s_tmax"),
        n.alias("m_days"))


def pooled_slopes(fitted: DataFrame) -> tuple[float, float]:
    """Least-squares slopes of tmax on tmin and of tmin on tmax within station-months,
    pooled over all of them (two numbers, so a single-row result)."""
    row = fitted.agg(F.sum("s_xy").alias("xy"), F.sum("s_tmin").alias("xx"), F.sum("s_tmax").alias("yy")).first()
    xy, xx, yy = (row.xy or 0.0), (row.xx or 0.0), (row.yy or 0.0)
    return (xy / xx if xx > 0 else 0.0), (xy / yy if yy > 0 else 0.0)


def neighbour_pairs(days: DataFrame, km: float = NEIGHBOUR_KM) -> DataFrame:
    """(station, neighbour) pairs of distinct ids whose positions lie within ``km``."""
    positions = days.select("station", "latitude", "longitude").distinct()
    other = positions.select(F.col("station").alias("neighbour"), F.col("latitude").alias("_plat"),
                             F.col("longitude").alias("_plon"))
    return (pairs_within(positions, other, km).where(F.col("station") != F.col("neighbour"))
            .select("station", "neighbour").distinct())


def impute(days: DataFrame, fitted: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Fill missing temperatures of station-days.

    One side missing: the station's monthly mean of that side, moved by the pooled
    within-month slope times the other side's departure from its monthly mean.  Both missing: the
    station's monthly means, moved by the average same-day departure of its neighbours
    from their own monthly means (just the monthly means without neighbours).  A station
    without a complete day in that calendar month takes its neighbours' average of the day.
    Values keep the input unit and are rounded to it; a filled value never puts tmax below
    tmin.
    """
    b_tmax, b_tmin = pooled_slopes(fitted)
    d = days.join(fitted, ["station", "month"], "left")
    one_max = F.col("m_tmax") + F.lit(b_tmax) * (F.col("tmin") - F.col("m_tmin"))
    one_min = F.col("m_tmin") + F.lit(b_tmin) * (F.col("tmax") - F.col("m_tmax"))
    lacks_max, lacks_min, unfitted = F.col("tmax").isNull(), F.col("tmin").isNull(), F.col("m_tmax").isNull()
    asking = d.where((lacks_max & lacks_min) | ((lacks_max | lacks_min) & unfitted)).select("station", "observation_day").distinct()
    nb_days = (days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
               .join(fitted, ["station", "month"])
               .select(F.col("station").alias("neighbour"), "observation_day", F.col("tmax").alias("n_tmax"), F.col("tmin").alias("n_tmin"),
                       (F.col("tmax") - F.col("m_tmax")).alias("d_tmax"), (F.col("tmin") - F.col("m_tmin")).alias("d_tmin")))
    departures = (asking.join(neighbours, "station")
                  .join(nb_days, ["neighbour", "observation_day"])
                  .groupBy("station", "observation_day")
                  .agg(F.avg("d_tmax").alias("e_tmax"), F.avg("d_tmin").alias("e_tmin"),
                       F.avg("n_tmax").alias("a_tmax"), F.avg("n_tmin").alias("a_tmin")))
    out = d.join(departures, ["station", "observation_day"], "left")
    both_max = F.col("m_tmax") + F.coalesce(F.col("e_tmax"), F.lit(0.0))
    both_min = F.col("m_tmin") + F.coalesce(F.col("e_tmin"), F.lit(0.0))
    fill_max = F.round(F.coalesce(one_max, both_max, F.col("a_tmax"))).cast("int")
    fill_min = F.round(F.coalesce(one_min, both_min, F.col("a_tmin"))).cast("int")
    # greatest and least skip a NULL, so a side that can't be filled must stay NULL
    tmax = F.when(~lacks_max, F.col("tmax")).when(fill_max.isNotNull(), F.greatest(fill_max, F.coalesce("tmin", fill_min)))
    tmin = F.when(~lacks_min, F.col("tmin")).when(fill_min.isNotNull(), F.least(fill_min, F.coalesce("tmax", fill_min)))
    method = (F.when(~lacks_max & ~lacks_min, F.lit("observed"))
              .when(unfitted & F.col("a_tmax").isNull(), F.lit("none"))
              .when(unfitted | (lacks_max & lacks_min & F.col("e_tmax").isNotNull()), F.lit("neighbours"))
              .otherwise(F.lit("station_month")))
    return out.select("station", F.col("observation_day").alias("observation_date"),
                      tmax.alias("tmax"), tmin.alias("tmin"),
                      (lacks_max & tmax.isNotNull()).alias("tmax_imputed"),
                      (lacks_min & tmin.isNotNull()).alias("tmin_imputed"),
                      method.alias("method"))


def outlier_flags(days: DataFrame, limit: float = OUTLIER_LIMIT, min_days: int = MIN_TRAINING_DAYS) -> DataFrame:
    """Robust z-scores of tmax and tmin against the station's own values in the same
    calendar month (median and median absolute deviation, from mergeable quantile
    sketches), and a flag for a score beyond ``limit``, or tmax below tmin."""
    def robust(col: str) -> DataFrame:
        valid = days.where(F.col(col).isNotNull())
        centre = valid.groupBy("station", "month").agg(
            F.percentile_approx(col, 0.5, 10_000).alias(f"{col}_median"), F.count(F.lit(1)).alias(f"{col}_days"))
        dev = (valid.join(centre, ["station", "month"])
               .groupBy("station", "month")
               .agg(F.percentile_approx(F.abs(F.col(col) - F.col(f"{col}_median")), 0.5, 10_000).alias(f"{col}_mad")))
        return centre.join(dev, ["station", "month"])

    scored = days.join(robust("tmax"), ["station", "month"], "left").join(robust("tmin"), ["station", "month"], "left")

    def z(col: str):
        spread = F.greatest(F.col(f"{col}_mad") * F.lit(MAD_TO_SD), F.lit(1.0))
        return F.when(F.col(f"{col}_days") >= min_days, (F.col(col) - F.col(f"{col}_median")) / spread)

    scored = scored.withColumn("tmax_score", z("tmax")).withColumn("tmin_score", z("tmin"))
    reason = (F.when(F.col("tmax") < F.col("tmin"), F.lit("tmax_below_tmin"))
              .when(F.abs(F.col("tmax_score")) > limit, F.lit("tmax_unusual"))
              .when(F.abs(F.col("tmin_score")) > limit, F.lit("tmin_unusual")))
    return scored.select("station", F.col("observation_day").alias("observation_date"), "tmax", "tmin",
                         "tmax_score", "tmin_score", reason.alias("reason"), reason.isNotNull().alias("flagged"))
