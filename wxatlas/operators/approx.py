"""Summaries whose answer may carry a bounded error in exchange for less work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temperature import midpoint

# Relative rank error of the quantile sketch is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def distinct_stations_per_country(enriched: DataFrame) -> DataFrame:
    """Distinct station ids per country.

    Station ids are few next to observation rows, so the distinct (country, station)
    pairs — combined map-side before the shuffle — are as cheap to carry as one
    cardinality sketch per country per task, and the count is exact (an exact count is
    within any error bound, and small groups need it).
    """
    pairs = enriched.select("country_code", "station").distinct()
    return pairs.groupBy("country_code").agg(F.count(F.lit(1)).alias("stations"))


def tmax_quantiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of tmax per country from a mergeable quantile sketch
    (one per group and task); each answer is a value of the group within
    ``n / accuracy`` ranks of the exact one."""
    q = F.percentile_approx(F.col("tmax"), [0.5, 0.9], accuracy)
    return (enriched.groupBy("country_code").agg(q.alias("_q"))
            .select("country_code", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))


def heavy_stations(observations: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Station ids holding at least ``share`` of all rows, with their row counts.

    Counts per station are combined map-side; the total is a separate global count (a
    single number), so no step gathers the per-station list into one task.
    """
    total = observations.count()
    counts = observations.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= F.lit(share * total))


def sampled_means(enriched_sample: DataFrame, fraction: float) -> DataFrame:
    """Per-country mean midpoint of a sample with its size and a 95% normal interval."""
    mid = midpoint(F.col("tmax"), F.col("tmin"))
    return (enriched_sample.groupBy("country_code")
            .agg(F.avg(mid).alias("mean"), F.count(mid).alias("sampled_rows"),
                 (F.lit(1.96) * F.stddev_samp(mid) / F.sqrt(F.count(mid))).alias("ci95"))
            .withColumn("fraction", F.lit(float(fraction))))
