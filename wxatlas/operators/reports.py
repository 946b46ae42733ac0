"""Temperature reports: maximum, minimum and mean per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temperature import MISSING, midpoint


def temperature_summary(enriched: DataFrame, keys: list, as_double: bool = True,
                        with_rows: bool = False) -> DataFrame:
    """Group rows with NULL for missing temperatures and report the largest tmax, the
    smallest tmin and the mean midpoint over rows with both sides present.

    A group with no valid value of a measure gets NULL for it; every row counts once.
    All three are algebraic aggregates, so a hot group is combined map-side.
    """
    tmax, tmin = F.max("tmax"), F.min("tmin")
    if as_double:
        tmax, tmin = tmax.cast("double"), tmin.cast("double")
    aggs = [tmax.alias("tmax"), tmin.alias("tmin"),
            F.avg(midpoint(F.col("tmax"), F.col("tmin"))).alias("mean")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    return enriched.groupBy(*keys).agg(*aggs)


def temperature_parts(clean: DataFrame, keys: list) -> DataFrame:
    """Temperatures per group in parts that larger groups can combine.

    Reducing the feed to one row per station before its country is joined keeps the feed
    itself out of the join, however many rows one station holds.
    """
    middle = midpoint(F.col("tmax"), F.col("tmin"))
    return clean.groupBy(*keys).agg(F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"), F.sum(middle).alias("middle_sum"),
                                    F.count(middle).alias("middle_rows"), F.count(F.lit(1)).alias("rows"))


def combined_measures(as_double: bool = True) -> list:
    """Aggregates over ``temperature_parts`` that equal ``temperature_summary`` of their rows."""
    tmax, tmin = F.max("tmax"), F.min("tmin")
    if as_double:
        tmax, tmin = tmax.cast("double"), tmin.cast("double")
    return [tmax.alias("tmax"), tmin.alias("tmin"), F.try_divide(F.sum("middle_sum"), F.sum("middle_rows")).alias("mean")]


def grid_totals(detail: DataFrame, marker: int = MISSING) -> DataFrame:
    """Per-country totals of the detail report: each measure over its own valid values
    (marker excluded); a country lacking any valid tmax, tmin or mean is dropped."""
    m = F.lit(float(marker))
    return (detail.groupBy("country_code")
            .agg(F.max(F.when(F.col("tmax") != m, F.col("tmax"))).alias("tmax"),
                 F.min(F.when(F.col("tmin") != m, F.col("tmin"))).alias("tmin"),
                 F.avg(F.when(F.col("mean") != m, F.col("mean"))).alias("mean"))
            .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("mean").isNotNull()))


def grid_by_date(detail: DataFrame, marker: int = MISSING) -> DataFrame:
    """Per country and date of the detail report, each measure over its own valid values;
    a group lacking any valid tmax, tmin or mean is dropped, as in the totals."""
    m = F.lit(float(marker))
    return (detail.groupBy("country_code", "observation_date")
            .agg(F.max(F.when(F.col("tmax") != m, F.col("tmax"))).alias("tmax"),
                 F.min(F.when(F.col("tmin") != m, F.col("tmin"))).alias("tmin"),
                 F.avg(F.when(F.col("mean") != m, F.col("mean"))).alias("mean"))
            .where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("mean").isNotNull()))


def side_by_side(named_totals: dict[str, DataFrame]) -> DataFrame:
    """Full outer join of several per-country totals on the country code (NULL matching
    NULL), each measure prefixed with its name.  Inputs have one row per country."""
    out = None
    for name, totals in named_totals.items():
        t = totals.select(F.col("country_code").alias(f"_{name}_cc"),
                          *[F.col(c).alias(f"{name}_{c}") for c in ("tmax", "tmin", "mean")])
        if out is None:
            out = t.withColumn("country_code", F.col(f"_{name}_cc"))
        else:
            out = (out.join(t, out["country_code"].eqNullSafe(t[f"_{name}_cc"]), "full")
                   .withColumn("country_code", F.coalesce(F.col("country_code"), F.col(f"_{name}_cc"))))
    keep = ["country_code"] + [f"{n}_{c}" for n in named_totals for c in ("tmax", "tmin", "mean")]
    return out.select(*keep)
