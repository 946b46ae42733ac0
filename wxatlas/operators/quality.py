"""Data-quality rules over the observation feed and the gazetteer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import observation_day
from ..functions.geo import valid_position
from ..functions.temperature import MISSING, is_valid
from ..schemas import FEED_COLUMNS, MEASURES
from .joins import broadcast_if_small

PADDED = r"^\s|\s$"


def _bad_date() -> Column:
    return observation_day(F.col("observation_date")).isNull()


def _bad_position() -> Column:
    return ~valid_position(F.col("latitude"), F.col("longitude"))


def observation_rules() -> list[tuple[str, Column]]:
    """The row-level rules, each a boolean column that is true for a failing row."""
    tmax, tmin = F.col("tmax"), F.col("tmin")
    elevation = F.col("elevation")
    return [
        ("bad_date", _bad_date()),
        ("missing_tmax", ~is_valid(tmax)),
        ("missing_tmin", ~is_valid(tmin)),
        ("tmax_below_tmin", is_valid(tmax) & is_valid(tmin) & (tmax < tmin)),
        ("bad_position", _bad_position()),
        ("missing_elevation", elevation.isNull() | F.isnan(elevation) | (elevation == F.lit(float(MISSING)))),
        ("padded_name", F.coalesce(F.col("station_name").rlike(PADDED), F.lit(False))),
    ]


def _rule_rows(totals: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of per-rule counts into one row per rule."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {pairs}) AS (rule, failing_rows)"))


def observation_validation_report(observations: DataFrame) -> DataFrame:
    """Number of rows failing each rule.  Equal rows are first collapsed with their count
    (one shuffle, combined map-side), so the repeated-row rule and all the others come
    from the same pass."""
    rules = observation_rules()
    grouped = observations.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    sums = [F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long").alias(name)
            for name, cond in rules]
    sums.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("repeated_row"))
    return _rule_rows(grouped.agg(*sums), [n for n, _ in rules] + ["repeated_row"])


def quarantine_reason() -> Column:
    """``bad_date``, else ``bad_position``, else NULL for a usable row."""
    return F.when(_bad_date(), F.lit("bad_date")).when(_bad_position(), F.lit("bad_position"))


def duplicate_station_days(observations: DataFrame) -> DataFrame:
    """Station-days delivered more than once: row count, distinct rows, and whether the
    copies disagree in any measure (NULL against a value is a difference)."""
    exact = observations.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    measures = F.struct(*[F.col(m) for m in MEASURES])
    return (exact.groupBy("station", "observation_date")
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 (~F.min(measures).eqNullSafe(F.max(measures))).alias("conflicting"))
            .where(F.col("rows") > 1))


def station_versions(observations: DataFrame) -> DataFrame:
    """Station ids seen under more than one (name, elevation, latitude, longitude)."""
    versions = observations.select("station", "station_name", "elevation", "latitude", "longitude").distinct()
    good_position = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() \
        & ~F.isnan("latitude") & ~F.isnan("longitude")
    return (versions.groupBy("station")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("station_name").alias("names"),
                 F.count_distinct(F.when(good_position, F.struct("latitude", "longitude"))).alias("positions"))
            .where(F.col("versions") > 1))


def station_inventory(observations: DataFrame) -> DataFrame:
    """Per station id: rows, first and last real date, share of usable tmax values."""
    day = observation_day(F.col("observation_date"))
    return (observations.groupBy("station")
            .agg(F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date"),
                 (F.sum(F.when(is_valid(F.col("tmax")), 1).otherwise(0)) / F.count(F.lit(1))).alias("tmax_share")))


def top_reporting_stations(observations: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` station ids with most rows (ties by id), ranked 1..k.  The per-station
    counts are combined map-side; only the top ``k`` reach the final ordering."""
    counts = observations.groupBy("station").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("station").asc()).limit(k)
    # the ranking window runs over at most k rows
    w = Window.orderBy(F.col("rows").desc(), F.col("station").asc())
    return top.select(F.row_number().over(w).alias("rank"), "station", "rows")


def gazetteer_validation(gazetteer: DataFrame, country_info: DataFrame) -> DataFrame:
    """Number of gazetteer rows failing each rule that matters for country matching."""
    codes = broadcast_if_small(country_info.select(F.col("country_code").alias("_known")).distinct())
    g = gazetteer.join(codes, gazetteer["country_code"] == codes["_known"], "left")
    code, dem, name = F.col("country_code"), F.col("dem"), F.col("name")
    mod = F.col("modification_date")
    bad_mod = mod.isNull() | ~F.coalesce(
        mod.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(mod, "yyyy-MM-dd").isNotNull(), F.lit(False))
    rules = [
        ("null_country", code.isNull()),
        ("blank_country", code == F.lit("")),
        ("unknown_country", (code != F.lit("")) & F.col("_known").isNull()),
        ("missing_dem", dem.isNull() | (dem == F.lit(MISSING))),
        ("bad_position", _bad_position()),
        ("padded_name", F.coalesce(name.rlike(PADDED), F.lit(False))),
        ("bad_modification_date", bad_mod),
    ]
    per_id = g.groupBy("geonameid").agg(
        *[F.sum(F.when(c, 1).otherwise(0)).alias(n) for n, c in rules], F.count(F.lit(1)).alias("_n"))
    sums = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n, _ in rules]
    sums.append(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_id"))
    names = [n for n, _ in rules]
    ordered = names[:6] + ["duplicate_id", "bad_modification_date"]
    return _rule_rows(per_id.agg(*sums), ordered)
