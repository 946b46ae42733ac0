"""Approximate and sampled summaries, and the learned station models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, box, models, prepare, versions
from ..operators.joins import materialize
from ..sources.tables import TableSet
from .box import box_enriched_of, box_map_of
from .sql_common import BOX_CTES

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 17


def approx_distinct_stations_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stations reporting in each country."""
    t = TableSet(spark, tables_dir)
    return approx.distinct_stations_per_country(box_enriched_of(t.observations, t.gazetteer))


APPROX_DISTINCT_STATIONS_PER_COUNTRY_SQL = BOX_CTES + """
SELECT country_code, count(DISTINCT station) AS stations FROM box_enriched GROUP BY country_code"""


def approx_tmax_quantiles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of daily maximum temperature per country."""
    t = TableSet(spark, tables_dir)
    return approx.tmax_quantiles(box_enriched_of(t.observations, t.gazetteer))


def approx_heavy_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids holding at least one percent of the observation rows."""
    return approx.heavy_stations(TableSet(spark, tables_dir).observations)


APPROX_HEAVY_STATIONS_SQL = """
SELECT station, count(*) AS rows FROM observations GROUP BY station
HAVING count(*) >= 0.01 * (SELECT count(*) FROM observations)"""


def sampled_country_means(spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """Per-country mean temperature from a random sample of the observations, with the
    sample size and a 95% interval; the box map comes from all observations."""
    t = TableSet(spark, tables_dir)
    station_map = box_map_of(t.observations, t.gazetteer)
    sample = prepare.clean_observations(t.observations.sample(fraction=fraction, seed=seed))
    return approx.sampled_means(box.attach_box_country(sample, station_map, materialized=True), fraction)


def _days(spark, tables_dir) -> DataFrame:
    return materialize(models.station_days(versions.latest_versions(TableSet(spark, tables_dir).observations)))


def impute_missing_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days with missing temperatures filled from the station and its neighbours."""
    days = _days(spark, tables_dir)
    fitted = materialize(models.fit_station_months(days))
    return models.impute(days, fitted, materialize(models.neighbour_pairs(days)))


def temperature_outlier_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-days scored against the station's own monthly distribution, flagged."""
    return models.outlier_flags(_days(spark, tables_dir))
