"""Side-by-side reports of the three ways of giving stations a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports
from ..sources.tables import TableSet
from . import grid, nearest
from .box import BOX_TOTALS_SQL, box_enriched_of


def profile_totals_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: totals of the box matching, the grid matching and the nearest town,
    one row per country code seen by any of them (NULL for the unmatched group)."""
    t = TableSet(spark, tables_dir)
    return reports.side_by_side({
        "box": reports.temperature_summary(box_enriched_of(t.observations, t.gazetteer), ["country_code"]),
        "grid": grid.grid_totals(spark, tables_dir),
        "town": nearest.nearest_town_totals(spark, tables_dir),
    })


PROFILE_TOTALS_COMPARISON_SQL = f"""
WITH b AS ({BOX_TOTALS_SQL}), g AS ({grid.GRID_TOTALS_SQL}), n AS ({nearest.NEAREST_TOWN_TOTALS_SQL}),
k AS (SELECT country_code FROM b UNION SELECT country_code FROM g UNION SELECT country_code FROM n)
SELECT k.country_code, b.tmax, b.tmin, b.mean, g.tmax, g.tmin, g.mean, n.tmax, n.tmin, n.mean
FROM k LEFT JOIN b ON k.country_code IS NOT DISTINCT FROM b.country_code
       LEFT JOIN g ON k.country_code IS NOT DISTINCT FROM g.country_code
       LEFT JOIN n ON k.country_code IS NOT DISTINCT FROM n.country_code"""
