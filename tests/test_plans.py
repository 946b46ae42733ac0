"""Physical plans: no Cartesian product, nested-loop join or Python evaluation in the
batch jobs; scans read only the columns a job uses; small dimensions are broadcast."""

import contextlib
import io

import pytest

from wxatlas.plans import approx, box, climate, feed, grid, nearest, quality

JOBS = [
    box.clean_observations, box.unique_stations, box.usable_places, box.box_candidates, box.box_min_score,
    box.box_station_map, box.box_enriched, box.box_totals, box.box_by_date, box.by_calendar_day,
    box.country_totals_named, box.unmatched_stations, box.tied_station_matches, box.continent_rollup,
    grid.grid_candidates, grid.grid_station_map, grid.grid_enriched, grid.grid_detail, grid.grid_totals,
    quality.observation_validation_report, quality.duplicate_observations, quality.station_versions,
    quality.station_inventory, quality.top_reporting_stations, quality.gazetteer_validation,
    feed.latest_observation_versions, climate.country_month_climate, climate.country_year_trend,
    climate.country_warming_slope, climate.country_extreme_records, climate.station_daily_anomaly,
    climate.station_rolling_7day_mean, climate.heat_wave_runs, climate.frost_days_per_country_year,
    climate.country_daily_coverage, nearest.nearest_town, nearest.nearest_town_totals,
    nearest.nearest_town_by_date, nearest.profile_disagreement, nearest.place_density_cells,
    approx.approx_distinct_stations_per_country, approx.approx_tmax_quantiles_per_country,
    approx.approx_heavy_stations, approx.sampled_country_means, approx.temperature_outlier_flags,
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_forbidden_operators(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{job.__name__} plans {op}"


def test_totals_scan_reads_only_used_columns(spark, small_dir):
    text = plan_text(box.box_totals(spark, small_dir))
    obs_scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "tmax" in line]
    assert obs_scans, text
    for line in obs_scans:
        assert "prcp" not in line and "received_at" not in line and "snow" not in line


def test_station_map_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_text(box.box_enriched(spark, small_dir))


@pytest.mark.parametrize("job", [box.box_totals, grid.grid_totals, nearest.nearest_town_totals], ids=lambda j: j.__name__)
def test_totals_reduce_the_feed_before_its_join(spark, small_dir, job):
    text = plan_text(job(spark, small_dir), "simple")
    assert "partial_max(tmax" in text[text.index("Join"):]


def test_box_candidates_join_on_fine_blocks(spark, small_dir):
    text = plan_text(box.box_candidates(spark, small_dir), "simple")
    assert "_blat" in text and "_blon" in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(box.usable_places(spark, small_dir))
    assert "PushedFilters: [IsNotNull(country_code), Not(EqualTo(country_code,))]" in text
