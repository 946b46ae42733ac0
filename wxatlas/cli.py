"""Run one job from the command line, e.g. with spark-submit:

    spark-submit run_job.py box_totals --tables /data/weather --output /data/out/box_totals

The job reads the parquet tables of ``--tables`` (observations.parquet, gazetteer.parquet,
country_info.parquet, landing_lines.parquet) and writes its result to ``--output``.

A job that takes in what arrived keeps its tables and its progress in ``--target``, where the
next run continues:

    spark-submit run_job.py nightly_country_report --tables /data/weather --target /data/nightly --output /data/out/report

The two whole jobs also run on delivered delimited files:

    spark-submit run_job.py files-grid --weather W.csv --places P.txt --output /out/grid
    spark-submit run_job.py files-box --weather W.csv --places P.txt --output /out/db --database weather
"""

from __future__ import annotations

import argparse
import inspect

from .plans import (approx, box, climate, compare, feed, file_jobs, grid, impacts, incremental, indices, landing,
                    nearest, nightly, places, quality, stations, table_jobs)
from .session import build_session
from .streaming import landing as landed_files
from .streaming import queries as streams

JOBS = {
    f.__name__: f for f in [
        box.clean_observations, box.unique_stations, box.usable_places, box.box_candidates, box.box_min_score,
        box.box_station_map, box.box_enriched, box.box_totals, box.box_by_date, box.by_calendar_day,
        box.country_totals_named, box.unmatched_stations, box.tied_station_matches, box.continent_rollup,
        grid.grid_candidates, grid.grid_station_map, grid.grid_enriched, grid.grid_detail, grid.grid_totals,
        grid.grid_by_date, compare.profile_totals_comparison,
        quality.observation_validation_report, quality.quarantine_bad_observations,
        quality.duplicate_observations, quality.station_versions, quality.station_inventory,
        quality.top_reporting_stations, quality.gazetteer_validation, feed.latest_observation_versions,
        climate.country_month_climate, climate.country_year_trend, climate.country_warming_slope,
        climate.country_extreme_records, climate.station_daily_anomaly, climate.station_rolling_7day_mean,
        climate.heat_wave_runs, climate.frost_days_per_country_year, climate.country_daily_coverage,
        nearest.nearest_town, nearest.nearest_town_totals, nearest.nearest_town_by_date,
        nearest.profile_disagreement, nearest.nearest_town_expanding_radius, nearest.station_country_by_places,
        nearest.station_site_clusters, nearest.place_density_cells,
        file_jobs.unique_stations_job, file_jobs.station_country_job, file_jobs.region_temperature_job,
        file_jobs.grid_workflow, file_jobs.stage_round_trip, table_jobs.box_workflow, table_jobs.box_rerun_append,
        landing.weather_ingest_text, landing.gazetteer_ingest_text, landing.landing_to_country_totals,
        nightly.nightly_country_report, nightly.merge_observations_upsert, incremental.export_observations_by_year,
        stations.station_position_history, stations.station_coverage_gaps, stations.neighbour_temperature_check,
        stations.country_match_accuracy, indices.country_temperature_index, indices.monthly_temperature_grid,
        impacts.country_drought_index, impacts.population_heat_exposure, impacts.report_revisions,
        indices.country_precipitation_totals, indices.grid_by_calendar_day, places.gazetteer_update_impact,
        landing.landing_file_audit, landed_files.stream_landed_files,
        streams.stream_clean_observations, streams.stream_country_totals, streams.stream_by_date_late_cutoff,
        streams.stream_dedup_deliveries, streams.stream_latest_versions, streams.stream_arrival_lateness,
        streams.stream_new_stations, approx.approx_distinct_stations_per_country,
        approx.approx_tmax_quantiles_per_country, approx.approx_heavy_stations, approx.sampled_country_means,
        approx.impute_missing_temperatures, approx.temperature_outlier_flags,
    ]
}
JOBS["resumable_clean_load"] = incremental.resumable_clean_load_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a wxatlas job.")
    parser.add_argument("job", choices=sorted(JOBS) + ["files-grid", "files-box"])
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--weather", help="delivered comma-delimited observation file(s)")
    parser.add_argument("--places", help="delivered tab-delimited gazetteer file(s)")
    parser.add_argument("--database", default="weather", help="database name of files-box")
    parser.add_argument("--output", required=True, help="output folder (replaced), or root of the job's folders")
    parser.add_argument("--target", help="folder in which a job that takes in arrivals continues")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    if args.job.startswith("files-") and not (args.weather and args.places):
        parser.error("--weather and --places are required for this job")
    spark = build_session(shuffle_partitions=args.shuffle_partitions or 200)
    if args.job == "files-grid":
        file_jobs.run_file_job_on_files(spark, args.weather, args.places, file_jobs.FileJobFolders.under(args.output))
        return
    if args.job == "files-box":
        table_jobs.run_box_job_on_files(spark, args.weather, args.places, args.database, args.output, args.format)
        return
    if not args.tables:
        parser.error("--tables is required for this job")
    job = JOBS[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error("this job does not continue from a --target")
    result = job(spark, args.tables, target=args.target) if args.target else job(spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
