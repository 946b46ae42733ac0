"""Whole jobs: text stages, file-to-file and table-based jobs, landing lines, batch loads."""

import os
import tempfile

import pytest

from wxatlas.plans import box, feed, file_jobs, grid, incremental, nightly, table_jobs
from wxatlas.plans.sql_common import GRID_CTES
from wxatlas.sources.tables import TableSet

from .oracle import assert_same_rows, check_query, duck

UNIQUE_GRID_SQL = "SELECT DISTINCT station, station_name, latitude, longitude, elevation FROM observations"


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_file_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    check_query(spark, folder, file_jobs.unique_stations_job, UNIQUE_GRID_SQL)
    check_query(spark, folder, file_jobs.station_country_job, GRID_CTES + "SELECT * FROM grid_station_map")
    check_query(spark, folder, file_jobs.region_temperature_job, grid.GRID_TOTALS_SQL)
    check_query(spark, folder, file_jobs.grid_workflow, grid.GRID_TOTALS_SQL)


def test_file_job_writes_detail_and_reruns(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    folders = file_jobs.FileJobFolders.under(tempfile.mkdtemp(prefix="wxatlas-filejob-"))
    file_jobs.run_file_job(spark, t.observations, t.gazetteer, folders)
    file_jobs.run_file_job(spark, t.observations, t.gazetteer, folders)
    assert_same_rows(file_jobs.read_detail(spark, folders).collect(),
                     duck(odd_dir, GRID_CTES + "SELECT * FROM grid_detail"), "detail")
    for path in (folders.stations, folders.station_map, folders.detail, folders.totals):
        assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_file_job_missing_input_keeps_outputs(spark, small_dir):
    t = TableSet(spark, small_dir)
    folders = file_jobs.FileJobFolders.under(tempfile.mkdtemp(prefix="wxatlas-filejob-"))
    file_jobs.run_file_job(spark, t.observations, t.gazetteer, folders)
    before = sorted(os.listdir(folders.totals))
    with pytest.raises(Exception):
        missing = spark.read.parquet(os.path.join(small_dir, "no_such_table.parquet"))
        file_jobs.run_file_job(spark, missing, t.gazetteer, folders)
    assert sorted(os.listdir(folders.totals)) == before


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stage_round_trip_is_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    back = file_jobs.stage_round_trip(spark, folder)
    assert back.columns == box.box_station_map(spark, folder).columns
    left = sorted(map(repr, back.collect()))
    right = sorted(map(repr, box.box_station_map(spark, folder).collect()))
    assert left == right


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_table_job(spark, request, which):
    folder = request.getfixturevalue(which)
    check_query(spark, folder, table_jobs.box_workflow, box.BOX_TOTALS_SQL)
    rerun = table_jobs.box_rerun_append(spark, folder).collect()
    expected = duck(folder, box.BOX_TOTALS_SQL)
    assert_same_rows(rerun, expected + expected, "rerun")


def test_table_job_side_tables(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    database = "wxatlas_side_tables_test"
    table_jobs.run_box_job(spark, t.observations, t.gazetteer, database, tempfile.mkdtemp(prefix="wxatlas-db-"))
    for table, sql in [("observations", box.CLEAN_OBSERVATIONS_SQL), ("unique_stations", box.UNIQUE_STATIONS_SQL),
                       ("candidates", box.BOX_CANDIDATES_SQL), ("station_map", box.BOX_STATION_MAP_SQL),
                       ("enriched", box.BOX_ENRICHED_SQL), ("by_date", box.BOX_BY_DATE_SQL)]:
        assert_same_rows(spark.table(f"{database}.{table}").collect(), duck(odd_dir, sql), table)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_incremental_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    check_query(spark, folder, incremental.resumable_clean_load_job, incremental.RESUMABLE_CLEAN_LOAD_SQL)
    check_query(spark, folder, nightly.merge_observations_upsert, feed.LATEST_OBSERVATION_VERSIONS_SQL)
    check_query(spark, folder, incremental.export_observations_by_year, incremental.EXPORT_OBSERVATIONS_BY_YEAR_SQL)


def test_resumable_load_stops_and_resumes(spark, odd_dir):
    observations = TableSet(spark, odd_dir).observations
    target = tempfile.mkdtemp(prefix="wxatlas-load-")
    # early runs stop and lack files: rows of the same months and of earlier ones land later
    partial = observations.where("hash(station, observation_date) % 3 != 0")
    incremental.resumable_clean_load(spark, partial, target, rows_a_job=300, stop_after=2)
    some = incremental.resumable_clean_load(spark, observations, target, rows_a_job=1000, stop_after=1).count()
    assert 0 < some < observations.count()
    result = incremental.resumable_clean_load(spark, observations, target)
    assert_same_rows(result.collect(), duck(odd_dir, incremental.RESUMABLE_CLEAN_LOAD_SQL), "resumed")
    table = spark.read.schema(incremental.LOADED).parquet(target)
    assert incremental.months_to_load(observations, table, 1000) == []


def test_nightly_job_continues_from_the_command_line(spark, odd_dir):
    from wxatlas import cli
    tables, target = tempfile.mkdtemp(prefix="wxatlas-arrivals-"), tempfile.mkdtemp(prefix="wxatlas-nightly-")
    observations = TableSet(spark, odd_dir).observations
    TableSet(spark, odd_dir).gazetteer.write.parquet(f"{tables}/gazetteer.parquet")
    command = ["--tables", tables, "--target", target]
    for third in range(3):  # corrections and late rows come in any order
        observations.where(f"pmod(hash(received_at), 3) = {third}").write.mode("append").parquet(f"{tables}/observations.parquet")
        cli.main(["nightly_country_report", *command, "--output", f"{target}/copy"])
    expected = duck(odd_dir, nightly.NIGHTLY_COUNTRY_REPORT_SQL)
    assert_same_rows(spark.read.parquet(f"{target}/copy").collect(), expected, "report")
    totals = {r["country_code"]: r for r in spark.read.parquet(f"{target}/totals").collect()}
    assert sum(r["station_days"] for r in totals.values()) == sum(r[2] for r in expected)
    every = nightly.arrivals(spark, target)
    assert every.count() == observations.count()
    assert every.where("reason IS NOT NULL").count() == observations.where(nightly.quality.quarantine_reason().isNotNull()).count()


def test_an_unfinished_nightly_run_is_repeated(spark, odd_dir, monkeypatch):
    target = tempfile.mkdtemp(prefix="wxatlas-nightly-")
    with monkeypatch.context() as broken, pytest.raises(Exception):
        broken.setattr(nightly, "country_days", lambda *_: 1 / 0)  # fails once arrivals and station-days are written
        nightly.nightly_country_report(spark, odd_dir, target)
    report = nightly.nightly_country_report(spark, odd_dir, target)
    assert_same_rows(report.collect(), duck(odd_dir, nightly.NIGHTLY_COUNTRY_REPORT_SQL), "repeated")
    assert nightly.arrivals(spark, target).count() == TableSet(spark, odd_dir).observations.count()


def test_upsert_of_arrivals_in_any_order(spark, odd_dir):
    tables, target = tempfile.mkdtemp(prefix="wxatlas-arrivals-"), tempfile.mkdtemp(prefix="wxatlas-upsert-")
    observations = TableSet(spark, odd_dir).observations
    for rows in (observations.where("received_at >= '2005-01-01'"), observations.where("received_at < '2005-01-01'"), observations):
        rows.write.mode("append").parquet(f"{tables}/observations.parquet")
        final = nightly.merge_observations_upsert(spark, tables, target)
    assert_same_rows(final.collect(), duck(odd_dir, feed.LATEST_OBSERVATION_VERSIONS_SQL), "upsert")


def test_table_job_on_delimited_tables(spark, odd_dir):
    t = TableSet(spark, odd_dir)
    database = "wxatlas_csv_tables_test"
    totals = table_jobs.run_box_job(spark, t.observations, t.gazetteer, database,
                                    tempfile.mkdtemp(prefix="wxatlas-csvdb-"), file_format="csv")
    assert_same_rows(totals.collect(), duck(odd_dir, box.BOX_TOTALS_SQL), "csv totals")
    for table, sql in [("unique_stations", box.UNIQUE_STATIONS_SQL), ("station_map", box.BOX_STATION_MAP_SQL)]:
        assert_same_rows(spark.table(f"{database}.{table}").collect(), duck(odd_dir, sql), table)


def test_jobs_on_delivered_files(spark, small_dir):
    # delivered text files made from the small tables: they carry no quoting, so the
    # commas of station names are dropped; the expected result uses the same files read back
    from pyspark.sql import functions as F
    root = tempfile.mkdtemp(prefix="wxatlas-files-")
    t = TableSet(spark, small_dir)
    source_obs, source_gaz = t.observations, t.gazetteer
    obs = source_obs.drop("received_at").withColumn("station_name", F.regexp_replace("station_name", ",", ""))
    obs.write.option("quote", "").option("nullValue", "").csv(f"{root}/weather")
    gaz = source_gaz.where(~source_gaz["alternatenames"].contains("\t"))
    gaz.write.option("sep", "\t").option("quote", "").csv(f"{root}/places")
    totals = table_jobs.run_box_job_on_files(spark, f"{root}/weather", f"{root}/places", "wxatlas_files_test",
                                             f"{root}/db")
    from wxatlas.operators import reports
    from wxatlas.plans.box import box_enriched_of
    from wxatlas.sources.text import read_gazetteer_text, read_observation_text
    o2, g2 = read_observation_text(spark, f"{root}/weather"), read_gazetteer_text(spark, f"{root}/places")
    expected = reports.temperature_summary(box_enriched_of(o2, g2), ["country_code"]).collect()
    assert_same_rows(totals.collect(), expected, "files")
    folders = file_jobs.FileJobFolders.under(f"{root}/grid")
    grid_totals = file_jobs.run_file_job_on_files(spark, f"{root}/weather", f"{root}/places", folders)
    expected_grid = grid.grid_totals(spark, small_dir).collect()
    assert_same_rows(grid_totals.collect(), expected_grid, "grid files")


def test_command_line_jobs(spark, small_dir):
    from wxatlas import cli
    out = tempfile.mkdtemp(prefix="wxatlas-cli-")
    cli.main(["box_totals", "--tables", small_dir, "--output", f"{out}/totals"])
    assert_same_rows(spark.read.parquet(f"{out}/totals").collect(), duck(small_dir, box.BOX_TOTALS_SQL), "cli")
    with pytest.raises(SystemExit):
        cli.main(["files-grid", "--output", f"{out}/grid"])


def test_a_job_starts_through_spark_submit(spark, small_dir, tmp_path):
    import subprocess
    import sys
    from pathlib import Path

    import pyspark
    script = Path(__file__).parent.parent / "run_job.py"
    submit = Path(pyspark.__file__).parent / "bin" / "spark-submit"
    command = [str(submit), "--master", "local[2]", str(script), "box_totals", "--tables", small_dir,
               "--output", str(tmp_path / "totals"), "--shuffle-partitions", "4"]
    own = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_GATEWAY")} | {"PYSPARK_PYTHON": sys.executable}
    ended = subprocess.run(command, env=own, cwd=tmp_path, capture_output=True, text=True, timeout=240)
    assert ended.returncode == 0, ended.stderr[-2000:]
    assert_same_rows(spark.read.parquet(str(tmp_path / "totals")).collect(), duck(small_dir, box.BOX_TOTALS_SQL), "submitted")
