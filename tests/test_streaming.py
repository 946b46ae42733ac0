"""Streaming jobs: results equal the batch statements, also after a restart with new files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wxatlas.functions.dates import utc_day
from wxatlas.streaming import feed, queries

from .oracle import assert_same_rows, check_query, duck

CASES = [
    (queries.stream_clean_observations, queries.STREAM_CLEAN_OBSERVATIONS_SQL),
    (queries.stream_country_totals, queries.STREAM_COUNTRY_TOTALS_SQL),
    (queries.stream_by_date_late_cutoff, queries.STREAM_BY_DATE_LATE_CUTOFF_SQL),
    (queries.stream_dedup_deliveries, queries.STREAM_DEDUP_DELIVERIES_SQL),
    (queries.stream_latest_versions, queries.STREAM_LATEST_VERSIONS_SQL),
    (queries.stream_arrival_lateness, queries.STREAM_ARRIVAL_LATENESS_SQL),
    (queries.stream_new_stations, queries.STREAM_NEW_STATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    check_query(spark, request.getfixturevalue(which), job, sql)


@pytest.fixture(scope="module")
def arrivals(spark, odd_dir):
    """The odd observations split into files by arrival year, written in arrival order."""
    root = tempfile.mkdtemp(prefix="wxatlas-arrivals-")
    obs = spark.read.parquet(os.path.join(odd_dir, "observations.parquet"))
    keyed = obs.withColumn("_year", F.year(utc_day(F.col("received_at"))))
    years = sorted(r._year for r in keyed.select("_year").distinct().collect())
    files = []
    for y in years:
        path = os.path.join(root, f"all/{y}")
        keyed.where(F.col("_year") == y).drop("_year").coalesce(1).write.parquet(path)
        files += [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    return files


def _land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(folder, f"{i:05d}.parquet")
        if not os.path.exists(target):
            os.link(f, target)


RESTART_CASES = {
    "clean": (lambda s, st, o, c, m: feed.clean_stream(s, st, o, c), queries.STREAM_CLEAN_OBSERVATIONS_SQL),
    "totals": (lambda s, st, o, c, m: feed.country_totals_stream(s, st, m, o, c), queries.STREAM_COUNTRY_TOTALS_SQL),
    "late": (lambda s, st, o, c, m: feed.by_date_late_cutoff_stream(s, st, m, o, c), queries.STREAM_BY_DATE_LATE_CUTOFF_SQL),
    "dedup": (lambda s, st, o, c, m: feed.dedup_stream(s, st, o, c), queries.STREAM_DEDUP_DELIVERIES_SQL),
    "latest": (lambda s, st, o, c, m: feed.latest_versions_stream(s, st, o, c), queries.STREAM_LATEST_VERSIONS_SQL),
    "lateness": (lambda s, st, o, c, m: feed.arrival_lateness_stream(s, st, o, c), queries.STREAM_ARRIVAL_LATENESS_SQL),
    "new": (lambda s, st, o, c, m: feed.new_stations_stream(s, st, o, c), queries.STREAM_NEW_STATIONS_SQL),
}


@pytest.mark.parametrize("name", list(RESTART_CASES))
def test_restart_with_new_arrivals(spark, odd_dir, arrivals, name):
    job, sql = RESTART_CASES[name]
    root = tempfile.mkdtemp(prefix=f"wxatlas-stream-{name}-")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    obs = spark.read.parquet(os.path.join(odd_dir, "observations.parquet"))
    station_map = feed.fixed_box_map(obs, spark.read.parquet(os.path.join(odd_dir, "gazetteer.parquet")))
    half = len(arrivals) // 2
    _land(arrivals[:half], landing)
    job(spark, feed.feed_stream(spark, landing, max_files_per_trigger=3), out, ckpt, station_map)
    _land(arrivals, landing)
    result = job(spark, feed.feed_stream(spark, landing, max_files_per_trigger=3), out, ckpt, station_map)
    assert_same_rows(result.collect(), duck(odd_dir, sql), name)


def test_streams_read_a_folder_count_late_files_and_resume(spark, small_dir, tmp_path):
    from wxatlas.streaming import queries

    rows = spark.read.parquet(f"{small_dir}/observations.parquet").repartition(3, "station")
    late = rows.where("received_at < '2005-01-01'")
    tables, target = str(tmp_path / "tables"), str(tmp_path / "target")
    # the newest arrivals land first and the oldest in a later run
    rows.where("received_at >= '2005-01-01'").write.parquet(f"{tables}/observations.parquet")
    queries.stream_arrival_lateness(spark, tables, f"{target}/late")
    queries.stream_dedup_deliveries(spark, tables, f"{target}/dedup")
    late.write.mode("append").parquet(f"{tables}/observations.parquet")
    counted = queries.stream_arrival_lateness(spark, tables, f"{target}/late")
    assert counted.selectExpr("sum(rows)").first()[0] == rows.count()
    assert queries.stream_dedup_deliveries(spark, tables, f"{target}/dedup").count() == rows.distinct().count()
