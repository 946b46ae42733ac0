"""Approximate summaries against exact answers; learned models on held-out and built rows."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from wxatlas.operators import models, versions
from wxatlas.plans import approx
from wxatlas.plans.box import BOX_TOTALS_SQL
from wxatlas.plans.sql_common import BOX_CTES
from wxatlas.sources.tables import TableSet

from .oracle import check_query, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_distinct_stations_and_heavy_stations(spark, request, which):
    folder = request.getfixturevalue(which)
    check_query(spark, folder, approx.approx_distinct_stations_per_country,
                approx.APPROX_DISTINCT_STATIONS_PER_COUNTRY_SQL)
    check_query(spark, folder, approx.approx_heavy_stations, approx.APPROX_HEAVY_STATIONS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "medium_dir"])
def test_quantiles_within_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.country_code: (r.p50, r.p90) for r in approx.approx_tmax_quantiles_per_country(spark, folder).collect()}
    values = {}
    for country, tmax in duck(folder, BOX_CTES + "SELECT country_code, tmax FROM box_enriched"):
        values.setdefault(country, [])
        if tmax is not None:
            values[country].append(tmax)
    assert set(got) == set(values)
    for country, vals in values.items():
        if not vals:
            assert got[country] == (None, None)
            continue
        vals.sort()
        n = len(vals)
        for q, answer in zip((0.5, 0.9), got[country]):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == answer]
            assert positions and min(abs(p - target) for p in positions) <= slack, (country, q, answer)


def test_sampled_means_close_to_full(spark, medium_dir):
    sampled = {r.country_code: r for r in approx.sampled_country_means(spark, medium_dir, fraction=0.5).collect()}
    full = {r[0]: r[3] for r in duck(medium_dir, BOX_TOTALS_SQL)}
    assert sampled
    for country, row in sampled.items():
        assert 0.5 == row.fraction
        if row.sampled_rows and row.sampled_rows > 200 and full.get(country) is not None:
            assert abs(row.mean - full[country]) < 5 * (row.ci95 or 1.0) + 1.0


def test_imputation_beats_monthly_mean_on_held_out_days(spark, medium_dir):
    days = models.station_days(versions.latest_versions(TableSet(spark, medium_dir).observations)).cache()
    both = days.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    held = both.sample(fraction=0.1, seed=5).select("station", "observation_day").withColumn("_held", F.lit(True))
    marked = days.join(held, ["station", "observation_day"], "left")
    masked = marked.withColumn("tmax", F.when(F.col("_held").isNull(), F.col("tmax"))).drop("_held")
    fitted = models.fit_station_months(masked)
    result = models.impute(masked, fitted, models.neighbour_pairs(masked))
    truth = held.join(days, ["station", "observation_day"]).select(
        "station", F.col("observation_day").alias("observation_date"), F.col("tmax").alias("true_tmax"), "month")
    joined = (truth.join(result, ["station", "observation_date"])
              .join(fitted.select("station", "month", "m_tmax"), ["station", "month"], "left"))
    overall = days.agg(F.avg("tmax")).first()[0]
    stats = joined.agg(F.avg(F.abs(F.col("tmax") - F.col("true_tmax"))).alias("model"),
                       F.avg(F.abs(F.round(F.col("m_tmax")) - F.col("true_tmax"))).alias("month_mean"),
                       F.avg(F.abs(F.lit(round(overall)) - F.col("true_tmax"))).alias("baseline"),
                       F.count("tmax").alias("n"), F.sum(F.col("tmax_imputed").cast("int")).alias("imputed")).first()
    assert stats.n > 100 and stats.imputed == stats.n
    # far better than one overall mean, and at least as good as the station-month mean alone
    assert stats.model < 0.8 * stats.baseline
    assert stats.model <= stats.month_mean * 1.01
    # observed values pass through unchanged
    observed = result.where(F.col("method") == "observed").join(
        days.select("station", F.col("observation_day").alias("observation_date"),
                    F.col("tmax").alias("t0"), F.col("tmin").alias("t1")), ["station", "observation_date"])
    assert observed.where((F.col("tmax") != F.col("t0")) | (F.col("tmin") != F.col("t1"))).count() == 0


def test_neighbours_fill_what_a_station_cannot(spark):
    # made-up records: B stands next to A; C has no complete January day and no other station is near D
    day = [dt.date(2001, 1, n) for n in range(1, 7)]
    rows = [("A", d, 1, 100 + 10 * i, 20 + 10 * i, 1.0, 2.0) for i, d in enumerate(day)]
    rows += [("B", d, 1, 200 + 10 * i, 120 + 10 * i, 1.1, 2.0) for i, d in enumerate(day[:5])] + [("B", day[5], 1, None, None, 1.1, 2.0)]
    rows += [("C", day[0], 1, None, None, 1.0, 2.1), ("C", day[1], 1, None, 400, 1.0, 2.1)]
    rows += [("D", day[0], 1, None, 10, 50.0, 60.0)]
    days = spark.createDataFrame(rows, "station string, observation_day date, month int, tmax int, tmin int, "
                                       "latitude double, longitude double")
    filled = models.impute(days, models.fit_station_months(days), models.neighbour_pairs(days))
    got = {(r.station, r.observation_date): (r.tmax, r.tmin, r.method) for r in filled.collect()}
    assert len(got) == len(rows)
    # B's means are 220 and 140; A stood 25 above its own means that day
    assert got["B", day[5]] == (245, 165, "neighbours")
    assert got["C", day[0]] == (150, 70, "neighbours")
    assert got["C", day[1]] == (400, 400, "neighbours")  # the neighbours' 160 would lie below tmin
    assert got["D", day[0]] == (None, 10, "none")


def test_outlier_flags_on_built_rows(spark):
    # made-up station record: January days near 100, one impossible spike and one inverted day
    rng = random.Random(11)
    rows = []
    for i in range(60):
        day = dt.date(2000 + i // 31, 1, 1 + i % 31)
        rows.append(("S1", day, 1, 100 + rng.randint(-15, 15), 20 + rng.randint(-15, 15), 1.0, 2.0))
    rows.append(("S1", dt.date(2005, 1, 3), 1, 900, 20, 1.0, 2.0))
    rows.append(("S1", dt.date(2005, 1, 4), 1, 10, 60, 1.0, 2.0))
    days = spark.createDataFrame(rows, "station string, observation_day date, month int, tmax int, tmin int, "
                                       "latitude double, longitude double")
    flagged = {r.observation_date: r.reason for r in models.outlier_flags(days).where("flagged").collect()}
    assert flagged == {dt.date(2005, 1, 3): "tmax_unusual", dt.date(2005, 1, 4): "tmax_below_tmin"}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_registered_models_run(spark, request, which):
    small_dir = request.getfixturevalue(which)
    imputed = approx.impute_missing_temperatures(spark, small_dir)
    assert imputed.columns == ["station", "observation_date", "tmax", "tmin", "tmax_imputed", "tmin_imputed", "method"]
    assert imputed.count() > 0
    assert imputed.where("(tmax_imputed OR tmin_imputed) AND tmax < tmin").count() == 0
    assert approx.temperature_outlier_flags(spark, small_dir).count() > 0
    sampled = approx.sampled_country_means(spark, small_dir)
    assert sampled.columns == ["country_code", "mean", "sampled_rows", "ci95", "fraction"]
    assert sampled.count() > 0
