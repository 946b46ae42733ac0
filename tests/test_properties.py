"""Properties of the matching and the reports on generated rows.

Coordinates are drawn near whole-degree and 0.1-degree cell edges and near the box
half-width, where blocking mistakes would show.  All rows are made up for the test.
"""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wxatlas.operators import box, grid, prepare, reports

OBS_SCHEMA = ("station string, station_name string, elevation double, latitude double, longitude double, "
              "observation_date string, prcp int, snwd int, snow int, tmax int, tmin int, wesd int")
PLACE_SCHEMA = "geonameid long, country_code string, latitude double, longitude double, dem int"

edge_offsets = st.sampled_from([0.0, 0.001, 0.0349, 0.035, 0.0351, 0.049, 0.05, 0.069, 0.07, 0.099, 0.1,
                                0.5, 0.9651, 0.965, 0.999])
coordinate = st.builds(lambda base, off, sign: sign * (base + off), st.integers(0, 2), edge_offsets,
                       st.sampled_from([1.0, -1.0]))
temperature = st.one_of(st.none(), st.just(-9999), st.integers(-300, 450))

station_rows = st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3", "S4"]), st.sampled_from(["A", "B"]),
                                  st.one_of(st.none(), st.sampled_from([0.0, 10.0, 250.0])), coordinate, coordinate,
                                  st.sampled_from(["20130101", "20130102", "2013-01-03"]), temperature, temperature),
                        min_size=1, max_size=25)
place_rows = st.lists(st.tuples(st.sampled_from(["AA", "BB", "CC", ""]), coordinate, coordinate,
                                st.one_of(st.none(), st.sampled_from([0, 12, 240]))), min_size=1, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, obs, places):
    o = spark.createDataFrame([(s, n, e, la, lo, d, 0, 0, 0, tx, tn, -9999) for s, n, e, la, lo, d, tx, tn in obs],
                              OBS_SCHEMA)
    p = spark.createDataFrame([(i, c, la, lo, dem) for i, (c, la, lo, dem) in enumerate(places)], PLACE_SCHEMA)
    return o, p


def _brute_box(obs, places):
    stations = {(s, n, e, la, lo) for s, n, e, la, lo, *_ in obs}
    out = set()
    for s, n, e, la, lo in stations:
        for i, (c, pla, plo, dem) in enumerate(places):
            if c and int(la) == int(pla) and int(lo) == int(plo) and abs(la - pla) < 0.035 and abs(lo - plo) < 0.035:
                out.add((s, n, e, la, lo, i))
    return out


@SETTINGS
@given(obs=station_rows, places=place_rows)
def test_box_candidates_equal_brute_force(spark, obs, places):
    o, p = _frames(spark, obs, places)
    got = {(r.station, r.station_name, r.elevation, r.latitude, r.longitude, r.geonameid)
           for r in box.box_candidates(prepare.unique_stations(o), prepare.usable_places(p)).collect()}
    assert got == _brute_box(obs, places)


def _brute_grid(obs, places):
    stations = {(s, n, la, lo, e) for s, n, e, la, lo, *_ in obs}
    return {(s, n, la, lo, e, i) for s, n, la, lo, e in stations for i, (c, pla, plo, dem) in enumerate(places)
            if c and math.floor(la * 10) == math.floor(pla * 10) and math.floor(lo * 10) == math.floor(plo * 10)}


@SETTINGS
@given(obs=station_rows, places=place_rows)
def test_grid_candidates_and_one_row_per_station(spark, obs, places):
    o, p = _frames(spark, obs, places)
    cands = grid.grid_candidates(prepare.grid_stations(o), prepare.usable_places(p))
    got = {(r.station, r.station_name, r.latitude, r.longitude, r.elevation, r.geonameid) for r in cands.collect()}
    assert got == _brute_grid(obs, places)
    station_map = grid.grid_station_countries(cands).collect()
    ids = [r.station for r in station_map]
    assert len(ids) == len(set(ids)) and set(ids) == {c[0] for c in got}


@SETTINGS
@given(obs=station_rows, places=place_rows)
def test_reports_ignore_order_and_keep_every_observation(spark, obs, places):
    o, p = _frames(spark, obs, places)
    station_map = box.box_station_countries(box.box_candidates(prepare.unique_stations(o), prepare.usable_places(p)))
    enriched = box.attach_box_country(prepare.clean_observations(o), station_map)
    shuffled = box.attach_box_country(prepare.clean_observations(o.repartition(5).orderBy(F.rand(3))), station_map)
    totals = sorted(map(repr, reports.temperature_summary(enriched, ["country_code"]).collect()))
    assert totals == sorted(map(repr, reports.temperature_summary(shuffled, ["country_code"]).collect()))
    # no observation is lost: each appears once per map row of its station, or once unmatched
    per_station = {r.station: r["count"] for r in station_map.groupBy("station").count().collect()}
    assert enriched.count() == sum(per_station.get(row[0], 1) for row in obs)
    # the extremes of the totals are the extremes of the by-date report
    by_date = reports.temperature_summary(enriched, ["country_code", "observation_date"], as_double=False)
    rolled = {r.country_code: (r.tmax, r.tmin) for r in by_date.groupBy("country_code").agg(
        F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin")).collect()}
    for r in reports.temperature_summary(enriched, ["country_code"]).collect():
        hi, lo = rolled[r.country_code]
        assert r.tmax == (None if hi is None else float(hi)) and r.tmin == (None if lo is None else float(lo))
