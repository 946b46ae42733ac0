"""A hand-built fixture with one station per edge case, read from delimited text files.

Station rows and places are invented for the test.  Expected countries and reports were
worked out by hand from the matching rules.
"""

import os
import tempfile

import pytest

from wxatlas.operators import box, grid, nearest, prepare, reports
from wxatlas.sources.text import read_gazetteer_text, read_observation_text

OBSERVATIONS = """\
S01,ALPHA,100.0,10.05,20.05,20130101,0,0,0,100,0,-9999
S01,ALPHA,100.0,10.05,20.05,20130102,5,-9999,0,-9999,-50,-9999
S01,ALPHA,100.0,10.05,20.05,20140101,0,0,0,121,20,-9999
S02,BRAVO,500.0,30.05,40.05,20130101,0,0,0,300,-9999,-9999
S03,CHARLIE,50.0,45.099,7.05,20130101,0,0,0,80,20,-9999
S04,DELTA,10.0,50.01,8.01,20130101,0,0,0,60,-20,-9999
S05,ECHO,200.0,60.0625,9.0625,20130101,0,0,0,-10,-111,-9999
S06,FOXTROT,5.0,-0.01,-0.01,20130101,0,0,0,320,240,-9999
S07,GOLF,20.0,11.99,21.55,20130101,0,0,0,350,150,-9999
S08,HOTEL,0.0,-40.05,-120.05,20130101,0,0,0,180,120,-9999
S09,INDIA,unknown,10.06,20.06,20130101,0,0,0,90,10,-9999
S10,JULIET,300.0,20.05,30.05,20130101,0,0,0,250,100,-9999
S10,JULIET,320.0,21.05,31.05,20130102,0,0,0,270,110,-9999
S11,KILO,3.0,-16.55,179.99,20130101,0,0,0,310,230,-9999
S12,LIMA,150.0,10.04,20.04,20130101,0,0,0,200,40,-9999
"""

# geonameid, latitude, longitude, feature_class, country_code, dem
PLACES = [
    (1, "10.06", "20.06", "P", "AA", 101), (2, "10.04", "20.04", "P", "AA", 150),
    (3, "30.051", "40.051", "P", "AA", 510), (4, "30.08", "40.08", "T", "BB", 501),
    (5, "45.101", "7.05", "P", "CC", 50), (6, "50.09", "8.09", "P", "DD", 10),
    (7, "60.046875", "9.0625", "P", "EE", 190), (8, "60.078125", "9.0625", "P", "FF", 210),
    (9, "60.0625", "9.0390625", "P", "EE", 210), (10, "0.01", "0.01", "P", "GG", 5),
    (11, "12.01", "21.55", "P", "HH", 20), (12, "-40.05", "-120.05", "U", "", 0),
    (13, "-40.06", "-120.06", "P", "II", 30), (14, "20.06", "30.05", "P", "JJ", 305),
    (15, "21.05", "31.05", "P", "KK", 321), (16, "-16.55", "-179.99", "P", "LL", 3),
]


@pytest.fixture(scope="module")
def inputs(spark):
    folder = tempfile.mkdtemp(prefix="wxatlas-golden-")
    with open(os.path.join(folder, "weather.csv"), "w") as f:
        f.write(OBSERVATIONS)
    with open(os.path.join(folder, "places.txt"), "w") as f:
        for gid, lat, lon, fclass, cc, dem in PLACES:
            fields = [str(gid), f"Place {gid}", f"Place {gid}", "", lat, lon, fclass, "", cc,
                      "", "", "", "", "", "0", "", str(dem), "UTC", "2014-01-01"]
            f.write("\t".join(fields) + "\n")
    obs = read_observation_text(spark, os.path.join(folder, "weather.csv"))
    gaz = read_gazetteer_text(spark, os.path.join(folder, "places.txt"))
    return obs, gaz


def test_readers(inputs):
    obs, gaz = inputs
    assert obs.count() == 15 and gaz.count() == 16
    india = obs.where("station = 'S09'").first()
    assert india.elevation is None and india.tmax == 90
    assert {r.country_code for r in gaz.where("geonameid = 12").collect()} == {None}


def _as_map(rows):
    out = {}
    for r in rows:
        out.setdefault(r.station, set()).add(r.country_code)
    return out


def test_countries_of_each_profile(inputs):
    obs, gaz = inputs
    places = prepare.usable_places(gaz)
    box_map = _as_map(box.box_station_countries(box.box_candidates(prepare.unique_stations(obs), places)).collect())
    assert box_map == {"S01": {"AA"}, "S02": {"BB"}, "S03": {"CC"}, "S05": {"EE", "FF"}, "S06": {"GG"},
                       "S08": {"II"}, "S10": {"KK"}, "S12": {"AA"}}
    grid_map = _as_map(grid.grid_station_countries(grid.grid_candidates(prepare.grid_stations(obs), places)).collect())
    assert grid_map == {"S01": {"AA"}, "S02": {"BB"}, "S04": {"DD"}, "S05": {"EE"}, "S08": {"II"},
                        "S09": {"unknown_region"}, "S10": {"KK"}, "S12": {"AA"}}
    town = _as_map(nearest.nearest_town(nearest.station_positions(obs), nearest.towns(gaz)).collect())
    assert town == {"S01": {"AA"}, "S02": {"AA"}, "S03": {"CC"}, "S04": {"DD"}, "S05": {"EE"}, "S06": {"GG"},
                    "S07": {"HH"}, "S08": {"II"}, "S09": {"AA"}, "S10": {"KK"}, "S11": {"LL"}, "S12": {"AA"}}


def test_reports(inputs):
    obs, gaz = inputs
    places = prepare.usable_places(gaz)
    station_map = box.box_station_countries(box.box_candidates(prepare.unique_stations(obs), places))
    enriched = box.attach_box_country(prepare.clean_observations(obs), station_map)
    assert enriched.count() == 16
    totals = {r.country_code: (r.tmax, r.tmin, r.mean)
              for r in reports.temperature_summary(enriched, ["country_code"]).collect()}
    assert totals[None] == (350.0, -20.0, 147.5)
    assert totals["AA"][:2] == (200.0, -50.0) and totals["AA"][2] == pytest.approx(240.5 / 3)
    assert totals["BB"] == (300.0, None, None)
    assert totals["EE"] == totals["FF"] == (-10.0, -111.0, -60.5)
    by_date = {(r.observation_date): (r.tmax, r.tmin, r.mean)
               for r in reports.temperature_summary(enriched, ["country_code", "observation_date"], as_double=False)
               .where("country_code = 'AA'").collect()}
    assert by_date == {"20130101": (200, 0, 85.0), "20130102": (None, -50, None), "20140101": (121, 20, 70.5)}

    grid_map = grid.grid_station_countries(grid.grid_candidates(prepare.grid_stations(obs), places))
    detail = grid.grid_detail(grid.attach_grid_country(obs, grid_map))
    assert detail.count() == 11
    aa = sorted(tuple(r)[1:] for r in detail.where("country_code = 'AA'").collect())
    assert aa == [("20130101", 100.0, 0.0, 50.0), ("20130101", 200.0, 40.0, 120.0),
                  ("20130102", -9999.0, -50.0, -9999.0), ("20140101", 121.0, 20.0, 70.5)]
    gt = {r.country_code: (r.tmax, r.tmin, r.mean) for r in reports.grid_totals(detail).collect()}
    assert set(gt) == {"AA", "DD", "EE", "II", "KK", "unknown_region"}
    assert gt["unknown_region"] == (90.0, 10.0, 50.0) and gt["DD"] == (60.0, -20.0, 20.0)


def test_single_file_output_and_strict_reading(spark, inputs):
    from wxatlas.sources.text import read_delimited, write_delimited
    from wxatlas.schemas import STATIONS_GRID
    obs, _ = inputs
    folder = os.path.join(tempfile.mkdtemp(prefix="wxatlas-single-"), "stations")
    stations = prepare.grid_stations(obs)
    write_delimited(stations, folder, single_file=True)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    assert sorted(map(repr, read_delimited(spark, folder, STATIONS_GRID).collect())) == \
        sorted(map(repr, stations.collect()))
    # the strict reader rejects the line whose elevation is not a number
    bad = os.path.join(tempfile.mkdtemp(prefix="wxatlas-strict-"), "weather.csv")
    with open(bad, "w") as f:
        f.write(OBSERVATIONS)
    with pytest.raises(Exception):
        read_observation_text(spark, bad, mode="FAILFAST").collect()
