"""Landed files: their audit, the gazetteer they update, and their intake as a stream."""

import tempfile

import pytest

from wxatlas.plans import places
from wxatlas.sources.tables import TableSet
from wxatlas.streaming import landing as stream


def test_a_landed_town_changes_the_country_of_stations_near_it(spark, small_dir):
    t = TableSet(spark, small_dir)
    town = places.nearest.nearest_town(places.nearest.station_positions(t.observations), places.nearest.towns(t.gazetteer)).orderBy("station").first()
    row = t.gazetteer.where(f"geonameid = {town['geonameid']}").first().asDict() | {"country_code": "ZZ", "modification_date": "2999-01-01"}
    line = "\t".join("" if v is None else str(v) for v in row.values())
    lines = spark.createDataFrame([("p.txt", 1, line), ("p.txt", 2, "cut")], "file_name string, line_no long, line string")
    target = tempfile.mkdtemp(prefix="wxatlas-places-") + "/new"
    found = {r["station"]: (r["old_country"], r["new_country"]) for r in places.update_gazetteer(spark, t.gazetteer, lines, t.observations, target).collect()}
    assert found[town["station"]] == (town["country_code"], "ZZ")
    assert spark.read.parquet(f"{target}/gazetteer").count() == t.gazetteer.count() and spark.read.parquet(f"{target}/quarantine").count() == 1
