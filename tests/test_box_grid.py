"""The two matching profiles against their SQL statements, on the small and odd tables."""

import pytest

from wxatlas.plans import box, grid

from .oracle import check_query

CASES = [
    (box.clean_observations, box.CLEAN_OBSERVATIONS_SQL),
    (box.unique_stations, box.UNIQUE_STATIONS_SQL),
    (box.usable_places, box.USABLE_PLACES_SQL),
    (box.box_candidates, box.BOX_CANDIDATES_SQL),
    (box.box_min_score, box.BOX_MIN_SCORE_SQL),
    (box.box_station_map, box.BOX_STATION_MAP_SQL),
    (box.box_enriched, box.BOX_ENRICHED_SQL),
    (box.box_totals, box.BOX_TOTALS_SQL),
    (box.box_by_date, box.BOX_BY_DATE_SQL),
    (box.by_calendar_day, box.BY_CALENDAR_DAY_SQL),
    (box.country_totals_named, box.COUNTRY_TOTALS_NAMED_SQL),
    (box.unmatched_stations, box.UNMATCHED_STATIONS_SQL),
    (box.tied_station_matches, box.TIED_STATION_MATCHES_SQL),
    (box.continent_rollup, box.CONTINENT_ROLLUP_SQL),
    (grid.grid_candidates, grid.GRID_CANDIDATES_SQL),
    (grid.grid_station_map, grid.GRID_STATION_MAP_SQL),
    (grid.grid_enriched, grid.GRID_ENRICHED_SQL),
    (grid.grid_detail, grid.GRID_DETAIL_SQL),
    (grid.grid_totals, grid.GRID_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    check_query(spark, folder, job, sql)


def test_box_totals_columns(spark, small_dir):
    df = box.box_totals(spark, small_dir)
    assert df.columns == ["country_code", "tmax", "tmin", "mean"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "double", "double", "double"]
