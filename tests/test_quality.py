"""Quality and version jobs against their SQL statements."""

import pytest

from wxatlas.plans import feed, quality

from .oracle import check_query

CASES = [
    (quality.observation_validation_report, quality.OBSERVATION_VALIDATION_REPORT_SQL),
    (quality.quarantine_bad_observations, quality.QUARANTINE_BAD_OBSERVATIONS_SQL),
    (quality.duplicate_observations, quality.DUPLICATE_OBSERVATIONS_SQL),
    (quality.station_versions, quality.STATION_VERSIONS_SQL),
    (quality.station_inventory, quality.STATION_INVENTORY_SQL),
    (quality.top_reporting_stations, quality.TOP_REPORTING_STATIONS_SQL),
    (quality.gazetteer_validation, quality.GAZETTEER_VALIDATION_SQL),
    (feed.latest_observation_versions, feed.LATEST_OBSERVATION_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    check_query(spark, request.getfixturevalue(which), job, sql)
