"""Climate reports against their SQL statements."""

import pytest

from wxatlas.plans import climate

from .oracle import check_query

CASES = [
    (climate.country_month_climate, climate.COUNTRY_MONTH_CLIMATE_SQL),
    (climate.country_year_trend, climate.COUNTRY_YEAR_TREND_SQL),
    (climate.country_warming_slope, climate.COUNTRY_WARMING_SLOPE_SQL),
    (climate.country_extreme_records, climate.COUNTRY_EXTREME_RECORDS_SQL),
    (climate.station_daily_anomaly, climate.STATION_DAILY_ANOMALY_SQL),
    (climate.station_rolling_7day_mean, climate.STATION_ROLLING_7DAY_MEAN_SQL),
    (climate.heat_wave_runs, climate.HEAT_WAVE_RUNS_SQL),
    (climate.frost_days_per_country_year, climate.FROST_DAYS_PER_COUNTRY_YEAR_SQL),
    (climate.country_daily_coverage, climate.COUNTRY_DAILY_COVERAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    check_query(spark, request.getfixturevalue(which), job, sql)
