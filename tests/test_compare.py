"""Reports added beside the two profiles."""

import pytest

from wxatlas.plans import compare, grid

from .oracle import check_query


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_grid_by_date(spark, request, which):
    check_query(spark, request.getfixturevalue(which), grid.grid_by_date, grid.GRID_BY_DATE_SQL,
                columns=["country_code", "observation_date", "tmax", "tmin", "mean"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_profile_totals_comparison(spark, request, which):
    df = check_query(spark, request.getfixturevalue(which), compare.profile_totals_comparison,
                     compare.PROFILE_TOTALS_COMPARISON_SQL)
    assert df.columns[0] == "country_code" and len(df.columns) == 10
