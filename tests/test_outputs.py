"""Jobs that keep their result: what is written equals what the plain query gives."""

import pytest
from pyspark.errors import AnalysisException

from wxatlas.plans import box, grid, outputs
from wxatlas.sources.text import read_delimited

TABLES = [
    (outputs.write_clean_observations, box.clean_observations), (outputs.write_unique_stations, box.unique_stations),
    (outputs.write_box_candidates, box.box_candidates), (outputs.write_box_station_map, box.box_station_map),
    (outputs.write_box_enriched, box.box_enriched), (outputs.write_box_totals, box.box_totals),
    (outputs.write_box_by_date, box.box_by_date),
]
FOLDERS = [
    (outputs.write_grid_station_map, grid.grid_station_map), (outputs.write_grid_detail, grid.grid_detail),
    (outputs.write_grid_totals, grid.grid_totals),
]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,query", TABLES + FOLDERS, ids=lambda f: f.__name__)
def test_written_rows_equal_the_query(spark, request, tmp_path, which, job, query):
    folder, target = request.getfixturevalue(which), str(tmp_path / "out")
    returned, expected = job(spark, folder, target), query(spark, folder)
    assert returned.dtypes == expected.dtypes
    stored = spark.read.parquet(target) if (job, query) in TABLES else read_delimited(spark, target, expected.schema)
    assert rows(stored) == rows(returned) == rows(expected)


def test_an_existing_folder_is_left_alone(spark, small_dir, tmp_path):
    (tmp_path / "kept.txt").write_text("made up for this test")
    with pytest.raises(AnalysisException):
        outputs.write_box_totals(spark, small_dir, str(tmp_path))
    assert (tmp_path / "kept.txt").exists()
