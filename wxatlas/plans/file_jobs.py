"""The file-to-file job in three steps, each reading the folder the previous one wrote.

1. stations: the distinct station rows of the observations (elevation last);
2. station map: read the stations folder, give each station id one country by grid score;
3. region temperatures: join observations to the map folder, write the per-observation
   detail folder and the per-country totals folder (each named by its content).

Every folder is headerless comma-delimited text and is replaced on a rerun.  All
inputs are resolved before any output is replaced, so a missing input fails the job
without touching earlier outputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators import grid, prepare, reports
from ..operators.joins import materialize
from ..schemas import GRID_DETAIL, GRID_STATION_MAP, STATIONS_GRID, TOTALS, BOX_STATION_MAP
from ..session import work_dir
from ..sources.tables import TableSet
from ..sources.text import (read_delimited, read_gazetteer_text, read_observation_text,
                            write_delimited)
from .box import box_map_of


@dataclass(frozen=True)
class FileJobFolders:
    """Output folders of the file-to-file job."""
    stations: str
    station_map: str
    detail: str
    totals: str

    @classmethod
    def under(cls, root: str) -> "FileJobFolders":
        root = root.rstrip("/")
        return cls(f"{root}/stations", f"{root}/station_map", f"{root}/detail", f"{root}/totals")


def write_unique_stations(observations: DataFrame, stations_dir: str) -> None:
    """Step 1: write the distinct station rows, replacing the folder."""
    write_delimited(prepare.grid_stations(observations), stations_dir)


def write_station_map(spark: SparkSession, stations_dir: str, gazetteer: DataFrame, map_dir: str) -> None:
    """Step 2: read the stations folder and write one country per station id."""
    stations = read_delimited(spark, stations_dir, STATIONS_GRID)
    places = prepare.usable_places(gazetteer)
    write_delimited(grid.grid_station_countries(grid.grid_candidates(stations, places)), map_dir)


def write_region_temperatures(spark: SparkSession, observations: DataFrame, map_dir: str,
                              detail_dir: str, totals_dir: str) -> None:
    """Step 3: write the per-observation detail and the per-country totals.

    The map folder is read once and checkpointed; both outputs are planned from the
    observations scan (only four columns are read) and the broadcast map.
    """
    station_map = materialize(read_delimited(spark, map_dir, GRID_STATION_MAP))
    detail = grid.grid_detail(grid.attach_grid_country(observations, station_map, materialized=True))
    write_delimited(detail, detail_dir)
    write_delimited(reports.grid_totals(detail), totals_dir)


def run_file_job(spark: SparkSession, observations: DataFrame, gazetteer: DataFrame,
                 folders: FileJobFolders) -> DataFrame:
    """All three steps; returns the totals folder as read back."""
    write_unique_stations(observations, folders.stations)
    write_station_map(spark, folders.stations, gazetteer, folders.station_map)
    write_region_temperatures(spark, observations, folders.station_map, folders.detail, folders.totals)
    return read_delimited(spark, folders.totals, TOTALS)


def run_file_job_on_files(spark: SparkSession, weather_path: str, places_path: str,
                          folders: FileJobFolders) -> DataFrame:
    """The file-to-file job on delivered files (comma-delimited observations,
    tab-delimited gazetteer, no quoting); lines with unparsable numbers fail the job,
    as the job trusts its inputs to be clean."""
    observations = read_observation_text(spark, weather_path, mode="FAILFAST")
    gazetteer = read_gazetteer_text(spark, places_path, mode="FAILFAST")
    return run_file_job(spark, observations, gazetteer, folders)


def read_detail(spark: SparkSession, folders: FileJobFolders) -> DataFrame:
    return read_delimited(spark, folders.detail, GRID_DETAIL)


def unique_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step 1 alone; returns the stations folder as read back."""
    t = TableSet(spark, tables_dir)
    folders = FileJobFolders.under(work_dir(spark, "file-job"))
    write_unique_stations(t.observations, folders.stations)
    return read_delimited(spark, folders.stations, STATIONS_GRID)


def station_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps 1 and 2; returns the station map folder as read back."""
    t = TableSet(spark, tables_dir)
    folders = FileJobFolders.under(work_dir(spark, "file-job"))
    observations, gazetteer = t.observations, t.gazetteer
    write_unique_stations(observations, folders.stations)
    write_station_map(spark, folders.stations, gazetteer, folders.station_map)
    return read_delimited(spark, folders.station_map, GRID_STATION_MAP)


def region_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps 1 to 3; returns the totals folder as read back."""
    t = TableSet(spark, tables_dir)
    return run_file_job(spark, t.observations, t.gazetteer, FileJobFolders.under(work_dir(spark, "file-job")))


def grid_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole file-to-file job, run into folders that a rerun replaces; returns the
    totals folder as read back after the second run."""
    t = TableSet(spark, tables_dir)
    folders = FileJobFolders.under(work_dir(spark, "file-job"))
    run_file_job(spark, t.observations, t.gazetteer, folders)
    return run_file_job(spark, t.observations, t.gazetteer, folders)


def stage_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the box station map as a text stage and read it back unchanged."""
    t = TableSet(spark, tables_dir)
    folder = f"{work_dir(spark, 'stage')}/station_map"
    write_delimited(box_map_of(t.observations, t.gazetteer), folder)
    return read_delimited(spark, folder, BOX_STATION_MAP)


UNIQUE_STATIONS_JOB_SQL = "SELECT DISTINCT station, station_name, latitude, longitude, elevation FROM observations"
