"""The table-based job: a database of named tables, each stage appending its result by
column position and the next stage reading that table, as a SQL workflow would.

Tables: raw_observations and places (ingested inputs), observations (cleaned),
unique_stations, candidates, station_map, enriched, totals and by_date.  Because each
stage appends, running the job again over the same database leaves every table with
its rows several times; the totals table then holds each group once per run with
unchanged values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import box, prepare, reports
from ..schemas import (BOX_STATION_MAP, GAZETTEER, OBSERVATION_COLUMNS, OBSERVATIONS,
                       STATIONS_BOX, TOTALS)
from ..session import work_dir
from ..sources import catalog
from ..sources.tables import TableSet
from ..sources.text import read_gazetteer_text, read_observation_text
from .box import BOX_TOTALS_SQL

CANDIDATES = T.StructType(STATIONS_BOX.fields + [
    T.StructField("geonameid", T.LongType()), T.StructField("country_code", T.StringType()),
    T.StructField("dem", T.IntegerType()), T.StructField("subs", T.DoubleType())])
ENRICHED = T.StructType(STATIONS_BOX.fields + [
    T.StructField("country_code", T.StringType()), T.StructField("observation_date", T.StringType()),
    T.StructField("tmax", T.IntegerType()), T.StructField("tmin", T.IntegerType())])
BY_DATE = T.StructType([
    T.StructField("country_code", T.StringType()), T.StructField("observation_date", T.StringType()),
    T.StructField("tmax", T.IntegerType()), T.StructField("tmin", T.IntegerType()),
    T.StructField("mean", T.DoubleType())])

TABLES = {
    "raw_observations": OBSERVATIONS,
    "places": GAZETTEER,
    "observations": OBSERVATIONS,
    "unique_stations": STATIONS_BOX,
    "candidates": CANDIDATES,
    "station_map": BOX_STATION_MAP,
    "enriched": ENRICHED,
    "totals": TOTALS,
    "by_date": BY_DATE,
}


def create_tables(spark: SparkSession, database: str, location: str,
                  file_format: str = "parquet") -> dict[str, str]:
    """Create the database and its tables if absent; return table name -> full name."""
    location = location.rstrip("/")
    catalog.create_database(spark, database, location)
    return {name: catalog.create_table(spark, database, name, schema, f"{location}/{name}", file_format)
            for name, schema in TABLES.items()}


def run_box_job(spark: SparkSession, observations: DataFrame, gazetteer: DataFrame,
                database: str, location: str, file_format: str = "parquet") -> DataFrame:
    """Run every stage once into the database; returns the totals table."""
    t = create_tables(spark, database, location, file_format)

    def read(name):
        return catalog.read(spark, t[name])

    catalog.append(observations.select(*OBSERVATION_COLUMNS), t["raw_observations"])
    catalog.append(gazetteer.select(*[f.name for f in GAZETTEER.fields]), t["places"])
    catalog.append(prepare.clean_observations(read("raw_observations")), t["observations"])
    catalog.append(prepare.unique_stations(read("observations")), t["unique_stations"])
    catalog.append(box.box_candidates(read("unique_stations"), prepare.usable_places(read("places"))),
                   t["candidates"])
    catalog.append(box.box_station_countries(read("candidates")), t["station_map"])
    catalog.append(box.attach_box_country(read("observations"), read("station_map")), t["enriched"])
    enriched = read("enriched")
    catalog.append(reports.temperature_summary(enriched, ["country_code"]), t["totals"])
    catalog.append(reports.temperature_summary(enriched, ["country_code", "observation_date"], as_double=False),
                   t["by_date"])
    return read("totals")


def run_box_job_on_files(spark: SparkSession, weather_path: str, places_path: str, database: str,
                         location: str, file_format: str = "parquet") -> DataFrame:
    """The table-based job on delivered files: comma-delimited observations and
    tab-delimited gazetteer, read without quoting (unparsable numbers become NULL).
    The files stay in place."""
    return run_box_job(spark, read_observation_text(spark, weather_path), read_gazetteer_text(spark, places_path),
                       database, location, file_format)


def _fresh_database(spark: SparkSession) -> tuple[str, str]:
    return f"wxatlas_box_{uuid.uuid4().hex[:10]}", work_dir(spark, "box-db")


def box_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table-based job over a fresh database; returns its totals table."""
    t = TableSet(spark, tables_dir)
    database, location = _fresh_database(spark)
    return run_box_job(spark, t.observations, t.gazetteer, database, location)


def box_rerun_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table-based job run twice into the same database; returns the totals table,
    which then holds two rows per country group."""
    t = TableSet(spark, tables_dir)
    database, location = _fresh_database(spark)
    run_box_job(spark, t.observations, t.gazetteer, database, location)
    return run_box_job(spark, t.observations, t.gazetteer, database, location)





# The totals table after two runs: every country group twice with the same values.
BOX_RERUN_APPEND_SQL = "SELECT * FROM (" + BOX_TOTALS_SQL + ") UNION ALL SELECT * FROM (" + BOX_TOTALS_SQL + ")"
