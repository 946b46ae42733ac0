"""Landed weather files as a stream: every line once, good and malformed ones apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import OBSERVATIONS
from ..session import work_dir
from ..sources.landing import judge_weather_lines

LINES = "file_name string, line_no long, line string"
LANDING_LINES = "{landing_lines.parquet}"  # a pattern, which a file stream resolves to a single file as well as to a folder


def take_in_lines(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Take in the lines of a stream that no earlier run took in; returns all good rows so far.

    A line is known by file and number for good, so a retried upload adds nothing however late
    it comes; this state grows with the lines.  Each batch is one data set under
    ``folder/lines``, partitioned by whether a line is good: typed fields of good lines, the text
    of malformed ones.  A batch that was stopped is written again in its place.
    """
    def write(batch: DataFrame, number: int) -> None:
        judged = judge_weather_lines(batch).withColumn("line", F.when(~F.col("good"), F.col("line")))
        judged.write.mode("overwrite").partitionBy("good").parquet(f"{folder}/lines/batch={number}")

    distinct = lines.dropDuplicates(["file_name", "line_no"])
    query = distinct.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
    query.start().awaitTermination()
    return judged_lines(spark, folder).where("good").select("file_name", "line_no", *OBSERVATIONS.fieldNames())


def judged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines taken in; those that aren't ``good`` are the quarantine."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATIONS.fields)
    return spark.read.schema(f"{LINES}, {fields}, batch long, good boolean").parquet(f"{folder}/lines")


def stream_landed_files(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rows of the good weather lines that have landed, each line once even if an upload is retried."""
    stream = spark.readStream.schema(LINES).option("pathGlobFilter", "*.parquet").parquet(f"{tables_dir}/{LANDING_LINES}")
    return take_in_lines(spark, stream, target or work_dir(spark, "landed-files"))
