"""Streaming jobs over the observation feed.

Every job takes a source folder (with a file-name pattern), an output folder and a
checkpoint folder, runs until all files present have been processed
(``availableNow``), and returns its result table as a batch DataFrame.  Running it
again with the same folders processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import observation_day, seconds_after_midnight, utc_day
from ..functions.temperature import midpoint
from ..operators import box, prepare, versions
from ..operators.joins import broadcast_if_small, materialize
from ..schemas import FEED, FEED_COLUMNS
from .sinks import BatchLogSink

ON_TIME_DAYS = 30
LATE_AFTER_DAYS = 3
SECONDS_PER_DAY = 86400


def feed_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a file stream: every parquet file arriving in ``folder``."""
    reader = spark.readStream.schema(FEED).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _compacted(sink: BatchLogSink, keys: list[str], columns: list[str]) -> DataFrame:
    """Snapshot the keyed output after a run, then read its current view."""
    sink.compact(keys, columns)
    return sink.current(keys, columns)


def _enriched(stream: DataFrame, station_map: DataFrame) -> DataFrame:
    """Stream-static left join of the cleaned stream to a fixed station map."""
    clean = prepare.clean_observations(stream, keep_received_at=True)
    m = broadcast_if_small(station_map.select(F.col("station").alias("_mstation"), "country_code"))
    joined = clean.join(m, clean["station"] == m["_mstation"], "left")
    return joined.drop("_mstation")


def clean_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Cleaned rows appended to a parquet table by the file sink, whose own log makes
    each micro-batch visible exactly once."""
    cleaned = prepare.clean_observations(stream, keep_received_at=True)
    _run(cleaned.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out).select(*FEED_COLUMNS)


def country_totals_stream(spark: SparkSession, stream: DataFrame, station_map: DataFrame,
                          out: str, checkpoint: str) -> DataFrame:
    """Running per-country totals; the aggregation state lives in the checkpoint and
    each batch's changed countries are logged, the latest per country being current."""
    enriched = _enriched(stream, station_map)
    totals = enriched.groupBy("country_code").agg(
        F.max("tmax").cast("double").alias("tmax"), F.min("tmin").cast("double").alias("tmin"),
        F.avg(midpoint(F.col("tmax"), F.col("tmin"))).alias("mean"))
    sink = BatchLogSink(spark, out)
    _run(totals.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    return _compacted(sink, ["country_code"], ["country_code", "tmax", "tmin", "mean"])


def by_date_late_cutoff_stream(spark: SparkSession, stream: DataFrame, station_map: DataFrame,
                               out: str, checkpoint: str, days: int = ON_TIME_DAYS) -> DataFrame:
    """Per-country daily temperatures over rows that arrived within ``days`` days of
    their observation date; later (or undated) rows are counted as late."""
    enriched = _enriched(stream, station_map)
    day = observation_day(F.col("observation_date"))
    on_time = day.isNotNull() & (seconds_after_midnight(F.col("received_at"), day) <= F.lit(days * SECONDS_PER_DAY))
    rows = enriched.withColumn("_on_time", F.coalesce(on_time, F.lit(False)))
    tmax = F.when(F.col("_on_time"), F.col("tmax"))
    tmin = F.when(F.col("_on_time"), F.col("tmin"))
    summary = rows.groupBy("country_code", "observation_date").agg(
        F.max(tmax).alias("tmax"), F.min(tmin).alias("tmin"), F.avg(midpoint(tmax, tmin)).alias("mean"),
        F.sum(F.when(~F.col("_on_time"), 1).otherwise(0)).cast("long").alias("late_rows"))
    sink = BatchLogSink(spark, out)
    _run(summary.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    cols = ["country_code", "observation_date", "tmax", "tmin", "mean", "late_rows"]
    return _compacted(sink, ["country_code", "observation_date"], cols)


def dedup_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Pass each distinct row once, however late its file lands.  A watermark would also drop
    first deliveries that land late, so the state keeps every distinct row."""
    distinct = stream.dropDuplicates(FEED_COLUMNS)
    _run(distinct.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out).select(*FEED_COLUMNS)


def latest_versions_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Current version of every station-day: a stateful ``max`` per key in update mode;
    each batch logs the keys whose version changed."""
    best = versions.latest_versions(stream)
    sink = BatchLogSink(spark, out)
    _run(best.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    return _compacted(sink, versions.KEY, FEED_COLUMNS)


def arrival_lateness_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                            late_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC arrival day: rows, undated rows, rows more than ``late_days`` late and the
    largest whole-day delay.  The state is one row per day, so it is kept for good and
    counts files that land late."""
    day = observation_day(F.col("observation_date"))
    delay_s = seconds_after_midnight(F.col("received_at"), day)
    rows = stream.select(
        utc_day(F.col("received_at")).alias("arrival_date"), day.isNull().alias("_undated"),
        (day.isNotNull() & (delay_s > F.lit(late_days * SECONDS_PER_DAY))).alias("_late"),
        F.when(day.isNotNull(), F.floor(delay_s / F.lit(SECONDS_PER_DAY))).alias("_delay"))
    summary = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("_undated").cast("long")).alias("bad_date_rows"),
        F.sum(F.col("_late").cast("long")).alias("late_rows"), F.max("_delay").cast("int").alias("max_delay_days"))
    sink = BatchLogSink(spark, out)
    _run(summary.writeStream.outputMode("update").foreachBatch(sink.write), checkpoint)
    return _compacted(sink, ["arrival_date"], ["arrival_date", "rows", "bad_date_rows", "late_rows", "max_delay_days"])


def new_stations_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Each station id once, when first seen, with its first arriving row's name and
    position.  The first row per station is a stateful ``min`` (combined map-side);
    each batch keeps only stations no earlier batch has emitted."""
    first = F.min(F.struct(F.col("received_at").alias("first_received_at"), F.col("observation_date").alias("d"),
                           F.col("station_name").isNull().alias("_no_name"), F.col("station_name").alias("first_name"), F.col("latitude").alias("first_latitude"),
                           F.col("longitude").alias("first_longitude"))).alias("_f")
    firsts = stream.groupBy("station").agg(first).select(
        "station", "_f.first_received_at", "_f.first_name", "_f.first_latitude", "_f.first_longitude")
    sink = BatchLogSink(spark, out)

    def emit_new(df: DataFrame, batch_id: int) -> None:
        earlier = sink.before(batch_id)
        if earlier is not None:
            df = df.join(earlier.select("station"), "station", "left_anti")
        sink.write(df, batch_id)

    _run(firsts.writeStream.outputMode("update").foreachBatch(emit_new), checkpoint)
    return sink.appended(["station", "first_received_at", "first_name", "first_latitude", "first_longitude"])


def fixed_box_map(observations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Box station map of whole tables, computed once and held fixed for a stream."""
    stations = prepare.unique_stations(observations)
    return materialize(box.box_station_countries(box.box_candidates(stations, prepare.usable_places(gazetteer))))
