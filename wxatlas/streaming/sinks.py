"""Exactly-once outputs of streaming jobs.

``BatchLogSink`` writes every micro-batch to its own folder, ``batch_id=<n>``, with
overwrite: when a micro-batch is replayed after a failure it writes the same rows to
the same folder, so each batch lands exactly once.  Keyed results (update output mode)
are read merge-on-read: per key, the row of the latest batch.  ``compact`` writes that
current view as a snapshot named after the last batch it covers; later reads merge the
newest snapshot with the batches after it only, so reads do not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchLogSink:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.snapshots = f"{self.folder}_snapshots"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _all(self) -> DataFrame | None:
        return self._read(self.folder)

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows written by earlier batches (the folders of later, replayed batches are
        not visible to this one)."""
        df = self._all()
        return None if df is None else df.where(F.col("batch_id") < batch_id).drop("batch_id")

    def appended(self, columns: list[str]) -> DataFrame:
        """Every row of every batch (append output)."""
        return self._all().select(*columns)

    def _snapshot(self) -> tuple[int, DataFrame] | None:
        """The newest complete snapshot and the last batch it covers.  A snapshot whose
        write did not finish has no data files and is not seen."""
        snaps = self._read(self.snapshots)
        if snaps is None:
            return None
        upto = snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            return None
        return upto, snaps.where(F.col("upto") == upto).drop("upto")

    def current(self, keys: list[str], columns: list[str]) -> DataFrame:
        """Per key, the row written by the latest batch (update output)."""
        df = self._all().select(*columns, "batch_id")
        snap = self._snapshot()
        if snap is not None:
            upto, rows = snap
            df = df.where(F.col("batch_id") > upto).unionByName(
                rows.select(*columns).withColumn("batch_id", F.lit(upto).cast(df.schema["batch_id"].dataType)))
        value = F.struct(*[F.col(c) for c in columns if c not in keys])
        latest = df.groupBy(*keys).agg(F.max_by(value, F.col("batch_id")).alias("_v"))
        return latest.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])

    def compact(self, keys: list[str], columns: list[str]) -> int | None:
        """Write the current view as a snapshot covering every batch written so far;
        returns the last batch covered, or None when there is nothing to compact."""
        df = self._all()
        if df is None:
            return None
        upto = df.agg(F.max("batch_id")).first()[0]
        snap = self._snapshot()
        if upto is None or (snap is not None and snap[0] >= upto):
            return upto
        self.current(keys, columns).write.mode("overwrite").parquet(f"{self.snapshots}/upto={upto}")
        return upto
