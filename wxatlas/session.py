"""Session helpers: a tuned local session and the shared working folder of a session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8,
                  app_name: str = "wxatlas") -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at runtime, and
    splits skewed join partitions; the session time zone is UTC so that dates derived
    from timestamps do not depend on the machine; generated code is kept within the
    size the JVM compiles.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # a generated method above the JIT's size limit runs interpreted; fall back to
        # per-operator code instead (the parse of delimited lines is such a case)
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder that survives the loss of
    an executor; it is used as is.  A session without one (a test or a laptop run) gets
    a fresh local folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Connect) session has no context handle
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc is not None and not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = configured or tempfile.mkdtemp(prefix="wxatlas-ckpt-")
    if sc is None:
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's shared checkpoint folder.

    Jobs that write intermediate tables, streaming checkpoints or text stages put them
    here, so that every executor (and a restarted driver) can reach them.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/wxatlas-{name}-{uuid.uuid4().hex[:12]}"
