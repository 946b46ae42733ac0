"""The dimension join: broadcast below the counted bound, shuffle join above it, same rows."""

import contextlib
import io

from pyspark.sql import functions as F

from wxatlas.operators.joins import join_dimension


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def summary(df):
    return sorted(df.groupBy("country_code").agg(F.count(F.lit(1)).alias("n"), F.sum("tmax").alias("s"))
                  .collect(), key=lambda r: (r.country_code is None, r.country_code or ""))


def test_both_paths_agree_with_a_hot_key(spark):
    # made-up facts: station "HOT" holds a third of the rows
    facts = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("S"), (F.col("id") % 997).cast("string")))
        .alias("station"), (F.col("id") % 50).cast("int").alias("tmax"))
    dim = spark.createDataFrame([("HOT", "AA")] + [(f"S{i}", f"C{i % 7}") for i in range(0, 997, 2)],
                                "station string, country_code string")
    small = join_dimension(facts, dim, "station", how="left")
    assert "BroadcastHashJoin" in _plan(small)
    # above the bound the planner decides; with its own size-based broadcast off, the
    # join is a shuffle join (adaptive execution splits the hot key's partition)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        large = join_dimension(facts, dim, "station", how="left", max_rows=0)
        assert "SortMergeJoin" in _plan(large) or "ShuffledHashJoin" in _plan(large)
        large_rows = summary(large)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert summary(small) == large_rows
    assert small.count() == facts.count()

