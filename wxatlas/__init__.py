"""wxatlas: per-country temperature statistics from station observations, on Spark.

The library turns a daily station-observation feed and a gazetteer of named places into
country-level temperature reports.  Every step is a DataFrame transform built from
Spark's own expressions, so Catalyst plans the whole chain and the same code runs on a
laptop or on a cluster:

* ``functions``  column expressions (cells, scores, midpoints, date parsing, geometry)
* ``operators``  DataFrame -> DataFrame transforms (cleaning, matching, reports, ...)
* ``sources``    readers and writers (parquet tables, delimited text, catalog tables)
* ``plans``      whole jobs that read a folder of tables and return a result
* ``streaming``  Structured Streaming versions of the feed-maintenance jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
