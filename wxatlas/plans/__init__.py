"""Whole jobs.  Each takes ``(spark, tables_dir)``, reads the named parquet tables of that
folder and returns its result as a DataFrame; most have a DuckDB SQL statement of the
same result beside them (``*_SQL``), used by the tests as an independent check."""
