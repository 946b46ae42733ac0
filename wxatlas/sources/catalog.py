"""Catalog tables: a database of named tables kept in a shared folder, appended to by
column position as each stage of the table-based job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_table(spark: SparkSession, database: str, name: str, schema: T.StructType, location: str,
                 file_format: str = "parquet", sep: str = ",") -> str:
    """Create a table over ``location`` unless it exists; return its full name.

    ``file_format="csv"`` keeps the table as headerless delimited text (separator
    ``sep``) for folders shared with text-based tools: fields holding the separator
    or a quote are quoted, NULL is written ``\\N`` and white space is kept, so rows
    read back as written.  The default is parquet.
    """
    full = f"`{database}`.`{name}`"
    options = ""
    if file_format == "csv":
        options = (f" OPTIONS (sep '{sep}', header 'false', quote '\"', escape '\"', nullValue '\\\\N', "
                   "ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema)}) USING {file_format}{options} "
              f"LOCATION '{location}'")
    return full


def append(df: DataFrame, table: str) -> None:
    """Append rows to a table, binding columns by position as an INSERT does."""
    df.write.insertInto(table, overwrite=False)


def read(spark: SparkSession, table: str) -> DataFrame:
    """Current rows of a table (the file listing is refreshed first)."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
