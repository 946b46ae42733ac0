"""Delimited text: stage folders written by one job and read by the next, and the raw
delimited inputs as they are delivered.

Stage folders are headerless, comma-delimited part files.  Fields holding the
delimiter, a quote or a line break are quoted, an empty string is written ``""`` and
NULL as nothing, doubles in their shortest exact form, so that reading a folder back
gives exactly the rows that were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import GAZETTEER, OBSERVATIONS

# Token that marks NULL on read; an unquoted empty field becomes it, a quoted empty
# field stays the empty string.
_NULL_ON_READ = "\u0000"


def write_delimited(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",",
                    single_file: bool = False) -> None:
    """Write ``df`` as headerless delimited part files, replacing the folder by default.

    ``single_file`` funnels the rows through one task into one part file, for small
    outputs that a person will open; leave it off for large ones.
    """
    if single_file:
        df = df.repartition(1)
    (df.write.mode(mode)
     .option("sep", sep).option("header", "false")
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", '""').option("lineSep", "\n")
     .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a stage folder written by :func:`write_delimited`.

    Only ``part-*`` files are read, so commit markers and hidden files are ignored;
    a line that does not fit the schema fails the job rather than being guessed.
    """
    return (spark.read.schema(schema)
            .option("sep", sep).option("header", "false")
            .option("quote", '"').option("escape", '"')
            .option("nullValue", _NULL_ON_READ)
            .option("multiLine", "true").option("mode", "FAILFAST")
            .option("pathGlobFilter", "part-*")
            .csv(path))


def read_observation_text(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read delivered comma-delimited observation files: twelve columns, no header, no
    quoting (a quote is an ordinary character).  Unparsable numbers become NULL in the
    default permissive mode; ``mode="FAILFAST"`` rejects the file instead."""
    return (spark.read.schema(OBSERVATIONS)
            .option("sep", ",").option("header", "false").option("quote", "")
            .option("mode", mode).csv(path))


def read_gazetteer_text(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read delivered tab-delimited gazetteer files: nineteen columns, no quoting, so a
    stray quote never swallows the following fields."""
    return (spark.read.schema(GAZETTEER)
            .option("sep", "\t").option("header", "false").option("quote", "")
            .option("mode", mode).csv(path))
