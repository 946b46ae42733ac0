"""Fixed schemas of the inputs and of the text stages.  Nothing is ever inferred."""

from pyspark.sql import types as T

# The twelve delivered observation columns, in file order.
OBSERVATION_FIELDS = [
    ("station", T.StringType()),
    ("station_name", T.StringType()),
    ("elevation", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("observation_date", T.StringType()),
    ("prcp", T.IntegerType()),
    ("snwd", T.IntegerType()),
    ("snow", T.IntegerType()),
    ("tmax", T.IntegerType()),
    ("tmin", T.IntegerType()),
    ("wesd", T.IntegerType()),
]
OBSERVATIONS = T.StructType([T.StructField(n, t) for n, t in OBSERVATION_FIELDS])
OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS]

# The feed table adds the arrival time of each row.
FEED = T.StructType(OBSERVATIONS.fields + [T.StructField("received_at", T.TimestampType())])
FEED_COLUMNS = OBSERVATION_COLUMNS + ["received_at"]

MEASURES = ["prcp", "snwd", "snow", "tmax", "tmin", "wesd"]

# The nineteen gazetteer columns, in file order.
GAZETTEER_FIELDS = [
    ("geonameid", T.LongType()),
    ("name", T.StringType()),
    ("asciiname", T.StringType()),
    ("alternatenames", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("feature_class", T.StringType()),
    ("feature_code", T.StringType()),
    ("country_code", T.StringType()),
    ("cc2", T.StringType()),
    ("admin1_code", T.StringType()),
    ("admin2_code", T.StringType()),
    ("admin3_code", T.StringType()),
    ("admin4_code", T.StringType()),
    ("population", T.LongType()),
    ("elevation", T.IntegerType()),
    ("dem", T.IntegerType()),
    ("timezone", T.StringType()),
    ("modification_date", T.StringType()),
]
GAZETTEER = T.StructType([T.StructField(n, t) for n, t in GAZETTEER_FIELDS])
GAZETTEER_COLUMNS = [n for n, _ in GAZETTEER_FIELDS]

# Station rows: the table profile keeps elevation before the position, the file
# profile writes it last.
BOX_STATION_COLUMNS = ["station", "station_name", "elevation", "latitude", "longitude"]
GRID_STATION_COLUMNS = ["station", "station_name", "latitude", "longitude", "elevation"]

STATIONS_BOX = T.StructType([OBSERVATIONS[c] for c in BOX_STATION_COLUMNS])
STATIONS_GRID = T.StructType([OBSERVATIONS[c] for c in GRID_STATION_COLUMNS])

BOX_STATION_MAP = T.StructType(STATIONS_BOX.fields + [T.StructField("country_code", T.StringType())])
GRID_STATION_MAP = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("country_code", T.StringType()),
])

TOTALS = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
])

GRID_DETAIL = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("observation_date", T.StringType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
])
