"""What weather means for countries: drought against the stations' own normals, and people in the heat."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, valid_position
from ..functions.temperature import is_valid
from .climate import HOT_TMAX, with_day
from .nearest import NEAREST_TOWN_KM, by_region


def drought_index(latest: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's precipitation over three months as a share of what its stations usually get.

    ``drier_years`` says in how many of the ``years`` beside it the same three months were drier.
    Windows hold a station's means of one calendar month, or a country's months: never station-days.
    """
    monthly = (with_day(latest).where(is_valid(F.col("prcp")))
               .groupBy("station", F.year("day").alias("year"), F.month("day").alias("month")).agg(F.avg("prcp").alias("prcp")))
    same_month = Window.partitionBy("station", "month")
    counting = (monthly.withColumn("normal", F.avg("prcp").over(same_month)).withColumn("_years", F.count("*").over(same_month))
                .where("_years > 1").join(countries, "station", "left")
                .groupBy("country_code", "month", (F.col("year") * 12 + F.col("month")).alias("number"))
                .agg(F.sum("prcp").alias("prcp"), F.sum("normal").alias("normal")))
    quarter = Window.partitionBy("country_code").orderBy("number").rangeBetween(-2, 0)
    wetness = (counting.withColumns({"_months": F.count("*").over(quarter), "_normal": F.sum("normal").over(quarter), "_prcp": F.sum("prcp").over(quarter)})
               .where("_months = 3 AND _normal > 0").withColumn("wetness", F.col("_prcp") / F.col("_normal")))
    drier = F.expr("count(*) OVER (PARTITION BY country_code, month ORDER BY wetness RANGE BETWEEN UNBOUNDED PRECEDING AND 0.000001D PRECEDING)")
    year = ((F.col("number") - F.col("month")) / 12).cast("int")
    return wetness.select("country_code", F.format_string("%04d-%02d", year, "month").alias("year_month"), "wetness",
                          (F.count("*").over(Window.partitionBy("country_code", "month")) - 1).alias("years"), drier.alias("drier_years"))


def heat_exposure(latest: DataFrame, gazetteer: DataFrame, km: float = NEAREST_TOWN_KM, hot: int = HOT_TMAX) -> DataFrame:
    """Person-days by country and year, and those on which the nearest reporting station was hot.

    Towns and the station-days around them meet by region.  Pairs of a town and a station, or
    of a town and a day, are never shuffled: a region returns its sums by country and year.
    """
    here = valid_position(F.col("latitude"), F.col("longitude"))
    days = with_day(latest).where(is_valid(F.col("tmax")) & here).select("station", "latitude", "longitude", "day", (F.col("tmax") >= hot).alias("hot"))
    towns = gazetteer.where((F.col("feature_class") == "P") & (F.col("country_code") != "") & (F.col("population") > 0) & here).select(
        "geonameid", "country_code", "population", "latitude", "longitude").distinct()
    sums = by_region(towns, km).groupBy("region").cogroup(by_region(days, km, around=True).groupBy("region")).applyInArrow(
        _exposure_within(km), "country_code string, year int, towns long, person_days double, hot_person_days double")
    return (sums.groupBy("country_code", "year").agg(*[F.sum(c).alias(c) for c in ("towns", "person_days", "hot_person_days")])
            .withColumn("hot_share", F.col("hot_person_days") / F.col("person_days")))


def _exposure_within(km: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums one region's towns by country and year, each with the nearest of the stations around it every day."""
    radius = EARTH_RADIUS_KM

    def kilometres(lat1, lon1, lat2, lon2):
        p1, l1, p2, l2 = map(np.radians, (lat1, lon1, lat2, lon2))
        a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
        return 2.0 * radius * np.arcsin(np.sqrt(np.clip(a, 0.0, 1.0)))

    def exposure(towns: pa.Table, days: pa.Table) -> pa.Table:
        found = {"country_code": [], "year": [], "towns": [], "person_days": [], "hot_person_days": []}
        if towns.num_rows and days.num_rows:
            place = ["station", "latitude", "longitude"]
            days = days.sort_by([(c, "ascending") for c in place])
            lat, lon = days["latitude"].to_numpy(), days["longitude"].to_numpy()
            names = days["station"].combine_chunks().dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (lat[1:] != lat[:-1]) | (lon[1:] != lon[:-1])])
            dates, number = np.unique(days["day"].to_numpy().astype("datetime64[D]"), return_inverse=True)
            years, first = np.unique(dates.astype("datetime64[Y]").astype(int) + 1970, return_index=True)
            reported, hot = np.split(number, starts[1:]), np.split(days["hot"].to_numpy().astype(np.int8), starts[1:])
            # towns with the same stations in the same order have the same days
            areas = defaultdict(lambda: [0, 0.0])
            columns = [towns[c].to_numpy() for c in ("latitude", "longitude", "population")]
            for town_lat, town_lon, people, country in zip(*columns, towns["country_code"].to_pylist()):
                distance = kilometres(town_lat, town_lon, lat[starts], lon[starts])
                near = np.flatnonzero(distance <= km)
                if len(near):
                    area = areas[near[np.argsort(distance[near], kind="stable")].tobytes(), country]
                    area[0] += 1
                    area[1] += people
            for (order, country), (count, people) in areas.items():
                state = np.full(len(dates), -1, np.int8)
                for station in np.frombuffer(order, np.int64)[::-1]:  # the nearest comes last and stays
                    state[reported[station]] = hot[station]
                covered, heat = (np.add.reduceat(s, first, dtype=np.int64) for s in (state >= 0, state == 1))
                for year in np.flatnonzero(covered):
                    row = country, years[year], count, covered[year] * people, heat[year] * people
                    for column, value in zip(found.values(), row):
                        column.append(value)
        return pa.table(found, pa.schema([("country_code", pa.string()), ("year", pa.int32()), ("towns", pa.int64()),
                                          ("person_days", pa.float64()), ("hot_person_days", pa.float64())]))

    return exposure
