"""Station records, country figures and the nightly job against their SQL, on regular and odd tables."""

import pytest

from wxatlas.plans import impacts, indices, nightly, stations

from .oracle import check_query

CASES = [
    (stations.station_position_history, stations.STATION_POSITION_HISTORY_SQL),
    (stations.station_coverage_gaps, stations.STATION_COVERAGE_GAPS_SQL),
    (stations.neighbour_temperature_check, stations.NEIGHBOUR_TEMPERATURE_CHECK_SQL),
    (stations.country_match_accuracy, stations.COUNTRY_MATCH_ACCURACY_SQL),
    (indices.country_temperature_index, indices.COUNTRY_TEMPERATURE_INDEX_SQL),
    (indices.monthly_temperature_grid, indices.MONTHLY_TEMPERATURE_GRID_SQL),
    (indices.country_precipitation_totals, indices.COUNTRY_PRECIPITATION_TOTALS_SQL),
    (indices.grid_by_calendar_day, indices.GRID_BY_CALENDAR_DAY_SQL),
    (impacts.country_drought_index, impacts.COUNTRY_DROUGHT_INDEX_SQL),
    (impacts.population_heat_exposure, impacts.POPULATION_HEAT_EXPOSURE_SQL),
    (impacts.report_revisions, impacts.REPORT_REVISIONS_SQL),
    (nightly.nightly_country_report, nightly.NIGHTLY_COUNTRY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    check_query(spark, request.getfixturevalue(which), job, sql)


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    # made-up stations around a pole, the antimeridian and the origin, all reporting on few days
    import math
    import random
    from collections import defaultdict

    from wxatlas.operators.stations import neighbour_differences
    from wxatlas.schemas import FEED

    rng, rows = random.Random(2), {}
    for number in range(90):
        lat, lon = [(89.5 + rng.random() / 2, rng.uniform(-180, 180)), (rng.uniform(-1, 1), 180 - rng.random()), (rng.uniform(-1, 1), rng.random() - 180),
                    (rng.uniform(-1, 1), rng.uniform(-1, 1))][number % 4]
        for day in ("20200228", "20200229", "2020-3-1"):
            rows[f"s{number}", day] = (lat, lon, rng.choice([-9999, *range(5, 30)]))
    feed = spark.createDataFrame([(s, "made up", 1.0, lat, lon, day, 0, 0, 0, t, 1, 0, None) for (s, day), (lat, lon, t) in rows.items()], FEED)

    def km(a, b):
        (p, q), (r, s) = (map(math.radians, a), map(math.radians, b))
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))

    near = defaultdict(list)
    for (s, day), (lat, lon, t) in rows.items():
        for (other, same), (lat2, lon2, t2) in rows.items():
            if s != other and day == same and "-" not in day and -9999 not in (t, t2) and km((lat, lon), (lat2, lon2)) <= 100:
                near[s, day].append((t2 + 1) / 2)
    found = {(r["station"], r["observation_date"].strftime("%Y%m%d")): r for r in neighbour_differences(feed).collect()}
    assert found.keys() == near.keys() and len(near) > 50
    for key, others in near.items():
        assert found[key]["neighbours"] == len(others) and abs(found[key]["neighbour_mean"] - sum(others) / len(others)) < 1e-9


def shuffled_rows(df):
    """Rows that the query of ``df`` writes to its shuffles."""
    df.collect()
    total, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif kind.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            if kind == "ShuffleExchangeExec":
                total += plan.metrics().apply("shuffleRecordsWritten").value()
            plans.extend(plan.children().apply(i) for i in range(plan.children().size()))
    return total


def crowded_feed(spark, stations, days):
    # made-up stations that all stand within 10 km of each other
    import random

    from wxatlas.schemas import FEED

    rng = random.Random(5)
    places = [(10.1 + rng.random() / 20, 20.1 + rng.random() / 20) for _ in range(stations)]
    rows = [(f"s{n:03}", "made up", 1.0, *place, f"202001{day:02}", 0, 0, 0, rng.choice([340, 360]), 1, 0, None)
            for n, place in enumerate(places) for day in range(1, days + 1) if rng.random() < 0.5]
    return spark.createDataFrame(rows, FEED), rows


def test_heat_exposure_shuffles_no_pairs_of_towns_and_days(spark):
    import math
    import random

    from wxatlas.operators.impacts import heat_exposure

    feed, rows = crowded_feed(spark, 30, 20)
    rng = random.Random(6)
    towns = [(n, "AA", "P", 10 + n, 10.1 + rng.random() / 20, 20.1 + rng.random() / 20) for n in range(400)]
    gazetteer = spark.createDataFrame(towns, "geonameid long, country_code string, feature_class string, population long, latitude double, longitude double")

    def apart(town, row):
        return (math.sin(math.radians(town[4] - row[3]) / 2) ** 2
                + math.cos(math.radians(town[4])) * math.cos(math.radians(row[3])) * math.sin(math.radians(town[5] - row[4]) / 2) ** 2)

    nearest = [(town[3], min(same, key=lambda row: apart(town, row))[9])
               for day in {row[5] for row in rows} for same in [[row for row in rows if row[5] == day]] for town in towns]
    exposure = heat_exposure(feed, gazetteer)
    [found] = exposure.collect()
    assert (found["country_code"], found["year"], found["towns"]) == ("AA", 2020, 400)
    assert found["person_days"] == sum(people for people, _ in nearest)
    assert found["hot_person_days"] == sum(people for people, tmax in nearest if tmax >= 350)
    assert shuffled_rows(exposure) < 3 * (len(rows) + len(towns))


def test_neighbour_check_shuffles_few_rows_for_each_station_day(spark):
    from wxatlas.operators.stations import neighbour_differences

    feed, rows = crowded_feed(spark, 40, 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = neighbour_differences(feed)
        assert checked.count() == len(rows)
        assert shuffled_rows(checked) < 6 * len(rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
