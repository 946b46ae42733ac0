"""Distance-based jobs against brute-force SQL over every station-place pair."""

import math
import random

import pytest

from wxatlas.operators import clusters, nearest
from wxatlas.plans import nearest as plans

from .oracle import check_query

CASES = [
    (plans.nearest_town, plans.NEAREST_TOWN_SQL),
    (plans.nearest_town_totals, plans.NEAREST_TOWN_TOTALS_SQL),
    (plans.nearest_town_by_date, plans.NEAREST_TOWN_BY_DATE_SQL),
    (plans.nearest_town_expanding_radius, plans.NEAREST_TOWN_EXPANDING_RADIUS_SQL),
    (plans.station_country_by_places, plans.STATION_COUNTRY_BY_PLACES_SQL),
    (plans.place_density_cells, plans.PLACE_DENSITY_CELLS_SQL),
    (plans.profile_disagreement, plans.PROFILE_DISAGREEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, which, job, sql):
    check_query(spark, request.getfixturevalue(which), job, sql)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dp, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_pairs_within_poles_and_antimeridian(spark):
    rng = random.Random(7)
    pts = []
    for centre in [(89.9, 0.0), (-89.95, 120.0), (10.0, 179.99), (-5.0, -179.95), (0.0, 0.0)]:
        for _ in range(40):
            lat = max(-90.0, min(90.0, centre[0] + rng.uniform(-0.3, 0.3)))
            lon = centre[1] + rng.uniform(-0.4, 0.4)
            lon = (lon + 180.0) % 360.0 - 180.0
            pts.append((lat, lon))
    left = spark.createDataFrame([(f"s{i}", la, lo) for i, (la, lo) in enumerate(pts)],
                                 "station string, latitude double, longitude double")
    right = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(pts)],
                                  "geonameid long, _plat double, _plon double")
    got = {(r.station, r.geonameid) for r in nearest.pairs_within(left, right, 25.0).collect()}
    want = {(f"s{i}", j) for i, a in enumerate(pts) for j, b in enumerate(pts) if _haversine(a, b) <= 25.0}
    assert got == want


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_brute_force(spark):
    rng = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    got = clusters.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.id: r.label for r in got} == _components(nodes, edges)


def test_site_clusters_brute_force(spark, odd_dir):
    rows = plans.station_site_clusters(spark, odd_dir).collect()
    obs = spark.read.parquet(f"{odd_dir}/observations.parquet").select("station", "latitude", "longitude").distinct().collect()
    pos = [(r.station, r.latitude, r.longitude) for r in obs
           if r.latitude is not None and r.longitude is not None and not math.isnan(r.latitude)
           and not math.isnan(r.longitude) and -90 <= r.latitude <= 90 and -180 <= r.longitude <= 180]
    nodes = sorted({p[0] for p in pos})
    edges = [(a[0], b[0]) for i, a in enumerate(pos) for b in pos[i + 1:]
             if a[0] != b[0] and _haversine(a[1:], b[1:]) <= 1.0]
    want = _components(nodes, edges)
    got = {r.station: r.site for r in rows}
    assert got == want
    sizes = {}
    for s in want.values():
        sizes[s] = sizes.get(s, 0) + 1
    assert all(r.members == sizes[r.site] for r in rows)


def test_connected_components_long_chain(spark):
    # a path of 300 nodes numbered against its direction settles to its smallest id
    nodes = [f"n{i:04d}" for i in range(300)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(299)] + [("n9999", "n9998")]
    got = clusters.connected_components(
        spark.createDataFrame([(n,) for n in nodes + ["n9998", "n9999"]], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()
    labels = {r.id: r.label for r in got}
    assert all(labels[n] == "n0000" for n in nodes) and labels["n9999"] == "n9998"
