"""SQL building blocks shared by the DuckDB statements that check the plans.

The statements are DuckDB SQL over views named after the input tables (observations,
gazetteer, country_info, landing_lines).  They state what a job returns in the plainest
way — whole-degree joins, self-joins — and serve only as an independent check.
"""

# A usable position; NaN is asked for on its own, as comparisons with it may be optimized away.
PLACED = ("NOT isnan(latitude) AND NOT isnan(longitude) "
          "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


# A real yyyyMMdd date, or NULL; applied to a column name.
def real_date(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') "
            f"THEN try_strptime({col}, '%Y%m%d')::DATE END)")


def midpoint(a: str = "tmax", b: str = "tmin") -> str:
    return f"((CAST({a} AS DOUBLE) + CAST({b} AS DOUBLE)) / 2)"


CLEAN_CTE = """clean AS (
  SELECT station, station_name, elevation, latitude, longitude, observation_date, prcp, snwd, snow,
         CASE WHEN tmax = -9999 THEN NULL ELSE tmax END AS tmax,
         CASE WHEN tmin = -9999 THEN NULL ELSE tmin END AS tmin,
         wesd, received_at
  FROM observations)"""

PLACES_CTE = """places AS (
  SELECT geonameid, country_code, latitude, longitude, dem FROM gazetteer WHERE country_code <> '')"""

BOX_BODY = CLEAN_CTE + """,
stations AS (SELECT DISTINCT station, station_name, elevation, latitude, longitude FROM observations),
""" + PLACES_CTE + """,
box_candidates AS (
  SELECT s.station, s.station_name, s.elevation, s.latitude, s.longitude,
         p.geonameid, p.country_code, p.dem, CAST(abs(p.dem - s.elevation) AS DOUBLE) AS subs
  FROM stations s JOIN places p
    ON trunc(s.latitude) = trunc(p.latitude) AND trunc(s.longitude) = trunc(p.longitude)
   AND abs(s.latitude - p.latitude) < 0.035 AND abs(s.longitude - p.longitude) < 0.035
  WHERE NOT isnan(s.latitude) AND NOT isnan(s.longitude)
    AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)),
box_min_score AS (SELECT station, min(subs) AS minimum FROM box_candidates GROUP BY station),
box_station_map AS (
  SELECT DISTINCT c.station, c.station_name, c.elevation, c.latitude, c.longitude, c.country_code
  FROM box_candidates c JOIN box_min_score m ON c.station = m.station AND c.subs = m.minimum),
box_enriched AS (
  SELECT o.station, o.station_name, o.elevation, o.latitude, o.longitude, m.country_code,
         o.observation_date, o.tmax, o.tmin
  FROM clean o LEFT JOIN box_station_map m ON o.station = m.station)"""

BOX_CTES = "WITH " + BOX_BODY + "\n"

GRID_BODY = """gstations AS (SELECT DISTINCT station, station_name, latitude, longitude, elevation FROM observations),
grid_candidates AS (
  SELECT s.station, s.station_name, s.latitude, s.longitude, s.elevation, p.geonameid, p.country_code,
         abs(s.latitude - p.latitude) + abs(s.longitude - p.longitude) + abs(s.elevation - p.dem) AS score
  FROM gstations s JOIN places p
    ON floor(s.latitude * 10) = floor(p.latitude * 10) AND floor(s.longitude * 10) = floor(p.longitude * 10)
  WHERE NOT isnan(s.latitude) AND NOT isnan(s.longitude)
    AND NOT isnan(p.latitude) AND NOT isnan(p.longitude)),
grid_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY score, geonameid, station_name) AS rn
  FROM grid_candidates WHERE score IS NOT NULL AND score < 1000000),
grid_station_map AS (
  SELECT c.station,
         coalesce(r.station_name, 'unknown_station') AS station_name,
         coalesce(r.country_code, 'unknown_region') AS country_code
  FROM (SELECT DISTINCT station FROM grid_candidates) c
  LEFT JOIN (SELECT * FROM grid_ranked WHERE rn = 1) r ON c.station = r.station),
grid_enriched AS (
  SELECT o.station, m.country_code, o.observation_date,
         coalesce(CAST(o.tmax AS DOUBLE), -9999.0) AS tmax, coalesce(CAST(o.tmin AS DOUBLE), -9999.0) AS tmin
  FROM observations o JOIN grid_station_map m ON o.station = m.station),
grid_detail AS (
  SELECT country_code, observation_date, tmax, tmin,
         CASE WHEN tmax = -9999 OR tmin = -9999 THEN -9999.0 ELSE (tmax + tmin) / 2 END AS mean
  FROM grid_enriched)"""

GRID_CTES = "WITH " + PLACES_CTE + ",\n" + GRID_BODY + "\n"
