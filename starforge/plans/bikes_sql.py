"""Reference SQL (DuckDB dialect) for the bike-trip queries."""

DEPARTURES_AND_ARRIVALS_PER_STATION_SQL = """
WITH d AS (SELECT from_station_id AS id, count(*) AS num_departures FROM bike_trips GROUP BY 1),
a AS (SELECT to_station_id AS id, count(*) AS num_arrivals FROM bike_trips GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS id, from_station_name AS name FROM bike_trips)
SELECT n.id AS station_id, n.name AS station_name, d.num_departures, a.num_arrivals
FROM n JOIN d ON n.id = d.id JOIN a ON n.id = a.id
"""

TRIPS_BORN_AFTER_2000_SQL = """
SELECT * FROM bike_trips WHERE birthyear > 2000
"""

TRIPS_BORN_1945_OR_EARLIER_SQL = """
SELECT * FROM bike_trips WHERE birthyear > 0 AND birthyear <= 1945
"""

TRIPS_PER_BIKE_SQL = """
SELECT bikeid, count(bikeid) AS rides FROM bike_trips GROUP BY bikeid
"""

STATIONS_PER_CITY_SQL = """
SELECT city, count(city) AS stations FROM bike_stations GROUP BY city
"""

DURATION_SUMMARY_PER_BIKE_SQL = """
SELECT bikeid, max(tripduration) AS max_tripduration, min(tripduration) AS min_tripduration,
       CAST(avg(tripduration) AS DOUBLE) AS average_tripduration
FROM bike_trips GROUP BY bikeid
"""

_TRIP_COLUMNS = ("trip_id, start_time, end_time, bikeid, tripduration, from_station_id, from_station_name, "
                 "to_station_id, to_station_name, usertype, gender, birthyear")

JUNE_2018_TRIPS_SQL = f"""
SELECT {_TRIP_COLUMNS}, 2018 AS year, 6 AS month FROM bike_trips WHERE source_file = 'trips/2018/6/trips.csv'
"""

TRIPS_OF_2018_FILES_SQL = f"""
SELECT {_TRIP_COLUMNS},
       CAST(split_part(source_file, '/', 2) AS INTEGER) AS year,
       CAST(split_part(source_file, '/', 3) AS INTEGER) AS month
FROM bike_trips
WHERE source_file IN ({", ".join(f"'trips/2018/{m}/trips.csv'" for m in range(1, 13))})
"""

CHECKED_TRIPS_SQL = """
WITH t AS (SELECT *, row_number() OVER (PARTITION BY trip_id) AS nth FROM bike_trips),
checks AS (
  SELECT 'unique' AS "check", 'trip_id' AS column_name, count(*) FILTER (nth > 1) AS observed FROM t
  UNION ALL SELECT 'foreign_key', 'from_station_id',
    count(*) FILTER (from_station_id IS NULL OR from_station_id NOT IN (SELECT id FROM bike_stations)) FROM t
  UNION ALL SELECT 'foreign_key', 'to_station_id',
    count(*) FILTER (to_station_id IS NULL OR to_station_id NOT IN (SELECT id FROM bike_stations)) FROM t
  UNION ALL SELECT 'order', 'end_time', count(*) FILTER (end_time < start_time) FROM t),
loaded AS (SELECT count(*) AS n FROM t WHERE nth = 1 AND from_station_id IN (SELECT id FROM bike_stations)
  AND to_station_id IN (SELECT id FROM bike_stations) AND NOT coalesce(end_time < start_time, false))
SELECT "check", column_name, observed, 0 AS expected, observed = 0 AS passed FROM checks
UNION ALL SELECT 'has_rows', '', n, 1, n >= 1 FROM loaded
"""

BIKES_MOVED_SQL = """
WITH once AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips),
m AS (SELECT lag(to_station_id) OVER (PARTITION BY bikeid ORDER BY start_time, trip_id) AS taken,
             from_station_id AS brought FROM once),
e AS (SELECT taken AS station_id, 1 AS t, 0 AS b FROM m WHERE taken <> brought
      UNION ALL SELECT brought, 0, 1 FROM m WHERE taken <> brought)
SELECT station_id, sum(t)::BIGINT AS taken_away, sum(b)::BIGINT AS brought_in FROM e GROUP BY station_id
"""

LAST_DOCK_SQL = """
SELECT DISTINCT ON (bikeid) bikeid, to_station_id AS station_id, to_station_name AS station_name,
       end_time AS docked_at, trip_id
FROM bike_trips WHERE bikeid IS NOT NULL ORDER BY bikeid, end_time DESC NULLS LAST, trip_id DESC NULLS LAST
"""
