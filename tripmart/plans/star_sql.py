"""Reference SQL for the star-schema jobs, written for DuckDB.

Each constant states, over views named after the input tables, what the job
of the same name in ``tripmart.plans.star`` returns. Tests run both and
compare. ``TRIP_FACT_ROWS`` is the shared definition of the trip fact.
"""

# Trimmed optional sign and digits within 32 bits, else NULL.
def _int32(x: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END"


# Trimmed 'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction, else NULL.
def _ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({x}), "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
        f"THEN TRY_CAST(trim({x}) AS TIMESTAMP) END"
    )


_TRIP_COLS = (
    "tripduration, starttime, stoptime, start_station_id, start_station_name, start_station_latitude, "
    "start_station_longitude, end_station_id, end_station_name, end_station_latitude, end_station_longitude, "
    "bikeid, usertype"
)
_TAIL_COLS = "year, month, birth_year, gender"

DIMENSIONS = f"""
dim_user_type AS (SELECT row_number() OVER (ORDER BY user_type_id) AS user_type_id,
                         CAST(user_type_id AS INTEGER) AS user_type_nk, user_type_name FROM user_type),
dim_station AS (SELECT row_number() OVER (ORDER BY station_id) AS station_id,
                       CAST(station_id AS INTEGER) AS station_nk, station_name, latitude, longitude FROM station),
dim_bike AS (SELECT row_number() OVER (ORDER BY bike_id) AS bike_id,
                    CAST(bike_id AS INTEGER) AS bike_nk, type, model, purchase_date FROM bike)
"""

COMBINED = f"""
combined AS (
  SELECT DISTINCT * FROM (
    SELECT {_TRIP_COLS}, CAST(NULL AS VARCHAR) AS postal_code, {_TAIL_COLS}, 2019 AS file_year FROM trips_2019
    UNION ALL
    SELECT {_TRIP_COLS}, postal_code, {_TAIL_COLS}, 2020 AS file_year FROM trips_2020)
  WHERE usertype = 'Subscriber' AND {_int32('tripduration')} > 500)
"""

TRIP_FACT_ROWS = f"""
WITH {DIMENSIONS}, {COMBINED},
parsed AS (
  SELECT {_int32('tripduration')} AS trip_duration, {_ts('starttime')} AS s, {_ts('stoptime')} AS e,
         {_int32('start_station_id')} AS ss, {_int32('end_station_id')} AS es, {_int32('bikeid')} AS b,
         usertype, year, month
  FROM combined),
fact AS (
  SELECT p.trip_duration,
         CASE WHEN CAST(p.s AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31'
              THEN CAST(year(p.s) * 10000 + month(p.s) * 100 + day(p.s) AS INTEGER) END AS start_date,
         CAST(hour(p.s) * 100 + minute(p.s) AS INTEGER) AS start_time,
         CASE WHEN CAST(p.e AS DATE) BETWEEN DATE '1998-01-01' AND DATE '2077-12-31'
              THEN CAST(year(p.e) * 10000 + month(p.e) * 100 + day(p.e) AS INTEGER) END AS stop_date,
         CAST(hour(p.e) * 100 + minute(p.e) AS INTEGER) AS stop_time,
         s1.station_id AS start_station_id, s2.station_id AS end_station_id, b.bike_id, u.user_type_id,
         p.year, p.month
  FROM parsed p
  LEFT JOIN dim_station s1 ON s1.station_nk = p.ss
  LEFT JOIN dim_station s2 ON s2.station_nk = p.es
  LEFT JOIN dim_bike b ON b.bike_nk = p.b
  LEFT JOIN dim_user_type u ON u.user_type_name = p.usertype)
"""

_DAY_NAME = "dayname(make_date(start_date // 10000, (start_date // 100) % 100, start_date % 100))"
_START_DAY = "make_date(start_date // 10000, (start_date // 100) % 100, start_date % 100)"

TRIP_FACT = TRIP_FACT_ROWS + "SELECT * FROM fact"

BIKE_USAGE = TRIP_FACT_ROWS + """
SELECT bike_id, CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(trip_duration) AS BIGINT) AS total_duration
FROM fact GROUP BY bike_id"""

TRIPS_BY_WEEKDAY = TRIP_FACT_ROWS + f"""
SELECT {_DAY_NAME} AS day_name, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(trip_duration) AS BIGINT) AS total_duration, CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
FROM fact WHERE start_date IS NOT NULL GROUP BY 1"""

TRIPS_BY_HOUR = TRIP_FACT_ROWS + """
SELECT lpad(CAST(start_time // 100 AS VARCHAR), 2, '0') AS hours_24, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
FROM fact WHERE start_time IS NOT NULL GROUP BY 1"""

WEEKEND_WEEKDAY_USAGE = TRIP_FACT_ROWS + f"""
SELECT CAST(start_date // 10000 AS INTEGER) AS year_actual,
       CASE WHEN isodow({_START_DAY}) >= 6 THEN 'weekend' ELSE 'weekday' END AS weekend_indr,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(trip_duration) AS BIGINT) AS total_duration,
       CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
FROM fact WHERE start_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_TRIP_SUMMARY = TRIP_FACT_ROWS + """
SELECT CAST(start_date // 10000 AS INTEGER) AS year_actual, CAST((start_date // 100) % 100 AS INTEGER) AS month_actual,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(count(DISTINCT bike_id) AS BIGINT) AS distinct_bikes,
       CAST(sum(trip_duration) AS BIGINT) AS total_duration, CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
FROM fact WHERE start_date IS NOT NULL GROUP BY 1, 2"""

QUARTERLY_DURATION_STATS = TRIP_FACT_ROWS + """
SELECT CAST(start_date // 10000 AS INTEGER) AS year_actual,
       ['First', 'Second', 'Third', 'Fourth'][CAST(((start_date // 100) % 100 - 1) // 3 + 1 AS INTEGER)] AS quarter_name,
       CAST(count(*) AS BIGINT) AS trip_count, min(trip_duration) AS min_duration, max(trip_duration) AS max_duration,
       CAST(sum(trip_duration) AS BIGINT) AS total_duration, CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
FROM fact WHERE start_date IS NOT NULL GROUP BY 1, 2"""

DAY_NIGHT_USAGE = TRIP_FACT_ROWS + """
SELECT CASE WHEN start_time // 100 BETWEEN 7 AND 19 THEN 'Day' ELSE 'Night' END AS day_night,
       CASE WHEN start_time // 100 < 12 THEN 'AM' ELSE 'PM' END AS day_time_name,
       CAST(count(*) AS BIGINT) AS trip_count, CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
FROM fact WHERE start_time IS NOT NULL GROUP BY 1, 2"""

STATION_FLOWS = TRIP_FACT_ROWS + """
, dep AS (SELECT start_station_id AS sid, count(*) AS n FROM fact WHERE start_station_id IS NOT NULL GROUP BY 1)
, arr AS (SELECT end_station_id AS sid, count(*) AS n FROM fact WHERE end_station_id IS NOT NULL GROUP BY 1)
SELECT d.station_id, d.station_nk, d.station_name,
       CAST(coalesce(dep.n, 0) AS BIGINT) AS departures, CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals,
       CAST(coalesce(arr.n, 0) - coalesce(dep.n, 0) AS BIGINT) AS net_inflow
FROM dim_station d LEFT JOIN dep ON dep.sid = d.station_id LEFT JOIN arr ON arr.sid = d.station_id"""

STATION_HOURLY_NET_FLOW = TRIP_FACT_ROWS + """
, moves AS (
  SELECT start_station_id AS station_id, CAST(start_time // 100 AS INTEGER) AS hour, 1 AS dep, 0 AS arr FROM fact
  WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
  UNION ALL
  SELECT end_station_id, CAST(stop_time // 100 AS INTEGER), 0, 1 FROM fact
  WHERE end_station_id IS NOT NULL AND stop_time IS NOT NULL)
SELECT station_id, hour, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_inflow
FROM moves GROUP BY 1, 2"""

TOP_ROUTES = TRIP_FACT_ROWS + """
, pairs AS (
  SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trip_count,
         CAST(avg(trip_duration) AS DOUBLE) AS avg_duration
  FROM fact WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, start_station_id, end_station_id) AS INTEGER) AS route_rank,
       p.start_station_id, p.end_station_id, s.station_nk AS start_station_nk, e.station_nk AS end_station_nk,
       p.trip_count, p.avg_duration
FROM pairs p JOIN dim_station s ON s.station_id = p.start_station_id JOIN dim_station e ON e.station_id = p.end_station_id
ORDER BY route_rank LIMIT 10"""

TOP_BIKES = TRIP_FACT_ROWS + """
, per_bike AS (
  SELECT bike_id, CAST(count(*) AS BIGINT) AS trip_count, CAST(sum(trip_duration) AS BIGINT) AS total_duration
  FROM fact WHERE bike_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_duration DESC, p.bike_id) AS INTEGER) AS bike_rank,
       p.bike_id, b.bike_nk, b.model, p.trip_count, p.total_duration
FROM per_bike p JOIN dim_bike b ON b.bike_id = p.bike_id
ORDER BY bike_rank LIMIT 10"""

OVERNIGHT_TRIPS = TRIP_FACT_ROWS + f"""
, d AS (
  SELECT start_date, datediff('day', {_START_DAY},
         make_date(stop_date // 10000, (stop_date // 100) % 100, stop_date % 100)) AS days
  FROM fact WHERE start_date IS NOT NULL AND stop_date IS NOT NULL)
SELECT start_date, CAST(count(*) AS BIGINT) AS overnight_count, CAST(max(days) AS INTEGER) AS max_days
FROM d WHERE days > 0 GROUP BY 1"""

DAILY_ACTIVE_BIKES = TRIP_FACT_ROWS + """
SELECT start_date, CAST(count(*) AS BIGINT) AS trip_count, CAST(count(DISTINCT bike_id) AS BIGINT) AS active_bikes
FROM fact WHERE start_date IS NOT NULL GROUP BY 1"""

IDLE_BIKES = TRIP_FACT_ROWS + """
SELECT b.bike_id, b.bike_nk, b.type, b.model, b.purchase_date FROM dim_bike b
WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.bike_id = b.bike_id)"""

STATION_ROLLING_7D = TRIP_FACT_ROWS + f"""
, daily AS (
  SELECT start_station_id, start_date, {_START_DAY} AS day, CAST(count(*) AS BIGINT) AS day_count
  FROM fact WHERE start_station_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2)
SELECT a.start_station_id, a.start_date, a.day_count, CAST(sum(b.day_count) AS BIGINT) AS rolling_7d_count
FROM daily a JOIN daily b ON a.start_station_id = b.start_station_id AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY 1, 2, 3"""

DIM_USER_TYPE = f"WITH {DIMENSIONS} SELECT * FROM dim_user_type"
DIM_STATION = f"WITH {DIMENSIONS} SELECT * FROM dim_station"
DIM_BIKE = f"WITH {DIMENSIONS} SELECT * FROM dim_bike"

BIKE_MONTHLY_USAGE = TRIP_FACT_ROWS + """
SELECT bike_id, CAST(start_date // 100 AS INTEGER) AS start_month, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(trip_duration) AS BIGINT) AS total_duration
FROM fact WHERE bike_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2"""
