"""Reference SQL for the input-level jobs of ``tripmart.plans.inputs`` and the lookups, for DuckDB.

Views are named after the input tables. Each constant states what the job
of the same name returns; tests compare the two.
"""

from tripmart.plans.star_sql import DIMENSIONS, _int32, _ts
from tripmart.sources.tables import SHARED_TRIP_COLUMNS, TRIP_COLUMNS

_T18 = ", ".join(TRIP_COLUMNS)
_T17 = ", ".join(SHARED_TRIP_COLUMNS)
_T19_AS_18 = _T18.replace("postal_code", "CAST(NULL AS VARCHAR) AS postal_code")

TAGGED = f"""
tagged AS (
  SELECT 'trips_2019' AS source_file, {_T19_AS_18} FROM trips_2019
  UNION ALL
  SELECT 'trips_2020' AS source_file, {_T18} FROM trips_2020)
"""

_QUALIFIES = f"usertype = 'Subscriber' AND {_int32('tripduration')} > 500"

FILTER_TRIPS = f"SELECT * FROM trips_2020 WHERE {_QUALIFIES}"

COMBINED_TRIPS = f"""
SELECT DISTINCT {_T19_AS_18} FROM trips_2019 WHERE {_QUALIFIES}
UNION ALL
SELECT DISTINCT {_T18} FROM trips_2020 WHERE {_QUALIFIES}"""

NORMALIZE_TRIPS = f"""
SELECT {_int32('tripduration')} AS trip_duration, starttime, stoptime, start_station_id AS start_station_nk,
       start_station_name, start_station_latitude, start_station_longitude, end_station_id AS end_station_nk,
       end_station_name, end_station_latitude, end_station_longitude, bikeid AS bike_nk, usertype AS user_type_name,
       postal_code, year, month, birth_year, gender
FROM trips_2020"""

SPLIT_TIMESTAMPS = f"""
SELECT starttime, stoptime, CAST(s AS DATE) AS start_date, CAST(hour(s) * 100 + minute(s) AS INTEGER) AS start_time,
       CAST(e AS DATE) AS stop_date, CAST(hour(e) * 100 + minute(e) AS INTEGER) AS stop_time
FROM (SELECT starttime, stoptime, {_ts('starttime')} AS s, {_ts('stoptime')} AS e FROM trips_2020)"""

_IN_CALENDAR = "BETWEEN DATE '1998-01-01' AND DATE '2077-12-31'"

LOOKUP_DATES = f"""
SELECT starttime, stoptime,
       CASE WHEN CAST(s AS DATE) {_IN_CALENDAR} THEN CAST(year(s) * 10000 + month(s) * 100 + day(s) AS INTEGER) END AS start_date,
       CASE WHEN CAST(e AS DATE) {_IN_CALENDAR} THEN CAST(year(e) * 10000 + month(e) * 100 + day(e) AS INTEGER) END AS stop_date
FROM (SELECT starttime, stoptime, {_ts('starttime')} AS s, {_ts('stoptime')} AS e FROM trips_2020)"""

LOOKUP_TIMES = f"""
SELECT starttime, stoptime, CAST(hour(s) * 100 + minute(s) AS INTEGER) AS start_time,
       CAST(hour(e) * 100 + minute(e) AS INTEGER) AS stop_time
FROM (SELECT starttime, stoptime, {_ts('starttime')} AS s, {_ts('stoptime')} AS e FROM trips_2020)"""

LOOKUP_BIKE = f"""
WITH {DIMENSIONS}
SELECT t.bikeid, b.bike_id FROM trips_2020 t LEFT JOIN dim_bike b ON b.bike_nk = {_int32('t.bikeid')}"""

LOOKUP_STATIONS = f"""
WITH {DIMENSIONS}
SELECT t.start_station_id AS start_station_nk, t.end_station_id AS end_station_nk,
       s.station_id AS start_station_id, e.station_id AS end_station_id
FROM trips_2020 t
LEFT JOIN dim_station s ON s.station_nk = {_int32('t.start_station_id')}
LEFT JOIN dim_station e ON e.station_nk = {_int32('t.end_station_id')}"""

LOOKUP_USER_TYPE = f"""
WITH {DIMENSIONS}
SELECT t.usertype, u.user_type_id FROM trips_2020 t LEFT JOIN dim_user_type u ON u.user_type_name = t.usertype"""

PROJECT_FACT = f"""
WITH {DIMENSIONS},
p AS (SELECT {_int32('tripduration')} AS trip_duration, {_ts('starttime')} AS s, {_ts('stoptime')} AS e,
             {_int32('start_station_id')} AS ss, {_int32('end_station_id')} AS es, {_int32('bikeid')} AS b,
             usertype, year, month
      FROM trips_2020 WHERE {_QUALIFIES})
SELECT p.trip_duration,
       CASE WHEN CAST(p.s AS DATE) {_IN_CALENDAR} THEN CAST(year(p.s) * 10000 + month(p.s) * 100 + day(p.s) AS INTEGER) END AS start_date,
       CAST(hour(p.s) * 100 + minute(p.s) AS INTEGER) AS start_time,
       CASE WHEN CAST(p.e AS DATE) {_IN_CALENDAR} THEN CAST(year(p.e) * 10000 + month(p.e) * 100 + day(p.e) AS INTEGER) END AS stop_date,
       CAST(hour(p.e) * 100 + minute(p.e) AS INTEGER) AS stop_time,
       s1.station_id AS start_station_id, s2.station_id AS end_station_id, b.bike_id, u.user_type_id, p.year, p.month
FROM p
LEFT JOIN dim_station s1 ON s1.station_nk = p.ss
LEFT JOIN dim_station s2 ON s2.station_nk = p.es
LEFT JOIN dim_bike b ON b.bike_nk = p.b
LEFT JOIN dim_user_type u ON u.user_type_name = p.usertype"""

QUARANTINE_BAD_TRIPS = f"""
WITH {TAGGED},
p AS (SELECT source_file, tripduration, starttime, stoptime, {_int32('tripduration')} AS d,
             {_ts('starttime')} AS s, {_ts('stoptime')} AS e FROM tagged)
SELECT source_file, 'bad_duration' AS reason, tripduration, starttime, stoptime FROM p WHERE d IS NULL
UNION ALL SELECT source_file, 'bad_starttime', tripduration, starttime, stoptime FROM p WHERE s IS NULL
UNION ALL SELECT source_file, 'bad_stoptime', tripduration, starttime, stoptime FROM p WHERE e IS NULL
UNION ALL SELECT source_file, 'stop_before_start', tripduration, starttime, stoptime FROM p WHERE e < s"""

DUPLICATE_TRIP_REPORT = f"""
WITH {TAGGED}
SELECT source_file, {_T18}, CAST(count(*) AS BIGINT) AS copies FROM tagged
GROUP BY ALL HAVING count(*) > 1"""

CROSS_FILE_REPEATS = f"""
WITH a AS (SELECT {_T17}, count(*) AS copies_2019 FROM trips_2019 GROUP BY ALL),
     b AS (SELECT {_T17}, count(*) AS copies_2020 FROM trips_2020 GROUP BY ALL)
SELECT {', '.join('a.' + c for c in SHARED_TRIP_COLUMNS)},
       CAST(a.copies_2019 AS BIGINT) AS copies_2019, CAST(b.copies_2020 AS BIGINT) AS copies_2020
FROM a JOIN b ON {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in SHARED_TRIP_COLUMNS)}"""

DURATION_MISMATCH = f"""
WITH {TAGGED},
p AS (SELECT source_file, tripduration, starttime, stoptime, {_int32('tripduration')} AS d,
             CAST(epoch_us({_ts('stoptime')}) - epoch_us({_ts('starttime')}) AS DOUBLE) / 1000000.0 AS gap_seconds
      FROM tagged)
SELECT source_file, tripduration, starttime, stoptime, gap_seconds FROM p
WHERE d IS NOT NULL AND gap_seconds IS NOT NULL AND abs(gap_seconds - d) > 60"""

LATE_ROWS_REPORT = f"""
WITH {TAGGED},
p AS (SELECT source_file, {_ts('starttime')} AS s FROM tagged)
SELECT source_file, strftime(s, '%Y-%m') AS start_month, CAST(count(*) AS BIGINT) AS late_rows FROM p
WHERE s IS NOT NULL AND year(s) <> CASE source_file WHEN 'trips_2019' THEN 2019 ELSE 2020 END
GROUP BY 1, 2"""

USER_TYPE_SHARE = f"""
WITH {TAGGED},
c AS (SELECT source_file, year, month, usertype, count(*) AS row_count FROM tagged GROUP BY ALL)
SELECT source_file, year, month, usertype, CAST(row_count AS BIGINT) AS row_count,
       CAST(row_count AS DOUBLE) / sum(row_count) OVER (PARTITION BY source_file, year, month) AS share
FROM c"""

STATION_NAME_DRIFT = f"""
WITH {TAGGED},
roles AS (SELECT {_int32('start_station_id')} AS sid, start_station_name AS name FROM tagged
          UNION ALL SELECT {_int32('end_station_id')}, end_station_name FROM tagged),
named AS (SELECT sid, trim(name) AS trip_name, count(*) AS occurrences FROM roles
          WHERE sid IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2)
SELECT CAST(s.station_id AS INTEGER) AS station_nk, s.station_name, n.trip_name, CAST(n.occurrences AS BIGINT) AS occurrences
FROM named n JOIN station s ON s.station_id = n.sid
WHERE s.station_name IS NOT NULL AND trim(s.station_name) <> n.trip_name"""

STATION_COORDINATE_CHECK = f"""
WITH {TAGGED},
flagged AS (
  SELECT station_id, station_name, 'missing' AS issue FROM station WHERE latitude IS NULL OR longitude IS NULL
  UNION ALL SELECT station_id, station_name, 'zero' FROM station WHERE latitude = 0 AND longitude = 0
  UNION ALL SELECT station_id, station_name, 'out_of_range' FROM station
  WHERE abs(latitude) > 90 OR abs(longitude) > 180),
touch AS (SELECT {_int32('start_station_id')} AS a, {_int32('end_station_id')} AS b FROM tagged)
SELECT f.station_id, f.station_name, f.issue,
       CAST((SELECT count(*) FROM touch t WHERE t.a = f.station_id OR t.b = f.station_id) AS BIGINT) AS trip_rows
FROM flagged f"""

BIKE_RELOCATIONS = f"""
WITH q AS (
  SELECT DISTINCT {_T17} FROM (SELECT {_T17} FROM trips_2019 WHERE {_QUALIFIES}
                               UNION ALL SELECT {_T17} FROM trips_2020 WHERE {_QUALIFIES})),
p AS (SELECT {_int32('bikeid')} AS bike, {_ts('starttime')} AS s, {_ts('stoptime')} AS e,
             {_int32('start_station_id')} AS ss, {_int32('end_station_id')} AS es FROM q),
o AS (SELECT bike, s, e, ss, es,
             lag(es) OVER w AS prev_es, lag(e) OVER w AS prev_e
      FROM p WHERE bike IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND ss IS NOT NULL AND es IS NOT NULL
      WINDOW w AS (PARTITION BY bike ORDER BY s, e, ss, es))
SELECT bike AS bike_nk, prev_es AS from_station_nk, ss AS to_station_nk, prev_e AS prev_stoptime, s AS next_starttime
FROM o WHERE prev_e IS NOT NULL AND prev_es <> ss"""

CHECK_UNIQUE = """
SELECT 'user_type' AS table_name, 'user_type_id' AS column_name, CAST(user_type_id AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS copies FROM user_type WHERE user_type_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'station', 'station_id', CAST(station_id AS VARCHAR), count(*) FROM station
  WHERE station_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'bike', 'bike_id', CAST(bike_id AS VARCHAR), count(*) FROM bike
  WHERE bike_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'user_type', 'user_type_name', user_type_name, count(*) FROM user_type
  WHERE user_type_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""

SCAN_FILTERED = "SELECT * FROM bike WHERE type = 'classic'"
SCAN_COLUMNS = "SELECT station_name, station_id FROM station"

# Columns of each input, in file order, as the profiles report them.
INPUT_COLUMNS = {
    "user_type": (("user_type_id", "bigint"), ("user_type_name", "string")),
    "station": (("station_id", "bigint"), ("station_name", "string"), ("latitude", "double"), ("longitude", "double")),
    "bike": (("bike_id", "bigint"), ("type", "string"), ("model", "string"), ("purchase_date", "date")),
    "trips_2019": tuple((c, "string") for c in SHARED_TRIP_COLUMNS),
    "trips_2020": tuple((c, "string") for c in TRIP_COLUMNS),
}

_LAYOUT_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{1,4}'"


def _valid(table: str, column: str) -> str:
    if (table, column) == ("bike", "purchase_date"):
        return "count(purchase_date)"
    if table.startswith("trips_") and column in ("starttime", "stoptime"):
        return (f"count(*) FILTER (WHERE regexp_full_match({column}, {_LAYOUT_TS}) "
                f"AND TRY_CAST({column} AS TIMESTAMP) IS NOT NULL)")
    return None


def _profile_rows() -> str:
    parts = []
    for table, cols in INPUT_COLUMNS.items():
        for i, (c, t) in enumerate(cols, start=1):
            valid = _valid(table, c)
            valid_pct = f"CAST({valid} AS DOUBLE) / NULLIF(count(*), 0) * 100" if valid else "CAST(NULL AS DOUBLE)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {i} AS ordinal, '{t}' AS data_type, "
                f"CAST(count(*) AS BIGINT) AS row_count, {len(cols)} AS column_count, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS null_pct, "
                f"{valid_pct} AS valid_pct FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


PROFILE_ROWS = _profile_rows()
SOURCE_PROFILE = (
    f"SELECT table_name, column_name, row_count, column_count, data_type, null_pct, valid_pct FROM ({PROFILE_ROWS})"
)
PROFILE_SHAPE = f"SELECT table_name, column_name, ordinal, data_type, row_count, column_count FROM ({PROFILE_ROWS})"
PROFILE_MISSING = f"SELECT table_name, column_name, null_pct FROM ({PROFILE_ROWS})"
PROFILE_VALID_DATES = (
    f"SELECT table_name, column_name, valid_pct FROM ({PROFILE_ROWS}) "
    "WHERE table_name = 'bike' AND column_name = 'purchase_date'"
)
PROFILE_VALID_TIMESTAMPS = (
    f"SELECT table_name, column_name, valid_pct FROM ({PROFILE_ROWS}) "
    "WHERE table_name LIKE 'trips_%' AND column_name IN ('starttime', 'stoptime')"
)

UNMATCHED_KEYS_REPORT = f"""
WITH {DIMENSIONS},
c AS (SELECT DISTINCT {_T19_AS_18}, 2019 AS f FROM trips_2019 WHERE {_QUALIFIES}
      UNION ALL SELECT DISTINCT {_T18}, 2020 FROM trips_2020 WHERE {_QUALIFIES}),
p AS (SELECT {_int32('start_station_id')} AS ss, {_int32('end_station_id')} AS es, {_int32('bikeid')} AS b,
             usertype, {_ts('starttime')} AS s, {_ts('stoptime')} AS e FROM c),
k AS (
  SELECT p.*, s1.station_id AS ssid, s2.station_id AS esid, bk.bike_id AS bid, u.user_type_id AS uid
  FROM p LEFT JOIN dim_station s1 ON s1.station_nk = p.ss LEFT JOIN dim_station s2 ON s2.station_nk = p.es
  LEFT JOIN dim_bike bk ON bk.bike_nk = p.b LEFT JOIN dim_user_type u ON u.user_type_name = p.usertype)
SELECT key_name, CAST(sum(CASE WHEN NOT r THEN 1 ELSE 0 END) AS BIGINT) AS missing,
       CAST(sum(CASE WHEN r AND NOT m THEN 1 ELSE 0 END) AS BIGINT) AS unmatched,
       CAST(sum(CASE WHEN m THEN 1 ELSE 0 END) AS BIGINT) AS matched
FROM (
  SELECT 'start_station' AS key_name, ss IS NOT NULL AS r, ssid IS NOT NULL AS m FROM k
  UNION ALL SELECT 'end_station', es IS NOT NULL, esid IS NOT NULL FROM k
  UNION ALL SELECT 'bike', b IS NOT NULL, bid IS NOT NULL FROM k
  UNION ALL SELECT 'user_type', usertype IS NOT NULL, uid IS NOT NULL FROM k
  UNION ALL SELECT 'start_date', s IS NOT NULL, CAST(s AS DATE) {_IN_CALENDAR} FROM k
  UNION ALL SELECT 'stop_date', e IS NOT NULL, CAST(e AS DATE) {_IN_CALENDAR} FROM k
  UNION ALL SELECT 'start_time', s IS NOT NULL, s IS NOT NULL FROM k
  UNION ALL SELECT 'stop_time', e IS NOT NULL, e IS NOT NULL FROM k)
GROUP BY key_name"""
