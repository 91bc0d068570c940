"""Input-level jobs and lookups against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tripmart.plans import inputs, star
from tripmart.plans import inputs_sql as S

CASES = [
    ("filter_trips", inputs.filter_trips_2020, S.FILTER_TRIPS),
    ("combined_trips", inputs.combined_trips, S.COMBINED_TRIPS),
    ("normalize_trips", inputs.normalize_trips_2020, S.NORMALIZE_TRIPS),
    ("split_timestamps", inputs.split_timestamps_2020, S.SPLIT_TIMESTAMPS),
    ("lookup_dates", star.lookup_dates_2020, S.LOOKUP_DATES),
    ("lookup_times", star.lookup_times_2020, S.LOOKUP_TIMES),
    ("lookup_bike", star.lookup_bike_2020, S.LOOKUP_BIKE),
    ("lookup_stations", star.lookup_stations_2020, S.LOOKUP_STATIONS),
    ("lookup_user_type", star.lookup_user_type_2020, S.LOOKUP_USER_TYPE),
    ("project_fact", star.project_fact_2020, S.PROJECT_FACT),
    ("quarantine_bad_trips", inputs.quarantine_bad_trips, S.QUARANTINE_BAD_TRIPS),
    ("duplicate_trip_report", inputs.duplicate_trip_report, S.DUPLICATE_TRIP_REPORT),
    ("cross_file_repeats", inputs.cross_file_repeats, S.CROSS_FILE_REPEATS),
    ("duration_mismatch", inputs.duration_mismatch, S.DURATION_MISMATCH),
    ("late_rows_report", inputs.late_rows_report, S.LATE_ROWS_REPORT),
    ("user_type_share", inputs.user_type_share, S.USER_TYPE_SHARE),
    ("station_name_drift", inputs.station_name_drift, S.STATION_NAME_DRIFT),
    ("station_coordinate_check", inputs.station_coordinate_check, S.STATION_COORDINATE_CHECK),
    ("bike_relocations", inputs.bike_relocations, S.BIKE_RELOCATIONS),
    ("check_unique", star.check_unique, S.CHECK_UNIQUE),
    ("scan_filtered", inputs.scan_filtered, S.SCAN_FILTERED),
    ("scan_columns", inputs.scan_columns, S.SCAN_COLUMNS),
    ("source_profile", inputs.source_profile, S.SOURCE_PROFILE),
    ("profile_shape", inputs.profile_shape, S.PROFILE_SHAPE),
    ("profile_missing", inputs.profile_missing, S.PROFILE_MISSING),
    ("profile_valid_dates", inputs.profile_valid_dates, S.PROFILE_VALID_DATES),
    ("profile_valid_timestamps", inputs.profile_valid_timestamps, S.PROFILE_VALID_TIMESTAMPS),
    ("unmatched_keys_report", inputs.unmatched_keys_report, S.UNMATCHED_KEYS_REPORT),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    src = data_dir(folder)
    df = job(spark, src)
    cols = [c for c in df.columns if c != "created_at"]
    assert_same_rows(df, duck(src), sql, cols)
