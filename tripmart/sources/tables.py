"""Names, layouts and readers of the raw input tables.

The operator's database gives ``user_type``, ``station`` and ``bike``; the
yearly trip extracts give ``trips_2019`` (17 text columns) and
``trips_2020`` (the same plus ``postal_code``). Each table is read from
``<source_dir>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_TABLES = ("user_type", "station", "bike")
TRIP_FILES = ("trips_2019", "trips_2020")
INPUT_TABLES = SOURCE_TABLES + TRIP_FILES

# The trip columns in file order; trips_2019 lacks postal_code.
TRIP_COLUMNS = (
    "tripduration",
    "starttime",
    "stoptime",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bikeid",
    "usertype",
    "postal_code",
    "year",
    "month",
    "birth_year",
    "gender",
)
SHARED_TRIP_COLUMNS = tuple(c for c in TRIP_COLUMNS if c != "postal_code")

# The calendar year each trip file is meant to hold.
FILE_YEARS = {"trips_2019": 2019, "trips_2020": 2020}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<source_dir>/<name>.parquet``, with the columns that it has."""
    return spark.read.parquet(table_path(source_dir, name))


def with_plain_headers(df: DataFrame) -> DataFrame:
    """Trip columns under their plain names: the source's CSV headers have blanks, as in ``start station id``."""
    plain = {c: c.strip().replace(" ", "_") for c in df.columns}
    return df.withColumnsRenamed({c: n for c, n in plain.items() if n in TRIP_COLUMNS and n not in df.columns})


def align_trip_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All 18 trip columns in file order, then ``keep``.

    ``postal_code``, which older files lack, becomes NULL text; any other missing
    trip column is an error.
    """
    df = with_plain_headers(df)
    missing = [c for c in SHARED_TRIP_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"trip columns are missing: {', '.join(missing)}")
    if "postal_code" not in df.columns:
        df = df.withColumn("postal_code", F.lit(None).cast("string"))
    return df.select(*TRIP_COLUMNS, *keep)


def read_trip_files(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Both yearly trip files, keyed by file name, with their own columns."""
    return {name: with_plain_headers(read_table(spark, source_dir, name)) for name in TRIP_FILES}


def tagged_trips(frames: dict[str, DataFrame]) -> DataFrame:
    """All rows of every trip file as 18 columns plus ``source_file``."""
    parts = [align_trip_columns(df).withColumn("source_file", F.lit(name)) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source_file", *TRIP_COLUMNS)
