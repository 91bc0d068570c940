"""Streaming jobs over trip files that grow by appended Parquet files.

Each job is a Structured Streaming query with a checkpoint folder, so a
restart resumes from the last committed batch and neither loses nor repeats
rows. Aggregates keep their running state in the state store and rewrite
their (small, key-bounded) result table each batch; de-duplication keeps the
seen-row keys in state; row outputs go to a Parquet file sink, which commits
each batch exactly once. A job called again with the same ``folder`` takes up
where it stopped.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.parsing import int32_from_text, local_timestamp_from_text
from tripmart.operators.trips import StarDimensions, filter_trips, looked_up_trips
from tripmart.session import new_work_dir
from tripmart.sources.tables import TRIP_COLUMNS, TRIP_FILES, align_trip_columns, read_table, table_path

# New files of one extract that a batch takes at most; the rest follows in further batches.
FILES_PER_BATCH = 200


@dataclass(frozen=True)
class StreamSource:
    """Files of one trip extract: a folder, optionally narrowed by a file-name glob."""

    name: str
    folder: str
    glob: str | None = None


def table_sources(spark: SparkSession, source_dir: str, names=TRIP_FILES) -> list[StreamSource]:
    """Stream each ``<source_dir>/<name>.parquet``: a folder of files as it grows, or a
    single file (streamed from its parent folder, narrowed to that file name)."""
    out = []
    for n in names:
        path = table_path(source_dir, n)
        files = spark.read.parquet(path).inputFiles()
        single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{n}.parquet")
        out.append(StreamSource(n, source_dir, f"{n}.parquet") if single else StreamSource(n, path))
    return out


def read_stream(spark: SparkSession, source: StreamSource, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of one source, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source.folder)


def tagged_stream(spark: SparkSession, sources: list[StreamSource], schemas: Mapping[str, StructType],
                  max_files: int | None = None) -> DataFrame:
    """All trip streams as 18 columns plus ``source_file``."""
    parts = [
        align_trip_columns(read_stream(spark, s, schemas[s.name], max_files)).withColumn("source_file", F.lit(s.name))
        for s in sources
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Rows and summed readable durations per hour window of the start; no row is late."""
    start = local_timestamp_from_text("starttime")
    return (
        trips.select(start.alias("start"), int32_from_text("tripduration").cast("bigint").alias("d"))
        .where(F.col("start").isNotNull())
        .groupBy(F.window("start", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trip_rows"), F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("duration_sum"))
        .select(F.col("w.start").alias("window_start"), "trip_rows", "duration_sum")
    )


def station_totals(trips: DataFrame) -> DataFrame:
    """Running departures and ridden seconds per start station of qualifying rows, repeats counted."""
    return (
        filter_trips(trips)
        .groupBy(int32_from_text("start_station_id").alias("start_station_nk"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.sum(int32_from_text("tripduration").cast("bigint")).cast("bigint").alias("total_duration"),
        )
    )


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row of each file once, however far apart its copies arrive."""
    return trips.dropDuplicates(["source_file", *TRIP_COLUMNS])


def fact_increments(trips: DataFrame, dims: StarDimensions) -> DataFrame:
    """Qualifying, de-duplicated rows per file, looked up against static dimensions."""
    deduped = distinct_trips(filter_trips(trips))
    looked = looked_up_trips(deduped, dims)
    return looked.select(
        "source_file", "trip_duration", "start_date", "start_time", "stop_date", "stop_time",
        "start_station_id", "end_station_id", "bike_id", "user_type_id", "year", "month",
    )


def run_to_table(df: DataFrame, table: str, checkpoint: str, complete: bool) -> None:
    """Run the stream over everything available now, then stop.

    Aggregates (``complete``) rewrite the whole result table each batch,
    which is idempotent if a batch is replayed; row streams append through
    the exactly-once file sink.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if complete:
        def rewrite(batch: DataFrame, _epoch: int) -> None:
            batch.write.mode("overwrite").parquet(table)

        query = writer.outputMode("complete").foreachBatch(rewrite).start()
    else:
        query = writer.outputMode("append").format("parquet").option("path", table).start()
    query.awaitTermination()


def _schemas(spark: SparkSession, source_dir: str) -> dict[str, StructType]:
    return {n: read_table(spark, source_dir, n).schema for n in TRIP_FILES}


def _folders(spark: SparkSession, label: str, folder: str | None) -> tuple[str, str]:
    """Where a job keeps its table and progress: ``folder``, or a new one for a single run."""
    root = folder or new_work_dir(spark, label)
    return f"{root}/table", f"{root}/checkpoint"


def run_trip_stream_hourly_counts(
    spark: SparkSession, source_dir: str, folder: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream both trip files into running hourly counts; return the final table."""
    table, ckpt = _folders(spark, "hourly-counts", folder)
    trips = tagged_stream(spark, table_sources(spark, source_dir), _schemas(spark, source_dir), max_files)
    run_to_table(hourly_counts(trips), table, ckpt, complete=True)
    return spark.read.parquet(table)


def run_station_stream_totals(
    spark: SparkSession, source_dir: str, folder: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream both trip files into running per-station totals; return the final table."""
    table, ckpt = _folders(spark, "station-totals", folder)
    trips = tagged_stream(spark, table_sources(spark, source_dir), _schemas(spark, source_dir), max_files)
    run_to_table(station_totals(trips), table, ckpt, complete=True)
    return spark.read.parquet(table)


def run_trip_stream_dedup(
    spark: SparkSession, source_dir: str, folder: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream both trip files, passing each distinct row of a file on once; return the output."""
    table, ckpt = _folders(spark, "dedup", folder)
    trips = tagged_stream(spark, table_sources(spark, source_dir), _schemas(spark, source_dir), max_files)
    run_to_table(distinct_trips(trips), table, ckpt, complete=False)
    return spark.read.parquet(table).select("source_file", *TRIP_COLUMNS)


def run_incremental_trip_ingest(
    spark: SparkSession, source_dir: str, folder: str | None = None, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream both trip files into fact rows batch by batch; return the appended table."""
    from tripmart.plans.star import star_dimensions

    table, ckpt = _folders(spark, "fact-ingest", folder)
    dims = star_dimensions(spark, source_dir)
    trips = tagged_stream(spark, table_sources(spark, source_dir), _schemas(spark, source_dir), max_files)
    run_to_table(fact_increments(trips, dims), table, ckpt, complete=False)
    return spark.read.parquet(table)
