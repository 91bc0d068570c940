"""Dense surrogate keys: ids 1..N with no gaps, repeatable, computed in parallel.

``monotonically_increasing_id`` leaves gaps and an unpartitioned
``row_number`` sends every row through one task. Instead:

1. If an order is asked for, range-partition on it and sort each partition,
   so partition i holds keys below those of partition i+1.
2. Checkpoint, so partition contents and row order are fixed, reliable and
   identical for every later scan, whatever executors are lost.
3. Count rows per partition (one small row per partition), turn the counts
   into running offsets and broadcast them.
4. id = offset of the partition + position within the partition + 1.

A frame known to be small (``rows`` at most ``SMALL_ROWS``) is numbered with
one ``row_number`` window instead, and rows of Parquet files get theirs from file
and position; both avoid the checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

# Frames of at most this many rows are numbered in a single task.
SMALL_ROWS = 100_000

_PID = "__tm_pid"
_POS = "__tm_pos"
_OFF = "__tm_off"
_CNT = "__tm_cnt"


def _as_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def with_file_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..N of a frame read from Parquet files, without a copy of them.

    Ids go by file name and by position in the file, so they stay the same as long as
    the files do. ``df`` must be the plain read, unfiltered. One small row per file is broadcast.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias(_PID), F.col("_metadata.row_index").alias(_POS))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_CNT)).select(
        _PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF)
    )
    return tagged.join(F.broadcast(offsets), _PID).select((F.col(_OFF) + F.col(_POS) + 1).alias(id_col), *df.columns)


def with_dense_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str] | None = None,
    rows: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..N (bigint).

    With ``order_by`` the ids follow that order (ties get any order among
    themselves); without it the order is open but repeatable for a
    repeatable input. ``rows`` is an upper bound on the row count if known.
    """
    columns = df.columns
    order = _as_cols(order_by or [])
    if rows is not None and rows <= SMALL_ROWS:
        w = Window.orderBy(*order) if order else Window.orderBy(F.monotonically_increasing_id())
        return df.select(F.row_number().over(w).cast("bigint").alias(id_col), *columns)

    spark = df.sparkSession
    checkpoint_root(spark)
    if order:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = df.checkpoint(eager=True)
    tagged = fixed.select(
        *columns,
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_POS),
    )
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PID)
        .agg(F.count(F.lit(1)).alias(_CNT))
        .select(_PID, F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF))
    )
    local_pos = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return tagged.join(F.broadcast(offsets), _PID).select(
        (F.col(_OFF) + local_pos + 1).cast("bigint").alias(id_col), *columns
    )
