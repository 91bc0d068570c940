"""Trip extracts delivered as CSV files with a header line.

Every column is read as nullable text under its header name; no type is
inferred. Quoted values may hold commas, doubled quotes and line breaks.
An empty field reads as NULL; blanks, case and texts such as '\\N' or 'NULL'
are kept.

A line break inside quotes doesn't end a record, so a task that starts in the
middle of a file can't tell by itself where records begin. ``read_csv_text``
gives each file to one task. ``read_large_csv`` counts the quotes of every block
first: a block begins inside quotes if an odd number precedes it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files at ``path`` with a header, every column as a string.

    Without ``multi_line``, files whose values hold no line breaks are split over tasks.
    """
    reader = spark.read.options(**_FORMAT).option("header", True).option("inferSchema", False)
    return reader.option("multiLine", multi_line).option("encoding", encoding).csv(path)


def read_large_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``read_csv_text``, with every file split over tasks, whatever its values hold.

    Files are UTF-8 with lines that end in a line feed, and a value that holds
    quotes is itself quoted, as CSV asks. The text is scanned twice: for the quotes of
    each block, then for its records. The driver gets one row for each block after a
    file's first, with the rest of the record that the block begins in. The job stops
    if files are split otherwise in the second scan, as can happen when executors
    come or go; ``spark.sql.files.minPartitionNum`` keeps the split fixed.
    """
    layout = read_csv_text(spark, path).schema
    meta = F.col("_metadata")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64(meta["file_path"]).alias("file"), meta["file_block_start"].alias("start"), "value"
    )
    known = spark.sparkContext.broadcast(_later_blocks(lines))
    records = lines.mapInArrow(lambda batches: _records(batches, known.value), "record string")
    row = F.from_csv("record", layout.toDDL(), {**_FORMAT, "multiLine": "true", "lineSep": "\n"})
    return records.select(row.alias("row")).select("row.*")


# By file: the starts of its blocks after the first, and for each of them None if it begins
# between records, else the rest of the record that it begins in and whether that ends there.
Blocks = dict[int, tuple[list[int], list[tuple[str, bool] | None]]]


def _later_blocks(lines: DataFrame) -> Blocks:
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    later = blocks.withColumn("inside", F.sum("quotes").over(before) % 2 == 1).where("start > 0").select("file", "start", "inside").collect()
    inside = [(r.file, r.start) for r in later if r.inside]
    rests = {}
    if inside:
        begun = lines.join(F.broadcast(lines.sparkSession.createDataFrame(inside, "file long, start long")), ["file", "start"])
        found = begun.select("file", "start", "value").mapInArrow(_rests, "file long, start long, rest string, ends boolean")
        rests = {(r.file, r.start): (r.rest, r.ends) for r in found.collect()}
        if rests.keys() != set(inside):
            raise RuntimeError("the files were split otherwise in a second scan; set spark.sql.files.minPartitionNum")
    out: Blocks = {}
    for r in sorted(later):
        starts, begins = out.setdefault(r.file, ([], []))
        starts.append(r.start)
        begins.append(rests.get((r.file, r.start)))
    return out


def _by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], Iterator[pa.Array]]]:
    """The lines of each block in order, in pieces as they arrive."""

    def pieces() -> Iterator[tuple[tuple[int, int], pa.Array]]:
        for batch in batches:
            if batch.num_rows:
                file, start = (batch.column(c).to_numpy() for c in ("file", "start"))
                first = np.flatnonzero(np.r_[True, (np.diff(file) != 0) | (np.diff(start) != 0)])
                for a, b in zip(first, np.r_[first[1:], batch.num_rows]):
                    yield (int(file[a]), int(start[a])), batch.column("value").slice(a, b - a)

    for block, group in groupby(pieces(), itemgetter(0)):
        yield block, map(itemgetter(1), group)


def _inside_after(lines: pa.Array, inside: bool) -> np.ndarray:
    """Whether each line ends inside quotes."""
    return (np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + inside) % 2 == 1


def _rests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For blocks that begin inside quotes, the lines up to the end of that record."""
    for (file, start), pieces in _by_block(batches):
        rest, ends = [], False
        for lines in pieces:
            if not ends:
                outside = np.flatnonzero(~_inside_after(lines, True))
                ends = len(outside) > 0
                rest += lines.slice(0, outside[0] + 1 if ends else len(lines)).to_pylist()
        yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "rest": ["\n".join(rest)], "ends": [ends]})


def _records(batches: Iterable[pa.RecordBatch], known: Blocks) -> Iterator[pa.RecordBatch]:
    """The records that begin in each block, without headers and empty lines."""
    for (file, start), pieces in _by_block(batches):
        starts, begins = known.get(file, ([], []))
        at = bisect_left(starts, start)
        if start and starts[at : at + 1] != [start]:
            raise RuntimeError("the files were split otherwise in a second scan; set spark.sql.files.minPartitionNum")
        foreign = start > 0 and begins[at] is not None  # the first record belongs to an earlier block
        header, begun = start == 0, [""] if foreign else []
        for lines in pieces:
            inside = _inside_after(lines, bool(begun))
            if not begun and not inside.any():
                whole = lines
            else:
                ends = np.flatnonzero(~inside)
                if not len(ends):
                    begun += [] if foreign else lines.to_pylist()
                    continue
                done = pa.concat_arrays([pa.array(["\n".join(begun)] if begun else [], lines.type), lines.slice(0, ends[-1] + 1)])
                offsets = np.r_[0, ends + 1 + bool(begun)].astype(np.int32)
                whole = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), done), "\n").slice(int(foreign))
                begun, foreign = lines.slice(ends[-1] + 1).to_pylist(), False
            whole = pc.replace_substring_regex(whole, r"\r\z", "")
            whole = whole.filter(pc.not_equal(whole, ""))
            if header and len(whole):
                whole, header = whole.slice(1), False
            yield pa.RecordBatch.from_arrays([whole], ["record"])
        if begun and not foreign:
            at += start > 0
            for rest, ends in begins[at:]:
                begun.append(rest)
                if ends:
                    break
            yield pa.RecordBatch.from_pydict({"record": ["\n".join(begun).removesuffix("\r")]})
