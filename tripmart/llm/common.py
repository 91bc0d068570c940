"""Helpers shared by the corpus operators."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.session import new_work_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """An input table of the corpus folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later jobs read the files instead of computing ``df`` again, also after
    executors are lost.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """``df`` written to the shared folder in buckets of ``key``: later groups of that key need no shuffle of it."""
    path = new_work_dir(df.sparkSession, label)
    name = f"{label}_{path[-8:]}".replace("-", "_")
    writer = df.write.option("compression", "zstd").option("path", path)
    writer.bucketBy(partitions(df, 16), key).saveAsTable(name)
    return df.sparkSession.table(name)


def partitions(df: DataFrame, least: int = 1) -> int:
    """Partitions for an explicit repartition: the session's setting for shuffles."""
    return max(least, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def texts_of(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def batches(rows: Iterable[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterable[pa.RecordBatch]:
    """The same rows in batches of bounded size, so that long texts never pile up."""
    for batch in rows:
        if not batch.num_rows:
            continue
        parts = -(-batch.nbytes // most_bytes)
        step = -(-batch.num_rows // parts) if parts else batch.num_rows
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


_kept: dict = {}


def kept(key, make):
    """What ``make`` gives, kept in this worker for later tasks until another key is asked for.

    Workers go on to other jobs; keeping one thing at a time bounds their memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first looked up; ``new`` collects them."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key):
        number = self[key] = len(self)
        self.new.append(key)
        return number

    def numbers(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` (along the first axis); 0 for empty ones."""
    out = np.zeros((len(sizes), *values.shape[1:]), dtype=np.float64)
    has = np.flatnonzero(sizes)
    if len(has):
        out[has] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[has], axis=0, dtype=np.float64)
    return out


def ranking(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts 64-bit hashes, equal ones by place, and the sorted hashes.

    The upper bits are sorted with the place in the lower ones, which is several
    times as fast as np.argsort; few different hashes share their upper bits.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)

    def upper(h: np.uint64) -> np.uint64:
        return h & ~low

    both = upper(hashes)
    both |= np.arange(len(hashes), dtype=np.uint64)
    both.sort()
    both &= low
    order = both.view(np.int64)
    ranked = hashes[order]
    end = 0
    for i in np.flatnonzero(ranked[1:] < ranked[:-1]).tolist():
        if i >= end:
            alike = upper(ranked[i])
            start, end = bisect_left(ranked, alike, key=upper), bisect_right(ranked, alike, key=upper)
            again = np.argsort(ranked[start:end], kind="stable")
            order[start:end], ranked[start:end] = order[start:end][again], ranked[start:end][again]
    return order, ranked


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in an ascending array, and whether they are there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys
