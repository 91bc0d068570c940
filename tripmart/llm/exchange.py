"""Corpus-wide totals for the entries of many batches, without a hot key.

A batch of documents sends each of its distinct entries once, as a 64-bit hash
with some figures, to the shard of that hash. The shard adds the figures up and
answers every batch in the order in which it asked. An entry that occurs a
million times in a batch costs as much as one that occurs once.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.common import find, stored

MESSAGE = "shard int, batch long, keys binary, figures binary"
REPLY = "batch long, shard int, figures binary, summary array<double>"
SHARD = REPLY + ", keys binary"
CODEC = pa.Codec("zstd", 1)


def pack(values: np.ndarray) -> bytes:
    """An array with equal bytes of its items next to each other, compressed; short integers take little room."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).reshape(values.size, values.itemsize).T)
    return values.nbytes.to_bytes(8, "little") + CODEC.compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(CODEC.decompress(data[8:], size, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def rows_of(table: pa.Table | pa.RecordBatch) -> Iterator[dict]:
    for i in range(table.num_rows):
        yield {name: table.column(name)[i].as_py() for name in table.schema.names}


def messages(number: int, hashes: np.ndarray, figures: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """One message per shard: ascending ``hashes`` as steps, and a row of figures each."""
    figures = figures.astype(np.int64, copy=False)
    width = (1 << 64) // shards + 1
    cuts = np.searchsorted(hashes, np.array([i * width for i in range(shards)], dtype=np.uint64)).tolist()
    for shard, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(hashes)])):
        if a < b:
            row = [[shard], [number], [pack(np.diff(hashes[a:b], prepend=np.uint64(0)))], [pack(figures[a:b].reshape(-1))]]
            types = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            names = ["shard", "batch", "keys", "figures"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(row, types)], names)


def exchange(sent: DataFrame, width: int, label: str, keep: str | None = None) -> DataFrame:
    """Answer every message with the sums of its figures over all messages, and whether it owns the entry.

    The first figure of an entry is positive where it was learned; the first
    such message owns it. Each shard also sums up its learned entries: their
    number, the sum of the last listed count, and how many have it at 1, 2, 3 and 4.

    With ``keep``, a new folder, the shards' learned entries are written there
    too, beside the answers; ``look_up`` asks them later.
    """

    def answer(table: pa.Table) -> pa.Table:
        rows = sorted(rows_of(table), key=lambda r: r["batch"])
        keys = [np.cumsum(unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        with tempfile.TemporaryFile() as file:  # the shard's arrays live outside the worker's heap
            entries = np.concatenate(keys)
            entries.sort()
            new = np.ones(len(entries), bool)
            new[1:] = entries[1:] != entries[:-1]
            entries[new].tofile(file)
            file.flush()
            entries = np.memmap(file, np.uint64, "r")
            totals, owned = np.zeros((len(entries), width), np.int64), np.zeros(len(entries), bool)
            owners = []
            for key, row in zip(keys, rows):
                at = np.searchsorted(entries, key)
                figures = unpack(row["figures"], np.int64).reshape(-1, width)
                owners.append((figures[:, 0] > 0) & ~owned[at])
                owned[at] |= figures[:, 0] > 0
                totals[at] += figures
            counts = totals[owned, min(1, width - 1)]
            summary = [owned.sum(), counts.sum(), *((counts == k).sum() for k in range(1, 5)), totals[:, 0].sum()]
            out = []
            for key, owner, row in zip(keys, owners, rows):
                figures = np.column_stack([totals[np.searchsorted(entries, key)], owner])
                out.append((row["batch"], row["shard"], pack(figures.reshape(-1)), [float(x) for x in summary]))
                summary = [0.0] * len(summary)
            if keep:
                steps = np.diff(entries[owned], prepend=np.uint64(0))
                out = [(*row, None) for row in out]
                out.append((None, rows[0]["shard"], pack(totals[owned].reshape(-1)), None, pack(steps)))
        return _table(out, ["batch", "shard", "figures", "summary", "keys"][: len(out[0])])

    if not keep:
        return stored(sent.groupBy("shard").applyInArrow(answer, REPLY), label)
    sent.groupBy("shard").applyInArrow(answer, SHARD).write.option("compression", "zstd").parquet(keep)
    return sent.sparkSession.read.schema(SHARD).parquet(keep).where("batch IS NOT NULL").drop("keys")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    types = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.float64()), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def look_up(sent: DataFrame, width: int, kept: str) -> DataFrame:
    """Answer every message from the entries that ``exchange`` kept; others get zeros."""

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        entries, totals = np.zeros(0, np.uint64), np.zeros((1, width), np.int64)
        for row in rows_of(right):
            entries = np.cumsum(unpack(row["keys"], np.uint64), dtype=np.uint64)
            totals = np.concatenate([unpack(row["figures"], np.int64).reshape(-1, width), totals])
        out = []
        for row in rows_of(left):
            at, known = find(entries, np.cumsum(unpack(row["keys"], np.uint64), dtype=np.uint64))
            figures = np.column_stack([np.where(known[:, None], totals[at], 0), np.zeros(len(at), np.int64)])
            out.append((row["batch"], row["shard"], pack(figures.reshape(-1)), None))
        return _table(out, ["batch", "shard", "figures", "summary"]) if out else schema_of(REPLY).empty_table()

    shards = sent.sparkSession.read.schema(SHARD).parquet(kept).where("batch IS NULL").select("shard", "keys", "figures")
    return sent.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(answer, REPLY)


def schema_of(columns: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64())}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])


def replies(table: pa.Table, hashes: np.ndarray, width: int) -> np.ndarray:
    """The answers to a batch's messages in the order of its ascending ``hashes``."""
    out, at = np.empty((len(hashes), width + 1), np.int64), 0
    if not len(hashes):  # such a batch sent no message
        return out
    for row in sorted(rows_of(table), key=lambda r: r["shard"]):
        figures = unpack(row["figures"], np.int64).reshape(-1, width + 1)
        out[at : at + len(figures)] = figures
        at += len(figures)
    return out
