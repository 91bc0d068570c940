"""Removal of byte strings that occur more than once in a corpus.

Strings are sorted into buckets as in a suffix array built by refining buckets:
the bucket of a string of 2q bytes follows from the buckets of the q bytes at its
start and of the q bytes after them, and each round reuses the identifiers of the
last. Buckets are named by 64-bit hashes, so they agree between machines. Only a
sample of starts that equal texts share is sorted over the whole corpus; what
follows is refined only where a bucket holds different surroundings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.common import batches, bucketed, partitions, stored, texts_of
from tripmart.llm.exchange import MESSAGE, exchange, messages, pack, replies, rows_of, unpack

SLICE = 2 << 20


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as an integer."""
    return np.ndarray(max(len(text) - 7, 0), "<u8", text, strides=(1,))


def buckets(text: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the ``length`` (8 or more) bytes from every place of ``text``."""
    found, size = _mix(_eights(text), np.uint64(1)), 8
    while size < length:
        step = min(size, length - size)
        found = _mix(found[:-step], found[step:])
        size += step
    return found


def _buckets_at(eights: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the ``length`` bytes from each of ``places`` only."""
    found = np.full(len(places), length, dtype=np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        found = _mix(found, eights[places + step])
    return found


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of each ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


class _Batch:
    """The texts of a batch in a row, with the sampled starts of their strings."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.half = length, length // 2
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(self.sizes)
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.eights = _eights(self.text)

    def sample(self) -> np.ndarray:
        """Starts of half strings such that equal strings of full length hold an equal one at the same offset.

        Among the half strings within a string, those of the lowest bucket are taken.
        """
        starts = np.zeros(len(self.text) + 1, dtype=np.int8)
        has = self.sizes >= self.length
        np.add.at(starts, (self.ends - self.sizes)[has], 1)
        np.add.at(starts, (self.ends - self.length + 1)[has], -1)
        valid = np.cumsum(starts[:-1], dtype=np.int8) > 0
        width, found = self.length - self.half + 1, []
        for at in range(0, len(valid), SLICE):
            inside = valid[at : at + SLICE]
            stop = len(inside) - int(np.argmax(inside[::-1])) if inside.any() else 0
            if not stop:
                continue
            own = np.maximum(buckets(self.text[at : at + stop + self.length - 1], self.half), np.uint64(1))
            least = np.where(inside[:stop], _sliding(own, width, np.minimum), np.uint64(0))
            edge = np.zeros(width - 1, dtype=np.uint64)
            found.append(at + np.flatnonzero(own == _sliding(np.concatenate([edge, least, edge]), width, np.maximum)))
        return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)

    def reach(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of the full strings that hold the half string at each place, within its document."""
        document = np.searchsorted(self.ends, places, side="right")
        first = np.maximum(places - (self.length - self.half), (self.ends - self.sizes)[document])
        return first, np.minimum(places, self.ends[document] - self.length)

    def surroundings(self, places: np.ndarray) -> np.ndarray:
        """Bucket of everything that those full strings cover."""
        first, last = self.reach(places)
        both = _mix(_buckets_at(self.eights, first, self.length), _buckets_at(self.eights, last, self.length))
        return _mix(both, ((places - first) << 32 | (last - first)).astype(np.uint64))

    def runs(self, first: np.ndarray, last: np.ndarray, whole_characters: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the full strings from each ``first`` to its ``last`` start cover: document, and begin and end in it, of every run.

        It works on ranges, so that each byte of the batch needs one flag at most.
        """
        order = np.argsort(first, kind="stable")
        first, end = first[order], last[order] + self.length
        begins = self.ends - self.sizes
        if whole_characters:
            inner = np.append((self.text & 0xC0) == 0x80, False)
            inner[begins] = False
            for _ in range(3):
                first -= inner[first]
                end += inner[end]
        end = np.maximum.accumulate(end)
        document = np.searchsorted(self.ends, first, side="right")
        new = np.ones(len(first), dtype=bool)
        new[1:] = (first[1:] > end[:-1]) | (document[1:] > document[:-1])
        document = document[new]
        return document, first[new] - begins[document], end[np.roll(new, -1)] - begins[document]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(values, return_index=True, return_inverse=True, return_counts=True)


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All places from each ``first`` to its ``last``, once; both ascend."""
    first = np.concatenate([first[:1], np.maximum(first[1:], last[:-1] + 1)])
    n = np.maximum(last - first + 1, 0)
    places = np.repeat(first - (np.cumsum(n) - n), n)
    places += np.arange(len(places))
    return places


def _stretches(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of neighbours in ascending ``places``."""
    new = np.ones(len(places), dtype=bool)
    new[1:] = places[1:] > places[:-1] + 1
    return places[new], places[np.roll(new, -1)]


def _without(text: bytes, begins: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*begins.tolist(), len(text)]))


def remove_repeats(
    documents: DataFrame, length: int = 200, batch_bytes: int = 16 << 20, whole_characters: bool = False
) -> DataFrame:
    """Take every byte out of ``documents`` that lies in a repeated string of ``length`` bytes.

    A string is repeated if it also starts anywhere else in the input, in the same
    or another row; all copies go, and strings never cross rows. Texts are judged
    as UTF-8 bytes, a null text as empty. All columns stay; added are ``kept`` (the
    remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs), which
    replace columns of these names, and a column ``batch_of_texts`` is dropped. With
    ``whole_characters``, a character that would lose some of its bytes goes altogether.
    """
    if length < 16:
        raise ValueError("length must be 16 or more")
    kept = documents.drop("kept", "n_bytes", "n_removed", "n_spans", "batch_of_texts")
    schema = StructType([*kept.schema.fields]).add("batch_of_texts", "long")

    def deal(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches(rows, 4 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([number] * batch.num_rows)], schema.names)
            held += batch.nbytes
            if held >= batch_bytes:
                number, held = number + 1, 0

    texts = bucketed(kept.mapInArrow(deal, schema), "batch_of_texts", "texts")
    shards = partitions(texts, 16)
    by_batch = texts.select("text", "batch_of_texts").groupBy("batch_of_texts")

    def find_samples(table: pa.Table) -> pa.Table:
        batch = _Batch(texts_of(table.column("text").combine_chunks()), length)
        places = batch.sample()
        columns = [table.column("batch_of_texts")[:1], [pack(places)], [pack(_buckets_at(batch.eights, places, batch.half))],
                   [pack(batch.surroundings(places))]]
        return pa.table(columns, ["batch", "places", "halves", "around"])

    samples = bucketed(
        by_batch.applyInArrow(find_samples, "batch long, places binary, halves binary, around binary"), "batch", "samples"
    )

    def send_surroundings(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in rows_of(batch)):
            keys, _, _, n = _distinct(unpack(row["around"], np.uint64))
            yield from messages(row["batch"], keys, n[:, None], shards)

    around = exchange(samples.select("batch", "around").mapInArrow(send_surroundings, MESSAGE), 1, "surroundings")

    def send_halves(left: pa.Table, right: pa.Table) -> pa.Table:
        row = next(rows_of(left))
        halves, surroundings = unpack(row["halves"], np.uint64), unpack(row["around"], np.uint64)
        keys, first, _, _ = _distinct(surroundings)
        owned = first[replies(right, keys, 1)[:, 1] > 0]
        keys, _, group, _ = _distinct(halves)
        kinds = np.bincount(group[owned], minlength=len(keys))
        return pa.Table.from_batches(messages(row["batch"], keys, kinds[:, None], shards), _message_schema())

    halves = exchange(
        samples.groupBy("batch").cogroup(around.groupBy("batch")).applyInArrow(send_halves, MESSAGE), 1, "halves"
    )

    def settle(left: pa.Table, right: pa.Table) -> pa.Table:
        """Starts that are known to be repeated, and those still to be compared one by one."""
        row = next(rows_of(left))
        is_half = np.array([r["kind"] == "half" for r in rows_of(right.select(["kind"]))], dtype=bool)
        keys, first, group, _ = _distinct(unpack(row["around"], np.uint64))
        answer = replies(right.filter(pa.array(~is_half)), keys, 1)
        repeated = answer[group, 0] > 1
        owner = np.zeros(len(group), dtype=bool)
        owner[first[answer[:, 1] > 0]] = True
        keys, _, group, _ = _distinct(unpack(row["halves"], np.uint64))
        mixed = replies(right.filter(pa.array(is_half)), keys, 1)[group, 0] > 1
        return pa.table([[row["batch"]], [row["places"]], [pack(repeated)], [pack(owner & mixed)]],
                        ["batch", "places", "repeated", "open"])

    answers = around.withColumn("kind", F.lit("around")).union(halves.withColumn("kind", F.lit("half")))
    settled = bucketed(
        samples.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(
            settle, "batch long, places binary, repeated binary, open binary"
        ),
        "batch", "settled",
    )

    def open_starts(batch: _Batch, row: dict) -> np.ndarray:
        places = unpack(row["places"], np.int64)[unpack(row["open"], np.bool_)]
        return _spread(*batch.reach(places))

    def send_strings(left: pa.Table, right: pa.Table) -> pa.Table:
        row = next(rows_of(right))
        batch = _Batch(texts_of(left.column("text").combine_chunks()), length)
        keys, n = np.unique(_buckets_at(batch.eights, open_starts(batch, row), length), return_counts=True)
        return pa.Table.from_batches(messages(row["batch"], keys, n[:, None], shards), _message_schema())

    strings = exchange(by_batch.cogroup(settled.groupBy("batch")).applyInArrow(send_strings, MESSAGE), 1, "strings")
    last = settled.select("batch", "places", "repeated", "open", *_nothing("shard int, figures binary")).unionByName(
        strings.select("batch", "shard", "figures", *_nothing("places binary, repeated binary, open binary"))
    )
    result = StructType([*kept.schema.fields]).add("kept", "binary")
    result = result.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        data = texts_of(left.column("text").combine_chunks())
        batch = _Batch(data, length)
        known = right.column("places").is_valid()
        row = next(rows_of(right.filter(known)))
        first, last = batch.reach(unpack(row["places"], np.int64)[unpack(row["repeated"], np.bool_)])
        starts = open_starts(batch, row)
        if len(starts):
            keys, group = np.unique(_buckets_at(batch.eights, starts, length), return_inverse=True)
            starts = starts[replies(right.filter(pa.compute.invert(known)), keys, 1)[group, 0] > 1]
        also = _stretches(starts)
        document, begins, ends = batch.runs(np.concatenate([first, also[0]]), np.concatenate([last, also[1]]), whole_characters)
        spans = np.bincount(document, minlength=len(data))
        removed = np.bincount(document, ends - begins, minlength=len(data)).astype(np.int64)
        parts = zip(data, np.cumsum(spans).tolist(), spans.tolist())
        new = [
            pa.array([_without(d, begins[b - n : b], ends[b - n : b]) if n else d for d, b, n in parts], pa.binary()),
            pa.array(batch.sizes), pa.array(removed), pa.array(spans, pa.int64()),
        ]
        columns = [c for c, name in zip(left.columns, left.schema.names) if name != "batch_of_texts"]
        return pa.table([*columns, *new], result.names)

    return texts.groupBy("batch_of_texts").cogroup(last.groupBy("batch")).applyInArrow(cut, result)


def _nothing(columns: str) -> list:
    return [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, columns.split(", "))]


def _message_schema() -> pa.Schema:
    return pa.schema([("shard", pa.int32()), ("batch", pa.int64()), ("keys", pa.binary()), ("figures", pa.binary())])
