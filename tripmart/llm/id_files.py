"""Token ids in files of canonical, length-limited Huffman codes.

The codes come from counts over the whole corpus. A file holds independent
blocks of whole documents; a block keeps the bit offset of every
``SEGMENT``-th id, so that all its segments are decoded side by side with one
table look-up per id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm.common import batches, partitions, stored
from tripmart.llm.tokens import encoder
from tripmart.session import new_work_dir

SEGMENT = 256
LONGEST = 18
BLOCK = (
    "part int, first_id long, doc_ids array<long>, lengths array<long>, n_ids long, checkpoints binary, payload binary"
)

CODES = "code_lengths binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``longest`` bits (package-merge); 0 where a count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of over {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, items = [], leaves
    is_leaf = np.ones(len(leaves), dtype=bool)
    for _ in range(longest):
        levels.append(is_leaf)
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        by = np.argsort(both, kind="stable")
        items, is_leaf = both[by], by < len(leaves)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes of the given lengths, ascending by length and then id."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    code, previous = 0, 0
    for length in range(1, int(lengths.max(initial=0)) + 1):
        same = np.flatnonzero(lengths == length)
        code <<= length - previous
        codes[same] = code + np.arange(len(same), dtype=np.uint64)
        code, previous = code + len(same), length
    return codes


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Bit offsets of every ``SEGMENT``-th id, and the codes in a row, most significant bit first."""
    size = lengths[ids]
    ends = np.cumsum(size)
    starts = ends - size
    total = int(ends[-1]) if len(ids) else 0
    word, free = starts >> 5, 64 - (starts & 31) - size
    bits = codes[ids] << free.astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    # Codes don't overlap, so sums of the shifted codes of a word are their union.
    sums = np.add.reduceat(bits, first) if len(ids) else bits
    words = np.zeros((total >> 5) + 3, dtype=np.uint32)
    at = word[first]
    words[at] = (sums >> np.uint64(32)).astype(np.uint32)
    words[at + 1] |= (sums & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return starts[::SEGMENT], words.astype(">u4").tobytes()


def decoding_table(lengths: np.ndarray, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """Id and code length for every possible next ``longest`` bits."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    spans = 1 << (longest - lengths[order])
    ids, sizes = np.repeat(order, spans), np.repeat(lengths[order], spans)
    rest = (1 << longest) - len(ids)
    return np.pad(ids, (0, rest)).astype(np.uint32), np.pad(sizes, (0, rest)).astype(np.int64)


def decode_ids(n: int, checkpoints: np.ndarray, payload: bytes, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The ``n`` ids of a block; all segments advance together, one id at a time."""
    ids, sizes = table
    words = np.ndarray(len(payload) - 3, ">u4", payload, strides=(1,))
    out = np.empty((len(checkpoints), SEGMENT), dtype="<u4")
    at = checkpoints.astype(np.int64)
    last = 8 * (len(words) - 1)
    for k in range(SEGMENT):
        window = words[at >> 3].astype(np.uint32)
        window = (window << (at & 7).astype(np.uint32)) >> np.uint32(32 - LONGEST)
        out[:, k] = ids[window]
        at = np.minimum(at + sizes[window], last)  # the last segment may be short
    return out.reshape(-1)[:n]


def _encoded(documents: DataFrame, tokenizer: str, end_id: int) -> tuple[DataFrame, str]:
    """Each document's ids with its end id, and their type. Every task adds a row with the ``counts`` of all its ids."""
    highest = max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values())
    kind = "<u2" if highest < 1 << 16 else "<u4"

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, stop = encoder(tokenizer, kind == "<u2").encode, np.array([end_id], kind).tobytes()
        counts, names = np.zeros(highest + 1, np.int64), ["doc_id", "ids", "counts"]
        for batch in batches(rows, 8 << 20):
            codes = [c + stop for c in encode([t or "" for t in batch.column("text").to_pylist()])]
            counts += np.bincount(np.frombuffer(b"".join(codes), kind), minlength=len(counts))
            nothing = pa.nulls(len(codes), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes, pa.binary()), nothing], names)
        last = [pa.array([None], pa.int64()), pa.array([None], pa.binary()), pa.array([counts.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(last, names)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, counts binary"), kind


def _counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, dtype=np.int64)
        for code in (code for batch in rows for code in batch.column("counts").to_pylist()):
            total = total + np.frombuffer(code, np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = encoded.select("counts").where("counts IS NOT NULL").mapInArrow(run, "id long, n long")
    found = counted.groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, dtype=np.int64)
    counts[found["id"].to_numpy(dtype=np.int64)] = found["n"].to_numpy()
    return counts


def write_id_files(
    documents: DataFrame, tokenizer: str, end_id: int, path: str, block_ids: int = 1 << 20
) -> None:
    """Write the ids of ``documents`` (doc_id, text) to ``path`` in ascending doc_id order.

    ``tokenizer`` is the JSON definition of the tokenizer; a null text is only
    ``end_id``, null doc_ids come first, and repeated rows are written each.
    The code lengths by id, from which readers derive the codes, lie beside the blocks.
    """
    spark = documents.sparkSession
    encoded, kind = _encoded(documents, tokenizer, end_id)
    encoded = stored(encoded, "token-ids")
    lengths = code_lengths(_counts(encoded))
    spark.createDataFrame([(lengths.astype("u1").tobytes(),)], CODES).coalesce(1).write.parquet(f"{path}/codes")
    codes = canonical_codes(lengths)

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = TaskContext.get().partitionId(), 0

        def block(doc_ids: list, parts: list[np.ndarray]) -> pa.RecordBatch:
            ids = np.concatenate(parts)
            checkpoints, payload = encode_ids(ids, codes, lengths)
            row = {"part": part, "first_id": first, "doc_ids": doc_ids, "lengths": [len(p) for p in parts],
                   "n_ids": len(ids), "checkpoints": checkpoints.astype("<i8").tobytes(), "payload": payload}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), ("checkpoints", pa.binary()),
                            ("payload", pa.binary())])
        doc_ids, parts, held = [], [], 0
        for batch in batches(rows):
            for doc_id, code in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                parts.append(np.frombuffer(code, kind))
                held += len(parts[-1])
                if held >= block_ids:
                    yield block(doc_ids, parts)
                    first += held
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield block(doc_ids, parts)

    ids = encoded.select("doc_id", "ids").where("ids IS NOT NULL")
    ordered = ids.repartitionByRange(partitions(encoded), F.asc_nulls_first("doc_id")).sortWithinPartitions(
        F.asc_nulls_first("doc_id")
    )
    ordered.mapInArrow(run, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents that ``write_id_files`` wrote to ``path``: doc_id, start, n_tokens and ids as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before it.
    """
    lengths = np.frombuffer(spark.read.schema(CODES).parquet(f"{path}/codes").first()[0], "u1").astype(np.int64)
    files = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # a row per file
    before, total = {}, 0
    for row in totals:
        before[row.part] = total
        total += row.n

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoding_table(lengths)
        for batch in rows:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids = decode_ids(row["n_ids"], np.frombuffer(row["checkpoints"], "<i8"), row["payload"], decoder)
                sizes = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(sizes)
                starts = (ends - sizes) + before[row["part"]] + row["first_id"]
                data = pa.Array.from_buffers(
                    pa.large_binary(), len(ends),
                    [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype("<i8")), pa.py_buffer(ids)],
                )
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def round_trip(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the id files of ``documents`` to the shared folder and read them back."""
    path = new_work_dir(documents.sparkSession, "id-files")
    write_id_files(documents, tokenizer, end_id, path)
    return read_id_files(documents.sparkSession, path)
