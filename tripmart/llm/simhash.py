"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through the binary
Golay code, in which every 23-bit word lies within 3 bits of exactly one of
4096 codewords. A word's keys are the codewords within 4 bits; two words at
most 2 bits apart always share one. A fingerprint has three segments of up to
23 bits; among 4 differing bits, two segments hold at most 2, so similar
fingerprints share a key of one of the three pairs of segments. Candidates that
meet under a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.common import batches, kept, partitions, stored, texts_of
from tripmart.llm.components import connected_components

#: First bit and width of the segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Largest number of differing bits for which similar fingerprints always share a key.
MOST_BITS = 4
GENERATOR = 0xC75  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half the shingles' XXH64.

    A-Z is lower-cased and words are separated by ASCII white space. Fewer words
    than ``shingle`` make one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first = min(shingle, len(words)) - 1
    starts = np.concatenate([[0], ends[: len(ends) - first - 1]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, (ends[first:] - 1).tolist())], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 4, *more: str) -> DataFrame:
    """doc_id, columns ``more`` and ``bits`` (the fingerprint as a signed long) of every row of ``documents`` (doc_id, text)."""
    columns = documents.select("doc_id", *more)
    schema = StructType([*columns.schema.fields]).add("bits", "long")

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept("fingerprints", dict)  # lets go of what other jobs kept
        for batch in batches(rows):
            bits = np.array([fingerprint(t, shingle) for t in texts_of(batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits.view(np.int64))], schema.names)

    return documents.select("doc_id", *more, "text").mapInArrow(run, schema)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the code's generator; 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome, the errors of at most 4 bits that lead to codewords, and how many there are (1 or 6)."""
    errors = np.array([sum(1 << b for b in e) for n in range(5) for e in combinations(range(23), n)], dtype=np.int64)
    by = _syndrome(errors)
    patterns, found = np.zeros((2048, 6), dtype=np.int64), np.zeros(2048, dtype=np.int64)
    for error, s in zip(errors.tolist(), by.tolist()):
        patterns[s, found[s]] = error
        found[s] += 1
    return patterns, found


def segment_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the codewords within 4 bits of each word: a row of 6, of which the first ``n`` count."""
    patterns, found = error_patterns()
    s = _syndrome(words)
    return (words[:, None] ^ patterns[s]) >> 11, found[s]


def keys_of(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of fingerprints, and the row of each key's fingerprint."""
    words = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    keys = [segment_keys(w) for w in words]
    out, rows = [], []
    for pair, (i, j) in enumerate(combinations(range(3), 2)):
        (a, n), (b, m) = keys[i], keys[j]
        for x in range(6):
            for y in range(6):
                has = np.flatnonzero((x < n) & (y < m))
                out.append(pair << 24 | a[has, x] << 12 | b[has, y])
                rows.append(has)
    return np.concatenate(out), np.concatenate(rows)


def _near(bits: np.ndarray, most: int) -> np.ndarray:
    """For each fingerprint of one key, the first one that links lead to.

    Fingerprints that were reached are not compared again, so a group of copies
    costs about its size and not its square.
    """
    roots, left = np.arange(len(bits)), np.arange(len(bits))
    while len(left) > 1:
        root, left, front = left[0], left[1:], [left[0]]
        while front and len(left):
            near = np.bitwise_count(bits[left] ^ bits[front.pop()]) <= most
            reached = left[near]
            roots[reached] = root
            front += reached.tolist()
            left = left[~near]
    return roots


def _links(keys: np.ndarray, bits: np.ndarray, most: int, small: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the similar fingerprints of each run of equal ``keys``."""
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    sizes = np.diff(first, append=len(keys))
    run = np.repeat(np.arange(len(first)), sizes)
    few = sizes[run] <= small
    a, b = [], []
    for step in range(1, min(small, int(sizes.max(initial=0)))):
        at = np.flatnonzero((run[step:] == run[:-step]) & few[step:])
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= most]
        a.append(bits[at])
        b.append(bits[at + step])
    for start, size in zip(first[sizes > small].tolist(), sizes[sizes > small].tolist()):
        group = bits[start : start + size]
        roots = _near(group, most)
        other = roots != np.arange(size)
        a.append(group[roots[other]])
        b.append(group[other])
    return (np.concatenate(a), np.concatenate(b)) if a else (bits[:0], bits[:0])


def similar_links(distinct: DataFrame, most: int, block: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``bits`` with ``most`` or fewer differing bits.

    A key with more than ``block`` fingerprints is dealt out: they are parted into
    blocks, and every pair of blocks is a group of its own.
    """
    parts = partitions(distinct, 16)

    def expand(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, 20_000):
                bits = batch.column("bits").slice(at, 20_000).to_numpy(zero_copy_only=False)
                keys, row = keys_of(bits.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[row])], ["key", "bits"])

    def link(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_keys, rest_bits = np.empty(0, np.int64), np.empty(0, np.uint64)

        def out(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            ends = [pa.array(x.view(np.int64)) for x in _links(keys, bits, most)]
            return pa.RecordBatch.from_arrays(ends, ["a", "b"])

        for batch in rows:  # sorted by key; the last key's rows may go on in the next batch
            keys = np.concatenate([rest_keys, batch.column("key").to_numpy(zero_copy_only=False)])
            bits = np.concatenate([rest_bits, batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)])
            done = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if done:
                yield out(keys[:done], bits[:done])
            rest_keys, rest_bits = keys[done:], bits[done:]
        yield out(rest_keys, rest_bits)

    # Fingerprints are small but have dozens of keys each, so many tasks share the expansion.
    keyed = stored(distinct.select("bits").repartition(parts).mapInArrow(expand, "key long, bits long"), "fingerprint-keys")
    large = keyed.groupBy("key").count().where(F.col("count") > block)
    large = large.select("key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    if large.isEmpty():
        return keyed.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = (
        keyed.join(large, "key", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("if(blocks is null, array(0), sequence(0, blocks - 1))")))
        .select(
            F.when(F.col("blocks").isNull(), F.col("key"))
            .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
            .alias("key"),
            "bits",
        )
    )
    return dealt.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def _groups(distinct: DataFrame, most_bits: int) -> DataFrame:
    """``distinct`` (bits, least) with the ``root`` of each fingerprint's group."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    roots = connected_components(similar_links(distinct, most_bits))
    return distinct.join(roots, F.col("bits") == F.col("node"), "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root")
    )


def without_near_copies(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """One row of each group of near copies in ``documents`` (any columns, with ``doc_id`` and ``text``).

    It is the one with the smallest doc_id; rows without one come last, and the
    text's hash decides between equal ids. Groups are those of ``near_duplicates``.
    """
    hashed = documents.withColumn("hash_of_text", F.xxhash64("text"))
    marked = stored(fingerprints(hashed, shingle, "hash_of_text"), "fingerprints")
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "hash_of_text")
    groups = _groups(marked.groupBy("bits").agg(F.min(key).alias("least")), most_bits)
    first = groups.groupBy("root").agg(F.min("least").alias("least")).select(
        F.col("least.doc_id").alias("first_id"), F.col("least.hash_of_text").alias("first_hash")
    )
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("hash_of_text") == F.col("first_hash"))
    return hashed.join(first, same, "left_semi").dropDuplicates(["doc_id", "hash_of_text"]).select(documents.columns)


def near_duplicates(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every row of ``documents`` (doc_id, text).

    Fingerprints with ``most_bits`` (at most 4) or fewer differing bits link
    their documents; ``component_id`` is the smallest doc_id that links lead to.
    Equal fingerprints always link, also those of texts without words. Repeated
    rows keep a row each. A row without doc_id takes part; its group is named by
    the others, and is null if there are none. Other columns are not carried.
    """
    marked = stored(fingerprints(documents, shingle), "fingerprints")
    groups = _groups(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), most_bits)
    names = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    named = groups.join(names, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
