"""Importance resampling: draw the documents whose word sequences look like those of a target set.

Runs of one to three words fall into buckets by their CRC32. A document weighs as much
as its features speak for the target rather than for all documents. A head vocabulary,
broadcast to the workers, holds the CRC of every frequent word and of every frequent pair
of words; the CRC of other words is computed from their bytes, and that of other features
from the CRCs of their words. So the vocabulary saves time but
never changes a bucket, and the bucket totals are exact counts over all texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import batches, find, stored, texts_of
from tripmart.llm.words import word_pieces
from tripmart.operators.keys import with_dense_ids

#: Words of more bytes than this are rare, and pairs that end in one are hashed byte by byte.
LONGEST = 62


def _shifts(longest: int) -> np.ndarray:
    """By number of bytes, register byte and value: what a CRC32 register becomes as so many zero bytes follow."""
    step = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], dtype=np.uint32)
    out = np.empty((longest + 1, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for n in range(longest):
        out[n + 1] = step[out[n] & 255] ^ (out[n] >> 8)
    return out


SHIFTS = _shifts(LONGEST + 1)
#: The same in one row, and the place in it of each number of bytes.
FLAT, ROWS = SHIFTS.reshape(-1), np.arange(LONGEST + 2) * 1024


def joined(states: np.ndarray, more: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC32 of texts with the given ``states``, each followed by one of the given size and CRC32."""
    at = ROWS[sizes]
    out = more ^ FLAT[at + (states & 255)]
    for byte in (1, 2, 3):
        out ^= FLAT[at + (256 * byte + ((states >> (8 * byte)) & 255))]
    return out


@dataclass
class Head:
    """Frequent words with their CRC32, and frequent pairs (first word's number x words + second's) with theirs."""

    words: list[bytes]
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self) -> None:
        self.numbers = {w: i for i, w in enumerate(self.words)}
        self.states = np.array([*map(crc32, self.words), 0], dtype=np.uint32)
        self.sizes = np.array([*map(len, self.words), 0])
        self.pairs = np.sort(self.pairs)
        first, second = np.divmod(self.pairs, max(len(self.words), 1))
        pairs = zip(first.tolist(), second.tolist())
        self.pair_states = np.array([crc32(self.words[a] + b" " + self.words[b]) for a, b in pairs], dtype=np.uint32)


def features(texts: Iterable[bytes], head: Head, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text numbers and CRC32s of all features, for some ``most`` words at a time."""
    words, owners, sizes, led = [], [], [], 0
    for text, piece in chain(word_pieces(texts), [(-1, [])]):
        if words and (len(words) > most or text < 0):
            yield _features(words, np.repeat(owners, sizes), led, head)
            led = min(2, sizes[-1]) if owners[-1] == text else 0
            words, owners, sizes = words[len(words) - led :], [text], [led]
        if owners and owners[-1] == text:
            sizes[-1] += len(piece)
        else:
            owners.append(text)
            sizes.append(len(piece))
        words += piece


def _features(words: list[bytes], owner: np.ndarray, led: int, head: Head) -> tuple[np.ndarray, np.ndarray]:
    """Features that end after the first ``led`` words, which an earlier call has covered."""
    numbers = np.fromiter(map(head.numbers.get, words, repeat(-1)), np.int64, len(words))
    single, sizes = head.states[numbers], head.sizes[numbers]
    tail = np.flatnonzero(numbers < 0)
    others = [words[i] for i in tail.tolist()]
    single[tail] = np.fromiter(map(crc32, others), np.uint32, len(others))
    sizes[tail] = np.fromiter(map(len, others), np.int64, len(others))

    def followed(states: np.ndarray, by: int) -> np.ndarray:
        """``states`` after a blank and the word ``by`` places on."""
        rest = np.minimum(sizes[by:], LONGEST)
        blank = np.full(len(rest), crc32(b" "), np.uint32)
        out = joined(states, joined(blank, single[by:], rest), rest + 1)
        for i in np.flatnonzero(sizes[by:] > LONGEST).tolist():
            out[i] = crc32(b" " + words[i + by], int(states[i]))
        return out

    # A pair or triple is named by the place of its first word.
    known_words = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    at, known = find(head.pairs, np.where(known_words, numbers[:-1] * len(head.words) + numbers[1:], -1))
    pair = followed(single[:-1], 1)
    pair[known] = head.pair_states[at[known]]
    triple = followed(pair[:-1], 2)
    within = owner[:-1] == owner[1:]
    places = np.arange(len(words))
    two = within & (places[1:] >= led)
    three = within[:-1] & within[1:] & (places[2:] >= led)
    return np.concatenate([owner[led:], owner[:-1][two], owner[:-2][three]]), np.concatenate([single[led:], pair[two], triple[three]])


def frequent_features(texts: DataFrame, share: float = 1e-4, most: int = 20_000) -> Head:
    """At most ``most`` words and ``most`` pairs of them that make up the largest shares of all texts.

    Counts cover every text. A batch of texts names only what reaches ``share`` of its
    words; what reaches that share of the corpus does so in some batch.
    """

    def work(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches(rows):
            words = [w for _, piece in word_pieces(texts_of(batch.column("text"))) for w in piece]
            if not words:
                continue
            single = Counter(words)
            often = sorted(w for w, n in single.items() if n >= share * len(words))
            numbers = {w: i for i, w in enumerate(often)}
            at = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
            keys = at[:-1] * len(often) + at[1:]
            pairs, sums = np.unique(keys[(at[:-1] >= 0) & (at[1:] >= 0)], return_counts=True)
            counts.update({(w, None): single[w] for w in often})
            for pair, n in zip(pairs.tolist(), sums.tolist()):
                if n >= share * len(words):
                    counts[often[pair // len(often)], often[pair % len(often)]] += n
        if counts:
            first, second = zip(*counts)
            columns = [pa.array(first, pa.binary()), pa.array(second, pa.binary()), pa.array(counts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "n"])

    counted = texts.select("text").mapInArrow(work, "a binary, b binary, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    order = Window.partitionBy(F.col("b").isNull()).orderBy(F.desc("n"), "a", "b")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).orderBy("place").collect()
    words = [bytes(r.a) for r in top if r.b is None]
    number = {w: i for i, w in enumerate(words)}
    pairs = [(number.get(bytes(r.a)), number.get(bytes(r.b))) for r in top if r.b is not None]
    keys = [a * len(words) + b for a, b in pairs if a is not None and b is not None]
    return Head(words, np.array(keys, dtype=np.int64))


def bucket_totals(texts: DataFrame, head: Head, n_buckets: int) -> np.ndarray:
    """Features of all texts per bucket. Every task sends one row per bucket; the driver gets ``n_buckets`` rows."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def work(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches(rows):
            for _, states in features(texts_of(batch.column("text")), shared.value):
                totals += np.bincount(states % n_buckets, minlength=n_buckets)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(totals[filled])], ["bucket", "n"])

    out = np.zeros(n_buckets, np.int64)
    for row in texts.select("text").mapInArrow(work, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(totals: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in all texts, both smoothed by one."""
    n = len(totals)
    ratio = ((target + 1.0) * (totals.sum() + n)) / ((totals + 1.0) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame, n_buckets: int = 10_000) -> DataFrame:
    """``doc_id`` with ``n_words``, ``n_features`` and the ``weight`` of each document: the sum of its features' gains."""
    head = frequent_features(documents)
    gains = bucket_gains(bucket_totals(documents, head, n_buckets), bucket_totals(target, head, n_buckets))
    shared = documents.sparkSession.sparkContext.broadcast((head, gains))

    def work(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        for batch in batches(rows):
            texts = texts_of(batch.column("text"))
            n_features, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for owner, states in features(texts, head):
                n_features += np.bincount(owner, minlength=len(texts))
                # Sums of whole numbers are exact in doubles at this size.
                weight += np.bincount(owner, gains[states % n_buckets], len(texts)).astype(np.int64)
            n_words = np.where(n_features > 3, n_features // 3 + 1, (n_features + 1) // 2)
            columns = [batch.column("doc_id"), *map(pa.array, (n_words, n_features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {key}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise that depends on the id alone; the highest sums of log weight and noise are a weighted draw."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32)))).cast("long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, n_buckets: int = 10_000
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, without replacement, by weight.

    Returns every document's ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3...
    by falling score and then rising ``doc_id``, or null if it was not drawn. A null text has no words;
    a null ``doc_id`` draws its noise like an empty one. Equal rows are documents of their own. With an empty
    ``target`` the totals are smoothed ones. Ranks are numbered in parallel over sorted partitions.
    """
    weighed = weigh_documents(documents, target, n_buckets)
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "weights")
    fits = F.col("n_words") >= least_words
    ranked = with_dense_ids(scored, "rank", order_by=[fits.cast("int").desc(), F.desc("score"), F.asc("doc_id")])
    drawn = scored.agg(F.count_if(fits)).first()[0] * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).select(*scored.columns, "rank")
