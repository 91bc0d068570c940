"""Ranked search of documents by their words, over an index layered by document length.

The normaliser ``m`` of a document grows with its number of words. The index consists of
segments; in each, documents of equal ``m`` form a stratum, and the postings of a word lie
by stratum and, within it, by how often the word occurs (``tf``). All postings of such a run
have the same impact, which is computed once. The greatest impacts in a stratum bound the
scores of its documents: strata are visited by falling bound until none can reach the best found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.common import Numbering, batches, stored, texts_of
from tripmart.llm.exchange import pack, unpack
from tripmart.llm.words import word_pieces

#: Bytes of text in a segment, and of items that are searched for together.
SEGMENT_BYTES, BLOCK_BYTES = 8 << 20, 8 << 20

SEGMENT = "n_docs long, doc_ids array<bigint>, words binary, holders binary, strata binary, runs binary, postings binary"


@dataclass
class Index:
    """Stored segments, with the number of documents that have a word and of all their words."""

    segments: DataFrame
    n_docs: int
    n_words: int


def _grouped(rows: Iterable[pa.RecordBatch], most: int) -> Iterator[list[pa.RecordBatch]]:
    group, size = [], 0
    for batch in batches(rows, most):
        if group and size + batch.nbytes > most:
            yield group
            group, size = [], 0
        group.append(batch)
        size += batch.nbytes
    if group:
        yield group


def _segment(ids: list, texts: Iterable[bytes], n_docs: int, n_words: int) -> tuple | None:
    """One segment: its documents by ``m`` and id, its words, and a run of postings per word, stratum and tf."""
    numbering, owners, terms = Numbering(), [], []
    for owner, words in word_pieces(texts):
        terms.append(numbering.numbers(words))
        owners.append(np.full(len(words), owner))
    if not len(numbering):
        return None
    term, owner = np.concatenate(terms), np.concatenate(owners)
    length = np.bincount(owner, minlength=len(ids))
    m = np.array([100 - 75 + 75 * n * n_docs // n_words if n else -1 for n in length.tolist()], dtype=np.int64)
    order = sorted(np.flatnonzero(m >= 0).tolist(), key=lambda i: (m[i], ids[i] is None, ids[i]))
    place = np.zeros(len(ids), np.int64)
    place[order] = np.arange(len(order))
    strata, stratum = np.unique(m[order], return_inverse=True)

    keys, tf = np.unique(term * len(order) + place[owner], return_counts=True)
    term, place = np.divmod(keys, len(order))
    most = int(tf.max())
    run = (term * len(strata) + stratum[place]) * (most + 1) + (most - tf)
    by_run = np.argsort(run, kind="stable")
    run, place = run[by_run], place[by_run]
    starts = np.flatnonzero(np.diff(run, prepend=-1))
    layer, rest = np.divmod(run[starts], most + 1)
    runs = np.stack([np.diff(layer, prepend=0), most - rest, np.diff(starts, append=len(run))])
    holders = np.bincount(term, minlength=len(numbering))
    arrays = [pack(a.astype(np.int64)) for a in (holders, strata, runs.reshape(-1))]
    return len(order), [ids[i] for i in order], b" ".join(numbering.new), *arrays, pack(place.astype(np.uint32))


def index_documents(documents: DataFrame) -> Index:
    """Index every word of every text. Documents without a word (null texts too) are not in the index.

    ``m`` is 25 plus 75 times a document's words over the mean, rounded down.
    """

    def count(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = words = 0
        for batch in batches(rows):
            counts: Counter = Counter()
            for owner, piece in word_pieces(texts_of(batch.column("text"))):
                counts[owner] += len(piece)
            docs, words = docs + sum(n > 0 for n in counts.values()), words + counts.total()
        yield pa.RecordBatch.from_arrays([pa.array([docs]), pa.array([words])], ["docs", "words"])

    sums = documents.select("text").mapInArrow(count, "docs long, words long").agg(F.sum("docs"), F.sum("words")).first()
    n_docs, n_words = sums[0] or 0, sums[1] or 0

    def work(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(rows, SEGMENT_BYTES):
            ids = [i for batch in group for i in batch.column("doc_id").to_pylist()]
            made = _segment(ids, (t for batch in group for t in texts_of(batch.column("text"))), n_docs, n_words)
            if made:
                types = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 5]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(made, types)], NAMES)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return Index(stored(rows.mapInArrow(work, SEGMENT), "search-index"), n_docs, n_words)


NAMES = [column.split()[0] for column in SEGMENT.split(", ")]


class Segment:
    """A segment that is open for search."""

    def __init__(self, row: dict, weights: dict[bytes, int]):
        self.ids = row["doc_ids"]
        self.m = unpack(row["strata"], np.int64)
        layer, self.tf, self.sizes = unpack(row["runs"], np.int64).reshape(3, -1)
        word, self.stratum = np.divmod(np.cumsum(layer), len(self.m))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.postings = unpack(row["postings"], np.uint32)
        names = row["words"].split(b" ")
        asked = [(name, number) for number, name in enumerate(names) if name in weights]
        first = np.searchsorted(word, [n for _, n in asked]).tolist()
        last = np.searchsorted(word, [n for _, n in asked], "right").tolist()
        self.runs = {name: np.arange(a, b) for (name, _), a, b in zip(asked, first, last)}
        self.impacts = {name: weights[name] * self._impact(runs) for name, runs in self.runs.items()}

    def _impact(self, runs: np.ndarray) -> np.ndarray:
        """Billionths that a word adds to a score, once per run."""
        tf = self.tf[runs]
        return 1_000_000_000 * tf // (1000 * tf + 8 * self.m[self.stratum[runs]])

    def best(self, item: dict[bytes, int], k: int, floor: int) -> list[tuple[int, bool, int | None]]:
        """The ``k`` best documents with a score of at least ``floor``, as (-score, id is null, id)."""
        names = [name for name in item if name in self.runs]
        if not names:
            return []
        runs = np.concatenate([self.runs[name] for name in names])
        gains = np.concatenate([item[name] * self.impacts[name] for name in names])
        strata = self.stratum[runs]
        # The first run of a word in a stratum has its greatest tf there.
        top = np.flatnonzero(np.diff(strata, prepend=-1) != 0)
        ends = np.cumsum([len(self.runs[name]) for name in names[:-1]]).astype(np.int64)
        top = np.union1d(top, ends)
        bounds = np.zeros(len(self.m), np.int64)
        np.add.at(bounds, strata[top], gains[top])

        by_stratum = np.argsort(strata, kind="stable")
        runs, gains = runs[by_stratum], gains[by_stratum]
        cuts = np.searchsorted(strata[by_stratum], np.arange(len(self.m) + 1))
        found: list[tuple[int, bool, int | None]] = []
        order, at, step = np.argsort(-bounds, kind="stable"), 0, 4
        while at < len(order) and bounds[order[at]] >= max(floor, 1):
            visit = order[at : at + step]
            visit = visit[bounds[visit] >= max(floor, 1)]
            picked = np.concatenate([np.arange(cuts[s], cuts[s + 1]) for s in visit.tolist()])
            found += self._score(runs[picked], gains[picked], k, floor)
            found = sorted(found, key=_rank)[:k]
            floor = max(floor, -found[-1][0]) if len(found) == k else floor
            at, step = at + step, step * 2
        return found

    def _score(self, runs: np.ndarray, gains: np.ndarray, k: int, floor: int) -> list[tuple[int, bool, int | None]]:
        sizes = self.sizes[runs]
        steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        places, into = np.unique(self.postings[np.repeat(self.starts[runs], sizes) + steps], return_inverse=True)
        scores = np.zeros(len(places), np.int64)
        np.add.at(scores, into, np.repeat(gains, sizes))
        if len(scores) > k:
            floor = max(floor, int(np.partition(scores, -k)[-k]))
        good = np.flatnonzero(scores >= max(floor, 1))
        rows = ((-s, self.ids[p] is None, self.ids[p]) for s, p in zip(scores[good].tolist(), places[good].tolist()))
        return sorted(rows, key=_rank)[:k]


def _rank(row: tuple[int, bool, int | None]) -> tuple[int, bool, int]:
    return row[0], row[1], row[2] or 0


def _open(rows: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in rows:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def _holders(index: Index, words: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the ``words`` occurs."""

    def work(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for row in _open(rows):
            names = row["words"].split(b" ")
            counts.update({w: n for w, n in zip(names, unpack(row["holders"], np.int64).tolist()) if w in words})
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = index.segments.select("words", "holders").mapInArrow(work, "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _search_block(index: Index, items: list[tuple[int, dict[bytes, int]]], k: int) -> DataFrame:
    """The best documents of each task for every numbered item."""
    holders = _holders(index, {w for _, item in items for w in item})
    weights = {w: math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * n + 1))) for w, n in holders.items()}
    shared = index.segments.sparkSession.sparkContext.broadcast((items, weights))

    def work(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best: dict[int, list] = {number: [] for number, _ in items}
        for row in _open(rows):
            segment = Segment(row, weights)
            for number, item in items:
                known = best[number]
                more = segment.best(item, k, -known[-1][0] if len(known) == k else 0)
                if more:
                    best[number] = sorted(known + more, key=_rank)[:k]
        out = [(number, doc, -score) for number, found in best.items() for score, _, doc in found]
        if out:
            columns = [pa.array(c, pa.int64()) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return index.segments.mapInArrow(work, "item long, doc_id long, score long")


def _blocks(items: DataFrame, most: int) -> Iterator[tuple[list, list]]:
    """Ids and counted words of the items, some ``most`` bytes at a time."""
    ids, asked, size = [], [], 0
    for number, row in enumerate(items.select("item_id", "text").distinct().toLocalIterator()):
        text = (row.text or "").encode()
        ids.append((number, row.item_id))
        asked.append((number, dict(Counter(w for _, piece in word_pieces([text]) for w in piece))))
        size += len(text) + 100
        if size > most:
            yield ids, asked
            ids, asked, size = [], [], 0
    if ids:
        yield ids, asked


def search(index: Index, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every item (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    A document scores, for each word of the item and each of its repeats, the word's weight
    (greater, the fewer documents hold it) times an impact that grows with its occurrences and
    falls with the document's length. Only scores above 0 count; equal ones go by rising
    ``doc_id``, null last. Equal rows of ``items`` count once, and items without a known word have no
    rows. The result is exact. Items are broadcast in blocks of bounded size, each in one pass over the index.
    """
    spark = items.sparkSession
    results = []
    for ids, asked in _blocks(items, BLOCK_BYTES):
        names = spark.createDataFrame(ids, f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = _search_block(index, asked, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        results.append(top.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionAll, results)
