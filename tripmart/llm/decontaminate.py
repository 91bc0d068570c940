"""Find benchmark items that leaked into training documents.

The items form a BM25 inverted index whose weights are scaled so that an item
scores 1 against itself. Its posting lists are cut into blocks of items of
similar length, each with the highest weight per term. Every passage of every
document is a query: blocks whose summed maxima stay below the threshold are
skipped, the rest is scored, and each item above the threshold is verified by
the word shingles of its question and its answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.common import batches

SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
K1, B = 1.2, 0.75
STEP = 32  # words from one passage's start to the next
SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


def word_of(token: str) -> str:
    """A token in lower case without punctuation around it; empty if it has no letter or digit."""
    return re.sub(r"^[\W_]+|[\W_]+$", "", token.lower())


def _words(text: str) -> list[str]:
    return [w for w in map(word_of, text.split()) if w]


def _shingles(words: list, size: int) -> set:
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class Block:
    """Posting lists of some items: for each term of the index a stretch of (item, weight)."""

    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    highest: np.ndarray
    light: np.ndarray  # share of each item's own score that its unlisted terms make up
    steps: int  # passages are this many steps long, so that one holds the whole item


@dataclass
class Index:
    terms: dict[str, int]
    ids: list[int]
    parts: list[tuple[set, set]]  # shingles of question and answer, as term numbers
    weights: list[dict[int, float]]
    blocks: list[tuple[int, Block]]
    listed: np.ndarray  # which terms have a posting list


def _unlisted(own: dict[int, float], frequent: np.ndarray, most: float) -> set[int]:
    """The frequent terms of an item, or none if they weigh over ``most`` in all."""
    common = {t for t in own if frequent[t]}
    return common if sum(own[t] for t in common) <= most else set()


def build_index(items: list[tuple[int, str]], shingle: int = 5, block: int = 256, most_unlisted: float = 0.45) -> Index:
    """BM25 index of (item_id, text); the last sentence of an item is its answer. Items of fewer than ``shingle`` words are left out.

    Frequent terms are left out of an item's postings, unless they make up more than the share
    ``most_unlisted`` of its own score. That must be below the score searched for: a passage then needs
    listed terms to be a candidate, and an item of common words is scored by all of them.
    """
    read = []
    for item_id, text in items:
        sentences = [w for w in map(_words, SENTENCE.split(text or "")) if w]
        if sum(map(len, sentences)) >= shingle:
            split = sentences[:-1] or sentences
            read.append((item_id, [w for s in split for w in s], sentences[-1] if len(sentences) > 1 else []))
    read.sort(key=lambda x: len(x[1]) + len(x[2]))
    counts = [Counter(q + a) for _, q, a in read]
    having = Counter(w for c in counts for w in c)
    terms = {w: i for i, w in enumerate(sorted(having))}
    mean = sum(sum(c.values()) for c in counts) / max(len(counts), 1)
    weights = []
    for c in counts:
        length = K1 * (1 - B + B * sum(c.values()) / mean)
        own = {
            terms[w]: np.log(1 + (len(read) - having[w] + 0.5) / (having[w] + 0.5)) * n * (K1 + 1) / (n + length)
            for w, n in c.items()
        }
        total = sum(own.values())
        weights.append({t: x / total for t, x in own.items()})
    frequent = np.zeros(len(terms) + 1, dtype=bool)
    frequent[[terms[w] for w, n in having.items() if n > max(8, len(read) // 10)]] = True
    unlisted = [_unlisted(own, frequent, most_unlisted) for own in weights]
    listed = np.zeros(len(terms) + 1, dtype=bool)
    blocks = []
    for first in range(0, len(read), block):
        part, left_out = weights[first : first + block], unlisted[first : first + block]
        rows = sorted((t, i, x) for i, own in enumerate(part) for t, x in own.items() if t not in left_out[i])
        term = np.array([r[0] for r in rows], dtype=np.int64)
        weight = np.array([r[2] for r in rows], dtype=np.float64)
        listed[term] = True
        highest = np.zeros(len(terms) + 1)
        np.maximum.at(highest, term, weight)
        longest = max(len(q) + len(a) for _, q, a in read[first : first + block])
        blocks.append((first, Block(
            np.searchsorted(term, np.arange(len(terms) + 2)), np.array([r[1] for r in rows], dtype=np.int64), weight,
            highest, np.array([sum(own[t] for t in out) for own, out in zip(part, left_out)]), -(-longest // STEP) + 1,
        )))
    parts = [tuple(_shingles([terms[w] for w in x], shingle) for x in (q, a)) for _, q, a in read]
    return Index(terms, [i for i, *_ in read], parts, weights, blocks, listed)


class Matcher:
    """Looks for the items of an index in whole texts."""

    def __init__(self, index: Index, threshold: float, overlap: float, shingle: int, most: int = 1_000_000):
        self.index, self.threshold, self.overlap, self.shingle, self.most = index, threshold, overlap, shingle, most
        self.memo: dict[str, int] = {}

    def _numbers(self, text: str) -> np.ndarray:
        """Term number of each word; words of no item get the number of terms."""
        memo, terms, tokens = self.memo, self.index.terms, text.split()
        try:
            numbers = np.fromiter(map(memo.__getitem__, tokens), np.int64, len(tokens))
        except KeyError:
            if len(memo) > self.most:
                memo.clear()
            for token in set(tokens):
                if token not in memo:
                    word = word_of(token)
                    memo[token] = terms.get(word, len(terms)) if word else -1
            numbers = np.fromiter(map(memo.__getitem__, tokens), np.int64, len(tokens))
        return numbers[numbers >= 0]

    def _candidates(self, numbers: np.ndarray, step: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """First steps of passages, items that may score enough there, and the passages' steps."""
        none = len(self.index.terms)
        useful = self.index.listed[numbers]
        pairs = np.unique(step[useful] * (none + 1) + numbers[useful])  # a term counts once in a step
        at, term = pairs // (none + 1), pairs % (none + 1)
        for first, block in self.index.blocks:
            def passages(by_step: np.ndarray) -> np.ndarray:
                total = np.cumsum(np.concatenate([np.zeros((1, by_step.shape[1])), by_step]), axis=0)
                return total[np.minimum(np.arange(steps) + block.steps, steps)] - total[:-1]

            needed = self.threshold - block.light - 1e-9
            bound = passages(np.bincount(at, block.highest[term], steps)[:, None])[:, 0]
            live = np.zeros(steps + block.steps, dtype=bool)
            for s in range(block.steps):  # steps of any passage that can reach the threshold
                live[s : s + steps] |= bound >= needed.min()
            keep = np.flatnonzero(live[at] & (block.highest[term] > 0))
            if not len(keep) and needed.min() > 0:
                continue
            begin, n = block.starts[term[keep]], block.starts[term[keep] + 1] - block.starts[term[keep]]
            place = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
            width = len(block.light)
            cells = np.repeat(at[keep], n) * width + block.items[place]
            scores = passages(np.bincount(cells, block.weights[place], steps * width).reshape(steps, width))
            passage, item = np.nonzero(scores >= needed)
            yield passage, item + first, block.steps

    def _verified(self, words: np.ndarray, item: int) -> tuple[float, float, float] | None:
        """Exact score and overlaps of a passage with an item, if all are high enough."""
        own = self.index.weights[item]
        score = sum(own.get(t, 0.0) for t in set(words.tolist()))
        if score < self.threshold:
            return None
        there = [
            _shingles(words.tolist(), n) for n in range(self.shingle + 1)
        ]
        overlaps = []
        for part in self.index.parts[item]:
            size = len(next(iter(part))) if part else 0
            overlaps.append(sum(s in there[size] for s in part) / len(part) if part else 1.0)
        return (score, *overlaps) if min(overlaps) >= self.overlap else None

    def find(self, texts: list[str]) -> Iterator[tuple[int, int, float, float, float]]:
        """(place of the text, item_id, score, question overlap, answer overlap) of every leak, once per text and item."""
        if not self.index.ids:
            return
        numbers = [self._numbers(t) for t in texts]
        sizes = np.array([len(n) for n in numbers])
        own_steps = -(-sizes // STEP)
        first = np.cumsum(own_steps) - own_steps
        # Texts are searched together up to a bounded number of steps; a longer one is searched alone.
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(np.cumsum(own_steps), first[start] + 20_000, side="right")))
            steps = int(own_steps[start:stop].sum())
            if steps:
                yield from self._find(numbers[start:stop], first[start:stop] - first[start], steps, start)
            start = stop

    def _find(self, numbers: list[np.ndarray], first: np.ndarray, steps: int, offset: int):
        step = np.concatenate([f + np.arange(len(n)) // STEP for f, n in zip(first, numbers)])
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        has = np.flatnonzero([len(n) > 0 for n in numbers])
        for passage, item, length in self._candidates(np.concatenate(numbers), step, steps):
            text = has[np.searchsorted(first[has], passage, side="right") - 1]
            for t, p, i in zip(text.tolist(), passage.tolist(), item.tolist()):
                at = (p - first[t]) * STEP
                found = self._verified(numbers[t][at : at + length * STEP], i)
                if found and found > best.get((t, i), (0.0,)):
                    best[t, i] = found
        for (t, i), found in sorted(best.items()):
            yield t + offset, self.index.ids[i], *found


def _indexes(benchmark: DataFrame, threshold: float, shingle: int, most_bytes: int) -> Iterator[Broadcast]:
    """Indexes for scores of ``threshold`` and more of ``benchmark`` (item_id, text), each of about ``most_bytes`` of text at most."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // most_bytes)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = build_index([tuple(r) for r in rows], shingle, most_unlisted=0.75 * threshold)
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def short_items(benchmark: DataFrame, shingle: int = 5) -> DataFrame:
    """item_id and ``n_words`` of the items of ``benchmark`` (item_id, text) that are too short to be searched."""
    schema = StructType([benchmark.schema["item_id"]]).add("n_words", "long")

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts = pa.array([len(_words(t or "")) for t in batch.column("text").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), counts], schema.names)

    return benchmark.select("item_id", "text").mapInArrow(run, schema).where(F.col("n_words") < shingle)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, shingle: int = 5,
    most_bytes: int = 16 << 20,
) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) found in ``documents`` (doc_id, text).

    An item leaked into a document if a passage reaches ``threshold`` of the
    item's own BM25 score and holds at least ``overlap`` of the shingles of its
    question and of its answer (its last sentence, if it has several). Case and
    punctuation around words don't count. One row per row of ``documents`` and
    item, with the best passage's figures; null and empty texts have none. Items
    of fewer than ``shingle`` words, such as a mere "Yes.", occur in clean texts
    too and are not searched; ``short_items`` lists them. A benchmark of over ``most_bytes`` of text is searched in parts.
    """
    texts = documents.select("doc_id", "text")
    found = documents.sparkSession.createDataFrame([], SCHEMA)
    for shared in _indexes(benchmark, threshold, shingle, most_bytes):

        def run(rows: Iterable[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, threshold, overlap, shingle)
            for batch in batches(rows, 4 << 20):
                doc_ids = batch.column("doc_id").to_pylist()
                leaks = [(doc_ids[t], *x) for t, *x in matcher.find([t or "" for t in batch.column("text").to_pylist()])]
                if leaks:
                    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                    columns = [pa.array(c, t) for c, t in zip(zip(*leaks), types)]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])

        found = found.union(texts.mapInArrow(run, SCHEMA))
    return found


def drop_leaks(
    documents: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, shingle: int = 5,
    most_bytes: int = 16 << 20,
) -> DataFrame:
    """``documents`` (any columns, with ``text``) without the rows that ``find_leaks`` reports."""
    for shared in _indexes(benchmark, threshold, shingle, most_bytes):

        def run(rows: Iterable[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, threshold, overlap, shingle)
            for batch in batches(rows, 4 << 20):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[t for t, *_ in matcher.find([t or "" for t in batch.column("text").to_pylist()])]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents
