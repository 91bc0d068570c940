"""Scores of texts by an interpolated modified Kneser-Ney model of word sequences.

The model outgrows any single machine, so it is kept in shards of sorted hash
arrays, one table per length of sequence. Documents are encoded in batches; a
batch sends each of its distinct sequences once to the shard of the sequence's
hash, with its count in the texts to learn from, and gets back the count over the
whole corpus. One batch owns each sequence and adds it to the figures of the
shorter ones at its start and end, which are exchanged next. A very frequent word
or sequence thus costs one entry per batch. The shards stay in the model's
folder, from where they score other texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import batches, bucketed, partitions, ranking, sums
from tripmart.llm.exchange import MESSAGE, exchange, look_up, messages, pack, replies, rows_of, schema_of, unpack
from tripmart.session import new_work_dir

ABOUT = "shards int, summaries array<array<double>>"
END = b"\n"  # no word holds white space; also stands for what precedes the first word


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in lower case, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten()
    real = pc.binary_length(words).to_numpy() > 0  # white space at an end of a text leaves an empty word there
    before = np.concatenate([[0], np.cumsum(real)])
    return words.filter(pa.array(real)), np.diff(before[split.offsets.to_numpy()])


def _encode(documents: DataFrame, learn: Column, batch_bytes: int) -> DataFrame:
    """Batches of documents as numbers of the batch's own words, with the words' hashes."""
    schema = "batch long, doc_ids array<long>, learn array<boolean>, sizes array<long>, tokens binary, words binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def row() -> pa.RecordBatch:
            coded = pa.chunked_array(words).dictionary_encode().chunks
            distinct = [END, *coded[0].dictionary.cast(pa.binary()).to_pylist()]
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], dtype=np.uint64)
            n_words = np.concatenate(sizes)
            tokens = np.concatenate([c.indices.to_numpy() for c in coded]).astype(np.uint32) + np.uint32(1)
            tokens = np.insert(tokens, np.cumsum(n_words), 0)
            columns = [[number], [doc_ids], [flags], [n_words + 1], [pack(tokens)], [pack(hashes)]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        held = 0
        for batch in batches(rows, 4 << 20):
            if not held:
                words, doc_ids, flags, sizes = [], [], [], []
            found, n_words = _split(batch.column("text"))
            words.append(found)
            sizes.append(n_words)
            doc_ids += batch.column("doc_id").to_pylist()
            flags += batch.column("learn").to_pylist()
            held += batch.nbytes
            if held >= batch_bytes:
                yield row()
                number, held = number + 1, 0
        if held:
            yield row()

    chosen = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    return chosen.mapInArrow(run, schema)


@dataclass
class _Grams:
    """The distinct sequences of one length in a batch, by ascending hash."""

    hashes: np.ndarray
    of: np.ndarray  # which of them ends at each token; -1 where the text has too few words before it
    context: np.ndarray  # the sequence without its last word, among those one word shorter
    ending: np.ndarray  # the sequence without its first word
    opening: np.ndarray  # whether it begins in front of a text, so that no longer one ends with it


def _distinct(hashes: np.ndarray, place: np.ndarray, n: int, shorter: np.ndarray | None) -> _Grams:
    """The sequences of ``n`` words by the hash of the one that ends at each token, which has a ``place`` in its text.

    Without ``shorter``, the sequences one word shorter at each token, it is left open which of them they hold.
    """
    ends = np.flatnonzero(place >= n - 2).astype(np.int32)
    order, ranked = ranking(hashes[ends] if len(ends) < len(place) else hashes)
    new = np.ones(len(order), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if len(ends) < len(place):
        order = ends[order]
    of = np.full(len(place), -1, dtype=np.int32)
    of[order] = np.cumsum(new, dtype=np.int32) - 1
    distinct, first = ranked[new], order[new]
    opening = np.zeros(len(distinct), dtype=bool)
    opening[of[place == n - 2]] = True
    none = np.zeros(0, dtype=np.int32)
    context, ending = (none, none) if shorter is None else (shorter[first - 1], shorter[first])
    return _Grams(distinct, of, context, ending, opening)


class _Batch:
    """An encoded batch and its distinct sequences of ``least`` to ``most`` words, by their length."""

    def __init__(self, row: dict, least: int, most: int):
        self.doc_ids, self.number = row["doc_ids"], row["batch"]
        self.learn, self.sizes = np.array(row["learn"], dtype=bool), np.array(row["sizes"], dtype=np.int64)
        order, words = ranking(unpack(row["words"], np.uint64))
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        self.tokens = rank[unpack(row["tokens"], np.int32)]
        self.learned = np.repeat(self.learn, self.sizes)
        place = np.arange(len(self.tokens), dtype=np.int32)
        place -= np.repeat((np.cumsum(self.sizes) - self.sizes).astype(np.int32), self.sizes)
        none = np.zeros(0, dtype=np.int32)
        self.grams = {1: _Grams(words, self.tokens, none, none, np.zeros(len(words), dtype=bool))}
        hashes = words[self.tokens]
        for n in range(2, most + 1):
            # Each text ends with END, which also precedes the first word; before the first text stands the last one's.
            hashes = np.roll(hashes, 1)
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= words[self.tokens]
            hashes ^= hashes >> np.uint64(31)
            hashes *= np.uint64(0xBF58476D1CE4E5B9)
            hashes ^= hashes >> np.uint64(29)
            if n >= least:
                self.grams[n] = _distinct(hashes, place, n, self.grams[n - 1].of if n > least else None)

    def counts(self, n: int) -> np.ndarray:
        """How often each sequence of ``n`` words occurs in the texts to learn from."""
        grams = self.grams[n]
        return np.bincount(grams.of[self.learned & (grams.of >= 0)], minlength=len(grams.hashes))


def _summary(answers: DataFrame) -> list[float]:
    sums_ = [F.coalesce(F.sum(F.col("summary")[i]), F.lit(0.0)) for i in range(7)]
    return list(answers.agg(*sums_).first())


def _discounts(counts: list[float]) -> np.ndarray:
    """Discounts of entries seen 0, 1, 2 and more times, from the numbers seen 1 to 4 times."""
    n = np.maximum(counts, 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] for k in range(1, 4)]
    return np.array([0.0, *(float(np.clip(d, 0.1 * k, 0.9 * k)) for k, d in enumerate(found, 1))])


def _width(n: int, order: int) -> int:
    """Figures of a sequence of ``n`` words: its count, and below the highest order five more.

    They are the number of different words before it (in front of a text its
    count), how many words follow it with such a figure of 1, 2 and more, and the
    sum of theirs.
    """
    return 1 if n == order else 6


def _send(encoded: DataFrame, n: int, order: int, shards: int) -> DataFrame:
    """Messages with the counts of all sequences of ``n`` words, the other figures being 0."""

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in rows for r in rows_of(batch)):
            batch = _Batch(row, n, n)
            hashes = batch.grams[n].hashes
            figures = np.zeros((len(hashes), _width(n, order)), np.int64)
            figures[:, 0] = batch.counts(n)
            yield from messages(batch.number, hashes, figures, shards)

    return encoded.mapInArrow(run, MESSAGE)


def _send_shorter(encoded: DataFrame, answers: DataFrame, n: int, order: int, shards: int) -> DataFrame:
    """Messages with the figures of all sequences of ``n`` words, from the answers for those of one word more."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        batch = _Batch(next(rows_of(left)), n, n + 1)
        grams, longer = batch.grams[n], batch.grams[n + 1]
        answer = replies(right, longer.hashes, _width(n + 1, order))
        own, size, counts = answer[:, -1] > 0, len(grams.hashes), batch.counts(n)
        seen, context = answer[own, min(1, answer.shape[1] - 2)], longer.context[own]
        figures = np.column_stack(
            [counts, np.where(grams.opening, counts, np.bincount(longer.ending[own], minlength=size))]
            + [np.bincount(context[c], minlength=size) for c in (seen == 1, seen == 2, seen > 2)]
            + [np.bincount(context, seen, size).astype(np.int64)]
        )
        return pa.Table.from_batches(messages(batch.number, grams.hashes, figures, shards), schema_of(MESSAGE))

    return encoded.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(run, MESSAGE)


def score_texts(
    documents: DataFrame, learn: Column, batch_bytes: int = 16 << 20, order: int = 3, model: str | None = None
) -> DataFrame:
    """Score every row of ``documents`` (doc_id, text) by a model learned from the rows where ``learn`` holds.

    Words are what ASCII white space separates, with A-Z in lower case; each text
    ends with an end token. A null text is empty, and repeated rows count and are
    scored each. Without any row to learn from, all words are equally unknown.
    The model sees ``order`` (2 or more) words at a time. It stays in the folder
    ``model``, which must be new, for ``score_by_model``; by default that is one
    in the session's shared folder.
    Returns per row: doc_id, learned, n_tokens, n_known (tokens seen in learning),
    train_tokens (all that were learned from), base_score (log10 probability by
    word frequency with one added to each count), score (by the model) and
    perplexity.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    model = model or new_work_dir(documents.sparkSession, "ngram-model")
    encoded = bucketed(_encode(documents, learn, batch_bytes), "batch", "encoded-texts")
    shards = partitions(encoded, 16) * (order - 1)
    answers = {order: exchange(_send(encoded, order, order, shards), 1, "", f"{model}/{order}")}
    for n in range(order - 1, 0, -1):
        sent = _send_shorter(encoded, answers[n + 1], n, order, shards)
        answers[n] = exchange(sent, _width(n, order), "", f"{model}/{n}")
    summaries = [_summary(answers[n]) for n in range(1, order + 1)]
    about = documents.sparkSession.createDataFrame([(shards, summaries)], ABOUT)
    about.coalesce(1).write.parquet(f"{model}/about")
    return _score(encoded, answers, summaries)


def score_by_model(documents: DataFrame, model: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """Score ``documents`` like ``score_texts``, by the model that it left in the folder ``model``."""
    shards, summaries = documents.sparkSession.read.schema(ABOUT).parquet(f"{model}/about").first()
    encoded, order = bucketed(_encode(documents, F.lit(False), batch_bytes), "batch", "encoded-texts"), len(summaries)
    answers = {
        n: look_up(_send(encoded, n, order, shards), _width(n, order), f"{model}/{n}") for n in range(1, order + 1)
    }
    return _score(encoded, answers, summaries)


def _score(encoded: DataFrame, answers: dict[int, DataFrame], summaries: list[list[float]]) -> DataFrame:
    order = len(summaries)
    discounts = [_discounts(s[2:6]) for s in summaries]
    known_words, kinds, *seen, train_tokens = summaries[0]
    # What the discounts of single words leave over is shared by all words and one unknown word.
    weights = [*seen[:2], max(known_words - sum(seen[:2]), 0)]
    spare = (discounts[0][1:] @ weights) / kinds if kinds else 1.0
    schema = (
        "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double,"
        " score double, perplexity double"
    )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        batch = _Batch(next(rows_of(left)), 1, order)
        size = right.column("size").to_numpy()
        shorter = replies(right.filter(pa.array(size == 1)), batch.grams[1].hashes, _width(1, order))
        count, before = shorter[:, 0], shorter[:, 1]
        likely = np.maximum(before - discounts[0][np.minimum(before, 3)], 0) / max(kinds, 1) + spare / (known_words + 1)
        model = np.empty(len(batch.tokens))
        for n in range(2, order + 1):
            grams, discount = batch.grams[n], discounts[n - 1]
            answer = replies(right.filter(pa.array(size == n)), grams.hashes, _width(n, order))
            own, followers = answer[:, min(1, answer.shape[1] - 2)], np.maximum(shorter[:, 5], 1)
            left_over = np.where(shorter[:, 5] > 0, (shorter[:, 2:5] @ discount[1:]) / followers, 1.0)
            own = np.maximum(own - discount[np.minimum(own, 3)], 0) / followers[grams.context]
            likely = own + left_over[grams.context] * likely[grams.ending]
            longest = grams.of >= 0
            if n < order:
                longest &= batch.grams[n + 1].of < 0
            model[longest] = likely[grams.of[longest]]
            shorter = answer
        base = np.log10((count + 1) / (train_tokens + known_words + 1))[batch.tokens]
        total = sums(np.column_stack([np.log10(model), base, count[batch.tokens] > 0]), batch.sizes)
        columns = [
            pa.array(batch.doc_ids, pa.int64()), batch.learn, batch.sizes, total[:, 2].astype(np.int64),
            np.full(len(total), int(train_tokens)), total[:, 1], total[:, 0], 10 ** np.minimum(-total[:, 0] / batch.sizes, 300),
        ]
        return pa.table([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])

    sized = reduce(DataFrame.union, [a.withColumn("size", F.lit(n)) for n, a in answers.items()])
    return encoded.groupBy("batch").cogroup(sized.drop("summary").groupBy("batch")).applyInArrow(score, schema)
