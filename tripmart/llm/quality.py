"""Document quality by ordinal regression on graded ratings.

A cumulative-link model has one set of weights over the hashed words of a text
and ascending thresholds between the grades. It gives the probability of every
grade, and so the expected grade and the probability of reaching a wanted one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.common import Numbering, batches, sums, texts_of


class Features:
    """Buckets of a text's distinct words, and of its length and how often it repeats itself."""

    def __init__(self, bits: int, most: int = 1_000_000):
        self.bits, self.most = bits, most
        self.memo, self.buckets = Numbering(), np.zeros(1024, dtype=np.int64)

    def _bucket(self, word: bytes) -> int:
        return xxhash.xxh64_intdigest(word) & ((1 << self.bits) - 1)

    def read(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.memo) > self.most:
            self.memo = Numbering()
        out = []
        for text in texts:
            words = text.lower().split()
            distinct = self.memo.numbers(list(set(words)))
            if new := self.memo.new:
                self.memo.new = []
                if len(self.memo) > len(self.buckets):
                    self.buckets = np.concatenate([self.buckets, np.zeros(len(self.memo), dtype=np.int64)])
                self.buckets[len(self.memo) - len(new) : len(self.memo)] = [self._bucket(w) for w in new]
            repeats = 10 * len(distinct) // max(len(words), 1)
            size = len(words).bit_length()
            shape = [self._bucket(b" length %d" % size), self._bucket(b" repeats %d %d" % (repeats, size))]
            out.append(np.unique(np.concatenate([self.buckets[distinct], np.array(shape, dtype=np.int64)])))
        return out


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    def reach(self, features: list[np.ndarray]) -> np.ndarray:
        """Probability of each text (row) to have a grade above each threshold (column)."""
        sizes = np.fromiter(map(len, features), np.int64, len(features))
        total = sums(self.weights[np.concatenate(features)], sizes) if features else np.zeros(0)
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -500, 500)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int, bits: int, steps: int = 4000) -> OrdinalModel:
    """Fit by about ``steps`` adaptive gradient steps on small batches, with a penalty that keeps weights of rare words at zero."""
    rng = np.random.default_rng(3)
    weights, squares = np.zeros(1 << bits), np.full(1 << bits, 1e-2)
    share = np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] / len(grades)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    thresholds = np.log(share / (1 - share)) + 1e-3 * np.arange(n_grades - 1)
    for epoch in range(-(-steps * 32 // len(grades))):
        order = rng.permutation(len(grades))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            sizes = np.array([len(features[i]) for i in rows])
            places = np.concatenate([features[i] for i in rows])
            total = sums(weights[places], sizes)
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            high = 1 / (1 + np.exp(np.clip(total - edges[grades[rows] + 1], -500, 500)))
            low = 1 / (1 + np.exp(np.clip(total - edges[grades[rows]], -500, 500)))
            slope = 1 - high - low  # of the negative log likelihood by the text's total
            used, inverse = np.unique(places, return_inverse=True)
            gradient = np.bincount(inverse, np.repeat(slope, sizes))
            squares[used] += gradient**2
            rate = 0.1 / np.sqrt(squares[used])
            moved = weights[used] - rate * gradient
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - rate * 0.02, 0)
            likely = np.maximum(high - low, 1e-6)
            up = np.bincount(grades[rows], -high * (1 - high) / likely, n_grades)[:-1]
            down = np.bincount(grades[rows], low * (1 - low) / likely, n_grades)[1:]
            thresholds = np.maximum.accumulate(thresholds - 0.02 / (epoch + 1) * np.clip(up + down, -5, 5))
    return OrdinalModel(weights.astype(np.float32), thresholds, bits)


def fit_quality(rated: DataFrame, n_grades: int, most_texts: int = 20_000, bits: int = 18) -> OrdinalModel | None:
    """Fit on ``rated`` (doc_id, text, grade from 0 to ``n_grades`` - 1).

    At most about ``most_texts`` rows are used, chosen by a hash of text and id;
    rows without a valid grade are not. Without any there is no model.
    """
    usable = rated.select("doc_id", "text", F.col("grade").cast("long").alias("grade")).where(F.col("grade").between(0, n_grades - 1))
    total = usable.count()
    if not total:
        return None
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 20)) < most_texts / total * (1 << 20))

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(bits)
        for batch in batches(rows, 8 << 20):
            found = [f.astype("<i4").tobytes() for f in features.read(texts_of(batch.column("text")))]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, pa.binary())], ["grade", "features"])

    found = chosen.mapInArrow(run, "grade long, features binary").toArrow()
    features = [np.frombuffer(f, "<i4").astype(np.int64) for f in found.column("features").to_pylist()]
    return fit_ordinal(features, found.column("grade").to_numpy(), n_grades, bits)


def rate_documents(documents: DataFrame, model: OrdinalModel | None, wanted: int, least: float = 0.5) -> DataFrame:
    """Every row of ``documents`` (any columns, with ``text``) with its predicted quality.

    Adds ``expected_grade``, ``tail_probability`` (of grade ``wanted`` or better) and
    ``selected`` (that is at least ``least``); columns of these names are replaced.
    A null text is rated like an empty one, and equal texts alike. Without a model they are null.
    """
    kept = documents.drop("expected_grade", "tail_probability", "selected")
    schema = StructType(list(kept.schema.fields))
    schema = schema.add("expected_grade", "double").add("tail_probability", "double").add("selected", "boolean")
    if model is None:
        return kept.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[-3:]])
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2^bits weights

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(shared.value.bits)
        for batch in batches(rows, 8 << 20):
            reach = shared.value.reach(features.read(texts_of(batch.column("text"))))
            tail = reach[:, wanted - 1]
            new = [pa.array(x) for x in (reach.sum(axis=1), tail, tail >= least)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.names)

    return kept.mapInArrow(run, schema)
