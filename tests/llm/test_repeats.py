"""Removed bytes against a count of all strings of the given length."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tripmart.llm.repeats import _Batch, remove_repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans


def test_against_all_strings(spark):
    rng = random.Random(6)

    def words(n):
        return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))

    shared = [words(n) for n in (6, 12, 12, 20, 60)]
    texts = [None, "", "x", "aaaa" * 30, "And " * 60, words(5)]
    for _ in range(150):
        parts = [words(rng.randint(0, 40)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            whole = rng.choice(shared)
            parts.insert(rng.randint(0, 3), whole[rng.randint(0, 20) : len(whole) - rng.randint(0, 20)])
        texts.append(" ".join(parts))
    texts += [texts[9], texts[9], texts[10][:-1], texts[11].replace("a", "b", 3)]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, batch string, kept int")
    for length, size in ((40, 3000), (33, 1 << 20), (200, 5000)):
        got = {r.doc_id: r for r in remove_repeats(docs.repartition(3), length, size).collect()}
        assert len(got) == len(texts)
        for i, want in enumerate(plain(texts, length)):
            r = got[i]
            assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == want, (i, length)
            assert (r.text, r.batch) == (texts[i], "x")
    assert remove_repeats(docs.limit(0), 40).count() == 0


@pytest.mark.parametrize("texts", [[None, "", "x", "short text", "short text"], ["long " * 50, "long " * 50, "x"]])
def test_batches_without_a_long_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for n in (1, len(texts)):  # all texts in one batch, and one in each
        got = sorted(remove_repeats(docs.repartitionByRange(n, "doc_id"), 200).collect())
        assert [(bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got] == list(plain(texts, 200))


def test_runs_of_whole_characters_take_little_memory():
    batch = _Batch([b"", "é".encode() * 1_000_000, b"x" * 1_000_000], 200)
    first = np.array([1_999_800, 101, 2_000_000, 301])
    tracemalloc.start()
    try:
        document, begins, ends = batch.runs(first, first + [0, 10, 5, 0], whole_characters=True)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert list(zip(document, begins, ends)) == [(1, 100, 502), (1, 1_999_800, 2_000_000), (2, 0, 205)]
    assert most < 4 * len(batch.text)
