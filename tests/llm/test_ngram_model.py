"""Scores against a plain dictionary version of the model."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripmart.llm import ngram_model
from tripmart.llm.common import ranking
from tripmart.llm.exchange import pack


def plain_scores(rows, order):
    """(base score, score, tokens, known) of each (text, learn)."""
    texts = [((t or "").encode().lower().split() + [b"\n"], learn) for t, learn in rows]

    def ending_at(text, i, n):  # the last n words up to place i, or fewer at the start, where an end token precedes
        return tuple([b"\n", *text][max(i + 2 - n, 0) : i + 2])

    raw = [Counter() for _ in range(order + 1)]
    for text, learn in texts:
        for i in range(len(text) if learn else 0):
            for n in range(1, order + 1):
                if len(gram := ending_at(text, i, n)) == n:
                    raw[n][gram] += 1
    words, total = raw[1], sum(raw[1].values())
    seen = [*raw[:order], raw[order]]
    for n in range(1, order):
        before = Counter(g[1:] for g in raw[n + 1])
        seen[n] = Counter({g: c if n > 1 and g[0] == b"\n" else before[g] for g, c in raw[n].items()})
    discounts = [None, *(ngram_model._discounts([sum(c == k for c in seen[n].values()) for k in range(1, 5)]) for n in range(1, order + 1))]
    after = defaultdict(list)
    for n in range(1, order + 1):
        for gram, c in seen[n].items():
            after[gram[:-1]].append(c)

    @cache
    def probability(gram):
        n, follow = len(gram), after.get(gram[:-1], [])
        shorter = probability(gram[1:]) if n > 1 else 1 / (len(words) + 1)
        if not follow:
            return shorter
        left = sum(discounts[n][min(c, 3)] for c in follow)
        return (max(seen[n][gram] - discounts[n][min(seen[n][gram], 3)], 0) + left * shorter) / sum(follow)

    for context in [g[:-1] for n in range(1, order + 1) for g in [*raw[n]][:10]]:
        assert abs(sum(probability((*context, w)) for w in [*(w for w, in words), b"unheard-of"]) - 1) < 1e-9
    for text, _ in texts:
        base = sum(log10((words[w,] + 1) / (total + len(words) + 1)) for w in text)
        score = sum(log10(probability(ending_at(text, i, order))) for i in range(len(text)))
        yield base, score, len(text), sum(words[w,] > 0 for w in text)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_every_score(spark, order, tmp_path):
    rng = random.Random(1)
    texts = [None, "", " \t", "É a b A a", "word " * 30_000]
    texts += [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 2) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    texts += texts[-5:]
    rows = [(i, t, "x", i % 4 > 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "a b", "x", None)], "doc_id long, text string, batch string, fit boolean")
    for fit, size in ((F.col("fit"), 2000), (F.lit(False), 1 << 20)):
        model = str(tmp_path / f"model-{size}")
        got = ngram_model.score_texts(docs.repartition(3), fit, size, order, model).collect()
        assert len(got) == len(rows) + 1
        by = {r.doc_id: r for r in got}
        want = plain_scores([(t, learn and size == 2000) for _, t, _, learn in rows], order)
        for i, (base, score, n, known) in enumerate(want):
            r = by[i]
            assert (r.n_tokens, r.n_known) == (n, known)
            assert abs(r.base_score - base) < 1e-6 * n and abs(r.score - score) < 1e-6 * n
        # The stored model gives other tables the same scores.
        again = {r.doc_id: r for r in ngram_model.score_by_model(docs.where("doc_id % 3 = 0"), model).collect()}
        assert len(again) == len(rows[::3])
        for i, r in again.items():
            assert (r.learned, r.n_known, r.train_tokens) == (False, by[i].n_known, by[i].train_tokens)
            assert abs(r.score - by[i].score) < 1e-6 * r.n_tokens and abs(r.base_score - by[i].base_score) < 1e-6 * r.n_tokens
    assert ngram_model.score_texts(docs.limit(0), F.col("fit")).count() == 0


def test_words_end_at_ascii_white_space_only():
    texts = [" a\x0bB\x0cÉ\x1c\x85 c\r\n\td ", None, "", " \t", "x", "\x00 É\u2003e"]
    words, sizes = ngram_model._split(pa.array(texts))
    want = [(t or "").encode().lower().split() for t in texts]
    assert [w.encode() for w in words.to_pylist()] == [w for text in want for w in text]
    assert sizes.tolist() == [*map(len, want)]


def test_sequences_of_a_batch_ascend_by_hash():
    """Each length is sorted once, when its sequences are found; counts and answers follow that order."""
    rng = np.random.default_rng(1)
    tokens = np.append(rng.integers(1, 50, 999), 0)
    tokens[[9, 10, 400]] = 0  # texts of 9, 0, 389 and 598 words
    words = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    row = {"batch": 0, "doc_ids": [1, 2, 3, 4], "learn": [True] * 4, "sizes": [10, 1, 390, 599]}
    batch = ngram_model._Batch(row | {"tokens": pack(tokens.astype(np.uint32)), "words": pack(words)}, 1, 3)
    for n in (1, 2, 3):
        assert (batch.grams[n].hashes[1:] > batch.grams[n].hashes[:-1]).all()
        assert batch.counts(n).sum() == 1000 - 4 * (n == 3)


def test_ranking_of_hashes_alike_in_upper_bits():
    rng = np.random.default_rng(2)
    for most in (3, 5000, 1 << 14, 1 << 63):
        hashes = rng.integers(0, most, 3000).astype(np.uint64)
        hashes[::7] |= np.uint64(1 << 63)
        order, ranked = ranking(hashes)
        assert (order == np.argsort(hashes, kind="stable")).all() and (ranked == hashes[order]).all()
    assert len(ranking(hashes[:0])[0]) == 0
