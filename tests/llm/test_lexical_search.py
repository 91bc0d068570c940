"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import lexical_search
from tripmart.llm.lexical_search import index_documents, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(WORD.findall(text or ""))).split(" ") if WORD.search(text or "") else []


def plain_search(docs, items, k):
    counted = [(d, Counter(words_of(t))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(w for _, c in counted for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for d, c in counted:
            m = 100 - 75 + 75 * c.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                for w in words_of(text) if c[w]
            )
            if score > 0:
                scores.append((-score, d))
        out += [(item_id, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("segment_bytes, block_bytes", [(8 << 20, 8 << 20), (3000, 500)])
def test_same_ranks_as_plain_version(spark, monkeypatch, segment_bytes, block_bytes):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = np.random.default_rng(3)
    words = np.array(["The", "ÉTÉ", "x1", "日本", *(f"w{i}" for i in range(200))])
    odds = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return ", ".join(rng.choice(words, n, p=odds / odds.sum()))

    texts = [text(n) for n in rng.choice([0, 1, 5, 5, 30, 400], 300)]
    # Made up for the test: nulls, texts without a word, ties between copies, and one very common text.
    docs = list(enumerate([*texts, None, "--", "the " * 5000, *["w7 w9 the"] * 150]))
    items = list(enumerate([text(12) for _ in range(20)] + ["w7 W9 w7", None, "unknown", "the"]))
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS words").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = search(index_documents(df), asked)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 10)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "b z")], "item_id long, text string")
    assert search(index_documents(docs.limit(0)), items).count() == 0
    assert search(index_documents(docs), items.limit(0)).count() == 0
    got = search(index_documents(docs.union(spark.createDataFrame([(5, "c " * 9)] * 4, docs.schema))), items).collect()
    assert [(r.item_id, r.doc_id) for r in sorted(got, key=lambda r: (r.item_id or 0, r.rank))] == [(None, 3), (None, None), (1, 3), (1, None)]
