"""Importance resampling against a plain version of the same sums."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from tripmart.llm.resampling import Head, features, resample
from tripmart.llm.words import word_pieces

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_resample(docs, target, percent):
    def totals(texts):
        out = Counter()
        for text in texts:
            out.update(crc32(f.encode()) % 10000 for f in plain_features(text)[0])
        return out

    s, t = totals(x for _, x in docs), totals(target)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    out = {}
    for doc_id, text in docs:
        runs, n_words = plain_features(text)
        weight = sum(gain[crc32(f.encode()) % 10000] for f in runs)
        h = int(sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [n_words, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((d for d in out if out[d][0] >= 20), key=lambda d: (-out[d][3], d))
    for rank, d in enumerate(fit[: percent * len(fit) // 100], 1):
        out[d][4] = rank
    return {d: tuple(v) for d, v in out.items()}


def test_same_draw_as_plain_version(spark):
    rng = np.random.default_rng(5)
    words = np.array(["The", "a-B", "été", "x1", "Œ", "of the", "日本", "end.", "K", *(f"w{i}" for i in range(300))])
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, n, p=odds / odds.sum())) for n in rng.integers(0, 90, 400)]
    texts += [None, "", "\x00 \t--", texts[3], texts[3], "one", "one two", "one two three", "z" * 70_000 + " z" * 200_000]
    docs = list(enumerate(texts))
    target = [*texts[:9], None]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "'r' AS rank")
    got = resample(df.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent=25)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == plain_resample(docs, target, 25)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (None, None), (1, "b " * 30)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    assert resample(docs.limit(0), none).count() == 0
    got = resample(docs, none, percent=100).collect()
    assert len(got) == 3 and sorted(r.rank for r in got if r.rank) == [1, 2]


def test_features_do_not_depend_on_vocabulary_or_batches():
    texts = [b"a b a b c a b", b"", b"b a", b"c " * 50]
    head = Head([b"a", b"b"], np.array([1, 2]))
    want = sorted((i, crc32(f.encode())) for i, t in enumerate(texts) for f in plain_features(t.decode())[0])
    for vocabulary in (head, Head([])):
        for most in (1, 4, 1000):
            parts = list(features(texts, vocabulary, most))
            assert sorted((o, s) for owner, states in parts for o, s in zip(owner.tolist(), states.tolist())) == want


def test_long_texts_are_cut_between_words():
    text = b"Ab, cd " * 9 + b"x" * 50 + b" y"
    pieces = list(word_pieces([text, b"z"], most=10))
    assert len(pieces) > 5 and all(n == 0 for n, _ in pieces[:-1])
    assert [w for n, p in pieces for w in p] == [b"ab", b"cd"] * 9 + [b"x" * 50, b"y", b"z"]
