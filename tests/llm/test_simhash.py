"""SimHash groups against plain computations."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tripmart.llm import simhash
from tripmart.llm.components import connected_components

DOCS = "doc_id long, text string, component_id string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, most=4):
    """Smallest index that links lead to, for each value."""
    group = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= most and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_documents_with_odd_texts(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(200)) for _ in range(6)]
    texts = [None, "", " \n\t", "one", "One two THREE", "Été   x y z", *base, *base]
    texts += [b.replace(" aa ", " zz ", 1) for b in base] + ["word " * 70_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    values = [plain_fingerprint(t) for t in texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(values)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_similar_fingerprints_share_a_key():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in bits], dtype=np.uint64)
    (a, i), (b, j) = simhash.keys_of(bits), simhash.keys_of(bits ^ flips)
    one, two = [set() for _ in bits], [set() for _ in bits]
    for sets, keys, rows in ((one, a, i), (two, b, j)):
        for k, r in zip(keys.tolist(), rows.tolist()):
            sets[r].add(k)
    assert all(x & y for x, y in zip(one, two))


def test_links_in_large_groups_and_dealt_out_keys(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(360):
        value = rng.choice(values)
        for _ in range(rng.randint(1, 4)):
            value ^= 1 << rng.randrange(64)
        values.append(value)
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "bits long")
    want = plain_groups(values)
    for block in (20_000, 30):
        roots = dict(map(tuple, connected_components(simhash.similar_links(frame, 4, block)).collect()))
        groups = [roots.get(v, v) for v in signed]
        assert len(set(zip(groups, want))) == len(set(groups)) == len(set(want))


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100)]
    star = [(500, i) for i in range(501, 900)]
    links = spark.createDataFrame([*path, *star, (7, 7), (None, 3), *path], "a long, b long")
    rows = connected_components(links).groupBy("root").agg(F.count("*").alias("n")).collect()
    assert sorted(map(tuple, rows)) == [(0, 100), (500, 399)]
