"""Found neighbours against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(rows, k):
    ids = np.array([i for i, _ in rows])
    points = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    for i, q in enumerate(ids.tolist()):
        if q % 10 == 0:
            distance = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, distance)) if j != i][:k]
            yield q, [(int(ids[j]), float(distance[j])) for j in order]


def found(frame, **options):
    out = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 10 == 0, **options).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_exact_on_small_tables_with_odd_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(200)]
    rows += [(i, [1.0, 2.0, 0.5, 1.0]) for i in range(300, 340)]  # one vector many times
    odd = [(1000, None), (1010, [0.0] * 4), (1020, [1.0, None, 1.0, 1.0]), (1030, [math.nan, 1.0, 1.0, 1.0]),
           (1040, [math.inf, 1.0, 1.0, 1.0]), (1050, [1.0]), (1060, []), (None, [1.0] * 4)]
    frame = spark.createDataFrame([(i, v, "x") for i, v in [*rows, *odd, *rows[:20]]], SCHEMA)
    sound = [r for r in rows if any(r[1])]
    got = found(frame, k=5)
    want = dict(exact(sound, 5))
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]], rtol=0, atol=1e-12)
    assert found(frame.limit(0)) == {}
    assert len(found(frame.where("vec_id IN (10, 11)"))[10]) == 1


def test_recall_of_the_forest(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((3000, 16)))]
    frame = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA)
    want = dict(exact(rows, 10))
    for group in (20_000, 40):
        got = found(frame, least=1500, share=0.5, most_group=group)
        hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
        assert np.mean(hits) >= 9
