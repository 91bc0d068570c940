"""Ordinal regression on ratings that follow from the words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripmart.llm.quality import fit_quality, rate_documents

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        grade = rng.randrange(3)
        words = rng.choices(WORDS, k=rng.randint(1, 200)) + [("awful", "plain", "superb")[grade]] * rng.randint(1, 3)
        rng.shuffle(words)
        rows.append((i, " ".join(words), grade, "x"))
    rows += [(None, None, None, "x"), (2000, "", None, None), (2001, "superb " * 40_000, 7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, selected string")


def test_held_out_grades(rated):
    model = fit_quality(rated.where("doc_id % 4 > 0"), n_grades=3)
    assert (np.diff(model.thresholds) >= 0).all()
    rows = rate_documents(rated, model, wanted=2).collect()
    assert len(rows) == 1503
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 4 == 0 and r.doc_id < 1500]
    assert np.mean([r.selected == (r.grade == 2) for r in held]) > 0.97
    means = [np.mean([r.expected_grade for r in held if r.grade == g]) for g in range(3)]
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert all(0 <= r.tail_probability <= 1 and 0 <= r.expected_grade <= 2 for r in rows)
    assert rate_documents(rated.limit(0), model, wanted=1).count() == 0


def test_nothing_rated(rated):
    assert fit_quality(rated.limit(0), n_grades=3) is None
    rows = rate_documents(rated, fit_quality(rated.where("grade IS NULL"), n_grades=3), wanted=2).collect()
    assert len(rows) == 1503 and all(r.expected_grade is r.tail_probability is r.selected is None for r in rows)
