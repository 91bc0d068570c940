"""Languages of held-out texts, and the models' laws."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripmart.llm.language_id import fit_language_models, identify_languages

WORDS = {
    "en": "the and of that with from this have not they which would there their about other".split(),
    "de": "der die und das nicht mit sich auch eine werden einer über für können schön größe".split(),
    "es": "que los las una por con para está como pero más también entre cuando sobre año".split(),
}
SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 60))).capitalize() + ".", lang, "x")
        for i, lang in enumerate(rng.choices(list(WORDS), k=900))
    ]
    return spark.createDataFrame([*rows, (None, "the and", "en", None), (901, None, "de", None), (902, "x", None, None)], SCHEMA)


def test_held_out_texts(spark, labelled):
    models = fit_language_models(labelled.where("doc_id % 3 <> 1 OR doc_id IS NULL"))
    rows = identify_languages(labelled, models).collect()
    assert len(rows) == 903
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 3 == 1 and r.text and r.lang]
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.99
    assert np.mean([r.rejected for r in held]) < 0.01
    assert all(0 <= r.score <= 1 for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 %%% _"), (4, "the " * 50_000), (4, "qxz vjkq wqqx " * 40)], "doc_id long, text string")
    got = [(r.lang_pred, r.rejected) for r in identify_languages(odd, models).orderBy("doc_id", "text").collect()]
    assert got[:3] == [("und", True)] * 3
    assert sorted(x for _, x in got[3:]) == [False, True]
    assert ("en", False) in got[3:]


def test_characters_after_a_context_sum_to_one(labelled):
    models = fit_language_models(labelled, order=3)
    letters = sorted({c for w in WORDS.values() for x in w for c in x})
    # All words of one character, the end mark included, after the word start.
    total = (2.0 ** models.word_scores([""])).sum(axis=0)
    from tripmart.llm.language_id import find, gram_hashes

    for c in letters:
        window = [np.array([2]), np.array([2]), np.array([ord(c)])]
        row, known = find(models.grams[2][0], gram_hashes(window))
        if known[0]:
            total = total + 2.0 ** models.grams[2][1][row[0]]
        else:
            two, has = find(models.grams[1][0], gram_hashes(window[1:]))
            context, _ = find(models.backoff[2][0], gram_hashes(window[:2]))
            weight = 2.0 ** models.backoff[2][1][context[0]]
            one, _ = find(models.grams[0][0], gram_hashes(window[2:]))
            inner, _ = find(models.backoff[1][0], gram_hashes(window[1:2]))
            lower = 2.0 ** (models.backoff[1][1][inner[0]] + models.grams[0][1][one[0]])
            total = total + weight * (2.0 ** models.grams[1][1][two[0]] if has[0] else lower)
    assert np.all(np.abs(total - 1) < 0.02)


def test_nothing_to_learn_from(labelled, spark):
    signs = spark.createDataFrame([(1, "½ ² 12", "en"), (2, None, None)], "doc_id long, text string, lang string")
    for nothing in (labelled.limit(0), signs):
        models = fit_language_models(nothing)
        assert models.languages == [] and identify_languages(labelled.limit(0), models).count() == 0
        rows = identify_languages(signs.union(spark.createDataFrame([(3, "word", None)], signs.schema)), models).collect()
        assert [(r.doc_id, r.lang_pred, r.rejected) for r in rows] == [(1, "und", True), (2, "und", True), (3, "und", False)]


def test_signs_are_no_letters(spark, labelled):
    docs = spark.createDataFrame([(1, "½ ² ① Ⅷ 12 _"), (2, "x²")], "doc_id long, text string")
    rows = identify_languages(docs, fit_language_models(labelled)).collect()
    assert rows[0].lang_pred == "und" != rows[1].lang_pred


def test_languages_with_a_single_document(spark):
    rows = [(i, " ".join(chr(0x4E00 + 9 * i + k) * 3 for k in range(9)), f"l{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert all(r.lang_pred == r.lang for r in identify_languages(docs, fit_language_models(docs)).collect())
