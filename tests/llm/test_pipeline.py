"""The stages from raw documents to packed sequences, on a few made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    rng = random.Random(8)
    texts = [words(rng, 150) for _ in range(60)]
    passage, item = words(rng, 60), words(rng, 25)
    texts += [texts[3], texts[3] + " end"]  # near copies
    texts += [f"{words(rng, 90)} {passage} {words(rng, 90)}" for _ in range(2)]
    texts += [f"{words(rng, 90)} {item} {words(rng, 90)}", "1234 %%%", None, ""]
    rows = [(i, t, "en", "s", len(t or ""), 0.5) for i, t in enumerate(texts)]
    rows += [rows[5], (None, words(rng, 80), None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), texts, passage


def test_stages(spark, folder):
    path, texts, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        rows = docs.collect()
        docs = spark.createDataFrame(rows, SCHEMA)
        ids.append(sorted(r.doc_id for r in rows if r.doc_id is not None))
        assert sum(r.doc_id is None for r in rows) == 1
    assert sorted(set(range(65)) - set(ids[0])) == []
    assert not {65, 66, 67} & set(ids[0])
    assert ids[1] == [i for i in range(65) if i not in (60, 61)]
    assert ids[2] == ids[1] and ids[3] == [i for i in ids[1] if i != 64]
    by = {r.doc_id: r for r in rows}
    for i in (62, 63):
        assert passage not in by[i].text and by[i].n_chars == len(by[i].text) < len(texts[i]) - 200
    assert all(by[i].text == texts[i] for i in range(60))


def test_whole_run_and_empty_table(spark, folder, tmp_path):
    path, *_ = folder
    pieces = corpus_pipeline.run(spark, path)
    assert pieces.select("doc_id").distinct().count() == 63
    empty = f"{tmp_path}/empty"
    spark.createDataFrame([], SCHEMA).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_near_copies_without_ids_or_with_shared_ones(spark):
    rng = random.Random(5)
    a, b, c, d = (words(rng, 150) for _ in range(4))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, c + " end"), (None, d), (3, d)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    got = {(r.doc_id, r.text.removesuffix(" end")) for r in kept}
    assert len(kept) == 4 and got == {(1, a), (1, b), (None, c), (3, d)}


def test_stages_leave_other_columns_and_characters_alone(spark):
    rng = random.Random(9)
    names = ("score", "kept", "rejected", "hash_of_text", "batch_of_texts", "rest")
    passage, parts = words(rng, 60), [words(rng, 90) for _ in range(8)]
    # Made up for the test: texts that hold replacement characters, share a passage and half of a character
    # after it, and have no label but one without letters.
    texts = [f"{parts[0]} \ufffd {parts[1]}", f"\ufffd{parts[2]} x{passage}è {parts[3]}", f"{parts[4]} y{passage}ê {parts[5]}"]
    want = [texts[0], f"\ufffd{parts[2]} x {parts[3]}", f"{parts[4]} y {parts[5]}"]
    rows = [(i, t, None, *[f"{c}{i}" for c in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (9, "½ ² 12", "en", *names)], "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in names))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
    assert sorted(map(tuple, docs.collect())) == [(r[0], t, *r[2:]) for r, t in zip(rows, want)]
