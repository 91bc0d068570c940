"""Leaked benchmark items against a search of every item in every text."""

from __future__ import annotations

import random

from tripmart.llm.decontaminate import Matcher, build_index, drop_leaks, find_leaks, short_items

SYLLABLES = "ka lo mi ne ru ta vo xi".split()


def sentence(rng, n):
    words = ["".join(rng.choices(SYLLABLES, k=3)) if rng.random() < 0.7 else rng.choice(["the", "of", "and"]) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def test_leaks_are_found_and_clean_texts_kept(spark):
    rng = random.Random(3)
    items = [(i, f"{sentence(rng, rng.randint(8, 30))} {sentence(rng, rng.randint(2, 9))}") for i in range(300)]
    items += [(900, "of the and of the and"), (901, None), (902, ""), (903, " ".join(sentence(rng, 40) for _ in range(9)))]
    docs, want = [(None, None), (5000, ""), (5001, " ")], set()
    for d in range(120):
        text = [sentence(rng, 20) for _ in range(rng.randint(1, 60))]
        for i in rng.sample([*range(300), 903], d % 3):
            leaked = items[i if i < 300 else -1][1]
            text.insert(rng.randint(0, len(text)), leaked.upper() if d % 2 else leaked)
            want.add((d, i))
        docs.append((d, " ".join(text)))
    docs.append((6000, items[7][1].split(". ")[0] + ". " + sentence(rng, 30)))  # a question without its answer
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for most_bytes in (16 << 20, 20_000):
        got = [(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark, most_bytes=most_bytes).collect()]
        assert len(got) == len(set(got))
        assert {x for x in got if x[1] != 900} == want
    kept = {r.doc_id for r in drop_leaks(frame, benchmark.where("item_id <> 900")).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in want}
    assert find_leaks(frame, benchmark.limit(0)).count() == 0
    assert drop_leaks(frame.limit(0), benchmark).count() == 0


def test_short_items_are_listed_instead_of_searched(spark):
    benchmark = spark.createDataFrame([(1, "Yes."), (2, "Is it? No!"), (3, None), (4, "Who was first on the moon?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Yes, is it? No! That is all."), (2, "So who was first on the moon? He.")], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(2, 4)]
    assert [r.doc_id for r in drop_leaks(docs, benchmark).collect()] == [1]
    assert sorted(map(tuple, short_items(benchmark).collect())) == [(1, 1), (2, 3), (3, 0)]


def test_items_of_common_words_have_few_candidates():
    """An item of nothing but frequent words is found, but passages with one of its words aren't compared with it."""
    rng = random.Random(4)
    common = "was for with that from by on at".split()  # none of them is in sentence()
    items = [(i, " ".join(common) + " " + sentence(rng, 9)) for i in range(100)]
    items.append((900, "at for with by was from that on for at by"))
    texts = [" ".join(f"{common[t % 8]} {sentence(rng, 2)}" for _ in range(200)) for t in range(20)]
    texts.append(f"{texts[0]} {items[-1][1]} {texts[1]}")
    matcher = Matcher(build_index(items, most_unlisted=0.45), 0.6, 0.8, 5)
    compared = []
    verified = matcher._verified
    matcher._verified = lambda words, item: compared.append(item) or verified(words, item)
    found = {(t, i) for t, i, *_ in matcher.find(texts)}
    assert found == {(20, 900)}
    assert sum(matcher.index.ids[item] == 900 for item in compared) < 10
