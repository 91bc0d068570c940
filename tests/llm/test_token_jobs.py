"""Token ids through the chunk memo, packed sequences and compressed id files."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from tripmart.llm import id_files, packing
from tripmart.llm.tokens import ChunkEncoder, tokenizer_json

BYTE, WORD = tokenizer_json("byte_bpe_50k.json"), tokenizer_json("word_bpe_49k.json")
TEXTS = [
    "One sentence. Another one! And the last?\nA new line.", None, "", " ", "word " * 3000, "Ünï côdé \u00a0 text.\t\n\nEnd ",
    "same text", "same text", "<|endoftext|> begins, <|endoftext|>\n\nends", "\U0001f600" * 50,
] + [f"Document {i} has some words. " * (i % 37) for i in range(60)]


TOKENIZERS = {d: Tokenizer.from_str(d) for d in (BYTE, WORD)}


def plain_ids(definition, text, end):
    ids = TOKENIZERS[definition].encode(text or "", add_special_tokens=False).ids + [end]
    return np.array(ids, dtype="<u4").tobytes()


@pytest.mark.parametrize("definition", [BYTE, WORD])
def test_chunks_give_the_ids_of_whole_texts(definition):
    encoder = ChunkEncoder(definition, most=50)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from([*" \n\t\r\x1c\x85\u00a0\u3000ab.'sS1\u0301\u00e9!\u03a3<|>", "<|endoftext|>"]), max_size=14).map("".join))
    def same(text):
        assert encoder.encode([text])[0] == plain_ids(definition, text, 0)[:-4]

    same()


@pytest.mark.parametrize("marker, options", [("<end of text>", {}), ("<end>", {"rstrip": True}), ("end of", {"normalized": True})])
def test_markers_over_white_space_stay_whole(marker, options):
    tokenizer = Tokenizer.from_str(BYTE)
    tokenizer.add_special_tokens([AddedToken(marker, **{"normalized": False} | options)])
    text = f"One {marker}  two{marker}\n three"
    want = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
    assert ChunkEncoder(tokenizer.to_str()).encode(["plain text", text])[1] == want


def documents(spark):
    rows = [(i if i else None, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)


def test_packing_covers_every_id_once(spark):
    pieces = packing.pack_documents(documents(spark), BYTE, window=128, block_ids=5000).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert len(by_doc) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids, at = plain_ids(BYTE, text, 0), 0
        for p in sorted(by_doc[i or None], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids) // 4)
            assert p.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + p.length)])
            at += p.length
        assert at == len(ids) // 4
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= 128
        assert parts[0].padding == (0 if at & (at - 1) == 0 else 128 - at)
    assert packing.pack_documents(documents(spark).limit(0), BYTE).count() == 0


def test_cuts_are_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(60):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, rng.integers(1, 14)))]))
        penalty = rng.integers(0, 6, len(places))
        cost = [0.0]
        for j in range(1, len(places)):
            sizes = places[j] - places[:j]
            pads = packing.padded_length(sizes, 16) - sizes
            cost.append(min(cost[i] + pads[i] for i in range(j) if sizes[i] <= 16) + penalty[j] + packing.WINDOW_COST)
        cuts = packing.cut_windows(places, penalty, 16)
        sizes = np.diff(cuts)
        price = penalty[np.searchsorted(places, cuts[1:])] + packing.WINDOW_COST
        assert (packing.padded_length(sizes, 16) - sizes + price).sum() == cost[-1]


def test_most_cuts_are_at_boundaries():
    rng = np.random.default_rng(2)
    sentence_end = np.array([False, True])
    ids = (rng.random(400_000) < 1 / 20).astype(np.int64)
    ends = np.append(np.sort(rng.choice(np.arange(1, len(ids)), 400, replace=False)), len(ids))
    places, penalty = packing._allowed(ids, ends, sentence_end, 1024)
    cuts = packing.cut_windows(places, penalty, 1024)
    sizes = np.diff(cuts)
    assert (penalty[np.searchsorted(places, cuts[1:])] < packing.OTHER_CUT).mean() > 0.8
    assert (packing.padded_length(sizes, 1024) - sizes).sum() < 0.015 * len(ids)


def test_id_files_round_trip(spark):
    back = id_files.round_trip(documents(spark), WORD, 1).collect()
    start = 0
    assert len(back) == len(TEXTS)
    for i, row in enumerate(sorted(back, key=lambda r: r.start)):
        ids = plain_ids(WORD, TEXTS[i], 1)
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (i or None, start, len(ids) // 4, ids)
        start += row.n_tokens
    assert id_files.round_trip(documents(spark).limit(0), WORD, 1).count() == 0


def test_id_files_are_complete(spark, tmp_path):
    id_files.write_id_files(documents(spark), WORD, 70_000, str(tmp_path / "ids"))
    back = id_files.read_id_files(spark, str(tmp_path / "ids")).collect()
    assert len(back) == documents(spark).count() and all(r.ids[-4:] == (70_000).to_bytes(4, "little") for r in back)


@pytest.mark.parametrize("weights", [[5], [1, 1], [2**i for i in range(40)], [0, 3, 0, 9, 9, 1], [1] * 5000])
def test_codes_are_prefix_free_and_decode(weights):
    counts = np.array(weights, dtype=np.int64)
    lengths = id_files.code_lengths(counts)
    assert lengths.max() <= id_files.LONGEST
    assert sum(2.0 ** -int(n) for n in lengths if n) <= 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 3001)
    checkpoints, payload = id_files.encode_ids(ids, id_files.canonical_codes(lengths), lengths)
    assert (id_files.decode_ids(len(ids), checkpoints, payload, id_files.decoding_table(lengths)) == ids).all()
