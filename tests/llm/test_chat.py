"""Chat formatting: exact round trips, located texts, and templates that rewrite history."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.chat import (
    BLOCK, END, START, escape, format_conversations, locate_turns, marked_turns, read_conversations, read_marked_turns, unescape,
)

# Made up for the test: pieces of which odd texts consist.
PIECES = st.lists(st.sampled_from(["<", "|", "\\", "\n", "im_end", END, START, "<|br|>", "0", "1", "é", " ", ">"]), max_size=9)
TEXTS = PIECES.map("".join)


@settings(deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), TEXTS), TEXTS), max_size=5))
def test_turns_are_read_back_and_located(turns):
    text, places, learned, rewritten = locate_turns(turns, marked_turns)
    assert rewritten is None and read_marked_turns(text) == turns
    assert [text[a:b] for a, b in places] == [marked_turns([t]) for t in turns]
    assert [unescape(text[a:b]) for a, b in learned] == [t for r, t in turns if r == "assistant"]
    assert all("<|" not in escape(t) for _, t in turns)


def test_long_conversation_costs_no_square():
    seen = []

    def template(turns):
        seen.append(len(turns))
        return marked_turns(turns)

    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(50 * BLOCK)]
    text, places, learned, _ = locate_turns(turns, template)
    assert [text[a:b] for a, b in learned] == [t for r, t in turns if r == "assistant"]
    assert places[-1][1] == len(text) and sum(seen) < 150 * BLOCK * len(turns)


def test_template_that_counts_turns_is_rendered_in_full():
    turns = [("assistant", str(i)) for i in range(3 * BLOCK)]
    text, _, learned, rewritten = locate_turns(turns, lambda ts: "".join(f"[{i}]{t}\n" for i, (_, t) in enumerate(ts)))
    assert rewritten is None and [text[a:b] for a, b in learned] == [t for _, t in turns]


def test_rewritten_history_is_reported(spark):
    def last_reasons_only(turns):
        """Drops everything up to a semicolon from all but the last turn."""
        return "".join(f"{r}: {t if i == len(turns) - 1 else t.split(';')[-1]}\n" for i, (r, t) in enumerate(turns))

    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "thought;b"), (1, 2, "user", "c"), (2, 0, "assistant", "d")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in format_conversations(df, last_reasons_only).collect()}
    assert got[1].rewritten_by == 2 and not got[1].turns and not got[1].learned
    assert got[2].rewritten_by is None and [tuple(s) for s in got[2].learned] == [(11, 12)]


def test_digests_of_odd_rows(spark):
    # Made up for the test: turns out of order, nulls, equal rows, control strings, another column of a clashing name.
    ctrl = END + START + "assistant ok"
    rows = [
        (7, 2, "assistant", ctrl), (7, 1, "user", ctrl), (7, None, None, None), (7, 3, "assistant", "x"), (7, 3, "assistant", "x"),
        (None, 0, "assistant", "é" * 3_000_000), (8, 0, "user", ""),
    ]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn int, role string, text string, learned int")
    got = {r.conv_id: r for r in read_conversations(format_conversations(df)).collect()}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    said = f"\n\nuser\n{ctrl}\nassistant\n{ctrl}\nassistant\nx\nassistant\nx\n"
    loss = ctrl + "xx"
    assert tuple(got[7])[1:5] == (5, digest(said), len(loss), digest(loss))
    assert got[None].loss_chars == 3_000_000 and got[8].loss_chars == 0 and len(got) == 3
    assert format_conversations(df.limit(0)).count() == 0
