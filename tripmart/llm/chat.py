"""Chat conversations as training texts, with the characters that a model shall learn to write.

A chat template is a black box: a function from a list of (role, text) turns to one
string. It is called on successive prefixes of a conversation. What a longer prefix
adds to the output is the span of its last turn, and two trial texts in place of the
turn's own show where in the span its text stands. A template whose longer output does
not begin with the shorter one rewrites what it wrote before; such conversations are
reported, since no part of their text belongs to one turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.common import partitions

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
#: Turns that are rendered together; see ``locate_turns``.
BLOCK = 32


def escape(text: str) -> str:
    """``text`` without ``<|``, which begins every control string: a backslash more goes between the two."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text) if "|" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text) if "|" in text else text


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between markers, its role on the first line."""
    return "".join(f"{START}{escape(role).replace('\n', BREAK)}\n{escape(text)}{END}\n" for role, text in turns)


def read_marked_turns(text: str) -> list[Turn]:
    """The turns from which ``marked_turns`` made ``text``."""
    heads = (part.removeprefix(START).split("\n", 1) for part in text.split(END + "\n")[:-1])
    return [(unescape(role.replace(BREAK, "\n")), unescape(body)) for role, body in heads]


class HistoryRewritten(ValueError):
    """The template changed its output for earlier turns; the argument is the turn that made it do so."""


def _text_place(lead: list[Turn], role: str, before: str, after: str, render: Template) -> tuple[int, int] | None:
    """Where in ``after`` the last turn's text stands: between what two trial texts have in common."""
    trials = [render([*lead, (role, text)]) for text in "01"]
    if not all(t.startswith(before) for t in trials):
        return None
    trials = [t[len(before) :] for t in trials]
    head = commonprefix(trials)
    tail = commonprefix([t[len(head) :][::-1] for t in trials])[::-1]
    span = after[len(before) :]
    if len(span) < len(head) + len(tail) or not (span.startswith(head) and span.endswith(tail)):
        return None
    return len(head), len(span) - len(tail)


def _spans(turns: list[Turn], render: Template, learned: str, block: int) -> Iterator[tuple[str, tuple[int, int] | None]]:
    """What each turn adds to the output, and the place of its text in that if its role is ``learned``."""
    for start in range(0, len(turns), block):
        lead = turns[: min(start, block)]
        before = render(lead) if lead else ""
        for number, (role, text) in enumerate(turns[start : start + block], start):
            after = render([*lead, (role, text)])
            if not after.startswith(before):
                raise HistoryRewritten(number)
            yield after[len(before) :], _text_place(lead, role, before, after, render) if role == learned else None
            lead, before = [*lead, (role, text)], after


def locate_turns(turns: list[Turn], render: Template, learned: str = "assistant") -> tuple[str, list, list, int | None]:
    """The formatted text, the (start, end) of every turn and of every ``learned`` text, and the turn that rewrote history.

    Long conversations are rendered in blocks, each after the first block's turns
    instead of all earlier ones, which keeps the work in proportion to their length.
    If the spans then do not add up to the whole output, every prefix is rendered in full.
    If history was rewritten, or a learned text cannot be found, there is nothing to learn from.
    """
    whole = render(turns)
    for block in (BLOCK, max(len(turns), 1)):
        try:
            parts = list(_spans(turns, render, learned, block))
        except HistoryRewritten as rewritten:
            if block >= len(turns):
                return whole, [], [], rewritten.args[0]
            continue
        if "".join(span for span, _ in parts) == whole:
            break
    else:
        return whole, [], [], len(turns) - 1
    at, places, texts = 0, [], []
    for span, text in parts:
        places.append((at, at + len(span)))
        if text:
            texts.append((at + text[0], at + text[1]))
        at += len(span)
    found = len(texts) == sum(role == learned for role, _ in turns)
    return whole, places, texts if found else [], None


PLACES = "array<struct<start:bigint,end:bigint>>"
FORMATTED = f"text string, turns {PLACES}, learned {PLACES}, rewritten_by int"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(rows: DataFrame, template: Template = marked_turns, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, its formatted text and where its turns stand, in characters.

    ``rows`` has one turn per row (``conv_id``, ``turn``, ``role``, ``text``); other columns
    are ignored. Turns go by ``turn``, null first, then by role and text; equal rows are turns of their own.
    A null role or text counts as empty, and rows without ``conv_id`` form one conversation.
    ``turns`` are the spans of all turns, ``learned`` those of the texts of the role
    ``learned`` alone, without markers. ``rewritten_by`` is null, or the number of the turn
    after which the template rewrote earlier output; then both lists are empty.
    Rows are sorted by Spark and one conversation at a time is held in memory.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    columns = rows.select("conv_id", "turn", "role", "text")
    key = columns.schema["conv_id"].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, types = [], 0, []

        def batch() -> pa.RecordBatch:
            arrays = [pa.array(values, t) for values, t in zip(zip(*out), types)]
            return pa.RecordBatch.from_arrays(arrays, ["conv_id", "text", "turns", "learned", "rewritten_by"])

        def noted() -> Iterator[pa.RecordBatch]:
            for b in batches:
                types[:] = [b.schema.field("conv_id").type, pa.string(), kind, kind, pa.int32()]
                yield b

        for conversation, group in groupby(_rows(noted()), itemgetter(0)):
            turns = [(role or "", text or "") for _, _, role, text in group]
            text, places, texts, rewritten = locate_turns(turns, template, learned)
            pairs = [[{"start": a, "end": b} for a, b in spans] for spans in (places, texts)]
            out.append((conversation, text, *pairs, rewritten))
            size += len(text)
            if size > 1 << 22:
                yield batch()
                out, size = [], 0
        if out:
            yield batch()

    ordered = columns.repartition(partitions(rows), "conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(work, f"conv_id {key}, {FORMATTED}")


DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of conversations as read back from texts of the default template.

    ``turns_sha256`` covers role, line break, text and line break of every turn; the
    ``loss_`` columns cover the learned texts, unescaped and joined.
    """
    key = formatted.schema["conv_id"].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(c.split()[0] for c in DIGESTS.split(", "))]
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("learned").to_pylist()):
                turns = read_marked_turns(text)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                digests = [sha256(x.encode()).hexdigest() for x in (said, loss)]
                out.append((len(turns), digests[0], len(loss), digests[1], len(text)))
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(values, t) for values, t in zip(zip(*out), types)]
            if out:
                yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names)

    return formatted.select("conv_id", "text", "learned").mapInArrow(work, f"conv_id {key}, {DIGESTS}")
