"""Token ids of whole texts, encoding each distinct chunk of text once.

Texts are cut in front of white space that follows other characters. No token
of a byte-level or word-level BPE tokenizer spans such a cut, so the ids of a
text are the ids of its chunks in a row, and a memo of chunks replaces most
calls of the tokenizer.
"""

from __future__ import annotations

import os
import re
from itertools import chain, compress

import numpy as np
from tokenizers import Tokenizer

from tripmart.llm.common import Numbering, kept

#: White space (if any), then text up to the next blank or line break; white
#: space of other kinds in front of a blank is never cut from it.
CHUNK = re.compile(r"\s*[^ \n]+(?:(?<=\s)[ \n]+[^ \n]*)*|\s+")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


#: White space other than blank and line break, and runs of those two.
ASCII_ODD = ("  ", "\n\n", "\n ", " \n", *(c for c in map(chr, range(128)) if c.isspace() and c not in " \n"))
ODD = (*ASCII_ODD, *(c for c in map(chr, range(128, 0x3001)) if c.isspace()))


#: Words that are encoded in one call.
GROUP = 200


class ChunkEncoder:
    """Encodes texts to little-endian unsigned ids of 32 bits, or of 16 if ``short``.

    As in the tokenizer itself, a special token's marker in a text becomes that token.
    The memo is emptied when it holds ``most`` chunks, which bounds its memory.
    """

    def __init__(self, definition: str, most: int = 1_500_000, short: bool = False):
        self.kind = np.dtype("<u2" if short else "<u4")
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        # A text with a marker that reaches over white space is not cut; other markers lie within a chunk. One that
        # is looked for in normalized text may be spelled otherwise, so it counts as part of every text.
        markers = self.tokenizer.get_added_tokens_decoder().values()
        wide = [m for m in markers if m.rstrip or any(c.isspace() for c in m.content)]
        self.uncut = ["" if m.normalized else m.content for m in wide]
        self.most = most
        self._forget()

    def _forget(self) -> None:
        # Chunks are numbered. A word, which holds no blank, stands for itself after a blank unless it begins
        # with a line break; any other chunk is kept with a blank in front, which isn't part of it.
        self.memo = Numbering()
        self.ids = np.zeros(0, self.kind)  # of all chunks in a row
        self.starts = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        # Words are encoded many at a time, which is faster, and told apart by where their tokens begin.
        grouped = np.fromiter((c[:1] not in ("", " ", "\n") for c in new), bool, len(new))
        words = list(compress(new, grouped))
        texts = [" " + " ".join(words[i : i + GROUP]) for i in range(0, len(words), GROUP)]
        codes = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        ids, begins, before = [], [], 0
        for text, code in zip(texts, codes):
            ids.append(np.array(code.ids, self.kind))
            begins.append(np.fromiter(chain.from_iterable(code.offsets), np.int64, 2 * len(code))[::2] + before)
            before += len(text)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        sizes = np.zeros(len(new), np.int64)
        sizes[grouped] = np.diff(np.searchsorted(np.concatenate([*begins, ends[:0]]), ends), prepend=0)
        single = [c[1:] if c[:1] == " " else c or " " for c in compress(new, ~grouped)]
        codes = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        sizes[~grouped] = np.fromiter(map(len, codes), np.int64, len(codes))
        ids += [np.array(code.ids, self.kind) for code in codes]
        order = np.concatenate([np.flatnonzero(grouped), np.flatnonzero(~grouped)])
        starts = np.zeros(len(new), np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.ids = np.concatenate([self.ids, *ids])
        self.starts, self.sizes = np.concatenate([self.starts, starts]), np.concatenate([self.sizes, sizes])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text. Single blanks and line breaks, the common case, need no pattern search."""
        if len(self.memo) > self.most:
            self._forget()
        number, numbers, ends, uncut = self.memo.__getitem__, [], [0], {}
        for i, text in enumerate(texts):
            if self.uncut and any(m in text for m in self.uncut):
                uncut[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
            elif any(c in text for c in (ASCII_ODD if text.isascii() else ODD)):
                numbers += [number(" " + chunk) for chunk in CHUNK.findall(text)]
            elif text:
                first, *rest = text.replace("\n", " \n").split(" ")
                if first:
                    numbers.append(number(" " + first))
                numbers += map(number, rest)
            ends.append(len(numbers))
        if self.memo.new:
            self._learn(self.memo.new)
            self.memo.new = []
        found = np.fromiter(numbers, np.int64, len(numbers))
        sizes = self.sizes[found]
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[found] - after[:-1], sizes)
        places += np.arange(len(places))
        data, cuts = self.ids[places].tobytes(), (after[ends] * self.kind.itemsize).tolist()
        return [uncut[i] if i in uncut else data[a:b] for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def encoder(definition: str, short: bool = False) -> ChunkEncoder:
    """This worker's encoder for a tokenizer definition, kept between tasks."""
    return kept(("encoder", hash(definition), short), lambda: ChunkEncoder(definition, short=short))
