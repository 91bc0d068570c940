"""Words of texts: runs of ASCII letters, digits and characters beyond ASCII, with only A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Per byte of UTF-8: itself, in lower case, if it belongs to a word, else a blank.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_pieces(texts: Iterable[bytes], most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The number of each text and its words. A text over ``most`` bytes comes in several pieces, cut between words."""
    for number, text in enumerate(texts):
        start, size = 0, most
        while start < len(text):
            piece = text[start : start + size].translate(TO_WORDS)
            end = len(piece) if start + size >= len(text) else piece.rfind(b" ") + 1
            if end:
                yield number, piece[:end].split()
                start, size = start + end, most
            else:  # a single word fills the piece
                size *= 2
