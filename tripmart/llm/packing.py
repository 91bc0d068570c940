"""Packing of documents into training sequences of bounded length.

The ids of consecutive documents form one stream. Dynamic programming chooses
where to cut it into windows of at most ``window`` ids, at ends of documents or
sentences, so that padding plus penalties for cut documents is least. Padding of
a window is linear in its start, so the best start of each window comes from a
monotone queue over the last ``window`` positions.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripmart.llm.common import batches
from tripmart.llm.tokens import encoder

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
    " padding long"
)
#: Costs in ids of padding: of each window, and of a cut at a sentence end or elsewhere. With these, nine of ten cuts of
#: prose with a sentence end every 15 to 25 ids lie at a boundary, for about 1 % of padding; at a cost of 8 elsewhere, three of ten.
WINDOW_COST, SENTENCE_CUT, OTHER_CUT = 1, 1, 32
#: Places to a full window at which a sentence may be cut.
GRID = 4


def padded_length(length: np.ndarray, window: int) -> np.ndarray:
    """Stored length of a window: powers of two stay as they are, others are padded to ``window``."""
    return np.where(length & (length - 1) == 0, length, window)


def cut_windows(places: np.ndarray, penalty: np.ndarray, window: int) -> np.ndarray:
    """Cheapest cuts of a stream of ids into windows of at most ``window`` ids.

    ``places`` are the allowed cuts in ascending order, with 0 first and the
    stream's length last, and no gap over ``window``; ``penalty`` is the price
    of each. Returns the chosen places, 0 included.
    """
    # Starts that make a window of exactly 2^k ids, which needs no padding.
    index = np.full(int(places[-1]) + 1, -1, dtype=np.int32)
    index[places] = np.arange(len(places))
    exact: dict[int, list[int]] = {}
    size = 1
    while size < window:
        start = index[np.maximum(places - size, 0)]
        has = np.flatnonzero((start >= 0) & (places >= size))
        for j, i in zip(has.tolist(), start[has].tolist()):
            exact.setdefault(j, []).append(i)
        size *= 2
    where, price = places.tolist(), (penalty + WINDOW_COST).tolist()
    cost, back = [0.0] * len(where), [0] * len(where)
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])  # (cost + place, place, index), costs ascending
    for j in range(1, len(where)):
        end = where[j]
        while queue[0][1] < end - window:
            queue.popleft()
        least, _, start = queue[0]
        least += window - end
        if j in exact:
            for i in exact[j]:
                if cost[i] < least:
                    least, start = cost[i], i
        least += price[j]
        cost[j], back[j] = least, start
        key = least + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, end, j))
    cuts, j = [], len(where) - 1
    while j:
        cuts.append(where[j])
        j = back[j]
    return np.array([0, *reversed(cuts)], dtype=np.int64)


def _allowed(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Allowed cuts and their penalties: ends of documents and sentences, and a grid whose steps add up to full windows."""
    soft = np.flatnonzero(sentence_end[ids]) + 1
    grid = np.arange(0, len(ids), max(1, window // GRID))
    places = np.unique(np.concatenate([grid, soft, ends]))
    penalty = np.full(len(places), OTHER_CUT)
    penalty[np.searchsorted(places, soft)] = SENTENCE_CUT
    penalty[np.searchsorted(places, ends)] = 0
    return places, penalty


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 0, window: int = 1024, block_ids: int = 4_000_000
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``window`` ids, in stored order.

    ``tokenizer`` is the JSON definition of the tokenizer. Each document is its
    ids and then ``end_id``; a null text is only ``end_id``, and repeated rows
    are packed each. Documents are cut where the dynamic program finds it best,
    and every id lies in exactly one piece. Each task packs its own rows in
    blocks of about ``block_ids`` ids without a shuffle. One row per piece:
    its document, the piece's start and length there, a checksum of its ids,
    the document's length, and its sequence and offset; ``padding`` is what the
    whole sequence is padded with. Sequence ids are unique, not dense.
    """
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    closing = sorted(i for piece, i in vocabulary.items() if piece.removesuffix("</w>")[-1:] in (".", "!", "?"))
    highest = max(max(vocabulary.values()), end_id)

    def pack(doc_ids: list, codes: list[bytes], sentence_end: np.ndarray, first: int) -> pa.RecordBatch:
        stream = b"".join(codes)
        ids = np.frombuffer(stream, "<u4")
        lengths = np.array([len(c) // 4 for c in codes], dtype=np.int64)
        ends = np.cumsum(lengths)
        cuts = cut_windows(*_allowed(ids, ends, sentence_end, window), window)
        starts = np.union1d(cuts[:-1], ends - lengths)
        stops = np.append(starts[1:], len(ids))
        doc = np.searchsorted(ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right") - 1
        sizes = np.diff(cuts)
        view = memoryview(stream)
        columns = [
            pa.array([doc_ids[i] for i in doc.tolist()], pa.int64()),
            starts - (ends - lengths)[doc],
            stops - starts,
            pa.array([zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())], pa.int64()),
            lengths[doc],
            first + sequence,
            starts - cuts[sequence],
            (padded_length(sizes, window) - sizes)[sequence],
        ]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names), len(sizes)

    def run(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentence_end = np.zeros(highest + (1 << 16), dtype=bool)
        sentence_end[closing] = True
        stop = int(end_id).to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        encode = encoder(tokenizer).encode
        doc_ids, codes, held = [], [], 0
        for batch in batches(rows, 4 << 20):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            doc_ids += batch.column("doc_id").to_pylist()
            new = [c + stop for c in encode(texts)]
            codes += new
            held += sum(map(len, new)) // 4
            if held >= block_ids:
                out, n = pack(doc_ids, codes, sentence_end, sequence)
                yield out
                sequence += n
                doc_ids, codes, held = [], [], 0
        if codes:
            yield pack(doc_ids, codes, sentence_end, sequence)[0]

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
