"""Totals over the messages of several batches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tripmart.llm.exchange import exchange, messages, replies


def test_totals_beyond_32_bits(spark):
    hashes = np.array([7, 1 << 63], dtype=np.uint64)
    figures = np.array([[3_000_000_000], [1]])
    sent = pa.Table.from_batches([m for batch in (0, 1) for m in messages(batch, hashes, figures, 2)])
    answers = exchange(spark.createDataFrame(sent), 1, "totals").where("batch = 1").toArrow()
    assert replies(answers, hashes, 1).tolist() == [[6_000_000_000, 0], [2, 0]]
