"""Texts as arrays: memory that a task needs for them."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from tidewater.llm.arrays import text_chunks, text_shingles


def test_shingles_of_many_texts_need_little_memory():
    # Random words, made up for the test.
    words = np.random.default_rng(3).integers(0, 9999, (4000, 400)).astype(str)
    column = pa.array([" ".join(w) for w in words])
    tracemalloc.start()
    for _, _, data, offsets in text_chunks(column):
        text_shingles(data, offsets, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 << 20
