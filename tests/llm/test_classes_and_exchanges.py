"""Characters are classed as the tokeniser's library does, and packing saves the last sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken

from tidewater.llm import byte_bpe, packing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_texts_in_every_script_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    # Neighbours of every class, recently added scripts included.
    chars = [chr(c) for c in range(0x20, 0x33480) if not 0xD800 <= c < 0xE000]
    texts = ["".join(c + "a1" [i % 2] * (i % 3) for i, c in enumerate(chars[first::40])) for first in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: list(r["ids"]) for r in byte_bpe.encode(documents, path).collect()}
    assert found == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of bins, by trying every subset: the best is few bins, then little in the last."""
    best = [(len(lengths) + 1, 0)] * (1 << len(lengths))
    best[0] = (0, capacity)
    for chosen, (count, last) in enumerate(best):
        count, last = best[chosen]
        for i, size in enumerate(lengths):
            if not chosen >> i & 1:
                new = (count, last + size) if last + size <= capacity else (count + 1, size)
                best[chosen | 1 << i] = min(best[chosen | 1 << i], new)
    return best[-1][0]


def test_few_long_pieces_need_no_sequence_too_many():
    rng = np.random.RandomState(5)
    for _ in range(100):
        lengths = rng.randint(5, 60, 11)
        bins = packing.improve(packing.best_fit(lengths, 100), lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(11))
        assert max(lengths[b].sum() for b in bins) <= 100
        assert len(bins) == fewest(lengths.tolist(), 100)
