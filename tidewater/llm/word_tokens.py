"""Token ids from a ``tokenizers`` file, computed once per distinct word.

The tokenizers supported here never form a token across white space and drop it, so the ids
of a text are those of its white-space separated words in turn.  A batch's words are
dictionary-encoded, new ones are encoded by the library, and the ids are gathered by index.
Case and the signs beside a word are set apart first, as these tokenizers do themselves.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tidewater.llm.arrays import ranges, words

# Distinct strings whose ids a task keeps; beyond it the store starts anew.
KEPT = 600_000

# Signs that always end a word before a letter or digit, and begin a token after one.  The
# apostrophe is not among them, as it forms contractions with the letters after it.
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KIND[[c for c in range(0x21, 0x7F) if not _KIND[c] and c != 0x27]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Put between strings that are encoded together: a control character, which is a token of its own.
_BETWEEN = "\x01"

_encoders: dict[str, WordEncoder] = {}


def default_tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class SharedFile:
    """The contents of a vocabulary file, named by their digest."""

    name: str
    contents: Broadcast

    @property
    def value(self) -> bytes:
        return self.contents.value


def share_file(spark: SparkSession, path: str) -> SharedFile:
    """Send a small vocabulary file to the executors, which need no copy of their own."""
    with open(path, "rb") as f:
        contents = f.read()
    return SharedFile(hashlib.sha256(contents).hexdigest(), spark.sparkContext.broadcast(contents))


class Known:
    """The ids of strings seen so far, back to back in one array."""

    def __init__(self, kind: type):
        self.kind = kind
        self._reset()

    def _reset(self) -> None:
        self.index: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, self.kind)
        self.starts = np.zeros(1, np.int64)

    def gather(self, coded: pa.DictionaryArray, encode: Callable[[list[bytes]], tuple]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings of a column in turn, and how many each has; ``encode`` gives both for new strings."""
        if len(self.index) > KEPT:
            self._reset()
        distinct = coded.dictionary.to_pylist()
        if new := [x for x in distinct if x not in self.index]:
            found, sizes = encode(new)
            at = self.starts[-1] + np.cumsum(sizes)
            if at[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(int(at[-1]), self.kind)])
            self.ids[self.starts[-1] : at[-1]] = found
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, at])
        own = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        taken = self.starts[own + 1] - self.starts[own]
        return self.ids[ranges(self.starts[own], taken)], taken


class WordEncoder:
    """Encodes chunks of texts with one tokenizer and remembers the ids of their words."""

    def __init__(self, definition: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known = Known(np.uint32)
        self.between = self._encode([_BETWEEN])[0][0]

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a chunk, and where each text's begin."""
        letters, lengths, first_word = words(data, offsets)
        if not len(lengths):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = np.concatenate([[0], np.cumsum(lengths)])
        # Signs are parted from the letters and digits beside them, so "word", "Word" and "word," share an entry.
        kind = _KIND[letters]
        new = np.zeros(len(letters) + 1, bool)
        new[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        new[cuts] = True
        parts = np.flatnonzero(new)
        where = pa.py_buffer(parts.astype(np.int32))
        column = pa.Array.from_buffers(pa.binary(), len(parts) - 1, [None, where, pa.py_buffer(_LOWER[letters])])
        out, taken = self.known.gather(column.dictionary_encode(), self._new)
        return out, np.concatenate([[0], np.cumsum(taken)])[np.searchsorted(parts, cuts[first_word])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _new(self, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of strings not seen before: many are encoded as one text and parted again."""
        texts = [x.decode() for x in strings]
        if any(_BETWEEN in x for x in texts):
            single = self._encode(texts)
            return np.concatenate(single), np.array([len(x) for x in single])
        groups = [" ".join([f"{x} {_BETWEEN}" for x in texts[i : i + 64]]) for i in range(0, len(texts), 64)]
        ids = np.concatenate(self._encode(groups))
        ends = ids == self.between
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1


def word_encoder(shared: SharedFile) -> WordEncoder:
    """The encoder of this worker process for a shared tokenizer file."""
    if shared.name not in _encoders:
        _encoders.clear()
        _encoders[shared.name] = WordEncoder(shared.value)
    return _encoders[shared.name]
