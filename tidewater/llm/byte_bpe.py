"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are first cut into pieces (a word with the space before it, a run of digits, of signs
or of white space, or an English contraction), and each piece is then merged to tokens by
rank.  The cutting uses no regular expression.  Every character gets a symbol from its class
and the characters after it; the symbol stands for a function from cutter state to cutter
state.  Such functions compose associatively, so the states before all characters of a chunk
come from a blocked prefix scan in numpy.  Pieces are dictionary-encoded and merged once each.

A null text encodes as an empty one.  Other columns pass through unchanged.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.llm.arrays import list_array, ranges, seeds, text_chunks
from tidewater.llm.word_tokens import Known, share_file

# Pieces of at most so many bytes are merged together in numpy, longer ones one by one.
SHORT_PIECE = 32

# Symbols of characters.  WHITE: white space before white space or the end.  GLUE: a space before
# anything else, which joins the next piece.  LAST: other white space before anything else.
# CUT1, CUT2: an apostrophe before a contraction's one or two letters.
LETTER, NUMBER, SIGN, WHITE, GLUE, LAST, CUT1, CUT2 = range(8)
# States, by what came before: a closed piece, a run that can go on, a space to be joined, or a
# contraction that still lacks one or two letters.
CLOSED, LETTERS, NUMBERS, SIGNS, WHITES, JOIN, LACKS1, LACKS2 = range(8)
_BLOCK = 64


@cache
def _cutter() -> tuple[np.ndarray, np.ndarray]:
    """By symbol * 8 + state: the next state, and whether the character starts a piece.

    Symbols 8 to 15 are those of a text's first character, which forget the state.
    """
    after, starts = np.zeros((16, 8), np.uint8), np.zeros((16, 8), bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, WHITE: WHITES}
    for state in range(8):
        for symbol in range(8):
            if state in (LACKS1, LACKS2):
                go, new = (LACKS1 if state == LACKS2 else CLOSED), False
            elif symbol in runs:
                go = runs[symbol]
                new = state != go and not (state == JOIN and symbol != WHITE)
            elif symbol in (CUT1, CUT2):
                new = state not in (SIGNS, JOIN)
                go = (LACKS1 if symbol == CUT1 else LACKS2) if new else SIGNS
            else:
                go, new = (JOIN if symbol == GLUE else CLOSED), True
            after[symbol, state], starts[symbol, state] = go, new
    after[8:], starts[8:] = after[:8, CLOSED, None], True
    return after.ravel(), starts.ravel()


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or WHITE for every code point, as the tiktoken library classes it.

    The library is asked once which characters match each class, so both follow one Unicode version.
    """
    out = np.full(0x110000, SIGN, np.uint8)
    single = {bytes([b]): b for b in range(256)}
    # All code points but the surrogates, in parts, which keeps the lists of tokens short.
    known = np.delete(np.arange(len(out), dtype="<u4"), slice(0xD800, 0xE000))
    parts = [part.tobytes().decode("utf-32-le") for part in np.array_split(known, 32)]
    for own, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        matching = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        for part in parts:
            found = bytes(matching.encode_ordinary(part)).decode().encode("utf-32-le")
            out[np.frombuffer(found, "<u4")] = own
    return out


def _symbols(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The symbol of each character; ``first``: the positions at which texts begin."""
    n = len(chars)
    out = _classes()[chars]
    after = np.zeros((2, n), chars.dtype)  # the two characters after each, 0 beyond the text
    after[0, :-1], after[1, :-2] = chars[1:], chars[2:]
    ends = np.concatenate([first[1:], [n]])
    after[0, ends - 1] = after[1, ends - 1] = 0
    after[1, np.maximum(ends - 2, 0)] = 0
    goes_on = np.zeros(n, bool)
    goes_on[:-1] = out[1:] != WHITE
    goes_on[ends - 1] = False
    white = (out == WHITE) & goes_on
    out[white] = np.where(chars[white] == 32, GLUE, LAST)
    quote = np.flatnonzero(chars == 39)
    a, b = after[0, quote], after[1, quote]
    out[quote[np.isin(a, [ord(c) for c in "stmd"])]] = CUT1
    two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
    out[quote[two]] = CUT2
    out[first] += 8
    return out


def piece_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether each code point of ``chars`` starts a piece; texts begin at the positions ``first``."""
    after, starts = _cutter()
    n = len(chars)
    rows = -(-n // _BLOCK)
    symbols = np.zeros(rows * _BLOCK, np.int64)
    symbols[:n] = _symbols(chars, first)
    steps = np.ascontiguousarray(symbols.reshape(rows, _BLOCK).T) * 8
    # Each block as one function: its last state for every state it may start in.
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for step in steps:
        whole = after[step[:, None] + whole]
    # Prefix composition over blocks, in log2(rows) doublings.
    gap = 1
    while gap < rows:
        whole[gap:] = np.take_along_axis(whole[gap:], whole[:-gap].astype(np.int64), 1)
        gap *= 2
    state = np.full(rows, CLOSED, np.uint8)
    state[1:] = whole[:-1, CLOSED]
    out = np.empty((_BLOCK, rows), bool)
    for k, step in enumerate(steps):
        out[k] = starts[step + state]
        state = after[step + state]
    return out.T.ravel()[:n]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    right, left, end = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    alive = [True] * n

    def offer(i: int) -> None:
        if i >= 0 and right[i] < n and (rank := ranks.get(piece[i : end[right[i]]])) is not None:
            heapq.heappush(heap, (rank, i, end[right[i]]))

    while heap:
        _, i, to = heapq.heappop(heap)
        if not alive[i] or right[i] >= n or end[right[i]] != to:
            continue
        gone = right[i]
        alive[gone], end[i], right[i] = False, to, right[gone]
        if right[i] < n:
            left[right[i]] = i
        offer(left[i])
        offer(i)
    return [ranks[piece[i : end[i]]] for i in range(n) if alive[i]]


class PairRanks:
    """Ranks of adjacent token pairs, looked up for whole arrays by hashing."""

    NONE = np.int32(2**31 - 1)
    _SHIFT = np.uint64(64 - 20)

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[t[:i]] << 32) + ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self.keys = np.array([*pairs, 2**64 - 1], np.uint64)  # the last stands for no pair
        self.ranks = np.array([*pairs.values(), self.NONE], np.int32)
        # Slots of a first table, then of further ones for the keys that found theirs taken.
        self.tables, rest = [], np.arange(len(pairs))
        while len(rest):
            factor = seeds(1, salt=20 + len(self.tables))[0] | np.uint64(1)
            slots = np.full(1 << 20, len(pairs), np.int32)
            at = (self.keys[rest] * factor) >> self._SHIFT
            slots[at] = rest
            self.tables.append((factor, slots))
            rest = rest[slots[at] != rest]

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left.astype(np.uint64) << np.uint64(32)) + right.astype(np.uint64)
        out = np.full(key.shape, self.NONE)
        for factor, slots in self.tables:
            found = slots[(key * factor) >> self._SHIFT]
            hit = self.keys[found] == key
            out[hit] = self.ranks[found[hit]]
        return out


def merge_all(pieces: list[bytes], single: np.ndarray, pairs: PairRanks) -> list[np.ndarray]:
    """:func:`merge` for many short pieces at once, a row each; ``single``: ids of the 256 bytes."""
    lengths = np.array([len(p) for p in pieces])
    width = int(lengths.max())
    row = np.repeat(np.arange(len(pieces)), lengths)
    rows = np.full((len(pieces), width + 1), -1, np.int32)
    rows[row, ranges(np.zeros(len(pieces), np.int64), lengths)] = single[np.frombuffer(b"".join(pieces), np.uint8)]
    todo, place, out = np.arange(len(pieces)), np.arange(width), rows.copy()
    while len(todo):
        ranks = np.where(rows[:, 1:] >= 0, pairs(rows[:, :-1], rows[:, 1:]), pairs.NONE)
        at = ranks.argmin(1)
        best = ranks[np.arange(len(todo)), at]
        over = best == pairs.NONE
        out[todo[over]] = rows[over]
        rows, at, best, todo = rows[~over], at[~over], best[~over], todo[~over]
        rows[:, :-1] = np.take_along_axis(rows, place + (place > at[:, None]), 1)
        rows[np.arange(len(todo)), at] = best
    return np.split(out[out >= 0], np.cumsum((out >= 0).sum(1))[:-1])


def read_ranks(definition: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of lines ``<base64> <rank>``."""
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, definition.splitlines())}


class ByteEncoder:
    """Encodes chunks of texts and remembers the ids of their pieces."""

    def __init__(self, definition: bytes):
        self.ranks = read_ranks(definition)
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[list(self.ranks.values())] = [len(x) for x in self.ranks]
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = PairRanks(self.ranks)
        self.known = Known(np.int32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of a chunk, the byte at which each token ends in its text, and where each text's ids begin."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.searchsorted(at, offsets[:-1][offsets[1:] > offsets[:-1]])
        cuts = at[piece_starts(chars, first)]
        where = pa.py_buffer(np.append(cuts, len(data)).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(cuts), [None, where, pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        ids, taken = self.known.gather(coded, self._merged)
        begins = np.concatenate([[0], np.cumsum(taken)])[np.searchsorted(cuts, offsets)]
        ends = np.cumsum(self.sizes[ids]) - np.repeat(offsets[:-1], np.diff(begins))
        return ids, ends.astype(np.int32), begins

    def _merged(self, pieces: list[bytes]) -> tuple[np.ndarray, list[int]]:
        whole = [self.ranks.get(p) for p in pieces]
        out = [None if rank is None else np.array([rank], np.int32) for rank in whole]
        short = [i for i, p in enumerate(pieces) if whole[i] is None and len(p) <= SHORT_PIECE]
        for i, ids in zip(short, merge_all([pieces[i] for i in short], self.single, self.pairs) if short else [], strict=True):
            out[i] = ids
        out = [np.array(merge(p, self.ranks), np.int32) if ids is None else ids for p, ids in zip(pieces, out, strict=True)]
        return np.concatenate(out), [len(x) for x in out]


_encoders: dict[str, ByteEncoder] = {}
_vocabularies: dict[str, pa.Array] = {}


def encode(documents: DataFrame, ranks_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Token ids of every text: the ``keep`` columns, ``ids`` and ``ends``.

    ``ends`` holds the byte of the text at which each token ends, so any run of tokens can be
    found in the text again without decoding.
    """
    shared = share_file(documents.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.name not in _encoders:
            _encoders.clear()
            _encoders[shared.name] = ByteEncoder(shared.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                ids, ends, begins = _encoders[shared.name].encode(data, offsets)
                kept = [batch.column(i + 1).slice(first, last - first) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, list_array(ids, begins), list_array(ends, begins)], [*keep, "ids", "ends"])

    own = documents.select(documents[text], *[documents[c] for c in keep])
    ints = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([*own.schema.fields[1:], T.StructField("ids", ints), T.StructField("ends", ints)])
    return own.mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """Replace the ``ids`` column by ``decoded``, the bytes that its tokens stand for.

    No ids, or null, decode to no bytes; an id that the vocabulary lacks is an error.
    """
    shared = share_file(tokens.sparkSession, ranks_path)
    rest = [c for c in tokens.columns if c != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.name not in _vocabularies:
            ranks = read_ranks(shared.value)
            table: list[bytes | None] = [None] * (max(ranks.values()) + 1)
            for token, rank in ranks.items():
                table[rank] = token
            _vocabularies.clear()
            _vocabularies[shared.name] = pa.array(table, pa.large_binary())
        for batch in batches:
            column = batch.column(0)
            parts = _vocabularies[shared.name].take(column.flatten())
            if parts.null_count:
                raise ValueError("an id is not in the vocabulary")
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            ends = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1)[cuts]
            joined = pa.Array.from_buffers(pa.large_binary(), len(column), [None, pa.py_buffer(ends), parts.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], joined.cast(pa.binary())], [*rest, "decoded"])

    own = tokens.select(tokens[ids], *[tokens[c] for c in rest])
    return own.mapInArrow(run, T.StructType([*own.schema.fields[1:], T.StructField("decoded", T.BinaryType())]))
