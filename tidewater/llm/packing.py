"""Pack tokenised documents into sequences of a fixed number of tokens.

Documents are cut into pieces no longer than a sequence, and the pieces are dealt by hash into
groups of bounded size, each packed by one task: best fit in decreasing order first, then a
local search over the bins that are not full.  The search moves a piece from one such bin to
another, or exchanges one or two pieces of a bin for a longer one of another.  Steps that fill the
receiving bin come first, then those that raise the sum of squared fills the most.  Each step raises that
sum, which gathers the free space in ever fewer bins until those empty.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.arrays import text_chunks
from tidewater.llm.tables import settled
from tidewater.llm.word_tokens import share_file, word_encoder

# Pieces packed together by one task.  More would fill the last few sequences of a group only.
GROUP_PIECES = 25_000
# The effort for exchanges that do not fill a bin: how often all bins with free space are gone through, how many
# choices of pieces to give away are tried in each, and how many lengths, and bins with one, are looked at for each.
SWEEPS, CHOICES, HOLDERS = 10, 100, 8


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Tokenise every text, append ``end_id``, and cut what is longer than ``capacity``.

    Returns ``<key>, piece, start, length, ids``: pieces count from 0, ``start`` is the number of
    the document's ids before the piece, and ``ids`` holds little-endian unsigned 32-bit ids.
    A null text reads as an empty one, whose only id is ``end_id``.
    """
    shared = share_file(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(0)):
                ids, begins = encoder.ids(data, offsets)
                ids = np.insert(ids, begins[1:], end_id).astype("<u4")
                sizes = np.diff(begins) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(sizes[row] - start, capacity)
                cuts = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])
                own = batch.column(1).slice(first, last - first).take(pa.array(row))
                columns = [own, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), packed]
                yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids"])

    own = documents.select(documents[text], documents[key])
    fields = [T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType())]
    return own.mapInArrow(run, T.StructType([own.schema[1], *fields, T.StructField("ids", T.BinaryType())]))


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of positions in ``lengths``: each, longest first, goes where it leaves the least space."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g: some bin has g tokens free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := open_gaps >> size:
            gap = size + (fitting & -fitting).bit_length() - 1
            to = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, to = capacity, len(bins)
            bins.append([])
        bins[to].append(i)
        by_gap[gap - size].append(to)
        open_gaps |= 1 << (gap - size)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Move and exchange pieces between bins that are not full, which empties some of them."""
    size = lengths.tolist()
    free = {b: capacity - sum(size[i] for i in bins[b]) for b in range(len(bins))}
    free = {b: gap for b, gap in free.items() if gap}
    holders: dict[int, set[int]] = defaultdict(set)  # by length: the open bins with such a piece
    for b in free:
        for i in bins[b]:
            holders[size[i]].add(b)

    def gives(to: int) -> list[tuple[int, ...]]:
        """What a bin may give away: nothing, one piece or two."""
        # Pieces of one length are alike: two of each are enough to choose from.
        alike: dict[int, list[int]] = defaultdict(list)
        for i in bins[to]:
            alike[size[i]].append(i)
        some = [i for same in alike.values() for i in same[:2]]
        return [(), *((i,) for i in some), *((i, j) for k, i in enumerate(some) for j in some[:k])]

    def exchange(to: int, given: tuple[int, ...], other: int, length: int) -> None:
        """Take a piece of ``length`` from ``other`` for those given."""
        taken = next(i for i in bins[other] if size[i] == length)
        for b in (to, other):
            for i in bins[b]:
                holders[size[i]].discard(b)
        more = length - sum(size[i] for i in given)
        bins[to] = [i for i in bins[to] if i not in given] + [taken]
        bins[other] = [i for i in bins[other] if i != taken] + list(given)
        free[other] += more
        free[to] -= more
        if not free[to]:
            del free[to]
        for b in (to, other):
            if b in free:
                for i in bins[b]:
                    holders[size[i]].add(b)

    def fill(to: int) -> bool:
        for given in gives(to):
            wanted = free[to] + sum(size[i] for i in given)
            other = next((b for b in holders.get(wanted, ()) if b != to), None)
            if other is not None:
                exchange(to, given, other, wanted)
                return True
        return False

    def lift(to: int, kinds: list[int]) -> bool:
        """The exchange that raises the squared fills of two bins the most, if one does."""
        best = (0,)
        for given in gives(to)[:CHOICES]:
            given_size = sum(size[i] for i in given)
            at = bisect_right(kinds, given_size + free[to])
            for length in kinds[max(at - HOLDERS, bisect_right(kinds, given_size)) : at]:
                more = length - given_size
                for other in islice(holders[length], HOLDERS):
                    rise = more * (free[other] - free[to] + more) if other != to else 0
                    if rise > best[0]:
                        best = (rise, given, other, length)
        if best[0]:
            exchange(to, *best[1:])
        return best[0] > 0

    waiting = sorted(free, key=free.get)
    while waiting:
        filled = [b for b in waiting if b in free and fill(b)]
        waiting = sorted(free, key=free.get) if filled else []
    for _ in range(SWEEPS):
        kinds = sorted(length for length, held in holders.items() if held)
        if not [b for b in sorted(free, key=free.get) if b in free and bins[b] and lift(b, kinds)]:
            break
    # What is left open is packed anew, which may save the last bins.
    left = [i for b in free for i in bins[b]]
    again = [[left[k] for k in b] for b in best_fit(lengths[left], capacity)] if left else []
    still = [bins[b] for b in free if bins[b]]
    return [b for k, b in enumerate(bins) if k not in free] + (again if len(again) < len(still) else still)


def pack(pieces: DataFrame, capacity: int, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``, the place there; a
    sequence has no gaps.  Rows that repeat are packed like any others.  A length that is null,
    below 1 or above ``capacity`` is an error.
    """
    rows = settled(pieces, "packing")
    groups = max(1, -(-rows.count() // group_pieces))
    names = rows.columns

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame[length].to_numpy()
        if not ((lengths >= 1) & (lengths <= capacity)).all():
            raise ValueError(f"a piece's length must be 1 to {capacity}")
        frame = frame.iloc[np.lexsort([frame["_order"], lengths])]
        lengths = frame[length].to_numpy(np.int64)
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.array(b, np.int64) for b in bins])
        counts = np.array([len(b) for b in bins])
        ends = np.cumsum(lengths[order])
        begins = np.repeat((ends - lengths[order])[np.cumsum(counts) - counts], counts)
        frame = frame.iloc[order]
        number = (int(frame["_group"].iloc[0]) << 32) + np.repeat(np.arange(len(bins)), counts)
        return frame[names].assign(sequence_id=number, offset=ends - lengths[order] - begins)

    # All columns take part in the hash, so rows spread evenly whatever their keys.
    dealt = rows.withColumn("_order", F.xxhash64(*names)).withColumn("_group", F.pmod("_order", F.lit(groups)))
    places = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return dealt.groupBy("_group").applyInPandas(run, T.StructType([*rows.schema.fields, *places]))
