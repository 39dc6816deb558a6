"""Tell apart rows that may match a set of keys from rows that cannot, without a shuffle.

A Bloom filter over the keys is built by Spark as an array of 64-bit words and reaches the scan of the
rows as the value of a scalar subquery.  Each key sets a few bits of one word, so a row is tested
with one hash and one look into the array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bits of the filter for each key; about one row in a hundred passes without a match.
BITS_PER_KEY = 16
# Words of the largest filter (16 MB), which every task holds.
MOST_WORDS = 1 << 21
_BLOCK = 4096
# Join keys of these types are equal exactly when their hashes are taken from equal values.
_HASHABLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DateType, T.TimestampType, T.BinaryType, T.BooleanType)


def _word_and_bits(cols: Sequence[str], words: int) -> tuple[Column, Column]:
    key = F.xxhash64(*cols)
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return F.pmod(F.shiftright(key, 24), F.lit(words)), bit[0].bitwiseOR(bit[1]).bitwiseOR(bit[2]).bitwiseOR(bit[3])


def bloom_filter(keys: DataFrame, cols: Sequence[str], words: int) -> DataFrame:
    """One row, ``words``: the filter over ``cols`` as an array of that many 64-bit numbers."""
    word, bits = _word_and_bits(cols, words)
    set_bits = keys.select(word.alias("word"), bits.alias("bits"))
    every = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    filled = set_bits.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))

    def in_order(place: Column, value: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(place.alias("place"), value))), lambda x: x[value])

    blocks = filled.groupBy(F.floor(F.col("word") / _BLOCK).alias("block")).agg(in_order(F.col("word"), "bits").alias("part"))
    return blocks.agg(F.flatten(in_order(F.col("block"), "part")).alias("words"))


def split_by_keys(df: DataFrame, keys: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ``df`` that may match ``keys`` on ``cols``, and those that certainly do not.

    Rows with a null in ``cols`` match nothing.  ``df`` is read once for each part, so it should be a
    stored table.  The second part is None, and the first all of ``df``, where a filter does not serve:
    for more keys than its largest size can tell apart, or columns whose equal values may differ in
    type or form.
    """
    same = all(df.schema[c].dataType == keys.schema[c].dataType for c in cols)
    plain = all(isinstance(df.schema[c].dataType, _HASHABLE) or df.schema[c].dataType == T.StringType() for c in cols)
    words = max(1, -(-BITS_PER_KEY * keys.count() // 64)) if same and plain else MOST_WORDS + 1
    if words > MOST_WORDS:
        return df, None
    word, bits = _word_and_bits(cols, words)
    found = F.get(bloom_filter(keys, cols, words).checkpoint().scalar(), word.cast("int"))
    may = found.bitwiseAND(bits) == bits
    for c in cols:
        may = may & F.col(c).isNotNull()
    return df.filter(may), df.filter(~may)
