"""A Bloom filter of a key set, to keep rows that cannot match out of a shuffle.

When a key set is too large to broadcast, a join shuffles both sides.  The
filter is a bitmap of bounded size that says of most other keys that they are
not in the set; it never says so of a key that is.  Rows ruled out need no join,
so only the rest is shuffled.

The bitmap is cut into blocks of BLOCK_BITS bits.  A key sets PROBES bits of one
block, so a row meets its block in one broadcast join and no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768  # the size of the bitmaps that bitmap_construct_agg builds
WORD_BITS = 32
PROBES = 3
BITS_PER_KEY = 8  # lets about 3 % of other keys through
# 64 MiB; more keys than half its bits would rule out too little to be worth a second scan.
MOST_BLOCKS = 2**29 // BLOCK_BITS


def worth_filtering(n_keys: int) -> bool:
    """Whether a filter of ``n_keys`` keys within the size limit still rules out most other keys."""
    return 0 < n_keys <= MOST_BLOCKS * BLOCK_BITS // 2


def _blocks(n_keys: int) -> int:
    return max(1, min(MOST_BLOCKS, -(-n_keys * BITS_PER_KEY // BLOCK_BITS)))


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(F.shiftright(hashed, 45), F.lit(blocks)).cast("int")


def _bits(hashed: Column) -> list[Column]:
    """The PROBES places of a key within its block, from 15 bits of its hash each."""
    return [F.shiftright(hashed, 15 * i).bitwiseAND(F.lit(BLOCK_BITS - 1)) for i in range(PROBES)]


def bitmap_words(bitmap: Column) -> Column:
    """A bitmap of bitmap_construct_agg as an array of whole numbers, whose bits ``is_set`` reads fast."""
    def word(i: Column) -> Column:  # four bytes
        return F.conv(F.hex(F.substring(bitmap, i * 4 + 1, F.lit(4))), 16, 10).cast("long")

    words = F.transform(F.sequence(F.lit(0), F.lit(BLOCK_BITS // WORD_BITS - 1)), word)
    return F.transform(words, lambda w: (w - F.when(w >= 2**31, F.lit(2**32)).otherwise(F.lit(0))).cast("int"))


def is_set(words: Column, bit: Column) -> Column:
    """Whether ``bit`` of ``bitmap_words`` is set: bytes are in order, and bits within them from the lowest."""
    word = F.get(words, F.floor(bit / WORD_BITS).cast("int"))
    place = 24 - F.floor(F.pmod(bit, F.lit(WORD_BITS)) / 8) * 8 + F.pmod(bit, F.lit(8))
    return F.getbit(word, place.cast("int")) == 1


def key_filter(keys: DataFrame, key: str, n_keys: int) -> DataFrame:
    """(_block, _words) of the non-NULL values of ``key``; ``n_keys`` sizes the filter and may be too high."""
    hashed = F.xxhash64(key)
    return (keys.where(F.col(key).isNotNull())
            .select(_block(hashed, _blocks(n_keys)).alias("_block"), F.explode(F.array(*_bits(hashed))).alias("_bit"))
            .groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_bitmap"))
            .select("_block", bitmap_words(F.col("_bitmap")).alias("_words")))


def split_by_filter(rows: DataFrame, key: str, keys: DataFrame, n_keys: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have a partner in ``keys``, and those that surely have none (NULL keys among them).

    Both parts scan ``rows``; neither shuffles it.
    """
    hashed = F.xxhash64(key)
    known = F.broadcast(key_filter(keys, key, n_keys))  # bounded by MOST_BLOCKS
    marked = (rows.withColumn("_at", _block(hashed, _blocks(n_keys)))
              .join(known, F.col("_at") == F.col("_block"), "left"))

    may_match = F.col(key).isNotNull() & F.col("_words").isNotNull()
    for bit in _bits(hashed):
        may_match = may_match & is_set(F.col("_words"), bit)
    return (marked.where(may_match).select(*rows.columns), marked.where(~may_match).select(*rows.columns))
