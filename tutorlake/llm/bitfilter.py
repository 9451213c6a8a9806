"""A Bloom filter kept as a small table of 64-bit words.

The number of bits follows the number of expected keys up to a fixed bound, so a
broadcast of the filter has a proven size. Beyond the bound more keys pass by
mistake; no key of the filter is ever missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^27 bits are at most 2^21 words, a broadcast of about 50 MB.
MAX_BITS = 1 << 27
MIN_BITS = 1 << 16


def bits_for(keys: int, bits_per_key: int = 32) -> int:
    """The filter size for a number of keys: a power of two within the bounds."""
    return min(MAX_BITS, max(MIN_BITS, 1 << (keys * bits_per_key - 1).bit_length())) if keys else MIN_BITS


def position(key: Column, bits: int) -> Column:
    """The bit that stands for a key."""
    return F.pmod(F.xxhash64(key), F.lit(bits))


def build(positions: DataFrame) -> DataFrame:
    """The filter (word, mask) for a table with one column `position`."""
    return positions.groupBy(F.shiftright("position", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(position & 63 as int))")).alias("mask"))


def add_membership(df: DataFrame, key: Column, bits: int, words: DataFrame, name: str) -> DataFrame:
    """`df` with a boolean column: false only for keys that are not in the filter."""
    at = f"{name}_position"
    marked = df.withColumn(at, position(key, bits)).join(
        F.broadcast(words.select(F.col("word").alias(f"{name}_word"), F.col("mask").alias(f"{name}_mask"))),
        F.shiftright(at, 6) == F.col(f"{name}_word"), "left")
    hit = F.coalesce(F.expr(f"getbit({name}_mask, cast({at} & 63 as int)) = 1"), F.lit(False))
    return marked.withColumn(name, hit).drop(at, f"{name}_word", f"{name}_mask")


def likely_in(df: DataFrame, name: str, keys: DataFrame) -> DataFrame:
    """The rows of `df` whose column `name` may occur in the same column of `keys`; none that does is missed.

    `keys` is read twice, so it should be a written table.
    """
    bits = bits_for(keys.count())
    words = build(keys.select(position(F.col(name), bits).alias("position")))
    return add_membership(df, F.col(name), bits, words, "likely").where("likely").drop("likely")
