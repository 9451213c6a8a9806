"""Join strategies for skewed facts and small dimensions.

* ``bounded_broadcast`` broadcasts a side only after proving it has at most a
  given number of rows; past the bound the side is returned unchanged and the
  planner (with AQE) picks a shuffle join instead.
* ``salted_left_join`` spreads the rows of every key over ``salts`` buckets by a
  hash of another column and copies each right-side row once per bucket, so a
  key holding a large share of the left rows is joined by many tasks. The salt
  is a hash, not a random number, so a retried task sends each row to the same
  bucket.
* ``range_lookup`` attaches to each row the range of a non-overlapping range
  table that contains its number, as an equi-join on a fixed-width prefix of
  the number plus a ``between`` condition; each range is copied once per
  prefix block it touches, so the copies number at most the ranges plus the
  number of blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1``."""
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    salt_source: Column,
    salts: int = 100,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING ``keys``, with the keys spread over salt buckets.

    Returns the left columns followed by the right's non-key columns; equal to
    the plain left join row for row.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(salt_source), F.lit(salts)).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = salted_left.join(copies, [*keys, "_salt"], "left")
    return joined.drop("_salt")


def range_lookup(
    rows: DataFrame,
    number: Column,
    ranges: DataFrame,
    start: str,
    end: str,
    prefix_bits: int = 16,
    width_bits: int = 32,
    broadcast_max_rows: int = 1_000_000,
) -> DataFrame:
    """``rows`` LEFT JOIN the range of ``ranges`` with ``start <= number <= end``.

    Ranges must not overlap. Numbers are split into blocks of
    ``2**(width_bits - prefix_bits)``; each range is listed once per block it
    touches, and rows join on their block plus the ``between`` condition.
    """
    shift = width_bits - prefix_bits
    blocks = ranges.withColumn(
        "_block",
        F.explode(F.sequence(F.shiftright(F.col(start), shift), F.shiftright(F.col(end), shift))),
    )
    blocks = bounded_broadcast(blocks, broadcast_max_rows)
    keyed = rows.withColumn("_number", number).withColumn("_block", F.shiftright(F.col("_number"), shift))
    condition = (keyed["_block"] == blocks["_block"]) & keyed["_number"].between(blocks[start], blocks[end])
    joined = keyed.join(blocks, condition, "left")
    return joined.drop(keyed["_block"]).drop(blocks["_block"]).drop("_number")
