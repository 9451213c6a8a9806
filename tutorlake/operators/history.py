"""Versioned history (type-2 slowly changing dimension) of cumulative amounts.

A history row holds a key, a start day, the cumulative amount up to that day,
the day's attributes and the day the next version starts (an open row ends
``9999-12-31``). Merging is defined on daily amounts: the daily amount of each
stored version is recovered with ``lag``, all stored amounts of the merged days
are replaced, and the history is rebuilt with a running sum and ``lead``.
So merging a day twice, merging days out of order or building everything at
once gives the same history.

The windows are partitioned by member and hold one row per member and day, so
no window grows with the number of raw payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"


def build_history(
    daily: DataFrame, keys: list[str], start: str, amount: str, end: str, amount_type: str
) -> DataFrame:
    """History rows from one row per key and day holding that day's amount.

    ``amount`` becomes cumulative (a null daily amount counts 0); ``end`` is the
    key's next ``start`` or ``9999-12-31``.
    """
    ordered = Window.partitionBy(*keys).orderBy(F.col(start))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(
        amount, F.sum(F.coalesce(F.col(amount), F.lit(0))).over(running).cast(amount_type)
    ).withColumn(end, F.lead(F.col(start), 1, OPEN_END).over(ordered))


def daily_amounts(history: DataFrame, keys: list[str], start: str, amount: str) -> DataFrame:
    """Recover each version's own daily amount from cumulative history rows."""
    ordered = Window.partitionBy(*keys).orderBy(F.col(start))
    previous = F.lag(F.col(amount), 1).over(ordered)
    return history.withColumn(amount, F.col(amount) - F.coalesce(previous, F.lit(0)))


def merge_history(
    history: DataFrame | None,
    daily: DataFrame,
    keys: list[str],
    start: str,
    amount: str,
    end: str,
    amount_type: str,
    days: list[str] | None = None,
) -> DataFrame:
    """Merge new daily rows into a history.

    Every day in ``daily`` is replaced whole, so a key without a row that day
    loses its stored amount. ``days`` names further days to replace, such as one
    that has no rows left.
    """
    columns = daily.columns
    if history is None:
        combined = daily
    else:
        stored = daily_amounts(history.select(*columns), keys, start, amount)
        replaced = daily.select(F.col(start).alias("_day")).distinct()
        kept = stored.join(replaced, stored[start].eqNullSafe(replaced["_day"]), "left_anti")
        if days:
            kept = kept.where(~F.coalesce(F.col(start).isin(days), F.lit(False)))
        combined = kept.unionByName(daily.select(*columns))
    return build_history(combined, keys, start, amount, end, amount_type).select(*columns)
