"""Typing of text values taken from raw logs.

Raw values arrive as text. These expressions give them their stored types with
the rules the detail tables use: an integer field takes a whole number and turns
a missing, null or empty value into 0; a decimal takes any number, rounded
half-up to its scale, and turns unparsable or too-large text into null; a time
must be ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"

# The same rules as Spark SQL text over an expression ``v``. A table spec types
# all its columns in one ``selectExpr``, which keeps plan building to a few
# calls however many columns a table has.


def int_or_zero_sql(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR {v} = '' THEN 0 "
            f"WHEN {v} RLIKE r'{_WHOLE_NUMBER}' THEN try_cast({v} AS INT) END")


def decimal_sql(v: str, precision: int, scale: int, missing_zero: bool = False) -> str:
    typed = f"try_cast({v} AS DECIMAL({precision},{scale}))"
    if missing_zero:
        return f"CASE WHEN {v} IS NULL THEN CAST(0 AS DECIMAL({precision},{scale})) ELSE {typed} END"
    return typed


def timestamp_sql(v: str) -> str:
    return f"try_to_timestamp({v}, '{TIME_FORMAT}')"


def strict_int(text: Column) -> Column:
    """Optional sign and decimal digits within int range; anything else null."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("int"))



def decimal_value(text: Column, precision: int, scale: int) -> Column:
    """Text read as a number, rounded half-up to ``scale``; null if it does not fit."""
    return text.try_cast(f"decimal({precision},{scale})")

