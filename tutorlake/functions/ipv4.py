"""IPv4 addresses as numbers, for range lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for a dotted quad of 0-255 parts, else null.

    The text is not trimmed: an address with surrounding spaces is invalid.
    """
    parts = [F.regexp_extract(ip, _DOTTED_QUAD, i).try_cast("long") for i in range(1, 5)]
    valid = ip.rlike(_DOTTED_QUAD)
    for part in parts:
        valid = valid & (part <= 255)
    number = parts[0] * (1 << 24) + parts[1] * (1 << 16) + parts[2] * (1 << 8) + parts[3]
    return F.when(valid, number)


def field(text: Column, index: int, sep: str = "|") -> Column:
    """The ``index``-th (1-based) ``sep``-separated field of the text."""
    return F.split_part(text, F.lit(sep), F.lit(index))
