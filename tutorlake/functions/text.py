"""Masking of personal data and decoding of channel and platform codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PASSWORD_MASK = "******"

# Registration channel codes of the member logs.
REGSOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
REGSOURCE_OTHER = "other"

# Platform codes of the registration feed (labels differ from the channel names).
PLATFORM_NAMES = {"1": "PC", "2": "APP"}
PLATFORM_OTHER = "Other"
PLATFORMS = (*PLATFORM_NAMES.values(), PLATFORM_OTHER)


def mask_name_sql(v: str) -> str:
    """First character followed by ``xx``; null for a null or empty name."""
    return f"CASE WHEN length({v}) > 0 THEN concat(substring({v}, 1, 1), 'xx') END"


def mask_phone_sql(v: str) -> str:
    """Characters 1-3, five stars, characters 8-11; null when under 11 characters."""
    return f"CASE WHEN length({v}) >= 11 THEN concat(substring({v}, 1, 3), '*****', substring({v}, 8, 4)) END"


def password_sql() -> str:
    return f"'{PASSWORD_MASK}'"


def decode_sql(v: str, names: dict[str, str], other: str) -> str:
    """Map codes to labels; anything else, null included, becomes ``other``."""
    cases = " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in names.items())
    return f"CASE {v} {cases} ELSE '{other}' END"


def regsource_name_sql(v: str) -> str:
    return decode_sql(v, REGSOURCE_NAMES, REGSOURCE_OTHER)


def platform_name(code: Column) -> Column:
    """Platform label of a registration-feed code."""
    expr = None
    for key, label in PLATFORM_NAMES.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(PLATFORM_OTHER)
