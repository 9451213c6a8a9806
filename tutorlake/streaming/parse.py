"""Parsers for the three event feeds.

Each takes rows of ``value`` (the raw record) and ``arrived`` (its arrival
instant) and works the same on a batch table and a stream. Malformed records
are dropped one by one; nothing else in their batch is affected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.functions.fields import strict_int
from tutorlake.functions.json import parse_json_objects
from tutorlake.functions.text import platform_name

PAGE_KEYS = ["uid", "app_id", "device_id", "ip", "last_page_id", "page_id", "next_page_id"]


def _tab_fields(value):
    """Tab-separated fields, after removing trailing tabs."""
    return F.split(F.regexp_replace(value, r"\t+\z", ""), "\t", -1)


def parse_register(feed: DataFrame) -> DataFrame:
    """Registrations: ``uid``, ``app_name``, ``regtime``, ``arrived``; exactly 3 fields."""
    parts = feed.select(_tab_fields(F.col("value")).alias("_f"), "arrived").where(F.size("_f") == 3)
    return parts.select(
        F.col("_f")[0].alias("uid"),
        platform_name(F.col("_f")[1]).alias("app_name"),
        F.col("_f")[2].alias("regtime"),
        "arrived",
    )


def parse_quiz(feed: DataFrame) -> DataFrame:
    """Quiz answers; exactly 6 fields, the first three whole numbers within int range."""
    parts = feed.select(_tab_fields(F.col("value")).alias("_f"), "arrived").where(F.size("_f") == 6)
    typed = parts.select(
        strict_int(F.col("_f")[0]).alias("userid"),
        strict_int(F.col("_f")[1]).alias("courseid"),
        strict_int(F.col("_f")[2]).alias("pointid"),
        F.col("_f")[3].alias("questionid"),
        F.col("_f")[4].alias("istrue"),
        F.col("_f")[5].alias("createtime"),
        "arrived",
    )
    return typed.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull() & F.col("pointid").isNotNull())


def parse_page(feed: DataFrame) -> DataFrame:
    """Page views from JSON objects; all three page ids must be whole numbers."""
    parsed = parse_json_objects(feed, "value", PAGE_KEYS, carry=["arrived"])
    text = {k: F.coalesce(F.col("_parsed")[k], F.lit("")) for k in PAGE_KEYS}
    typed = parsed.select(
        text["uid"].alias("uid"),
        text["app_id"].alias("app_id"),
        text["device_id"].alias("device_id"),
        text["ip"].alias("ip"),
        strict_int(text["last_page_id"]).alias("last_page_id"),
        strict_int(text["page_id"]).alias("page_id"),
        strict_int(text["next_page_id"]).alias("next_page_id"),
        "arrived",
    )
    return typed.where(
        F.col("last_page_id").isNotNull() & F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull()
    )
