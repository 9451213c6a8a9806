"""Readers for the raw inputs: log tables, the dimension log and the feeds.

Raw inputs live under one folder, one Parquet table per name. Log tables have a
single ``line`` column; ``dim_log`` adds ``log``, naming the dimension a line
belongs to; feeds carry ``value`` and the ``arrived`` instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TABLES = (
    "member_log",
    "regtype_log",
    "member_pay_log",
    "answer_log",
    "cart_log",
    "course_pay_log",
)
DIM_LOG = "dim_log"
FEEDS = ("register_feed", "quiz_feed", "page_feed")
IP_RANGES = "ip_ranges"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


# Declared schemas of the text inputs; reading with them skips schema inference.
TEXT_SCHEMAS = {**{name: "line string" for name in LOG_TABLES}, DIM_LOG: "log string, line string"}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    reader = spark.read
    if name in TEXT_SCHEMAS:
        reader = reader.schema(TEXT_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than cores.

    Parquet splits only at row groups, and raw text compresses well, so a small
    table of long lines can arrive as one or two splits; parsing those lines is
    the expensive step, so they are dealt round-robin to every core first. A
    large input already has more splits than cores and is left as it is, with
    no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def log_lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lines of a log table (``line``)."""
    return spread(read_table(spark, base, name).select("line"))


def dim_lines(spark: SparkSession, base: str, log: str) -> DataFrame:
    """Lines of one dimension in ``dim_log``; the filter is pushed into the scan.

    The dimension log has a fixed size, and a job parses its dimensions in
    concurrent stages, so these lines are not spread further.
    """
    return read_table(spark, base, DIM_LOG).where(F.col("log") == log).select("line")


def feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A feed as a batch table (``value``, ``arrived``).

    ``arrived`` is stored without a time zone; it is read as an instant in the
    session time zone (UTC for these jobs), which watermarks and windows need.
    """
    return spread(read_table(spark, base, name).select("value", F.col("arrived").cast("timestamp").alias("arrived")))


def ip_ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, IP_RANGES).select("ip_start", "ip_end", "region")
