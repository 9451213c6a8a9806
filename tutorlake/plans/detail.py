"""Detail tables (cleansed raw logs), one function per table.

Each function takes the folder holding the raw tables and returns the typed
rows of one detail table: every line that is exactly one JSON object, repeats
and late lines included, with ``dt`` and ``dn`` as the line carries them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tutorlake.operators.cleanse import TableSpec, cleanse, json_objects
from tutorlake.plans import specs as S
from tutorlake.sources import raw
from pyspark.sql import functions as F


def source_lines(spark: SparkSession, raw_dir: str, spec: TableSpec) -> DataFrame:
    if isinstance(spec.source, tuple):
        return raw.dim_lines(spark, raw_dir, spec.source[1])
    return raw.log_lines(spark, raw_dir, spec.source)


def detail_table(spark: SparkSession, raw_dir: str, spec: TableSpec, day: str | None = None) -> DataFrame:
    """The typed rows of a table, or those of one day if it has days."""
    lines = source_lines(spark, raw_dir, spec)
    if day is None or "dt" not in spec.columns:
        return cleanse(lines, spec)
    # A line of the day names it, unless it escapes characters; other lines needn't be parsed.
    return cleanse(lines.where(F.col("line").contains(day) | F.col("line").contains("\\u")), spec).where(F.col("dt") == day)


def object_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw line that is exactly one JSON object, with the table or dimension it came from."""
    parts = [
        raw.log_lines(spark, raw_dir, name).select(F.lit(name).alias("source"), "line")
        for name in raw.LOG_TABLES
    ]
    parts.append(raw.read_table(spark, raw_dir, raw.DIM_LOG).select(F.col("log").alias("source"), "line"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return json_objects(union)


def dwd_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_MEMBER)


def dwd_member_regtype(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_MEMBER_REGTYPE)


def dwd_base_ad(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_BASE_AD)


def dwd_base_website(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_BASE_WEBSITE)


def dwd_pcentermempaymoney(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_PCENTERMEMPAYMONEY)


def dwd_vip_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_VIP_LEVEL)


def dwd_qz_chapter(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_CHAPTER)


def dwd_qz_chapter_list(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_CHAPTER_LIST)


def dwd_qz_point(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_POINT)


def dwd_qz_point_question(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_POINT_QUESTION)


def dwd_qz_site_course(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_SITE_COURSE)


def dwd_qz_course_edusubject(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_COURSE_EDUSUBJECT)


def dwd_qz_course(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_COURSE)


def dwd_qz_website(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_WEBSITE)


def dwd_qz_major(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_MAJOR)


def dwd_qz_business(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_BUSINESS)


def dwd_qz_paper_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_PAPER_VIEW)


def dwd_qz_paper(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_PAPER)


def dwd_qz_center_paper(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_CENTER_PAPER)


def dwd_qz_center(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_CENTER)


def dwd_qz_question_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_QUESTION_TYPE)


def dwd_qz_question(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_QUESTION)


def dwd_qz_member_paper_question(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_QZ_MEMBER_PAPER_QUESTION)


def dwd_sale_course(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_SALE_COURSE)


def dwd_course_pay(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_COURSE_PAY)


def dwd_course_shopping_cart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail_table(spark, raw_dir, S.DWD_COURSE_SHOPPING_CART)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements that state each detail table independently of Spark, over
# the raw tables registered as views under their own names; tests compare them
# with the functions above.

def _sql_text(key: str) -> str:
    return f"json_extract_string(j, '$.\"{key}\"')"


def _sql_raw(spec_field) -> str:
    values = [_sql_text(k) for k in spec_field.json_keys]
    return values[0] if len(values) == 1 else f"coalesce({', '.join(values)})"


def _sql_typed(spec_field) -> str:
    v = _sql_raw(spec_field)
    if spec_field.kind == "int":
        return (f"CASE WHEN {v} IS NULL OR {v} = '' THEN 0 "
                f"WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS INTEGER) END")
    if spec_field.kind == "decimal":
        typed = f"TRY_CAST({v} AS DECIMAL({spec_field.precision},{spec_field.scale}))"
        if spec_field.missing_zero:
            typed = f"CASE WHEN {v} IS NULL THEN 0 ELSE {typed} END::DECIMAL({spec_field.precision},{spec_field.scale})"
        return typed
    if spec_field.kind == "timestamp":
        return f"TRY_STRPTIME({v}, '%Y-%m-%d %H:%M:%S')"
    return v


_SQL_DERIVED = {
    "fullname": "CASE WHEN length({v}) > 0 THEN substring({v}, 1, 1) || 'xx' END",
    "phone": "CASE WHEN length({v}) >= 11 THEN substring({v}, 1, 3) || '*****' || substring({v}, 8, 4) END",
    "password": "'******'",
    "regsourcename": ("CASE {r} WHEN '1' THEN 'PC' WHEN '2' THEN 'Mobile' WHEN '3' THEN 'App' "
                      "WHEN '4' THEN 'WeChat' ELSE 'other' END"),
}


def detail_sql(spec: TableSpec) -> str:
    if isinstance(spec.source, tuple):
        source = f"{spec.source[0]} WHERE log = '{spec.source[1]}'"
    else:
        source = spec.source
    derived = {"dwd_member": ("fullname", "phone", "password"), "dwd_member_regtype": ("regsourcename",)}
    exprs = []
    for f in spec.fields:
        if f.name in derived.get(spec.name, ()):
            expr = _SQL_DERIVED[f.name].format(v=_sql_raw(f), r=_sql_text("regsource"))
        else:
            expr = _sql_typed(f)
        exprs.append(f"{expr} AS \"{f.name}\"")
    return (
        f"WITH lines AS (SELECT trim(line) AS j FROM {source}) "
        f"SELECT {', '.join(exprs)} FROM lines "
        f"WHERE json_valid(j) AND json_type(j) = 'OBJECT'"
    )


DETAIL_SQL = {name: detail_sql(spec) for name, spec in S.SPECS.items()}

OBJECT_LINES_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS source, line FROM {t} WHERE json_valid(trim(line)) AND json_type(trim(line)) = 'OBJECT'"
     for t in raw.LOG_TABLES]
    + ["SELECT log AS source, line FROM dim_log WHERE json_valid(trim(line)) AND json_type(trim(line)) = 'OBJECT'"]
)
