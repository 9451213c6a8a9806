"""Sales mart: the order-detail table, built four ways.

Every cart line is joined with its course (same course id, day and tenant) and
its payment (same order id, day and tenant). One course may hold a quarter of
all cart lines, so the strategies differ in how they avoid sending that course
to one task:

* ``plain`` leaves the choice to the planner: the course table is broadcast when
  its measured size is under the broadcast threshold, and AQE splits a skewed
  partition of the cart side of a shuffle join otherwise.
* ``salted`` spreads the cart lines of every course over 100 salt buckets by a
  hash of the line and copies each course row once per bucket.
* ``broadcast`` sends the course table to every task after checking its row
  count, so cart lines are never shuffled for the course join.
* ``bucketed`` reads cart and payment tables stored in 10 buckets of order id,
  so the payment join needs no shuffle of either side.

All four return the same rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.functions.numeric import ratio_half_up
from tutorlake.operators.cleanse import TableSpec, type_text_columns
from tutorlake.operators.joins import bounded_broadcast, salted_left_join
from tutorlake.operators.sinks import read_bucketed, write_bucketed
from tutorlake.plans import detail
from tutorlake.plans import specs as S
from tutorlake.plans.detail import DETAIL_SQL
from tutorlake.plans.reference import compose
from tutorlake.session import work_location

COURSE_KEYS = ["courseid", "dt", "dn"]
ORDER_KEYS = ["orderid", "dt", "dn"]
COURSE_FIELDS = ["coursename", "status", "pointlistid", "majorid", "chapterid", "chaptername",
                 "edusubjectid", "edusubjectname", "teacherid", "teachername", "coursemanager", "money"]
DETAIL_COLUMNS = ["courseid", *COURSE_FIELDS, "orderid", "cart_discount", "sellmoney", "cart_createtime",
                  "pay_discount", "paymoney", "pay_createtime", "dt", "dn"]
SALTS = 100
BUCKETS = 10
# Course rows (about 200 bytes each) beyond which the broadcast strategy falls
# back to a shuffle join.
BROADCAST_MAX_COURSES = 500_000


def _cart(cart: DataFrame) -> DataFrame:
    return cart.select("courseid", "orderid", F.col("discount").alias("cart_discount"), "sellmoney",
                       F.col("createtime").alias("cart_createtime"), "dt", "dn")


def _courses(courses: DataFrame) -> DataFrame:
    return courses.select(*COURSE_KEYS, *COURSE_FIELDS)


def _payments(pays: DataFrame) -> DataFrame:
    return pays.select(*ORDER_KEYS, F.col("discount").alias("pay_discount"), "paymoney",
                       F.col("createtime").alias("pay_createtime"))


def build_sale_detail(cart: DataFrame, courses: DataFrame, pays: DataFrame, strategy: str = "plain") -> DataFrame:
    """Every cart line with its course and same-day payment, by the given strategy."""
    lines = _cart(cart)
    course = _courses(courses)
    if strategy == "salted":
        salt_source = F.concat_ws("|", "orderid", F.col("cart_createtime").cast("string"),
                                  F.col("sellmoney").cast("string"), F.col("cart_discount").cast("string"))
        with_course = salted_left_join(lines, course, COURSE_KEYS, salt_source, SALTS)
    elif strategy == "broadcast":
        with_course = lines.join(bounded_broadcast(course, BROADCAST_MAX_COURSES), COURSE_KEYS, "left")
    elif strategy in ("plain", "bucketed"):
        with_course = lines.join(course, COURSE_KEYS, "left")
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return with_course.join(_payments(pays), ORDER_KEYS, "left").select(*DETAIL_COLUMNS)


def build_sale_detail_bucketed(cart_cluster: DataFrame, pay_cluster: DataFrame, courses: DataFrame) -> DataFrame:
    """Order detail from the order-id bucketed text tables.

    Cart and payments are joined first, bucket by bucket; the course table is
    joined afterwards with a size-checked broadcast.
    """
    lines = _cart(type_text_columns(cart_cluster, S.DWD_COURSE_SHOPPING_CART))
    pays = _payments(type_text_columns(pay_cluster, S.DWD_COURSE_PAY))
    paid = lines.join(pays.hint("merge"), ORDER_KEYS, "left")
    course = bounded_broadcast(_courses(courses), BROADCAST_MAX_COURSES)
    return paid.join(course, COURSE_KEYS, "left").select(*DETAIL_COLUMNS)


def build_course_cart_share(cart: DataFrame) -> DataFrame:
    """Cart lines per course, day and tenant, with the course's share of that day's and tenant's lines.

    Shows which courses the salted strategy has to spread. Both counts are
    aggregated in the map tasks; the per-day totals are one row per day and
    tenant.
    """
    counts = cart.groupBy("courseid", "dt", "dn").agg(F.count(F.lit(1)).alias("lines"))
    totals = counts.groupBy(F.col("dt").alias("_dt"), F.col("dn").alias("_dn")).agg(F.sum("lines").alias("_day_lines"))
    joined = counts.join(totals, F.col("dt").eqNullSafe(F.col("_dt")) & F.col("dn").eqNullSafe(F.col("_dn")))
    share = ratio_half_up(F.col("lines"), F.col("_day_lines"), 4, 5)
    return joined.select("courseid", "lines", share.alias("share"), "dt", "dn")


def course_cart_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_course_cart_share(detail.dwd_course_shopping_cart(spark, raw_dir))


# ---------------------------------------------------------------- bucketed tables

def write_cluster_table(spark: SparkSession, raw_dir: str, spec: TableSpec, database: str, location: str) -> DataFrame:
    """Write the text copy of the cart or payment log bucketed by order id, and return it as stored."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    table = f"{database}.{spec.name}"
    write_bucketed(detail.detail_table(spark, raw_dir, spec), table, f"{location}/{spec.name}", spec.partition_by, "orderid", BUCKETS)
    return read_bucketed(spark, table, spec.partition_by)


def database_name(location: str) -> str:
    """The database that keeps the bucketed tables of a folder, the same in every run."""
    return f"tutorlake_{zlib.crc32(location.encode()):08x}"


def _scratch_table(spark: SparkSession, raw_dir: str, spec: TableSpec) -> DataFrame:
    location = work_location(spark, "sales")
    return write_cluster_table(spark, raw_dir, spec, database_name(location), location)


def dwd_course_shopping_cart_cluster(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _scratch_table(spark, raw_dir, S.DWD_COURSE_SHOPPING_CART_CLUSTER)


def dwd_course_pay_cluster(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _scratch_table(spark, raw_dir, S.DWD_COURSE_PAY_CLUSTER)


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, raw_dir: str):
    return (detail.dwd_course_shopping_cart(spark, raw_dir), detail.dwd_sale_course(spark, raw_dir),
            detail.dwd_course_pay(spark, raw_dir))


def sale_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_sale_detail(*_inputs(spark, raw_dir), strategy="plain")


def sale_detail_salted(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_sale_detail(*_inputs(spark, raw_dir), strategy="salted")


def sale_detail_broadcast(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_sale_detail(*_inputs(spark, raw_dir), strategy="broadcast")


def sale_detail_bucketed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_sale_detail_bucketed(
        dwd_course_shopping_cart_cluster(spark, raw_dir), dwd_course_pay_cluster(spark, raw_dir), detail.dwd_sale_course(spark, raw_dir))


# ---------------------------------------------------------------- reference SQL

_SALE_DETAIL = """
SELECT c.courseid, s.coursename, s.status, s.pointlistid, s.majorid, s.chapterid, s.chaptername,
  s.edusubjectid, s.edusubjectname, s.teacherid, s.teachername, s.coursemanager, s.money, c.orderid,
  c.discount AS cart_discount, c.sellmoney, c.createtime AS cart_createtime, p.discount AS pay_discount,
  p.paymoney, p.createtime AS pay_createtime, c.dt, c.dn
FROM dwd_course_shopping_cart c
LEFT JOIN dwd_sale_course s ON c.courseid = s.courseid AND c.dt = s.dt AND c.dn = s.dn
LEFT JOIN dwd_course_pay p ON c.orderid = p.orderid AND c.dt = p.dt AND c.dn = p.dn
"""

SALE_DETAIL_SQL = compose(
    _SALE_DETAIL,
    *[(n, DETAIL_SQL[n]) for n in ("dwd_course_shopping_cart", "dwd_sale_course", "dwd_course_pay")],
)
DWD_COURSE_PAY_CLUSTER_SQL = DETAIL_SQL["dwd_course_pay_cluster"]
DWD_COURSE_SHOPPING_CART_CLUSTER_SQL = DETAIL_SQL["dwd_course_shopping_cart_cluster"]

_COURSE_CART_SHARE = """
SELECT courseid, lines,
  (CAST((20000 * lines + day_lines) // (2 * day_lines) AS DECIMAL(18,0)) * 0.0001)::DECIMAL(5,4) AS share, dt, dn
FROM (SELECT courseid, dt, dn, COUNT(*) AS lines, SUM(COUNT(*)) OVER (PARTITION BY dt, dn) AS day_lines
      FROM dwd_course_shopping_cart GROUP BY courseid, dt, dn)
"""

COURSE_CART_SHARE_SQL = compose(_COURSE_CART_SHARE, ("dwd_course_shopping_cart", DETAIL_SQL["dwd_course_shopping_cart"]))
