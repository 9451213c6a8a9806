"""End-to-end warehouse jobs: raw logs -> detail -> wide tables -> reports.

Each job writes every layer under a warehouse folder, partitioned by day and
tenant (dimensions by tenant), replacing only the partitions it writes, and
reads each layer back from storage for the next one; reading the written
Parquet cuts the lineage and is cheaper than parsing the JSON again.

A job run is for one day (``day='yyyyMMdd'``) or, with ``day=None``, for every
day at once. A day's run parses and writes that day's lines only; just the member
profiles also read registrations and payments of other days. The all-days run
writes the same partitions as one run per day, in a single pass over the logs.
Rerunning a day rewrites the same partitions with the same rows.

Tables of one layer that do not depend on each other are written as concurrent
Spark jobs: most detail tables come from the small, fixed-size dimension log,
and one such write alone leaves most of a cluster idle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tutorlake.operators import sinks
from tutorlake.plans import detail, member, quiz, sales
from tutorlake.plans import specs as S
from tutorlake.session import work_location

# The day the warehouse jobs were first run for; used by the rewrite check.
DEFAULT_REWRITE_DAY = "20190722"
HISTORY_TABLE = "dws_member_zipper"
HISTORY_PARTS = ("dn",)
# Independent table writes submitted at once.
CONCURRENT_WRITES = 8
DAY_PARTS = ("dt", "dn")


class Warehouse:
    """Table locations under one warehouse folder, grouped by layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def write(self, df: DataFrame, layer: str, table: str, partition_by=("dt", "dn")) -> DataFrame:
        """Write ``df`` (replacing the partitions it holds) and return the stored table."""
        path = self.path(layer, table)
        sinks.write_partitions(df, path, tuple(partition_by))
        return self.read(layer, table, df)

    def read(self, layer: str, table: str, like: DataFrame) -> DataFrame:
        return self.stored(layer, table, like.schema)

    def stored(self, layer: str, table: str, schema: T.StructType) -> DataFrame:
        return sinks.read_partitioned(self.spark, self.path(layer, table), schema).select(*schema.fieldNames())

    def write_many(self, tables: list[tuple[DataFrame, str, str, tuple[str, ...]]]) -> list[DataFrame]:
        """Write independent tables as concurrent jobs; returns the stored tables in order."""
        with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
            futures = [pool.submit(self.write, df, layer, table, partition_by)
                       for df, layer, table, partition_by in tables]
            return [f.result() for f in futures]

    def load_details(self, raw_dir: str, table_specs, day: str | None = None) -> list[DataFrame]:
        """Cleanse and write several detail tables, or one day of them; returns the stored tables in order."""
        stored = self.write_many([(detail.detail_table(self.spark, raw_dir, spec, day), "dwd", spec.name, spec.partition_by)
                                  for spec in table_specs])
        return [_on_day(table, day) if "dt" in table.columns else table for table in stored]


def _on_day(df: DataFrame, day: str | None) -> DataFrame:
    return df if day is None else df.where(F.col("dt") == day)


# ---------------------------------------------------------------- member mart

def run_member_mart(spark: SparkSession, raw_dir: str, warehouse: str, day: str | None = None) -> DataFrame:
    """Member mart for ``day`` (or all days); returns the top-3 payer report, all days."""
    wh = Warehouse(spark, warehouse)
    members, regs, ads, sites, pays, vips = wh.load_details(raw_dir, S.MEMBER_SPECS, day)

    all_regs, all_pays = regs, pays
    if day is not None:  # a profile takes in what its member did on every day, stored yet or not
        all_regs, all_pays = detail.dwd_member_regtype(spark, raw_dir), detail.dwd_pcentermempaymoney(spark, raw_dir)
    profiles = member.build_dws_member(members, all_regs, ads, sites, all_pays, vips)
    profiles = _on_day(wh.write(profiles, "dws", "dws_member"), day)

    daily = member.build_member_daily_payment(member.build_payment_vip(pays, vips))
    history_root = wh.path("dws", HISTORY_TABLE)
    stored = stored_payment_history(spark, warehouse)
    merged_days = None if day is None else [datetime.strptime(day, "%Y%m%d").date().isoformat()]
    merged = member.merge_payment_history(stored, daily, merged_days)
    sinks.write_snapshot(merged, history_root, sinks.next_version(spark, history_root), HISTORY_PARTS)

    reports = [(member.count_members_by(profiles, column), "ads", table, DAY_PARTS)
               for table, column in member.COUNT_REPORTS.items()]
    reports.append((member.build_top3_member_pay(profiles), "ads", TOP_PAYERS, DAY_PARTS))
    return wh.write_many(reports)[-1]


HISTORY_SCHEMA = T.StructType([
    T.StructField("uid", T.IntegerType()), T.StructField("paymoney", T.DecimalType(20, 4)),
    T.StructField("vip_level", T.StringType()), T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()), T.StructField("dn", T.StringType()),
])


def stored_payment_history(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The newest committed snapshot of the payment history, or None before the first run."""
    root = Warehouse(spark, warehouse).path("dws", HISTORY_TABLE)
    latest = sinks.latest_snapshot(spark, root, HISTORY_SCHEMA, partition_by=HISTORY_PARTS)
    return None if latest is None else latest.select(*HISTORY_SCHEMA.fieldNames())


def member_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_member_mart(spark, raw_dir, work_location(spark, "member-mart"))


# The member reports under the names they are read by, with their tables.
MEMBER_COUNTS = {
    "members_by_regurl": "ads_register_appregurlnum",
    "members_by_site": "ads_register_sitenamenum",
    "members_by_regsource": "ads_register_regsourcenamenum",
    "members_by_ad": "ads_register_adnamenum",
    "members_by_level": "ads_register_memberlevelnum",
    "members_by_vip_level": "ads_register_viplevelnum",
}
TOP_PAYERS = "ads_register_top3memberpay"


def stored_member_reports(spark: SparkSession, warehouse: str, day: str) -> DataFrame:
    """One day's seven member reports as they are stored, in one table.

    A count gives the counted value as ``name`` and its members as ``num``; the top payers give
    their member level and rank. Only that day's folders are read.
    """
    wh = Warehouse(spark, warehouse)
    parts = []
    for report, table in MEMBER_COUNTS.items():
        schema = T.StructType.fromDDL(f"{member.COUNT_REPORTS[table]} string, num long, dt string, dn string")
        parts.append(wh.stored("ads", table, schema).selectExpr(
            f"'{report}' AS report", f"{member.COUNT_REPORTS[table]} AS name", "CAST(NULL AS int) AS uid", "num",
            f"CAST(NULL AS {member.MONEY}) AS paymoney", "dt", "dn"))
    top = T.StructType.fromDDL(f"memberlevel string, uid int, rownum int, paymoney {member.MONEY}, dt string, dn string")
    parts.append(wh.stored("ads", TOP_PAYERS, top).selectExpr(
        "'top3_member_pay' AS report", "memberlevel AS name", "uid", "CAST(rownum AS bigint) AS num", "paymoney", "dt", "dn"))
    return reduce(DataFrame.unionByName, parts).where(F.col("dt") == day)


def member_mart_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The member mart run for one day alone; returns that day's seven reports."""
    warehouse = work_location(spark, "member-mart-day")
    run_member_mart(spark, raw_dir, warehouse, DEFAULT_REWRITE_DAY)
    return stored_member_reports(spark, warehouse, DEFAULT_REWRITE_DAY)


# ---------------------------------------------------------------- quiz mart

def run_quiz_mart(spark: SparkSession, raw_dir: str, warehouse: str, day: str | None = None) -> DataFrame:
    """Quiz mart for ``day`` (or all days); returns the pass-rate report, all days."""
    wh = Warehouse(spark, warehouse)
    d = dict(zip([spec.name for spec in S.QUIZ_SPECS], wh.load_details(raw_dir, S.QUIZ_SPECS, day)))
    chapter, course, major, paper, question = (_on_day(t, day) for t in wh.write_many([
        (quiz.build_dws_qz_chapter(d["dwd_qz_chapter"], d["dwd_qz_chapter_list"], d["dwd_qz_point"],
                                   d["dwd_qz_point_question"]), "dws", "dws_qz_chapter", DAY_PARTS),
        (quiz.build_dws_qz_course(d["dwd_qz_site_course"], d["dwd_qz_course"], d["dwd_qz_course_edusubject"]),
         "dws", "dws_qz_course", DAY_PARTS),
        (quiz.build_dws_qz_major(d["dwd_qz_major"], d["dwd_qz_website"], d["dwd_qz_business"]),
         "dws", "dws_qz_major", DAY_PARTS),
        (quiz.build_dws_qz_paper(d["dwd_qz_paper_view"], d["dwd_qz_center_paper"], d["dwd_qz_center"],
                                 d["dwd_qz_paper"]), "dws", "dws_qz_paper", DAY_PARTS),
        (quiz.build_dws_qz_question(d["dwd_qz_question"], d["dwd_qz_question_type"]),
         "dws", "dws_qz_question", DAY_PARTS),
    ]))
    wide = quiz.build_user_paper_detail(d["dwd_qz_member_paper_question"], course, chapter, major, paper, question)
    rows = _on_day(wh.write(wide, "dws", "dws_user_paper_detail"), day)

    reports = wh.write_many([
        (quiz.build_paper_avg_score_time(rows), "ads", "ads_paper_avgtimeandscore", DAY_PARTS),
        (quiz.build_paper_score_range(rows), "ads", "ads_paper_maxdetail", DAY_PARTS),
        (quiz.build_paper_top3(rows), "ads", "ads_top3_userdetail", DAY_PARTS),
        (quiz.build_paper_bottom3(rows), "ads", "ads_low3_userdetail", DAY_PARTS),
        (quiz.build_paper_score_segments(rows), "ads", "ads_paper_scoresegment_user", DAY_PARTS),
        (quiz.build_question_accuracy(rows), "ads", "ads_user_question_detail", DAY_PARTS),
        (quiz.build_paper_pass_rate(rows), "ads", "ads_user_paper_detail", DAY_PARTS),
    ])
    return reports[-1]


def quiz_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_quiz_mart(spark, raw_dir, work_location(spark, "quiz-mart"))


# ---------------------------------------------------------------- sales mart

def run_sales_mart(spark: SparkSession, raw_dir: str, warehouse: str, day: str | None = None,
                   strategy: str = "plain") -> DataFrame:
    """Sales mart for ``day`` (or all days) by ``strategy``; returns the order detail, all days."""
    wh = Warehouse(spark, warehouse)
    courses, pays, cart = wh.load_details(raw_dir, S.SALES_SPECS, day)
    if strategy == "bucketed":
        location = wh.path("dwd", "clustered")
        cart, pays = (_on_day(sales.write_cluster_table(spark, raw_dir, spec, sales.database_name(location), location), day)
                      for spec in (S.DWD_COURSE_SHOPPING_CART_CLUSTER, S.DWD_COURSE_PAY_CLUSTER))
        out = sales.build_sale_detail_bucketed(cart, pays, courses)
    else:
        out = sales.build_sale_detail(cart, courses, pays, strategy)
    return wh.write(out, "dws", "dws_salecourse_detail")


def sales_mart(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_sales_mart(spark, raw_dir, work_location(spark, "sales-mart"), strategy="salted")


# ---------------------------------------------------------------- single steps

def rewrite_day(spark: SparkSession, raw_dir: str, warehouse: str, day: str) -> DataFrame:
    """Write the member detail table for all days, then rewrite one day on its own.

    Returns the whole table afterwards; the rewrite replaces only the (dt, dn)
    partitions the day holds.
    """
    wh = Warehouse(spark, warehouse)
    members, = wh.load_details(raw_dir, [S.DWD_MEMBER])
    fresh = detail.dwd_member(spark, raw_dir).where(F.col("dt") == day)
    wh.write(fresh, "dwd", S.DWD_MEMBER.name)
    return wh.read("dwd", S.DWD_MEMBER.name, members)


def partition_overwrite(spark: SparkSession, raw_dir: str) -> DataFrame:
    return rewrite_day(spark, raw_dir, work_location(spark, "partition-overwrite"), DEFAULT_REWRITE_DAY)


def json_object_filter(spark: SparkSession, raw_dir: str) -> DataFrame:
    return detail.object_lines(spark, raw_dir)


# ---------------------------------------------------------------- reference SQL

MEMBER_MART_DAY_SQL = member.day_reports_sql(DEFAULT_REWRITE_DAY)
