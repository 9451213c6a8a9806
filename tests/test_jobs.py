"""End-to-end jobs: layers written and read back give the same rows as the queries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tutorlake.plans import jobs, member, sales
from helpers import assert_same_rows, data_dir, duckdb_over, rows_of_spark


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="tutorlake-wh-")


def test_member_mart_all_days_then_rerun_a_day(spark, warehouse):
    folder = data_dir("sf0.01")
    out = jobs.run_member_mart(spark, folder, warehouse)
    assert_same_rows(out, duckdb_over(folder), member.TOP3_MEMBER_PAY_SQL)
    before = rows_of_spark(jobs.stored_payment_history(spark, warehouse))
    again = jobs.run_member_mart(spark, folder, warehouse, day="20190722")
    assert_same_rows(again, duckdb_over(folder), member.TOP3_MEMBER_PAY_SQL)
    assert rows_of_spark(jobs.stored_payment_history(spark, warehouse)) == before
    assert_same_rows(jobs.stored_payment_history(spark, warehouse), duckdb_over(folder),
                     member.MEMBER_PAYMENT_HISTORY_SQL)


def test_member_mart_day_by_day_equals_all_days(spark, warehouse):
    folder = data_dir("sf0.001")
    days = sorted(r[0] for r in member.dws_member(spark, folder).select("dt").distinct().collect() if r[0])
    for day in reversed(days):
        jobs.run_member_mart(spark, folder, warehouse, day=day)
    assert_same_rows(jobs.stored_payment_history(spark, warehouse), duckdb_over(folder),
                     member.MEMBER_PAYMENT_HISTORY_SQL)


def _files(warehouse):
    """Every stored file with its time of writing."""
    return {os.path.join(root, f): os.stat(os.path.join(root, f)).st_mtime_ns
            for root, _, files in os.walk(warehouse) for f in files if f.endswith(".parquet")}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_member_mart_of_one_day_alone(spark, size):
    folder = data_dir(size)
    assert_same_rows(jobs.member_mart_day(spark, folder), duckdb_over(folder), jobs.MEMBER_MART_DAY_SQL,
                     ["report", "name", "uid", "num", "paymoney", "dt", "dn"])


def test_a_day_leaves_other_days_alone(spark, warehouse):
    folder = data_dir("sf0.001")
    jobs.run_member_mart(spark, folder, warehouse, day="20190720")
    before = {f: t for f, t in _files(warehouse).items() if "dt=" in f}
    assert before and all("dt=20190720" in f for f in before)
    for _ in range(2):  # the second run changes nothing
        jobs.run_member_mart(spark, folder, warehouse, day="20190722")
        after = _files(warehouse)
        assert all(after.get(f) == t for f, t in before.items())
        assert {f.split("dt=")[1][:8] for f in after if "dt=" in f} == {"20190720", "20190722"}
        assert_same_rows(jobs.stored_member_reports(spark, warehouse, "20190722"), duckdb_over(folder), jobs.MEMBER_MART_DAY_SQL)


@pytest.mark.parametrize("run, table", [(jobs.run_quiz_mart, "dwd/dwd_qz_chapter"), (jobs.run_sales_mart, "dwd/dwd_course_pay")])
def test_a_day_of_the_other_marts_equals_all_days(spark, run, table):
    folder, day = data_dir("sf0.001"), "20190722"
    one, every = (tempfile.mkdtemp(prefix="tutorlake-wh-") for _ in range(2))
    out = run(spark, folder, one, day=day)
    assert rows_of_spark(out) == rows_of_spark(run(spark, folder, every).where(F.col("dt") == day)) != []
    assert {f.split("dt=")[1][:8] for f in _files(os.path.join(one, table))} == {day}


@pytest.mark.parametrize("strategy", ["plain", "salted", "broadcast", "bucketed"])
def test_sales_mart(spark, warehouse, strategy):
    folder = data_dir("odd")
    out = jobs.run_sales_mart(spark, folder, warehouse, strategy=strategy)
    assert_same_rows(out, duckdb_over(folder), sales.SALE_DETAIL_SQL)


def test_rewrite_day_keeps_other_partitions(spark, warehouse):
    folder = data_dir("sf0.01")
    from tutorlake.plans.detail import DETAIL_SQL
    out = jobs.rewrite_day(spark, folder, warehouse, "20190722")
    assert_same_rows(out, duckdb_over(folder), DETAIL_SQL["dwd_member"])
    assert out.where(F.col("dt") != "20190722").count() > 0


def test_json_object_filter(spark):
    from tutorlake.plans.detail import OBJECT_LINES_SQL
    folder = data_dir("odd")
    assert_same_rows(jobs.json_object_filter(spark, folder), duckdb_over(folder), OBJECT_LINES_SQL)
