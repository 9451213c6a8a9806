"""Orders and members followed over all days, against their reference SQL and in worked cases."""

import pytest
from pyspark.sql import functions as F

from tutorlake.plans import cohorts, orders
from helpers import assert_same_rows, data_dir, duckdb_over

CASES = {
    "order_settlement": (orders.order_settlement, orders.ORDER_SETTLEMENT_SQL,
                         ["orderid", "dn", "cart_rows", "payments", "sellmoney", "paymoney", "cart_dt", "pay_dt", "status"]),
    "course_revenue": (orders.course_revenue, orders.COURSE_REVENUE_SQL, ["courseid", "orders", "paid_orders", "revenue", "dt", "dn"]),
    "course_companions": (orders.course_companions, orders.COURSE_COMPANIONS_SQL,
                          ["courseid", "dn", "rownum", "companionid", "orders", "overlap"]),
    "vip_standing": (cohorts.vip_standing, cohorts.VIP_STANDING_SQL, ["day", "dn", "vip_level", "members", "paymoney"]),
    "signup_retention": (cohorts.signup_retention, cohorts.SIGNUP_RETENTION_SQL,
                         ["signup_dt", "dn", "days_since", "members", "learners", "payers"]),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_over_time(spark, size, name):
    folder = data_dir(size)
    query, sql, columns = CASES[name]
    got = query(spark, folder)
    if name == "course_revenue":  # shares are summed in any order
        got, sql = got.withColumn("revenue", F.round("revenue", 4)), f"SELECT * REPLACE (round(revenue, 4) AS revenue) FROM ({sql})"
    assert_same_rows(got, duckdb_over(folder), sql, columns)


def test_a_large_order_has_all_its_pairs(spark):
    """A made-up order of 400 courses beside small ones."""
    rows = [("big", c) for c in range(1, 401)] + [("a", 7), ("a", 9), ("b", 7), ("b", 9), ("b", 9), ("c", 0), ("c", 7), (None, 1)]
    cart = spark.createDataFrame(rows, "orderid string, courseid int").withColumn("dn", F.lit("webA"))
    got = orders.build_course_companions(cart)
    assert got.count() == 1200
    assert [(r.companionid, r.orders, r.overlap) for r in got.where("courseid = 9").orderBy("rownum").collect()] == [
        (7, 3, 3 / 4), (1, 1, 1 / 3), (2, 1, 1 / 3)]


def test_revenue_adds_up_to_the_payments_of_orders_with_a_cart(spark):
    cart = spark.createDataFrame([(1, "a", "10", "1"), (2, "a", "30", "1"), (2, "a", "30", "1"), (3, "b", None, "1"), (0, "b", "-5", "2"), (1, "c", "9", "2")],
                                 "courseid int, orderid string, sellmoney string, dt string").withColumns(
        {"sellmoney": F.col("sellmoney").cast("decimal(10,4)"), "dn": F.lit("webA")})
    pays = spark.createDataFrame([("a", "40", "1"), ("a", "40", "2"), ("b", "7", "3"), ("z", "99", "1")], "orderid string, paymoney string, dt string").withColumns(
        {"paymoney": F.col("paymoney").cast("decimal(10,4)"), "dn": F.lit("webA")})
    got = {(r.courseid, r.dt): (r.orders, r.paid_orders, r.revenue) for r in orders.build_course_revenue(cart, pays).collect()}
    assert got == {(1, "1"): (1, 1, 20.0), (2, "1"): (1, 1, 60.0), (3, "1"): (1, 1, 3.5), (0, "2"): (1, 1, 3.5), (1, "2"): (1, 0, 0.0)}


def test_standing_between_payments(spark):
    history = spark.createDataFrame(
        [(1, "5", "gold", "2019-07-15", "2019-07-18"), (1, "9", "ruby", "2019-07-18", "9999-12-31"), (2, "1", None, "2019-07-16", "9999-12-31"),
         (3, "4", "gold", None, "9999-12-31")], "uid int, paymoney string, vip_level string, start_time string, end_time string").withColumns(
        {"paymoney": F.col("paymoney").cast("decimal(20,4)"), "dn": F.lit("webA")})
    got = sorted((r.day[-2:], str(r.vip_level), r.members, int(r.paymoney)) for r in cohorts.build_vip_standing(history).collect())
    assert got == [("15", "gold", 1, 5), ("16", "None", 1, 1), ("16", "gold", 1, 5), ("17", "None", 1, 1), ("17", "gold", 1, 5),
                   ("18", "None", 1, 1), ("18", "ruby", 1, 9)]
