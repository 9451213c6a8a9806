"""Values at the edge of what a pattern or a join accepts."""

from pyspark.sql import functions as F

from tutorlake.functions.ipv4 import _DOTTED_QUAD
from tutorlake.functions.fields import _WHOLE_NUMBER
from tutorlake.plans.sales import build_course_cart_share


def test_a_final_newline_is_not_part_of_a_number_or_address(spark):
    rows = spark.createDataFrame([("12", "10.0.0.1"), ("12\n", "10.0.0.1\n")], "number string, ip string")
    got = rows.select(F.col("number").rlike(_WHOLE_NUMBER), F.col("ip").rlike(_DOTTED_QUAD)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_cart_share_keeps_lines_without_day_or_tenant(spark):
    cart = spark.createDataFrame([(1, None, "webA"), (1, None, "webA"), (2, None, "webA"), (2, "20190722", None)],
                                 "courseid int, dt string, dn string")
    got = {(r.courseid, r.dt, r.dn): (r.lines, float(r.share)) for r in build_course_cart_share(cart).collect()}
    assert got == {(1, None, "webA"): (2, 0.6667), (2, None, "webA"): (1, 0.3333), (2, "20190722", None): (1, 1.0)}
