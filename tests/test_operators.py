"""Operators and worked cases on small hand-made rows (all values made up for the tests)."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tutorlake.functions.ipv4 import ipv4_to_long
from tutorlake.operators import sinks
from tutorlake.operators.history import merge_history
from tutorlake.operators.joins import bounded_broadcast, range_lookup
from tutorlake.operators.serving import KeyedChangelog, merge_id_sets, merge_totals
from tutorlake.plans import member
from tutorlake.plans.specs import DWD_MEMBER
from tutorlake.operators.cleanse import cleanse
from tutorlake.streaming import jobs
from tutorlake.streaming.parse import parse_quiz, parse_register


def test_masking_of_names_and_phones(spark):
    lines = spark.createDataFrame(
        [('{"uid":"2","fullname":"Alex","phone":"13812345678","password":"x"}',),
         ('{"uid":3,"fullname":"","phone":"123"}',),
         ('{"uid":4,"fullname":"Ñandú","phone":"138123456789"}',),
         ('{}',)], "line string")
    rows = {r.uid: r for r in cleanse(lines, DWD_MEMBER).collect()}
    assert (rows[2].fullname, rows[2].phone, rows[2].password) == ("Axx", "138*****5678", "******")
    assert (rows[3].fullname, rows[3].phone) == (None, None)
    assert (rows[4].fullname, rows[4].phone) == ("Ñxx", "138*****5678")
    assert rows[0].uid == 0 and rows[0].fullname is None


def test_register_parser_keeps_exactly_three_fields(spark):
    feed = spark.createDataFrame([("7\t2\tt",), ("7\t9\tt",), ("7\t1\t",), ("7\t1\tt\t",), ("",)], "value string")
    out = parse_register(feed.withColumn("arrived", F.current_timestamp())).select("app_name").collect()
    assert sorted(r.app_name for r in out) == ["APP", "Other", "PC"]


def test_mastery_worked_example(spark):
    # Two batches of answers for one user, course and point.
    feed = spark.createDataFrame(
        [("1\t2\t3\tq1\t1\tt1",), ("1\t2\t3\tq1\t0\tt2",), ("1\t2\t3\tq2\t1\tt3",), ("1\t2\t3\tq2\t1\tt4",),
         ("1\t2\t3\tq3\t0\tt0",), ("u1\t2\t3\tq3\t1\tt0",)], "value string")
    answers = parse_quiz(feed.withColumn("arrived", F.current_timestamp()))
    row = jobs.mastery(jobs.point_aggregate(answers)).first()
    assert (row.qz_sum, row.qz_count, row.qz_istrue, row.createtime) == (5, 3, 3, "t0")
    assert row.correct_rate == pytest.approx(0.6) and row.mastery_rate == pytest.approx(0.06)


def test_mastery_is_not_capped(spark):
    feed = spark.createDataFrame([(f"1\t2\t3\tq{i}\t1\tt",) for i in range(33)], "value string")
    row = jobs.mastery(jobs.point_aggregate(parse_quiz(feed.withColumn("arrived", F.current_timestamp())))).first()
    assert row.mastery_rate == pytest.approx(1.1)


def test_conversion_rates_worked_example(spark):
    totals = spark.createDataFrame([(1, 200), (2, 50), (3, 10)], "page_id int, num long")
    rows = jobs.conversion_rates(spark, totals).orderBy("page_id").collect()
    assert [r.jump_rate for r in rows] == [Decimal("100.00"), Decimal("25.00"), Decimal("20.00")]
    empty_middle = spark.createDataFrame([(1, 5)], "page_id int, num long")
    rows = jobs.conversion_rates(spark, empty_middle).orderBy("page_id").collect()
    assert [(r.num, r.jump_rate) for r in rows] == [(5, Decimal("100.00")), (0, Decimal("0.00")), (0, None)]


def _scores(spark, values):
    rows = [(i, 1, "p", "c", "pt", "s", "co", "m", "sh", "pn", v, "20190722", "webA") for i, v in enumerate(values)]
    schema = ("userid int, paperviewid int, paperviewname string, chaptername string, pointname string, "
              "sitecoursename string, coursename string, majorname string, shortname string, papername string, "
              "score decimal(4,1), dt string, dn string")
    return spark.createDataFrame(rows, schema)


def _daily(spark, rows):
    return spark.createDataFrame(
        [(1, Decimal(m), "v1", s, "9999-12-31", "webA") for m, s in rows],
        "uid int, paymoney decimal(20,4), vip_level string, start_time string, end_time string, dn string")


def test_history_merge_worked_cases(spark):
    first = member.merge_payment_history(None, _daily(spark, [("100", "2019-07-22")]))
    second = member.merge_payment_history(first, _daily(spark, [("50", "2019-07-24")]))
    got = sorted((float(r.paymoney), r.start_time, r.end_time) for r in second.collect())
    assert got == [(100.0, "2019-07-22", "2019-07-24"), (150.0, "2019-07-24", "9999-12-31")]
    again = member.merge_payment_history(second, _daily(spark, [("50", "2019-07-24")]))
    assert sorted(again.collect()) == sorted(second.collect())
    backfill = member.merge_payment_history(again, _daily(spark, [("5", "2019-07-23")]))
    got = sorted((float(r.paymoney), r.start_time, r.end_time) for r in backfill.collect())
    assert got == [(100.0, "2019-07-22", "2019-07-23"), (105.0, "2019-07-23", "2019-07-24"),
                   (155.0, "2019-07-24", "9999-12-31")]


def test_merging_a_day_again_drops_removed_payments(spark):
    def rows(*payments):
        return spark.createDataFrame(payments, "uid int, day string, money string").selectExpr(
            "uid", "cast(money as decimal(20,4)) paymoney", "'gold' vip_level", "day start_time", "'9999-12-31' end_time", "'webA' dn")

    stored = member.merge_payment_history(None, rows((1, "2019-07-22", "5"), (2, "2019-07-22", "7"), (2, "2019-07-23", "1")))
    again = member.merge_payment_history(stored, rows((1, "2019-07-22", "5")))
    rebuilt = member.merge_payment_history(None, rows((1, "2019-07-22", "5"), (2, "2019-07-23", "1")))
    assert sorted(again.collect()) == sorted(rebuilt.collect())
    emptied = member.merge_payment_history(rebuilt, rows((1, "2019-07-22", "5")).limit(0), ["2019-07-22"])
    assert [(r.uid, float(r.paymoney), r.start_time) for r in emptied.collect()] == [(2, 1.0, "2019-07-23")]


def test_merge_totals_and_id_sets(spark):
    stored = spark.createDataFrame([("a", 2), ("b", 1)], "k string, num long")
    delta = spark.createDataFrame([("b", 3), ("c", 4)], "k string, num long")
    assert sorted(tuple(r) for r in merge_totals(stored, delta, ["k"], "num").collect()) == [("a", 2), ("b", 4), ("c", 4)]
    lists = spark.createDataFrame([("a", "q1,q3")], "k string, ids string")
    events = spark.createDataFrame([("a", "q2"), ("a", "q3"), ("b", "q9")], "k string, ids string")
    out = sorted(tuple(r) for r in merge_id_sets(lists, events, ["k"], "ids", "n").collect())
    assert out == [("a", "q1,q2,q3", 3), ("b", "q9", 1)]


def test_changelog_replay_is_harmless(spark):
    table = KeyedChangelog(tempfile.mkdtemp(prefix="changelog-"), ["province"], jobs.PROVINCE_SCHEMA)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "province string, num long")
    second = spark.createDataFrame([("a", 5)], "province string, num long")
    table.upsert(first, 0)
    table.upsert(second, 1)
    table.upsert(second, 1)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 5), ("b", 2)]


def test_range_lookup_and_ipv4(spark):
    ranges = spark.createDataFrame([(167772160, 167837695, "C|0|North|x|y"), (167903232, 168034303, "C|0|South|x|y")],
                                   "ip_start long, ip_end long, region string")
    views = spark.createDataFrame([("10.0.1.1",), ("10.1.0.1",), ("10.2.0.5",), ("10.2.0.5 ",), ("300.1.1.1",), ("x",)],
                                  "ip string")
    out = {r.ip: r.province for r in jobs.with_province(views, ranges).collect()}
    assert out == {"10.0.1.1": "North", "10.1.0.1": "unknown", "10.2.0.5": "South", "10.2.0.5 ": "unknown",
                   "300.1.1.1": "unknown", "x": "unknown"}
    assert views.select(ipv4_to_long(F.lit("255.255.255.255"))).first()[0] == 4294967295


def test_bounded_broadcast_checks_size(spark):
    small = spark.range(10)
    assert "BroadcastHashJoin" in spark.range(100).join(bounded_broadcast(small, 100), "id")._jdf.queryExecution().sparkPlan().toString()
    assert bounded_broadcast(small, 5) is small


def test_read_day_prunes_partitions(spark):
    path = tempfile.mkdtemp(prefix="days-") + "/t"
    df = spark.createDataFrame([(1, "a", "20190722", "webA"), (2, "b", "20190723", "webA")],
                               "uid int, v string, dt string, dn string")
    sinks.write_partitions(df, path, ("dt", "dn"))
    day = sinks.read_day(spark, path, df.schema, "20190722", ["uid", "dt"])
    assert [tuple(r) for r in day.collect()] == [(1, "20190722")]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "ReadSchema: struct<uid:int>" in plan


def test_changelog_compaction_keeps_latest_rows(spark):
    table = KeyedChangelog(tempfile.mkdtemp(prefix="changelog-"), ["province"], jobs.PROVINCE_SCHEMA,
                           compact_every=2)
    expected = {}
    for batch in range(7):
        rows = [(f"p{batch % 3}", batch), (f"q{batch}", 100 + batch)]
        expected.update(dict(rows))
        table.upsert(spark.createDataFrame(rows, "province string, num long"), batch)
    table.upsert(spark.createDataFrame([("p0", 6), ("q6", 106)], "province string, num long"), 6)
    assert dict(tuple(r) for r in table.read(spark).collect()) == expected
    # The newest base, and the one that a replay of its batch starts from.
    assert sinks.newest_version(spark, table.base_path) == 6
    assert sinks.newest_version(spark, table.base_path, before=6) == 4
    assert sinks.newest_version(spark, table.base_path, before=4) is None


def test_partition_text_survives_a_write(spark):
    """Empty, null and odd days and tenants made up for the test come back as they were."""
    values = ["20190722", "", None, "~", "~x", "__HIVE_DEFAULT_PARTITION__", "a/b=c %"]
    df = spark.createDataFrame([(i, str(i), dt, dn) for i, (dt, dn) in enumerate((a, b) for a in values for b in values)],
                               "id int, orderid string, dt string, dn string")
    want = sorted(map(repr, df.collect()))
    path = tempfile.mkdtemp() + "/t"
    sinks.write_partitions(df, path, ("dt", "dn"))
    assert sorted(map(repr, sinks.read_partitioned(spark, path, df.schema).select(df.columns).collect())) == want
    assert sinks.read_day(spark, path, df.schema, "").count() == len(values)
    sinks.write_snapshot(df, path + "-versions", 0, ("dn",))
    stored = sinks.latest_snapshot(spark, path + "-versions", df.schema, partition_by=("dn",))
    assert sorted(map(repr, stored.select(df.columns).collect())) == want
    sinks.write_bucketed(df, "partition_text", path + "-buckets", ("dt", "dn"), "orderid", 3)
    assert sorted(map(repr, sinks.read_bucketed(spark, "partition_text", ("dt", "dn")).select(df.columns).collect())) == want
    spark.sql("DROP TABLE partition_text")
