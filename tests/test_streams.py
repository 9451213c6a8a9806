"""Stream results (run as real streams over a replayed feed) against reference SQL."""

import pytest
from pyspark.sql import functions as F

from tutorlake.streaming import queries as Q
from helpers import assert_same_rows, data_dir, duckdb_over

BATCH_CASES = {
    "parse_register_feed": (Q.parse_register_feed, Q.PARSE_REGISTER_FEED_SQL),
    "parse_quiz_feed": (Q.parse_quiz_feed, Q.PARSE_QUIZ_FEED_SQL),
    "parse_page_feed": (Q.parse_page_feed, Q.PARSE_PAGE_FEED_SQL),
    "page_view_province": (Q.page_view_province, Q.PAGE_VIEW_PROVINCE_SQL),
    "topic_publish": (Q.topic_publish, Q.TOPIC_PUBLISH_SQL),
}

STREAM_CASES = {
    "register_running_total": (Q.register_running_total, Q.REGISTER_RUNNING_TOTAL_SQL),
    "register_closed_windows": (Q.register_closed_windows, Q.REGISTER_CLOSED_WINDOWS_SQL),
    "register_batch_totals": (Q.register_batch_totals, Q.REGISTER_BATCH_TOTALS_SQL),
    "register_sliding_count": (Q.register_sliding_count, Q.REGISTER_SLIDING_COUNT_SQL),
    "point_question_history": (Q.point_question_history, Q.POINT_QUESTION_HISTORY_SQL),
    "point_mastery": (Q.point_mastery, Q.POINT_MASTERY_SQL),
    "stream_resume": (Q.stream_resume, Q.POINT_MASTERY_SQL),
    "page_jump_counts": (Q.page_jump_counts, Q.PAGE_JUMP_COUNTS_SQL),
    "page_conversion_rate": (Q.page_conversion_rate, Q.PAGE_CONVERSION_RATE_SQL),
    "province_visit_totals": (Q.province_visit_totals, Q.PROVINCE_VISIT_TOTALS_SQL),
    "province_top3": (Q.province_top3, Q.PROVINCE_TOP3_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(BATCH_CASES))
def test_batch_feed_query(spark, size, name):
    folder = data_dir(size)
    query, sql = BATCH_CASES[name]
    assert_same_rows(query(spark, folder), duckdb_over(folder), sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_final_table(spark, name):
    folder = data_dir("odd")
    query, sql = STREAM_CASES[name]
    assert_same_rows(query(spark, folder), duckdb_over(folder), sql)


def test_approx_distinct_questions_within_ten_percent(spark):
    folder = data_dir("odd")
    approx = Q.point_distinct_questions_approx(spark, folder)
    exact = Q.parse_quiz_feed(spark, folder).groupBy("userid", "courseid", "pointid").agg(
        F.countDistinct("questionid").alias("exact"))
    joined = approx.join(exact, ["userid", "courseid", "pointid"], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_questions").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("approx_questions") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.1
    assert joined.where((F.col("exact") == 1) & (F.col("approx_questions") != 1.0)).count() == 0


def test_replay_writes_a_slice_with_several_tasks(spark):
    from pathlib import Path
    from tutorlake.sources.topics import arrival_slices
    from tutorlake.streaming import jobs
    records = Q.raw.feed(spark, data_dir("odd"), "register_feed").repartition(4)
    assert sum(part.count() for part in arrival_slices(records, 3)) == records.count()
    locations = Q.replay_feed(spark, records, "register_feed", Q._catch_up(jobs.start_register_stream))
    files = list((Path(locations.serving.removeprefix("file:")).parent / "topics" / "register_feed").glob("*.parquet"))
    assert len(files) >= 8
    assert_same_rows(jobs.RegisterTables(locations).totals.read(spark), duckdb_over(data_dir("odd")), Q.REGISTER_RUNNING_TOTAL_SQL)


def test_closed_windows_are_final_counts(spark):
    from tutorlake.streaming import jobs
    folder = data_dir("odd")
    locations = Q.replay_feed(spark, Q.raw.feed(spark, folder, "register_feed"), "register_feed",
                              Q._catch_up(jobs.start_register_stream))
    tables = jobs.RegisterTables(locations)
    closed = tables.closed_windows.read(spark)
    every = tables.windows.read(spark)
    assert closed.count() > 0
    assert closed.exceptAll(every).count() == 0
    latest_end = every.agg(F.max("window_end")).first()[0]
    assert closed.where(F.col("window_end") > latest_end).count() == 0


@pytest.mark.parametrize("slices", [1, 5])
def test_batch_sizes_and_restarts_change_no_registration_table(spark, capfd, slices):
    from tutorlake.streaming import jobs
    folder = data_dir("odd")
    tables = Q._register_run(spark, folder, "totals", "closed_windows", "steps", slices=slices)
    con = duckdb_over(folder)
    assert_same_rows(tables.closed_windows.read(spark), con, Q.REGISTER_CLOSED_WINDOWS_SQL,
                     ["window_start", "window_end", "app_name", "num"])
    totals = jobs.totals_after_steps(tables.steps.read(spark))
    assert_same_rows(totals, con, Q.REGISTER_BATCH_TOTALS_SQL, ["batch_end", "app_name", "num"])
    last = totals.agg(F.max("batch_end")).first()[0]
    final = {r.app_name: r.num for r in tables.totals.read(spark).collect()}
    assert {r.app_name: r.num for r in totals.where(F.col("batch_end") == last).collect()} == final
    shown = [line for line in capfd.readouterr().err.splitlines() if "registrations after batch" in line]
    assert len(shown) >= slices and all(f"{name} {num}" in shown[-1] for name, num in final.items())


def test_totals_continue_over_days_and_silent_platforms(spark):
    from tutorlake.streaming import jobs
    rows = [("2019-07-20 23:59:58", "PC"), ("2019-07-20 23:59:59", "PC"), ("2019-07-21 00:00:00", "APP"), ("2019-07-23 10:00:02", "PC")]
    feed = spark.createDataFrame(rows, "arrived string, app_name string").withColumn("arrived", F.col("arrived").cast("timestamp"))
    counts = jobs.step_counts(feed)
    got = sorted((str(r.batch_end), r.app_name, r.num) for r in jobs.totals_after_steps(counts.unionByName(counts.limit(0))).collect())
    assert got == [("2019-07-21 00:00:00", "PC", 2), ("2019-07-21 00:00:03", "APP", 1), ("2019-07-21 00:00:03", "PC", 2),
                   ("2019-07-23 10:00:03", "APP", 1), ("2019-07-23 10:00:03", "PC", 3)]
