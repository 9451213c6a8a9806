"""Physical plans of the batch queries: no Python UDFs, no cartesian or nested-loop joins."""

import pytest

from tutorlake.plans import detail, member, sales
from tutorlake.streaming import jobs as stream_jobs
from tutorlake.streaming import queries as streams
from helpers import data_dir

QUERIES = {
    "dwd_qz_member_paper_question": detail.dwd_qz_member_paper_question,
    "member_wide": member.member_wide,
    "dws_member": member.dws_member,
    "member_payment_history": member.member_payment_history,
    "top3_member_pay": member.top3_member_pay,
    "sale_detail": sales.sale_detail,
    "sale_detail_salted": sales.sale_detail_salted,
    "sale_detail_broadcast": sales.sale_detail_broadcast,
    "course_cart_share": sales.course_cart_share,
    "parse_page_feed": streams.parse_page_feed,
    "page_view_province": streams.page_view_province,
    "point_distinct_questions_approx": streams.point_distinct_questions_approx,
}

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm_with_equi_joins(spark, name):
    df = QUERIES[name](spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_stream_definitions_stay_in_the_jvm(spark):
    feed = streams.parse_quiz_feed(spark, data_dir("sf0.001"))
    for df in (stream_jobs.mastery(stream_jobs.point_aggregate(feed)),
               stream_jobs.question_history(stream_jobs.point_aggregate(feed))):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not any(operator in plan for operator in FORBIDDEN)


def test_clustered_table_is_joined_and_summed_where_it_lies(spark):
    from pyspark.sql import functions as F
    from tutorlake.operators.sinks import store_clustered
    rows = spark.range(1000).selectExpr("id % 3 AS tenant", "id % 50 AS learner", "id AS item")
    counts = store_clustered(rows, "counts", "tenant", "learner")
    abilities = rows.select("tenant", "learner").distinct().withColumn("value", F.lit(1))
    sums = counts.join(abilities.hint("merge"), ["tenant", "learner"]).groupBy("tenant", "learner").agg(F.sum("value").alias("n"))
    assert sums.agg(F.sum("n")).first()[0] == 1000
    plan = sums._jdf.queryExecution().executedPlan().toString()
    joined = plan[plan.index("SortMergeJoin"):]
    assert "Exchange" not in plan[:plan.index("SortMergeJoin")] and "Bucketed: true" in joined
    assert joined.index("Bucketed: true") < joined.index("Exchange")


def test_difficulty_passes_do_not_shuffle_the_answers(spark, monkeypatch):
    from pyspark.sql import functions as F
    from tutorlake.operators import difficulty
    passes, stepped = [], difficulty._stepped

    def noted(counts, own, other, group, side):
        passes.append(counts.join(own.hint("merge"), [group, "learner"])._jdf.queryExecution().executedPlan().toString() if side == 1 else "")
        return stepped(counts, own, other, group, side)

    monkeypatch.setattr(difficulty, "_stepped", noted)
    answers = spark.range(200).selectExpr("'a' AS tenant", "id % 20 AS learner", "id % 7 AS item", "id % 3 = 0 AS good")
    fitted = difficulty.item_difficulties(answers, "learner", "item", "tenant", F.col("good")).collect()
    assert len(fitted) == 7 and sum(r.answers for r in fitted) == 200
    assert all("Bucketed: true" in plan for plan in passes if plan)
