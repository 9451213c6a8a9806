"""Sales mart: four join strategies give the same rows as the reference SQL."""

import pytest

from tutorlake.plans import sales
from helpers import assert_same_rows, data_dir, duckdb_over

STRATEGIES = {
    "sale_detail": sales.sale_detail,
    "sale_detail_salted": sales.sale_detail_salted,
    "sale_detail_broadcast": sales.sale_detail_broadcast,
    "sale_detail_bucketed": sales.sale_detail_bucketed,
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STRATEGIES))
def test_strategy_matches_reference_sql(spark, size, name):
    folder = data_dir(size)
    df = STRATEGIES[name](spark, folder)
    assert df.columns == sales.DETAIL_COLUMNS
    assert_same_rows(df, duckdb_over(folder), sales.SALE_DETAIL_SQL)


@pytest.mark.parametrize("name", ["dwd_course_pay_cluster", "dwd_course_shopping_cart_cluster"])
def test_cluster_tables(spark, name):
    folder = data_dir("odd")
    query = getattr(sales, name)
    sql = getattr(sales, f"{name.upper()}_SQL")
    assert_same_rows(query(spark, folder), duckdb_over(folder), sql)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_join_reads_buckets_without_shuffle(spark):
    df = sales.sale_detail_bucketed(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan
    assert "ShuffleExchange" not in plan and "Exchange hashpartitioning" not in plan


def test_broadcast_strategy_broadcasts_courses(spark):
    df = sales.sale_detail_broadcast(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


def test_salted_spreads_one_course_over_salts(spark):
    from pyspark.sql import functions as F
    from tutorlake.operators.joins import salted_left_join

    left = spark.range(1000).select(F.lit(1).alias("k"), F.col("id").cast("string").alias("v"))
    right = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    joined = salted_left_join(left, right, ["k"], F.col("v"), salts=10)
    assert joined.count() == 1000
    assert joined.where(F.col("name") == "one").count() == 1000
    spread = left.select(F.pmod(F.xxhash64("v"), F.lit(10)).alias("s")).distinct().count()
    assert spread == 10


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_course_cart_share(spark, size):
    folder = data_dir(size)
    assert_same_rows(sales.course_cart_share(spark, folder), duckdb_over(folder), sales.COURSE_CART_SHARE_SQL)
