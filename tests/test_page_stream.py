"""The page job where the planner sends no table whole to every task, as with a large feed."""

import json

import pytest

from tutorlake.streaming import queries as Q

# Made up for the test: page, address and the hour it was seen.
VIEWS = [(1, "10.0.0.1", 1), (1, "10.0.0.2", 2), (1, "10.9.0.1", 3), (2, "10.0.0.1", 4), (2, "11.0.0.1", 5), (7, "10.0.0.3", 6)]


@pytest.fixture()
def page_tables(spark, tmp_path):
    rows = [(json.dumps({"ip": ip, "last_page_id": page - 1, "page_id": page, "next_page_id": page + 1}), f"2019-07-20 0{hour}:00:00")
            for page, ip, hour in VIEWS]
    feed = spark.createDataFrame(rows, "value string, arrived string").selectExpr("value", "cast(arrived as timestamp_ntz) AS arrived")
    feed.write.parquet(str(tmp_path / "page_feed.parquet"))
    ranges = [(10 << 24, (10 << 24) + 255, "Freeland|0|Millbrook|x|0"), (11 << 24, (11 << 24) + 255, "Freeland|0|Eastmere|x|0")]
    spark.createDataFrame(ranges, "ip_start long, ip_end long, region string").write.parquet(str(tmp_path / "ip_ranges.parquet"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def _rows(df):
    return sorted(tuple(None if v is None else str(v) for v in row) for row in df.collect())


def test_funnel(spark, page_tables):
    assert _rows(Q.page_conversion_rate(spark, page_tables)) == [("1", "3", "100.00"), ("2", "2", "66.67"), ("3", "0", "0.00")]


def test_whole_job(spark, page_tables):
    assert _rows(Q.page_stream(spark, page_tables)) == [("0", "1", "2", "3"), ("1", "2", "3", "2"), ("6", "7", "8", "1")]


def test_jumps(spark, page_tables):
    jumps = Q.page_jump_counts(spark, page_tables)
    assert jumps.columns == ["last_page_id", "page_id", "next_page_id", "num"]
    assert _rows(jumps) == [("0", "1", "2", "3"), ("1", "2", "3", "2"), ("6", "7", "8", "1")]


def test_top_provinces(spark, page_tables):
    assert _rows(Q.province_top3(spark, page_tables)) == [("Eastmere", "1"), ("Millbrook", "4"), ("unknown", "1")]


def test_province_totals(spark, page_tables):
    assert _rows(Q.province_visit_totals(spark, page_tables)) == [("Eastmere", "1"), ("Millbrook", "4"), ("unknown", "1")]
