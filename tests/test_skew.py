"""Skewed keys are split across tasks (values are made up for the test)."""

from pyspark.sql import functions as F

from tutorlake.plans import member

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _with_conf(spark, conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    return old


def _restore(spark, old):
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _inputs(spark):
    members = spark.range(200).select(
        F.col("id").cast("int").alias("uid"), F.lit(1).alias("ad_id"), *[F.lit("x").alias(c) for c in (
            "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password", "phone", "qq", "register",
            "regupdatetime", "unitname", "userip", "zipcode")], F.lit("20190722").alias("dt"), F.lit("webA").alias("dn"))
    regs = spark.createDataFrame([], "uid int, dn string, appkey string, appregurl string, bdp_uuid string, "
                                     "createtime string, domain string, isranreg string, regsource string, "
                                     "regsourcename string, websiteid int")
    ads = spark.createDataFrame([], "adid int, adname string, dn string")
    sites = spark.createDataFrame([], "siteid int, sitename string, siteurl string, delete int, createtime string, "
                                      "creator string, dn string")
    # Member 7 holds most payments.
    pays = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise((F.col("id") % 200).cast("int")).alias("uid"),
        F.lit("1.5").alias("paymoney"), F.lit(1).alias("siteid"), F.lit(1).alias("vip_id"),
        F.lit("20190722").alias("dt"), F.lit("webA").alias("dn"))
    vips = spark.createDataFrame([(1, "gold", "a", "b", "c", "d", "e", "f", "g", "webA")],
                                 "vip_id int, vip_level string, start_time string, end_time string, "
                                 "last_modify_time string, max_free string, min_free string, next_level string, "
                                 "operator string, dn string")
    return members, regs, ads, sites, pays, vips


def test_member_wide_splits_a_member_with_most_payments(spark):
    old = _with_conf(spark, SKEW_CONF)
    try:
        wide = member.build_member_wide(*_inputs(spark))
        rows = wide.groupBy("uid").count().where("uid = 7").first()
        assert rows["count"] == 16000
        assert wide.count() == 20000 + 159  # payments, plus the members that have none
        wide.collect()
        plan = wide._jdf.queryExecution().executedPlan().toString()
    finally:
        _restore(spark, old)
    assert "isSkew=true" in plan or "skew=true" in plan


def test_profile_sums_hot_member_in_partial_aggregates(spark):
    profile = member.build_dws_member(*_inputs(spark))
    hot = profile.where("uid = 7").first()
    assert float(hot.paymoney) == 1.5 * 16000
    plan = profile._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in plan
