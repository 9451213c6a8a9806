"""Members over time: the payment history as of every day, and how long new members stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tutorlake.plans import detail, member
from tutorlake.plans.detail import DETAIL_SQL
from tutorlake.plans.reference import compose


# ---------------------------------------------------------------- standing

def build_vip_standing(history: DataFrame) -> DataFrame:
    """Members and the money they have paid so far, per calendar day, tenant and VIP level.

    A history row adds its member on its first day and takes it off on the day the next row starts.
    These changes are summed per day, and a running sum gives each day's standing, so no row of the
    history is repeated for the days it lasts.
    """
    rows = history.where("start_time IS NOT NULL")
    changes = rows.select("dn", "vip_level", F.inline(F.array(
        F.struct(F.to_date("start_time").alias("_day"), F.lit(1).alias("_members"), F.col("paymoney").alias("_paid")),
        F.struct(F.to_date("end_time").alias("_day"), F.lit(-1).alias("_members"), (-F.col("paymoney")).alias("_paid")))))
    days = changes.groupBy("dn", "vip_level", "_day").agg(F.sum("_members").alias("_members"), F.sum("_paid").cast("decimal(30,4)").alias("_paid"))
    last = rows.agg(F.max(F.to_date("start_time"))).scalar()
    ordered = Window.partitionBy("dn", "vip_level").orderBy("_day")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    standing = days.select(
        "dn", "vip_level", "_day", F.sum("_members").over(so_far).alias("members"), F.sum("_paid").over(so_far).cast("decimal(30,4)").alias("paymoney"),
        F.lead("_day").over(ordered).alias("_next")).withColumn("_last", last)
    until = F.least(F.coalesce(F.date_sub("_next", 1), F.col("_last")), F.col("_last"))
    return standing.where(F.col("members") > 0).where(F.col("_day") <= until).select(
        F.explode(F.sequence("_day", until)).alias("_on"), "dn", "vip_level", "members", "paymoney").select(
        F.date_format("_on", "yyyy-MM-dd").alias("day"), "dn", "vip_level", "members", "paymoney")


def vip_standing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_vip_standing(member.member_payment_history(spark, raw_dir))


# ---------------------------------------------------------------- retention

def _date(text: Column) -> Column:
    """A date written yyyyMMdd, else null."""
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))


def build_signup_retention(members: DataFrame, answers: DataFrame, pays: DataFrame) -> DataFrame:
    """Of each day's new members, how many learned and how many paid, by days since they signed up.

    Every log is first reduced to one row per member and day, partly where its rows are read.
    """
    def active(rows: DataFrame, uid: str, learned: int, paid: int) -> DataFrame:
        known = rows.select(F.col(uid).alias("uid"), "dn", _date(F.col("dt")).alias("day")).dropna().where("uid <> 0")
        return known.withColumns({"learned": F.lit(learned), "paid": F.lit(paid)})

    first = active(members, "uid", 0, 0).groupBy("uid", "dn").agg(F.min("day").alias("signup"))
    days = active(answers, "userid", 1, 0).unionByName(active(pays, "uid", 0, 1)).groupBy("uid", "dn", "day").agg(
        F.max("learned").alias("learned"), F.max("paid").alias("paid"))
    since = days.join(first, ["uid", "dn"]).withColumn("days_since", F.datediff("day", "signup")).where("days_since >= 0")
    joined = first.select("signup", "dn", F.lit(0).alias("days_since"), F.lit(0).alias("learned"), F.lit(0).alias("paid"), F.lit(1).alias("joined"))
    counts = since.select("signup", "dn", "days_since", "learned", "paid", F.lit(0).alias("joined")).unionByName(joined).groupBy(
        "signup", "dn", "days_since").agg(F.sum("learned").alias("learners"), F.sum("paid").alias("payers"), F.sum("joined").alias("joined"))
    members_of = F.max("joined").over(Window.partitionBy("signup", "dn"))
    return counts.select(F.date_format("signup", "yyyyMMdd").alias("signup_dt"), "dn", "days_since", members_of.alias("members"), "learners", "payers")


def signup_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_signup_retention(detail.dwd_member(spark, raw_dir), detail.dwd_qz_member_paper_question(spark, raw_dir),
                                  detail.dwd_pcentermempaymoney(spark, raw_dir))


# ---------------------------------------------------------------- reference SQL

VIP_STANDING_SQL = compose("""
SELECT strftime(d, '%Y-%m-%d') AS day, dn, vip_level, COUNT(*) AS members, SUM(paymoney)::DECIMAL(30,4) AS paymoney
FROM (SELECT unnest(generate_series(MIN(start_time)::DATE, MAX(start_time)::DATE, INTERVAL 1 DAY)) AS d FROM history)
JOIN history ON start_time <= strftime(d, '%Y-%m-%d') AND strftime(d, '%Y-%m-%d') < end_time
GROUP BY ALL
""", ("history", member.MEMBER_PAYMENT_HISTORY_SQL))

SIGNUP_RETENTION_SQL = compose("""
WITH activity AS (
  SELECT 'join' AS kind, uid, dn, dt FROM dwd_member
  UNION ALL SELECT 'learn', userid, dn, dt FROM dwd_qz_member_paper_question
  UNION ALL SELECT 'pay', uid, dn, dt FROM dwd_pcentermempaymoney),
known AS (SELECT DISTINCT kind, uid, dn, dt, try_strptime(dt, '%Y%m%d')::DATE AS day FROM activity
          WHERE uid <> 0 AND dn IS NOT NULL AND regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL),
firsts AS (SELECT uid, dn, MIN(day) AS signup FROM known WHERE kind = 'join' GROUP BY ALL),
sizes AS (SELECT signup, dn, COUNT(*) AS members FROM firsts GROUP BY ALL),
later AS (SELECT f.signup, f.dn, k.day - f.signup AS days_since, COUNT(*) FILTER (WHERE kind = 'learn') AS learners,
            COUNT(*) FILTER (WHERE kind = 'pay') AS payers
          FROM firsts f JOIN known k ON f.uid = k.uid AND f.dn = k.dn AND k.day >= f.signup GROUP BY ALL)
SELECT strftime(s.signup, '%Y%m%d') AS signup_dt, s.dn, l.days_since::INTEGER AS days_since, members, learners, payers
FROM later l JOIN sizes s ON l.signup = s.signup AND l.dn = s.dn
WHERE learners > 0 OR payers > 0 OR days_since = 0
""", *[(n, DETAIL_SQL[n]) for n in ("dwd_member", "dwd_qz_member_paper_question", "dwd_pcentermempaymoney")])
