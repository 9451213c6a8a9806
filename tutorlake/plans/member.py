"""Member mart: wide member rows, profiles, payment history and reports.

Inputs are the six member detail tables. ``member_wide`` is the literal join
of a day's members with registrations, ads, websites, payments and VIP levels;
registrations and payments of every day join, so repeated rows multiply.

``dws_member`` collapses that join to one profile per member, tenant and day
without building it. The wide rows of one group are the product of three
independent sets: member rows with their ads, registrations with their
websites, and payments with their VIP levels. So the group's total is the
product of the first two set sizes and the third set's money; greatest and
least VIP fields come from the third set alone; and the group's first row
(ordered by registration time, VIP id, then every further column, nulls last)
is the first row of each set on its own columns. Each set is aggregated per
member before the joins, with partial aggregation in the map tasks, so a member
holding a large share of the payments is summed where the rows are read
rather than multiplied into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tutorlake.functions.fields import decimal_value
from tutorlake.operators.history import OPEN_END, merge_history
from tutorlake.operators.ranking import report_order, top_n_per_group
from tutorlake.plans import detail
from tutorlake.plans.detail import DETAIL_SQL
from tutorlake.plans.reference import compose

MONEY = "decimal(10,4)"
TOTAL = "decimal(20,4)"

MEMBER_COLUMNS = [
    "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel", "password",
    "phone", "qq", "register", "regupdatetime", "unitname", "userip", "zipcode",
]
REGISTRATION_COLUMNS = [
    "appkey", "appregurl", "bdp_uuid", "reg_createtime", "domain", "isranreg", "regsource",
    "regsourcename",
]
SITE_COLUMNS = ["siteid", "sitename", "siteurl", "site_delete", "site_createtime", "site_creator"]
VIP_COLUMNS = [
    "vip_level", "vip_start_time", "vip_end_time", "vip_last_modify_time", "vip_max_free",
    "vip_min_free", "vip_next_level", "vip_operator",
]
WIDE_COLUMNS = [
    *MEMBER_COLUMNS[:8], "paymoney", *MEMBER_COLUMNS[8:], *REGISTRATION_COLUMNS, "adname",
    *SITE_COLUMNS, "vip_id", *VIP_COLUMNS, "dt", "dn",
]
# Aggregated over the group instead of taken from its first row.
GREATEST_VIP = ["vip_level", "vip_end_time", "vip_last_modify_time"]
LEAST_VIP = ["vip_start_time"]


# ---------------------------------------------------------------- inputs

def _registrations(regs: DataFrame) -> DataFrame:
    return regs.select(
        "uid", "dn", "appkey", "appregurl", "bdp_uuid", F.col("createtime").alias("reg_createtime"),
        "domain", "isranreg", "regsource", "regsourcename", F.col("websiteid").alias("_websiteid"),
    )


def _ads(ads: DataFrame) -> DataFrame:
    return ads.select(F.col("adid").alias("_adid"), F.col("dn").alias("_ad_dn"), "adname")


def _sites(sites: DataFrame) -> DataFrame:
    return sites.select(
        F.col("siteid"), F.col("dn").alias("_site_dn"), "sitename", "siteurl",
        F.col("delete").alias("site_delete"), F.col("createtime").alias("site_createtime"),
        F.col("creator").alias("site_creator"),
    )


def _payments(pays: DataFrame) -> DataFrame:
    return pays.select(
        "uid", "dn", decimal_value(F.col("paymoney"), 10, 4).alias("paymoney"), "vip_id",
    )


def _vips(vips: DataFrame) -> DataFrame:
    return vips.select(
        F.col("vip_id").alias("_vip_id"), F.col("dn").alias("_vip_dn"), "vip_level",
        *[F.col(c).alias(f"vip_{c}") for c in
          ("start_time", "end_time", "last_modify_time", "max_free", "min_free", "next_level", "operator")],
    )


def _members_with_ads(members: DataFrame, ads: DataFrame) -> DataFrame:
    a = _ads(ads)
    joined = members.join(a, (members["ad_id"] == a["_adid"]) & (members["dn"] == a["_ad_dn"]), "left")
    return joined.select(*MEMBER_COLUMNS, "adname", "dt", "dn")


def _registrations_with_sites(regs: DataFrame, sites: DataFrame) -> DataFrame:
    r = _registrations(regs)
    s = _sites(sites)
    joined = r.join(s, (r["_websiteid"] == s["siteid"]) & (r["dn"] == s["_site_dn"]), "left")
    return joined.select("uid", "dn", *REGISTRATION_COLUMNS, *SITE_COLUMNS)


def _payments_with_vips(pays: DataFrame, vips: DataFrame) -> DataFrame:
    p = _payments(pays)
    v = _vips(vips)
    joined = p.join(v, (p["vip_id"] == v["_vip_id"]) & (p["dn"] == v["_vip_dn"]), "left")
    return joined.select("uid", "dn", "paymoney", "vip_id", *VIP_COLUMNS)


def build_member_wide(members, regs, ads, sites, pays, vips) -> DataFrame:
    """The literal wide join: one row per member, registration and payment combination.

    The payment side is the one that can be skewed (one member may hold a large
    share of all payments), and AQE can split a skewed partition of an inner
    join but not of the unpreserved side of an outer join. So the left join is
    written as an inner join with payments plus the members that have none,
    found against each member's payment key (aggregated in the map tasks).
    """
    m = _members_with_ads(members, ads)
    r = _registrations_with_sites(regs, sites).withColumnRenamed("uid", "_r_uid").withColumnRenamed("dn", "_r_dn")
    p = _payments_with_vips(pays, vips).withColumnRenamed("uid", "_p_uid").withColumnRenamed("dn", "_p_dn")
    with_regs = m.join(r, (m["uid"] == r["_r_uid"]) & (m["dn"] == r["_r_dn"]), "left")
    paid = with_regs.join(p, (with_regs["uid"] == p["_p_uid"]) & (with_regs["dn"] == p["_p_dn"]), "inner")
    payer_keys = p.select("_p_uid", "_p_dn").distinct()
    unpaid = with_regs.join(
        payer_keys, (with_regs["uid"] == payer_keys["_p_uid"]) & (with_regs["dn"] == payer_keys["_p_dn"]), "left_anti")
    no_payment = [F.lit(None).cast(p.schema[c].dataType).alias(c) for c in ("paymoney", "vip_id", *VIP_COLUMNS)]
    unpaid = unpaid.select("*", *no_payment)
    return paid.select(*WIDE_COLUMNS).unionByName(unpaid.select(*WIDE_COLUMNS))


def _inputs(spark: SparkSession, raw_dir: str):
    return (
        detail.dwd_member(spark, raw_dir),
        detail.dwd_member_regtype(spark, raw_dir),
        detail.dwd_base_ad(spark, raw_dir),
        detail.dwd_base_website(spark, raw_dir),
        detail.dwd_pcentermempaymoney(spark, raw_dir),
        detail.dwd_vip_level(spark, raw_dir),
    )


def member_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_member_wide(*_inputs(spark, raw_dir))


# ---------------------------------------------------------------- profiles

def _first_row(columns: list[str]) -> Column:
    """Smallest row by ``columns`` in order, nulls last, as a struct (use with ``min``)."""
    parts = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    return F.min(F.struct(*parts))


def build_dws_member(members, regs, ads, sites, pays, vips) -> DataFrame:
    """One profile per (uid, dn, dt), equal to collapsing ``build_member_wide``.

    A payment total that its type cannot hold is null.
    """
    member_order = MEMBER_COLUMNS + ["adname"]
    m = _members_with_ads(members, ads).groupBy("uid", "dn", "dt").agg(
        F.count(F.lit(1)).alias("_m_rows"), _first_row(member_order).alias("_m")
    )
    reg_order = ["reg_createtime"] + [c for c in REGISTRATION_COLUMNS if c != "reg_createtime"] + SITE_COLUMNS
    r = _registrations_with_sites(regs, sites).groupBy("uid", "dn").agg(
        F.count(F.lit(1)).alias("_r_rows"), _first_row(reg_order).alias("_r")
    )
    pay_order = ["vip_id"] + [c for c in VIP_COLUMNS if c not in GREATEST_VIP + LEAST_VIP]
    p = _payments_with_vips(pays, vips).groupBy("uid", "dn").agg(
        F.sum("paymoney").alias("_money"),
        *[F.max(c).alias(c) for c in GREATEST_VIP],
        *[F.min(c).alias(c) for c in LEAST_VIP],
        _first_row(pay_order).alias("_p"),
    )
    profile = m.join(r, ["uid", "dn"], "left").join(p, ["uid", "dn"], "left")
    total = (
        F.col("_m_rows").cast("decimal(20,0)")
        * F.coalesce(F.col("_r_rows"), F.lit(1)).cast("decimal(20,0)")
        * F.coalesce(F.col("_money"), F.lit(0).cast(TOTAL))
    )
    columns = {"uid": F.col("uid"), "dn": F.col("dn"), "dt": F.col("dt"), "paymoney": total.try_cast(TOTAL)}
    for c in member_order:
        if c != "uid":
            columns[c] = F.col(f"_m.{c}")
    for c in reg_order:
        columns[c] = F.col(f"_r.{c}")
    for c in pay_order:
        columns[c] = F.col(f"_p.{c}")
    for c in GREATEST_VIP + LEAST_VIP:
        columns[c] = F.col(c)
    return profile.select(*[columns[c].alias(c) for c in WIDE_COLUMNS])


def dws_member(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_dws_member(*_inputs(spark, raw_dir))


# ---------------------------------------------------------------- payments

def build_payment_vip(pays: DataFrame, vips: DataFrame) -> DataFrame:
    v = vips.select(F.col("vip_id").alias("_vip_id"), F.col("dn").alias("_vip_dn"), "vip_level")
    joined = pays.join(v, (pays["vip_id"] == v["_vip_id"]) & (pays["dn"] == v["_vip_dn"]), "inner")
    return joined.select("uid", "paymoney", "siteid", "vip_id", "vip_level", "dt", "dn")


def payment_vip(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_payment_vip(detail.dwd_pcentermempaymoney(spark, raw_dir), detail.dwd_vip_level(spark, raw_dir))


def build_member_daily_payment(payments_with_levels: DataFrame) -> DataFrame:
    """One open history row per member, tenant and day."""
    day = F.date_format(F.try_to_timestamp(F.col("dt"), F.lit("yyyyMMdd")), "yyyy-MM-dd")
    return (
        payments_with_levels.groupBy("uid", "dn", "dt")
        .agg(
            F.sum(decimal_value(F.col("paymoney"), 10, 4)).cast(TOTAL).alias("paymoney"),
            F.max("vip_level").alias("vip_level"),
        )
        .select("uid", "paymoney", "vip_level", day.alias("start_time"),
                F.lit(OPEN_END).alias("end_time"), "dn")
    )


def member_daily_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return build_member_daily_payment(payment_vip(spark, raw_dir))


HISTORY_KEYS = ["uid", "dn"]


def merge_payment_history(history: DataFrame | None, daily: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Merge daily payment rows into the versioned history; merged days replace stored ones whole."""
    return merge_history(history, daily, HISTORY_KEYS, "start_time", "paymoney", "end_time", TOTAL, days)


def member_payment_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return merge_payment_history(None, member_daily_payment(spark, raw_dir))


# ---------------------------------------------------------------- reports

def count_members_by(profiles: DataFrame, column: str) -> DataFrame:
    """Members per ``column``, day and tenant; a null value is its own group."""
    return profiles.groupBy(column, "dt", "dn").agg(F.count(F.lit(1)).alias("num")).select(column, "num", "dt", "dn")


COUNT_REPORTS = {
    "ads_register_appregurlnum": "appregurl",
    "ads_register_sitenamenum": "sitename",
    "ads_register_regsourcenamenum": "regsourcename",
    "ads_register_adnamenum": "adname",
    "ads_register_memberlevelnum": "memberlevel",
    "ads_register_viplevelnum": "vip_level",
}

TOP3_COLUMNS = [
    "uid", "memberlevel", "register", "appregurl", "regsourcename", "adname", "sitename",
    "vip_level", "paymoney", "rownum", "dt", "dn",
]


def build_top3_member_pay(profiles: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest payers per tenant, member level and day."""
    money = profiles.withColumn("paymoney", F.col("paymoney").try_cast(MONEY))
    ranked = top_n_per_group(
        money, ["dn", "memberlevel", "dt"],
        [F.col("paymoney").desc_nulls_last(), F.col("uid").asc_nulls_last()], n, "rownum",
    )
    return ranked.select(*TOP3_COLUMNS)


def members_by_regurl(spark: SparkSession, raw_dir: str) -> DataFrame:
    return count_members_by(dws_member(spark, raw_dir), "appregurl")


def members_by_site(spark: SparkSession, raw_dir: str) -> DataFrame:
    return count_members_by(dws_member(spark, raw_dir), "sitename")


def members_by_regsource(spark: SparkSession, raw_dir: str) -> DataFrame:
    return count_members_by(dws_member(spark, raw_dir), "regsourcename")


def members_by_ad(spark: SparkSession, raw_dir: str) -> DataFrame:
    return count_members_by(dws_member(spark, raw_dir), "adname")


def members_by_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    return count_members_by(dws_member(spark, raw_dir), "memberlevel")


def members_by_vip_level(spark: SparkSession, raw_dir: str) -> DataFrame:
    return count_members_by(dws_member(spark, raw_dir), "vip_level")


def top3_member_pay(spark: SparkSession, raw_dir: str) -> DataFrame:
    return report_order(build_top3_member_pay(dws_member(spark, raw_dir)), "memberlevel", "rownum", "dn", "dt")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables; the member profile is computed the
# long way, by building every wide row and picking the first row per group.

_MEMBER_DETAIL = tuple(
    (name, DETAIL_SQL[name])
    for name in ("dwd_member", "dwd_member_regtype", "dwd_base_ad", "dwd_base_website",
                 "dwd_pcentermempaymoney", "dwd_vip_level")
)

_MEMBER_WIDE = """
SELECT m.uid, m.ad_id, m.fullname, m.iconurl, m.lastlogin, m.mailaddr, m.memberlevel, m.password,
  TRY_CAST(p.paymoney AS DECIMAL(10,4)) AS paymoney, m.phone, m.qq, m.register, m.regupdatetime,
  m.unitname, m.userip, m.zipcode, r.appkey, r.appregurl, r.bdp_uuid, r.createtime AS reg_createtime,
  r.domain, r.isranreg, r.regsource, r.regsourcename, a.adname, w.siteid, w.sitename, w.siteurl,
  w."delete" AS site_delete, w.createtime AS site_createtime, w.creator AS site_creator, p.vip_id,
  v.vip_level, v.start_time AS vip_start_time, v.end_time AS vip_end_time,
  v.last_modify_time AS vip_last_modify_time, v.max_free AS vip_max_free, v.min_free AS vip_min_free,
  v.next_level AS vip_next_level, v.operator AS vip_operator, m.dt, m.dn
FROM dwd_member m
LEFT JOIN dwd_member_regtype r ON m.uid = r.uid AND m.dn = r.dn
LEFT JOIN dwd_base_ad a ON m.ad_id = a.adid AND m.dn = a.dn
LEFT JOIN dwd_base_website w ON r.websiteid = w.siteid AND m.dn = w.dn
LEFT JOIN dwd_pcentermempaymoney p ON m.uid = p.uid AND m.dn = p.dn
LEFT JOIN dwd_vip_level v ON p.vip_id = v.vip_id AND m.dn = v.dn
"""

_FIRST_ROW_ORDER = ", ".join(
    f"{c} NULLS LAST" for c in [
        "reg_createtime", "vip_id", "uid", "ad_id", "fullname", "iconurl", "lastlogin", "mailaddr",
        "memberlevel", "password", "phone", "qq", "register", "regupdatetime", "unitname", "userip",
        "zipcode", "appkey", "appregurl", "bdp_uuid", "domain", "isranreg", "regsource",
        "regsourcename", "adname", "siteid", "sitename", "siteurl", "site_delete", "site_createtime",
        "site_creator", "vip_max_free", "vip_min_free", "vip_next_level", "vip_operator",
    ]
)

_DWS_MEMBER = f"""
WITH totals AS (
  SELECT uid, dn, dt, COALESCE(SUM(paymoney), 0)::DECIMAL(20,4) AS total,
    MAX(vip_level) AS top_level, MIN(vip_start_time) AS first_start, MAX(vip_end_time) AS last_end,
    MAX(vip_last_modify_time) AS last_modify
  FROM member_wide GROUP BY uid, dn, dt
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid, dn, dt ORDER BY {_FIRST_ROW_ORDER}) AS rn
    FROM member_wide) WHERE rn = 1
)
SELECT f.uid, f.ad_id, f.fullname, f.iconurl, f.lastlogin, f.mailaddr, f.memberlevel, f.password,
  t.total AS paymoney, f.phone, f.qq, f.register, f.regupdatetime, f.unitname, f.userip, f.zipcode,
  f.appkey, f.appregurl, f.bdp_uuid, f.reg_createtime, f.domain, f.isranreg, f.regsource,
  f.regsourcename, f.adname, f.siteid, f.sitename, f.siteurl, f.site_delete, f.site_createtime,
  f.site_creator, f.vip_id, t.top_level AS vip_level, t.first_start AS vip_start_time,
  t.last_end AS vip_end_time, t.last_modify AS vip_last_modify_time, f.vip_max_free, f.vip_min_free,
  f.vip_next_level, f.vip_operator, f.dt, f.dn
FROM firsts f JOIN totals t
  ON f.uid IS NOT DISTINCT FROM t.uid AND f.dn IS NOT DISTINCT FROM t.dn AND f.dt IS NOT DISTINCT FROM t.dt
"""

_PAYMENT_VIP = """
SELECT p.uid, p.paymoney, p.siteid, p.vip_id, v.vip_level, p.dt, p.dn
FROM dwd_pcentermempaymoney p JOIN dwd_vip_level v ON p.vip_id = v.vip_id AND p.dn = v.dn
"""

_MEMBER_DAILY_PAYMENT = """
SELECT uid, SUM(TRY_CAST(paymoney AS DECIMAL(10,4)))::DECIMAL(20,4) AS paymoney,
  MAX(vip_level) AS vip_level, strftime(try_strptime(dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
  '9999-12-31' AS end_time, dn
FROM payment_vip GROUP BY uid, dn, dt
"""

_MEMBER_PAYMENT_HISTORY = """
SELECT uid,
  (SUM(COALESCE(paymoney, 0)) OVER (PARTITION BY uid, dn ORDER BY start_time
     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(20,4) AS paymoney,
  vip_level, start_time,
  LEAD(start_time, 1, '9999-12-31') OVER (PARTITION BY uid, dn ORDER BY start_time) AS end_time, dn
FROM member_daily_payment
"""

_TOP3_MEMBER_PAY = """
SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
  rownum, dt, dn
FROM (
  SELECT *, row_number() OVER (PARTITION BY dn, memberlevel, dt
    ORDER BY paymoney DESC NULLS LAST, uid ASC NULLS LAST)::INTEGER AS rownum
  FROM (SELECT * REPLACE (TRY_CAST(paymoney AS DECIMAL(10,4)) AS paymoney) FROM dws_member)
) WHERE rownum <= 3
"""


def _count_by(column: str) -> str:
    return f"SELECT {column}, COUNT(*) AS num, dt, dn FROM dws_member GROUP BY {column}, dt, dn"


_WIDE_STEPS = (*_MEMBER_DETAIL, ("member_wide", _MEMBER_WIDE))
_PROFILE_STEPS = (*_WIDE_STEPS, ("dws_member", _DWS_MEMBER))
_PAYMENT_STEPS = (*_MEMBER_DETAIL, ("payment_vip", _PAYMENT_VIP))

MEMBER_WIDE_SQL = compose(_MEMBER_WIDE, *_MEMBER_DETAIL)
DWS_MEMBER_SQL = compose(_DWS_MEMBER, *_WIDE_STEPS)
PAYMENT_VIP_SQL = compose(_PAYMENT_VIP, *_MEMBER_DETAIL)
MEMBER_DAILY_PAYMENT_SQL = compose(_MEMBER_DAILY_PAYMENT, *_PAYMENT_STEPS)
MEMBER_PAYMENT_HISTORY_SQL = compose(
    _MEMBER_PAYMENT_HISTORY, *_PAYMENT_STEPS, ("member_daily_payment", _MEMBER_DAILY_PAYMENT)
)
MEMBERS_BY_REGURL_SQL = compose(_count_by("appregurl"), *_PROFILE_STEPS)
MEMBERS_BY_SITE_SQL = compose(_count_by("sitename"), *_PROFILE_STEPS)
MEMBERS_BY_REGSOURCE_SQL = compose(_count_by("regsourcename"), *_PROFILE_STEPS)
MEMBERS_BY_AD_SQL = compose(_count_by("adname"), *_PROFILE_STEPS)
MEMBERS_BY_LEVEL_SQL = compose(_count_by("memberlevel"), *_PROFILE_STEPS)
MEMBERS_BY_VIP_LEVEL_SQL = compose(_count_by("vip_level"), *_PROFILE_STEPS)
TOP3_MEMBER_PAY_SQL = compose(_TOP3_MEMBER_PAY, *_PROFILE_STEPS)


def day_reports_sql(day: str) -> str:
    """The seven reports of one day, stacked."""
    counts = [
        f"SELECT '{report}' AS report, {column} AS name, NULL::INTEGER AS uid, COUNT(*) AS num, "
        f"NULL::DECIMAL(10,4) AS paymoney, dt, dn FROM day_members GROUP BY {column}, dt, dn"
        for report, column in [
            ("members_by_regurl", "appregurl"), ("members_by_site", "sitename"), ("members_by_regsource", "regsourcename"),
            ("members_by_ad", "adname"), ("members_by_level", "memberlevel"), ("members_by_vip_level", "vip_level")]
    ]
    top = (f"SELECT 'top3_member_pay' AS report, memberlevel AS name, uid, rownum::BIGINT AS num, paymoney, dt, dn "
           f"FROM top3 WHERE dt = '{day}'")
    return compose(" UNION ALL ".join([*counts, top]), *_PROFILE_STEPS, ("top3", _TOP3_MEMBER_PAY),
                   ("day_members", f"SELECT * FROM dws_member WHERE dt = '{day}'"))
