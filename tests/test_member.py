"""Member mart queries against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from tutorlake.plans import member
from helpers import assert_same_rows, data_dir, duckdb_over

CASES = {
    "member_wide": (member.member_wide, member.MEMBER_WIDE_SQL),
    "dws_member": (member.dws_member, member.DWS_MEMBER_SQL),
    "payment_vip": (member.payment_vip, member.PAYMENT_VIP_SQL),
    "member_daily_payment": (member.member_daily_payment, member.MEMBER_DAILY_PAYMENT_SQL),
    "member_payment_history": (member.member_payment_history, member.MEMBER_PAYMENT_HISTORY_SQL),
    "members_by_regurl": (member.members_by_regurl, member.MEMBERS_BY_REGURL_SQL),
    "members_by_site": (member.members_by_site, member.MEMBERS_BY_SITE_SQL),
    "members_by_regsource": (member.members_by_regsource, member.MEMBERS_BY_REGSOURCE_SQL),
    "members_by_ad": (member.members_by_ad, member.MEMBERS_BY_AD_SQL),
    "members_by_level": (member.members_by_level, member.MEMBERS_BY_LEVEL_SQL),
    "members_by_vip_level": (member.members_by_vip_level, member.MEMBERS_BY_VIP_LEVEL_SQL),
    "top3_member_pay": (member.top3_member_pay, member.TOP3_MEMBER_PAY_SQL),
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_member_query(spark, size, name):
    folder = data_dir(size)
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder), duckdb_over(folder), sql)


def test_a_total_too_large_for_its_type_is_null(spark):
    members, regs, ads, sites, pays, vips = member._inputs(spark, data_dir("sf0.001"))

    def repeated(df):
        one = df.limit(1).withColumns({"uid": F.lit(0), "dn": F.lit("webA")})
        return one.withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("nth")

    pays = repeated(pays).withColumn("paymoney", F.lit("999999").cast(pays.schema["paymoney"].dataType))
    rows = member.build_dws_member(repeated(members), repeated(regs), ads, sites, pays, vips).collect()
    assert [(r.uid, r.paymoney) for r in rows] == [(0, None)]
