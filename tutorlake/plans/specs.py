"""Specs of the detail tables: stored columns, types and raw sources.

Columns are listed in stored order. Integers are ids and counts; money is
``decimal(10,4)``; scores are ``decimal(4,1)``. Some raw logs write a key under
another name (``webA`` for ``domain``, ``sequnece``, ``createitme``,
``questtype``); those columns read that key first and fall back to their own.
"""

from __future__ import annotations

from tutorlake.functions.text import mask_name_sql, mask_phone_sql, password_sql, regsource_name_sql
from tutorlake.operators.cleanse import TableSpec, decimal, integer, text, timestamp


def _texts(*names: str):
    return tuple(text(n) for n in names)


def _mask_member(raw: dict[str, str]) -> dict[str, str]:
    return {
        "fullname": mask_name_sql(raw["fullname"]),
        "phone": mask_phone_sql(raw["phone"]),
        "password": password_sql(),
    }


def _decode_regsource(raw: dict[str, str]) -> dict[str, str]:
    return {"regsourcename": regsource_name_sql(raw["regsource"])}


MONEY = (10, 4)
SCORE = (4, 1)

DWD_MEMBER = TableSpec(
    "dwd_member",
    "member_log",
    (
        integer("uid"), integer("ad_id"),
        *_texts("birthday", "email", "fullname", "iconurl", "lastlogin", "mailaddr", "memberlevel",
                "password", "paymoney", "phone", "qq", "register", "regupdatetime", "unitname",
                "userip", "zipcode", "dt", "dn"),
    ),
    derive=_mask_member,
)

DWD_MEMBER_REGTYPE = TableSpec(
    "dwd_member_regtype",
    "regtype_log",
    (
        integer("uid"),
        *_texts("appkey", "appregurl", "bdp_uuid", "createtime"),
        text("domain", "webA", "domain"),
        *_texts("isranreg", "regsource", "regsourcename"),
        integer("websiteid"),
        *_texts("dt", "dn"),
    ),
    derive=_decode_regsource,
)

DWD_BASE_AD = TableSpec(
    "dwd_base_ad", ("dim_log", "base_ad"),
    (integer("adid"), text("adname"), text("dn")),
    partition_by=("dn",),
)

DWD_BASE_WEBSITE = TableSpec(
    "dwd_base_website", ("dim_log", "base_website"),
    (integer("siteid"), text("sitename"), text("siteurl"), integer("delete"),
     text("createtime"), text("creator"), text("dn")),
    partition_by=("dn",),
)

DWD_PCENTERMEMPAYMONEY = TableSpec(
    "dwd_pcentermempaymoney", "member_pay_log",
    (integer("uid"), text("paymoney"), integer("siteid"), integer("vip_id"), text("dt"), text("dn")),
)

DWD_VIP_LEVEL = TableSpec(
    "dwd_vip_level", ("dim_log", "vip_level"),
    (integer("vip_id"),
     *_texts("vip_level", "start_time", "end_time", "last_modify_time", "max_free", "min_free",
             "next_level", "operator", "dn")),
    partition_by=("dn",),
    read_only_keys=("discountval",),
)

DWD_QZ_CHAPTER = TableSpec(
    "dwd_qz_chapter", ("dim_log", "qz_chapter"),
    (integer("chapterid"), integer("chapterlistid"),
     *_texts("chaptername", "sequence", "showstatus", "creator", "createtime"),
     integer("courseid"), integer("chapternum"), integer("outchapterid"), text("dt"), text("dn")),
    read_only_keys=("status",),
)

DWD_QZ_CHAPTER_LIST = TableSpec(
    "dwd_qz_chapter_list", ("dim_log", "qz_chapter_list"),
    (integer("chapterlistid"), text("chapterlistname"), integer("courseid"), integer("chapterallnum"),
     *_texts("sequence", "status", "creator", "createtime", "dt", "dn")),
)

DWD_QZ_POINT = TableSpec(
    "dwd_qz_point", ("dim_log", "qz_point"),
    (integer("pointid"), integer("courseid"),
     *_texts("pointname", "pointyear", "chapter", "creator", "createtime", "status", "modifystatus"),
     integer("excisenum"), integer("pointlistid"), integer("chapterid"),
     *_texts("sequence", "pointdescribe", "pointlevel", "typelist"),
     decimal("score", *SCORE),
     *_texts("thought", "remid", "pointnamelist", "typelistids", "pointlist", "dt", "dn")),
)

DWD_QZ_POINT_QUESTION = TableSpec(
    "dwd_qz_point_question", ("dim_log", "qz_point_question"),
    (integer("pointid"), integer("questionid"), integer("questype", "questtype", "questype"),
     *_texts("creator", "createtime", "dt", "dn")),
)

DWD_QZ_SITE_COURSE = TableSpec(
    "dwd_qz_site_course", ("dim_log", "qz_site_course"),
    (integer("sitecourseid"), integer("siteid"), integer("courseid"),
     *_texts("sitecoursename", "coursechapter", "sequence", "status", "creator", "createtime",
             "helppaperstatus", "servertype"),
     integer("boardid"), *_texts("showstatus", "dt", "dn")),
)

DWD_QZ_COURSE_EDUSUBJECT = TableSpec(
    "dwd_qz_course_edusubject", ("dim_log", "qz_course_edusubject"),
    (integer("courseeduid"), integer("edusubjectid"), integer("courseid"),
     text("creator"), text("createtime"), integer("majorid"), text("dt"), text("dn")),
)

DWD_QZ_COURSE = TableSpec(
    "dwd_qz_course", ("dim_log", "qz_course"),
    (integer("courseid"), integer("majorid"), text("coursename"), text("coursechapter"),
     text("sequence", "sequnece", "sequence"),
     *_texts("isadvc", "creator", "createtime", "status"),
     integer("chapterlistid"), integer("pointlistid"), text("dt"), text("dn")),
)

DWD_QZ_WEBSITE = TableSpec(
    "dwd_qz_website", ("dim_log", "qz_website"),
    (integer("siteid"),
     *_texts("sitename", "domain", "sequence", "multicastserver", "templateserver", "status",
             "creator", "createtime", "multicastgateway", "multicastport", "dt", "dn")),
)

DWD_QZ_MAJOR = TableSpec(
    "dwd_qz_major", ("dim_log", "qz_major"),
    (integer("majorid"), integer("businessid"), integer("siteid"),
     *_texts("majorname", "shortname", "status", "sequence", "creator", "createtime",
             "columm_sitetype", "dt", "dn")),
)

DWD_QZ_BUSINESS = TableSpec(
    "dwd_qz_business", ("dim_log", "qz_business"),
    (integer("businessid"), *_texts("businessname", "sequence", "status", "creator", "createtime"),
     integer("siteid"), text("dt"), text("dn")),
)

DWD_QZ_PAPER_VIEW = TableSpec(
    "dwd_qz_paper_view", ("dim_log", "qz_paper_view"),
    (integer("paperviewid"), integer("paperid"),
     *_texts("paperviewname", "paperparam", "openstatus", "explainurl", "iscontest", "contesttime",
             "conteststarttime", "contestendtime", "contesttimelimit"),
     integer("dayiid"), *_texts("status", "creator", "createtime"), integer("paperviewcatid"),
     *_texts("modifystatus", "description", "papertype", "downurl", "paperuse", "paperdifficult",
             "testreport", "paperuseshow", "dt", "dn")),
)

DWD_QZ_PAPER = TableSpec(
    "dwd_qz_paper", ("dim_log", "qz_paper"),
    (integer("paperid"), integer("papercatid"), integer("courseid"),
     *_texts("paperyear", "chapter", "suitnum", "papername", "status", "creator", "createtime"),
     decimal("totalscore", *SCORE), integer("chapterid"), integer("chapterlistid"),
     text("dt"), text("dn")),
)

DWD_QZ_CENTER_PAPER = TableSpec(
    "dwd_qz_center_paper", ("dim_log", "qz_center_paper"),
    (integer("paperviewid"), integer("centerid"),
     *_texts("openstatus", "sequence", "creator", "createtime", "dt", "dn")),
)

DWD_QZ_CENTER = TableSpec(
    "dwd_qz_center", ("dim_log", "qz_center"),
    (integer("centerid"),
     *_texts("centername", "centeryear", "centertype", "openstatus", "centerparam", "description",
             "creator", "createtime", "sequence", "provideuser", "centerviewtype", "stage",
             "dt", "dn")),
)

DWD_QZ_QUESTION_TYPE = TableSpec(
    "dwd_qz_question_type", ("dim_log", "qz_question_type"),
    (integer("quesviewtype"), text("viewtypename"), integer("questypeid"),
     *_texts("description", "status", "creator", "createtime", "papertypename", "sequence",
             "remark", "splitscoretype", "dt", "dn")),
)

DWD_QZ_QUESTION = TableSpec(
    "dwd_qz_question", ("dim_log", "qz_question"),
    (integer("questionid"), integer("parentid"), integer("questypeid"), integer("quesviewtype"),
     *_texts("content", "answer", "analysis", "limitminute"),
     decimal("score", *SCORE, missing_zero=True), decimal("splitscore", *SCORE, missing_zero=True),
     text("status"), integer("optnum"),
     *_texts("lecture", "creator", "createtime", "modifystatus", "attanswer", "questag",
             "vanalysisaddr", "difficulty", "quesskill", "vdeoaddr", "dt", "dn")),
)

DWD_QZ_MEMBER_PAPER_QUESTION = TableSpec(
    "dwd_qz_member_paper_question", "answer_log",
    (integer("userid"), integer("paperviewid"), integer("chapterid"), integer("sitecourseid"),
     integer("questionid"), integer("majorid"),
     *_texts("useranswer", "istrue", "lasttime", "opertype"),
     integer("paperid"), integer("spendtime"), decimal("score", *SCORE),
     integer("question_answer"), text("dt"), text("dn")),
)

DWD_SALE_COURSE = TableSpec(
    "dwd_sale_course", ("dim_log", "sale_course"),
    (integer("courseid"), text("coursename"), text("status"), integer("pointlistid"),
     integer("majorid"), integer("chapterid"), text("chaptername"), integer("edusubjectid"),
     text("edusubjectname"), integer("teacherid"), text("teachername"), text("coursemanager"),
     decimal("money", *MONEY), text("dt"), text("dn")),
)

DWD_COURSE_PAY = TableSpec(
    "dwd_course_pay", "course_pay_log",
    (text("orderid"), decimal("discount", *MONEY), decimal("paymoney", *MONEY),
     timestamp("createtime", "createitme", "createtime"), text("dt"), text("dn")),
)

DWD_COURSE_SHOPPING_CART = TableSpec(
    "dwd_course_shopping_cart", "cart_log",
    (integer("courseid"), text("orderid"), text("coursename"), decimal("discount", *MONEY),
     decimal("sellmoney", *MONEY), timestamp("createtime"), text("dt"), text("dn")),
)

# Text-only copies of the sales logs, stored bucketed by orderid.
DWD_COURSE_PAY_CLUSTER = TableSpec(
    "dwd_course_pay_cluster", "course_pay_log",
    (text("orderid"), text("discount"), text("paymoney"), text("createtime", "createitme", "createtime"),
     text("dt"), text("dn")),
)

DWD_COURSE_SHOPPING_CART_CLUSTER = TableSpec(
    "dwd_course_shopping_cart_cluster", "cart_log",
    tuple(text(n) for n in ("courseid", "orderid", "coursename", "discount", "sellmoney",
                            "createtime", "dt", "dn")),
)

MEMBER_SPECS = (
    DWD_MEMBER, DWD_MEMBER_REGTYPE, DWD_BASE_AD, DWD_BASE_WEBSITE, DWD_PCENTERMEMPAYMONEY,
    DWD_VIP_LEVEL,
)
QUIZ_SPECS = (
    DWD_QZ_CHAPTER, DWD_QZ_CHAPTER_LIST, DWD_QZ_POINT, DWD_QZ_POINT_QUESTION, DWD_QZ_SITE_COURSE,
    DWD_QZ_COURSE_EDUSUBJECT, DWD_QZ_COURSE, DWD_QZ_WEBSITE, DWD_QZ_MAJOR, DWD_QZ_BUSINESS,
    DWD_QZ_PAPER_VIEW, DWD_QZ_PAPER, DWD_QZ_CENTER_PAPER, DWD_QZ_CENTER, DWD_QZ_QUESTION_TYPE,
    DWD_QZ_QUESTION, DWD_QZ_MEMBER_PAPER_QUESTION,
)
SALES_SPECS = (DWD_SALE_COURSE, DWD_COURSE_PAY, DWD_COURSE_SHOPPING_CART)
CLUSTER_SPECS = (DWD_COURSE_PAY_CLUSTER, DWD_COURSE_SHOPPING_CART_CLUSTER)

SPECS = {s.name: s for s in MEMBER_SPECS + QUIZ_SPECS + SALES_SPECS + CLUSTER_SPECS}
