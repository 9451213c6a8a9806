"""Detail tables from one written line each, against columns and types stated here.

Every key of the line holds a value of its own, so a column that reads another key, or has another
type, shows.
"""

import datetime
import json
import re
from decimal import Decimal

import pytest

from tutorlake.plans import detail, specs

#: Per table: the log it comes from, and its columns.
TABLES = {
    "dwd_base_ad": ("base_ad",
        "adid int, adname string, dn string"),
    "dwd_base_website": ("base_website",
        "siteid int, sitename string, siteurl string, delete int, createtime string, creator string, dn string"),
    "dwd_course_pay": ("course_pay_log",
        "orderid string, discount decimal(10,4), paymoney decimal(10,4), createtime timestamp, dt string, dn "
        "string"),
    "dwd_course_pay_cluster": ("course_pay_log",
        "orderid string, discount string, paymoney string, createtime string, dt string, dn string"),
    "dwd_course_shopping_cart": ("cart_log",
        "courseid int, orderid string, coursename string, discount decimal(10,4), sellmoney decimal(10,4), "
        "createtime timestamp, dt string, dn string"),
    "dwd_course_shopping_cart_cluster": ("cart_log",
        "courseid string, orderid string, coursename string, discount string, sellmoney string, createtime string, "
        "dt string, dn string"),
    "dwd_member": ("member_log",
        "uid int, ad_id int, birthday string, email string, fullname string, iconurl string, lastlogin string, "
        "mailaddr string, memberlevel string, password string, paymoney string, phone string, qq string, register "
        "string, regupdatetime string, unitname string, userip string, zipcode string, dt string, dn string"),
    "dwd_member_regtype": ("regtype_log",
        "uid int, appkey string, appregurl string, bdp_uuid string, createtime string, domain string, isranreg "
        "string, regsource string, regsourcename string, websiteid int, dt string, dn string"),
    "dwd_pcentermempaymoney": ("member_pay_log",
        "uid int, paymoney string, siteid int, vip_id int, dt string, dn string"),
    "dwd_qz_business": ("qz_business",
        "businessid int, businessname string, sequence string, status string, creator string, createtime string, "
        "siteid int, dt string, dn string"),
    "dwd_qz_center": ("qz_center",
        "centerid int, centername string, centeryear string, centertype string, openstatus string, centerparam "
        "string, description string, creator string, createtime string, sequence string, provideuser string, "
        "centerviewtype string, stage string, dt string, dn string"),
    "dwd_qz_center_paper": ("qz_center_paper",
        "paperviewid int, centerid int, openstatus string, sequence string, creator string, createtime string, dt "
        "string, dn string"),
    "dwd_qz_chapter": ("qz_chapter",
        "chapterid int, chapterlistid int, chaptername string, sequence string, showstatus string, creator string, "
        "createtime string, courseid int, chapternum int, outchapterid int, dt string, dn string"),
    "dwd_qz_chapter_list": ("qz_chapter_list",
        "chapterlistid int, chapterlistname string, courseid int, chapterallnum int, sequence string, status "
        "string, creator string, createtime string, dt string, dn string"),
    "dwd_qz_course": ("qz_course",
        "courseid int, majorid int, coursename string, coursechapter string, sequence string, isadvc string, "
        "creator string, createtime string, status string, chapterlistid int, pointlistid int, dt string, dn "
        "string"),
    "dwd_qz_course_edusubject": ("qz_course_edusubject",
        "courseeduid int, edusubjectid int, courseid int, creator string, createtime string, majorid int, dt "
        "string, dn string"),
    "dwd_qz_major": ("qz_major",
        "majorid int, businessid int, siteid int, majorname string, shortname string, status string, sequence "
        "string, creator string, createtime string, columm_sitetype string, dt string, dn string"),
    "dwd_qz_member_paper_question": ("answer_log",
        "userid int, paperviewid int, chapterid int, sitecourseid int, questionid int, majorid int, useranswer "
        "string, istrue string, lasttime string, opertype string, paperid int, spendtime int, score decimal(4,1), "
        "question_answer int, dt string, dn string"),
    "dwd_qz_paper": ("qz_paper",
        "paperid int, papercatid int, courseid int, paperyear string, chapter string, suitnum string, papername "
        "string, status string, creator string, createtime string, totalscore decimal(4,1), chapterid int, "
        "chapterlistid int, dt string, dn string"),
    "dwd_qz_paper_view": ("qz_paper_view",
        "paperviewid int, paperid int, paperviewname string, paperparam string, openstatus string, explainurl "
        "string, iscontest string, contesttime string, conteststarttime string, contestendtime string, "
        "contesttimelimit string, dayiid int, status string, creator string, createtime string, paperviewcatid "
        "int, modifystatus string, description string, papertype string, downurl string, paperuse string, "
        "paperdifficult string, testreport string, paperuseshow string, dt string, dn string"),
    "dwd_qz_point": ("qz_point",
        "pointid int, courseid int, pointname string, pointyear string, chapter string, creator string, createtime "
        "string, status string, modifystatus string, excisenum int, pointlistid int, chapterid int, sequence "
        "string, pointdescribe string, pointlevel string, typelist string, score decimal(4,1), thought string, "
        "remid string, pointnamelist string, typelistids string, pointlist string, dt string, dn string"),
    "dwd_qz_point_question": ("qz_point_question",
        "pointid int, questionid int, questype int, creator string, createtime string, dt string, dn string"),
    "dwd_qz_question": ("qz_question",
        "questionid int, parentid int, questypeid int, quesviewtype int, content string, answer string, analysis "
        "string, limitminute string, score decimal(4,1), splitscore decimal(4,1), status string, optnum int, "
        "lecture string, creator string, createtime string, modifystatus string, attanswer string, questag string, "
        "vanalysisaddr string, difficulty string, quesskill string, vdeoaddr string, dt string, dn string"),
    "dwd_qz_question_type": ("qz_question_type",
        "quesviewtype int, viewtypename string, questypeid int, description string, status string, creator string, "
        "createtime string, papertypename string, sequence string, remark string, splitscoretype string, dt "
        "string, dn string"),
    "dwd_qz_site_course": ("qz_site_course",
        "sitecourseid int, siteid int, courseid int, sitecoursename string, coursechapter string, sequence string, "
        "status string, creator string, createtime string, helppaperstatus string, servertype string, boardid int, "
        "showstatus string, dt string, dn string"),
    "dwd_qz_website": ("qz_website",
        "siteid int, sitename string, domain string, sequence string, multicastserver string, templateserver "
        "string, status string, creator string, createtime string, multicastgateway string, multicastport string, "
        "dt string, dn string"),
    "dwd_sale_course": ("sale_course",
        "courseid int, coursename string, status string, pointlistid int, majorid int, chapterid int, chaptername "
        "string, edusubjectid int, edusubjectname string, teacherid int, teachername string, coursemanager string, "
        "money decimal(10,4), dt string, dn string"),
    "dwd_vip_level": ("vip_level",
        "vip_id int, vip_level string, start_time string, end_time string, last_modify_time string, max_free "
        "string, min_free string, next_level string, operator string, dn string"),
}
#: Columns that the logs hold under another key.
OTHER_KEYS = {
    ("dwd_member_regtype", "domain"): "webA",
    ("dwd_qz_course", "sequence"): "sequnece",
    ("dwd_qz_point_question", "questype"): "questtype",
    ("dwd_course_pay", "createtime"): "createitme",
    ("dwd_course_pay_cluster", "createtime"): "createitme",
}
#: Columns that are masked or decoded: what the line holds, and what the table shows. The person is made up for the test.
CHANGED = {
    ("dwd_member", "fullname"): ("Ana Example", "Axx"),
    ("dwd_member", "phone"): ("13900001234", "139*****1234"),
    ("dwd_member", "password"): ("made-up", "******"),
    ("dwd_member_regtype", "regsource"): ("2", "2"),
    ("dwd_member_regtype", "regsourcename"): ("ignored", "Mobile"),
}


def _value(column: str, kind: str, i: int):
    """What the line holds in the i-th column, and what the table shows."""
    if kind == "int":
        return (str(100 + i) if i % 2 else 100 + i), 100 + i
    if kind == "timestamp":
        return f"2019-07-20 10:00:{i:02d}", datetime.datetime(2019, 7, 20, 10, 0, i)
    if kind == "decimal(10,4)":
        return f"{i}.12345", Decimal(f"{i}.1235")
    if kind == "decimal(4,1)":
        return f"{i}.25", Decimal(f"{i}.3")
    return f"{column} {i}", f"{column} {i}"


def _columns(name: str) -> list[tuple[str, str]]:
    return [tuple(c.split(" ")) for c in re.split(r", (?=[a-z_]+ )", TABLES[name][1])]


@pytest.mark.parametrize("name", sorted(TABLES))
def test_columns_of_one_line(spark, tmp_path, name):
    columns = _columns(name)
    line, want = {}, []
    for i, (column, kind) in enumerate(columns):
        held, shown = CHANGED.get((name, column)) or _value(column, kind, i)
        line[OTHER_KEYS.get((name, column), column)] = held
        want.append(shown)
    log = TABLES[name][0]
    rows = [(log, json.dumps(line)), (log, "[1]"), (log, "{}")]
    if log.endswith("_log"):
        spark.createDataFrame([r[1:] for r in rows], "line string").write.parquet(f"{tmp_path}/{log}.parquet")
    else:
        spark.createDataFrame([*rows, ("another", json.dumps(line))], "log string, line string").write.parquet(f"{tmp_path}/dim_log.parquet")
    got = detail.detail_table(spark, str(tmp_path), specs.SPECS[name])
    assert got.dtypes == columns
    filled = [tuple(r) for r in got.collect() if r[-1] is not None]
    assert filled == [tuple(want)]
    assert got.count() == 2


def test_every_table_is_stated():
    assert sorted(TABLES) == sorted(specs.SPECS)
