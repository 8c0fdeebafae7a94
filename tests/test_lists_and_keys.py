"""Small cases for the list, key and ticket expressions, built from rows the tests write themselves."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantfold.functions.keys import offset_from_max, shift_embedded_id
from tenantfold.functions.lists import affix_tokens, list_contains, literal_split, shift_path_ids, template_tokens
from tenantfold.functions.tickets import parse_ticket_time, whole_minutes_between
from tenantfold.operators.keys import next_key_floor
from tenantfold.plans import cleansing
from tenantfold.plans.retention import cutoff_millis


def one(spark, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl)


def test_shift_path_ids(spark):
    df = spark.createDataFrame([("_41963_4196_",), ("41963",), (None,), ("",), ("__",), ("_1__2_",)], "p string")
    got = [r[0] for r in df.select(shift_path_ids("p", 20)).collect()]
    assert got == ["_41983_4216_", "41963", None, "", "__", "_21__22_"]


def test_shift_path_rejects_non_numeric_token(spark):
    with pytest.raises(Exception):
        one(spark, "_12_ab_").select(shift_path_ids("v", 5)).collect()


def test_affix_and_template(spark):
    assert one(spark, "_41963_41964_").select(affix_tokens("v", "_", "1")).first()[0] == "_141963_141964_"
    assert one(spark, "_41963_").select(affix_tokens("v", "_", "x", side="after")).first()[0] == "_41963x_"
    assert one(spark, "_abc_ddd_").select(template_tokens("v", "_", "sum(", ") ", "")).first()[0] == \
        "_sum(abc) abc_sum(ddd) ddd_"
    assert one(spark, "abc").select(template_tokens("v", "_", "x", None, "y")).first()[0] == "abc"


def test_split_keeps_empty_tokens_and_literal_delimiters(spark):
    assert one(spark, "a,,b,").select(literal_split("v", ",")).first()[0] == ["a", "", "b", ""]
    assert one(spark, "a.b|c").select(literal_split("v", ".")).first()[0] == ["a", "b|c"]
    assert one(spark, "a|b").select(literal_split("v", "|")).first()[0] == ["a", "b"]


@pytest.mark.parametrize(
    "left,right,delim,expected",
    [
        ("abc,mmm,123", "abc,123,mmm,ddd", ",", True),
        ("A, ,b", "b,a", ",", True),
        ("a,x", "a,b", ",", False),
        (None, None, ",", True),
        (None, "a", ",", False),
        ("a", None, ",", False),
        ("", "a,b", ",", True),
        ("a", "", ",", False),
        ("a;;b", " B , a ", ";", True),
        ("a", "a", " ", False),
        ("a", "a", None, False),
    ],
)
def test_list_contains(spark, left, right, delim, expected):
    df = spark.createDataFrame([(left, right, delim)], "l string, r string, d string")
    assert df.select(list_contains("l", "r", F.col("d"))).first()[0] is expected


def test_shift_embedded_id(spark):
    df = spark.createDataFrame([("R4-6155520191008233300762", 61555), ("R4-12-123", 12), ("R4-5", None)],
                               "c string, k long")
    got = [r[0] for r in df.select(shift_embedded_id("c", "k", 100000)).collect()]
    assert got[0] == "R4-16155520191008233300762"
    assert got[2] == "R4-5"
    assert df.select(shift_embedded_id("c", "k", 10000)).collect()[1][0] == "R4-10012-100123"


def test_offsets(spark):
    df = spark.createDataFrame([(0,), (4999,), (5000,), (61555,), (65000,), (None,)], "m long")
    assert [r[0] for r in df.select(offset_from_max(F.col("m"))).collect()] == [10000, 10000, 20000, 70000, 80000, 10000]


def test_next_key_floor(spark):
    merged = [spark.createDataFrame([(79999,)], "k long")]
    source = [spark.createDataFrame([(9000,)], "k long")]
    row = next_key_floor(merged, source, source_next=12000).first()
    assert row["next_key"] == 90000


def test_retention_cutoff():
    assert cutoff_millis(dt.datetime(2024, 1, 31, 8, 0, tzinfo=dt.timezone.utc), 30) == 1704067200000
    assert cutoff_millis(dt.datetime(2027, 1, 1, 8, 0, tzinfo=dt.timezone.utc), 30) == 1796169600000  # 2026-12-02


def test_ticket_times(spark):
    # made-up ticket times in the export's localized format
    rows = [
        ("05/六月/21 12:30 上午", "05/六月/21 3:07 下午", 877),
        ("30/四月/21 11:50 下午", "01/五月/21 12:10 下午", 740),
        (" 1/十一月/21 9:00 上午 ", "1/十二月/21 12:00 下午", 43380),
        ("31/二月/21 9:00 上午", "01/五月/21 9:00 上午", None),
        ("2025-08-16 21:38", None, None),
        ("01/五月/21 13:00 上午", "n/a", None),
    ]
    df = spark.createDataFrame(rows, "t1 string, t2 string, m long")
    parsed = df.select(parse_ticket_time("t1").alias("a"), parse_ticket_time("t2").alias("b"), "m")
    out = parsed.select("a", "b", whole_minutes_between("a", "b").alias("got"), "m").collect()
    assert out[0]["a"] == dt.datetime(2021, 6, 5, 0, 30)
    assert out[2]["a"] == dt.datetime(2021, 11, 1, 9, 0)
    assert [r["got"] for r in out] == [r["m"] for r in out]
    assert out[3]["a"] is None and out[4]["a"] is None and out[5]["a"] is None and out[5]["b"] is None


def test_promotion_levels_match_as_tokens(spark):
    folder = tempfile.mkdtemp(prefix="promotions-")
    activities = spark.createDataFrame(
        [(1, "VIP", ",", "_7__12_", True), (2, None, ",", "07_ 7", True), (3, "VIP", ",", "7", False),
         (4, "", ",", None, True)],
        "activity_id int, required_tags string, tag_delim string, level_path string, is_enable boolean")
    members = spark.createDataFrame(
        [("target", 1, 7, "vip,new"), ("target", 2, 12, "new"), ("source", 1, 7, None), ("target", 3, None, "vip")],
        "tenant string, user_id long, user_level_id int, tag_list string")
    activities.write.parquet(f"{folder}/discount_activity.parquet")
    members.write.parquet(f"{folder}/member_user.parquet")
    got = {tuple(r) for r in cleansing.activity_eligible_members(spark, folder).collect()}
    # level 7 is a token of "_7__12_" but not of "07_ 7"; a disabled or path-less promotion matches no one
    assert got == {(1, "target", 1)}
