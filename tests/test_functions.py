"""Column functions on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from tessera.functions import (
    date_from_parts, decode_codes, first_flagged, format_clock, hash_key, merge_labels, normalize_label, nullify,
    parse_decimal, parse_integer, ratio, replace_values, slice_text, strip, time_parts, weekday_number,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_strip_removes_tabs_and_unicode_space(spark):
    assert one(spark, strip("v"), " \t 4 \t") == "4"
    assert one(spark, strip("v"), None) is None


def test_decode_and_replace(spark):
    codes = {"1": "Glider", "H": "Hybrid Lift"}
    assert one(spark, decode_codes("v", codes), "H") == "Hybrid Lift"
    assert one(spark, decode_codes("v", codes), "X") is None
    assert one(spark, replace_values("v", {"A": "carrier"}), "E") == "E"
    assert one(spark, replace_values("v", {"A": "carrier"}), "A") == "carrier"


def test_nullify_and_slice(spark):
    assert one(spark, nullify("v", ["None", "a"]), "a") is None
    assert one(spark, nullify("v", ["None", "a"]), "Bo") == "Bo"
    assert one(spark, slice_text("v", 2, 5), "N12345X") == "12345"


def test_format_clock(spark):
    assert one(spark, format_clock("v"), "0005") == "00:05"
    assert one(spark, format_clock("v"), "2400") == "24:00"
    assert one(spark, format_clock("v"), None) == ""


def test_merge_labels(spark):
    df = spark.createDataFrame([("doggo", "None", "pupper", "None"), ("None",) * 4], "a string, b string, c string, d string")
    got = [r[0] for r in df.select(merge_labels(["a", "b", "c", "d"])).collect()]
    assert got == ["doggo, pupper", None]


def test_normalize_label(spark):
    assert one(spark, normalize_label("v"), "soft-coated_wheaten_terrier") == "Soft_Coated_Wheaten_Terrier"
    assert one(spark, normalize_label("v"), "GERMAN_shepherd") == "German_Shepherd"


def test_hash_key_matches_md5_and_nulls(spark):
    import hashlib

    df = spark.createDataFrame([(12, "2018-11-01 00:00:01")], "a bigint, b string")
    assert df.select(hash_key("a", "b")).first()[0] == hashlib.md5(b"122018-11-01 00:00:01").hexdigest()
    df2 = spark.createDataFrame([(None, "x")], "a bigint, b string")
    assert df2.select(hash_key("a", "b")).first()[0] is None


def test_parse_integer_and_decimal(spark):
    values = [" 39 ", "+4", "-2", "4.0", "", "n/a", None, "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_integer("v", "int")).collect()]
    assert got == [39, 4, -2, None, None, None, None, None]
    dec = [r[0] for r in spark.createDataFrame([("1.234565",), ("",), (".5",), ("x",)], "v string")
           .select(parse_decimal("v")).collect()]
    assert dec == [Decimal("1.23457"), None, Decimal("0.50000"), None]


def test_ratio_zero_divisor(spark):
    df = spark.createDataFrame([(13, 10), (5, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(ratio("n", "d")).collect()] == [1.3, None]


def test_first_flagged(spark):
    rows = [("a", True, "b", True, "c", True), ("a", False, "b", True, "c", False),
            ("a", False, "b", False, "c", False), ("a", None, "b", True, "c", True),
            ("a", False, "b", None, "c", True)]
    df = spark.createDataFrame(rows, "p1 string, f1 boolean, p2 string, f2 boolean, p3 string, f3 boolean")
    got = [r[0] for r in df.select(first_flagged([("p1", "f1"), ("p2", "f2"), ("p3", "f3")])).collect()]
    assert got == ["a", "b", "c", None, None]


def test_time_parts_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 13, 5),), (dt.datetime(2018, 11, 4, 0, 0),)], "t timestamp")
    parts = time_parts("t")
    rows = df.select(*[parts[k].alias(k) for k in ("hour", "day", "week", "month", "year", "weekday")]).collect()
    assert tuple(rows[0]) == (13, 31, 1, 12, 2018, 1)  # a Monday in ISO week 1
    assert rows[1]["weekday"] == 0  # Sunday
    assert df.select(weekday_number("t", "sunday1")).collect()[1][0] == 1


def test_date_from_parts_lenient(spark):
    df = spark.createDataFrame([("2015", "2", "30"), ("2015", "1", "5")], "y string, m string, d string")
    assert [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()] == [None, dt.date(2015, 1, 5)]
