"""Small operators on hand-made rows."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import absolute_url, extract_pattern, format_date, from_epoch_ms, from_epoch_ms_truncated, \
    parse_date, parse_timestamp, split_clock
from tessera.operators import aggregates, profile, quality, relational
from tessera.operators.joins import join_enrich, join_inner, join_left
from tessera.operators.keys import identity_id
from tessera.operators.ordering import head_rows, sort_rows


def test_text_and_time_helpers(spark):
    df = spark.createDataFrame([("This is Bo. 13/10", "/dp/B1", 1541041080006, "2018-11-01", "1205")],
                               "t string, href string, ts bigint, d string, clock string")
    row = df.select(extract_pattern("t", r"This is (\w+)\.").alias("name"),
                    extract_pattern("t", r"Named (\w+)").alias("none"),
                    absolute_url("https://www.shop.example", "href").alias("url"),
                    from_epoch_ms("ts").alias("ms"), from_epoch_ms_truncated("ts").alias("s"),
                    format_date(parse_date("d")).alias("d2"), split_clock(F.lit("12:05"))[1].alias("minute"),
                    parse_timestamp(F.lit("2017-08-01 16:23:56 +0000"), "yyyy-MM-dd HH:mm:ss Z").alias("p")).first()
    assert row["name"] == "Bo" and row["none"] is None and row["url"] == "https://www.shop.example/dp/B1"
    assert row["ms"].microsecond == 6000 and row["s"].microsecond == 0 and row["d2"] == "2018-11-01"
    assert row["minute"] == "05" and row["p"].hour == 16


def test_projection_filters_conformance(spark):
    df = spark.createDataFrame([("a", "1", None, "x"), ("b", "oops", "z", "y")], "k string, n string, m string, w string")
    assert relational.project(df, {"n": "num", "k": "key"}).columns == ["num", "key"]
    assert relational.drop_columns(df, ["k"], last=1).columns == ["n", "m"]
    assert relational.filter_equals(df, k="a").count() == 1
    assert relational.filter_null(df, "m").count() == 1
    assert relational.drop_null_rows(df).count() == 1
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.ShortType())])
    assert [r["n"] for r in relational.conform(df, schema).orderBy("k").collect()] == [1, None]
    with pytest.raises(Exception):
        relational.conform(df, schema, strict=True).collect()


def test_counts_joins_and_checks(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y")], "k2 int, w string")
    assert join_inner(left, right, [("k", "k2")]).count() == 2
    assert join_left(left, right, [("k", "k2")]).count() == 4
    dim = spark.createDataFrame([(1, "x")], "k int, w string")
    assert join_enrich(left, dim, "k", ["w"]).count() == 1 and join_enrich(left, dim, "k", ["w"], how="left").count() == 3
    assert aggregates.count_rows(left).first()[0] == 3
    assert aggregates.distinct_rows(right, ["k2"]).count() == 1
    assert sorted(tuple(r) for r in aggregates.group_count(left, ["v"]).collect()) == [("a", 1), ("b", 1), ("c", 1)]
    counts = profile.value_counts(right, "w").collect()
    assert [tuple(r) for r in counts] == [("x", 1), ("y", 1)]
    rule = quality.check_rule(left, F.col("k").isNull(), "k.present").first()
    assert (rule["observed"], rule["passed"]) == (1, False)
    assert [r["v"] for r in quality.rule_violations(left, F.col("k").isNull()).collect()] == ["c"]
    assert quality.check_no_duplicate_rows(right).first()["duplicate_rows"] == 0
    with pytest.raises(quality.QualityCheckError):
        quality.check_no_duplicate_rows(right.unionByName(right), strict=True)
    assert [r["v"] for r in head_rows(left, 2, ["v"]).collect()] == ["a", "b"]
    assert [r["v"] for r in sort_rows(left, [F.col("k").desc_nulls_last()]).collect()] == ["b", "a", "c"]


def test_identity_ids_continue(spark):
    batch = spark.createDataFrame([(5,), (3,), (4,)], "ts int")
    assert sorted(tuple(r) for r in identity_id(batch, ["ts"], "id", stored_max=9).collect()) == [(10, 3), (11, 4), (12, 5)]
    assert sorted(r["id"] for r in identity_id(batch, ["ts"], "id", stored_max=None, seed=0).collect()) == [0, 1, 2]
