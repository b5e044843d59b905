"""Remaining operators on small made-up rows: odd cases included."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import profile, quality, relational
from tessera.operators.aggregates import duplicate_groups, group_mean, group_sum, union_columns
from tessera.operators.joins import join_one_to_one, join_rounded, lookup_first
from tessera.operators.ordering import sample_rows, tail_rows, top_k
from tessera.sources import sinks


def test_run_checks_reports_all_and_strict_raises(spark):
    spark.createDataFrame([(1,), (None,)], "v int").createOrReplaceTempView("t_checks")
    checks = {"nulls": ("SELECT count_if(v IS NULL) FROM t_checks", 0), "rows": ("SELECT count(*) FROM t_checks", 2)}
    got = {r["check"]: (r["observed"], r["passed"]) for r in quality.run_checks(spark, checks).collect()}
    assert got == {"nulls": (1, False), "rows": (2, True)}
    with pytest.raises(quality.QualityCheckError):
        quality.run_checks(spark, checks, strict=True)


def test_sql_over_views_and_catalog_tables(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    got = sinks.sql_over_views(spark, "WITH x AS (SELECT * FROM kv WHERE k > 1) SELECT v FROM x", kv=df).collect()
    assert [r[0] for r in got] == ["b"]
    sinks.reset_tables(spark, {"t_dim": "k INT, v STRING"}, location_root=f"{scratch}/wh")
    sinks.load_dimension(df, "t_dim", truncate=True)
    sinks.load_dimension(df, "t_dim", truncate=True)
    sinks.load_fact(df, "t_dim")
    assert spark.table("t_dim").count() == 4
    sinks.reset_tables(spark, {"t_dim": "k INT, v STRING"}, recreate=False)
    assert not spark.catalog.tableExists("t_dim")


def test_write_jdbc_round_trip_with_embedded_derby(spark, scratch):
    url = f"jdbc:derby:{scratch}/db;create=true"
    df = spark.createDataFrame([(1, "Zoë"), (2, None)], "user_id int, first_name string")
    sinks.write_jdbc(df, url, "USERS", mode="overwrite", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = spark.read.jdbc(url, "USERS", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Zoë"), (2, None)]


def test_join_one_to_one_raises_or_quarantines(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (2, "z")], "id bigint, a string")
    b = spark.createDataFrame([(1, 10), (2, 20)], "id bigint, b int")
    assert [tuple(r) for r in join_one_to_one([a, b], "id").collect()] == [(1, "x", 10)]
    with pytest.raises(ValueError):
        join_one_to_one([a, b], "id", on_repeat="raise")


def test_lookup_first_preserves_rows_and_join_rounded(spark):
    left = spark.createDataFrame([("s", 1.0), ("s", 1.0), ("t", 2.0), (None, 1.0)], "k string, x double")
    dim = spark.createDataFrame([("s", "B"), ("s", "A"), ("u", "C")], "k string, id string")
    got = lookup_first(left, dim, [("k", "k")], ["id"], ["id"])
    assert got.count() == 4
    assert sorted((r["x"], r["id"] or "") for r in got.where(F.col("k") == "s").collect()) == [(1.0, "A"), (1.0, "A")]
    l2 = spark.createDataFrame([(2.5,), (-2.5,)], "x double")
    r2 = spark.createDataFrame([(3.0, "p"), (-3.0, "n")], "y double, tag string")
    got2 = sorted(r["tag"] for r in join_rounded(l2, r2, [], [("x", "y")]).collect())
    assert got2 == ["n", "p"]


def test_patch_and_filters(spark):
    df = spark.createDataFrame([(1, 13, 10, "a"), (2, 5, 0, None)], "id bigint, num bigint, den bigint, s string")
    patches = spark.createDataFrame([(2, 9.75, 10.0)], "id bigint, num double, den double")
    got = {r["id"]: (r["num"], r["den"]) for r in relational.patch_by_key(df, "id", patches, ["num", "den"]).collect()}
    assert got == {1: (13.0, 10.0), 2: (9.75, 10.0)}
    assert relational.filter_sentinel(df, "s", "a").count() == 0
    assert relational.filter_sentinel(df, "s", "a", keep_null=True).count() == 1
    assert relational.filter_not_in(df, "s", ["a"]).count() == 1
    flags = spark.createDataFrame([(False, False), (False, None), (True, False)], "a boolean, b boolean")
    assert relational.drop_all_false(flags, ["a", "b"]).count() == 2


def test_statistics_edge_cases(spark):
    const = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "x double, y double")
    r = {(row["x"], row["y"]): row["r"] for row in profile.correlation_matrix(const, ["x", "y"]).collect()}
    assert r[("x", "y")] is None and r[("y", "y")] is None and abs(r[("x", "x")] - 1) < 1e-9
    hist = profile.distribution(const, "y", 4).collect()
    assert [(h["bin"], h["rows"]) for h in hist] == [(1, 2), (2, 0), (3, 0), (4, 0)]
    spread = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3, 4)], "v double")
    hist2 = profile.distribution(spread, "v", 2).collect()
    assert [(h["bin"], h["rows"]) for h in hist2] == [(1, 2), (2, 3)]
    q = {row["q"]: row["value"] for row in profile.exact_quantiles(spread, ["v"], [0.25, 0.5, 0.9]).collect()}
    assert q == {0.25: 1.0, 0.5: 2.0, 0.9: pytest.approx(3.6)}


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = np.random.default_rng(5)
    columns = {
        "spread": rng.normal(size=60_000), "steep": np.exp(rng.normal(scale=80, size=60_000)),
        "one_value": np.where(rng.random(60_000) < 0.6, 7.0, rng.normal(7, 1e-9, 60_000)), "constant": np.zeros(60_000),
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn("empty", F.lit(None).cast("double"))
    df = df.withColumn("some", F.when(F.col("spread") > 1, F.col("spread")))
    qs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r["column"], r["q"]): r["value"] for r in profile.exact_quantiles(df, df.columns, qs).collect()}
    columns["some"] = columns["spread"][columns["spread"] > 1]
    assert got == {(c, q): pytest.approx(np.quantile(v, q), rel=1e-12) for c, v in columns.items() for q in qs}


def test_ordering_and_samples(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    assert [r["id"] for r in tail_rows(df, 2, ["id"]).collect()] == [19, 18]
    top = top_k(df, [F.col("g").desc(), F.col("id").asc()], 3).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 2), (2, 5), (3, 8)]
    s1 = [r["id"] for r in sample_rows(df, 5, "id", seed=7).collect()]
    s2 = [r["id"] for r in sample_rows(df.repartition(5), 5, "id", seed=7).collect()]
    assert len(s1) == 5 and s1 == s2


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, "x", None), ("a", None, "y", "x"), (None, 5, "x", "z")],
                               "k string, v int, c1 string, c2 string")
    assert sorted(tuple(r) for r in group_sum(df, "k", "v").collect()) == [("a", 1)]
    assert sorted(tuple(r) for r in group_mean(df, "k", "v").collect()) == [("a", 1.0)]
    assert sorted(r[0] or "" for r in union_columns(df, ["c1", "c2"], "c").collect()) == ["", "x", "y", "z"]
    assert [tuple(r) for r in duplicate_groups(df, ["c1"]).collect()] == [("x", 2)]
