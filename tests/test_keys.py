"""Per-key selection, dense numbering and constraint splitting."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators.keys import first_per_key, latest_per_key, neighbours, sequence_id
from tessera.operators.quality import enforce_constraints


def test_latest_and_first_per_key(spark):
    rows = [(1, 10, "free"), (1, 20, "paid"), (2, 5, "x"), (2, 5, "x")]
    df = spark.createDataFrame(rows, "k int, ts int, level string")
    assert sorted(tuple(r) for r in latest_per_key(df, ["k"], ["ts"]).collect()) == [(1, 20, "paid"), (2, 5, "x")]
    assert sorted(tuple(r) for r in first_per_key(df, ["k"], ["ts"]).collect()) == [(1, 10, "free"), (2, 5, "x")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=0, max_size=60), st.integers(1, 7))
def test_sequence_is_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(parts)
    got = sequence_id(df, ["v"], name="n", start=1, partitions=parts).collect()
    numbers = sorted(r["n"] for r in got)
    assert numbers == list(range(1, len(values) + 1))
    by_number = [r["v"] for r in sorted(got, key=lambda r: r["n"])]
    assert by_number == sorted(values)


def test_sequence_within_groups_with_a_hot_group(spark):
    rows = [("hot", i % 3) for i in range(300)] + [("cold", 1), ("cold", 0)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sequence_id(df, ["v"], name="n", start=0, within=["g"]).collect()
    for g, size in (("hot", 300), ("cold", 2)):
        mine = sorted((r["n"], r["v"]) for r in got if r["g"] == g)
        assert [n for n, _ in mine] == list(range(size))
        assert [v for _, v in mine] == sorted(v for gg, v in rows if gg == g)


def test_enforce_constraints_marks_one_winner(spark):
    rows = [(None, 1), (7, 1), (7, 3), (7, 3), (8, 2)]
    df = spark.createDataFrame(rows, "user_id int, ts int")
    got = sorted((r["user_id"] or -1, r["ts"], r["status"]) for r in
                 enforce_constraints(df, ["user_id"], ["user_id"], ["ts"]).collect())
    assert got == [(-1, 1, "null key"), (7, 1, "duplicate key"), (7, 3, "accepted"), (7, 3, "duplicate key"),
                   (8, 2, "accepted")]


def test_neighbours_stay_within_their_group(spark):
    rows = [("a", 3), ("b", 9), ("a", 1), ("a", 2), (None, 5), (None, 4)] + [("hot", i) for i in range(200)]
    pairs = neighbours(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"]).collect()
    got = sorted((r.before.g or "", r.before.v, r.row.g or "", r.row.v) for r in pairs)
    assert got == sorted([("a", 1, "a", 2), ("a", 2, "a", 3), ("", 4, "", 5)] + [("hot", i, "hot", i + 1) for i in range(199)])
