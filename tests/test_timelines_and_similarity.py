"""As-of joins and similarity joins against plain loops over all rows; the rows are made up for these tests."""

import random

from tessera.operators import similarity
from tessera.operators.similarity import similar_rows
from tessera.operators.timelines import as_of_join
from tessera.session import configure


def test_every_row_meets_the_latest_state_before_it(spark):
    configure(spark)
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["b", None]
    states = [(rng.choice(keys), rng.randrange(100), i) for i in range(60)] + [("hot", 50, 900), ("hot", 50, 901), ("late", None, 5)]
    rows = [(rng.choice(keys + ["late", "none"]), rng.choice([None, *range(110)]), i) for i in range(600)]
    got = as_of_join(spark.createDataFrame(rows, "k string, t int, state int"), spark.createDataFrame(states, "k string, since int, v int"), ["k"], "t", "since")
    exp = {i: max(((s, v) for k2, s, v in states if k2 == k and s is not None and t is not None and s <= t), default=None) for k, t, i in rows}
    assert {r[2]: r[3] and (r[3].since, r[3].v) for r in got.collect()} == exp


def _grams(text):
    text = f"  {text}  "
    return {text[i:i + 3] for i in range(len(text) - 2)}


def test_all_similar_rows_are_found(spark):
    configure(spark)
    rng = random.Random(2)
    words = ["the", "moon", "\U0001f319 river", "of", "a", "älter", "sun", "", "stone"]
    draw = lambda n: list({(" ".join(rng.choices(words, k=rng.randint(1, 4))), rng.choice(["the band", "the bands", "band", "x", ""])) for _ in range(n)})
    left, right = draw(120), draw(200)
    for threshold in (0.5, 0.7):
        got = similar_rows(spark.createDataFrame([*left, (None, "x")], "t string, a string"), spark.createDataFrame([*right, ("x", None)], "t string, a string"),
                           ["t", "a"], threshold).collect()
        share = lambda a, b: len(_grams(a) & _grams(b)) / len(_grams(a) | _grams(b))
        exp = {(*x, *y): min(share(x[0], y[0]), share(x[1], y[1])) for x in left for y in right}
        assert {(*r.left, *r.right): r.similarity for r in got} == {k: v for k, v in exp.items() if v >= threshold}


def test_rows_of_one_very_common_text_are_found_and_only_alike_rows_are_kept(spark, monkeypatch, capsys):
    configure(spark)
    monkeypatch.setattr(similarity, "_LARGE", 20)
    rng = random.Random(3)
    titles = sorted({" ".join(rng.choices(["moon", "river", "sun", "stone", "älter", "\U0001f319"], k=3)) for _ in range(90)})
    left, right = titles[::2], titles[1::2]
    got = similar_rows(spark.createDataFrame([("the band", t) for t in left], "a string, t string"),
                       spark.createDataFrame([("the bands", t) for t in right] + [("other", "moon river")], "a string, t string"), ["a", "t"])
    share = lambda a, b: len(_grams(a) & _grams(b)) / len(_grams(a) | _grams(b))
    exp = {(x, y): min(share("the band", "the bands"), share(x, y)) for x in left for y in right}
    rows = got.collect()
    assert {(r.left.t, r.right.t): r.similarity for r in rows} == {k: v for k, v in exp.items() if v >= 0.5}
    assert len(rows) == len({(r.left.t, r.right.t) for r in rows})
    got.explain()
    assert "keys=[left" not in capsys.readouterr().out  # pairs are judged where they meet, not gathered first
