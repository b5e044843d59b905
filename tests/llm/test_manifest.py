"""The manifest against a plain recursive hash tree; all rows are made up for these tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.manifest import fold, manifest, record_hash
from tessera.session import configure

SCHEMA = "doc_id long, source string, text string, item string, path string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _root(nodes, fanout):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def _rows(count):
    rng = random.Random(5)
    texts = ["", None, "é\n\U0001f600", "plain", "x" * 100_000]
    rows = [(i, rng.choice(["hot", "hot", "hot", "b", "", None, f"rare{i}"]), rng.choice(texts), "i", "p") for i in range(count)]
    return rows + [rows[0], rows[0], (None, None, None, None, None), (None, "hot", "a", "i", "p")]


@pytest.mark.parametrize("fanout,block_levels,count", [(3, 1, 300), (2, 2, 150), (3, 7, 40), (4, 1, 1)])
def test_equals_a_plain_tree_and_proves_every_row(spark, fanout, block_levels, count):
    configure(spark)
    rows = _rows(count)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest(docs, ["doc_id", "text"], carry=["item"], fanout=fanout, block_levels=block_levels)
    folded = got.withColumn("folded", fold(F.col("leaf"), F.col("path"))).collect()

    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, _leaf(r[0], r[2])))
    subroots = {s: _root([leaf for *_, leaf in sorted(g)], fanout) for s, g in groups.items()}
    root = _root([subroots[s] for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))], fanout)
    assert sorted((r.doc_id or -1, r.leaf, r.subroot) for r in folded) == sorted((r[0] or -1, _leaf(r[0], r[2]), subroots[r[1]]) for r in rows)
    assert {r.root for r in folded} == {r.folded for r in folded} == {root}


def test_changed_rows_lead_elsewhere_and_no_rows_give_none(spark):
    configure(spark)
    docs = spark.createDataFrame(_rows(30), SCHEMA).withColumn("received", record_hash(F.col("doc_id"), F.concat("text", F.lit("!"))))
    got = manifest(docs, ["doc_id", "text"], carry=["received"], block_levels=1)
    wrong = got.where((fold(F.col("received"), F.col("path")) == F.col("root")) != (F.col("leaf") == F.col("received")))
    assert wrong.count() == 0
    assert manifest(docs.limit(0), ["doc_id", "text"]).count() == 0
