"""Every corpus operator on nulls, empty and long texts, repeated rows, clashing names and no rows.

All rows are made up for these tests.
"""

import os

import pytest

import corpus_pipeline
from tessera.llm import language, lines, mixing, privacy, sharding, simhash, tokens, vectors
from tessera.session import configure

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, size string, fingerprint string, version int"
PROSE = "The river runs past the old mill and the children play there until the evening bell rings. " * 5
TEXTS = [PROSE, PROSE, None, "", " \n\t", "x", "12 34", "Ein kurzer Satz über das Wetter.\n" * 4, "word " * 200_000, "\x00 odd 😀 text"]
ROWS = [(i, t, None if i % 4 == 3 else "en", None if i % 5 == 4 else f"s{i % 2}", None if t is None else len(t), 7, "s", "f", 1)
        for i, t in enumerate(TEXTS)]
ROWS += [ROWS[0], (None, PROSE, "en", "s0", 9, 7, "s", "f", 1), (None, None, None, None, None, None, None, None, None)]


def _tokens(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return tokens.count_tokens(docs, file.read())


ONE_ROW_EACH = {
    "near copies": simhash.near_copies,
    "languages": lambda docs: language.identify(docs, language.train(docs)),
    "tokens": _tokens,
    "lines": lines.drop_repeated_lines,
    "surrogates": lambda docs: privacy.replace_personal(docs, b"key"),
    "shards": lambda docs: sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], 4),
}


@pytest.fixture
def docs(spark):
    configure(spark)
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_gets_a_result(docs, name):
    result = ONE_ROW_EACH[name](docs)
    key = lambda x: (x is None, x or 0)
    assert sorted((r.doc_id for r in result.collect()), key=key) == sorted((r[0] for r in ROWS), key=key)
    assert ONE_ROW_EACH[name](docs.limit(0)).count() == 0


def test_mix_takes_whole_rows_and_odd_sources(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0


def test_vectors_that_cannot_link_stand_alone(spark):
    configure(spark)
    unit = [1.0, 0.0, 0.0]
    rows = [(1, unit, 1), (2, unit, 1), (3, [0.99, 0.01, 0.0], 1), (4, unit, 2), (5, unit, None), (6, None, 1), (7, [0.0] * 3, 1),
            (8, [1.0, None, 0.0], 1), (9, [1.0, float("nan"), 0.0], 1), (10, [float("inf"), 0.0, 0.0], 1), (11, [], 1), (12, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_vectors(table).collect()}
    assert got == {1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False)} | {i: (0, i, True) for i in range(4, 13)}
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_pipeline_stages_take_odd_and_no_rows(spark, docs, scratch):
    spark.createDataFrame([(1, "none of the texts holds these particular words at all, not even in part")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for part in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            part = stage(spark, part, scratch)
        assert part.columns == [*docs.columns, "shard", "slot"]
        part.collect()


def test_filters_judge_rows_not_ids(spark, scratch):
    other = "Quiet gardens behind the station are open all summer and nobody has to pay for a seat under the trees. "
    item = "A farmer sells forty apples at the market and keeps a third of what is left for her two neighbours and their dogs."
    rows = [(7, PROSE), (3, PROSE), (7, other * 3), (None, PROSE), (7, PROSE), (None, item), (3, other * 3 + item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, scratch)
    assert sorted(r.text for r in kept.collect()) == sorted({text for _, text in rows})
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch)
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, clean.collect()), key=key) == sorted(rows[:5], key=key)
