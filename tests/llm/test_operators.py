"""Corpus operators against brute force, exact round trips and held-out texts, on generated rows."""

import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import decontamination, graph, language, lines, mixing, privacy, sharding, simhash, tokens, vectors
from tessera.session import configure


@pytest.fixture(autouse=True)
def configured(spark):
    configure(spark)


def _words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n)]


def _groups(n, linked):
    """Smallest member reachable of 0..n-1."""
    group = list(range(n))
    while True:
        before = list(group)
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}


def test_fingerprints_within_three_bits_are_connected(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for p in list(prints)[:60]:  # neighbours at one to five bits, some of them all in one block of bits
        for bits in range(1, 6):
            places = rng.sample(range(16) if rng.random() < 0.5 else range(64), bits)
            prints.add(p ^ sum(1 << i for i in places))
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    pairs = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 3]
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.component for r in graph.components(simhash.link_fingerprints(table)).collect()}
    groups = _groups(len(prints), pairs)
    assert [got.get(p, p) for p in prints] == [prints[g] for g in groups]


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    rows = np.concatenate([centres + rng.standard_normal((20, 16)) * s for s in (0, 0.1, 0.2, 0.25, 0.3)]).astype(np.float32)
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    table = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(table).collect()}
    expected = close.sum(axis=1) - 1
    assert all(got[i] <= n for i, n in enumerate(expected))
    assert sum(got.values()) >= 0.95 * expected.sum()


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    rng = random.Random(4)
    pieces = ["the", " house", "  ", "\n\n", "don't", "'S", "é", "中文", "😀", "՘", "꟝", "<|endoftext|>", "12345", "...", "\t", " ", "x" * 300]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(300)]
    counter, library = tokens.TokenCounter(content, tokens.whole_tokens(content)), Tokenizer.from_file(path)
    assert [counter.count(t) for t in texts] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(5)
    alphabets = {"xx": "aeioubcdf", "yy": "aeioulmnp", "zz": "aeиоуклмн"}
    rows = [(i, " ".join(_words(rng, 30, alphabets[lang])), lang) for i, lang in enumerate(list(alphabets) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(docs.where("doc_id < 240"))
    other = spark.createDataFrame([(900, "ქართული ენა არის ლამაზი და ძველი"), (901, "123 !?")], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify(docs.drop("lang").where("doc_id >= 240").union(other), models).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[240:]) >= 58
    assert not any(found[i].rejected for i in range(240, 300))
    assert found[900].rejected and (found[901].lang_pred, found[901].score) == ("und", 0.0)


def test_mix_meets_targets_and_keeps_lengths(spark):
    assert mixing.share_targets({"a": 10, "b": 100, None: 90}, (5, 2, 1)) == pytest.approx({"a": 30, "b": 170 * 2 / 3, None: 170 / 3})
    rng = random.Random(6)
    rows = [(i, f"s{i % 3}", int(rng.lognormvariate(5, 1)) + 1) for i in range(3000)]
    plan = mixing.plan_mix(spark.createDataFrame(rows, "id long, source string, size long"), (5, 2, 1))
    from pyspark.sql import functions as F
    taken = spark.createDataFrame(rows, "id long, source string, size long").withColumn("copies", plan.copies(F.col("id"), F.col("source"), F.col("size"))).collect()
    for source, target in plan.targets.items():
        mine = [r for r in taken if r.source == source]
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 5
        assert all(0 <= r.copies <= 3 for r in mine)
        mean = sum(r.size for r in mine) / len(mine)
        assert sum(r.size * r.copies for r in mine) / sum(r.copies for r in mine) == pytest.approx(mean, rel=0.15)


def test_hilbert_neighbours_touch_and_shards_are_boxes(spark):
    curve = sorted(itertools.product(range(4), repeat=3), key=lambda p: sharding.hilbert_index(p, 2))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(curve, curve[1:]))
    docs = spark.createDataFrame([(i, f"l{i % 8}", i // 8) for i in range(512)], "doc_id long, lang string, age long")
    rows = sharding.hilbert_shards(docs, ["lang", "age"], 8).collect()
    shards = [[r for r in rows if r.shard == s] for s in range(8)]
    assert all(sorted(r.slot for r in s) == list(range(64)) for s in shards)
    assert all(len({r.lang for r in s}) <= 4 and len({r.age for r in s}) <= 32 for s in shards)


def test_repeated_line_runs_match_brute_force(spark):
    rng = random.Random(7)
    texts = ["\n".join(rng.choices("abcde ", k=rng.randint(0, 25))) for _ in range(60)]
    first, expected = {}, []
    for i, text in enumerate(texts):
        split = text.split("\n")
        full = [k for k, line in enumerate(split) if line.strip()]
        gone = set()
        for a in range(len(full) - 2):
            doc, at = first.setdefault(tuple(split[k].strip() for k in full[a:a + 3]), (i, a))
            if doc != i or a >= at + 3:
                gone |= set(full[a:a + 3])
        expected.append("\n".join(line for k, line in enumerate(split) if k not in gone))
    # equal texts under different ids are still different places
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(60)] == expected


def test_rewritten_benchmark_questions_are_found(spark):
    item = "On Monday the farmer Alice sold 12 boxes of pears and 7 kg of plums, then Alice carried 12 boxes home before the rain came."
    changed = item.replace("Alice", "Bruno").replace("12", "31").replace("7 kg", "4 pounds")
    mixed_up = item.replace("Alice sold 12", "Bruno sold 31").replace("7 kg", "4 pounds")
    texts = [item, "Some words first. " + changed + " More follow.", mixed_up, "The farmer sold pears on Monday and went home."]
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = {r.doc_id: r.changed for r in decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()}
    assert found.keys() == {0, 1} and found[0] == 0 and found[1] == 4


def test_surrogates_keep_form_and_identity(spark):
    texts = ["Mail Mr. Ivan Petrov at ivan.petrov@mail.example.com or +1 (017) 555-7713; Petrov pays with 4539 1488 0343 6467.",
             "From ivan.petrov@mail.example.com at 10.20.30.40", "Nothing here, 3 apples."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c = (r.text for r in sorted(privacy.replace_personal(docs, b"k").collect()))
    assert c == texts[2] and not re.search("ivan|Petrov|7713|6467|10.20.30.40", a + b)
    mail = re.search(r"\S+@\S+", a)[0]
    assert mail in b and re.fullmatch(r"[a-z]{4}\.[a-z]{6}@[a-z]{4}\.[a-z]{7}\.com", mail)
    card = re.search(r"\d{4}( \d{4}){3}", a)[0]
    assert privacy._check_sum(card.replace(" ", "")) == 0
    assert len(set(re.findall(r"Mr\. \w+(?:-\w+)? (\w+)|; (\w+) pays", a)[0][:1]) | {re.search(r"; (\w+) pays", a)[1]}) == 1


def test_surrogates_stay_distinct_when_names_run_out(spark):
    values = spark.createDataFrame([("given-f", f"N{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}") for i in range(100)], "kind string, value string")
    assigned = privacy.assign_surrogates(values, b"k").collect()
    assert len({r.surrogate for r in assigned}) == 100


def test_surrogates_outlast_every_short_form(spark):
    addresses = [("ip", ".".join(f"{i:04d}")) for i in range(10000)]  # all there are of one-digit parts
    surnames = [("surname", a + b) for a in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" for b in "abcdefghijklmnopqrstuvwxyz"]
    values = addresses + surnames
    assigned = privacy.assign_surrogates(spark.createDataFrame(values, "kind string, value string"), b"k").collect()
    new = {(r.kind, r.surrogate) for r in assigned}
    assert {(r.kind, r.value) for r in assigned} == set(values) and len(new) == len(assigned) == len(values)
    assert not new & set(values)


def test_account_numbers_keep_valid_check_digits():
    valid, other = "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"
    for attempt in range(6):
        new = privacy.surrogate("iban", valid, attempt, b"k")
        assert new[:2] == "GB" and new != valid and privacy._iban_remainder(new) == 1
    assert len(privacy.surrogate("iban", other, 0, b"k")) == len(other)


def test_lines_of_one_very_long_text(spark):
    count = 200_000
    text = "\n".join(["alpha", "beta", "gamma", ""] * (count // 4))
    got = lines.drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert got.text.split() == ["alpha", "beta", "gamma"] and got.removed == count // 4 * 3 - 3


def _leaks(spark, items, texts):
    tables = [spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string") for name, rows in (("doc_id", texts), ("item_id", items))]
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(*tables).collect()}


def test_copies_of_mostly_numbers_and_names_are_found(spark):
    items = ["Compute 12 + 7, 30 - 4, 5 x 6, 81 / 9 and 14 + 2.", "Did Anna Berg, Carl Dahl, Eva Falk or Gus Holm win?"]
    texts = [f"Some words first. {item} More follow." for item in items] + ["Compute nothing. Did Anna Berg win?"]
    assert _leaks(spark, items, texts) == {(0, 0), (1, 1)}


def test_short_questions_are_found_after_headings_and_numbering(spark):
    item = "How many apples does Alice have left?"
    changed = item.replace("Alice", "Bruno")
    texts = [f"{before}{changed}" for before in ("", "Well. ", "First exercise\n", "First Exercise\n", "Read on\n- ", "and then 4) ")]
    assert _leaks(spark, [item], texts) == {(i, 0) for i in range(len(texts))}


def test_replaced_names_and_numbers_may_have_more_words(spark):
    item = ("In the morning the old baker gave his neighbour Alice some fresh bread and then asked her for 1000 "
            "small coins because the mill had raised its price again.")
    texts = [item.replace("Alice", "Mary Ann").replace("1000", "2 500"), item.replace("Alice", "Bob")]
    assert _leaks(spark, [item], [texts[0], texts[1], "The old baker gave his neighbour bread."]) == {(0, 0), (1, 0)}
    short = "The girl Alice sold some pears."
    assert _leaks(spark, [short], [short.replace("Alice", "Mary Ann")]) == {(0, 0)}


def test_long_repeated_passages_of_one_or_two_lines_go(spark):
    rng = random.Random(10)
    one, a, b, short = (" ".join(_words(rng, n)) for n in (60, 30, 25, 40))
    texts = [f"{one}\n{short}", f"{a}\n{b}", one, f"new\n{one}\nlines", f"{a}\n\n{b}\nmore", f"{short}\nother", a]
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in range(7)] == [texts[0], texts[1], "", "new\nlines", "\nmore", texts[5], a]


def test_unknown_languages_of_the_same_script_are_rejected_despite_a_wrong_label(spark):
    rng = random.Random(11)
    made = lambda letters: " ".join(_words(rng, 30, letters))
    rows = [(i, made(letters), lang) for i, (lang, letters) in enumerate([("xx", "aeioubcdf"), ("yy", "aeioulmnp")] * 150)]
    models = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    held_back = [(made("aeioubcdf"), "xx") for _ in range(150)] + [(made("aeioulmnp"), "yy") for _ in range(150)]
    wrong = [(made("aeiougkst"), lang) for lang in ("xx", "yy")]
    language._calibrate(models, spark.createDataFrame(held_back + wrong, "text string, lang string").select("lang", "text"))
    texts = [made("aeioubcdf") for _ in range(20)] + [made("aeiougkst") for _ in range(20)]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), models).collect()
    assert {r.doc_id for r in found if r.rejected} == set(range(20, 40))
