"""The prefix trie against one built from all openings; the chat turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.prefixes import prefix_trie, turn_sequences
from tessera.session import configure

SCHEMA = "conv_id long, turn long, role string, text string, head string, depth int, size string"


def _chats():
    rng = random.Random(11)
    chats = {c: [(rng.choice("ua"), rng.choice(["", "hi", "héllo", "x" * 300])) for _ in range(rng.randint(1, 5))] for c in range(120)}
    for c in range(500, 1300):  # copies of one conversation, more than one list of ids holds
        chats[c] = [("u", "same"), ("a", "copy")]
    chats[2000] = [("u", "long")] * 3000
    return chats


def _trie(chats):
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in chats.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
            if depth:
                below[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    sums, rows = {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[k][0] for k in below[node]) or 1
        saved = sum(sums[k][1] for k in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        sums[node] = leaves, saved
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(below[node]), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("container", [1, 5, 1000])
def test_every_opening_has_its_node(spark, container):
    configure(spark)
    chats = _chats()
    if container < 1000:
        del chats[2000]
    turns = spark.createDataFrame([(c, i if i else None, r, t or None, "h", 1, "s") for c, ts in chats.items() for i, (r, t) in enumerate(ts)], SCHEMA)
    got = prefix_trie(turn_sequences(turns), container).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got) == _trie(chats)


def test_conversations_without_turns_stand_at_the_root(spark):
    configure(spark)
    empty = turn_sequences(spark.createDataFrame([], SCHEMA))
    assert prefix_trie(empty).count() == 0
    rows = spark.createDataFrame([(4, None), (9, []), (None, [])], "conv_id long, turns array<struct<key:binary,size:long>>")
    assert [tuple(r) for r in prefix_trie(rows).collect()] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]
