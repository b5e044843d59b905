"""Recommended songs are new to their listeners and as good as the most played songs."""

import os
from collections import Counter

from tessera.plans import recommendations
from tessera.session import configure
from tessera.sources.tables import read_table


def test_one_taste_gives_the_most_played_new_songs(spark, data_root):
    configure(spark)
    counts = recommendations.play_counts(read_table(spark, os.path.join(data_root, "sf0.001"), "play_log"))
    times, played = Counter(), {}
    for r in counts.collect():
        times[r.song, r.artist] += r.times
        played.setdefault(r.user_id, set()).add((r.song, r.artist))
    order = sorted(times, key=lambda s: (-times[s], s[0].encode(), s[1].encode()))
    expected = {(u, i + 1, *song) for u, known in played.items() for i, song in enumerate([s for s in order if s not in known][:10])}
    assert {tuple(r) for r in recommendations.recommend_songs(counts, tastes=1).collect()} == expected and expected


def test_listeners_get_all_new_songs_if_few_are_left(spark):
    configure(spark)
    # made-up plays: twelve songs, listener 1 knows ten of them, listener 2 all, listener 3 one
    plays = [(u, f"song {i}", "artist", 1 + i) for u, known in ((1, 10), (2, 12), (3, 1)) for i in range(known)]
    counts = spark.createDataFrame(plays, "user_id int, song string, artist string, times long")
    for tastes in (1, 2):
        got = {}
        for r in sorted(recommendations.recommend_songs(counts, tastes=tastes).collect()):
            got.setdefault(r.user_id, []).append((r["rank"], r.song))
        assert {s for _, s in got[1]} == {"song 10", "song 11"} and got.keys() == {1, 3}
        assert [n for n, _ in got[3]] == list(range(1, 11)) and len({s for _, s in got[3]} - {"song 0"}) == 10
    assert recommendations.recommend_songs(counts.where("false")).isEmpty()


def test_held_out_plays_confirm_the_recommendations(spark, data_root):
    configure(spark)
    shares = {r.tastes: r for r in recommendations.held_out_share(read_table(spark, os.path.join(data_root, "sf0.1"), "play_log")).collect()}
    assert shares[1].listeners > 500 and shares[recommendations.TASTES].share >= 0.9 * shares[1].share


def test_played_songs_are_told_apart_by_number(spark, capsys):
    configure(spark)
    counts = spark.createDataFrame([(u, f"song {i}", "artist", 1 + i) for u in range(5) for i in range(3 * u + 1)],
                                   "user_id int, song string, artist string, times long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recommendations.recommend_songs(counts, tastes=1).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("artist#" in line for line in shuffles)
