"""Results do not depend on how the inputs happen to be partitioned."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.plans import flights, music
from tessera.sources.tables import read_table


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=13))
def test_music_results_ignore_input_partitioning(spark, data_root, parts):
    tables = os.path.join(data_root, "sf0.001")
    log, catalog = read_table(spark, tables, "play_log"), read_table(spark, tables, "song_catalog")
    log_p, catalog_p = log.repartition(parts), catalog.repartition(max(1, parts // 2))
    for fn in (music.top_songs, music.plays_by_level_song, music.matched_plays):
        assert _rows(fn(log, catalog)) == _rows(fn(log_p, catalog_p))
    for fn in (music.dim_users, music.dim_time, music.play_key_collisions):
        assert _rows(fn(log)) == _rows(fn(log_p))
    assert _rows(music.fact_plays(log, catalog, "lake")) == _rows(music.fact_plays(log_p, catalog_p, "lake"))
