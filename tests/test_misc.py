"""Session folders, the listener-count options and JSON reject reports."""

import os

import pytest
from pyspark.sql import types as T

from tessera.plans import music
from tessera.session import shared_root, work_dir
from tessera.sources.tables import read_table


def test_work_dirs_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root + "/tessera-work/job/") and a != b


def test_listener_count_sketch_option(spark, data_root):
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "play_log")
    exact = {(r[0], r[1]): r[2] for r in music.approx_song_listeners(log).collect()}
    sketch = {(r[0], r[1]): r[2] for r in music.approx_song_listeners(log, method="sketch").collect()}
    assert exact.keys() == sketch.keys()
    big = [k for k, v in exact.items() if v >= 50]
    assert all(abs(sketch[k] - exact[k]) <= 0.1 * exact[k] for k in big)
    with pytest.raises(ValueError):
        music.approx_song_listeners(log, method="guess")
