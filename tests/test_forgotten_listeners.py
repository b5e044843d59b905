"""Listeners who cancelled their account disappear from the stored songplays and users."""

import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import music, users
from tessera.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cancelled_listeners_are_forgotten(spark, data_root, scratch, scale):
    tables = os.path.join(data_root, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    log, catalog = (read_table(spark, tables, name) for name in ("play_log", "song_catalog"))
    cancelled = {int(r.userId) for r in log.where("page = 'Cancellation Confirmation'").collect() if (r.userId or "").strip().isdigit()}
    got = users.forget_listeners(spark, log, catalog, scratch)
    keep = F.col("user_id").isNull() | ~F.col("user_id").isin(list(cancelled))
    plays, listeners = (df.where(keep) for df in (music.fact_plays(log, catalog).drop("songplay_id"), music.dim_users(log)))
    rows = got.drop("songplay_id")
    assert rows.exceptAll(plays).isEmpty() and plays.exceptAll(rows).isEmpty()
    assert got.select("songplay_id").distinct().count() == got.count()
    stored = spark.read.parquet(f"{scratch}/users").drop("part")
    assert stored.exceptAll(listeners).isEmpty() and listeners.exceptAll(stored).isEmpty()
