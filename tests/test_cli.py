"""The command-line entry point finds jobs and stores a result."""

import os

from tessera.__main__ import available_jobs, main


def test_lists_jobs():
    jobs = available_jobs()
    assert {"top_songs", "flights_star", "music_daily_load", "product_table"} <= set(jobs)


def test_runs_a_job(spark, data_root, scratch):
    out = os.path.join(scratch, "top")
    assert main(["top_songs", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 10
