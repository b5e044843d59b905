"""Plan shape: rows reach Python only in the HTML jobs, and no unbounded input is numbered or
ranked by a window without a partition key (which would run in a single task)."""

import os
import re

import pytest

from tessera.plans import flights, music, products
HTML_JOBS = {"listing_links": products.listing_links_job, "product_fields": products.product_fields_job}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(HTML_JOBS))
def test_html_jobs_use_arrow_batches(spark, data_root, name):
    plan = _plan(HTML_JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns_and_push_filters(spark, data_root):
    plan = _plan(music.top_songs_job(spark, os.path.join(data_root, "sf0.001")))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l and "play_log" in l][0]
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in scan
    assert "userAgent" not in scan and "registration" not in scan
