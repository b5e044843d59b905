"""Fits over several variables, active listeners from daily summaries, and a first load of dates without plays."""

import datetime as dt
import os

import numpy as np
import pandas as pd

from tessera.operators.profile import least_squares
from tessera.plans import flights, listeners
from tessera.session import configure
from tessera.sources.tables import read_table
from tessera.streaming.incremental import load_date_range


def test_fit_equals_a_least_squares_solver(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    got = {r.term: r for r in flights.arrival_delay_fit_job(spark, tables).collect()}
    names = ["ARRIVAL_DELAY", "DEPARTURE_DELAY", "TAXI_OUT", "DISTANCE"]
    used = pd.read_parquet(os.path.join(tables, "flight_records.parquet"), columns=names).apply(pd.to_numeric, errors="coerce").dropna()
    x = np.column_stack([np.ones(len(used)), used[names[1:]]])
    exp, error, *_ = np.linalg.lstsq(x, used[names[0]], rcond=None)
    assert np.allclose([got[t].coefficient for t in ["intercept", *names[1:]]], exp)
    assert got["intercept"].flights == len(used)
    assert np.isclose(got["intercept"].r2, 1 - error[0] / ((used[names[0]] - used[names[0]].mean()) ** 2).sum())


def test_fit_tells_when_there_is_no_single_best_one(spark):
    fit = lambda rows: [(r.coefficient, r.rows, r.r2) for r in least_squares(spark.createDataFrame(rows, "y long, a long, b long"), "y", ["a", "b"]).collect()]
    assert fit([(1, 2, 4), (2, 3, 6), (5, 4, 8), (None, 1, 1)]) == [(None, 3, None)] * 3
    assert fit([]) == [(None, 0, None)] * 3
    assert fit([(5, 1, 0), (5, 0, 1), (5, 0, 0), (5, 3, 1)]) == [(5.0, 4, None), (0.0, 4, None), (0.0, 4, None)]


def test_active_listeners_of_days_weeks_and_months(spark, data_root, scratch):
    configure(spark)
    log = read_table(spark, os.path.join(data_root, "sf0.01"), "play_log")
    for part in (log.where("ts % 2 = 0"), log, log.where("ts % 3 = 0")):  # loaded in parts and again
        listeners.store_daily_listeners(spark, part, f"{scratch}/days")
    plays = log.where("page = 'NextSong' AND userId != ''").selectExpr("to_date(timestamp_millis(ts)) AS day", "userId").distinct().toPandas()
    got = listeners.active_listeners(spark, f"{scratch}/days").collect()
    assert {r.date for r in got} == set(plays.day)
    for r in got:
        for days, found in ((1, r.daily_listeners), (7, r.weekly_listeners), (30, r.monthly_listeners)):
            exact = plays[(plays.day <= r.date) & (plays.day > r.date - dt.timedelta(days))].userId.nunique()
            assert abs(found - exact) <= max(2, 0.05 * exact)


def test_first_load_of_dates_without_plays_leaves_empty_tables(spark, data_root, scratch):
    configure(spark)
    log, catalog = (read_table(spark, os.path.join(data_root, "sf0.001"), t) for t in ("play_log", "song_catalog"))
    load_date_range(spark, log, catalog, dt.date(2017, 1, 1), dt.date(2017, 1, 2), scratch)
    assert [spark.read.parquet(f"{scratch}/{t}").count() for t in ("songplays", "users", "time")] == [0, 0, 0]
    load_date_range(spark, log, catalog, dt.date(2018, 11, 1), dt.date(2018, 11, 30), scratch)
    assert spark.read.parquet(f"{scratch}/songplays").count() > 0
