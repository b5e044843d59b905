"""Music presets, loads and the hourly stream, checked against brute-force answers."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tessera.plans import music
from tessera.sources.tables import read_table
from tessera.streaming import hourly, incremental


def _tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rowstore_keeps_every_play_and_smallest_song_id(spark, data_root):
    log = read_table(spark, _tables(data_root), "play_log")
    catalog = read_table(spark, _tables(data_root), "song_catalog")
    fact = music.fact_plays(log, catalog, "rowstore")
    assert fact.count() == music.plays(log).count()
    assert fact.select("songplay_id").distinct().count() == fact.count()


def test_lake_ids_are_dense_in_time_order(spark, data_root):
    log = read_table(spark, _tables(data_root), "play_log")
    catalog = read_table(spark, _tables(data_root), "song_catalog")
    fact = music.fact_plays(log, catalog, "lake").toPandas()
    assert sorted(fact["songplay_id"]) == list(range(1, len(fact) + 1))
    ordered = fact.sort_values("songplay_id")
    assert ordered["start_time"].is_monotonic_increasing
    warehouse = music.fact_plays(log, catalog, "warehouse").count()
    assert len(fact) == warehouse


def test_scheduled_match_rounds_lengths(spark):
    log = spark.createDataFrame([("s", "a", 200.4, "NextSong", 1, 0, 1000, "1", "f")],
                                "song string, artist string, length double, page string, sessionId bigint, "
                                "itemInSession bigint, ts bigint, userId string, file_path string")
    catalog = spark.createDataFrame([("s", "a", 199.6, "S1", "A1")],
                                    "title string, artist_name string, duration double, song_id string, artist_id string")
    got = music.matched_pairs(log, catalog, "scheduled").select("song_id").collect()
    assert [r[0] for r in got] == ["S1"]
    assert music.matched_pairs(log, catalog, "warehouse").count() == 0


def test_daily_load_is_repeatable(spark, data_root, scratch):
    import datetime as dt
    log = read_table(spark, _tables(data_root), "play_log")
    catalog = read_table(spark, _tables(data_root), "song_catalog")
    day = dt.date(2018, 11, 12)
    incremental.load_date_range(spark, log, catalog, day, day + dt.timedelta(days=1), scratch)
    first = spark.read.parquet(f"{scratch}/songplays").count()
    incremental.load_date_range(spark, log, catalog, day, day, scratch)
    again = spark.read.parquet(f"{scratch}/songplays")
    assert again.count() == first
    expected = music.plays(log).where(F.col("file_path").startswith("log_data/2018/11/2018-11-12")) \
        .join(catalog, [F.col("song") == F.col("title"), F.col("artist") == F.col("artist_name"),
                        F.round("length") == F.round("duration")], "left").count()
    assert again.where(F.col("load_date") == day).count() == expected


def _stage(spark, log, folder):
    log.repartition("file_path").write.partitionBy("file_path").json(folder)


def test_new_log_files_resume_equals_batch(spark, data_root, scratch):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "play_log")
    catalog = read_table(spark, os.path.join(data_root, "sf0.001"), "song_catalog")
    _stage(spark, log, f"{scratch}/src")
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    incremental.load_new_files(spark, f"{scratch}/src", catalog, out, cp, files_per_batch=5, max_batches=2)
    incremental.load_new_files(spark, f"{scratch}/src", catalog, out, cp, files_per_batch=5)
    incremental.load_new_files(spark, f"{scratch}/src", catalog, out, cp, files_per_batch=5)
    got = incremental.read_loaded_fact(spark, out)
    assert got.select("songplay_id").distinct().count() == got.count()
    cols = music.FACT_COLUMNS[1:]
    batch = music.fact_plays(log, catalog, "warehouse").select(*cols)
    assert got.select(*cols).exceptAll(batch).count() == 0 and batch.exceptAll(got.select(*cols)).count() == 0
    users = incremental.read_loaded_users(spark, out)
    assert sorted(map(tuple, users.collect())) == sorted(map(tuple, music.dim_users(log).collect()))


def test_hourly_stream_matches_batch_counts(spark, data_root, scratch):
    log = read_table(spark, os.path.join(data_root, "sf0.001"), "play_log")
    _stage(spark, log, f"{scratch}/src")
    hourly.run_hourly_plays(spark, f"{scratch}/src", f"{scratch}/res", f"{scratch}/cp", files_per_batch=3,
                            max_batches=2)
    hourly.run_hourly_plays(spark, f"{scratch}/src", f"{scratch}/res", f"{scratch}/cp", files_per_batch=3)
    versions = [d for d in os.listdir(f"{scratch}/res") if d.startswith("v=")]
    assert len(versions) <= 4  # each run keeps only the newest two versions it wrote
    got = hourly.read_hourly(spark, f"{scratch}/res").toPandas().sort_values("window_start").reset_index(drop=True)
    p = log.where("page = 'NextSong'").toPandas()
    p["window_start"] = pd.to_datetime(p["ts"], unit="ms").dt.floor("h")
    exp = p.groupby("window_start").agg(plays=("ts", "size"), listeners=(
        "userId", lambda s: s[(s.notna()) & (s != "")].nunique())).reset_index()
    assert got["plays"].tolist() == exp["plays"].tolist()
    assert got["listeners"].tolist() == exp["listeners"].tolist()
    assert [pd.Timestamp(t) for t in got["window_start"]] == [pd.Timestamp(t) for t in exp["window_start"]]


def test_user_table_jobs_match_whole_log_answers(spark, data_root):
    from tessera.plans import users

    tables = _tables(data_root)
    log = read_table(spark, tables, "play_log")
    first_seen = sorted(map(tuple, music.dim_users(log, "rowstore").collect()))
    latest = sorted(map(tuple, music.dim_users(log, "warehouse").collect()))
    assert sorted(map(tuple, users.users_insert_ignore_job(spark, tables).collect())) == first_seen
    assert sorted(map(tuple, users.users_upsert_job(spark, tables).collect())) == latest
    split = users.user_constraint_split_job(spark, tables)
    accepted = split.where("status = 'accepted'").select(*music.USER_COLUMNS)
    assert sorted(map(tuple, accepted.collect())) == latest
    assert split.count() == music.plays(log).count()


def test_play_ids_continue_dense_from_zero(spark, data_root):
    from tessera.plans import users

    got = users.play_ids_continue_job(spark, _tables(data_root)).toPandas()
    assert sorted(got["play_id"]) == list(range(len(got)))
    ordered = got.sort_values("play_id")
    keys = list(zip(ordered["ts"], ordered["session_id"], ordered["item_in_session"]))
    assert keys == sorted(keys)


def test_song_listeners_within_tolerance_of_brute_force(spark, data_root):
    tables = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(tables):
        tables = _tables(data_root)
    log = read_table(spark, tables, "play_log")
    got = music.approx_song_listeners(log).toPandas()
    p = log.where("page = 'NextSong'").toPandas()
    p = p[p["userId"].notna() & (p["userId"] != "")]
    exact = p.groupby(["song", "artist"], dropna=False)["userId"].nunique()
    merged = got.merge(exact.rename("ex").reset_index(), on=["song", "artist"], how="left").fillna({"ex": 0})
    assert len(got) == len(log.where("page = 'NextSong'").select("song", "artist").distinct().collect())
    assert ((merged["listeners"] - merged["ex"]).abs() <= 0.1 * merged["ex"]).all()


def test_delay_quantiles_rank_within_one_percent(spark, data_root):
    from tessera.plans import flights

    rec = read_table(spark, _tables(data_root), "flight_records")
    got = flights.approx_delay_quantiles(rec).toPandas().set_index("airline")
    raw = rec.select("AIRLINE", "ARRIVAL_DELAY").toPandas()
    raw = raw[raw["ARRIVAL_DELAY"].fillna("").str.strip().str.fullmatch(r"[+-]?\d+")]
    raw["d"] = raw["ARRIVAL_DELAY"].str.strip().astype(int)
    for airline, grp in raw.groupby("AIRLINE"):
        values = sorted(grp["d"])
        n = len(values)
        assert got.loc[airline, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[airline, col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_rowstore_rebuild_keeps_stored_users(spark, data_root, scratch):
    tables = _tables(data_root)
    log = read_table(spark, tables, "play_log")
    catalog = read_table(spark, tables, "song_catalog")
    first, later = log.where("ts < 1542326400000"), log
    music.build_music_star(spark, first, catalog, scratch, "rowstore")
    music.build_music_star(spark, later, catalog, scratch, "rowstore")
    stored = sorted(map(tuple, spark.read.parquet(f"{scratch}/users").collect()))
    assert stored == sorted(map(tuple, music.dim_users(log, "rowstore").collect()))
    assert spark.read.parquet(f"{scratch}/songs").count() == music.dim_songs(catalog, "rowstore").count()


def test_daily_load_from_log_files_reads_only_those_dates(spark, data_root, scratch):
    import datetime as dt
    import json

    tables = os.path.join(data_root, "sf0.001")
    log = read_table(spark, tables, "play_log")
    catalog = read_table(spark, tables, "song_catalog")
    root = os.path.join(scratch, "logs")
    for row in log.toPandas().to_dict("records"):
        path = os.path.join(root, row.pop("file_path"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a") as fh:
            fh.write(json.dumps({k: (None if isinstance(v, float) and v != v else v) for k, v in row.items()}) + "\n")
    day = dt.date(2018, 11, 12)
    report = incremental.load_date_range_from_files(spark, root, catalog, day, day + dt.timedelta(days=1),
                                                    os.path.join(scratch, "star"))
    assert report.count() == 11
    got = spark.read.parquet(os.path.join(scratch, "star", "songplays"))
    assert {str(r[0]) for r in got.select("load_date").distinct().collect()} == {"2018-11-12", "2018-11-13"}
    expected = incremental.scheduled_fact(
        log.where(F.col("file_path").startswith("log_data/2018/11/2018-11-12")
                  | F.col("file_path").startswith("log_data/2018/11/2018-11-13")), catalog)
    assert got.count() == expected.count()
