"""Staging of raw JSON records with refusals.  All records are made up for these tests."""

import json

from tessera.plans.staging import staging_load_errors


def test_refused_values_are_reported_and_other_records_staged(spark, scratch):
    log = [{"song": "ok", "userId": " 39 ", "ts": 1}, {"song": "x" * 257, "userId": "39a"}, {"userId": "", "length": "NaN"},
           {"userId": "99999999999", "sessionId": 3_000_000_000}, {"userId": "99999999999"}, {"song": "é" * 128}]
    songs = [{"title": "ok", "year": 1999, "duration": 1.5}, {"title": "é" * 129, "duration": 1e18}]
    frames = [spark.createDataFrame([("f", json.dumps(r)) for r in rows], "file_path string, record string") for rows in (log, songs)]
    got = {tuple(r) for r in staging_load_errors(*frames, scratch).collect()}
    assert got == {("log", "f", "song", "too long", 1), ("log", "f", "userId", "not a number", 1), ("log", "f", "length", "not a number", 1),
                   ("log", "f", "userId", "out of range", 2), ("log", "f", "sessionId", "out of range", 1),
                   ("song", "f", "title", "too long", 1), ("song", "f", "duration", "out of range", 1)}
    staged = spark.read.parquet(f"{scratch}/log/accepted")
    assert sorted((r.song, r.userId, r.ts) for r in staged.collect()) == [("ok", 39, 1), ("é" * 128, None, None)]
    assert [r.year for r in spark.read.parquet(f"{scratch}/song/accepted").collect()] == [1999]
    assert {r.record for r in spark.read.parquet(f"{scratch}/song/quarantine").collect()} == {json.dumps(songs[1])}
