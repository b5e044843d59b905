"""Readers and writers round-trip through fresh folders."""

import datetime as dt
import gzip
import io
import json
import os
import zipfile

from pyspark.sql import functions as F
from tessera.sources import archives, parts, sinks


def test_zip_archive_of_many_files_is_read_by_many_tasks(spark, scratch):
    # made-up records with everything that CSV has to quote
    values = ["0005", " padded ", 'a "quote", a comma', "back\\slash\\", "line\nbreak", "cr\rlf\r\n", "é", "", None, "NA", "null"]
    quoted = ['' if v is None else '"' + v.replace('"', '""') + '"' for v in values]
    with zipfile.ZipFile(os.path.join(scratch, "all.zip"), "w", zipfile.ZIP_DEFLATED) as zf:
        for i in range(12):
            zf.writestr(f"part/flights-{i}.csv", "n,other,v\n" + "".join(f"{i},x,{q}\n" for q in quoted))
        zf.writestr("part/airlines.csv", "n,v\n99,unwanted\n")
        zf.writestr("part/flights-empty.csv", "n,other,v\n")
    df = archives.scan_zip_csv(spark, os.path.join(scratch, "all.zip"), ["v", "n", "absent"], ["part/flights-*.csv"])
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    key = lambda r: (r[0], r[1] is None, r[1] or "")
    assert sorted([(r.n, r.v) for r in rows], key=key) == sorted([(str(i), v) for i in range(12) for v in values], key=key)
    assert len({r.task for r in rows}) == 12 and {r.absent for r in rows} == {None}
    assert archives.scan_zip_csv(spark, scratch, ["v"], ["no such file"]).count() == 0


def test_insert_ignore_and_upsert_are_repeatable(spark, scratch):
    target = f"{scratch}/users"
    stored = spark.createDataFrame([(1, "a", 1)], "user_id int, name string, ts int")
    sinks.write_parquet(stored, target)
    batch = spark.createDataFrame([(1, "z", 5), (2, "b", 2), (2, "c", 3)], "user_id int, name string, ts int")
    for _ in range(2):
        sinks.insert_ignore(spark, target, batch, ["user_id"], ["ts"])
        got = sorted(tuple(r) for r in spark.read.parquet(target).collect())
        assert got == [(1, "a", 1), (2, "b", 2)]
    root = f"{scratch}/versions"
    parts.upsert(spark, root, stored, ["user_id"], ["ts"])
    for _ in range(2):
        parts.upsert(spark, root, batch, ["user_id"], ["ts"])
        got = sorted(tuple(r) for r in parts.read_buckets(spark, root, stored.schema).collect())
        assert got == [(1, "z", 5), (2, "c", 3)]


def _stored_files(root):
    return {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns
            for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_upsert_writes_only_the_buckets_of_its_batch(spark, scratch):
    root, schema = f"{scratch}/users", "user_id int, name string, ts int"
    parts.upsert(spark, root, spark.createDataFrame([(i, "old", 1) for i in range(500)], schema), ["user_id"], ["ts"], buckets=16)
    before = _stored_files(root)
    touched = parts.upsert(spark, root, spark.createDataFrame([(7, "new", 0)], schema), ["user_id"], ["ts"], buckets=16)
    after = _stored_files(root)
    assert len(touched) == 1 and before.items() <= after.items() and len(after) == len(before) + 1
    assert parts.upsert(spark, root, spark.createDataFrame([], schema), ["user_id"], ["ts"], buckets=16) == []
    got = {r.user_id: r.name for r in parts.read_buckets(spark, root, spark.createDataFrame([], schema).schema).collect()}
    assert got == {i: "new" if i == 7 else "old" for i in range(500)}


def test_erased_keys_leave_no_row_and_other_files_alone(spark, scratch):
    rows = [(k, i) for k in range(40) for i in range(5)] + [(100, i) for i in range(400)] + [(None, 1), (None, 1)]
    parts.write_parts(spark.createDataFrame(rows, "k int, i int"), f"{scratch}/t", ["k", "i"], parts=12)
    before = _stored_files(f"{scratch}/t")
    gone = spark.createDataFrame([(3,), (100,), (None,), (77,)], "k int")  # 100 fills several parts alone
    touched = parts.erase_keys(spark, f"{scratch}/t", gone)
    after = _stored_files(f"{scratch}/t")
    untouched = {f: t for f, t in before.items() if not any(f"part={p}/" in f for p in touched)}
    assert len(untouched) > 1 and untouched.items() <= after.items()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r.k, r.i) for r in spark.read.parquet(f"{scratch}/t").collect()], key=key) == sorted([r for r in rows if r[0] not in (3, 100)], key=key)
    assert parts.erase_keys(spark, f"{scratch}/t", gone) == [] and _stored_files(f"{scratch}/t") == after


def test_keyed_store_answers_point_lookups(spark, scratch):
    df = spark.range(1000).select((F.col("id") % 50).alias("s"), F.col("id").alias("i"))
    sinks.write_keyed(df, f"{scratch}/k", ["s"], ["i"])
    got = spark.read.parquet(f"{scratch}/k").where("s = 7 AND i = 57").collect()
    assert [tuple(r) for r in got] == [(7, 57)]


def test_partitioned_dynamic_overwrite_keeps_other_dates(spark, scratch):
    a = spark.createDataFrame([("2018-11-01", 1), ("2018-11-02", 2)], "d string, v int")
    sinks.write_partitioned(a, f"{scratch}/p", ["d"], dynamic=True)
    b = spark.createDataFrame([("2018-11-02", 3)], "d string, v int")
    sinks.write_partitioned(b, f"{scratch}/p", ["d"], dynamic=True)
    got = sorted((str(r["d"]), r["v"]) for r in spark.read.parquet(f"{scratch}/p").collect())
    assert got == [("2018-11-01", 1), ("2018-11-02", 3)]


def test_small_folders_read_back_as_spark_writes_them(spark, scratch):
    odd = ["a", "", None, "a/b=c", "50% é:*", "__x", 'q"\\[x]', "2018"]
    rows = [(y, a, f"song {i}", float(i)) for i, (y, a) in enumerate([(y, a) for y in (None, 0, 1999) for a in odd] * 3)]
    df = spark.createDataFrame(rows, "year int, artist string, title string, length double").repartition(5)
    sinks.write_partitioned(df, f"{scratch}/plain", ["year", "artist"])
    for _ in range(2):  # a rerun replaces the table
        sinks.write_small_folders(df, f"{scratch}/small", ["year", "artist"], spread=["title"], tasks=3)
        plain, small = (spark.read.parquet(f"{scratch}/{t}") for t in ("plain", "small"))
        assert small.schema == plain.schema and small.count() == len(rows) and small.exceptAll(plain).isEmpty()
    folders = [{os.path.relpath(d, f"{scratch}/{t}") for d, _, names in os.walk(f"{scratch}/{t}") if any(n.endswith(".parquet") for n in names)}
               for t in ("plain", "small")]
    assert folders[0] == folders[1]
    sinks.write_small_folders(df.where("false"), f"{scratch}/small", ["year", "artist"])
    assert [n for n in os.listdir(f"{scratch}/small") if not n.startswith((".", "_"))] == []
