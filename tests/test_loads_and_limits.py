"""Reloads, late files, constraints and parsing limits on small rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F
from tessera.operators.profile import distribution
from tessera.operators.quality import enforce_constraints
from tessera.plans import music, products
from tessera.schemas import PLAY_LOG, SONG_CATALOG
from tessera.sources.sinks import reset_namespace, write_keyed
from tessera.streaming import incremental


def _log(spark, rows):
    """Play-log rows from (day of the file, ts, userId, level, page)."""
    base = dict.fromkeys(PLAY_LOG.fieldNames())
    made = [base | {"file_path": f"log_data/2018/11/2018-11-{day:02d}-events.json", "ts": ts, "userId": user, "level": level,
                    "page": page, "sessionId": 1, "itemInSession": i, "firstName": "Ada", "song": "s", "artist": "a", "length": 1.0}
            for i, (day, ts, user, level, page) in enumerate(rows)]
    return spark.createDataFrame([tuple(r[f] for f in PLAY_LOG.fieldNames()) for r in made], PLAY_LOG)


def _catalog(spark):
    row = dict.fromkeys(SONG_CATALOG.fieldNames()) | {"title": "s", "artist_name": "a", "duration": 1.0, "song_id": "S", "artist_id": "A"}
    return spark.createDataFrame([tuple(row[f] for f in SONG_CATALOG.fieldNames())], SONG_CATALOG)


def test_reloading_a_date_keeps_the_other_dates_and_clears_an_emptied_one(spark, scratch):
    first, second = dt.date(2018, 11, 1), dt.date(2018, 11, 2)
    log = _log(spark, [(1, 1541030400000, "1", "free", "NextSong"), (2, 1541116800000, "2", "paid", "NextSong")])
    incremental.load_date_range(spark, log, _catalog(spark), first, second, scratch)
    incremental.load_date_range(spark, log, _catalog(spark), first, first, scratch)
    users = {r.user_id for r in spark.read.parquet(f"{scratch}/users").collect()}
    assert users == {1, 2}
    corrected = _log(spark, [(1, 1541030400000, "1", "free", "Home")])
    incremental.load_date_range(spark, corrected, _catalog(spark), first, first, scratch)
    assert [str(r.load_date) for r in spark.read.parquet(f"{scratch}/songplays").collect()] == ["2018-11-02"]
    assert [r.user_id for r in spark.read.parquet(f"{scratch}/users").collect()] == [2]


def test_a_load_reads_the_log_once_for_plays_and_user_versions(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(1, 1541030400000, "1", "free", "NextSong"), (1, 1541030401000, "1", "free", "NextSong"), (2, 1541116800000, "1", "paid", "NextSong"),
            (2, 1541116800000, "", "free", "NextSong"), (2, 1541116800000, None, None, "NextSong"), (2, 1541116800000, "3", "free", "Home")]
    log, twice = _log(spark, rows).mapInArrow(counted, PLAY_LOG), _catalog(spark).union(_catalog(spark))
    incremental.load_date_range(spark, log, twice, dt.date(2018, 11, 1), dt.date(2018, 11, 3), scratch)
    assert read.value == len(rows)
    versions = spark.read.parquet(f"{scratch}/user_versions").select("load_date", "user_id", "first_name", "last_name", "gender", "level").collect()
    assert sorted((r[0].day, *r[1:]) for r in versions) == [(1, 1, "Ada", None, None, "free"), (2, 1, "Ada", None, None, "paid")]
    fact = spark.read.parquet(f"{scratch}/songplays")
    assert fact.count() == 2 * 5 and sorted(fact.columns) == sorted(incremental.SCHEDULED_FACT)


def test_late_files_neither_age_users_nor_repeat_ids(spark, scratch):
    for i, rows in enumerate([[(2, 2000, "1", "paid", "NextSong"), (2, 3000, "2", "free", "NextSong")],
                              [(1, 1000, "1", "free", "NextSong")]]):
        _log(spark, rows).repartition(2).write.mode("append").json(f"{scratch}/in")
        incremental.load_new_files(spark, f"{scratch}/in", _catalog(spark), f"{scratch}/out", f"{scratch}/cp")
        assert i == 1 or incremental.read_loaded_fact(spark, f"{scratch}/out").count() == 2
    fact = incremental.read_loaded_fact(spark, f"{scratch}/out")
    assert fact.count() == fact.select("songplay_id").distinct().count() == 3
    assert {r.user_id: r.level for r in incremental.read_loaded_users(spark, f"{scratch}/out").collect()} == {1: "paid", 2: "free"}


def test_constraints_hold_on_repartitioned_input(spark):
    rows = spark.range(300).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"), F.repeat(F.lit("x"), (F.col("id") % 5).cast("int")).alias("t"))
    for parts in (3, 7):
        split = enforce_constraints(rows.repartition(parts), ["k"], ["k"], ["v"], max_length={"t": 3})
        got = {r.k: r.v for r in split.where("status = 'accepted'").collect()}
        assert got == {k: max(v for v in range(300) if v % 7 == k and v % 5 <= 3) for k in range(7)}
        assert split.where("status = 'too long: t'").count() == 60


def test_a_value_on_a_bin_edge_falls_in_the_bin_it_starts(spark):
    values = spark.createDataFrame([(1955,), (85019,), (112707,)], "v long")
    counted = {r.bin: r.rows for r in distribution(values, "v", 20).collect() if r.rows}
    assert counted == {1: 1, 16: 1, 20: 1}


def test_pages_are_parsed_once_after_the_join(spark, data_root):
    plan = products.product_table(products._pages(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_catalog_star_reports_and_repeats(spark, scratch):
    reset_namespace(spark, "star_test")
    log = _log(spark, [(1, 1000, "1", "free", "NextSong"), (1, 2000, "", "free", "Home")]).withColumn(
        "song", F.when(F.col("page") == "NextSong", F.col("song")))
    reports = [music.build_catalog_star(spark, log, _catalog(spark), f"{scratch}/{i}").collect() for i in range(2)]
    spark.catalog.setCurrentDatabase("default")
    assert reports[0] == reports[1] and len(reports[0]) == 11
    by_name = {r.check: r for r in reports[0]}
    assert (by_name["staging_events.song"].observed, by_name["staging_events.song"].table_rows) == (1, 2)
    assert by_name["songplays.start_time"].passed and by_name["songplays.start_time"].table_rows == 1
