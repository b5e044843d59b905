"""Repeatable loads of the play log into the music star.

* :func:`load_date_range` – scheduled batch load of a range of run dates.  Files are
  chosen by the date in their path, the fact is partitioned by that date and only the
  loaded dates' partitions are replaced, so rerunning or retrying a date never
  duplicates rows and never touches other dates.
* :func:`load_new_files` – Structured Streaming load of newly arrived log files.  The
  file source's checkpoint records which files were processed; each micro-batch is
  written to its own batch folder (replacing it on a replay), then the users table is
  refreshed by an upsert into a new version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import from_epoch_ms_truncated, hash_key
from tessera.operators.keys import latest_per_key
from tessera.operators.quality import enforce
from tessera.plans import music
from tessera.schemas import PLAY_LOG
from tessera.session import configure, work_dir, write_stage
from tessera.sources.files import scan_run_dates, select_run_dates
from tessera.sources.sinks import (
    current_version, path_exists, prune_own_versions, read_current, write_parquet, write_partitioned,
    write_version,
)
from tessera.sources.tables import read_table

LOG_PREFIX = "log_data/{year}/{month:02d}/{date}"
SCHEDULED_FACT = ["load_date", "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                  "session_id", "location", "user_agent"]


def run_date_of(path_col: str = "file_path") -> F.Column:
    """The run date written in a log file's path (``.../YYYY-MM-DD-events.json``)."""
    return F.to_date(F.regexp_extract(F.col(path_col), r"(\d{4}-\d{2}-\d{2})-events", 1), "yyyy-MM-dd")


def run_dates(start: date, end: date) -> list[date]:
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def scheduled_fact(log: DataFrame, catalog: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Scheduled-preset fact rows with the run date of their file, and ``more`` columns of their play."""
    pairs = music.matched_pairs(log, catalog, "scheduled")
    start = from_epoch_ms_truncated("ts")
    return pairs.select(
        run_date_of().alias("load_date"),
        hash_key(F.col("sessionId").cast("string"), F.date_format(start, "yyyy-MM-dd HH:mm:ss")).alias("songplay_id"),
        start.alias("start_time"), music.user_id().alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").cast("int").alias("session_id"), "location", F.col("userAgent").alias("user_agent"), *more)


def _replace_dates(rows: DataFrame, path: str, dates: list[date], spread: list[str]) -> None:
    """Replace the ``load_date`` partitions of ``dates`` by staged rows; those without rows any more become empty.

    If none of the dates has rows they all become empty partitions, so that a first load leaves a readable table.
    """
    spark = rows.sparkSession
    stored = lambda: {day for day in dates if path_exists(spark, f"{path}/load_date={day}")}
    reloaded = stored()
    write_partitioned(rows, path, ["load_date"], spread=spread, dynamic=True)
    # Only where dates are loaded again, a stored partition doesn't tell whether the new rows hold its date.
    filled = (not reloaded and stored()) or {r[0] for r in rows.select("load_date").distinct().collect()}
    for day in dates:
        if day not in filled and (not filled or path_exists(spark, f"{path}/load_date={day}")):
            write_parquet(rows.drop("load_date").limit(0), f"{path}/load_date={day}")


def load_date_range(spark: SparkSession, log: DataFrame, catalog: DataFrame, start: date, end: date,
                    target: str, strict: bool = False) -> DataFrame:
    """Load the plays of run dates ``start``..``end`` into the star under ``target``.

    Replaces only those dates' partitions of the fact and of the user versions seen per date,
    reloads the four dimensions from all stored dates, and returns the eleven null checks.
    """
    base = target.rstrip("/")
    dates = run_dates(start, end)
    selected = select_run_dates(log, LOG_PREFIX, dates)
    # The log is read once for both tables: every play has a fact row, which carries its listener's attributes as well.
    loaded = write_stage(scheduled_fact(selected, catalog, ["firstName", "lastName", "gender"]), "loaded_plays")
    versions = (loaded.select("load_date", "user_id", F.col("firstName").alias("first_name"),
                              F.col("lastName").alias("last_name"), "gender", "level")
                .where(F.col("user_id").isNotNull()).distinct())
    _replace_dates(loaded.select(*SCHEDULED_FACT), f"{base}/songplays", dates, spread=["start_time"])
    _replace_dates(write_stage(versions, "loaded_versions"), f"{base}/user_versions", dates, spread=["user_id"])
    fact = spark.read.parquet(f"{base}/songplays")
    dims = {
        "users": spark.read.parquet(f"{base}/user_versions").select(*music.USER_COLUMNS).distinct(),
        "songs": music.dim_songs(catalog, "scheduled"),
        "artists": music.dim_artists(catalog, "scheduled"),
        "time": fact.select("start_time").distinct().select(
            "start_time", *[c.alias(n) for n, c in music.time_parts("start_time", "sunday0").items()]),
    }
    for name, df in dims.items():
        write_parquet(df, f"{base}/{name}")
    stored = {name: spark.read.parquet(f"{base}/{name}") for name in dims}
    stored["songplays"] = fact
    report = music.star_null_checks(music.stage_log(selected), catalog, stored)
    return enforce(report, strict)


def load_date_range_from_files(spark: SparkSession, log_root: str, catalog: DataFrame, start: date, end: date,
                               target: str, strict: bool = False) -> DataFrame:
    """As :func:`load_date_range`, reading only the log files under the run dates' rendered
    path prefixes below ``log_root``."""
    log = scan_run_dates(spark, log_root, LOG_PREFIX, run_dates(start, end), PLAY_LOG)
    return load_date_range(spark, log, catalog, start, end, target, strict)


def _next_play_id(spark: SparkSession, base: str, batch_id: int) -> int:
    """One more than the largest id written by the batches before ``batch_id``."""
    for earlier in range(batch_id - 1, -1, -1):  # ids grow, so the last batch with rows has the largest
        path = f"{base}/songplays/batch_id={earlier}"
        if path_exists(spark, path):
            largest = spark.read.parquet(path).agg(F.max("songplay_id")).first()[0]
            if largest is not None:
                return largest + 1
    return 0


def load_new_files(spark: SparkSession, source: str, catalog: DataFrame, target: str, checkpoint: str,
                   schema: T.StructType = PLAY_LOG, fmt: str = "json", files_per_batch: int | None = None,
                   max_batches: int | None = None) -> None:
    """Add newly arrived log files under ``source`` to the songplays fact.

    Runs until every available file is processed (or ``max_batches`` micro-batches ran,
    which simulates a stop); a later call resumes from ``checkpoint``.  Fact rows of a
    batch are written to ``songplays/batch_id=<n>``, replaced if the batch is replayed.
    ``songplay_id`` numbers each batch on from the largest id of the batches before it, so a
    replayed batch gets the same range again.  Of a user's stored and new rows the latest play's is
    kept, whatever order the files arrive in.
    """
    base = target.rstrip("/")
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source)
    written: list[str] = []  # users versions written by this run, oldest first

    def process(batch: DataFrame, batch_id: int) -> None:
        fact = music.fact_plays(batch, catalog, "warehouse")
        fact = fact.withColumn("songplay_id", F.col("songplay_id") + F.lit(_next_play_id(spark, base, batch_id)))
        write_parquet(fact, f"{base}/songplays/batch_id={batch_id}")
        users = music.user_rows(batch, keep_order=True)
        order = list(music.PLAY_ORDER)
        if current_version(spark, f"{base}/users") is not None:
            users = read_current(spark, f"{base}/users", users.schema).unionByName(users)
        path = write_version(spark, f"{base}/users", latest_per_key(users, ["user_id"], order))
        written.append(path)
        prune_own_versions(spark, written)

    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()


def read_loaded_fact(spark: SparkSession, target: str) -> DataFrame:
    """The songplays fact written by :func:`load_new_files`, without its batch column."""
    return spark.read.parquet(f"{target.rstrip('/')}/songplays").select(*music.FACT_COLUMNS)


def read_loaded_users(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, f"{target.rstrip('/')}/users").select(*music.USER_COLUMNS)


# Jobs -------------------------------------------------------------------------------

def music_daily_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every run date found in the log's file paths, then retry the first date to
    show that a rerun replaces rather than duplicates; return the stored fact."""
    configure(spark)
    log = read_table(spark, tables_dir, "play_log")
    catalog = read_table(spark, tables_dir, "song_catalog")
    bounds = log.agg(F.min(run_date_of()).alias("lo"), F.max(run_date_of()).alias("hi")).first()
    target = work_dir(spark, "music_daily_load")
    report = load_date_range(spark, log, catalog, bounds["lo"], bounds["hi"], target)
    write_parquet(report, f"{target}/checks")
    load_date_range(spark, log, catalog, bounds["lo"], bounds["lo"], target)
    return spark.read.parquet(f"{target}/songplays").select(*SCHEDULED_FACT)
