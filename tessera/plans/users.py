"""Maintaining the users table and play ids across loads.

A first load covers plays before a cut-off; a later batch covers the rest.  The jobs
show the three ways a batch meets stored rows: stored rows win (insert-ignore), the
batch wins (upsert into a new version), or declared constraints split accepted from
rejected rows.  Listeners who cancel their account can be erased from the stored tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import first_per_key, identity_id, sequence_id
from tessera.operators.quality import enforce_constraints
from tessera.plans.music import (
    DIM_USERS_SQL, FACT_COLUMNS, PLAY_ORDER, USER_COLUMNS, dim_users, fact_plays, plays, user_id, user_rows,
)
from tessera.schemas import PLAY_LOG
from tessera.session import configure, work_dir
from tessera.sources.files import scan_run_dates, select_run_dates
from tessera.sources.parts import erase_keys, read_buckets, upsert, write_parts
from tessera.sources.sinks import insert_ignore, write_parquet
from tessera.sources.tables import read_table

CUTOFF = datetime(2018, 11, 16, tzinfo=timezone.utc)
LOG_PREFIX = "log_data/{year}/{month:02d}/{date}"


def _epoch_ms(moment: datetime) -> int:
    return int(moment.timestamp() * 1000)


def split_at(log: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Plays before ``cutoff`` and from then on."""
    edge = _epoch_ms(cutoff)
    return log.where(F.col("ts") < edge), log.where(F.col("ts") >= edge)


def users_insert_ignore(spark: SparkSession, log: DataFrame, target: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Load first-seen users before the cut-off, then add only new users from the rest."""
    first, later = split_at(log, cutoff)
    order = list(PLAY_ORDER)
    write_parquet(first_per_key(user_rows(first, keep_order=True), ["user_id"], order), target)
    batch = user_rows(later, keep_order=True)
    insert_ignore(spark, target, batch, ["user_id"], order)
    return spark.read.parquet(target).select(*USER_COLUMNS)


def users_upsert(spark: SparkSession, log: DataFrame, root: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Latest users before the cut-off as version 1; merging the later batch writes version 2, with the buckets
    that changed, which readers pick up once committed."""
    rows = [user_rows(part, keep_order=True) for part in split_at(log, cutoff)]
    for batch in rows:
        upsert(spark, root, batch, ["user_id"], list(PLAY_ORDER))
    return read_buckets(spark, root, rows[0].schema).select(*USER_COLUMNS)


def forget_listeners(spark: SparkSession, log: DataFrame, catalog: DataFrame, target: str) -> DataFrame:
    """Store the songplays and users, then erase everyone who cancelled their account from both; return the songplays left.

    Stored files without a row of these listeners are not rewritten.  Plays without a listener id stay.
    """
    write_parts(fact_plays(log, catalog), f"{target}/songplays", ["user_id", "start_time", "songplay_id"])
    write_parts(dim_users(log), f"{target}/users", ["user_id"])
    cancelled = log.where(F.col("page") == "Cancellation Confirmation").select(user_id().alias("user_id")).distinct()
    for table in ("songplays", "users"):
        erase_keys(spark, f"{target}/{table}", cancelled)
    return spark.read.parquet(f"{target}/songplays").select(*FACT_COLUMNS)


def user_constraint_split(log: DataFrame) -> DataFrame:
    """Candidate user rows of every play, each marked accepted, 'null key' or 'duplicate key'."""
    candidates = plays(log).select(
        user_id().alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", "ts", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"))
    return enforce_constraints(candidates, ["user_id"], ["user_id"], ["ts", "session_id", "item_in_session"])


def play_ids_continue(log: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Dense play ids from 0 for the first load, continuing after its largest id for the second."""
    first, later = split_at(plays(log), cutoff)
    cols = ["ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session")]
    order = ["ts", "session_id", "item_in_session"]
    loaded = sequence_id(first.select(*cols), order, name="play_id", start=0)
    stored_max = loaded.agg(F.max("play_id")).first()[0]
    second = identity_id(later.select(*cols), order, name="play_id", stored_max=stored_max, seed=0)
    return loaded.unionByName(second)


def log_events_for_date(log: DataFrame, run_date: date) -> DataFrame:
    """Every event stored in the files of one run date (by path, not by ``ts``)."""
    return select_run_dates(log, LOG_PREFIX, [run_date])


def read_log_events_for_date(spark: SparkSession, log_root: str, run_date: date) -> DataFrame:
    """As :func:`log_events_for_date`, reading only the files under the date's path prefix below ``log_root``."""
    return scan_run_dates(spark, log_root, LOG_PREFIX, [run_date], PLAY_LOG)


# Jobs -------------------------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "play_log")


def users_insert_ignore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_insert_ignore(spark, _log(spark, tables_dir), work_dir(spark, "users_insert_ignore"))


def users_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_upsert(spark, _log(spark, tables_dir), work_dir(spark, "users_upsert"))


def forget_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forget_listeners(spark, _log(spark, tables_dir), read_table(spark, tables_dir, "song_catalog"), work_dir(spark, "forget_listeners"))


def user_constraint_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split candidates, store accepted rows as users and rejected rows in quarantine."""
    split = user_constraint_split(_log(spark, tables_dir))
    out = work_dir(spark, "user_constraint_split")
    write_parquet(split, f"{out}/all")
    stored = spark.read.parquet(f"{out}/all")
    write_parquet(stored.where(F.col("status") == "accepted").drop("status"), f"{out}/users")
    write_parquet(stored.where(F.col("status") != "accepted"), f"{out}/quarantine")
    return stored


def play_ids_continue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return play_ids_continue(_log(spark, tables_dir))


def log_events_for_date_job(spark: SparkSession, tables_dir: str, run_date: date = date(2018, 11, 12)) -> DataFrame:
    return log_events_for_date(_log(spark, tables_dir), run_date)


# Cross-check SQL: the same results in DuckDB dialect, over the raw tables registered as views ------

LOG_EVENTS_FOR_DATE_SQL = "SELECT * FROM play_log WHERE starts_with(file_path, 'log_data/2018/11/2018-11-12')"

USERS_INSERT_IGNORE_SQL = DIM_USERS_SQL.replace("ORDER BY ts DESC, sessionId DESC, itemInSession DESC",
                                                "ORDER BY ts, sessionId, itemInSession")

USERS_UPSERT_SQL = DIM_USERS_SQL

USER_CONSTRAINT_SPLIT_SQL = """WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END
         AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts, sessionId AS session_id,
         itemInSession AS item_in_session
  FROM play_log WHERE page = 'NextSong')
SELECT user_id, first_name, last_name, gender, level, ts, session_id, item_in_session,
       CASE WHEN user_id IS NULL THEN 'null key'
            WHEN row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, session_id DESC, item_in_session DESC,
                 first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
                 level DESC NULLS LAST) = 1 THEN 'accepted'
            ELSE 'duplicate key' END AS status
FROM c"""

ORACLES = {
    "user_constraint_split": USER_CONSTRAINT_SPLIT_SQL,
    "log_events_for_date": LOG_EVENTS_FOR_DATE_SQL,
    "users_insert_ignore": USERS_INSERT_IGNORE_SQL,
    "users_upsert": USERS_UPSERT_SQL,
}
