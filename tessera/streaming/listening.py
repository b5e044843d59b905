"""Listening sessions from an arriving play log: each is written once, as soon as it is over.

The plays of a listener's log session belong together until a pause of more than half an hour.  Spark keeps the open ones as
state and hands a session over once the watermark has passed its end, that is when no play can arrive for it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.music import user_id
from tessera.schemas import PLAY_LOG
from tessera.sources.sinks import write_parquet
from tessera.streaming.delivery import run_batches

PAUSE_MS = 30 * 60 * 1000
SESSION_COLUMNS = "user_id int, session_id bigint, started_at timestamp, ended_at timestamp, plays bigint, songs array<string>, artists array<string>"
#: The page of a row that is no event but says that the log is complete up to its ``ts``.
END_OF_LOG = "End of log"


def listening_sessions(log: DataFrame, lateness: str = "2 days") -> DataFrame:
    """(``user_id``, ``session_id``, ``started_at``, ``ended_at``, ``plays``, ``songs``, ``artists``) of a log, stored or streamed.

    Plays that are equal in every column but ``file_path`` count once.  They run in order of ``ts``, ``itemInSession``, song and artist.
    """
    event = [F.col(c.name) for c in PLAY_LOG if c.name != "file_path"]
    is_play = (F.col("page") == "NextSong") & user_id().isNotNull()
    plays = log.where(is_play | (F.col("page") == END_OF_LOG)).select(
        F.timestamp_millis("ts").alias("event_time"), F.when(is_play, user_id()).alias("user_id"), F.col("sessionId").alias("session_id"),
        F.struct("ts", "itemInSession", "song", "artist", F.sha2(F.to_json(F.struct(*event)), 256).alias("event")).alias("play"))
    # A play at the very end of a window still joins it, so a pause of exactly half an hour doesn't end a session.
    window = F.session_window("event_time", f"{PAUSE_MS} milliseconds")
    together = (plays.withWatermark("event_time", lateness).groupBy(window, "user_id", "session_id")
                .agg(F.sort_array(F.collect_set("play")).alias("run")))
    return together.select("user_id", "session_id", F.timestamp_millis(F.get("run", F.lit(0))["ts"]).alias("started_at"),
                           F.timestamp_millis(F.element_at("run", -1)["ts"]).alias("ended_at"), F.size("run").cast("bigint").alias("plays"),
                           F.col("run.song").alias("songs"), F.col("run.artist").alias("artists"))


def write_sessions(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1, max_batches: int | None = None) -> None:
    """Write the sessions that are over to ``target``, reading newly arrived log files under ``source``.

    Runs until every available file is read, or ``max_batches`` micro-batches ran; a later call resumes from ``checkpoint``.  Each
    micro-batch has a folder of its own, which a replay replaces.  Sessions of the last two days stay open until later events
    arrive, or a file with one row whose page is ``END_OF_LOG``.
    """
    stream = spark.readStream.schema(PLAY_LOG).option("maxFilesPerTrigger", files_per_batch).json(source)

    def store(over: DataFrame, batch_id: int) -> None:
        # Left out here only: above, Spark would drop the end of the log before it moves the watermark.
        write_parquet(over.where("user_id IS NOT NULL"), f"{target}/batch_id={batch_id}")

    run_batches(listening_sessions(stream).writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start(), max_batches)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """All sessions written so far."""
    return spark.read.schema(SESSION_COLUMNS).parquet(target).drop("batch_id")


# Cross-check SQL: the same result in DuckDB dialect, over the raw table registered as a view ------

LISTENING_SESSIONS_SQL = """WITH p AS (
  SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, *
  FROM (SELECT DISTINCT * EXCLUDE (file_path) FROM play_log) WHERE page = 'NextSong'),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w <= 1800000 THEN 0 ELSE 1 END AS begins FROM p WHERE user_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, sessionId ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id, sessionId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS part FROM marked)
SELECT user_id, sessionId AS session_id, make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at, count(*) AS plays,
  list(song ORDER BY ts, itemInSession, song NULLS FIRST, artist NULLS FIRST) AS songs,
  list(artist ORDER BY ts, itemInSession, song NULLS FIRST, artist NULLS FIRST) AS artists
FROM numbered GROUP BY user_id, sessionId, part"""
