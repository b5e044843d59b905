"""Streaming count of plays and distinct listeners per event-time hour.

The play log is read as a stream of files.  Event time is the play's ``ts``; a watermark
of two days lets rows that arrive in a later day's file still count, and bounds the state.

State is one play count per (hour, listener), so its rows have a fixed size and an hour that
holds a very large share of the plays spreads over all tasks.

Each micro-batch (update mode) yields the (hour, listener) counts that changed, with their running
totals, and appends them as a folder of its own (replaced on a replay); nothing stored before is
written again.  Totals only grow, so a reader takes the largest per hour and listener.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import PLAY_LOG
from tessera.sources.sinks import write_parquet

COUNT_SCHEMA = "window_start timestamp, listener string, plays bigint, batch_id int"


def hourly_listener_counts(stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Running plays per (hour window, listener) of a log stream; logged-out plays have no listener."""
    listener = F.when(F.col("userId") != "", F.col("userId"))
    plays = (stream.where(F.col("page") == "NextSong")
             .select(F.timestamp_millis("ts").alias("event_time"), listener.alias("listener"))
             .withWatermark("event_time", lateness))
    return plays.groupBy(F.window("event_time", "1 hour"), "listener").agg(F.count(F.lit(1)).alias("plays"))


def run_hourly_plays(spark: SparkSession, source: str, result: str, checkpoint: str,
                     schema: T.StructType = PLAY_LOG, fmt: str = "json", files_per_batch: int = 1,
                     lateness: str = "2 days", max_batches: int | None = None) -> None:
    """Process every available file under ``source`` (resuming from ``checkpoint``)."""
    stream = spark.readStream.schema(schema).format(fmt).option("maxFilesPerTrigger", files_per_batch).load(source)

    def process(changed: DataFrame, batch_id: int) -> None:
        write_parquet(changed.select(F.col("window.start").alias("window_start"), "listener", "plays"),
                      f"{result.rstrip('/')}/batch_id={batch_id}")

    query = (hourly_listener_counts(stream, lateness).writeStream.outputMode("update").foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.2)
        query.stop()


def read_hourly(spark: SparkSession, result: str) -> DataFrame:
    """Plays and distinct listeners per hour from all batches so far."""
    totals = (spark.read.schema(COUNT_SCHEMA).parquet(result).groupBy("window_start", "listener")
              .agg(F.max("plays").alias("plays")))
    return totals.groupBy("window_start").agg(F.sum("plays").cast("bigint").alias("plays"),
                                              F.count("listener").alias("listeners"))
