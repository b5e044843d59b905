"""Log files that may be delivered more than once: every event is stored once.

An event is a whole row.  Events are stored by the day of their ``ts``, so a copy can only lie in that day's folders, however
long ago the first one arrived: a micro-batch is compared with the stored events of its own days, and no state grows with the log.
Rows are compared by a digest of all their columns, which is stored with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import PLAY_LOG
from tessera.sources.sinks import path_exists

_EVENT = [f for f in PLAY_LOG if f.name != "file_path"]
EVENT_COLUMNS = [f.name for f in _EVENT]
_STORED = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _EVENT) + ", event_key binary, batch_id bigint, event_day date"


def event_key() -> Column:
    """128 bits of the SHA-256 of a whole event; nulls differ from every text."""
    values = [(F.col(f.name) + 0.0).alias(f.name) if f.dataType.simpleString() == "double" else F.col(f.name) for f in _EVENT]  # -0.0 equals 0.0
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)), 1, 16)


def read_events(spark: SparkSession, target: str) -> DataFrame:
    """All events stored by :func:`load_events_once`."""
    return _stored(spark, target).select(*EVENT_COLUMNS)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(target)


def load_events_once(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = None,
                     max_batches: int | None = None) -> None:
    """Add the events of newly arrived log files under ``source`` to ``target``, leaving out those stored before.

    Runs until every available file is read, or ``max_batches`` micro-batches ran; a later call resumes from ``checkpoint``.  Each
    micro-batch has folders of its own, which a replay replaces, and is compared with those of earlier batches only.
    """
    reader = spark.readStream.schema(PLAY_LOG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def store(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date(F.timestamp_millis("ts"))
        # Rows are shuffled once, by a digest of all their columns; of stored events only the digest is read.
        fresh = (batch.select(event_key().alias("event_key"), day.alias("event_day"), *EVENT_COLUMNS)
                 .repartition("event_key").dropDuplicates(["event_key"]))
        if batch_id and path_exists(spark, target):
            days = [r[0] for r in batch.select(day).distinct().collect()]  # the days that these files tell of
            seen = _stored(spark, target).where(F.col("event_day").isin(days) & (F.col("batch_id") < batch_id))
            fresh = fresh.join(seen.select("event_key"), "event_key", "left_anti")
        (fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "event_day").parquet(target))

    query = (reader.json(source).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_batches(query, max_batches)


def run_batches(query, max_batches: int | None) -> None:
    """Wait until a query has read all that is available, or stop it after ``max_batches``."""
    if max_batches is None:
        query.awaitTermination()
        return
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
        query.awaitTermination(0.2)
    query.stop()


# Cross-check SQL: the same result in DuckDB dialect, over the raw table registered as a view ------

LOG_EVENTS_ONCE_SQL = "SELECT DISTINCT * EXCLUDE (file_path) FROM play_log"
