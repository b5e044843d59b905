"""Stored tables of which a change rewrites only the parts it touches.

* :func:`upsert` keeps a table in buckets of its key.  A new version holds the changed buckets only, and readers take
  each bucket from the newest committed version that has it.
* :func:`erase_keys` deletes all rows of some keys from a table stored by :func:`write_parts`, where each part is a
  file with a range of keys.  No older copy of the erased rows is left.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import latest_per_key
from tessera.session import write_stage
from tessera.sources.sinks import current_version, hadoop_path

BUCKETS = 64


def _newest_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder that holds the current rows of each bucket."""
    fs, folder = hadoop_path(spark, root)
    if not fs.exists(folder):
        return {}
    versions = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("v=")]
    newest = {}
    for version in sorted((v for v in versions if fs.exists(v.suffix("/_SUCCESS"))), key=lambda v: v.getName()):
        for status in fs.listStatus(version):
            name, _, bucket = status.getPath().getName().partition("=")
            if name == "bucket":
                newest[int(bucket)] = status.getPath().toString()
    return newest


def read_buckets(spark: SparkSession, root: str, schema: T.StructType, only: Collection[int] | None = None) -> DataFrame:
    """The current rows of a table kept by :func:`upsert`, of all buckets or some."""
    paths = [path for bucket, path in _newest_buckets(spark, root).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(spark: SparkSession, root: str, batch: DataFrame, key: Sequence[str], order: Sequence[Column | str],
           buckets: int = BUCKETS) -> list[int]:
    """Merge a batch into a table: its latest row for each key replaces the stored one.  Returns the rewritten buckets.

    Readers see the change at once when the new version is committed; a version that was broken off is written again.
    An empty batch changes nothing.  ``buckets`` must stay the same for all batches of a table.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    newest = write_stage(latest_per_key(batch, key, order).withColumn("bucket", bucket), "upsert")
    touched = sorted(row["bucket"] for row in newest.select("bucket").distinct().collect())
    if touched:
        stored = read_buckets(spark, root, batch.schema, touched).join(newest.select(*key), on=list(key), how="left_anti")
        latest = current_version(spark, root)
        number = 1 if latest is None else int(latest.rsplit("v=", 1)[1]) + 1
        (stored.withColumn("bucket", bucket).unionByName(newest).repartition(len(touched), "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{root.rstrip('/')}/v={number:06d}"))
    return touched


def write_parts(df: DataFrame, path: str, order: Sequence[str], parts: int | None = None) -> None:
    """Store a table as files with narrow ranges of ``order``, each in a folder ``part=...`` of its own.

    Start ``order`` with the key by which rows may have to be erased, and let more columns follow, so that a key with
    very many rows is spread over several parts.
    """
    tasks = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(tasks, *order).withColumn("part", F.spark_partition_id())
     .write.mode("overwrite").partitionBy("part").parquet(path))


def erase_keys(spark: SparkSession, path: str, keys: DataFrame) -> list[int]:
    """Delete the rows whose values in the columns of ``keys`` occur there; returns the parts that held such rows.

    Only these parts are rewritten.  Rows with a null key stay.  What remains of the parts is stored before they are
    replaced; erasing the same keys again finds nothing and writes nothing.
    """
    stored = spark.read.parquet(path)
    key = keys.columns
    touched = {row["part"] for row in stored.join(keys, on=key, how="left_semi").select("part").distinct().collect()}
    if not touched:
        return []
    kept = write_stage(stored.where(F.col("part").isin(touched)).join(keys, on=key, how="left_anti").select(stored.columns), "kept_rows")
    (kept.repartition(len(touched), "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(path))
    for part in touched - {row["part"] for row in kept.select("part").distinct().collect()}:  # nothing is left to replace them
        kept.where("false").drop("part").write.mode("overwrite").parquet(f"{path.rstrip('/')}/part={part}")
    return sorted(touched)
