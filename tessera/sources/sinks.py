"""Writers for the modelled tables, keyed stores and versioned tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import first_per_key


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (by default replace) a Parquet table."""
    df.write.mode(mode).parquet(path)


def _write_tasks(df: DataFrame, tasks: int | None) -> int:
    # An explicit count: adaptive execution would otherwise merge a small-in-bytes input
    # into one task, which then writes every output folder alone.
    return tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], spread: Sequence[str] = (),
                      mode: str = "overwrite", dynamic: bool = False, tasks: int | None = None) -> None:
    """Parquet partitioned into ``by=value`` folders.

    Rows are range-partitioned on the partition columns followed by ``spread`` columns,
    so each task writes into one or a few folders (few files per folder) while a folder
    holding a large share of the rows is still split across many tasks.
    ``dynamic`` replaces only the folders present in ``df``.
    """
    spread_cols = list(spread)
    shaped = (df.repartitionByRange(_write_tasks(df, tasks), *[F.col(c) for c in [*by, *spread_cols]])
              .sortWithinPartitions(*by))
    writer = shaped.write.mode(mode).partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _arrow_path(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    """``name=value/...`` as Spark writes and reads it."""
    escaped = [re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda c: f"%{ord(c[0]):02X}", v) if v else "__HIVE_DEFAULT_PARTITION__"
               for v in values]
    return "/".join(f"{n}={v}" for n, v in zip(names, escaped))


def _write_folders(batches: Iterator[pa.RecordBatch], root: str, names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Write rows sorted by their last columns, the folders' values, into one file for each folder."""
    filesystem, base = _arrow_path(root)
    task, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
    files, folder, writer = 0, None, None

    def close() -> None:
        writer.close()  # a file gets its name once it is whole, so attempts of one task replace each other's files
        filesystem.move(f"{base}/{folder}/_{attempt}", f"{base}/{folder}/part-{task:05d}-{files}.snappy.parquet")

    for batch in batches:
        rows, start = batch.select(batch.schema.names[:-len(names)]), 0
        for values, same in groupby(zip(*(c.to_pylist() for c in batch.columns[-len(names):]))):
            count, found = len(list(same)), _folder(names, values)
            if found != folder:
                if writer:
                    close()
                files, folder = files + 1, found
                filesystem.create_dir(f"{base}/{folder}")
                writer = pq.ParquetWriter(f"{base}/{folder}/_{attempt}", rows.schema, filesystem=filesystem, store_schema=False)
            writer.write_batch(rows.slice(start, count))
            start += count
    if writer:
        close()
    yield pa.record_batch([pa.array([files], pa.int64())], names=["files"])


def write_small_folders(df: DataFrame, path: str, by: Sequence[str], spread: Sequence[str] = (), tasks: int | None = None) -> None:
    """As :func:`write_partitioned`, replacing the table, for very many folders of a few rows each.

    Spark's own writer takes far longer to open and commit such a file than to fill it.  Here the tasks write the files
    with Arrow below a hidden folder, and when all are done the folders of the first ``by`` column move to their place.
    Storage that Arrow can't open is written by :func:`write_partitioned`.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    try:
        _arrow_path(root)
    except (pa.ArrowException, OSError):
        return write_partitioned(df, path, by, spread, tasks=tasks)
    df.limit(0).write.mode("overwrite").partitionBy(*by).parquet(root)
    hidden = f"{root}/_{uuid.uuid4().hex}"
    values = [F.col(c).cast("string").alias(f"_folder{i}") for i, c in enumerate(by)]
    (df.repartitionByRange(_write_tasks(df, tasks), *by, *spread).sortWithinPartitions(*by)
     .select(*[c for c in df.columns if c not in by], *values)
     .mapInArrow(lambda batches: _write_folders(batches, hidden, by), "files bigint").write.format("noop").mode("overwrite").save())
    fs, source = hadoop_path(spark, hidden)
    if fs.exists(source):
        for status in fs.listStatus(source):
            if not fs.rename(status.getPath(), source.getParent().suffix(f"/{status.getPath().getName()}")):
                raise OSError(f"{status.getPath()} could not be moved to {root}")
        fs.delete(source, False)


def write_csv(df: DataFrame, path: str, single: bool = False, mode: str = "overwrite") -> None:
    """Header CSV, as parts or (for small outputs only) one file."""
    out = df.coalesce(1) if single else df
    out.write.mode(mode).option("header", True).option("escape", '"').csv(path)


def load_fact(df: DataFrame, table: str) -> None:
    """Append a query result to a catalogue table, by position."""
    df.write.insertInto(table, overwrite=False)


def load_dimension(df: DataFrame, table: str, truncate: bool = False) -> None:
    """Optionally empty a catalogue table, then insert by position."""
    df.write.insertInto(table, overwrite=truncate)


def insert_ignore(spark: SparkSession, target: str, batch: DataFrame, key: Sequence[str],
                  order: Sequence[Column | str]) -> None:
    """Append the batch's first row for each key not yet stored; stored rows win.

    Only new files are added to ``target``, so applying the same batch twice changes
    nothing and readers of the stored rows are never disturbed.
    """
    stored = spark.read.schema(batch.schema).parquet(target).select(*key)
    fresh = first_per_key(batch, key, order).join(stored, on=list(key), how="left_anti")
    fresh.write.mode("append").parquet(target)


def hadoop_path(spark: SparkSession, path: str):
    """A path's filesystem and the path itself, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists on its (Hadoop) filesystem."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version of a versioned table, or None."""
    fs, hroot = hadoop_path(spark, root)
    if not fs.exists(hroot):
        return None
    best = None
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            if best is None or int(name[2:]) > int(best[2:]):
                best = name
    return f"{root.rstrip('/')}/{best}" if best else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Read the newest committed version of a versioned table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(spark: SparkSession, root: str, df: DataFrame) -> str:
    """Write ``df`` as the next version; readers switch to it once its commit marker exists."""
    latest = current_version(spark, root)
    number = 1 if latest is None else int(latest.rsplit("v=", 1)[1]) + 1
    path = f"{root.rstrip('/')}/v={number:06d}"
    df.write.mode("overwrite").parquet(path)
    return path


def prune_own_versions(spark: SparkSession, written: list[str], keep: int = 2) -> None:
    """Delete versions this run wrote itself, except the newest ``keep`` (the newest is what
    readers use; the one before it is what a replayed batch rebuilds from)."""
    while len(written) > keep:
        path = written.pop(0)
        fs, hpath = hadoop_path(spark, path)
        fs.delete(hpath, True)


def write_keyed(df: DataFrame, path: str, partition_key: Sequence[str], clustering: Sequence[str] = (),
                mode: str = "overwrite", tasks: int | None = None) -> None:
    """Store a copy laid out for lookups by ``partition_key`` (then ``clustering``).

    Rows are range-partitioned and sorted by the full key, so each file covers a narrow
    key range and Parquet min/max statistics let a point lookup skip almost every file
    and row group.  A partition key holding many rows spreads over several files.
    """
    keys = [*partition_key, *clustering]
    (df.repartitionByRange(_write_tasks(df, tasks), *keys).sortWithinPartitions(*keys)
     .write.mode(mode).parquet(path))


def write_sorted(df: DataFrame, path: str, sort_key: Sequence[str], mode: str = "overwrite") -> None:
    """Store a table globally ordered by its sort key (range partitioning, no single task)."""
    df.orderBy(*sort_key).write.mode(mode).parquet(path)


def reset_namespace(spark: SparkSession, name: str) -> None:
    """Drop a database with its tables, recreate it and make it current."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    spark.sql(f"CREATE DATABASE `{name}`")
    spark.catalog.setCurrentDatabase(name)


def reset_tables(spark: SparkSession, specs: Mapping[str, str], recreate: bool = True,
                 location_root: str | None = None) -> None:
    """Drop the declared tables; recreate them from ``{name: column DDL}`` unless only dropping."""
    for name, ddl in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if recreate:
            location = f" LOCATION '{location_root.rstrip('/')}/{name}'" if location_root else ""
            spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{location}")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: Mapping[str, str] | None = None) -> None:
    """Deliver rows to a relational database through JDBC (parallel per partition)."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties or {}))


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Run SQL (CTEs and derived tables included) over frames registered as views."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)
