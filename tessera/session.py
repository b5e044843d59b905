"""Session settings and shared storage locations.

The library never owns the SparkSession; it only adjusts runtime SQL settings
that its results depend on (UTC time zone) or that keep skewed joins fast.
"""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_RUNTIME_DEFAULTS = {
    # Every timestamp in the inputs is UTC; rendering and parsing must agree.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions
    # (one listener or one hit song can own a large share of all plays) and turn
    # joins against small inputs into broadcasts once their real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on and return the session.

    Functions of this package that run inside tasks are sent to the workers with the job,
    so the package need not be installed there or lie on their Python path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    for key, value in _RUNTIME_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when it is unset and the
    session runs in local mode (tests, laptops) is a private folder created.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tessera-work/{name}/{uuid.uuid4().hex}"


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table (a Parquet file or folder) under a data folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
