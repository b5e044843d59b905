"""Input tables stored as Parquet, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import INPUTS
from tessera.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw input (``play_log``, ``flight_records``, ...) under ``tables_dir``.

    The declared schema is applied at the scan, so no inference pass runs and the
    columns a query does not use are never read.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(tables_dir, name))
