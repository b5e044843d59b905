"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder (``documents``, ``benchmark``, ``embeddings``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_key(text: Column) -> Column:
    """Tells rows that share an id but not a text apart; null and empty text differ."""
    return F.xxhash64(text, text.isNull())


def shuffle_parts(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
