"""Counts, groupings and the distinct union of several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct over the projected columns (NULLs compare equal)."""
    return df.select(*cols).distinct()


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_sum(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Sum per group; NULL keys are dropped and an all-NULL group gives 0."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.coalesce(F.sum(col), F.lit(0)).alias(name or col)))


def group_mean(df: DataFrame, key: str, col: str, name: str | None = None) -> DataFrame:
    """Mean of non-NULL values per group; NULL keys are dropped."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(col).alias(name or col))


def duplicate_groups(df: DataFrame, keys: Sequence[str], name: str = "rows") -> DataFrame:
    """Keys held by more than one row, with their counts."""
    return group_count(df, keys, name).where(F.col(name) > 1)


def union_columns(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Distinct values pooled from several columns, read in one scan."""
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)).distinct()
