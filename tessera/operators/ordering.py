"""Sorting, limits, top-k and reproducible samples.

Every limited result here plans as a per-partition top-k followed by one small merge
(``TakeOrderedAndProject``), so no task sorts the whole input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column | str]


def _cols(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def sort_rows(df: DataFrame, order: OrderSpec) -> DataFrame:
    """Multi-key sort; pass ``F.col(c).desc_nulls_last()`` etc. for explicit NULL placement."""
    return df.orderBy(*_cols(order))


def head_rows(df: DataFrame, n: int, order: OrderSpec | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given."""
    return (df.orderBy(*_cols(order)) if order else df).limit(n)


def tail_rows(df: DataFrame, n: int, order: OrderSpec) -> DataFrame:
    """The last ``n`` rows in ``order`` (given ascending), returned last-first."""
    reverse = []
    for c in _cols(order):
        reverse.append(c.desc_nulls_first())
    return df.orderBy(*reverse).limit(n)


def top_k(df: DataFrame, order: OrderSpec, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column in front.

    ``order`` must end in a tie-breaker for the rank to be repeatable.
    """
    spec = _cols(order)
    top = df.orderBy(*spec).limit(k)
    # the window sees at most k rows
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*spec)))
    return numbered.select(rank, *df.columns)


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 0) -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer) chosen by a seeded hash of the key.

    The same seed and input always give the same sample, independent of partitioning.
    """
    draw = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(draw, F.col(key)).limit(n)
