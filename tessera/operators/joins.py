"""Equi-joins.

No join here carries a broadcast hint on data whose size is not bounded; adaptive
execution turns a sort-merge join into a broadcast at run time when the measured
size of one side is small, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pairs = Sequence[tuple[str, str]]


def _condition(left: DataFrame, right: DataFrame, pairs: Pairs) -> Column:
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol] == right[rcol]
        cond = term if cond is None else cond & term
    return cond


def join_inner(left: DataFrame, right: DataFrame, pairs: Pairs) -> DataFrame:
    """Inner equi-join on column pairs; duplicate keys fan out, NULL never matches."""
    return left.join(right, _condition(left, right, pairs), "inner")


def join_left(left: DataFrame, right: DataFrame, pairs: Pairs) -> DataFrame:
    """Left equi-join keeping unmatched left rows."""
    return left.join(right, _condition(left, right, pairs), "left")


def join_rounded(left: DataFrame, right: DataFrame, pairs: Pairs, rounded: Sequence[tuple[str, str]],
                 scale: int = 0, how: str = "inner") -> DataFrame:
    """Equi-join where the ``rounded`` pairs match after both sides are rounded half away
    from zero to ``scale`` places."""
    lkeys = [f"__lr{i}" for i in range(len(rounded))]
    rkeys = [f"__rr{i}" for i in range(len(rounded))]
    lx = left.select("*", *[F.round(F.col(l), scale).alias(k) for (l, _), k in zip(rounded, lkeys)])
    rx = right.select("*", *[F.round(F.col(r), scale).alias(k) for (_, r), k in zip(rounded, rkeys)])
    cond = _condition(lx, rx, list(pairs) + list(zip(lkeys, rkeys)))
    return lx.join(rx, cond, how).drop(*lkeys, *rkeys)


def lookup_first(left: DataFrame, dim: DataFrame, pairs: Pairs, order: Sequence[str],
                 take: Sequence[str]) -> DataFrame:
    """Left join to at most one dimension row per key: the row smallest in ``order``.

    The dimension is reduced to one row per key by an aggregate (partial aggregation
    before the shuffle), so the row count of ``left`` is preserved.
    """
    rkeys = [r for _, r in pairs]
    best = F.min_by(F.struct(*[F.col(c) for c in take]), F.struct(*[F.col(c) for c in order]))
    reduced = dim.groupBy(*rkeys).agg(best.alias("__best"))
    reduced = reduced.select(*[F.col(r).alias(f"__k{i}") for i, r in enumerate(rkeys)],
                             *[F.col(f"__best.{c}").alias(c) for c in take])
    cond = None
    for i, (lcol, _) in enumerate(pairs):
        term = left[lcol] == reduced[f"__k{i}"]
        cond = term if cond is None else cond & term
    return left.join(reduced, cond, "left").drop(*[f"__k{i}" for i in range(len(pairs))])


def join_enrich(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Copy dimension attributes onto the fact; unmatched facts drop unless ``how='left'``."""
    return fact.join(dim.select(key, *cols), on=key, how=how)


def unique_rows_by_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a keyed input into (rows whose key occurs once, repeated keys with counts).

    One aggregation per input: the single row of a unique key travels with the count,
    so no self-join is needed.
    """
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"),
                                  F.first(F.struct(*[F.col(c) for c in df.columns])).alias("__row"))
    unique = grouped.where(F.col("__rows") == 1).select("__row.*")
    repeated = grouped.where(F.col("__rows") > 1).select(F.col(key), F.col("__rows").alias("rows"))
    return unique, repeated


def join_one_to_one(frames: Sequence[DataFrame], key: str, on_repeat: str = "quarantine") -> DataFrame:
    """Chained inner join of keyed inputs that must each hold a key at most once.

    ``on_repeat='raise'`` fails when any input repeats a key; ``'quarantine'`` leaves
    the repeated keys out of the result.
    """
    uniques = []
    for frame in frames:
        unique, repeated = unique_rows_by_key(frame, key)
        if on_repeat == "raise" and repeated.limit(1).count() > 0:
            raise ValueError(f"key {key!r} repeats within an input of a one-to-one join")
        uniques.append(unique)
    result = uniques[0]
    for other in uniques[1:]:
        result = result.join(other, on=key, how="inner")
    return result
