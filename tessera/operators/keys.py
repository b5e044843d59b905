"""Row selection per key and generated keys.

Per-key selection is written as an aggregate (``max``/``min`` of a struct),
not as a window: aggregates combine partially before the shuffle, so a key that owns
a large share of the rows costs one small partial result per task instead of one
task sorting all of that key's rows.

Dense numbering avoids the single-partition global window: rows are range-partitioned
on the sort key plus a unique tie-breaker (so even one value held by a third of the
rows spreads over many tasks), numbered inside each partition, written to the shared
work folder, and shifted by the running count of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import write_stage

OrderSpec = Sequence[Column | str]

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _cols(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def _ordered_row(df: DataFrame, order: OrderSpec) -> tuple[Column, list[Column]]:
    """One struct holding the order values first and every other column once, and the
    expressions that take the columns of ``df`` back out of it."""
    named = [c for c in order if isinstance(c, str)]
    fields = [F.col(c) if isinstance(c, str) else c.alias(f"__order{i}") for i, c in enumerate(order)]
    rest = [F.col(c) for c in df.columns if c not in named]
    return F.struct(*fields, *rest), [F.col(f"__row.{c}").alias(c) for c in df.columns]


def latest_per_key(df: DataFrame, key: Sequence[str], order: OrderSpec) -> DataFrame:
    """The row greatest in ``order`` for each key.  Ties fall to the remaining columns,
    so the choice is deterministic and exact copies tie harmlessly."""
    row, columns = _ordered_row(df, order)
    return df.groupBy(*key).agg(F.max(row).alias("__row")).select(*columns)


def first_per_key(df: DataFrame, key: Sequence[str], order: OrderSpec) -> DataFrame:
    """The row smallest in ``order`` for each key (first in arrival order)."""
    row, columns = _ordered_row(df, order)
    return df.groupBy(*key).agg(F.min(row).alias("__row")).select(*columns)


def row_ids(df: DataFrame, name: str, sort_within: Sequence[str] = ()) -> DataFrame:
    """Distinct (not dense) 64-bit ids without a shuffle.

    Sorting within each partition first makes the ids repeatable for the same input and
    partitioning; rows that are equal in every sort column may swap ids.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    return df.select(F.monotonically_increasing_id().alias(name), *df.columns)


def sequence_id(df: DataFrame, order: OrderSpec, name: str = "seq", start: int | Column = 1,
                within: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Number rows densely ``start, start+1, ...`` in ``order`` (per ``within`` group).

    Rows equal in every ``order`` column take consecutive numbers in an open order.
    """
    within = list(within)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = "__tie"
    staged = df.withColumn(tie, F.monotonically_increasing_id())
    sort_spec = [F.col(c) for c in within] + _cols(order) + [F.col(tie)]
    ranged = (staged.repartitionByRange(n_parts, *sort_spec)
              .sortWithinPartitions(*sort_spec)
              .withColumn("__pos", F.monotonically_increasing_id()))
    ranged = write_stage(ranged.select(
        *df.columns, *[F.col(c).alias(f"__w_{c}") for c in within],
        F.shiftrightunsigned("__pos", _LOCAL_BITS).alias("__part"),
        (F.col("__pos").bitwiseAND((1 << _LOCAL_BITS) - 1)).alias("__local"),
    ), "sequence")
    wcols = [f"__w_{c}" for c in within]
    counts = ranged.groupBy("__part", *wcols).agg(F.count(F.lit(1)).alias("__n"),
                                                 F.min("__local").alias("__first"))
    before = Window.partitionBy(*wcols).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", *wcols, "__first",
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    if not within:
        # one row per partition: bounded by the partition count, safe to broadcast
        offsets = F.broadcast(offsets)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = ranged.join(offsets, on=["__part", *wcols], how="inner")
    seq = (start_col + F.col("__offset") + F.col("__local") - F.col("__first")).cast("bigint")
    return numbered.select(seq.alias(name), *df.columns)


def identity_id(batch: DataFrame, order: OrderSpec, name: str, stored_max: int | None,
                seed: int = 0) -> DataFrame:
    """Surrogate ids that continue across loads: numbering starts after the largest id
    already stored, or at ``seed`` for the first load."""
    start = seed if stored_max is None else stored_max + 1
    return sequence_id(batch, order, name=name, start=start)


def neighbours(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows that follow each other in ``order`` within a group, as the structs ``before`` and ``row``.

    A group of n rows gives n-1 pairs; nulls in ``key`` form a group.  Rows are numbered across all
    groups and joined by number, so a group with very many rows spreads over tasks.
    """
    numbered = sequence_id(df, [*key, *order], name="__no").select("__no", F.struct(*df.columns).alias("row"))
    earlier = numbered.select((F.col("__no") + 1).alias("__no"), F.col("row").alias("before"))
    pairs = numbered.join(earlier, "__no")
    for c in key:
        pairs = pairs.where(F.col(f"before.{c}").eqNullSafe(F.col(f"row.{c}")))
    return pairs.select("before", "row")
