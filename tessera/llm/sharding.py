"""Shards in Hilbert-curve order, so that files can be pruned by several columns at once.

Each column is cut into bins of about equal row counts, the bins are the coordinates of a
point, and rows are sorted by the position of their point on a Hilbert curve.  Runs of equal
length become the shards.  Neighbours on the curve are neighbours in every column, so a shard
covers a small box of values.  Only DataFrame functions touch the rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import read_corpus_table, shuffle_parts
from tessera.session import configure, write_stage

BITS = 4
_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition there


def hilbert_index(point: Sequence[int], bits: int) -> int:
    """Position of a point with ``bits`` bits per coordinate on the Hilbert curve."""
    axes, dims = list(point), len(point)
    for level in range(bits - 1, 0, -1):  # undo the rotations, largest cubes first
        half = 1 << level
        for i in range(dims):
            if axes[i] & half:
                axes[0] ^= half - 1
            else:
                swap = (axes[0] ^ axes[i]) & (half - 1)
                axes[0] ^= swap
                axes[i] ^= swap
    index = parity = 0
    for level in range(bits - 1, -1, -1):  # the remaining bits form a Gray code
        for axis in axes:
            parity ^= axis >> level & 1
            index = index << 1 | parity
    return index


def _ordered_number(df: DataFrame, name: str) -> Column:
    """A number that keeps the order of a column; text counts from where its values first differ."""
    column = F.col(name)
    if not isinstance(df.schema[name].dataType, T.StringType):
        return column.cast("double")
    ends = df.agg(F.min(column), F.max(column)).first()
    shared = len(os.path.commonprefix([ends[0] or "", ends[1] or ""]))
    start = F.rpad(F.hex(F.substring(F.encode(F.substring(column, shared + 1, 6), "UTF-8"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def _bin(number: Column, cuts: list[float]) -> Column:
    """How many of the cuts a number exceeds; none for null."""
    exceeded = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: number > cut)) if cuts else F.lit(0)
    return F.when(number.isNull(), 0).otherwise(exceeded)


def hilbert_shards(df: DataFrame, by: Sequence[str], shards: int, tie: str = "doc_id", bits: int = BITS) -> DataFrame:
    """All rows and columns of ``df`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard).

    Shards hold equally many rows, but for one.  Nulls share the lowest bin.  Rows at one point of the
    curve are ordered by ``tie``, equal ones in no fixed order, so a value held by very many rows spreads
    over tasks and shards.  ``df`` must not have columns named ``shard`` or ``slot``; other names may be taken.
    """
    numbers = [_ordered_number(df, c) for c in by]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    edges = df.agg(*[F.percentile_approx(n, steps, 10000).alias(f"edges{i}") for i, n in enumerate(numbers)]).first()
    cell = F.lit(0)
    for number, cuts in zip(numbers, edges):
        cell = cell * (1 << bits) + _bin(number, sorted(set(cuts or [])))
    dims = len(by)
    curve = [hilbert_index([c >> bits * (dims - 1 - i) & ((1 << bits) - 1) for i in range(dims)], bits)
             for c in range(1 << bits * dims)]
    place = F.element_at(F.expr(f"array({','.join(map(str, curve))})"), cell + 1)

    order = ["curve", "tie"]
    placed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), place.alias("curve"), F.col(tie).alias("tie"))
    ranged = placed.repartitionByRange(shuffle_parts(df), *order, F.xxhash64("row")).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()
    ranged = write_stage(ranged.select("row", F.shiftright(at, _ROW_BITS).alias("part"),
                                 at.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("at")), "hilbert_order")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # one row per partition
    total = ranged.count()
    rank = F.col("start") + F.col("at")
    shard = F.expr(f"cast(((start + at) * {shards}) div {max(total, 1)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    return (ranged.join(F.broadcast(starts), "part").withColumn("shard", shard)
            .select("row.*", "shard", (rank - first).cast("bigint").alias("slot")))


def sharded_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equally many documents, ordered by language, source and size."""
    configure(spark)
    docs = read_corpus_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32("text").alias("text_crc32"))
    sharded = hilbert_shards(docs, ["lang", "source", "size"], 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
