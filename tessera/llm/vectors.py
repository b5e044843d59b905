"""Near-duplicate embedding vectors by p-stable hashing.

Normalised vectors are projected on random Gaussian directions and the shifted projections
are cut into cells of fixed width.  Vectors that agree in all cells of one of several tables
meet in a bucket, where their cosine is computed in double precision.  A pair counts once, in
the first table that brings it together.  Buckets are compared in blocks of bounded size, so a
bucket holding a large share of all vectors spreads over many tasks, and only one row per
vector leaves a block, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table, shuffle_parts
from tessera.llm.graph import components
from tessera.session import configure, write_stage

#: At cosine 0.93 a table of 8 projections joins a pair with probability 0.17, all 32 tables with 0.997.
TABLES = 32
PROJECTIONS = 8
CELL_WIDTH = 1.5
BLOCK = 1024


def _matrix(column: pa.Array) -> np.ndarray:
    """List column to rows of unit length; all lists have one length and finite, non-zero values."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hash_cells(batches: Iterator[pa.RecordBatch], tables: int, projections: int, width: float,
                seed: int) -> Iterator[pa.RecordBatch]:
    """(``id``, ``codes``): one 32-bit code per table."""
    mix = np.random.default_rng(seed).integers(1, 1 << 62, projections, dtype=np.int64) | 1
    for batch in batches:
        sizes = np.diff(batch.column(1).offsets.to_numpy())
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            random = np.random.default_rng([seed, int(size)])
            directions = random.standard_normal((int(size), tables * projections))
            shifts = random.uniform(0, width, tables * projections)
            cells = np.floor((_matrix(part.column(1)) @ directions + shifts) / width).astype(np.int64)
            codes = (cells.reshape(-1, tables, projections) * mix).sum(axis=2) >> 20
            codes = codes.astype(np.int32).ravel()
            lists = pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, tables, dtype=np.int32), pa.array(codes))
            yield pa.record_batch([part.column(0), lists], names=["id", "codes"])


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0..n-1 the smallest row reachable over the links a-b."""
    roots = np.arange(n)
    while True:
        low, before = np.minimum(roots[a], roots[b]), roots.copy()
        np.minimum.at(roots, a, low)
        np.minimum.at(roots, b, low)
        roots = roots[roots]
        if np.array_equal(roots, before):
            return roots


def _compare(batch: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Link the rows of whole blocks: per row its linked weight and one member of its group."""
    names = batch.schema.names
    block, side, table, ids, weights = (batch.column(names.index(c)).to_numpy()
                                        for c in ("block", "side", "table", "id", "weight"))
    codes = batch.column(names.index("codes")).flatten().to_numpy().reshape(len(ids), -1)
    unit = _matrix(batch.column(names.index("vector")))
    within = batch.column(names.index("within")).to_numpy(zero_copy_only=False)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    rows, step = np.arange(len(ids)), 1
    while len(rows):
        rows = rows[rows + step < len(ids)]
        rows = rows[block[rows] == block[rows + step]]
        a = rows[within[rows] | (side[rows] != side[rows + step])]
        b = a + step
        close = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        a, b = a[close], b[close]
        earlier = np.arange(codes.shape[1]) < table[a][:, None]
        fresh = ~((codes[a] == codes[b]) & earlier).any(axis=1)
        left.append(a[fresh])
        right.append(b[fresh])
        step += 1
    a, b = np.concatenate(left), np.concatenate(right)
    links = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
    linked = links > 0
    roots = _local_roots(len(ids), a, b)
    return pa.record_batch([pa.array(ids[linked]), pa.array(links[linked].astype(np.int64)),
                            pa.array(ids[roots[linked]])], names=["id", "links", "root"])


def _compare_sorted(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Apply :func:`_compare` to a partition sorted by block; a block may span batches."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        if not table.num_rows:
            continue
        blocks = table.column("block").to_numpy()
        cut = int(np.flatnonzero(blocks == blocks[-1])[0])
        for done in table.slice(0, cut).to_batches():
            yield _compare(done, threshold)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield _compare(rest.combine_chunks().to_batches()[0], threshold)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", threshold: float = 0.93, tables: int = TABLES,
                 projections: int = PROJECTIONS, width: float = CELL_WIDTH, seed: int = 7) -> DataFrame:
    """(``id_col``, ``n_links``, ``component_id``, ``kept``), one row per row of ``vectors``.

    Vectors of one label and one length are linked when their cosine reaches ``threshold``.
    ``component_id`` is the smallest id reachable over links, the row's own included, and
    ``kept`` marks the row that carries it.  Null, empty and zero vectors, vectors with a null or
    non-finite component, and rows without a label link with nothing.  Equal vectors are
    compared once and count as often as they occur.  Rows without an id are counted as links but
    have a null ``component_id`` unless a linked row has an id.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label"))
    usable = (F.col("label").isNotNull() & F.col("vector").isNotNull()
              & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
              & F.exists("vector", lambda v: v != 0))
    usable = F.coalesce(usable, F.lit(False))
    classes = write_stage(rows.where(usable).groupBy("label", "vector")
                    .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
                    .withColumn("id", F.coalesce("first_id", -F.abs(F.xxhash64("label", "vector")))), "vector_classes")
    hashed = classes.select("id", "vector").mapInArrow(
        partial(_hash_cells, tables=tables, projections=projections, width=width, seed=seed),
        "id bigint, codes array<int>")
    hashed = write_stage(classes.join(hashed, "id"), "vector_codes")

    slots = hashed.select("id", F.xxhash64("label", F.size("vector")).alias("space"), F.posexplode("codes").alias("table", "code"))
    slots = slots.select("id", "table", F.xxhash64("space", "table", "code").alias("bucket"))
    sizes = write_stage(slots.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "vector_buckets")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (slots.join(sizes, "bucket")
               .withColumn("side", F.pmod(F.xxhash64("id", "table"), parts).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
               .select("id", "table", "side", (F.col("side") == F.col("other")).alias("within"),
                       F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("block")))
    blocks = (members.join(hashed.select("id", "weight", "vector", "codes"), "id")
              .repartition(shuffle_parts(vectors), "block").sortWithinPartitions("block"))
    found = write_stage(blocks.mapInArrow(partial(_compare_sorted, threshold=threshold),
                                    "id bigint, links bigint, root bigint"), "vector_links")

    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "root").where("id != root"))
    first = (classes.select("id", "first_id").join(groups, F.col("id") == F.col("node"), "left")
             .select("id", "first_id", F.coalesce("component", "id").alias("component")))
    smallest = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = (classes.join(first.select("id", "component"), "id").join(smallest, "component")
                .join(counts, "id", "left")
                .select(F.col("label").alias("of_label"), F.col("vector").alias("of_vector"), "component_id",
                        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    labelled = write_stage(labelled, "vector_labels")
    joined = rows.join(labelled, usable & (F.col("label") == F.col("of_label"))
                       & (F.col("vector") == F.col("of_vector")), "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return joined.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def near_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links at cosine 0.93 and near-duplicate group of every embedding."""
    configure(spark)
    return near_vectors(read_corpus_table(spark, tables_dir, "embeddings"), threshold=0.93)
