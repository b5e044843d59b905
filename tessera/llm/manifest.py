"""Merkle manifest of a table: one hash that proves every row.

Each group of rows (a source, say) is a hash tree over its rows in id order, and the groups' roots are the leaves of a
tree above them.  A row's proof is the hashes that stand beside its own on the way to the root, so whoever holds the
root can check a single row without the rest of the table.

Rows are dealt into aligned blocks, each hashed by itself.  Blocks then learn the upper part of their proofs by a
butterfly exchange: in every round, aligned runs of neighbours swap the roots of the subtrees they stand for, and each
hashes the common parent itself.  After a number of rounds logarithmic in the number of blocks all of them hold the root
and their own path to it, and nothing has to travel down the tree again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import sequence_id
from tessera.session import write_stage

FANOUT = 3
#: Levels of the tree that one block of rows covers; with a fanout of 3 a block has 2,187 rows.
BLOCK_LEVELS = 7
_PATH = "array<struct<left:string,right:string>>"


def record_hash(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's hash and its ``path`` lead to; equals the manifest's root only for the unchanged row."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def _joined(nodes: Column) -> Column:
    return F.concat_ws("", nodes)


def _levels(leaves: Column, height: Column, fanout: int) -> Column:
    """The nodes of every level of a block's tree, leaves first."""
    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
        return F.transform(runs, lambda run: F.sha2(_joined(F.transform(
            F.sequence(F.lit(0), F.lit(fanout - 1)), lambda i: F.get(nodes, run * fanout + i))), 256))
    steps = F.slice(F.sequence(F.lit(1), F.lit(64)), F.lit(1), height)
    return F.aggregate(steps, F.array(leaves), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def _blocks(leaves: DataFrame, fanout: int, block_levels: int) -> DataFrame:
    """(``tree``, ``block``, ``items``, ``height``) of leaves numbered from 0 in each tree.

    A tree's first block is lower if it is its only one; all others have the full height, however few leaves they hold.
    """
    size = fanout ** block_levels
    height = F.size(F.filter(F.sequence(F.lit(0), F.lit(block_levels - 1)), lambda i: F.pow(F.lit(float(fanout)), i) < F.size("items")))
    blocks = (leaves.groupBy("tree", F.floor(F.col("place") / size).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "leaf", "item"))).alias("items")))
    return write_stage(blocks.withColumn("height", F.when(F.col("block") == 0, height).otherwise(block_levels)), "manifest_blocks")


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """(``tree``, ``block``, ``path``, ``root``): what lies above every block, found by swapping subtree roots.

    In a round, a block stands for the subtree it lies in.  It hears from one block of each other subtree of its run: the
    one in the same place, or, where the last subtree has fewer blocks, one dealt so that all of them are asked alike.
    """
    top = F.element_at(F.element_at(_levels(F.col("items.leaf"), F.col("height"), fanout), -1), 1)
    tops = write_stage(blocks.select("tree", "block", top.alias("root")), "subtree_roots")
    count = tops.groupBy("tree").agg(F.count("*").alias("blocks"))
    held = write_stage(tops.join(count, "tree").withColumn("path", F.array().cast(_PATH)), "subtree_roots")
    most = held.agg(F.max("blocks")).first()[0] or 0
    complete, span = [], 1
    while span < most:
        complete.append(held.where(F.col("blocks") <= span))
        held = held.where(F.col("blocks") > span)
        own = F.floor(F.col("block") / span)
        first = own - own % fanout
        last = F.least(first + fanout - 1, F.floor((F.col("blocks") - 1) / span))
        asked = held.select("tree", "block", "blocks", "path", own.alias("own"), F.explode(F.sequence(first, last)).alias("subtree"))
        from_block = F.col("subtree") * span + F.col("block") % span % F.least(F.lit(span), F.col("blocks") - F.col("subtree") * span)
        heard = (asked.withColumn("from_block", from_block)
                 .join(held.select("tree", F.col("block").alias("from_block"), "root"), ["tree", "from_block"])
                 .groupBy("tree", "block").agg(F.first("blocks").alias("blocks"), F.first("path").alias("path"), F.first("own").alias("own"),
                                               F.sort_array(F.collect_list(F.struct("subtree", "root"))).alias("run")))
        side = lambda keep: _joined(F.filter("run", keep)["root"])
        beside = F.struct(side(lambda r: r["subtree"] < F.col("own")).alias("left"), side(lambda r: r["subtree"] > F.col("own")).alias("right"))
        held = write_stage(heard.select("tree", "block", F.sha2(_joined(F.col("run.root")), 256).alias("root"), "blocks",
                                        F.concat("path", F.array(beside)).alias("path")), "subtree_roots")
        span *= fanout
    return reduce(DataFrame.unionByName, complete, held).select("tree", "block", "path", "root")


def _unfold(blocks: DataFrame, above: DataFrame, fanout: int) -> DataFrame:
    """One row per leaf with its whole ``path``: the part inside its block, then the one above it.  Also the other columns of ``above``."""
    trees = blocks.withColumn("levels", _levels(F.col("items.leaf"), F.col("height"), fanout)).join(above, ["tree", "block"])

    def beside(place: Column, level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(float(fanout)), level)).cast("int")
        inside = at % fanout
        nodes = F.get("levels", level)
        side = lambda keep: _joined(F.transform(F.filter(F.sequence(F.lit(0), F.lit(fanout - 1)), keep), lambda i: F.get(nodes, at - inside + i)))
        return F.struct(side(lambda i: i < inside).alias("left"), side(lambda i: i > inside).alias("right"))

    levels = F.slice(F.sequence(F.lit(0), F.lit(63)), F.lit(1), F.col("height"))
    rows = F.transform("items", lambda item, i: F.struct(item["item"].alias("item"), item["leaf"].alias("leaf"),
                                                         F.concat(F.transform(levels, lambda level: beside(i, level)), "path").alias("path")))
    rest = [c for c in above.columns if c not in ("tree", "block", "path")]
    return trees.select(F.explode(rows).alias("row"), *rest).select("row.*", *rest)


def manifest(rows: DataFrame, fields: Sequence[str], id_col: str = "doc_id", group_col: str = "source", carry: Sequence[str] = (),
             fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(``id_col``, ``carry`` columns, ``leaf``, ``subroot``, ``root``, ``path``) of every row.

    ``leaf`` is the hash of the row's ``fields``, ``subroot`` that of its group, ``root`` that of the table.  ``path`` holds,
    from the leaf up, the hashes to the ``left`` and ``right`` of the row's own; :func:`fold` leads from it to the root.

    Groups are ordered by name, the null group first; rows by id, null first, and by hash where ids repeat, so repeated rows
    each have a place.  Null fields and empty texts hash differently.  An empty table has no root and no rows.  Texts of any
    length leave their hash only.
    """
    tree = F.when(F.col(group_col).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group_col).cast("string")))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), record_hash(*[F.col(c) for c in fields]).alias("leaf"),
                         F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"carry{i}") for i, c in enumerate(carry)]).alias("item"))
    placed = sequence_id(write_stage(leaves, "leaves"), ["id", "leaf"], name="place", start=0, within=["tree"])
    blocks = _blocks(placed, fanout, block_levels)
    above = _exchange(blocks, fanout)

    groups = above.where("block = 0").select(F.col("tree").alias("item"), F.col("root").alias("leaf"))
    groups = sequence_id(groups, ["item"], name="place", start=0).withColumn("tree", F.lit(""))
    group_blocks = _blocks(groups, fanout, block_levels)
    top = write_stage(_unfold(group_blocks, _exchange(group_blocks, fanout), fanout), "group_paths")
    above = above.join(top.select(F.col("item").alias("tree"), F.col("leaf").alias("subroot"), F.col("path").alias("rest"),
                                  F.col("root").alias("top")), "tree")
    above = above.select("tree", "block", F.concat("path", "rest").alias("path"), "subroot", F.col("top").alias("root"))
    return _unfold(blocks, above, fanout).select(F.col("item.id").alias(id_col), *[F.col(f"item.carry{i}").alias(c) for i, c in enumerate(carry)],
                                                 "leaf", "subroot", "root", "path")
