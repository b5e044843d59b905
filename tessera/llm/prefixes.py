"""Prefix trie of conversations: which openings conversations share, and what storing or computing them once saves.

Conversations are sequences of turn keys.  They start in one container under the root; a container with too many of them
bursts: its head becomes a node of the trie, and its conversations move into smaller containers under that head, by their
next turn.  Once all containers are small enough, each is sorted and swept in one pass that builds its nodes from the bottom.
What the heads above need from below are sums, gathered in one aggregation.

Equal conversations are merged before, so a container only bursts over conversations that differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import write_stage

#: Different conversations that a container may hold.
CONTAINER = 2000
_IDS_TOGETHER = 256
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, above array<binary>")


def turn_sequences(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """(``conv_id``, ``turns``): every conversation as an ordered list of its turns' keys and text sizes in bytes.

    Turns without an order come first; those that share one are ordered by role, then by the opening of their text.  Null roles
    and texts count as empty, rows without an id are left out.  Texts of any length leave their key only.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("conv_id"), F.struct(
        F.col(order_col).alias("order"), role.alias("role"), F.left(text, F.lit(40)).alias("opening"), key.alias("key"),
        F.octet_length(text).cast("long").alias("size")).alias("turn"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns")))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``sequence``, ``ends_sha256``) from rows sorted by sequence and id, each with some of the sequence's conversation ids.

    The hash runs on over the rows, so a sequence may belong to any number of conversations.
    """
    last, running, done = None, None, []
    for batch in batches:
        for sequence, ids in zip(batch["sequence"].to_pylist(), batch["ids"].to_pylist()):
            if sequence == last:
                running.update(b"," + ids.encode())
                continue
            if running:
                done.append((last, running.hexdigest()))
            last, running = sequence, hashlib.sha256(ids.encode())
        if len(done) > 10_000:
            yield _as_batch(done, "sequence binary, ends_sha256 string")
            done = []
    if running:
        done.append((last, running.hexdigest()))
    yield _as_batch(done, "sequence binary, ends_sha256 string")


_ARROW = {"binary": pa.binary(), "string": pa.string(), "long": pa.int64(), "int": pa.int32(), "array<binary>": pa.list_(pa.binary())}


def _as_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, names)], names=[n for n, _ in names])


def _different(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence: ``turns``, smallest ``conv_id``, number of ``copies`` and the hash of all their ids."""
    keyed = write_stage(sequences.withColumn("sequence", F.unhex(F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "")))),
                        "sequences")
    distinct = keyed.groupBy("sequence").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.first("turns").alias("turns"))
    # Ids are distinct, so a list holds as many as its range of ids at most.
    lists = (keyed.groupBy("sequence", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
             .repartition("sequence").sortWithinPartitions("sequence", "part"))
    return distinct.join(lists.select("sequence", "ids").mapInArrow(_hash_ends, "sequence binary, ends_sha256 string"), "sequence").drop("sequence")


class _Node:
    """A node of the trie while conversations that pass through it are still arriving."""

    __slots__ = ("key", "size", "conv_id", "n_convs", "ends", "children")

    def __init__(self, key: bytes | None, size: int):
        self.key, self.size = key, size
        self.conv_id, self.n_convs, self.ends, self.children = None, 0, _NO_ENDS, []

    def closed(self, depth: int) -> tuple:
        """``conv_id``, ``depth``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``, ``ends_sha256``"""
        leaves = sum(c[4] for c in self.children) or 1
        saved = sum(c[5] for c in self.children) + (self.n_convs - 1) * self.size
        return self.conv_id, depth, self.n_convs, len(self.children), leaves, saved, self.ends


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of containers whose conversations arrive sorted by container and sequence.

    Only the nodes along the latest conversation are open.  A node is closed when a conversation leaves it; its children are
    written then, since they name their parent by its smallest conversation.
    """
    head, top, parent, above, path, found = None, 0, None, None, [], []

    def close(to: int) -> None:
        while len(path) > to:
            node, depth = path.pop(), top + len(path)
            found.extend((c[0], c[1], node.conv_id, *c[2:], None) for c in node.children)
            row = node.closed(depth)
            if path:
                over = path[-1]
                over.children.append(row)
                over.n_convs += node.n_convs
                over.conv_id = node.conv_id if over.conv_id is None else min(over.conv_id, node.conv_id)
            else:
                found.append((row[0], row[1], parent, *row[2:], above))

    for batch in batches:
        for row in batch.to_pylist():
            if row["head"] != head:
                close(0)
                head, top, parent, above = row["head"], row["depth"], row["parent_conv_id"], row["above"]
                path.append(_Node(None, row["turns"][top - 1]["size"] if top else 0))
            turns = row["turns"][top:]
            shared = 0
            while shared < len(turns) and shared + 1 < len(path) and path[shared + 1].key == turns[shared]["key"]:
                shared += 1
            close(shared + 1)
            path.extend(_Node(t["key"], t["size"]) for t in turns[shared:])
            node = path[-1]
            node.conv_id = row["conv_id"] if node.conv_id is None else min(node.conv_id, row["conv_id"])
            node.n_convs += row["copies"]
            node.ends = row["ends_sha256"]
            if len(found) > 20_000:
                yield _as_batch(found, _NODES)
                found.clear()
    close(0)
    yield _as_batch(found, _NODES)


def prefix_trie(sequences: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per distinct opening of the ``sequences`` (as :func:`turn_sequences` returns them), the empty one included.

    ``conv_id`` is the smallest conversation that begins with the opening, ``depth`` its number of turns, ``n_convs`` counts
    its conversations, ``n_children`` the openings one turn longer, ``n_leaves`` the longest ones below it.  ``saved_tokens``
    is the text size that need not be stored again if every opening below, this one included, is kept once.  ``ends_sha256``
    hashes the ids of the conversations that end here, comma-joined in ascending order.

    ``turns`` may be empty or null, which is a conversation at the root.  Ids must be distinct.  No rows give no trie.  The turn
    keys of one conversation lie in one row, 24 bytes each.  A container of more than ``container`` different conversations
    bursts, one round a turn that so many share.
    """
    rows = _different(sequences.where("conv_id IS NOT NULL").select("conv_id", F.coalesce("turns", F.array().cast(sequences.schema["turns"].dataType)).alias("turns")))
    nowhere = F.array().cast("array<binary>")
    held = rows.select(F.lit(b"").alias("head"), F.lit(0).alias("depth"), nowhere.alias("above"), F.lit(None).cast("long").alias("parent_conv_id"), *rows.columns)
    small, heads = [], []
    while True:
        held = write_stage(held, "containers")
        last = F.coalesce(F.get("turns", F.col("depth") - 1)["size"], F.lit(0))
        sizes = held.groupBy("head").agg(
            F.count("*").alias("different"), F.sum("copies").alias("n_convs"), F.min("conv_id").alias("conv_id"),
            *[F.first(c).alias(c) for c in ("depth", "above", "parent_conv_id")], F.first(last).alias("size"),
            F.max(F.when(F.size("turns") == F.col("depth"), F.col("ends_sha256"))).alias("ends_sha256"))
        full = write_stage(sizes.where(F.col("different") > max(container, 1)), "burst_heads")
        small.append(held.join(full.select("head"), "head", "left_anti"))
        if full.isEmpty():
            break
        heads.append(full)
        onward = held.drop("parent_conv_id").join(full.select("head", F.col("conv_id").alias("parent_conv_id")), "head").where(F.size("turns") > F.col("depth"))
        held = onward.select(F.unhex(F.md5(F.concat("head", F.get("turns", "depth")["key"]))).alias("head"), (F.col("depth") + 1).alias("depth"),
                             F.concat("above", F.array("head")).alias("above"), "parent_conv_id", *rows.columns)

    columns = ["head", "depth", "above", "parent_conv_id", *rows.columns]
    containers = reduce(DataFrame.unionByName, small).select(*columns).repartition("head").sortWithinPartitions("head", "turns")
    nodes = containers.mapInArrow(_sweep, _NODES)
    if not heads:
        return nodes.drop("above")
    nodes = write_stage(nodes, "trie_nodes")
    burst = reduce(DataFrame.unionByName, heads).withColumn("own", (F.col("n_convs") - 1) * F.col("size"))
    parts = (nodes.where("above IS NOT NULL").select("above", "n_leaves", F.col("saved_tokens").alias("saved"))
             .union(burst.select("above", F.lit(0).cast("long"), "own")))
    below = (parts.select(F.posexplode("above").alias("at", "head"), F.size("above").alias("heads"), "n_leaves", "saved").groupBy("head")
             .agg(F.sum((F.col("at") == F.col("heads") - 1).cast("long")).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    tops = burst.join(below, "head").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved") + F.col("own")).alias("saved_tokens"),
                                            F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
    return nodes.drop("above").unionByName(tops)
