"""Near copies of documents by SimHash fingerprints.

Two fingerprints are linked when at most three of their 64 bits differ.  Pairs are found by
meeting in the middle: the bits are cut into four blocks of 16, and for each block every
fingerprint emits the other 48 bits as they are and with any one of them flipped, half of the
two differences that may remain there.  Fingerprints that share such a variant meet in one bucket:

* with equal blocks they differ in two bits at most, so linking each to the smallest is enough;
* with blocks one bit apart they differ in three at most, so their smallest are linked;
* with blocks three bits apart they are linked if the other 48 bits are equal.

These are all pairs within three bits, so groups of copies keep every link that holds them
together while a bucket of n fingerprints yields about n links, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table, shuffle_parts
from tessera.llm.graph import components
from tessera.session import configure, write_stage

MAX_BITS = 3
_SEED = 42
_REST_BITS = 48
_REST = (1 << _REST_BITS) - 1
_ONE_BIT = np.array([1 << i for i in range(16)], dtype=np.int64)
_THREE_BITS = np.array([sum(1 << i for i in c) for c in combinations(range(16), 3)], dtype=np.int64)


def fingerprint(text: bytes | None, words: int = 3) -> int:
    """The signed 64-bit SimHash of a UTF-8 text over its shingles of ``words`` words.

    Letters A-Z count as lower case, words end at ASCII white space, repeated shingles count
    each time, a shorter text is one shingle, and a text without words gives zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles: Iterator[bytes] = iter([b" ".join(tokens)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        n = len(tokens) - words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, 1 << 15):
        part = hashes[start:start + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(``id_col``, ``fingerprint`` bigint) for every row; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id bigint, fingerprint bigint").withColumnRenamed("id", id_col)


def _rest(prints: np.ndarray, block: np.ndarray | int) -> np.ndarray:
    """The 48 bits outside a block."""
    shift = np.asarray(block, dtype=np.uint64) * np.uint64(16)
    bits = prints.view(np.uint64)
    low = bits & ((np.uint64(1) << shift) - np.uint64(1))
    high = (bits >> shift) >> np.uint64(16)
    return ((high << shift) | low).view(np.int64)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``variant``, ``fingerprint``): for each block, the other bits with at most one flipped."""
    flips = np.array([0] + [1 << i for i in range(_REST_BITS)], dtype=np.int64)
    for batch in batches:
        everything = batch.column(0).to_numpy()
        for start in range(0, len(everything), 512):
            prints = everything[start:start + 512]
            keys = [(_rest(prints, b)[:, None] ^ flips | (b << _REST_BITS)).ravel() for b in range(4)]
            owners = np.tile(np.repeat(prints, len(flips)), 4)
            yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(owners)],
                                  names=["variant", "fingerprint"])


def _near(codes: np.ndarray, prints: np.ndarray, masks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs whose codes (sorted, distinct) differ by one of the masks."""
    for mask in masks:
        other = codes ^ mask
        at = np.minimum(np.searchsorted(codes, other), len(codes) - 1)
        hit = (codes[at] == other) & (other > codes)
        if hit.any():
            yield prints[hit], prints[at[hit]]


def _bucket_links(variants: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within the buckets of a run of rows sorted by variant."""
    new = np.concatenate([[True], variants[1:] != variants[:-1]])
    shared = ~(new & np.append(new[1:], True))
    variants, prints, bucket = variants[shared], prints[shared], np.cumsum(new)[shared]
    if not len(prints):
        return prints, prints
    block = variants >> _REST_BITS
    inside = ((prints.view(np.uint64) >> (block.astype(np.uint64) * np.uint64(16))) & np.uint64(0xFFFF)).view(np.int64)
    codes = bucket << 16 | inside
    order = np.lexsort((prints, codes))
    codes_sorted, prints_sorted = codes[order], prints[order]
    first = np.concatenate([[True], codes_sorted[1:] != codes_sorted[:-1]])
    leaders = prints_sorted[first]
    found = [(prints_sorted, leaders[np.cumsum(first) - 1]), *_near(codes_sorted[first], leaders, _ONE_BIT)]
    exact = _rest(prints, block) == variants & _REST
    exact[exact] = np.bincount(bucket[exact], minlength=bucket[-1] + 1)[bucket[exact]] > 1
    if exact.any():
        order = np.argsort(codes[exact])
        found += _near(codes[exact][order], prints[exact][order], _THREE_BITS)
    a, b = np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])
    pairs = np.unique(np.stack([a, b], axis=1)[a != b], axis=0)
    return pairs[:, 0], pairs[:, 1]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by variant; a bucket may continue in the next batch."""
    def linked(variants: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _bucket_links(variants, prints)
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    rest = (np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in batches:
        variants, prints = (np.concatenate([r, batch.column(i).to_numpy()]) for i, r in enumerate(rest))
        if not len(variants):
            continue
        cut = int(np.searchsorted(variants, variants[-1]))
        rest = (variants[cut:], prints[cut:])
        if cut:
            yield linked(variants[:cut], prints[:cut])
    if len(rest[0]):
        yield linked(*rest)


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``MAX_BITS`` bits of each other.

    ``prints`` holds distinct fingerprints in its only column.
    """
    variants = prints.mapInArrow(_variants, "variant bigint, fingerprint bigint")
    buckets = variants.repartition(shuffle_parts(prints), "variant").sortWithinPartitions("variant")
    links = buckets.mapInArrow(_links, "a bigint, b bigint").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(``id_col``, ``fingerprint`` bigint, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``MAX_BITS`` bits, the
    row's own included.  Null, empty and blank texts share the fingerprint zero and so one
    group.  Repeated rows give repeated results; a null id never becomes a ``component_id``
    unless its whole group has none.  An empty table gives an empty result.
    """
    rows = write_stage(fingerprints(docs, id_col, text_col, words), "fingerprints")
    classes = write_stage(rows.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprint_classes")
    roots = components(link_fingerprints(classes.select("fingerprint")))
    rooted = (classes.join(roots, classes["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = write_stage(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint_labels")
    return rows.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-copy group of every document."""
    configure(spark)
    found = near_copies(read_corpus_table(spark, tables_dir, "documents"), words=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
