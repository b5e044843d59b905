"""Removal of repeated runs of lines by winnowing.

In every run of ``run`` lines the line with the smallest hash is the run's fingerprint, so equal runs
share it wherever they stand.  Lines whose fingerprint occurs at one place only are settled by that.
Around shared fingerprints the positions are joined, and matches grow in both directions as long as the
next ``run`` lines occur earlier too.  All but the first occurrence of a repeated stretch are deleted.
Fewer lines count as well if they hold many words; such a passage is its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table, text_key
from tessera.llm.words import WordValues, hash_word, window_hashes, window_minima
from tessera.session import configure, write_stage

RUN = 3
WORDS = 50
_WINDOWS = "id bigint, version bigint, at int, run bigint, mark bigint, mark_at int, lines array<int>"


def _windows(batches: Iterator[pa.RecordBatch], run: int, words: int) -> Iterator[pa.RecordBatch]:
    """Every ``run`` non-blank lines in a row of every text, with the hash of all and of the smallest; fewer lines if they
    have ``words`` words or more, with the hash of all twice."""
    hashes = WordValues(hash_word)
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            ids, versions, texts = (c.to_pylist() for c in batch.slice(start, 500).columns)
            parts, lists = [], []
            for id_, version, text in zip(ids, versions, texts):
                lines = [line.strip() for line in text.split("\n")]
                numbers = np.array([i for i, line in enumerate(lines) if line], dtype=np.int32)
                values = hashes.of([line for line in lines if line])
                before = np.cumsum([0] + [len(line.split()) for line in lines if line])
                for size in range(1, min(run, len(numbers)) + 1):
                    found = window_hashes(values, size)
                    if size == run:
                        at = np.arange(len(found))
                        marks = window_minima(values, run)
                        mark = values[marks]
                    else:
                        marks = at = np.flatnonzero(before[size:] - before[:-size] >= words)
                        mark = found[at]
                    if len(at):
                        parts.append((np.full(len(at), id_), np.full(len(at), version), at.astype(np.int32), found[at].view(np.int64),
                                      mark.view(np.int64), marks.astype(np.int32), np.full(len(at), size, dtype=np.int32)))
                        lists.append(numbers[at[:, None] + np.arange(size)].ravel())
            if parts:
                *columns, sizes = [np.concatenate(c) for c in zip(*parts)]
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.record_batch([*map(pa.array, columns), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(lists)))],
                                      names=["id", "version", "at", "run", "mark", "mark_at", "lines"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN,
                        words: int = WORDS) -> DataFrame:
    """(``id_col``, ``text``, ``removed``): every row's text without its repeated lines, and their count.

    A line goes if it belongs to ``run`` or more lines in a row, or to fewer with ``words`` words or more, that occur
    before, in a document with a smaller id or further up in the same one.  Lines are compared without surrounding white space; blank lines are
    skipped in comparing and stay.  Null stays null.  Rows without an id are returned unchanged.  Rows that repeat
    an id and a text count as one, so none of them loses a line to the others.  An empty table gives an empty one; the
    time grows with the number of lines, also within one very long text.
    """
    text, id_ = F.col(text_col), F.col(id_col).cast("bigint")
    rows = docs.select(id_.alias("id"), text_key(text).alias("version"), text.alias("text"))
    windows = write_stage(rows.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(lambda b: _windows(b, run, words), _WINDOWS), "line_runs")

    place = F.struct("id", "version", "mark_at")
    shared = (windows.groupBy("mark").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first != last").select((-F.col("mark")).alias("minus_mark")))  # shuffled again, so that a common line can be split
    near = windows.join(shared, -F.col("mark") == F.col("minus_mark")).select("id", "version", "at", "run", "lines")
    firsts = (near.groupBy("run").agg(F.min(F.struct("id", "version", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select((-F.col("run")).alias("minus_run"), "first"))
    same_text = (F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
    later = near.join(firsts, -F.col("run") == F.col("minus_run")).where(~same_text | (F.col("at") >= F.col("first.at") + F.size("lines")))
    repeated = later.select("id", "version", F.explode("lines").alias("line")).groupBy("id", "version").agg(F.collect_set("line").alias("gone"))

    # A lambda's argument is worked out once, so the text isn't split again for every line.
    kept = F.transform(F.array(F.split("text", "\n", -1)), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda i: F.get(lines, i)), "\n"))[0]
    return rows.join(repeated, ["id", "version"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("removed"))


def unrepeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred before."""
    configure(spark)
    return drop_repeated_lines(read_corpus_table(spark, tables_dir, "documents"))
