"""Prepare a training corpus: from raw documents to evenly filled shards.

``STAGES`` lists the steps in order.  Each takes (spark, docs, tables_dir) and returns the documents it
keeps; :func:`run` stores every result as Parquet and hands it to the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table
from tessera.llm.decontamination import find_leaks
from tessera.llm.language import identify, train
from tessera.llm.mixing import mix_sources
from tessera.llm.sharding import hilbert_shards
from tessera.llm.simhash import near_copies
from tessera.session import configure, write_stage


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents as ``row`` with a stored ``number`` of their own, since ids may repeat or be null."""
    return write_stage(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")),
                       "numbered_documents")


def _without(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose number isn't listed.  The list is stored first: Spark then knows its size and
    broadcasts it only if it is small."""
    gone = write_stage(dropped.select(F.col("number").alias("gone")).distinct(), "dropped_documents")
    return numbered.join(gone, numbered["number"] == gone["gone"], "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled documents teach."""
    configure(spark)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return identify(rows, train(docs), "row", "row.text").where("NOT rejected").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    configure(spark)
    numbered = _numbered(docs)
    return _without(numbered, near_copies(numbered, "number", "row.text", words=3).where("number != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other numbers, names or units."""
    configure(spark)
    numbered = _numbered(docs)
    return _without(numbered, find_leaks(numbered, read_corpus_table(spark, tables_dir, "benchmark"), "number", "row.text"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words stand in the ratio 5:2:1."""
    configure(spark)
    return mix_sources(docs, weights=(5, 2, 1))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sixteen shards of equally many documents, close in language, source and length."""
    configure(spark)
    return hilbert_shards(docs, ["lang", "source", "n_chars"], 16)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sharded corpus of the ``documents`` under ``tables_dir``, with columns ``shard`` and ``slot``."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
