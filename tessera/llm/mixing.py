"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it.  Among all rates that
meet each source's word total and keep its mean document length, those closest to 1 in relative
entropy are exponentials of a linear function of the document's length.  Newton's method finds
the two coefficients of every source in the convex dual; each step is one aggregation over the
lengths of all documents.  Rates are then rounded to whole copies by a hash of the document id, and
what a source's total misses by that is made up by one copy more or less of a few documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table
from tessera.session import configure, write_stage

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
_STEPS = 50
_CLOSE = 1e-9
_SPARES = 4  # documents per source, length class and direction that may even out the rounding


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_targets(sizes: Mapping[str | None, int], weights: Sequence[float], most: float = MAX_COPIES) -> dict[str | None, float]:
    """Share the total of all sizes among sources by weight.

    Sources in code point order, null last, take the weights in turn.  A target stops at ``most``
    times its source's size, and the excess is shared again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full, targets = float(sum(sizes.values())), set(), {}
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in order}
        over = {s for s in order if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


def _by_source(values: Mapping[str | None, float], source: Column) -> Column:
    """A number per source; sources are as few as the weights someone sets for them."""
    named = [F.lit(x) for s, v in values.items() if s is not None for x in (s, float(v))]
    null = F.lit(float(values[None])) if None in values else F.lit(None).cast("double")
    return F.when(source.isNull(), null).otherwise(F.try_element_at(F.create_map(*named), source) if named else null)


@dataclass
class Mix:
    """How often to take each document: sizes in words, targets and coefficients per source, and the few
    documents of which one copy more or less is taken."""
    sizes: dict[str | None, int]
    documents: dict[str | None, int]
    targets: dict[str | None, float]
    coefficients: dict[str | None, tuple[float, float]]
    seed: int
    changes: dict[int, int] = field(default_factory=dict)

    def draw(self, id_: Column) -> Column:
        return F.pmod(F.xxhash64(id_.cast("bigint"), F.lit(self.seed)), F.lit(1 << 40)) / float(1 << 40)

    def copies(self, id_: Column, source: Column, size: Column) -> Column:
        """Whole copies of a document from its id, source and size."""
        mean = _by_source({s: max(1.0, n / self.documents[s]) for s, n in self.sizes.items()}, source)
        level, slope = (_by_source({s: c[i] for s, c in self.coefficients.items()}, source) for i in (0, 1))
        copies = F.floor(F.least(F.exp(level + slope * size / mean), F.lit(float(MAX_COPIES))) + self.draw(id_))
        if self.changes:
            changes = F.create_map(*[F.lit(x) for k, v in self.changes.items() for x in (k, v)])
            copies = copies + F.coalesce(F.try_element_at(changes, id_.cast("bigint")), F.lit(0))
        return F.greatest(F.lit(0), F.least(F.lit(MAX_COPIES), copies)).cast("int")


def _newton(lengths: DataFrame, sizes: Mapping, documents: Mapping, targets: Mapping) -> dict[str | None, tuple[float, float]]:
    """Coefficients (a, b) of each source, so that rates exp(a + b * length / mean length), cut at
    ``MAX_COPIES``, meet its target and keep its mean length."""
    found = {s: (0.0, 0.0) for s in sizes}
    open_sources = {s for s in sizes if sizes[s] and targets[s]}
    found |= {s: (-math.inf, 0.0) for s in sizes if s not in open_sources}
    best = {s: math.inf for s in open_sources}
    for _ in range(_STEPS):
        if not open_sources:
            break
        z = F.col("size") / _by_source({s: sizes[s] / documents[s] for s in open_sources}, F.col("source"))
        level, slope = (_by_source({s: found[s][i] for s in open_sources}, F.col("source")) for i in (0, 1))
        eta = level + slope * z
        rate = F.least(F.exp(eta), F.lit(float(MAX_COPIES))) * F.col("n")
        curve = F.when(eta < math.log(MAX_COPIES), rate).otherwise(0.0)
        sums = (lengths.where(_source_in(open_sources)).groupBy("source")
                .agg(*[F.sum(x).alias(k) for k, x in {"r0": rate, "r1": rate * z, "h0": curve, "h1": curve * z, "h2": curve * z * z}.items()]).collect())
        for row in sums:
            source = row["source"]
            wanted = targets[source] / sizes[source] * documents[source]
            miss = np.array([wanted - row["r0"], wanted - row["r1"]])
            error = float(np.abs(miss).max() / wanted)
            if error < _CLOSE or error >= best[source] and error < 1e-3:
                open_sources.discard(source)
                continue
            best[source] = min(best[source], error)
            hessian = np.array([[row["h0"], row["h1"]], [row["h1"], row["h2"]]])
            step = np.linalg.lstsq(hessian, miss, rcond=1e-10)[0]
            step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
            found[source] = (found[source][0] + float(step[0]), found[source][1] + float(step[1]))
    return found


def _source_in(sources: set) -> Column:
    named = F.col("source").isin([s for s in sources if s is not None])
    return F.coalesce(named, F.lit(None in sources))


def plan_mix(rows: DataFrame, weights: Sequence[float], seed: int = 11) -> Mix:
    """Plan a mix of ``rows`` (``id`` bigint, ``source`` string, ``size`` in words) by the weights of
    :func:`share_targets`.

    The copies of a source add up to its target but for about its shortest document.  Documents without words
    get the same chance as others and weigh nothing.  Null is a source of its own.  Reruns give the same copies.
    Rows that share an id are rounded alike, and so are rows without one.  No rows give an empty plan.
    """
    lengths = write_stage(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix_lengths")
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("n")).collect()
    sizes, documents = {r["source"]: r["words"] for r in totals}, {r["source"]: r["n"] for r in totals}
    targets = share_targets(sizes, weights) if sizes else {}
    plan = Mix(sizes, documents, targets, _newton(lengths, sizes, documents, targets), seed)
    plan.changes = _even_out(rows, plan)
    return plan


def _even_out(rows: DataFrame, plan: Mix) -> dict[int, int]:
    """The documents to take once more or once less, so that each source's words meet its target."""
    rounded = rows.select("*", plan.draw(F.col("id")).alias("draw"), plan.copies(F.col("id"), F.col("source"), F.col("size")).alias("copies"))
    taken = {r["source"]: r["words"] for r in rounded.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("words")).collect()}
    spare = rounded.where("size > 0 AND id IS NOT NULL").select(
        "source", "id", "size", "draw", "copies", F.explode(F.array(F.lit(-1), F.lit(1))).alias("change"))
    spare = spare.where((F.col("copies") + F.col("change")).between(0, MAX_COPIES))
    spare = (spare.groupBy("source", "change", F.floor(F.log2("size")).alias("scale"),
                           F.floor(F.col("draw") * 4096 % _SPARES).alias("lot"))
             .agg(F.min(F.struct("draw", "size", "id")).alias("pick")).select("source", "change", "pick.*").collect())
    changes: dict[int, int] = {}
    for pick in sorted(spare, key=lambda p: (-p["size"], p["draw"])):
        missing = plan.targets[pick["source"]] - taken[pick["source"]]
        if pick["id"] not in changes and abs(missing - pick["change"] * pick["size"]) < abs(missing):
            changes[pick["id"]] = pick["change"]
            taken[pick["source"]] += pick["change"] * pick["size"]
    return changes


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(source_col).cast("string").alias("source"),
                       word_count(F.col(text_col)).alias("size"))


def mix_sources(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as :func:`plan_mix` takes it."""
    plan = plan_mix(write_stage(_sized(docs, id_col, text_col, source_col), "mix_sizes"), weights)
    copies = plan.copies(F.col(id_col), F.col(source_col).cast("string"), word_count(F.col(text_col)))
    taken = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), copies.alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixed_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    configure(spark)
    rows = write_stage(_sized(read_corpus_table(spark, tables_dir, "documents"), "doc_id", "text", "source"), "mix_sizes")
    plan = plan_mix(rows, weights=(5, 2, 1))
    copies = plan.copies(F.col("id"), F.col("source"), F.col("size"))
    return rows.select(F.col("id").alias("doc_id"), "size", _by_source(plan.sizes, F.col("source")).cast("bigint").alias("source_size"),
                       _by_source(plan.targets, F.col("source")).alias("target"), (F.col("size") * copies).cast("bigint").alias("taken"),
                       copies.alias("copies"))
