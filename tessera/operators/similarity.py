"""Rows whose texts are alike, found without comparing all pairs.

Texts are sets of three-character sequences, compared by the share they have in common.  Two sets that share at least
``threshold`` must meet in their rarest members: of n sequences, the n - ceil(threshold * n) + 1 rarest are enough.  The
different texts of one field are joined on these, and each pair is judged where it meets, at the rarest sequence of both, so
pairs that aren't alike are never stored or sent on.  Only rows whose texts in that field are alike are compared in the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip
from tessera.session import write_stage

_BUCKETS = 4096
_LARGE = 1000  # rows of one text from which on they also have to meet in a rare sequence of the next field
_ANY = -1


def loose_text(text: Column | str) -> Column:
    """Lower case without outer white space."""
    return F.lower(strip(text))


def trigrams(text: Column | str) -> Column:
    """Distinct sequences of three characters of a text with two spaces added at either end."""
    padded = F.concat(F.lit("  "), F.col(text) if isinstance(text, str) else text, F.lit("  "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, 3)))


def _numbers(text: str) -> Column:
    """The sequences of a text as whole numbers, 21 bits a character."""
    return F.transform(trigrams(text), lambda g: F.shiftleft(F.ascii(g).cast("bigint"), 42)
                       + F.shiftleft(F.ascii(F.substring(g, 2, 1)).cast("bigint"), 21) + F.ascii(F.substring(g, 3, 1)))


def _bucket(gram: Column) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(_BUCKETS)).cast("int")


def _by_rarity(rows: DataFrame, text: str) -> Column:
    """The sequences of a text, those first that are rare in ``rows``; they are counted by hash bucket, in an array of fixed size."""
    grams = rows.select(F.explode(_numbers(text)).alias("gram"))
    counts = {r["bucket"]: r["n"] for r in grams.groupBy(_bucket(F.col("gram")).alias("bucket")).agg(F.count("*").alias("n")).collect()}
    frequencies = F.split(F.lit(",".join(str(counts.get(i, 0)) for i in range(_BUCKETS))), ",").cast("array<bigint>")
    return F.sort_array(F.transform(_numbers(text), lambda g: F.struct(F.get(frequencies, _bucket(g)).alias("n"), g.alias("gram"))))["gram"]


def _rarest(grams: str, threshold: float) -> Column:
    size = F.size(grams)
    return F.slice(grams, F.lit(1), size - F.ceil(size * threshold - 1e-9).cast("int") + 1)


def _share(left: str, right: str, met: Column) -> Column:
    """Sequences found in both sets by those found in either; null unless ``met`` is the rarest common one or ``_ANY``."""
    both = F.array_intersect(left, right)
    return F.when((met == _ANY) | (F.get(both, F.lit(0)) == met), F.size(both) / (F.size(left) + F.size(right) - F.size(both)))


def _bits(grams: str) -> Column:
    """64 bits, each set if a sequence has it as its hash: two sets differ in as many sequences as bits, at least."""
    bit = lambda g: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(g), F.lit(64)).cast("int"))
    return F.aggregate(grams, F.lit(0).cast("bigint"), lambda bits, g: bits.bitwiseOR(bit(g)))


def _similar_texts(left: DataFrame, right: DataFrame, text: str, threshold: float) -> DataFrame:
    """(``left_text``, ``right_text``, ``share``) of the different texts in a column of both tables that are alike."""
    left, right = (rows.select(text).distinct() for rows in (left, right))
    grams = _by_rarity(right, text)
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (rows.select(F.col(text).alias(f"{side}_text"), grams.alias(side))
                   .withColumns({"met": F.explode(_rarest(side, threshold)), f"{side}_bits": _bits(side)})
                   for rows, side in ((left, "left"), (right, "right")))
    # Few bytes make many comparisons: the explicit count keeps them spread over all tasks.
    pairs = left.repartition(parts, "met").join(right, "met")
    # Most pairs that meet are told apart by these numbers, without comparing their sequences.
    apart = F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits")))
    pairs = pairs.where(apart * (1 + threshold) <= (F.size("left") + F.size("right")) * (1 - threshold) + 1e-9)
    return pairs.select("left_text", "right_text", _share("left", "right", F.col("met")).alias("share")).where(F.col("share") >= threshold)


def similar_rows(left: DataFrame, right: DataFrame, on: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """(``left``, ``right``, ``similarity``): pairs of rows that are at least ``threshold`` alike in every field of ``on``.

    ``similarity`` is that of the least similar field: sequences found in both texts by those found in either.  Rows with a null
    field match nothing.  Both tables should hold distinct rows.  The work is least if the first field tells rows apart best.
    """
    first, others = on[0], on[1:]
    filled = " AND ".join(f"`{c}` IS NOT NULL" for c in on)
    left, right = (write_stage(rows.where(filled), "compared_rows") for rows in (left, right))
    alike = write_stage(_similar_texts(left, right, first, threshold), "similar_texts")
    grams = {c: _by_rarity(right, c) for c in others}
    left, right = (rows.select(F.struct(*rows.columns).alias(side), F.col(first).alias(f"{side}_text"), *[g.alias(f"{side}{i}") for i, g in enumerate(grams.values())])
                   for rows, side in ((left, "left"), (right, "right")))
    left = left.join(alike, "left_text")
    if others:
        large = right.groupBy("right_text").count().where(F.col("count") > _LARGE).select("right_text", F.lit(True).alias("large"))
        left, right = (rows.join(large, "right_text", "left").withColumn("met", F.explode(
            F.when(F.col("large"), _rarest(f"{side}0", threshold)).otherwise(F.array(F.lit(_ANY).cast("bigint"))))).drop("large")
            for rows, side in ((left, "left"), (right, "right")))
    pairs = left.join(right, ["right_text", "met"] if others else "right_text")
    shares = [F.col("share"), *[_share(f"left{i}", f"right{i}", F.lit(_ANY) if i else F.col("met")) for i in range(len(others))]]
    for share in shares[1:]:
        pairs = pairs.where(share >= threshold)
    return pairs.select("left", "right", F.array_min(F.array(*shares)).alias("similarity"))
