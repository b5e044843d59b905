"""Benchmark items in a corpus, found even if their numbers, names or units were changed.

Texts become templates: numbers, units and names inside a sentence turn into placeholders by type,
other words are compared without case and punctuation.  Every few template words in a row are hashed and
joined with those of the benchmark.  Where windows match along one alignment, the changed values must be
consistent: a value of the item stands for one and the same value all through the document's passage.
Texts are also compared word for word, so that copies count however many numbers and names they hold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table
from tessera.llm.words import WordValues, hash_word, window_hashes
from tessera.session import configure, write_stage

WINDOW = 8
MATCHED = 13
#: Units of measure and money that a rewritten question may exchange.
UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds
ounce ounces ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks
month months year years dollar dollars cent cents euro euros usd eur mph kmh percent""".split())
_NUMBER, _UNIT, _NAME = (np.uint64(i) for i in (1, 2, 3))
_WORD, _EXACT_WORD = np.uint64(1 << 60), np.uint64(1 << 61)
_PUNCTUATION = """.,;:!?"'()[]{}<>«»„“”‘’¿¡*_#%&$|/\\"""
_ENDS, _TITLE = np.uint64(1), np.uint64(2)
_DIGIT = re.compile(r"\d")
_FILTER = 1 << 22
_REMEMBERED = 100_000
_COLUMNS = ("id bigint, form int, at int, length int, slots int, words int, window bigint, places array<int>, raw array<bigint>, "
            "word array<int>, width array<int>")


def _word(word: str) -> int:
    """A word's hash without case and punctuation, then two bits for its placeholder (number, unit or none) and two that tell
    whether it is capitalised and ends a sentence.  Zero for bare punctuation."""
    bare = word.strip(_PUNCTUATION)
    if not bare:
        return 0
    low = bare.lower()
    placeholder = int(_NUMBER) if not low.isalpha() and _DIGIT.search(low) else int(_UNIT) if low in UNITS else 0
    flags = (int(_ENDS) if word[-1] in ".!?:;\"”»" else 0) | (int(_TITLE) if len(bare) > 1 and bare.istitle() else 0)
    return hash_word(low) << 4 & (1 << 64) - 1 | placeholder << 2 | flags


def _template(packed: np.ndarray, opens: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The template of every slot and its first word; capitalised words inside a sentence count as names.

    Names in a row share a slot, and so do numbers, so that "Mary Ann" can stand for "Alice" and "1 000" for "50".
    ``opens`` tells whether the first word begins a sentence.
    """
    placeholder = packed >> np.uint64(2) & np.uint64(3)
    template = np.where(placeholder > 0, placeholder, packed >> np.uint64(4) | _WORD)
    inside = np.concatenate([[not opens], packed[:-1] & _ENDS == 0])
    template = np.where(inside & (packed & _TITLE != 0) & (template > _NAME), _NAME, template)
    joined = inside[1:] & (template[1:] == template[:-1]) & ((template[1:] == _NUMBER) | (template[1:] == _NAME))
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    return template[first], first


def _slot_values(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What every slot holds, as a number that depends on all its words and their order."""
    place = np.arange(len(raw)) - np.repeat(first, np.diff(np.append(first, len(raw))))
    mixed = (raw + place.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (np.add.reduceat(mixed ^ mixed >> np.uint64(32), first) >> np.uint64(1)).astype(np.int64)


def _wanted(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which hashes have both their marks in the filter."""
    size = np.uint64(_FILTER)
    return wanted[(hashes % size).astype(np.int64)] & wanted[(hashes >> np.uint64(32)).astype(np.int64) % _FILTER + _FILTER]


def _template_windows(batches: Iterator[pa.RecordBatch], lengths: list[int], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Hashed windows of every text, as templates and word for word; only those whose slot in ``wanted`` is set, if given.

    Without ``wanted`` the texts are benchmark items.  What stands before an item in a document decides whether its first
    word looks like a name there, so items are read both ways.
    """
    values = WordValues(_word, _REMEMBERED)
    for batch in batches:
        found = []
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            packed = values.of((text.as_py() or "").split())
            packed = packed[packed != 0]
            if not len(packed):
                continue
            raw = packed >> np.uint64(4)
            forms = [(raw | _EXACT_WORD, np.arange(len(raw))), _template(packed)]
            if wanted is None and packed[0] & _TITLE:
                forms.append(_template(packed, opens=False))
            for form, (template, first) in enumerate(forms):
                slots = np.cumsum(np.concatenate([[0], template <= _NAME]))
                for length in lengths or [min(WINDOW, len(template))]:
                    hashes = window_hashes(template, length)
                    if not len(hashes):
                        continue
                    good = (slots[length:] - slots[:-length]) * 2 <= length
                    if wanted is not None:
                        good &= _wanted(hashes, wanted)
                    starts = np.flatnonzero(good)
                    if not len(starts):
                        continue
                    held, width = _slot_values(raw, first), np.diff(np.append(first, len(raw)))
                    for at in starts.tolist():
                        part = slice(at, at + length)
                        found.append((id_, form, at, length, len(template), len(raw), int(hashes[at].view(np.int64)),
                                      np.flatnonzero(template[part] <= _NAME).tolist(), held[part].tolist(), first[part].tolist(), width[part].tolist()))
            if len(found) > 20_000:
                yield _as_batch(found)
                found = []
        yield _as_batch(found)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"id": pa.int64(), "form": pa.int32(), "at": pa.int32(), "length": pa.int32(), "slots": pa.int32(), "words": pa.int32(),
             "window": pa.int64(), "places": pa.list_(pa.int32()), "raw": pa.list_(pa.int64()), "word": pa.list_(pa.int32()),
             "width": pa.list_(pa.int32())}
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", matched: int = MATCHED) -> DataFrame:
    """(``id_col``, ``item_col``, ``start``, ``matched``, ``changed``): documents that hold a benchmark item.

    An item counts as held if ``matched`` of its words, or all if it has fewer, lie in matching windows along one
    alignment and its numbers, names and units are replaced consistently.  ``start`` is the word the item would
    begin at, ``changed`` the number of replaced values.  Windows of mostly placeholders prove nothing unless they are equal
    word for word.  A name or number at either end of an item may run on in the document and isn't compared.  Rows without
    an id or without words are in no result; repeated rows are reported once.
    """
    items = write_stage(benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).alias("text"))
                  .where("id IS NOT NULL").mapInArrow(lambda b: _template_windows(b, [], None), _COLUMNS), "benchmark_windows")
    # Two marks a window in a filter of fixed size, however large the benchmark is.
    high = F.shiftrightunsigned("window", 32) % _FILTER + _FILTER
    marks = items.select(F.explode(F.array(F.expr(f"window & {_FILTER - 1}"), high)).alias("mark")).distinct().toPandas()
    wanted = np.zeros(2 * _FILTER, dtype=bool)
    wanted[marks["mark"]] = True
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    seen = rows.mapInArrow(lambda b: _template_windows(b, lengths, wanted), _COLUMNS)

    item = items.select("window", "length", F.col("id").alias("item"), "form", F.col("at").alias("item_at"), F.col("raw").alias("item_raw"),
                        F.col("word").alias("item_word"), "width", F.col("words").alias("item_words"), "slots", "places")
    hits = seen.select("id", "at", "window", "length", "raw", "word").join(item, ["window", "length"])
    passage = ["id", "item", "form", "item_words", (F.col("at") - F.col("item_at")).alias("offset")]
    words = hits.select(*passage, "item_at", "places", "slots", F.posexplode(F.arrays_zip("raw", "item_raw", "word", "item_word", "width")).alias("i", "pair"))
    passage[-1] = "offset"
    words = words.select(*passage, "slots", (F.col("item_at") + F.col("i")).alias("place"), "pair.*",
                         F.array_contains("places", F.col("i")).alias("open")).distinct()
    within = F.col("open") & (F.col("place") > 0) & (F.col("place") < F.col("slots") - 1)
    values = (words.groupBy(*passage, F.when(within, F.col("item_raw")).alias("value"))
              .agg(F.sum("width").alias("n"), F.count_distinct("raw").alias("kinds"),
                   F.min(F.struct("place", (F.col("word") - F.col("item_word")).alias("start"))).alias("head"),
                   F.max(F.col("open") & (F.col("raw") != F.col("item_raw"))).cast("int").alias("changed")))
    passages = (values.groupBy(*passage)
                .agg(F.sum("n").alias("matched"), F.sum("changed").alias("changed"), F.min("head")["start"].alias("start"),
                     F.max(F.when(F.col("value").isNotNull(), F.col("kinds"))).alias("kinds")))
    held = passages.where((F.col("matched") >= F.least(F.lit(matched), "item_words")) & (F.coalesce("kinds", F.lit(1)) == 1))
    return (held.groupBy("id", "item").agg(F.max_by(F.struct("start", "matched", "changed"), F.struct("matched", -F.col("changed"), -F.col("start"))).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*"))


def leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    configure(spark)
    return find_leaks(read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark"))
