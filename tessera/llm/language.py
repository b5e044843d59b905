"""Language identification with character language models.

One interpolated Kneser-Ney model per language, over the letters of words with a space on both
sides.  The models share sorted arrays of n-gram hashes, searched for all languages at once.  A
text gets the language with the lowest cross-entropy per character.  Held-back texts calibrate
the confidence and the entropy beyond which a text is rejected as written in none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table
from tessera.session import configure, write_stage

ORDER = 4
UNKNOWN = "und"
_LETTERS = 1 << 17  # the lowest order gives every character at least a share of one in so many
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED = 300_000  # words a task keeps the scores of
_USUAL = 0.99  # share of the held-back texts that sets the limit; the rest may be odd or in another language
_SLACK = 1.5  # a text is rejected when it strays this many times further than they do
_LEAST = 7.5  # and at least this far
_SETTLED = 100  # characters beyond which the entropy of a text no longer varies less with its length


def _hash_grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-grams that end at positions n-1, n, ... of an array of code points."""
    hashed = np.full(len(codes) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        hashed = (hashed + codes[i:len(codes) - n + 1 + i]) * _MULTIPLIER
        hashed ^= hashed >> np.uint64(29)
    return hashed


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


@dataclass
class _Table:
    """Sorted hashes with a value per language; the last row stands for absent hashes."""
    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, dict[int, float]], languages: int, absent: float) -> _Table:
        n = len(next(iter(grams), ""))
        hashes = np.array([_hash_grams(_code_points(g), n)[0] for g in grams], dtype=np.uint64)
        values = np.full((len(grams) + 1, languages), absent, dtype=np.float32)
        for row, by_language in enumerate(grams.values()):
            for language, value in by_language.items():
                values[row, language] = value
        order = np.argsort(hashes)
        return cls(hashes[order], np.concatenate([values[order], values[-1:]]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.repeat(self.values, len(hashes), axis=0)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.values[np.where(self.hashes[at] == hashes, at, len(self.hashes))]


@dataclass
class CharacterModels:
    """``grams[n-1]`` has log probabilities of n-grams, ``backoffs[n-1]`` log weights of contexts."""
    languages: list[str]
    grams: list[_Table]
    backoffs: list[_Table]
    sharpness: float = 1.0
    centre: np.ndarray = field(default_factory=lambda: np.zeros(0))
    reach: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word: its log probability in each language, then its length with the closing space."""
        codes = _code_points(" " + " ".join(words) + " ")
        spaces = np.flatnonzero(codes == 32)
        before = np.zeros(len(codes), dtype=np.int64)
        before[spaces[:-1] + 1] = spaces[:-1]
        context = np.arange(len(codes)) - np.maximum.accumulate(before)
        total = self.grams[0].find(_hash_grams(codes, 1))
        for n in range(2, ORDER + 1):
            at = np.flatnonzero(context >= n - 1)
            at = at[at >= n - 1]
            longer = self.grams[n - 1].find(_hash_grams(codes, n)[at - n + 1])
            weight = self.backoffs[n - 1].find(_hash_grams(codes, n - 1)[at - n + 1])
            total[at] = np.where(np.isnan(longer), weight + total[at], longer)
        sums = np.add.reduceat(total[1:].astype(np.float64), spaces[:-1])
        return np.column_stack([sums, np.diff(spaces)])

    def decide(self, entropy: np.ndarray, length: float) -> tuple[str, float, bool]:
        """Language, confidence and rejection from the cross-entropies of a text of some length."""
        best = int(np.argmin(entropy))
        odds = np.exp(-(entropy - entropy[best]) * length * self.sharpness)
        stray = (entropy[best] - self.centre[best]) * np.sqrt(min(length, _SETTLED))
        return self.languages[best], float(1 / odds.sum()), bool(stray > self.reach[best])


def fit_models(counts: pd.DataFrame) -> CharacterModels:
    """Kneser-Ney models from (``lang``, ``gram``, ``n``): n-grams of the full order, and shorter
    ones at word starts."""
    languages = sorted(counts["lang"].unique())
    grams: list[dict[str, dict[int, float]]] = [{} for _ in range(ORDER)]
    backoffs: list[dict[str, dict[int, float]]] = [{} for _ in range(ORDER)]
    for language, name in enumerate(languages):
        own = counts[counts["lang"] == name]
        given = dict(zip(own["gram"], own["n"].astype(float)))
        levels = [{g: c for g, c in given.items() if len(g) == ORDER}]
        for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
            level = {g: c for g, c in given.items() if len(g) == n}
            for longer in levels[0]:
                level[longer[1:]] = level.get(longer[1:], 0) + 1
            levels.insert(0, level)
        lower = {"": 1 / _LETTERS}
        for n, level in enumerate(levels):
            once, twice = (sum(c == k for c in level.values()) for k in (1, 2))
            discount = once / (once + 2 * twice) if once and twice else 0.5
            totals: dict[str, list[float]] = {}
            for gram, count in level.items():
                total = totals.setdefault(gram[:-1], [0.0, 0.0])
                total[0] += count
                total[1] += discount
            here = {}
            for gram, count in level.items():
                total, kept_back = totals[gram[:-1]]
                shorter = lower.get(gram[1:], 1 / _LETTERS) if n else 1 / _LETTERS
                here[gram] = (count - discount + kept_back * shorter) / total
                grams[n].setdefault(gram, {})[language] = np.log(here[gram])
            for context, (total, kept_back) in totals.items():
                backoffs[n].setdefault(context, {})[language] = np.log(kept_back / total)
            lower = here
    return CharacterModels(languages, [_Table.build(g, len(languages), np.nan if n else np.log(1 / _LETTERS) - 3)
                                       for n, g in enumerate(grams)],
                           [_Table.build(b, len(languages), 0.0) if n else _Table(np.empty(0, np.uint64), np.zeros((1, len(languages)), np.float32))
                            for n, b in enumerate(backoffs)])


class _WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


def _entropies(models: CharacterModels, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Each batch with (cross-entropies, length) per text of its last column, None without letters."""
    letters = regex.compile(r"\p{L}+")
    numbers, scores = _WordNumbers(), np.empty((0, len(models.languages) + 1))
    for whole in batches:
        for batch in (whole.slice(start, 500) for start in range(0, whole.num_rows, 500)):
            if len(numbers) > _REMEMBERED:
                numbers, scores = _WordNumbers(), scores[:0]
            used = []
            for text in batch.column(batch.num_columns - 1):
                words = letters.findall((text.as_py() or "").lower())
                used.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
            fresh = list(islice(numbers, len(scores), None))
            if fresh:
                scores = np.concatenate([scores, models.score_words(fresh)])
            totals = [scores[u].sum(axis=0) if len(u) else None for u in used]
            yield batch, [None if t is None else (-t[:-1] / t[-1], t[-1]) for t in totals]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = 1000) -> CharacterModels | None:
    """Fit models on about ``docs_per_language`` labelled rows of each language, whole texts.

    Rows are drawn by a hash of their id, one in four of them held back for calibration.  Returns
    None if no labelled row has a letter.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    share = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    limits = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, docs_per_language / n))])
    sample = write_stage(labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                                   (share / limits[F.col(lang_col)]).alias("draw")).where("draw < 1"), "language_sample")
    words = (sample.where("draw < 0.75")
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    spaced = F.concat(F.lit(" "), "word", F.lit(" "))
    grams = (words.select("lang", "n", spaced.alias("word"), F.explode(F.sequence(F.lit(2), F.length(spaced))).alias("end"))
             .select("lang", "n", F.substring("word", F.greatest(F.col("end") - ORDER + 1, F.lit(1)),
                                              F.least("end", F.lit(ORDER))).alias("gram"))
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = grams.toPandas()
    if counts.empty:
        return None
    models = fit_models(counts)
    _calibrate(models, sample.where("draw >= 0.75").select("lang", "text"))
    return models


def _calibrate(models: CharacterModels, held_back: DataFrame) -> None:
    """Set the sharpness that makes the true language likeliest, and how far clean texts stray."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _entropies(models, batches):
            rows = [(lang.as_py(), list(map(float, f[0])), float(f[1])) for lang, f in zip(batch.column(0), found) if f]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "entropy", "length"), r)) for r in rows], schema=schema)

    schema = pa.schema([("lang", pa.string()), ("entropy", pa.list_(pa.float64())), ("length", pa.float64())])
    rows = [r for r in held_back.mapInArrow(run, "lang string, entropy array<double>, length double").collect()
            if r["lang"] in models.languages]
    size = len(models.languages)
    models.centre, models.reach = np.zeros(size), np.full(size, np.inf)
    if not rows:
        return
    entropy, length = np.array([r["entropy"] for r in rows]), np.array([r["length"] for r in rows])
    truth = np.array([models.languages.index(r["lang"]) for r in rows])
    own = entropy[np.arange(len(rows)), truth]

    def loss(sharpness: float) -> float:
        odds = -(entropy - own[:, None]) * length[:, None] * sharpness
        return float(np.logaddexp.reduce(odds, axis=1).mean())

    models.sharpness = min((2.0 ** -k for k in range(10)), key=loss)
    for language in range(size):
        mine = truth == language
        if mine.any():
            models.centre[language] = np.average(own[mine], weights=length[mine])
            stray = (own[mine] - models.centre[language]) * np.sqrt(np.minimum(length[mine], _SETTLED))
            models.reach[language] = max(_SLACK * np.quantile(stray, _USUAL), _LEAST)


def identify(docs: DataFrame, models: CharacterModels | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``lang_pred``, ``score``, ``rejected``) for every row of ``docs``.

    Texts are read whole.  Null texts, texts without a letter and, without models, all texts get
    ``und``, score 0 and are rejected.  Other texts get a learned language even when rejected as
    too unlike it.  Repeated rows and null ids are kept as they are; the id may be a struct that holds the whole row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _entropies(models, batches):
            rows = [models.decide(*f) if f else (UNKNOWN, 0.0, True) for f in found]
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.record_batch([batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                                   pa.array(columns[2], pa.bool_())], names=["id", "lang_pred", "score", "rejected"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if models is None:
        found = rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    else:
        found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, rejected boolean")
    return found.withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of all rows that is kept out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the rows not held out."""
    configure(spark)
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
