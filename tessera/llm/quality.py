"""Document quality by attention-based multiple-instance learning.

Labels belong to whole documents, while what makes a document bad may stand in one part of it.  Texts are cut into
passages, each is encoded, and a gated attention layer learns from the documents' labels how much every passage counts.
A document's score is that of its weighted passages.

The encoder looks at the shape of a text, not at its language: which kinds of characters follow each other and how much of
the passage is new.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table
from tessera.session import configure

PASSAGE = 512
#: At most so many labelled documents of either class are learned from, none of them longer than ``LEARNED_CHARS``.
DOCS_PER_LABEL = 2000
LEARNED_CHARS = 50_000
_ENCODED, _ATTENTION = 24, 12
_KINDS = 10
_FEATURES = _KINDS * _KINDS + 2
_BLOCK = 2048


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point: 0 other, 1 space, 2 line break, 3 small or other letter, 4 capital, 5 digit, 6 stop or comma,
    7 exclamation or question mark, 8 other punctuation, 9 symbol."""
    by_category = {"Ll": 3, "Lm": 3, "Lo": 3, "Mn": 3, "Mc": 3, "Lu": 4, "Lt": 4, "Zs": 1, "Zl": 2, "Zp": 2}
    kinds = np.fromiter((by_category.get(c, {"N": 5, "P": 8, "S": 9}.get(c[0], 0)) for c in map(unicodedata.category, map(chr, range(0x110000)))),
                        np.int64, 0x110000)
    for kind, chars in {1: "\t", 2: "\n\r\v\f", 6: ".,", 7: "!?"}.items():
        kinds[[ord(c) for c in chars]] = kind
    return kinds


def encode(text: str) -> np.ndarray:
    """One row of features for every ``PASSAGE`` characters: shares of the pairs of character kinds, share of three-character
    sequences that are new in the passage, and how full the passage is.  A text without characters is one empty passage."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    count = max(1, -(-len(codes) // PASSAGE))
    features = np.zeros((count, _FEATURES), np.float32)
    if len(codes) < 3:
        return features
    passage = np.arange(len(codes)) // PASSAGE
    kinds = _kinds()[codes]
    pair = passage[1:] * _KINDS * _KINDS + kinds[:-1] * _KINDS + kinds[1:]
    pairs = np.bincount(pair[passage[1:] == passage[:-1]], minlength=count * _KINDS * _KINDS)
    length = np.bincount(passage, minlength=count)
    features[:, :-2] = pairs.reshape(count, -1) / length[:, None]
    three = passage[2:] << 40 | (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) & (1 << 40) - 1
    features[:, -2] = np.bincount(np.unique(three[passage[2:] == passage[:-2]]) >> 40, minlength=count) / length
    features[:, -1] = length / PASSAGE
    return features


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class PassageModel:
    """Encoder, gated attention and classifier; ``starts`` holds the first passage of every document."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.standard_normal(shape) / np.sqrt(shape[0])
        self.mean, self.scale = np.zeros(_FEATURES), np.ones(_FEATURES)
        self.weights = {"encode": draw(_FEATURES, _ENCODED), "encode_bias": np.zeros(_ENCODED), "tanh": draw(_ENCODED, _ATTENTION),
                        "gate": draw(_ENCODED, _ATTENTION), "attend": draw(_ATTENTION), "classify": draw(_ENCODED), "bias": np.zeros(1)}

    def passages(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Attention and value of every passage, then what the gradient needs."""
        w = self.weights
        encoded = np.tanh((features - self.mean) / self.scale @ w["encode"] + w["encode_bias"])
        held, gate = np.tanh(encoded @ w["tanh"]), _sigmoid(encoded @ w["gate"])
        return held * gate @ w["attend"], encoded @ w["classify"] + w["bias"], encoded, held, gate

    @staticmethod
    def pool(attention: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every document and the share of every passage in it."""
        counts = np.diff(np.append(starts, len(values)))
        shares = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), counts))
        shares /= np.repeat(np.add.reduceat(shares, starts), counts)
        return np.add.reduceat(shares * values, starts), shares

    def gradient(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted mean log loss by every weight."""
        w = self.weights
        attention, values, encoded, held, gate = self.passages(features)
        odds, shares = self.pool(attention, values, starts)
        counts = np.diff(np.append(starts, len(values)))
        error = np.repeat(importance * (_sigmoid(odds) - labels) / importance.sum(), counts)
        by_value = error * shares
        by_attention = by_value * (values - np.repeat(odds, counts))
        by_gated = np.outer(by_attention, w["attend"])
        by_held, by_gate = by_gated * gate * (1 - held ** 2), by_gated * held * gate * (1 - gate)
        by_encoded = (np.outer(by_value, w["classify"]) + by_held @ w["tanh"].T + by_gate @ w["gate"].T) * (1 - encoded ** 2)
        return {"encode": ((features - self.mean) / self.scale).T @ by_encoded, "encode_bias": by_encoded.sum(0), "tanh": encoded.T @ by_held,
                "gate": encoded.T @ by_gate, "attend": (held * gate).T @ by_attention, "classify": encoded.T @ by_value, "bias": by_value.sum(keepdims=True)}

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, importance: np.ndarray, steps: int = 300,
            rate: float = 0.01, decay: float = 1e-4) -> PassageModel:
        """Adam over all given documents."""
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-2
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for name, slope in self.gradient(features, starts, labels, importance).items():
                slope = slope + decay * self.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                self.weights[name] = self.weights[name] - rate * first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for every text; of each passage only two numbers are kept."""
        attention, values, starts, block, size = [], [], [], [], 0
        total = 0
        for text in texts:
            starts.append(total)
            for at in range(0, max(len(text), 1), PASSAGE * _BLOCK):
                block.append(encode(text[at:at + PASSAGE * _BLOCK]))
                size += len(block[-1])
                total += len(block[-1])
                if size >= _BLOCK:
                    for kept, found in zip((attention, values), self.passages(np.concatenate(block))):
                        kept.append(found)
                    block, size = [], 0
        if block:
            for kept, found in zip((attention, values), self.passages(np.concatenate(block))):
                kept.append(found)
        if not starts:
            return np.zeros(0)
        return _sigmoid(self.pool(np.concatenate(attention), np.concatenate(values), np.array(starts))[0])


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"id": batch["id"], "label": batch["label"],
                               "features": pa.array([encode(t or "").tobytes() for t in batch["text"].to_pylist()], pa.binary())})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          docs_per_label: int = DOCS_PER_LABEL, longest: int = LEARNED_CHARS) -> PassageModel:
    """Learn from ``labels`` (``id_col``, ``label_col`` 0 or 1) of ``docs``.

    The sample is bounded: ``docs_per_label`` documents of either label, chosen by a hash of their ids, without those of
    more than ``longest`` characters.  Both classes then count as often as they are labelled.  Rows without an id or label teach
    nothing.  With one class only, or none, all scores come from what little that shows.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    frequency = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(docs_per_label) for label in (0, 1)]
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
              .join(F.broadcast(chosen[0].union(chosen[1])), "id").select("id", "label", "text"))  # two samples of a set size
    rows = sample.mapInArrow(_encoded, f"id {sample.schema['id'].dataType.simpleString()}, label int, features binary").collect()
    model = PassageModel()
    if not rows:
        return model
    rows.sort(key=lambda r: (r["id"], r["features"]))
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, _FEATURES) for r in rows]
    label = np.array([r["label"] for r in rows])
    importance = np.array([frequency[x] for x in label]) / np.bincount(label, minlength=2)[label]
    return model.fit(np.concatenate(bags), np.cumsum([0] + [len(b) for b in bags[:-1]]), label, importance)


def score_quality(docs: DataFrame, model: PassageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``score``) for every row, from 0 to 1, higher where label 1 is likelier.

    Null and empty texts score alike; repeated rows each have a result.  Every text is read whole, in blocks of passages.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch["id"], "score": pa.array(model.score([t or "" for t in batch["text"].to_pylist()]), pa.float64())})

    return rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled documents; ``held_out`` marks the other fifth."""
    configure(spark)
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, read_corpus_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
