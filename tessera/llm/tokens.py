"""Token counts of whole texts with a byte-level BPE tokenizer.

Most pre-tokens of running text are vocabulary entries.  Each vocabulary string is encoded once
beforehand; those that come out as one token are counted by a dictionary look-up from then on,
and only the other pre-tokens go through the merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import read_corpus_table
from tessera.session import configure

#: The split pattern of byte-level BPE: contractions, words, numbers, symbols, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_REMEMBERED = 300_000  # pre-tokens a task keeps the merged length of
_LONG = 1 << 20  # characters beyond which pre-tokens are not listed all at once


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others take the characters from 256 on in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _UnsettledCharacter(Exception):
    """A character whose class depends on the Unicode version of the splitter."""


def whole_tokens(tokenizer_json: str) -> list[str]:
    """The vocabulary strings that the tokenizer encodes as exactly one token."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = {t["content"] for t in json.loads(tokenizer_json)["added_tokens"]}
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    split = regex.compile(PRE_TOKEN)
    candidates = [s for s in strings if s not in added and "�" not in s and split.fullmatch(s)]
    encoded = tokenizer.encode_batch(candidates, add_special_tokens=False)
    return [s for s, e in zip(candidates, encoded) if len(e.ids) == 1]


class _Lengths(dict):
    """Pre-token to number of tokens; unknown ones are merged and remembered."""

    def __init__(self, tokenizer: Tokenizer, whole: Iterable[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.model = tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, piece: str) -> int:
        # Characters that already existed in Unicode 3.2 are classed alike by all versions.
        if not piece.isascii() and any(unicodedata.ucd_3_2_0.category(c) == "Cn" for c in piece):
            raise _UnsettledCharacter
        n = len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
        if len(piece) < 64:
            self[piece] = n
        return n


class TokenCounter:
    """Counts the tokens of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` would."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = whole
        self.lengths = _Lengths(self.tokenizer, whole)
        self.split = regex.compile(PRE_TOKEN)
        added = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")

    def count(self, text: str) -> int:
        if len(self.lengths) > len(self.whole) + _REMEMBERED:
            self.lengths = _Lengths(self.tokenizer, self.whole)
        try:
            # special strings inside a text are one token each and end the pre-tokens around them
            parts = self.added.split(text)
            return len(parts) - 1 + sum(sum(map(self.lengths.__getitem__, self._pieces(p))) for p in parts)
        except _UnsettledCharacter:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pieces(self, text: str) -> Iterable[str]:
        return self.split.findall(text) if len(text) < _LONG else (m.group() for m in self.split.finditer(text))


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """(``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``) for every row of ``docs``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the ``tokenizers`` library
    without a normaliser.  Texts are counted whole; null counts as empty, which has no tokens.
    Repeated rows and null ids are kept as they are.
    """
    whole = whole_tokens(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_json, whole)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(run, "id bigint, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer's folder defaults to ``TOKENIZER_DIR``."""
    configure(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(read_corpus_table(spark, tables_dir, "documents"), file.read())
