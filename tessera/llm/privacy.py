"""Surrogates for personal data.

Addresses, numbers, secrets and titled names are replaced by made-up ones of the same type and form: digits stand
for digits and letters for letters of the same case and script, given names keep their gender, payment numbers
their check digit.  A surrogate follows from a secret key and the original, so that one person or number stays one
throughout the corpus.  All distinct originals are then compared: while two share a surrogate, or a surrogate is
itself somebody's original, it is drawn again.  Short forms can run out, so after a few draws surrogates get longer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_corpus_table, text_key
from tessera.session import configure, write_stage

_DIGITS = "0123456789"
#: What is looked for: type, characters without which a text can't hold it, pattern.
PATTERNS = (
    ("email", "@", r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}"),
    ("secret", "=:", r"""(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b["']?\s*[:=]\s*["']?)([\w+/.-]{8,}=*)"""),
    ("secret", "_-", r"\b((?:sk|pk|rk)[-_][A-Za-z0-9_-]{16,}|gh[pousr]_[A-Za-z0-9]{20,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
    ("secret", "A", r"\b(A(?:KIA|SIA)[A-Z0-9]{16})\b"),
    ("iban", _DIGITS, r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ("ip", _DIGITS, r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    ("ssn", _DIGITS, r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    ("phone", "+", r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"),
    ("phone", _DIGITS, r"(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}(?![\w-])"),
    ("card", _DIGITS, r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
)
#: Titles that tell the gender of the name after them.
TITLES = {"m": "Mr Herr Señor Monsieur Господин", "f": "Mrs Ms Miss Frau Señora Madame Mme Госпожа"}
#: Given names that stand in for others of the same gender and script.
GIVEN = {
    "m": {"LATIN": "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Oscar Paul Simon Victor",
          "CYRILLIC": "Антон Борис Виктор Глеб Денис Иван Кирилл Максим Олег Павел"},
    "f": {"LATIN": "Alice Bella Clara Diana Emma Flora Greta Irene Julia Laura Maria Nora Olivia Sara Vera",
          "CYRILLIC": "Анна Вера Дарья Елена Ирина Ксения Мария Нина Ольга Софья"},
}
_CAPITAL = r"[^\W\d_a-zß-öø-ÿа-яё][^\W\d_]+"
_TITLE_WORDS = " ".join(TITLES.values()).split()
_TITLED = re.compile(rf"\b({'|'.join(_TITLE_WORDS)})\.? ({_CAPITAL})(?: ({_CAPITAL}))?")
_COMPILED = [re.compile(pattern) for _, _, pattern in PATTERNS]
_SIGNS = {signs for _, signs, _ in PATTERNS}
_LETTER_RANGES = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω")
_SAME_FORM = 3  # draws that keep an original's length
_FOUND = "id bigint, version bigint, kind string, value string"


def _script(letter: str) -> int:
    return 1 if "Ѐ" <= letter <= "ӿ" else 2 if "Ͱ" <= letter <= "Ͽ" else 0


class _Draws:
    """An endless keyed sequence of numbers."""

    def __init__(self, key: bytes, *about: str):
        self.seed, self.turn, self.left = hashlib.blake2b("\0".join(about).encode("utf-8", "surrogatepass"), key=key).digest(), 0, b""

    def below(self, n: int) -> int:
        if len(self.left) < 4:
            self.left = hashlib.blake2b(self.seed + self.turn.to_bytes(4, "big")).digest()
            self.turn += 1
        value, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return value % n


def _redraw(text: str, draws: _Draws, hexadecimal: bool = False) -> str:
    """Digits for digits, letters for letters of the same case and script; all else stays."""
    out = []
    for c in text:
        if "0" <= c <= "9":
            out.append(str(draws.below(10)))
        elif c.isalpha():
            letters = "abcdef" if hexadecimal else _LETTER_RANGES[_script(c)]
            new = letters[draws.below(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _check_sum(digits: str) -> int:
    """The Luhn sum of a payment number; valid numbers give 0."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def _iban_remainder(code: str) -> int:
    """An account number's remainder by 97; valid numbers give 1."""
    code = code.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97


def _spare_address(attempt: int, draws: _Draws) -> str:
    """An IP address for one whose short form has run out: any of version 4, then one of the range that version 6
    reserves for documentation, which is never an original."""
    if attempt < 2 * _SAME_FORM:
        return ".".join(str(draws.below(256)) for _ in range(4))
    return "2001:db8:" + ":".join(f"{draws.below(1 << 16):x}" for _ in range(6))


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The replacement of a value at its first or a later draw.

    The first draws keep the form.  Each one after them is a character longer than the one before, so that there are
    always enough surrogates, however many values of a short form a corpus holds.
    """
    draws = _Draws(key, kind, value, str(attempt))
    if kind == "ip" and attempt >= _SAME_FORM:
        return _spare_address(attempt, draws)
    longer = max(0, attempt - _SAME_FORM + 1)
    if kind == "email":
        value = "a" * longer + value
    elif longer:
        value += next((c for c in reversed(value) if c.isalpha() or c in _DIGITS), "0") * longer
    if kind in ("given-m", "given-f"):
        names = GIVEN[kind[-1]]["CYRILLIC" if _script(value[0]) == 1 else "LATIN"].split()
        return names[draws.below(len(names))] + ("" if attempt < 2 else "-" + _redraw(value, draws))
    if kind == "email":
        name, _, host = value.rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{_redraw(name, draws)}@{_redraw(host, draws)}.{top}"
    if kind == "ip":
        return ".".join(str(draws.below(10)) if len(p) == 1 else str(10 + draws.below(90)) if len(p) == 2 else str(100 + draws.below(156))
                        for p in value.split("."))
    if kind == "phone" and value[0] == "+":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", value)[0]
        return country + _redraw(value[len(country):], draws)
    if kind == "iban":
        new = value[:2] + _redraw(value[2:], draws)
        if _iban_remainder(value[:len(value) - longer]) == 1:
            new = f"{new[:2]}{98 - _iban_remainder(new[:2] + '00' + new[4:]):02d}{new[4:]}"
        return new
    new = _redraw(value, draws, hexadecimal=re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) is not None)
    if kind == "card" and _check_sum(re.sub(r"\D", "", value[:len(value) - longer])) == 0:
        last = (int(new[-1]) - _check_sum(re.sub(r"\D", "", new))) % 10
        new = new[:-1] + str(last)
    return new


def find_personal(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, type) of personal data, in order and without overlaps.  Surnames and given names
    that follow a title are found wherever else they occur in the text."""
    spans: list[tuple[int, int, str]] = []
    signs_found = {signs: any(s in text for s in signs) for signs in _SIGNS}
    for (kind, signs, _), pattern in zip(PATTERNS, _COMPILED):
        if signs_found[signs]:
            spans += [(*m.span(m.re.groups), kind) for m in pattern.finditer(text)]
    names: dict[str, str] = {}
    for title, first, second in _TITLED.findall(text) if any(t in text for t in _TITLE_WORDS) else ():
        gender = "m" if title in TITLES["m"].split() else "f"
        names |= {first: f"given-{gender}", second: "surname"} if second else {first: "surname"}
    if names:
        spans += [(*m.span(), names[m[0]]) for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, names))})\b", text)]
    kept: list[tuple[int, int, str]] = []
    for span in sorted(spans, key=lambda s: (s[0], -s[1])):
        if not kept or span[0] >= kept[-1][1]:
            kept.append(span)
    return kept


def _detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(id_.as_py(), version.as_py(), kind, text[start:end])
                for id_, version, t in zip(*batch.columns) for text in [t.as_py() or ""] for start, end, kind in find_personal(text)]
        columns = list(zip(*rows)) or [[]] * 4
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "version", "kind", "value"])


def _draw(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        new = [surrogate(k, v, a, key) for k, v, a in zip(*(c.to_pylist() for c in batch.columns))]
        yield pa.record_batch([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "attempt", "surrogate"])


def assign_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """(``kind``, ``value``, ``attempt``, ``surrogate``) for distinct (``kind``, ``value``), no surrogate twice within
    a type and none equal to an original of the type, also if the originals use up all values of their form."""
    columns = "kind string, value string, attempt int, surrogate string"
    assigned = write_stage(values.withColumn("attempt", F.lit(0)).mapInArrow(lambda b: _draw(b, key), columns), "surrogates")
    while True:
        keepers = assigned.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("keeper"))
        taken = values.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        judged = (assigned.join(keepers, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
                  .withColumn("again", (F.col("value") != F.col("keeper.value")) | F.col("taken").isNotNull()))
        if judged.where("again").isEmpty():
            return assigned
        redrawn = judged.where("again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        assigned = write_stage(judged.where("NOT again").select(assigned.columns)
                         .union(redrawn.mapInArrow(lambda b: _draw(b, key), columns)), "surrogates")


def _replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, known in zip(batch.column(1), batch.column(2)):
            text, new = text.as_py(), dict(known.as_py() or ())
            if new:
                parts, end = [], 0
                for start, stop, kind in find_personal(text):
                    parts += [text[end:start], new[f"{kind} {text[start:stop]}"]]
                    end = stop
                text = "".join([*parts, text[end:]])
            texts.append(text)
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), batch.column(3)], names=["id", "text", "replaced"])


def replace_personal(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``text``, ``replaced``) for every row: the text with surrogates, and how many distinct values it held.

    The same key gives the same surrogates.  Null stays null and texts without personal data stay as they are.  Rows
    without an id and repeated rows are treated like all others.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text_key(text).alias("version"), text.alias("text"))
    found = write_stage(rows.where(text.isNotNull()).mapInArrow(_detect, _FOUND).select("version", "kind", "value").distinct(), "personal_data")
    assigned = assign_surrogates(found.select("kind", "value").distinct(), key)
    entry = F.struct(F.concat_ws(" ", "kind", "value"), "surrogate")
    per_text = found.join(assigned, ["kind", "value"]).groupBy("version").agg(F.map_from_entries(F.collect_list(entry)).alias("new"))
    # The negated key makes Spark shuffle both sides for the join, so it can split a text with very many copies.
    per_text = per_text.select((-F.col("version")).alias("minus_version"), "new")
    joined = rows.join(per_text, -F.col("version") == F.col("minus_version"), "left").select("id", "text", "new", F.coalesce(F.size("new"), F.lit(0)).alias("replaced"))
    return joined.mapInArrow(_replace, "id bigint, text string, replaced int").withColumnRenamed("id", id_col)


def surrogates_job(spark: SparkSession, tables_dir: str, key: str = "change this key for every release") -> DataFrame:
    """Every document, with surrogates in place of personal data."""
    configure(spark)
    return replace_personal(read_corpus_table(spark, tables_dir, "documents"), key.encode()[:64])
