"""Text expressions: stripping, code decoding, placeholders, clocks, labels, URLs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Leading or trailing white space, Unicode separators (no-break space...) included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnOrName) -> Column:
    """Remove surrounding white space, tabs and newlines included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def strip_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip every string column, or only ``cols``."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = set(cols) if cols is not None else string_cols
    return df.select(*[strip(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def _literal_map(mapping: Mapping[str, str]) -> Column:
    pairs: list[Column] = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.create_map(*pairs)


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Code to label; an unknown code becomes NULL."""
    return F.try_element_at(_literal_map(mapping), _col(c))


def replace_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Code to label; an unknown code is kept as it is."""
    return F.coalesce(F.try_element_at(_literal_map(mapping), _col(c)), _col(c))


def nullify(c: ColumnOrName, sentinels: Iterable[str]) -> Column:
    """Whole-value placeholders (e.g. ``'None'``) become NULL."""
    col = _col(c)
    return F.when(~col.isin(list(sentinels)), col)


def slice_text(c: ColumnOrName, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based), whatever they are."""
    return F.substring(_col(c), start, length)


def format_clock(c: ColumnOrName) -> Column:
    """``hhmm`` to ``hh:mm`` with no padding or validation; NULL gives ``''``."""
    col = _col(c)
    return F.concat_ws(":", F.substring(col, 1, 2), F.substring(col, 3, 2))


def split_clock(c: ColumnOrName) -> tuple[Column, Column]:
    """``hh:mm`` to (hour, minute) text."""
    col = _col(c)
    return F.substring(col, 1, 2), F.substring(col, 4, 2)


def merge_labels(cols: Sequence[ColumnOrName], absent: str = "None", sep: str = ", ") -> Column:
    """Join the present labels of several columns; NULL when none is present."""
    parts = [F.nullif(_col(c), F.lit(absent)) for c in cols]
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def extract_pattern(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """A capture group of the first match; NULL when nothing matches."""
    col = _col(c)
    return F.when(col.rlike(pattern), F.regexp_extract(col, pattern, group))


def normalize_label(c: ColumnOrName) -> Column:
    """Hyphens to underscores, then every run of letters capitalised, the rest lower case.

    ``soft-coated_wheaten_terrier`` becomes ``Soft_Coated_Wheaten_Terrier``.
    """
    runs = F.regexp_extract_all(F.translate(_col(c), "-", "_"), F.lit(r"(\p{L}+|[^\p{L}]+)"), F.lit(1))
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def absolute_url(base: str, href: ColumnOrName) -> Column:
    """Prefix a site origin to a relative link."""
    return F.concat(F.lit(base), _col(href))


def hash_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the columns' text with no separator; NULL if any is NULL."""
    return F.md5(F.concat(*[_col(c).cast("string") for c in cols]))
