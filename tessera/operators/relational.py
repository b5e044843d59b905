"""Projections, filters and type conformance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select, reorder and rename: ``{source: target}`` or a list of names."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def drop_columns(df: DataFrame, names: Iterable[str] = (), last: int = 0) -> DataFrame:
    """Drop columns by name and/or the last ``last`` columns."""
    drop = set(names)
    if last:
        drop |= set(df.columns[-last:])
    return df.select(*[c for c in df.columns if c not in drop])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows where every named column equals its value."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` is missing."""
    return df.where(F.col(col).isNull())


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any listed column (all columns by default); ``''`` is kept."""
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def filter_sentinel(df: DataFrame, col: str, value, keep_null: bool = False) -> DataFrame:
    """Drop a placeholder value.  SQL-style ``!=`` also drops NULL unless ``keep_null``."""
    c = F.col(col)
    return df.where(~c.eqNullSafe(F.lit(value)) if keep_null else c != F.lit(value))


def filter_not_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop rows whose value is listed; NULL is kept."""
    return df.where(~F.coalesce(F.col(col).isin(list(values)), F.lit(False)))


def drop_all_false(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Drop rows whose flags are all false; a missing flag keeps the row."""
    all_false = F.lit(True)
    for flag in flags:
        all_false = all_false & F.col(flag).eqNullSafe(F.lit(False))
    return df.where(~all_false)


def conform(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Cast to declared types; lenient casts turn bad values into NULL."""
    cols: list[Column] = []
    for field in schema.fields:
        c = F.col(field.name)
        cols.append((c.cast(field.dataType) if strict else c.try_cast(field.dataType)).alias(field.name))
    return df.select(*cols)


def patch_by_key(df: DataFrame, key: str, patches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite chosen cells for chosen keys from a patch table (one row per key).

    A patched integer column is widened to double, so fractional corrections fit.
    """
    renamed = patches.select(F.col(key), *[F.col(c).alias(f"__patch_{c}") for c in columns])
    joined = df.join(renamed, on=key, how="left")
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        target = T.DoubleType() if isinstance(df.schema[c].dataType, T.IntegralType) else df.schema[c].dataType
        out.append(F.coalesce(F.col(f"__patch_{c}").cast(target), F.col(c).cast(target)).alias(c))
    return joined.select(*out)
