"""Profiling and statistics over whole tables.

Each profile is one pass with partial aggregation; wide profiles are computed in one
``agg`` and reshaped into one row per column afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SKETCH_SIZE = 10000  # a sketch's rank is off by one part in this many at most


def _tall(df_one_row: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Reshape one wide row (``<field>__<i>``) into one row per column name."""
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column"),
                 *[F.col(f"{field}__{i}").alias(field) for field in fields])
        for i, name in enumerate(names)
    ])
    return df_one_row.select(F.inline(rows))


def profile_schema(df: DataFrame) -> DataFrame:
    """Position, name, type and non-NULL count of every column, in table order."""
    names = df.columns
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"non_null__{i}") for i, c in enumerate(names)])
    types = {i: f.dataType.simpleString() for i, f in enumerate(df.schema.fields)}
    wide = counts.select("*", *[F.lit(types[i]).alias(f"type__{i}") for i in range(len(names))])
    return _tall(wide, names, ["type", "non_null"]).select(
        F.col("position").cast("int"), "column", "type", "non_null")


def profile_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where each column is NULL (or NaN, for floating columns)."""
    names = list(cols) if cols is not None else df.columns
    exprs = []
    for i, c in enumerate(names):
        col = F.col(f"`{c}`")
        missing = col.isNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(col)
        exprs.append(F.count_if(missing).alias(f"nulls__{i}"))
    return _tall(df.agg(*exprs), names, ["nulls"]).select("column", "nulls")


def profile_distinct(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values per column, values compared as text.

    The table is unpivoted to (column, value) pairs and de-duplicated with partial
    aggregation, so each task ships only its distinct pairs.
    """
    names = list(cols) if cols is not None else df.columns
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in names
    ])).alias("p")).select("p.column", "p.value").where(F.col("value").isNotNull())
    counted = pairs.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    all_cols = df.sparkSession.createDataFrame([(c,) for c in names], "column string")
    return (all_cols.join(counted, "column", "left")
            .select("column", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))


def value_counts(df: DataFrame, col: str, dropna: bool = True, name: str = "count") -> DataFrame:
    """Frequency table of one column, largest first (ties by value)."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    return (src.groupBy(col).agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.col(name).desc(), F.col(col).asc_nulls_first()))


def count_repeated_keys(df: DataFrame, key_expr, name: str = "mark") -> DataFrame:
    """Rows, distinct keys and rows beyond the first per key, in one row."""
    per_key = df.select(key_expr.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.col(name)).alias("marks"),
        F.coalesce(F.sum(F.when(F.col(name).isNotNull(), F.col("n") - 1)), F.lit(0)).cast("bigint")
        .alias("repeated_rows"),
    )


def _values_at(df: DataFrame, wanted: set[tuple[str, int]], counts: dict[str, int]) -> dict[tuple[str, int], float]:
    """The value at each wanted (column, rank), ranks counted from 0 among the column's sorted values.

    A search starts with all values of its column.  A sketch proposes two values close to the rank on either side, and
    one count tells exactly where the rank lies: at one of them, or in a range that now leaves both out.  Only these
    counts reach the driver; all searches share their two passes, and a few turns settle any number of rows.
    """
    found: dict[tuple[str, int], float] = {}
    searches = {key: (F.lit(True), key[1], counts[key[0]]) for key in wanted}  # range, rank inside it, rows inside it
    while searches:
        values = {key: F.when(inside, F.col(f"`{key[0]}`").cast("double")) for key, (inside, _, _) in searches.items()}
        sketches = []
        for key, (_, rank, rows) in searches.items():
            around = [min(1.0, max(0.0, (rank + 0.5) / rows + side * 2 / _SKETCH_SIZE)) for side in (-1, 1)]
            sketches.append(F.percentile_approx(values[key], around, _SKETCH_SIZE))
        edges = dict(zip(searches, df.agg(*[s.alias(f"s{i}") for i, s in enumerate(sketches)]).first()))
        zones = {key: [v < low, v == low, (v > low) & (v < high), (v == high) & (v > low), v > high]
                 for key, v in values.items() for low, high in [map(F.lit, edges[key])]}
        tallies = df.agg(*[F.count_if(zone).alias(f"n{i}_{j}") for i, key in enumerate(searches) for j, zone in enumerate(zones[key])]).first()
        narrower = {}
        for i, (key, (inside, rank, _)) in enumerate(searches.items()):
            for zone, rows, value in zip(zones[key], tallies[5 * i:5 * i + 5], (None, edges[key][0], None, edges[key][1], None)):
                if rank < rows:
                    if value is None:
                        narrower[key] = (zone, rank, rows)
                    else:
                        found[key] = value
                    break
                rank -= rows
        searches = narrower
    return found


def exact_quantiles(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks: column, q, value.

    Nothing is sorted or stored: the ranks around each position are found by counting, in a few passes over ``df``, which
    must give the same rows each time.  Columns without values have no rows.
    """
    sizes = df.agg(*[F.count(F.col(f"`{c}`").cast("double")).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    counts = {c: n for c, n in zip(cols, sizes) if n}
    places = {(c, float(q)): q * (n - 1) for c, n in counts.items() for q in qs}
    value = _values_at(df, {(c, rank) for (c, _), at in places.items() for rank in (math.floor(at), math.ceil(at))}, counts)
    rows = []
    for (c, q), at in places.items():
        low, high = value[c, math.floor(at)], value[c, math.ceil(at)]
        rows.append((c, q, low + (at - math.floor(at)) * (high - low)))
    return df.sparkSession.createDataFrame(rows, "column string, q double, value double")


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (interpolated) and max per column."""
    stats = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    base = _tall(df.agg(*[f(F.col(f"`{c}`").cast("double")).alias(f"{name}__{i}") for i, c in enumerate(cols) for name, f in stats.items()]),
                 cols, list(stats))
    quart = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide = quart.groupBy("column").agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(name)
                                         for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return base.join(wide, "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    NULL when either side is constant (a zero variance), instead of an error.
    """
    exprs = []
    pairs = [(x, y) for x in cols for y in cols]
    for i, (x, y) in enumerate(pairs):
        xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
        r = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
        exprs.append(r.alias(f"r__{i}"))
    one = df.agg(*exprs)
    rows = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"r__{i}").alias("r"))
                     for i, (x, y) in enumerate(pairs)])
    return one.select(F.inline(rows))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` with its R² and the rows used."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return df.agg(F.regr_slope(ys, xs).alias("slope"), F.regr_intercept(ys, xs).alias("intercept"),
                  F.regr_r2(ys, xs).alias("r2"), F.regr_count(ys, xs).alias("n"))


def _solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The only solution of a system of equations, or None if there is none or more than one."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        rows = [row if r == i else [a - row[i] * b for a, b in zip(row, rows[i])] for r, row in enumerate(rows)]
    return [row[-1] for row in rows]


def least_squares(df: DataFrame, outcome: str, predictors: Sequence[str]) -> DataFrame:
    """(``term``, ``coefficient``, ``rows``, ``r2``) of the best linear fit of ``outcome``, one row per term, ``intercept`` first.

    All columns hold whole numbers; rows with a null are left out.  One aggregation sums the products of all pairs of columns,
    exactly, and the small system of equations that is left is solved as fractions, so nothing depends on the order of rows.
    If several fits are best, coefficients and ``r2`` are null; ``r2`` is also null if the outcome is constant.
    """
    columns = {"intercept": F.lit(1), **{c: F.col(c) for c in [*predictors, outcome]}}
    exact = [c.cast("decimal(19,0)") for c in columns.values()]
    size = len(exact)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    used = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*predictors, outcome]]))
    sums = used.agg(*[F.sum(exact[i] * exact[j]).alias(f"s{i}_{j}") for i, j in pairs]).first()
    total = {p: Fraction(s or 0) for p, s in zip(pairs, sums)}
    product = lambda i, j: total[min(i, j), max(i, j)]
    last, n = size - 1, product(0, 0)
    found = _solve([[product(i, j) for j in range(last)] for i in range(last)], [product(i, last) for i in range(last)])
    r2 = None
    if found is not None:
        spread = product(last, last) - product(0, last) ** 2 / n
        error = product(last, last) - sum(c * product(i, last) for i, c in enumerate(found))
        r2 = float(1 - error / spread) if spread else None
    rows = [(term, None if found is None else float(found[i]), int(n), r2) for i, term in enumerate(list(columns)[:last])]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, rows bigint, r2 double")


def distribution(df: DataFrame, col: str, bins: int, name: str = "rows") -> DataFrame:
    """Equal-width histogram over [min, max]; the maximum lands in the last bin and a
    constant column puts every row in bin 1.  Empty bins are reported with 0."""
    spark = df.sparkSession
    v = F.col(col).cast("double")
    bounds = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias(name))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        # multiplying first keeps values on a bin's lower edge out of the bin before
        b = F.least(F.floor((v - F.lit(lo)) * bins / F.lit(hi - lo)).cast("int") + 1, F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("__n"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
                    F.coalesce("__n", F.lit(0)).cast("bigint").alias(name)))
