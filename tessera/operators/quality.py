"""Data-quality checks.

Every check yields rows of ``(check, observed, expected, passed)``; all checks run and
are reported, and ``strict`` turns any failure into an exception afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import write_stage

CHECK_SCHEMA = "check string, observed bigint, expected bigint, passed boolean"


class QualityCheckError(RuntimeError):
    """Raised by strict checks when any check fails."""


def _report(observed: Column, name: str, expected: int) -> Column:
    obs = F.coalesce(observed.cast("bigint"), F.lit(0).cast("bigint"))
    return F.struct(F.lit(name).alias("check"), obs.alias("observed"),
                    F.lit(expected).cast("bigint").alias("expected"),
                    obs.eqNullSafe(F.lit(expected).cast("bigint")).alias("passed"))


def _rows(df: DataFrame, reports: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*reports).alias("r")).select(F.inline("r"))


def check_not_null(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """One check per column counting its NULL rows, all from one scan of the table."""
    return _rows(df, [_report(F.count_if(F.col(c).isNull()), f"{table}.{c}", 0) for c in cols])


def check_unique(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Counts key groups that hold more than one row (expected 0)."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return _rows(groups, [_report(F.count_if(F.col("n") > 1), name, 0)])


def check_row_count(df: DataFrame, expected: int, name: str) -> DataFrame:
    """Completeness: the row count must equal ``expected``."""
    return _rows(df, [_report(F.count(F.lit(1)), name, expected)])


def check_rule(df: DataFrame, violation: Column, name: str) -> DataFrame:
    """Counts rows breaking a cross-column rule (expected 0)."""
    return _rows(df, [_report(F.count_if(violation), name, 0)])


def rule_violations(df: DataFrame, violation: Column) -> DataFrame:
    """The rows breaking a rule, for inspection."""
    return df.where(violation)


def duplicate_row_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (NULLs equal) and their difference, in one row."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows")).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def check_no_duplicate_rows(df: DataFrame, strict: bool = False) -> DataFrame:
    """Guard against whole-row duplicates; raises when ``strict`` and any exist."""
    summary = duplicate_row_summary(df)
    if strict:
        row = summary.first()
        if row["duplicate_rows"] > 0:
            raise QualityCheckError(f"{row['duplicate_rows']} duplicate rows")
    return summary


def combine(reports: Sequence[DataFrame]) -> DataFrame:
    """Stack check reports into one table."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def run_checks(spark: SparkSession, checks: Mapping[str, tuple[str, int]], strict: bool = False) -> DataFrame:
    """Run SQL checks ``{name: (query, expected)}``; the first cell of each query is the
    observed value.  Every check is reported; ``strict`` raises after all have run."""
    reports = []
    for name, (query, expected) in checks.items():
        first = spark.sql(query)
        reports.append(first.limit(1).select(_report(F.col(first.columns[0]), name, expected).alias("r"))
                       .select("r.*"))
    if not reports:
        return spark.createDataFrame([], CHECK_SCHEMA)
    return enforce(combine(reports), strict)


def enforce(report: DataFrame, strict: bool) -> DataFrame:
    """Raise when ``strict`` and any check failed; otherwise return the report as is."""
    if strict:
        failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
        if failed:
            raise QualityCheckError("failed checks: " + ", ".join(sorted(failed)))
    return report


def enforce_constraints(df: DataFrame, not_null: Sequence[str], key: Sequence[str], order: Sequence[Column | str],
                        status: str = "status", max_length: Mapping[str, int] | None = None) -> DataFrame:
    """Apply declared NOT NULL, length and primary-key constraints to candidate rows.

    Each row gets ``status``: ``'accepted'``, ``'null key'``, ``'too long: <column>'`` for text of more
    characters than ``max_length`` allows, or ``'duplicate key'``.  Per key exactly one of the remaining
    rows, the greatest in ``order``, is accepted; its exact copies are rejected as duplicates.  Rows are
    numbered and stored first, so that both readings see the same numbers.  The winner is found by an
    aggregate and matched back by number, so a key holding many rows never lands in one sorting task.
    """
    tag = "__tag"
    tagged = write_stage(df.withColumn(tag, F.monotonically_increasing_id()), "constraint_candidates")
    null_key = F.lit(False)
    for c in not_null:
        null_key = null_key | F.col(c).isNull()
    too_long = F.coalesce(F.lit(None).cast("string"), *[F.when(F.length(c) > n, F.lit(f"too long: {c}"))
                                                        for c, n in (max_length or {}).items()])
    ordering = [F.col(c) if isinstance(c, str) else c for c in order]
    winners = (tagged.where(~null_key & too_long.isNull()).groupBy(*key)
               .agg(F.max(F.struct(*[c.alias(f"__order{i}") for i, c in enumerate(ordering)],
                                   *[F.col(c) for c in df.columns], F.col(tag))).alias("__win")))
    marked = tagged.join(winners.select(F.col(f"__win.{tag}").alias(tag), F.lit(True).alias("__accepted")), tag, "left")
    return marked.select(*df.columns, F.when(null_key, F.lit("null key")).when(too_long.isNotNull(), too_long)
                         .when(F.col("__accepted"), F.lit("accepted"))
                         .otherwise(F.lit("duplicate key")).alias(status))
