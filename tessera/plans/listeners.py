"""Listeners over time: dated periods of their attributes and active listeners per day, week and month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.keys import neighbours
from tessera.operators.timelines import as_of_join
from tessera.plans.music import USER_COLUMNS, plays, user_id
from tessera.session import configure, work_dir, write_stage
from tessera.sources.sinks import path_exists, write_parquet, write_partitioned
from tessera.sources.tables import read_table

ATTRIBUTES = USER_COLUMNS[1:]
SKETCH_BITS = 14


def attribute_changes(log: DataFrame) -> DataFrame:
    """(``user_id``, attributes, ``valid_from``): a row where a listener's names, gender or level are first seen or change."""
    seen = plays(log).select(user_id().alias("user_id"), "ts", F.struct(
        "sessionId", "itemInSession", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level").alias("play"))
    moments = write_stage(seen.where("user_id IS NOT NULL").groupBy("user_id", "ts").agg(F.max("play").alias("play"))
                          .select("user_id", "ts", *[f"play.{c}" for c in ATTRIBUTES]), "listener_moments")
    changed = reduce(lambda a, b: a | b, [~F.col(f"before.{c}").eqNullSafe(F.col(f"row.{c}")) for c in ATTRIBUTES])
    first = moments.groupBy("user_id").agg(F.min(F.struct("ts", *ATTRIBUTES)).alias("row")).select("user_id", "row.*")
    later = neighbours(moments, ["user_id"], ["ts"]).where(changed).select("row.*")
    return first.unionByName(later).select("user_id", *ATTRIBUTES, F.timestamp_millis("ts").alias("valid_from"))


def user_periods(spark: SparkSession, log: DataFrame, target: str) -> DataFrame:
    """Store listeners as dated periods and every play with the period valid at its time; return the periods.

    ``users`` holds one row per period: from ``valid_from`` until before ``valid_to``, null for the current one, with the number
    of its ``plays``.  ``plays`` holds all plays of known listeners with the attributes of their period.
    """
    changes = write_stage(attribute_changes(log), "attribute_changes")
    dated = plays(log).withColumns({"user_id": user_id(), "start_time": F.timestamp_millis("ts")}).where("user_id IS NOT NULL")
    joined = as_of_join(dated.select("user_id", "start_time", "sessionId", "itemInSession", "song", "artist", "length"), changes,
                        ["user_id"], "start_time", "valid_from")
    write_parquet(joined.select("*", *[f"state.{c}" for c in [*ATTRIBUTES, "valid_from"]]).drop("state"), f"{target}/plays")
    counts = spark.read.parquet(f"{target}/plays").groupBy("user_id", "valid_from").agg(F.count("*").alias("plays"))
    ends = neighbours(changes.select("user_id", "valid_from"), ["user_id"], ["valid_from"]).select(
        "before.*", F.col("row.valid_from").alias("valid_to"))
    periods = changes.join(ends, ["user_id", "valid_from"], "left").join(counts, ["user_id", "valid_from"])
    write_parquet(periods.select(*USER_COLUMNS, "valid_from", "valid_to", "plays"), f"{target}/users")
    return spark.read.parquet(f"{target}/users")


def store_daily_listeners(spark: SparkSession, log: DataFrame, target: str) -> None:
    """Add a log's listeners to the summaries under ``target``: one sketch of distinct listeners per day with plays.

    Only the days found in the log are rewritten.  A sketch doesn't change when a listener is added again, so files may be
    loaded twice.
    """
    listeners = plays(log).where("userId != ''").select(F.to_date(F.timestamp_millis("ts")).alias("date"), "userId")
    days = write_stage(listeners.groupBy("date").agg(F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("listeners")), "daily_listeners")
    if path_exists(spark, target):
        stored = spark.read.schema("listeners binary, date date").parquet(target).join(days.select("date"), "date", "left_semi")
        days = write_stage(days.unionByName(stored).groupBy("date").agg(F.hll_union_agg("listeners").alias("listeners")), "daily_listeners")
    write_partitioned(days, target, ["date"], dynamic=True)


def active_listeners(spark: SparkSession, target: str) -> DataFrame:
    """Distinct listeners of every day with plays, of the 7 and of the 30 days that end with it, from the summaries alone.

    The standard error of a number is 0.8 percent.
    """
    days = spark.read.schema("listeners binary, date date").parquet(target)
    counted = days.select(F.col("date").alias("day"), "listeners", F.posexplode(F.sequence("date", F.date_add("date", 29))).alias("age", "date"))
    within = lambda age: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < age, F.col("listeners"))))
    return (counted.join(days.select("date"), "date", "left_semi").groupBy("date")
            .agg(within(1).alias("daily_listeners"), within(7).alias("weekly_listeners"), within(30).alias("monthly_listeners")))


def active_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    target = work_dir(spark, "daily_listeners")
    store_daily_listeners(spark, read_table(spark, tables_dir, "play_log"), target)
    return active_listeners(spark, target)


def user_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return user_periods(spark, read_table(spark, tables_dir, "play_log"), work_dir(spark, "user_periods"))


# Cross-check SQL: the same results in DuckDB dialect, over the raw tables registered as views ------

_USER_ID_SQL = "CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END"

USER_PERIODS_SQL = f"""WITH p AS (SELECT *, {_USER_ID_SQL} AS user_id FROM play_log WHERE page = 'NextSong'),
moments AS (
  SELECT user_id, ts, firstName AS first_name, lastName AS last_name, gender, level, count(*) OVER (PARTITION BY user_id, ts) AS n
  FROM p WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY sessionId DESC, itemInSession DESC, first_name DESC NULLS LAST,
    last_name DESC NULLS LAST, gender DESC NULLS LAST, level DESC NULLS LAST) = 1),
marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR lag(first_name) OVER w IS DISTINCT FROM first_name OR lag(last_name) OVER w IS DISTINCT FROM last_name
    OR lag(gender) OVER w IS DISTINCT FROM gender OR lag(level) OVER w IS DISTINCT FROM level THEN 1 ELSE 0 END AS begins
  FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS period FROM marked),
periods AS (
  SELECT user_id, period, arg_min(row(first_name, last_name, gender, level), ts) AS v, min(ts) AS start, sum(n) AS plays
  FROM numbered GROUP BY user_id, period)
SELECT user_id, v[1] AS first_name, v[2] AS last_name, v[3] AS gender, v[4] AS level, make_timestamp(start * 1000) AS valid_from,
  make_timestamp(lead(start) OVER (PARTITION BY user_id ORDER BY start) * 1000) AS valid_to, CAST(plays AS BIGINT) AS plays
FROM periods"""

ORACLES = {
    "user_periods": USER_PERIODS_SQL,
}
