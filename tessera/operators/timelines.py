"""Joins in time: the latest row before another one, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import write_stage


def as_of_join(rows: DataFrame, states: DataFrame, on: Sequence[str], time: str, valid_from: str) -> DataFrame:
    """Every row with the state valid at its ``time``: the latest of its key whose ``valid_from`` isn't later, as struct ``state``.

    Rows before the first state of their key, or without a time, have a null ``state``.  Null keys match each other.  Of states
    that begin together the greatest counts.

    Rows and states are ordered together over all tasks.  Each task carries the latest state along and takes over that of the
    tasks before it from a table of one row a task, so a key with a large share of the rows is spread like any other.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"key{i}" for i in range(len(on))]
    state_type = states.select(F.struct(*states.columns).alias("state")).schema["state"].dataType
    row_type = rows.select(F.struct(*rows.columns).alias("row")).schema["row"].dataType
    # Rows without a time sort before all states of their key.
    both = (states.where(F.col(valid_from).isNotNull())
            .select(*[F.col(c).alias(k) for c, k in zip(on, keys)], F.col(valid_from).alias("at"), F.lit(0).alias("kind"),
                    F.struct(*states.columns).alias("state"), F.lit(None).cast(row_type).alias("row"))
            .unionByName(rows.select(*[F.col(c).alias(k) for c, k in zip(on, keys)], F.col(time).alias("at"), F.lit(1).alias("kind"),
                                     F.lit(None).cast(state_type).alias("state"), F.struct(*rows.columns).alias("row"))))
    order = [*keys, "at", "kind", "state", "tie"]
    ordered = (both.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("place", F.monotonically_increasing_id()))
    ordered = write_stage(ordered.withColumn("part", F.spark_partition_id()), "timeline")

    latest = F.struct(*keys, "state")
    ends = ordered.groupBy("part").agg(F.max_by(F.when(F.col("kind") == 0, latest), F.when(F.col("kind") == 0, F.col("place"))).alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    ends = ends.select("part", F.last("end", ignorenulls=True).over(before).alias("end"))
    here = F.last(F.when(F.col("kind") == 0, latest), ignorenulls=True).over(Window.partitionBy("part").orderBy("place"))
    found = ordered.join(F.broadcast(ends), "part").select("kind", "row", *keys, F.coalesce(here, "end").alias("last"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("last")[k])
    return found.where("kind = 1").select("row.*", F.when(same, F.col("last.state")).alias("state"))
