"""Songs that listeners may like but haven't played yet.

Listeners are grouped by the artists they play.  Each group has one list of all songs, ordered by what the group and
everyone else play.  A listener is recommended the first songs of the list that are new to them: they lie in the gaps
between the places of the songs played, so the work grows with the plays and not with listeners times songs.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.keys import sequence_id
from tessera.plans.music import plays, user_id
from tessera.session import configure, work_dir, write_stage
from tessera.sources.sinks import write_parquet
from tessera.sources.tables import read_table

SONG = ["song", "artist"]
TASTES = 8
OWN_WEIGHT = 0.2  # share of a group's own plays in the order of its list; the rest is everyone's
HELD_OUT_FROM = datetime(2018, 11, 24, tzinfo=timezone.utc)


def play_counts(log: DataFrame) -> DataFrame:
    """(``user_id``, ``song``, ``artist``, ``times``) of all plays with a listener, a song and an artist."""
    return (plays(log).select(user_id().alias("user_id"), *SONG).dropna()
            .groupBy("user_id", *SONG).agg(F.count(F.lit(1)).alias("times")))


def listener_tastes(counts: DataFrame, tastes: int = TASTES) -> DataFrame:
    """(``user_id``, ``taste``): listeners grouped by their artists, numbered from 0."""
    together = counts.select("user_id", F.lit(0).alias("taste")).distinct()
    if tastes == 1:
        return together
    artists = counts.groupBy("user_id").agg(F.sort_array(F.collect_set("artist")).alias("artists"))
    hashed = HashingTF(numFeatures=512, inputCol="artists", outputCol="hashed").transform(artists)
    vectors = write_stage(Normalizer(inputCol="hashed", outputCol="features").transform(hashed).select("user_id", "features"), "listener_vectors")
    different = vectors.select("features").distinct().limit(tastes).count()  # k-means needs as many as it makes groups
    if different < 2:
        return together
    model = KMeans(k=different, seed=7, maxIter=10).fit(vectors)
    return model.transform(vectors).select("user_id", F.col("prediction").alias("taste"))


def recommend_songs(counts: DataFrame, k: int = 10, tastes: int = TASTES) -> DataFrame:
    """(``user_id``, ``rank``, ``song``, ``artist``): the ``k`` best songs new to each listener of :func:`play_counts`.

    Listeners for whom fewer songs are new get all of them.  With one taste these are the most played new songs.
    """
    counts = write_stage(counts, "play_counts")
    groups = write_stage(listener_tastes(counts, tastes), "listener_tastes")
    # Songs are numbered in the order that settles equal scores, so that later steps pass on numbers instead of names.
    songs = write_stage(sequence_id(counts.groupBy(*SONG).agg(F.sum("times").alias("all_times")), SONG, name="song_no"), "numbered_songs")
    heard = write_stage(counts.join(songs, SONG).join(groups, "user_id").select("user_id", "taste", "song_no", "times"), "heard_songs")
    own = heard.groupBy("taste", "song_no").agg(F.sum("times").alias("own_times"))
    totals = own.groupBy("taste").agg(F.sum("own_times").alias("own_total"))
    total, last = songs.agg(F.coalesce(F.sum("all_times"), F.lit(1)), F.count(F.lit(1))).first()
    listed = (songs.select("song_no", "all_times", F.explode(F.sequence(F.lit(0), F.lit(tastes - 1))).alias("taste"))
              .join(own, ["taste", "song_no"], "left").join(totals, "taste"))
    score = OWN_WEIGHT * F.coalesce("own_times", F.lit(0)) / F.col("own_total") + (1 - OWN_WEIGHT) * F.col("all_times") / total
    lists = write_stage(sequence_id(listed.select("taste", score.alias("score"), "song_no"), [F.col("score").desc(), "song_no"], name="place", within=["taste"])
                        .select("taste", "place", "song_no"), "song_lists")

    # New songs fill the gaps between the places of those heard; the end of the list closes the last gap.
    heard_places = heard.join(lists, ["taste", "song_no"]).select("user_id", "taste", "place")
    places = heard_places.unionByName(groups.select("user_id", "taste", F.lit(last + 1).cast("bigint").alias("place")))
    in_order = Window.partitionBy("user_id").orderBy("place")
    gaps = places.withColumns({"nth": F.row_number().over(in_order), "before": F.lag("place", 1, 0).over(in_order)})
    first, final = F.col("before") - F.col("nth") + 2, F.least(F.col("place") - F.col("nth"), F.lit(k))
    new = gaps.where(first <= final).select("user_id", "taste", "nth", F.explode(F.sequence(first, final)).alias("rank"))
    new = new.select("user_id", "taste", F.col("rank").cast("int").alias("rank"), (F.col("rank") + F.col("nth") - 1).alias("place"))
    return new.join(lists, ["taste", "place"]).join(songs, "song_no").select("user_id", "rank", *SONG)


def held_out_share(log: DataFrame, since: datetime = HELD_OUT_FROM) -> DataFrame:
    """(``tastes``, ``listeners``, ``share``): how many listeners later play one of the songs recommended to them.

    Recommendations are learned from plays before ``since``.  Compared are the listeners known by then who later play
    songs new to them.  The row with one taste is the measure to beat: the most played songs new to each listener.
    """
    edge = int(since.timestamp() * 1000)
    before, after = (write_stage(play_counts(log.where(part)), "split_plays") for part in (F.col("ts") < edge, F.col("ts") >= edge))
    later = after.join(before.select("user_id").distinct(), "user_id", "left_semi").join(before, ["user_id", *SONG], "left_anti")
    listeners = later.select("user_id").distinct().count()
    rows = []
    for tastes in (TASTES, 1):
        hits = recommend_songs(before, tastes=tastes).join(later, ["user_id", *SONG], "left_semi").select("user_id").distinct().count()
        rows.append((tastes, listeners, hits / listeners if listeners else None))
    return log.sparkSession.createDataFrame(rows, "tastes int, listeners bigint, share double")


def song_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new songs for every listener; the share measured on held-out plays is stored beside them."""
    configure(spark)
    log, out = read_table(spark, tables_dir, "play_log"), work_dir(spark, "song_recommendations")
    write_parquet(held_out_share(log), f"{out}/held_out_share")
    write_parquet(recommend_songs(play_counts(log)), f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")
