"""Dog-rating posts: merge the post archive, image predictions and engagement counts into
one clean row per original dog post, and the rankings and statistics read from it.

The three inputs are each reduced to keys that occur once (one aggregation apiece, with
the row carried along), after which they are all hash-partitioned on ``tweet_id`` and
join without a further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import first_flagged, merge_labels, normalize_label, nullify, parse_timestamp, ratio
from tessera.functions.text import ColumnOrName
from tessera.operators import profile
from tessera.operators.joins import unique_rows_by_key
from tessera.operators.ordering import sample_rows, top_k
from tessera.operators.relational import drop_all_false, patch_by_key
from tessera.schemas import IMAGE_PREDICTIONS, POST_ARCHIVE, POST_ENGAGEMENT
from tessera.session import configure, work_dir
from tessera.sources.files import csv_reader
from tessera.sources.sinks import write_parquet
from tessera.sources.tables import read_table

# Name values that stand for "no name".
NO_NAMES = ["None", "a", "an", "the"]
STAGES = ["doggo", "floofer", "pupper", "puppo"]
RATING = r"[0-9]+(?:\.[0-9]+)?/[0-9]+"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss Z"
MASTER_COLUMNS = ["tweet_id", "timestamp", "text", "name", "dog_stage", "rating_numerator", "rating_denominator",
                  "rating", "img_num", "breed", "retweet_count", "favourite_count"]


def read_post_files(spark: SparkSession, archive_csv: str, predictions_tsv: str,
                    engagement_json: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw inputs with declared fields: the archive as CSV (quoted text may span
    lines), the predictions as TSV and the engagement as JSON lines."""
    archive = csv_reader(spark, POST_ARCHIVE).option("multiLine", True).csv(archive_csv)
    predictions = spark.read.schema(IMAGE_PREDICTIONS).option("header", True).option("sep", "\t").csv(predictions_tsv)
    engagement = spark.read.schema(POST_ENGAGEMENT).json(engagement_json)
    return archive, predictions, engagement


def key_conflicts(archive: DataFrame, predictions: DataFrame, engagement: DataFrame) -> DataFrame:
    """Every id repeated within an input, with the input's name and the count."""
    out = []
    for name, df, key in (("archive", archive, "tweet_id"), ("predictions", predictions, "tweet_id"),
                          ("engagement", engagement, "id")):
        _, repeated = unique_rows_by_key(df.select(key), key)
        out.append(repeated.select(F.lit(name).alias("source"), F.col(key).alias("tweet_id"), "rows"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def posts_master(archive: DataFrame, predictions: DataFrame, engagement: DataFrame,
                 patches: DataFrame | None = None, stale_rating: bool = False) -> DataFrame:
    """One clean row per original post with a dog prediction.

    Inputs join one-to-one on ``tweet_id``; ids repeated within any input are left out
    (see :func:`key_conflicts`).  ``patches`` (tweet_id, rating_numerator,
    rating_denominator) correct ratings before the rating is computed, unless
    ``stale_rating`` keeps the rating of the uncorrected values.
    """
    arch, _ = unique_rows_by_key(archive, "tweet_id")
    preds, _ = unique_rows_by_key(predictions, "tweet_id")
    eng, _ = unique_rows_by_key(
        engagement.select(F.col("id").alias("tweet_id"), "retweet_count",
                          F.col("favorite_count").alias("favourite_count")), "tweet_id")
    merged = arch.join(preds, "tweet_id").join(eng, "tweet_id")
    merged = merged.withColumn("rating_numerator", F.col("rating_numerator").cast("double"))
    stale = ratio("rating_numerator", "rating_denominator")
    if patches is not None:
        if stale_rating:
            merged = merged.withColumn("__stale", stale)
        merged = patch_by_key(merged, "tweet_id", patches, ["rating_numerator", "rating_denominator"])
        merged = merged.withColumn("rating_denominator", F.col("rating_denominator").cast("bigint"))
    rating = F.col("__stale") if (patches is not None and stale_rating) else ratio("rating_numerator",
                                                                                   "rating_denominator")
    originals = merged.where(F.col("retweeted_status_id").isNull())
    dogs = drop_all_false(originals, ["p1_dog", "p2_dog", "p3_dog"])
    breed = first_flagged([("p1", "p1_dog"), ("p2", "p2_dog"), ("p3", "p3_dog")])
    return dogs.select(
        "tweet_id", parse_timestamp("timestamp", TIMESTAMP_FORMAT).alias("timestamp"), "text",
        nullify("name", NO_NAMES).alias("name"), merge_labels(STAGES).alias("dog_stage"),
        F.col("rating_numerator").cast("double").alias("rating_numerator"), "rating_denominator",
        rating.alias("rating"), F.col("img_num").cast("smallint").alias("img_num"),
        normalize_label(breed).alias("breed"), "retweet_count", "favourite_count")


def text_rating(text: ColumnOrName = "text") -> Column:
    """The last ``number/whole number`` of a text as a struct of two doubles, NULL without any.
    Earlier ones are often dates or idioms."""
    last = F.try_element_at(F.regexp_extract_all(text, F.lit(RATING), F.lit(0)), F.lit(-1))
    return F.when(last.isNotNull(), F.struct(F.split_part(last, F.lit("/"), F.lit(1)).cast("double").alias("numerator"),
                                             F.split_part(last, F.lit("/"), F.lit(2)).cast("double").alias("denominator")))


def rating_corrections(master: DataFrame) -> DataFrame:
    """Stored and text ratings of every master post; ``corrected`` where they differ."""
    stored = master.select("tweet_id", F.col("rating_numerator").cast("bigint").alias("stored_numerator"),
                           F.col("rating_denominator").alias("stored_denominator"), text_rating().alias("__read"))
    read = stored.select("tweet_id", "stored_numerator", "stored_denominator",
                         F.coalesce("__read.numerator", "stored_numerator").cast("double").alias("rating_numerator"),
                         F.coalesce("__read.denominator", "stored_denominator").cast("double").alias("rating_denominator"))
    differs = ((F.col("rating_numerator") != F.col("stored_numerator"))
               | (F.col("rating_denominator") != F.col("stored_denominator")))
    return read.select("*", ratio("rating_numerator", "rating_denominator").alias("rating"), differs.alias("corrected"))


def stage_value_counts(master: DataFrame) -> DataFrame:
    """Master posts per stage label, two stages of one post being a label of their own."""
    return (master.where(F.col("dog_stage").isNotNull()).groupBy("dog_stage").agg(F.count(F.lit(1)).alias("posts"))
            .orderBy(F.col("posts").desc(), "dog_stage"))


def top_dog_names(master: DataFrame, k: int = 10) -> DataFrame:
    counts = master.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(counts, [F.col("posts").desc(), F.col("name").asc()], k).select(
        F.col("rank").cast("int"), "name", "posts")


def _breeds(master: DataFrame, metric, name: str, k: int) -> DataFrame:
    """Top ``k`` breeds by a metric, ties by breed.  A floating metric is compared rounded to
    nine places, so equal means that differ only by summation order still tie."""
    stats = master.where(F.col("breed").isNotNull()).groupBy("breed").agg(metric.alias(name))
    key = F.round(F.col(name), 9) if isinstance(stats.schema[name].dataType, T.DoubleType) else F.col(name)
    return top_k(stats, [key.desc_nulls_last(), F.col("breed").asc()], k).select(
        F.col("rank").cast("int"), "breed", name)


def top_breeds_by_rating(master: DataFrame, k: int = 10) -> DataFrame:
    """Highest mean rating per breed, no minimum group size."""
    return _breeds(master, F.avg("rating"), "mean_rating", k)


def top_breeds_by_retweets(master: DataFrame, k: int = 10) -> DataFrame:
    return _breeds(master, F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint"), "retweets", k)


def top_breeds_by_favourites(master: DataFrame, k: int = 10) -> DataFrame:
    return _breeds(master, F.coalesce(F.sum("favourite_count"), F.lit(0)).cast("bigint"), "favourites", k)


def engagement_correlations(master: DataFrame) -> DataFrame:
    return profile.correlation_matrix(master, ["retweet_count", "favourite_count", "rating"])


def favourites_on_retweets_fit(master: DataFrame) -> DataFrame:
    return profile.linear_fit(master, "retweet_count", "favourite_count")


def favourite_histogram(master: DataFrame, bins: int = 20) -> DataFrame:
    return profile.distribution(master, "favourite_count", bins, name="posts")


def engagement_summary(engagement: DataFrame, cols: Sequence[str] = ("retweet_count", "favorite_count")) -> DataFrame:
    return profile.describe_numeric(engagement, list(cols))


def latest_posts(archive: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recent posts (ties by id, newest id first)."""
    shaped = archive.select("tweet_id", parse_timestamp("timestamp", TIMESTAMP_FORMAT).alias("timestamp"), "text")
    return top_k(shaped, [F.col("timestamp").desc_nulls_last(), F.col("tweet_id").desc()], k).select(
        F.col("rank").cast("int"), "tweet_id", "timestamp", "text")


def post_sample(archive: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ``n`` archive posts."""
    return sample_rows(archive, n, "tweet_id", seed)


# Jobs -------------------------------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    configure(spark)
    return (read_table(spark, tables_dir, "post_archive"), read_table(spark, tables_dir, "image_predictions"),
            read_table(spark, tables_dir, "post_engagement"))


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_master(*_inputs(spark, tables_dir))


def posts_master_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the master table and the quarantine of repeated ids, store both as Parquet and
    return the stored master rows."""
    out = work_dir(spark, "posts_master")
    archive, predictions, engagement = _inputs(spark, tables_dir)
    write_parquet(posts_master(archive, predictions, engagement), f"{out}/master")
    write_parquet(key_conflicts(archive, predictions, engagement), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/master")


def rating_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ratings again from the texts; store the corrected posts and the master rebuilt with them."""
    inputs, out = _inputs(spark, tables_dir), work_dir(spark, "rating_corrections")
    write_parquet(rating_corrections(posts_master(*inputs)), f"{out}/ratings")
    ratings = spark.read.parquet(f"{out}/ratings")
    write_parquet(ratings.where("corrected"), f"{out}/corrections")
    patches = spark.read.parquet(f"{out}/corrections").select("tweet_id", "rating_numerator", "rating_denominator")
    write_parquet(posts_master(*inputs, patches=patches), f"{out}/master")
    return ratings


def stage_value_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_value_counts(_master(spark, tables_dir))


def post_key_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_conflicts(*_inputs(spark, tables_dir))


def top_dog_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_dog_names(_master(spark, tables_dir))


def top_breeds_by_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_breeds_by_rating(_master(spark, tables_dir))


def top_breeds_by_retweets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_breeds_by_retweets(_master(spark, tables_dir))


def top_breeds_by_favourites_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_breeds_by_favourites(_master(spark, tables_dir))


def engagement_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_correlations(_master(spark, tables_dir))


def favourites_on_retweets_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return favourites_on_retweets_fit(_master(spark, tables_dir))


def favourite_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return favourite_histogram(_master(spark, tables_dir))


def engagement_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, engagement = _inputs(spark, tables_dir)
    return engagement_summary(engagement)


def latest_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive, _, _ = _inputs(spark, tables_dir)
    return latest_posts(archive)


def post_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive, _, _ = _inputs(spark, tables_dir)
    return post_sample(archive)


# Cross-check SQL: the same results in DuckDB dialect, over the raw tables registered as views ------

POST_KEY_CONFLICTS_SQL = """SELECT 'archive' AS source, tweet_id, count(*) AS rows FROM post_archive GROUP BY tweet_id
HAVING count(*) > 1
UNION ALL SELECT 'predictions', tweet_id, count(*) FROM image_predictions GROUP BY tweet_id HAVING count(*) > 1
UNION ALL SELECT 'engagement', id, count(*) FROM post_engagement GROUP BY id HAVING count(*) > 1"""

_MASTER_SQL = """WITH a AS (SELECT * FROM post_archive WHERE tweet_id IN
      (SELECT tweet_id FROM post_archive GROUP BY 1 HAVING count(*) = 1)),
p AS (SELECT * FROM image_predictions WHERE tweet_id IN
      (SELECT tweet_id FROM image_predictions GROUP BY 1 HAVING count(*) = 1)),
e AS (SELECT id AS tweet_id, retweet_count, favorite_count AS favourite_count FROM post_engagement WHERE id IN
      (SELECT id FROM post_engagement GROUP BY 1 HAVING count(*) = 1)),
m AS (SELECT * FROM a JOIN p USING (tweet_id) JOIN e USING (tweet_id)
      WHERE retweeted_status_id IS NULL
        AND NOT (p1_dog IS NOT DISTINCT FROM false AND p2_dog IS NOT DISTINCT FROM false
                 AND p3_dog IS NOT DISTINCT FROM false))
SELECT tweet_id, CAST(strptime(timestamp, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP) AS timestamp, text,
       CASE WHEN name IN ('None', 'a', 'an', 'the') THEN NULL ELSE name END AS name,
       NULLIF(concat_ws(', ', NULLIF(doggo, 'None'), NULLIF(floofer, 'None'), NULLIF(pupper, 'None'),
                        NULLIF(puppo, 'None')), '') AS dog_stage,
       CAST(rating_numerator AS DOUBLE) AS rating_numerator, rating_denominator,
       CASE WHEN rating_denominator = 0 THEN NULL ELSE rating_numerator / rating_denominator END AS rating,
       CAST(img_num AS SMALLINT) AS img_num,
       array_to_string(list_transform(regexp_extract_all(replace(
         CASE WHEN p1_dog THEN p1 WHEN NOT p1_dog THEN (CASE WHEN p2_dog THEN p2 WHEN NOT p2_dog THEN p3 END) END,
         '-', '_'), '(\\pL+|\\PL+)'), lambda x: upper(x[1]) || lower(x[2:])), '') AS breed,
       retweet_count, favourite_count FROM m"""

TOP_DOG_NAMES_SQL = f"""WITH master AS ({_MASTER_SQL})
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS rank, name, count(*) AS posts
FROM master WHERE name IS NOT NULL GROUP BY name ORDER BY posts DESC, name LIMIT 10"""

FAVOURITES_ON_RETWEETS_FIT_SQL = f"""WITH master AS ({_MASTER_SQL})
SELECT regr_slope(favourite_count, retweet_count) AS slope, regr_intercept(favourite_count, retweet_count)
       AS intercept, regr_r2(favourite_count, retweet_count) AS r2, regr_count(favourite_count, retweet_count) AS n
FROM master"""

LATEST_POSTS_SQL = """SELECT CAST(row_number() OVER (ORDER BY ts DESC, tweet_id DESC) AS INTEGER) AS rank, tweet_id,
       ts AS timestamp, text FROM (SELECT tweet_id, CAST(strptime(timestamp, '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMP) AS ts,
       text FROM post_archive) ORDER BY ts DESC, tweet_id DESC LIMIT 5"""

ENGAGEMENT_SUMMARY_SQL = """SELECT 'retweet_count' AS "column", count(retweet_count) AS count,
       avg(retweet_count) AS mean, stddev_samp(retweet_count) AS std, CAST(min(retweet_count) AS DOUBLE) AS min,
       quantile_cont(retweet_count, 0.25) AS p25, quantile_cont(retweet_count, 0.5) AS p50,
       quantile_cont(retweet_count, 0.75) AS p75, CAST(max(retweet_count) AS DOUBLE) AS max FROM post_engagement
UNION ALL SELECT 'favorite_count', count(favorite_count), avg(favorite_count), stddev_samp(favorite_count),
       min(favorite_count), quantile_cont(favorite_count, 0.25), quantile_cont(favorite_count, 0.5),
       quantile_cont(favorite_count, 0.75), max(favorite_count) FROM post_engagement"""

POSTS_MASTER_SQL = _MASTER_SQL


def _breed_rank_sql(metric: str, name: str, order: str | None = None) -> str:
    order = order or metric
    return f"""WITH master AS ({_MASTER_SQL})
SELECT CAST(row_number() OVER (ORDER BY {order} DESC NULLS LAST, breed) AS INTEGER) AS rank, breed, {metric} AS {name}
FROM master WHERE breed IS NOT NULL GROUP BY breed ORDER BY {order} DESC NULLS LAST, breed LIMIT 10"""


TOP_BREEDS_BY_RATING_SQL = _breed_rank_sql("avg(rating)", "mean_rating", "round(avg(rating), 9)")
TOP_BREEDS_BY_RETWEETS_SQL = _breed_rank_sql("CAST(coalesce(sum(retweet_count), 0) AS BIGINT)", "retweets")
TOP_BREEDS_BY_FAVOURITES_SQL = _breed_rank_sql("CAST(coalesce(sum(favourite_count), 0) AS BIGINT)", "favourites")

_METRICS = ["retweet_count", "favourite_count", "rating"]
ENGAGEMENT_CORRELATIONS_SQL = f"WITH master AS ({_MASTER_SQL})\n" + "\nUNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, regr_sxy({y}, {x}) / NULLIF(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0) "
    f"AS r FROM master" for x in _METRICS for y in _METRICS)

FAVOURITE_HISTOGRAM_SQL = f"""WITH master AS ({_MASTER_SQL}),
b AS (SELECT min(favourite_count) AS lo, max(favourite_count) AS hi FROM master),
binned AS (SELECT CASE WHEN (SELECT hi FROM b) = (SELECT lo FROM b) THEN 1
                       ELSE least(CAST(floor((favourite_count - (SELECT lo FROM b))
                                  / (((SELECT hi FROM b) - (SELECT lo FROM b)) / 20.0)) AS INTEGER) + 1, 20) END AS bin
           FROM master),
c AS (SELECT bin, count(*) AS posts FROM binned GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       (SELECT lo FROM b) + (g.bin - 1) * ((SELECT hi FROM b) - (SELECT lo FROM b)) / 20.0 AS lower,
       (SELECT lo FROM b) + g.bin * ((SELECT hi FROM b) - (SELECT lo FROM b)) / 20.0 AS upper,
       coalesce(c.posts, 0) AS posts
FROM (SELECT range AS bin FROM range(1, 21)) g LEFT JOIN c ON c.bin = g.bin"""

STAGE_VALUE_COUNTS_SQL = f"""SELECT dog_stage, count(*) AS posts FROM ({POSTS_MASTER_SQL})
WHERE dog_stage IS NOT NULL GROUP BY dog_stage"""

RATING_CORRECTIONS_SQL = f"""WITH r AS (
  SELECT tweet_id, CAST(rating_numerator AS BIGINT) AS sn, rating_denominator AS sd,
         list_last(regexp_extract_all(text, '[0-9]+(?:\\.[0-9]+)?/[0-9]+')) AS last FROM ({POSTS_MASTER_SQL})),
n AS (SELECT tweet_id, sn, sd, coalesce(CAST(split_part(last, '/', 1) AS DOUBLE), sn) AS rn,
             coalesce(CAST(split_part(last, '/', 2) AS DOUBLE), sd) AS rd FROM r)
SELECT tweet_id, sn AS stored_numerator, sd AS stored_denominator, rn AS rating_numerator, rd AS rating_denominator,
       CASE WHEN rd <> 0 THEN rn / rd END AS rating, rn <> sn OR rd <> sd AS corrected FROM n"""

ORACLES = {
    "stage_value_counts": STAGE_VALUE_COUNTS_SQL,
    "rating_corrections": RATING_CORRECTIONS_SQL,
    "posts_master": POSTS_MASTER_SQL,
    "top_breeds_by_rating": TOP_BREEDS_BY_RATING_SQL,
    "top_breeds_by_retweets": TOP_BREEDS_BY_RETWEETS_SQL,
    "top_breeds_by_favourites": TOP_BREEDS_BY_FAVOURITES_SQL,
    "engagement_correlations": ENGAGEMENT_CORRELATIONS_SQL,
    "favourite_histogram": FAVOURITE_HISTOGRAM_SQL,
    "post_key_conflicts": POST_KEY_CONFLICTS_SQL,
    "top_dog_names": TOP_DOG_NAMES_SQL,
    "favourites_on_retweets_fit": FAVOURITES_ON_RETWEETS_FIT_SQL,
    "latest_posts": LATEST_POSTS_SQL,
    "engagement_summary": ENGAGEMENT_SUMMARY_SQL,
}
