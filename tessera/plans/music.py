"""Music listening star: play log + song catalogue to a songplays fact, users, songs,
artists and time dimensions, with the reports read from it.

Four presets cover the ways the star is built:

* ``warehouse`` (default) – exact match on title, artist and length; unmatched plays
  dropped; start time cut to whole seconds; users hold their latest attributes.
* ``lake`` – as warehouse, start time keeps milliseconds, ids number the fact densely in
  time order, ids ``'null'`` are dropped from songs and artists, tables are partitioned.
* ``rowstore`` – every play kept, at most one catalogue match (smallest song id), users
  keep the attributes first seen.
* ``scheduled`` – plays matched after rounding lengths to whole seconds, unmatched plays
  kept, MD5 play keys, every distinct version of a user kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import (
    from_epoch_ms, from_epoch_ms_truncated, hash_key, parse_integer, strip, time_parts,
)
from tessera.operators.joins import join_inner, join_rounded, lookup_first
from tessera.operators.keys import first_per_key, latest_per_key, neighbours, row_ids, sequence_id
from tessera.operators.ordering import top_k
from tessera.operators.quality import check_not_null, combine, enforce, run_checks
from tessera.operators.similarity import loose_text, similar_rows
from tessera.schemas import PLAY_LOG, SONG_CATALOG
from tessera.session import configure, work_dir, write_stage
from tessera.sources.files import scan_json_tree
from tessera.sources.sinks import (
    insert_ignore, load_dimension, load_fact, path_exists, reset_tables, write_parquet, write_partitioned,
    write_small_folders,
)
from tessera.sources.tables import read_table

VARIANTS = ("warehouse", "lake", "rowstore", "scheduled")
PLAY_ORDER = ("ts", "sessionId", "itemInSession")
MATCH_PAIRS = [("song", "title"), ("artist", "artist_name"), ("length", "duration")]
FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def _check_variant(variant: str) -> None:
    if variant not in VARIANTS:
        raise ValueError(f"unknown variant {variant!r}; expected one of {VARIANTS}")


def plays(log: DataFrame) -> DataFrame:
    """Song plays: events whose page is exactly ``NextSong``."""
    return log.where(F.col("page") == "NextSong")


def user_id(col: str = "userId") -> Column:
    """Listener id as an integer; empty, NULL or non-numeric text gives NULL."""
    return parse_integer(col, "int")


def start_time(variant: str) -> Column:
    """Play start time: milliseconds kept (lake, rowstore) or cut to seconds."""
    return from_epoch_ms("ts") if variant in ("lake", "rowstore") else from_epoch_ms_truncated("ts")


def read_music_files(spark: SparkSession, song_root: str, log_root: str) -> tuple[DataFrame, DataFrame]:
    """(play log, song catalogue) from trees of JSON-lines files, any depth, declared schemas.

    ``file_path`` holds each record's path below its root (``log_data/2018/11/...``).
    """
    return scan_json_tree(spark, log_root, PLAY_LOG), scan_json_tree(spark, song_root, SONG_CATALOG)


def stage_log(log: DataFrame) -> DataFrame:
    """Staged play log: every row and column kept, ``userId`` converted leniently to bigint."""
    return log.select(*[parse_integer("userId", "bigint").alias("userId") if c == "userId" else F.col(c)
                        for c in log.columns])


# Dimensions ----------------------------------------------------------------------------

def dim_songs(catalog: DataFrame, variant: str = "warehouse") -> DataFrame:
    """``song_id, title, artist_id, year, duration`` from the catalogue."""
    _check_variant(variant)
    rows = catalog.select("song_id", "title", "artist_id", F.col("year").cast("int").alias("year"), "duration")
    if variant == "scheduled":
        return rows.distinct()
    rows = rows.where(F.col("song_id").isNotNull())
    if variant == "lake":
        rows = rows.where(F.col("song_id") != "null")
    if variant == "rowstore":
        return first_per_key(rows, ["song_id"], ["title", "artist_id", "year", "duration"])
    return rows.distinct()


def dim_artists(catalog: DataFrame, variant: str = "warehouse") -> DataFrame:
    """``artist_id, name, location, latitude, longitude``; an artist seen with two
    locations gives two rows except in the row-store preset."""
    _check_variant(variant)
    rows = catalog.select("artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                          F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    if variant == "scheduled":
        return rows.distinct()
    rows = rows.where(F.col("artist_id").isNotNull())
    if variant == "lake":
        rows = rows.where(F.col("artist_id") != "null")
    if variant == "rowstore":
        return first_per_key(rows, ["artist_id"], ["name", "location", "latitude", "longitude"])
    return rows.distinct()


def user_rows(log: DataFrame, keep_order: bool = False) -> DataFrame:
    """Listener attributes of every play with a valid listener id."""
    order = [F.col(c) for c in PLAY_ORDER] if keep_order else []
    return (plays(log).select(user_id().alias("user_id"), F.col("firstName").alias("first_name"),
                              F.col("lastName").alias("last_name"), "gender", "level", *order)
            .where(F.col("user_id").isNotNull()))


def dim_users(log: DataFrame, variant: str = "warehouse") -> DataFrame:
    """Users: latest attributes (warehouse, lake), first seen (rowstore) or every
    distinct version (scheduled)."""
    _check_variant(variant)
    if variant == "scheduled":
        return user_rows(log).distinct()
    rows = user_rows(log, keep_order=True)
    pick = first_per_key if variant == "rowstore" else latest_per_key
    return pick(rows, ["user_id"], list(PLAY_ORDER)).select(*USER_COLUMNS)


def dim_time(log: DataFrame, variant: str = "warehouse") -> DataFrame:
    """One row per distinct play start time, broken into calendar parts."""
    _check_variant(variant)
    weekday = "sunday1" if variant == "lake" else "sunday0"
    starts = plays(log).select(start_time(variant).alias("start_time")).distinct()
    parts = time_parts("start_time", weekday)
    return starts.select("start_time", *[parts[p].alias(p) for p in TIME_COLUMNS[1:]])


# Fact ----------------------------------------------------------------------------------

def _play_columns(variant: str) -> list[Column]:
    return [start_time(variant).alias("start_time"), user_id().alias("user_id"), F.col("level"),
            F.col("sessionId").cast("int").alias("session_id"), F.col("location"),
            F.col("userAgent").alias("user_agent")]


def matched_pairs(log: DataFrame, catalog: DataFrame, variant: str = "warehouse") -> DataFrame:
    """Plays joined to their catalogue rows under the preset's matching rule."""
    p = plays(log)
    cat = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    if variant == "rowstore":
        return lookup_first(p, cat.where(F.col("song_id").isNotNull()), MATCH_PAIRS, ["song_id", "artist_id"],
                            ["song_id", "artist_id"])
    if variant == "scheduled":
        return join_rounded(p, cat, MATCH_PAIRS[:2], [MATCH_PAIRS[2]], scale=0, how="left")
    return join_inner(p, cat, MATCH_PAIRS)


def fact_plays(log: DataFrame, catalog: DataFrame, variant: str = "warehouse") -> DataFrame:
    """The songplays fact of a preset."""
    _check_variant(variant)
    pairs = matched_pairs(log, catalog, variant)
    base = pairs.select(*_play_columns(variant), "song_id", "artist_id",
                        F.col("itemInSession").alias("_item"), F.col("ts").alias("_ts"))
    cols = FACT_COLUMNS[1:]
    if variant == "lake":
        # song and artist ids break ties between the matches of one play, so the ids are
        # repeatable whatever the input partitioning
        numbered = sequence_id(base, ["start_time", "session_id", "_item", "song_id", "artist_id"],
                               name="songplay_id", start=1)
        return numbered.select("songplay_id", *cols, F.year("start_time").alias("year"),
                               F.month("start_time").alias("month"))
    if variant == "scheduled":
        key = hash_key(F.col("session_id").cast("string"), F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"))
        return base.select(key.alias("songplay_id"), *cols)
    return row_ids(base, "songplay_id", ["_ts", "session_id", "_item", "song_id", "artist_id"]).select(
        "songplay_id", *cols)


# Building and checking the star --------------------------------------------------------

def music_star(log: DataFrame, catalog: DataFrame, variant: str = "warehouse") -> dict[str, DataFrame]:
    """The five tables of a preset as DataFrames."""
    return {
        "songplays": fact_plays(log, catalog, variant),
        "users": dim_users(log, variant),
        "songs": dim_songs(catalog, variant),
        "artists": dim_artists(catalog, variant),
        "time": dim_time(log, variant),
    }


def build_music_star(spark: SparkSession, log: DataFrame, catalog: DataFrame, output: str,
                     variant: str = "warehouse") -> dict[str, str]:
    """Write the five tables of a preset under ``output``, replacing earlier outputs.

    The lake preset partitions songs by year and artist and time and songplays by year
    and month; the others write plain Parquet tables.
    """
    tables = music_star(log, catalog, variant)
    paths = {name: f"{output.rstrip('/')}/{name}" for name in tables}
    for name, df in tables.items():
        if variant == "rowstore" and name in ("users", "songs") and path_exists(spark, paths[name]):
            # stored keys win: only keys not yet stored are added
            key = "user_id" if name == "users" else "song_id"
            insert_ignore(spark, paths[name], df, [key], [key])
        elif variant == "lake" and name == "songs":
            write_small_folders(df, paths[name], ["year", "artist_id"], spread=["song_id"])
        elif variant == "lake" and name in ("time", "songplays"):
            write_partitioned(df, paths[name], ["year", "month"], spread=["start_time"])
        else:
            write_parquet(df, paths[name])
    return paths


def star_null_checks(staged_log: DataFrame, staged_songs: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Eleven NULL-count checks over the staged inputs and the star (expected 0 each)."""
    return combine([
        check_not_null(staged_log, ["artist", "song", "length"], "staging_events"),
        check_not_null(staged_songs, ["song_id", "artist_id"], "staging_songs"),
        check_not_null(star["songplays"], ["start_time", "user_id"], "songplays"),
        check_not_null(star["users"], ["user_id"], "users"),
        check_not_null(star["songs"], ["song_id"], "songs"),
        check_not_null(star["artists"], ["artist_id"], "artists"),
        check_not_null(star["time"], ["start_time"], "time"),
    ])


#: Columns that must hold no NULL in the catalogue tables.
CATALOG_NOT_NULL = {
    "staging_events": ["song", "artist", "length"], "staging_songs": ["title", "artist_name", "duration"],
    "users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"], "songplays": ["session_id", "start_time"],
}


def build_catalog_star(spark: SparkSession, log: DataFrame, catalog: DataFrame, location: str,
                       strict: bool = False) -> DataFrame:
    """Declare the staging and star tables anew in the current database, fill them and check them by SQL.

    The tables' files lie under ``location``, a fresh folder per run: dropping a table of an earlier run
    removes its declaration only.  Returns one row per check with the rows of the checked table; ``strict``
    raises if any fails, after all have run.
    """
    frames = {"staging_events": stage_log(log), "staging_songs": catalog}
    declared = {name: ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
                for name, df in {**frames, **music_star(log, catalog)}.items()}
    reset_tables(spark, declared, location_root=location)
    for name, df in frames.items():
        load_fact(df, name)
    star = music_star(spark.table("staging_events"), spark.table("staging_songs"))
    load_fact(star.pop("songplays"), "songplays")
    for name, df in star.items():
        load_dimension(df, name, truncate=True)
    checks = {f"{table}.{c}": (f"SELECT count(*) FROM {table} WHERE `{c}` IS NULL", 0)
              for table, columns in CATALOG_NOT_NULL.items() for c in columns}
    rows = {t: F.lit(spark.table(t).count()) for t in CATALOG_NOT_NULL}
    size = F.create_map(*[x for t, n in rows.items() for x in (F.lit(t), n)])
    return run_checks(spark, checks, strict).withColumn("table_rows", size[F.split_part("check", F.lit("."), F.lit(1))])


# Reports -------------------------------------------------------------------------------

def songplay_counts(log: DataFrame, catalog: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of the warehouse songplays fact per ``by`` columns, without building the fact.

    Plays are first counted per match key (and any play attribute in ``by``) with
    partial aggregation, so a hit song costs one row per task; only these counts meet
    the catalogue.  Every matching catalogue row contributes the key's count, exactly as
    the fact's fan-out does.
    """
    play_attrs = [c for c in by if c in ("level", "sessionId")]
    counted = (plays(log).groupBy("song", "artist", "length", *play_attrs)
               .agg(F.count(F.lit(1)).alias("__n")))
    cat = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    joined = join_inner(counted, cat, MATCH_PAIRS)
    return joined.groupBy(*by).agg(F.sum("__n").alias("plays"))


def plays_per_session(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows and distinct songs per listening session."""
    songs = songplay_counts(log, catalog, ["sessionId", "song_id"])
    return songs.groupBy(F.col("sessionId").cast("int").alias("session_id")).agg(
        F.sum("plays").alias("plays"), F.count("song_id").alias("songs"))


def next_songs(log: DataFrame) -> DataFrame:
    """How often each song (title and artist) is played right after which other within a session."""
    song = ["song", "artist"]
    played = plays(log).distinct().select("sessionId", "itemInSession", "ts", *song)
    pairs = neighbours(played, ["sessionId"], ["itemInSession", "ts", *song])
    return pairs.groupBy("before.song", "before.artist", F.col("row.song").alias("next_song"), F.col("row.artist").alias("next_artist")).agg(
        F.count(F.lit(1)).alias("times"))


def _unmatched_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(``song``, ``artist``, ``plays``) of plays without a catalogue row of the same title, artist and length."""
    counted = plays(log).groupBy("song", "artist", "length").agg(F.count(F.lit(1)).alias("n"))
    same = [F.col(play) == F.col(listed) for play, listed in MATCH_PAIRS]
    return (counted.join(catalog.select("title", "artist_name", "duration"), same, "left_anti")
            .groupBy("song", "artist").agg(F.sum("n").alias("plays")))


def unmatched_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played songs without a catalogue row of the same title, artist and length, with the reason.

    ``reason`` is the first that holds: another ``length``; another ``spelling`` (case or outer white
    space); another ``title`` of a known artist; else an unknown ``artist``.
    """
    found = _unmatched_counts(log, catalog)
    exact, loose = F.col, lambda c: F.lower(strip(c))
    clues = {"length": [(exact, "song", "title"), (exact, "artist", "artist_name")],
             "spelling": [(loose, "song", "title"), (loose, "artist", "artist_name")],
             "title": [(loose, "artist", "artist_name")]}
    for reason, pairs in clues.items():
        listed = catalog.select(*[form(c).alias(f"{reason}{i}") for i, (form, _, c) in enumerate(pairs)]).distinct()
        found = found.join(listed, [form(c) == F.col(f"{reason}{i}") for i, (form, c, _) in enumerate(pairs)], "left")
    reason = F.coalesce(*[F.when(F.col(f"{r}0").isNotNull(), F.lit(r)) for r in clues], F.lit("artist"))
    return found.select("song", "artist", "plays", reason.alias("reason"))


def closest_catalog_songs(log: DataFrame, catalog: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The most similar catalogue song for every played song that the catalogue doesn't hold as played.

    Titles and artists are compared by their three-character sequences, see :func:`similar_rows`; songs without a row that is
    ``threshold`` alike in both are left out.
    """
    unmatched = write_stage(_unmatched_counts(log, catalog).where("song IS NOT NULL AND artist IS NOT NULL"), "unmatched_songs")
    played = unmatched.select(loose_text("song").alias("title"), loose_text("artist").alias("artist")).distinct()
    # Rows that only differ in case or outer white space are equally similar, so the least of them stands for all.
    listed = (catalog.where("title IS NOT NULL AND artist_name IS NOT NULL")
              .groupBy(loose_text("title").alias("title"), loose_text("artist_name").alias("artist")).agg(F.min(F.struct("title", "artist_name")).alias("least")))
    best = (similar_rows(played, listed, ["artist", "title"], threshold).groupBy("left")
            .agg(F.min(F.struct((-F.col("similarity")).alias("minus"), F.col("right.least").alias("least"))).alias("best")))
    found = unmatched.join(best, (loose_text("song") == F.col("left.title")) & (loose_text("artist") == F.col("left.artist")))
    return found.select("song", "artist", "plays", "best.least.*", (-F.col("best.minus")).alias("similarity"))


def top_songs(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played song ids, ties by id."""
    counts = songplay_counts(log, catalog, ["song_id"])
    return top_k(counts, [F.col("plays").desc(), F.col("song_id").asc_nulls_first()], k).select(
        F.col("rank").cast("int"), "song_id", "plays")


def top_artists(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played artist ids, ties by id."""
    counts = songplay_counts(log, catalog, ["artist_id"])
    return top_k(counts, [F.col("plays").desc(), F.col("artist_id").asc_nulls_first()], k).select(
        F.col("rank").cast("int"), "artist_id", "plays")


def plays_by_level(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows per subscription level (NULL a group of its own)."""
    return songplay_counts(log, catalog, ["level"]).select("level", "plays")


def plays_by_level_song(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact rows per level and song, largest first."""
    return (songplay_counts(log, catalog, ["level", "song_id"])
            .orderBy(F.col("plays").desc(), F.col("level").asc_nulls_first(), F.col("song_id").asc_nulls_first())
            .select("level", "song_id", "plays"))


def matched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row-store plays whose song and artist both resolved."""
    fact = matched_pairs(log, catalog, "rowstore")
    return fact.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).select(
        from_epoch_ms("ts").alias("start_time"), F.col("sessionId").cast("int").alias("session_id"),
        F.col("itemInSession").cast("int").alias("item_in_session"), "song_id", "artist_id")


def play_key_collisions(log: DataFrame) -> DataFrame:
    """MD5 play keys (session id + start second) shared by more than one play."""
    p = plays(log).select(F.col("sessionId").alias("session_id"), from_epoch_ms_truncated("ts").alias("start_time"))
    keyed = p.select(hash_key(F.col("session_id").cast("string"),
                              F.date_format("start_time", "yyyy-MM-dd HH:mm:ss")).alias("songplay_id"),
                     "session_id", "start_time")
    return (keyed.groupBy("songplay_id", "session_id", "start_time").agg(F.count(F.lit(1)).alias("plays"))
            .where(F.col("plays") > 1))


def play_sequence(log: DataFrame) -> DataFrame:
    """Dense numbering 1..N of all plays in (ts, sessionId, itemInSession) order."""
    p = plays(log).select("ts", F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"))
    return sequence_id(p, ["ts", "session_id", "item_in_session"], name="play_no", start=1)


def log_file_manifest(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records per input file across the song and log inputs."""
    logs = log.groupBy("file_path").agg(F.count(F.lit(1)).alias("records")).select(
        "file_path", F.lit("log").alias("source"), "records")
    songs = catalog.groupBy("file_path").agg(F.count(F.lit(1)).alias("records")).select(
        "file_path", F.lit("song").alias("source"), "records")
    return logs.unionByName(songs)


def approx_song_listeners(log: DataFrame, method: str = "exact", rsd: float = 0.02) -> DataFrame:
    """Distinct listeners per (song, artist), within 10% of the exact count.

    A HyperLogLog++ sketch (``method="sketch"``) merges in constant memory per song but is
    off by one listener at single-digit counts, which already exceeds a 10% bound; the
    default therefore counts exactly with Spark's two-phase distinct aggregation: the
    (song, artist, listener) triples are de-duplicated with partial aggregation, then
    counted per song, so no task holds a song's whole play list.
    """
    listener = F.when(F.col("userId") != "", F.col("userId"))
    if method == "sketch":
        agg = F.approx_count_distinct(listener, rsd)
    elif method == "exact":
        agg = F.count_distinct(listener)
    else:
        raise ValueError(f"unknown method {method!r}")
    return plays(log).groupBy("song", "artist").agg(agg.alias("listeners"))


# Jobs over a folder of input tables ----------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, tables_dir, "play_log"), read_table(spark, tables_dir, "song_catalog")


def stage_inputs(spark: SparkSession, log: DataFrame, catalog: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed staging tables (every row and field) and return them read back."""
    base = output.rstrip("/")
    log = stage_log(log)
    write_parquet(log, f"{base}/staging_events")
    write_parquet(catalog, f"{base}/staging_songs")
    return (spark.read.schema(log.schema).parquet(f"{base}/staging_events"),
            spark.read.schema(catalog.schema).parquet(f"{base}/staging_songs"))


def _star_job(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    log, catalog = _inputs(spark, tables_dir)
    out = work_dir(spark, f"music_star_{variant}")
    if variant == "warehouse":
        log, catalog = stage_inputs(spark, log, catalog, out)
    paths = build_music_star(spark, log, catalog, out, variant)
    return spark.read.parquet(paths["songplays"])


def music_star_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the warehouse star; return its songplays fact."""
    return _star_job(spark, tables_dir, "warehouse")


def music_star_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the star as catalogue tables and report its null checks."""
    return build_catalog_star(spark, *_inputs(spark, tables_dir), work_dir(spark, "music_star_catalog"))


def plays_per_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_per_session(*_inputs(spark, tables_dir))


def next_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_songs(_inputs(spark, tables_dir)[0])


def unmatched_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_songs(*_inputs(spark, tables_dir))


def closest_catalog_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return closest_catalog_songs(*_inputs(spark, tables_dir))


def music_star_lake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the partitioned lake star; return its songplays fact."""
    fact = _star_job(spark, tables_dir, "lake")
    return fact.select("songplay_id", *FACT_COLUMNS[1:], F.col("year").cast("int"), F.col("month").cast("int"))


def music_star_rowstore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the row-store star; return its songplays fact."""
    return _star_job(spark, tables_dir, "rowstore")


def music_star_checks_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Null checks over the staged inputs and the warehouse star."""
    log, catalog = _inputs(spark, tables_dir)
    report = star_null_checks(stage_log(log), catalog, music_star(log, catalog, "warehouse"))
    return enforce(report, strict)


def staged_log_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return stage_log(log)


def dim_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, catalog = _inputs(spark, tables_dir)
    return dim_songs(catalog)


def dim_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, catalog = _inputs(spark, tables_dir)
    return dim_artists(catalog)


def dim_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return dim_users(log)


def user_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return dim_users(log, "scheduled")


def dim_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return dim_time(log)


def top_songs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_songs(*_inputs(spark, tables_dir))


def top_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_artists(*_inputs(spark, tables_dir))


def plays_by_level_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_level(*_inputs(spark, tables_dir))


def plays_by_level_song_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plays_by_level_song(*_inputs(spark, tables_dir))


def matched_plays_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matched_plays(*_inputs(spark, tables_dir))


def play_key_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return play_key_collisions(log)


def play_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return play_sequence(log)


def log_file_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_file_manifest(*_inputs(spark, tables_dir))


def approx_song_listeners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, _ = _inputs(spark, tables_dir)
    return approx_song_listeners(log)


# Cross-check SQL: the same results in DuckDB dialect, over the raw tables registered as views ------

_PLAYS_SQL = "plays AS (SELECT * FROM play_log WHERE page = 'NextSong')"
_FACT_SQL = (_PLAYS_SQL + ", fact AS (SELECT p.level, c.song_id, c.artist_id FROM plays p JOIN song_catalog c "
             "ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration)")
_USER_ID_SQL = ("CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END")

TOP_SONGS_SQL = f"""WITH {_FACT_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, song_id NULLS FIRST) AS INTEGER) AS rank, song_id,
       count(*) AS plays
FROM fact GROUP BY song_id ORDER BY plays DESC, song_id NULLS FIRST LIMIT 10"""

TOP_ARTISTS_SQL = f"""WITH {_FACT_SQL}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, artist_id NULLS FIRST) AS INTEGER) AS rank, artist_id,
       count(*) AS plays
FROM fact GROUP BY artist_id ORDER BY plays DESC, artist_id NULLS FIRST LIMIT 10"""

PLAYS_BY_LEVEL_SQL = f"WITH {_FACT_SQL} SELECT level, count(*) AS plays FROM fact GROUP BY level"

PLAYS_BY_LEVEL_SONG_SQL = f"WITH {_FACT_SQL} SELECT level, song_id, count(*) AS plays FROM fact GROUP BY level, song_id"

DIM_SONGS_SQL = """SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
FROM song_catalog WHERE song_id IS NOT NULL"""

DIM_ARTISTS_SQL = """SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL"""

USER_VERSIONS_SQL = f"""WITH {_PLAYS_SQL}, u AS (SELECT {_USER_ID_SQL} AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level FROM plays)
SELECT DISTINCT * FROM u WHERE user_id IS NOT NULL"""

DIM_USERS_SQL = f"""WITH {_PLAYS_SQL}, u AS (SELECT {_USER_ID_SQL} AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level, ts, sessionId, itemInSession FROM plays)
SELECT DISTINCT user_id, first_name, last_name, gender, level FROM (
  SELECT *, rank() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS r
  FROM u WHERE user_id IS NOT NULL) WHERE r = 1"""

DIM_TIME_SQL = f"""WITH {_PLAYS_SQL}, s AS (SELECT DISTINCT make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000)
       AS start_time FROM plays)
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday FROM s"""

LOG_FILE_MANIFEST_SQL = """SELECT file_path, 'log' AS source, count(*) AS records FROM play_log GROUP BY file_path
UNION ALL SELECT file_path, 'song' AS source, count(*) AS records FROM song_catalog GROUP BY file_path"""

PLAY_KEY_COLLISIONS_SQL = f"""WITH {_PLAYS_SQL}, k AS (SELECT sessionId AS session_id,
       make_timestamp(CAST(floor(ts / 1000) AS BIGINT) * 1000000) AS start_time FROM plays)
SELECT md5(CAST(session_id AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id, session_id,
       start_time, count(*) AS plays
FROM k GROUP BY ALL HAVING count(*) > 1"""

MATCHED_PLAYS_SQL = f"""WITH {_PLAYS_SQL}, p AS (SELECT row_number() OVER () AS rid, * FROM plays),
m AS (SELECT p.rid, min(c.song_id) AS song_id FROM p JOIN song_catalog c ON p.song = c.title
      AND p.artist = c.artist_name AND p.length = c.duration WHERE c.song_id IS NOT NULL GROUP BY p.rid),
a AS (SELECT m.rid, m.song_id, min(c.artist_id) AS artist_id FROM m JOIN p USING (rid) JOIN song_catalog c
      ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration AND c.song_id = m.song_id
      GROUP BY m.rid, m.song_id)
SELECT make_timestamp(p.ts * 1000) AS start_time, CAST(p.sessionId AS INTEGER) AS session_id,
       CAST(p.itemInSession AS INTEGER) AS item_in_session, a.song_id, a.artist_id
FROM p JOIN a USING (rid) WHERE a.artist_id IS NOT NULL"""

STAGED_LOG_EVENTS_SQL = """SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location,
       method, page, registration, sessionId, song, status, ts, userAgent,
       CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS BIGINT) END AS userId,
       file_path FROM play_log"""

def _null_check(name: str, source: str, column: str) -> str:
    return (f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {column} IS NULL) AS observed, "
            f"CAST(0 AS BIGINT) AS expected, count(*) FILTER (WHERE {column} IS NULL) = 0 AS passed FROM {source}")


MUSIC_STAR_CHECKS_SQL = f"""WITH {_PLAYS_SQL},
fact AS (SELECT p.ts, {_USER_ID_SQL.replace('userId', 'p.userId')} AS user_id FROM plays p JOIN song_catalog c
         ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration),
users AS (SELECT DISTINCT {_USER_ID_SQL} AS user_id FROM plays WHERE {_USER_ID_SQL} IS NOT NULL),
songs AS (SELECT DISTINCT song_id FROM song_catalog WHERE song_id IS NOT NULL),
artists AS (SELECT DISTINCT artist_id FROM song_catalog WHERE artist_id IS NOT NULL),
time AS (SELECT DISTINCT ts // 1000 AS start_time FROM plays)
""" + "\nUNION ALL ".join([
    _null_check("staging_events.artist", "play_log", "artist"),
    _null_check("staging_events.song", "play_log", "song"),
    _null_check("staging_events.length", "play_log", "length"),
    _null_check("staging_songs.song_id", "song_catalog", "song_id"),
    _null_check("staging_songs.artist_id", "song_catalog", "artist_id"),
    _null_check("songplays.start_time", "fact", "ts"),
    _null_check("songplays.user_id", "fact", "user_id"),
    _null_check("users.user_id", "users", "user_id"),
    _null_check("songs.song_id", "songs", "song_id"),
    _null_check("artists.artist_id", "artists", "artist_id"),
    _null_check("time.start_time", "time", "start_time"),
])

PLAYS_PER_SESSION_SQL = """SELECT CAST(p.sessionId AS INTEGER) AS session_id, count(*) AS plays,
       count(DISTINCT c.song_id) AS songs
FROM play_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong' GROUP BY p.sessionId"""

NEXT_SONGS_SQL = """WITH pairs AS (
  SELECT song, artist, lead(song) OVER s AS next_song, lead(artist) OVER s AS next_artist, lead(true) OVER s AS followed
  FROM (SELECT DISTINCT * FROM play_log) WHERE page = 'NextSong'
  WINDOW s AS (PARTITION BY sessionId ORDER BY itemInSession NULLS FIRST, ts NULLS FIRST, song NULLS FIRST, artist NULLS FIRST))
SELECT song, artist, next_song, next_artist, count(*) AS times FROM pairs WHERE followed GROUP BY ALL"""

UNMATCHED_SONGS_SQL = """WITH unmatched AS (
  SELECT song, artist, count(*) AS plays FROM play_log WHERE page = 'NextSong' AND NOT EXISTS (
    SELECT 1 FROM song_catalog WHERE title = song AND artist_name = artist AND duration = length) GROUP BY song, artist)
SELECT song, artist, plays, CASE
  WHEN EXISTS (SELECT 1 FROM song_catalog WHERE title = song AND artist_name = artist) THEN 'length'
  WHEN EXISTS (SELECT 1 FROM song_catalog WHERE lower(trim(title)) = lower(trim(song)) AND lower(trim(artist_name)) = lower(trim(artist)))
    THEN 'spelling'
  WHEN EXISTS (SELECT 1 FROM song_catalog WHERE lower(trim(artist_name)) = lower(trim(artist))) THEN 'title'
  ELSE 'artist' END AS reason FROM unmatched"""

CLOSEST_CATALOG_SONGS_SQL = """WITH unmatched AS (
  SELECT song, artist, count(*) AS plays FROM play_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM song_catalog WHERE title = song AND artist_name = artist AND duration = length) GROUP BY song, artist),
texts AS (SELECT song AS t FROM unmatched UNION SELECT artist FROM unmatched UNION SELECT title FROM song_catalog UNION SELECT artist_name FROM song_catalog),
padded AS (SELECT t, '  ' || lower(trim(t, E' \\t\\n\\r\\u00a0')) || '  ' AS p FROM texts WHERE t IS NOT NULL),
grams AS (SELECT t, list_distinct([p[i:i + 2] for i in range(1, length(p) - 1)]) AS g FROM padded),
played AS (SELECT u.*, a.g AS song_g, b.g AS artist_g FROM unmatched u JOIN grams a ON a.t = song JOIN grams b ON b.t = artist),
listed AS (SELECT DISTINCT title, artist_name, a.g AS title_g, b.g AS name_g FROM song_catalog JOIN grams a ON a.t = title JOIN grams b ON b.t = artist_name),
pairs AS (
  SELECT song, artist, plays, title, artist_name, len(list_intersect(song_g, title_g)) AS both_t, len(list_intersect(artist_g, name_g)) AS both_a,
    least(both_t / (len(song_g) + len(title_g) - both_t), both_a / (len(artist_g) + len(name_g) - both_a)) AS similarity
  FROM played JOIN listed ON len(song_g) BETWEEN len(title_g) / 2 AND len(title_g) * 2 AND len(artist_g) BETWEEN len(name_g) / 2 AND len(name_g) * 2)
SELECT song, artist, plays, title, artist_name, similarity FROM pairs WHERE similarity >= 0.5
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY similarity DESC, title, artist_name) = 1"""

ORACLES = {
    "closest_catalog_songs": CLOSEST_CATALOG_SONGS_SQL,
    "next_songs": NEXT_SONGS_SQL,
    "unmatched_songs": UNMATCHED_SONGS_SQL,
    "plays_per_session": PLAYS_PER_SESSION_SQL,
    "music_star_checks": MUSIC_STAR_CHECKS_SQL,
    "staged_log_events": STAGED_LOG_EVENTS_SQL,
    "top_songs": TOP_SONGS_SQL,
    "top_artists": TOP_ARTISTS_SQL,
    "plays_by_level": PLAYS_BY_LEVEL_SQL,
    "plays_by_level_song": PLAYS_BY_LEVEL_SONG_SQL,
    "dim_songs": DIM_SONGS_SQL,
    "dim_artists": DIM_ARTISTS_SQL,
    "dim_users": DIM_USERS_SQL,
    "user_versions": USER_VERSIONS_SQL,
    "dim_time": DIM_TIME_SQL,
    "log_file_manifest": LOG_FILE_MANIFEST_SQL,
    "play_key_collisions": PLAY_KEY_COLLISIONS_SQL,
    "matched_plays": MATCHED_PLAYS_SQL,
}
