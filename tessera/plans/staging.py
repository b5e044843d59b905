"""Load raw JSON records into declared staging tables and report what doesn't fit.

Records come with the path of their file.  Fields are read as text, log fields by an ordered list of
paths and song fields by name, and held against their declared types.  A record with a refused value goes
to quarantine with its raw text; all others are written to a typed table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numeric import INTEGER_LITERAL
from tessera.functions.text import strip
from tessera.schemas import PLAY_LOG, SONG_CATALOG
from tessera.sources.sinks import write_parquet

MAX_BYTES = 256
MAX_NUMBER = 1e18
_INTEGERS = {"itemInSession": "int", "sessionId": "int", "status": "int", "userId": "int", "num_songs": "int", "year": "int", "ts": "bigint"}


def _staging_type(field: T.StructField) -> str:
    return _INTEGERS.get(field.name, field.dataType.simpleString())


def _refusal(text: Column, type_name: str) -> Column:
    """Why a value doesn't load, null if it does."""
    if type_name == "string":
        return F.when(F.octet_length(text) > MAX_BYTES, "too long")
    if type_name == "double":
        number = text.try_cast("double")
        finite = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))
        return F.when(text.isNull(), None).when(~finite, "not a number").when(F.abs(number) >= MAX_NUMBER, "out of range")
    return F.when(text.isNull(), None).when(~text.rlike(INTEGER_LITERAL), "not a number").when(text.try_cast(type_name).isNull(), "out of range")


def log_fields(records: DataFrame) -> DataFrame:
    """The log's fields as text, taken by their paths in declared order."""
    names = [f.name for f in PLAY_LOG if f.name != "file_path"]
    return records.select("file_path", "record", F.json_tuple("record", *names).alias(*names))


def song_fields(records: DataFrame) -> DataFrame:
    """The catalogue's fields as text, read by name."""
    schema = ", ".join(f"{f.name} string" for f in SONG_CATALOG if f.name != "file_path")
    return records.select("file_path", "record", F.inline(F.array(F.from_json("record", schema))))  # inline: parsed once, not per field


def stage_records(records: DataFrame, read_fields: Callable[[DataFrame], DataFrame], declared: T.StructType, output: str) -> DataFrame:
    """Write ``accepted`` and ``quarantine`` tables under ``output``; return the refused values per file.

    ``records`` holds ``file_path`` and ``record``, the raw JSON text.  Null always loads; an empty number in
    text form loads as null.
    """
    types = {f.name: _staging_type(f) for f in declared if f.name != "file_path"}
    converted = {f.name for f in declared if isinstance(f.dataType, T.StringType) and types.get(f.name) != "string"}
    texts = {n: F.nullif(strip(n), F.lit("")) if n in converted else F.col(n) for n in types}
    refused = F.filter(F.array(*[F.struct(F.lit(n).alias("field"), _refusal(texts[n], t).alias("reason")) for n, t in types.items()]),
                       lambda r: r["reason"].isNotNull())
    judged = read_fields(records).withColumn("refused", refused)
    write_parquet(judged.where(F.size("refused") == 0).select("file_path", *[texts[n].try_cast(t).alias(n) for n, t in types.items()]), f"{output}/accepted")
    write_parquet(judged.where(F.size("refused") > 0).select("file_path", "record", "refused"), f"{output}/quarantine")
    quarantine = records.sparkSession.read.parquet(f"{output}/quarantine")
    return (quarantine.select("file_path", F.inline("refused")).groupBy("file_path", "field", "reason")
            .agg(F.count(F.lit(1)).alias("refused")))


def staging_load_errors(log_records: DataFrame, song_records: DataFrame, output: str) -> DataFrame:
    """Stage log and song records; refused values per source, file, field and reason."""
    log = stage_records(log_records, log_fields, PLAY_LOG, f"{output}/log").select(F.lit("log").alias("source"), "*")
    songs = stage_records(song_records, song_fields, SONG_CATALOG, f"{output}/song").select(F.lit("song").alias("source"), "*")
    return log.unionByName(songs)
