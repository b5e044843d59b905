"""Zip archives of any size, read where they lie.

An archive's directory lists its members, and each member becomes one partition.  A task opens the archive at its
member and unpacks it as a stream, so no task holds an archive or a whole member in memory.
"""

from __future__ import annotations

import io
import json
import re
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
import pyarrow.csv
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tessera.session import configure
from tessera.sources.files import list_files

LINES = "archive string, member string, line_no bigint, line string"
_BATCH = 10_000
_BLOCK = 16 << 20  # bytes parsed at a time; the longest record a CSV member may hold


@contextmanager
def _open_archive(path: str) -> Iterator[zipfile.ZipFile]:
    filesystem, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))
    with filesystem.open_input_file(name) as raw, zipfile.ZipFile(raw) as archive:
        yield archive


@dataclass
class _Member(InputPartition):
    archive: str
    name: str


class _MemberReader(DataSourceReader):
    def __init__(self, options: dict[str, str], columns: list[str] | None):
        self.archives, self.members = json.loads(options["archives"]), json.loads(options["members"])
        self.encoding, self.columns = options["encoding"], columns

    def partitions(self) -> list[_Member]:
        found = []
        for path in self.archives:
            with _open_archive(path) as archive:
                found += [_Member(path, m.filename) for m in archive.infolist()
                          if not m.is_dir() and any(fnmatchcase(m.filename, pattern) for pattern in self.members)]
        return found

    def read(self, partition: _Member | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no member matches
            return
        with _open_archive(partition.archive) as archive, archive.open(partition.name) as member:
            yield from self._lines(partition, member) if self.columns is None else self._records(member)

    def _records(self, member) -> Iterator[pa.RecordBatch]:
        convert = pyarrow.csv.ConvertOptions(
            include_columns=self.columns, include_missing_columns=True, column_types={c: pa.string() for c in self.columns},
            null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
        yield from pyarrow.csv.open_csv(member, pyarrow.csv.ReadOptions(block_size=_BLOCK, encoding=self.encoding),
                                        pyarrow.csv.ParseOptions(newlines_in_values=True), convert)

    def _lines(self, partition: _Member, member) -> Iterator[pa.RecordBatch]:
        lines, start = io.TextIOWrapper(member, encoding=self.encoding, newline=""), 1
        while batch := [line.rstrip("\r\n") for _, line in zip(range(_BATCH), lines)]:
            size = len(batch)
            yield pa.record_batch([pa.array([partition.archive] * size), pa.array([partition.name] * size),
                                   pa.array(range(start, start + size), pa.int64()), pa.array(batch, pa.string())],
                                  names=["archive", "member", "line_no", "line"])
            start += size


class ZipMembers(DataSource):
    """Members of zip archives as lines, or as the text columns of the schema that the reader is given."""

    @classmethod
    def name(cls) -> str:
        return "zip_members"

    def schema(self) -> str:
        return LINES

    def reader(self, schema: T.StructType) -> DataSourceReader:
        as_lines = self.options["content"] == "lines"
        return _MemberReader(dict(self.options), None if as_lines else schema.names)


def _scan(spark: SparkSession, path: str, members: Sequence[str] | None, encoding: str, content: str):
    configure(spark)
    spark.dataSource.register(ZipMembers)
    archives = [row["path"] for row in list_files(spark, path, "*.zip").select("path").collect()]
    return (spark.read.format("zip_members").option("archives", json.dumps(archives)).option("encoding", encoding)
            .option("members", json.dumps(list(members) if members is not None else ["*"])).option("content", content))


def scan_zip_members(spark: SparkSession, path: str, members: Sequence[str] | None = None, encoding: str = "utf-8") -> DataFrame:
    """Text lines of the members of one zip archive or of all below a folder: archive, member, line_no, line.

    ``members`` are names or patterns such as ``2015/*.csv``; without them all members are read.
    """
    return _scan(spark, path, members, encoding, "lines").load()


def scan_zip_csv(spark: SparkSession, path: str, columns: Sequence[str], members: Sequence[str] | None = None,
                 encoding: str = "utf-8") -> DataFrame:
    """Records of the CSV members of zip archives, all ``columns`` as text, found by the names in each header line.

    Values come back as they were written, white space and line breaks in quotes included.  A field without
    quotes and without text is null, a quoted one is empty text.  Columns that a member lacks are null.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return _scan(spark, path, members, encoding, "csv").schema(schema).load()
