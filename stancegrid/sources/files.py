"""Readers and writers for the formats the sentiment jobs meet.

* raw dumps: JSON Lines (bzip2 or plain, picked by file extension) and headed CSV
* staged tables and predictions: Parquet
* reports: a folder holding one headed CSV file, quoted so that free text survives

Stored tables are kept as numbered versions (``<path>/v=000001``).  A rebuild
writes the next version instead of deleting the old one, a reader takes the
newest version that finished (it has a ``_SUCCESS`` marker), and a job that died
half-way leaves a version nobody reads.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A version folder: its number, then a suffix unique to the writer, so two
# jobs building the same table at once never write into one folder.
_VERSION_DIR = re.compile(r"^v=(\d+)(?:-[0-9a-f]+)?$")

# Marks a version that replaces all parts of its table before it.
WHOLE = "_WHOLE"


# --------------------------------------------------------------------------- paths


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, str, bool]]:
    """``(name, full path, is folder)`` of every entry directly under ``path``."""
    p, fs = _hadoop_path(spark, path)
    return [(s.getPath().getName(), s.getPath().toString(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the file or folder exists.  Errors other than absence are raised."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def state(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of all files at ``path``; it changes when any of them does."""
    p, fs = _hadoop_path(spark, path)
    found, listing = [], fs.listFiles(p, True)
    while listing.hasNext():
        file = listing.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:12]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if a Spark job finished writing the folder (it holds ``_SUCCESS``)."""
    return path_exists(spark, join(path, "_SUCCESS"))


def mark_complete(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> None:
    """Write the ``_SUCCESS`` marker of a folder filled by several writes, or another ``marker``."""
    p, fs = _hadoop_path(spark, join(path, marker))
    fs.create(p, True).close()


def join(base: str, *parts: str) -> str:
    """Join path parts with '/', keeping any URI scheme of the base."""
    out = base.rstrip("/")
    for part in parts:
        out = out + "/" + part.strip("/")
    return out


def _versions(spark: SparkSession, path: str, complete_only: bool) -> list[tuple[int, str]]:
    if not path_exists(spark, path):
        return []
    found = []
    for name, full, is_dir in list_children(spark, path):
        m = _VERSION_DIR.match(name)
        if m and is_dir and (not complete_only or is_complete(spark, full)):
            found.append((int(m.group(1)), name))
    return sorted(found)


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the finished versions stored under ``path``, ascending."""
    return [n for n, _ in _versions(spark, path, complete_only=True)]


def version_paths(spark: SparkSession, path: str) -> dict[int, str]:
    """Folders of the finished versions stored under ``path`` by number, ascending."""
    return {number: join(path, name) for number, name in _versions(spark, path, complete_only=True)}


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version, or None if there is none."""
    versions = _versions(spark, path, complete_only=True)
    return join(path, versions[-1][1]) if versions else None


def table_parts(spark: SparkSession, path: str) -> list[str]:
    """Folders of a table stored in parts: of the finished versions, the last one marked whole and those after it."""
    parts = []
    for part in reversed(version_paths(spark, path).values()):
        parts.append(part)
        if path_exists(spark, join(part, WHOLE)):
            break
    return parts[::-1]


def next_version_path(spark: SparkSession, path: str) -> str:
    """Folder for a new version, numbered after every version ever started."""
    versions = _versions(spark, path, complete_only=False)
    number = versions[-1][0] + 1 if versions else 1
    return join(path, f"v={number:06d}-{uuid.uuid4().hex[:8]}")


# --------------------------------------------------------------------------- readers


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a schema, only its columns are read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, fail_on_bad_lines: bool = True) -> DataFrame:
    """Read JSON Lines; compression is taken from the file extension (.bz2, .gz, ...).

    With a schema nothing is inferred; keys outside the schema are ignored and
    absent keys read as NULL.  A line that is not valid JSON fails the job
    (``fail_on_bad_lines``) or, otherwise, keeps its text in ``_corrupt_record``
    so the caller can quarantine it.
    """
    reader = spark.read
    if schema is not None:
        if not fail_on_bad_lines:
            schema = T.StructType(list(schema.fields) + [T.StructField("_corrupt_record", T.StringType())])
        reader = reader.schema(schema)
    mode = "FAILFAST" if fail_on_bad_lines else "PERMISSIVE"
    return reader.option("mode", mode).json(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = True,
    multi_line: bool = True,
    by_name: bool = True,
) -> DataFrame:
    """Read headed CSV.  Quoted fields may hold commas, doubled quotes and, with ``multi_line``, newlines.

    With a header, the schema's columns are found by name, in any order; a
    missing one is an error and further ones are left out.  That reads the header
    first, which ``by_name=False`` saves where the columns are known to be in order.  Files without
    newlines in fields should be read with ``multi_line=False``, which lets
    several tasks share a file.

    An empty unquoted field reads as NULL and a quoted empty field ``""`` as
    the empty string.  (The parser yields NULL for the first and the empty
    string for the second; the null marker is set to a NUL character so that
    the empty string is not turned into NULL afterwards.)  Without a schema the
    types are inferred, which costs an extra pass over the data.
    """
    reader = (
        spark.read.option("header", header)
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("mode", "FAILFAST")
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if not header or not by_name:
        return reader.schema(schema).csv(path)
    in_file = reader.csv(path).columns
    if missing := [name for name in schema.names if name not in in_file]:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {', '.join(in_file)}")
    as_stored = [schema[name] if name in schema.names else T.StructField(name, T.StringType()) for name in in_file]
    return reader.schema(T.StructType(as_stored)).csv(path).select(*schema.names)


# --------------------------------------------------------------------------- writers


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write an unpartitioned Parquet table; by default fail if the path exists."""
    df.write.mode(mode).parquet(path)


def write_whole(df: DataFrame, path: str) -> None:
    """Write a new Parquet table that appears under ``path`` only once it is finished.

    A write that stops leaves nothing at ``path``, so that the next run starts it anew.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    unfinished = join(parent, f"_unfinished-{uuid.uuid4().hex[:12]}-{name}")
    write_parquet(df, unfinished)
    source, fs = _hadoop_path(spark, unfinished)
    if path_exists(spark, path) or not fs.rename(source, _hadoop_path(spark, path)[0]):
        raise FileExistsError(f"{path} was written by another run; the copy of this one is {unfinished}")


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int, **options: str) -> None:
    """Write a Parquet table whose rows lie in numbered buckets by a hash of ``keys``; see ``read_bucketed``.

    Rows are brought together by bucket first, so that there are few files.  A
    bucket with a frequent key is written by several tasks, as several files.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    together = df.hint("rebalance", buckets, *keys)
    together.write.options(**options).bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the catalog forgets the name; the files stay


def read_bucketed(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], buckets: int) -> DataFrame:
    """Read a table of ``write_bucketed`` so that joins and groups by all its keys need no shuffle of it."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by, place = ", ".join(f"`{key}`" for key in keys), path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def write_json(df: DataFrame, path: str, compression: str | None = "bzip2", mode: str = "error") -> None:
    """Write JSON Lines, bzip2-compressed by default (splittable on read)."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write headed CSV that ``read_csv`` reads back unchanged."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_report(
    df: DataFrame, path: str, mode: str = "error", order_by: list | None = None, single_file: bool = True
) -> None:
    """Write a report as a folder of headed CSV: one data file, or one per partition.

    A single file suits reports whose size is bounded (a day, state or top-k
    list); the data is moved to one partition with a shuffle (not
    ``coalesce``), so the aggregation upstream keeps its parallelism.  A report
    that grows with the data (one row per story) should pass
    ``single_file=False`` and keep its partitions.  Inner quotes are doubled
    and text is written untrimmed.  An existing folder makes the write fail
    unless ``mode='overwrite'`` is given.
    """
    out = df.repartition(1) if single_file else df
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    write_csv(out, path, mode=mode)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a report written by ``write_report``, whose columns ``schema`` gives in order."""
    return read_csv(spark, path, schema=schema, header=True, by_name=False)


# --------------------------------------------------------------------------- stores


def load_or_build(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Reuse the newest stored version of a Parquet table, or build and store it.

    Only the absence of a finished version triggers a build; any other failure
    surfaces.  ``refresh`` builds a new version even when one exists.  The result
    is always read back from storage, so later plans start from the stored
    table instead of recomputing its lineage.
    """
    current = None if refresh else latest_version_path(spark, path)
    if current is None:
        current = next_version_path(spark, path)
        write_parquet(build(), current)
    return read_parquet(spark, current, schema)
