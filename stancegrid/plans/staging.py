"""Staging raw dumps as Parquet, merging re-crawled comment batches, and report files.

Raw inputs arrive as bzip2 JSON Lines (comments, stories) and a headed CSV
(hand labels).  Staging reads each with its explicit schema and stores it
unchanged as a Parquet table, once: later runs read the stored tables, and
only an explicit refresh stages again (as a new version, never deleting the
old one).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stancegrid.functions import columns as C
from stancegrid.operators import quality
from stancegrid.sources import files, tables
from stancegrid.sources.schemas import ANNOTATIONS_CSV_SCHEMA, COMMENTS_SCHEMA, SUBMISSIONS_SCHEMA


def read_comments_dump(spark: SparkSession, path: str) -> DataFrame:
    """Comment dump (JSON Lines, any Hadoop codec by extension) with the fixed schema."""
    return files.read_json(spark, path, COMMENTS_SCHEMA)


def read_submissions_dump(spark: SparkSession, path: str) -> DataFrame:
    """Story dump (JSON Lines) with the fixed schema."""
    return files.read_json(spark, path, SUBMISSIONS_SCHEMA)


def read_annotations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Hand labels from a headed CSV: text id, 32-bit labels, empty fields NULL, nothing trimmed."""
    return files.read_csv(spark, path, ANNOTATIONS_CSV_SCHEMA, multi_line=False).withColumnRenamed("Input_id", "input_id")


def write_annotations_csv(df: DataFrame, path: str) -> None:
    """Hand labels as the headed CSV the labelling tool exchanges (header ``Input_id,...``)."""
    files.write_csv(df.select(F.col("input_id").alias("Input_id"), "labeldem", "labelgop", "labeldjt"), path)


SOURCES = {
    "comments": read_comments_dump,
    "submissions": read_submissions_dump,
    "annotations": read_annotations_csv,
}


def stage_raw_inputs(
    spark: SparkSession, sources: dict[str, str], out_dir: str, refresh: bool = False
) -> dict[str, DataFrame]:
    """Stage each raw source (``name -> path``) as a Parquet table under ``out_dir/name``.

    A stored table is reused unless ``refresh``; only a missing table is built.
    """
    staged = {}
    for name, path in sources.items():
        reader = SOURCES[name]
        staged[name] = files.load_or_build(
            spark, files.join(out_dir, name), lambda reader=reader, path=path: reader(spark, path), refresh
        )
    return staged


def staged_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` of staged tables, counted by Spark."""
    counts = [df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows")) for name, df in staged.items()]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


# A merged table is rewritten once for this many batches.
COMPACT_EVERY = 32


def merge_comment_batch(spark: SparkSession, batch: DataFrame, table_dir: str, compact_every: int = COMPACT_EVERY) -> str:
    """Merge one batch of comment rows into the staged table, keeping the latest version per id.

    A batch is stored by itself, and readers take the latest version of each id
    over the batches since the table was last compacted.  So a merge costs as much
    as its batch, merging a batch twice changes nothing and order does not matter.
    Batches of one table must be merged one after the other.  Returns the batch's folder.
    """
    path = files.next_version_path(spark, files.join(table_dir, "batches"))
    files.write_parquet(quality.latest_per_key(batch.select(*COMMENTS_SCHEMA.fieldNames())), path)
    if len(_merged_parts(spark, table_dir)) > compact_every:
        compact_comments(spark, table_dir)
    return path


def _merged_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders that together hold the merged table: the last compacted one and the batches after it."""
    batches = files.version_paths(spark, files.join(table_dir, "batches"))
    # A compacted table lies in a folder named for the last batch in it.
    folder = files.join(table_dir, "compacted")
    found = files.list_children(spark, folder) if files.path_exists(spark, folder) else []
    last = max((name for name, full, _ in found if files.is_complete(spark, full)), default=None)
    upto = int(last.split("-")[1]) if last else 0
    return ([files.join(folder, last)] if last else []) + [path for number, path in batches.items() if number > upto]


def compact_comments(spark: SparkSession, table_dir: str) -> None:
    """Store the merged table as one, so that readers no longer compare the batches in it."""
    last = max(files.version_paths(spark, files.join(table_dir, "batches")))
    name = f"upto-{last:06d}-{uuid.uuid4().hex[:8]}"
    files.write_parquet(read_merged_comments(spark, table_dir), files.join(table_dir, "compacted", name))


def read_merged_comments(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of every comment id merged so far."""
    parts = _merged_parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], COMMENTS_SCHEMA)
    rows = spark.read.schema(COMMENTS_SCHEMA).parquet(*parts)
    return rows if len(parts) == 1 else quality.latest_per_key(rows)


# --------------------------------------------------------------------------- tables arranged by story


def write_by_story(comments: DataFrame, submissions: DataFrame, path: str, parts: int | None = None) -> None:
    """Store both tables in numbered parts by story, so that joins by story move neither of them.

    All rows and columns stay; comments get the id of their story in ``story``.  There
    are as many ``parts`` as the session's shuffles have, unless given.  All comments of a story lie in one part,
    which a join reads in one task, so a part should hold more than the largest story.
    """
    parts = parts or int(comments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = comments.withColumn("story", C.submission_key("link_id"))
    files.write_bucketed(keyed, files.join(path, f"comments-{parts}"), ["story"], parts)
    files.write_bucketed(submissions, files.join(path, f"submissions-{parts}"), ["id"], parts)


def read_by_story(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, int]:
    """The comments, with ``story``, and stories of ``write_by_story``, and their number of parts."""
    folders = {name.split("-")[0]: (full, int(name.split("-")[1])) for name, full, _ in files.list_children(spark, path) if "-" in name}
    (comments, parts), (submissions, _) = folders["comments"], folders["submissions"]
    keyed = StructType([*COMMENTS_SCHEMA, StructField("story", StringType())])
    return (
        files.read_bucketed(spark, comments, keyed, ["story"], parts),
        files.read_bucketed(spark, submissions, SUBMISSIONS_SCHEMA, ["id"], parts),
        parts,
    )


# --------------------------------------------------------------------------- queries over a folder


def store_by_story(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store comments and stories by story; one row per story with its part and its rows in both tables."""
    path = files.next_version_path(spark, tables.work_dir(spark, base_dir, "by_story"))
    write_by_story(tables.comments(spark, base_dir), tables.submissions(spark, base_dir), path)
    files.mark_complete(spark, path)
    comments, submissions, parts = read_by_story(spark, path)
    comment_rows = comments.groupBy("story").agg(F.count(F.lit(1)).alias("comment_rows"))
    story_rows = submissions.groupBy(F.col("id").alias("story")).agg(F.count(F.lit(1)).alias("story_rows"))
    counts = comment_rows.join(story_rows, "story", "full").fillna(0, ["comment_rows", "story_rows"])
    # Spark numbers buckets by this hash.
    return counts.select("story", F.pmod(F.hash("story"), F.lit(parts)).alias("part"), "comment_rows", "story_rows")


def parquet_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored comments table read with its fixed schema."""
    return files.read_parquet(spark, files.join(base_dir, "comments.parquet"), COMMENTS_SCHEMA)


def parquet_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stories table written as a new stored Parquet version and read back unchanged."""
    path = files.next_version_path(spark, tables.work_dir(spark, base_dir, "stored", "submissions"))
    files.write_parquet(tables.submissions(spark, base_dir), path)
    return files.read_parquet(spark, path, SUBMISSIONS_SCHEMA)


def report_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stories (id, title, score) written as a one-file CSV report and read back."""
    stories = tables.submissions(spark, base_dir).select("id", "title", "score")
    path = files.next_version_path(spark, tables.work_dir(spark, base_dir, "reports", "stories"))
    files.write_report(stories, path)
    return files.read_report(spark, path, "id STRING, title STRING, score BIGINT")


REPORT_CSV_ROUNDTRIP_SQL = "SELECT id, title, score FROM submissions"
PARQUET_SCAN_SQL = "SELECT * FROM comments"
STORY_ROWS_SQL = """
SELECT coalesce(c.story, s.story) AS story, coalesce(comment_rows, 0) AS comment_rows, coalesce(story_rows, 0) AS story_rows
FROM (SELECT replace(link_id, 't3_', '') AS story, count(*) AS comment_rows FROM comments GROUP BY 1) c
FULL JOIN (SELECT id AS story, count(*) AS story_rows FROM submissions GROUP BY 1) s ON c.story = s.story"""
PARQUET_SINK_SQL = "SELECT * FROM submissions"
