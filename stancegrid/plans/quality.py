"""Data-quality jobs over a folder of tables, and corpus-wide gram sketches.

Jobs that clean data also store their output: deduplicated tables, the
labelling sample, and clean/quarantine splits (one write partitioned by
``status``, so the rows are classified once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.functions import text as tx
from stancegrid.operators import quality
from stancegrid.operators import text as textops
from stancegrid.plans import cleaning
from stancegrid.sources import files, tables


def _write_version(spark: SparkSession, df: DataFrame, folder: str, partition_by: str | None = None) -> str:
    path = files.next_version_path(spark, folder)
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def dedupe_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest captured version of every comment id; stored as the deduplicated comments table."""
    latest = quality.latest_rows(tables.comments(spark, base_dir))
    path = _write_version(spark, latest, tables.work_dir(spark, base_dir, "dedupe", "comments"))
    return files.read_parquet(spark, path)


def dedupe_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest captured version of every story id; stored as the deduplicated stories table."""
    latest = quality.latest_rows(tables.submissions(spark, base_dir))
    path = _write_version(spark, latest, tables.work_dir(spark, base_dir, "dedupe", "submissions"))
    return files.read_parquet(spark, path)


def purge_deleted_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comments row whose comment was not deleted or removed later, in any of its captures.

    The purged rows are stored as ``comments.parquet`` of a table folder of their own,
    with the cleaned corpus of the same rows beside them, so that jobs can
    go on from there.  The tables they were made from stay as they are, for their
    owner to delete.
    """
    out = files.next_version_path(spark, tables.work_dir(spark, base_dir, "purged"))
    # Written first, the ids have a known size: few are broadcast, many are not.
    files.write_parquet(quality.withdrawn_ids(tables.comments(spark, base_dir)), files.join(out, "withdrawn.parquet"))
    withdrawn = tables.read_table(spark, out, "withdrawn")
    corpus = cleaning.sanitize_comments(spark, base_dir)
    files.write_parquet(corpus.join(withdrawn, "id", "left_anti"), files.join(out, "cleaned_comments.parquet"))
    comments = tables.comments(spark, base_dir)
    files.write_parquet(comments.join(withdrawn, "id", "left_anti"), files.join(out, "comments.parquet"))
    files.mark_complete(spark, out)
    return tables.comments(spark, out)


def _split_clean(spark: SparkSession, classified: DataFrame, folder: str) -> str:
    status = F.when(F.col("problem").isNull(), "clean").otherwise("quarantine")
    return _write_version(spark, classified.withColumn("status", status), folder, "status")


def validate_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comment rows the sentiment jobs would lose, with the reason; clean rows are stored apart."""
    classified = quality.classify_comments(tables.comments(spark, base_dir), tables.submissions(spark, base_dir))
    path = _split_clean(spark, classified, tables.work_dir(spark, base_dir, "validated", "comments"))
    quarantined = files.read_parquet(spark, path).where(F.col("status") == "quarantine")
    return quarantined.select("id", "link_id", "problem")


def validate_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand labels unusable for training, with the reason; clean rows are stored apart."""
    classified = quality.classify_annotations(tables.annotations(spark, base_dir), tables.comments(spark, base_dir))
    path = _split_clean(spark, classified, tables.work_dir(spark, base_dir, "validated", "annotations"))
    quarantined = files.read_parquet(spark, path).where(F.col("status") == "quarantine")
    return quarantined.select("input_id", "labeldjt", "problem")


def daily_comment_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct ids and exact repeats per UTC day."""
    return quality.daily_volume(tables.comments(spark, base_dir))


def labelled_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the hand labels on comments labelled more than once, per target."""
    return quality.labelled_agreement(tables.annotations(spark, base_dir))


def label_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per target column and label value, NULL and out-of-range values included."""
    return quality.label_class_counts(tables.annotations(spark, base_dir))


def labelling_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A repeatable ~1% sample of unlabelled comment ids, stored for the labellers."""
    sample = quality.labelling_sample(tables.comments(spark, base_dir), tables.annotations(spark, base_dir))
    path = _write_version(spark, sample, tables.work_dir(spark, base_dir, "labelling_sample"))
    return files.read_parquet(spark, path)


def approx_distinct_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct non-empty grams over all comment bodies."""
    corpus = cleaning.stored_tokens(spark, base_dir)
    grams = F.concat(*[tx.ngram_array("tokens", n) for n in (1, 2, 3)])
    return quality.approx_distinct(textops.explode_grams(corpus.select(grams.alias("grams")), keep_empty=False), "gram")


def approx_top_grams(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 non-empty grams found in the most comment rows, with their row counts."""
    return quality.top_grams(cleaning.stored_tokens(spark, base_dir), 100)


# --------------------------------------------------------------------------- DuckDB statements
# The same results in DuckDB SQL over views named after the input tables.

_COMMENT_ORDER = (
    "retrieved_on DESC NULLS LAST, score DESC NULLS LAST, body DESC NULLS LAST, author DESC NULLS LAST, "
    "author_flair_text DESC NULLS LAST, link_id DESC NULLS LAST, parent_id DESC NULLS LAST, "
    "created_utc DESC NULLS LAST, controversiality DESC NULLS LAST, gilded DESC NULLS LAST, "
    "edited_utc DESC NULLS LAST, distinguished DESC NULLS LAST, stickied DESC NULLS LAST, community DESC NULLS LAST"
)
_SUBMISSION_ORDER = (
    "retrieved_on DESC NULLS LAST, score DESC NULLS LAST, title DESC NULLS LAST, created_utc DESC NULLS LAST, "
    "author DESC NULLS LAST, domain DESC NULLS LAST, url DESC NULLS LAST, selftext DESC NULLS LAST, "
    "num_comments DESC NULLS LAST, over_18 DESC NULLS LAST, community DESC NULLS LAST"
)

DEDUPE_COMMENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_COMMENT_ORDER}) AS rn FROM comments)
WHERE rn = 1"""

PURGE_DELETED_COMMENTS_SQL = f"""
SELECT * FROM comments WHERE id NOT IN (
  SELECT id FROM ({DEDUPE_COMMENTS_SQL}) WHERE id IS NOT NULL AND body IN ('[deleted]', '[removed]'))"""

DEDUPE_SUBMISSIONS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SUBMISSION_ORDER}) AS rn FROM submissions)
WHERE rn = 1"""

VALIDATE_COMMENTS_SQL = """
SELECT id, link_id, problem FROM (
  SELECT c.id, c.link_id,
    CASE WHEN c.body IS NULL THEN 'null_body'
         WHEN c.link_id IS NULL OR NOT regexp_full_match(c.link_id, 't3_[a-z0-9]+') THEN 'bad_link'
         WHEN NOT EXISTS (SELECT 1 FROM submissions s WHERE s.id = substr(c.link_id, 4)) THEN 'orphan_story'
    END AS problem
  FROM comments c)
WHERE problem IS NOT NULL"""

VALIDATE_ANNOTATIONS_SQL = """
WITH r AS (
  SELECT input_id, min(labeldjt) AS lo, max(labeldjt) AS hi
  FROM annotations WHERE labeldjt IN (-1, 0, 1) GROUP BY input_id)
SELECT input_id, labeldjt, problem FROM (
  SELECT a.input_id, a.labeldjt,
    CASE WHEN NOT EXISTS (SELECT 1 FROM comments c WHERE c.id = a.input_id) THEN 'unknown_comment'
         WHEN a.labeldjt IS NULL OR a.labeldjt NOT IN (-1, 0, 1) THEN 'bad_label'
         WHEN r.lo <> r.hi THEN 'conflict'
    END AS problem
  FROM annotations a LEFT JOIN r ON r.input_id = a.input_id)
WHERE problem IS NOT NULL"""

DAILY_COMMENT_VOLUME_SQL = """
WITH d AS (SELECT *, DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day FROM comments),
distinct_rows AS (SELECT day, count(*) AS n FROM (SELECT DISTINCT * FROM d) GROUP BY day)
SELECT d.day, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT d.id) AS BIGINT) AS distinct_ids,
       CAST(count(*) - any_value(x.n) AS BIGINT) AS repeated_rows
FROM d JOIN distinct_rows x ON x.day = d.day GROUP BY d.day"""

LABEL_CLASS_COUNTS_SQL = """
SELECT 'labeldem' AS target, labeldem AS label, CAST(count(*) AS BIGINT) AS rows FROM annotations GROUP BY labeldem
UNION ALL
SELECT 'labelgop', labelgop, CAST(count(*) AS BIGINT) FROM annotations GROUP BY labelgop
UNION ALL
SELECT 'labeldjt', labeldjt, CAST(count(*) AS BIGINT) FROM annotations GROUP BY labeldjt"""
