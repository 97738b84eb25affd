"""Row-level jobs over a folder of tables: labelled pairs, targets and the scoring filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancegrid.constants import US_STATES
from stancegrid.functions import columns as C
from stancegrid.operators import filters
from stancegrid.plans import prepare
from stancegrid.sources import tables


def labelled_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every comment row paired with every hand label of its id."""
    return prepare.labelled_comments(tables.comments(spark, base_dir), tables.annotations(spark, base_dir))


def one_vs_rest_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three-way label of each annotation row as two 0/1 training targets."""
    return filters.one_vs_rest(tables.annotations(spark, base_dir)).select("input_id", "pos_target", "neg_target")


def drop_sarcasm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments without the sarcasm marker (and with a body)."""
    return filters.drop_sarcasm(tables.comments(spark, base_dir).select("id", "body"))


def drop_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments that do not open with an escaped quotation (and have a body)."""
    return filters.drop_quotes(tables.comments(spark, base_dir).select("id", "body"))


def state_flair_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments whose flair is exactly a US state name or District of Columbia."""
    return filters.filter_states(tables.comments(spark, base_dir).select("id", "author_flair_text"))


def scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoreable comments joined to their stories, with the report columns and the body."""
    rows = prepare.scoring_rows(tables.comments(spark, base_dir), tables.submissions(spark, base_dir))
    return rows.select(
        "id", "body", "created_utc", "author_flair_text", "title", "submission_score", "comments_score"
    )


def story_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each comment's link and the story key derived from it (every prefix removed)."""
    comments = tables.comments(spark, base_dir)
    return comments.select("id", "link_id", C.submission_key("link_id").alias("story_key"))


def comment_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each comment's UTC calendar day as 'yyyy-MM-dd' text, whatever the session time zone."""
    comments = tables.comments(spark, base_dir)
    return comments.select("id", "created_utc", C.epoch_to_day("created_utc").alias("day"))


# --------------------------------------------------------------------------- DuckDB statements

_STATE_LIST = ", ".join(f"'{s}'" for s in US_STATES)

LABELLED_COMMENTS_SQL = """
SELECT a.input_id, c.body, a.labeldem, a.labelgop, a.labeldjt
FROM comments c JOIN annotations a ON c.id = a.input_id"""

ONE_VS_REST_LABELS_SQL = """
SELECT input_id, CASE WHEN labeldjt = 1 THEN 1 ELSE 0 END AS pos_target,
       CASE WHEN labeldjt = -1 THEN 1 ELSE 0 END AS neg_target
FROM annotations"""

DROP_SARCASM_SQL = "SELECT id, body FROM comments WHERE body IS NOT NULL AND NOT contains(body, '/s')"

DROP_QUOTES_SQL = "SELECT id, body FROM comments WHERE body IS NOT NULL AND NOT starts_with(body, '&gt')"

STATE_FLAIR_COMMENTS_SQL = f"SELECT id, author_flair_text FROM comments WHERE author_flair_text IN ({_STATE_LIST})"

SCORING_ROWS_SQL = """
SELECT c.link_id AS id, c.body, c.created_utc, c.author_flair_text, s.title,
       s.score AS submission_score, c.score AS comments_score
FROM comments c JOIN submissions s ON replace(c.link_id, 't3_', '') = s.id
WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')"""

STORY_KEYS_SQL = "SELECT id, link_id, replace(link_id, 't3_', '') AS story_key FROM comments"

COMMENT_DAYS_SQL = """
SELECT id, created_utc, CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS VARCHAR) AS day
FROM comments"""
