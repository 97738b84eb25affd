"""Cleaning jobs over the comments table: one query per step of the text chain.

Each job keeps one row per comments row (repeats kept) and returns the
comment id with the step's output.  ``sanitize_comments`` runs the whole chain
once and stores the cleaned corpus for reuse.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``comments``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.functions import text as tx
from stancegrid.operators import text as textops
from stancegrid.sources import files, tables


# Session setting: the number of partitions that text work is spread over, if it is to be spread at all.
TEXT_PARTITIONS = "stancegrid.text.partitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt to as many partitions as the session's ``stancegrid.text.partitions`` says; unset, unchanged.

    Spark splits large tables well by itself.  The setting helps where a small
    table lies in a single row group and one task would do all the text work.
    """
    partitions = df.sparkSession.conf.get(TEXT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def _comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(tables.comments(spark, base_dir).select("id", "body"))


def normalize_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Escaped line breaks and whitespace runs of each body become one space."""
    return _comments(spark, base_dir).select("id", tx.normalize_whitespace("body").alias("text"))


def strip_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies with links and Markdown link targets deleted."""
    return _comments(spark, base_dir).select("id", tx.strip_links("body").alias("text"))


def normalize_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies with '/r/x' and '/u/x' mentions rewritten to 'r/x' and 'u/x'."""
    return _comments(spark, base_dir).select("id", tx.normalize_mentions("body").alias("text"))


def filter_charset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bodies reduced to the kept ASCII character set."""
    return _comments(spark, base_dir).select("id", tx.filter_charset("body").alias("text"))


def tokenize_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-case word tokens and sentence marks of each body."""
    return _comments(spark, base_dir).select("id", tx.tokens("body").alias("tokens"))


def parsed_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each body joined by single spaces."""
    return textops.parsed_text(_comments(spark, base_dir)).select("id", "parsed")


def unigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-joined word tokens of each body (sentence marks left out)."""
    return textops.ngrams(_comments(spark, base_dir), n=1).select("id", "unigrams")


def bigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-joined 'a_b' pairs of adjacent word tokens of each body, never across a mark."""
    return textops.ngrams(_comments(spark, base_dir), n=2).select("id", "bigrams")


def trigrams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-joined 'a_b_c' runs of three adjacent word tokens of each body, never across a mark."""
    return textops.ngrams(_comments(spark, base_dir), n=3).select("id", "trigrams")


def gram_bags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gram bag (model input) of each body."""
    return textops.gram_bag(_comments(spark, base_dir)).select("id", "grams")


def sanitize_comments(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """Clean the whole corpus once and store it; reruns read the stored table until the comments change."""

    def build() -> DataFrame:
        return textops.sanitize(_comments(spark, base_dir)).select("id", "parsed", "unigrams", "bigrams", "trigrams")

    state = files.state(spark, files.join(base_dir, "comments.parquet"))
    return files.load_or_build(spark, tables.work_dir(spark, base_dir, "cleaned_comments", state), build, refresh)


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``id, tokens`` of every comment with a body, read back from one column of the stored cleaned corpus."""
    corpus = sanitize_comments(spark, base_dir).where(F.col("parsed").isNotNull())
    return corpus.select("id", F.split("parsed", " ").alias("tokens"))


# --------------------------------------------------------------------------- DuckDB statements

_WS = r"regexp_replace(regexp_replace(body, '\\(?:n+|t+)', ' ', 'g'), '[\t-\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g')"
_LINKS = "regexp_replace(" + _WS + r", '\(?(?:https?://|www\.)[^ ]+|\]\([^)]*\)', '', 'g')"
_MENTIONS = "regexp_replace(regexp_replace(" + _LINKS + r", '/(r/[^ ]+)', '\1', 'g'), '/(u/[^ ]+)', '\1', 'g')"
_CHARSET = "regexp_replace(" + _MENTIONS + r""", '[^A-Za-z0-9;.!?,:\\/''" -]', '', 'g')"""
_TOKENS = "regexp_extract_all(lower(" + _CHARSET + r"), '[a-z0-9](?:[^ ]*[a-z0-9])?|[.!?:;,]')"
_MARK = "IN ('.', '!', '?', ':', ';', ',')"

NORMALIZE_WHITESPACE_SQL = f"SELECT id, {_WS} AS text FROM comments"
STRIP_LINKS_SQL = f"SELECT id, {_LINKS} AS text FROM comments"
NORMALIZE_MENTIONS_SQL = f"SELECT id, {_MENTIONS} AS text FROM comments"
FILTER_CHARSET_SQL = f"SELECT id, {_CHARSET} AS text FROM comments"
TOKENS_SQL = f"SELECT id, {_TOKENS} AS tokens FROM comments"

# Token lists of every comment, then the gram lists built from them by position.
# ``{source}`` is a query with a ``body`` column; its other columns are carried along.
GRAM_LISTS_TEMPLATE = f"""
WITH src AS ({{source}}),
t AS (SELECT *, {_TOKENS} AS tk FROM src),
g AS (
  SELECT *,
    list_filter(tk, lambda x: x NOT {_MARK}) AS g1,
    list_filter(list_transform(range(1, len(tk)), lambda i:
      CASE WHEN tk[i] {_MARK} OR tk[i + 1] {_MARK} THEN NULL ELSE tk[i] || '_' || tk[i + 1] END),
      lambda x: x IS NOT NULL) AS g2,
    list_filter(list_transform(range(1, len(tk) - 1), lambda i:
      CASE WHEN tk[i] {_MARK} OR tk[i + 1] {_MARK} OR tk[i + 2] {_MARK} THEN NULL
           ELSE tk[i] || '_' || tk[i + 1] || '_' || tk[i + 2] END),
      lambda x: x IS NOT NULL) AS g3
  FROM t)
"""
_GRAM_LISTS = GRAM_LISTS_TEMPLATE.replace("{source}", "SELECT id, body FROM comments")

# The gram bag of the ``g`` lists above, '' standing in for each empty list.
GRAM_BAG_SQL_EXPR = """CASE WHEN tk IS NULL THEN NULL ELSE list_concat(
         CASE WHEN len(g1) = 0 THEN [''] ELSE g1 END,
         CASE WHEN len(g2) = 0 THEN [''] ELSE g2 END,
         CASE WHEN len(g3) = 0 THEN [''] ELSE g3 END) END"""

PARSED_TEXT_SQL = _GRAM_LISTS + "SELECT id, array_to_string(tk, ' ') AS parsed FROM g"
UNIGRAMS_SQL = _GRAM_LISTS + "SELECT id, array_to_string(g1, ' ') AS unigrams FROM g"
BIGRAMS_SQL = _GRAM_LISTS + "SELECT id, array_to_string(g2, ' ') AS bigrams FROM g"
TRIGRAMS_SQL = _GRAM_LISTS + "SELECT id, array_to_string(g3, ' ') AS trigrams FROM g"
SANITIZE_COMMENTS_SQL = (
    _GRAM_LISTS
    + """SELECT id, array_to_string(tk, ' ') AS parsed, array_to_string(g1, ' ') AS unigrams,
       array_to_string(g2, ' ') AS bigrams, array_to_string(g3, ' ') AS trigrams FROM g"""
)
GRAM_BAGS_SQL = _GRAM_LISTS + f"SELECT id, {GRAM_BAG_SQL_EXPR} AS grams FROM g"
