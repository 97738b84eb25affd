"""The Spark SQL surface: tables as views and the cleaning chain as SQL functions.

``register_views`` exposes DataFrames to ``spark.sql``; ``register_functions``
defines SQL functions whose bodies are plain SQL expressions (no Python
worker), so they are inlined into the plan and optimised like any built-in:

* ``comment_tokens(text)``   -- cleaned lower-case tokens and sentence marks
* ``gram_bag(tokens)``       -- unigrams, bigrams and trigrams of a token array
* ``sanitize(text)``         -- ``gram_bag(comment_tokens(text))``, the model input
* ``in_states(flair)``       -- true for an exact US state name or District of Columbia; NULL gives false
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancegrid.constants import US_STATES
from stancegrid.functions import text as tx
from stancegrid.plans.cleaning import spread
from stancegrid.sources import tables


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


_MARKS = ", ".join(_sql_string(m) for m in tx.SENTENCE_MARKS)
_STATES = ", ".join(_sql_string(s) for s in US_STATES)

TOKENS_BODY = f"""regexp_extract_all(lower(
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(regexp_replace(text, {_sql_string(tx.ESCAPED_BREAK)}, ' '), {_sql_string(tx.WHITESPACE_RUN)}, ' '),
          {_sql_string(tx.LINK)}, ''),
        {_sql_string(tx.COMMUNITY_MENTION)}, '$1'),
      {_sql_string(tx.USER_MENTION)}, '$1'),
    {_sql_string(tx.OUTSIDE_CHARSET)}, '')), {_sql_string(tx.TOKEN)}, 0)"""

_UNI = f"filter(t, x -> NOT x IN ({_MARKS}))"
_BI = f"""filter(zip_with(slice(t, 1, greatest(size(t) - 1, 0)), slice(t, 2, greatest(size(t) - 1, 0)),
    (x, y) -> CASE WHEN NOT x IN ({_MARKS}) AND NOT y IN ({_MARKS}) THEN concat_ws('_', x, y) END),
  g -> g IS NOT NULL)"""
_TRI = f"""filter(zip_with(
    zip_with(slice(t, 1, greatest(size(t) - 2, 0)), slice(t, 2, greatest(size(t) - 2, 0)), (x, y) -> array(x, y)),
    slice(t, 3, greatest(size(t) - 2, 0)),
    (xy, z) -> CASE WHEN NOT xy[0] IN ({_MARKS}) AND NOT xy[1] IN ({_MARKS}) AND NOT z IN ({_MARKS})
                    THEN concat_ws('_', xy[0], xy[1], z) END),
  g -> g IS NOT NULL)"""


def _or_empty_gram(grams: str) -> str:
    # An empty gram list counts as one empty gram, as when splitting '' on ' '.
    return f"CASE WHEN size({grams}) = 0 THEN array('') ELSE {grams} END"


GRAM_BAG_BODY = (
    "CASE WHEN t IS NULL THEN NULL ELSE concat("
    + ", ".join(_or_empty_gram(g) for g in (_UNI, _BI, _TRI))
    + ") END"
)


def register_functions(spark: SparkSession) -> None:
    """Define the SQL functions of this module for the session."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION comment_tokens(text STRING) RETURNS ARRAY<STRING> RETURN {TOKENS_BODY}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION gram_bag(t ARRAY<STRING>) RETURNS ARRAY<STRING> RETURN {GRAM_BAG_BODY}")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION sanitize(text STRING) RETURNS ARRAY<STRING> "
        "RETURN gram_bag(comment_tokens(text))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION in_states(flair STRING) RETURNS BOOLEAN "
        f"RETURN coalesce(flair IN ({_STATES}), false)"
    )


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Expose each DataFrame to SQL under its keyword name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def register_tables(spark: SparkSession, base_dir: str) -> None:
    """The four input tables of a folder as views, plus the SQL functions.

    The comments view is spread over the cluster's cores when the table
    arrives in fewer splits, since SQL over it usually cleans text.
    """
    register_views(
        spark,
        comments=spread(tables.comments(spark, base_dir)),
        submissions=tables.submissions(spark, base_dir),
        annotations=tables.annotations(spark, base_dir),
        state_outlines=tables.state_outlines(spark, base_dir),
    )
    register_functions(spark)


# --------------------------------------------------------------------------- queries over a folder

STORY_SHARES_SPARK_SQL = """
SELECT c.link_id AS id,
       avg(CASE WHEN a.labeldjt = 1 THEN 1 ELSE 0 END) AS pos,
       avg(CASE WHEN a.labeldjt = -1 THEN 1 ELSE 0 END) AS neg
FROM comments c
JOIN annotations a ON a.input_id = c.id
JOIN submissions s ON replace(c.link_id, 't3_', '') = s.id
WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT startswith(c.body, '&gt')
GROUP BY c.link_id"""


def sql_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-story shares of hand-labelled scoring rows, written as SQL over the table views."""
    register_tables(spark, base_dir)
    return spark.sql(STORY_SHARES_SPARK_SQL)


def sql_sanitize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gram bags of every comment through the SQL function ``sanitize``."""
    register_tables(spark, base_dir)
    return spark.sql("SELECT id, sanitize(body) AS grams FROM comments")


def sql_in_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comments with an exact state flair through the SQL function ``in_states``."""
    register_tables(spark, base_dir)
    return spark.sql("SELECT id, author_flair_text FROM comments WHERE in_states(author_flair_text)")
