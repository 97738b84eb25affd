"""Shared row sets of the sentiment jobs: labelled rows, training rows, scoring rows.

* labelled comments: comments paired with their hand labels
* training rows: labelled comments with a body, as gram bags with 0/1 targets
* scoring rows: comments the models score (body present, not sarcastic, not a
  quotation) joined to their stories, with the report columns
* stand-in predictions: scoring rows labelled by the hand labels instead of a
  model, so that every report can be checked exactly
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancegrid.constants import TARGET
from stancegrid.functions import columns as C
from stancegrid.operators import filters, joins
from stancegrid.operators import text as textops

PREDICTION_COLUMNS = (
    "id",
    "title",
    "created_utc",
    "author_flair_text",
    "submission_score",
    "comments_score",
    "pos_label",
    "neg_label",
)


def labelled_comments(comments: DataFrame, annotations: DataFrame) -> DataFrame:
    """``input_id, body, labeldem, labelgop, labeldjt`` for every comment/label pair."""
    return joins.join_labels(comments, annotations)


def training_rows(
    comments: DataFrame, annotations: DataFrame, target: str = TARGET, extra: tuple[str, ...] = ()
) -> DataFrame:
    """``input_id, grams, <target>, pos_target, neg_target`` per labelled comment with a body.

    ``target`` is the label column to learn; ``extra`` names comment columns to carry along.
    """
    rows = joins.join_labels(comments, annotations, extra).where(F.col("body").isNotNull())
    rows = textops.gram_bag(rows, "body", "grams")
    rows = filters.one_vs_rest(rows, target)
    return rows.select("input_id", "grams", target, "pos_target", "neg_target", *extra)


def scoring_rows(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Scoreable comments joined to their stories (see ``joins.join_submissions``)."""
    return joins.join_submissions(filters.scoreable(comments), submissions)


def scoring_input(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Scoring rows with the comment's gram bag in place of its body."""
    rows = textops.gram_bag(scoring_rows(comments, submissions), "body", "grams")
    return rows.select(
        "id", "created_utc", "author_flair_text", "title", "submission_score", "comments_score", "grams"
    )


def stand_in_predictions(
    comments: DataFrame,
    submissions: DataFrame,
    annotations: DataFrame,
    extra: tuple[str, ...] = (),
    target: str = TARGET,
    salts: int = 1,
) -> DataFrame:
    """Predictions-shaped rows whose labels are the hand labels (1 -> positive, -1 -> negative).

    Each scoring row is paired with every annotation of its comment, so a
    comment labelled twice counts twice and an unlabelled one not at all.  The
    labels are joined first, so only labelled comments reach the join with the
    stories.  ``extra`` names comment columns to carry along, ``target`` the label
    column; for ``salts`` see ``joins.join_stories``.
    """
    a = joins.broadcast_if_small(annotations.select("input_id", target), joins.LABELS_BROADCAST_ROWS)
    c = filters.scoreable(comments)
    labelled = c.join(a, c["id"] == a["input_id"], "inner").select(
        F.col("link_id").alias("id"),
        "created_utc",
        "author_flair_text",
        F.col("score").alias("comments_score"),
        C.positive_target(target).alias("pos_label"),
        C.negative_target(target).alias("neg_label"),
        *extra,
    )
    return joins.join_stories(labelled, submissions, link_col="id", salts=salts).select(*PREDICTION_COLUMNS, *extra)
