"""Explicit schemas of the input tables, so no read has to infer types."""

from __future__ import annotations

from pyspark.sql import types as T

COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_on", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("controversiality", T.IntegerType()),
        T.StructField("gilded", T.IntegerType()),
        T.StructField("edited_utc", T.LongType()),
        T.StructField("distinguished", T.StringType()),
        T.StructField("stickied", T.BooleanType()),
        T.StructField("community", T.StringType()),
    ]
)

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("over_18", T.BooleanType()),
        T.StructField("community", T.StringType()),
        T.StructField("retrieved_on", T.LongType()),
    ]
)

# The labelled sample as stored; its CSV form names the key column 'Input_id'.
ANNOTATIONS_SCHEMA = T.StructType(
    [
        T.StructField("input_id", T.StringType()),
        T.StructField("labeldem", T.IntegerType()),
        T.StructField("labelgop", T.IntegerType()),
        T.StructField("labeldjt", T.IntegerType()),
    ]
)

ANNOTATIONS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("Input_id", T.StringType()),
        T.StructField("labeldem", T.IntegerType()),
        T.StructField("labelgop", T.IntegerType()),
        T.StructField("labeldjt", T.IntegerType()),
    ]
)

STATE_OUTLINES_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("poly_group", T.LongType()),
        T.StructField("vertex_order", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("subregion", T.StringType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("author_flair_text", T.StringType()),
        T.StructField("submission_score", T.LongType()),
        T.StructField("comments_score", T.LongType()),
        T.StructField("pos_label", T.IntegerType()),
        T.StructField("neg_label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "comments": COMMENTS_SCHEMA,
    "submissions": SUBMISSIONS_SCHEMA,
    "annotations": ANNOTATIONS_SCHEMA,
    "state_outlines": STATE_OUTLINES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
}
