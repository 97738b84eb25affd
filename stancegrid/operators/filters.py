"""Row filters and label projections of the sentiment jobs.

All are plain predicates or projections, so Catalyst pushes the filters into
the Parquet scan (they show up as ``PushedFilters``) and fuses the rest into
the surrounding whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancegrid.constants import (
    BAD_DAYS,
    NEGATIVE_THRESHOLD,
    POSITIVE_THRESHOLD,
    QUOTE_PREFIX,
    SARCASM_MARKER,
    US_STATES,
)
from stancegrid.functions import columns as C


def drop_sarcasm(df: DataFrame, col: str = "body", marker: str = SARCASM_MARKER) -> DataFrame:
    """Drop rows whose text contains the marker anywhere (case-sensitive), and NULL text."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.contains(marker))


def drop_quotes(df: DataFrame, col: str = "body", prefix: str = QUOTE_PREFIX) -> DataFrame:
    """Drop rows whose text starts with the escaped quote marker, and NULL text."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.startswith(prefix))


def scoreable(df: DataFrame, col: str = "body") -> DataFrame:
    """Comments the models score: a body that is neither sarcastic nor a quotation."""
    return drop_quotes(drop_sarcasm(df, col), col)


def filter_states(df: DataFrame, col: str = "author_flair_text", allowed=US_STATES) -> DataFrame:
    """Keep rows whose flair is exactly an allowed state name (no trimming, case-sensitive)."""
    return df.where(F.col(col).isin(*allowed))


def one_vs_rest(df: DataFrame, col: str = "labeldjt", positive: int = 1, negative: int = -1) -> DataFrame:
    """Add 0/1 targets ``pos_target`` and ``neg_target`` from a three-way label."""
    return df.withColumn("pos_target", C.positive_target(col, positive)).withColumn(
        "neg_target", C.negative_target(col, negative)
    )


def threshold_labels(
    df: DataFrame,
    pos_col: str = "pos_prob",
    neg_col: str = "neg_prob",
    pos: float = POSITIVE_THRESHOLD,
    neg: float = NEGATIVE_THRESHOLD,
) -> DataFrame:
    """Add ``pos_label`` and ``neg_label``: 1 when the 32-bit probability is above its threshold."""
    return df.withColumn("pos_label", C.positive_label(pos_col, pos)).withColumn(
        "neg_label", C.negative_label(neg_col, neg)
    )


def exclude_dates(df: DataFrame, col: str = "date", dates=BAD_DAYS) -> DataFrame:
    """Drop rows on known-bad days; the column may be DATE or 'yyyy-MM-dd' text."""
    return df.where(~F.col(col).cast("string").isin(*dates))


def net_sentiment(rates: DataFrame, pos: str = "Positive", neg: str = "Negative", out: str = "Difference") -> DataFrame:
    """Add the positive minus negative share; NULL stays NULL."""
    return rates.withColumn(out, F.col(pos) - F.col(neg))
