"""Sentiment-share aggregates, top-k lists and daily series over a predictions table.

A predictions table has one row per scored comment with 0/1 ``pos_label`` and
``neg_label``.  A share is the plain mean of a label over a group's rows.  Every
grouping runs as a partial aggregate in each task followed by a final one
after the shuffle, so a hot key (a pinned story, a busy day) reaches the final
stage as one partial row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancegrid.constants import BAD_DAYS, TOP_K, US_STATES
from stancegrid.functions import columns as C
from stancegrid.operators import filters


def sentiment_rates(df: DataFrame, keys, pos_name: str = "Positive", neg_name: str = "Negative") -> DataFrame:
    """Mean of ``pos_label`` and ``neg_label`` per group of ``keys``; no minimum group size."""
    return df.groupBy(*keys).agg(
        F.avg("pos_label").cast("double").alias(pos_name),
        F.avg("neg_label").cast("double").alias(neg_name),
    )


def by_story(predictions: DataFrame) -> DataFrame:
    """``id, pos, neg`` per story id (the prefixed link_id)."""
    return sentiment_rates(predictions, ["id"], "pos", "neg")


def by_day(predictions: DataFrame, tz: str = "UTC") -> DataFrame:
    """``date, Positive, Negative`` per calendar day ('yyyy-MM-dd') of created_utc in ``tz``."""
    return sentiment_rates(predictions.withColumn("date", C.epoch_to_day("created_utc", tz)), ["date"])


def by_state(predictions: DataFrame, allowed=US_STATES) -> DataFrame:
    """``state, Positive, Negative`` per exact state flair."""
    rows = filters.filter_states(predictions, "author_flair_text", allowed)
    return sentiment_rates(rows.withColumnRenamed("author_flair_text", "state"), ["state"])


def by_comment_score(predictions: DataFrame) -> DataFrame:
    """``comment_score, Positive, Negative`` per exact comment vote score."""
    return sentiment_rates(predictions.withColumnRenamed("comments_score", "comment_score"), ["comment_score"])


def by_story_score(predictions: DataFrame) -> DataFrame:
    """``submission_score, Positive, Negative`` per exact story score; every comment weighs the same."""
    return sentiment_rates(predictions, ["submission_score"])


def count_by_state(predictions: DataFrame, allowed=US_STATES) -> DataFrame:
    """``state, comment_count``: all rows per exact state flair, whatever their labels."""
    rows = filters.filter_states(predictions, "author_flair_text", allowed)
    return rows.groupBy(F.col("author_flair_text").alias("state")).agg(F.count(F.lit(1)).alias("comment_count"))


# The groupings of the report set, each computed from one scan of the predictions.
REPORT_KEYS = ("id", "date", "state", "comment_score", "submission_score")


def all_rates(predictions: DataFrame, tz: str = "UTC", allowed=US_STATES) -> DataFrame:
    """Shares for every report grouping from one scan of the predictions.

    One ``GROUPING SETS`` aggregate computes the per-story, per-day, per-state,
    per-comment-score and per-story-score shares (plus the row count per
    state) in a single pass with map-side partial aggregation, instead of one
    scan per report.  Output: the five key columns (NULL outside their own
    set), ``grouping`` naming the set, ``Positive``, ``Negative`` and ``rows``.
    Rows whose flair is not an allowed state fall out of the state set only.
    """
    keyed = predictions.select(
        "id",
        C.epoch_to_day("created_utc", tz).alias("date"),
        F.when(F.col("author_flair_text").isin(*allowed), F.col("author_flair_text")).alias("state"),
        F.col("comments_score").alias("comment_score"),
        "submission_score",
        "pos_label",
        "neg_label",
    )
    grouped = keyed.groupingSets([[k] for k in REPORT_KEYS], *REPORT_KEYS).agg(
        *[F.grouping(k).alias(f"_g_{k}") for k in REPORT_KEYS],
        F.avg("pos_label").cast("double").alias("Positive"),
        F.avg("neg_label").cast("double").alias("Negative"),
        F.count(F.lit(1)).alias("rows"),
    )
    which = F.lit(None).cast("string")
    for k in REPORT_KEYS:
        which = F.when(F.col(f"_g_{k}") == 0, F.lit(k)).otherwise(which)
    tagged = grouped.withColumn("grouping", which).drop(*[f"_g_{k}" for k in REPORT_KEYS])
    return tagged.where((F.col("grouping") != "state") | F.col("state").isNotNull())


def split_rates(rates: DataFrame) -> dict[str, DataFrame]:
    """The report frames of ``all_rates``, with the columns of the single-report functions."""
    def part(key: str) -> DataFrame:
        return rates.where(F.col("grouping") == key)

    return {
        "by_story": part("id").select("id", F.col("Positive").alias("pos"), F.col("Negative").alias("neg")),
        "by_day": part("date").select("date", "Positive", "Negative"),
        "by_state": part("state").select("state", "Positive", "Negative"),
        "by_comment_score": part("comment_score").select("comment_score", "Positive", "Negative"),
        "by_story_score": part("submission_score").select("submission_score", "Positive", "Negative"),
        "count_by_state": part("state").select("state", F.col("rows").alias("comment_count")),
    }


def top_stories(story_rates: DataFrame, by: str = "pos", k: int = TOP_K) -> DataFrame:
    """First ``k`` stories by ``by`` descending, the other share ascending, then id.

    Planned as a per-task top-k merged in one task (``TakeOrderedAndProject``),
    never a full sort.  A ``rank`` column (1..k) keeps the order for later joins;
    the window over at most ``k`` rows is the only unpartitioned step.
    """
    other = "neg" if by == "pos" else "pos"
    order = [F.col(by).desc(), F.col(other).asc(), F.col("id").asc()]
    top = story_rates.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def number_rows(df: DataFrame, group: str, order: list[Column], store: Callable[[DataFrame], DataFrame], out: str = "rank") -> DataFrame:
    """Number the rows of every group from 1 in ``order``, however many rows a group has.

    The table is sorted as a whole and stored by ``store``, which writes a table and reads it back.  A row's
    number is its place in its part of the sorted table plus the group's rows in earlier parts.
    """
    placed = store(df.orderBy(group, *order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    earlier = F.sum("_rows").over(Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(group, "_part", (F.coalesce(earlier, F.lit(0)) + 1 - F.col("_first")).alias("_start"))
    numbered = placed.join(F.broadcast(starts), [group, "_part"]).withColumn(out, F.col("_at") + F.col("_start"))
    return numbered.select(*df.columns, out)


def date_bounds(daily: DataFrame, date_col: str = "date", exclude=BAD_DAYS) -> DataFrame:
    """``first_day, last_day`` (DATE) of a daily report after dropping known-bad days."""
    days = filters.exclude_dates(daily.select(C.parse_date(date_col).alias("d")), "d", exclude)
    return days.agg(F.min("d").alias("first_day"), F.max("d").alias("last_day"))


def daily_series(daily: DataFrame, date_col: str = "date", exclude=BAD_DAYS) -> DataFrame:
    """One row per calendar day between the bounds, rates aligned by date.

    Days without rates, and the excluded days, have NULL ``Positive`` and
    ``Negative``.  No bounds (no day left) gives no rows.
    """
    rates = daily.select(C.parse_date(date_col).alias("date"), "Positive", "Negative").where("date is not null")
    rates = filters.exclude_dates(rates, "date", exclude)
    # Each day fills the gap up to the next one; the window holds one row a day.
    last = F.date_sub(F.lead("date").over(Window.orderBy("date")), 1)
    days = F.sequence("date", F.greatest("date", last), F.expr("INTERVAL 1 DAY"))
    filled = rates.withColumn("days", days).select(F.posexplode("days").alias("gap", "day"), "Positive", "Negative")
    own = F.col("gap") == 0
    return filled.select(
        F.col("day").alias("date"), F.when(own, F.col("Positive")).alias("Positive"), F.when(own, F.col("Negative")).alias("Negative")
    )
