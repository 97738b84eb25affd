"""Scoring job and the reports over model predictions.

Each scoring row is cleaned and scored once; the narrow predictions table is
stored (Parquet) and every model-based report reads it instead of re-running
text cleaning and both heads.  Stored predictions are reused until a
``refresh`` is asked for, and they always belong to the stored model version
they were scored with.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.constants import TARGET, TARGETS
from stancegrid.functions import columns as C
from stancegrid.operators import aggregates as agg
from stancegrid.operators import filters, joins, models, threads
from stancegrid.operators import text as textops
from stancegrid.plans import prepare, training
from stancegrid.plans.cleaning import GRAM_BAG_SQL_EXPR, GRAM_LISTS_TEMPLATE, spread
from stancegrid.plans.reports import RATE_SCHEMAS, build_reports, report_order, top_with_titles, write_and_read_report
from stancegrid.sources import files, tables
from stancegrid.sources.schemas import PREDICTIONS_SCHEMA


def score_comment_rows(comments: DataFrame, model, as_float: bool = True) -> DataFrame:
    """Both heads' probabilities for every scoreable comment, before any join.

    Output: ``comment_id``, ``id`` (the link_id), ``created_utc``, ``author_flair_text``,
    ``comments_score``, ``pos_prob``, ``neg_prob``.  Cleaning and scoring are
    narrow, per-comment work; doing them before the story join keeps the
    comment bodies out of the join's shuffle and scores a comment once even
    when its story was stored twice.
    """
    rows = filters.scoreable(comments).select(
        F.col("id").alias("comment_id"),
        F.col("link_id").alias("id"),
        "body",
        "created_utc",
        "author_flair_text",
        F.col("score").alias("comments_score"),
    )
    return models.score(prepare_grams(rows), model, as_float)


def score_rows(comments: DataFrame, submissions: DataFrame, model) -> DataFrame:
    """Comments to predictions: clean, score and threshold each comment, then join its stories."""
    labelled = filters.threshold_labels(score_comment_rows(comments, model)).drop("pos_prob", "neg_prob")
    return joins.join_stories(labelled, submissions, link_col="id").select(*prepare.PREDICTION_COLUMNS)


def prepare_grams(rows: DataFrame) -> DataFrame:
    """Replace the ``body`` of scoring rows by its gram bag."""
    return textops.gram_bag(rows, "body", "grams").drop("body")


def _scoring_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare.scoring_rows(spread(tables.comments(spark, base_dir)), tables.submissions(spark, base_dir))


def predictions_path(spark: SparkSession, base_dir: str, model_path: str) -> str:
    model_version = model_path.rstrip("/").rsplit("/", 1)[-1]
    return tables.work_dir(spark, base_dir, "predictions", f"model_{model_version}")


def stored_scores(spark: SparkSession, base_dir: str, model_path: str, refresh: bool = False) -> DataFrame:
    """``score_comment_rows`` of all comments, stored until the comments or the heads change.

    Every job that needs probabilities or labels per comment reads this table.
    """
    state = files.state(spark, files.join(base_dir, "comments.parquet"))
    path = tables.work_dir(spark, base_dir, "scores", model_path.rstrip("/").rsplit("/", 1)[-1], state)

    def build() -> DataFrame:
        return score_comment_rows(spread(tables.comments(spark, base_dir)), training.load_heads(model_path)).drop("grams")

    return files.load_or_build(spark, path, build, refresh)


def stored_predictions(spark: SparkSession, base_dir: str, refresh: bool = False, target: str = TARGET) -> DataFrame:
    """The predictions table of ``base_dir`` for one target: trained/loaded heads, scored once, stored."""
    model_path = training.train_or_load(spark, base_dir, target=target)

    def build() -> DataFrame:
        labelled = filters.threshold_labels(stored_scores(spark, base_dir, model_path, refresh))
        rows = joins.join_stories(labelled, tables.submissions(spark, base_dir), link_col="id")
        return rows.select(*prepare.PREDICTION_COLUMNS)

    return files.load_or_build(
        spark, predictions_path(spark, base_dir, model_path), build, refresh, schema=PREDICTIONS_SCHEMA
    )


# --------------------------------------------------------------------------- queries over a folder


def scoring_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring rows with report columns and the comment's gram bag."""
    return prepare.scoring_input(spread(tables.comments(spark, base_dir)), tables.submissions(spark, base_dir))


def score_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both heads' class probabilities (32-bit) for every scoring row."""
    scored = stored_scores(spark, base_dir, training.train_or_load(spark, base_dir))
    joined = joins.join_stories(scored, tables.submissions(spark, base_dir), link_col="id")
    return joined.select("id", "created_utc", "comments_score", "pos_prob", "neg_prob")


def model_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring rows of each UTC day and the mean of both heads' probabilities over them."""
    scored = score_probabilities(spark, base_dir)
    return scored.groupBy(C.epoch_to_day("created_utc", "UTC").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("pos_prob").alias("mean_pos_prob"),
        F.avg("neg_prob").alias("mean_neg_prob"),
    )


def score_comments(spark: SparkSession, base_dir: str, refresh: bool = False, target: str = TARGET) -> DataFrame:
    """Predictions of every scoring row, stored for the reports."""
    return stored_predictions(spark, base_dir, refresh, target)


def sentiment_by_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring rows and shares of model-positive and model-negative comments per labelled target and UTC day."""
    rows = filters.scoreable(spread(tables.comments(spark, base_dir)))
    rows = prepare_grams(rows.select(F.col("link_id").alias("id"), "created_utc", "body"))
    for target in TARGETS:  # each comment is cleaned once for all heads
        model = training.load_heads(training.train_or_load(spark, base_dir, target=target))
        rows = filters.threshold_labels(models.score(rows, model)).drop("pos_prob", "neg_prob")
        rows = rows.withColumn(target, F.struct(F.lit(target).alias("target"), "pos_label", "neg_label")).drop("pos_label", "neg_label")
    rows = joins.join_stories(rows.drop("grams"), tables.submissions(spark, base_dir), link_col="id")
    rows = rows.select(C.epoch_to_day("created_utc", "UTC").alias("date"), F.inline(F.array(*TARGETS)))
    return rows.groupBy("target", "date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pos_label").alias("Positive"), F.avg("neg_label").alias("Negative")
    )


def sentiment_by_reply_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoring rows and shares of model-positive and model-negative comments per depth in the thread.

    Replies to a story have depth 1.  Comments whose thread cannot be followed
    up to a story form one group without a depth.
    """
    folder = tables.work_dir(spark, base_dir, "threads")

    def store(df: DataFrame) -> DataFrame:
        path = files.next_version_path(spark, folder)
        files.write_parquet(df, path)
        return files.read_parquet(spark, path)

    comments = tables.comments(spark, base_dir)
    depths = threads.reply_depths(threads.latest_parents(comments), store)
    labelled = filters.threshold_labels(stored_scores(spark, base_dir, training.train_or_load(spark, base_dir)))
    rows = joins.join_stories(labelled, tables.submissions(spark, base_dir), link_col="id")
    rows = rows.select("comment_id", "pos_label", "neg_label")
    return rows.join(depths, rows["comment_id"] == depths["id"], "left").groupBy("depth").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("pos_label").alias("Positive"), F.avg("neg_label").alias("Negative")
    )


def _report(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    folder = tables.work_dir(spark, base_dir, "reports", "scored", name)
    return write_and_read_report(spark, df, folder, RATE_SCHEMAS[name], report_order(name))


def scored_sentiment_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily shares of model-positive and model-negative comments, written as a CSV report."""
    return _report(spark, base_dir, "by_day", agg.by_day(stored_predictions(spark, base_dir)))


def scored_sentiment_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-state shares of model-positive and model-negative comments, written as a CSV report."""
    return _report(spark, base_dir, "by_state", agg.by_state(stored_predictions(spark, base_dir)))


def scored_sentiment_by_comment_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of model-positive and model-negative comments per exact comment score, as a CSV report."""
    return _report(spark, base_dir, "by_comment_score", agg.by_comment_score(stored_predictions(spark, base_dir)))


def scored_sentiment_by_story_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of model-positive and model-negative comments per exact story score, as a CSV report."""
    return _report(spark, base_dir, "by_story_score", agg.by_story_score(stored_predictions(spark, base_dir)))


def scored_comment_count_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prediction rows per exact state flair, as a CSV report (equal to the count over scoring rows)."""
    return _report(spark, base_dir, "count_by_state", agg.count_by_state(stored_predictions(spark, base_dir)))


def top_positive_stories_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten stories with the highest model-positive share, with titles, written as a CSV report."""
    story = agg.by_story(stored_predictions(spark, base_dir))
    return _report(spark, base_dir, "top_positive", top_with_titles(story, tables.submissions(spark, base_dir), "pos"))


def top_negative_stories_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten stories with the highest model-negative share, with titles, written as a CSV report."""
    story = agg.by_story(stored_predictions(spark, base_dir))
    return _report(spark, base_dir, "top_negative", top_with_titles(story, tables.submissions(spark, base_dir), "neg"))


# Reports with one row per story grow with the data; they keep their partitions.
UNBOUNDED_REPORTS = ("by_story",)


def write_reports(spark: SparkSession, predictions: DataFrame, submissions: DataFrame, out_dir: str) -> DataFrame:
    """Write every report of a predictions table under a new version of ``out_dir``.

    Returns ``report, path, rows`` per report, counted from the written files.
    """
    run = files.next_version_path(spark, out_dir)
    # One scan of the predictions computes every grouping; the aggregate is
    # stored once, a folder for each grouping, and each report reads its own.
    rates_path = files.join(run, "_rates")
    rates = agg.all_rates(predictions)
    rates.write.partitionBy("grouping").parquet(rates_path)
    rates = files.read_parquet(spark, rates_path, rates.schema)
    reports = build_reports(rates, submissions)
    written = [(name, files.join(run, name)) for name in reports]

    def write(report: tuple[str, str]) -> None:
        name, path = report
        files.write_report(reports[name], path, order_by=report_order(name), single_file=name not in UNBOUNDED_REPORTS)

    # Most reports are small, so their jobs are submitted together.
    with ThreadPoolExecutor(max_workers=len(written)) as pool:
        list(pool.map(write, written))
    files.mark_complete(spark, run)
    counted = [
        files.read_report(spark, path, RATE_SCHEMAS[name])
        .groupBy()
        .count()
        .select(F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("count").alias("rows"))
        for name, path in written
    ]
    out = counted[0]
    for other in counted[1:]:
        out = out.unionByName(other)
    return out


def sentiment_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """All reports of the stored predictions, each one headed CSV file."""
    return write_reports(
        spark,
        stored_predictions(spark, base_dir),
        tables.submissions(spark, base_dir),
        tables.work_dir(spark, base_dir, "reports", "all"),
    )


# --------------------------------------------------------------------------- DuckDB statements

SCORING_INPUT_SQL = GRAM_LISTS_TEMPLATE.replace(
    "{source}",
    """SELECT c.link_id AS id, c.body, c.created_utc, c.author_flair_text, s.title,
              s.score AS submission_score, c.score AS comments_score
       FROM comments c JOIN submissions s ON replace(c.link_id, 't3_', '') = s.id
       WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')""",
) + f"""SELECT id, created_utc, author_flair_text, title, submission_score, comments_score,
       {GRAM_BAG_SQL_EXPR} AS grams FROM g"""
