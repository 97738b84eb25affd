"""Predictions and reports that follow their tables without starting over.

``rescore`` brings stored predictions in line with changed tables.  Labels are kept by
a digest of the comment's text, so only texts never seen before are cleaned and scored.

``refresh_reports`` takes one comment dump into stored reports.  The reports are kept as
sums, which a dump corrects by what its comments add and what the versions they replace had
added.  A dump is stored as one part, which counts only once it is finished: a run that
stops is simply repeated, and a repeated dump changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.constants import US_STATES, WITHDRAWN_BODIES
from stancegrid.functions import columns as C
from stancegrid.operators import filters, joins, models, quality
from stancegrid.plans import prepare, scoring, training
from stancegrid.plans.cleaning import spread
from stancegrid.sources import files, tables
from stancegrid.sources.schemas import COMMENTS_SCHEMA, PREDICTIONS_SCHEMA

LABELS_SCHEMA = "text_key BINARY, pos_label INT, neg_label INT"
# Sets of new texts and of a dump's ids up to this many rows are broadcast.
BROADCAST_ROWS = 2_000_000
# A table stored in parts is written anew, as one, after this many.
COMPACT_EVERY = 32


# --------------------------------------------------------------------------- predictions


def _read_parts(spark: SparkSession, parts: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def label_new_texts(comments: DataFrame, model_path: str, labels_dir: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Labels of all texts scored so far, after scoring those of ``comments`` that are new.

    ``comments`` has ``body`` and its digest ``text_key``.  The digests of new texts are found
    first; few are broadcast, so that the texts known already are not even shuffled.
    """
    spark = comments.sparkSession
    parts = files.table_parts(spark, labels_dir)
    texts = comments.select("text_key", "body")
    new = None
    if parts:
        known = _read_parts(spark, parts, LABELS_SCHEMA)
        new = texts.select("text_key").distinct().join(known, "text_key", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        texts = None if new.isEmpty() else texts.join(joins.broadcast_if_small(new, BROADCAST_ROWS), "text_key", "left_semi")
    if texts is not None:
        scored = models.score(scoring.prepare_grams(texts), training.load_heads(model_path))
        labels = filters.threshold_labels(scored).groupBy("text_key").agg(
            F.max("pos_label").alias("pos_label"), F.max("neg_label").alias("neg_label")
        )
        files.write_parquet(labels, files.next_version_path(spark, labels_dir))
    if new is not None:
        new.unpersist()
    parts = files.table_parts(spark, labels_dir)
    if len(parts) > compact_every:
        whole = files.next_version_path(spark, labels_dir)
        files.mark_complete(spark, whole, files.WHOLE)
        files.write_parquet(_read_parts(spark, parts, LABELS_SCHEMA), whole, mode="append")
        parts = [whole]
    return _read_parts(spark, parts, LABELS_SCHEMA)


def rescore(
    spark: SparkSession, comments: DataFrame, submissions: DataFrame, model_path: str, labels_dir: str, predictions_dir: str
) -> DataFrame:
    """Predictions over the tables as they are now, stored as the newest version of ``predictions_dir``.

    The rows are those of a full scoring run.  ``labels_dir`` keeps the labels of one
    model; another model needs a folder of its own and scores everything anew.
    """
    keyed = filters.scoreable(comments).withColumn("text_key", F.unhex(F.sha2("body", 256)))
    labels = label_new_texts(keyed, model_path, labels_dir)
    rows = keyed.select(
        "text_key", F.col("link_id").alias("id"), "created_utc", "author_flair_text", F.col("score").alias("comments_score")
    )
    rows = joins.join_stories(rows.join(labels, "text_key"), submissions, link_col="id")
    path = files.next_version_path(spark, predictions_dir)
    files.write_parquet(rows.select(*prepare.PREDICTION_COLUMNS), path)
    return files.read_parquet(spark, path, PREDICTIONS_SCHEMA)


def text_labels_dir(spark: SparkSession, base_dir: str, model_path: str) -> str:
    return tables.work_dir(spark, base_dir, "text_labels", model_path.rstrip("/").rsplit("/", 1)[-1])


def latest_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions in which each comment and story counts once, in its latest version; stored until the tables or heads change."""
    model_path = training.train_or_load(spark, base_dir)
    states = [files.state(spark, files.join(base_dir, f"{name}.parquet")) for name in ("comments", "submissions")]
    stored = tables.work_dir(spark, base_dir, "latest_predictions", model_path.rstrip("/").rsplit("/", 1)[-1], "-".join(states))
    if path := files.latest_version_path(spark, stored):
        return files.read_parquet(spark, path, PREDICTIONS_SCHEMA)
    comments = quality.latest_rows(spread(tables.comments(spark, base_dir)))
    submissions = quality.latest_rows(tables.submissions(spark, base_dir))
    return rescore(spark, comments, submissions, model_path, text_labels_dir(spark, base_dir, model_path), stored)


def rescore_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored predictions of ``base_dir`` after its tables changed; the reports read them from now on."""
    model_path = training.train_or_load(spark, base_dir)
    return rescore(
        spark,
        spread(tables.comments(spark, base_dir)),
        tables.submissions(spark, base_dir),
        model_path,
        text_labels_dir(spark, base_dir, model_path),
        scoring.predictions_path(spark, base_dir, model_path),
    )


# --------------------------------------------------------------------------- reports

# What a dump's part holds: the comments it changed, what they count for, and its corrections of the sums.
VERSIONS_SCHEMA = COMMENTS_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ") + ", version BINARY, part INT"
COUNTED_SCHEMA = (
    "comment_id STRING, id STRING, created_utc BIGINT, author_flair_text STRING, comments_score BIGINT, "
    "pos_label INT, neg_label INT, part INT, submission_score BIGINT, has_story BOOLEAN"
)
SUMS_SCHEMA = "report STRING, value STRING, comments BIGINT, positive BIGINT, negative BIGINT"


def _captured(rows: str = "") -> Column:
    return F.struct(*[F.col(rows + name) for name in ("retrieved_on", "score")])


def _with_stories(labelled: DataFrame, submissions: DataFrame) -> DataFrame:
    """Labelled comments with their story's latest score, and whether there is such a story."""
    stories = submissions.groupBy(F.col("id").alias("_story")).agg(F.max(_captured()).alias("latest"))
    stories = stories.select("_story", F.col("latest.score").alias("submission_score"), F.lit(True).alias("has_story"))
    joined = labelled.join(stories, C.submission_key("id") == F.col("_story"), "left").drop("_story")
    return joined.withColumn("has_story", F.coalesce("has_story", F.lit(False)))


def report_sums(counted: DataFrame, sign: Column) -> DataFrame:
    """What ``counted`` comments add to each report and value; a ``sign`` of -1 takes it back.

    Comments without a story add nothing.
    """
    counted = counted.where("has_story")
    flair = F.col("author_flair_text")
    values = {
        "story": F.col("id"),
        "day": C.epoch_to_day("created_utc", "UTC"),
        "state": F.when(flair.isin(*US_STATES), flair),
        "comment_score": F.col("comments_score").cast("string"),
        "story_score": F.col("submission_score").cast("string"),
    }
    groups = F.array(*[F.struct(F.lit(report).alias("report"), value.alias("value")) for report, value in values.items()])
    rows = counted.select(sign.alias("sign"), "pos_label", "neg_label", F.inline(groups))
    return rows.where("report != 'state' OR value IS NOT NULL").groupBy("report", "value").agg(
        F.sum("sign").cast("long").alias("comments"),
        F.sum(F.col("sign") * F.col("pos_label")).cast("long").alias("positive"),
        F.sum(F.col("sign") * F.col("neg_label")).cast("long").alias("negative"),
    )


def _latest_parts(rows: DataFrame, key: str) -> DataFrame:
    """Per comment the number of the last part that changed it."""
    return rows.groupBy(key).agg(F.max("part").alias("part"))


def refresh_reports(
    spark: SparkSession, dump: DataFrame, submissions: DataFrame, model, store: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Take one dump of comment rows into the reports stored in ``store``.

    Every comment counts once, in its latest version, unless that was deleted or removed.
    Only comments that are new or newer than their stored version are cleaned and scored.
    The latest version of each story is used as it is now; what a comment counted for is stored
    with it, so that later corrections fit even if its story has changed.  ``recount_reports`` brings the
    reports in line with new and changed stories.  Rows without an id are left out.  Dumps of one store must be taken in one after the other.
    """
    parts = files.table_parts(spark, store)
    path = files.next_version_path(spark, store)
    number = int(path.rsplit("v=", 1)[1].split("-")[0])
    stored = _read_parts(spark, [files.join(p, "versions") for p in parts], VERSIONS_SCHEMA)
    counted = _read_parts(spark, [files.join(p, "counted") for p in parts], COUNTED_SCHEMA)

    # The stored versions of the dump's comments, without their text.
    dump = dump.select(*COMMENTS_SCHEMA.names).where("id is not null")
    ids = joins.broadcast_if_small(dump.select("id").distinct(), BROADCAST_ROWS)
    latest = F.max(F.struct("part", "version", _captured().alias("captured"))).alias("known")
    known = stored.join(ids, "id", "left_semi").groupBy("id").agg(latest).select(F.col("id").alias("known_id"), "known")
    # Written, they keep the plans of all that follows short.
    files.write_parquet(known, files.join(path, "known"))
    known = files.read_parquet(spark, files.join(path, "known"))

    # Rows that may replace them: captured later, or alike in capture time and score but different.
    rows = dump.withColumn("version", F.unhex(F.sha2(F.to_json(F.struct(*dump.columns)), 256)))
    rows = rows.join(joins.broadcast_if_small(known, BROADCAST_ROWS), F.col("id") == F.col("known_id"), "left")
    same_time = _captured().eqNullSafe(F.col("known.captured"))
    newer = F.col("known_id").isNull() | (_captured() > F.col("known.captured"))
    fresh = rows.where(newer | (same_time & (F.col("version") != F.col("known.version"))))
    fresh = fresh.withColumn("tied", F.col("known_id").isNotNull() & same_time).drop("known_id", "known")
    tied = fresh.where("tied").select("id").distinct()
    fresh_rows = fresh.drop("tied")
    if not tied.isEmpty():
        rivals = stored.join(joins.broadcast_if_small(tied, BROADCAST_ROWS), "id", "left_semi").drop("part")
        fresh_rows = fresh_rows.unionByName(rivals)
    winners = quality.latest_per_key(fresh_rows).join(
        known.select("known_id", F.col("known.version").alias("known_version")), F.col("id") == F.col("known_id"), "left"
    )
    winners = winners.where("known_version IS NULL OR version != known_version").drop("known_id", "known_version")
    files.write_parquet(winners.withColumn("part", F.lit(number)), files.join(path, "versions"))
    changed = _read_parts(spark, [files.join(path, "versions")], VERSIONS_SCHEMA)

    present = changed.where(F.col("body").isNotNull() & ~F.col("body").isin(*WITHDRAWN_BODIES))
    labelled = filters.threshold_labels(scoring.score_comment_rows(spread(present), model)).drop("pos_prob", "neg_prob")
    added = _with_stories(labelled.withColumn("part", F.lit(number)), submissions)
    files.write_parquet(added.select(*counted.columns), files.join(path, "counted"))
    added = _read_parts(spark, [files.join(path, "counted")], COUNTED_SCHEMA)

    replaced = known.select(F.col("known_id").alias("comment_id"), F.col("known.part").alias("part"))
    replaced = replaced.join(changed.select(F.col("id").alias("comment_id")), "comment_id", "left_semi")
    taken_back = counted.join(joins.broadcast_if_small(replaced, BROADCAST_ROWS), ["comment_id", "part"], "left_semi")
    sums = report_sums(added, F.lit(1)).unionByName(report_sums(taken_back, F.lit(-1)))
    files.write_parquet(sums, files.join(path, "sums"))
    files.mark_complete(spark, path)
    if len(parts) >= compact_every:
        recount_reports(spark, submissions, store)


def _total(sums: DataFrame) -> DataFrame:
    total = [F.sum(name).cast("long").alias(name) for name in ("comments", "positive", "negative")]
    return sums.groupBy("report", "value").agg(*total).where("comments > 0")


def recount_reports(spark: SparkSession, submissions: DataFrame, store: str) -> None:
    """Count all comments again with the stories as they are now, without scoring any.

    All parts become one, without replaced versions, so that later dumps have less to read.
    """
    parts = files.table_parts(spark, store)
    path = files.next_version_path(spark, store)
    stored = _read_parts(spark, [files.join(p, "versions") for p in parts], VERSIONS_SCHEMA)
    counted = _read_parts(spark, [files.join(p, "counted") for p in parts], COUNTED_SCHEMA)
    last = _latest_parts(stored, "id").persist(StorageLevel.MEMORY_AND_DISK)
    files.write_parquet(stored.join(last, ["id", "part"], "left_semi").select(*stored.columns), files.join(path, "versions"))
    last_counted = last.select(F.col("id").alias("comment_id"), "part")
    current = counted.join(last_counted, ["comment_id", "part"], "left_semi").drop("submission_score", "has_story")
    files.write_parquet(_with_stories(current, submissions).select(*counted.columns), files.join(path, "counted"))
    last.unpersist()
    counted = _read_parts(spark, [files.join(path, "counted")], COUNTED_SCHEMA)
    files.write_parquet(report_sums(counted, F.lit(1)), files.join(path, "sums"))
    files.mark_complete(spark, path, files.WHOLE)
    files.mark_complete(spark, path)


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """``report, value, comments, Positive, Negative`` of all dumps taken in so far."""
    sums = _total(_read_parts(spark, [files.join(p, "sums") for p in files.table_parts(spark, store)], SUMS_SCHEMA))
    return sums.select(
        "report",
        "value",
        "comments",
        (F.col("positive") / F.col("comments")).alias("Positive"),
        (F.col("negative") / F.col("comments")).alias("Negative"),
    )
