"""Structured Streaming jobs over comment dump files arriving in a landing folder.

Every job reads the landing folder as a file stream with the fixed comments
schema and keeps its progress in a checkpoint folder, so a stopped job
restarts where it stopped:

* ``stage_comments``       -- append rows unchanged to a Parquet table (file sink, exactly once)
* ``score_comments``       -- append model predictions to a Parquet table (file sink, exactly once)
* ``dedupe_comments``      -- append each comment id once, ever (ids kept in the state store)
* ``join_stories``         -- append comments joined to their stories, which arrive as a stream as well
* ``daily_sentiment``      -- running per-day shares, published after every micro-batch
* ``state_counts``         -- running per-state comment counts, published after every micro-batch

Running aggregates have no watermark on purpose: a comment captured weeks
late still counts for its day.  Their state is one row per day or per state,
so it stays small.  Published aggregates are written as numbered versions (one
per micro-batch, each marked complete when written); a reader takes the newest
complete one, and a replayed micro-batch writes a fresh folder instead of
touching an earlier one.

Each ``start_*`` returns the running ``StreamingQuery``.  With
``available_now=True`` it processes every file present and stops by itself.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stancegrid.functions import columns as C
from stancegrid.operators import aggregates as agg
from stancegrid.operators import filters, joins
from stancegrid.plans import prepare
from stancegrid.plans.scoring import score_rows
from stancegrid.sources import files
from stancegrid.sources.schemas import COMMENTS_SCHEMA, SUBMISSIONS_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_FORMATS = ("json", "parquet", "csv")

# Static tables up to this many rows are broadcast to every micro-batch.
STATIC_BROADCAST_ROWS = 2_000_000
# Each micro-batch sends a broadcast table through Spark's driver again, so scoring, which joins
# without salts, leaves stories larger than this to a shuffle.
SCORING_BROADCAST_BYTES = 16 * 1024 * 1024
# Running aggregates spread the comments of one story over this many join keys.
STORY_SALTS = 16


def _stories(submissions: DataFrame, max_bytes: int = joins.BROADCAST_BYTES) -> tuple[DataFrame, int]:
    """The stories side of a stream-static join, counted once when the job starts, and its number of salts.

    Small enough, it is broadcast, so no micro-batch shuffles it.  Otherwise each
    micro-batch joins it with a shuffle, which must spread a hot story itself.
    """
    stories = submissions.select("id", "title", "score")
    static = joins.broadcast_if_small(stories, STATIC_BROADCAST_ROWS, max_bytes)
    return static, STORY_SALTS if static is stories else 1


def read_landing(
    spark: SparkSession, landing: str, fmt: str = "json", max_files_per_trigger: int | None = None, schema=COMMENTS_SCHEMA
) -> DataFrame:
    """The landing folder as a stream of rows with a fixed schema, that of the comments by default."""
    if fmt not in _FORMATS:
        raise ValueError(f"unsupported landing format {fmt!r}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.format(fmt).load(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _append_parquet(df: DataFrame, table: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    return _trigger(writer, available_now).start()


def start_stage_comments(
    spark: SparkSession, landing: str, table: str, checkpoint: str, fmt: str = "json", available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every arriving comment row, unchanged, to a Parquet table."""
    return _append_parquet(read_landing(spark, landing, fmt, max_files_per_trigger), table, checkpoint, available_now, "stage")


@contextlib.contextmanager
def _state_on_disk(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, on local disk and in checkpoints rather than in executor memory.

    A stream keeps the settings it started with; later ones get the session's own.
    """
    usual = spark.conf.get(STATE_STORE, None)
    if not usual or "HDFSBacked" in usual:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, usual) if usual else spark.conf.unset(STATE_STORE)


def start_dedupe_comments(
    spark: SparkSession, landing: str, table: str, checkpoint: str, fmt: str = "json", available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append a comment row only if its id was never emitted before, across restarts.

    The ids seen live in the state store of the checkpoint.
    """
    firsts = read_landing(spark, landing, fmt, max_files_per_trigger).dropDuplicates(["id"])
    with _state_on_disk(spark):
        return _append_parquet(firsts, table, checkpoint, available_now, "dedupe")


def start_join_stories(
    spark: SparkSession,
    comments_landing: str,
    stories_landing: str,
    table: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every scoreable comment with its story as soon as both have arrived, in either order.

    Both sides wait in the state store without a time limit, since a story may be
    captured again and a comment may come late; the state therefore grows with both
    streams.  The comments of one story are spread over ``STORY_SALTS`` keys, so that a pinned
    story does not fill one task.  Repeats multiply, as in the batch join.
    """
    comments = read_landing(spark, comments_landing, fmt, max_files_per_trigger)
    stories = read_landing(spark, stories_landing, fmt, max_files_per_trigger, SUBMISSIONS_SCHEMA)
    joined = joins.join_submissions(filters.scoreable(comments), stories, salts=STORY_SALTS).drop("comment_id")
    with _state_on_disk(spark):
        return _append_parquet(joined, table, checkpoint, available_now, "stories")


def start_score_comments(
    spark: SparkSession,
    landing: str,
    submissions: DataFrame,
    model,
    table: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score arriving comments with stored heads (loaded once by the caller) and append predictions."""
    comments = read_landing(spark, landing, fmt, max_files_per_trigger)
    stories, _ = _stories(submissions, SCORING_BROADCAST_BYTES)
    return _append_parquet(score_rows(comments, stories, model), table, checkpoint, available_now, "score")


def _publish_versions(table: str):
    def publish(batch: DataFrame, epoch_id: int) -> None:
        path = files.join(table, f"v={epoch_id + 1:09d}-{uuid.uuid4().hex[:8]}")
        batch.coalesce(1).write.mode("error").parquet(path)

    return publish


def latest_published(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version a running aggregate published, or None."""
    if not files.path_exists(spark, table):
        return None
    done = sorted(
        full
        for name, full, is_dir in files.list_children(spark, table)
        if is_dir and name.startswith("v=") and files.is_complete(spark, full)
    )
    return files.read_parquet(spark, done[-1]) if done else None


def _publish_running(df: DataFrame, table: str, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_publish_versions(table))
        .queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    )
    return _trigger(writer, available_now).start()


def start_daily_sentiment(
    spark: SparkSession,
    landing: str,
    submissions: DataFrame,
    annotations: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    tz: str = "UTC",
) -> StreamingQuery:
    """Running daily shares of hand-labelled scoring rows; every row counts, however late."""
    comments = read_landing(spark, landing, fmt, max_files_per_trigger)
    stories, salts = _stories(submissions)
    labelled = prepare.stand_in_predictions(comments, stories, annotations, salts=salts)
    daily = labelled.groupBy(C.epoch_to_day("created_utc", tz).alias("date")).agg(
        F.sum("pos_label").alias("pos_rows"), F.sum("neg_label").alias("neg_rows"), F.count(F.lit(1)).alias("rows")
    )
    shares = daily.select(
        "date",
        (F.col("pos_rows") / F.col("rows")).alias("Positive"),
        (F.col("neg_rows") / F.col("rows")).alias("Negative"),
    )
    return _publish_running(shares, table, checkpoint, available_now, "daily")


def start_state_counts(
    spark: SparkSession,
    landing: str,
    submissions: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "json",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of scoring rows per exact US state flair."""
    comments = read_landing(spark, landing, fmt, max_files_per_trigger)
    stories, salts = _stories(submissions)
    rows = joins.join_submissions(filters.scoreable(comments), stories, salts=salts)
    return _publish_running(agg.count_by_state(rows), table, checkpoint, available_now, "states")
