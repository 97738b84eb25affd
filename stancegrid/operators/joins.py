"""Equi-joins of the sentiment jobs.

None of them removes duplicates: a repeated key on either side multiplies rows,
as the reports expect.  Large-to-large joins are left to Catalyst and adaptive
execution, which shuffles both sides on the key, broadcasts a side whose
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and splits a
skewed key's partition (one story can hold a large share of all comments).  An
explicit broadcast is used only for sides whose size is bounded by
construction: a top-k list or the per-state rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancegrid.constants import STORY_PREFIX
from stancegrid.functions import columns as C


# Label tables up to this many rows are broadcast to the comment scan.
LABELS_BROADCAST_ROWS = 2_000_000
# No side larger than this (measured from its values) is broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` of data.

    One aggregation counts the rows and adds up the
    bytes of their values (strings by their UTF-8 length, other columns at 8
    bytes).  Beyond either limit ``df`` is returned unchanged and the caller's
    join stays a shuffle join.  Meant for narrow sides such as hand labels.
    """
    sizes = [
        F.coalesce(F.octet_length(F.col(c)), F.lit(0)) if t == "string" else F.lit(8) for c, t in df.dtypes
    ]
    row_bytes = sizes[0]
    for size in sizes[1:]:
        row_bytes = row_bytes + size
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    small = stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


def join_labels(
    comments: DataFrame,
    annotations: DataFrame,
    extra: tuple[str, ...] = (),
    broadcast_rows: int = LABELS_BROADCAST_ROWS,
) -> DataFrame:
    """Pair every comment row with every annotation row whose input_id equals its id.

    Output: ``input_id, body, labeldem, labelgop, labeldjt`` plus any ``extra``
    comment columns.  The labelled sample is a small share of the corpus: when
    its measured size allows, it is broadcast, so the comment bodies are
    matched where they are read instead of being shuffled to find the few
    that carry labels.
    """
    c = comments.select("id", "body", *extra)
    a = broadcast_if_small(annotations.select("input_id", "labeldem", "labelgop", "labeldjt"), broadcast_rows)
    joined = c.join(a, c["id"] == a["input_id"], "inner")
    return joined.select("input_id", "body", "labeldem", "labelgop", "labeldjt", *extra)


def join_stories(
    rows: DataFrame,
    submissions: DataFrame,
    prefix: str = STORY_PREFIX,
    link_col: str = "link_id",
    salts: int = 1,
    key_col: str | None = None,
) -> DataFrame:
    """Join rows to every story whose id is ``link_col`` with every prefix removed.

    Adds ``title`` and ``submission_score``; rows without a story drop out and a
    story stored twice doubles its rows.  With ``salts`` above 1 the rows of one
    story are spread over that many join keys, for plans in which adaptive
    execution does not split a hot story.  ``key_col`` names a column that holds
    the story's id already, as in tables stored by story.
    """
    keyed = rows.withColumn("__story_key", F.col(key_col) if key_col else C.submission_key(link_col, prefix))
    s = submissions.select(F.col("id").alias("__story_id"), "title", F.col("score").alias("submission_score"))
    on = keyed["__story_key"] == s["__story_id"]
    if salts > 1:
        keyed = keyed.withColumn("__salt", F.pmod(F.xxhash64(*rows.columns), F.lit(salts)))
        s = s.withColumn("__story_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        on = on & (keyed["__salt"] == s["__story_salt"])
    joined = keyed.join(s, on, "inner")
    return joined.drop("__story_key", "__story_id", "__salt", "__story_salt")


def join_submissions(
    comments: DataFrame, submissions: DataFrame, prefix: str = STORY_PREFIX, salts: int = 1
) -> DataFrame:
    """Join comments to every story whose id is the link_id with every prefix removed.

    Output columns (the scoring projection): ``comment_id, id`` (the link_id,
    prefix kept), ``body, created_utc, author_flair_text, title,
    submission_score, comments_score``.  Orphan comments drop out.
    """
    c = comments.select(
        F.col("id").alias("comment_id"),
        F.col("link_id").alias("id"),
        "body",
        "created_utc",
        "author_flair_text",
        F.col("score").alias("comments_score"),
    )
    joined = join_stories(c, submissions, prefix, link_col="id", salts=salts)
    return joined.select(
        "comment_id",
        "id",
        "body",
        "created_utc",
        "author_flair_text",
        "title",
        "submission_score",
        "comments_score",
    )


def attach_titles(top: DataFrame, submissions: DataFrame, prefix: str = STORY_PREFIX) -> DataFrame:
    """Titles of a short list of stories: every story row whose id matches, in list order.

    ``top`` holds ``id, pos, neg`` and a ``rank`` column; it is a top-k result,
    so broadcasting it is safe whatever the size of ``submissions``.
    """
    t = F.broadcast(top.withColumn("story_key", C.submission_key("id", prefix)))
    s = submissions.select(F.col("id").alias("story_id"), "title")
    joined = s.join(t, s["story_id"] == t["story_key"], "inner")
    return joined.orderBy("rank", "title").select("title", "id", "pos", "neg")


def join_regions(state_rates: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach state rates to every outline vertex by lower-cased name.

    Regions without rates keep NULL rates; states without an outline drop out.
    The rates hold at most one row per allowed state, so they are broadcast.
    """
    r = F.broadcast(state_rates.select(C.region_key("state").alias("rate_region"), "Positive", "Negative"))
    joined = regions.join(r, regions["region"] == r["rate_region"], "left")
    return joined.drop("rate_region")
