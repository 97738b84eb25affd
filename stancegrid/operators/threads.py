"""Depth of comments in their reply threads.

A reply names its parent by id, so a thread is a chain of any length.  Every
comment keeps a pointer to an ancestor and its distance; each round replaces the
pointer by the ancestor's own, which doubles the distance.  A chain of n replies is
settled after about log2(n) joins, and a parent with very many replies is only ever
the unique side of a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancegrid.constants import REPLY_PREFIX, STORY_PREFIX
from stancegrid.operators.quality import latest_per_key

_LOWEST_LAST = 2**63 - 1


def latest_parents(comments: DataFrame) -> DataFrame:
    """``id, parent_id`` as the latest capture of every comment has it.

    Capture time and score nearly always tell which row is the latest.  Only where
    rows alike in both name different parents are whole rows compared.
    """
    newest = F.struct("retrieved_on", "score", "parent_id")
    reverse = [F.coalesce(-F.col(c), F.lit(_LOWEST_LAST)).alias(c) for c in ("retrieved_on", "score")]
    ends = comments.groupBy("id").agg(F.max(newest).alias("high"), F.min(F.struct(*reverse, "parent_id")).alias("low"))
    ends = ends.select("id", F.col("high.parent_id").alias("parent_id"), F.col("low.parent_id").alias("other"))
    same = F.col("parent_id").eqNullSafe(F.col("other"))
    contested = comments.join(ends.where(~same).select("id"), "id", "left_semi")
    return ends.where(same).select("id", "parent_id").union(latest_per_key(contested).select("id", "parent_id"))


def reply_depths(parents: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, depth`` of every comment whose chain of parents ends at a story: 1 for a reply to the story itself.

    ``parents`` has one row per ``id``.  Comments in a cycle, with a malformed
    parent or below a comment that is missing have no row.  ``store`` writes a
    table and reads it back, which keeps the plan of each round short.
    """
    parent = F.col("parent_id")
    above = F.when(parent.startswith(REPLY_PREFIX), F.substr(parent, F.lit(len(REPLY_PREFIX) + 1)))
    chains = parents.select("id", above.alias("above"), F.lit(1).alias("steps"))
    chains = chains.where(parent.startswith(STORY_PREFIX) | F.col("above").isNotNull())
    chains, before = store(chains), None
    while True:
        open_ = chains.where("above is not null").count()
        if open_ in (0, before):  # a round that settles no comment leaves only cycles
            return chains.where("above is null").select("id", F.col("steps").alias("depth"))
        before = open_
        ancestors = chains.select(F.col("id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"))
        moved = chains.where("above is not null").join(ancestors, "above")
        moved = moved.select("id", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"))
        chains = store(chains.where("above is null").union(moved))
