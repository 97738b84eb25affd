"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a digest of their key.  A sample in which every row counts
by its size gives quantiles of that order, the splitters between ranges of about
equal size.  The exact sizes and row counts of the ranges are then measured, and
ranges that came out overfull in either, or too large for a task, are subdivided.  The finished parts
go to the shards one by one, largest first, each to the shard that holds least.

Rows with equal keys share a range, and so a shard, unless together they hold
a large part of a shard's size or rows: then their ids subdivide them, so no task
numbers them all.  All work on rows is done by Spark's own operators; the program
sees a sample of fixed size and one row per part.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stancegrid.llm.frames import documents, spare_name, stored

SHARDS = 16
RANGES = 1024
SAMPLE = 16 * RANGES
# A range of more bytes or rows than this is subdivided, so that no task has to sort more at once.
PART_SIZE = 256 * 1024 * 1024
PART_ROWS = 2_000_000
# Rows with equal keys go apart only if they hold more than this much of a shard's size or rows.
GROUP_SHARE = 0.25
SEED = 11


def _range_of(digest: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are not above ``digest``, by binary search."""
    steps = [2**k for k in reversed(range(len(splitters).bit_length()))]
    known = F.lit(splitters)

    def further(at: Column, step: Column) -> Column:
        return F.when(F.get(known, at + step - 1) <= digest, at + step).otherwise(at)

    return F.aggregate(F.lit(steps), F.lit(0), further) if splitters else F.lit(0)


def shard(df: DataFrame, key: Column, row_id: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """``df`` with the ``shard`` of every row and its ``slot`` there, counted from 0 without gaps.

    ``size`` is a positive number.  Null keys are equal to each other.  Rows
    that repeat both key and id stay together.  Existing columns ``shard`` and
    ``slot`` are replaced.
    """
    digest, own = F.xxhash64(key), F.xxhash64(F.lit(SEED), row_id)
    rows = stored(df.select(digest.alias("digest"), own.alias("own"), size.cast("long").alias("size")), "row-sizes")
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()

    # Every row is drawn with a chance of SAMPLE times its part of the total size, or surely if that is above 1.
    u = (F.pmod(F.xxhash64("own", "digest"), F.lit(2**40)) + 1) / F.lit(2.0**40 + 1)
    drawn = rows.where(u * F.lit(float(total)) <= F.col("size") * SAMPLE).select("digest").collect()
    drawn = sorted(r["digest"] for r in drawn)
    splitters = sorted({drawn[i * len(drawn) // RANGES] for i in range(1, RANGES)}) if drawn else []

    # Fewer than 2 * shards / GROUP_SHARE keys can be this large.
    by_key = rows.groupBy("digest").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    share = GROUP_SHARE / shards
    large = by_key.where((F.col("size") > share * total) | (F.col("n") > share * n_rows))
    large = [r["digest"] for r in large.collect()]

    def within(digest: Column, own: Column) -> Column:
        return F.when(digest.isin(large), own).otherwise(F.xxhash64(digest)) if large else F.xxhash64(digest)

    measured = rows.withColumn("range", _range_of(F.col("digest"), splitters))
    found = measured.groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    cuts = [1] * (len(splitters) + 1)
    for r in found:
        for held, whole, most in ((r["size"], total, PART_SIZE), (r["n"], n_rows, PART_ROWS)):
            # Overfull ranges are cut to a thousandth of the data, or of the rows.
            wanted = -(-held * RANGES // whole) if held > 2 * whole / RANGES else 1
            cuts[r["range"]] = max(cuts[r["range"]], wanted, -(-held // most))
    first = [sum(cuts[:r]) for r in range(len(cuts))]

    def part_of(digest: Column, own: Column, range_: Column) -> Column:
        return (F.get(F.lit(first), range_) + F.pmod(within(digest, own), F.get(F.lit(cuts), range_))).cast("int")

    part = part_of(F.col("digest"), F.col("own"), F.col("range"))
    parts = measured.groupBy(part.alias("part")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()

    places = []
    lightest = [(0, number, 0) for number in range(shards)]
    for p in sorted(parts, key=lambda p: (-p["size"], p["part"])):
        held, number, n = lightest[0]
        places.append((p["part"], number, n))
        heapq.heapreplace(lightest, (held + p["size"], number, n + p["n"]))

    # One row per part: its shard, and the slots taken there before it.
    part_name, shard_name, slot_name = (spare_name(df, name) for name in ("part", "part_shard", "part_slot"))
    columns = F.from_json(F.lit(json.dumps([dict(zip("psn", p)) for p in places])), "array<struct<p: int, s: int, n: bigint>>")
    places = df.sparkSession.range(1).select(F.inline(columns)).toDF(part_name, shard_name, slot_name)

    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    range_name = spare_name(df, "range")
    digest_name, own_name = spare_name(df, "digest"), spare_name(df, "own")
    placed = df.withColumns({digest_name: digest, own_name: own})
    placed = placed.withColumn(range_name, _range_of(F.col(digest_name), splitters))
    placed = placed.withColumn(part_name, part_of(F.col(digest_name), F.col(own_name), F.col(range_name)))
    place = F.row_number().over(Window.partitionBy(part_name).orderBy(digest_name, own_name))
    return placed.join(F.broadcast(places), part_name).select(
        *[F.col(f"`{c}`") for c in kept],
        F.col(shard_name).alias("shard"),
        (F.col(slot_name) + place - 1).cast("long").alias("slot"),
    )


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of the text found there."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return shard(docs, F.col("text"), F.col("doc_id"), size).select(
        "doc_id",
        size.cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
