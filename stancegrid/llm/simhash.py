"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint holds one bit for each of the 64 bit positions of its
shingles' hashes: 1 where more than half of the hashes have it set.  Two
documents are linked when their fingerprints differ in at most ``RADIUS`` bits.

Candidates come from ``2 ** (RADIUS + 1) - 1`` tables, each of which compares
fingerprints under one bit mask.  Every bit position carries a vector of
``RADIUS + 1`` bits, and the mask of vector ``v`` holds the positions whose
vector has an odd product with ``v``.  The vectors of at most ``RADIUS``
differing positions never span all ``RADIUS + 1`` dimensions, so some ``v`` has
an even product with each of them and its mask leaves every difference out: no
linked pair can be missed.

Only distinct fingerprints are compared, so exact copies cost nothing.  A
bucket yields the links of its connected groups to one member each, never all
pairs; a bucket over ``TILE`` members is split into tiles, one for each pair of
its parts, so every task's memory is bounded and no pair is lost.  Components
are then found by alternating star contractions over the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import SMALL_ROW_GROUPS, documents, small_batches, spare_name, stored

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
BITS = 64
# A bucket with more fingerprints than this is compared part by part.
TILE = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends])[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i : i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer with the same bits."""

    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    return F.arrow_udf(prints, "bigint").asNondeterministic()(text)


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """Bit masks of which at least one leaves out any ``radius`` differing positions, as signed integers."""
    n_vectors = 2 ** (radius + 1) - 1
    # Every non-zero vector serves equally many positions, give or take one, which keeps the masks equally selective.
    vectors = [1 + position % n_vectors for position in range(bits)]
    masks = [
        sum(1 << position for position, vector in enumerate(vectors) if (vector & v).bit_count() % 2)
        for v in range(1, n_vectors + 1)
    ]
    return [m - (1 << bits) if m >> (bits - 1) else m for m in masks]


def bucket_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """For each connected group within a bucket, a link from one member to every other."""
    bits = prints.view(np.uint64)
    rest = np.arange(len(prints))
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and rest.size:
            near = np.bitwise_count(bits[rest] ^ bits[frontier.pop()]) <= radius
            if near.any():
                found = rest[near]
                rest = rest[~near]
                frontier.extend(found)
                yield from ((int(prints[root]), int(prints[i])) for i in found)


def near_links(prints: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all fingerprints reachable over at most ``radius`` differing bits.

    ``prints`` has one distinct, non-null fingerprint a row in column ``print``.
    """
    masks = F.explode(F.array(*[F.lit(m) for m in covering_masks(radius)])).alias("mask")
    keyed = prints.select("print", masks).select("print", "mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
    # Counting first settles buckets of one or two members and tells how to split the large ones.
    buckets = keyed.groupBy("mask", "key").agg(
        F.count(F.lit(1)).alias("members"), F.min("print").alias("a"), F.max("print").alias("b")
    )
    buckets = stored(buckets.where("members > 1"), "buckets")
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = buckets.where((F.col("members") == 2) & (differing <= radius)).select("a", "b")
    # The parts of a large bucket hold about half a tile each; every two of them meet in one tile.
    parts = F.when(F.col("members") > tile, F.ceil(2 * F.col("members") / F.lit(tile))).otherwise(1).cast("long")
    groups = keyed.join(buckets.where("members > 2").select("mask", "key", parts.alias("parts")), ["mask", "key"])
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    groups = groups.select("*", part.alias("part"), other.alias("other"))
    groups = groups.groupBy("mask", "key", F.least("part", "other"), F.greatest("part", "other"))
    groups = groups.agg(F.collect_list("print").alias("prints")).select("prints")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.values.to_numpy(zero_copy_only=False)
            edges = lists.offsets.to_numpy()
            found = [pair for a, b in zip(edges[:-1], edges[1:]) for pair in bucket_links(values[a:b], radius)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return groups.mapInArrow(link, "a bigint, b bigint").union(pairs).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest member ``root`` of the component of every value ``node`` in the links (a, b).

    Large-star and small-star contractions alternate until the links form
    stars.  A value with many links is only ever aggregated or joined, both of
    which Spark spreads over tasks.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        centre = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(centre, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(small.where("a != b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def components(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``prints`` (doc_id, print) with the component of each row: its smallest fingerprint and smallest doc_id.

    A component's ``component_id`` is null only if none of its rows has an id.
    """
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = connected(near_links(distinct.select("print"), radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left")
    rooted = stored(rooted.select("print", "first_id", F.coalesce("root", "print").alias("root")), "rooted-prints")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("print", "root").join(ids, "root"), "print")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", radius: int = RADIUS) -> DataFrame:
    """One document of every group of near copies, the one with the smallest id, with all columns as they were.

    Documents without words form one group.  Of rows that repeat both id and
    fingerprint one stays; a null id stays only where its group has no other.
    """
    mark = spare_name(docs, "fingerprint")
    # Fingerprints cost more than writing the texts once more with them.
    with small_batches(docs.sparkSession):
        marked = stored(docs.withColumn(mark, simhash(F.col(text))), "fingerprinted", **SMALL_ROW_GROUPS)
    prints = marked.select(F.col(doc_id).alias("doc_id"), F.col(mark).alias("print"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "print")).alias("first")
    stays = components(prints, radius).groupBy("root").agg(first)
    stays = stored(stays.select(F.col("first.doc_id").alias("stay_id"), F.col("first.print").alias("stay_print")), "stays")
    same = marked[doc_id].eqNullSafe(stays["stay_id"]) & (marked[mark] == stays["stay_print"])
    kept = marked.join(stays, same, "left_semi")
    if not prints.groupBy("doc_id", "print").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([doc_id, mark])
    return kept.drop(mark)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    docs = documents(spark, base_dir)
    found = components(stored(docs.select("doc_id", simhash(F.col("text")).alias("print")), "prints"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
