"""Quality selection by importance resampling.

Two generative models describe texts as bags of hashed one- and two-word grams:
one of target text, from documents labelled good, and one of the raw corpus, from
every document.  A document's importance is the log ratio of its probabilities
under the two.  Adding Gumbel noise to the importances and taking the k largest
draws k documents without replacement, in proportion to their importance.

k is the share of good documents among the labelled ones, times the number of documents.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import documents, small_batches, spare_name, stored
from stancegrid.sources.tables import read_table

BUCKETS = 16384
# About this many labelled documents at most, drawn by a hash of their ids, are looked at for the target model.
MAX_LABELLED = 50_000
SEED = 7
SMOOTHING = 1.0

TOKEN = re.compile(r"\w+|[^\w\s]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


class TokenHashes(dict):
    """64-bit hashes of tokens, computed at first use; frequent ones are soon back after the table was emptied."""

    MAX_TOKENS = 20_000

    def __missing__(self, token: str) -> int:
        if len(self) > self.MAX_TOKENS:
            self.clear()
        self[token] = found = xxhash.xxh64_intdigest(token.encode("utf-8", "surrogatepass"))
        return found


@functools.cache
def token_hashes() -> TokenHashes:
    return TokenHashes()


def gram_buckets(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every gram of a text: words and runs of marks, alone and in pairs."""
    tokens = TOKEN.findall((text or "").lower())
    one = np.fromiter(map(token_hashes().__getitem__, tokens), np.uint64, len(tokens))
    two = (one[:-1] ^ (one[1:] >> np.uint64(7))) * MIX + one[1:]
    return (np.concatenate([one, two]) * MIX >> np.uint64(40)).astype(np.int64) % buckets


def gram_ratios(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log ratio of each bucket's probability in target text to that in all text.

    ``docs`` has a ``text`` and a boolean ``is_target``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            for text, is_target in zip(batch.column(0), batch.column(1)):
                counts = np.bincount(gram_buckets(text.as_py(), buckets), minlength=buckets)
                raw += counts
                if is_target.as_py():
                    target += counts
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])

    counts = docs.select("text", "is_target").mapInArrow(count, "bucket bigint, raw bigint, target bigint")
    counts = counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    table = np.zeros((buckets, 2))
    for bucket, raw, target in counts:
        table[bucket] = raw, target
    if not table[:, 1].any():
        return np.zeros(buckets)
    log_share = np.log((table + SMOOTHING) / (table + SMOOTHING).sum(axis=0))
    return log_share[:, 1] - log_share[:, 0]


def importance(text: Column, ratios: np.ndarray) -> Column:
    """The log importance of each text; 0 for a text without words."""

    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[gram_buckets(text.as_py(), len(ratios))].sum()) for text in texts], pa.float64())

    return F.arrow_udf(weigh, "double").asNondeterministic()(text)


def _uniform(row_id: Column, seed: int) -> Column:
    """A number between 0 and 1 that depends on the id and the seed alone."""
    return (F.pmod(F.xxhash64(F.lit(seed), row_id), F.lit(2**52)) + 0.5) / F.lit(2.0**52)


def gumbel(row_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise that depends on the id, so that a rerun with the same seed draws the same documents."""
    return -F.log(-F.log(_uniform(row_id, seed)))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column without nulls, found by ever finer histograms."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    inside, bins = df, 1000
    while low < high:
        width = (high - low) / bins
        if inside.count() <= 10_000 or low + width <= low:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - 1]
        bin_ = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(bin_.alias("bin")).agg(F.count(F.lit(1)), F.min(column), F.max(column)).collect()
        for _, n, bin_low, bin_high in sorted(counts, reverse=True):
            if k <= n:
                low, high = bin_low, bin_high
                break
            k -= n
        inside = df.where(F.col(column).between(low, high))
    return low


class Resampler:
    """Importances of ``docs`` (doc_id, text) and the key that the k documents drawn reach."""

    def __init__(self, docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = SEED):
        # Contradicting labels of one document count as bad.
        labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
        labels = stored(labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "labelled")
        n, share = labels.agg(F.count(F.lit(1)), F.avg("good")).first()
        chance = min(1.0, max_labelled / max(n, 1))
        good = labels.where((F.col("good") == 1) & (_uniform(F.col("doc_id"), SEED) < chance)).select("doc_id", F.lit(True).alias("is_target"))
        targets = docs.join(F.broadcast(good), "doc_id", "left").select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
        with small_batches(docs.sparkSession):
            self.ratios = gram_ratios(targets)
        weighed = docs.select("doc_id", importance(F.col("text"), self.ratios).alias("importance"))
        with small_batches(docs.sparkSession):
            self.weighed = stored(weighed.withColumn("key", F.col("importance") + gumbel(F.col("doc_id"), seed)), "importances")
        k = round(self.weighed.count() * (1.0 if share is None else share))
        self.least_key = kth_largest(self.weighed, "key", k) if k else math.inf


def select_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """The documents drawn by importance, with all columns as they were.

    A null text counts as empty.  Documents tied for the last place are all
    drawn, and so are all copies of a repeated row.  Without any labelled
    documents nothing tells good text from bad, and every document stays.
    """
    found = Resampler(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), labels, seed=seed)
    key = spare_name(docs, "key")
    keyed = docs.withColumn(key, importance(F.col(text), found.ratios) + gumbel(F.col(doc_id), seed))
    return keyed.where(F.col(key) >= found.least_key).drop(key)


def document_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of every document, its key in the draw, and whether it was drawn."""
    found = Resampler(documents(spark, base_dir).select("doc_id", "text"), read_table(spark, base_dir, "labels"))
    return found.weighed.select("doc_id", "importance", "key", (F.col("key") >= found.least_key).alias("kept"))
