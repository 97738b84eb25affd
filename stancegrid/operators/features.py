"""Gram statistics, the model vocabulary, presence vectors and repeatable splits.

The vocabulary is fitted with a distributed word count; only the kept terms
(at most ``max_size``, 262,144 by default) are ranked in one task and brought
to the Spark driver, where MLlib's ``CountVectorizerModel`` broadcasts them to
the executors for vectorising.  Splits and folds hash the comment id with a
seed, so a row's side never depends on partitioning, order or reruns, and all
copies of a comment fall on the same side.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stancegrid.constants import FOLD_SEED, MAX_VOCABULARY, MIN_DOC_FREQ, NUM_FOLDS, SPLIT_SEED


def gram_document_frequency(rows: DataFrame, col: str = "grams") -> DataFrame:
    """``gram, doc_freq, occurrences`` over all rows (repeats counted), the empty gram included.

    Each bag is read once and turned into (gram, 1, 0) for every gram plus
    (gram, 0, 1) for every distinct gram; one aggregation, combined map-side
    before the shuffle, sums both counts.
    """
    bag = F.col(col)
    tagged = F.concat(
        F.transform(bag, lambda g: F.struct(g.alias("gram"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(bag), lambda g: F.struct(g.alias("gram"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    )
    # explode_outer keeps the optimizer from pushing an inferred size filter
    # into the projection that builds the bags; NULLs are dropped here instead.
    exploded = rows.select(F.explode_outer(tagged).alias("t")).where(F.col("t").isNotNull()).select("t.*")
    return exploded.groupBy("gram").agg(
        F.sum("d").cast("long").alias("doc_freq"), F.sum("o").cast("long").alias("occurrences")
    )


def fit_vocabulary(
    rows: DataFrame, col: str = "grams", min_df: int = MIN_DOC_FREQ, max_size: int = MAX_VOCABULARY
) -> DataFrame:
    """``gram, term_index``: grams in at least ``min_df`` rows, by total count then gram.

    The ranking is a per-task top-``max_size`` merged in one task, so the
    unpartitioned window that numbers the terms never sees more than
    ``max_size`` rows.
    """
    order = [F.col("occurrences").desc(), F.col("gram").asc()]
    kept = gram_document_frequency(rows, col).where(F.col("doc_freq") >= min_df)
    top = kept.orderBy(*order).limit(max_size)
    return top.select("gram", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"))


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a list ordered by term index (bounded by the vocabulary cap)."""
    terms = [r["gram"] for r in vocabulary.orderBy("term_index").select("gram").collect()]
    if not terms:
        raise ValueError("empty vocabulary: no gram occurs in enough labelled rows")
    return terms


def vectorizer(terms: list[str], input_col: str = "grams", output_col: str = "features") -> CountVectorizerModel:
    """0/1 presence vectors over a fixed vocabulary; unknown grams are ignored."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=input_col, outputCol=output_col, binary=True)


def presence_indices(features: str | Column) -> Column:
    """Sorted term indices present in a sparse vector column, as ``array<int>``."""
    c = F.col(features) if isinstance(features, str) else features
    return F.unwrap_udt(c)["indices"]


def _unit_hash(key: str | Column, *salt) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(*[F.lit(s) for s in salt], c)


def split_side(key: str | Column, head: str, seed: int = SPLIT_SEED) -> Column:
    """'train' or 'test', about half each, from the key, the head and a seed only."""
    return F.when(F.pmod(_unit_hash(key, seed, head, "split"), F.lit(2)) == 0, "train").otherwise("test")


def fold_of(key: str | Column, head: str, seed: int = FOLD_SEED, folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 from the key, the head and a seed only."""
    return F.pmod(_unit_hash(key, seed, head, "fold"), F.lit(folds)).cast("int")


def train_test_split(rows: DataFrame, heads=("pos", "neg"), key: str = "input_id", seed: int = SPLIT_SEED) -> DataFrame:
    """``input_id, head, side`` for every row and head."""
    sides = [F.struct(F.lit(h).alias("head"), split_side(key, h, seed).alias("side")) for h in heads]
    return rows.select(key, F.inline(F.array(*sides)))
