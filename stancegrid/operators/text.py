"""DataFrame operators that clean a text column into tokens, strings and gram bags.

Every operator is a narrow projection: no shuffle, one pass over the rows, and
all work stays in the JVM.  The parsed text is computed once into its own column
before the n-gram expressions read it, so the regular-expression chain runs
once per row, not once for each kind of gram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stancegrid.functions import text as tx

_PARSED = "__parsed"


def normalize_whitespace(df: DataFrame, col: str = "body", out: str = "text") -> DataFrame:
    return df.withColumn(out, tx.normalize_whitespace(col))


def strip_links(df: DataFrame, col: str = "body", out: str = "text") -> DataFrame:
    return df.withColumn(out, tx.strip_links(col))


def normalize_mentions(df: DataFrame, col: str = "body", out: str = "text") -> DataFrame:
    return df.withColumn(out, tx.normalize_mentions(col))


def filter_charset(df: DataFrame, col: str = "body", out: str = "text") -> DataFrame:
    return df.withColumn(out, tx.filter_charset(col))


def tokenize(df: DataFrame, col: str = "body", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, tx.tokens(col))


def parsed_text(df: DataFrame, col: str = "body", out: str = "parsed") -> DataFrame:
    return df.withColumn(out, tx.parsed(col))


def ngrams(df: DataFrame, col: str = "body", n: int = 1, out: str | None = None) -> DataFrame:
    """Space-joined n-grams of a text column ('' when none, NULL for NULL text)."""
    name = out or {1: "unigrams", 2: "bigrams", 3: "trigrams"}.get(n, f"grams{n}")
    return df.withColumn(_PARSED, tx.parsed(col)).withColumn(name, tx.gram_string(_PARSED, n)).drop(_PARSED)


def sanitize(df: DataFrame, col: str = "body") -> DataFrame:
    """Add the parsed text and the unigram, bigram and trigram strings of a text column."""
    return (
        df.withColumn("parsed", tx.parsed(col))
        .withColumn("unigrams", tx.gram_string("parsed", 1))
        .withColumn("bigrams", tx.gram_string("parsed", 2))
        .withColumn("trigrams", tx.gram_string("parsed", 3))
    )


def gram_bag(df: DataFrame, col: str = "body", out: str = "grams", keep_empty: bool = True) -> DataFrame:
    """Add the gram bag of a text column: unigrams, then bigrams, then trigrams.

    With ``keep_empty`` an empty list contributes one '' entry; without it the bag
    holds only real grams.
    """
    bag = tx.gram_bag(*[tx.gram_string(_PARSED, n) for n in (1, 2, 3)])
    if not keep_empty:
        bag = F.array_remove(bag, "")
    return df.withColumn(_PARSED, tx.parsed(col)).withColumn(out, bag).drop(_PARSED)


def explode_grams(df: DataFrame, col: str = "grams", out: str = "gram", distinct: bool = False, keep_empty: bool = True) -> DataFrame:
    """One row per gram of each bag (per distinct gram of each bag with ``distinct``).

    ``explode_outer`` plus an explicit NULL filter is used on purpose: a plain
    ``explode`` lets the optimizer infer a ``size(bag) > 0`` filter and push
    it below the projection that builds the bag, which would rerun the whole
    cleaning chain inside that filter.
    """
    arr = F.array_distinct(F.col(col)) if distinct else F.col(col)
    exploded = df.select(F.explode_outer(arr).alias(out)).where(F.col(out).isNotNull())
    return exploded if keep_empty else exploded.where(F.col(out) != "")
