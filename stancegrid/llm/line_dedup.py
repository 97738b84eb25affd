"""Boilerplate lines by how many of a site's pages carry them.

A line that many pages of one site share is a banner, a licence or a menu, not
content.  For every site, the pages that contain a line are divided by the site's
pages, and lines above ``MAX_RATIO`` are dropped from that site's documents.

A group of pages that share most of their lines counts as one page, or the lines of a much-copied article
would pass for boilerplate.  Pages that are mostly template share most lines as well, but
say something of their own: lines made of words that the group does not share.  Those count each for itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import documents, spare_name, stored
from stancegrid.llm.simhash import connected

MAX_RATIO = 0.01
# One or two pages show no habit of a site, however few pages it has.
MIN_PAGES = 3
# A group shares the lines and words found on more than this part of its pages.
SHARED = 0.1
# A page speaks for itself with at least this many words of its own, if they are over a third of its unshared lines.
OWN_WORDS = 2
# Pages are grouped if one of so many bands of so many least line hashes is equal: likely from two thirds of shared lines on.
BANDS = 12
BAND_ROWS = 8


def _line_keys(text: Column) -> Column:
    """Hashes of the lines that are not blank, each once."""
    lines = F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def page_families(pages: DataFrame) -> DataFrame:
    """``pages`` (``site``, ``text_key``, ``lines``) with the ``family`` of pages of one site that share most of their lines."""

    def band(number: Column) -> Column:
        rows = F.sequence(F.lit(0), F.lit(BAND_ROWS - 1))
        least = F.transform(rows, lambda row: F.array_min(F.transform("lines", lambda line: F.xxhash64(line, number * BAND_ROWS + row))))
        return F.xxhash64(F.lit("band"), number, least)

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)
    keyed = pages.where(F.size("lines") > 0).select("text_key", F.xxhash64("site").alias("at"), F.explode(bands).alias("band"))
    keyed = stored(keyed.distinct(), "line-bands")
    buckets = keyed.groupBy("at", "band").agg(F.min("text_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keyed.join(buckets, ["at", "band"]).where("text_key != first").select(F.col("text_key").alias("a"), F.col("first").alias("b"))
    roots = connected(links.distinct())
    pages = pages.join(roots, pages["text_key"] == roots["node"], "left")
    return pages.withColumn("family", F.xxhash64("site", F.coalesce("root", "text_key"))).drop("node", "root")


def pages_of_their_own(texts: DataFrame, pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``text_key`` of the pages that share most lines with others but have lines of their own.

    ``texts`` has ``text_key`` and ``text``, ``pages`` is from ``page_families``.
    """
    sizes = pages.groupBy("family").agg(F.countDistinct("text_key").alias("texts")).where(F.col("texts") >= min_pages)
    # Written first, the groups have a known size: usually few texts are in one, and they are broadcast.
    crowd = stored(pages.join(sizes, "family").select("family", "texts", "text_key").distinct(), "page-groups")
    words = F.transform(F.split("line", r"\s+"), lambda word: F.xxhash64(word))
    lines = texts.join(crowd, "text_key").select("family", "texts", "text_key", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("family", "texts", "text_key", F.trim("line").alias("line")).where("line != ''")
    lines = lines.groupBy("family", "texts", "text_key", F.xxhash64("line").alias("key")).agg(F.max(words).alias("words"))
    lines = stored(lines, "lines-of-groups")

    shared = F.greatest(F.lit(1), F.col("texts") * SHARED)
    counted = lines.groupBy("family", "texts", "key").agg(F.count(F.lit(1)).alias("n"), F.max("words").alias("words"))
    counted = stored(counted, "counted-lines")
    common = counted.select("family", "texts", "n", F.explode(F.array_distinct("words")).alias("word"))
    common = common.groupBy("family", "texts", "word").agg(F.sum("n").alias("n")).where(F.col("n") > shared)
    rare = counted.where(F.col("n") <= shared).select("family", "key", F.explode("words").alias("word"))
    rare = rare.join(common.select("family", "word", F.lit(0).alias("own")), ["family", "word"], "left")
    rare = rare.groupBy("family", "key").agg(F.count(F.lit(1)).alias("words"), F.sum(F.coalesce("own", F.lit(1))).alias("own"))
    found = lines.select("family", "text_key", "key").join(rare, ["family", "key"]).groupBy("text_key")
    found = found.agg(F.sum("own").alias("own"), F.sum("words").alias("words"))
    return found.where((F.col("own") >= OWN_WORDS) & (3 * F.col("own") > F.col("words"))).select("text_key")


def boilerplate_lines(
    docs: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site (null: one site), the hashes of its boilerplate lines.

    A site's list holds at most its average number of lines a page divided by ``max_ratio``.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(site).alias("site"), F.col(text).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    pages = page_families(stored(texts.select("site", "text_key", _line_keys(F.col("text")).alias("lines")), "page-lines"))
    own = stored(pages_of_their_own(texts.select("text_key", "text"), pages, min_pages), "own-pages")
    own = own.withColumnRenamed("text_key", "own_key")
    pages = pages.join(own, pages["text_key"] == own["own_key"], "left")
    pages = pages.select("site", F.coalesce("own_key", "family").alias("page"), "lines")
    totals = pages.groupBy("site").agg(F.countDistinct("page").alias("pages"))
    lines = pages.select("site", "page", F.explode("lines").alias("line")).groupBy("site", "line")
    lines = lines.agg(F.countDistinct("page").alias("n")).where(F.col("n") >= min_pages)
    frequent = lines.alias("l").join(totals.alias("t"), F.col("l.site").eqNullSafe(F.col("t.site")))
    frequent = frequent.where(F.col("n") > max_ratio * F.col("pages")).select("l.site", "line")
    return frequent.groupBy("site").agg(F.collect_list("line").alias("frequent"))


def drop_boilerplate(
    docs: DataFrame,
    site: str = "source",
    text: str = "text",
    n_chars: str = "n_chars",
    dropped: str | None = None,
    max_ratio: float = MAX_RATIO,
) -> DataFrame:
    """``docs`` without their sites' boilerplate lines; every row stays.

    ``n_chars``, where there is such a column, follows the new text.  With
    ``dropped``, a column of that name counts the lines taken out.  Null texts stay
    null, and blank lines stay where they are.
    """
    # Written first, the lists have a known size: small ones are broadcast, and large ones are not.
    frequent = stored(boilerplate_lines(docs, site, text, max_ratio), "boilerplate")
    site_name, list_name, kept_name = (spare_name(docs, name) for name in ("site", "frequent", "kept"))
    frequent = frequent.toDF(site_name, list_name)
    joined = docs.join(frequent, docs[site].eqNullSafe(frequent[site_name]), "left")
    lines = F.split(text, "\n")
    good = F.filter(lines, lambda line: ~F.array_contains(F.col(list_name), F.xxhash64(F.trim(line))))
    joined = joined.withColumn(kept_name, F.when(F.col(list_name).isNull(), lines).otherwise(good))
    changes = {text: F.array_join(kept_name, "\n")}
    if n_chars in docs.columns:
        changes[n_chars] = F.length(changes[text]).cast(docs.schema[n_chars].dataType)
    if dropped:
        changes[dropped] = F.size(lines) - F.size(kept_name)
    return joined.withColumns(changes).drop(site_name, list_name, kept_name)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without boilerplate lines, with how many were dropped."""
    docs = drop_boilerplate(documents(spark, base_dir), dropped="dropped_lines")
    return docs.select("doc_id", "source", "text", "n_chars", "dropped_lines")
