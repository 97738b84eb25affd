"""Data-quality operators: latest versions, validation, volume profiles, label counts, sampling.

They keep the raw dumps honest before the sentiment jobs read them:
re-crawled comments and stories collapse to their latest capture, rows the
jobs would silently lose are quarantined with a reason, and daily volumes and
label counts expose gaps, double deliveries and class balance.  Every grouping
is an aggregate with a map-side partial step, so a hot key (one id copied many
times, one busy day) never lands whole in one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stancegrid.constants import STORY_PREFIX, WITHDRAWN_BODIES
from stancegrid.functions import columns as C
from stancegrid.functions import text as tx
from stancegrid.operators.joins import broadcast_if_small


def latest_per_key(df: DataFrame, key: str = "id", order=("retrieved_on", "score")) -> DataFrame:
    """One row per key: the greatest row by ``order``, then by every other column in table order.

    NULL sorts below every value, strings compare in binary order and false
    below true, so the newest capture wins and exact copies collapse.  The
    comparison is one ``max`` over a struct, computed partially in every task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)]).alias("best")
    return df.groupBy(key).agg(F.max(packed).alias("best")).select(key, "best.*").select(*df.columns)


# Ids of this many repeated rows are broadcast.
REPEATED_BROADCAST_ROWS = 2_000_000


def latest_rows(df: DataFrame, key: str = "id", order=("retrieved_on", "score")) -> DataFrame:
    """The same rows as ``latest_per_key``, for tables in which most keys occur once.

    Those rows are kept where they are read.  Only rows whose key occurs
    again are compared, which spares the others a sort and a shuffle with all their text.
    """
    repeated = df.groupBy(F.col(key).alias("_again")).count().where("count > 1").select("_again")
    repeated = broadcast_if_small(repeated, REPEATED_BROADCAST_ROWS)
    again = df[key].eqNullSafe(repeated["_again"])
    several = df.join(repeated, again, "left_semi")
    return df.join(repeated, again, "left_anti").unionByName(latest_per_key(several, key, order))


def withdrawn_ids(comments: DataFrame, marks=WITHDRAWN_BODIES) -> DataFrame:
    """Ids of the comments whose latest capture has one of ``marks`` as its body.

    A body enters the comparison as its place among the sorted marks: odd if it
    is a mark, even between two.  The places order rows as their bodies would,
    so no text is shuffled.
    """
    body = F.col("body")
    places = [(body >= mark).cast("int") + (body > mark).cast("int") for mark in marks]
    place = sum(places[1:], places[0])
    latest = F.max(F.struct("retrieved_on", "score", place.alias("place")))
    return comments.where("id is not null").groupBy("id").agg(latest.alias("latest")).where("latest.place % 2 = 1").select("id")


def _hash_unit(key: Column, seed: int, salt: str, buckets: int = 1_000_000) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(buckets))


# Orphan link sets up to this many links are broadcast to the comment scan.
ORPHAN_LINKS_BROADCAST = 2_000_000


def classify_comments(
    comments: DataFrame,
    submissions: DataFrame,
    prefix: str = STORY_PREFIX,
    broadcast_links: int = ORPHAN_LINKS_BROADCAST,
) -> DataFrame:
    """Every comment row with ``problem``: 'null_body', 'bad_link', 'orphan_story' or NULL.

    The checks apply in that order and the first failing one is kept.  Being
    an orphan depends on the link alone, so the orphan links are found among
    the distinct links (a narrow aggregate) and only that set meets the
    comment rows: broadcast when a count shows it is small, so the comments
    themselves are never shuffled; a shuffle join beyond that size.
    """
    well_formed = F.coalesce(F.col("link_id").rlike(f"^{prefix}[a-z0-9]+\\z"), F.lit(False))
    links = comments.where(well_formed).select("link_id").distinct()
    links = links.withColumn("_story_key", C.submission_key("link_id", prefix))
    story_ids = submissions.select(F.col("id").alias("story_id")).distinct()
    orphans = links.join(story_ids, links["_story_key"] == story_ids["story_id"], "left_anti").select(
        F.col("link_id").alias("_orphan_link"), F.lit(True).alias("_orphan")
    )
    orphans = broadcast_if_small(orphans, broadcast_links)
    joined = comments.join(orphans, comments["link_id"] == orphans["_orphan_link"], "left")
    problem = (
        F.when(F.col("body").isNull(), "null_body")
        .when(~well_formed, "bad_link")
        .when(F.col("_orphan").isNotNull(), "orphan_story")
    )
    return joined.withColumn("problem", problem).select(*comments.columns, "problem")


# Up to this many labelled ids are broadcast to the comment scan.
LABELLED_BROADCAST_ROWS = 2_000_000


def classify_annotations(annotations: DataFrame, comments: DataFrame, valid=(-1, 0, 1)) -> DataFrame:
    """Every annotation row with ``problem``: 'unknown_comment', 'bad_label', 'conflict' or NULL.

    ``conflict`` means another row of the same input_id carries a different
    valid label.  Per-id label ranges come from an aggregate joined back, not
    from a window, so a hot id is pre-aggregated in every task.
    """
    label_ok = F.col("labeldjt").isin(*valid)
    ids = annotations.select("input_id").distinct()
    # The labelled ids are few, so comments are matched where they are read.
    known = comments.select(F.col("id").alias("input_id"))
    known = known.join(broadcast_if_small(ids, LABELLED_BROADCAST_ROWS), "input_id", "left_semi").distinct()
    known = known.withColumn("comment_known", F.lit(True))
    ranges = (
        annotations.where(label_ok)
        .groupBy(F.col("input_id").alias("range_id"))
        .agg(F.min("labeldjt").alias("lo"), F.max("labeldjt").alias("hi"))
    )
    a = annotations.join(known.withColumnRenamed("input_id", "known_id"), F.col("input_id") == F.col("known_id"), "left")
    a = a.join(ranges, F.col("input_id") == F.col("range_id"), "left")
    problem = (
        F.when(F.col("comment_known").isNull(), "unknown_comment")
        .when(F.col("labeldjt").isNull() | ~label_ok, "bad_label")
        .when(F.col("lo") != F.col("hi"), "conflict")
    )
    return a.withColumn("problem", problem).select(*annotations.columns, "problem")


def daily_volume(comments: DataFrame, tz: str = "UTC") -> DataFrame:
    """``day, rows, distinct_ids, repeated_rows`` per calendar day with comments.

    Rows repeat if all their columns are equal (NULLs too), which a digest of
    the row tells without shuffling the bodies; then ids are grouped, then days.
    """
    row = F.sha2(F.to_json(F.struct(*comments.columns)), 256)
    keyed = comments.select(C.epoch_to_date("created_utc", tz).alias("day"), "id", row.alias("row"))
    per_row = keyed.groupBy("day", "id", "row").agg(F.count(F.lit(1)).alias("copies"))
    per_id = per_row.groupBy("day", "id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_id.groupBy("day").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("repeated_rows"),
    )


def label_class_counts(annotations: DataFrame, targets=("labeldem", "labelgop", "labeldjt")) -> DataFrame:
    """``target, label, rows`` for every target column and value, NULL included."""
    pairs = ", ".join(f"'{t}', {t}" for t in targets)
    long = annotations.select(F.expr(f"stack({len(targets)}, {pairs}) AS (target, label)"))
    return long.groupBy("target", "label").agg(F.count(F.lit(1)).alias("rows"))


def labelled_agreement(annotations: DataFrame, targets=("labeldem", "labelgop", "labeldjt")) -> DataFrame:
    """Per target, how many ids carry several labels and on how many of these all labels are equal.

    ``target, comments, agreeing, agreement``; every row is one labelling, and
    NULL labels are none.  ``agreement`` is NULL for a target without such ids.
    """
    one_id = annotations.groupBy("input_id").agg(
        *[F.struct(F.count(t).alias("n"), F.min(t).alias("low"), F.max(t).alias("high")).alias(t) for t in targets]
    )
    several = [F.col(t)["n"] > 1 for t in targets]
    agreed = [F.col(t)["low"] == F.col(t)["high"] for t in targets]
    counts = one_id.agg(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("target"),
                    F.count_if(s).alias("comments"),
                    F.count_if(s & a).alias("agreeing"),
                )
                for t, s, a in zip(targets, several, agreed)
            ]
        ).alias("found")
    )
    rows = counts.select(F.inline("found"))
    share = F.when(F.col("comments") > 0, F.col("agreeing") / F.col("comments"))
    return rows.withColumn("agreement", share.cast("double"))


def labelling_sample(comments: DataFrame, annotations: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Ids of a repeatable ~``rate`` sample of unlabelled comments with real text.

    An id is drawn when a hash of the id and the seed falls below the rate, so
    the draw is independent per id and of partitioning.  The draw is applied
    before the distinct and the anti-join, which then see ~``rate`` of the rows.
    """
    body = F.col("body")
    real = body.isNotNull() & (body != "") & ~body.isin(*WITHDRAWN_BODIES)
    drawn = comments.where(real & (_hash_unit(F.col("id"), seed, "label-sample") < int(rate * 1_000_000)))
    drawn = drawn.select("id").distinct()
    labelled = annotations.select("input_id").distinct()
    return drawn.join(labelled, drawn["id"] == labelled["input_id"], "left_anti")


def approx_distinct(values: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct values (relative error ``rsd``)."""
    return values.agg(F.approx_count_distinct(col, rsd).cast("long").alias("distinct_grams"))


# Beyond this many words tied for the last place, all grams are counted.
MAX_FREQUENT_WORDS = 2_000


def top_grams(corpus: DataFrame, k: int = 100, max_words: int = MAX_FREQUENT_WORDS) -> DataFrame:
    """``gram, est_rows``: the ``k`` non-empty grams found in the most rows of a corpus with a ``tokens`` column.

    A gram is in no more rows than each of its words, and ``k`` words alone reach
    the count of the ``k``-th word.  So words are counted first; then a mark takes the
    place of every rarer word, which leaves only grams that can be on the list.
    The counts are exact, yet the many rare grams are never shuffled.
    """

    def counted(grams: DataFrame) -> DataFrame:
        bag = F.array_distinct(F.concat(*grams.columns))
        rows = grams.select(F.explode_outer(bag).alias("gram")).where("gram != ''")
        return rows.groupBy("gram").agg(F.count(F.lit(1)).alias("est_rows"))

    words = counted(corpus.select(tx.ngram_array("tokens", 1).alias("g1"))).persist(StorageLevel.MEMORY_AND_DISK)
    top = [r["est_rows"] for r in words.orderBy(F.desc("est_rows")).limit(k).collect()]
    least = top[-1] if len(top) == k else 0
    frequent = [r["gram"] for r in words.where(F.col("est_rows") >= least).select("gram").limit(max_words + 1).collect()]
    words.unpersist()
    if len(frequent) <= max_words:
        known = F.transform("tokens", lambda t: F.when(t.isin(frequent), t).otherwise(tx.SENTENCE_MARKS[0]))
        corpus = corpus.select(known.alias("tokens"))
    # Tokens and grams get columns of their own, so that each is computed once.
    counts = counted(corpus.select(*[tx.ngram_array("tokens", n).alias(f"g{n}") for n in (1, 2, 3)]))
    return counts.orderBy(F.col("est_rows").desc(), F.col("gram").asc()).limit(k)
