"""Data-quality jobs and gram sketches: DuckDB statements, edge rows and sampling bounds."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancegrid.operators import quality as q
from stancegrid.operators import text as textops
from stancegrid.plans import quality
from tests.conftest import assert_same_rows, sf_dir

SQL_QUERIES = [
    (quality.dedupe_comments, quality.DEDUPE_COMMENTS_SQL),
    (quality.dedupe_submissions, quality.DEDUPE_SUBMISSIONS_SQL),
    (quality.validate_comments, quality.VALIDATE_COMMENTS_SQL),
    (quality.validate_annotations, quality.VALIDATE_ANNOTATIONS_SQL),
    (quality.daily_comment_volume, quality.DAILY_COMMENT_VOLUME_SQL),
    (quality.label_class_counts, quality.LABEL_CLASS_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", SQL_QUERIES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_queries_match_sql(spark, scale, query, statement):
    base = sf_dir(scale)
    assert_same_rows(query(spark, base), base, statement)


def test_latest_version_wins_with_nulls_lowest(spark):
    # Made-up captures of two comments, with NULLs and an exact repeat.
    rows = spark.createDataFrame(
        [
            ("a", 1, 5, "old"),
            ("a", 2, 1, None),
            ("a", 2, 1, "x"),
            ("a", 2, 1, "x"),
            ("b", None, 3, "only"),
        ],
        "id STRING, retrieved_on BIGINT, score BIGINT, body STRING",
    )
    got = {r.id: (r.retrieved_on, r.score, r.body) for r in q.latest_per_key(rows).collect()}
    assert got == {"a": (2, 1, "x"), "b": (None, 3, "only")}


def test_comment_problems_in_order(spark):
    # Made-up comments, one per validation outcome.
    comments = spark.createDataFrame(
        [
            ("1", None, "t3_zz"),
            ("2", "x", "t3_ABC"),
            ("3", "x", "t1_abc"),
            ("4", "x", "t3_missing"),
            ("5", "", "t3_abc"),
            ("6", "[deleted]", "t3_abc"),
            ("7", "x", None),
        ],
        "id STRING, body STRING, link_id STRING",
    )
    stories = spark.createDataFrame([("abc",), ("abc",)], "id STRING")
    got = {r.id: r.problem for r in q.classify_comments(comments, stories).collect()}
    assert got == {"1": "null_body", "2": "bad_link", "3": "bad_link", "4": "orphan_story", "5": None, "6": None, "7": "bad_link"}


def test_label_problems_in_order(spark):
    # Made-up labels, one per validation outcome.
    comments = spark.createDataFrame([("c1",), ("c2",), ("c3",)], "id STRING")
    labels = spark.createDataFrame(
        [("c1", 1), ("c1", -1), ("c2", 0), ("c2", 0), ("c2", None), ("c3", 2), (" c3", 1), ("C1", 1)],
        "input_id STRING, labeldjt INT",
    )
    got = Counter((r.input_id, r.labeldjt, r.problem) for r in q.classify_annotations(labels, comments).collect())
    assert got == Counter(
        {
            ("c1", 1, "conflict"): 1,
            ("c1", -1, "conflict"): 1,
            ("c2", 0, None): 2,
            ("c2", None, "bad_label"): 1,
            ("c3", 2, "bad_label"): 1,
            (" c3", 1, "unknown_comment"): 1,
            ("C1", 1, "unknown_comment"): 1,
        }
    )


def test_labelling_sample_is_repeatable_and_bounded(spark):
    base = sf_dir("sf0.1")
    comments = spark.read.parquet(f"{base}/comments.parquet")
    annotations = spark.read.parquet(f"{base}/annotations.parquet")
    first = {r.id for r in q.labelling_sample(comments, annotations).collect()}
    again = {r.id for r in q.labelling_sample(comments.repartition(7), annotations).collect()}
    assert first == again
    body = F.col("body")
    eligible = (
        comments.where(body.isNotNull() & (body != "") & ~body.isin("[deleted]", "[removed]"))
        .select("id")
        .distinct()
        .join(annotations, F.col("id") == F.col("input_id"), "left_anti")
    )
    eligible_ids = {r.id for r in eligible.collect()}
    n = len(eligible_ids)
    assert first <= eligible_ids
    assert abs(len(first) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)


def test_gram_sketches_against_exact_counts(spark):
    base = sf_dir("sf0.01")
    estimate = quality.approx_distinct_grams(spark, base).collect()[0].distinct_grams
    bags = textops.gram_bag(spark.read.parquet(f"{base}/comments.parquet").where(F.col("body").isNotNull()))
    per_row = [set(g for g in r.grams if g) for r in bags.select("grams").collect()]
    exact = len(set().union(*per_row))
    assert abs(estimate - exact) <= 0.05 * exact
    freq = Counter(g for grams in per_row for g in grams)
    top = quality.approx_top_grams(spark, base).collect()
    assert len(top) == 100
    n = len(per_row)
    cutoff = sorted(freq.values(), reverse=True)[99]
    returned = {r.gram for r in top}
    for r in top:
        assert abs(r.est_rows - freq[r.gram]) <= 0.001 * n
        assert freq[r.gram] >= cutoff - 0.002 * n
    assert all(g in returned for g, c in freq.items() if c > cutoff + 0.002 * n)


def test_top_grams_equal_a_full_count(spark):
    # Made-up texts in which pairs and runs of common words are common themselves.
    draw = random.Random(5)
    texts = [[draw.choice("a b c d e . ! rare1 rare2".split()) for _ in range(draw.randrange(12))] for _ in range(300)]
    texts += [[f"once{i}"] for i in range(50)] + [[""], []]
    corpus = spark.createDataFrame([(t,) for t in texts], "tokens ARRAY<STRING>")
    counts = Counter()
    for tokens in texts:
        grams = set()
        for n in (1, 2, 3):
            for i in range(len(tokens) - n + 1):
                if not {"", ".", "!"} & set(tokens[i : i + n]):
                    grams.add("_".join(tokens[i : i + n]))
        counts.update(grams)
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    for k, max_words in ((3, 100), (20, 100), (20, 2), (10_000, 100)):
        got = [tuple(r) for r in q.top_grams(corpus, k, max_words).collect()]
        assert got == ranked[:k]
