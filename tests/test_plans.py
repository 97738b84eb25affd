"""Physical plans: no Python workers, map-side partial aggregation, top-k without a full sort."""

from __future__ import annotations

import pytest

from stancegrid.plans import cleaning, quality, reports, rows, scoring
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        cleaning.gram_bags,
        cleaning.parsed_text,
        rows.scoring_rows,
        reports.sentiment_by_story,
        reports.state_map_data,
        quality.daily_comment_volume,
        quality.approx_top_grams,
        scoring.scoring_input,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_worker(spark, query):
    plan = _plan(query(spark, sf_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "query",
    [reports.sentiment_by_story, reports.sentiment_by_day, reports.comment_count_by_state, quality.approx_top_grams],
    ids=lambda q: q.__name__,
)
def test_aggregates_combine_map_side(spark, query):
    plan = query(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan


def test_top_k_is_not_a_full_sort(spark):
    base = sf_dir("sf0.01")
    from stancegrid.operators import aggregates as agg

    story = reports.sentiment_by_story(spark, base)
    plan = _plan(agg.top_stories(story, "neg", 10))
    assert "TakeOrderedAndProject" in plan


def test_text_work_is_one_narrow_stage(spark):
    # Once rows are spread, cleaning adds no shuffle of its own.
    base = sf_dir("sf0.01")
    comments = spark.read.parquet(f"{base}/comments.parquet").repartition(8)
    from stancegrid.operators import text as textops

    plan = _plan(textops.sanitize(comments))
    assert plan.count("Exchange") == 1


def test_hot_story_partition_is_split(spark):
    # Made-up comments where one story holds a third of all rows; broadcasts are
    # disabled so the comment-to-story join must shuffle.
    from pyspark.sql import functions as F

    from stancegrid.plans import prepare

    n = 30000
    comments = spark.range(n).select(
        F.concat(F.lit("c"), F.col("id").cast("string")).alias("id"),
        F.concat(F.sha2(F.col("id").cast("string"), 256), F.sha2(F.col("id").cast("string"), 512)).alias("body"),
        F.when(F.col("id") % 3 == 0, F.lit("t3_hot"))
        .otherwise(F.concat(F.lit("t3_s"), (F.col("id") % 997).cast("string")))
        .alias("link_id"),
        F.col("id").alias("created_utc"),
        F.lit(None).cast("string").alias("author_flair_text"),
        F.lit(1).cast("long").alias("score"),
    )
    stories = spark.range(997).select(
        F.concat(F.lit("s"), F.col("id").cast("string")).alias("id"), F.lit("t").alias("title"), F.lit(1).cast("long").alias("score")
    ).unionByName(spark.createDataFrame([("hot", "t", 1)], "id STRING, title STRING, score BIGINT"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = prepare.scoring_rows(comments.repartition(8), stories)
        total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.length("body")).alias("chars"))
        assert total.collect()[0].rows == n
        final = total._jdf.queryExecution().executedPlan().toString()
        assert "isSkew=true" in final or "skew=true" in final
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_labels_broadcast_only_under_the_limit(spark):
    from stancegrid.operators import joins

    base = sf_dir("sf0.01")
    comments = spark.read.parquet(f"{base}/comments.parquet")
    labels = spark.read.parquet(f"{base}/annotations.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = _plan(joins.join_labels(comments, labels))
        large = _plan(joins.join_labels(comments, labels, broadcast_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small and "SortMergeJoin" not in small
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large


def test_broadcast_check_bounds_bytes(spark):
    from stancegrid.operators import joins

    # Made-up rows: few, but with long text.
    rows = spark.createDataFrame([(str(i), "x" * 1000) for i in range(50)], "id STRING, title STRING")
    assert "ResolvedHint" in rows.transform(lambda d: joins.broadcast_if_small(d, 100))._jdf.queryExecution().analyzed().toString()
    kept = joins.broadcast_if_small(rows, 100, max_bytes=10_000)
    assert "ResolvedHint" not in kept._jdf.queryExecution().analyzed().toString()
    few_rows = joins.broadcast_if_small(rows, 10)
    assert "ResolvedHint" not in few_rows._jdf.queryExecution().analyzed().toString()


def test_text_work_is_spread_only_when_asked(spark):
    from stancegrid.plans.cleaning import TEXT_PARTITIONS, spread

    table = spark.range(0, 1000, 1, 1)
    assert spread(table) is table
    spark.conf.set(TEXT_PARTITIONS, "3")
    try:
        assert spread(table).rdd.getNumPartitions() == 3
    finally:
        spark.conf.unset(TEXT_PARTITIONS)


def test_labels_are_joined_before_stories(spark):
    from stancegrid.plans import prepare

    base = sf_dir("sf0.001")
    comments, stories, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("comments", "submissions", "annotations"))
    plan = prepare.stand_in_predictions(comments, stories, labels)._jdf.queryExecution().optimizedPlan().toString()
    joins_ = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "title" not in joins_[1] and "input_id" in joins_[1] and "input_id" not in joins_[0]


def test_daily_series_reads_its_input_once(spark):
    from stancegrid.plans import reports

    plan = _plan(reports.daily_sentiment_series(spark, sf_dir("sf0.001")))
    assert plan.split("== Initial Plan ==")[-1].count("comments.parquet") == 1


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    from stancegrid.sources.tables import shared_dir

    conf = SimpleNamespace(get=lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn")))
