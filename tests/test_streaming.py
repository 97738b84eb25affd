"""Streaming jobs over landing files written here in waves, stopped and restarted between waves."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancegrid.operators import aggregates as agg
from stancegrid.operators import joins
from stancegrid.plans import prepare, scoring, training
from stancegrid.sources import files
from stancegrid.streaming import jobs
from tests.conftest import sf_dir


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark):
    base = sf_dir("sf0.01")
    return base, {
        name: spark.read.parquet(f"{base}/{name}.parquet") for name in ("comments", "submissions", "annotations")
    }


def _run_waves(spark, comments, start, waves=3):
    folder = tempfile.mkdtemp(prefix="stancegrid-stream-")
    landing = os.path.join(folder, "landing")
    wave = F.pmod(F.xxhash64(*[F.col(c) for c in comments.columns]), F.lit(waves))
    for w in range(waves):
        files.write_json(comments.where(wave == w).repartition(2), landing, mode="append")
        query = start(landing, folder)
        query.awaitTermination()
        assert query.exception() is None
    return folder


def test_stage_stream_is_exactly_once(spark, tables):
    _, t = tables

    def start(landing, folder):
        return jobs.start_stage_comments(spark, landing, f"{folder}/table", f"{folder}/ckpt", max_files_per_trigger=1)

    folder = _run_waves(spark, t["comments"], start)
    assert _multiset(spark.read.parquet(f"{folder}/table")) == _multiset(t["comments"])


def test_dedupe_stream_emits_each_id_once(spark, tables):
    _, t = tables

    def start(landing, folder):
        return jobs.start_dedupe_comments(spark, landing, f"{folder}/table", f"{folder}/ckpt")

    folder = _run_waves(spark, t["comments"], start)
    out = spark.read.parquet(f"{folder}/table")
    assert out.count() == t["comments"].select("id").distinct().count()
    assert out.select("id").distinct().count() == out.count()
    assert out.subtract(t["comments"]).count() == 0


def test_daily_and_state_streams_equal_batch(spark, tables):
    _, t = tables

    def daily(landing, folder):
        return jobs.start_daily_sentiment(spark, landing, t["submissions"], t["annotations"], f"{folder}/daily", f"{folder}/ckpt-d")

    folder = _run_waves(spark, t["comments"], daily)
    batch = agg.by_day(prepare.stand_in_predictions(t["comments"], t["submissions"], t["annotations"]))
    got = jobs.latest_published(spark, f"{folder}/daily")
    assert {r.date: (r.Positive, r.Negative) for r in got.collect()} == {
        r.date: (r.Positive, r.Negative) for r in batch.collect()
    }

    def states(landing, folder):
        return jobs.start_state_counts(spark, landing, t["submissions"], f"{folder}/states", f"{folder}/ckpt-s")

    folder = _run_waves(spark, t["comments"], states)
    batch = agg.count_by_state(prepare.scoring_rows(t["comments"], t["submissions"]))
    assert _multiset(jobs.latest_published(spark, f"{folder}/states")) == _multiset(batch)


def test_score_stream_equals_batch(spark, tables):
    base, t = tables
    model = training.load_heads(training.train_or_load(spark, base))

    def start(landing, folder):
        return jobs.start_score_comments(spark, landing, t["submissions"], model, f"{folder}/table", f"{folder}/ckpt")

    folder = _run_waves(spark, t["comments"], start)
    assert _multiset(spark.read.parquet(f"{folder}/table")) == _multiset(scoring.score_comments(spark, base))


def test_scoring_shuffles_stories_too_large_to_send_with_every_batch(spark, tables, monkeypatch):
    # Made-up stories with titles of 20 MB together.
    large = spark.range(20).select(F.col("id").cast("string"), F.repeat(F.lit("t"), 2**20).alias("title"), F.lit(1).alias("score"))
    found = []
    monkeypatch.setattr(jobs, "score_rows", lambda comments, stories, model: found.append(stories) or comments)
    monkeypatch.setattr(jobs, "_append_parquet", lambda *args: None)
    for stories in (large, tables[1]["submissions"]):
        jobs.start_score_comments(spark, tempfile.mkdtemp(prefix="stancegrid-stream-"), stories, None, "", "")
    assert ["ResolvedHint" in s._jdf.queryExecution().analyzed().toString() for s in found] == [False, True]


def test_hot_story_is_spread_when_stories_are_not_broadcast(spark, tables, monkeypatch):
    _, t = tables
    monkeypatch.setattr(jobs, "STATIC_BROADCAST_ROWS", 0)
    stories, salts = jobs._stories(t["submissions"])
    rows = t["comments"].where("link_id is not null").select("id", "link_id", "created_utc")
    hot = rows.groupBy("link_id").count().orderBy(F.desc("count")).first()
    keys = joins.join_stories(rows, stories, salts=salts)
    assert _multiset(keys) == _multiset(joins.join_stories(rows, stories))
    spread = rows.where(F.col("link_id") == hot["link_id"]).groupBy(F.pmod(F.xxhash64(*rows.columns), F.lit(salts))).count()
    assert spread.agg(F.max("count")).first()[0] < hot["count"] / 4

    def states(landing, folder):
        return jobs.start_state_counts(spark, landing, t["submissions"], f"{folder}/states", f"{folder}/ckpt-s")

    folder = _run_waves(spark, t["comments"], states, waves=1)
    batch = agg.count_by_state(prepare.scoring_rows(t["comments"], t["submissions"]))
    assert _multiset(jobs.latest_published(spark, f"{folder}/states")) == _multiset(batch)


@pytest.mark.parametrize("stories_first", [True, False])
def test_comments_and_stories_meet_in_any_order(spark, tables, stories_first):
    _, t = tables
    folder = tempfile.mkdtemp(prefix="stancegrid-stream-")
    comments, stories = t["comments"], t["submissions"]
    late = F.col("score") % 2 == 0
    waves = [(comments.where(late), stories.limit(0)), (comments.limit(0), stories.where(~late)), (comments.where(~late), stories.where(late))]
    for some_comments, some_stories in waves[::-1] if stories_first else waves:
        files.write_json(some_comments, f"{folder}/comments", mode="append")
        files.write_json(some_stories, f"{folder}/stories", mode="append")
        query = jobs.start_join_stories(spark, f"{folder}/comments", f"{folder}/stories", f"{folder}/table", f"{folder}/ckpt")
        query.awaitTermination()
        assert query.exception() is None
    want = prepare.scoring_rows(comments, stories).drop("comment_id")
    assert want.count() and _multiset(spark.read.parquet(f"{folder}/table").select(want.columns)) == _multiset(want)
