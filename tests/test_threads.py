"""Reply depths against a walk up every thread, and the purge of withdrawn comments."""

from __future__ import annotations

import random

from stancegrid.operators import quality, threads
from stancegrid.plans import cleaning, scoring
from stancegrid.plans import quality as quality_jobs
from tests.conftest import assert_same_rows, sf_dir


def _walked(parents: dict) -> dict:
    found = {}
    for start in parents:
        at, depth, seen = start, 1, set()
        while at in parents and at not in seen:
            seen.add(at)
            parent = parents[at] or ""
            if parent.startswith("t3_"):
                found[start] = depth
                break
            at, depth = parent[3:] if parent.startswith("t1_") else None, depth + 1
    return found


def test_depths_equal_a_walk_up_the_thread(spark, tmp_path):
    def store(df):
        path = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        df.write.parquet(path)
        return spark.read.parquet(path)

    # Made-up threads: a long chain, cycles, a missing parent, malformed parents and random replies.
    parents = {"c0": "t3_s"} | {f"c{i}": f"t1_c{i - 1}" for i in range(1, 70)}
    parents |= {"x": "t1_y", "y": "t1_x", "z": "t1_z", "below": "t1_x", "lost": "t1_none", "lower": "t1_lost"}
    parents |= {"none_given": None, "odd": "c0", "empty": "", "under_odd": "t1_odd", "case": "T1_c0"}
    draw = random.Random(3)
    for i in range(300):
        parents[f"r{i}"] = "t3_s" if i < 5 else f"t1_r{draw.randrange(i)}"
    rows = spark.createDataFrame(list(parents.items()), "id STRING, parent_id STRING")
    got = threads.reply_depths(rows, store)
    assert {r.id: r.depth for r in got.collect()} == _walked(parents)


def test_latest_parent_is_that_of_the_latest_row(spark):
    comments = spark.read.parquet(sf_dir("odd") + "/comments.parquet")
    # Captures alike in time and score, told apart by their text alone; made up for the test.
    twins = comments.limit(40).selectExpr("* except (parent_id, body)", "'t1_b' as parent_id", "'zz' as body")
    lower = twins.selectExpr("* except (parent_id, body)", "'t1_c' as parent_id", "'a' as body")
    rows = comments.unionByName(twins).unionByName(lower)
    want = quality.latest_per_key(rows).select("id", "parent_id")
    got = threads.latest_parents(rows)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_depth_report_covers_every_prediction(spark):
    base = sf_dir("sf0.01")
    report = scoring.sentiment_by_reply_depth(spark, base).collect()
    predictions = scoring.score_comments(spark, base)
    assert sum(r.rows for r in report) == predictions.count()
    assert abs(sum(r.rows * r.Positive for r in report) - predictions.where("pos_label = 1").count()) < 1e-6
    assert len({r.depth for r in report}) == len(report)


def test_purge_drops_every_capture_of_withdrawn_comments(spark):
    base = sf_dir("odd")
    assert_same_rows(quality_jobs.purge_deleted_comments(spark, base), base, quality_jobs.PURGE_DELETED_COMMENTS_SQL)


def test_purged_folder_is_clean_throughout(spark, tmp_path):
    columns = "id STRING, retrieved_on BIGINT, score BIGINT, body STRING"
    # Made-up captures: 'gone' was deleted later, 'back' was restored, 'tie' is decided by its text.
    rows = [
        ("gone", 1, 5, "text"), ("gone", 2, 0, "[deleted]"), ("gone", 2, 0, "[deleted]"),
        ("back", 1, 5, "[removed]"), ("back", 2, 5, "text"), ("tie", 1, 1, "[deleted]"), ("tie", 1, 1, "[removed]"),
        ("kept", 1, 1, "[deleted]"), ("kept", 1, 1, "[other]"), ("null", 1, 1, None), ("case", 1, 1, "[Deleted]"),
    ]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "comments.parquet"))
    kept = quality_jobs.purge_deleted_comments(spark, str(tmp_path))
    assert sorted(r.id for r in kept.collect()) == ["back", "back", "case", "kept", "kept", "null"]
    assert quality.withdrawn_ids(kept).isEmpty()
    folder = kept.inputFiles()[0].rsplit("/", 2)[0]
    corpus = spark.read.parquet(f"{folder}/cleaned_comments.parquet")
    assert {r.id for r in corpus.collect()} == {"back", "case", "kept", "null"}
    assert cleaning.sanitize_comments(spark, str(tmp_path)).count() == len(rows)
