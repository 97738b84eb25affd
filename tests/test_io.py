"""Readers, writers and stored tables: exact round trips with awkward rows built here."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancegrid.operators import joins
from stancegrid.operators.quality import latest_per_key
from stancegrid.plans import staging
from stancegrid.sources import files, tables
from stancegrid.sources.schemas import COMMENTS_SCHEMA, SUBMISSIONS_SCHEMA
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="stancegrid-io-"), name)


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


# Made-up titles covering the characters a CSV report must protect.
AWKWARD_TITLES = [
    'comma, inside',
    'a "quoted" word',
    "line\nbreak",
    "carriage\r\nreturn",
    "  padded  ",
    "",
    None,
    "café — \U0001f600",
    "&amp; entity",
    'trailing quote"',
]


def test_report_round_trip_keeps_text(spark):
    df = spark.createDataFrame([(str(i), t, i) for i, t in enumerate(AWKWARD_TITLES)], "id STRING, title STRING, score BIGINT")
    path = _fresh("report")
    files.write_report(df, path)
    data_files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(data_files) == 1
    back = files.read_report(spark, path, "id STRING, title STRING, score BIGINT")
    assert _multiset(back) == _multiset(df)
    with pytest.raises(Exception):
        files.write_report(df, path)
    files.write_report(df.limit(2), path, mode="overwrite")
    assert files.read_report(spark, path, "id STRING, title STRING, score BIGINT").count() == 2


def test_json_dump_round_trip(spark):
    base = sf_dir("odd")
    comments = spark.read.parquet(f"{base}/comments.parquet")
    path = _fresh("comments-json")
    files.write_json(comments.repartition(3), path)
    assert all(f.endswith(".json.bz2") for f in os.listdir(path) if f.startswith("part-"))
    back = staging.read_comments_dump(spark, path)
    assert back.schema == COMMENTS_SCHEMA
    assert _multiset(back) == _multiset(comments)


def test_json_reader_ignores_unknown_keys_and_fails_on_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="stancegrid-io-")
    good = os.path.join(folder, "good.json")
    with open(good, "w") as fh:
        # Made-up dump lines: one with an extra key, one without optional keys.
        fh.write('{"id": "x1", "title": "t", "score": 3, "extra": [1, 2]}\n')
        fh.write('{"id": "x2"}\n')
    got = staging.read_submissions_dump(spark, good).collect()
    assert [(r.id, r.title, r.score) for r in got] == [("x1", "t", 3), ("x2", None, None)]
    bad = os.path.join(folder, "bad.json")
    with open(bad, "w") as fh:
        fh.write('{"id": "x1"}\n{not json\n')
    with pytest.raises(Exception):
        staging.read_submissions_dump(spark, bad).collect()
    quarantined = files.read_json(spark, bad, SUBMISSIONS_SCHEMA, fail_on_bad_lines=False)
    rows = quarantined.collect()
    assert [r.id for r in rows if r._corrupt_record is None] == ["x1"]
    assert [r._corrupt_record for r in rows if r._corrupt_record is not None] == ["{not json"]


def test_annotations_csv_round_trip(spark):
    # Made-up labels: ids with a leading space and upper case, NULLs and out-of-range values.
    labels = spark.createDataFrame(
        [(" c1", 1, None, 2), ("C2", None, 0, -1), ("c3", -2, 11, None), ("c3", -2, 11, None)],
        "input_id STRING, labeldem INT, labelgop INT, labeldjt INT",
    )
    path = _fresh("labels-csv")
    staging.write_annotations_csv(labels.repartition(1), path)
    header = open(os.path.join(path, [f for f in os.listdir(path) if f.startswith("part-")][0])).readline().strip()
    assert header == "Input_id,labeldem,labelgop,labeldjt"
    back = staging.read_annotations_csv(spark, path)
    assert back.columns == ["input_id", "labeldem", "labelgop", "labeldjt"]
    assert _multiset(back) == _multiset(labels)


def test_load_or_build_reuses_and_refreshes(spark):
    path = _fresh("stored")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3 + len(calls))

    first = files.load_or_build(spark, path, build)
    again = files.load_or_build(spark, path, build)
    assert len(calls) == 1 and first.inputFiles() == again.inputFiles() and again.count() == 4
    fresh = files.load_or_build(spark, path, build, refresh=True)
    assert len(calls) == 2 and fresh.count() == 5
    assert files.list_versions(spark, path) == [1, 2]


def test_unfinished_versions_are_ignored(spark):
    path = _fresh("stored")
    os.makedirs(os.path.join(path, "v=000001"))
    assert files.latest_version_path(spark, path) is None
    assert files.next_version_path(spark, path).rsplit("/", 1)[-1].startswith("v=000002-")


def test_staging_reads_dumps_once(spark):
    base = sf_dir("sf0.001")
    comments = spark.read.parquet(f"{base}/comments.parquet")
    dump = _fresh("comments-json")
    files.write_json(comments.repartition(2), dump)
    out = _fresh("staged")
    staged = staging.stage_raw_inputs(spark, {"comments": dump}, out)
    counts = {r.table_name: r.rows for r in staging.staged_counts(staged).collect()}
    assert counts == {"comments": comments.count()}
    again = staging.stage_raw_inputs(spark, {"comments": dump}, out)
    assert again["comments"].inputFiles() == staged["comments"].inputFiles()


def test_merging_batches_keeps_latest_versions(spark):
    base = sf_dir("odd")
    comments = spark.read.parquet(f"{base}/comments.parquet")
    batch = F.pmod(F.xxhash64("id", "retrieved_on", "body"), F.lit(3))
    table = _fresh("merged")
    for b in (1, 2, 0, 2):
        staging.merge_comment_batch(spark, comments.where(batch == b), table)
    assert _multiset(staging.read_merged_comments(spark, table)) == _multiset(latest_per_key(comments))
    assert staging.read_merged_comments(spark, table).schema == COMMENTS_SCHEMA


def test_merged_batches_are_compacted_and_not_rewritten(spark):
    comments = spark.read.parquet(sf_dir("odd") + "/comments.parquet")
    batch = F.pmod(F.xxhash64("id", "retrieved_on", "body"), F.lit(5))
    table, want = _fresh("compacted"), _multiset(latest_per_key(comments))
    for b in range(5):
        path = staging.merge_comment_batch(spark, comments.where(batch == b), table, compact_every=2)
        assert spark.read.parquet(path).count() <= comments.where(batch == b).count()
    merged = staging.read_merged_comments(spark, table)
    assert _multiset(merged) == want
    assert len({file.rsplit("/", 2)[1] for file in merged.inputFiles()}) <= 2
    staging.compact_comments(spark, table)
    assert _multiset(staging.read_merged_comments(spark, table)) == want


def test_staging_refresh_builds_a_new_version(spark):
    base = sf_dir("sf0.001")
    labels = spark.read.parquet(f"{base}/annotations.parquet")
    csv = _fresh("labels-csv")
    staging.write_annotations_csv(labels.repartition(1), csv)
    out = _fresh("staged")
    first = staging.stage_raw_inputs(spark, {"annotations": csv}, out)["annotations"]
    again = staging.stage_raw_inputs(spark, {"annotations": csv}, out, refresh=True)["annotations"]
    assert first.inputFiles() != again.inputFiles()
    assert files.list_versions(spark, f"{out}/annotations") == [1, 2]
    assert _multiset(again) == _multiset(labels)


def test_tables_stored_by_story_join_without_a_shuffle(spark, tmp_path):
    base, path = sf_dir("sf0.01"), str(tmp_path)
    comments, submissions = tables.comments(spark, base), tables.submissions(spark, base)
    staging.write_by_story(comments, submissions, path, parts=5)
    by_story, stories, parts = staging.read_by_story(spark, path)
    assert parts == 5 and rows_of_spark(by_story.drop("story")) == rows_of_spark(comments)
    assert rows_of_spark(stories) == rows_of_spark(submissions)
    columns = ["id", "title", "submission_score", "score"]
    joined = joins.join_stories(by_story, stories.hint("merge"), key_col="story").select(columns)
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(joined) == rows_of_spark(joins.join_stories(comments, submissions).select(columns))


def test_stories_and_their_parts(spark):
    base = sf_dir("odd")
    found = staging.store_by_story(spark, base)
    assert_same_rows(found.drop("part"), base, staging.STORY_ROWS_SQL)
    path = files.latest_version_path(spark, tables.work_dir(spark, base, "by_story"))
    comments, submissions, _ = staging.read_by_story(spark, path)
    # File names end with the number of their part.
    number = F.regexp_extract(F.input_file_name(), r"_(\d+)(?:\.c\d+)?\.[^/]*$", 1).cast("int")
    stored = comments.select("story", number.alias("part")).union(submissions.select("id", number)).distinct()
    assert rows_of_spark(stored) == rows_of_spark(found.select("story", "part"))
