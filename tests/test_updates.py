"""Stored predictions and reports follow changed tables exactly, and old comments are not scored again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stancegrid.constants import US_STATES, WITHDRAWN_BODIES
from stancegrid.operators import quality
from stancegrid.plans import scoring, training, updates
from stancegrid.sources import files, tables
from tests.conftest import rows_of_spark, sf_dir


@pytest.fixture(scope="module")
def base():
    return sf_dir("odd")


@pytest.fixture(scope="module")
def model_path(spark, base):
    return training.train_or_load(spark, base)


def test_latest_rows_equal_a_full_comparison(spark, base):
    for table in (tables.comments(spark, base), tables.submissions(spark, base)):
        assert rows_of_spark(quality.latest_rows(table)) == rows_of_spark(quality.latest_per_key(table))
        empty = table.limit(0)
        assert quality.latest_rows(empty).count() == 0


def test_rows_that_occur_once_are_neither_sorted_nor_shuffled(spark, base):
    plan = quality.latest_rows(tables.comments(spark, base))._jdf.queryExecution().executedPlan().toString()
    once = plan[: plan.index("SortAggregate")]
    assert "LeftAnti" in once and "Sort " not in once and "hashpartitioning(id" not in once.split("BroadcastExchange")[0]


def test_only_new_texts_are_scored(spark, base, model_path, tmp_path):
    comments, submissions = tables.comments(spark, base), tables.submissions(spark, base)
    labels, predictions = str(tmp_path / "labels"), str(tmp_path / "predictions")
    texts = comments.where("body IS NOT NULL AND NOT contains(body, '/s') AND NOT startswith(body, '&gt')")

    def run(rows, stories):
        found = updates.rescore(spark, rows, stories, model_path, labels, predictions)
        sizes = [files.read_parquet(spark, part).count() for part in files.table_parts(spark, labels)]
        return rows_of_spark(found), sizes

    some = comments.where("score % 3 != 0")
    _, sizes = run(some, submissions.limit(5))
    assert sizes == [texts.where("score % 3 != 0").select("body").distinct().count()]
    full = rows_of_spark(scoring.score_rows(comments, submissions, training.load_heads(model_path)))
    found, sizes = run(comments, submissions)
    assert found == full and sum(sizes) == texts.select("body").distinct().count()
    found, again = run(comments, submissions)
    assert found == full and again == sizes
    # New scores and titles show without scoring, and predictions of missing comments go.
    found, again = run(some.withColumn("score", F.lit(7).cast("long")), submissions.withColumn("title", F.lit("new")))
    assert again == sizes and {(r[1], r[5]) for r in found} == {("new", 7)}


def test_labels_survive_compaction(spark, base, model_path, tmp_path):
    comments = tables.comments(spark, base).where("body IS NOT NULL").withColumn("text_key", F.unhex(F.sha2("body", 256)))
    folder = str(tmp_path)
    for i in range(4):
        labels = updates.label_new_texts(comments.where(f"pmod(score, 4) = {i}"), model_path, folder, compact_every=2)
    assert len(files.table_parts(spark, folder)) <= 2
    assert labels.count() == comments.select("body").distinct().count()


def full_reports(comments, submissions, model):
    comments = quality.latest_per_key(comments).where(~F.col("body").isin(*WITHDRAWN_BODIES))
    rows = scoring.score_rows(comments, quality.latest_per_key(submissions), model)
    keys = {
        "story": "id",
        "day": "CAST(date_from_unix_date(CAST(floor(created_utc / 86400) AS INT)) AS STRING)",
        "state": "author_flair_text",
        "comment_score": "CAST(comments_score AS STRING)",
        "story_score": "CAST(submission_score AS STRING)",
    }
    found = {}
    for report, key in keys.items():
        of = rows.where(F.col("author_flair_text").isin(*US_STATES)) if report == "state" else rows
        of = of.groupBy(F.expr(key).alias("value")).agg(F.count(F.lit(1)).alias("n"), F.avg("pos_label").alias("p"), F.avg("neg_label").alias("q"))
        found |= {(report, r["value"]): (r["n"], round(r["p"], 9), round(r["q"], 9)) for r in of.collect()}
    return found


def reports_of(spark, store):
    rows = updates.read_reports(spark, store).collect()
    return {(r["report"], r["value"]): (r["comments"], round(r["Positive"], 9), round(r["Negative"], 9)) for r in rows}


@pytest.mark.parametrize("compact_every", [32, 2])
def test_reports_after_dumps_equal_a_full_run(spark, base, model_path, tmp_path, compact_every):
    comments, submissions = tables.comments(spark, base), tables.submissions(spark, base)
    model, store = training.load_heads(model_path), str(tmp_path)
    part = F.pmod(F.xxhash64(*comments.columns), F.lit(3))
    for dump in (2, 0, 1, 0):
        updates.refresh_reports(spark, comments.where(part == dump), submissions, model, store, compact_every)
    assert reports_of(spark, store) == full_reports(comments, submissions, model)
    # Deletions take back what comments added; the deleted bodies are made up.
    later = comments.where("score % 2 = 0").withColumns({"retrieved_on": F.col("retrieved_on") + 10**9, "body": F.lit("[deleted]")})
    updates.refresh_reports(spark, later, submissions, model, store, compact_every)
    assert reports_of(spark, store) == full_reports(comments.union(later), submissions, model)


def test_of_versions_captured_together_the_greater_counts_in_any_order(spark, base, model_path, tmp_path):
    comments, submissions = tables.comments(spark, base), tables.submissions(spark, base)
    model = training.load_heads(model_path)
    row = comments.join(submissions, F.replace("link_id", F.lit("t3_"), F.lit("")) == submissions["id"], "left_semi").limit(1)
    versions = [row.withColumns({"body": F.lit("plain words"), "author_flair_text": F.lit(state)}) for state in ("Ohio", "Texas")]
    for name, order in (("a", versions), ("b", versions[::-1])):
        for dump in order:
            updates.refresh_reports(spark, dump, submissions, model, str(tmp_path / name))
        found = reports_of(spark, str(tmp_path / name))
        assert [value for report, value in found if report == "state"] == ["Texas"]


def test_an_unfinished_dump_is_taken_in_anew(spark, base, model_path, tmp_path, monkeypatch):
    comments, submissions = tables.comments(spark, base), tables.submissions(spark, base)
    model, store = training.load_heads(model_path), str(tmp_path)
    updates.refresh_reports(spark, comments.where("score < 3"), submissions, model, store)
    before = reports_of(spark, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(files, "mark_complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            updates.refresh_reports(spark, comments, submissions, model, store)
    assert reports_of(spark, store) == before
    updates.refresh_reports(spark, comments, submissions, model, store)
    assert reports_of(spark, store) == full_reports(comments, submissions, model)


def test_stories_that_come_or_change_later_are_recounted(spark, base, model_path, tmp_path):
    comments, submissions = tables.comments(spark, base), tables.submissions(spark, base)
    model, store = training.load_heads(model_path), str(tmp_path)
    early = submissions.where("score % 2 = 0").withColumn("score", F.col("score") + 1000)
    updates.refresh_reports(spark, comments, early, model, store)
    assert reports_of(spark, store) == full_reports(comments, early, model)
    updates.recount_reports(spark, submissions, store)
    assert reports_of(spark, store) == full_reports(comments, submissions, model)
