"""Stored results follow their inputs, and a run can start from raw dumps."""

from __future__ import annotations

import pytest

from stancegrid.operators import aggregates, quality
from stancegrid.plans import cleaning, run, staging, training
from stancegrid.plans import quality as quality_jobs
from stancegrid.sources import files, tables
from tests.conftest import assert_same_rows, sf_dir


def test_cleaned_corpus_follows_the_comments(spark, tmp_path):
    base, table = str(tmp_path), str(tmp_path / "comments.parquet")
    comments = tables.comments(spark, sf_dir("sf0.001"))
    comments.limit(50).write.parquet(table)
    assert cleaning.sanitize_comments(spark, base).count() == 50
    # Made-up text for the test.
    new = comments.limit(7).selectExpr("* except (body)", "'zyzzyva zyzzyva' as body").select(comments.columns)
    new.write.mode("append").parquet(table)
    assert cleaning.sanitize_comments(spark, base).count() == 57
    assert "zyzzyva" in {r["gram"] for r in quality_jobs.approx_top_grams(spark, base).collect()}


def test_other_parameters_train_another_model(spark):
    base = sf_dir("sf0.01")
    usual = training.train_or_load(spark, base)
    other = training.train_or_load(spark, base, grid=(0.5,))
    assert usual != other and training.train_or_load(spark, base) == usual
    assert training.train_or_load(spark, base, grid=(0.5,)) == other


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("labelgop,Input_id,labeldjt,note,labeldem\n1,c1,-1,x,0\n")
    (row,) = staging.read_annotations_csv(spark, str(tmp_path / "a.csv")).collect()
    assert row.asDict() == {"input_id": "c1", "labeldem": 0, "labelgop": 1, "labeldjt": -1}
    (tmp_path / "b.csv").write_text("Input_id,labeldem,labelgop\nc1,1,1\n")
    with pytest.raises(ValueError, match="labeldjt"):
        staging.read_annotations_csv(spark, str(tmp_path / "b.csv"))


def test_run_from_raw_dumps_resumes(spark, tmp_path):
    source, base = sf_dir("sf0.01"), str(tmp_path / "tables")
    dumps = {name: str(tmp_path / name) for name in ("comments", "submissions", "annotations")}
    files.write_json(tables.comments(spark, source), dumps["comments"])
    files.write_json(tables.submissions(spark, source), dumps["submissions"])
    staging.write_annotations_csv(tables.annotations(spark, source), dumps["annotations"])
    assert run.sentiment_run(spark, base, dumps=dumps).count() == 8
    assert tables.comments(spark, base).count() == tables.comments(spark, source).count()
    model, state = training.train_or_load(spark, base), files.state(spark, base)
    run.sentiment_run(spark, base, dumps=dumps)
    assert (training.train_or_load(spark, base), files.state(spark, base)) == (model, state)


def test_daily_series_fills_gaps(spark):
    daily = spark.createDataFrame(
        [("2018-12-30", 0.5, 0.1), ("2018-12-31", 0.9, 0.9), ("2019-01-02", 0.25, 0.5)],
        "date string, Positive double, Negative double",
    )
    found = {str(r["date"]): (r["Positive"], r["Negative"]) for r in aggregates.daily_series(daily).collect()}
    gap = (None, None)
    assert found == {"2018-12-30": (0.5, 0.1), "2018-12-31": gap, "2019-01-01": gap, "2019-01-02": (0.25, 0.5)}


def test_daily_volume_of_a_small_table(spark):
    rows = [("a", 0, "x"), ("a", 0, "x"), ("a", 0, None), ("b", 10, "x"), ("c", 86_400, "x")]
    comments = spark.createDataFrame(rows, "id string, created_utc bigint, body string")
    found = {str(r["day"]): tuple(r)[1:] for r in quality.daily_volume(comments).collect()}
    assert found == {"1970-01-01": (4, 2, 1), "1970-01-02": (1, 1, 0)}


def test_labelled_agreement(spark):
    rows = [("a", 1, 1, None), ("a", 1, 0, 1), ("b", 0, None, 1), ("b", -1, None, None), ("c", 1, 1, 1)]
    table = spark.createDataFrame(rows, "input_id string, labeldem int, labelgop int, labeldjt int")
    found = {r[0]: tuple(r)[1:] for r in quality.labelled_agreement(table).collect()}
    assert found == {"labeldem": (2, 1, 0.5), "labelgop": (1, 0, 0.0), "labeldjt": (0, 0, None)}


COMMUNITY_SQL = """
SELECT c.community, avg((coalesce(a.labeldjt, 0) = 1)::int) AS pos, avg((coalesce(a.labeldjt, 0) = -1)::int) AS neg
FROM forum_comments c
JOIN forum_submissions s ON replace(c.link_id, 't3_', '') = s.id
JOIN forum_annotations a ON a.input_id = c.id
WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt')
GROUP BY c.community"""


def test_sentiment_by_community(spark):
    from stancegrid.plans import reports

    assert_same_rows(reports.sentiment_by_community(spark, sf_dir("sf0.1")), sf_dir("sf0.1"), COMMUNITY_SQL)


def test_model_drift_averages_the_scored_rows(spark):
    from stancegrid.plans import scoring

    drift = scoring.model_drift_by_day(spark, sf_dir("sf0.01")).collect()
    scored = scoring.score_probabilities(spark, sf_dir("sf0.01")).toPandas()
    assert sum(r["rows"] for r in drift) == len(scored)
    total = sum(r["rows"] * r["mean_pos_prob"] for r in drift)
    assert total == pytest.approx(scored["pos_prob"].astype(float).sum(), rel=1e-6)


def test_every_target_has_heads_of_its_own(spark):
    from stancegrid.plans import scoring

    base = sf_dir("sf0.01")
    found = {(r["target"], r["date"]): tuple(r)[2:] for r in scoring.sentiment_by_target(spark, base).collect()}
    usual = {r["date"]: (r["Positive"], r["Negative"]) for r in scoring.scored_sentiment_by_day(spark, base).collect()}
    assert len(found) == 3 * len(usual)
    for date, shares in usual.items():
        assert found["labeldjt", date][1:] == pytest.approx(shares)
        assert found["labeldem", date][0] == found["labelgop", date][0] == found["labeldjt", date][0]
    assert len({training.train_or_load(spark, base, target=t) for t in ("labeldem", "labelgop", "labeldjt")}) == 3
