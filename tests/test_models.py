"""Vocabulary, split, training and scoring: brute-force counts, laws and hold-out quality."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stancegrid.operators import features as feat
from stancegrid.operators import models
from stancegrid.plans import scoring, training
from tests.conftest import assert_same_rows, sf_dir


@pytest.fixture(scope="module")
def trained(spark):
    base = sf_dir("sf0.01")
    path = training.train_or_load(spark, base)
    return base, path, training.load_heads(path)


def test_vocabulary_rules(spark):
    # Made-up bags: 'ten' is in 10 rows, 'nine' in 9, 'many' 50 times in one row.
    bags = [["ten"] for _ in range(10)] + [["nine", "x"] for _ in range(9)] + [["many"] * 50]
    rows = spark.createDataFrame([(b,) for b in bags], "grams ARRAY<STRING>")
    vocab = {r.gram: r.term_index for r in feat.fit_vocabulary(rows).collect()}
    assert vocab == {"ten": 0}


def test_presence_vectors_are_binary(spark):
    rows = spark.createDataFrame([(["a", "a", "a", "zz"],), ([],)], "grams ARRAY<STRING>")
    out = feat.vectorizer(["b", "a"]).transform(rows).select(feat.presence_indices("features").alias("i"), "features").collect()
    assert out[0].i == [1] and out[0].features.values.tolist() == [1.0]
    assert out[1].i == []


def test_vocabulary_ties_break_on_gram(spark):
    bags = [["b", "a", "c"] for _ in range(10)]
    rows = spark.createDataFrame([(b,) for b in bags], "grams ARRAY<STRING>")
    assert [r.gram for r in feat.fit_vocabulary(rows).orderBy("term_index").collect()] == ["a", "b", "c"]
    assert [r.gram for r in feat.fit_vocabulary(rows, max_size=2).orderBy("term_index").collect()] == ["a", "b"]


@pytest.mark.parametrize(
    "query,statement",
    [
        (training.training_rows, training.TRAINING_ROWS_SQL),
        (training.gram_document_frequency, training.GRAM_DOCUMENT_FREQUENCY_SQL),
        (training.gram_vocabulary, training.GRAM_VOCABULARY_SQL),
        (training.presence_vectors, training.PRESENCE_VECTORS_SQL),
        (scoring.scoring_input, scoring.SCORING_INPUT_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_training_inputs_match_sql(spark, query, statement):
    base = sf_dir("odd")
    assert_same_rows(query(spark, base), base, statement)


def test_split_is_a_function_of_id(spark):
    base = sf_dir("sf0.1")
    split = training.train_test_split(spark, base)
    per_id = split.groupBy("input_id", "head").agg(F.countDistinct("side").alias("sides"))
    assert per_id.where("sides <> 1").count() == 0
    again = feat.train_test_split(training.training_rows(spark, base).repartition(5))
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, again.collect()))
    for head in ("pos", "neg"):
        ids = split.where(F.col("head") == head).select("input_id", "side").distinct().collect()
        n = len(ids)
        train = sum(1 for r in ids if r.side == "train")
        assert abs(train - n / 2) <= 2 * math.sqrt(n)


def test_folds_are_repeatable(spark):
    df = spark.createDataFrame([(str(i),) for i in range(2000)], "input_id STRING")
    a = Counter(r.f for r in df.select(feat.fold_of("input_id", "pos").alias("f")).collect())
    b = Counter(r.f for r in df.repartition(3).select(feat.fold_of("input_id", "pos").alias("f")).collect())
    assert a == b and set(a) == {0, 1, 2, 3, 4} and min(a.values()) > 300


def test_trained_heads_rank_the_test_side(spark, trained):
    base, path, _ = trained
    summary = {r.head: r for r in spark.read.parquet(f"{path}/summary").collect()}
    for head in ("pos", "neg"):
        assert summary[head].holdout_auc > 0.65
        assert summary[head].cv_auc > 0.65
    holdout = {r.head: r.auc for r in training.holdout_auc(spark, base).collect()}
    assert holdout["pos"] > 0.65 and holdout["neg"] > 0.65


def test_auc_matches_rank_sum(spark):
    # Made-up scores with ties across classes.
    data = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.4, 1), (0.9, 0), (0.95, 1)]
    df = spark.createDataFrame(data, "score DOUBLE, label INT")
    pos = [s for s, y in data if y == 1]
    neg = [s for s, y in data if y == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert models.evaluate_auc(df, "score", "label") == pytest.approx(pairs / (len(pos) * len(neg)))
    assert models.evaluate_auc(df.where("label = 1"), "score", "label") is None


def test_probability_is_sigmoid_of_weights(spark, trained):
    base, _, model = trained
    weights = training.train_classifier(spark, base).collect()
    per_head = {}
    for r in weights:
        per_head.setdefault(r.head, {})[r.term_index] = r.weight
    rows = training.training_rows(spark, base).limit(25)
    scored = models.score(feat.vectorizer(models.vocabulary_of(model)).transform(rows).drop("features"), model, as_float=False)
    vec = feat.vectorizer(models.vocabulary_of(model)).transform(rows).select(feat.presence_indices("features").alias("i"))
    for s, v in zip(scored.collect(), vec.collect()):
        for head in ("pos", "neg"):
            w = per_head[head]
            z = w[-1] + sum(w[i] for i in v.i)
            assert s[f"{head}_prob"] == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)


def test_reloaded_heads_score_the_same(spark, trained):
    base, path, model = trained
    reloaded = training.load_heads(path)
    rows = scoring.prepare_grams(scoring._scoring_rows(spark, base))
    a = models.score(rows, model).select("id", "created_utc", "comments_score", "pos_prob", "neg_prob")
    b = models.score(rows, reloaded).select("id", "created_utc", "comments_score", "pos_prob", "neg_prob")
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_predictions_have_one_row_per_scoring_row(spark, trained):
    base, _, _ = trained
    predictions = scoring.score_comments(spark, base)
    assert predictions.count() == scoring._scoring_rows(spark, base).count()
    probs = scoring.score_probabilities(spark, base)
    assert probs.where((F.col("pos_prob") < 0) | (F.col("pos_prob") > 1) | (F.col("neg_prob") < 0) | (F.col("neg_prob") > 1)).count() == 0
    again = scoring.score_comments(spark, base)
    assert predictions.inputFiles() == again.inputFiles()


def test_no_python_worker_in_scoring_plan(spark, trained):
    base, _, _ = trained
    plan = scoring.score_probabilities(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cross_validation_picks_the_best_penalty(spark):
    base = sf_dir("sf0.01")
    rows = training.training_rows(spark, base)
    vec = feat.vectorizer(feat.vocabulary_terms(feat.fit_vocabulary(rows)))
    train = (
        vec.transform(rows)
        .where(feat.split_side("input_id", "neg") == "train")
        .withColumn("fold", feat.fold_of("input_id", "neg"))
        .coalesce(1)
        .cache()
    )
    best, metrics = models.cross_validate(train, "neg_target", grid=(0.01, 1.0, 10.0))
    assert [reg for reg, _ in metrics] == [10.0, 1.0, 0.01]
    top = max(auc for _, auc in metrics)
    assert best.getRegParam() == max(reg for reg, auc in metrics if auc == top)
    train.unpersist()


def test_reports_are_written_once_each(spark, trained):
    import os

    base, _, _ = trained
    summary = {r.report: (r.path, r.rows) for r in scoring.sentiment_reports(spark, base).collect()}
    assert set(summary) == {
        "by_story", "by_day", "by_state", "by_comment_score", "by_story_score", "count_by_state", "top_positive", "top_negative"
    }
    predictions = scoring.score_comments(spark, base)
    assert summary["by_story"][1] == predictions.select("id").distinct().count()
    for name, (path, _) in summary.items():
        parts = [f for f in os.listdir(path.replace("file:", "")) if f.startswith("part-")]
        if name != "by_story":
            assert len(parts) == 1, name


def test_run_resumes_and_feeds_charts(spark, trained):
    from stancegrid.plans import run

    base, path, _ = trained
    first = {r.report: r.rows for r in run.sentiment_run(spark, base).collect()}
    again = {r.report: r.rows for r in run.sentiment_run(spark, base).collect()}
    assert first == again
    assert training.train_or_load(spark, base) == path
    charts = {r.chart: r.rows for r in run.report_postprocessing(spark, base).collect()}
    outlines = spark.read.parquet(f"{base}/state_outlines.parquet").count()
    assert charts["state_map"] == outlines
    assert charts["top_titles"] >= 20
    assert charts["daily_series"] >= 1
