"""Calibration, doubtful labels and heads across communities: laws, plain versions and held-out gains."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stancegrid.plans import calibration, label_checks, scoring, training
from stancegrid.sources import files, tables
from tests.conftest import sf_dir


def test_calibration_keeps_order_and_means_and_lowers_the_error(spark):
    base = sf_dir("sf0.1")
    model_path = training.train_or_load(spark, base)
    fitted, errors = calibration.fit_or_load(spark, base, model_path)
    for r in errors.collect():
        assert r["rows"] > 500 and r["error_after"] < r["error_before"]
    path = files.latest_version_path(spark, files.join(model_path, "calibration"))
    held_out = spark.read.parquet(f"{path}/held_out").where("side = 'train'")
    for head, model in fitted.items():
        means = calibration.calibrate(held_out.where(F.col("head") == head), model, "prob", "c").agg(F.avg("c"), F.avg("target")).first()
        assert abs(means[0] - means[1]) < 1e-9
    rows = calibration.calibrated_probabilities(spark, base)
    assert rows.count() == scoring.score_probabilities(spark, base).count()
    for head in ("pos", "neg"):
        pairs = [tuple(r) for r in rows.select(f"{head}_prob", f"{head}_calibrated").distinct().orderBy(f"{head}_prob").collect()]
        values = [value for _, value in pairs]
        assert len({prob for prob, _ in pairs}) == len(pairs)
        assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1


def test_calibration_errors_equal_a_plain_version(spark, tmp_path):
    rows = [("pos", i / 200, int(i % 7 < i / 40)) for i in range(203)]
    table = spark.createDataFrame(rows, "head string, prob double, target int")

    def store(df):
        df.write.parquet(f"{tmp_path}/sorted")
        return spark.read.parquet(f"{tmp_path}/sorted")

    (found,) = calibration.calibration_errors(table, ["prob"], store).collect()
    groups = [[r for i, r in enumerate(rows) if i * 10 // 203 == g] for g in range(10)]
    want = sum(abs(sum(p for _, p, _ in g) - sum(t for _, _, t in g)) / len(g) for g in groups) / 10
    assert found["error"] == pytest.approx(want)


def test_suggestions_follow_the_usual_probabilities(spark):
    # Made-up probabilities; the bars are 0.6, 0.5 and 0.4.
    rows = [("a", 1, 0.9, 0.1), ("b", 1, 0.3, 0.6), ("c", -1, 0.2, 0.5), ("d", 0, 0.3, 0.3), ("e", 0, 0.3, 0.3)]
    table = spark.createDataFrame(rows, "input_id string, labeldjt int, pos_prob double, neg_prob double")
    found = {r["input_id"]: (r["suggested"], r["suspect"]) for r in label_checks.doubtful_labels(table).collect()}
    assert found["a"] == (1, False) and found["b"] == (-1, True) and found["d"] == (None, False)


def test_planted_wrong_labels_are_suspected(spark):
    # Made-up bags in which one word tells the class; every tenth label is wrong.
    rows = []
    for i in range(900):
        said = (1, -1, 0)[i % 3]
        label = said if i % 10 else (-1, 0, 1)[i % 3]
        rows.append((f"c{i}", label, [{1: "good", -1: "bad", 0: "plain"}[said]] * 2 + ["the"]))
    rows += rows[:50]
    table = label_checks.filters.one_vs_rest(spark.createDataFrame(rows, "input_id string, labeldjt int, grams array<string>"))
    judged = label_checks.out_of_fold_probabilities(table)
    assert judged.count() == len(rows)
    assert judged.groupBy("input_id").agg(F.countDistinct("pos_prob").alias("n")).where("n > 1").count() == 0
    found = {r["input_id"] for r in label_checks.doubtful_labels(judged).where("suspect").collect()}
    assert found == {f"c{i}" for i in range(0, 900, 10)}


def test_suspect_labels_of_a_folder(spark):
    base = sf_dir("sf0.01")
    rows = label_checks.suspect_labels(spark, base).collect()
    labels = tables.annotations(spark, base).where("labeldjt IN (1, -1, 0)").select("input_id", "labeldjt").distinct()
    known = tables.comments(spark, base).where("body IS NOT NULL").select(F.col("id").alias("input_id"))
    assert 0 < len(rows) <= labels.join(known, "input_id", "left_semi").count()
    assert len({(r["input_id"], r["labeldjt"]) for r in rows}) == len(rows)


def test_heads_across_communities(spark):
    rows = label_checks.cross_community_heads(spark, sf_dir("sf0.01")).collect()
    communities = {r["trained_on"] for r in rows}
    assert len(rows) == 2 * len(communities) ** 2 and len({r[:3] for r in rows}) == len(rows)
    assert len({(r["trained_on"], r["head"], r["train_rows"]) for r in rows}) == 2 * len(communities)
    assert len({(r["tested_on"], r["head"], r["test_rows"]) for r in rows}) == 2 * len(communities)
    assert any(r["auc"] and r["auc"] > 0.5 for r in rows)
