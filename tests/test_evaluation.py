"""Threshold counts against a loop over thresholds, and the laws of the feature comparison."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from stancegrid.plans import evaluation, training
from tests.conftest import sf_dir


def test_threshold_counts_equal_a_loop(spark):
    # Made-up probabilities, some of them on a threshold after rounding to 32 bits.
    probs = [0.0, 0.2, 0.25, 0.5, 0.505, 0.99, 1.0, 0.31, 0.31]
    rows = [("pos", float(np.float32(p)), i % 2) for i, p in enumerate(probs)]
    held_out = spark.createDataFrame(rows, "head STRING, prob FLOAT, target INT")
    got = {(r.head, r.threshold): r for r in evaluation.threshold_counts(held_out).collect()}
    assert len(got) == 198
    for i in range(1, 100):
        flagged = [target for _, prob, target in rows if prob > i / 100]
        row = got["pos", Decimal(i) / 100]
        assert (row.test_rows, row.targets, row.flagged, row.hits) == (9, 4, len(flagged), sum(flagged))
        assert row.precision == (sum(flagged) / len(flagged) if flagged else None)
        assert row.recall == sum(flagged) / 4
        empty = got["neg", Decimal(i) / 100]
        assert (empty.test_rows, empty.flagged, empty.precision, empty.recall) == (0, 0, None, None)


def test_thresholds_cover_the_test_side(spark):
    base = sf_dir("sf0.01")
    summary = {r["head"]: r["test_rows"] for r in training.train_sentiment_models(spark, base).collect()}
    rows = evaluation.threshold_tradeoffs(spark, base).collect()
    assert {(r["head"], r["test_rows"]) for r in rows} == set(summary.items())


def test_feature_sets_share_their_rows(spark):
    found = evaluation.score_feature_gain(spark, sf_dir("sf0.01")).collect()
    assert len({(r["head"], r.features) for r in found}) == 6
    grams = {r["head"]: r for r in found if r.features == "grams"}
    for r in found:
        assert r.test_rows == grams[r["head"]].test_rows
        assert r.gain == pytest.approx(r.auc - grams[r["head"]].auc) and r.auc > 0.6


def test_heads_are_fitted_on_vectors_without_feature_names(spark, monkeypatch):
    fit, plans = evaluation.models.train_classifier, []

    def noted(df, target):
        plans.append((df.schema["features"].metadata, df._jdf.queryExecution().logical().toString()))
        return fit(df, target)

    monkeypatch.setattr(evaluation.models, "train_classifier", noted)
    evaluation.score_feature_gain(spark, sf_dir("sf0.001"))
    assert len(plans) == 6
    assert all("attrs" not in metadata.get("ml_attr", {}) and "gram_features" not in plan for metadata, plan in plans)
