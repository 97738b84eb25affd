"""Rankings, corrected shares, turning points and phrases against plain versions and simulated truth."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stancegrid.operators import aggregates as agg
from stancegrid.operators import estimates, segments
from stancegrid.plans import insights, updates
from tests.conftest import assert_same_rows, sf_dir


def test_typical_phrases_match_sql(spark):
    base = sf_dir("sf0.01")
    found = insights.typical_phrases(spark, base)
    assert_same_rows(found, base, insights.TYPICAL_PHRASES_SQL)


def plain_runs(comments, shares, least=7):
    """Every way to cut the series, best first by value, then by fewer and earlier cuts."""
    days, ways = len(shares), []
    for cuts in range(max(1, days // least)):
        for inner in itertools.combinations(range(least, days - least + 1), cuts):
            edges = [0, *inner, days]
            if min(b - a for a, b in zip(edges, edges[1:])) < min(least, days):
                continue
            spread = 0.0
            for a, b in zip(edges, edges[1:]):
                mean = np.average(shares[a:b], weights=comments[a:b])
                spread += float((comments[a:b] * (shares[a:b] - mean) ** 2).sum())
            value = -math.inf if spread < 1e-9 else days * math.log(spread / days) + 3 * cuts * math.log(days)
            ways.append((value, cuts, inner))
    best = min(value for value, _, _ in ways)
    return [0, *min((cuts, inner) for value, cuts, inner in ways if value == best or value - best < 1e-9)[1]]


def test_runs_equal_a_full_search():
    draw = np.random.default_rng(5)
    for days in (1, 5, 13, 14, 20, 27, 30):
        for _ in range(4):
            comments = draw.integers(1, 50, days).astype(float)
            level = np.where(np.arange(days) < draw.integers(days + 1), 0.2, 0.6)
            for shares in (level, np.round(np.clip(level + draw.normal(0, 0.08, days), 0, 1), 2), np.full(days, 0.3)):
                assert segments.run_starts(comments, shares) == plain_runs(comments, shares)


def test_planted_changes_are_found_and_equal_days_stay_one_run(spark):
    levels = {"shift": [0.2] * 20 + [0.6] * 15 + [0.3] * 10, "flat": [0.4] * 45}
    rows = [(name, f"2019-{1 + i // 28:02}-{1 + i % 28:02}", 100 + i, share) for name, days in levels.items() for i, share in enumerate(days)]
    random.Random(1).shuffle(rows)
    daily = spark.createDataFrame(rows, "series string, date string, comments long, share double")
    found = segments.lasting_runs(daily, ["series"]).orderBy("series", "date").collect()
    runs = {name: [r["run"] for r in found if r["series"] == name] for name in levels}
    assert runs == {"flat": [1] * 45, "shift": [1] * 20 + [2] * 15 + [3] * 10}
    assert all(abs(r["run_share"] - r["share"]) < 1e-12 for r in found)


def beta_binomial(pairs, mean, weight):
    a, b, g = weight * mean, weight * (1 - mean), math.lgamma
    return sum(g(k + a) - g(a) + g(n - k + b) - g(b) - g(n + a + b) + g(a + b) for k, n in pairs)


@pytest.mark.parametrize("mean, weight", [(0.3, 5.0), (0.05, 40.0), (0.6, 1e5)])
def test_prior_is_the_likeliest(mean, weight):
    draw = np.random.default_rng(2)
    n = draw.geometric(0.05, 800)
    k = draw.binomial(n, draw.beta(weight * mean, weight * (1 - mean), 800))
    counts = {name: tuple(x.astype(float) for x in np.unique(v, return_counts=True)) for name, v in (("hits", k), ("misses", n - k), ("comments", n))}
    fitted = estimates.fit_prior(counts)
    pairs = list(zip(k.tolist(), n.tolist()))
    best = beta_binomial(pairs, *fitted)
    others = [(m, w) for m in np.linspace(0.01, 0.99, 50) for w in np.geomspace(0.01, 1e6, 40)]
    near = [(fitted[0] * a, min(fitted[1] * b, 1e6)) for a in (0.98, 1, 1.02) for b in (0.9, 1, 1.1)]
    assert best > max(beta_binomial(pairs, m, w) for m, w in [*others, *near] if 0 < m < 1) - 0.01


def test_rows_are_numbered_across_partitions(spark, tmp_path):
    folder = itertools.count()

    def store(df):
        path = f"{tmp_path}/{next(folder)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = spark.range(5000).select((F.col("id") % 3).cast("string").alias("g"), F.hash("id").alias("v")).repartition(7)
    found = agg.number_rows(rows, "g", [F.desc("v")], store).collect()
    for g in "012":
        values = [r["v"] for r in sorted((r for r in found if r["g"] == g), key=lambda r: r["rank"])]
        assert [r["rank"] for r in found if r["g"] == g].__len__() == len(values) and values == sorted(values, reverse=True)
        assert sorted(r["rank"] for r in found if r["g"] == g) == list(range(1, len(values) + 1))


def test_ranking_prefers_widely_discussed_stories(spark):
    rows = insights.reliable_top_stories(spark, sf_dir("sf0.01")).collect()
    total = updates.latest_predictions(spark, sf_dir("sf0.01")).count()
    for label in ("Positive", "Negative"):
        of = sorted((r for r in rows if r["label"] == label), key=lambda r: r["rank"])
        assert [r["rank"] for r in of] == list(range(1, len(of) + 1)) and sum(r["comments"] for r in of) == total
        keys = [(-r["share"], -r["comments"], r["id"]) for r in of]
        assert keys == sorted(keys)
        for r in of:
            ends = sorted((r["hits"] / r["comments"], r["prior_share"]))
            assert ends[0] - 1e-9 <= r["share"] <= ends[1] + 1e-9


def test_intervals_contain_a_known_share(spark):
    """Simulated heads flag comments of a known true share; both the comments and the held-out rows are drawn anew each time."""
    draw, inside, trials = np.random.default_rng(8), 0, 600
    groups, held_out = [], []
    for trial in range(trials):
        share, n = draw.uniform(0.2, 0.8), int(draw.integers(1000, 4000))
        hit, false = 0.8, 0.15
        true = draw.random(n) < share
        groups.append((str(trial), f"{share}", n, int((draw.random(n) < np.where(true, hit, false)).sum())))
        for comment in range(400):
            target = int(draw.random() < 0.4)
            label = int(draw.random() < (hit if target else false))
            # Some comments were labelled twice, which adds no evidence.
            held_out += [(str(trial), str(comment), target, label)] * (2 if comment % 4 == 0 else 1)
    errors = estimates.head_errors(spark.createDataFrame(held_out, "head string, input_id string, target int, label int"))
    table = spark.createDataFrame(groups, "head string, value string, comments long, hits long")
    for r in estimates.corrected_shares(table, errors).collect():
        assert r["low"] <= r["corrected"] <= r["high"]
        inside += r["low"] <= float(r["value"]) <= r["high"]
    assert 0.92 <= inside / trials <= 0.98


def test_no_correction_without_telling_rates(spark):
    table = spark.createDataFrame([("a", 10, 5), ("b", 10, 5), ("c", 10, 5)], "head string, comments long, hits long")
    held_out = [("a", "1", 1, 0), ("a", "2", 0, 1), ("b", "1", 1, 1)]
    errors = estimates.head_errors(spark.createDataFrame(held_out, "head string, input_id string, target int, label int"))
    for r in estimates.corrected_shares(table, errors).collect():
        assert r["observed"] == 0.5 and (r["corrected"], r["low"], r["high"]) == (None, None, None)


def test_corrected_shares_of_all_groupings(spark):
    rows = insights.corrected_sentiment(spark, sf_dir("sf0.01")).collect()
    total = updates.latest_predictions(spark, sf_dir("sf0.01")).count()
    assert {r["grouping"] for r in rows} == {"all", "day", "state"}
    assert all(sum(r["comments"] for r in rows if (r["grouping"], r["head"]) == (g, "pos")) == total for g in ("all", "day"))
