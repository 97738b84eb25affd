"""Shares that allow for what a plain mean hides: few comments, and heads that err.

* ``shrunken_shares`` pulls a group's share towards the usual one, the more the fewer comments it has
* ``corrected_shares`` removes the errors of a head from the share of comments it flags
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The prior weighs at most this many comments.
MAX_PRIOR_COMMENTS = 1e6
# Standard errors on either side of a 95% interval.
WIDTH_95 = 1.959964


def _rising(x: float, values: np.ndarray) -> np.ndarray:
    """ln(x) + ln(x + 1) + ... over as many terms as each value says, by Stirling's series beyond the first ten."""
    z = x + 10.0
    near = sum(np.log1p(values / (x + i)) for i in range(10))
    ends = z + values
    tail = (1 / ends - 1 / z) / 12 - (1 / ends**3 - 1 / z**3) / 360 + (1 / ends**5 - 1 / z**5) / 1260
    return values * np.log(z) + (ends - 0.5) * np.log1p(values / z) - values + tail - near


def _highest(value: Callable[[float], float], low: float, high: float, steps: int = 45) -> float:
    """Where a function with one peak is highest, by golden sections."""
    part = (5**0.5 - 1) / 2
    a, b = high - part * (high - low), low + part * (high - low)
    at_a, at_b = value(a), value(b)
    for _ in range(steps):
        if at_a > at_b:
            high, b, at_b = b, a, at_a
            a = high - part * (high - low)
            at_a = value(a)
        else:
            low, a, at_a = a, b, at_b
            b = low + part * (high - low)
            at_b = value(b)
    return (low + high) / 2


def fit_prior(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> tuple[float, float]:
    """Mean and weight of the beta distribution that makes the hits of all groups likeliest.

    ``counts`` says for ``hits``, ``misses`` and ``comments`` how many groups have which number.
    """

    def likelihood(mean: float, weight: float) -> float:
        at = {"hits": weight * mean, "misses": weight * (1 - mean), "comments": weight}
        parts = {name: float(_rising(at[name], values) @ groups) for name, (values, groups) in counts.items()}
        return parts["hits"] + parts["misses"] - parts["comments"]

    def best_mean(weight: float) -> float:
        return _highest(lambda mean: likelihood(mean, weight), 1e-12, 1 - 1e-12)

    def profile(log_weight: float) -> float:
        weight = float(np.exp(log_weight))
        return likelihood(best_mean(weight), weight)

    grid = np.linspace(np.log(1e-3), np.log(MAX_PRIOR_COMMENTS), 22)
    top = int(np.argmax([profile(g) for g in grid]))
    log_weight = _highest(profile, grid[max(top - 1, 0)], grid[min(top + 1, len(grid) - 1)], 25)
    weight = min(float(np.exp(log_weight)), MAX_PRIOR_COMMENTS)
    return best_mean(weight), weight


def shrunken_shares(groups: DataFrame) -> DataFrame:
    """``groups`` (with ``label``, ``comments`` and ``hits``) with ``prior_share``, ``prior_comments`` and ``share``.

    The true shares of a label's groups are taken as beta-distributed; the prior is fitted over all of
    them.  Only the numbers of groups by size reach the Spark driver: for N comments at most about the root of 2 N sizes.
    """
    sizes = {"hits": F.col("hits"), "misses": F.col("comments") - F.col("hits"), "comments": F.col("comments")}
    pairs = F.array(*[F.struct(F.lit(name).alias("kind"), value.cast("long").alias("size")) for name, value in sizes.items()])
    found: dict[str, dict[str, tuple[list[int], list[int]]]] = {}
    for row in groups.select("label", F.inline(pairs)).groupBy("label", "kind", "size").count().collect():
        sizes_of = found.setdefault(row["label"], {name: ([], []) for name in sizes})
        sizes_of[row["kind"]][0].append(row["size"])
        sizes_of[row["kind"]][1].append(row["count"])
    priors = [
        (label, *fit_prior({name: (np.array(v, float), np.array(n, float)) for name, (v, n) in counts.items()}))
        for label, counts in found.items()
    ]
    priors = groups.sparkSession.createDataFrame(priors, "label STRING, prior_share DOUBLE, prior_comments DOUBLE")
    share = (F.col("hits") + F.col("prior_comments") * F.col("prior_share")) / (F.col("comments") + F.col("prior_comments"))
    return groups.join(F.broadcast(priors), "label").withColumn("share", share)


def head_errors(held_out: DataFrame) -> DataFrame:
    """``head, hit_rate, false_rate`` and their uncertainty, from held-out rows of ``head, input_id, target, label``.

    Rows of one comment go together: a comment labelled twice is one piece of evidence, not two.
    """
    of = {"hit": F.col("target") == 1, "false": F.col("target") == 0}
    per_comment = [F.count_if(kind).alias(f"n_{name}") for name, kind in of.items()]
    per_comment += [F.count_if(kind & (F.col("label") == 1)).alias(f"y_{name}") for name, kind in of.items()]
    comments = held_out.groupBy("head", "input_id").agg(*per_comment)
    pairs = [(f"{a}_{i}", f"{b}_{j}") for i in of for j in of for a in "ny" for b in "ny"]
    sums = [F.sum(F.col(a) * F.col(b)).cast("double").alias(f"{a}_{b}") for a, b in pairs]
    totals = comments.groupBy("head").agg(*[F.sum(c).cast("double").alias(c) for c in ("n_hit", "n_false", "y_hit", "y_false")], *sums)
    rates = totals.withColumns({f"{name}_rate": F.try_divide(f"y_{name}", f"n_{name}") for name in of})

    def covariance(i: str, j: str) -> Column:
        r, q = F.col(f"{i}_rate"), F.col(f"{j}_rate")
        spread = F.col(f"y_{i}_y_{j}") - r * F.col(f"n_{i}_y_{j}") - q * F.col(f"y_{i}_n_{j}") + r * q * F.col(f"n_{i}_n_{j}")
        return F.try_divide(spread, F.col(f"n_{i}") * F.col(f"n_{j}"))

    return rates.select(
        "head",
        "hit_rate",
        "false_rate",
        F.greatest(covariance("hit", "hit"), _chance("y_hit", "n_hit")).alias("hit_variance"),
        F.greatest(covariance("false", "false"), _chance("y_false", "n_false")).alias("false_variance"),
        F.coalesce(covariance("hit", "false"), F.lit(0.0)).alias("covariance"),
    )


def _chance(hits: str, rows: str) -> Column:
    """Variance of a share by chance; with one hit and one miss more, it is not 0 for shares of 0 and 1."""
    share = (F.col(hits) + 1) / (F.col(rows) + 2)
    return share * (1 - share) / (F.col(rows) + 2)


def corrected_shares(groups: DataFrame, errors: DataFrame) -> DataFrame:
    """``groups`` (with ``head``, ``comments`` and ``hits``) with the true share behind the flagged one, and its 95% interval.

    Of a true share s, a head flags ``s * hit_rate + (1 - s) * false_rate``; solved for s, that corrects
    the ``observed`` share.  The interval adds up the chance in the comments and in both rates.  Where the
    rates are missing or do not tell the classes apart, the last three columns are NULL.
    """
    joined = groups.join(F.broadcast(errors), "head", "left").withColumn("observed", F.col("hits") / F.col("comments"))
    gap = F.when(F.col("hit_rate") > F.col("false_rate"), F.col("hit_rate") - F.col("false_rate"))
    joined = joined.withColumn("gap", gap).withColumn("raw", (F.col("observed") - F.col("false_rate")) / F.col("gap"))
    raw = F.col("raw")
    variance = (
        _chance("hits", "comments")
        + raw**2 * F.col("hit_variance")
        + (1 - raw) ** 2 * F.col("false_variance")
        + 2 * raw * (1 - raw) * F.col("covariance")
    )
    width = WIDTH_95 * F.sqrt(F.greatest(variance, F.lit(0.0))) / F.col("gap")

    def limited(value: Column) -> Column:
        return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)))

    ends = {"corrected": limited(raw), "low": limited(raw - width), "high": limited(raw + width)}
    return joined.withColumns(ends).select(*groups.drop("hits").columns, "observed", "hit_rate", "false_rate", *ends)
