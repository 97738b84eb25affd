"""Lasting changes in series of daily shares.

A series is cut into runs of days so that few cuts explain much: the spread left
inside the runs, on a logarithmic scale, plus a price for every cut is least.  The
best cuts are found exactly, by building up the best runs of ever longer ends of the series.
Every series is one small group of days, so series are spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_DAYS = 7
# The price of a cut, times the logarithm of the number of days.
CUT_PRICE = 3.0
# Spread below this is rounding.
NO_SPREAD = 1e-9


def run_starts(comments: np.ndarray, shares: np.ndarray, least_days: int = LEAST_DAYS, price: float = CUT_PRICE) -> list[int]:
    """Where the runs of the best segmentation start, for the comments and shares of successive days.

    With k cuts and a spread of E over D days, ``D * ln(E / D) + price * k * ln(D)`` is least.  Runs have
    at least ``least_days`` days.  Ties go to fewer cuts, then to the earlier first differing cut.
    """
    days = len(shares)
    centred = shares - np.average(shares, weights=comments)
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (comments, comments * centred, comments * centred**2)]

    def spreads(start: int, ends: np.ndarray) -> np.ndarray:
        """The spread of the runs from ``start`` to each of ``ends``."""
        n, total, squares = (s[ends] - s[start] for s in sums)
        return np.maximum(squares - total**2 / n, 0.0)

    def worth(spread: float, cuts: int) -> float:
        return -math.inf if spread < NO_SPREAD else days * math.log(spread / days) + price * cuts * math.log(days)

    # The least spread of the days from each day on, so far with ``cuts`` cuts, and where the first of them lies.
    starts = range(days)
    rest = np.array([spreads(i, np.array([days]))[0] if days - i >= least_days else math.inf for i in starts])
    first_cuts: list[np.ndarray] = []
    best, best_cuts = worth(spreads(0, np.array([days]))[0], 0), 0
    for cuts in range(1, days // least_days):
        if best == -math.inf:
            break
        longer, first = np.full(days, math.inf), np.zeros(days, np.int64)
        for i in range(days - (cuts + 1) * least_days + 1):
            ends = np.arange(i + least_days, days - cuts * least_days + 1)
            found = spreads(i, ends) + rest[ends]
            # Sums that differ by rounding only are ties.
            at = int(np.argmax(found <= found.min() + NO_SPREAD * 1e-3))
            longer[i], first[i] = found[at], ends[at]
        rest = longer
        first_cuts.append(first)
        if worth(rest[0], cuts) < best - 1e-9 or worth(rest[0], cuts) == -math.inf:
            best, best_cuts = worth(rest[0], cuts), cuts
    found = [0]
    for left in range(best_cuts, 0, -1):
        found.append(int(first_cuts[left - 1][found[-1]]))
    return found


def lasting_runs(daily: DataFrame, series: list[str], **options) -> DataFrame:
    """``daily`` (``date``, ``comments``, ``share``) with ``run``, from 1 by date, and ``run_share`` for every series of days."""
    schema = daily.select(*series, "date", "comments", "share").schema

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        comments, shares = days["comments"].to_numpy(np.float64), days["share"].to_numpy(np.float64)
        starts = run_starts(comments, shares, **options)
        run = np.searchsorted(starts, np.arange(len(days)), side="right")
        hits = np.bincount(run, comments * shares) / np.maximum(np.bincount(run, comments), 1)
        return days.assign(run=run.astype(np.int32), run_share=hits[run])[[*schema.names, "run", "run_share"]]

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return daily.select(*schema.names).groupBy(*series).applyInPandas(cut, f"{kinds}, run INT, run_share DOUBLE")
