"""Words and phrases that set one group of texts apart from the others.

A gram's odds in a group are compared with its odds elsewhere.  Both counts are first
raised by the gram's count over all groups (the prior), so that a rare gram needs
more than chance to stand out, and the difference comes with its variance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def typical_grams(counts: DataFrame, group: str) -> DataFrame:
    """Log-odds of every gram of each group, for rows of ``group``, ``gram`` and its ``uses`` there.

    Output: these columns, ``log_odds``, ``variance`` and ``z``; ``log_odds`` and ``z`` are NULL
    where one side has no other grams.  ``counts`` is read twice, so it should be stored.
    """
    sizes = counts.groupBy(F.col(group).alias("_group")).agg(F.sum("uses").alias("n"))
    sizes = sizes.withColumn("t", F.sum("n").over(Window.partitionBy()))  # one row per group
    anywhere = F.sum("uses").over(Window.partitionBy("gram"))  # at most one row per group
    found = counts.withColumn("a", anywhere).join(sizes, F.col(group).eqNullSafe(F.col("_group")))

    y, v, a, n, t = F.col("uses"), F.col("a") - F.col("uses"), F.col("a"), F.col("n"), F.col("t")
    m = t - n
    log_odds = F.ln(F.try_divide(y + a, n + t - y - a)) - F.ln(F.try_divide(v + a, m + t - v - a))
    found = found.select(group, "gram", "uses", log_odds.alias("log_odds"), (1 / (y + a) + 1 / (v + a)).alias("variance"))
    return found.withColumn("z", F.col("log_odds") / F.sqrt("variance"))
