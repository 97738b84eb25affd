"""Session settings the jobs rely on for large inputs.

They are Spark's adaptive-execution defaults made explicit, so a cluster
profile that turned them off does not silently lose them:

* adaptive execution re-plans joins and partition counts from measured sizes;
* skew-join handling splits a partition holding a hot key (one story can hold
  a large share of all comments) into several tasks;
* small shuffle partitions are coalesced after aggregations;
* the string filters of the scoring step are pushed into the Parquet reader.

``apply`` sets them even where the session has other values; pass ``overrides`` to
keep one of those.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.filterPushdown.string.startsWith": "true",
}


def apply(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set the recommended values, or those in ``overrides``."""
    for key, value in (RECOMMENDED | (overrides or {})).items():
        spark.conf.set(key, value)
