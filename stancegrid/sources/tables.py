"""Access to a folder of input tables and to the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

from stancegrid.sources.files import join, read_parquet

# Raise this when stored models, predictions or cleaned text of earlier versions must not be reused.
STORE_VERSION = 2

_fallback_dirs: dict[int, str] = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return read_parquet(spark, join(base_dir, f"{name}.parquet"))


def comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "comments")


def submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "submissions")


def annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "annotations")


def state_outlines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "state_outlines")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It is the ``spark.checkpoint.dir`` setting of the session.  Only a local run
    may leave it out: a private folder then serves for the life of the process.
    On a cluster the executors could not share such a folder, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    key = id(spark.sparkContext)
    if key not in _fallback_dirs:
        _fallback_dirs[key] = tempfile.mkdtemp(prefix="stancegrid-")
    return _fallback_dirs[key]


def work_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Working folder of the jobs over one folder of input tables.

    Stored models, predictions and reports of different inputs never mix: the
    folder name carries a digest of the input location.  A second level is
    ``STORE_VERSION``, so results of an older library are not reused.
    """
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return join(shared_dir(spark), "stancegrid", digest, f"store-{STORE_VERSION}", *parts)
