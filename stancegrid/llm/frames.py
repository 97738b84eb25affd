"""Helpers shared by the corpus operators."""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from stancegrid.sources.files import join
from stancegrid.sources.tables import read_table, shared_dir


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def spare_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


# For tables whose rows are large arrays: row groups this small keep few of them in memory at once.
# Unless told otherwise, Parquet first looks at a group's size after 100 rows.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


@contextlib.contextmanager
def small_batches(spark: SparkSession, rows: int = 1000):
    """Jobs run inside hand Python at most ``rows`` rows at a time, which bounds the memory that whole texts take there."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, usual)


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read back.

    It cuts the lineage of what follows, survives the loss of executors, and
    tells Catalyst the true size, so small tables are broadcast and large ones
    are not.  Lazy results may depend on the files, so they are left in place;
    the shared folder's own clean-up removes them.
    """
    path = join(shared_dir(df.sparkSession), "stancegrid-llm", f"{label}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
