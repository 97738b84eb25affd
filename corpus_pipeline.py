"""From raw documents to packed training sequences.

Five stages, each written to the cluster's shared folder before the next one reads
it: rule-based cleaning, quality selection, boilerplate lines, near copies, packing.
All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stancegrid.llm.frames import documents, stored
from stancegrid.llm.importance import select_good
from stancegrid.llm.line_dedup import drop_boilerplate
from stancegrid.llm.packing import pack_tokens
from stancegrid.llm.quality_rules import clean_documents
from stancegrid.llm.simhash import drop_near_copies
from stancegrid.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the line rules, without their failing lines."""
    return clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good."""
    return select_good(docs, read_table(spark, base_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source."""
    return drop_boilerplate(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return pack_tokens(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
