"""Training job: vocabulary, split, cross-validated heads, stored with their metrics.

``train_or_load`` is the one entry: it returns the newest stored model version
of a folder of tables, training one only when none exists (or on ``refresh``).
A version folder holds

* ``heads``   -- the ``PipelineModel`` (vocabulary, positive head, negative head)
* ``summary`` -- one row per head: sizes, cross-validated and hold-out AUC
* ``cv``      -- one row per head and penalty with its mean fold AUC

and is marked complete only after all three were written.
"""

from __future__ import annotations

import hashlib
import json
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.constants import FOLD_SEED, MAX_ITER, MAX_VOCABULARY, MIN_DOC_FREQ, NUM_FOLDS, REG_GRID, SPLIT_SEED, TARGET
from stancegrid.operators import features as feat
from stancegrid.operators import models
from stancegrid.plans import prepare
from stancegrid.plans.cleaning import GRAM_BAG_SQL_EXPR, GRAM_LISTS_TEMPLATE, spread
from stancegrid.sources import files, tables

SUMMARY_SCHEMA = (
    "head STRING, vocabulary_size INT, train_rows BIGINT, test_rows BIGINT, cv_auc DOUBLE, holdout_auc DOUBLE"
)
CV_SCHEMA = "head STRING, reg_param DOUBLE, mean_auc DOUBLE"


def _training_rows(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    return prepare.training_rows(spread(tables.comments(spark, base_dir)), tables.annotations(spark, base_dir), target)


def models_dir(spark: SparkSession, base_dir: str) -> str:
    return tables.work_dir(spark, base_dir, "models")


def train(
    spark: SparkSession,
    rows: DataFrame,
    out_dir: str,
    grid=REG_GRID,
    folds: int = NUM_FOLDS,
    max_iter: int = MAX_ITER,
    min_df: int = MIN_DOC_FREQ,
    max_size: int = MAX_VOCABULARY,
    split_seed: int = SPLIT_SEED,
    fold_seed: int = FOLD_SEED,
    rows_per_task: int = 200_000,
) -> str:
    """Fit vocabulary and both heads on ``rows`` and store them as a new version; returns its folder."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        terms = feat.vocabulary_terms(feat.fit_vocabulary(rows, "grams", min_df, max_size))
        vec = feat.vectorizer(terms, "grams", "features")
        vectors = vec.transform(rows).select("input_id", "features", "pos_target", "neg_target")
        # Every optimizer iteration is one pass over the vectors; size the
        # partitions by rows so a small sample does not pay for idle tasks.
        wanted = max(1, math.ceil(rows.count() / rows_per_task))
        if wanted < vectors.rdd.getNumPartitions():
            vectors = vectors.coalesce(wanted)
        vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)

        def fit_head(head: str, target: str):
            sided = vectors.withColumn("side", feat.split_side("input_id", head, split_seed))
            train_side = sided.where(F.col("side") == "train").withColumn(
                "fold", feat.fold_of("input_id", head, fold_seed, folds)
            )
            test_side = sided.where(F.col("side") == "test")
            best, metrics = models.cross_validate(train_side, target, "fold", grid, folds, max_iter)
            chosen = best.getRegParam()
            cv_auc = next((auc for reg, auc in metrics if reg == chosen), None)
            holdout = models.evaluate_auc(best.transform(test_side), "rawPrediction", target)
            n = {r["side"]: r["count"] for r in sided.groupBy("side").count().collect()}
            summary = (head, len(terms), n.get("train", 0), n.get("test", 0), cv_auc, holdout)
            return best, summary, [(head, reg, auc) for reg, auc in metrics]

        # The two heads are independent jobs over the same cached vectors.
        with ThreadPoolExecutor(max_workers=len(models.HEADS)) as pool:
            results = list(pool.map(lambda ht: fit_head(*ht), models.HEADS))
        fitted = {head: r[0] for (head, _), r in zip(models.HEADS, results)}
        summary = [r[1] for r in results]
        cv_rows = [row for r in results for row in r[2]]
        vectors.unpersist()
    finally:
        rows.unpersist()

    path = files.next_version_path(spark, out_dir)
    models.heads_pipeline(vec, fitted["pos"], fitted["neg"]).write().save(files.join(path, "heads"))
    spark.createDataFrame(summary, SUMMARY_SCHEMA).coalesce(1).write.parquet(files.join(path, "summary"))
    spark.createDataFrame(cv_rows, CV_SCHEMA).coalesce(1).write.parquet(files.join(path, "cv"))
    files.mark_complete(spark, path)
    return path


def train_or_load(spark: SparkSession, base_dir: str, refresh: bool = False, target: str = TARGET, **params) -> str:
    """Folder of the newest stored model of ``base_dir``; trains one if there is none or on ``refresh``.

    Models of another ``target`` label, or trained with other than the default
    ``params`` (see ``train``), are stored apart, so none answers for another.
    """
    out_dir = models_dir(spark, base_dir)
    if target != TARGET:
        out_dir = files.join(out_dir, f"target-{target}")
    if params:
        values = json.dumps(params, sort_keys=True, default=str)
        out_dir = files.join(out_dir, "params-" + hashlib.sha1(values.encode()).hexdigest()[:12])
    current = None if refresh else files.latest_version_path(spark, out_dir)
    return current or train(spark, _training_rows(spark, base_dir, target), out_dir, **params)


def load_heads(path: str) -> PipelineModel:
    return PipelineModel.load(files.join(path, "heads"))


# --------------------------------------------------------------------------- queries over a folder


def training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled comments with a body, as gram bags with 0/1 targets."""
    return _training_rows(spark, base_dir)


def gram_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row and occurrence counts of every gram of the training rows."""
    return feat.gram_document_frequency(_training_rows(spark, base_dir))


def gram_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model vocabulary with term indices, fitted on all labelled rows."""
    return feat.fit_vocabulary(_training_rows(spark, base_dir))


def presence_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted vocabulary indices present in each training row."""
    rows = _training_rows(spark, base_dir)
    vec = feat.vectorizer(feat.vocabulary_terms(feat.fit_vocabulary(rows)))
    return vec.transform(rows).select("input_id", feat.presence_indices("features").alias("indices"))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side of every training row for each head."""
    return feat.train_test_split(_training_rows(spark, base_dir))


def train_sentiment_models(spark: SparkSession, base_dir: str, refresh: bool = False, target: str = TARGET) -> DataFrame:
    """Train (or reload) both heads; one summary row per head."""
    path = train_or_load(spark, base_dir, refresh, target)
    return files.read_parquet(spark, files.join(path, "summary"))


def cross_validate_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fold AUC per head and penalty of the stored training run."""
    path = train_or_load(spark, base_dir)
    return files.read_parquet(spark, files.join(path, "cv"))


def train_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights of both stored heads per vocabulary term, plus each intercept (term_index -1).

    The coefficient vectors live in the models on the Spark driver (their size
    is bounded by the vocabulary cap); each head becomes one row holding its
    weights and the vocabulary, which Spark explodes into one row per term.
    """
    model = load_heads(train_or_load(spark, base_dir))
    terms = models.vocabulary_of(model)
    heads = spark.createDataFrame(
        [(head, lr.coefficients.toArray().tolist(), float(lr.intercept), terms) for head, lr in models.head_models(model).items()],
        "head STRING, weights ARRAY<DOUBLE>, intercept DOUBLE, terms ARRAY<STRING>",
    )
    per_term = heads.select("head", F.posexplode(F.arrays_zip("weights", "terms")).alias("term_index", "wt")).select(
        "head",
        F.col("term_index").cast("int").alias("term_index"),
        F.col("wt.terms").alias("gram"),
        F.col("wt.weights").alias("weight"),
    )
    intercepts = heads.select(
        "head", F.lit(-1).alias("term_index"), F.lit(None).cast("string").alias("gram"), F.col("intercept").alias("weight")
    )
    return per_term.unionByName(intercepts)


def held_out_scores(spark: SparkSession, base_dir: str, as_float: bool = True) -> DataFrame:
    """``head, input_id, prob, target`` of every row on each stored head's test side, from one pass over the comments."""
    model = load_heads(train_or_load(spark, base_dir))
    scored = models.score(_training_rows(spark, base_dir), model, as_float)
    heads = [
        F.struct(
            F.lit(head).alias("head"),
            F.col("input_id"),
            F.col(f"{head}_prob").alias("prob"),
            F.col(target).alias("target"),
            feat.split_side("input_id", head).alias("side"),
        )
        for head, target in models.HEADS
    ]
    return scored.select(F.inline(F.array(*heads))).where("side = 'test'").drop("side")


def holdout_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored head scored on its test side: number of test rows and AUC."""
    scored = held_out_scores(spark, base_dir, as_float=False).persist(StorageLevel.MEMORY_AND_DISK)
    out = []
    for head, _ in models.HEADS:
        test = scored.where(F.col("head") == head)
        out.append((head, test.count(), models.evaluate_auc(test, "prob", "target")))
    scored.unpersist()
    return spark.createDataFrame(out, "head STRING, test_rows BIGINT, auc DOUBLE")


# --------------------------------------------------------------------------- DuckDB statements
# The deterministic training inputs in DuckDB SQL over views named after the input tables.

_TRAINING_ROWS_CTE = GRAM_LISTS_TEMPLATE.replace(
    "{source}",
    """SELECT a.input_id, c.body, a.labeldjt FROM comments c JOIN annotations a ON c.id = a.input_id
       WHERE c.body IS NOT NULL""",
) + f""",
tr AS (
  SELECT input_id, {GRAM_BAG_SQL_EXPR} AS grams, labeldjt,
         CASE WHEN labeldjt = 1 THEN 1 ELSE 0 END AS pos_target,
         CASE WHEN labeldjt = -1 THEN 1 ELSE 0 END AS neg_target
  FROM g),
occ AS (SELECT gram, count(*) AS occurrences FROM (SELECT unnest(grams) AS gram FROM tr) GROUP BY gram),
df AS (SELECT gram, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(grams)) AS gram FROM tr) GROUP BY gram),
freq AS (SELECT gram, CAST(doc_freq AS BIGINT) AS doc_freq, CAST(occurrences AS BIGINT) AS occurrences
         FROM occ JOIN df USING (gram)),
vocab AS (
  SELECT gram, CAST(row_number() OVER (ORDER BY occurrences DESC, gram ASC) - 1 AS INTEGER) AS term_index
  FROM (SELECT * FROM freq WHERE doc_freq >= 10 ORDER BY occurrences DESC, gram ASC LIMIT 262144))
"""

TRAINING_ROWS_SQL = _TRAINING_ROWS_CTE + "SELECT * FROM tr"
GRAM_DOCUMENT_FREQUENCY_SQL = _TRAINING_ROWS_CTE + "SELECT * FROM freq"
GRAM_VOCABULARY_SQL = _TRAINING_ROWS_CTE + "SELECT * FROM vocab"
PRESENCE_VECTORS_SQL = (
    _TRAINING_ROWS_CTE
    + """, numbered AS (SELECT row_number() OVER () AS rid, input_id, grams FROM tr),
present AS (
  SELECT n.rid, v.term_index
  FROM (SELECT DISTINCT rid, unnest(grams) AS gram FROM numbered) n JOIN vocab v ON v.gram = n.gram)
SELECT n.input_id, coalesce(list_sort(list(p.term_index) FILTER (WHERE p.term_index IS NOT NULL)), []) AS indices
FROM numbered n LEFT JOIN present p ON p.rid = n.rid GROUP BY n.rid, n.input_id"""
)
