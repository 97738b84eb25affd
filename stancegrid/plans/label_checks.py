"""Checks of the hand labels: which are probably wrong, and whether they serve another community.

Both train heads with the usual settings on part of the labelled comments and look at the rest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.constants import NUM_FOLDS
from stancegrid.operators import features as feat
from stancegrid.operators import filters, joins, models, quality
from stancegrid.operators import text as textops
from stancegrid.plans import prepare
from stancegrid.plans.cleaning import spread
from stancegrid.sources import files, tables

CLASSES = {1: "pos_prob", -1: "neg_prob", 0: "neither_prob"}
# Small heads trained at once.
PARALLEL_FITS = 4


def _vectors(rows: DataFrame, vocabulary_rows: DataFrame | None = None) -> DataFrame:
    """Rows with presence vectors in place of their gram bags."""
    terms = feat.vocabulary_terms(feat.fit_vocabulary(rows if vocabulary_rows is None else vocabulary_rows))
    return feat.vectorizer(terms).transform(rows).drop("grams")


def out_of_fold_probabilities(rows: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """``rows`` with ``pos_prob`` and ``neg_prob`` from heads that saw no row of the same ``input_id``.

    For each fold the vocabulary and both heads are fitted on the other folds.  Where these lack a
    class, the probability is the share of that class among them.  ``rows`` is read for each
    fold, so it should be stored.
    """
    dealt = rows.withColumn("fold", feat.fold_of("input_id", "check", folds=folds))

    def judged(fold: int) -> DataFrame:
        others = dealt.where(F.col("fold") != fold)
        vectors = _vectors(dealt, others)
        seen = vectors.where(F.col("fold") != fold).persist(StorageLevel.MEMORY_AND_DISK)
        found = vectors.where(F.col("fold") == fold)
        for head, target in models.HEADS:
            share = seen.agg(F.avg(target)).first()[0] or 0.0
            if 0 < share < 1:
                model = models.train_classifier(seen, target).setProbabilityCol("_p").setRawPredictionCol("_r").setPredictionCol("_l")
                found = model.transform(found).withColumn(f"{head}_prob", vector_to_array("_p")[1]).drop("_p", "_r", "_l")
            else:
                found = found.withColumn(f"{head}_prob", F.lit(float(share)))
        seen.unpersist()
        return found.drop("features", "fold")

    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        parts = list(pool.map(judged, range(folds)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def doubtful_labels(judged: DataFrame, label: str = "labeldjt") -> DataFrame:
    """Add ``neither_prob``, the class that fits better (``suggested``) and whether that makes the label ``suspect``.

    A class is suggested if its probability exceeds its usual value among rows labelled with it, and by
    more than the others do; ties go to the given label, then to the greater class.
    """
    judged = judged.withColumn("neither_prob", F.greatest(F.lit(0.0), 1 - F.col("pos_prob") - F.col("neg_prob")))
    bars = judged.agg(*[F.avg(F.when(F.col(label) == c, F.col(p))).alias(f"bar_{p}") for c, p in CLASSES.items()])
    bars = bars.first()  # three numbers
    excess = [
        F.struct(
            (F.col(p) - F.lit(bars[f"bar_{p}"])).alias("by"), (F.col(label) == c).alias("given"), F.lit(c).alias("class")
        )
        for c, p in CLASSES.items()
    ]
    best = F.array_max(F.filter(F.array(*excess), lambda e: e["by"] > 0))
    judged = judged.withColumn("suggested", best["class"])
    return judged.withColumn("suspect", F.coalesce(F.col("suggested") != F.col(label), F.lit(False)))


def suspect_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct hand label with what heads trained on other comments make of its comment.

    The suspect ones are also written as a CSV report with the text of their comments, for labellers.
    """
    labels = tables.annotations(spark, base_dir).where("labeldjt IN (1, -1, 0)").select("input_id", "labeldjt").distinct()
    ids = joins.broadcast_if_small(labels.select("input_id").distinct(), joins.LABELS_BROADCAST_ROWS)
    comments = tables.comments(spark, base_dir)
    comments = quality.latest_per_key(comments.join(ids, comments["id"] == ids["input_id"], "left_semi")).where("body IS NOT NULL")
    rows = spread(labels.join(comments.select(F.col("id").alias("input_id"), "body"), "input_id"))
    out = files.next_version_path(spark, tables.work_dir(spark, base_dir, "suspect_labels"))
    files.write_parquet(filters.one_vs_rest(textops.gram_bag(rows, "body", "grams")), files.join(out, "bags"))
    judged = out_of_fold_probabilities(files.read_parquet(spark, files.join(out, "bags")))
    files.write_parquet(doubtful_labels(judged), files.join(out, "labels"))
    found = files.read_parquet(spark, files.join(out, "labels"))
    columns = ["input_id", "labeldjt", "pos_prob", "neg_prob", "neither_prob", "suggested", "suspect"]
    suspect = found.where("suspect").select("input_id", "labeldjt", "suggested", "body")
    files.write_report(suspect, files.join(out, "for_labellers"), single_file=False)
    files.mark_complete(spark, out)
    return found.select(*columns)


def cross_community_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well heads trained on each forum community rank the held-out comments of every community."""
    comments, labels = (tables.read_table(spark, base_dir, name) for name in ("forum_comments", "forum_annotations"))
    rows = prepare.training_rows(spread(comments), labels, extra=("community",)).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = _vectors(rows).select("input_id", "features", "pos_target", "neg_target", "community")
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    communities = [r["community"] for r in vectors.select("community").distinct().orderBy("community").collect()]

    def measure(job: tuple[str, str, str]) -> list[tuple]:
        head, target, trained_on = job
        sided = vectors.withColumn("side", feat.split_side("input_id", head))
        train = sided.where((F.col("side") == "train") & F.col("community").eqNullSafe(trained_on))
        test = sided.where("side = 'test'")
        size = train.agg(F.count(F.lit(1)).alias("n"), F.sum(target).alias("hits")).first()
        model = models.train_classifier(train, target) if 0 < (size["hits"] or 0) < size["n"] else None
        # One pass over the test rows scores them for all communities.
        scored = (model.transform(test) if model else test.withColumn("probability", F.lit(None))).persist(StorageLevel.MEMORY_AND_DISK)
        counts = {r["community"]: r["count"] for r in scored.groupBy("community").count().collect()}
        found = []
        for tested_on in communities:
            of = scored.where(F.col("community").eqNullSafe(tested_on))
            auc = models.evaluate_auc(of, "rawPrediction", target) if model else None
            found.append((trained_on, tested_on, head, size["n"], counts.get(tested_on, 0), auc))
        scored.unpersist()
        return found

    jobs = [(head, target, community) for head, target in models.HEADS for community in communities]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        found = [row for rows_ in pool.map(measure, jobs) for row in rows_]
    vectors.unpersist()
    rows.unpersist()
    schema = "trained_on STRING, tested_on STRING, head STRING, train_rows BIGINT, test_rows BIGINT, auc DOUBLE"
    return spark.createDataFrame(found, schema)
