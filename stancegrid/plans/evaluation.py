"""What the stored heads get right on held-out labels, and whether further features would help them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.functions import columns as C
from stancegrid.operators import features as feat
from stancegrid.operators import models, quality
from stancegrid.plans import prepare, training
from stancegrid.plans.cleaning import spread
from stancegrid.sources import files, tables

# Thresholds are counted in hundredths: 0.01 to 0.99.
STEPS = 100


def threshold_counts(held_out: DataFrame, steps: int = STEPS) -> DataFrame:
    """What every threshold catches and misses, per head, for rows of ``head, prob, target``.

    Rows are first counted by how many thresholds their probability exceeds, so
    only a few hundred counts are spread over the thresholds.  Thresholds
    without rows are there too, with counts of 0.
    """
    thresholds = F.array(*[F.lit(i / steps) for i in range(1, steps)])
    passed = F.size(F.filter(thresholds, lambda t: F.col("prob").cast("double") > t))
    levels = held_out.groupBy("head", passed.alias("passed")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("target").cast("long")).alias("targets")
    )
    empty = held_out.sparkSession.createDataFrame([(h, 0, 0, 0) for h, _ in models.HEADS], levels.schema)
    per_step = levels.union(empty).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))))
    above = F.col("passed") >= F.col("step")
    counts = per_step.groupBy("head", "step").agg(
        F.sum("rows").alias("test_rows"),
        F.sum("targets").alias("targets"),
        F.sum(F.when(above, F.col("rows")).otherwise(0)).alias("flagged"),
        F.sum(F.when(above, F.col("targets")).otherwise(0)).alias("hits"),
    )
    return counts.select(
        "head",
        (F.col("step") / steps).cast("decimal(3,2)").alias("threshold"),
        "test_rows",
        "targets",
        "flagged",
        "hits",
        F.try_divide("hits", "flagged").alias("precision"),
        F.try_divide("hits", "targets").alias("recall"),
    )


def threshold_tradeoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of both stored heads on their test sides, for thresholds from 0.01 to 0.99."""
    return threshold_counts(training.held_out_scores(spark, base_dir))


def signed_log(score: str) -> Column:
    """Vote scores range over many magnitudes and both signs; this keeps the sign and tames the size."""
    value = F.col(score).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))


def unnamed(df: DataFrame, vector: str, size: int) -> DataFrame:
    """``df`` without the names of the vector's features, which every further plan would carry along."""
    return df.withMetadata(vector, {"ml_attr": {"num_attrs": size}})


def score_feature_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out AUC of both heads with and without the comment's or the story's vote score as a feature.

    ``gain`` is the AUC minus that of the same head on grams alone.  All three
    are fitted and measured on the labelled comments whose story is known.
    """
    stories = quality.latest_per_key(tables.submissions(spark, base_dir).select("id", "retrieved_on", "score"))
    stories = stories.select(F.col("id").alias("story"), signed_log("score").alias("story_score"))
    rows = prepare.training_rows(
        spread(tables.comments(spark, base_dir)), tables.annotations(spark, base_dir), extra=("link_id", "score")
    )
    rows = rows.withColumn("comment_score", signed_log("score"))
    rows = rows.join(stories, C.submission_key("link_id") == F.col("story"))
    rows = rows.select("input_id", "grams", "pos_target", "neg_target", "comment_score", "story_score")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    terms = feat.vocabulary_terms(feat.fit_vocabulary(rows))
    vectors = feat.vectorizer(terms, output_col="gram_features").transform(rows).drop("grams")
    vectors = unnamed(vectors, "gram_features", len(terms)).persist(StorageLevel.MEMORY_AND_DISK)
    folder, stored = tables.work_dir(spark, base_dir, "features"), {}
    for further in ((), ("comment_score",), ("story_score",)):
        columns = VectorAssembler(inputCols=["gram_features", *further], outputCol="features", handleInvalid="keep")
        shown = columns.transform(vectors.fillna(0.0, list(further)) if further else vectors)
        shown = unnamed(shown, "features", len(terms) + len(further)).select("input_id", "pos_target", "neg_target", "features")
        # The assembler's own plan names every feature, so the fits start from the stored vectors.
        path = files.next_version_path(spark, folder)
        files.write_parquet(shown, path)
        stored[further] = files.read_parquet(spark, path, shown.schema)
    vectors.unpersist()
    rows.unpersist()
    found = []
    for head, target in models.HEADS:
        base = None
        for further, shown in stored.items():
            sided = shown.withColumn("side", feat.split_side("input_id", head))
            model = models.train_classifier(sided.where("side = 'train'"), target)
            test = model.transform(sided.where("side = 'test'"))
            auc = models.evaluate_auc(test, "rawPrediction", target)
            base = base if further else auc
            gain = None if auc is None else auc - base
            found.append((head, "+".join(("grams", *further)), test.count(), auc, gain))
    return spark.createDataFrame(found, "head STRING, features STRING, test_rows BIGINT, auc DOUBLE, gain DOUBLE")
