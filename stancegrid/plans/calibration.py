"""Probabilities that match how often the hand labels agree.

A head ranks comments well, but its probabilities may all be too high or too low.  Half
of its held-out rows fit a rising step function from probability to share of
targets (isotonic regression); the other half shows what that gains.  The functions are
stored with the heads they belong to.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.operators import aggregates as agg
from stancegrid.operators import features as feat
from stancegrid.operators import models
from stancegrid.plans import scoring, training
from stancegrid.sources import files

GROUPS = 10
ERRORS_SCHEMA = "head STRING, rows BIGINT, error_before DOUBLE, error_after DOUBLE"


def calibrate(df: DataFrame, model: IsotonicRegressionModel | None, prob: str, out: str) -> DataFrame:
    """Add ``out``: the calibrated value of a probability column, NULL without a model."""
    if model is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    model = model.copy().setFeaturesCol("_prob").setPredictionCol(out)
    return model.transform(df.withColumn("_prob", F.col(prob).cast("double"))).drop("_prob")


def calibration_errors(rows: DataFrame, probs: list[str], store, groups: int = GROUPS) -> DataFrame:
    """``head, prob, error`` for each probability column of held-out rows with ``head`` and ``target``.

    The rows of a head are ordered by probability and cut into equally large ``groups``; the error is the
    mean gap between the mean probability and the share of targets of a group.
    """
    each = F.array(*[F.struct(F.concat_ws(" ", "head", F.lit(p)).alias("of"), F.col(p).cast("double").alias("value")) for p in probs])
    rows = agg.number_rows(rows.select("target", F.inline(each)), "of", [F.asc("value"), F.asc("target")], store)
    sizes = rows.groupBy("of").agg(F.count(F.lit(1)).alias("n"))
    rows = rows.join(F.broadcast(sizes), "of").withColumn("group", F.floor((F.col("rank") - 1) * groups / F.col("n")))
    gaps = rows.groupBy("of", "group").agg(F.abs(F.avg("value") - F.avg("target")).alias("gap"))
    names = F.split("of", " ")
    return gaps.groupBy("of").agg(F.avg("gap").alias("error")).select(names[0].alias("head"), names[1].alias("prob"), "error")


def fit_or_load(spark: SparkSession, base_dir: str, model_path: str) -> tuple[dict[str, IsotonicRegressionModel | None], DataFrame]:
    """Both heads' calibrations (None without held-out rows) and their errors on checking rows, before and after."""
    folder = files.join(model_path, "calibration")
    path = files.latest_version_path(spark, folder)
    if path is None:
        path = files.next_version_path(spark, folder)
        held_out = training.held_out_scores(spark, base_dir)
        files.write_parquet(held_out.withColumn("side", feat.split_side("input_id", "calibration")), files.join(path, "held_out"))
        held_out = files.read_parquet(spark, files.join(path, "held_out"))
        steps = iter(range(2))

        def store(df: DataFrame) -> DataFrame:
            place = files.join(path, f"sorted-{next(steps)}")
            files.write_parquet(df, place)
            return files.read_parquet(spark, place)

        checked = None
        for head, _ in models.HEADS:
            rows = held_out.where(F.col("head") == head).withColumn("prob", F.col("prob").cast("double"))
            fitting, model = rows.where("side = 'train'"), None
            if not fitting.isEmpty():
                model = IsotonicRegression(featuresCol="prob", labelCol="target").fit(fitting)
                model.write().save(files.join(path, head))
            after = calibrate(rows.where("side = 'test'"), model, "prob", "calibrated")
            checked = checked.unionByName(after) if checked else after
        found = calibration_errors(checked, ["prob", "calibrated"], store)
        errors = found.groupBy("head").agg(
            F.max(F.when(F.col("prob") == "prob", F.col("error"))).alias("error_before"),
            F.max(F.when(F.col("prob") == "calibrated", F.col("error"))).alias("error_after"),
        )
        counts = checked.groupBy("head").agg(F.count(F.lit(1)).alias("rows"))
        files.write_parquet(counts.join(errors, "head").select("head", "rows", "error_before", "error_after"), files.join(path, "errors"))
        files.mark_complete(spark, path)
    fitted = {
        head: IsotonicRegressionModel.load(files.join(path, head)) if files.path_exists(spark, files.join(path, head)) else None
        for head, _ in models.HEADS
    }
    return fitted, spark.read.schema(ERRORS_SCHEMA).parquet(files.join(path, "errors"))


def calibrated_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both heads' probabilities of every scoring row, as they are and calibrated."""
    fitted, _ = fit_or_load(spark, base_dir, training.train_or_load(spark, base_dir))
    rows = scoring.score_probabilities(spark, base_dir)
    for head, model in fitted.items():
        rows = calibrate(rows, model, f"{head}_prob", f"{head}_calibrated")
    return rows


def calibration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each head's calibration error on held-out rows that did not fit it, before and after calibration."""
    return fit_or_load(spark, base_dir, training.train_or_load(spark, base_dir))[1]
