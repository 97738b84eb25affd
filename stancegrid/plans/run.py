"""The whole batch job, and the chart-ready data derived from its reports.

``sentiment_run`` trains or reloads the heads, scores or reloads the stored
predictions and writes every report.  Each step stores its result in the
working folder of the input tables, so a run that stops half-way resumes from
the last finished step: a stored model is never retrained and stored
predictions are never rescored unless a refresh is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.operators import aggregates as agg
from stancegrid.operators import filters, joins
from stancegrid.plans import scoring, staging, training
from stancegrid.plans.reports import RATE_SCHEMAS
from stancegrid.sources import files, tables


def sentiment_run(
    spark: SparkSession,
    base_dir: str,
    refresh_models: bool = False,
    refresh_predictions: bool = False,
    dumps: dict[str, str] | None = None,
) -> DataFrame:
    """Train or reload, score or reload, then write all reports; ``report, path, rows`` per report.

    ``dumps`` names raw inputs (``comments``, ``submissions`` and ``annotations`` with
    their paths).  Those whose table is not in ``base_dir`` yet are staged there first.
    """
    for name, path in (dumps or {}).items():
        table = files.join(base_dir, f"{name}.parquet")
        if not files.path_exists(spark, table):
            files.write_whole(staging.SOURCES[name](spark, path), table)
    training.train_or_load(spark, base_dir, refresh_models)
    predictions = scoring.stored_predictions(spark, base_dir, refresh_predictions or refresh_models)
    return scoring.write_reports(
        spark, predictions, tables.submissions(spark, base_dir), tables.work_dir(spark, base_dir, "reports", "runs")
    )


def chart_data(spark: SparkSession, report_dir: str, outlines: DataFrame) -> dict[str, DataFrame]:
    """Chart-ready frames from a folder of written reports.

    * ``daily_series`` -- one row per day between the bounds, gaps NULL, the bad day removed
    * ``state_map``    -- every outline vertex with its state's rates and their difference
    * ``top_titles``   -- titles of the top positive and top negative stories, in rank order
    """
    daily = files.read_report(spark, files.join(report_dir, "by_day"), RATE_SCHEMAS["by_day"])
    states = files.read_report(spark, files.join(report_dir, "by_state"), RATE_SCHEMAS["by_state"])
    top_pos = files.read_report(spark, files.join(report_dir, "top_positive"), RATE_SCHEMAS["top_positive"])
    top_neg = files.read_report(spark, files.join(report_dir, "top_negative"), RATE_SCHEMAS["top_negative"])
    titles = top_pos.select(F.lit("positive").alias("list"), "title", "id", "pos", "neg").unionByName(
        top_neg.select(F.lit("negative").alias("list"), "title", "id", "pos", "neg")
    )
    return {
        "daily_series": agg.daily_series(daily),
        "state_map": filters.net_sentiment(joins.join_regions(states, outlines)),
        "top_titles": titles,
    }


def report_postprocessing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart data of the latest full run's reports, stored as Parquet; ``chart, path, rows`` per chart."""
    runs = tables.work_dir(spark, base_dir, "reports", "runs")
    report_dir = files.latest_version_path(spark, runs)
    if report_dir is None:
        sentiment_run(spark, base_dir)
        report_dir = files.latest_version_path(spark, runs)
    out = files.next_version_path(spark, tables.work_dir(spark, base_dir, "charts"))
    summary = []
    for name, df in chart_data(spark, report_dir, tables.state_outlines(spark, base_dir)).items():
        path = files.join(out, name)
        files.write_parquet(df, path)
        summary.append(
            files.read_parquet(spark, path)
            .groupBy()
            .count()
            .select(F.lit(name).alias("chart"), F.lit(path).alias("path"), F.col("count").alias("rows"))
        )
    files.mark_complete(spark, out)
    result = summary[0]
    for other in summary[1:]:
        result = result.unionByName(other)
    return result
