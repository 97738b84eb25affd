"""Command line: ``python -m stancegrid <command> <table folder> [options]``.

Commands:

* ``run``      -- train or reload the heads, score or reload the predictions, write all reports
* ``train``    -- train or reload the heads and print their metrics
* ``reports``  -- the shares from the hand labels alone (no model), printed per day
* ``quality``  -- deduplicate, validate and profile the raw tables, printing the problem counts

The Spark session comes from ``spark-submit`` or the local defaults; the
shared working folder is the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stancegrid", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["run", "train", "reports", "quality"])
    parser.add_argument("tables", help="folder holding comments/submissions/annotations/state_outlines .parquet")
    parser.add_argument("--refresh", action="store_true", help="retrain and rescore instead of reusing stored results")
    for name in ("comments", "submissions", "annotations"):
        parser.add_argument(f"--{name}", metavar="DUMP", help=f"raw {name} that 'run' stages in the folder first")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stancegrid-{args.command}").getOrCreate()
    from stancegrid import session
    from stancegrid.plans import quality, reports, run, staging, training

    session.apply(spark)

    dumps = {name: path for name in staging.SOURCES if (path := getattr(args, name))}
    if args.command == "run":
        out = run.sentiment_run(spark, args.tables, refresh_models=args.refresh, dumps=dumps)
    elif args.command == "train":
        out = training.train_sentiment_models(spark, args.tables, refresh=args.refresh)
    elif args.command == "reports":
        out = reports.sentiment_by_day(spark, args.tables).orderBy("date")
    else:
        comments = quality.validate_comments(spark, args.tables).groupBy("problem").count()
        labels = quality.validate_annotations(spark, args.tables).groupBy("problem").count()
        out = comments.withColumn("table", F.lit("comments")).unionByName(labels.withColumn("table", F.lit("annotations")))
    out.show(100, truncate=False)


if __name__ == "__main__":
    main()
