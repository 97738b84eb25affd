"""What the predictions and texts say beyond plain shares: reliable rankings, corrected shares, turning points, phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.constants import NEGATIVE_THRESHOLD, POSITIVE_THRESHOLD, TOP_K, US_STATES
from stancegrid.functions import columns as C
from stancegrid.operators import aggregates as agg
from stancegrid.operators import estimates, filters, phrases, quality, segments
from stancegrid.operators import text as textops
from stancegrid.plans import scoring, training, updates
from stancegrid.plans.cleaning import GRAM_LISTS_TEMPLATE, spread
from stancegrid.plans.quality import DEDUPE_COMMENTS_SQL
from stancegrid.sources import files, tables

RANKED_SCHEMA = (
    "id STRING, label STRING, title STRING, comments BIGINT, hits BIGINT, prior_share DOUBLE, prior_comments DOUBLE, "
    "share DOUBLE, rank BIGINT"
)


def _keep(spark: SparkSession, base_dir: str, name: str):
    """A function that stores a table as a new version under ``name`` and reads it back."""

    def store(df: DataFrame) -> DataFrame:
        path = files.next_version_path(spark, tables.work_dir(spark, base_dir, name))
        files.write_parquet(df, path)
        return files.read_parquet(spark, path)

    return store


def reliable_top_stories(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stories ranked by positive and by negative share, those with few comments drawn towards the usual share.

    The first ten of each label are written as a CSV report.
    """
    store = _keep(spark, base_dir, "ranked_stories")
    stories = updates.latest_predictions(spark, base_dir).groupBy("id").agg(
        F.max("title").alias("title"),
        F.count(F.lit(1)).alias("comments"),
        F.sum("pos_label").cast("long").alias("pos"),
        F.sum("neg_label").cast("long").alias("neg"),
    )
    labels = [F.struct(F.lit(label).alias("label"), F.col(hits).alias("hits")) for label, hits in (("Positive", "pos"), ("Negative", "neg"))]
    stories = store(stories.select("id", "title", "comments", F.inline(F.array(*labels))))
    order = [F.desc("share"), F.desc("comments"), F.asc("id")]
    columns = [column.split()[0] for column in RANKED_SCHEMA.split(", ")]
    ranked = store(agg.number_rows(estimates.shrunken_shares(stories), "label", order, store).select(*columns))
    reports = files.next_version_path(spark, tables.work_dir(spark, base_dir, "reports", "reliable_top_stories"))
    for label in ("Positive", "Negative"):
        top = ranked.where((F.col("label") == label) & (F.col("rank") <= TOP_K))
        files.write_report(top, files.join(reports, label.lower()), order_by=["rank"])
    files.mark_complete(spark, reports)
    return ranked


def corrected_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """True shares of positive and negative comments, overall, per day and per state, behind those that the heads report."""
    flair = F.col("author_flair_text")
    groupings = {"all": F.lit("all"), "day": C.epoch_to_day("created_utc", "UTC"), "state": F.when(flair.isin(*US_STATES), flair)}
    values = F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("value")) for name, value in groupings.items()])
    rows = updates.latest_predictions(spark, base_dir).select("pos_label", "neg_label", F.inline(values)).where("value IS NOT NULL")
    counts = rows.groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("comments"), F.sum("pos_label").alias("pos"), F.sum("neg_label").alias("neg")
    )
    heads = F.array(*[F.struct(F.lit(head).alias("head"), F.col(head).alias("hits")) for head in ("pos", "neg")])
    counts = counts.select("grouping", "value", "comments", F.inline(heads)).select("grouping", "value", "head", "comments", "hits")
    threshold = F.when(F.col("head") == "pos", POSITIVE_THRESHOLD).otherwise(NEGATIVE_THRESHOLD)
    held_out = training.held_out_scores(spark, base_dir)
    flagged = (F.col("prob").cast("double") > threshold).cast("int")
    return estimates.corrected_shares(counts, estimates.head_errors(held_out.withColumn("label", flagged)))


def sentiment_turning_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily shares of the forum and of each state, cut into runs of days between which sentiment changed lastingly."""
    flair = F.col("author_flair_text")
    day = C.epoch_to_day("created_utc", "UTC").alias("date")
    states = F.array_compact(F.array(F.lit("all"), F.when(flair.isin(*US_STATES), flair)))
    rows = scoring.stored_predictions(spark, base_dir).select(day, "pos_label", "neg_label", F.explode(states).alias("state"))
    daily = filters.exclude_dates(rows).groupBy("state", "date").agg(
        F.count(F.lit(1)).alias("comments"), F.avg("pos_label").alias("Positive"), F.avg("neg_label").alias("Negative")
    )
    shares = [F.struct(F.lit(label).alias("label"), F.col(label).alias("share")) for label in ("Positive", "Negative")]
    return segments.lasting_runs(daily.select("state", "date", "comments", F.inline(F.array(*shares))), ["state", "label"])


def typical_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more each forum community uses every word and phrase than the others do."""
    comments = quality.latest_rows(tables.read_table(spark, base_dir, "forum_comments")).where("body IS NOT NULL")
    bags = textops.gram_bag(spread(comments.select("community", "body")), keep_empty=False)
    uses = bags.select("community", F.explode_outer("grams").alias("gram")).where("gram IS NOT NULL")
    counts = _keep(spark, base_dir, "community_grams")(uses.groupBy("community", "gram").agg(F.count(F.lit(1)).alias("uses")))
    return phrases.typical_grams(counts, "community")


# --------------------------------------------------------------------------- DuckDB statements

TYPICAL_PHRASES_SQL = (
    GRAM_LISTS_TEMPLATE.replace(
        "{source}", f"SELECT * FROM ({DEDUPE_COMMENTS_SQL.replace('FROM comments', 'FROM forum_comments')}) WHERE body IS NOT NULL"
    )
    + """,
uses AS (SELECT community, unnest(list_concat(g1, g2, g3)) AS gram FROM g),
c AS (SELECT community, gram, count(*) AS y FROM uses GROUP BY ALL),
s AS (SELECT *, sum(y) OVER (PARTITION BY gram) AS a, sum(y) OVER (PARTITION BY community) AS n, sum(y) OVER () AS t FROM c),
o AS (SELECT *, 1 / (y + a) + 1 / (a - y + a) AS variance,
             ln((y + a) / nullif(n + t - y - a, 0)) - ln((a - y + a) / nullif(t - n + t - (a - y) - a, 0)) AS log_odds FROM s)
SELECT community, gram, CAST(y AS BIGINT) AS uses, log_odds, variance, log_odds / sqrt(variance) AS z FROM o"""
)
