"""Sentiment reports over a predictions table, and the jobs that run them on a folder of tables.

The functions taking ``(spark, base_dir)`` read ``comments``, ``submissions``,
``annotations`` and ``state_outlines`` from ``base_dir``.  Without a trained
model they use stand-in predictions (the hand labels of one ``target``), which makes every report
exactly checkable; the same operators run on model predictions in
``plans.scoring``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.constants import TARGET, US_STATES
from stancegrid.operators import aggregates as agg
from stancegrid.operators import filters, joins
from stancegrid.plans import prepare
from stancegrid.sources import files, tables

RATE_SCHEMAS = {
    "by_story": "id STRING, pos DOUBLE, neg DOUBLE",
    "by_day": "date STRING, Positive DOUBLE, Negative DOUBLE",
    "by_state": "state STRING, Positive DOUBLE, Negative DOUBLE",
    "by_comment_score": "comment_score BIGINT, Positive DOUBLE, Negative DOUBLE",
    "by_story_score": "submission_score BIGINT, Positive DOUBLE, Negative DOUBLE",
    "count_by_state": "state STRING, comment_count BIGINT",
    "top_positive": "title STRING, id STRING, pos DOUBLE, neg DOUBLE",
    "top_negative": "title STRING, id STRING, pos DOUBLE, neg DOUBLE",
}

# Row order inside each report file: (column, ascending) pairs.
_REPORT_ORDER = {
    "by_story": [("id", True)],
    "by_day": [("date", True)],
    "by_state": [("state", True)],
    "by_comment_score": [("comment_score", True)],
    "by_story_score": [("submission_score", True)],
    "count_by_state": [("state", True)],
    "top_positive": [("pos", False), ("neg", True), ("id", True), ("title", True)],
    "top_negative": [("neg", False), ("pos", True), ("id", True), ("title", True)],
}


def report_order(name: str) -> list:
    """Sort columns for the rows of a report file."""
    return [F.col(c).asc() if up else F.col(c).desc() for c, up in _REPORT_ORDER.get(name, [])]


def top_with_titles(story_rates: DataFrame, submissions: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Top-k stories by one share, each joined to its story rows for the title."""
    return joins.attach_titles(agg.top_stories(story_rates, by, k), submissions)


def build_reports(rates: DataFrame, submissions: DataFrame) -> dict[str, DataFrame]:
    """All reports of one predictions table, from its ``aggregates.all_rates``.

    The caller keeps ``rates`` (persisted or stored) so every report reads the
    aggregate, not the predictions.
    """
    reports = agg.split_rates(rates)
    reports["top_positive"] = top_with_titles(reports["by_story"], submissions, "pos")
    reports["top_negative"] = top_with_titles(reports["by_story"], submissions, "neg")
    return reports


def write_and_read_report(spark: SparkSession, df: DataFrame, folder: str, schema: str, order=None) -> DataFrame:
    """Write a report as a new version under ``folder`` and return it read back."""
    path = files.next_version_path(spark, folder)
    files.write_report(df, path, order_by=order)
    return files.read_report(spark, path, schema=schema)


# --------------------------------------------------------------------------- queries over a folder


def _stand_in(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    return prepare.stand_in_predictions(
        tables.comments(spark, base_dir),
        tables.submissions(spark, base_dir),
        tables.annotations(spark, base_dir),
        target=target,
    )


def labelled_predictions(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Predictions-shaped rows labelled by the hand labels."""
    return _stand_in(spark, base_dir, target).select(*prepare.PREDICTION_COLUMNS)


def sentiment_by_story(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Share of positive and negative comments per story."""
    return agg.by_story(_stand_in(spark, base_dir, target))


def sentiment_by_day(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Share of positive and negative comments per UTC day."""
    return agg.by_day(_stand_in(spark, base_dir, target))


def sentiment_by_state(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Share of positive and negative comments per exact US state flair."""
    return agg.by_state(_stand_in(spark, base_dir, target))


def sentiment_by_comment_score(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Share of positive and negative comments per comment vote score."""
    return agg.by_comment_score(_stand_in(spark, base_dir, target))


def sentiment_by_story_score(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Share of positive and negative comments per story vote score."""
    return agg.by_story_score(_stand_in(spark, base_dir, target))


def comment_count_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of scoring rows per exact US state flair; needs no labels."""
    rows = prepare.scoring_rows(tables.comments(spark, base_dir), tables.submissions(spark, base_dir))
    return agg.count_by_state(rows)


def _top(spark: SparkSession, base_dir: str, by: str, target: str) -> DataFrame:
    story = agg.by_story(_stand_in(spark, base_dir, target))
    report = top_with_titles(story, tables.submissions(spark, base_dir), by)
    name = "top_positive" if by == "pos" else "top_negative"
    folder = tables.work_dir(spark, base_dir, "reports", target, name)
    return write_and_read_report(spark, report, folder, RATE_SCHEMAS[name], report_order(name))


def top_positive_stories(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """The ten stories with the highest positive share, with titles, written as a CSV report."""
    return _top(spark, base_dir, "pos", target)


def top_negative_stories(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """The ten stories with the highest negative share, with titles, written as a CSV report."""
    return _top(spark, base_dir, "neg", target)


def date_bounds(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """First and last day of the daily report without the known-bad day."""
    return agg.date_bounds(agg.by_day(_stand_in(spark, base_dir, target)))


def daily_sentiment_series(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Daily shares on every calendar day between the bounds, gaps left NULL."""
    return agg.daily_series(agg.by_day(_stand_in(spark, base_dir, target)))


def sentiment_by_good_day(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Daily shares without the known-bad day."""
    return filters.exclude_dates(agg.by_day(_stand_in(spark, base_dir, target)), "date")


def state_net_sentiment(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Per-state shares with their difference (positive minus negative)."""
    return filters.net_sentiment(agg.by_state(_stand_in(spark, base_dir, target)))


def state_map_data(spark: SparkSession, base_dir: str, target: str = TARGET) -> DataFrame:
    """Every outline vertex with its state's shares and their difference."""
    rates = agg.by_state(_stand_in(spark, base_dir, target))
    joined = joins.join_regions(rates, tables.state_outlines(spark, base_dir))
    return filters.net_sentiment(joined).select(
        "region", "poly_group", "vertex_order", "lon", "lat", "subregion", "Positive", "Negative", "Difference"
    )


# --------------------------------------------------------------------------- DuckDB statements
# The same reports stated in DuckDB SQL over views named after the input tables.

_STATE_LIST = ", ".join(f"'{s}'" for s in US_STATES)
_DAY = "CAST(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS VARCHAR)"

SCORING_ROWS_CTE = """
scoring AS (
  SELECT c.id AS comment_id, c.link_id AS id, c.created_utc, c.author_flair_text, s.title,
         s.score AS submission_score, c.score AS comments_score
  FROM comments c JOIN submissions s ON replace(c.link_id, 't3_', '') = s.id
  WHERE c.body IS NOT NULL AND NOT contains(c.body, '/s') AND NOT starts_with(c.body, '&gt'))"""

STAND_IN_CTE = (
    "WITH "
    + SCORING_ROWS_CTE
    + """,
pred AS (
  SELECT sc.id, sc.title, sc.created_utc, sc.author_flair_text, sc.submission_score, sc.comments_score,
         CASE WHEN a.labeldjt = 1 THEN 1 ELSE 0 END AS pos_label,
         CASE WHEN a.labeldjt = -1 THEN 1 ELSE 0 END AS neg_label
  FROM scoring sc JOIN annotations a ON a.input_id = sc.comment_id),
story AS (SELECT id, avg(pos_label) AS pos, avg(neg_label) AS neg FROM pred GROUP BY id),
daily AS (
  SELECT """
    + _DAY
    + f""" AS date, avg(pos_label) AS Positive, avg(neg_label) AS Negative FROM pred GROUP BY 1),
states AS (
  SELECT author_flair_text AS state, avg(pos_label) AS Positive, avg(neg_label) AS Negative
  FROM pred WHERE author_flair_text IN ({_STATE_LIST}) GROUP BY 1),
bounds AS (
  SELECT min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day
  FROM daily WHERE date <> '2018-12-31')
"""
)

LABELLED_PREDICTIONS_SQL = STAND_IN_CTE + "SELECT * FROM pred"
SENTIMENT_BY_STORY_SQL = STAND_IN_CTE + "SELECT * FROM story"
SENTIMENT_BY_DAY_SQL = STAND_IN_CTE + "SELECT * FROM daily"
SENTIMENT_BY_STATE_SQL = STAND_IN_CTE + "SELECT * FROM states"
SENTIMENT_BY_COMMENT_SCORE_SQL = (
    STAND_IN_CTE
    + "SELECT comments_score AS comment_score, avg(pos_label) AS Positive, avg(neg_label) AS Negative FROM pred GROUP BY 1"
)
SENTIMENT_BY_STORY_SCORE_SQL = (
    STAND_IN_CTE
    + "SELECT submission_score, avg(pos_label) AS Positive, avg(neg_label) AS Negative FROM pred GROUP BY 1"
)
COMMENT_COUNT_BY_STATE_SQL = (
    "WITH "
    + SCORING_ROWS_CTE
    + f"""
SELECT author_flair_text AS state, count(*) AS comment_count
FROM scoring WHERE author_flair_text IN ({_STATE_LIST}) GROUP BY 1"""
)
TOP_POSITIVE_STORIES_SQL = (
    STAND_IN_CTE
    + """, top AS (SELECT * FROM story ORDER BY pos DESC, neg ASC, id ASC LIMIT 10)
SELECT s.title, t.id, t.pos, t.neg FROM top t JOIN submissions s ON replace(t.id, 't3_', '') = s.id"""
)
TOP_NEGATIVE_STORIES_SQL = (
    STAND_IN_CTE
    + """, top AS (SELECT * FROM story ORDER BY neg DESC, pos ASC, id ASC LIMIT 10)
SELECT s.title, t.id, t.pos, t.neg FROM top t JOIN submissions s ON replace(t.id, 't3_', '') = s.id"""
)
DATE_BOUNDS_SQL = STAND_IN_CTE + "SELECT * FROM bounds"
DAILY_SENTIMENT_SERIES_SQL = (
    STAND_IN_CTE
    + """, cal AS (
  SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS date
  FROM bounds WHERE first_day IS NOT NULL)
SELECT cal.date, d.Positive, d.Negative FROM cal
LEFT JOIN (SELECT CAST(date AS DATE) AS date, Positive, Negative FROM daily WHERE date <> '2018-12-31') d
  ON cal.date = d.date"""
)
STATE_MAP_DATA_SQL = (
    STAND_IN_CTE
    + """SELECT o.region, o.poly_group, o.vertex_order, o.lon, o.lat, o.subregion,
       st.Positive, st.Negative, st.Positive - st.Negative AS Difference
FROM state_outlines o LEFT JOIN states st ON lower(st.state) = o.region"""
)
SENTIMENT_BY_GOOD_DAY_SQL = STAND_IN_CTE + "SELECT * FROM daily WHERE date <> '2018-12-31'"
STATE_NET_SENTIMENT_SQL = STAND_IN_CTE + "SELECT *, Positive - Negative AS Difference FROM states"


def sentiment_by_community(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares of positive and negative comments per community of a dump that holds several forums."""
    comments, stories, labels = (
        tables.read_table(spark, base_dir, f"forum_{name}") for name in ("comments", "submissions", "annotations")
    )
    return agg.sentiment_rates(prepare.stand_in_predictions(comments, stories, labels, ("community",)), ["community"])
