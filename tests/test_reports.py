"""Filters, joins and reports: edge rows built here, and the DuckDB statements on the tables."""

from __future__ import annotations

import datetime

import pytest

from stancegrid.functions import columns as C
from stancegrid.operators import aggregates as agg
from stancegrid.operators import filters, joins
from stancegrid.plans import reports, rows, sql
from tests.conftest import assert_same_rows, sf_dir


def test_one_vs_rest(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,), (2,), (-2,), (11,)], "labeldjt INT")
    got = [(r.pos_target, r.neg_target) for r in filters.one_vs_rest(df).collect()]
    assert got == [(1, 0), (0, 0), (0, 1), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_sarcasm_and_quote_filters(spark):
    # Made-up comment bodies, one per rule of the two filters.
    bodies = spark.createDataFrame([(b,) for b in ["ok /s", "/r/science", "https://site", None, "ok /S"]], "body STRING")
    assert [r.body for r in filters.drop_sarcasm(bodies).collect()] == ["ok /S"]
    quotes = spark.createDataFrame([(b,) for b in ["&gt; x", "&gtx", None, "x &gt; y", "> x", " &gt;", "&GT x"]], "body STRING")
    assert sorted(r.body for r in filters.drop_quotes(quotes).collect()) == sorted(["x &gt; y", "> x", " &gt;", "&GT x"])


def test_state_filter(spark):
    flairs = spark.createDataFrame(
        [(f,) for f in ["Texas", "District of Columbia", "texas", "Puerto Rico", None, "Ohio ", "Alaska"]], "author_flair_text STRING"
    )
    kept = [r.author_flair_text for r in filters.filter_states(flairs).collect()]
    assert kept == ["Texas", "District of Columbia", "Alaska"]


def test_thresholds_compare_32_bit_probabilities(spark):
    df = spark.createDataFrame([(0.2, 0.25), (0.19, 0.26), (0.5, 0.1)], "pos_prob FLOAT, neg_prob FLOAT")
    got = [(r.pos_label, r.neg_label) for r in filters.threshold_labels(df).collect()]
    assert got == [(1, 0), (0, 1), (1, 0)]


def test_story_key_removes_every_prefix(spark):
    df = spark.createDataFrame([("t3_at3_b",), ("t3_abc",)], "link_id STRING")
    assert [r.k for r in df.select(C.submission_key("link_id").alias("k")).collect()] == ["ab", "abc"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_days_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1546300799,), (1546300800,)], "created_utc BIGINT")
        got = [r.d for r in df.select(C.epoch_to_day("created_utc").alias("d")).collect()]
        assert got == ["2018-12-31", "2019-01-01"]
        tokyo = [r.d for r in df.select(C.epoch_to_day("created_utc", "Asia/Tokyo").alias("d")).collect()]
        assert tokyo == ["2019-01-01", "2019-01-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_label_join_multiplies(spark):
    # Made-up comments and labels: one comment labelled twice, one id in upper case.
    comments = spark.createDataFrame([("c1", "x"), ("c2", "y")], "id STRING, body STRING")
    labels = spark.createDataFrame([("c1", 0, 0, 1), ("c1", 0, 0, -1), ("C1", 0, 0, 1)], "input_id STRING, labeldem INT, labelgop INT, labeldjt INT")
    got = joins.join_labels(comments, labels).collect()
    assert sorted(r.labeldjt for r in got) == [-1, 1] and {r.input_id for r in got} == {"c1"}


def _predictions(spark, data):
    return spark.createDataFrame(
        data, "id STRING, created_utc BIGINT, author_flair_text STRING, comments_score BIGINT, submission_score BIGINT, pos_label INT, neg_label INT"
    )


def test_rates_and_counts(spark):
    # Made-up predictions for one story over two days.
    p = _predictions(
        spark,
        [
            ("t3_a", 0, "Texas", 1, 5, 1, 0),
            ("t3_a", 0, "Texas", 1, 5, 1, 1),
            ("t3_a", 86400, "Texas", 2, 5, 0, 0),
            ("t3_a", 86400, None, 2, 5, 0, 0),
        ],
    )
    story = agg.by_story(p).collect()
    assert [(r.id, r.pos, r.neg) for r in story] == [("t3_a", 0.5, 0.25)]
    counts = agg.count_by_state(p).collect()
    assert [(r.state, r.comment_count) for r in counts] == [("Texas", 3)]
    days = sorted((r.date, r.Positive) for r in agg.by_day(p).collect())
    assert days == [("1970-01-01", 1.0), ("1970-01-02", 0.0)]


def test_top_k_ties_break_on_other_share_then_id(spark):
    rates = spark.createDataFrame([("c", 1.0, 0.0), ("a", 1.0, 0.5), ("b", 1.0, 0.0)], "id STRING, pos DOUBLE, neg DOUBLE")
    assert [r.id for r in agg.top_stories(rates, "pos", 10).orderBy("rank").collect()] == ["b", "c", "a"]
    assert [r.id for r in agg.top_stories(rates, "pos", 2).orderBy("rank").collect()] == ["b", "c"]


def test_daily_series_aligns_on_dates(spark):
    daily = spark.createDataFrame([("2019-01-03", 0.5, 0.1), ("2019-01-01", 0.2, 0.3), ("2018-12-31", 0.9, 0.9)], "date STRING, Positive DOUBLE, Negative DOUBLE")
    got = [(r.date, r.Positive) for r in agg.daily_series(daily).orderBy("date").collect()]
    assert got == [(datetime.date(2019, 1, 1), 0.2), (datetime.date(2019, 1, 2), None), (datetime.date(2019, 1, 3), 0.5)]
    bounds = agg.date_bounds(daily).collect()[0]
    assert (bounds.first_day, bounds.last_day) == (datetime.date(2019, 1, 1), datetime.date(2019, 1, 3))
    only_bad = daily.where("date = '2018-12-31'")
    assert agg.daily_series(only_bad).count() == 0
    assert agg.date_bounds(only_bad).collect()[0].first_day is None


def test_regions_keep_outlines_without_rates(spark):
    rates = spark.createDataFrame([("Texas", 0.5, 0.25), ("Alaska", 1.0, 0.0)], "state STRING, Positive DOUBLE, Negative DOUBLE")
    outlines = spark.createDataFrame([("texas", 1), ("texas", 2), ("ohio", 3)], "region STRING, vertex_order BIGINT")
    got = sorted((r.region, r.vertex_order, r.Positive) for r in joins.join_regions(rates, outlines).collect())
    assert got == [("ohio", 3, None), ("texas", 1, 0.5), ("texas", 2, 0.5)]


SQL_QUERIES = [
    (reports.labelled_predictions, reports.LABELLED_PREDICTIONS_SQL),
    (reports.sentiment_by_story, reports.SENTIMENT_BY_STORY_SQL),
    (reports.sentiment_by_day, reports.SENTIMENT_BY_DAY_SQL),
    (reports.sentiment_by_state, reports.SENTIMENT_BY_STATE_SQL),
    (reports.sentiment_by_comment_score, reports.SENTIMENT_BY_COMMENT_SCORE_SQL),
    (reports.sentiment_by_story_score, reports.SENTIMENT_BY_STORY_SCORE_SQL),
    (reports.comment_count_by_state, reports.COMMENT_COUNT_BY_STATE_SQL),
    (reports.top_positive_stories, reports.TOP_POSITIVE_STORIES_SQL),
    (reports.top_negative_stories, reports.TOP_NEGATIVE_STORIES_SQL),
    (reports.date_bounds, reports.DATE_BOUNDS_SQL),
    (reports.daily_sentiment_series, reports.DAILY_SENTIMENT_SERIES_SQL),
    (reports.state_map_data, reports.STATE_MAP_DATA_SQL),
    (reports.sentiment_by_good_day, reports.SENTIMENT_BY_GOOD_DAY_SQL),
    (reports.state_net_sentiment, reports.STATE_NET_SENTIMENT_SQL),
    (rows.labelled_comments, rows.LABELLED_COMMENTS_SQL),
    (rows.one_vs_rest_labels, rows.ONE_VS_REST_LABELS_SQL),
    (rows.drop_sarcasm, rows.DROP_SARCASM_SQL),
    (rows.drop_quotes, rows.DROP_QUOTES_SQL),
    (rows.state_flair_comments, rows.STATE_FLAIR_COMMENTS_SQL),
    (rows.scoring_rows, rows.SCORING_ROWS_SQL),
    (rows.story_keys, rows.STORY_KEYS_SQL),
    (rows.comment_days, rows.COMMENT_DAYS_SQL),
    (sql.sql_views, reports.SENTIMENT_BY_STORY_SQL),
    (sql.sql_in_states, rows.STATE_FLAIR_COMMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,statement", SQL_QUERIES, ids=lambda q: getattr(q, "__name__", "sql"))
def test_queries_match_sql(spark, scale, query, statement):
    base = sf_dir(scale)
    assert_same_rows(query(spark, base), base, statement)


def test_filters_reach_the_scan(spark):
    plan = rows.scoring_rows(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    pushed = "PushedFilters: [IsNotNull(body), Not(StringContains(body,/s)), Not(StringStartsWith(body,&gt))]"
    assert pushed in plan
    assert "ReadSchema: struct<body:string,author_flair_text:string,link_id:string,created_utc:bigint,score:bigint>" in plan
    assert "ReadSchema: struct<id:string,title:string,score:bigint>" in plan


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_rates_equal_separate_reports(spark, scale):
    from stancegrid.plans import prepare

    base = sf_dir(scale)
    tables = {t: spark.read.parquet(f"{base}/{t}.parquet") for t in ("comments", "submissions", "annotations")}
    predictions = prepare.stand_in_predictions(tables["comments"], tables["submissions"], tables["annotations"]).cache()
    parts = agg.split_rates(agg.all_rates(predictions))
    separate = {
        "by_story": agg.by_story(predictions),
        "by_day": agg.by_day(predictions),
        "by_state": agg.by_state(predictions),
        "by_comment_score": agg.by_comment_score(predictions),
        "by_story_score": agg.by_story_score(predictions),
        "count_by_state": agg.count_by_state(predictions),
    }
    for name, df in separate.items():
        assert parts[name].columns == df.columns, name
        assert sorted(map(tuple, parts[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), name
    predictions.unpersist()


def test_reports_follow_the_chosen_target(spark):
    base = sf_dir("odd")
    statement = reports.SENTIMENT_BY_STORY_SQL.replace("labeldjt", "labeldem")
    assert_same_rows(reports.sentiment_by_story(spark, base, target="labeldem"), base, statement)
