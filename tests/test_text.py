"""Text cleaning: hand-traced cases, laws over generated text, and the DuckDB statements."""

from __future__ import annotations

import json
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stancegrid.functions import text as tx
from stancegrid.operators import text as textops
from stancegrid.plans import cleaning, sql
from tests.conftest import assert_same_rows, sf_dir

# Made-up comment texts: [input, parsed text, unigrams, bigrams, trigrams], traced by hand
# from the cleaning rules.
GOLDEN = r"""
["Good plan, bad timing!", "good plan , bad timing !", "good plan bad timing", "good_plan bad_timing", ""]
["It's a well-known fact", "it's a well-known fact", "it's a well-known fact", "it's_a a_well-known well-known_fact", "it's_a_well-known a_well-known_fact"]
["one\ttwo\n\nthree", "one two three", "one two three", "one_two two_three", "one_two_three"]
["so\\nnice", "so ice", "so ice", "so_ice", ""]
["a\u00a0b", "a b", "a b", "a_b", ""]
["see https://a.example/x, ok", "see ok", "see ok", "see_ok", ""]
["[the poll](http://a.example) says", "the poll says", "the poll says", "the_poll poll_says", "the_poll_says"]
["awww.cute dog", "a dog", "a dog", "a_dog", ""]
["HTTP://A.B", "http://a.b", "http://a.b", "", ""]
["/r/news /u/bob", "r/news u/bob", "r/news u/bob", "r/news_u/bob", ""]
["a/r/b", "ar/b", "ar/b", "", ""]
["caf\u00e9 $5 don\u2019t a_b", "caf 5 dont ab", "caf 5 dont ab", "caf_5 5_dont dont_ab", "caf_5_dont 5_dont_ab"]
["&gt; quoted", "gt ; quoted", "gt quoted", "", ""]
["wait... what?!", "wait . . . what ? !", "wait what", "", ""]
["...hi", ". . . hi", "hi", "", ""]
["U.S. 1,000 yes,no", "u.s . 1,000 yes,no", "u.s 1,000 yes,no", "1,000_yes,no", ""]
["we said \"no\" - twice", "we said no twice", "we said no twice", "we_said said_no no_twice", "we_said_no said_no_twice"]
["", "", "", "", ""]
"""
CASES = [json.loads(line) for line in GOLDEN.strip().splitlines()]

BAGS = [
    ("", ["", "", ""]),
    ("hi", ["hi", "", ""]),
    ("a b", ["a", "b", "a_b", ""]),
    ("a b c", ["a", "b", "c", "a_b", "b_c", "a_b_c"]),
    (None, None),
]


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, body STRING")


def test_golden_cases(spark):
    df = textops.sanitize(_texts(spark, [c[0] for c in CASES]))
    got = {r["id"]: (r["parsed"], r["unigrams"], r["bigrams"], r["trigrams"]) for r in df.collect()}
    for i, case in enumerate(CASES):
        assert got[i] == tuple(case[1:]), case[0]


def test_intermediate_steps(spark):
    df = _texts(spark, ["so\\nnice\tx", "[the poll](http://a.example) says", "a/r/b /u/c", "café $5"])
    out = df.select(
        "id",
        tx.normalize_whitespace("body").alias("ws"),
        tx.strip_links("body").alias("links"),
        tx.normalize_mentions("body").alias("mentions"),
        tx.filter_charset("body").alias("charset"),
    ).orderBy("id").collect()
    assert out[0]["ws"] == "so ice x"
    assert out[1]["links"] == "[the poll says"
    assert out[2]["mentions"] == "ar/b u/c"
    assert out[3]["charset"] == "caf 5"


def test_kept_characters_are_listed_without_slow_ranges():
    kept = {chr(c) for c in range(0x3000) if not re.match(tx.OUTSIDE_CHARSET, chr(c))}
    assert kept == set(string.ascii_letters + string.digits + """;.!?,:\\/'" -""")
    assert not re.search(r"\w-\w", tx.OUTSIDE_CHARSET)


def test_only_whitespace_that_changes_is_rewritten(spark):
    texts = ["one two three", "one  two\tthree", "\u00a0one two"]
    rows = _texts(spark, texts).select("id", F.regexp_count("body", F.lit(tx.WHITESPACE_RUN)).alias("n")).collect()
    assert {r["id"]: r["n"] for r in rows} == {0: 0, 1: 2, 2: 1}


def test_grams_are_made_without_interpreted_functions(spark):
    df = _texts(spark, ["a b"])
    for cleaned in (textops.sanitize(df), textops.gram_bag(df)):
        assert "lambda" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_long_runs_of_punctuation_and_spaces(spark):
    dots = "." * 20_000
    texts = [f"a{dots}b c", f"a{dots} b", " " * 20_000 + "a", f"{dots}a", "-" * 20_000]
    got = {r["id"]: r for r in textops.sanitize(_texts(spark, texts)).collect()}
    marks = " ".join(dots)
    assert [got[i]["parsed"] for i in range(5)] == [f"a{dots}b c", f"a {marks} b", "a", f"{marks} a", ""]
    assert [got[i]["bigrams"] for i in range(5)] == [f"a{dots}b_c", "", "", "", ""]


def test_gram_bags(spark):
    df = textops.gram_bag(_texts(spark, [b[0] for b in BAGS]))
    got = {r["id"]: r["grams"] for r in df.collect()}
    for i, (_, bag) in enumerate(BAGS):
        assert got[i] == bag


def test_sql_functions_match_dataframe_functions(spark):
    values = [c[0] for c in CASES] + [b[0] for b in BAGS]
    df = _texts(spark, values)
    sql.register_functions(spark)
    df.createOrReplaceTempView("texts_for_sql_check")
    via_sql = {r["id"]: r["grams"] for r in spark.sql("SELECT id, sanitize(body) AS grams FROM texts_for_sql_check").collect()}
    via_df = {r["id"]: r["grams"] for r in textops.gram_bag(df).collect()}
    assert via_sql == via_df


def test_no_python_worker_in_cleaning_plan(spark):
    df = textops.sanitize(_texts(spark, ["a b"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


# Generated text over the characters that matter to the rules: letters, digits,
# sentence marks, edge punctuation, spaces and a few dropped symbols.
ALPHABET = "ab Zz09.,!?:;'\"-/\\_$&\t é"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=8))
def test_gram_laws(spark, texts):
    df = textops.sanitize(textops.tokenize(_texts(spark, texts), "body", "tokens"))
    for r in df.collect():
        toks = r["tokens"]
        marks = set(tx.SENTENCE_MARKS)
        runs, run = [], 0
        for t in toks:
            if t in marks:
                runs.append(run)
                run = 0
            else:
                run += 1
        runs.append(run)
        for n, name in ((1, "unigrams"), (2, "bigrams"), (3, "trigrams")):
            grams = r[name].split(" ") if r[name] else []
            assert len(grams) == sum(max(m - n + 1, 0) for m in runs)
            assert all(g not in marks for g in grams)
            assert all(part not in marks for g in grams for part in g.split("_"))
        assert "_" not in r["unigrams"]
        joined = r["parsed"] + r["unigrams"] + r["bigrams"] + r["trigrams"]
        assert joined == joined.lower() and joined.isascii()


QUERIES = [
    ("normalize_whitespace", cleaning.NORMALIZE_WHITESPACE_SQL),
    ("strip_links", cleaning.STRIP_LINKS_SQL),
    ("normalize_mentions", cleaning.NORMALIZE_MENTIONS_SQL),
    ("filter_charset", cleaning.FILTER_CHARSET_SQL),
    ("tokenize_comments", cleaning.TOKENS_SQL),
    ("parsed_text", cleaning.PARSED_TEXT_SQL),
    ("unigrams", cleaning.UNIGRAMS_SQL),
    ("bigrams", cleaning.BIGRAMS_SQL),
    ("trigrams", cleaning.TRIGRAMS_SQL),
    ("gram_bags", cleaning.GRAM_BAGS_SQL),
    ("sanitize_comments", cleaning.SANITIZE_COMMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement", QUERIES)
def test_cleaning_queries_match_sql(spark, scale, name, statement):
    base = sf_dir(scale)
    assert_same_rows(getattr(cleaning, name)(spark, base), base, statement)


def test_sql_sanitize_matches(spark):
    base = sf_dir("odd")
    assert_same_rows(sql.sql_sanitize(spark, base), base, cleaning.GRAM_BAGS_SQL)


def test_sanitized_corpus_is_stored_once(spark):
    base = sf_dir("sf0.001")
    first = cleaning.sanitize_comments(spark, base)
    again = cleaning.sanitize_comments(spark, base)
    assert first.inputFiles() == again.inputFiles()
    nulls = again.where(F.col("parsed").isNull()).count()
    assert nulls == spark.read.parquet(f"{base}/comments.parquet").where(F.col("body").isNull()).count()
