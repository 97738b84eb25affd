"""Phrase and proximity matches against plain scans of small made-up texts."""

from __future__ import annotations

import random
import re
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from stancegrid.llm import decontamination as dc

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    # Only ASCII letters fold, so lower() alone would change too much.
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_matches(text, item, window, near):
    """Word numbers covered by exact matches, and whether some window's words stand close together."""
    found, said = words(text), words(item)
    size = min(window, len(said))
    windows = [said[i : i + size] for i in range(len(said) - size + 1)] if size else []
    covered = {i + k for i in range(len(found)) for w in windows if found[i : i + size] == w for k in range(size)}
    close = any(set(w) <= set(found[i : i + near]) for w in windows for i in range(len(found)))
    return covered, close


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(13)
    said = [" ".join(draw.choices("abcdefgh", k=draw.randint(0, 12))) for _ in range(12)] + ["É é ÉCOLE é 7up", None, "", "?!"]
    docs = [" ".join(draw.choices("abcdefghij", k=draw.randint(0, 60))) for _ in range(60)]
    docs += [f"x {s}, {s}!\n{s}" for s in said if s] + [None, "", "...", "a" * 50_000, "É é ÉCOLE", "A,B.C-d"] + docs[:5]
    return docs, said


@pytest.mark.parametrize("segment_bytes, items_bytes", [(1 << 22, 1 << 22), (200, 40)])
def test_matches_equal_a_plain_scan(spark, texts, segment_bytes, items_bytes):
    docs, said = texts
    table = spark.createDataFrame([(f"d{i}", t, "extra") for i, t in enumerate(docs)], "doc_id string, text string, item_id string")
    items = spark.createDataFrame(list(enumerate(said)), "item_id int, text string")
    index = dc.positional_index(table, segment_bytes=segment_bytes)
    found = dc.benchmark_matches(index, items, window=4, near=6, items_bytes=items_bytes)
    rows = {r["doc_id"]: r for r in found.withColumn("covered", dc.words_covered(dc.F.filter("matches", lambda m: m["exact"]))).collect()}
    assert len(rows) == len(docs)
    for i, text in enumerate(docs):
        row, plain = rows[f"d{i}"], [plain_matches(text, item, 4, 6) for item in said]
        assert row["n_words"] == len(words(text))
        for item, (covered, close) in enumerate(plain):
            own = [m for m in row["matches"] if m["item"] == item]
            assert {k for m in own if m["exact"] for k in range(m["first"], m["last"] + 1)} == covered
            assert any(not m["exact"] for m in own) == close
        assert row["covered"] == len(set().union(*(c for c, _ in plain)))


def test_near_matches_are_left_out_on_request(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (None, "four three two one")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    index = dc.positional_index(docs)
    matches = {r["doc_id"]: [tuple(m) for m in r["matches"]] for r in dc.benchmark_matches(index, items, near=None).collect()}
    assert matches == {1: [("q", 0, 3, True)], None: []}
    matches = {r["doc_id"]: [tuple(m) for m in r["matches"]] for r in dc.benchmark_matches(index, items).collect()}
    assert matches == {1: [("q", 0, 3, True), ("q", 0, 3, False)], None: [("q", 0, 3, False)]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "one two")], "item_id string, text string")
    assert dc.benchmark_matches(dc.positional_index(docs.limit(0)), items).count() == 0
    row = dc.benchmark_matches(dc.positional_index(docs), items.limit(0)).first()
    assert (row["doc_id"], row["n_words"], row["matches"]) == (1, 2, [])


def test_row_groups_of_large_rows_stay_small(spark):
    numbers = dc.F.transform(dc.F.expr("sequence(1, 250000)"), lambda i: dc.F.hash("id", i))
    table = dc.stored(spark.range(0, 60, 1, 1).select(numbers.alias("numbers")), "wide-rows", **dc.SMALL_ROW_GROUPS)
    files = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in table.inputFiles()]
    groups = [f.row_group(i) for f in files for i in range(f.num_row_groups)]
    assert sum(g.num_rows for g in groups) == 60
    assert max(g.total_byte_size for g in groups) < 32 * 1024 * 1024


def test_registered_job_reports_every_document(spark, tmp_path):
    passage = "these ten words were taken from a test of reading"
    docs = [(1, f"Before. {passage.upper()} after"), (2, "nothing of the kind"), (3, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    items = [(10, passage + " again"), (9, passage), (8, "of the kind"), (7, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r["doc_id"]: r.asDict() for r in dc.contaminated_documents(spark, str(tmp_path)).collect()}
    digest = spark.sql("select sha2('10,9', 256) as both, sha2('', 256) as none").first()
    assert rows[1] == {
        "doc_id": 1, "n_words": 12, "n_hit": 10, "n_items": 2, "items_sha256": digest["both"], "contaminated": True, "n_near_items": 2
    }
    assert (rows[2]["n_hit"], rows[2]["n_items"]) == (3, 1)
    assert (rows[3]["n_words"], rows[3]["items_sha256"], rows[3]["contaminated"]) == (0, digest["none"], False)
