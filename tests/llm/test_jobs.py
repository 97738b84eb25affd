"""The jobs over a folder of tables, each against a plain version on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from stancegrid.llm import centroids, importance, line_dedup, sharding, simhash, url_filters, vector_search
from tests.llm.test_table_operators import plain_components, plain_fingerprint

LONG = " ".join(f"word{i % 90}" for i in range(5000))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Documents with copies, near copies, banners, nulls and a long text; labels, pages and embeddings."""
    draw, folder = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    said = [" ".join(f"w{draw.randrange(3000)}" for _ in range(draw.randint(5, 60))) + "." for _ in range(60)]
    texts = [f"The banner of this site.\n{s}" for s in said[:40]] + said[40:] + said[40:50] + [None, "", "   ", LONG, LONG + " more"]
    docs = [(i, text, "en", f"site{i % 2}" if i % 9 else None, len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = ["http://a.b.c.net/x", "https://Example.net/en/1?q", "http://" + "a." * 3000 + "org/fr/", "http://x.example.com/de", None, "", "ftp://net"]
    spark.createDataFrame([(i, u, "<p>x") for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(i, [draw.gauss(0, 0.1) for _ in range(64)], i % 3) for i in range(120)]
    vectors += [(200 + i, vectors[i][1], 1) for i in range(20)] + [(300, None, 1), (350, [float("nan")] * 64, 2), (400, [0.1] * 3, 0)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def texts_of(spark, base):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{base}/documents.parquet").collect()}


def test_near_copies(spark, base):
    texts = texts_of(spark, base)
    ids = sorted(texts)
    prints = [plain_fingerprint((texts[i] or "").lower()) for i in ids]
    roots = plain_components(prints, 4)
    smallest = {root: min(i for i, r in zip(ids, roots) if r == root) for root in set(roots)}
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_copies(spark, base).collect()}
    assert found == {i: (f"{p:016x}", smallest[root]) for i, p, root in zip(ids, prints, roots)}


def test_shards(spark, base):
    texts = {i: (t or "").encode() for i, t in texts_of(spark, base).items()}
    rows = sharding.sharded_documents(spark, base).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for r in rows} == {
        i: (len(t) + 1, zlib.crc32(t), "bytes", None) for i, t in texts.items()
    }
    for shard in {r["shard"] for r in rows}:
        assert 0 <= shard < 16 and sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))


def test_lines_without_boilerplate(spark, base):
    texts = texts_of(spark, base)
    for r in line_dedup.deduplicated_lines(spark, base).collect():
        text = texts.pop(r["doc_id"])
        # The banner is on over two pages of each site; no other line is.
        assert r["text"] == (text and text.replace("The banner of this site.\n", "")) and r["n_chars"] in (len(r["text"] or ""), None)
    assert not texts


def test_drawn_documents(spark, base):
    rows = importance.document_importance(spark, base).collect()
    keys = sorted((r["key"] for r in rows), reverse=True)
    k = round(len(rows) * sum(i % 5 > 0 for i in range(0, 60, 2)) / 30)
    assert {r["doc_id"] for r in rows if r["kept"]} == {r["doc_id"] for r in rows if r["key"] >= keys[k - 1]}


def numbers(spark, base, scale):
    rows = spark.read.parquet(f"{base}/embeddings.parquet").collect()
    return {r["vec_id"]: np.floor(scale * np.array(r["embedding"], float)).astype(int) for r in rows if r["vec_id"] < 300}


def test_nearest_vectors(spark, base):
    vectors, want = numbers(spark, base, 256), []
    for q in vectors:
        if q % 50 == 0:
            best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
            want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    found = vector_search.nearest_vectors(spark, base).where("query_id < 300 and vec_id < 300").collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_clustered_vectors(spark, base):
    vectors = numbers(spark, base, 64)
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    matrix = np.array([vectors[i] for i in ids])
    centres = matrix[:16]
    for left in (3, 2, 1, 0):
        distances = ((matrix[:, None] - centres[None]) ** 2).sum(axis=2)
        best = distances.argmin(axis=1)
        if left:
            centres = np.array([matrix[best == c].sum(axis=0) // (best == c).sum() if (best == c).any() else centres[c] for c in range(16)])
    least = distances.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    want = {i: (int(b), int(d), int(least[best == b].sum()), int(least.sum()), digests[b]) for i, b, d in zip(ids, best, least)}
    assert {r["vec_id"]: tuple(r)[1:] for r in centroids.clustered_vectors(spark, base).collect()} == want


def test_url_verdicts(spark, base):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{base}/pages.parquet").collect()}
    for r in url_filters.url_verdicts(spark, base).collect():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r["page_id"]] or "")
        host, path = parts.groups() if parts else ("", "")
        host = host.lower()
        fits = [rule for rule in rules if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, rules.get(rule, "allow"))


def test_pipeline_of_empty_and_repeated_documents(spark, tmp_path):
    prose = "The harbour was quiet, and the boats lay still. Nobody had come down to the water since the storm of last week."
    schema = "doc_id long, text string, lang string, source string, n_chars long, verdict string"
    rows = [(1, prose, "en", "a", len(prose), "v")] * 3 + [(2, None, None, None, None, None)]
    for name, docs in (("repeated", rows), ("empty", [])):
        base = f"{tmp_path}/{name}"
        spark.createDataFrame(docs, schema).write.parquet(f"{base}/documents.parquet")
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
        packed = corpus_pipeline.run(spark, base).collect()
        assert [(r["doc_id"], r["piece"], r["offset"]) for r in packed] == ([(1, 0, 0)] if docs else [])
