"""Duplicates, sharding, selection, search and URL rules against brute force on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from stancegrid.llm import importance, line_dedup, sharding, simhash, url_filters, vector_search

DOC_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, fingerprint string, Site string"


def as_docs(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), "f", "s") for i, t, s in rows], DOC_SCHEMA)


def plain_fingerprint(text):
    words = (text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_fingerprint_equals_a_plain_version():
    for text in (None, "", "one", "a b c d", "a b c d e f g", "word " * 50, "é ü ß " * 9):
        assert simhash.fingerprint(text) == plain_fingerprint(text)
    assert simhash.fingerprint("ONE Two") == simhash.fingerprint("one two")


def test_every_close_pair_agrees_under_some_mask():
    draw = random.Random(4)
    for radius in (1, 2, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(500):
            difference = sum(1 << b for b in draw.sample(range(64), radius))
            assert any(difference & (mask % 2**64) == 0 for mask in masks)


def test_components_equal_brute_force_with_split_buckets(spark):
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(40)]
    prints = [c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 6))) for c in centres for _ in range(6)]
    prints = list(dict.fromkeys(prints))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print bigint")
    expected = plain_components(prints, 4)
    for tile in (2048, 2):
        links = simhash.near_links(table, 4, tile)
        roots = {r["node"]: r["root"] for r in simhash.connected(links).collect()}
        found = [roots.get(p, p) for p in signed]
        assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(3, long, "a"), (1, long, "a"), (2, long + " more", "b"), (5, "other text of its own", "a"), (5, "other text of its own", "a")]
    docs = as_docs(spark, [*rows, (7, None, None), (8, "", "a"), (None, long, "a")])
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 5, 7]
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    draw = random.Random(6)
    rows = [(i, "x" * draw.randint(0, 400) + str(i % 700), "a") for i in range(2000)] + [(None, None, None)] * 3
    rows += [(10_000 + i, "hot " * 30, "a") for i in range(1000)]
    docs = as_docs(spark, rows)
    size = sharding.F.coalesce(sharding.F.octet_length("text"), sharding.F.lit(0)) + 1
    found = sharding.shard(docs, docs["text"], docs["doc_id"], size, shards=4).collect()
    assert len(found) == len(rows)
    totals = [sum(len(r["text"] or "") + 1 for r in found if r["shard"] == s) for s in range(4)]
    assert max(totals) - min(totals) < 0.02 * sum(totals)
    for s in range(4):
        slots = sorted(r["slot"] for r in found if r["shard"] == s)
        assert slots == list(range(len(slots)))
    shards_of = {}
    for r in found:
        shards_of.setdefault(r["text"], set()).add(r["shard"])
    assert all(len(s) == 1 for text, s in shards_of.items() if text != "hot " * 30)
    assert sharding.shard(docs.limit(0), docs["text"], docs["doc_id"], size).count() == 0


def test_many_rows_without_text_are_numbered_in_small_groups(spark):
    rows = [(i, f"{i} " * 200, "a") for i in range(2000)] + [(10_000 + i, None, "a") for i in range(1000)]
    docs = as_docs(spark, rows)
    size = sharding.F.coalesce(sharding.F.octet_length("text"), sharding.F.lit(0)) + 1
    found = sharding.shard(docs, docs["text"], docs["doc_id"], size, shards=4)
    own = sharding.F.xxhash64(sharding.F.lit(sharding.SEED), "doc_id").alias("own")
    found = found.select("text", "shard", "slot", own).orderBy("shard", "slot").collect()
    assert [r["slot"] for r in found] == [i for s in range(4) for i in range(sum(r["shard"] == s for r in found))]
    # Within a group, slots follow the hashes of the ids, so every step down starts another group.
    empty = [r["own"] for r in found if r["text"] is None]
    assert len(empty) == 1000 and sum(a > b for a, b in zip(empty, empty[1:])) > 100


def test_boilerplate_is_judged_by_distinct_pages_of_a_site(spark):
    pages = [(i, f"Banner of the site\nStory number {i} with words enough to outweigh the banner", "a") for i in range(20)]
    copies = [(100 + i, "A much copied story\nin two lines", "a") for i in range(20)]
    elsewhere = [(200, "Banner of the site\nAnother story altogether", "b"), (201, None, None), (202, "", "a")]
    docs = as_docs(spark, pages + copies + elsewhere)
    cleaned = line_dedup.drop_boilerplate(docs, dropped="dropped")
    found = {r["doc_id"]: r for r in cleaned.collect()}
    assert len(found) == docs.count()
    assert all(found[i]["text"].startswith("Story number") and found[i]["dropped"] == 1 for i in range(20))
    assert all(found[i]["n_chars"] == len(found[i]["text"]) for i in range(20))
    assert found[100]["text"] == "A much copied story\nin two lines"
    assert found[200]["text"].startswith("Banner") and found[201]["text"] is None
    assert line_dedup.drop_boilerplate(docs).columns == docs.columns


def test_short_pages_lose_boilerplate_and_near_copies_keep_their_lines(spark):
    banner = "This banner stands on every page of the site and is longer than most of its news"
    short = [(i, f"{banner}\nItem {i * 7919} of {i * 104729}", "a") for i in range(40)]
    article = "\n".join(f"Line {i} of the article tells of {i * i} ships and {i + 5} harbours" for i in range(60))
    copies = [(100 + i, f"{article}\nCopy {i}", "a") for i in range(40)]
    docs = as_docs(spark, [*short, (90, banner, "a"), *copies])
    cleaned = line_dedup.drop_boilerplate(docs, dropped="dropped").collect()
    found = {r["doc_id"]: (r["text"], r["dropped"]) for r in cleaned}
    assert all(found[i] == (text.split("\n")[1], 1) for i, text, _ in short) and found[90] == ("", 1)
    assert all(found[i] == (text, 0) for i, text, _ in copies)


@pytest.mark.parametrize("own_words", [3, 10, 30])
def test_pages_that_are_mostly_template_lose_it(spark, own_words):
    draw = random.Random(own_words)
    template = [" ".join(f"t{draw.randrange(4000)}" for _ in range(25)) for _ in range(12)]
    own = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(own_words)) for _ in range(60)]
    rows = [(i, "\n".join([*template[:6], said, *template[6:]]), "a") for i, said in enumerate(own)]
    # Near copies of one article: a word of each was replaced.
    article = [f"a{draw.randrange(4000)}" for _ in range(300)]
    for i in range(60):
        edited = list(article)
        edited[draw.randrange(300)] = f"e{i}"
        rows.append((100 + i, "\n".join(" ".join(edited[k : k + 25]) for k in range(0, 300, 25)), "a"))
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(as_docs(spark, rows)).collect()}
    assert [found[i] for i in range(60)] == own
    assert all(found[i] == text for i, text, _ in rows[60:])


def test_no_lines_in_an_empty_table(spark):
    assert line_dedup.drop_boilerplate(as_docs(spark, [(1, "a", "a")]).limit(0)).count() == 0


def test_boilerplate_of_small_sites(spark):
    stories = ["Rain fell on the old town all night", "Nobody won the chess final", "A bridge opens in May after ten years of work"]
    banner = "Banner of the site"
    rows = [(i, f"{banner}\n{story}", "three") for i, story in enumerate(stories)]
    rows += [(10 + i, f"{banner}\n{story}", "two") for i, story in enumerate(stories[:2])]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(as_docs(spark, rows)).collect()}
    assert [found[i] for i in range(3)] == stories
    assert all(found[10 + i].startswith(banner) for i in range(2))


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(7)
    vectors = draw.integers(-3, 4, (900, 6)).tolist()  # small numbers make many ties
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5000, None), (5050, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    queries = table.where("vec_id % 50 = 0")
    found = vector_search.top_inner_products(table, queries, 5, query_block=7, vector_block=200).collect()
    matrix = np.array(vectors)
    for query in range(0, 900, 50):
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != query][:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert own == [(k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert not [r for r in found if r["query_id"] >= 5000]
    assert vector_search.top_inner_products(table.limit(0), queries).count() == 0


def test_vectors_that_are_not_finite_take_no_part(spark):
    rows = [([0.5, -0.001],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), ([],), (None,)]
    table = spark.createDataFrame(rows, "v array<float>")
    found = [r[0] for r in table.select(vector_search.whole_numbers(table["v"])).collect()]
    assert found == [[128, -1], None, None, None, None, None]


def test_url_verdicts(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "x://www.example.com/de/a": ("www.example.com", "/de/a", "example.com/de/", "block"),
        "x://b.org/fr/://": ("b.org", "/fr/://", "org/fr/", "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = spark.createDataFrame([(u, "old", 1) for u in cases for _ in range(2)], "url string, Host string, n int")
    rows = url_filters.judge_urls(urls, url_filters.rule_table(spark)).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[row["url"]]
    no_rules = url_filters.judge_urls(urls, url_filters.rule_table(spark).limit(0))
    assert {r["verdict"] for r in no_rules.collect()} == {"allow"}


def test_kth_largest_is_exact(spark):
    values = [float(i % 37) / 7 for i in range(30_000)] + [1e9]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 15_000, len(values)):
        assert importance.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_selection_agrees_with_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    # Half of the labels are withheld from the selection.
    kept = {r["doc_id"] for r in importance.select_good(docs, labels.where("doc_id % 2 = 0")).collect()}
    held_out = labels.where("doc_id % 2 = 1").collect()
    assert sum((r["doc_id"] in kept) == (r["quality"] == 1) for r in held_out) > 0.95 * len(held_out)


def test_documents_near_the_border_are_drawn_by_chance(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    drawn = [{r["doc_id"] for r in importance.select_good(docs, labels, seed=seed).select("doc_id").collect()} for seed in range(4)]
    always, ever = set.intersection(*drawn), set.union(*drawn)
    assert 2 < len(ever - always) < 0.2 * docs.count() < len(always)
    assert len({len(d) for d in drawn}) == 1


def test_importance_is_the_log_ratio_of_both_models(spark):
    docs = as_docs(spark, [(1, "red apple", "a"), (2, "red brick", "a"), (3, "red apple pie", "a"), (4, None, "a")])
    ratios = importance.gram_ratios(docs.select("text", (importance.F.col("doc_id") == 1).alias("is_target")), buckets=64)
    counts = {t: np.bincount(importance.gram_buckets(t, 64), minlength=64) for t in ("red apple", "red brick", "red apple pie")}
    target, raw = counts["red apple"] + 1.0, sum(counts.values()) + 1.0
    want = np.log(target / target.sum()) - np.log(raw / raw.sum())
    assert np.allclose(ratios, want)
    (row,) = docs.where("doc_id = 3").select(importance.importance(docs["text"], ratios).alias("i")).collect()
    assert np.isclose(row["i"], (counts["red apple pie"] * want).sum())


def test_selection_without_labels_keeps_everything(spark):
    docs = as_docs(spark, [(1, "a text", "a"), (2, None, "a"), (None, "", None), (1, "a text", "a")])
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    kept = importance.select_good(docs, labels)
    assert kept.count() == 4 and kept.columns == docs.columns
    assert importance.select_good(docs.limit(0), labels).count() == 0
