"""Cleaning, extraction, encoding and packing against plain versions and exact round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from stancegrid.llm import html_text, packing, pieces, quality_rules

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PROSE = "The harbour was quiet, and the boats lay still. Nobody had come down to the water since the storm."
ODD_TEXTS = [None, "", " ", "a", "  a  b ", "é中\nx y\t", "▁ a", "<s> <0x0A>", "\x00", "x" * 20_000, PROSE * 300, "!!! ###", "<|endoftext|>", " a <|endoftext|>\n b<|endoftext|>"]
DOC_SCHEMA = "doc_id bigint, text string, verdict string, Key string, ids int, n_chars bigint"


def odd_docs(spark):
    rows = [(i, t, "v", "k", 1, len(t or "")) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-2], (None, PROSE, None, None, None, None)], DOC_SCHEMA)


def plain_repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})


def test_repeated_words_equal_a_plain_count():
    draw = random.Random(1)
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 60))]
        assert quality_rules.repeated_words(words) == plain_repeats(words)


def test_measures_of_a_text():
    text = "Dup line here.\n\nDup line here.\u00a0\nDup line here.\n# $ %"
    found = quality_rules.assess(text)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
    assert (found["n_symbols"], found["n_dup_lines"], found["base_failed"]) == (3, 1, True)


@pytest.mark.parametrize(
    "line, rule",
    [
        (PROSE, None),
        ("Home | News | About |", "navigation"),
        ("LOOK!! AT!! THIS!!", "punctuation"),
        ("a heading without an end", "punctuation"),
        ("All rights reserved.", "boilerplate"),
        ("on on on on off off off off.", "boilerplate"),
    ],
)
def test_line_rules(line, rule):
    assert quality_rules.failed_rule(line, *quality_rules.lines_that_close([line])) == rule


def test_cleaning_keeps_columns_and_drops_bad_lines(spark):
    text = f"{PROSE}\nHome | News | About |\nLater the market opened, as it did every week of the year."
    docs = spark.createDataFrame([(1, text, "v", "k", 1, len(text)), (2, "Home |", "v", "k", 1, 6)], DOC_SCHEMA)
    (row,) = quality_rules.clean_documents(docs).collect()
    assert row["text"].count("\n") == 1 and "Home" not in row["text"]
    assert row["n_chars"] == len(row["text"]) and row["verdict"] == "v"
    assert quality_rules.clean_documents(odd_docs(spark)).columns == docs.columns
    assert quality_rules.clean_documents(docs.limit(0)).count() == 0


def test_normaliser_equals_the_library_for_its_own_rules():
    draw = random.Random(2)
    letters = ["ﬁ", "①", " ", "  ", "a", "é", "e\u0301", "Ａ", "\u1100\u1161", "\u3000", "\t", "\n", "½", "中"]
    for rule in ("nmt_nfkc", "nfkc", "identity"):
        library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
        spec = sentencepiece_model_pb2.NormalizerSpec()
        compiled = library.serialized_normalizer_spec
        spec.ParseFromString(compiled() if callable(compiled) else compiled)
        own = pieces.Normaliser(spec)
        for _ in range(500):
            text = "".join(draw.choices(letters, k=draw.randint(0, 12)))
            normalised, origins = own(text)
            assert normalised.decode() == library.normalize(text)
            assert origins == sorted(origins) and origins[-1] == len(text.encode())


def test_piece_ids_spans_and_decoding(spark):
    model = os.path.join(TOKENIZERS, pieces.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    docs = odd_docs(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoded = pieces.encode_documents(docs, path=model)
    for row in encoded.withColumn("decoded", pieces.decode_pieces(encoded["ids"], model)).collect():
        text = texts[row["doc_id"]]
        assert row["ids"] == library.encode(text)
        assert row["decoded"] == library.decode(row["ids"])
        assert row["ends"] == sorted(row["ends"]) and (row["ends"] or [0])[-1] == len(text.encode())


def test_piece_digests_over_documents(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, pieces.MODEL))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = pieces.encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]])
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def check_sequences(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for placed in by_sequence.values():
        placed.sort()
        ends = np.cumsum([length for _, length in placed])
        assert [offset for offset, _ in placed] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(by_sequence)


GOOD_PROSE = {
    "hindi": "सुबह की धूप नदी पर फैल रही थी और नाविक चुपचाप बैठे थे। किसी ने कुछ नहीं कहा, क्योंकि कहने को कुछ था ही नहीं।",
    "urdu": "صبح کی دھوپ دریا پر پھیل رہی تھی اور ملاح خاموش بیٹھے تھے۔ کسی نے کچھ نہیں کہا، کیونکہ کہنے کو کچھ تھا ہی نہیں۔",
    "arabic": "انتشرت شمس الصباح فوق النهر وجلس البحارة في صمت طويل. لم يقل أحد شيئا في ذلك اليوم، فهل كان هناك ما يقال حقا بعد كل ما جرى؟",
    "wrapped": "The harbour was quiet, and the boats lay still in\nthe grey water. Nobody had come down to the quay\n"
    "since the storm, and nobody was expected before\nthe end of the week.",
}
JUNK = {
    "menu": "Home | News | Sport | Weather | Travel | Money | Culture | Video | Audio | Shop | Jobs | Help | About | Press",
    "list": "\n".join(f"Cheap flights to town number {i} today" for i in range(9)),
    "marks": "Buy### now$$$ the&&& best*** deal%%% of### all$$$ time&&& for*** you%%% and### yours$$$ here&&& to*** day%%% " * 2,
    "stutter": "very very very very good good good good shop shop shop shop come come come come today today today today.",
}


def test_good_prose_of_all_scripts_is_kept_and_junk_is_not():
    for name, text in GOOD_PROSE.items():
        found = quality_rules.assess(text)
        assert found["kept"] and found["clean_text"] == text, name
    assert not [name for name, text in JUNK.items() if quality_rules.assess(text)["kept"]]


def test_quality_of_documents_as_registered(spark, tmp_path):
    texts = [*GOOD_PROSE.values(), *JUNK.values(), *ODD_TEXTS]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in quality_rules.quality_rules(spark, str(tmp_path)).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
        repeats = plain_repeats(words)
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row["n_repeat_words"] == repeats and row["base_failed"] == (len(words) < 20 or 100 * repeats > 30 * len(words))
        good, judged = row["doc_id"] < len(GOOD_PROSE), row["doc_id"] < len(GOOD_PROSE) + len(JUNK)
        assert row["kept"] == good if judged else not (row["kept"] and row["base_failed"])


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    docs = odd_docs(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in docs.collect()}
    rows = packing.pack_tokens(docs).collect()
    assert check_sequences(rows, 1024) == -(-sum(map(len, ids.values())) // 1024)
    for row in rows:
        part = ids[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    assert packing.pack_tokens(docs.limit(0)).count() == 0


def test_packing_in_several_rounds_is_tight(spark):
    draw = random.Random(3)
    sizes = [draw.randint(1, 100) for _ in range(3000)]
    pieces_ = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "offset int, length bigint")
    rows = packing.pack(pieces_, capacity=100, group_items=500).collect()
    assert sorted(r["length"] for r in rows) == sorted(sizes)
    assert check_sequences(rows, 100) <= 1.02 * sum(sizes) / 100


def test_packing_stops_when_nothing_fits_together(spark):
    pieces_ = spark.range(3000).selectExpr("id", "60L as length")
    assert check_sequences(packing.pack(pieces_, capacity=100, group_items=500).collect(), 100) == 3000


TIDES = "Tides The sea & the shore. Again. Short."
ARTICLE = "<h1>Tides</h1><p>The sea &amp; the <b>shore</b>.\n\n Again.<p>Short.</p>"


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("no markup at all", "no markup at all"),
        (f"<nav><a href='/'>Home</a></nav><article>{ARTICLE}</article><footer>End</footer>", "Tides The sea & the shore. Again. Short."),
        (f"<div class='menu'>Menu</div><main>{ARTICLE}<form>Name</form><div class='comments'><p>First!</p></div></main>", "Tides The sea & the shore. Again. Short."),
        (f"<ul><li><a>One</a><li><a>Two</a></ul><div><p>{PROSE}</p><p>Short.</p></div><aside>{PROSE}</aside>", f"{PROSE} Short."),
        (
            f"<p>Skip</p><nav>Menu</nav><p>{PROSE}</p><div class='ad'>Buy</div><p>So it was.</p><div class='ad'>Buy</div>"
            f"<p>{PROSE}</p><div class='ad'>Buy</div><p>The end.</p><footer>Us</footer><p>Imprint</p>",
            f"{PROSE} So it was. {PROSE} The end.",
        ),
        (f"<article><script>var a='</p>';</script><!-- <p>no</p> --><p title='a>b'>{PROSE}", PROSE),
        ("<article><p>cut off <b", "cut off"),
        ("<nav><a>Only</a> links</nav>", ""),
        # Names that only contain a word for such parts, or that belong to an element around the article.
        (f'<article class="post comments-open">{ARTICLE}</article>', TIDES),
        (f'<div class="layout has-sidebar"><p>{PROSE}</p></div>', PROSE),
        (f'<div class="widget Blog"><div class="post"><p>{PROSE}</p></div></div>', PROSE),
        (f'<article><header class="entry-header"><h1>High</h1></header>{ARTICLE}</article>', f"High {TIDES}"),
        (f'<article><section id="related-work"><p>{PROSE}</p></section></article>', PROSE),
        (f'<div class="sidebar"><article>{ARTICLE}</article></div>', TIDES),
        (f'<form id="all"><div class="ad-slot">Buy</div><main>{ARTICLE}</main></form>', TIDES),
        ("<form>Your name</form>", ""),
        # In a marked article a link line is text, a list of them is not.
        (f"<article><p><a>Part two</a></p>{ARTICLE}<p><a>Part one</a></p></article>", f"Part two {TIDES} Part one"),
        (f"<main><p><a>A</a><p><a>B</a><p><a>C</a>{ARTICLE}<ul><li><a>D</a><li><a>E</a><li><a>F</a></ul></main>", TIDES),
        (f"<article>{ARTICLE}<div class='comment-list'>First!</div><div class='site-footer'>Us</div></article>", TIDES),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_page_texts_cover_every_page(spark, sf0001):
    rows = html_text.page_texts(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert all(r["text"] and r["n_chars"] == len(r["text"]) and "<" not in r["text"] for r in rows)
