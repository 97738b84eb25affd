"""Line-first cleaning: judge every line, drop the failing ones, reject documents that lose too much.

A web document is usually good prose with bad lines around it, or bad lines
throughout.  Each line is held against three rules:

* punctuation: prose ends in a closing mark, unless the line was wrapped and the next one
  goes on, and does not carry runs of repeated marks (``!!``, ``###``) on a large share of its words;
* navigation: a line cut up by separators (``|``, ``»``) is a menu;
* boilerplate: short lines with site phrases such as "all rights reserved", and
  filler that says most of its words twice in a row.

A document whose failing lines hold more than ``MAX_LOST`` of its word
characters is rejected; otherwise its text is what the good lines leave.
Documents that are too short or repeat themselves are rejected beforehand.
"""

from __future__ import annotations

import re
from itertools import count
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import documents, spare_name

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LOST = 0.4
WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Texts whose cleaned versions a task holds as Python strings at once.
SLICE_ROWS = 500
SPACES = " \t\n\v\f\r"
MULTIPLIER = 0x5851F42D4C957F2D

# Marks that end a sentence or a quotation: Latin, East Asian, Indic, Arabic, Armenian, Ethiopic, Khmer, Burmese, Tibetan.
CLOSING_MARKS = tuple(".!?…:;\"'”’»)]。！？；：」』।॥؟؛۔։።។။།")
# Paragraphs at least this wide may have been wrapped.
LEAST_WIDTH = 40
MARK_RUN = re.compile(r"[!?#$%&*|<>~^=+_@]{2,}")
SEPARATORS = "|»›•·"
# What sites say about themselves, in English, German, French and Spanish.
SITE_PHRASES = (
    "all rights reserved", "privacy policy", "terms of use", "terms of service", "cookie", "javascript", "lorem ipsum",
    "sign in", "sign up", "log in", "subscribe", "newsletter", "click here", "read more", "share this", "skip to content",
    "alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "impressum", "anmelden", "weiterlesen", "hier klicken",
    "tous droits réservés", "politique de confidentialité", "mentions légales", "se connecter", "s'abonner", "lire la suite",
    "todos los derechos reservados", "política de privacidad", "aviso legal", "iniciar sesión", "suscríbete", "leer más",
)
# A site phrase condemns a line of at most this many words; longer lines are prose that mentions it.
BOILERPLATE_WORDS = 25


def lines_that_close(lines: list[str]) -> list[bool]:
    """Whether each line, or the wrapped sentence that it is part of, ends in a closing mark.

    A line was wrapped if the first word of the next would have made it wider than its paragraph.
    """
    closing = [line.rstrip().endswith(CLOSING_MARKS) for line in lines]
    if all(closing):
        return closing
    end = len(lines)
    while end:
        start = end - 1
        while start and lines[start].strip() and lines[start - 1].strip():
            start -= 1
        width = max(map(len, lines[start:end]))
        if width >= LEAST_WIDTH:
            for i in range(end - 2, start - 1, -1):
                wrapped = len(lines[i].rstrip()) + 1 + len(lines[i + 1].split(maxsplit=1)[0]) > width
                closing[i] = closing[i] or wrapped and closing[i + 1]
        end = start
    return closing


def failed_rule(line: str, closes: bool) -> str | None:
    """The first rule that a line with at least one word breaks, or None; ``closes`` is from ``lines_that_close``."""
    words = line.split()
    n_words = len(words)
    if 3 * sum(map(line.count, SEPARATORS)) >= n_words:
        return "navigation"
    if not closes or 3 * len(MARK_RUN.findall(line)) > n_words:
        return "punctuation"
    if 2 * sum(map(eq, words, words[1:])) > n_words:
        return "boilerplate"
    if n_words <= BOILERPLATE_WORDS and any(phrase in line.lower() for phrase in SITE_PHRASES):
        return "boilerplate"
    return None


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that occurs at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    # Each word becomes the place of its first use.
    codes = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    # Equal windows have equal hashes, so a text without equal hashes is done; most are.
    hashes = codes[:n].copy()
    for k in range(1, window):
        hashes = hashes * MULTIPLIER + codes[k : k + n]
    hashes.sort()
    if not np.any(hashes[1:] == hashes[:-1]):
        return 0
    # Number the windows exactly by doubling their length: 1, 2, 4, 8 words.
    span = 1
    while span < window:
        step = min(span, window - span)
        codes = np.unique(codes[:-step] * len(words) + codes[step:], return_inverse=True)[1]
        span += step
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    if not starts.size:
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def assess(text: str | None) -> dict:
    """Every measure of one text, its verdict and what the good lines leave of it."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at 0x20 and 0x09-0x0D alone
    word_chars = len(text) - sum(map(text.count, SPACES))
    n_repeat = repeated_words(words)
    seen, good, n_dup, n_bad, lost = set(), [], 0, 0, 0
    lines = text.split("\n")
    for line, closes in zip(lines, lines_that_close(lines)):
        if not line.strip(SPACES):
            good.append(line)
            continue
        n_dup += line in seen
        seen.add(line)
        if failed_rule(line, closes):
            n_bad += 1
            lost += len(line) - sum(map(line.count, SPACES))
        else:
            good.append(line)
    base_failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": n_dup,
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": not base_failed and lost <= MAX_LOST * word_chars,
        "n_bad_lines": n_bad,
        "lost_chars": lost,
        "clean_text": "\n".join(good),
    }


MEASURES = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "n_bad_lines": pa.int64(),
    "lost_chars": pa.int64(),
}
_DDL = ", ".join(f"{k} {'boolean' if t == pa.bool_() else 'bigint'}" for k, t in MEASURES.items())


def line_quality(text: Column, with_text: bool = True) -> Column:
    """A struct of the measures and the verdict of each text, with the cleaned text if asked for.

    A null text counts as empty: it has no words, so it is rejected.
    """
    fields = MEASURES | ({"clean_text": pa.string()} if with_text else {})

    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for start in range(0, len(texts) or 1, SLICE_ROWS):
            rows = [assess(t.as_py()) for t in texts.slice(start, SLICE_ROWS)]
            parts.append(pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in fields.items()], list(fields)))
        return pa.concat_arrays(parts)

    ddl = _DDL + (", clean_text string" if with_text else "")
    # Non-deterministic in name only: it keeps Catalyst from running the function again in a pushed-down filter.
    return F.arrow_udf(judge, ddl).asNondeterministic()(text)


def clean_documents(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The documents that pass, with failing lines taken out of their text and all other columns as they were.

    ``n_chars``, where ``docs`` has it, follows the new text.  Repeated rows
    are judged alike and all stay; an empty table stays empty.
    """
    verdict = spare_name(docs, "verdict")
    judged = docs.withColumn(verdict, line_quality(F.col(text))).where(F.col(verdict)["kept"])
    judged = judged.withColumn(text, F.col(verdict)["clean_text"])
    if n_chars in docs.columns:
        judged = judged.withColumn(n_chars, F.length(text).cast(docs.schema[n_chars].dataType))
    return judged.select(docs.columns)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = documents(spark, base_dir).select("doc_id", line_quality(F.col("text"), with_text=False).alias("v"))
    return judged.select("doc_id", "v.*")
