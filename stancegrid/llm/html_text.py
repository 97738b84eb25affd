"""Main text of web pages by line-block distribution.

A page's markup is stripped so that every block element gives one line.  A line
weighs as much text as it has outside links and outside parts of a page that are
never its article, such as menus, footers, forms and reader comments.  Summed over
a sliding window of lines, the weights surge where the article starts and dive to
nothing where it ends, and the lines in between are kept.  Adverts and the like cut
an article into blocks, so short blocks between kept ones, and one right after the
last, are kept as well.

Where a page marks its article with an ``article`` or ``main`` element, only lines inside
it count, and any text there is a surge however short it is.  Windows without text outside links
are lists of links; those before the first surge and after the last dive are left out.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.sources.tables import read_table

# Lines in a window, and the text that makes a surge on a page without an article element.
WINDOW = 3
SURGE = 86

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that hold others; only these are tracked, so unclosed paragraphs do no harm.
HOLDERS = frozenset(
    "article aside body dialog div footer form header html main menu nav ol section table ul details figure".split()
)
NEVER_ARTICLE = frozenset("aside dialog footer form menu nav".split())
# Class names, ids and roles of parts that are never article text: one of these words, alone or with a word for
# its place or form ("site-footer", "ad-slot").  Other compounds say something else ("has-sidebar", "related-work").
READERS = "comments? disqus replies respond"
OTHER_PARTS = (
    "ads? advert advertisement banner breadcrumbs? consent contentinfo cookies? footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related share sharing sidebar social sponsored subscribe"
)
PLACES = "bottom global left main page primary right secondary site top"
FORMS = (
    "area articles banner bar block box buttons container content form icons inner items left links list menu nav notice panel "
    "popup posts right section signup slot stories thread unit widget wrap wrapper"
)


def part_names(words: str) -> re.Pattern[str]:
    """Matches whole names made of one of the words, with or without a place and a form."""
    parts, places, forms = ("|".join(w.split()) for w in (words, PLACES, FORMS))
    return re.compile(rf"(?<!\S)(?:(?:{places})[-_])?(?:{parts})(?:[-_](?:{forms}))*(?!\S)")


NEVER_NAMES = part_names(f"{READERS} {OTHER_PARTS}")
READER_NAMES = part_names(READERS)
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar"
    r"|social|sponsor\w*|subscribe|widget)(?=$|[\s_-])"
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def page_lines(
    page: str, never: re.Pattern[str] = NEVER_NAMES, never_tags: frozenset[str] = NEVER_ARTICLE
) -> tuple[list[tuple[str, int]], bool]:
    """The page's lines with their weights, and whether it marks its article.

    Elements in ``never_tags`` or with a name that ``never`` matches are not article text.  Of a marked
    page only the lines of its article are given.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []  # text of the line so far
    weight, links = 0, 0
    # Open holders: tag, whether it can be article text, whether it is inside a marked article.
    holders: list[tuple[str, bool, bool]] = [("", True, False)]
    marked = False

    def end_line() -> None:
        nonlocal parts, weight
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, weight, holders[-1][2]))
        parts, weight = [], 0

    at = 0
    for tag in MARKUP.finditer(page):
        text = page[at : tag.start()]
        at = tag.end()
        parts.append(text)
        if holders[-1][1] and not links:
            weight += len(text.strip())
        name = (tag[3] or tag[6] or "").lower()
        closing = bool(tag[2] or tag[5])
        if name == "a":
            links = 0 if closing else 1
        if not name or name in INLINE:
            continue
        end_line()
        links = 0
        if name not in HOLDERS:
            continue
        if closing:
            open_at = next((i for i in range(len(holders) - 1, 0, -1) if holders[i][0] == name), 0)
            if open_at:
                del holders[open_at:]
            continue
        _, allowed, inside = holders[-1]
        names = " ".join(filter(None, sum(NAMES.findall(tag[4] or tag[7] or ""), ()))).lower()
        barred = name in never_tags or name == "header" and not inside
        barred = barred or name not in ("html", "body", "main") and bool(never.search(names))
        allowed = allowed and not barred
        starts = allowed and name in ("article", "main")
        marked |= starts
        holders.append((name, allowed, allowed and (inside or starts)))
    parts.append(page[at:])
    if holders[-1][1] and not links:
        weight += len(page[at:].strip())
    end_line()
    return [(text, n) for text, n, inside in lines if inside or not marked], marked


def marked_span(weights: list[int], window: int) -> tuple[int, int]:
    """Where a marked article starts and ends: without the windows that weigh nothing before and after its text."""
    start, end = 0, len(weights)
    if any(weights):
        first = next(i for i, weight in enumerate(weights) if weight)
        last = max(i for i, weight in enumerate(weights) if weight)
        # Fewer link lines than a window are part of the text, as its window reaches over them.
        start = first if first >= window else 0
        end = last + 1 if end - last - 1 >= window else end
    return start, end


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The lines between each surge and the dive after it, joined by spaces."""
    lines, marked = page_lines(page or "")
    if not any(weight for _, weight in lines):
        # Some name misled: it belongs to an element that holds the article.
        lines, marked = page_lines(page or "", READER_NAMES)
    if not any(weight for _, weight in lines):
        # Some sites wrap the whole page in a form.
        in_form = page_lines(page or "", READER_NAMES, NEVER_ARTICLE - {"form"})
        lines, marked = in_form if in_form[1] else (lines, marked)
    weights = [weight for _, weight in lines]
    if marked:
        start, end = marked_span(weights, window)
        return " ".join(text for text, _ in lines[start:end])
    spans, start = [], None
    for i, weight in enumerate([*weights, 0]):
        if weight and start is None:
            start = i
        elif not weight and start is not None:
            peak = max(sum(weights[j : min(j + window, i)]) for j in range(start, i))
            spans.append((peak, start, i))
            start = None
    least = min(surge, max((peak for peak, _, _ in spans), default=0))
    surges = [i for i, (peak, _, _) in enumerate(spans) if peak >= least]
    kept = spans[surges[0] : surges[-1] + 2] if surges else []
    return " ".join(text for _, a, b in kept for text, _ in lines[a:b])


def extract_text(page: Column) -> Column:
    """The main text of each page; empty for a null, an empty page or one without an article."""

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(page)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
