"""Column expressions that clean comment text into tokens and n-grams.

The cleaning is a fixed chain of regular-expression rewrites followed by one
token extraction, all native Spark expressions (no Python worker):

1. whitespace: literal ``\\n``/``\\t`` escapes and every whitespace run become one space
2. links: ``http(s)://`` and ``www.`` links and Markdown link targets are deleted
3. mentions: ``/r/x`` becomes ``r/x``, then ``/u/x`` becomes ``u/x``
4. charset: everything but ASCII letters, digits, space and ``; . ! ? , : - \\ / ' "`` is deleted
5. tokens: lower-cased runs that start and end with a letter or digit, or a
   single sentence mark ``. ! ? : ; ,``

Grams are built from the tokens and never span a sentence mark.  Each later
step assumes the earlier ones ran, so the public helpers below always apply the
whole prefix of the chain.

Strings of tokens and grams are made by rewriting text, not by functions over
arrays: Spark compiles the former but interprets the latter for every token.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal backslash followed by one or more 'n' or one or more 't'.
ESCAPED_BREAK = r"\\(?:n+|t+)"
# U+0009-U+000D, U+001C-U+0020, U+0085 and all Unicode separators.
_WHITESPACE = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x{85}\p{Z}]"
# A run of whitespace, unless it is a single plain space: most are, and need no rewriting.
WHITESPACE_RUN = rf"{_WHITESPACE}(?:(?<! )|(?={_WHITESPACE})){_WHITESPACE}*"
# A link (optionally opened by '(') up to the next space, or a Markdown link target '](...)'.
# The first character is looked at first, as few places can start either.
LINK = r"(?=[(hw\]])(?:\(?(?:https?://|www\.)[^ ]+|\]\([^)]*\))"
# Community and user mentions that lose their leading slash.
COMMUNITY_MENTION = r"/(r/[^ ]+)"
USER_MENTION = r"/(u/[^ ]+)"
# Characters that survive cleaning are the complement of this class.  They are listed one by one,
# as Java looks these up in a table but tries ranges in turn, which is many times slower.
OUTSIDE_CHARSET = rf"""[^{string.ascii_letters}{string.digits};.!?,:\\/'" -]"""
# A token: a run of non-spaces starting and ending with a letter or digit, or one sentence mark.
TOKEN = r"[a-z0-9](?:[^ ]*[a-z0-9])?|[.!?:;,]"
# Tokens that break n-grams.
SENTENCE_MARKS = (".", "!", "?", ":", ";", ",")

_ALPHANUMERIC = f"[{string.ascii_lowercase}{string.digits}]"
_MARK = f"[{''.join(SENTENCE_MARKS)}]"
_PUNCTUATION = r"""[.!?:;,\-'"/\\]"""
# Punctuation outside tokens, one character at a time; a sentence mark is group 1.  It starts a run of
# non-spaces, follows such a character, or stands between the last letter or digit and a space.
EDGE_PUNCTUATION = (
    rf"(?={_PUNCTUATION})(?:\G|(?<![^ ])|(?<={_ALPHANUMERIC})(?={_PUNCTUATION}*+(?: |$)))(?:({_MARK})|{_PUNCTUATION})"
)
# A word token of parsed text.
_WORD = f"({_ALPHANUMERIC}[^ ]*+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(text: str | Column) -> Column:
    """Escaped line breaks and whitespace runs become one space; nothing is trimmed."""
    t = F.regexp_replace(_col(text), ESCAPED_BREAK, " ")
    return F.regexp_replace(t, WHITESPACE_RUN, " ")


def strip_links(text: str | Column) -> Column:
    """Whitespace normalisation, then deletion of links and Markdown link targets."""
    return F.regexp_replace(normalize_whitespace(text), LINK, "")


def normalize_mentions(text: str | Column) -> Column:
    """Links removed, then '/r/x' -> 'r/x' and '/u/x' -> 'u/x', even inside words."""
    t = F.regexp_replace(strip_links(text), COMMUNITY_MENTION, "$1")
    return F.regexp_replace(t, USER_MENTION, "$1")


def filter_charset(text: str | Column) -> Column:
    """Mentions normalised, then every character outside the kept ASCII set deleted."""
    return F.regexp_replace(normalize_mentions(text), OUTSIDE_CHARSET, "")


def tokens(text: str | Column) -> Column:
    """Lower-case word tokens and sentence marks of the cleaned text, in order."""
    return F.regexp_extract_all(F.lower(filter_charset(text)), F.lit(TOKEN), 0)


def is_mark(token: Column) -> Column:
    return token.isin(*SENTENCE_MARKS)


def parsed(text: str | Column) -> Column:
    """The ``tokens`` of a text, marks included, joined by single spaces."""
    spaced = F.regexp_replace(F.lower(filter_charset(text)), EDGE_PUNCTUATION, " $1 ")
    return F.trim(F.regexp_replace(spaced, " {2,}", " "))


def ngram_array(token_array: str | Column, n: int) -> Column:
    """Array of the n-grams of a token array, written 'a_b_c'; none spans a mark.

    Built by zipping shifted slices of the tokens, so no index can fall out of
    range on short arrays and the token column is only read as an argument.
    Each zip step keeps a partial gram only while no mark has been seen.
    """
    t = _col(token_array)
    if n == 1:
        return F.filter(t, lambda x: ~is_mark(x))
    k = F.greatest(F.size(t) - (n - 1), F.lit(0))
    grams = F.transform(F.slice(t, 1, k), lambda x: F.when(~is_mark(x), x))
    for shift in range(1, n):
        grams = F.zip_with(
            grams,
            F.slice(t, shift + 1, k),
            lambda g, x: F.when(g.isNotNull() & ~is_mark(x), F.concat(g, F.lit("_"), x)),
        )
    return F.filter(grams, lambda g: g.isNotNull())


def gram_string(parsed_text: str | Column, n: int) -> Column:
    """Space-joined n-grams of ``parsed`` text; '' when there are none.

    The argument should be a column, as the text is usually read for several ``n``.
    """
    p = _col(parsed_text)
    if n == 1:
        return F.rtrim(F.regexp_replace(p, f"{_MARK}(?: |$)", ""))
    # Each word that n - 1 words follow becomes a gram; other tokens leave only the '_'s, which no word holds.
    starts = f"{_WORD} (?={' '.join([_WORD] * (n - 1))})|[^ ]++ ?"
    grams = F.regexp_replace(p, starts, "_".join(f"${i}" for i in range(1, n + 1)) + " ")
    return F.rtrim(F.replace(grams, F.lit("_" * (n - 1) + " "), F.lit("")))


def gram_bag(unigrams: str | Column, bigrams: str | Column, trigrams: str | Column) -> Column:
    """The grams of three gram strings in one array (the model's input).

    Each empty string contributes one '' entry.
    """
    return F.split(F.concat(_col(unigrams), F.lit(" "), _col(bigrams), F.lit(" "), _col(trigrams)), " ")
