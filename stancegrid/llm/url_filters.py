"""Block and allow rules over URLs by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path, as in ``example.com/de/``, and
covers that host with all its subdomains.  Every URL is expanded into the
expressions that could be rules for it: each suffix of its host at a label
boundary, with no more labels than rules have, with each prefix of its path that is as long as some rule's path.
Expressions meet the rules in an equi-join on a short hash, full digests confirm
the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stancegrid.llm.frames import spare_name, stored
from stancegrid.sources.tables import read_table

# Site policy: (rule, verdict).
RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
# The verdict on a URL that no rule covers.
DEFAULT = "allow"
# Hexadecimal digits of the short hash: 32 bits.
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for a null or a URL without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    return spark.createDataFrame(list(rules), "rule string, verdict string")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT) -> DataFrame:
    """``urls`` with ``host``, ``path``, the deciding ``rule`` (null if none fits) and the ``verdict``.

    ``rules`` has columns ``rule`` (host, then path from the first slash) and
    ``verdict``.  Of rules that fit, the one with the longest host decides, then
    the one with the longest path; of contradicting copies of a rule, ``block``.
    Each row of ``urls`` gives one row; columns of the result's names are replaced.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    digest = F.sha2("rule", 256)
    rules = rules.select("rule", "verdict", digest.alias("digest"), F.substring(digest, 1, SHORT).alias("short"))
    # As many lengths as rules have, a few dozen at most in real lists.
    length = F.length("rule") - F.instr("rule", "/") + 1
    n_labels = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    shapes = rules.select(length, n_labels).distinct().collect()
    lengths, most_labels = sorted({r[0] for r in shapes}) or [1], max((r[1] for r in shapes), default=1)

    new = ("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(url))
    parsed = urls.withColumns({spare_name(urls, "url_host"): host, spare_name(urls, "url_path"): path})
    host_name, path_name = parsed.columns[-2:]
    own = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in new]
    parsed = parsed.select(*own, F.col(host_name).alias("host"), F.col(path_name).alias("path"))

    # Distinct sites and path starts are far fewer than URLs, so expressions are matched once for each.
    starts = F.substring("path", 1, lengths[-1]).alias("start")
    sites = parsed.select("host", starts).distinct().where("host != ''")
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size(labels) - (most_labels - 1)), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    prefixes = F.array(*[F.when(F.length("start") >= n, F.substring("start", 1, n)) for n in lengths])
    asked = sites.select("host", "start", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
    asked = asked.select("host", "start", "suffix", F.explode("prefixes").alias("prefix")).where("prefix is not null")
    digest = F.sha2(F.concat("suffix", "prefix"), 256)
    asked = asked.select("host", "start", F.length("suffix").alias("n"), digest.alias("asked"))
    matched = asked.join(rules, F.substring("asked", 1, SHORT) == rules["short"]).where("asked = digest")
    best = F.max(F.struct("n", F.length("rule"), "rule", "verdict")).alias("best")
    decided = matched.groupBy("host", "start").agg(best)
    decided = decided.select(
        F.col("host").alias("site"), "start", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")
    )
    # Written first, the sites with a rule have a known size: a small table is broadcast, and no URL is shuffled.
    decided = stored(decided, "site-verdicts")
    on = (parsed["host"] == decided["site"]) & (F.substring(parsed["path"], 1, lengths[-1]) == decided["start"])
    joined = parsed.join(decided, on, "left").drop("site", "start")
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).drop("url")
