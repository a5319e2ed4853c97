"""URL filtering with rules indexed by their rarest literal token.

A rule is a regular expression over ``host + path`` together with the literal
tokens that every match contains. Of these tokens the one found in the fewest
URLs indexes the rule; a URL fetches the rules indexed by its own tokens, and
only those run their expressions.

Rules come as a table, so there may be any number of them. A rule without
tokens is tried on every URL.

Defined cases: a URL that is null or has no ``://`` has an empty host and path
and is allowed. Equal URLs are judged once. Columns besides ``page_id`` and
``url`` are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN_BREAK = r"[^0-9A-Za-z]+"


@dataclass(frozen=True)
class UrlRule:
    """``rule`` names it in results when ``listed``; longer ``rank`` wins."""

    rule: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    listed: bool
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""
    # The last piece of a path prefix may go on in the URL, so it is no token.
    whole_pieces = re.split(TOKEN_BREAK, path)[:-1]
    tokens = tuple(t for t in [*re.split(TOKEN_BREAK, host), *whole_pieces] if t)
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return UrlRule(host + path, verdict, pattern, tokens, True, len(host + path))


def phrase_rule(verdict: str, phrase: str) -> UrlRule:
    """Fits URLs with ``phrase`` as whole words in host or path; any site rule wins over it."""
    tokens = tuple(t for t in re.split(TOKEN_BREAK, phrase) if t)
    return UrlRule(phrase, verdict, rf"(?:^|[^0-9A-Za-z]){re.escape(phrase)}(?:[^0-9A-Za-z]|$)",
                   tokens, False, 0)


SITE_RULES = (
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
# Phrases of advertising, gambling, adult and pharmacy spam sites.
SPAM_PHRASES = ("ads-track", "adult-x", "casino", "cheap-pills", "free-bets", "online-poker", "xxx")
DEFAULT_RULES = SITE_RULES + tuple(phrase_rule("block", p) for p in SPAM_PHRASES)


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Rules as the table that ``judge_urls`` takes: the fields of ``UrlRule`` as columns."""
    return spark.createDataFrame([astuple(rule) for rule in rules],
                                 "rule string, verdict string, pattern string, tokens array<string>, listed boolean, rank int")


def judge_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict: one row per row of ``pages``.

    ``rule`` is the longest fitting site rule, else null; the verdict is that
    rule's, else ``block`` where a phrase rule blocks, else ``allow``.
    ``rules`` is a table like that of ``rule_table``; without it ``DEFAULT_RULES`` hold.
    """
    rules = rule_table(pages.sparkSession, DEFAULT_RULES) if rules is None else rules
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = parts.select("host", "path").distinct()
    # The empty token stands for rules without any.
    tokens = urls.select("host", "path", F.explode(F.array_union(
        F.split(F.concat("host", "path"), TOKEN_BREAK), F.array(F.lit("")))).alias("token"))

    literals = rules.select("pattern", F.explode_outer("tokens").alias("token")).fillna("", "token").distinct()
    seen = (tokens.join(broadcast_if_small(literals.select("token").distinct()), "token")
            .groupBy("token").agg(F.count(F.lit(1)).alias("n_urls")))
    rarest = (literals.join(seen, "token", "left").groupBy("pattern")
              .agg(F.min_by("token", F.struct(F.coalesce("n_urls", F.lit(0)), "token")).alias("token")))
    index = rules.drop("tokens").join(rarest, "pattern")

    fits = (tokens.join(broadcast_if_small(index), "token")
            .where(F.expr("rlike(concat(host, path), pattern)"))
            .groupBy("host", "path")
            .agg(F.max(F.struct("rank", "rule", "listed", "verdict")).alias("best")))
    return (parts.join(fits, ["host", "path"], "left")
            .select("page_id", "host", "path",
                    F.when(F.col("best.listed"), F.col("best.rule")).alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
