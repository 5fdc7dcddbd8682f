"""Judging page addresses by ordered rules and, where none fits, by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these words is enough to reject an address.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "malware", "phishing", "pills", "porn", "spam", "viagra", "warez", "xxx")

#: Several different ones of these words are needed.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "crack", "dating", "download", "farm", "free", "loan", "poker", "sex",
    "torrent", "track", "win",
)

SOFT_LIMIT = 2


def vocabulary_hits(strict: Iterable[str], soft: Iterable[str]) -> Callable[[str], tuple[int, int]]:
    """A function of an address: how many different strict and soft terms it holds as whole words."""
    automaton = ahocorasick.Automaton()
    for kind, terms in ((1, soft), (0, strict)):
        for term in terms:
            automaton.add_word(term.lower(), (kind, term.lower()))
    automaton.make_automaton()

    def hits(address: str) -> tuple[int, int]:
        address, found = address.lower(), (set(), set())
        for last, (kind, term) in automaton.iter(address):
            first = last - len(term) + 1
            if not (address[first - 1 : first].isalnum() or address[last + 1 : last + 2].isalnum()):
                found[kind].add(term)
        return len(found[0]), len(found[1])

    return hits


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    *,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Allow or block every address in ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its
    host and all subdomains if the path starts with its own, and the longest
    fitting rule decides.  Elsewhere an address is blocked for one strict term
    or ``soft_limit`` different soft terms; terms count as whole words only.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict``, ``strict_hits`` and ``soft_hits``.  Null
    and malformed addresses have an empty host, which no rule fits.
    """
    if soft_limit < 1:
        raise ValueError("soft_limit must be at least 1")
    strict, soft = tuple(strict), tuple(soft)
    made = []

    @F.pandas_udf("strict int, soft int")
    def count_terms(addresses: pd.Series) -> pd.DataFrame:
        if not made:
            made.append(vocabulary_hits(strict, soft))
        return pd.DataFrame([made[0](a) for a in addresses.fillna("")], columns=["strict", "soft"])

    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), count_terms("url").alias("hits"))
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, tail = rule.partition("/")
        ours = (F.col("host") == name) | F.col("host").endswith("." + name)
        fitting.append(F.when(ours & F.col("path").startswith(slash + tail), F.lit(rule)))
    rule = F.coalesce(*fitting, F.lit(None).cast("string"))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_terms = F.when((F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit), "block").otherwise("allow")
    return parts.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"),
        F.col("hits.strict").alias("strict_hits"), F.col("hits.soft").alias("soft_hits"),
    )
