"""Judging page addresses by host rules and a list of blocked addresses.

Rules come first: the longest rule whose host and path fit decides.  Every other
address is blocked if its canonical form is listed.  The list may be far larger than
memory, so a blocked Bloom filter of limited size is built from it and broadcast;
addresses it lets through are confirmed by an exact join, which removes the
filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from opsanalytics.llm.filters import split_by_keys

# (verdict, host, path prefix)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Query parameters that only track where a visitor came from.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)="

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*", 0), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query's other parameters in order.

    Scheme, fragment and tracking parameters don't count.  NULL and addresses without a
    host give NULL.
    """
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.sort_array(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    tail = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit(""))
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"/+$", ""), tail))


def match_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    verdict = F.lit(None).cast("struct<rule:string,verdict:string>")
    for action, rule_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        verdict = F.when(fits, F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(action).alias("verdict"))
                         ).otherwise(verdict)
    return verdict


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``listed`` has a column ``url``; NULL and repeated entries do no harm.  Pages with a
    NULL or malformed address have an empty host and path, fit no rule and are allowed.
    Every page comes back once; existing columns with the new names are replaced.
    """
    entries = listed.select(canonical_url(F.col("url")).alias("__listed")).where("__listed is not null")
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)),
                                "__key": canonical_url(F.col(url))})
    judged = judged.withColumn("__rule", match_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumns({"rule": F.col("__rule.rule"), "verdict": F.col("__rule.verdict")})
    # An address that a rule has judged isn't looked up.
    possible, clear = split_by_keys(judged, F.when(F.col("verdict").isNull(), F.col("__key")), entries, F.col("__listed"))
    out = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")] + ["host", "path", "rule"]
    hits = (possible.join(entries.distinct(), F.col("__key") == F.col("__listed"), "left")
            .select(*out, F.when(F.col("__listed").isNotNull(), "block").otherwise("allow").alias("verdict")))
    return clear.select(*out, F.coalesce("verdict", F.lit("allow")).alias("verdict")).unionByName(hits)
