"""Judge page URLs by host and path rules, and by a list of blocked URLs.

The listed URLs fill a blocked Bloom filter. URLs that miss it are surely not listed and
never leave their task; possible hits go on to a hash join with the list itself, which
removes the false ones. Everything is SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.bloom import block_and_mask, blocks_for, build_filter, probe
from gateflow.llm.working import stored

#: Query parameters that don't change what a page shows.
TRACKING = "(?:utm_[a-z]+|ref|fbclid|gclid)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One form for URLs that show the same page; null without a host.

    Drops scheme, ``www.``, fragment, tracking parameters and closing slashes.
    """
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(query, f"(?:^|&){TRACKING}=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    host = F.regexp_replace(host_of(url), r"^www\.", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.when(host != "", F.concat(
        host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule],
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``listed`` has blocked URLs in a column ``url``; they and the pages' URLs are compared
    in canonical form. The longest fitting rule decides; a page without one is blocked if
    it is listed and allowed if not. Null and malformed URLs have an empty host and path,
    fit no rule and are allowed. ``rules`` is a short list written into the query.
    """
    names = stored(listed.select(canonical(F.col("url")).alias("name")).dropna().distinct(),
                   "listed-urls")
    blocks = blocks_for(names.count())
    words = build_filter(names, F.col("name"), blocks)
    url = F.col(url_col)
    read = pages.select(
        F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"),
        canonical(url).alias("name"),
    ).withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    probed = probe(read, words, *block_and_mask(F.col("name"), blocks), "may_be_listed")
    open_case = F.col("found").isNull() & F.col("may_be_listed")

    def verdicts(rows: DataFrame, otherwise: Column) -> DataFrame:
        return rows.select(id_col, "host", "path", F.col("found.rule").alias("rule"),
                           F.coalesce("found.verdict", otherwise).alias("verdict"))

    hits = names.withColumn("listed", F.lit(True))
    checked = probed.where(open_case).join(hits.hint("shuffle_hash"), "name", "left")
    return verdicts(probed.where(~open_case), F.lit("allow")).unionByName(
        verdicts(checked, F.when(F.col("listed"), "block").otherwise("allow")))
