"""URL filters that also reach pages through redirects and canonical links.

Rules name a host and the start of a path; the longest rule that fits decides. A page
without a rule of its own is blocked when it is an alias of a blocked address, that is,
when a chain of redirects and canonical links ties the two together. An allow rule of its
own always keeps a page. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.llm.components import connected_components
from courtlog.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A ``link`` tag that names the canonical address, and a ``meta`` tag that redirects.
CANONICAL_TAG = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*>"""
REFRESH_TAG = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*>"""
CANONICAL_TARGET = r"""(?is)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
REFRESH_TARGET = r"""(?is)\burl\s*=\s*["']?\s*([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def with_rules(urls: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """``key, rule, verdict`` for the rows of ``urls(key, host, path)`` that a rule fits.

    ``rules(rule_host, rule_path, action)`` hold for a host and all its subdomains. Of
    several that fit the longest wins; rules given twice with both actions allow.
    """
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    each = urls.select(key, "path", F.explode(suffixes).alias("rule_host"))
    fitting = each.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    text = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(text).alias("size"), (F.col("action") == "allow").alias("allow"), text.alias("rule")))
    return fitting.groupBy(key).agg(best.alias("best")).select(
        key, "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("verdict")
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses tied by a redirect or canonical link in ``pages(url, html)``.

    Relative targets are resolved against the page's address. Fragments are cut off.
    """

    def target(tag: str, inside: str) -> Column:
        return F.regexp_extract(F.regexp_extract("html", tag, 0), inside, 1)

    low = F.lower("html")
    linked = pages.where("url is not null").where(low.contains("canonical") | low.contains("refresh"))
    found = linked.select("url", F.explode(F.array(target(CANONICAL_TAG, CANONICAL_TARGET), target(REFRESH_TAG, REFRESH_TARGET))).alias("to"))
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path(F.col("url")), r"[^/]*$", "")
    full = (
        F.when(F.col("to").contains("://"), F.col("to"))
        .when(F.col("to").startswith("//"), F.concat(scheme, "to"))
        .when(F.col("to").startswith("/"), F.concat(site, "to"))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), "to"))
    )
    return found.where("to <> ''").select(address(F.col("url")).alias("a"), address(full).alias("b"))


def address(url: Column) -> Column:
    """The address that a server sees: ``url`` without its fragment, the host in lower case."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    scheme = F.lower(F.regexp_extract(url, r"(?s)^(.*?://)", 1))
    return F.when(url.contains("://"), F.concat(scheme, host(url), rest)).otherwise(url)


def judge_pages(pages: DataFrame, rules: DataFrame, scratch: Scratch) -> DataFrame:
    """``page_id, host, path, rule, verdict, alias_of`` for every row of ``pages(page_id, url, html)``.

    ``rule`` is the rule that fits the page itself. Without one the verdict is ``block``
    if an alias is blocked by a rule, else ``allow``; ``alias_of`` then names the blocked
    address. Null addresses and addresses without ``://`` have an empty host and no
    aliases but those that link to them. Repeated rows are judged alike.
    """
    links = scratch.save(alias_links(pages))
    groups = connected_components(links, scratch)
    nodes = groups.select("node", "component", host(F.col("node")).alias("host"), path(F.col("node")).alias("path"))
    blocked = with_rules(nodes, rules, "node").where("verdict = 'block'").join(groups, "node")
    spread = blocked.groupBy("component").agg(F.min("node").alias("alias_of"))
    aliases = groups.join(spread, "component").select("node", "alias_of")

    split = pages.select("page_id", address(F.col("url")).alias("node"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    places = split.select("host", "path").distinct().withColumn("place", F.struct("host", "path"))
    own = with_rules(places, rules, "place").select("place.host", "place.path", "rule", "verdict")
    judged = split.join(own, ["host", "path"], "left").join(aliases, "node", "left")
    verdict = F.coalesce("verdict", F.when(F.col("alias_of").isNotNull(), "block").otherwise("allow"))
    alias_of = F.when(F.col("rule").isNull(), F.col("alias_of"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), alias_of.alias("alias_of"))
