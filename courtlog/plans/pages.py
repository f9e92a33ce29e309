"""Crawled web pages: which languages each host serves, week by week."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlog.operators.latest import latest_per_key

#: The commonest small words of each language.
FUNCTION_WORDS = {
    "en": "the of and to in is was that for it with as on be at by this not are from or have an they which you were but has had",
    "de": "der die und das von zu mit den ist nicht ein eine für auf dem im sich des auch als es werden aus er hat dass sie nach wird bei",
    "fr": "le la les de des et est un une du en que qui dans pour pas sur au ce il par plus ne se avec son sont aux cette ou mais",
    "es": "el la los las de y que en un una es por con no para del se al lo como más su sus pero este ha son fue muy sin",
}

_MARKUP = (
    r"(?is)<(script|style|head|noscript|template)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*(?:>|\z)"
)
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def text_language(html: Column) -> Column:
    """The language most of a page's visible text is in: one of :data:`FUNCTION_WORDS` or 'other'.

    Function words decide; where most words are in another script, or none is known, it is 'other'.
    """
    text = F.lower(F.regexp_replace(html, _MARKUP, " "))
    found = {
        language: F.regexp_count(text, F.lit(rf"(?<!\p{{L}})(?:{words.replace(' ', '|')})(?!\p{{L}})"))
        for language, words in FUNCTION_WORDS.items()
    }
    most = F.greatest(*found.values())
    named = reduce(lambda when, pair: when.when(pair[1] == most, F.lit(pair[0])), found.items(), F.when(most == 0, F.lit("other")))
    foreign = F.regexp_count(text, F.lit(r"[\p{L}&&[^\p{IsLatin}]]+"))
    return F.when(2 * foreign > F.regexp_count(text, F.lit(r"\p{L}+")), F.lit("other")).otherwise(named)


def page_language_mix(crawls: DataFrame) -> DataFrame:
    """Pages per week, host and language, with the host's pages of the week and the share of them.

    Of a page's fetches in a week the latest good one counts. Weeks start on Monday, UTC.
    """
    week = F.to_date(F.date_trunc("week", F.to_utc_timestamp("fetched_at", F.current_timezone())))
    host = F.lower(F.regexp_extract("url", _HOST, 1))
    good = crawls.filter((F.col("status") == 200) & F.col("html").isNotNull())
    good = good.select("url", week.alias("week"), "fetched_at", "crawl_id", text_language(F.col("html")).alias("language"))
    pages = latest_per_key(good, ["url", "week"], [("fetched_at", True), ("crawl_id", True)])
    counts = pages.select("week", host.alias("host"), "language").filter("host <> ''")
    counts = counts.groupBy("week", "host", "language").agg(F.count(F.lit(1)).alias("pages"))
    totals = counts.groupBy("week", "host").agg(F.sum("pages").alias("host_pages"))
    return counts.join(totals, ["week", "host"]).select(
        "week", "host", "language", "pages", "host_pages", (F.col("pages") / F.col("host_pages")).alias("share")
    )
